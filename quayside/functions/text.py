"""Cleaning of names, cities and other free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    initcap,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    replace,
    rlike,
    substr,
    substring,
    upper,
    when,
)

_UNCASED = r"[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def without_spaces(text: Column | str) -> Column:
    """Remove spaces (U+0020), preserving other whitespace."""
    return replace(text, lit(" "))


def contains_only(text: Column | str, char_class: str) -> Column:
    """Check whether every character belongs to a regex character class, such as ``A-Z``."""
    return rlike(text, lit(rf"\A(?>[{char_class}]*)\z"))


def keep_chars(text: Column | str, char_class: str) -> Column:
    """Remove characters outside ``char_class``. Most text is already clean, so a much cheaper check runs first."""
    text = col(text) if isinstance(text, str) else text
    return when(contains_only(text, char_class), text).otherwise(
        regexp_replace(text, f"[^{char_class}]+", "")
    )


def ascii_letters(text: Column | str) -> Column:
    """Keep only ASCII letters. Return '' for null."""
    return keep_chars(or_empty(text), "A-Za-z")


def normalize_place_name(text: Column | str) -> Column:
    """Normalize a place name to upper-case ASCII letters for matching."""
    return upper(ascii_letters(text))


def title_case(text: Column | str) -> Column:
    """Capitalise every run of cased letters: ``o'neil 3rd`` becomes ``O'Neil 3Rd``. Return '' for null."""
    text = or_empty(text)
    # initcap doesn't treat apostrophes or digits as word boundaries, so add a temporary space after uncased characters.
    spaced = regexp_replace(text, _UNCASED, "$0 ")
    capitalised = regexp_replace(initcap(spaced), f"({_UNCASED}) ", "$1")
    # Fast path: most names are a single ASCII word.
    single_word = concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))
    return when(contains_only(text, "A-Za-z"), single_word).otherwise(capitalised)


def clean_city(city: Column | str, keep_spaces: bool = True) -> Column:
    """Keep ASCII letters (and optionally spaces), and title-case names that are entirely upper-case."""
    city = or_empty(city)
    cleaned = keep_chars(city, "A-Za-z " if keep_spaces else "A-Za-z")
    return when(city.rlike("[a-z]"), cleaned).otherwise(initcap(cleaned))


def utf16_length(text: Column | str) -> Column:
    """Return the length in UTF-16 code units, as most databases count it. Non-BMP characters count as two."""
    return length(text) + regexp_count(text, lit(r"[\x{10000}-\x{10FFFF}]"))
