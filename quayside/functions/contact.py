"""Cleaning of addresses, zip codes and phone numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    lpad,
    ltrim,
    nullif,
    regexp_extract,
    regexp_replace,
    rlike,
    substring,
    upper,
    when,
)

from quayside.functions.text import or_empty

ZIP_LENGTH = 5

# A phone number written as a country prefix and three groups of digits.
PREFIXED_PHONE_PATTERN = r"\+?\d+[\s-]?(\d+)[\s-]?(\d+)[\s-]?(\d+)"


def concat_address_lines(first_line: Column | str, second_line: Column | str) -> Column:
    """Concatenate two address lines, adding a space only if the second is non-empty."""
    return concat_ws(" ", or_empty(first_line), nullif(second_line, lit("")))


def address_key(address: Column | str) -> Column:
    """Build a match key from an address's upper-cased ASCII letters and digits, ignoring punctuation and case."""
    return upper(regexp_replace(address, "[^A-Za-z0-9]+", ""))


def format_zip(zip_code: Column | str) -> Column:
    """Truncate to five characters, or left-pad after any sign to restore lost leading zeros."""
    zip_code = or_empty(zip_code)
    first_char = substring(zip_code, 1, 1)
    signed = concat(
        first_char, lpad(substring(zip_code, 2, ZIP_LENGTH - 1), ZIP_LENGTH - 1, "0")
    )
    return when(first_char.isin("+", "-"), signed).otherwise(
        lpad(zip_code, ZIP_LENGTH, "0")
    )


def format_phone(phone: Column | str) -> Column:
    """Extract the digits and strip leading zeros. Text without digits is returned unchanged."""
    phone = or_empty(phone)
    return when(
        phone.rlike("[0-9]"), _strip_leading_zeros(regexp_replace(phone, "[^0-9]+", ""))
    ).otherwise(phone)


def format_prefixed_phone(phone: Column | str) -> Column:
    """The number without country prefix and extension: ``+9 123-555-0134 ext. 42`` gives ``1235550134``.

    It is '0' if the text holds no such number.
    """
    matched = regexp_extract(or_empty(phone), PREFIXED_PHONE_PATTERN, 0)
    return _strip_leading_zeros(
        regexp_replace(matched, PREFIXED_PHONE_PATTERN, "$1$2$3")
    )


def is_usable_phone(phone: Column | str) -> Column:
    """Check whether a stored phone number is usable as an identifier: seven or more digits, not all the same."""
    return rlike(phone, lit(r"\A(?!(.)\1*+\z)[0-9]{7,}\z"))


def _strip_leading_zeros(digits: Column) -> Column:
    """Strip leading zeros from a digit string of any length, returning '0' if nothing remains."""
    return coalesce(nullif(ltrim(digits, lit("0")), lit("")), lit("0"))
