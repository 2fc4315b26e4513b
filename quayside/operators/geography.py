"""Resolve free-text countries and states to codes and ids.

The country and state tables are expanded into lookup tables with one row per accepted spelling, so resolving a line
takes two equi-joins instead of a nested loop join over all names.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, upper

from quayside.functions.text import ascii_letters, normalize_place_name

STATE_CODE_LENGTH = 2


class Gazetteer(NamedTuple):
    """Lookup tables built by :func:`country_spellings` and :func:`state_spellings`."""

    countries: DataFrame
    states: DataFrame


def country_spellings(
    countries: DataFrame, states: DataFrame, multiword: bool = False
) -> DataFrame:
    """Map each ``country_spelling`` to a ``country_id`` and ``country_code``, using the lowest id on name collisions.

    Only countries with states are included. Unless ``multiword`` is set, a name or code must be a single ASCII word,
    either uppercase or capitalized.
    """
    with_states = countries.join(
        states.selectExpr("country_id AS id").hint("merge"), "id", "left_semi"
    )
    aliases = with_states.selectExpr(
        "*", "explode(array(name, two_letter_code, three_letter_code)) AS alias"
    )
    is_eligible = col("alias").rlike(
        "[A-Za-z]" if multiword else r"\A(?:[A-Z]*|[A-Z][a-z]*)\z"
    )
    return (
        aliases.filter(is_eligible)
        .groupBy(normalize_place_name("alias").alias("country_spelling"))
        .agg(
            expr("min(id) AS country_id"),
            expr("min_by(two_letter_code, id) AS country_code"),
        )
    )


def state_spellings(states: DataFrame, multiword: bool = False) -> DataFrame:
    """Map each ``country_id`` and ``state_spelling`` to a ``named_code``, using the highest id on name collisions.

    Unless ``multiword`` is set, a name must be a single capitalized ASCII word.
    """
    eligible_states = (
        states if multiword else states.filter(col("name").rlike(r"\A[A-Z][a-z]*\z"))
    )
    return eligible_states.groupBy(
        "country_id", normalize_place_name("name").alias("state_spelling")
    ).agg(expr("max_by(code, id) AS named_code"))


def state_ids(states: DataFrame) -> DataFrame:
    """Map each ``country_id`` and ``state_code`` to a ``state_id``, using the lowest id for duplicate codes."""
    return states.groupBy("country_id", col("code").alias("state_code")).agg(
        expr("min(id) AS state_id")
    )


def resolve_places(lines: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Add ``country_id``, ``country_code`` and ``state_code`` based on the raw ``country`` and ``state``.

    All three are null for an unknown country. A state of up to two letters is treated as a code and not validated.
    Longer values are looked up by name within the country, falling back to the letters of the raw value.
    """
    normalized = lines.withColumns(
        {
            "country_spelling": normalize_place_name("country"),
            "state_letters": ascii_letters("state"),
        }
    )
    state_code = f"""CASE
        WHEN country_id IS NULL THEN NULL
        WHEN length(state_letters) <= {STATE_CODE_LENGTH} THEN state_spelling
        ELSE coalesce(named_code, state_letters) END"""
    return (
        normalized.join(gazetteer.countries, "country_spelling", "left")
        .withColumn("state_spelling", upper("state_letters"))
        .join(gazetteer.states, ["country_id", "state_spelling"], "left")
        .withColumn("state_code", expr(state_code))
        .drop("country_spelling", "state_letters", "state_spelling", "named_code")
    )


def with_state_id(df: DataFrame, state_lookup: DataFrame) -> DataFrame:
    """Add ``state_id`` by looking up each row's ``country_id`` and ``state_code``; null if there is no match."""
    return df.join(state_lookup, ["country_id", "state_code"], "left")
