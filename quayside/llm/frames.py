"""Column expressions and join helpers shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from quayside.scaling.sizing import broadcast_if_small

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` references it inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case only A-Z, using ``lower`` as a fast path for all-ASCII text."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )


def extract_words(text: Column, pattern: str) -> Column:
    """Return all matches of ``pattern`` after lower-casing A-Z. Null text is treated as empty."""
    return regexp_extract_all(ascii_lower(coalesce(text, lit(""))), lit(pattern), 0)


def positions(start: int, end: Column) -> Column:
    """Return the integers from ``start`` to ``end`` inclusive. Unlike ``sequence``, it is empty if ``end < start``."""
    return when(end >= start, sequence(lit(start), end)).otherwise(
        array().cast("array<int>")
    )


def document_key(id_col: str, *content_cols: str) -> Column:
    """Build the join key ``key``: a struct of the row's ``id`` and a ``digest`` of its content columns.

    Unlike the id alone, this key is null-safe and distinguishes different documents that share an id.
    """
    digest = xxhash64(*(xxhash64(column) for column in content_cols))
    return struct(col(id_col).alias("id"), digest.alias("digest")).alias("key")


def join_documents(
    docs: DataFrame, key: Column, lookup: DataFrame, how: str
) -> DataFrame:
    """Join the documents to a materialized ``lookup`` on ``key``, nesting their columns in the struct ``row``."""
    return docs.select(key, struct("*").alias("row")).join(
        broadcast_if_small(lookup), "key", how
    )
