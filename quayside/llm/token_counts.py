"""Exact token counts from a histogram of document lengths.

The texts are encoded once and never shuffled. A corpus of T tokens has fewer than sqrt(2T) + 1 distinct lengths, and
totals, quantiles and truncation statistics are all computed from suffix sums over those lengths.
"""

from collections.abc import Iterator, Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, desc, explode, expr, lit

from quayside.llm.tokens import Encoder
from quayside.scaling.scratch import materialize

# A text has fewer than 2**31 tokens, so there are at most 2**19 bands.
_LENGTHS_PER_BAND = 1 << 12


def length_histogram(
    docs: DataFrame, encoder: Encoder, text_col: str = "text"
) -> DataFrame:
    """Return one row per distinct untruncated document length, ``n_tokens``.

    ``n_docs`` counts documents of exactly that length. ``docs_at_least`` and ``tokens_at_least`` sum over that length
    and above, ``total_docs`` and ``total_tokens`` over the corpus. ``share_at_most`` is the fraction of documents of
    at most that length, and ``truncated_tokens`` is the token total if every document were truncated to it.

    Null and empty texts have length 0, duplicate rows are each counted, and empty input returns no rows.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids in encoder.encode(batches):
            yield pa.record_batch({"n_tokens": ids.value_lengths().cast(pa.int64())})

    lengths = docs.select(col(text_col).alias("text")).mapInArrow(
        count_tokens, "n_tokens long"
    )
    counts = materialize(lengths.groupBy("n_tokens").agg(count("*").alias("n_docs")))
    return _with_suffix_sums(counts).selectExpr(
        "*",
        "(total_docs - docs_at_least + n_docs) / total_docs AS share_at_most",
        "total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return, per probability (``share``), the smallest ``n_tokens`` covering at least that fraction of documents."""
    cumulative_docs = col("total_docs") - col("docs_at_least") + col("n_docs")
    exact_probabilities = array(*(lit(Decimal(str(p))) for p in probabilities)).cast(
        "array<decimal(16, 15)>"
    )
    candidates = histogram.withColumn("share", explode(exact_probabilities)).filter(
        cumulative_docs >= expr("share * total_docs")
    )
    return candidates.groupBy(col("share").cast("double").alias("share")).agg(
        F.min("n_tokens").alias("n_tokens")
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the truncated documents (``n_cut``) and remaining tokens (``truncated_tokens``) per ``context_limit``."""
    with_limits = histogram.withColumn(
        "context_limit", explode(lit(list(limits)).cast("array<long>"))
    )
    over_limit_totals = with_limits.groupBy("context_limit", "total_tokens").agg(
        expr("max(if(n_tokens > context_limit, docs_at_least, 0)) AS n_cut"),
        expr("max(if(n_tokens > context_limit, tokens_at_least, 0)) AS their_tokens"),
    )
    remaining_tokens_expr = (
        "total_tokens - their_tokens + context_limit * n_cut AS truncated_tokens"
    )
    return over_limit_totals.selectExpr("context_limit", "n_cut", remaining_tokens_expr)


def _with_suffix_sums(counts: DataFrame) -> DataFrame:
    """Compute suffix sums within each length band, then add the totals of the higher bands."""
    banded = counts.selectExpr(
        "*", "n_tokens * n_docs AS tokens", f"n_tokens div {_LENGTHS_PER_BAND} AS band"
    )
    descending_window = Window.orderBy(desc("band"))
    global_window = Window.partitionBy()
    band_totals = banded.groupBy("band").agg(
        F.sum("n_docs").alias("docs"), F.sum("tokens").alias("tokens")
    )
    band_offsets = band_totals.select(
        "band",
        (F.sum("docs").over(descending_window) - col("docs")).alias("higher_docs"),
        (F.sum("tokens").over(descending_window) - col("tokens")).alias(
            "higher_tokens"
        ),
        F.sum("docs").over(global_window).alias("total_docs"),
        F.sum("tokens").over(global_window).alias("total_tokens"),
    )
    band_window = Window.partitionBy("band").orderBy(desc("n_tokens"))
    return banded.join(broadcast(band_offsets), "band").select(
        "n_tokens",
        "n_docs",
        (col("higher_docs") + F.sum("n_docs").over(band_window)).alias("docs_at_least"),
        (col("higher_tokens") + F.sum("tokens").over(band_window)).alias(
            "tokens_at_least"
        ),
        "total_docs",
        "total_tokens",
    )
