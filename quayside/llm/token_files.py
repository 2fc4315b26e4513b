"""ORC storage for a tokenised corpus, with stripe-level reads and lookups by document id.

``<folder>/tokens`` has one file per shard (a sorted range of document ids) and one row per document. ORC stores
the token ids and their lengths as run-length encoded integers. Each stripe has a row index with the min and max
document id of every row group, and a Bloom filter on those ids. ``<folder>/shards`` holds each shard's starting token
offset; it is written last, so a folder without it is incomplete and cannot be read.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    spark_partition_id,
    xxhash64,
)

from quayside.llm.batches import lengths_to_offsets, unpack_lists
from quayside.llm.tokens import Encoder, append_id


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings. A stripe is the smallest unit a task reads; a row group, the smallest a lookup decodes."""

    stripe_bytes: int = 16 << 20
    rows_per_group: int = 1_000
    false_positive_rate: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, str | int | float]:
        return {
            "compression": self.compression,
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.rows_per_group,
            "orc.row.index.stride": self.rows_per_group,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.false_positive_rate,
        }


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode each full text, append ``end_id`` and write the ids to ``folder``, which must not contain token files.

    The shard count is at most the session's shuffle partition count. A null or empty text produces only ``end_id``.
    Every row is written, including duplicates; null ids sort first, and ties on id are broken by a hash of the text.
    Empty input produces files with no rows.
    """
    texts = docs.select(
        col(id_col).alias("doc_id"),
        xxhash64(text_col).alias("tie"),
        col(text_col).alias("text"),
    )
    sorted_texts = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch, token_ids in encoder.encode(batches):
            ids, lengths = append_id(token_ids, end_id)
            offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "start_in_shard": tokens_written + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": pa.ListArray.from_arrays(offsets, ids),
                }
            )
            tokens_written += len(ids)

    schema = f"doc_id {texts.dtypes[0][1]}, shard int, start_in_shard long, n_tokens long, ids array<int>"
    encoded = sorted_texts.withColumn("shard", spark_partition_id()).mapInArrow(
        encode_shard, schema
    )
    encoded.write.options(**layout.options()).format("orc").save(f"{folder}/tokens")

    stored_tokens = docs.sparkSession.read.schema(schema).orc(f"{folder}/tokens")
    shard_totals = stored_tokens.groupBy("shard").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_totals.select("shard", shard_start.alias("shard_start")).write.orc(
        f"{folder}/shards"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    Files are split across tasks by stripe. A filter on ``doc_id`` skips the stripes and row groups that cannot match.
    """
    shard_offsets = broadcast(spark.read.orc(f"{folder}/shards"))
    with_offsets = spark.read.orc(f"{folder}/tokens").join(shard_offsets, "shard")
    return with_offsets.selectExpr(
        "doc_id", "shard_start + start_in_shard AS start", "n_tokens", "ids"
    )


def checksum(ids: Column) -> Column:
    """Return the CRC-32 of an array of ids encoded as little-endian unsigned 32-bit integers."""

    @arrow_udf("long")
    def ids_crc32(id_lists: pa.Array) -> pa.Array:
        values, lengths = unpack_lists(id_lists)
        spans = pairwise(lengths_to_offsets(lengths))
        return pa.array(
            [zlib.crc32(values[start:stop].astype("<u4")) for start, stop in spans],
            pa.int64(),
        )

    return ids_crc32(ids)
