"""Queries that run the LLM operators on a directory of tables. Each takes ``(spark, data_dir)`` and reads full tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from quayside.llm.decontamination import find_contamination
from quayside.llm.language_id import train_language_model
from quayside.llm.line_dedup import remove_boilerplate
from quayside.llm.neighbours import find_nearest_neighbours
from quayside.llm.packing import PackingConfig, pack_documents
from quayside.llm.simhash import find_near_duplicate_groups
from quayside.llm.token_counts import length_histogram
from quayside.llm.token_files import checksum, read_token_files, write_token_files
from quayside.llm.tokens import Encoder
from quayside.scaling.scratch import scratch_folder

TOKENIZER = "word_bpe_49k.json"
PACKING = PackingConfig(end_id=1, window=2048)
TOKEN_FILE_END_ID = 2


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap counts, a hash of the matched item ids, and a contamination flag."""
    overlap = find_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def export_token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents' token ids as ORC, then read back each document's location, length and checksum."""
    output_dir = output_dir or scratch_folder(spark, "token-files")
    write_token_files(
        load(spark, data_dir, "documents"),
        output_dir,
        Encoder(spark, TOKENIZER),
        TOKEN_FILE_END_ID,
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", checksum(col("ids")))
        .drop("ids")
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines repeated within a source, and count the lines dropped from each document."""
    docs = load(spark, data_dir, "documents").select("doc_id", "source", "text")
    return remove_boilerplate(docs, count_col="n_dropped")


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of document token counts, with the totals, quantile and truncated total at each length."""
    return length_histogram(
        load(spark, data_dir, "documents"), Encoder(spark, TOKENIZER)
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on a 75% split; the rest are flagged ``held_out``."""
    docs = load(spark, data_dir, "documents").selectExpr("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", expr("crc32(string(doc_id)) % 4 <=> 2"))
    predictions = train_language_model(docs.filter("NOT held_out")).predict(docs)
    return predictions.selectExpr(
        "doc_id", "held_out", "guess.language AS lang_pred", "guess.score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its near-duplicate connected component."""
    groups = find_near_duplicate_groups(load(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    vectors = load(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0")).rows


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's location in the packed training sequences and the checksum of its token ids."""
    chunks = pack_documents(
        load(spark, data_dir, "documents"), Encoder(spark, TOKENIZER), PACKING
    )
    crc_expr = "crc32(ids) AS ids_crc32"
    return chunks.selectExpr(
        "doc_id", "start", "length", crc_expr, "doc_tokens", "sequence_id", "offset"
    )
