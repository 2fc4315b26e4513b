"""Tests for token files: lossless round trips and the ORC features that readers rely on."""

import struct
import zlib
from itertools import accumulate

import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from pyspark.sql.functions import spark_partition_id

from quayside.llm import queries
from quayside.llm.token_files import OrcLayout, read_token_files, write_token_files
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text
from tests.support import assert_same_rows, load_table, collect_rows


def test_round_trip_preserves_edge_cases_and_long_text(
    spark, encoder, encode, tmp_path, many_partitions, tiny_batches
):
    rows = [
        *((n, random_text(n, n)) for n in range(150)),
        (150, random_text(200_000, 0)),
        *EDGE_CASE_ROWS,
    ]
    write_token_files(make_documents_df(spark, rows), str(tmp_path), encoder, end_id=2)
    stored = sorted(
        collect_rows(read_token_files(spark, str(tmp_path))), key=lambda row: row[1]
    )

    assert len(list(tmp_path.glob("tokens/*.orc"))) > 1
    assert_same_rows(
        [(n, *ids) for n, _, _, ids in stored],
        [(n, *encode(text), 2) for n, text in rows],
    )
    assert [row[0] for row in stored] == [
        None,
        None,
        *sorted(n for n, _ in rows if n is not None),
    ]
    assert [start + length for _, start, length, _ in stored] == list(
        accumulate(len(row[3]) for row in stored)
    )


def test_empty_table_is_readable_and_overwrite_fails(spark, encoder, tmp_path):
    write_token_files(make_documents_df(spark, []), str(tmp_path), encoder, end_id=2)
    assert collect_rows(read_token_files(spark, str(tmp_path))) == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            make_documents_df(spark, EDGE_CASE_ROWS), str(tmp_path), encoder, end_id=2
        )


def test_reads_split_by_stripe_and_pushdown_skips_row_groups(
    spark, encoder, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", "1")
    docs = spark.range(20_000).selectExpr(
        "id * 2 AS doc_id", "sha2(string(id), 256) AS text"
    )
    write_token_files(
        docs, str(tmp_path), encoder, 2, OrcLayout(1 << 16, rows_per_group=1_000)
    )
    (path,) = tmp_path.glob("tokens/*.orc")
    assert (
        orc.ORCFile(path).nstripes > 3 and orc.ORCFile(path).row_index_stride == 1_000
    )

    configure("spark.sql.files.maxPartitionBytes", str(1 << 17))
    assert (
        read_token_files(spark, str(tmp_path))
        .select(spark_partition_id())
        .distinct()
        .count()
        > 3
    )

    def count_scanned_rows(doc_id):
        filtered_df = read_token_files(spark, str(tmp_path)).filter(
            f"doc_id = {doc_id}"
        )
        assert len(filtered_df.collect()) == 1 - doc_id % 2
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    configure("spark.sql.adaptive.enabled", "false")
    assert count_scanned_rows(12_346) <= 1_000
    # This ID is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows(12_345) == 0


def test_repeated_ids_are_stored_compactly_without_compression(
    spark, encoder, tmp_path
):
    write_token_files(
        make_documents_df(spark, [(1, "a " * 500_000)]),
        str(tmp_path),
        encoder,
        2,
        OrcLayout(compression="none"),
    )
    assert sum(path.stat().st_size for path in tmp_path.glob("tokens/*.orc")) < 20_000


def test_query_matches_reference_tokenizer(spark, sample_dir, encode):
    expected, start = [], 0
    for doc in sorted(
        load_table(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = [*encode(doc["text"]), 2]
        expected.append(
            (
                doc["doc_id"],
                start,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        start += len(ids)
    assert_same_rows(
        collect_rows(queries.export_token_files(spark, sample_dir)), expected
    )
