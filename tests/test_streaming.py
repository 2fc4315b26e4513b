"""Tests for streaming jobs with out-of-order and duplicate rows, and with crashes around batch commits."""

from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, length, lit, rand

from quayside.plans.recovery import Interrupted
from quayside.queries import streams
from quayside.queries.catalogue import all_queries
from quayside.queries.statements import has_statement, load_statement
from quayside.schemas import ORDER_NUMBER, SCHEMAS
from quayside.sinks.parquet_store import ParquetStore
from quayside.streaming.batches import KeyedTable
from quayside.streaming.files import track_upload_sessions
from quayside.streaming.replay import replay
from tests.support import assert_same_rows, load_table, collect_rows, run_sql


@pytest.fixture
def rough_replay(monkeypatch, tmp_path):
    """Replay rows in three micro-batches, crashing just before one batch is published and just after another."""
    original_publish = ParquetStore._publish
    pending_crashes = {"-0": False, "-1": True}

    def publish_or_crash(store, batch_id, attempt):
        crash_after_publish = pending_crashes.pop(batch_id[-2:], None)
        if crash_after_publish is not False:
            original_publish(store, batch_id, attempt)
        if crash_after_publish is not None:
            raise Interrupted(batch_id)

    def patch_replay(batch_index_expr):
        def replay_with_crashes(df, _, job, *__):
            input_dir = str(Path(tmp_path, "inbox"))
            writer = job(
                df.sparkSession.readStream.schema(df.schema).parquet(f"{input_dir}/*")
            )
            batched_df = df.withColumn("delivery", batch_index_expr).checkpoint()
            for index in range(3):
                batched_df.filter(col("delivery") == index).drop(
                    "delivery"
                ).write.parquet(f"{input_dir}/{index}")
                if index < 2:
                    with pytest.raises(StreamingQueryException, match="Interrupted"):
                        writer.trigger(availableNow=True).start().awaitTermination()
                writer.trigger(availableNow=True).start().awaitTermination()

        monkeypatch.setattr(ParquetStore, "_publish", publish_or_crash)
        monkeypatch.setattr(streams, "replay", replay_with_crashes)

    return patch_replay


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_line_quarantine,
        streams.stream_order_upsert,
        streams.stream_unshippable_alerts,
        streams.stream_resent_orders,
        streams.stream_partner_hourly,
        streams.stream_upload_sessions,
    ],
)
def test_results_are_unaffected_by_arrival_order_and_crashes(
    spark, odd_dir, rough_replay, query
):
    rough_replay(floor(rand(1) * 3))
    assert_same_rows(
        collect_rows(query(spark, odd_dir)),
        run_sql(odd_dir, load_statement(query.__name__))[1],
    )


def test_streaming_import_recovers_from_crashes_with_different_batch_boundaries(
    spark, odd_dir, rough_replay
):
    expected = collect_rows(streams.stream_import_orders(spark, odd_dir))
    rough_replay(
        expr(
            "int(landed_at > '2024-03-09 23:00') + int(landed_at > '2024-03-10 10:00')"
        )
    )
    assert_same_rows(
        collect_rows(streams.stream_import_orders(spark, odd_dir)), expected
    )


@pytest.mark.parametrize(
    "name", [name for name in all_queries() if name.startswith("stream_")]
)
def test_interrupted_query_resumes_and_rerun_is_idempotent(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    query = all_queries()[name]
    original_publish = ParquetStore._publish
    pending_crashes = {"-1"}
    expected = (
        run_sql(odd_dir, load_statement(name))[1]
        if has_statement(name)
        else collect_rows(query(spark, odd_dir))
    )

    def crash_once_on_second_batch(store, batch_id, attempt):
        if batch_id[-2:] in pending_crashes:
            raise Interrupted(pending_crashes.pop())
        original_publish(store, batch_id, attempt)

    monkeypatch.setattr(ParquetStore, "_publish", crash_once_on_second_batch)
    with pytest.raises(StreamingQueryException, match="Interrupted"):
        query(spark, odd_dir, output=str(tmp_path))
    for _ in range(2):
        assert_same_rows(
            collect_rows(query(spark, odd_dir, output=str(tmp_path))), expected
        )


def test_state_is_shared_across_batch_ids_and_uses_session_shuffle_partitions(
    spark, odd_dir, tmp_path, configure
):
    configure(
        "spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism + 1)
    )
    totals = [
        streams.stream_partner_hourly(spark, odd_dir, str(tmp_path), batch_id)
        .agg(F.sum("n_lines"))
        .first()[0]
        for batch_id in ("a", "b")
    ]
    assert totals[1] == 2 * totals[0] == 2 * len(load_table(odd_dir, "order_lines"))
    assert (
        len(list(tmp_path.glob("_checkpoints/hours/state/0/[0-9]*")))
        == spark.sparkContext.defaultParallelism + 1
    )


def test_resend_state_has_one_key_per_order_and_file(spark, odd_dir, tmp_path):
    streams.stream_resent_orders(spark, odd_dir, output=str(tmp_path))
    lines = [line for line in load_table(odd_dir, "order_lines") if line[ORDER_NUMBER]]
    state_df = spark.read.format("statestore").load(
        str(tmp_path / "_checkpoints/resends")
    )
    assert len(list(tmp_path.glob("_checkpoints/resends/state/[0-9]*"))) == 1
    assert_same_rows(
        collect_rows(state_df, "key.*"),
        {(line["partner_id"], line[ORDER_NUMBER], line["file_name"]) for line in lines},
    )


def test_order_upsert_uses_tables_instead_of_state_store(spark, odd_dir, tmp_path):
    orders_df = streams.stream_order_upsert(spark, odd_dir, output=str(tmp_path))
    assert_same_rows(
        collect_rows(orders_df),
        run_sql(odd_dir, load_statement("stream_order_upsert"))[1],
    )
    assert len(list(tmp_path.glob("_checkpoints/orders/commits/[0-9]*"))) == 3
    assert not list(tmp_path.glob("_checkpoints/orders/state/*"))


def test_late_file_merges_two_sessions(spark, tmp_path):
    noon = datetime(2024, 1, 1, 12)
    session_gap = timedelta(minutes=30)
    event_times = [
        noon,
        noon + 2 * session_gap,
        noon + 3 * session_gap + timedelta(microseconds=1),
        noon + session_gap,
    ]
    unrelated_rows = [("q/0", noon, b""), ("p/old", noon - 9 * session_gap, b"")]
    rows = [(f"p/{n}", ts, b"x" * n) for n, ts in enumerate(event_times)]
    store = ParquetStore(spark, str(tmp_path))
    job = partial(track_upload_sessions, store=store)
    for name, files in {"a": unrelated_rows, "b": rows}.items():
        files = spark.createDataFrame(files, SCHEMAS["landing_files"])
        replay(
            files,
            length("file_bytes"),
            job,
            str(tmp_path / "inbox"),
            name,
            deliveries=4,
        )
    merged_session = ("p", noon, event_times[1], 3, 4)
    assert len(store.batches()) == 5
    assert_same_rows(
        collect_rows(store.read("upload_sessions").drop("batch_id")),
        [
            merged_session,
            ("p", event_times[2], event_times[2], 1, 2),
            *((path[0], ts, ts, 1, 0) for path, ts, _ in unrelated_rows),
        ],
    )
    assert collect_rows(
        store.read("upload_sessions", store.batches()[-1:]).drop("batch_id")
    ) == [merged_session]
    assert store.obsolete_folders("upload_sessions") == []


def test_snapshots_limit_versions_merged_on_read(spark, tmp_path):
    table = KeyedTable(
        ParquetStore(spark, str(tmp_path)), "latest", ["id"], snapshot_every=2
    )
    expected = {}
    for batch in range(5):
        updates_df = spark.range(batch, batch + 2).withColumn("batch", lit(batch))
        table.store.commit(str(batch), table.upsert(updates_df))
        expected.update(collect_rows(updates_df))
        assert_same_rows(collect_rows(table.read()), expected.items())
    assert table.versions().count() == len(expected)


@pytest.mark.parametrize(
    "least_wins, winners", [(False, [0, 0, 2, 2]), (True, [0, 1, 1, 1])]
)
def test_upsert_ignores_lower_precedence_rows_before_and_after_snapshot(
    spark, tmp_path, least_wins, winners
):
    table = KeyedTable(
        ParquetStore(spark, str(tmp_path)), "best", ["id"], 2, "score", least_wins
    )
    for batch, (score, expected_batch) in enumerate(zip([5, 3, 8, 6], winners)):
        updates_df = spark.range(1).withColumns(
            {"batch": lit(batch), "score": lit(score)}
        )
        table.store.commit(str(batch), table.upsert(updates_df))
        assert collect_rows(table.read()) == [(0, expected_batch)]


def test_keyed_table_retains_keys_after_unrelated_commits(spark, tmp_path):
    table = KeyedTable(ParquetStore(spark, str(tmp_path)), "latest", ["id"])
    table.store.commit(
        "first", table.upsert(spark.range(100).withColumn("value", lit(1)))
    )
    for batch in range(70):
        table.store.commit(f"other-{batch}")
    assert table.read().count() == 100
    table.store.commit(
        "second", table.upsert(spark.range(90, 110).withColumn("value", lit(2)))
    )
    assert_same_rows(
        collect_rows(table.read()), [(n, 1 + (n >= 90)) for n in range(110)]
    )
