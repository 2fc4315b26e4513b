"""Tests for batch storage in Parquet folders and a database, and for jobs that modify stored tables."""

from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from quayside.operators.admission import OrderBatch
from quayside.plans import maintenance, merges
from quayside.plans.recovery import Interrupted, FaultInjectingStore
from quayside.queries.dataset import Dataset
from quayside.schemas import SCHEMAS
from quayside.sinks.parquet_store import ParquetStore
from tests.support import assert_same_rows, collect_rows

ORDER_TABLES = ("purchase_orders", "purchase_order_items")


@pytest.fixture(scope="module")
def data(spark, odd_dir):
    return Dataset(spark, odd_dir, many_batches=True)


@pytest.fixture(scope="module")
def book(data):
    return data.staged_orders()


def ledger(spark, *ids):
    rows = [(n, 1, f"{n}.csv", datetime(2024, 3, 10, 2, 30)) for n in ids]
    return spark.createDataFrame(rows, SCHEMAS["file_ledger"])


def read_all_rows(store, tables=ORDER_TABLES):
    return [
        row
        for table in tables
        for row in collect_rows(store.read(table).drop("batch_id"))
    ]


@pytest.mark.parametrize("batch_id", ["", "..", "a/b", "a'b"])
def test_unsafe_batch_ids_are_rejected(spark, tmp_path, batch_id):
    with pytest.raises(ValueError):
        ParquetStore(spark, str(tmp_path)).commit(batch_id, {"notes": spark.range(1)})


def test_amend_orders_recovers_on_retry_and_is_idempotent(spark, data, book, tmp_path):
    store = data.store(str(tmp_path), *ORDER_TABLES)
    initial_rows = read_all_rows(store)
    with pytest.raises(Interrupted):
        merges.amend_orders(
            book, FaultInjectingStore(spark, str(tmp_path), "purchase_order_items"), "a"
        )
    assert_same_rows(read_all_rows(store), initial_rows)

    merges.amend_orders(book, store, "a")
    merged_rows = read_all_rows(store)
    merges.amend_orders(book, store, "b")
    assert len(merged_rows) > len(initial_rows)
    assert_same_rows(read_all_rows(store), merged_rows)


def test_amending_one_order_writes_only_that_order(spark, data, book, tmp_path):
    store = data.store(str(tmp_path), *ORDER_TABLES)
    merges.amend_orders(book, store, "a")
    initial_rows = read_all_rows(store)
    existing_files = set(tmp_path.rglob("*.parquet"))

    order_filter = f"serial = {book.stored_orders(0).first().serial}"
    merges.amend_orders(
        OrderBatch(book.orders.filter(order_filter), book.items.filter(order_filter)),
        store,
        "b",
    )
    rows_written = Counter()
    for path in set(tmp_path.rglob("*.parquet")) - existing_files:
        rows_written[path.parents[2].name] += pq.read_metadata(path).num_rows
    assert (
        rows_written.pop("purchase_order_items")
        == book.items.filter(order_filter).count()
    )
    assert (
        set(rows_written.values()) == {1}
        and store.obsolete_folders("purchase_orders") == []
    )
    assert_same_rows(read_all_rows(ParquetStore(spark, str(tmp_path))), initial_rows)


def test_append_unknown_orders_skips_and_reports_duplicates_on_rerun(data, tmp_path):
    store = data.store(str(tmp_path), *ORDER_TABLES)
    merges.append_unknown_orders(
        data.staged_orders(store.read("purchase_orders")), store, "a"
    )
    merged_rows = read_all_rows(store)
    merges.append_unknown_orders(
        data.staged_orders(store.read("purchase_orders")), store, "b"
    )
    assert_same_rows(read_all_rows(store), merged_rows)
    n_skipped = dict(
        collect_rows(store.read("duplicate_orders").groupBy("batch_id").count())
    )
    assert (
        n_skipped["b"]
        == n_skipped["a"] + store.read("purchase_order_items", ["a"]).count()
    )


@pytest.mark.parametrize(
    "clean, tables",
    [
        (maintenance.dedupe_orders, ORDER_TABLES),
        (maintenance.dedupe_ledger, ("file_ledger", "file_items")),
    ],
)
def test_deduplication_is_idempotent(data, clean, tables):
    first_store = data.store(None)
    second_store = data.store(None)
    clean(*(data[table] for table in tables), first_store, "a")
    clean(*map(first_store.read, tables), second_store, "b")
    assert_same_rows(
        read_all_rows(second_store, tables), read_all_rows(first_store, tables)
    )


def test_rerouting_updates_only_partner_id_and_is_idempotent(data):
    first_store = data.store(None)
    second_store = data.store(None)
    maintenance.reroute_orders(data["purchase_orders"], data.config, first_store, "a")
    new_partner_ids = dict(
        collect_rows(first_store.read("reroutes"), "id", "partner_id")
    )
    expected = [
        (*order[:-1], new_partner_ids.get(order[0], order[-1]))
        for order in collect_rows(data["purchase_orders"])
    ]
    assert_same_rows(read_all_rows(first_store, ["purchase_orders"]), expected)
    assert (
        first_store.read("alerts").count()
        == first_store.read("reroutes").filter("route = 'unable'").count()
        > 0
    )

    maintenance.reroute_orders(
        first_store.read("purchase_orders"), data.config, second_store, "b"
    )
    assert_same_rows(read_all_rows(second_store, ["purchase_orders"]), expected)


def test_rearchiving_a_month_overwrites_only_that_partition(spark, data, tmp_path):
    orders_df, items_df = (data[table] for table in ORDER_TABLES)
    archive = maintenance.open_archive(spark, str(tmp_path))
    maintenance.archive_orders(orders_df, items_df, archive, "a")
    maintenance.archive_orders(
        orders_df.withColumn("city", lit("Moved")),
        items_df,
        archive,
        "b",
        months=["2023-05"],
    )

    assert len(list(tmp_path.glob("orders/month=*"))) == 12
    archived_rows = collect_rows(
        maintenance.open_archive(spark, str(tmp_path)).read("orders"),
        "id",
        "month",
        "city",
    )
    assert_same_rows([row[:1] for row in archived_rows], collect_rows(orders_df, "id"))
    assert all(
        (city == "Moved") == (month == "2023-05") for _, month, city in archived_rows
    )
