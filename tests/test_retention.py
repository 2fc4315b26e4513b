"""Tests for erasing recipient PII after the retention period. All recipients are fictional."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from quayside.plans import retention
from quayside.schemas import SCHEMAS
from quayside.sinks.parquet_store import ParquetStore
from tests.support import assert_same_rows, collect_rows

JULY = datetime(2023, 7, 1)
AUGUST = datetime(2023, 8, 1)
DATE_ADDED_BY_ID = {
    1: datetime(2023, 6, 5),
    2: datetime(2023, 7, 31, 23, 59, 59, 999_999),
    3: AUGUST,
}


def make_order(order_id, date_added, is_erased=False):
    first_name, last_name, address, phone = (
        [None] * 4 if is_erased else ["Ann", "", f"{order_id} Elm St", "555"]
    )
    return (
        order_id,
        "PO-1",
        "today",
        date_added,
        first_name,
        last_name,
        address,
        "Town",
        1,
        "12345",
        1,
        phone,
        7,
    )


def make_retained_store(spark, store_dir, cutoff):
    store = ParquetStore(spark, str(store_dir))
    orders_df = spark.createDataFrame(
        [make_order(*entry) for entry in DATE_ADDED_BY_ID.items()],
        SCHEMAS["purchase_orders"],
    )
    items_df = spark.createDataFrame([(1, "A", 1)] * 2, SCHEMAS["purchase_order_items"])
    retention.copy_with_retention(orders_df, items_df, cutoff, store, "history")
    return store


def read_addresses_on_disk(store_dir, but=()):
    files = [
        path
        for path in store_dir.glob("purchase_orders/**/*.parquet")
        if f"file:{path.parent}" not in but
    ]
    return {
        address
        for path in files
        for address in pq.ParquetFile(path).read()["address"].drop_null().to_pylist()
    }


def assert_erased_before_august(store):
    expected = [
        make_order(order_id, date_added, order_id < 3)
        for order_id, date_added in DATE_ADDED_BY_ID.items()
    ]
    assert_same_rows(
        collect_rows(store.read("purchase_orders").drop("batch_id")), expected
    )
    assert (
        collect_rows(store.read("purchase_order_items").drop("batch_id"))
        == [(1, "A", 1)] * 2
    )


def test_copy_omits_expired_pii_and_same_or_earlier_cutoff_is_noop(spark, tmp_path):
    store = make_retained_store(spark, tmp_path, AUGUST)
    assert (
        retention.apply_retention(store, AUGUST)
        == retention.apply_retention(store, JULY)
        == []
    )
    assert store.batches() == ["history"]
    assert read_addresses_on_disk(tmp_path) == {"3 Elm St"}
    assert_erased_before_august(store)


def test_later_cutoff_recovers_from_interruption_and_returns_dirs_to_delete(
    spark, tmp_path, monkeypatch
):
    def fail_publish(*_):
        raise InterruptedError

    store = make_retained_store(spark, tmp_path, JULY)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "_publish", fail_publish)
        retention.apply_retention(store, AUGUST)
    assert store.read("purchase_orders").count() == len(DATE_ADDED_BY_ID)

    replaced_dirs = retention.apply_retention(store, AUGUST)
    assert_erased_before_august(store)
    assert len(replaced_dirs) == 2 and all(
        "history-2023-07" in path for path in replaced_dirs
    )
    assert read_addresses_on_disk(tmp_path, but=replaced_dirs) == {"3 Elm St"}


def test_retention_erases_retracted_version_of_amended_order(spark, tmp_path):
    store = make_retained_store(spark, tmp_path, JULY)
    retracted_df = (
        store.read("purchase_orders").filter("id = 2").select("id", "batch_id")
    )
    store.commit("amendment", store.retraction("purchase_orders", retracted_df))
    replaced_dirs = retention.apply_retention(store, AUGUST)
    assert read_addresses_on_disk(tmp_path, but=replaced_dirs) == {"3 Elm St"}
    assert_same_rows(collect_rows(store.read("purchase_orders"), "id"), [(1,), (3,)])
