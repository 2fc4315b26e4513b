"""Check side outputs and reports against hand-computed results on small inputs. All recipients are fictional."""

from datetime import datetime

import pytest

from quayside.queries import (
    analytics,
    dataset,
    files,
    imports,
    learning,
    lines,
    orders,
    stored,
)
from quayside.schemas import CANONICAL_COLUMNS, ORDER_NUMBER
from quayside.sinks.parquet_store import ParquetStore
from tests.odd_tables import CONFIG, write_tables
from tests.support import assert_same_rows, collect_rows

DEFAULT_CELLS = {
    "customer_first_name": "ann",
    "address_1": "1 Main St",
    "city": "Austin",
    "country": "US",
    "state": "TX",
    "zip": "73301",
    "sku": "AB-1",
    "quantity": "1",
}
# Partner 1 has an international account, 2 has none, and 4 has an allow-list.
LINES = [
    (1, "HOME", {"zip": ""}),
    (1, "ISLAND", {"state": "HI", "city": "Līhue"}),
    (2, "STUCK", {"state": "AK"}),
    (2, "BULK", {"quantity": "5000"}),
    (4, "MIXED", {}),
    (4, "MIXED", {"sku": "CD2", "quantity": "2"}),
    (4, "GONE", {"sku": "EF/3-FBA", "quantity": "3"}),
    (4, "GONE", {"sku": "ZZ", "quantity": "4"}),
    (4, "BAD", {"quantity": "two", "zip": ""}),
]
SWAPPED_COLUMNS_CSV = b"Item,OrderNo,Units,Name,Street,Town,Region,Postal,Nation\nX,N1,2,a,b,c,TX,1,US\nX,N2,,a,b,c,TX,1,US\n"


def day(day_of_month):
    return datetime(2023, 1, day_of_month)


def make_staged_lines(rows):
    records = [
        DEFAULT_CELLS | {ORDER_NUMBER: order_number} | overrides
        for _, order_number, overrides in rows
    ]
    return [
        (n, row[0], "f.csv", n, day(1), *map(records[n].get, CANONICAL_COLUMNS))
        for n, row in enumerate(rows)
    ]


def make_order(order_id, order_number, partner_id, date_added=day(10)):
    return (
        order_id,
        order_number,
        None,
        date_added,
        None,
        None,
        None,
        None,
        1,
        None,
        1,
        None,
        partner_id,
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("few"),
        **CONFIG,
        order_lines=make_staged_lines(LINES),
        landing_files=[("birch/orders/swapped.csv", day(1), SWAPPED_COLUMNS_CSV)],
        purchase_orders=[make_order(n, f"H{n}", 2) for n in range(600)],
        purchase_order_items=[(n, "AB-1", 1) for n in range(600)],
    )


@pytest.fixture
def written_by(spark, folder, tmp_path):
    """Provide a function that runs a query and returns a reader for its output tables."""

    def run_query(query):
        query(spark, folder, str(tmp_path))
        return ParquetStore(spark, str(tmp_path)).read

    return run_query


def test_routing_splits_shippable_and_unshippable_orders(written_by):
    read_table = written_by(orders.route_shipping)
    columns = (ORDER_NUMBER, "partner_id", "total_quantity")
    expected_shippable = [
        ("HOME", 1, 1),
        ("ISLAND", 3, 1),
        ("BULK", 2, 5000),
        ("MIXED", 4, 3),
        ("GONE", 4, 7),
    ]
    assert_same_rows(
        collect_rows(read_table("shippable_orders"), *columns), expected_shippable
    )
    assert collect_rows(read_table("unshippable_orders"), *columns) == [("STUCK", 2, 1)]


def test_splits_accepted_and_quarantined_lines(written_by):
    read_table = written_by(lines.split_rejected_lines)
    assert sorted(collect_rows(read_table("accepted_lines"), "line_id")) == list(
        zip(range(8))
    )
    assert collect_rows(
        read_table("quarantined_lines"), "file_name", "row_no", "quantity"
    ) == [("f.csv", 8, "two")]


def test_allow_list_filter_writes_removed_items(written_by):
    removed = collect_rows(
        written_by(orders.filter_allowed_skus)("removed_items"),
        ORDER_NUMBER,
        "sku",
        "quantity",
    )
    assert_same_rows(
        removed, [("MIXED", "CD2", 2), ("GONE", "EF/3-FBA", 3), ("GONE", "ZZ", 4)]
    )


def test_recovers_valid_lines_from_rejected_files(written_by):
    recovered_df = written_by(files.salvage_refused_files)("recovered_lines")
    assert collect_rows(
        recovered_df, "partner_id", "row_no", ORDER_NUMBER, "sku", "quantity"
    ) == [(2, 1, "N1", "X", "2")]


def test_holds_order_with_unusual_quantity(written_by):
    hold_reasons = dict(
        collect_rows(
            written_by(learning.flag_unusual_orders)("held_orders"),
            ORDER_NUMBER,
            "reason",
        )
    )
    assert (
        hold_reasons["BULK"] == "Unusual quantity: at least 4096"
        and "HOME" not in hold_reasons
    )


def test_receipts_are_partitioned_by_partner(spark, odd_dir, tmp_path):
    receipts = collect_rows(
        imports.acknowledge_order_lines(spark, odd_dir, str(tmp_path), "a"),
        "partner_id",
        "file_path",
    )
    birch_receipts = collect_rows(
        spark.read.parquet(str(tmp_path / "receipts/a/partner_id=2")), "2", "file_path"
    )
    assert birch_receipts and all(
        path.startswith("birch/") for _, path in birch_receipts
    )
    assert_same_rows(birch_receipts, [row for row in receipts if row[0] == 2])


def test_new_batch_id_stores_and_returns_new_input(spark, folder, tmp_path):
    new_dir = write_tables(
        tmp_path, **CONFIG, order_lines=make_staged_lines([(1, "LATER", {})])
    )
    orders.route_shipping(spark, folder, str(tmp_path / "store"))
    assert collect_rows(
        orders.route_shipping(spark, new_dir, str(tmp_path / "store"), "later"),
        ORDER_NUMBER,
    ) == [("LATER",)]


def test_finds_allow_list_near_misses(spark, folder):
    expected = [(4, "CD2", "CD2 ", 1, 0), (4, "EF/3-FBA", "ef/3", 1, 1)]
    assert_same_rows(
        collect_rows(orders.allow_list_near_misses(spark, folder)), expected
    )


def test_counts_cleansing_losses(spark, folder):
    expected = [(1, "zip_invented", 1, 0), (1, "city_letters_dropped", 1, 1)]
    assert_same_rows(collect_rows(lines.cleansing_losses(spark, folder)), expected)


def test_orders_are_traced_to_latest_prior_file_from_same_partner(spark, tmp_path):
    ledger = [
        (1, 1, "a.csv", day(1)),
        (2, 1, "b.csv", day(5)),
        (3, 2, "c.csv", day(6)),
        (4, 1, "d.csv", day(20)),
    ]
    history = [
        make_order(1, "N", 1),
        make_order(2, "N", 3, day(1)),
        make_order(3, "N", 2, day(5)),
        make_order(4, "n", 1),
    ]
    items = [(n, "N") for n in range(1, 5)]
    folder = write_tables(
        tmp_path,
        **CONFIG,
        file_ledger=ledger,
        file_items=items,
        purchase_orders=history,
    )
    lineage = collect_rows(
        stored.trace_orders_to_files(spark, folder), "id", "file_name"
    )
    assert_same_rows(lineage, [(1, "b.csv"), (2, "a.csv"), (3, None), (4, None)])


def test_totals_are_exact_when_partial_sum_exceeds_bigint(spark, tmp_path):
    items = [(1, "A", 2**63 - 1), (1, "B", 1), (1, "C", -5)]
    folder = write_tables(
        tmp_path, purchase_orders=[make_order(1, "N", 1)], purchase_order_items=items
    )
    assert set(collect_rows(analytics.destination_rollup(spark, folder), "units")) == {
        (2**63 - 5,)
    }
    assert collect_rows(
        stored.dedupe_stored_orders(spark, folder), "total_quantity"
    ) == [(2**63 - 5,)]
    assert analytics.approx_order_size_quantiles(
        spark, folder
    ).first().units == pytest.approx(2**63 - 5, rel=1e-15)


@pytest.mark.parametrize(
    "query, table, n_rows",
    [
        (stored.sink_orders, "order_lines", len(LINES)),
        (lines.split_rejected_lines, "order_lines", len(LINES)),
        (analytics.partner_scorecard, "order_lines", len(LINES)),
        (files.validate_files, "landing_files", 1),
    ],
)
def test_large_table_is_scanned_once(spark, folder, monkeypatch, query, table, n_rows):
    rows_read = spark.sparkContext.accumulator(0)
    original_read_table = dataset.read_table

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_and_count(session, data_dir, name):
        df = original_read_table(session, data_dir, name)
        return df.mapInArrow(count_rows, df.schema) if name == table else df

    monkeypatch.setattr(dataset, "read_table", read_and_count)
    query(spark, folder).collect()
    assert rows_read.value == n_rows
