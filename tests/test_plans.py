"""Regression tests for the physical plan properties that jobs rely on at scale."""

import math
import re

import pytest

from quayside.queries.catalogue import all_queries
from quayside.scaling import sizing


@pytest.fixture
def plan_of(spark, sample_dir, monkeypatch, configure, capsys):
    """Provide a function that returns a query's physical plan, simulating large inputs and small config tables."""
    monkeypatch.setattr(sizing, "SMALLEST_SPLIT_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "2000")

    def explain(name):
        all_queries()[name](spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


def get_large_table_operators(plan):
    """Yield the plan's operator names, skipping the subtrees below BroadcastExchange nodes."""
    broadcast_depth = math.inf
    for indent, operator in re.findall(r"(?m)^([ :]*)[+:]- (\w+)", plan):
        if len(indent) <= broadcast_depth:
            broadcast_depth = (
                len(indent) if operator == "BroadcastExchange" else math.inf
            )
            yield operator


@pytest.mark.parametrize(
    "name, n_shuffles",
    [
        ("scan_csv_strings", 0),
        ("template_drift", 0),
        ("cleanse_lines", 0),
        ("resolve_geography", 0),
        ("order_headers", 1),
        ("order_items", 1),
        ("duplicate_orders", 2),
        ("orders_per_partner", 2),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_python_udfs(plan_of, name, n_shuffles):
    plan = plan_of(name)
    assert list(get_large_table_operators(plan)).count("Exchange") == n_shuffles
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "name, fold",
    [("order_headers", "partial_min_by"), ("order_items", "partial_max_by")],
)
def test_partial_aggregation_runs_before_shuffle(plan_of, name, fold):
    assert fold in plan_of(name).partition("Exchange hashpartitioning")[2]


def test_scans_prune_unused_columns(plan_of):
    assert "ReadSchema: struct<line_id:bigint,country:string,state:string>" in plan_of(
        "resolve_geography"
    )
    assert "ReadSchema: struct<purchase_order_number:string>" in plan_of(
        "duplicate_orders"
    )
    assert "address_2" not in plan_of("order_items")


def test_filters_are_pushed_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThan\(quantity,0\)",
        plan_of("top_skus_per_partner"),
    )
