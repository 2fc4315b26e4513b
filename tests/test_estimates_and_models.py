"""Check that estimates stay within their error bounds and models beat simple baselines on held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col

from quayside.learning import demand, states, unusual_orders
from quayside.queries import analytics, learning
from quayside.queries.dataset import Dataset
from quayside.queries.statements import load_statement
from quayside.reports.demand import aggregate_sales
from quayside.schemas import ORDER_NUMBER, SCHEMAS
from tests.support import assert_same_rows, load_table, collect_rows, run_sql

_SALES_JOIN = "purchase_orders JOIN purchase_order_items ON id = purchase_order_id"


def test_approx_partner_reach_is_within_error_bounds(spark, data_dir):
    exact_sql = """SELECT partner_id, coalesce(month, 'all'), count(*), count(DISTINCT address || chr(0) || zip)
        FROM (SELECT *, strftime(date_added, '%Y-%m') AS month FROM purchase_orders)
        GROUP BY partner_id, ROLLUP (month)"""
    exact_counts = {row[:3]: row[3] for row in run_sql(data_dir, exact_sql)[1]}
    estimates = collect_rows(analytics.approx_partner_reach(spark, data_dir))
    assert_same_rows([row[:3] for row in estimates], exact_counts)
    assert all(
        abs(row[3] - exact_counts[row[:3]]) <= max(2, 0.03 * exact_counts[row[:3]])
        for row in estimates
    )


def test_approx_order_size_quantiles_are_within_rank_error(spark, data_dir):
    exact_sql = f"""SELECT partner_id, list(units ORDER BY units)
        FROM (SELECT partner_id, sum(quantity) AS units FROM {_SALES_JOIN} GROUP BY partner_id, id) GROUP BY 1"""
    sizes = dict(run_sql(data_dir, exact_sql)[1])
    estimates = collect_rows(analytics.approx_order_size_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in estimates],
        [(p, q, len(sizes[p])) for p in sizes for q in (50, 90, 99)],
    )
    for partner_id, percentile, n, units in estimates:
        min_rank = bisect_left(sizes[partner_id], units) + 1
        max_rank = bisect_right(sizes[partner_id], units)
        tolerance = 0.001 * n + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= n * percentile / 100 <= max_rank + tolerance
        )


def test_approx_frequent_skus_are_within_error_bounds(spark, data_dir):
    skus = (
        (line["sku"] or "").replace(" ", "")
        for line in load_table(data_dir, "order_lines")
    )
    counts = Counter(filter(None, skus))
    n = counts.total()
    estimates = dict(collect_rows(analytics.approx_frequent_skus(spark, data_dir)))
    assert {sku for sku in counts if counts[sku] >= 0.005 * n} <= estimates.keys()
    assert all(
        counts[sku] >= 0.004 * n and abs(counts[sku] - approx) <= 0.0005 * n
        for sku, approx in estimates.items()
    )


def test_state_model_beats_zip_only_baseline(spark, sample_dir):
    baseline_sql = """WITH past AS (FROM purchase_orders WHERE date_added < '2023-11-01' AND state_id IS NOT NULL)
        SELECT id, state_id, coalesce(guess, (SELECT mode(state_id) FROM past))
        FROM purchase_orders ANTI JOIN past USING (id)
        LEFT JOIN (SELECT zip, mode(state_id) AS guess FROM past GROUP BY 1) USING (zip)"""
    baseline = run_sql(sample_dir, baseline_sql)[1]
    predictions = collect_rows(learning.learn_missing_state(spark, sample_dir))
    assert_same_rows([row[:2] for row in predictions], [row[:2] for row in baseline])
    assert all(predicted is not None for *_, predicted in predictions)

    def accuracy(rows):
        return sum(state == predicted for _, state, predicted in rows) / sum(
            state is not None for _, state, _ in rows
        )

    assert accuracy(predictions) > max(accuracy(baseline), 0.9)


def test_state_predictions_are_null_without_labeled_data(spark, odd_dir):
    orders_df = Dataset(spark, odd_dir)["purchase_orders"]
    predictions_df = states.predict(
        orders_df, states.train(orders_df.filter("state_id IS NULL"))
    )
    assert (
        collect_rows(predictions_df, "predicted_state_id")
        == [(None,)] * orders_df.count()
    )


def test_forecast_beats_naive_last_week_baseline(spark, sample_dir):
    weekly_sales_sql = f"""SELECT sku, date_trunc('week', date_added)::DATE, sum(quantity)
        FROM {_SALES_JOIN} WHERE quantity > 0 AND sku <> '' GROUP BY 1, 2"""
    units = Counter(
        {row[:2]: row[2] for row in run_sql(sample_dir, weekly_sales_sql)[1]}
    )
    weeks = [date(2023, 12, day) for day in (4, 11, 18, 25)]
    known_skus = {sku for sku, week in units if week < weeks[0]}
    rows = collect_rows(learning.forecast_sku_demand(spark, sample_dir))
    assert_same_rows(
        [row[:3] for row in rows],
        [(sku, week, units[sku, week]) for sku in known_skus for week in weeks],
    )

    naive_error = sum(
        abs(actual - units[sku, date(2023, 11, 27)]) for sku, _, actual, _ in rows
    )
    assert (
        sum(abs(actual - forecast) for *_, actual, forecast in rows) < 0.9 * naive_error
    )
    avg_units = (
        sum(n for (_, week), n in units.items() if date(2023, 10, 9) <= week < weeks[0])
        / 8
    )
    assert (
        min(row[3] for row in rows) >= 0
        and 0.89 * avg_units < sum(row[3] for row in rows) / 4 <= 1.001 * avg_units
    )


@pytest.mark.parametrize("last_week_with_sales, coverage", [(-1, 1.0), (-6, 0.6)])
def test_coverage_is_reduced_only_if_full_coverage_backtests_worse(
    spark, last_week_with_sales, coverage
):
    rows = [
        (f"K{n}", week, 1, 1, 0.0)
        for week in range(-40, last_week_with_sales + 1)
        for n in range(week % 3, 9, 3)
    ]
    weekly_sales_df = spark.createDataFrame(
        rows, "sku string, week int, units long, n_orders long, log_units double"
    )
    assert demand.choose_coverage(weekly_sales_df, n_weeks=4) == coverage


def test_forecast_does_not_leak_future_orders(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    cutoff = date(2023, 3, 13)
    sales_df = aggregate_sales(
        dataset["purchase_orders"], dataset["purchase_order_items"]
    )
    history_df = sales_df.filter(col("date_added").cast("date") < cutoff)
    assert_same_rows(
        *(
            collect_rows(demand.backtest(df, cutoff).drop("actual_units"))
            for df in (sales_df, history_df)
        )
    )


def test_injected_anomalies_are_held(spark):
    def make_order_dfs(rows):
        orders = [
            (n, f"N{n}", partner, 1, state)
            for n, (partner, state, _, _) in enumerate(rows)
        ]
        items = [(n, sku, quantity) for n, (_, _, sku, quantity) in enumerate(rows)]
        schema = f"id bigint, {ORDER_NUMBER} string, partner_id bigint, country_id bigint, state_id bigint"
        return spark.createDataFrame(orders, schema), spark.createDataFrame(
            items, SCHEMAS["purchase_order_items"]
        )

    fixed_catalogue_rows = [(1, n % 3, f"K{n % 5}", 1 + n % 2) for n in range(600)]
    wholesaler_rows = [(2, n % 3, f"ONE{n}", 500) for n in range(600)]
    cases = {
        (1, 0, "K1-FBA", 2): None,
        (1, 0, "NEW", 1): "Unusual article: NEW",
        (1, 0, "K1", 500): "Unusual quantity: at least 256",
        (1, None, "K1", 1): "Unusual destination: country 1, state ?",
        (2, 0, "NEW", 500): None,
        (3, 0, "K1", 1): None,
        (3, 0, "K1", -1): "Unusual quantity: zero or less",
    }
    partner_profiles = unusual_orders.learn_habits(
        *make_order_dfs(fixed_catalogue_rows + wholesaler_rows)
    )
    scores_df = unusual_orders.score_orders(
        *make_order_dfs(list(cases)), partner_profiles
    ).orderBy(ORDER_NUMBER)
    assert collect_rows(scores_df, "is_held", "reason") == [
        (reason is not None, reason) for reason in cases.values()
    ]


def test_hold_rate_is_low_on_sample_orders(spark, sample_dir):
    scores = collect_rows(
        learning.flag_unusual_orders(spark, sample_dir), ORDER_NUMBER, "is_held"
    )
    storable_orders = run_sql(sample_dir, load_statement("storable_orders"))[1]
    assert sorted(number for number, _ in scores) == sorted(
        row[0] for row in storable_orders
    )
    assert 0 < sum(is_held for _, is_held in scores) < 0.03 * len(scores)
