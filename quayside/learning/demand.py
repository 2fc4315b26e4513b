"""Weekly demand forecasting per SKU.

The forecast is top-down. Recent weeks set the total demand level, and each SKU's share is based on its exponentially
smoothed order count times its geometric mean order size, which is robust to a single bulk order. Most SKUs have
intermittent demand, so their median week is zero. Shrinking forecasts towards that median lowers the absolute error
but underestimates the total. Forecasts therefore cover the full demand level, unless validation on the most recent
weeks shows they would underperform a naive last-week baseline; in that case coverage is reduced until they don't.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    date_diff,
    explode,
    expr,
    floor,
    lit,
    ln,
    zeroifnull,
)

from quayside.scaling.scratch import materialize

HALF_LIFE_WEEKS = 8
LEVEL_WEEKS = 8
COVERAGES = (1.0, 0.9, 0.8, 0.7, 0.6)


def aggregate_weekly_sales(sales: DataFrame, first_week: date) -> DataFrame:
    """Aggregate ``units``, ``n_orders`` and ``log_units`` by SKU and week. Week 0 starts on Monday ``first_week``."""
    week = floor(date_diff(col("date_added").cast("date"), lit(first_week)) / 7).cast(
        "int"
    )
    return sales.groupBy("sku", week.alias("week")).agg(
        F.sum("units").alias("units"),
        count("*").alias("n_orders"),
        F.sum(ln("units")).alias("log_units"),
    )


def forecast(weekly_sales: DataFrame, coverages: Sequence[float] = (1.0,)) -> DataFrame:
    """Compute weekly ``forecast_units`` for each SKU sold before week 0, at each ``coverage`` of the demand level.

    Sales from week 0 onwards are ignored.
    """
    decay = 0.5 ** (1 / HALF_LIFE_WEEKS)
    history = weekly_sales.filter("week < 0").withColumn(
        "weight", (1 - decay) * F.pow(lit(decay), -1 - col("week"))
    )
    sku_stats = history.groupBy("sku").agg(
        expr("sum(weight * n_orders) * exp(sum(log_units) / sum(n_orders)) AS rate"),
        expr("sum(weight) AS chance"),
        expr(f"sum(IF(week >= -{LEVEL_WEEKS}, units, 0)) / {LEVEL_WEEKS} AS recent"),
    )
    # Demand not covered by the medians is allocated preferentially to the SKUs most likely to sell.
    sku_stats = materialize(
        sku_stats.selectExpr(
            "*",
            "rate * least(greatest(2 * chance - 0.8, 0), 1) AS median",
            "(rate - median) * sqrt(chance) AS reserve",
        )
    )
    totals = sku_stats.selectExpr(
        "struct(sum(recent) AS level, sum(rate) AS rate, sum(median) AS median, sum(reserve) AS reserve)"
    )
    residual_expr = "greatest(coverage * all.rate - all.median, 0) * coalesce(try_divide(reserve, all.reserve), 0)"
    units_expr = f"bround(coalesce(try_divide(all.level * (median + {residual_expr}), all.rate), 0), 6) AS forecast_units"
    candidates = sku_stats.withColumn("all", totals.scalar()).withColumn(
        "coverage", explode(lit(list(coverages)))
    )
    return candidates.selectExpr("sku", "coverage", units_expr)


def choose_coverage(weekly_sales: DataFrame, n_weeks: int) -> float:
    """Return the highest coverage whose absolute error is no worse than a naive last-week baseline.

    Validate on the last ``n_weeks`` before week 0, and fall back to the lowest coverage if none qualifies.
    """
    shifted_sales = weekly_sales.filter("week < 0").withColumn(
        "week", col("week") + n_weeks
    )
    actuals = array(
        *(expr(f"sum(IF(week = {week}, units, 0))") for week in range(-1, n_weeks))
    ).alias("sold")
    comparison = forecast(shifted_sales, COVERAGES).join(
        shifted_sales.groupBy("sku").agg(actuals), "sku"
    )

    def abs_error(prediction: str) -> str:
        return "sum({})".format(
            " + ".join(
                f"abs(double(sold[{week + 1}]) - {prediction})"
                for week in range(n_weeks)
            )
        )

    results = comparison.groupBy("coverage").agg(
        expr(f"{abs_error('forecast_units')} <= {abs_error('sold[0]')} AS wins")
    )
    return results.filter("wins").agg(F.max("coverage")).first()[0] or min(COVERAGES)


def backtest(sales: DataFrame, first_week: date, n_weeks: int = 4) -> DataFrame:
    """Forecast ``n_weeks`` starting on Monday ``first_week``, and join the actual units sold."""
    weekly_sales = materialize(aggregate_weekly_sales(sales, first_week))
    coverage = choose_coverage(weekly_sales, n_weeks)
    forecasts = forecast(weekly_sales, [coverage]).withColumn(
        "week", explode(lit(list(range(n_weeks))))
    )
    return forecasts.join(
        weekly_sales.filter("week >= 0"), ["sku", "week"], "left"
    ).select(
        "sku",
        date_add(lit(first_week), col("week") * 7).alias("week_start"),
        zeroifnull("units").alias("actual_units"),
        "forecast_units",
    )
