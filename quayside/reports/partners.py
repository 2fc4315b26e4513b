"""Reports on the quality and regularity of partner feeds.

Windows here run over one row per partner or per partner and day, so a high-volume partner does not cause skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_diff,
    date_sub,
    expr,
    first,
    lead,
    rank,
    unix_date,
    zeroifnull,
)

from quayside.config import Config
from quayside.operators.orders import BY_NUMBER, get_first_lines
from quayside.operators.partners import with_partner_name
from quayside.operators.routing import INTERNATIONAL, SHIP, UNABLE, route_orders


def build_scorecard(
    validated_lines: DataFrame, order_lines: DataFrame, config: Config
) -> DataFrame:
    """Rank partners by line rejection rate, with their order counts per route."""
    feed_stats = validated_lines.groupBy("partner_id").agg(
        count_distinct("file_name").alias("n_files"),
        count("*").alias("n_lines"),
        count("reason").alias("n_rejected"),
    )
    ranked = feed_stats.withColumn(
        "reject_rate", expr("n_rejected / n_lines")
    ).withColumn("quality_rank", rank().over(Window.orderBy("reject_rate")))
    orders = get_first_lines(order_lines, BY_NUMBER, ("partner_id", "state_code"))
    route_counts = (
        route_orders(orders, config.excluded_states, config.accounts)
        .groupBy("partner_id")
        .agg(
            *(
                expr(f"count_if(route = '{route}') AS n_{route}")
                for route in (SHIP, INTERNATIONAL, UNABLE)
            )
        )
    )
    metrics = ranked.join(route_counts, "partner_id", "left").fillna(0)
    return with_partner_name(metrics, config.partner_names).select(
        "partner_id", "partner_name", *metrics.columns[1:]
    )


def find_feed_gaps(ledger: DataFrame, min_days: int = 3) -> DataFrame:
    """Find gaps of at least ``min_days`` with no file from a partner. Open gaps extend to the ledger's last day."""
    active_days = ledger.selectExpr(
        "partner_id", "CAST(loaded_at AS date) AS day"
    ).distinct()
    next_day = lead("day").over(Window.partitionBy("partner_id").orderBy("day"))
    last_day = ledger.agg(F.max("loaded_at").cast("date")).scalar()
    gap_end = coalesce(date_sub("next_day", 1), last_day)
    gaps = active_days.withColumn("next_day", next_day).withColumn("gap_end", gap_end)
    return gaps.selectExpr(
        "partner_id",
        "date_add(day, 1) AS gap_start",
        "gap_end",
        "datediff(gap_end, `day`) AS n_days",
        "next_day IS NULL AS is_open",
    ).filter(col("n_days") >= min_days)


def find_volume_spikes(
    orders: DataFrame, lookback_days: int = 28, factor: int = 4, min_orders: int = 10
) -> DataFrame:
    """Find days when a partner's order count exceeds ``factor`` times its daily mean over the prior ``lookback_days``."""
    day = col("date_added").cast("date").alias("day")
    daily = orders.groupBy("partner_id", day).agg(count("*").alias("n_orders"))
    partner_window = Window.partitionBy("partner_id").orderBy(unix_date("day"))
    with_baseline = daily.withColumns(
        {
            "prior_orders": zeroifnull(
                F.sum("n_orders").over(partner_window.rangeBetween(-lookback_days, -1))
            ),
            "days_known": date_diff("day", first("day").over(partner_window)),
        }
    )
    is_spike = f"days_known >= {lookback_days} AND n_orders >= {min_orders} AND n_orders * {lookback_days} > prior_orders * {factor}"
    return with_baseline.filter(is_spike).drop("days_known")
