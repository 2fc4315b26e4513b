"""Anomaly detection for holding incoming orders that deviate from their account's history.

An order has three kinds of features: its base SKUs, quantity magnitudes and destination. A feature's ``chance``
is a conformal p-value: the fraction of the account's past observations that were at least as rare. A new SKU is
therefore normal for an account that often sells new ones, but highly anomalous for one with a fixed catalogue.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, struct, when

from quayside.functions.items import base_sku
from quayside.scaling.scratch import materialize
from quayside.scaling.sizing import broadcast_if_small, repartition_if_small
from quayside.schemas import ORDER_NUMBER

FEATURE_KINDS = ("article", "quantity", "destination")
# Accounts with fewer observations of a feature kind fall back to the global profile.
MIN_HISTORY = 200
MAX_PROBABILITY = 0.005
_GLOBAL_SCOPE = "all"


def learn_habits(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the p-value (``chance``) per (profile, kind, trait) of stored orders. A null trait means unseen."""
    profile_expr = f"explode(array(string(partner_id), '{_GLOBAL_SCOPE}')) AS profile"
    observations = _extract_features(orders, repartition_if_small(items)).selectExpr(
        profile_expr, "kind", "trait"
    )
    counts = materialize(observations.groupBy("profile", "kind", "trait").count())
    unseen = (
        counts.select("profile", "kind")
        .distinct()
        .selectExpr("*", "string(NULL) AS trait", "0L AS count")
    )
    counts = counts.union(unseen)

    # The window runs over a profile's distinct counts: fewer than sqrt(2n) + 1 rows for n observations.
    profile_window = Window.partitionBy("profile", "kind")
    tail_window = profile_window.orderBy("count").rangeBetween(
        Window.unboundedPreceding, 1
    )
    p_values = (
        counts.groupBy("profile", "kind", "count")
        .agg(F.sum("count").alias("mass"))
        .withColumns(
            {
                "n_as_rare": F.sum("mass").over(tail_window),
                "n_seen": F.sum("mass").over(profile_window),
            }
        )
        .filter(f"n_seen >= {MIN_HISTORY}")
        .selectExpr(
            "profile", "kind", "count", "(n_as_rare + 1) / (n_seen + 1) AS chance"
        )
    )
    return materialize(
        counts.join(p_values, ["profile", "kind", "count"]).drop("count")
    )


def score_orders(
    orders: DataFrame,
    items: DataFrame,
    model: DataFrame,
    max_p_value: float = MAX_PROBABILITY,
) -> DataFrame:
    """Return each incoming order's minimum p-value per feature kind, ``is_held`` flag and hold ``reason``."""
    model = broadcast_if_small(model)
    unseen = model.filter("trait IS NULL").selectExpr(
        "profile", "kind", "chance AS unseen_chance"
    )
    features = (
        _extract_features(orders, items)
        .withColumn("profile", col("partner_id").cast("string"))
        .join(
            unseen.withColumnRenamed("unseen_chance", "own"),
            ["profile", "kind"],
            "left",
        )
        .withColumn("profile", expr(f"nvl2(own, profile, '{_GLOBAL_SCOPE}')"))
        .join(unseen, ["profile", "kind"], "left")
        .join(model, ["profile", "kind", "trait"], "left")
        .withColumn("chance", expr("coalesce(chance, unseen_chance, 1D)"))
    )
    top_anomaly = F.min(
        when(col("chance") <= max_p_value, struct("chance", "kind", "trait"))
    )
    scores = features.groupBy("id", ORDER_NUMBER, "partner_id").agg(
        *(
            expr(f"min(chance) FILTER (WHERE kind = '{kind}') AS {kind}_chance")
            for kind in FEATURE_KINDS
        ),
        top_anomaly.isNotNull().alias("is_held"),
        concat(
            lit("Unusual "), top_anomaly["kind"], lit(": "), top_anomaly["trait"]
        ).alias("reason"),
    )
    return scores.drop("id")


def _extract_features(orders: DataFrame, items: DataFrame) -> DataFrame:
    order_cols = ("id", ORDER_NUMBER, "partner_id")
    destination = "concat('country ', coalesce(string(country_id), '?'), ', state ', coalesce(string(state_id), '?'))"
    quantity_bucket = """CASE
        WHEN quantity <= 0 THEN 'zero or less'
        ELSE concat('at least ', bigint(power(4, floor(log2(quantity) / 2 + 1e-9)))) END"""
    order_items = items.withColumnRenamed("purchase_order_id", "id").join(
        orders.select(*order_cols), "id"
    )
    return (
        order_items.withColumn("article", coalesce(base_sku("sku"), "sku"))
        .selectExpr(
            *order_cols,
            f"stack(2, 'article', article, 'quantity', {quantity_bucket}) AS (kind, trait)",
        )
        .union(orders.selectExpr(*order_cols, "'destination'", destination))
    )
