"""Inference of an order's state from its zip, city and country, backing off from specific to general features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, nullif, struct

from quayside.functions.text import normalize_place_name
from quayside.scaling.scratch import materialize
from quayside.scaling.sizing import broadcast_if_small

# Ordered from most to least specific. A feature set is skipped if any of its values is null.
_FEATURE_SETS = (
    ("zip", "country_id", "town"),
    ("zip", "country_id"),
    ("zip",),
    ("left(zip, 3)", "country_id"),
    ("town", "country_id"),
    ("left(zip, 2)", "country_id"),
    ("country_id",),
    ("'anywhere'",),
)
_ZIP_ONLY_INDEX = _FEATURE_SETS.index(("zip",))


def train(orders: DataFrame) -> DataFrame:
    """Find the most frequent state for each feature (``clue``) among orders with a known state.

    Features more specific than the zip have less support, so they require over two thirds of their orders,
    and at least two, to agree.
    """
    location_counts = (
        orders.filter("state_id IS NOT NULL")
        .groupBy(_location_key(), "state_id")
        .count()
    )
    counts = (
        _extract_features(location_counts)
        .groupBy("level", "clue", "state_id")
        .agg(F.sum("count").alias("count"))
    )
    top_states = counts.groupBy("level", "clue").agg(
        expr("min_by(state_id, (-count, state_id)) AS predicted_state_id"),
        expr("max(count) >= 2 AND 3 * max(count) > 2 * sum(count) AS is_clear"),
    )
    return top_states.filter(f"level >= {_ZIP_ONLY_INDEX} OR is_clear").drop("is_clear")


def predict(orders: DataFrame, model: DataFrame) -> DataFrame:
    """Return each order's id, stored ``state_id`` and the state predicted by its most specific known feature."""
    order_locations = orders.select("id", "state_id", _location_key())
    matches = _extract_features(order_locations.select("place").distinct()).join(
        model, ["level", "clue"]
    )
    predictions = matches.groupBy("place").agg(
        expr("min_by(predicted_state_id, level) AS predicted_state_id")
    )
    return order_locations.join(
        broadcast_if_small(materialize(predictions)), "place", "left"
    ).drop("place")


def _location_key() -> Column:
    """Build a struct of the model's inputs, used to first reduce orders to far fewer distinct locations."""
    return struct("zip", "city", "country_id").alias("place")


def _extract_features(locations: DataFrame) -> DataFrame:
    def hash_expr(parts: tuple[str, ...]) -> str:
        return f"IF({' OR '.join(f'{part} IS NULL' for part in parts)}, NULL, xxhash64({', '.join(parts)}))"

    normalized = locations.select("*", "place.*").withColumn(
        "town", nullif(normalize_place_name("city"), lit(""))
    )
    features = normalized.selectExpr(
        "*",
        f"posexplode(array({', '.join(map(hash_expr, _FEATURE_SETS))})) AS (level, clue)",
    )
    return features.filter("clue IS NOT NULL")
