"""Inference of canonical columns from their values alone, to suggest mappings for new or changed templates.

The model is multinomial naive Bayes over hashed features of each value: its shape, text, prefix and suffix.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, lower, regexp_replace, translate

from quayside.functions.csv_text import nullify_missing
from quayside.scaling.scratch import materialize
from quayside.schemas import CANONICAL_COLUMNS
from quayside.sources.csv_files import explode_records

OTHER = "other"
LABELS = (*CANONICAL_COLUMNS, OTHER)
N_FEATURES = 1 << 18
_FEATURE_EXPRS = (
    "text",
    "shape",
    "shape, length(text)",
    "right(text, 3)",
    "left(text, 2)",
)
_SMOOTHING = 0.05
_EXAMPLE_KEY = ("file_path", "position")


def extract_labelled_values(blocks: DataFrame) -> DataFrame:
    """Extract non-null cells from blocks matching their template: file_path, landed_at, position, value, ``actual``.

    ``actual`` is the canonical column that the position maps to, or the first alphabetically if there are several.
    """
    records = explode_records(blocks, col("layout_problem").isNull())
    cells = records.selectExpr(
        "file_path", "landed_at", "positions", "posexplode(cells) AS (index, cell)"
    )
    when_clauses = (
        f"WHEN positions[{CANONICAL_COLUMNS.index(name)}] THEN '{name}'"
        for name in sorted(CANONICAL_COLUMNS)
    )
    return (
        cells.withColumn("value", nullify_missing(col("cell")))
        .filter("value IS NOT NULL")
        .selectExpr(
            "file_path",
            "landed_at",
            "index + 1 AS position",
            "value",
            f"CASE index {' '.join(when_clauses)} ELSE '{OTHER}' END AS actual",
        )
    )


def train(values: DataFrame) -> DataFrame:
    """Compute the log-likelihood of each feature (``trait``) from (value, actual) rows, with one column per label."""
    pair_counts = _extract_features(values).groupBy("trait", "actual").count()
    counts = materialize(
        pair_counts.groupBy("trait")
        .pivot("actual", list(LABELS))
        .sum("count")
        .fillna(0)
    )
    smoothed = {label: f"({label} + {_SMOOTHING}D)" for label in LABELS}
    totals = counts.selectExpr(
        f"struct({', '.join(f'sum{count} AS {label}' for label, count in smoothed.items())})"
    )
    return counts.withColumn("totals", totals.scalar()).selectExpr(
        "trait",
        *(
            f"ln({count} / totals.{label}) AS {label}"
            for label, count in smoothed.items()
        ),
    )


def predict(values: DataFrame, model: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Return the ``predicted`` label per file and position from all its values, or 'other' if no feature is known."""
    # Safe to broadcast: the model has at most N_FEATURES rows.
    log_likelihoods = _extract_features(values).join(broadcast(model), "trait", "left")
    scores = ", ".join(
        f"struct(sum({label}) AS score, {index} AS index)"
        for index, label in enumerate(LABELS)
    )
    best_label = lit(list(LABELS))[F.expr(f"greatest({scores}).index")]
    return log_likelihoods.groupBy(*_EXAMPLE_KEY, *extra_group_cols).agg(
        best_label.alias("predicted")
    )


def _extract_features(values: DataFrame) -> DataFrame:
    text = lower("value")
    shape = translate(regexp_replace("value", r"\p{L}+", "a"), "012345678", "9" * 9)
    normalized = values.withColumns({"text": text, "shape": shape})
    hash_exprs = (
        f"pmod(hash({index}, {expr}), {N_FEATURES})"
        for index, expr in enumerate(_FEATURE_EXPRS, start=1)
    )
    return normalized.selectExpr(
        "*", f"explode(array({', '.join(hash_exprs)})) AS trait"
    )
