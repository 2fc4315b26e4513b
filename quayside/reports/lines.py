"""Data quality reports for staged lines: rejections, resubmissions and unresolved values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    date_diff,
    desc,
    explode,
    expr,
    lit,
    struct,
    when,
)

from quayside.config import Config
from quayside.functions.text import normalize_place_name
from quayside.functions.times import parse_order_date, seconds_between
from quayside.operators.geography import resolve_places
from quayside.operators.lines import filter_accepted, filter_rejected
from quayside.operators.partners import with_partner_name
from quayside.scaling.joins import semi_join
from quayside.scaling.ordered import with_preceding_aggregates, min_aggregate
from quayside.scaling.scratch import materialize
from quayside.schemas import CANONICAL_COLUMNS, ORDER_NUMBER

_LOSS_CONDITIONS = {
    "zip_invented": "coalesce(zip, '') = ''",
    "zip_cut": "length(rtrim(zip)) > 5 AND zip NOT RLIKE '^[0-9]{5}[ -]'",
    "city_letters_dropped": r"city RLIKE r'[\p{L}&&[^A-Za-z]]'",
    "phone_zeros_dropped": "phone RLIKE '^[^1-9]*0'",
    "phone_extension_joined": "phone RLIKE '[0-9][^0-9A-Za-z]*[A-Za-z][^0-9]*[0-9]'",
    "destination_dropped": "country_id IS NULL",
}


def summarize_rejects(
    validated_lines: DataFrame, partner_names: DataFrame
) -> DataFrame:
    """Count rejected lines by partner, reason and missing columns."""
    group_keys = ("partner_id", "reason", "missing_columns")
    counts = (
        filter_rejected(validated_lines)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("n_lines"),
            count_distinct("file_name").alias("n_files"),
            F.min("line_id").alias("first_line_id"),
        )
    )
    return with_partner_name(counts, partner_names).select(
        *group_keys, "partner_name", "n_lines", "n_files", "first_line_id"
    )


def find_resubmitted_lines(validated_lines: DataFrame) -> DataFrame:
    """Match each rejected line to the next accepted line with the same partner and order number.

    Rejected and accepted lines are unioned and scanned per order in reverse chronological order. A join would
    produce the Cartesian product of the rejected and accepted lines that share a placeholder order number.
    """
    order_key = ["partner_id", ORDER_NUMBER]
    lines = materialize(
        validated_lines.select(*order_key, "received_at", "line_id", "reason")
    )
    rejected = lines.filter("reason IS NOT NULL")
    candidates = semi_join(lines.filter("reason IS NULL"), rejected.select(*order_key))
    # Rejected lines sort first on timestamp ties, because a resubmission must be strictly later.
    timeline = with_preceding_aggregates(
        rejected.unionByName(candidates).distinct(),
        order_key,
        [desc("received_at"), col("reason").isNull(), "line_id"],
        follow_up=min_aggregate(
            expr("IF(reason IS NULL, struct(received_at, line_id), NULL)")
        ),
    )
    return timeline.filter("reason IS NOT NULL").select(
        "line_id",
        "partner_id",
        "reason",
        col("follow_up.line_id").alias("follow_up_line_id"),
        seconds_between(col("received_at"), col("follow_up.received_at")).alias(
            "wait_seconds"
        ),
    )


def find_unresolved_spellings(
    lines: DataFrame, config: Config, max_edits: int = 2
) -> DataFrame:
    """Find country and state spellings that resolve to no id, and suggest the closest name within ``max_edits``."""
    places = resolve_places(
        lines.groupBy("country", "state", "partner_id").count(), config.gazetteer
    )
    unresolved = (
        places.join(config.state_ids, ["country_id", "state_code"], "left_anti")
        .groupBy(
            expr("nvl2(country_id, 'state', 'country') AS kind"),
            expr("coalesce(country_code, '') AS country"),
            normalize_place_name(expr("nvl2(country_id, state, country)")).alias(
                "spelling"
            ),
        )
        .agg(
            F.sum("count").alias("n_lines"),
            count_distinct("partner_id").alias("n_partners"),
        )
    )
    distance_expr = f"struct(levenshtein(spelling, place.spelling, {max_edits}) AS edits, place.id, place.name)"
    nearest_expr = f"array_min(filter(transform(known, place -> {distance_expr}), place -> place.edits >= 0)).name"
    with_candidates = unresolved.join(
        config.derive(_get_candidate_place_names, "countries", "states"),
        ["kind", "country"],
        "left",
    )
    return with_candidates.withColumn("suggestion", expr(nearest_expr)).drop("known")


def profile_columns(lines: DataFrame) -> DataFrame:
    """Profile each partner's raw columns: missing, padded, non-ASCII and distinct value counts, and maximum length."""
    unpivoted = lines.selectExpr(
        "partner_id",
        f"posexplode(array({', '.join(CANONICAL_COLUMNS)})) AS (index, value)",
    )
    # Pre-aggregating by value spreads a skewed partner across all tasks and inspects each distinct value once.
    value_counts = unpivoted.groupBy(
        "partner_id", "index", expr("coalesce(value, '') AS value")
    ).count()
    column_name = lit(list(CANONICAL_COLUMNS))[col("index")].alias("column_name")
    return value_counts.groupBy("partner_id", column_name).agg(
        expr("sum(count) AS n_rows"),
        expr("sum(IF(value = '', count, 0)) AS n_missing"),
        expr(
            "sum(IF(startswith(value, ' ') OR endswith(value, ' '), count, 0)) AS n_padded"
        ),
        expr("sum(IF(octet_length(value) > length(value), count, 0)) AS n_non_ascii"),
        expr("count_if(value != '') AS n_distinct"),
        expr("max(length(value)) AS max_length"),
    )


def count_cleansing_losses(validated_lines: DataFrame) -> DataFrame:
    """Count accepted lines that lose delivery information during cleansing, by partner and loss type."""
    loss_types = array(
        *(when(expr(condition), name) for name, condition in _LOSS_CONDITIONS.items())
    )
    losses = filter_accepted(validated_lines).select(
        "partner_id", "line_id", explode(loss_types).alias("loss")
    )
    return (
        losses.filter("loss IS NOT NULL")
        .groupBy("partner_id", "loss")
        .agg(count("*").alias("n_lines"), F.min("line_id").alias("first_line_id"))
    )


def compute_intake_lag(lines: DataFrame) -> DataFrame:
    """Count each partner's lines, bucketed by the days between the order date and the received date."""
    lag_days = date_diff(
        col("received_at").cast("date"), parse_order_date(col("purchase_order_date"))
    )
    is_missing = expr("coalesce(purchase_order_date, '') = '' AS is_missing")
    bucket_expr = """CASE
        WHEN is_missing THEN 'missing'
        WHEN lag IS NULL THEN 'unreadable'
        WHEN lag < 0 THEN 'future'
        WHEN lag <= 1 THEN '0-1'
        WHEN lag <= 7 THEN '2-7'
        ELSE '8+' END AS bucket"""
    return (
        lines.groupBy("partner_id", is_missing, lag_days.alias("lag"))
        .count()
        .groupBy("partner_id", expr(bucket_expr))
        .agg(F.sum("count").alias("n_lines"), F.max("lag").alias("max_lag_days"))
    )


def _get_candidate_place_names(countries: DataFrame, states: DataFrame) -> DataFrame:
    """Collect candidate names for fuzzy matching: one list of countries, and one list of states per country."""
    country_codes = countries.selectExpr(
        "id AS country_id", "two_letter_code AS country"
    )
    places = countries.selectExpr(
        "'country' AS kind", "'' AS country", "id", "name"
    ).union(
        states.join(country_codes, "country_id").selectExpr(
            "'state' AS kind", "country", "id", "name"
        )
    )
    candidate = struct("id", "name", normalize_place_name("name").alias("spelling"))
    return places.groupBy("kind", "country").agg(collect_list(candidate).alias("known"))
