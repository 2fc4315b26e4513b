"""Line-level processing receipts for partners, and amendment previews of resubmitted orders for staff."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.items import decimal_sum
from quayside.operators.admission import QUARANTINED, STORED, OrderBatch
from quayside.plans.import_run import ImportRun
from quayside.plans.merges import find_amendment_targets
from quayside.scaling.joins import skew_safe_join
from quayside.scaling.scratch import materialize
from quayside.scaling.sizing import broadcast_if_small
from quayside.schemas import ORDER_NUMBER

# The columns in which a resubmitted order can differ from its stored version.
AMENDABLE_COLUMNS = (
    "customer_first_name",
    "customer_last_name",
    "address",
    "city",
    "state_id",
    "zip",
    "country_id",
    "phone",
)


def build_line_receipts(run: ImportRun) -> DataFrame:
    """Return the ``outcome`` of each line in a valid file, plus one row (``row_no`` 0) per rejected file.

    ``reason`` explains why a file or line was rejected or an order quarantined. ``account_id`` is the shipping
    account for lines that are 'stored', or 'overwritten' by a later line for the same item.
    """
    line_columns = ("file_path", "row_no", "partner_id", ORDER_NUMBER)
    item_key = [*run.order_key, "sku"]
    item_outcomes = (
        run.accepted_lines.groupBy(*item_key)
        .agg(F.max("line_order").alias("last_line"))
        .join(
            run.book.items.select(
                *item_key, "serial", "is_allowed", "outcome", "reason"
            ),
            item_key,
        )
        .join(run.book.orders.select("serial", "account_id"), "serial")
    )
    lines = run.accepted_lines.select(*line_columns, "sku", "line_order")
    accepted_lines = skew_safe_join(
        lines, materialize(item_outcomes), item_key, "line_order"
    ).selectExpr(
        *line_columns,
        f"""CASE
            WHEN NOT is_allowed THEN 'not_allowed'
            WHEN outcome = '{STORED}' AND line_order != last_line THEN 'overwritten'
            ELSE outcome END AS outcome""",
        f"IF(is_allowed AND outcome = '{QUARANTINED}', reason, NULL) AS reason",
        f"IF(is_allowed AND outcome = '{STORED}', account_id, NULL) AS account_id",
    )
    rejected_lines = run.rejected_lines().selectExpr(
        *line_columns, "'rejected'", "reason", "NULL"
    )
    rejected_files = run.files.filter("NOT is_valid")
    return accepted_lines.union(rejected_lines).union(
        rejected_files.selectExpr(
            "file_path", "0", "partner_id", "''", "'file_refused'", "reason", "NULL"
        )
    )


def preview_amendments(
    batch: OrderBatch, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return one row per change between a resubmitted order and the stored order it would amend, or a 'none' row.

    A 'field' comparison treats nulls as empty strings and ignores surrounding spaces. Items can be added, removed
    or change 'quantity'. The stored quantity is the sum of the order's rows for that SKU.
    """
    incoming = batch.order_rows(0).withColumnRenamed("id", "new_id")
    matched = materialize(
        incoming.join(find_amendment_targets(incoming, orders), "new_id")
    )
    id_mapping = broadcast_if_small(
        matched.selectExpr("new_id", "target.id AS stored_id")
    )

    field_exprs = map(
        "struct('{0}' AS name, string(target.{0}) AS old, string({0}) AS new)".format,
        AMENDABLE_COLUMNS,
    )
    fields = matched.selectExpr(
        "target.id AS stored_id",
        "'field' AS change",
        f"inline(array({', '.join(field_exprs)}))",
    )
    changed_fields = fields.filter("trim(coalesce(old, '')) != trim(coalesce(new, ''))")

    def sum_quantities(item_rows: DataFrame, id_column: str, alias: str) -> DataFrame:
        matched_items = item_rows.withColumnRenamed(
            "purchase_order_id", id_column
        ).join(id_mapping, id_column)
        return matched_items.groupBy("stored_id", "sku").agg(
            decimal_sum("quantity").cast("string").alias(alias)
        )

    changed_items = (
        sum_quantities(items, "stored_id", "old")
        .join(
            sum_quantities(batch.item_rows(0), "new_id", "new"),
            ["stored_id", "sku"],
            "full",
        )
        .filter("NOT old <=> new")
        .selectExpr(
            "stored_id",
            "nvl2(old, nvl2(new, 'quantity', 'item_removed'), 'item_added')",
            "sku",
            "old",
            "new",
        )
    )
    targets = matched.selectExpr("target.id AS stored_id", ORDER_NUMBER)
    return targets.join(
        changed_fields.union(changed_items), "stored_id", "left"
    ).selectExpr(
        "stored_id",
        "coalesce(change, 'none') AS change",
        "coalesce(name, '') AS name",
        ORDER_NUMBER,
        "old AS old_value",
        "new AS new_value",
    )
