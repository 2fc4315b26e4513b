"""Build a run's alerts and file archive dispositions.

Both are tables. Sending the alerts and moving the files is left to downstream consumers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from quayside.operators.admission import QUARANTINED
from quayside.operators.routing import UNABLE
from quayside.schemas import ORDER_NUMBER

# Alert subjects.
UNABLE_TO_SHIP = "Orders Unable to Ship"
ORDER_NOT_STORED = "Error Storing Orders"
FILE_NOT_RECORDED = "Error Uploading Files to Database"

# Archive folders for valid and rejected files.
ORDER_LOGS = "order_logs"
ERROR_LOGS = "error_logs"


def to_alerts(df: DataFrame, subject: Column, key: str) -> DataFrame:
    """Convert each row to an alert with ``subject``, ``alert_key``, ``partner_id`` and the full row as JSON in ``body``."""
    return df.select(
        subject.alias("subject"),
        col(key).cast("string").alias("alert_key"),
        "partner_id",
        expr("to_json(struct(*)) AS body"),
    )


def build_order_alerts(orders: DataFrame) -> DataFrame:
    """Build an alert for each order that cannot ship or was quarantined."""
    failed = orders.filter(col("outcome").isin(UNABLE, QUARANTINED)).drop("serial")
    return to_alerts(
        failed,
        when(col("outcome") == UNABLE, UNABLE_TO_SHIP).otherwise(ORDER_NOT_STORED),
        ORDER_NUMBER,
    )


def build_file_alerts(files: DataFrame) -> DataFrame:
    """Build an alert for each valid file with no values in its partner's purchase order column."""
    unrecorded = files.filter("is_valid AND n_recorded = 0").select(
        "file_path", "partner_id", "partner_name", "n_lines"
    )
    return to_alerts(unrecorded, lit(FILE_NOT_RECORDED), "file_path")


def build_dispositions(files: DataFrame) -> DataFrame:
    """Return the archive path and rejection reason, if any, for each file with a validation result."""
    return files.selectExpr(
        "file_path AS source_path",
        "landed_at",
        f"concat_ws('/', IF(is_valid, '{ORDER_LOGS}', '{ERROR_LOGS}'), folder, file_name) AS destination_path",
        "reason",
    )
