"""Export rejected lines as CSV files that partners can correct and resubmit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif

from quayside.schemas import CANONICAL_COLUMNS, CANONICAL_SCHEMA

_METADATA_COLUMNS = ("line_id", "partner_id", "file_name", "row_no", "reason")
_SCHEMA = f"line_id bigint, file_name string, row_no bigint, reason string, {CANONICAL_SCHEMA}, partner_id bigint"

# RFC 4180 quoting, without whitespace trimming. An explicit lineSep preserves line endings inside quoted fields.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_rejects(rejected_lines: DataFrame, root: str) -> None:
    """Write deduplicated rejected lines to ``<root>/partner_id=<id>/``. Large partitions span multiple files."""
    lines = rejected_lines.select(
        *_METADATA_COLUMNS,
        *(nullif(name, lit("")).alias(name) for name in CANONICAL_COLUMNS),
    )
    by_partner = lines.distinct().hint("rebalance", "partner_id")
    by_partner.write.partitionBy("partner_id").options(**_CSV_OPTIONS).csv(root)


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Read the lines written by :func:`export_rejects`. Empty fields are read as null."""
    return (
        spark.read.schema(_SCHEMA)
        .options(multiLine=True, **_CSV_OPTIONS)
        .csv(root)
        .select(*_METADATA_COLUMNS, *CANONICAL_COLUMNS)
    )
