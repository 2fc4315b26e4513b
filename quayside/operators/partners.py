"""Partner set-ups: who sends from which folder in which layout, and which accounts they ship under.

Small tables arrive here as one partition each. A merge join of those runs in place, where a broadcast is a job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from quayside.functions.text import without_spaces
from quayside.operators.headers import header_variants, build_header_mappings
from quayside.sources.landing import ORDERS_SUBFOLDER

# An account is international if its name holds this word, in any ASCII case.
INTERNATIONAL_NAME_PATTERN = "(?i)international"


def build_format_templates(format_details: DataFrame) -> DataFrame:
    """Each format's normalised header names in order (``template``), with the canonical columns' ``positions``."""
    names = format_details.select(
        "format_id",
        struct("header_order", "id").alias("place"),
        without_spaces("header_name").alias("name"),
    )
    variants = header_variants(format_details).hint("merge")
    return build_header_mappings(names, "format_id", variants).withColumnRenamed(
        "header", "template"
    )


def partner_folders(
    partners: DataFrame, partner_formats: DataFrame, format_details: DataFrame
) -> DataFrame:
    """One row per landing folder: its partner, that partner's newest order format, and its ``po_header``.

    A partner takes part once it has a folder, a purchase order header and an order format with headers. Where
    partners share a folder, the last by name, then format and id, owns it.
    """
    senders = partners.filter(
        "folder IS NOT NULL AND po_header_format_detail_id IS NOT NULL"
    ).withColumnsRenamed({"id": "partner_id", "name": "partner_name"})
    po_headers = format_details.select(
        col("id").alias("po_header_format_detail_id"),
        without_spaces("header_name").alias("po_header"),
    )
    set_ups = (
        senders.join(
            partner_formats.filter("format_type = 'order'").hint("merge"), "partner_id"
        )
        .join(build_format_templates(format_details), "format_id")
        .join(po_headers, "po_header_format_detail_id", "left")
    )
    owner = """max_by(
        struct(partner_id, partner_name, code, use_our_shipping_account, format_id, format_name, template, positions,
               po_header),
        (partner_name, format_id, partner_id)) AS owner"""
    return set_ups.groupBy("folder").agg(expr(owner)).select("folder", "owner.*")


def partner_accounts(partners: DataFrame) -> DataFrame:
    """One row per partner: ``partner_name``, ``is_international`` and its ``international_id``, if it has one.

    Among the partners that share a code, the oldest domestic account is paired with the newest international one.
    """
    accounts = partners.selectExpr(
        "id AS partner_id",
        "name AS partner_name",
        "code",
        f"name RLIKE '{INTERNATIONAL_NAME_PATTERN}' AS is_international",
    )
    pairs = (
        accounts.filter("code IS NOT NULL")
        .groupBy("code")
        .agg(
            expr("min(partner_id) FILTER (WHERE NOT is_international) AS partner_id"),
            expr("max(partner_id) FILTER (WHERE is_international) AS international_id"),
        )
    )
    return accounts.drop("code").join(
        pairs.drop("code").hint("merge"), "partner_id", "left"
    )


def is_in_orders_folder() -> Column:
    """Whether ``file_path`` is ``<folder>/orders/<name>``."""
    return col("file_path").rlike(rf"\A[^/]*/{ORDERS_SUBFOLDER}/[^/]+\z")


def with_partner_config(files: DataFrame, folders: DataFrame) -> DataFrame:
    """Keep the rows whose ``file_path`` is ``<configured folder>/orders/<name>``; add ``file_name`` and the set-up."""
    named = files.filter(is_in_orders_folder()).selectExpr(
        "*",
        "substring_index(file_path, '/', 1) AS folder",
        "substring_index(file_path, '/', -1) AS file_name",
    )
    return named.join(folders, "folder")


def with_partner_name(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Add the ``partner_name`` of each row's ``partner_id``; null for an unknown partner."""
    return rows.join(names, "partner_id", "left")
