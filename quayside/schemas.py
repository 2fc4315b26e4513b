"""Canonical order line columns and schemas of the stored tables."""

ORDER_NUMBER = "purchase_order_number"

# The columns that partner-specific headers are mapped to.
CANONICAL_COLUMNS = (
    "purchase_order_number",
    "purchase_order_date",
    "customer_first_name",
    "customer_last_name",
    "address_1",
    "address_2",
    "city",
    "country",
    "state",
    "zip",
    "phone",
    "sku",
    "quantity",
)

# The columns required for shipping. Missing columns are reported in this order.
REQUIRED_COLUMNS = (
    "purchase_order_number",
    "customer_first_name",
    "address_1",
    "city",
    "country",
    "state",
    "zip",
    "sku",
    "quantity",
)

CANONICAL_SCHEMA = ", ".join(f"{name} string" for name in CANONICAL_COLUMNS)

# Reference data: partners, their file formats, shipping destinations and allowed SKUs.
CONFIG_SCHEMAS = {
    "partners": (
        "id bigint, name string, code string, use_our_shipping_account boolean, folder string, "
        "po_header_format_detail_id bigint"
    ),
    "partner_formats": "partner_id bigint, format_id bigint, format_name string, format_type string",
    "format_details": "id bigint, format_id bigint, header_name string, header_order int, normalized_name string",
    "countries": "id bigint, name string, two_letter_code string, three_letter_code string",
    "states": "id bigint, country_id bigint, code string, name string, is_excluded boolean",
    "allowed_skus": "partner_id bigint, sku string",
}

# Raw partner data and the tables loaded from it.
DATA_SCHEMAS = {
    "landing_files": "file_path string, landed_at timestamp_ntz, file_bytes binary",
    "order_lines": (
        "line_id bigint, partner_id bigint, file_name string, row_no bigint, received_at timestamp_ntz, "
        + CANONICAL_SCHEMA
    ),
    "purchase_orders": (
        "id bigint, purchase_order_number string, purchase_order_date string, date_added timestamp_ntz, "
        "customer_first_name string, customer_last_name string, address string, city string, state_id bigint, "
        "zip string, country_id bigint, phone string, partner_id bigint"
    ),
    "purchase_order_items": "purchase_order_id bigint, sku string, quantity bigint",
    "file_ledger": "id bigint, partner_id bigint, file_name string, loaded_at timestamp_ntz",
    # row_no is null for files that were recorded by another system.
    "file_items": "purchase_order_file_id bigint, purchase_order_number string, row_no bigint",
}

_HELD_ORDERS_SCHEMA = (
    "purchase_order_number string, partner_id bigint, account_id bigint, route string, outcome string, "
    "reason string, sku string, quantity bigint, purchase_order_date string, customer_first_name string, "
    "customer_last_name string, address string, city string, country_code string, country_id bigint, "
    "state_code string, state_id bigint, zip string, phone string, run_time string, file_path string"
)

# Records excluded by an import, with reasons. An order's file_path is set only when each file is a separate run.
AUDIT_SCHEMAS = {
    "dispositions": "source_path string, landed_at timestamp_ntz, destination_path string, reason string",
    "rejected_lines": (
        "partner_id bigint, partner_name string, file_path string, row_no bigint, reason string, "
        f"missing_columns string, {CANONICAL_SCHEMA}"
    ),
    "removed_items": (
        "purchase_order_number string, partner_id bigint, sku string, quantity bigint, reason string, file_path string"
    ),
    "quarantined_orders": _HELD_ORDERS_SCHEMA,
    "duplicate_orders": _HELD_ORDERS_SCHEMA,
    "alerts": "subject string, alert_key string, partner_id bigint, body string",
    "order_files": "id bigint, file_path string",
    "order_senders": "id bigint, source_partner_id bigint",
}

SCHEMAS = CONFIG_SCHEMAS | DATA_SCHEMAS | AUDIT_SCHEMAS
