"""Route orders to a shipping account and flag those that cannot be shipped."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

SHIP = "ship"
INTERNATIONAL = "international"
UNABLE = "unable"


def excluded_states(states: DataFrame) -> DataFrame:
    """Return each distinct ``state_code`` that the standard shipping account doesn't serve, regardless of country."""
    return (
        states.filter("is_excluded")
        .selectExpr("code AS state_code", "is_excluded")
        .distinct()
    )


def route_orders(
    orders: DataFrame, excluded_state_codes: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Add ``route`` and ``account_id`` based on each order's ``partner_id`` and ``state_code``.

    Orders to an excluded state use the partner's international account, or are marked 'unable' if there is none.
    All other orders, including those to an unknown state, use the partner's own account.
    """
    route_expr = f"""CASE
        WHEN is_excluded IS NULL THEN '{SHIP}'
        WHEN international_id IS NOT NULL THEN '{INTERNATIONAL}'
        ELSE '{UNABLE}' END"""
    account_expr = "IF(is_excluded, coalesce(international_id, partner_id), partner_id)"
    return (
        orders.join(excluded_state_codes, "state_code", "left")
        .join(accounts.select("partner_id", "international_id"), "partner_id", "left")
        .withColumns({"route": expr(route_expr), "account_id": expr(account_expr)})
        .drop("is_excluded", "international_id")
    )
