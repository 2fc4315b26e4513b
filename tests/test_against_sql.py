"""Check that every query with a SQL equivalent returns exactly the same result as that SQL."""

import pytest

from quayside.queries import stored
from quayside.queries.catalogue import all_queries
from quayside.queries.statements import has_statement, load_statement
from tests.support import (
    assert_same_rows,
    load_table,
    collect_rows,
    run_sql,
    running_ahead,
)

QUERIES_WITH_SQL = [name for name in all_queries() if has_statement(name)]


@pytest.fixture(scope="module")
def run(spark, data_dir):
    with running_ahead(spark, data_dir, QUERIES_WITH_SQL) as run_query:
        yield run_query


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(run, data_dir, name):
    columns, expected = run_sql(data_dir, load_statement(name))
    result_df, rows = run(name)
    assert expected
    assert result_df.columns == columns
    assert_same_rows(rows, expected)


def test_appended_orders_get_new_unique_ids(spark, data_dir):
    rows = collect_rows(stored.sink_orders(spark, data_dir))
    assert_same_rows(
        [row[:-1] for row in rows],
        run_sql(data_dir, load_statement("storable_items"))[1],
    )

    order_numbers = {row[0] for row in rows}
    order_ids = {row[-1] for row in rows}
    assert (
        len({(row[0], row[-1]) for row in rows}) == len(order_numbers) == len(order_ids)
    )
    assert not order_ids & {
        None,
        *(order["id"] for order in load_table(data_dir, "purchase_orders")),
    }
