"""Test helpers for running queries and comparing their results as multisets of rows."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from quayside.queries.catalogue import all_queries


def collect_rows(df, *columns):
    """Collect a DataFrame as tuples, optionally selecting columns or SQL expressions first."""
    return [
        tuple(row) for row in (df.selectExpr(*columns) if columns else df).collect()
    ]


@contextmanager
def running_ahead(spark, folder, names, queries=None):
    """Yield a function that takes a query name and returns its DataFrame and collected rows.

    A query on small tables leaves most cores idle, so the queries in ``names`` are prefetched concurrently.
    Names are looked up in ``queries``, which defaults to the library's catalogue.
    """

    def run_query(name):
        df = (queries or all_queries())[name](spark, folder)
        return df, collect_rows(df)

    pool = ThreadPoolExecutor(4)
    futures = {name: pool.submit(run_query, name) for name in names}
    try:
        yield lambda name: (
            run_query(name)
            if name not in futures or futures[name].cancel()
            else futures[name].result()
        )
    finally:
        pool.shutdown(cancel_futures=True)


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, including duplicates. Floats are compared to nine significant digits."""
    actual, expected = (
        Counter(map(_normalize_row, rows)) for rows in (actual, expected)
    )
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} lacking: {missing[:3]}"


def run_sql(folder, sql):
    """Run SQL in DuckDB over the Parquet tables in a folder and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def load_table(folder, name):
    """Read a Parquet table as a list of dictionaries."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def find_components(groups):
    """Merge overlapping groups into connected components and map each member to its component's minimum."""
    components = {}
    for group in groups:
        merged = set(group).union(*(components.get(member, ()) for member in group))
        components.update(dict.fromkeys(merged, merged))
    return {member: min(component) for member, component in components.items()}


def _normalize_row(row):
    return tuple(f"{value:.9g}" if isinstance(value, float) else value for value in row)
