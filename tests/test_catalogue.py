"""Checks that apply to every query in the catalogue."""

import pytest

from quayside import cli
from quayside.queries.catalogue import all_queries
from tests.odd_tables import write_tables
from tests.support import running_ahead


@pytest.fixture(scope="module")
def run_on_empty_tables(spark, tmp_path_factory):
    with running_ahead(
        spark, write_tables(tmp_path_factory.mktemp("empty")), all_queries()
    ) as run_query:
        yield run_query


@pytest.mark.parametrize("name", all_queries())
def test_query_handles_empty_tables_and_avoids_slow_operators(
    run_on_empty_tables, capsys, name
):
    result_df, rows = run_on_empty_tables(name)
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
    assert rows == (
        [("all", None, None, 0, 0, 0)] if name == "destination_rollup" else []
    )


def test_cli_lists_and_runs_queries(spark, odd_dir, tmp_path, capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )

    cli.main(["query", "partner_config", odd_dir, "--save", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == 5
