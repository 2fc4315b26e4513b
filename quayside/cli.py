"""The command line: run an import, once or continuously, or one of the ready-made queries."""

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from quayside.config import Config
from quayside.operators.orders import BY_NUMBER, BY_PARTNER_AND_NUMBER
from quayside.plans.import_run import ImportOptions, import_pending_files
from quayside.queries.catalogue import all_queries
from quayside.reports.audits import count_stored_by_partner
from quayside.session import build_session
from quayside.sinks.database import DatabaseStore
from quayside.sinks.file_archive import archive_files
from quayside.sinks.jdbc import Connection
from quayside.sinks.parquet_store import ParquetStore
from quayside.sources.landing import stream_landing_folder
from quayside.streaming.files import import_files


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.run(arguments)


def _run_import(arguments: argparse.Namespace) -> None:
    if arguments.output and not arguments.config:
        raise SystemExit("--output needs --config.")
    spark = build_session()
    if arguments.output:
        store = ParquetStore(spark, arguments.output)
    else:
        store = DatabaseStore(
            spark, Connection(**json.loads(arguments.database.read_text()))
        )
    config = (
        Config.from_folder(spark, arguments.config)
        if arguments.config
        else store.config()
    )
    batch_id = arguments.batch_id or f"{arguments.run_time:%Y%m%dT%H%M%S}"

    import_pending_files(
        arguments.landing,
        config,
        store,
        arguments.run_time,
        batch_id,
        _build_import_options(arguments),
    )
    if arguments.archive:
        archive_files(
            store.read("dispositions", [batch_id]),
            arguments.landing,
            f"{arguments.archive}/{batch_id}",
        )
    counts = count_stored_by_partner(store, [batch_id]).drop("partner_id")
    counts.agg(*(zeroifnull(F.sum(name)).alias(name) for name in counts.columns)).show()


def _run_watch(arguments: argparse.Namespace) -> None:
    spark = build_session()
    files = stream_landing_folder(spark, arguments.landing)
    config = Config.from_folder(spark, arguments.config, reuse=True)
    writer = import_files(
        files,
        config,
        ParquetStore(spark, arguments.output),
        _build_import_options(arguments),
    )
    trigger = (
        {"availableNow": True}
        if arguments.once
        else {"processingTime": f"{arguments.every} seconds"}
    )
    writer.trigger(**trigger).start().awaitTermination()


def _run_query(arguments: argparse.Namespace) -> None:
    result = all_queries()[arguments.name](build_session(), arguments.data_dir)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show()


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:<31}{inspect.getdoc(query).splitlines()[0].replace('`', '')}")


def _build_import_options(arguments: argparse.Namespace) -> ImportOptions:
    return ImportOptions(
        order_key=BY_PARTNER_AND_NUMBER if arguments.per_partner else BY_NUMBER,
        multiword_places=arguments.multiword_places,
        fold_sku_aliases=arguments.fold_sku_aliases,
        use_allow_list=not arguments.no_allow_list,
        skip_known_numbers=arguments.skip_known_numbers,
    )


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "landing", help="the folder that holds <partner folder>/orders/<file>"
    )
    common.add_argument(
        "--per-partner",
        action="store_true",
        help="keep equal numbers of two partners apart",
    )
    common.add_argument(
        "--multiword-places",
        action="store_true",
        help="recognise place names of several words",
    )
    common.add_argument(
        "--fold-sku-aliases",
        action="store_true",
        help="store base articles for channel aliases",
    )
    common.add_argument(
        "--no-allow-list",
        action="store_true",
        help="let every partner sell every article",
    )
    common.add_argument(
        "--skip-known-numbers",
        action="store_true",
        help="hold back orders that are stored already",
    )

    parser = argparse.ArgumentParser(prog="quayside", description=__doc__)
    commands = parser.add_subparsers(required=True)

    import_cmd = commands.add_parser(
        "import",
        parents=[common],
        help="import the new files of a landing folder as one run",
    )
    import_cmd.set_defaults(run=_run_import)
    target = import_cmd.add_mutually_exclusive_group(required=True)
    target.add_argument("--output", help="the folder of the Parquet store")
    target.add_argument(
        "--database", type=Path, help="a JSON file with a JDBC url and its properties"
    )
    import_cmd.add_argument(
        "--config",
        help="the folder of the configuration tables; by default the database holds them",
    )
    import_cmd.add_argument(
        "--archive",
        help="copy the run's files to <this folder>/<batch id>/order_logs and error_logs",
    )
    import_cmd.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="by default, now",
    )
    import_cmd.add_argument(
        "--batch-id", help="the name of the run; by default its time"
    )

    watch_cmd = commands.add_parser(
        "watch",
        parents=[common],
        help="import each file of a landing folder as it arrives",
    )
    watch_cmd.set_defaults(run=_run_watch)
    watch_cmd.add_argument(
        "--output", required=True, help="the folder of the Parquet store"
    )
    watch_cmd.add_argument(
        "--config", required=True, help="the folder of the configuration tables"
    )
    watch_cmd.add_argument(
        "--every",
        type=int,
        default=60,
        metavar="SECONDS",
        help="how often to look for new files",
    )
    watch_cmd.add_argument(
        "--once",
        action="store_true",
        help="stop when the files that are there have been imported",
    )

    query_cmd = commands.add_parser(
        "query", help="run a ready-made query over a folder of tables"
    )
    query_cmd.set_defaults(run=_run_query)
    query_cmd.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="one of the names that 'list' prints",
    )
    query_cmd.add_argument("data_dir", help="the folder that holds <table>.parquet")
    query_cmd.add_argument(
        "--save",
        help="write the whole result to this new Parquet folder instead of showing its start",
    )

    commands.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_list_queries
    )
    return parser
