"""Check a small import against hand-computed results, including import options and failure recovery.

All people, addresses and phone numbers are fictional.
"""

import json
import os
from datetime import date, datetime

import pytest
from pyspark import TaskContext

from quayside import cli
from quayside.config import Config
from quayside.operators.orders import BY_PARTNER_AND_NUMBER
from quayside.operators.rules import ItemRule, Rule
from quayside.plans.import_run import (
    ImportOptions,
    ImportRun,
    import_landing_folder,
    import_uploads,
    read_records,
)
from quayside.plans.recovery import Interrupted, FaultInjectingStore
from quayside.plans.schedule import import_by_day
from quayside.queries import files as file_queries
from quayside.queries import imports
from quayside.schemas import ORDER_NUMBER, SCHEMAS
from quayside.sinks.file_archive import archive_files
from quayside.sinks.parquet_store import ParquetStore
from quayside.sources.landing import read_uploads_from_table
from tests.odd_tables import CONFIG, write_tables
from tests.support import assert_same_rows, collect_rows

RUN_TIME = datetime(2024, 2, 1)
WIDE_CSV = """PO,Date,First,Last,Addr 1,Addr 2,City,Country,State,Zip,Phone,SKU,Qty
A1,2024-01-05 10:00:00,ann,o'neil,1 Main St,Apt 2,AUSTIN,usa,texas,73301-0001,(512) 555-0100,AB-1,2
A1,2024-01-05 10:00:00,other,name,9 Elm St,,Dallas,US,TX,75001,,AB-1,5
A1,2024-01-05 10:00:00,ann,o'neil,1 Main St,Apt 2,AUSTIN,US,TX,73301,,CD 2,1
,,,,,,,,,,,,
A2,,kai,lee,2 Palm Rd,,Hilo,U.S.,hi,96720,,EF/3,1
A3,,bo,ray,3 Oak Ave,,Austin,US,TX,73301,,GH_4,1
A4,,,ray,3 Oak Ave,,123,US,TX,73301,,AB-1,1
""".encode()
NARROW_HEADER = "OrderNo,Item,Units,Name,Street,Town,Region,Postal,Nation\n"
NARROW_CSV = f"""{NARROW_HEADER}B1,AB-1,3,josé,4 Pine Ln,Holtsville,NY,501,US
B2,AB-1,1,eve,5 Snow Way,Juneau,Alaska,99801,USA
B3,AB-1,,max,6 Hill Ct,Austin,TX,73301,US
B4,AB-1,404177305511,max,6 Hill Ct,Austin,TX,73301,US
""".encode("latin-1")
FILES = {
    "acme/orders/a1.csv": (WIDE_CSV, None),
    "birch/orders/b1.csv": (NARROW_CSV, None),
    "birch/orders/a1.csv": (NARROW_CSV, "File is a duplicate"),
    "acme/orders/zero.txt": (b"", "File is empty"),
    "acme/orders/upper.CSV": (WIDE_CSV, "File is not a csv"),
    "acme/orders/swapped.csv": (
        WIDE_CSV.replace(b"PO,Date", b"Date,PO"),
        "File does not follow template",
    ),
    "acme/orders/blank.csv": (b"\n", "There was an error checking the template"),
    "acme/orders/header.csv": (
        WIDE_CSV.splitlines()[0],
        "Column purchase_order_number is empty",
    ),
}
STORED_ITEMS = [
    ("A1", "AB-1", 5),
    ("A1", "CD2", 1),
    ("A2", "EF/3", 1),
    ("B1", "AB-1", 3),
]


@pytest.fixture(scope="module")
def config(spark, odd_dir):
    return Config.from_folder(spark, odd_dir, reuse=True)


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    root = tmp_path_factory.mktemp("landing")
    for offset_seconds, (path, (content, _)) in enumerate(FILES.items()):
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
        os.utime(root / path, (0, RUN_TIME.timestamp() + offset_seconds + 0.123456))
    return root


@pytest.fixture(scope="module")
def imported(spark, config, landing, tmp_path_factory):
    return import_landing_folder(
        spark,
        str(landing),
        str(tmp_path_factory.mktemp("store")),
        RUN_TIME,
        "first",
        config,
    )


def make_landing_df(spark, files, at=datetime(2024, 1, 31)):
    return spark.createDataFrame(
        [(path, at, content) for path, content in files.items()],
        SCHEMAS["landing_files"],
    )


def make_narrow_csv(*lines):
    return (NARROW_HEADER + "\n".join(lines)).encode()


def read_stored_items(store):
    items_df = store.read("purchase_order_items").withColumnRenamed(
        "purchase_order_id", "id"
    )
    return collect_rows(
        store.read("purchase_orders").join(items_df, "id", "full"),
        ORDER_NUMBER,
        "sku",
        "quantity",
    )


def test_stores_cleansed_orders_and_items(imported):
    default_date = str(RUN_TIME)
    source_date = "2024-01-05 10:00:00"
    assert_same_rows(
        collect_rows(imported.read("purchase_orders").drop("id", "batch_id")),
        [
            (
                "A1",
                source_date,
                RUN_TIME,
                "Ann",
                "O'Neil",
                "1 Main St Apt 2",
                "Austin",
                1,
                "73301",
                1,
                "5125550100",
                1,
            ),
            (
                "A2",
                default_date,
                RUN_TIME,
                "Kai",
                "Lee",
                "2 Palm Rd",
                "Hilo",
                3,
                "96720",
                1,
                "",
                3,
            ),
            (
                "B1",
                default_date,
                RUN_TIME,
                "José",
                "",
                "4 Pine Ln",
                "Holtsville",
                2,
                "00501",
                1,
                "",
                2,
            ),
        ],
    )
    assert_same_rows(read_stored_items(imported), STORED_ITEMS)


def test_rejected_and_quarantined_records_have_reasons(imported):
    assert_same_rows(
        collect_rows(
            imported.read("rejected_lines"),
            "partner_name",
            "row_no",
            "reason",
            "missing_columns",
            "city",
        ),
        [
            ("Acme", 6, "Sku has invalid characters", "", "Austin"),
            ("Acme", 7, "Missing required columns", "customer_first_name,city", "123"),
            ("Birch", 3, "Missing required columns", "quantity", "Austin"),
        ],
    )
    assert_same_rows(
        collect_rows(
            imported.read("quarantined_orders"), ORDER_NUMBER, "reason", "quantity"
        ),
        [
            ("B2", "No account ships to this state", 1),
            ("B4", "Quantity is out of range", 404177305511),
        ],
    )
    assert_same_rows(
        collect_rows(imported.read("alerts"), "subject", "alert_key"),
        [("Orders Unable to Ship", "B2"), ("Error Storing Orders", "B4")],
    )


def test_ledger_records_all_order_numbers_from_valid_files(imported):
    items_df = imported.read("file_items").withColumnRenamed(
        "purchase_order_file_id", "id"
    )
    counts_df = (
        imported.read("file_ledger")
        .join(items_df, "id")
        .groupBy("file_name", "partner_id", "loaded_at")
        .count()
    )
    assert_same_rows(
        collect_rows(counts_df),
        [("a1.csv", 1, RUN_TIME, 6), ("b1.csv", 2, RUN_TIME, 4)],
    )


def test_every_file_is_archived_and_left_unchanged(imported, landing, tmp_path):
    dispositions_df = imported.read("dispositions")
    assert dict(collect_rows(dispositions_df, "source_path", "reason")) == {
        path: reason for path, (_, reason) in FILES.items()
    }

    archive_files(dispositions_df, str(landing), str(tmp_path / "logs"))
    for path, (content, reason) in FILES.items():
        archived = (
            tmp_path
            / "logs"
            / ("error_logs" if reason else "order_logs")
            / path.replace("/orders/", "/")
        )
        assert archived.read_bytes() == (landing / path).read_bytes() == content


def test_same_size_reupload_overwrites_archived_file(spark, tmp_path):
    paths_df = spark.createDataFrame(
        [("a.csv", "order_logs/a.csv")], "source_path string, destination_path string"
    )
    for content in (b"old", b"new"):
        (tmp_path / "a.csv").write_bytes(content)
        archive_files(paths_df, str(tmp_path), str(tmp_path / "logs"))
    assert [path.read_bytes() for path in tmp_path.glob("logs/order_logs/*")] == [
        b"new"
    ]


def test_file_with_256_byte_name_is_listed_imported_and_archived(spark, tmp_path):
    name = "注" * 84 + ".csv"
    path = f"birch/orders/{name}"
    content = make_narrow_csv("N1,X,1,a,b,c,TX,1,US")
    input_dir = write_tables(
        tmp_path, **CONFIG, landing_files=[(path, RUN_TIME, content)]
    )
    assert collect_rows(
        file_queries.scan_landing_files(spark, input_dir), "file_path"
    ) == [(path,)]

    store = ParquetStore(spark, str(tmp_path / "store"))
    assert collect_rows(
        imports.import_orders(spark, input_dir, store.folder.path), ORDER_NUMBER
    ) == [("N1",)]
    assert collect_rows(store.read("dispositions"), "destination_path") == [
        (f"order_logs/birch/{name}",)
    ]

    file_queries.archive_landed_files(spark, input_dir, str(tmp_path / "logs"))
    (archived,) = tmp_path.glob("logs/order_logs/birch/*")
    assert (
        archived.read_bytes() == content
        and (tmp_path / "logs/_names" / archived.name).read_bytes() == name.encode()
    )


def test_chunked_reads_match_whole_file_import(spark, config, tmp_path):
    files_df = make_landing_df(
        spark, {path: content for path, (content, _) in FILES.items()}
    )
    store = ParquetStore(spark, str(tmp_path))
    import_uploads(
        read_uploads_from_table(files_df, piece_bytes=40), config, store, RUN_TIME, "a"
    )
    assert len(NARROW_CSV) < 8 * 40 < len(WIDE_CSV)
    assert_same_rows(read_stored_items(store), STORED_ITEMS)
    assert_same_rows(
        collect_rows(store.read("dispositions"), "reason"),
        [(reason,) for _, reason in FILES.values()],
    )


def test_cli_import_skips_processed_files(imported, landing, odd_dir):
    cli.main(
        [
            "import",
            str(landing),
            "--config",
            odd_dir,
            "--output",
            imported.folder.path,
            "--batch-id",
            "second",
        ]
    )
    assert imported.read("dispositions").count() == len(FILES)
    assert_same_rows(read_stored_items(imported), STORED_ITEMS)


def test_watch_ingests_files_once_and_batch_import_processes_remainder(
    spark, landing, odd_dir, tmp_path
):
    store = ParquetStore(spark, str(tmp_path / "store"))
    path_args = [str(landing), "--config", odd_dir, "--output", store.folder.path]
    cli.main(["watch", *path_args, "--once"])
    assert_same_rows(read_stored_items(store), STORED_ITEMS)

    cli.main(
        [
            "import",
            *path_args,
            "--batch-id",
            "sweep",
            "--archive",
            str(tmp_path / "logs"),
        ]
    )
    assert_same_rows(read_stored_items(store), STORED_ITEMS)
    expected_dispositions = [(path, reason) for path, (_, reason) in FILES.items()]
    assert_same_rows(
        collect_rows(store.read("dispositions"), "source_path", "reason"),
        expected_dispositions,
    )
    assert list(tmp_path.glob("logs/*/*/*/*")) == [
        tmp_path / "logs/sweep/error_logs/acme/zero.txt"
    ]


def test_task_retries_do_not_change_results(spark, config, tmp_path):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("This task was lost.")

    files_df = make_landing_df(
        spark, {path: content for path, (content, _) in FILES.items()}
    ).coalesce(2)
    store = ParquetStore(spark, str(tmp_path))
    uploads = read_uploads_from_table(
        files_df.mapInArrow(fail_on_first_attempt, files_df.schema)
    )
    import_uploads(uploads, config, store, RUN_TIME, "a")
    assert_same_rows(read_stored_items(store), STORED_ITEMS)


def test_import_is_atomic_and_restart_is_idempotent(spark, config, tmp_path):
    uploads = read_uploads_from_table(
        make_landing_df(spark, {path: content for path, (content, _) in FILES.items()})
    )
    with pytest.raises(Interrupted):
        import_uploads(
            uploads,
            config,
            FaultInjectingStore(spark, str(tmp_path), "file_ledger"),
            RUN_TIME,
            "a",
        )
    store = ParquetStore(spark, str(tmp_path))
    assert list(tmp_path.glob("purchase_order_items/*/*/*.parquet"))
    assert read_stored_items(store) == [] and store.read("dispositions").isEmpty()

    for batch_id in ("a", "a", "b"):
        import_uploads(uploads, config, store, RUN_TIME, batch_id)
        assert_same_rows(read_stored_items(store), STORED_ITEMS)
    rerun_reasons = dict(
        collect_rows(store.read("dispositions", ["b"]), "source_path", "reason")
    )
    assert rerun_reasons == {
        path: reason or "File is a duplicate" for path, (_, reason) in FILES.items()
    }


def test_daily_import_ingests_late_arriving_files_without_duplicates(
    spark, config, tmp_path
):
    store = ParquetStore(spark, str(tmp_path))
    initial_df = make_landing_df(
        spark, {"birch/orders/1.csv": make_narrow_csv("N1,X,1,a,b,c,TX,1,US")}
    )
    late_df = make_landing_df(
        spark,
        {
            "birch/orders/2.csv": make_narrow_csv("N2,X,1,a,b,c,TX,1,US"),
            "twin/orders/1.csv": NARROW_CSV,
        },
    )
    future_df = make_landing_df(spark, {"birch/orders/3.csv": NARROW_CSV}, at=RUN_TIME)
    for files_df in (
        initial_df,
        initial_df,
        initial_df.union(late_df).union(future_df),
    ):
        import_by_day(files_df, config, store, until=date(2024, 1, 31))
    assert store.batches() == ["2024-01-31.1", "2024-01-31.2"]
    assert_same_rows(read_stored_items(store), [("N1", "X", 1), ("N2", "X", 1)])


def test_skip_known_numbers_deduplicates_against_stored_orders(spark, config, tmp_path):
    store = ParquetStore(spark, str(tmp_path))
    options = ImportOptions(skip_known_numbers=True)
    for name, numbers in {"a": ["N1"], "b": ["N1", "n1"]}.items():
        files = {
            f"birch/orders/{name}.csv": make_narrow_csv(
                *(f"{number},X,1,a,b,c,TX,1,US" for number in numbers)
            )
        }
        import_uploads(
            read_uploads_from_table(make_landing_df(spark, files)),
            config,
            store,
            RUN_TIME,
            name,
            options,
        )
    assert_same_rows(read_stored_items(store), [("N1", "X", 1), ("n1", "X", 1)])
    assert collect_rows(store.read("duplicate_orders"), ORDER_NUMBER, "reason") == [
        ("N1", "Order is already stored")
    ]


STRICT_RULES = (
    ItemRule("Too many", "quantity < 2"),
    Rule("No surname", "customer_last_name != ''"),
)
OPTION_CASES = {
    "default": (ImportOptions(), [(2, "SX-R", 2, "stored", None)]),
    "per partner": (
        ImportOptions(order_key=BY_PARTNER_AND_NUMBER, constraints=STRICT_RULES),
        [
            (2, "SX-R", 1, "quarantined", "No surname"),
            (9, "SX-R", 2, "quarantined", "Too many"),
        ],
    ),
    "multiword places and aliases": (
        ImportOptions(multiword_places=True, fold_sku_aliases=True),
        [(2, "X", 2, "unable", "No account ships to this state")],
    ),
    "no markers and no constraints": (
        ImportOptions(missing_markers=(), constraints=()),
        [(2, "SX-R", 2, "stored", None), (2, "NA", 3, "stored", None)],
    ),
    "file rule": (
        ImportOptions(file_rules=[Rule("Has rejects", "n_rejected = 0")]),
        [(2, "SX-R", 1, "stored", None)],
    ),
}


@pytest.mark.parametrize("case", OPTION_CASES)
def test_import_options_produce_expected_outcomes(spark, config, case):
    options, expected = OPTION_CASES[case]
    files = {
        "birch/orders/1.csv": make_narrow_csv(
            "N,SX-R,1,a,b,c,Puerto Rico,1,United States"
        ),
        "twin/orders/2.csv": make_narrow_csv(
            "N,SX-R,2,a,b,c,TX,1,US", "N,NA,3,a,b,c,TX,1,US"
        ),
    }
    records = read_records(
        read_uploads_from_table(make_landing_df(spark, files)), config, options
    )
    run = ImportRun(
        records,
        config,
        spark.createDataFrame([], SCHEMAS["file_ledger"]),
        RUN_TIME,
        options,
    )
    assert_same_rows(
        collect_rows(
            run.book.items, "partner_id", "sku", "quantity", "outcome", "reason"
        ),
        expected,
    )


# The default result, and the rows each option removes and adds on its own.
# Rows are (source partner ID, order number, SKU, quantity, state ID).
DEFAULT_RESULT = {
    (2, "BOTH", "X", 2, 1),
    (2, "NY", "X", 1, None),
    (2, "ALIAS", "X", 1, 1),
    (2, "ALIAS", "X-FBA", 5, 1),
    (2, "ALIAS", "SKU1", 7, 1),
    (2, "OLD", "X", 1, 1),
}
OPTION_EFFECTS = {
    "per_partner": (
        {(2, "BOTH", "X", 2, 1)},
        {(2, "BOTH", "X", 1, 1), (9, "BOTH", "X", 2, 1)},
    ),
    "multiword_places": ({(2, "NY", "X", 1, None)}, {(2, "NY", "X", 1, 2)}),
    "fold_sku_aliases": (
        {row for row in DEFAULT_RESULT if row[1] == "ALIAS"},
        {(2, "ALIAS", "X", 5, 1), (9, "LISTED", "Y", 3, 1)},
    ),
    "skip_known_numbers": ({(2, "OLD", "X", 1, 1)}, set()),
}


@pytest.mark.parametrize(
    "switched_on", [*zip(OPTION_EFFECTS), tuple(OPTION_EFFECTS)], ids="+".join
)
def test_import_query_options_have_independent_effects(spark, tmp_path, switched_on):
    def make_texas_lines(*items):
        return [f"{item},a,b,c,TX,1,US" for item in items]

    birch_lines = make_texas_lines(
        "BOTH,X,1", "ALIAS,X,1", "ALIAS,X-FBA,5", "ALIAS,SKU 1,7", "OLD,X,1"
    )
    files = [
        (
            "birch/orders/1.csv",
            RUN_TIME,
            make_narrow_csv(*birch_lines, "NY,X,1,a,b,c,New York,1,US"),
        ),
        (
            "twin/orders/2.csv",
            RUN_TIME,
            make_narrow_csv(*make_texas_lines("BOTH,X,2", "LISTED,Y-P,3")),
        ),
    ]
    tables = CONFIG | {"allowed_skus": [(9, "X"), (9, "SY-R")], "landing_files": files}
    input_dir = write_tables(
        tmp_path,
        **tables,
        purchase_orders=[(1, "OLD", None, RUN_TIME, *[None] * 8, 77)],
    )
    result_df = imports.import_orders_with_options(
        spark, input_dir, **{name: name in switched_on for name in OPTION_EFFECTS}
    )

    expected = set(DEFAULT_RESULT)
    for removed_rows, added_rows in map(OPTION_EFFECTS.get, switched_on):
        expected = expected - removed_rows | added_rows
    assert_same_rows(
        collect_rows(
            result_df, "source_partner_id", ORDER_NUMBER, "sku", "quantity", "state_id"
        ),
        expected,
    )
