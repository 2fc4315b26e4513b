"""The queries over landed files agree with the brute-force import."""

import re
from collections import Counter, defaultdict
from datetime import datetime, time, timedelta
from itertools import zip_longest
from json import loads
from operator import itemgetter

import pytest

from quayside.operators.validation import DUPLICATE, OFF_TEMPLATE
from quayside.queries import files, imports, learning, streams
from quayside.queries.catalogue import all_queries
from quayside.queries.dataset import RUN_TIME
from quayside.schemas import CANONICAL_COLUMNS, ORDER_NUMBER
from tests.plain_model import ReferenceModel, csv_cells, read_csv
from tests.support import assert_same_rows, load_table, collect_rows, running_ahead


@pytest.fixture(scope="session")
def model(data_dir):
    return ReferenceModel(data_dir)


@pytest.fixture(scope="session")
def orders(model):
    return model.orders(model.valid_files, RUN_TIME)


@pytest.fixture(scope="session")
def stored(orders):
    return [order for order in orders if order["outcome"] == "stored"]


@pytest.fixture(scope="module")
def check(spark, data_dir):
    """Compare a query with expected rows, which are tuples or hold the query's columns by name."""

    def compare(query, expected):
        result, rows = run(query.__name__)
        expected = [
            itemgetter(*result.columns)(row) if isinstance(row, dict) else row
            for row in expected
        ]
        assert expected
        assert_same_rows(rows, expected)

    slow = [
        name
        for name in all_queries()
        if re.search("import_orders(?!_with)|acknowledge|stranded", name)
    ]
    with running_ahead(spark, data_dir, slow) as run:
        yield compare


def with_account_as_partner(orders):
    return [order | {"partner_id": order["account"]} for order in orders]


def test_cells(check, data_dir):
    landed = load_table(data_dir, "landing_files")
    check(
        files.scan_csv_strings,
        csv_cells((row["file_path"], row["file_bytes"]) for row in landed),
    )


def test_encodings(check, data_dir):
    def shape(path, content):
        encoding, header, rows = read_csv(path, content)
        return (
            path,
            encoding,
            bool(header),
            header and len(header),
            header and len(rows),
        )

    landed = [
        row
        for row in load_table(data_dir, "landing_files")
        if row["file_path"].endswith(".csv")
    ]
    check(
        files.scan_csv_encoding_fallback,
        [shape(row["file_path"], row["file_bytes"]) for row in landed],
    )


def test_canonical_lines(check, model):
    columns = itemgetter("file_path", "row_no", "partner_id", *CANONICAL_COLUMNS)
    check(
        files.standardize_columns,
        [columns(line) for file in model.files for line in file.lines],
    )


def test_verdicts(check, model):
    reasons = model.reasons
    expected = [
        (f.path, f.partner_id, f.name, not reasons[f.path], reasons[f.path])
        for f in model.files
    ]
    check(files.validate_files, expected)


def test_extra_file_rules(check, model):
    def reason(file):
        if model.reasons[file.path]:
            return model.reasons[file.path]
        if file.n_bytes > 8192:
            return "File is too large"
        n_rejected = sum(not line["is_accepted"] for line in file.lines)
        return "Too many rejected lines" if 5 * n_rejected > len(file.lines) else None

    check(
        files.custom_file_rules,
        [(f.path, f.partner_id, not reason(f), reason(f)) for f in model.files],
    )


def test_dispositions(check, model):
    def disposition(file):
        reason = model.reasons[file.path]
        return (
            file.path,
            f"{'error_logs' if reason else 'order_logs'}/{file.sender['folder']}/{file.name}",
            reason,
        )

    check(files.file_disposition, map(disposition, model.files))
    check(
        files.archive_landed_files,
        [(*disposition(file)[:2], file.n_bytes) for file in model.files],
    )


def test_verdict_summary(check, model):
    groups = defaultdict(dict)
    for file in model.files:
        verdict = model.reasons[file.path] or "Valid"
        groups[file.partner_id, verdict, file.sender["partner_name"]][
            file.name
        ] = file.n_bytes
    check(
        files.files_by_partner,
        [(*key, len(g), sum(g.values()), min(g), max(g)) for key, g in groups.items()],
    )


def test_header_differences(check, model):
    def place(name, template):
        return template.index(name) + 1 if name in template else None

    expected = [
        (
            file.path,
            position,
            file.partner_id,
            wanted,
            found,
            place(found, file.template),
        )
        for file in model.files_with(OFF_TEMPLATE)
        for position, (wanted, found) in enumerate(
            zip_longest(file.template, file.header), 1
        )
        if wanted != found
    ]
    check(files.template_drift, expected)


def test_salvage(check, model):
    def salvaged(file):
        is_usable = not file.empty_columns()
        n_recovered = is_usable * sum(line["is_accepted"] for line in file.lines)
        return file.path, file.partner_id, len(file.lines), is_usable, n_recovered

    check(files.salvage_refused_files, map(salvaged, model.files_with(OFF_TEMPLATE)))


def test_reused_names(check, model, data_dir):
    seen = {row[ORDER_NUMBER] for row in load_table(data_dir, "file_items")}
    seen |= {line[ORDER_NUMBER] for file in model.valid_files for line in file.lines}
    numbers = [
        (file, {line[ORDER_NUMBER] for line in file.lines} - {""})
        for file in model.files_with(DUPLICATE)
    ]
    expected = [
        (file.path, file.partner_id, len(own), len(own - seen))
        for file, own in numbers
        if own - seen
    ]
    check(files.refused_files_with_new_orders, expected)


def test_parsed_orders(check, orders):
    def listed(items):
        return {
            "n_items": len(items),
            "items": ",".join(f"{sku}:{n}" for sku, n in sorted(items.items())),
        }

    check(
        imports.parse_orders, [order | listed(order["every_item"]) for order in orders]
    )


def test_ledger(check, model):
    expected = [
        (file.name, row_no, file.partner_id, RUN_TIME, number)
        for file in model.valid_files
        for row_no, number in file.recorded_numbers() or [(0, None)]
    ]
    check(imports.sink_file_ledger, expected)


def test_import(check, stored):
    orders = with_account_as_partner(stored)
    expected = [
        order | {"sku": sku, "quantity": n}
        for order in orders
        for sku, n in order["items"].items()
    ]
    check(imports.import_orders, expected)


def test_import_into_a_database(check, stored):
    check(imports.import_orders_database, with_account_as_partner(stored))


def test_nightly_imports(check, model):
    days = sorted({file.landed_at.date() for file in model.files})
    runs = [
        (
            [file for file in model.files if file.landed_at.date() == day],
            datetime.combine(day + timedelta(1), time.min),
        )
        for day in days
    ]
    check(
        imports.import_orders_incremental,
        with_account_as_partner(model.stored_in_turn(runs)),
    )


def test_continuous_import(check, model):
    arrivals = sorted(model.files, key=lambda file: (file.landed_at, file.path))
    runs = [([file], file.landed_at.replace(microsecond=0)) for file in arrivals]
    check(
        streams.stream_import_orders,
        with_account_as_partner(model.stored_in_turn(runs)),
    )


def test_restarted_import(check, model, stored):
    totals = defaultdict(Counter)
    for file in model.valid_files:
        totals[file.partner_id].update(
            n_files=1, n_file_items=len(file.recorded_numbers())
        )
    for order in stored:
        totals[order["account"]].update(
            n_orders=1, n_items=order["n_items"], total_quantity=order["total_quantity"]
        )
    expected = [
        Counter(counts, partner_id=partner_id) for partner_id, counts in totals.items()
    ]
    check(imports.import_orders_restart, expected)


def test_reconciliation(check, spark, data_dir, model, orders):
    configured = collect_rows(files.partner_config(spark, data_dir), "partner_id")
    totals = {
        partner_id: Counter(partner_id=partner_id) for (partner_id,) in configured
    }
    for file in model.files:
        totals[file.partner_id].update(n_files=1)
    for file in model.valid_files:
        n_rejected = sum(not line["is_accepted"] for line in file.lines)
        totals[file.partner_id].update(
            n_valid_files=1, n_lines=len(file.lines), n_rejected=n_rejected
        )
    for order in orders:
        totals[order["partner_id"]].update(["n_orders", f"n_{order['outcome']}"])
    check(imports.import_reconciliation, totals.values())


def test_alerts(spark, data_dir, model, orders):
    subjects = {
        "unable": "Orders Unable to Ship",
        "quarantined": "Error Storing Orders",
    }
    expected = [
        (subjects[o["outcome"]], o[ORDER_NUMBER], o["partner_id"])
        for o in orders
        if o["outcome"] in subjects
    ]
    unrecorded = [file for file in model.valid_files if not file.recorded_numbers()]
    expected += [
        ("Error Uploading Files to Database", file.path, file.partner_id)
        for file in unrecorded
    ]

    alerts = collect_rows(imports.import_alerts(spark, data_dir))
    assert_same_rows([alert[:3] for alert in alerts], expected)
    assert all(key in loads(body).values() for _, key, _, body in alerts)


def test_columns_are_recognised_from_their_values(spark, data_dir, model):
    last_day = max(file.landed_at for file in model.files).date()
    expected = [
        (
            file.path,
            index + 1,
            min(
                (name for name, source in file.sources.items() if source == index),
                default="other",
            ),
        )
        for file in model.valid_files
        for index in range(len(file.header))
        if file.landed_at.date() == last_day and any(row[index] for row in file.rows)
    ]
    rows = collect_rows(
        learning.learn_column_mapping(spark, data_dir, train_before=last_day)
    )
    assert_same_rows([row[:3] for row in rows], expected)
    assert sum(actual == predicted for *_, actual, predicted in rows) >= 0.85 * len(
        rows
    )


def test_receipts(check, model, orders):
    by_number = {order[ORDER_NUMBER]: order for order in orders}
    lines = sorted(
        (line for file in model.valid_files for line in file.lines),
        key=itemgetter("place"),
    )
    last = {
        (line[ORDER_NUMBER], line["sku"].replace(" ", "")): line
        for line in lines
        if line["is_accepted"]
    }

    def rejection(line):
        cells = itemgetter(
            ORDER_NUMBER, "customer_first_name", "address_1", "sku", "quantity"
        )(line)
        if "" in (*cells, line["where"]["state"]) or not re.search(
            "[A-Za-z ]", line["city"]
        ):
            return "Missing required columns"
        has_odd_sku = re.search("[^A-Za-z0-9/ -]", line["sku"])
        return (
            "Sku has invalid characters"
            if has_odd_sku
            else "Quantity is not an integer"
        )

    def fate(line):
        if not line["is_accepted"]:
            return "rejected", rejection(line), None
        order = by_number[line[ORDER_NUMBER]]
        sku = line["sku"].replace(" ", "")
        if sku not in order["items"]:
            return "not_allowed", None, None
        if order["outcome"] == "stored":
            return (
                "stored" if last[line[ORDER_NUMBER], sku] is line else "overwritten",
                None,
                order["account"],
            )
        broken = (
            "Address is too long"
            if len(order["address"]) > 255
            else "Quantity is out of range"
        )
        return (
            order["outcome"],
            broken if order["outcome"] == "quarantined" else None,
            None,
        )

    refused = [
        (f.path, 0, f.partner_id, "", "file_refused", model.reasons[f.path], None)
        for f in model.files
    ]
    place = itemgetter("file_path", "row_no", "partner_id", ORDER_NUMBER)
    expected = [place(line) + fate(line) for line in lines] + [
        row for row in refused if row[5]
    ]
    check(imports.acknowledge_order_lines, expected)


def test_stranded_files(check, model, data_dir):
    seen = {row[ORDER_NUMBER] for row in load_table(data_dir, "purchase_orders")}
    seen |= {line[ORDER_NUMBER] for file in model.valid_files for line in file.lines}
    partners = load_table(data_dir, "partners")

    def described(file):
        owner = min(
            (row["id"] for row in partners if row["folder"] == file.path.split("/")[0]),
            default=None,
        )
        cause = (
            "misplaced"
            if file.partner_id
            else "not_configured" if owner else "unknown_folder"
        )
        numbers = {line[ORDER_NUMBER] for line in file.lines} - {""}
        return (
            file.path,
            cause,
            file.partner_id or owner,
            len(file.lines),
            len(numbers),
            len(numbers - seen),
        )

    check(files.stranded_order_files, map(described, model.stranded_files))


def test_import_into_existing_tables(spark, data_dir, orders):
    def units(text):
        return len((text or "").encode("utf-16-le")) // 2

    history = load_table(data_dir, "purchase_orders")
    texts = [
        name for name in history[0] if name != "date_added" and not name.endswith("id")
    ]
    widths = {name: max(15, *(units(row[name]) for row in history)) for name in texts}
    expected = [
        (
            o[ORDER_NUMBER],
            *item,
            o["account"],
            o["address"],
            next((n for n in texts if units(o[n]) > widths[n]), None),
        )
        for o in orders
        for item in o["items"].items()
        if o["outcome"] != "unable"
    ]
    rows = collect_rows(imports.import_into_existing_tables(spark, data_dir))
    assert_same_rows([row[:-1] for row in rows], expected)

    ids = {(row[0], row[-1]) for row in rows if row[-2] is None}
    used = max(
        row["purchase_order_id"] for row in load_table(data_dir, "purchase_order_items")
    )
    assert (
        len(ids) == len(dict(ids)) == len(set(dict(ids).values()))
        and min(dict(ids).values()) > used
    )
    assert all(row[-1] is None for row in rows if row[-2])
