"""Small edge-case tables with nulls, duplicates, ties, hot keys, malformed quoting and mixed encodings.

All names, addresses, phone numbers and corrupt files are synthetic test data.
"""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from quayside.schemas import CANONICAL_COLUMNS, CONFIG_SCHEMAS, DATA_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

WIDE_MAPPING = dict(
    zip(
        "PO,Date,First,Last,Addr 1,Addr 2,City,Country,State,Zip,Phone,SKU,Qty".split(
            ","
        ),
        CANONICAL_COLUMNS,
    )
)
NARROW_MAPPING = {
    "OrderNo": "purchase_order_number",
    "Item": "sku",
    "Units": "quantity",
    "Name": "customer_first_name",
    "Street": "address_1",
    "Town": "city",
    "Region": "state",
    "Postal": "zip",
    "Nation": "country",
}
# Covers two aliases for one column, a canonical name that no format maps, and a header with a comma and an accent.
IRREGULAR_MAPPING = {
    "Réf, int": None,
    **NARROW_MAPPING,
    "PO": "purchase_order_number",
    "phone": None,
}
_FORMATS = {1: WIDE_MAPPING, 2: NARROW_MAPPING, 3: IRREGULAR_MAPPING}
_FOLDER_MAPPINGS = {
    "acme": WIDE_MAPPING,
    "birch": NARROW_MAPPING,
    "c d+%20é": IRREGULAR_MAPPING,
    "shared": NARROW_MAPPING,
    "twin": NARROW_MAPPING,
}

CONFIG = {
    "partners": [
        (1, "Acme", "ACM", True, "acme", 100),
        (2, "Birch", "BIR", False, "birch", 200),
        (3, "Acme International", "ACM", None, None, None),
        (4, "cedar", "CED", True, "c d+%20é", 300),
        (5, "Cedar INTERNATIONAL", "CED", True, None, None),
        (6, "Cedar (international)", "CED", True, None, None),
        (7, "Élan", "CED", True, "shared", 999),
        (8, "Dune", None, True, "shared", 100),
        (9, "Birch", None, None, "twin", 100),
        (10, "Unfinished", "UNF", True, "unfinished", None),
    ],
    "partner_formats": [
        (partner_id, format_id, f"Format {format_id}", format_type)
        for partner_id, format_id, format_type in [
            *[
                (1, 1, "order"),
                (1, 1, "order"),
                (1, 3, "tracking"),
                (2, 1, "order"),
                (2, 2, "order"),
                (2, 9, "order"),
            ],
            *[
                (4, 3, "order"),
                (7, 2, "order"),
                (8, 1, "order"),
                (9, 2, "order"),
                (10, 1, "order"),
                (3, 1, None),
            ],
        ]
    ],
    "format_details": [
        (100 * format_id + index, format_id, name, index // 2, canonical)
        for format_id, header_mapping in _FORMATS.items()
        for index, (name, canonical) in enumerate(header_mapping.items())
    ],
    "countries": [
        (1, "United States", "US", "USA"),
        (2, "Canada", "CA", "CAN"),
        (3, "Canada", "CB", None),
        (4, "Nowhere", "NW", "NWH"),
        (5, "Éire", "NA", "eir"),
    ],
    "states": [
        (1, 1, "TX", "Texas", False),
        (2, 1, "NY", "New York", False),
        (3, 1, "HI", "Hawaii", True),
        (4, 1, "AK", "Alaska", True),
        (5, 2, "ON", "Ontario", False),
        (6, 2, "HI", "Highlands", False),
        (7, 1, "PRI", "Puerto Rico", True),
        (8, 2, "OT", "Ontario", False),
        (9, 1, "TX", "Tejas", False),
        (10, 3, "QQ", "Quay", False),
        (11, 5, "CK", "Cork", False),
    ],
    "allowed_skus": [(4, "AB-1"), (4, "AB-1"), (4, "CD2 "), (4, "ef/3"), (4, "S100-R")],
}

_PLACES = [("US", "TX")] * 6 + [
    *[
        ("usa", "texas"),
        ("U.S.", "hi"),
        ("USA", "Alaska"),
        ("canada", "ONTARIO"),
        ("CA", "hi"),
        ("US", "New York"),
    ],
    *[
        ("United States", "AK"),
        ("US", "Puerto Rico"),
        ("US", "PRI"),
        ("US", "pri"),
        ("US", "Texs"),
        ("US", "12"),
    ],
    *[
        ("Canda", "ON"),
        ("NW", "TX"),
        ("", "TX"),
        (None, None),
        ("NA", "cork"),
        ("eir", "CK"),
        ("cb", "Quay"),
    ],
]
# Maps each column to (typical values, edge-case values).
_CELL_VALUES = {
    "purchase_order_date": (
        ["2024-03-01", "3/9/2024 9:17", "2024-03-10T01:00", ""],
        [None, "2023-02-29", "2/29/2024", "13/1/2024", " 2024-01-01", "2024-01-01\n"]
        + ["1899-12-31", "2999-01-01", "soon"],
    ),
    "customer_first_name": (
        ["ann", "MARY-JO"],
        ["", None, " ", "josé 3rd", "ŁUKASZ", "иван", "カナa", "a😀b", "x\ty", "NA"],
    ),
    "customer_last_name": (
        ["o'neil", "O'NEIL"],
        ["", None, "McDONALD", "d’arc", '"Q"', "a  b "],
    ),
    "address_1": (
        ["1 Main St"],
        ["", None, " 2, Palm Rd ", 'The "Oaks"', "back\\slash\\", "#5", "é" * 250],
    ),
    "address_2": (
        ["", "Apt 2"],
        [
            None,
            " ",
            "a\nb",
            "a\r\nb",
            "a\rb",
            '\\"',
            '""',
            "note, " * 900,
            "\n",
            "\N{BYTE ORDER MARK}x",
        ],
    ),
    "city": (
        ["AUSTIN", "Austin"],
        ["", None, "123", " ", "ST. LOUIS", "são paulo", "SãO", "Winston-Salem"],
    ),
    "zip": (
        ["73301"],
        ["", None, "501", "-12", "+", "73301-0001", "K1A 0B1", "+1234567", "é1"],
    ),
    "phone": (
        ["(512) 555-0100", ""],
        [
            None,
            "+9 123-555-0134 ext. 42",
            "000",
            "unknown",
            "0" + "9" * 30,
            "١٢٣",
            "1 2 3",
        ],
    ),
    "sku": (
        ["AB-1", "CD 2", "EF/3", "S100-R"],
        ["", None, "  ", "GH_4", "AB-1\n", "ab-1", "SKU 12", "AB-SML", "--RR", "é"],
    ),
    "quantity": (
        ["1", "2", "5"],
        [
            "",
            None,
            " 2\t",
            "+3",
            "-1",
            "0",
            "2.0",
            "two",
            "2147483648",
            "9" * 20,
            "\x011",
            "1L",
        ],
    ),
}
# Daylight saving time starts during this night in the test session's time zone.
_START = datetime(2024, 3, 9, 22)


def write_tables(folder, **tables):
    """Write each table's row tuples to ``<folder>/<table>.parquet``. Omitted tables are written empty."""
    for name, ddl in (CONFIG_SCHEMAS | DATA_SCHEMAS).items():
        fields = [column.split() for column in ddl.split(", ")][
            : 2 if name == "file_items" else None
        ]
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            f"{folder}/{name}.parquet",
            row_group_size=200,
        )
    return str(folder)


def generate_edge_case_tables(seed=7):
    """Generate the rows for every table, keyed by table name."""
    rng = random.Random(seed)
    return {
        **CONFIG,
        "order_lines": _generate_order_lines(rng),
        "landing_files": _generate_landing_files(rng),
        **_generate_stored_orders(rng),
        **_generate_ledger(rng),
    }


def _random_order_number(rng):
    clean_number = f"N{rng.randrange(200)}"
    variant_base = f"N{rng.randrange(200)}"
    return rng.choice(["TBD", clean_number, variant_base + rng.choice(["", " ", "x"])])


def _random_timestamp(rng, hours, start=_START):
    return start + timedelta(
        minutes=30 * rng.randrange(2 * hours),
        microseconds=rng.choice([0, 0, 1, 999_999]),
    )


def _random_line(rng):
    line = {
        column: rng.choice(values[rng.random() < 0.15])
        for column, values in _CELL_VALUES.items()
    }
    line["country"], line["state"] = rng.choice(_PLACES)
    line["purchase_order_number"] = (
        _random_order_number(rng)
        if rng.random() < 0.97
        else rng.choice([None, "", "tbd"])
    )
    return line


def _generate_order_lines(rng):
    rows = []
    for line_id in range(-5, 900):
        partner_id = rng.choice([1, 1, 2, 3, 4, 7, 9, 77])
        source_key = (
            partner_id,
            rng.choice(["a.csv", "B.csv", "é.csv"]),
            rng.randrange(9),
        )
        row = (
            line_id,
            *source_key,
            _random_timestamp(rng, 8),
            *map(_random_line(rng).get, CANONICAL_COLUMNS),
        )
        rows += [row] * rng.choice([1] * 9 + [3])
    return rng.sample(rows, len(rows))


def _generate_csv(rng, header_mapping):
    def format_cell(text):
        text = text or ""
        must_quote = any(special in text for special in ",\n") or text.startswith('"')
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.3
            else text
        )

    names = list(header_mapping)
    if rng.random() < 0.15:
        names = rng.choice(
            [
                names[::-1],
                names[1:],
                [*names, ""],
                [*names, names[1]],
                [*map(str.upper, names)],
            ]
        )
    lines = [_random_line(rng) for _ in range(rng.choice([0, 1, 5, 9, 14]))]
    records = [",".join(map(format_cell, names))]
    for line in lines:
        records.append(
            ",".join(
                format_cell(
                    line.get(header_mapping.get(name), rng.choice(["7", "null"]))
                )
                for name in names
            )
        )
    noise_records = [
        "",
        " \t",
        ",,,",
        "NA,null",
        "Total",
        '""',
        '"a"b"c',
        "," * 20,
        records[0],
    ]
    corrupt_records = ["," * 20 + "NA", '"open'] if rng.random() < 0.2 else []
    records.insert(
        rng.randrange(1, len(records) + 1),
        rng.choice(noise_records + corrupt_records * 4),
    )
    text = rng.choice(["", "", "\r\n"]) + "".join(
        record + rng.choice(["\n", "\r\n"]) for record in records
    )
    return text[: rng.choice([None, None, -1])].encode(
        rng.choice(["utf-8", "utf-8-sig", "latin-1"]), "replace"
    )


def _generate_landing_files(rng):
    names = [f"f{n}.csv" for n in range(40)]
    names += [
        "old.csv",
        "_a.csv",
        ".b.csv",
        "c +#%41.csv",
        "d:é[*].csv",
        "E.CSV",
        "g.gz",
    ]
    files = {
        f"{folder}/orders/{name}": _generate_csv(rng, header_mapping)
        for folder, header_mapping in _FOLDER_MAPPINGS.items()
        for name in rng.sample(names, 24)
    }
    stranded_paths = [
        "acme/orders/old/x.csv",
        "acme/Orders/x.csv",
        "unfinished/orders/x.csv",
    ]
    stranded_paths += ["x.csv", "acme/orders/", "../a/x"]
    files |= dict.fromkeys(stranded_paths, _generate_csv(rng, WIDE_MAPPING))
    invalid_files = {
        "zero.txt": b"",
        "zero.csv": b"",
        "blank.csv": b" \n",
        "mark.csv": b"\xef\xbb\xbf",
    }
    invalid_files["noise.csv"] = rng.randbytes(99)
    files |= {f"acme/orders/{name}": content for name, content in invalid_files.items()}
    return [
        (path, _random_timestamp(rng, 14), content) for path, content in files.items()
    ]


def _generate_stored_orders(rng):
    def add_typo(text):
        index = rng.randrange(len(text))
        return (
            text[:index]
            + rng.choice(["", "x", "😀", "Z"])
            + text[index + rng.randrange(2) :]
        )

    orders, items = [], [(5000, "ORPHAN", 1)]
    for order_id in range(-3, 700):
        is_hot_key = rng.random() < 0.4
        street = (
            "1 Long Forwarder Way" if is_hot_key else f"{rng.randrange(300)} Elm St"
        )
        in_burst = rng.random() < 0.7
        orders.append(
            (
                order_id,
                _random_order_number(rng),
                rng.choice(["2023-01-01", None]),
                (
                    _random_timestamp(rng, 72, datetime(2023, 3, 11))
                    if in_burst
                    else _random_timestamp(rng, 8700, datetime(2023, 1, 1))
                ),
                rng.choice(["Ann", "ANN", add_typo("Annabel"), None]),
                rng.choice(["Lee", add_typo("Leeson"), ""]),
                rng.choice([street] * 6 + [street.upper() + ". ", "--", None]),
                rng.choice(["Austin"] * 9 + [None]),
                1 if is_hot_key else rng.choice([1, 3, 5, 6, 99, None]),
                (
                    "73301"
                    if is_hot_key
                    else rng.choice(["73301", "00000", "K1A 0", "", None])
                ),
                1 if is_hot_key else rng.choice([1, 1, 2, 99, None]),
                rng.choice(
                    [f"555{rng.randrange(250):04}"] * 3
                    + ["9999999", "555123", "5550001\n", None]
                ),
                1 if is_hot_key else rng.choice([1, 2, 3, 4, 77]),
            )
        )
        for _ in range(rng.choice([1, 2]) if is_hot_key else rng.choice([0, 1, 2, 5])):
            edge_case_sku = rng.choice(
                ["AB-1", "SAB-1-R", "ab-1", "CD2", "", "S", "SKU 1", "é"]
            )
            edge_case_item = (edge_case_sku, rng.choice([1, 2, 10, 0, -1]))
            items.append(
                (
                    order_id,
                    *(
                        ("AB-1", 1)
                        if is_hot_key and rng.random() < 0.9
                        else edge_case_item
                    ),
                )
            )
    return {"purchase_orders": orders, "purchase_order_items": items}


def _generate_ledger(rng):
    ledger = []
    items = [(999, "N1"), (999, "UNFILED")]
    for file_id in range(-2, 150):
        name = rng.choice(["old.csv", "Old.csv", f"h{rng.randrange(120)}.csv"])
        ledger.append(
            (
                file_id,
                rng.choice([1, 1, 1, 2, 77]),
                name,
                _random_timestamp(rng, 2000, datetime(2023, 2, 1)),
            )
        )
        rolling_numbers = [
            f"R{n}" for n in range(file_id, file_id + rng.choice([9, 10]))
        ]
        order_numbers = rng.choice(
            [
                rolling_numbers,
                rolling_numbers,
                [],
                ["TBD", "0"],
                [_random_order_number(rng) for _ in range(3)],
            ]
        )
        items += [
            (file_id, number)
            for number in order_numbers
            for _ in range(rng.choice([1, 2]))
        ]
    return {"file_ledger": ledger, "file_items": items}
