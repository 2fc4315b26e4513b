"""Unit tests for the column functions. All names and phone numbers are fictional."""

from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql.functions import col, lit

from quayside.functions import contact, items, text, times
from tests.support import collect_rows

EXAMPLES = {
    "city": (
        text.clean_city,
        {
            "ST. LOUIS": "St Louis",
            "new york": "new york",
            "Winston-Salem": "WinstonSalem",
            "São Paulo": "So Paulo",
            " A  B ": " A  B ",
            "123": "",
            None: "",
        },
    ),
    "city without spaces": (
        partial(text.clean_city, keep_spaces=False),
        {"NEW YORK": "Newyork", "New York 2": "NewYork", None: ""},
    ),
    "zip": (
        contact.format_zip,
        {
            "501": "00501",
            "": "00000",
            None: "00000",
            "12345-6789": "12345",
            "2134-1234": "2134-",
            "K1A 0B1": "K1A 0",
            "-12": "-0012",
            "+": "+0000",
            "-123456": "-1234",
        },
    ),
    "phone": (
        contact.format_phone,
        {
            "(415) 555-0134": "4155550134",
            "020 7946 0018": "2079460018",
            "415-555-0134 x9": "41555501349",
            "000": "0",
            "unknown": "unknown",
            "": "",
            None: "",
        },
    ),
    "prefixed phone": (
        contact.format_prefixed_phone,
        {
            "+1 415-555-0134 ext. 99": "4155550134",
            "415-555-0134": "5550134",
            "4155550134": "134",
            "1 0-0-0": "0",
            "unknown": "0",
            None: "0",
        },
    ),
    "usable phone": (
        contact.is_usable_phone,
        {
            "5550134": True,
            "1111112": True,
            "555013": False,
            "1111111": False,
            "5550134\n": False,
        },
    ),
    "quantity": (
        items.parse_quantity,
        {
            " 2 ": 2,
            "+3": 3,
            "-1": -1,
            "007": 7,
            str(-(2**63)): -(2**63),
            str(2**63): None,
            "2.0": None,
            "": None,
        },
    ),
    "spaces": (text.without_spaces, {" AB 1 ": "AB1", "A\tB": "A\tB"}),
    "base sku": (
        items.base_sku,
        {
            "SKU 12": None,
            "SKU12": "KU12",
            "S100-R": "100",
            "SS1": "S1",
            "AB-FBA": "AB",
            "AB-RED": "ABED",
            "AB-SML": "ABML",
            "--RR": "-R",
            "AB-1": "AB-1",
        },
    ),
    "valid sku": (
        items.is_valid_sku,
        {"AB-1/2": True, "A B": True, "": True, "AB_1": False, "AB\n": False},
    ),
    "order date": (
        times.parse_order_date,
        {
            "2024-02-29T10:00": date(2024, 2, 29),
            "1/5/2024 9:17": date(2024, 1, 5),
            "2023-02-29": None,
            "2024-1-5": None,
            "2024-01-051": None,
            "1/5/1899": None,
            "1/5/2024\n": None,
        },
    ),
}


def evaluate(spark, column_func, values):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return dict(collect_rows(df.select("value", column_func(col("value")))))


@pytest.mark.parametrize("name", EXAMPLES)
def test_column_function_returns_expected_values(spark, name):
    column_func, expected = EXAMPLES[name]
    assert evaluate(spark, column_func, expected) == expected


def test_title_case_matches_python_str_title(spark):
    names = [
        "o'neil-SMITH",
        "McDONALD",
        "josé 3rd",
        "",
        " a  b ",
        "Ann",
        "ßa",
        "ǆa",
        "ΟΔΟΣ",
        "ALİ veli",
        "カナa",
        "a😀b",
    ]
    names += [
        "e\N{COMBINING ACUTE ACCENT}a",
        "a\nb",
        "a$1\\b",
        "ИВАН\N{NO-BREAK SPACE}п.",
    ]
    assert evaluate(spark, text.title_case, names) == {
        name: name.title() for name in names
    }


def test_time_functions_ignore_session_timezone_dst_gap(spark):
    gap_ts = lit("2024-03-10 02:45:10.9").cast("timestamp_ntz")
    earlier_ts = lit("2024-03-10 01:45:10").cast("timestamp_ntz")
    time_cols = (
        times.format_timestamp(gap_ts),
        times.hour_start(gap_ts),
        times.seconds_between(earlier_ts, gap_ts),
    )
    calendar_cols = (times.week_start(gap_ts), times.format_month(gap_ts))
    assert collect_rows(spark.range(1).select(*time_cols, *calendar_cols)) == [
        (
            "2024-03-10 02:45:10",
            datetime(2024, 3, 10, 2),
            3600,
            date(2024, 3, 4),
            "2024-03",
        )
    ]
