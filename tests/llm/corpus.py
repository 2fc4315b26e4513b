"""Small test corpora. All texts are synthetic."""

import random
import string
from functools import cache

# Column names that the operators also use internally.
CLASHING_COLUMNS = (
    "key",
    "row",
    "words",
    "ids",
    "fingerprint",
    "gaps",
    "host",
    "value",
    "score",
    "count",
    "_salt",
)

# Nulls, empty and blank texts, a duplicate row, a duplicate id, non-Latin scripts and control characters.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n"),
    (None, "a text that has no id"),
    (None, None),
    (-4, "the very same row twice"),
    (-4, "the very same row twice"),
    (-5, "one id for two texts"),
    (-5, "two texts under one id"),
    (
        -6,
        "ÉCOLE İstanbul ΟΔΟΣ e\u0301 \u0301x 漢字\u00a0かな 🙂\x00\x1f it's <|endoftext|>",
    ),
]


def random_text(n_words, seed, vocabulary=5_000):
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(word(rng.randrange(vocabulary)) for _ in range(n_words))


@cache
def word(number):
    return "".join(
        random.Random(number).choices(string.ascii_lowercase, k=3 + number % 5)
    )


def make_documents_df(spark, rows, schema="doc_id long, text string", partitions=3):
    """Create a DataFrame from the rows and append CLASHING_COLUMNS to expose name collisions."""
    df = spark.createDataFrame(rows, schema).repartition(partitions)
    return df.selectExpr("*", *(f"'mine' AS {name}" for name in CLASHING_COLUMNS))


def lower_ascii(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df):
    assert not any(
        node in get_executed_plan(df)
        for node in ("Python", "InArrow", "InPandas", "Cartesian", "NestedLoop")
    )
