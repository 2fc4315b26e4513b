"""Tests for landing folders and CSV parsing. All malformed input here is synthetic."""

import random
from datetime import datetime

import pytest

from quayside.schemas import SCHEMAS
from quayside.sources import landing
from quayside.sources.csv_files import explode_cells, read_blocks
from tests.plain_model import csv_cells, read_csv
from tests.support import assert_same_rows, collect_rows

_WIDE_HEADER = b"h," * 30 + b"h\n"
_TOKENS = [
    b"a",
    b"NA",
    b",",
    b",",
    b'"',
    b'"',
    b'""',
    b"\n",
    b"\n",
    b"\r\n",
    b"\r",
    b" ",
    b"\t",
    b"\0",
    "é😀".encode(),
]


def random_files(count):
    rng = random.Random(3)
    prefixes = [
        b"",
        _WIDE_HEADER,
        _WIDE_HEADER,
        b"\n" * 20 + _WIDE_HEADER,
        b'\xef\xbb\xbf"x\ny",' + _WIDE_HEADER,
    ]
    suffixes = [
        b"",
        b"",
        b"\n",
        b"\xff",
        b"\xed\xa0\x80",
        b"\xc0\xaf",
        b"\n\xef\xbb\xbfz",
    ]
    bodies = (b"".join(rng.choices(_TOKENS, k=rng.randrange(90))) for _ in range(count))
    return {
        f"p/orders/{n}.csv": rng.choice(prefixes) + body + rng.choice(suffixes)
        for n, body in enumerate(bodies)
    }


def make_landing_df(spark, files):
    rows = [(path, datetime(2024, 1, 1), content) for path, content in files.items()]
    return spark.createDataFrame(rows, SCHEMAS["landing_files"])


def list_folder(spark, root, *folders):
    return landing.list_landing_folder(
        spark.createDataFrame([(name,) for name in folders], "folder string"), str(root)
    )


def assert_matches_reference_reader(uploads, files):
    blocks_df = read_blocks(uploads)
    assert_same_rows(collect_rows(explode_cells(blocks_df)), csv_cells(files.items()))
    expected_readable = [
        (path, read_csv(path, content)[1] is not None)
        for path, content in files.items()
    ]
    assert_same_rows(
        collect_rows(blocks_df.filter("block_no = 0"), "file_path", "is_readable"),
        expected_readable,
    )


def test_quoting_rules(spark):
    content = b'a,"b ""1""",c\r\n \t\n"x\r\ny","p"q"r,s"t\r\n007,"NA",u\rv,,\n1'
    cells_df = explode_cells(
        read_blocks(
            landing.read_uploads_from_table(make_landing_df(spark, {"f.csv": content}))
        )
    )
    assert collect_rows(cells_df.orderBy("row_no", "position"), "header", "value") == [
        *[("a", "x\r\ny"), ('b "1"', 'pq"r'), ("c", 's"t')],
        *[("a", "007"), ('b "1"', None), ("c", "u\rv")],
        *[("a", "1"), ('b "1"', None), ("c", None)],
    ]


@pytest.mark.parametrize("piece_bytes", [landing.CHUNK_BYTES, 11, 1])
def test_random_input_parses_identically_for_any_chunk_size(spark, piece_bytes):
    files = random_files(400)
    assert_matches_reference_reader(
        landing.read_uploads_from_table(make_landing_df(spark, files), piece_bytes),
        files,
    )


@pytest.mark.parametrize("piece_bytes", [landing.CHUNK_BYTES, 7])
def test_files_on_disk_match_reference_reader(spark, tmp_path, piece_bytes):
    files = random_files(150)
    root = str(tmp_path / "a b%20é")
    landing.unpack_to_folder(make_landing_df(spark, files), root)
    assert_matches_reference_reader(
        landing.read_uploads_from_folder(
            list_folder(spark, root, "p"), root, piece_bytes
        ),
        files,
    )


@pytest.mark.parametrize("piece_bytes", [landing.CHUNK_BYTES, 50_000])
def test_very_long_cells_are_not_truncated(spark, piece_bytes):
    files = {
        "long.csv": b'a,b\n"'
        + b'x""\n' * 100_000
        + b'",'
        + b'y"\r' * 100_000
        + b"z\n1,2"
    }
    assert_matches_reference_reader(
        landing.read_uploads_from_table(make_landing_df(spark, files), piece_bytes),
        files,
    )


def test_listing_includes_empty_and_hidden_files_and_excludes_folders(spark, tmp_path):
    sizes = {
        "p/orders/zero.csv": 0,
        "p/orders/_a.csv": 1,
        "p/orders/.b": 2,
        "p/orders/c: +#%20*.csv": 3,
    }
    for path, size in {
        **sizes,
        "p/orders/old/d.csv": 1,
        "p/other/e.csv": 1,
        "q/orders/f.csv": 1,
    }.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(b"x" * size)
    assert (
        dict(
            collect_rows(
                list_folder(spark, tmp_path, "p", "absent", ".."),
                "file_path",
                "n_bytes",
            )
        )
        == sizes
    )


def test_unsafe_paths_unpack_inside_new_folder_and_round_trip_through_listing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "LISTING_PAGE", 2)
    names = ["a.gz", "..", "a\0.csv", "注" * 84 + ".csv", "~" + "0" * 64]
    paths = ["../orders/b", "/orders/d", *(f"p/orders/{name}" for name in names)]
    files_df = make_landing_df(
        spark, dict.fromkeys([*paths, "p/../c", "p/orders/old/e"], b"x")
    )
    landing.unpack_to_folder(files_df, str(tmp_path / "landing"))
    assert [path.name for path in tmp_path.iterdir()] == ["landing"]
    assert [path.read_bytes() for path in tmp_path.glob("landing/*/*/*")] == [b"x"] * (
        len(paths) + 1
    )
    assert_same_rows(
        collect_rows(
            list_folder(spark, tmp_path / "landing", "p", "..", ""), "file_path"
        ),
        zip(paths),
    )
    with pytest.raises(FileExistsError):
        landing.unpack_to_folder(files_df, str(tmp_path / "landing"))
