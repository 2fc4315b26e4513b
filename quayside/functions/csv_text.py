"""Parsing of CSV text into arrays of cells.

Spark's CSV source uses one schema and one encoding per scan and cannot report an unclosed quote. Partner
files need both resolved per file, so the text is parsed with string functions instead. Records follow
RFC 4180 and end in LF or CRLF. A lone CR, a quote inside an unquoted cell and text after a closing quote are
treated as data. Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    concat,
    is_valid_utf8,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"

# Placeholders that spreadsheets and export tools write for missing values.
NULL_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_QUOTED_TEXT = r'(?:[^"]+|"")*+'
_QUOTED = f'"{_QUOTED_TEXT}"'
# A quote opens a quoted section only at the start of a cell.
_RECORD = rf'(?:[^"\r\n]+|(?<![^,\n]){_QUOTED}|(?<=[^,\n])"|\r(?!\n))++'
_RECORD_END = r"(?:\r?\n|\z)"
_BLANK_LINES = r"(?:[ \t]*+\r?\n)*+(?![ \t]*+\z)"


def is_utf8(content: Column) -> Column:
    """Check whether the bytes are valid UTF-8."""
    return is_valid_utf8(content.cast("string"))


def encoding_name(valid_utf8: Column) -> Column:
    """Return UTF-8 if ``valid_utf8`` is true, otherwise ISO-8859-1, which can decode any bytes."""
    return when(valid_utf8, UTF_8).otherwise(LATIN_1)


def decode(content: Column, encoding: Column, is_file_start: Column) -> Column:
    """Decode bytes to text, stripping the byte-order mark at the start of a UTF-8 file."""
    text = content.cast("string")
    return (
        when(encoding == LATIN_1, F.decode(content, LATIN_1))
        .when(
            is_file_start & text.startswith("\N{BYTE ORDER MARK}"),
            substr(content, lit(4)).cast("string"),
        )
        .otherwise(text)
    )


def split_records(text: Column) -> Column:
    """Split text into records, dropping line endings and blank lines. An unclosed quote yields a final '' record."""
    return regexp_extract_all(
        text, lit(rf"(?s)\G{_BLANK_LINES}(?:({_RECORD}){_RECORD_END}|.++)"), 1
    )


def has_unclosed_quote(records: Column) -> Column:
    """Check whether the output of :func:`split_records` indicates an unclosed quote."""
    return array_contains(records, "")


def first_record(text: Column) -> Column:
    """Return the first record including its line ending, or '' if it has an unclosed quote."""
    return regexp_extract(text, rf"\A{_RECORD}{_RECORD_END}", 0)


def split_cells(record: Column) -> Column:
    """Split a record into unquoted cells without trimming whitespace."""
    # The pattern strips simple enclosing quotes, so only cells with extra quotes or trailing text need unquoting.
    cell_pattern = rf'\G(?:"(?=[^"]*",))?+((?<=")[^"]*|(?:{_QUOTED})?+[^,]*)"?,'
    cells = regexp_extract_all(concat(record, lit(",")), lit(cell_pattern), 1)
    return when(record.contains('"'), transform(cells, _unquote)).otherwise(
        split(record, ",")
    )


def nullify_missing(cell: Column, markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Replace empty cells and missing-value markers with null."""
    return when(~cell.isin("", *markers), cell)


def _unquote(cell: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"(.*)'
    unescaped = replace(regexp_extract(cell, pattern, 1), lit('""'), lit('"'))
    return when(
        cell.startswith('"'), concat(unescaped, regexp_extract(cell, pattern, 2))
    ).otherwise(cell)
