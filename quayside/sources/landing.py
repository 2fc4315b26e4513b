"""Read raw partner files from the landing zone, stored either in folders or packed into a table.

Both forms are read as *uploads*: ``file_path``, ``landed_at``, ``n_bytes``, ``is_split``, ``piece_no`` and
``content``. Most files are a single row. Large CSV files are split into line-aligned chunks for parallel processing.
"""

import io
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, length

from quayside.functions.csv_text import LATIN_1
from quayside.scaling.scratch import materialize, materialize_as_parquet
from quayside.scaling.sizing import repartition_if_small, get_task_count
from quayside.sources.folders import Folder

ORDERS_SUBFOLDER = "orders"
CSV_SUFFIX = ".csv"
CHUNK_BYTES = 1 << 20
# Files of up to this many chunks are faster to read in a single task than in parallel.
MAX_WHOLE_FILE_CHUNKS = 8
LISTING_PAGE = 10_000


def read_uploads_from_table(
    files: DataFrame, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Convert (file_path, landed_at, file_bytes) rows to uploads."""

    def line_start_sql(offset: str) -> str:
        """Build SQL for the offset of the first line start at or after ``offset``. A short lookahead usually suffices."""
        lookaheads = (
            f"substr(file_bytes, {offset}, {1 << 16})",
            f"substr(file_bytes, {offset})",
        )
        newline_positions = ", ".join(
            rf"nullif(instr(decode({lookahead}, '{LATIN_1}'), '\n'), 0)"
            for lookahead in lookaheads
        )
        return f"IF({offset} = 0, 0, coalesce({offset} - 1 + coalesce({newline_positions}), n_bytes))"

    files_with_size = repartition_if_small(files, "file_path").withColumn(
        "n_bytes", length("file_bytes").cast("bigint")
    )
    chunks = _with_chunk_numbers(files_with_size, piece_bytes)
    start = line_start_sql(f"piece_no * {piece_bytes}")
    end = line_start_sql(f"(piece_no + 1) * {piece_bytes}")
    content = f"IF(is_split, substr(file_bytes, {start} + 1, {end} - {start}), file_bytes) AS content"
    return chunks.selectExpr(
        "file_path", "landed_at", "n_bytes", "is_split", "piece_no", content
    )


def list_landing_folder(folders: DataFrame, root: str) -> DataFrame:
    """List ``<root>/<folder>/orders`` for each ``folder``, returning file_path (relative), landed_at (UTC) and n_bytes.

    The listing runs on executors. Spark's file sources would collect all names in one process, and they skip
    zero-byte files and names that start with '_' or '.', all of which need an import verdict.
    """
    spark = folders.sparkSession
    tree = Folder(spark, root).for_tasks()
    page_size = LISTING_PAGE

    def list_files(batches):
        files = (
            # Truncate to milliseconds as the streaming source does, so each recognises files the other has processed.
            (f"{folder}/{ORDERS_SUBFOLDER}/{name}", mtime_ns // 1_000_000 * 1_000, size)
            for batch in batches
            for folder in batch["folder"].to_pylist()
            for name, mtime_ns, size in tree.files_in(f"{folder}/{ORDERS_SUBFOLDER}")
        )
        arrow_schema = pa.schema(
            {
                "file_path": pa.string(),
                "landed_at": pa.timestamp("us"),
                "n_bytes": pa.int64(),
            }
        )
        while page := list(itertools.islice(files, page_size)):
            yield pa.record_batch(list(zip(*page)), schema=arrow_schema)

    folder_names = folders.select("folder").filter("NOT contains(folder, '/')")
    schema = "file_path string, landed_at timestamp_ntz, n_bytes bigint"
    return folder_names.repartition(
        spark.sparkContext.defaultParallelism, "folder"
    ).mapInArrow(list_files, schema)


def read_uploads_from_folder(
    listing: DataFrame, root: str, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the files listed by :func:`list_landing_folder` as uploads.

    No files are copied: CSV chunks are read lazily when a plan needs ``content``, and other files are never opened.
    """
    spark = listing.sparkSession
    tree = Folder(spark, root).for_tasks()

    def read_chunk(file_path, is_split, chunk_no):
        """Read the lines that start within the chunk's byte range."""
        if not file_path.endswith(CSV_SUFFIX):
            return b""
        with tree.open(file_path) as file:
            if not is_split:
                return file.read()
            reader = io.BufferedReader(file)
            if chunk_no:
                reader.seek(chunk_no * piece_bytes - 1)
                reader.readline(piece_bytes + 1)
            content = reader.read((chunk_no + 1) * piece_bytes - reader.tell())
            return (
                content + reader.readline()
                if content and not content.endswith(b"\n")
                else content
            )

    @arrow_udf("binary")
    def read_chunks(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            contents = map(read_chunk, *(column.to_pylist() for column in columns))
            while output_batch := list(itertools.islice(contents, 32)):
                yield pa.array(output_batch, pa.binary())

    # Materialize the listing: a retried task could see different files, leaving them only partially read.
    listing = materialize(listing.select("file_path", "landed_at", "n_bytes"))
    chunks = _with_chunk_numbers(listing, piece_bytes).repartition(
        get_task_count(spark), "file_path", "piece_no"
    )
    return chunks.withColumn(
        "content", read_chunks("file_path", "is_split", "piece_no")
    )


def snapshot_files(files: DataFrame) -> DataFrame:
    """Materialize rows of file contents as Parquet so that downstream steps don't reopen many small files."""
    # Keep row groups small, because readers load thousands of rows from a group at a time.
    parquet_options = {
        "parquet.block.size": 32 * CHUNK_BYTES,
        "parquet.page.size.row.check.min": 4,
    }
    return materialize_as_parquet(files, "uploads", parquet_options)


def stream_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """Stream the files that arrive in ``<root>/*/orders`` as (file_path, landed_at, file_bytes) rows.

    Files must appear atomically, e.g. by a rename. The stream skips zero-byte files, hidden files and re-uploads
    to the same path; run an occasional batch import into the same store to record verdicts for those.
    """
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files = spark.readStream.load(
        Folder(spark, root).absolute_glob(f"*/{ORDERS_SUBFOLDER}"), "binaryFile", schema
    )
    return files.selectExpr(
        "substring_index(path, '/', -3) AS file_path",
        "timestamp_ntz '1970-01-01' + unix_millis(modificationTime) * INTERVAL 1 MILLISECOND AS landed_at",
        "content AS file_bytes",
    )


def unpack_to_folder(files: DataFrame, root: str) -> None:
    """Write (file_path, file_bytes) rows as ``<folder>/<subfolder>/<name>`` files under a new ``root``.

    Paths with any other structure are skipped, because imports never read them.
    """
    tree = Folder.new(files.sparkSession, root).for_tasks()

    def write_files(batches):
        for batch in batches:
            for file_path, content in zip(
                batch["file_path"].to_pylist(), batch["file_bytes"]
            ):
                with tree.file_system.open_output_stream(
                    tree.make_room(file_path), compression=None
                ) as file:
                    file.write(content.as_buffer())
            yield batch.select(["file_path"])

    valid_files = files.filter("size(split(file_path, '/')) = 3").select(
        "file_path", "file_bytes"
    )
    repartition_if_small(valid_files, "file_path").mapInArrow(
        write_files, "file_path string"
    ).write.save(format="noop", mode="append")


def _with_chunk_numbers(files: DataFrame, piece_bytes: int) -> DataFrame:
    is_split = f"endswith(file_path, '{CSV_SUFFIX}') AND n_bytes > {MAX_WHOLE_FILE_CHUNKS * piece_bytes} AS is_split"
    chunk_no = f"explode(sequence(0, IF(is_split, int((n_bytes - 1) DIV {piece_bytes}), 0))) AS piece_no"
    return files.selectExpr("*", is_split).selectExpr("*", chunk_no)
