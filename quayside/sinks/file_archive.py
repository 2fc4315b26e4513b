"""Archive each processed file to the order logs or the error logs, according to its disposition."""

import posixpath
import shutil
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.scaling.scratch import materialize
from quayside.scaling.sizing import get_task_count
from quayside.sources.folders import Folder


def archive_files(
    dispositions: DataFrame, landing_folder: str, archive_folder: str
) -> DataFrame:
    """Copy each ``source_path`` to its ``destination_path``, and return both with ``n_bytes``.

    Each copy is atomic and overwrites any existing file with the same name, so use a separate ``archive_folder``
    per run to keep every version. Source files are left in place; imports skip them based on their disposition.
    """
    spark = dispositions.sparkSession
    landing, archive = (
        Folder(spark, folder).for_tasks() for folder in (landing_folder, archive_folder)
    )

    def copy_file(source_path, destination_path):
        target_path = archive.make_room(destination_path)
        temp_path = f"{posixpath.dirname(target_path)}/.copy-{uuid.uuid4().hex}"
        with landing.open(
            source_path
        ) as source, archive.file_system.open_output_stream(temp_path) as destination:
            shutil.copyfileobj(source, destination)
            n_bytes = source.size()
        archive.file_system.move(temp_path, target_path)
        return n_bytes

    def copy_files(batches):
        for batch in batches:
            yield batch.append_column(
                "n_bytes",
                pa.array(
                    [copy_file(**paths) for paths in batch.to_pylist()], pa.int64()
                ),
            )

    paths = dispositions.select("source_path", "destination_path").repartition(
        get_task_count(spark), "source_path"
    )
    return materialize(
        paths.mapInArrow(
            copy_files, "source_path string, destination_path string, n_bytes bigint"
        )
    )
