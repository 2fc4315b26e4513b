"""Backfill a streaming job from a table."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import format_string, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from quayside.scaling.sizing import repartition_if_small
from quayside.sources.folders import Folder

# A table sorted by arrival yields few files per delivery. Small row groups let many tasks read one file in parallel.
_SMALL_ROW_GROUPS = {"parquet.block.size": 4 << 20}


def replay(
    df: DataFrame,
    arrival_order: Column,
    job: Callable[[DataFrame], DataStreamWriter],
    source_dir: str,
    name: str,
    deliveries: int = 3,
) -> None:
    """Replay ``df`` through a streaming job in ``deliveries`` of similar size, ordered by the integer ``arrival_order``.

    The job stops after each delivery and resumes from its checkpoint for the next, like a scheduled stream. The
    checkpoint references files in ``source_dir``, so the two must be kept together. Rows are staged there once per
    ``name``: reusing a name only processes pending deliveries, while a new name feeds more rows to the same job.
    """
    spark = df.sparkSession
    folder = Folder(spark, source_dir)
    if f"pending/{name}" not in folder.glob("pending/*"):
        staging = f"staging/{uuid.uuid4().hex}"
        _write_deliveries(df, arrival_order, deliveries, f"{folder.path}/{staging}")
        folder.move(staging, f"pending/{name}")

    def process_available() -> None:
        stream = spark.readStream.schema(df.schema).parquet(
            folder.absolute_glob("arrived-*")
        )
        job(stream).trigger(availableNow=True).start().awaitTermination()

    if folder.glob("arrived-*"):
        process_available()
    for pending in folder.glob(f"pending/{name}/delivery=*"):
        folder.move(pending, f"arrived-{name}-{pending.rpartition('=')[2]}")
        process_available()


def _write_deliveries(
    df: DataFrame, arrival_order: Column, deliveries: int, folder: str
) -> None:
    """Write one subfolder per delivery. Empty input yields one empty delivery, so the job still creates its tables."""
    percentiles = [index / deliveries for index in range(deliveries)]
    boundaries = df.agg(
        percentile_approx(arrival_order, percentiles, accuracy=100)
    ).first()[0]
    if not boundaries:
        df.write.parquet(f"{folder}/delivery=none")
        return
    delivery_no = sum(
        ((arrival_order > boundary).cast("int") for boundary in boundaries[1:]), lit(0)
    )
    with_delivery = repartition_if_small(df, arrival_order).withColumn(
        "delivery", format_string("%06d", delivery_no)
    )
    with_delivery.write.partitionBy("delivery").options(**_SMALL_ROW_GROUPS).parquet(
        folder
    )
