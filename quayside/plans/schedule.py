"""Nightly incremental import job."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quayside.config import Config
from quayside.plans.import_run import (
    DEFAULT_OPTIONS,
    ImportOptions,
    get_processed_files,
    import_records,
    screen_blocks,
)
from quayside.scaling.joins import anti_join
from quayside.scaling.scratch import scratch_folder
from quayside.sinks.store import Store
from quayside.sources.csv_files import read_blocks
from quayside.sources.folders import Folder
from quayside.sources.landing import read_uploads_from_table


def import_by_day(
    files: DataFrame,
    config: Config,
    store: Store,
    until: date = date.max,
    options: ImportOptions = DEFAULT_OPTIONS,
) -> None:
    """Import unprocessed files in one run per landing date, oldest first, up to and including ``until``.

    Each run is timestamped at the following midnight and reads the ledger written by earlier runs. The backlog is
    parsed once, however many days it spans. The job is idempotent: nothing is written if there are no new files.
    A late-arriving file triggers an additional run for its landing date.
    """
    landing_date = col("landed_at").cast("date")
    pending = anti_join(files.filter(landing_date <= until), get_processed_files(store))
    records = screen_blocks(
        read_blocks(read_uploads_from_table(pending)), config, options
    )
    backlog = Folder(store.spark, scratch_folder(store.spark, "backlog"))
    records.withColumn("day", landing_date).write.partitionBy("day").parquet(
        backlog.path
    )

    for partition_dir in backlog.glob("day=*"):
        date_str = partition_dir.removeprefix("day=")
        n_prior_runs = sum(
            batch_id.startswith(f"{date_str}.") for batch_id in store.batches()
        )
        daily_records = store.spark.read.schema(records.schema).parquet(
            f"{backlog.path}/{partition_dir}"
        )
        run_time = datetime.fromisoformat(date_str) + timedelta(days=1)
        import_records(
            daily_records,
            config,
            store,
            run_time,
            f"{date_str}.{n_prior_runs + 1}",
            options,
        )
