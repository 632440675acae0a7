"""The end-to-end pipeline, triggered by file arrival."""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.dates import to_naive_utc, timestamp_literal, utc_now
from ledgerlake.operators.incremental import filter_after_watermark
from ledgerlake.plans.increments import promote
from ledgerlake.plans.ingest import (
    get_quarantined_files,
    load_files,
    find_unloaded_files,
)
from ledgerlake.session import run_concurrently
from ledgerlake.silver.checks import run_quality_checks
from ledgerlake.silver.clean import clean_banking
from ledgerlake.silver.quarantine import invalid_rows, valid_rows
from ledgerlake.sources.landing import list_files, stream_files
from ledgerlake.sources.warehouse import Table, Warehouse
from ledgerlake.streaming.runner import start

_TICK = timedelta(microseconds=1)


def continuous_refresh(
    landing: str,
    warehouse: Warehouse,
    every: str | None = None,
    max_files_per_batch: int | None = None,
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Process each batch of new files through bronze, quality checks, silver, customer history and gold.

    The daily load rebuilds silver and aborts on any invalid row, but a continuous load can do neither.
    This job cleans only new rows, quarantines rows that fail a check, and upserts redelivered
    transactions into the fact table. Each batch's check results are appended to ``silver/check_log``.
    Truncated files are quarantined and retried whenever other files arrive. This job requires a
    dedicated warehouse.
    """

    def process_batch(new_files_df: DataFrame, batch_id: int) -> None:
        bronze = warehouse.bronze
        if not bronze.has_batch(batch_id):
            retry_files_df = list_files(bronze.spark, landing).join(
                get_quarantined_files(bronze), "source_file_name", "left_semi"
            )
            stamp = _next_monotonic_timestamp(bronze.stamp, to_naive_utc(clock()))
            load_files(
                landing,
                find_unloaded_files(new_files_df.union(retry_files_df), bronze),
                bronze,
                stamp,
                batch_id,
            )
        # A replayed batch resumes from its stored rows and timestamp, so it produces the same result.
        promote(
            _validate_and_store_batch(
                _read_last_batch(bronze), warehouse, bronze.stamp, batch_id
            ),
            warehouse,
            bronze.stamp,
        )

    file_stream = stream_files(warehouse.spark, landing, max_files_per_batch)
    return start(file_stream, warehouse.bronze.checkpoint, process_batch, every=every)


def _validate_and_store_batch(
    raw_df: DataFrame, warehouse: Warehouse, stamp: datetime, batch_id: int
) -> DataFrame:
    """Write the batch's check results, invalid rows and valid rows, then return the valid rows."""
    # A literal timestamp lets Spark skip sorting the wide rows by load day before writing them.
    raw_df = raw_df.withColumn("loaded_at", timestamp_literal(stamp))
    results_df = run_quality_checks(clean_banking(raw_df)).withColumn(
        "loaded_at", timestamp_literal(stamp)
    )
    write_tasks = [
        partial(warehouse.check_log.append, results_df, stamp, batch_id),
        partial(warehouse.quarantine.append, invalid_rows(raw_df), stamp, batch_id),
        partial(
            warehouse.silver.append,
            valid_rows(raw_df),
            stamp,
            batch_id,
            by_load_day=True,
        ),
    ]
    run_concurrently(warehouse.spark, write_tasks)
    return _read_last_batch(warehouse.silver)


def _read_last_batch(table: Table) -> DataFrame:
    """Read the latest batch, which is a single write. Filtering by load day would rescan that day's earlier batches."""
    return filter_after_watermark(
        table.read_last_write(), timestamp_literal(table.stamp - _TICK)
    )


def _next_monotonic_timestamp(last: datetime | None, now: datetime) -> datetime:
    """Return a timestamp after ``last`` even if the clock hasn't advanced, since versions are ordered by timestamp."""
    return now if last is None else max(now, last + _TICK)
