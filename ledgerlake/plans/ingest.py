"""Exactly-once ingestion of landing files into bronze.

A file log stored next to bronze has one row per file load and per quarantined file. Each batch is logged
before it is appended to bronze, and its log entries take effect only once that append commits. An
interrupted load therefore neither loses nor duplicates data.
"""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.dates import to_naive_utc, timestamp_literal, utc_now
from ledgerlake.operators.latest import get_latest_per_key
from ledgerlake.schema import BRONZE_SCHEMA, FILE_LOG_SCHEMA
from ledgerlake.sources.landing import (
    Delivery,
    file_names_to_df,
    list_files,
    with_lineage,
)
from ledgerlake.sources.warehouse import Table

log = logging.getLogger(__name__)

TRUNCATED_FILE_REASON = "the file ends inside a quoted value"


def ingest_new_files(
    spark: SparkSession,
    landing_dir: str,
    bronze: Table,
    loaded_at: datetime | None = None,
) -> None:
    """Append new files in ``landing_dir`` to bronze, skipping file names that were already loaded.

    A truncated file is quarantined in full without blocking the others, and is retried on every later run.
    """
    load_files(
        landing_dir,
        find_unloaded_files(list_files(spark, landing_dir), bronze),
        bronze,
        to_naive_utc(loaded_at or utc_now()),
    )


def load_files(
    landing_dir: str,
    file_names: Sequence[str],
    bronze: Table,
    loaded_at: datetime,
    batch_id: int | None = None,
) -> None:
    """Append the given files as one batch, even if they were already loaded. No other files are read."""
    if not file_names and batch_id is None:
        bronze.touch(BRONZE_SCHEMA, loaded_at)
        return
    spark = bronze.spark
    batch_id = bronze.next_batch_id if batch_id is None else batch_id
    with Delivery(spark, landing_dir, file_names) as delivery:
        for file_name in delivery.cut_off:
            log.warning("%s is held back: %s", file_name, TRUNCATED_FILE_REASON)
        new_entries_df = file_names_to_df(spark, file_names).select(
            "source_file_name",
            timestamp_literal(loaded_at).alias("loaded_at"),
            F.lit(batch_id).cast("long").alias("batch_id"),
            F.when(
                F.col("source_file_name").isin(delivery.cut_off), TRUNCATED_FILE_REASON
            ).alias("held_because"),
        )
        prior_entries_df = read_file_log(bronze).filter(
            F.isnull("held_because") | ~F.col("source_file_name").isin(list(file_names))
        )
        _log_table(bronze).replace(
            prior_entries_df.union(new_entries_df).coalesce(1), loaded_at
        )
        bronze.append(
            with_lineage(delivery.rows(), loaded_at),
            loaded_at,
            batch_id,
            by_load_day=True,
        )


def read_file_log(bronze: Table) -> DataFrame:
    """Read committed entries: ``source_file_name``, ``loaded_at``, ``batch_id`` and, if quarantined, ``held_because``."""
    table = _log_table(bronze)
    entries_df = (
        table.read()
        if table.exists()
        else bronze.spark.read.schema(FILE_LOG_SCHEMA).parquet()
    )
    return entries_df.filter(F.col("batch_id") < bronze.next_batch_id)


def get_file_loads(bronze: Table) -> DataFrame:
    """Return ``source_file_name`` and ``loaded_at`` for every successful load, including files with no records."""
    return (
        read_file_log(bronze)
        .filter(F.isnull("held_because"))
        .select("source_file_name", "loaded_at")
    )


def get_quarantined_files(bronze: Table) -> DataFrame:
    """Return each quarantined file's ``source_file_name``, ``reason`` and last attempt time (``tried_at``)."""
    quarantined_df = read_file_log(bronze).filter(F.isnotnull("held_because"))
    return quarantined_df.selectExpr(
        "source_file_name", "held_because AS reason", "loaded_at AS tried_at"
    )


def get_superseded_loads(bronze: Table) -> DataFrame:
    """Return the rows of ``get_file_loads`` that were superseded by a later load of the same file."""
    return get_file_loads(bronze).exceptAll(
        get_latest_per_key(get_file_loads(bronze), ["source_file_name"], ["loaded_at"])
    )


def find_unloaded_files(
    files_df: DataFrame, bronze: Table, since: datetime | None = None
) -> list[str]:
    """Return the file names in ``files_df`` not yet loaded into bronze, ignoring loads before ``since`` if given."""
    loaded_df = (
        get_file_loads(bronze).filter(F.col("loaded_at") >= timestamp_literal(since))
        if since
        else get_file_loads(bronze)
    )
    return sorted(
        {
            row.source_file_name
            for row in files_df.join(
                loaded_df, "source_file_name", "left_anti"
            ).collect()
        }
    )


def _log_table(bronze: Table) -> Table:
    return Table(bronze.spark, f"{bronze.folder.path}_files")
