"""SCD Type 2 history: one row per key and version, from ``valid_from`` (inclusive) to ``valid_to`` (exclusive)."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import timestamp_literal
from ledgerlake.functions.keys import surrogate_key
from ledgerlake.operators.joins import join_null_safe, join_skewed
from ledgerlake.operators.latest import build_sort_key
from ledgerlake.operators.previous import with_previous_row
from ledgerlake.operators.running import day_bucket_order, with_running_aggregates


def scd2_snapshot(
    history_df: DataFrame | None,
    current_df: DataFrame,
    key: str,
    check_cols: Sequence[str],
    as_of: datetime,
) -> DataFrame:
    """Return the history after applying a snapshot at ``as_of``. ``current_df`` must have one row per key.

    Open versions whose ``check_cols`` differ from the current row are closed, and keys left without
    an open version get a new one. Keys missing from ``current_df`` are unchanged.
    """
    snapshot_ts = timestamp_literal(as_of)
    candidates_df = _add_scd2_metadata(
        current_df.withColumns(
            {"valid_from": snapshot_ts, "valid_to": timestamp_literal(None)}
        ),
        key,
    )
    if history_df is None:
        return candidates_df

    # Compare only open versions, so closed versions pass through without a shuffle.
    open_df = history_df.filter(F.isnull("valid_to"))
    check_struct = F.struct(*check_cols)
    join_keys = [key, *check_cols]
    updated_df = (
        join_skewed(
            open_df, current_df.select(key, check_struct.alias("_now")), [key], "left"
        )
        .withColumn("valid_to", F.when(F.col("_now") != check_struct, snapshot_ts))
        .drop("_now")
    )
    new_versions_df = join_null_safe(
        candidates_df, open_df.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return (
        history_df.filter(F.isnotnull("valid_to"))
        .unionByName(updated_df)
        .unionByName(new_versions_df)
    )


def scd2_backfill(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    check_cols: Sequence[str],
    order_by: Sequence[str],
    run_col: str,
) -> DataFrame:
    """Backfill the history in a single job, equivalent to applying one snapshot per value of ``run_col``.

    Rows are deduplicated per key and run. A running maximum then gives the latest row as of each run, and
    a version opens wherever its ``check_cols`` change. Each step works within a day and then across days,
    so it scales to keys with any number of rows and runs.
    """
    sort_cols = [*order_by, *[name for name in columns if name != key]]
    per_run_df = df.groupBy(key, F.col(run_col).alias("valid_from")).agg(
        F.max(build_sort_key(sort_cols)).alias("_seen")
    )
    snapshots_df = (
        with_running_aggregates(
            per_run_df, [key], day_bucket_order("valid_from"), {"_seen": F.max}
        )
        .select(
            *[name if name == key else f"_seen.{name}" for name in columns],
            "valid_from",
        )
        .withColumn("_checked", F.struct(*check_cols))
    )
    changes_df = (
        with_previous_row(snapshots_df, key, "valid_from", ["_checked"])
        .filter("NOT previous._checked <=> _checked")
        .select(*columns, "valid_from")
    )
    versions_df = with_previous_row(
        changes_df, key, "valid_from", ["valid_from"], backwards=True
    )
    return _add_scd2_metadata(
        versions_df.select(
            *changes_df.columns, F.col("previous.valid_from").alias("valid_to")
        ),
        key,
    )


def _add_scd2_metadata(df: DataFrame, key: str) -> DataFrame:
    """Add the ``scd_id`` surrogate key and ``updated_at`` to rows that have ``valid_from`` and ``valid_to``."""
    data_cols = [name for name in df.columns if name not in ("valid_from", "valid_to")]
    scd_id = surrogate_key(key, "valid_from").alias("scd_id")
    return df.select(
        *data_cols,
        scd_id,
        F.col("valid_from").alias("updated_at"),
        "valid_from",
        "valid_to",
    )
