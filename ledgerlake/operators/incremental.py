"""Watermark filters and upserts for incremental loads.

The target is joined to new rows only through semi and anti joins, so it is not shuffled when the delta is
small enough to broadcast. Passing ``row_count`` prevents a large delta from being broadcast.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import timestamp_literal
from ledgerlake.operators.joins import join_null_safe, hint_merge_join_if_large
from ledgerlake.operators.latest import get_latest_per_key
from ledgerlake.schema import DATE, LOAD_DAY_COLUMN

DEFAULT_HIGH_WATER_MARK = datetime(1900, 1, 1)


def filter_incremental_rows(
    source_df: DataFrame, target_df: DataFrame | None, column: str = "loaded_at"
) -> DataFrame:
    """Return source rows strictly after the target's high-water mark, or all rows if there is no target."""
    if target_df is None:
        return source_df
    return filter_after_watermark(
        source_df,
        target_df.agg(
            F.coalesce(F.max(column), timestamp_literal(DEFAULT_HIGH_WATER_MARK))
        ).scalar(),
        column,
    )


def filter_after_watermark(
    df: DataFrame, watermark: Column, column: str = "loaded_at"
) -> DataFrame:
    """Return rows strictly after ``watermark``.

    Spark doesn't push TIMESTAMP_NTZ predicates down to Parquet. If the partition column is present, it is
    filtered too, so that partition pruning skips the files of earlier days.
    """
    if column == "loaded_at" and LOAD_DAY_COLUMN in df.columns:
        df = df.filter(F.col(LOAD_DAY_COLUMN) >= watermark.cast(DATE)).drop(
            LOAD_DAY_COLUMN
        )
    return df.filter(F.col(column) > watermark)


def upsert(
    target_df: DataFrame, delta_df: DataFrame, keys: Sequence[str] = ("transaction_id",)
) -> DataFrame:
    """Upsert ``delta_df`` into ``target_df``, replacing rows with matching keys and inserting the rest.

    Duplicate keys in ``delta_df`` are ambiguous and fail the job.
    Use ``upsert_latest`` to deduplicate them instead.
    """
    duplicate_error = F.raise_error(
        F.concat(F.lit("the delta repeats the key "), F.concat_ws(", ", *keys))
    )
    delta_keys_df = delta_df.groupBy(*keys).agg(
        F.when(F.count("*") == 1, True).otherwise(duplicate_error).alias("_once")
    )
    return join_null_safe(
        target_df, delta_keys_df.filter("_once"), keys, "left_anti"
    ).unionByName(delta_df)


def upsert_latest(
    target_df: DataFrame,
    delta_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_count: int | None = None,
) -> DataFrame:
    """Upsert the latest delta row for each key, equivalent to applying several deltas in order with ``upsert``."""
    unchanged_df = join_null_safe(
        target_df,
        hint_merge_join_if_large(delta_df.select(*keys), row_count),
        keys,
        "left_anti",
    )
    return unchanged_df.unionByName(get_latest_per_key(delta_df, keys, order_by))


def build_upsert_delta(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_count: int | None = None,
) -> DataFrame:
    """Build a delta for out-of-order data: for each source key, the latest row across source and target."""
    matched_df = join_null_safe(
        target_df,
        hint_merge_join_if_large(source_df.select(*keys).distinct(), row_count),
        keys,
        "left_semi",
    )
    return get_latest_per_key(matched_df.unionByName(source_df), keys, order_by)


def exclude_existing_rows(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return source rows that are not in ``target_df``, using null-safe equality."""
    existing_df = join_null_safe(target_df, source_df, source_df.columns, "left_semi")
    return join_null_safe(source_df, existing_df, source_df.columns, "left_anti")
