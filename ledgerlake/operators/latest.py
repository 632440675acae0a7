"""Deduplication to the latest row per key.

Throughout the library, the latest row is the greatest by ``order_by``, with the remaining columns as
tie-breakers from left to right and nulls ranking highest. Only identical rows tie, so the result is
deterministic regardless of input order or partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, with all its columns.

    Spark also applies the window group limit before the shuffle, so each task emits one row per key.
    """
    window = Window.partitionBy(*keys).orderBy(*_latest_first_order(df, keys, order_by))
    return (
        df.withColumn("_place", F.row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def get_superseded_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return exactly the rows that ``get_latest_per_key`` drops.

    A single window would send all rows of a key to one task. Instead, rows are ranked within their
    input partition first, and only each partition's top row is ranked globally.
    """
    sort_order = _latest_first_order(df, keys, order_by)
    local_window = Window.partitionBy(*keys, "_heat").orderBy(*sort_order)
    global_window = Window.partitionBy(
        *keys, F.when(F.col("_lost_heat"), F.col("_heat"))
    ).orderBy(*sort_order)
    return (
        df.withColumn("_heat", F.spark_partition_id())
        .repartition(*keys, "_heat")
        .withColumn("_lost_heat", F.row_number().over(local_window) > 1)
        .withColumn("_lost_final", F.row_number().over(global_window) > 1)
        .filter("_lost_heat OR _lost_final")
        .select(*df.columns)
    )


def build_sort_key(columns: Sequence[str]) -> Column:
    """Build a struct whose ``max`` selects the latest row, for use in aggregates and running windows.

    Structs sort nulls lowest, so each value is preceded by an is-null flag to rank them highest.
    """
    return F.struct(
        *[
            field
            for name in columns
            for field in (F.isnull(name).alias(f"_no_{name}"), name)
        ]
    )


def _latest_first_order(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[Column]:
    tie_breakers = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    return [F.desc_nulls_first(name) for name in (*order_by, *tie_breakers)]
