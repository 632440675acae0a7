"""Skew-tolerant running sums and maxima.

A plain window sorts all rows of a key in one task. Instead, rows are split into buckets and pre-aggregated,
and each bucket's window is seeded with one extra row holding the aggregate of all preceding buckets.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import truncate_to_day
from ledgerlake.schema import TIMESTAMP


def day_bucket_order(time_col: str) -> tuple[Column, Column]:
    """Return the (day, microseconds since midnight) ordering of a timestamp for ``with_running_aggregates``."""
    offset_seconds = (F.col(time_col) - truncate_to_day(time_col).cast(TIMESTAMP)).cast(
        "decimal(11,6)"
    )
    return truncate_to_day(time_col), (offset_seconds * 1_000_000).cast("long")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: tuple[Column, Column],
    aggregations: Mapping[str, Callable[[str], Column]],
    strictly_before: bool = False,
) -> DataFrame:
    """Replace each column in ``aggregations`` with its running ``F.sum`` or ``F.max`` per key.

    ``order`` is a (bucket, integer position within the bucket) pair; the null bucket sorts first. The frame includes
    all rows at the current position unless ``strictly_before`` is set. Null keys form their own group.
    """
    bucket, position = order
    bucketed_df = df.withColumns(
        {"_slice": bucket, "_position": F.coalesce(position, F.lit(0))}
    )
    prior_buckets_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_df = (
        bucketed_df.groupBy(*keys, "_slice")
        .agg(*[agg_func(name).alias(name) for name, agg_func in aggregations.items()])
        .withColumns(
            {
                name: agg_func(name).over(prior_buckets_window)
                for name, agg_func in aggregations.items()
            }
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(F.asc_nulls_first("_position"))
        .rangeBetween(
            Window.unboundedPreceding, -1 if strictly_before else Window.currentRow
        )
    )
    return (
        bucketed_df.unionByName(seed_df, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_func(name).over(running_window)
                for name, agg_func in aggregations.items()
            }
        )
        .filter(F.isnotnull("_position"))
        .select(*df.columns)
    )
