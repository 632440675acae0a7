"""Skew-tolerant ``lag`` and ``lead``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import truncate_to_day


def with_previous_row(
    df: DataFrame,
    key: str,
    time_col: str,
    columns: Sequence[str],
    backwards: bool = False,
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the key's preceding row, or null for its first row.

    ``time_col`` sets the order and must be non-null and unique per key. A plain ``lag`` would sort all rows of
    a key in one task, so it runs within each day first, and only each day's first and last rows are windowed
    across days. ``backwards`` reverses the order to return the following row instead.
    """
    sort_order = F.desc(time_col) if backwards else F.asc(time_col)
    lag_expr = F.lag(F.struct(*columns))
    day_window = Window.partitionBy(key, "_day").orderBy(sort_order)
    is_interior_row = F.isnotnull("previous") & F.isnotnull("_next_time")
    cross_day_window = Window.partitionBy(
        key, F.when(is_interior_row, F.col("_day"))
    ).orderBy(sort_order)
    return (
        df.withColumn("_day", truncate_to_day(time_col))
        .withColumns(
            {
                "previous": lag_expr.over(day_window),
                "_next_time": F.lead(time_col).over(day_window),
            }
        )
        .select(
            *df.columns,
            F.coalesce("previous", lag_expr.over(cross_day_window)).alias("previous")
        )
    )
