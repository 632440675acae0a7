"""Ranking amounts within groups.

A row's rank is one plus the number of rows in its group with a greater amount. Nulls rank first, ties
share a rank, and null group keys form their own group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerlake.functions.measures import zero_if_null
from ledgerlake.operators.joins import join_null_safe
from ledgerlake.operators.running import with_running_aggregates

# A bucket of width 1,000.00 holds at most 100,000 distinct amounts.
RANK_BUCKET_WIDTH = 1000


def rank_in_small_groups(group_cols: Sequence[str], amount_col: str) -> Column:
    """Rank with a plain window. Use when each group fits in one task, or for top-N queries."""
    return F.rank().over(_descending_window(group_cols, amount_col))


def with_rank(
    df: DataFrame, group_cols: Sequence[str], amount_col: str, rank_col: str
) -> DataFrame:
    """Add each row's rank as ``rank_col``, without sorting an entire group in one task.

    Rows are counted per distinct amount, collapsing ties to one row. Ranks come from a bucketed running sum of the counts.
    """
    bucket = F.floor(F.col(amount_col) / RANK_BUCKET_WIDTH)
    offset_cents = (F.pmod(amount_col, F.lit(RANK_BUCKET_WIDTH)) * 100).cast("long")
    counts_df = df.groupBy(*group_cols, amount_col).agg(F.count("*").alias(rank_col))
    cumulative_df = with_running_aggregates(
        counts_df,
        group_cols,
        (-bucket, -offset_cents),
        {rank_col: F.sum},
        strictly_before=True,
    )
    return join_null_safe(
        df,
        cumulative_df.withColumn(rank_col, (zero_if_null(rank_col) + 1).cast("int")),
        [*group_cols, amount_col],
    )


def weighted_rank(
    group_cols: Sequence[str], amount_col: str, weight_col: str
) -> Column:
    """Rank like ``rank_in_small_groups``, counting each row ``weight_col`` times."""
    window = _descending_window(group_cols, amount_col)
    ties_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    return F.sum(weight_col).over(window) - F.sum(weight_col).over(ties_window) + 1


def _descending_window(group_cols: Sequence[str], order_col: str) -> WindowSpec:
    return Window.partitionBy(*group_cols).orderBy(F.desc_nulls_first(order_col))
