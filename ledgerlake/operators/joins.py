"""Equi-joins on shared column names, for nullable or skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.nulls import all_not_null

# Each broadcast key uses well over 100 bytes of memory, regardless of its size on disk.
MAX_BROADCAST_ROWS = 200_000


def hint_merge_join_if_large(df: DataFrame, row_count: int | None) -> DataFrame:
    """Hint a sort-merge join, which can spill to disk, if ``row_count`` is large. Otherwise let Spark choose.

    Spark estimates size from the compressed files, so it could broadcast millions of highly compressed ids.
    """
    return (
        df.hint("merge")
        if row_count is not None and row_count > MAX_BROADCAST_ROWS
        else df
    )


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), conditions, how
    ).drop(*right_aliases.values())


def join_skewed(
    skewed_df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed DataFrame to an aggregate grouped by the join keys. Null keys never match.

    Adaptive query execution splits a skewed partition only if both sides were shuffled for the join.
    An aggregate is already partitioned by its keys and skips that shuffle, so a plain join would send a
    hot key to one task. Null-safe keys are hashed differently, which reshuffles the small side and allows
    the large side to be split.
    """
    return join_null_safe(skewed_df, agg_df.filter(all_not_null(*keys)), keys, how)
