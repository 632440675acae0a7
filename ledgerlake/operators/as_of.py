"""Point-in-time (as-of) join of events to a versioned history.

A range join would compare every event of a key with every version of that key. Instead, the history is
converted to change points, unioned with the events and forward-filled. Windows are partitioned by key
and day, so the join tolerates key skew on both sides.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.joins import join_null_safe, join_skewed
from ledgerlake.operators.running import day_bucket_order, with_running_aggregates
from ledgerlake.sources.scratch import Scratch


def as_of_join(
    events_df: DataFrame,
    history_df: DataFrame,
    key: str,
    time_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Return each event once, with a ``version`` struct of ``valid_from`` and ``columns``, or null if unmatched.

    If versions overlap, the latest ``valid_from`` takes precedence. Events with a null key or timestamp never match.
    """
    changes_df = build_version_timeline(
        history_df.filter(F.isnotnull(key)), key, columns
    ).select(
        key,
        F.col("since").alias(time_col),
        F.struct("since", "version").alias("_change"),
    )
    combined_df = events_df.unionByName(
        changes_df, allowMissingColumns=True
    ).withColumn("_is_event", F.isnull("_change"))
    filled_df = with_running_aggregates(
        combined_df, [key], day_bucket_order(time_col), {"_change": F.max}
    )
    return filled_df.filter("_is_event").select(*events_df.columns, "_change.version")


def build_version_timeline(
    history_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the effective ``version`` at each boundary (``since``) where one of a key's versions starts or ends.

    An older version becomes effective again when a newer, nested one ends, so the latest start alone is not
    enough. As in a segment tree, a key's boundaries are indexed and grouped into aligned blocks of 1, 2, 4, ...
    Each version is assigned to the two outermost blocks of each size that it fully covers, and each boundary
    looks up its enclosing block of each size. This produces O(n log n) rows instead of O(n^2) pairs.
    """
    bounds_df = history_df.filter(
        F.isnull("valid_to") | (F.col("valid_to") > F.col("valid_from"))
    ).select(
        key,
        F.struct("valid_from", *columns).alias("version"),
        F.posexplode(F.array_compact(F.array("valid_from", "valid_to"))).alias(
            "is_end", "since"
        ),
    )
    distinct_bounds_df = (
        bounds_df.select(key, "since").distinct().withColumn("moment", F.lit(1))
    )
    indexed_df = with_running_aggregates(
        distinct_bounds_df, [key], day_bucket_order("since"), {"moment": F.sum}
    )
    counts_df = distinct_bounds_df.groupBy(key).agg(F.count("*").alias("moments"))
    timeline_df = Scratch(history_df.sparkSession, "moments").keep(
        join_skewed(indexed_df, counts_df, [key])
    )

    size = F.col("size")
    block_keys = [key, "size", "block"]
    blocks_df = (
        bounds_df.join(timeline_df, [key, "since"])
        .groupBy(key, "version")
        .agg(
            F.min("moment").alias("first"),
            F.expr("if(max(is_end) = 1, max(moment), max(moments) + 1) AS `end`"),
        )
        .withColumn("size", F.explode(_block_sizes(F.col("end") - F.col("first"))))
        .withColumns(
            {
                "left": F.ceil(F.col("first") / size),
                "right": F.floor(F.col("end") / size) - 1,
            }
        )
        .filter(F.col("left") <= F.col("right"))
        .withColumn("block", F.explode(F.array("left", "right")))
        .groupBy(*block_keys)
        .agg(F.max("version").alias("version"))
    )
    lookups_df = timeline_df.withColumn(
        "size", F.explode(_block_sizes(F.col("moments")))
    )
    lookups_df = lookups_df.select(
        key, "size", F.floor(F.col("moment") / size).alias("block"), "since"
    )
    return (
        join_null_safe(lookups_df, blocks_df, block_keys, "left")
        .groupBy(key, "since")
        .agg(F.max("version").alias("version"))
    )


def _block_sizes(length: Column) -> Column:
    """Return an array of the powers of two up to and including ``length``."""
    exponents = F.sequence(F.lit(0), F.length(F.bin(length)) - 1)
    return F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("long"))
