"""Distinct counts, percentiles and frequent items from mergeable sketches. Each scans once and shuffles only sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import truncate_to_month
from ledgerlake.functions.nulls import all_not_null
from ledgerlake.schema import MONEY

# A theta sketch of 2^14 hashes is exact up to that many customers, then has a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A KLL sketch of this size has a normalized rank error below 0.04% at 99% confidence.
QUANTILE_SKETCH_SIZE = 8192
# A frequent-items sketch that tracks this many values has a count error of at most 0.1% of the rows.
MAX_TRACKED_ITEMS = 2048
# Merge in two stages: with hundreds of thousands of tasks, a group has too many sketches for a single task.
NUM_MERGE_BUCKETS = 256

ACTIVITY_COLUMNS = ("customer_id", "account_id", "branch_id", "merchant_name")


def approx_active_customers(silver: DataFrame) -> DataFrame:
    """Estimate distinct customers per branch and month, per branch, per month and bank-wide.

    Distinct counts aren't additive, but sketches are mergeable, so all four levels roll up from the finest grain.
    """
    no_branch = F.isnull("branch_id")
    no_month = F.isnull("month_start")
    level = (
        F.when(no_branch & no_month, "bank")
        .when(no_branch, "month")
        .when(no_month, "branch")
    )
    return (
        silver.filter(
            all_not_null(
                "transaction_id", "customer_id", "branch_id", "transaction_date"
            )
        )
        .groupBy(
            "branch_id",
            truncate_to_month("transaction_date").alias("month_start"),
            _merge_bucket(),
        )
        .agg(
            F.count("*").alias("transactions"),
            F.theta_sketch_agg(F.xxhash64("customer_id"), DISTINCT_SKETCH_BITS).alias(
                "customers"
            ),
        )
        .cube("branch_id", "month_start")
        .agg(
            F.sum("transactions").alias("transaction_count"),
            F.theta_sketch_estimate(
                F.theta_union_agg("customers", DISTINCT_SKETCH_BITS)
            ).alias("active_customers"),
        )
        .select(level.otherwise("branch_month").alias("level"), "*")
    )


def approx_amount_percentiles(
    silver: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate amount percentiles per type and currency. Sketches hold cents, so each result is an observed amount."""
    group_cols = ["transaction_type", "currency"]
    ranks = F.array(*[F.lit(percentile / 100) for percentile in percentiles])
    merged_sketch = F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE)
    return (
        silver.filter(all_not_null("transaction_id", "amount"))
        .groupBy(*group_cols, _merge_bucket())
        .agg(
            F.count("*").alias("amounts"),
            F.kll_sketch_agg_bigint(
                (F.col("amount") * 100).cast("long"), QUANTILE_SKETCH_SIZE
            ).alias("sketch"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("amounts").alias("amount_count"),
            F.kll_sketch_get_quantile_bigint(merged_sketch, ranks).alias("cents"),
        )
        .select(
            *group_cols,
            "amount_count",
            *[
                (F.col("cents")[index].cast("decimal(20,0)") / 100)
                .cast(MONEY)
                .alias(f"p{percentile}_amount")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )


def approx_activity_concentration(
    silver: DataFrame,
    columns: Sequence[str] = ACTIVITY_COLUMNS,
    min_share: float = 0.01,
) -> DataFrame:
    """Return the values that make up at least ``min_share`` of a column's non-null rows, with estimated counts.

    The threshold is 25% below ``min_share``, so that an underestimate can't exclude a frequent value.
    """
    threshold = 0.75 * min_share
    if threshold * MAX_TRACKED_ITEMS < 15:
        raise ValueError(f"a share of {min_share} is within the error of the sketch")
    max_items = F.lit(MAX_TRACKED_ITEMS)
    merged_sketch = F.call_function("approx_top_k_combine", F.col("sketch"), max_items)
    estimates = F.call_function("approx_top_k_estimate", F.col("sketch"), max_items)
    return (
        silver.unpivot([], list(columns), "column_name", "column_value")
        .filter(F.isnotnull("column_value"))
        .groupBy("column_name", _merge_bucket())
        .agg(
            F.count("*").alias("rows"),
            F.call_function(
                "approx_top_k_accumulate", F.col("column_value"), max_items
            ).alias("sketch"),
        )
        .groupBy("column_name")
        .agg(F.sum("rows").alias("total_rows"), merged_sketch.alias("sketch"))
        .select(
            "column_name",
            "total_rows",
            F.inline(estimates).alias("column_value", "estimated_rows"),
        )
        .filter(F.col("estimated_rows") >= F.col("total_rows") * threshold)
        .select("column_name", "column_value", "estimated_rows", "total_rows")
    )


def _merge_bucket() -> Column:
    """Return the intermediate merge bucket for the current partition's sketches."""
    return (F.spark_partition_id() % NUM_MERGE_BUCKETS).alias("lane")
