"""Integrity audits of the dimensions and customer history, and the resulting overcounts and omissions in reports."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlake.functions.dates import truncate_to_day, is_midnight, truncate_to_month
from ledgerlake.functions.measures import zero_if_null, count_percentage, sum_or_zero
from ledgerlake.gold.current import BRANCH_COLUMNS
from ledgerlake.gold.star import DIM_CUSTOMER_COLUMNS
from ledgerlake.operators.previous import with_previous_row

# Id columns of entities that must belong to exactly one customer.
CUSTOMER_OWNED_ID_COLUMNS = ("account_id", "credit_card_id", "loan_id", "complaint_id")
# Foreign key columns of the transaction fact table.
FACT_FOREIGN_KEYS = ("customer_id", "branch_id", "loan_id", "date_key")


def dimension_key_conflicts(silver: DataFrame) -> DataFrame:
    """Find customers and branches with multiple dimension rows, and the amount that reports overcount as a result."""
    customer_conflicts = _find_key_conflicts(silver, "customer", DIM_CUSTOMER_COLUMNS)
    return customer_conflicts.unionByName(
        _find_key_conflicts(silver, "branch", BRANCH_COLUMNS)
    )


def ownership_conflicts(
    silver: DataFrame, columns: Sequence[str] = CUSTOMER_OWNED_ID_COLUMNS
) -> DataFrame:
    """Find accounts, cards, loans and complaints linked to multiple customers, with the min and max customer id.

    The exposure report attributes such a loan to each customer in full. Each id is deduplicated to one row per
    customer before the shuffle, and its customers are counted rather than collected into a list.
    """
    return (
        silver.filter(F.isnotnull("customer_id"))
        .unpivot("customer_id", list(columns), "column_name", "business_key")
        .filter(F.isnotnull("business_key"))
        .distinct()
        .groupBy("column_name", "business_key")
        .agg(
            F.count("*").alias("customer_count"),
            F.min("customer_id").alias("first_customer_id"),
            F.max("customer_id").alias("last_customer_id"),
        )
        .filter("customer_count > 1")
    )


def fact_orphans(fact: DataFrame, *parents: DataFrame) -> DataFrame:
    """For each of ``FACT_FOREIGN_KEYS``, count the fact rows with no match in ``parents``, which an inner join drops.

    A parent is a table with any of those columns. ``date_key`` is compared at day granularity, and null keys are
    ignored. Each table is scanned once and aggregated to one row per key before the shuffle.
    """
    parent_keys = [
        _keys(parent).withColumn("is_known", F.lit(True)) for parent in parents
    ]
    fact_keys = _keys(fact, "amount").withColumn("is_known", F.lit(False))
    is_orphan = ~F.col("is_known")
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            parent_keys,
            fact_keys,
        )
        .groupBy("column_name", "key")
        .agg(
            F.count_if(is_orphan).alias("rows"),
            F.sum("amount").alias("amount"),
            F.max("is_known").alias("is_known"),
        )
        .filter("rows > 0")
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("referring_rows"),
            F.count_if(is_orphan).alias("missing_keys"),
            zero_if_null(F.sum(F.when(is_orphan, F.col("rows")))).alias("orphan_rows"),
            sum_or_zero(F.when(is_orphan, F.col("amount"))).alias("orphan_amount"),
        )
    )


def monthly_report_coverage(transactions: DataFrame) -> DataFrame:
    """Compute each month's coverage by the published monthly reports, which only include midnight transactions."""
    total_count = F.count("*")
    reported_count = F.count_if(is_midnight("date_key"))
    return transactions.groupBy(truncate_to_month("date_key").alias("month_start")).agg(
        total_count.alias("transaction_count"),
        sum_or_zero("amount").alias("total_amount"),
        reported_count.alias("reported_count"),
        sum_or_zero(F.when(is_midnight("date_key"), F.col("amount"))).alias(
            "reported_amount"
        ),
        count_percentage(reported_count, total_count).alias("reported_pct"),
    )


def history_integrity(history: DataFrame) -> DataFrame:
    """Check that each customer has exactly one open version and no gaps or overlaps between versions."""
    valid_from = F.col("valid_from")
    previous_valid_to = F.col("previous.valid_to")
    overlaps = F.isnotnull("previous") & (
        previous_valid_to.isNull() | (previous_valid_to > valid_from)
    )
    return (
        with_previous_row(history, "customer_id", "valid_from", ["valid_to"])
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("version_count"),
            F.count_if(F.isnull("valid_to")).alias("open_versions"),
            F.count_if(previous_valid_to < valid_from).alias("gap_count"),
            F.count_if(overlaps).alias("overlap_count"),
        )
        .withColumn(
            "is_sound",
            F.expr("open_versions = 1 AND gap_count = 0 AND overlap_count = 0"),
        )
    )


def _find_key_conflicts(
    silver: DataFrame, dimension: str, columns: Sequence[str]
) -> DataFrame:
    """Find duplicate business keys in one scan by aggregating transactions per dimension row, then per key."""
    key_col, row_count = columns[0], F.count("*")
    return (
        silver.filter(F.isnotnull(key_col))
        .groupBy(*columns)
        .agg(
            F.count("transaction_id").alias("transactions"),
            F.sum(F.when(F.isnotnull("transaction_id"), F.col("amount"))).alias(
                "value"
            ),
        )
        .groupBy(F.col(key_col).alias("business_key"))
        .agg(
            row_count.alias("dimension_rows"),
            F.sum("transactions").alias("transaction_count"),
            (sum_or_zero("value") * (row_count - 1))
            .cast(DecimalType(38, 2))
            .alias("overcounted_amount"),
        )
        .filter("dimension_rows > 1")
        .select(F.lit(dimension).alias("dimension"), "*")
    )


def _keys(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot the foreign key columns into (``column_name``, ``key``) rows, casting to string and dropping nulls."""
    key_cols = [name for name in FACT_FOREIGN_KEYS if name in df.columns]
    casts = {
        name: (truncate_to_day(name) if name == "date_key" else F.col(name)).cast(
            "string"
        )
        for name in key_cols
    }
    return (
        df.withColumns(casts)
        .unpivot(list(extra_cols), key_cols, "column_name", "key")
        .filter(F.isnotnull("key"))
    )
