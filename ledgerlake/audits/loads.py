"""Audits of each load and its effect on the stored transaction fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import truncate_to_day, truncate_to_month
from ledgerlake.functions.measures import zero_if_null, total, sum_or_zero
from ledgerlake.schema import MONEY_TOTAL, TRANSACTION_VALUE_COLUMNS

LATE_AFTER_DAYS = 2


def load_audit(silver: DataFrame) -> DataFrame:
    """Return the row count, total amount, date range, and late and resent row counts for each file and load."""
    load_keys = ["source_file_name", "loaded_at"]
    is_late = (
        F.datediff(truncate_to_day("loaded_at"), truncate_to_day("transaction_date"))
        >= LATE_AFTER_DAYS
    )
    load_stats = silver.groupBy(*load_keys).agg(
        F.count("*").alias("row_count"),
        total("amount").alias("total_amount"),
        F.min("transaction_date").alias("first_transaction_date"),
        F.max("transaction_date").alias("last_transaction_date"),
        F.count_if(is_late).alias("late_rows"),
    )
    # Pre-aggregate so that the window sees one row per id and load, however many duplicates there are.
    resent_counts = (
        silver.filter(F.isnotnull("transaction_id"))
        .groupBy("transaction_id", *load_keys)
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "first_loaded_at",
            F.min("loaded_at").over(Window.partitionBy("transaction_id")),
        )
        .filter("loaded_at > first_loaded_at")
        .groupBy(*load_keys)
        .agg(F.sum("copies").alias("resent_rows"))
    )
    return load_stats.join(resent_counts, load_keys, "left").withColumn(
        "resent_rows", zero_if_null("resent_rows")
    )


def fact_reconciliation(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Reconcile transactions by month, classifying them as ``only_stored``, ``only_silver``, ``same`` or ``different``.

    Both inputs must have one row per id. The load timestamp is excluded from the comparison.
    """
    values = F.struct(*TRANSACTION_VALUE_COLUMNS)
    outcome = (
        F.when(F.isnull("silver"), "only_stored")
        .when(F.isnull("stored"), "only_silver")
        .when(F.col("stored") == F.col("silver"), "same")
        .otherwise("different")
    )
    return (
        stored.select("transaction_id", values.alias("stored"))
        .join(
            expected.select("transaction_id", values.alias("silver")),
            "transaction_id",
            "full",
        )
        .withColumn("date_key", F.coalesce("stored", "silver")["date_key"])
        .groupBy(
            truncate_to_month("date_key").alias("month_start"), outcome.alias("outcome")
        )
        .agg(
            F.count("*").alias("transaction_count"),
            sum_or_zero("stored.amount").alias("stored_amount"),
            sum_or_zero("silver.amount").alias("silver_amount"),
        )
    )


def monthly_restatement(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Return the branch-months whose count or amount would change if ``delta`` (one row per id) were upserted."""
    upserted_ids = delta.select("transaction_id", F.lit(True).alias("is_replaced"))
    included_before = F.col("counts_before")
    included_after = F.col("counts_after")
    return (
        stored.join(upserted_ids, "transaction_id", "left")
        .select(
            *stored.columns,
            F.lit(True).alias("counts_before"),
            F.isnull("is_replaced").alias("counts_after")
        )
        .unionByName(
            delta.withColumns(
                {"counts_before": F.lit(False), "counts_after": F.lit(True)}
            )
        )
        .groupBy("branch_id", truncate_to_month("date_key").alias("month_start"))
        .agg(
            F.count_if(included_before).alias("count_before"),
            F.count_if(included_after).alias("count_after"),
            sum_or_zero(F.when(included_before, F.col("amount"))).alias(
                "amount_before"
            ),
            sum_or_zero(F.when(included_after, F.col("amount"))).alias("amount_after"),
        )
        .filter("count_before != count_after OR amount_before != amount_after")
        .withColumn(
            "amount_change",
            (F.col("amount_after") - F.col("amount_before")).cast(MONEY_TOTAL),
        )
    )
