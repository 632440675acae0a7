"""Reports on the transaction fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import truncate_to_day, truncate_to_month
from ledgerlake.functions.measures import (
    count_equal,
    percent_change,
    mean,
    zero_if_null,
    count_percentage,
    total,
    sum_or_zero,
)
from ledgerlake.operators.as_of import as_of_join
from ledgerlake.operators.ranking import rank_in_small_groups
from ledgerlake.schema import MONEY_TOTAL

MONTH_COLUMNS = ("transaction_year", "transaction_month")


def with_month(transactions: DataFrame, dates: DataFrame | None) -> DataFrame:
    """Add year and month columns, keeping rows whose date key is in ``dates``, or is non-null if ``dates`` is None."""
    if dates is None:
        transactions = transactions.filter(F.isnotnull("date_key"))
    else:
        # Safe to broadcast: the date dimension has one row per day, regardless of ledger size.
        date_keys = dates.select(
            F.col("date_key").cast(transactions.schema["date_key"].dataType)
        )
        transactions = transactions.join(
            F.broadcast(date_keys), "date_key", "left_semi"
        )
    day = truncate_to_day("date_key")
    return transactions.withColumns(
        {"transaction_year": F.year(day), "transaction_month": F.month(day)}
    )


def avg_transaction_amount(transactions: DataFrame) -> DataFrame:
    """Return the average amount per transaction type."""
    return transactions.groupBy("transaction_type").agg(
        mean("amount").alias("average_transaction_amount")
    )


def payment_method_usage(transactions: DataFrame) -> DataFrame:
    """Count transactions per payment method, sorted by descending count."""
    counts = transactions.groupBy("payment_method").agg(
        F.count("*").alias("transaction_count")
    )
    return counts.orderBy(F.desc("transaction_count"), "payment_method")


def transaction_success_rate(transactions: DataFrame) -> DataFrame:
    """Return the transaction success rate per payment channel."""
    count = F.count("*")
    successes = count_equal("transaction_status", "SUCCESS")
    return transactions.groupBy("payment_channel").agg(
        count.alias("total_transactions"),
        successes.alias("successful_transactions"),
        count_percentage(successes, count).alias("success_rate"),
    )


def transaction_value_by_segment(
    transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return transaction count and value per segment. A transaction counts once per matching customer row."""
    per_customer = (
        transactions.filter(F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("transactions"),
            F.count("amount").alias("amounts"),
            total("amount").alias("value"),
        )
    )
    return (
        per_customer.join(customers, "customer_id")
        .groupBy("customer_segment")
        .agg(
            F.sum("transactions").alias("transaction_count"),
            total("value").alias("total_transaction_value"),
            F.try_divide(F.sum("value").cast("double"), F.sum("amounts")).alias(
                "average_transaction_value"
            ),
        )
    )


def segment_value_point_in_time(
    transactions: DataFrame, history: DataFrame
) -> DataFrame:
    """Return transaction count and value by the customer's segment and KYC status as of the transaction time.

    Most timestamps are midnight, so transactions are pre-aggregated by customer and timestamp before the as-of join.
    """
    grouped = transactions.groupBy("customer_id", "date_key")
    events = grouped.agg(F.count("*").alias("rows"), F.sum("amount").alias("amount"))
    return (
        as_of_join(
            events,
            history,
            "customer_id",
            "date_key",
            ["customer_segment", "kyc_status"],
        )
        .groupBy(
            F.isnotnull("version").alias("in_history"),
            "version.customer_segment",
            "version.kyc_status",
        )
        .agg(
            F.sum("rows").alias("transaction_count"),
            total("amount").alias("total_transaction_value"),
        )
    )


def mom_transaction_value(
    transactions: DataFrame, dates: DataFrame | None, with_year: bool = False
) -> DataFrame:
    """Return monthly transaction value and its growth over the previous month that has transactions."""
    # An unpartitioned window is safe here because its input has only one row per month.
    previous_value = F.lag("total_transaction_value").over(
        Window.orderBy(*MONTH_COLUMNS)
    )
    monthly_totals = (
        with_month(transactions, dates)
        .groupBy(*MONTH_COLUMNS)
        .agg(total("amount").alias("total_transaction_value"))
        .withColumn("previous_month_value", previous_value)
        .withColumn(
            "mom_growth_percentage",
            percent_change(
                F.col("total_transaction_value"), F.col("previous_month_value")
            ),
        )
    )
    return monthly_totals if with_year else monthly_totals.drop("transaction_year")


def settled_value_by_currency(transactions: DataFrame) -> DataFrame:
    """Return settled value per currency and month, and its growth over the previous month that has settlements.

    ``transactions`` must be silver rows, one per id. The other reports sum across all currencies and statuses.
    """
    previous_amount = F.lag("settled_amount").over(
        Window.partitionBy("currency").orderBy("month_start")
    )
    return (
        transactions.filter(
            (F.col("transaction_status") == "SUCCESS") & F.isnotnull("transaction_date")
        )
        .groupBy("currency", truncate_to_month("transaction_date").alias("month_start"))
        .agg(
            F.count("*").alias("transaction_count"),
            sum_or_zero("amount").alias("settled_amount"),
        )
        .withColumn("previous_month_amount", previous_amount)
        .withColumn(
            "mom_growth_pct",
            percent_change(F.col("settled_amount"), F.col("previous_month_amount")),
        )
    )


def monthly_transaction_view(
    transactions: DataFrame, by_month: bool = False
) -> DataFrame:
    """Return volume, value, success, failure and fraud metrics per transaction type, and per month if ``by_month``."""
    month_keys = (
        [truncate_to_month("date_key").alias("month_start")] if by_month else []
    )
    count = F.count("*")
    successes = count_equal("transaction_status", "SUCCESS")
    return transactions.groupBy(*month_keys, "transaction_type").agg(
        count.alias("total_transactions"),
        total("amount").alias("total_transaction_amount"),
        mean("amount").alias("average_amount"),
        successes.alias("successful_transaction_count"),
        count_equal("transaction_status", "FAILED").alias("failed_transaction_count"),
        F.count_if("is_flagged_fraud").alias("fraud_transaction_count"),
        total(F.when(F.col("is_flagged_fraud"), F.col("amount")).otherwise(0)).alias(
            "fraud_amount"
        ),
        count_percentage(successes, count).alias("success_rate"),
    )


def daily_channel_success(transactions: DataFrame) -> DataFrame:
    """Return success and fraud metrics per day and payment channel. Accepts a batch or streaming DataFrame."""
    count = F.count("*")
    successes = count_equal("transaction_status", "SUCCESS")
    return (
        transactions.filter(F.isnotnull("date_key"))
        .groupBy(
            truncate_to_day("date_key").alias("transaction_day"), "payment_channel"
        )
        .agg(
            count.alias("total_transactions"),
            successes.alias("successful_transactions"),
            F.count_if("is_flagged_fraud").alias("fraud_transaction_count"),
            total("amount").alias("total_amount"),
            count_percentage(successes, count).alias("success_rate"),
        )
    )


def daily_activity(transactions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return transaction count and value for every day in ``calendar``, with 0 for days without transactions."""
    daily_totals = transactions.groupBy(
        truncate_to_day("date_key").alias("date_key")
    ).agg(
        F.count("*").alias("transaction_count"), F.sum("amount").alias("total_amount")
    )
    return calendar.join(daily_totals, "date_key", "left").withColumns(
        {
            "transaction_count": zero_if_null("transaction_count"),
            "total_amount": zero_if_null("total_amount").cast(MONEY_TOTAL),
        }
    )


def fraud_top_merchants(silver: DataFrame, n: int = 5) -> DataFrame:
    """Return the merchants ranked in the top ``n`` per category by amount flagged as fraud."""
    count = F.count("*")
    fraud_count = F.count_if("is_flagged_fraud")
    return (
        silver.filter(F.isnotnull("transaction_id") & F.isnotnull("merchant_name"))
        .groupBy("merchant_category", "merchant_name")
        .agg(
            count.alias("transaction_count"),
            fraud_count.alias("fraud_transaction_count"),
            sum_or_zero(F.when(F.col("is_flagged_fraud"), F.col("amount"))).alias(
                "fraud_amount"
            ),
            count_percentage(fraud_count, count).alias("fraud_rate"),
        )
        .filter("fraud_transaction_count > 0")
        .withColumn(
            "rank_in_category",
            rank_in_small_groups(["merchant_category"], "fraud_amount"),
        )
        .filter(F.col("rank_in_category") <= n)
    )
