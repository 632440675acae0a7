"""Cohort analysis of customers and loans, based on when they first appear in the ledger."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import truncate_to_day, month_index, truncate_to_month
from ledgerlake.functions.measures import zero_if_null, count_percentage
from ledgerlake.functions.nulls import all_not_null


def customer_retention(transactions: DataFrame) -> DataFrame:
    """Return monthly retention for customer cohorts, defined by the month of their first transaction.

    Every month through that of the latest transaction has a row, even with no active customers. The input is
    deduplicated to one row per customer and month before any window function is applied.
    """
    age = month_index(F.col("month_start")) - month_index(F.col("cohort_month"))
    max_age = _last_month_index(transactions, "date_key") - month_index(
        F.col("cohort_month")
    )
    return (
        transactions.filter(all_not_null("customer_id", "date_key"))
        .select("customer_id", truncate_to_month("date_key").alias("month_start"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", age.alias("age"))
        .count()
        .groupBy("cohort_month")
        .agg(_counts_by_age("count").alias("active"))
        .withColumn("months_since_first", F.sequence(F.lit(0), max_age))
        .withColumn("months_since_first", F.explode("months_since_first"))
        .select(
            "cohort_month",
            "months_since_first",
            zero_if_null(F.col("active")[F.col("months_since_first")]).alias(
                "active_customers"
            ),
            F.col("active")[0].alias("cohort_size"),
        )
        .withColumn(
            "retention_rate",
            count_percentage(F.col("active_customers"), F.col("cohort_size")),
        )
    )


def loan_vintage_defaults(silver: DataFrame) -> DataFrame:
    """Return the cumulative default rate by quarterly loan vintage and months on book.

    The ledger has no origination or default dates, so first-seen dates are used as proxies. A loan already in
    default on its first day defaulted at an unknown age, so it is counted only in ``first_seen_in_default``.
    There is a row for every age that any loan in the vintage has reached by the ledger's last month. Status
    matching is case-insensitive.
    """
    day = truncate_to_day("transaction_date")
    first_day = F.min(day)
    default_day = F.min(F.when(F.upper("loan_status") == "DEFAULT", day))
    cumulative_window = Window.partitionBy("vintage_start").orderBy("months_on_book")
    return (
        silver.filter(all_not_null("loan_id", "transaction_date"))
        .groupBy("loan_id")
        .agg(
            first_day.alias("first_day"),
            default_day.eqNullSafe(first_day).alias("came_in_default"),
            (month_index(default_day) - month_index(first_day)).alias("age"),
        )
        .groupBy(F.trunc("first_day", "quarter").alias("vintage_start"), "age")
        .agg(
            F.min("first_day").alias("first_day"),
            F.count_if(~F.col("came_in_default")).alias("sound"),
            F.count_if("came_in_default").alias("unsound"),
        )
        .groupBy("vintage_start")
        .agg(
            month_index(F.min("first_day")).alias("first_month"),
            F.sum("sound").alias("loan_count"),
            F.sum("unsound").alias("first_seen_in_default"),
            _counts_by_age("sound").alias("defaults"),
        )
        .withColumn(
            "ages",
            F.sequence(
                F.lit(0),
                _last_month_index(silver, "transaction_date") - F.col("first_month"),
            ),
        )
        .withColumn("months_on_book", F.explode("ages"))
        .withColumn(
            "new_defaults", zero_if_null(F.col("defaults")[F.col("months_on_book")])
        )
        .select(
            "vintage_start",
            "months_on_book",
            "loan_count",
            "first_seen_in_default",
            "new_defaults",
        )
        .withColumn("defaulted_loans", F.sum("new_defaults").over(cumulative_window))
        .withColumn(
            "default_rate",
            count_percentage(F.col("defaulted_loans"), F.col("loan_count")),
        )
    )


def _counts_by_age(count_column: str) -> Column:
    """Map each non-null ``age`` to its count. The map has at most one entry per calendar month."""
    return F.map_from_entries(
        F.collect_list(F.when(F.isnotnull("age"), F.struct("age", count_column)))
    )


def _last_month_index(df: DataFrame, time_column: str) -> Column:
    return df.agg(month_index(F.max(truncate_to_day(time_column)))).scalar()
