"""Monthly and overall performance reports for customers and branches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import truncate_to_day
from ledgerlake.functions.measures import (
    count_equal,
    percent_change,
    zero_if_null,
    count_percentage,
    total,
)
from ledgerlake.operators.previous import with_previous_row
from ledgerlake.operators.ranking import rank_in_small_groups, with_rank
from ledgerlake.reports.credit import is_active_loan
from ledgerlake.reports.payments import MONTH_COLUMNS, with_month
from ledgerlake.schema import MONEY_TOTAL


def monthly_customer_performance(
    transactions: DataFrame, customers: DataFrame, dates: DataFrame | None
) -> DataFrame:
    """Return each customer's monthly value, previous and next values, growth and monthly rank within the segment.

    Each name and segment combination of a customer has its own row, where a transaction counts once per matching
    customer row. One segment can hold half of all customers, so ranking avoids a plain window, which would be skewed.
    """
    amount_column = "current_month_transaction_amount"
    variants = customers.groupBy(
        "customer_id", "customer_name", "customer_segment"
    ).agg(F.count("*").alias("copies"))
    monthly_totals = (
        with_month(transactions, dates)
        .groupBy("customer_id", *MONTH_COLUMNS)
        .agg(total("amount").alias(amount_column))
        .join(variants, "customer_id")
        .withColumn(
            amount_column, (F.col(amount_column) * F.col("copies")).cast(MONEY_TOTAL)
        )
    )
    window = Window.partitionBy("customer_id").orderBy(
        *MONTH_COLUMNS,
        F.asc_nulls_last("customer_name"),
        F.asc_nulls_last("customer_segment")
    )
    monthly_trends = monthly_totals.select(
        "customer_id",
        "transaction_month",
        "transaction_year",
        "customer_name",
        "customer_segment",
        amount_column,
        F.lag(amount_column).over(window).alias("previous_month_transaction_amount"),
        F.lead(amount_column).over(window).alias("next_month_transaction_amount"),
    ).withColumn(
        "mom_growth_pct",
        percent_change(
            F.col(amount_column), F.col("previous_month_transaction_amount")
        ),
    )
    return with_rank(
        monthly_trends,
        ["customer_segment", *MONTH_COLUMNS],
        amount_column,
        "customer_rank",
    )


def monthly_branch_performance(
    transactions: DataFrame, branches: DataFrame, dates: DataFrame | None
) -> DataFrame:
    """Return each branch's monthly volume, value, growth and rank. A branch with several names has a row for each."""
    amount_column = "total_transaction_amount"
    window = Window.partitionBy("branch_id").orderBy(
        *MONTH_COLUMNS, F.asc_nulls_last("branch_name")
    )
    return (
        with_month(transactions, dates)
        .groupBy("branch_id", *MONTH_COLUMNS)
        .agg(
            F.count("*").alias("transaction_count"),
            total("amount").alias(amount_column),
        )
        .join(branches, "branch_id")
        .select(
            "branch_id",
            "branch_name",
            "transaction_month",
            "transaction_year",
            "transaction_count",
            amount_column,
        )
        .withColumn("previous_month_amount", F.lag(amount_column).over(window))
        .withColumn(
            "mom_growth_pct",
            percent_change(F.col(amount_column), F.col("previous_month_amount")),
        )
        .withColumn("branch_rank", rank_in_small_groups(MONTH_COLUMNS, amount_column))
    )


def customer_overview(
    customers: DataFrame,
    transactions: DataFrame,
    loans: DataFrame,
    complaints: DataFrame,
) -> DataFrame:
    """Return transaction, active loan and complaint metrics per customer.

    All inputs except ``transactions`` must have one row per id.
    """
    payment_metrics = transactions.groupBy("customer_id").agg(
        F.count("*").alias("transaction_count"),
        total("amount").alias("total_amount"),
        F.count_if("is_flagged_fraud").alias("fraud_transaction_count"),
        F.max("date_key").alias("last_transaction_date"),
    )
    loan_metrics = (
        loans.filter(is_active_loan())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("live_loan_count"),
            total("loan_amount").alias("live_loan_amount"),
        )
    )
    complaint_metrics = complaints.groupBy("customer_id").agg(
        F.count("*").alias("complaint_count"),
        (F.count("*") - count_equal("complaint_status", "RESOLVED")).alias(
            "unresolved_complaints"
        ),
    )
    overview = _join_metrics(
        customers, "customer_id", payment_metrics, loan_metrics, complaint_metrics
    )
    metric_columns = [
        name
        for name in overview.columns
        if name not in (*customers.columns, "last_transaction_date")
    ]
    return overview.withColumns({name: zero_if_null(name) for name in metric_columns})


def branch_scorecard(
    branches: DataFrame,
    transactions: DataFrame,
    loans: DataFrame,
    complaints: DataFrame,
) -> DataFrame:
    """Return payment, credit risk and complaint resolution metrics per branch.

    All inputs except ``transactions`` must have one row per id.
    """
    count = F.count("*")
    payment_metrics = transactions.groupBy("branch_id").agg(
        count.alias("transaction_count"),
        total("amount").alias("total_amount"),
        count_percentage(count_equal("transaction_status", "SUCCESS"), count).alias(
            "success_rate"
        ),
    )
    loan_metrics = loans.groupBy("branch_id").agg(
        count.alias("loan_count"),
        count_percentage(count_equal("loan_status", "DEFAULT"), count).alias(
            "default_rate"
        ),
    )
    complaint_metrics = complaints.groupBy("branch_id").agg(
        count.alias("complaint_count"),
        count_percentage(count_equal("complaint_status", "RESOLVED"), count).alias(
            "resolution_rate"
        ),
    )
    metric_columns = (
        "transaction_count",
        "total_amount",
        "loan_count",
        "complaint_count",
    )
    return (
        _join_metrics(
            branches, "branch_id", payment_metrics, loan_metrics, complaint_metrics
        ).withColumns({name: zero_if_null(name) for name in metric_columns})
        # An unpartitioned window is safe here: there is one row per branch, regardless of ledger size.
        .withColumn("value_rank", rank_in_small_groups([], "total_amount"))
    )


def segment_migration(history: DataFrame) -> DataFrame:
    """Return quarterly counts of transitions between customer segments and their average credit score change."""
    day = truncate_to_day("valid_from")
    score_change = F.col("credit_score").cast("double") - F.col(
        "previous.credit_score"
    ).cast("double")
    return (
        with_previous_row(
            history, "customer_id", "valid_from", ["customer_segment", "credit_score"]
        )
        .filter(
            "previous IS NOT NULL AND previous.customer_segment IS DISTINCT FROM customer_segment"
        )
        .groupBy(
            F.year(day).alias("year"),
            F.quarter(day).alias("quarter"),
            F.col("previous.customer_segment").alias("from_segment"),
            F.col("customer_segment").alias("to_segment"),
        )
        .agg(
            F.count("*").alias("move_count"),
            F.avg(score_change).alias("average_score_change"),
        )
    )


def _join_metrics(
    entities: DataFrame, join_key: str, *metric_dfs: DataFrame
) -> DataFrame:
    """Left-join the metrics to ``entities``. Each input has one row per join key, so the joins don't fan out."""
    for metric_df in metric_dfs:
        entities = entities.join(metric_df, join_key, "left")
    return entities
