"""Report entry points, each computed directly from a data directory.

The first 13 are the published reports. The variants that follow deduplicate customers, branches, loans and
complaints, and include transactions at any time of day.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.dates import truncate_to_day, is_midnight
from ledgerlake.gold import current, star
from ledgerlake.reports import (
    activity,
    balances,
    cohorts,
    credit,
    payments,
    performance,
    service,
)
from ledgerlake.silver.clean import get_latest_versions
from ledgerlake.sources.extracts import customer_history, silver_ledger
from ledgerlake.sources.warehouse import Warehouse


def avg_transaction_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average amount by transaction type."""
    return payments.avg_transaction_amount(_load_transactions(spark, data_dir))


def payment_method_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count by payment method."""
    return payments.payment_method_usage(_load_transactions(spark, data_dir))


def transaction_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction success rate by payment channel."""
    return payments.transaction_success_rate(_load_transactions(spark, data_dir))


def transaction_value_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count and value by customer segment."""
    silver = silver_ledger(spark, data_dir)
    return payments.transaction_value_by_segment(
        star.fact_transaction(silver), star.dim_customer(silver)
    )


def mom_transaction_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month change in value for transactions timestamped at midnight."""
    return payments.mom_transaction_value(
        _midnight_transactions(silver_ledger(spark, data_dir)), dates=None
    )


def estimated_interest_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return principal and estimated interest by loan type."""
    return credit.estimated_interest_income(
        star.fact_loan(silver_ledger(spark, data_dir))
    )


def subprime_default_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Q2 2026 loan default rate for customers with a credit score below 650."""
    silver = silver_ledger(spark, data_dir)
    return credit.subprime_default_rate(
        star.fact_loan(silver), star.dim_customer(silver), star.dim_branch(silver)
    )


def complaint_resolution_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complaint resolution rate by branch and category."""
    silver = silver_ledger(spark, data_dir)
    return service.complaint_resolution_rate(
        star.fact_complaint(silver), star.dim_branch(silver)
    )


def complaint_priority_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complaint counts by branch and priority level."""
    silver = silver_ledger(spark, data_dir)
    return service.complaint_priority_distribution(
        star.fact_complaint(silver), star.dim_branch(silver)
    )


def top_customers_net_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five active loan positions per branch by net exposure (principal minus repayments)."""
    silver = silver_ledger(spark, data_dir)
    return credit.top_customers_net_exposure(
        star.fact_loan(silver),
        star.fact_transaction(silver),
        star.dim_customer(silver),
        star.dim_branch(silver),
    )


def monthly_transaction_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, value, success, failure and fraud metrics by transaction type, across all dates."""
    return payments.monthly_transaction_view(_load_transactions(spark, data_dir))


def monthly_customer_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly value, growth and segment rank per customer, for transactions timestamped at midnight."""
    silver = silver_ledger(spark, data_dir)
    return performance.monthly_customer_performance(
        _midnight_transactions(silver), star.dim_customer(silver), None
    )


def monthly_branch_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly volume, value, growth and rank per branch, for transactions timestamped at midnight."""
    silver = silver_ledger(spark, data_dir)
    return performance.monthly_branch_performance(
        _midnight_transactions(silver), star.dim_branch(silver), None
    )


def monthly_transactions_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, value, success, failure and fraud metrics by month and transaction type."""
    return payments.monthly_transaction_view(
        _load_transactions(spark, data_dir), by_month=True
    )


def mom_value_all_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month value for all transactions with a non-null date, including the year column."""
    return payments.mom_transaction_value(
        _load_transactions(spark, data_dir), dates=None, with_year=True
    )


def segment_value_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count and value by current customer segment."""
    silver = silver_ledger(spark, data_dir)
    customers = star.dim_customer(silver, one_per_key=True)
    return payments.transaction_value_by_segment(
        star.fact_transaction(silver), customers
    )


def segment_value_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count and value by customer segment and KYC status as of each transaction."""
    return payments.segment_value_point_in_time(
        _load_transactions(spark, data_dir), customer_history(spark, data_dir)
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer segment transitions by quarter."""
    return performance.segment_migration(customer_history(spark, data_dir))


def interest_income_per_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return principal and estimated interest by loan type, using deduplicated loans."""
    return credit.estimated_interest_income(
        current.loan_current(silver_ledger(spark, data_dir))
    )


def subprime_default_per_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Q2 2026 subprime default rate, using each loan's latest record in that quarter."""
    silver = silver_ledger(spark, data_dir)
    loans = current.loan_current(
        silver.filter(credit.in_quarter("transaction_date", 2026, 2))
    )
    customers = star.dim_customer(silver, one_per_key=True)
    return credit.subprime_default_rate(
        loans,
        customers,
        current.branch_current(silver),
        year=2026,
        quarter=2,
        by_branch_id=True,
    )


def complaint_handling_per_complaint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resolution metrics and priority counts by branch and category, using deduplicated complaints."""
    silver = silver_ledger(spark, data_dir)
    return service.complaint_handling(
        current.complaint_current(silver), current.branch_current(silver)
    )


def top_borrowers_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers per branch by net exposure across all their active loans."""
    silver = silver_ledger(spark, data_dir)
    return credit.top_borrowers_by_branch(
        current.loan_current(silver),
        star.fact_transaction(silver),
        star.dim_customer(silver, one_per_key=True),
        current.branch_current(silver),
    )


def customer_months_all_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly value, growth and segment rank, with one row per customer and month."""
    silver = silver_ledger(spark, data_dir)
    customers = star.dim_customer(silver, one_per_key=True)
    return performance.monthly_customer_performance(
        star.fact_transaction(silver), customers, dates=None
    )


def branch_months_all_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly volume, value, growth and rank, with one row per branch and month."""
    silver = silver_ledger(spark, data_dir)
    branches = current.branch_current(silver)
    return performance.monthly_branch_performance(
        star.fact_transaction(silver), branches, dates=None
    )


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer summarizing transactions, active loans and complaints."""
    silver = silver_ledger(spark, data_dir)
    return performance.customer_overview(
        star.dim_customer(silver, one_per_key=True),
        star.fact_transaction(silver),
        current.loan_current(silver),
        current.complaint_current(silver),
    )


def branch_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment, credit risk and complaint handling metrics per branch."""
    silver = silver_ledger(spark, data_dir)
    return performance.branch_scorecard(
        current.branch_current(silver),
        star.fact_transaction(silver),
        current.loan_current(silver),
        current.complaint_current(silver),
    )


def calendar_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a ten-year calendar dimension and return transaction count and value for each of its days."""
    calendar = Warehouse.temporary(spark).gold("dim_calendar")
    calendar.replace(star.date_spine(spark))
    return payments.daily_activity(_load_transactions(spark, data_dir), calendar.read())


def loan_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly loan status transitions by loan type."""
    return credit.loan_status_transitions(silver_ledger(spark, data_dir))


def fraud_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five merchants per category by amount flagged as fraud."""
    return payments.fraud_top_merchants(silver_ledger(spark, data_dir))


def account_month_end_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's monthly closing balance, forward-filled over months with no activity."""
    return balances.account_month_end_balance(silver_ledger(spark, data_dir))


def loan_balance_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's monthly outstanding balance after accruing interest and deducting repayments."""
    return balances.loan_balance_rollforward(silver_ledger(spark, data_dir))


def settled_value_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly value and growth by currency, for transactions whose latest version succeeded."""
    transactions = get_latest_versions(
        silver_ledger(spark, data_dir), up_to="transaction_status"
    )
    return payments.settled_value_by_currency(transactions)


def complaint_resolution_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days to resolution and the 30-day resolution rate by complaint category and priority."""
    silver = silver_ledger(spark, data_dir)
    as_of = silver.agg(F.max(truncate_to_day("transaction_date"))).scalar()
    return service.complaint_resolution_time(
        star.fact_complaint(silver), current.complaint_current(silver), as_of
    )


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention rate of each monthly cohort of new customers in each subsequent month."""
    return cohorts.customer_retention(_load_transactions(spark, data_dir))


def loan_vintage_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative defaults by months on book and vintage (the quarter a loan was first seen)."""
    return cohorts.loan_vintage_defaults(silver_ledger(spark, data_dir))


def transaction_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its customer's activity over the preceding 24 hours and 30 days."""
    return activity.transaction_velocity(
        get_latest_versions(silver_ledger(spark, data_dir), up_to="customer_id")
    )


def card_limit_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly charges, declines and credit limit utilization per card."""
    return activity.card_limit_usage(
        get_latest_versions(silver_ledger(spark, data_dir), up_to="card_status")
    )


def _load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.fact_transaction(silver_ledger(spark, data_dir))


def _midnight_transactions(silver: DataFrame) -> DataFrame:
    """Return transactions that would join to the ledger's date dimension, avoiding a second scan to build it."""
    return star.fact_transaction(silver).filter(is_midnight("date_key"))
