"""Audit queries that run against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.audits import dimensions, feeds, loads
from ledgerlake.functions.dates import utc_now
from ledgerlake.gold import star
from ledgerlake.sources.extracts import (
    customer_history,
    silver_ledger,
    stored_transactions,
)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each loaded file: row count, total amount, date range, and late and resent row counts."""
    return loads.load_audit(silver_ledger(spark, data_dir))


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored transaction fact with silver, reporting mismatches and rows missing on either side."""
    expected_df = star.get_latest_transactions(
        star.fact_transaction(silver_ledger(spark, data_dir))
    )
    return loads.fact_reconciliation(stored_transactions(spark, data_dir), expected_df)


def monthly_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the next merge would restate previously reported monthly branch totals."""
    stored_df = stored_transactions(spark, data_dir)
    return loads.monthly_restatement(
        stored_df,
        star.get_incremental_transactions(silver_ledger(spark, data_dir), stored_df),
    )


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer and branch dimension keys, and the amount overcounted by join fan-out."""
    return dimensions.dimension_key_conflicts(silver_ledger(spark, data_dir))


def ownership_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts, cards, loans and complaints linked to more than one customer."""
    return dimensions.ownership_conflicts(silver_ledger(spark, data_dir))


def history_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each customer's SCD2 history has exactly one open version and no gaps or overlaps."""
    return dimensions.history_integrity(customer_history(spark, data_dir))


def fact_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise stored transactions whose customer, branch, loan or date key is missing from current silver data."""
    silver_df = silver_ledger(spark, data_dir).withColumnRenamed(
        "transaction_date", "date_key"
    )
    return dimensions.fact_orphans(stored_transactions(spark, data_dir), silver_df)


def monthly_report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each month's transaction count and amount the published monthly reports cover."""
    return dimensions.monthly_report_coverage(
        star.fact_transaction(silver_ledger(spark, data_dir))
    )


def load_volume_watch(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Flag missing, low and high daily loads against the prior two weeks, through ``as_of`` (default: today)."""
    return feeds.load_volume_watch(
        silver_ledger(spark, data_dir), as_of or utc_now().date()
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each month's transactions loaded within 1, 7 and 30 days."""
    return feeds.late_arrival_profile(
        star.fact_transaction(silver_ledger(spark, data_dir))
    )


def correction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns change when a transaction is resent."""
    return feeds.correction_profile(
        star.fact_transaction(silver_ledger(spark, data_dir))
    )
