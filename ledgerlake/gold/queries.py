"""Dimension, fact and current-state queries that run against a data directory.

Gold tables are written to a temporary warehouse in the shared directory and returned as stored.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.gold import current, customers, star
from ledgerlake.sources.extracts import customer_history, silver_ledger
from ledgerlake.sources.warehouse import Warehouse, write_table


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of customer ID, name, segment and credit score."""
    return _write_temp_table(
        star.dim_customer(silver_ledger(spark, data_dir)), "dim_customer"
    )


def dim_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pairs of branch ID and name."""
    return _write_temp_table(
        star.dim_branch(silver_ledger(spark, data_dir)), "dim_branch"
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the ledger's distinct transaction dates."""
    return _write_temp_table(star.dim_date(silver_ledger(spark, data_dir)), "dim_date")


def dim_account_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account dimension with customer and branch-account surrogate keys."""
    return _write_temp_table(
        star.dim_account(silver_ledger(spark, data_dir)), "dim_account"
    )


def fact_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial load of the transaction fact from all rows with a transaction ID."""
    return _write_temp_table(
        star.fact_transaction(silver_ledger(spark, data_dir)), "fact_transaction"
    )


def fact_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's attributes for each day it appears in the ledger."""
    return _write_temp_table(
        star.fact_loan(silver_ledger(spark, data_dir)), "fact_loan"
    )


def fact_complaint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complaint's attributes for each day it appears in the ledger."""
    return _write_temp_table(
        star.fact_complaint(silver_ledger(spark, data_dir)), "fact_complaint"
    )


def customer_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer, with the attributes from their latest transaction."""
    return current.customer_current(silver_ledger(spark, data_dir))


def branch_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per branch with its latest name, so that a renamed branch is counted once."""
    return current.branch_current(silver_ledger(spark, data_dir))


def loan_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each loan."""
    return current.loan_current(silver_ledger(spark, data_dir))


def complaint_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each complaint."""
    return current.complaint_current(silver_ledger(spark, data_dir))


def customer_hash_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify customers as new, changed or unchanged by comparing hashes with the stored history."""
    return customers.customer_changes(
        customer_current(spark, data_dir), customer_history(spark, data_dir)
    )


def customer_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the customer SCD2 history as if a snapshot had been taken after every ledger load."""
    history_df = _write_temp_table(
        customers.backfilled_history(silver_ledger(spark, data_dir)),
        "customer_snapshot",
    )
    return history_df.drop("scd_id", "updated_at")


def _write_temp_table(rows: DataFrame, name: str) -> DataFrame:
    return write_table(rows, Warehouse.temporary(rows.sparkSession).root, "gold", name)
