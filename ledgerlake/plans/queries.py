"""Entry points that run each warehouse job on a data directory, writing to a new warehouse in the shared directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans import gold, silver
from ledgerlake.plans.refresh import rebuild
from ledgerlake.plans.summary import gold_summary
from ledgerlake.silver.clean import cleaned
from ledgerlake.sources import extracts
from ledgerlake.sources.warehouse import Warehouse

SNAPSHOT_STAMP = datetime(2026, 9, 18)


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and cast all bronze rows, write them to silver and return the stored table."""
    return silver.build_silver(
        extracts.bronze_ledger(spark, data_dir), Warehouse.temporary(spark)
    )


def silver_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, run the 11 data quality checks and return their results."""
    warehouse = Warehouse.temporary(spark)
    silver.build_silver(extracts.bronze_ledger(spark, data_dir), warehouse)
    silver.check_silver(warehouse)
    return warehouse.check_results.read()


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split bronze into silver and quarantine tables, and return the rejected rows with their reasons."""
    warehouse = Warehouse.temporary(spark)
    silver.build_silver_with_quarantine(
        extracts.bronze_ledger(spark, data_dir), warehouse
    )
    transaction_id = cleaned("transaction_id").alias("transaction_id")
    return warehouse.quarantine.read().select(
        transaction_id, "source_file_name", "loaded_at", "reason"
    )


def customer_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_STAMP
) -> DataFrame:
    """Update a stored copy of the customer history from each customer's latest transaction."""
    history = Warehouse.temporary(spark).history
    history.replace(extracts.customer_history(spark, data_dir))
    gold.update_history(extracts.silver_ledger(spark, data_dir), history, as_of)
    return history.read()


def fact_transaction_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the rows loaded since the last run into a stored copy of the transaction fact table."""
    fact = Warehouse.temporary(spark).gold("fact_transaction")
    fact.replace(extracts.stored_transactions(spark, data_dir))
    gold.merge_transactions(extracts.silver_ledger(spark, data_dir), fact)
    return fact.read()


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six gold tables and 13 views, and return each one's row count and control total."""
    warehouse = Warehouse.temporary(spark)
    gold.build_gold(extracts.silver_ledger(spark, data_dir), warehouse)
    return gold_summary(warehouse).drop("refreshed_at")


def rebuild_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and gold from valid bronze rows, and read the loan exposure report from its view."""
    validation = rebuild(
        extracts.bronze_ledger(spark, data_dir), Warehouse.temporary(spark)
    )
    if not validation.passed:
        raise RuntimeError(f"gold was not rebuilt; {validation}")
    return spark.table("top_customers_net_exposure")
