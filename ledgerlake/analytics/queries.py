"""Entry points that run each analytics query or model on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.analytics import clusters, linking, scoring, sketches
from ledgerlake.gold.current import customer_current, loan_current
from ledgerlake.silver.clean import get_latest_versions
from ledgerlake.sources.extracts import silver_ledger


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per branch and month, per branch, per month and bank-wide."""
    return sketches.approx_active_customers(silver_ledger(spark, data_dir))


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of amounts by transaction type and currency."""
    return sketches.approx_amount_percentiles(silver_ledger(spark, data_dir))


def approx_activity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, accounts, branches and merchants that each account for at least 1% of the rows."""
    return sketches.approx_activity_concentration(silver_ledger(spark, data_dir))


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers who are transitively linked by shared email addresses and phone numbers."""
    return linking.linked_customer_groups(silver_ledger(spark, data_dir))


def fraud_flag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score transactions from July 2026 onwards with a model trained on earlier fraud flags."""
    return scoring.score_fraud(
        get_latest_versions(silver_ledger(spark, data_dir), up_to="merchant_category")
    )


def loan_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict default probability for a 25% holdout of the loans with a model trained on the rest."""
    silver = silver_ledger(spark, data_dir)
    return scoring.predict_loan_defaults(loan_current(silver), customer_current(silver))


def customer_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into four clusters by their mix of transaction types."""
    return clusters.customer_behaviour_clusters(silver_ledger(spark, data_dir))
