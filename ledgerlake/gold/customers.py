"""Customer SCD Type 2 history and change detection."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.keys import hash_diff
from ledgerlake.gold.current import RECENCY_COLUMNS
from ledgerlake.operators.history import scd2_backfill, scd2_snapshot
from ledgerlake.operators.latest import get_latest_per_key
from ledgerlake.schema import CUSTOMER_COLUMNS

# A change to any of these columns creates a new version; a name or country change alone does not.
TRACKED_COLUMNS = (
    "customer_segment",
    "credit_score",
    "kyc_status",
    "customer_annual_income",
    "customer_city",
)
# Columns hashed for customer change detection.
HASH_DIFF_COLUMNS = ("customer_segment", "credit_score", "kyc_status")


def customer_snapshot(
    history: DataFrame | None, customers: DataFrame, as_of: datetime
) -> DataFrame:
    """Apply a snapshot to the SCD2 history at ``as_of``. ``customers`` must have one row per customer."""
    return scd2_snapshot(history, customers, "customer_id", TRACKED_COLUMNS, as_of)


def backfilled_history(silver: DataFrame) -> DataFrame:
    """Backfill the SCD2 history as if a snapshot had been taken after every ledger load."""
    customer_df = silver.filter(F.isnotnull("customer_id"))
    return scd2_backfill(
        customer_df,
        "customer_id",
        CUSTOMER_COLUMNS,
        TRACKED_COLUMNS,
        RECENCY_COLUMNS,
        "loaded_at",
    )


def customer_changes(customers: DataFrame, history: DataFrame) -> DataFrame:
    """Classify customers as ``new``, ``changed`` or ``unchanged`` by comparing hashes with their open version."""
    hash_diff_expr = hash_diff(*HASH_DIFF_COLUMNS)
    open_versions_df = history.filter(F.isnull("valid_to")).select(
        "customer_id", "valid_from", hash_diff_expr.alias("stored_hash_diff")
    )
    stored_df = get_latest_per_key(
        open_versions_df, ["customer_id"], ["valid_from"]
    ).drop("valid_from")
    change_type = (
        F.when(F.isnull("stored_hash_diff"), "new")
        .when(F.col("stored_hash_diff") == F.col("customer_hash_diff"), "unchanged")
        .otherwise("changed")
    )
    return (
        customers.select("customer_id", hash_diff_expr.alias("customer_hash_diff"))
        .join(stored_df, "customer_id", "left")
        .withColumn("change_type", change_type)
    )
