"""Star schema dimension and fact tables.

By default, dimensions contain every distinct attribute combination per business key, and the loan and
complaint facts have a row for each day the entity appears. A customer with two credit scores therefore
has two rows, and join fan-out double-counts their transactions in reports. This matches the bank's
established figures; set ``one_per_key`` to keep only the latest state for each key.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.dates import truncate_to_day
from ledgerlake.functions.keys import surrogate_key
from ledgerlake.gold.current import (
    BRANCH_COLUMNS,
    COMPLAINT_COLUMNS,
    LOAN_COLUMNS,
    get_latest_state,
    get_entity_records,
)
from ledgerlake.operators.incremental import filter_incremental_rows
from ledgerlake.operators.latest import get_latest_per_key
from ledgerlake.schema import TRANSACTION_COLUMNS

DIM_CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_name",
    "customer_segment",
    "credit_score",
)
ACCOUNT_COLUMNS = (
    "account_id",
    "branch_id",
    "customer_id",
    "account_type",
    "account_open_date",
    "account_status",
)


def dim_customer(silver: DataFrame, one_per_key: bool = False) -> DataFrame:
    """Build the customer dimension from distinct combinations of ID, name, segment and credit score."""
    return _build_entity_table(silver, DIM_CUSTOMER_COLUMNS, one_per_key)


def dim_branch(silver: DataFrame, one_per_key: bool = False) -> DataFrame:
    """Build the branch dimension from distinct pairs of branch ID and name."""
    return _build_entity_table(silver, BRANCH_COLUMNS, one_per_key)


def dim_account(silver: DataFrame, one_per_key: bool = False) -> DataFrame:
    """Build the account dimension with customer and branch-account surrogate keys."""
    keys = {
        "customer_sk": surrogate_key("customer_id"),
        "branch_account_sk": surrogate_key("branch_id", "account_id"),
    }
    return _build_entity_table(silver, ACCOUNT_COLUMNS, one_per_key).withColumns(keys)


def dim_date(silver: DataFrame) -> DataFrame:
    """Build the date dimension from the ledger's distinct transaction dates."""
    dates_df = (
        silver.filter(F.isnotnull("transaction_date"))
        .select(truncate_to_day("transaction_date").alias("date_key"))
        .distinct()
    )
    return _add_calendar_columns(dates_df).select(
        "date_key", "year", "month", "quarter"
    )


def date_spine(
    spark: SparkSession, start: date = date(2020, 1, 1), num_days: int = 3650
) -> DataFrame:
    """Generate a calendar of consecutive dates, covering about ten years by default."""
    return _add_calendar_columns(
        spark.range(num_days).select(
            F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_key")
        )
    )


def fact_transaction(silver: DataFrame, day_key: bool = False) -> DataFrame:
    """Build the transaction fact from all ledger rows with a transaction ID.

    By default, ``date_key`` is a timestamp, so only transactions at midnight join to ``dim_date``.
    Set ``day_key`` to truncate it to a date so that transactions join regardless of time of day.
    """
    date_key = (
        truncate_to_day("transaction_date") if day_key else F.col("transaction_date")
    )
    return (
        silver.filter(F.isnotnull("transaction_id"))
        .withColumn("date_key", date_key)
        .select(*TRANSACTION_COLUMNS)
    )


def get_latest_transactions(transactions_df: DataFrame) -> DataFrame:
    """Deduplicate transactions by ID, keeping the most recently loaded version."""
    return get_latest_per_key(transactions_df, ["transaction_id"], ["loaded_at"])


def get_incremental_transactions(silver: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the rows to upsert: the latest version of each transaction loaded after the stored fact's last load."""
    return get_latest_transactions(
        fact_transaction(filter_incremental_rows(silver, stored_df))
    )


def fact_loan(silver: DataFrame, one_per_key: bool = False) -> DataFrame:
    """Return each loan's terms and status for each day it appears in the ledger."""
    return _build_entity_table(silver, LOAN_COLUMNS, one_per_key)


def fact_complaint(silver: DataFrame, one_per_key: bool = False) -> DataFrame:
    """Return each complaint's category, priority and status for each day it appears in the ledger."""
    return _build_entity_table(silver, COMPLAINT_COLUMNS, one_per_key)


# Gold tables deduplicated on all columns. The transaction fact is upserted by ID instead.
DISTINCT_TABLES = {
    "dim_customer": dim_customer,
    "dim_branch": dim_branch,
    "dim_date": dim_date,
    "fact_loan": fact_loan,
    "fact_complaint": fact_complaint,
}
TABLE_NAMES = ("fact_transaction", *DISTINCT_TABLES)


def _build_entity_table(
    silver: DataFrame, columns: Sequence[str], one_per_key: bool
) -> DataFrame:
    return (
        get_latest_state(silver, columns)
        if one_per_key
        else get_entity_records(silver, columns).select(*columns).distinct()
    )


def _add_calendar_columns(dates_df: DataFrame) -> DataFrame:
    date_parts = {
        "year": F.year,
        "month": F.month,
        "day": F.dayofmonth,
        "quarter": F.quarter,
        "day_name": F.dayname,
        "month_name": F.monthname,
    }
    return dates_df.withColumns(
        {name: extract("date_key") for name, extract in date_parts.items()}
    )
