"""Current state of each customer, branch, loan and complaint, with all attributes from its latest ledger row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import truncate_to_day
from ledgerlake.operators.latest import get_latest_per_key
from ledgerlake.schema import CUSTOMER_COLUMNS

# Sort keys for selecting the latest ledger row. A null transaction date ranks as the latest.
RECENCY_COLUMNS = ("transaction_date", "transaction_id", "loaded_at")

BRANCH_COLUMNS = ("branch_id", "branch_name")
LOAN_COLUMNS = (
    "loan_id",
    "customer_id",
    "branch_id",
    "date_key",
    "loan_type",
    "loan_amount",
    "interest_rate",
    "tenure_months",
    "loan_status",
)
COMPLAINT_COLUMNS = (
    "complaint_id",
    "customer_id",
    "branch_id",
    "date_key",
    "complaint_category",
    "complaint_priority",
    "complaint_status",
)


def get_entity_records(silver: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ledger rows with a non-null entity key, ``columns[0]``. ``date_key`` is the transaction's calendar day."""
    entity_df = silver.filter(F.isnotnull(columns[0])).withColumn(
        "date_key", truncate_to_day("transaction_date")
    )
    return entity_df.select(*columns, *RECENCY_COLUMNS)


def get_latest_records(silver: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest row per entity from ``get_entity_records``, including the recency columns."""
    return get_latest_per_key(
        get_entity_records(silver, columns), columns[:1], RECENCY_COLUMNS
    )


def get_latest_state(silver: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` from each entity's latest record."""
    return get_latest_records(silver, columns).select(*columns)


def uppercase_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Convert the given columns to uppercase to match the status values used in reports."""
    return df.withColumns({name: F.upper(name) for name in columns})


def customer_current(silver: DataFrame) -> DataFrame:
    """Return each customer's attributes as of their latest transaction."""
    return get_latest_state(silver, CUSTOMER_COLUMNS)


def branch_current(silver: DataFrame) -> DataFrame:
    """Return each branch with its latest name, even if that name is null."""
    return get_latest_state(silver, BRANCH_COLUMNS)


def loan_current(silver: DataFrame) -> DataFrame:
    """Return each loan's latest state, with its status in uppercase."""
    return get_latest_state(uppercase_columns(silver, "loan_status"), LOAN_COLUMNS)


def complaint_current(silver: DataFrame) -> DataFrame:
    """Return each complaint's latest state, with its priority and status in uppercase."""
    return get_latest_state(
        uppercase_columns(silver, "complaint_priority", "complaint_status"),
        COMPLAINT_COLUMNS,
    )
