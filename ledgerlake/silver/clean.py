"""Ledger cleaning, applied as a single projection that neither shuffles nor drops rows."""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlake.functions import cleaning, dates
from ledgerlake.operators.latest import get_latest_per_key
from ledgerlake.schema import BUSINESS_COLUMNS, DATE, BOOLEAN, TEXT, TIMESTAMP

# Text columns that hold codes and are uppercased.
CODE_COLUMNS = (
    "transaction_type",
    "currency",
    "transaction_status",
    "payment_channel",
    "payment_method",
    "merchant_category",
    "card_network",
)
# Reports compare these with uppercase literals, but their case is preserved unless ``fold_status_case`` is set.
STATUS_COLUMNS = ("loan_status", "complaint_priority", "complaint_status")
CONTACT_COLUMNS = ("customer_gender", "customer_email", "customer_phone")

_RULE_BY_NAME = {
    **dict.fromkeys(CODE_COLUMNS, cleaning.clean_code),
    "customer_country": cleaning.clean_title,
    "customer_gender": cleaning.clean_gender,
    "customer_email": cleaning.clean_email,
    "customer_phone": cleaning.clean_phone,
}
_RULE_BY_TYPE = {
    TEXT: cleaning.clean_text,
    TIMESTAMP: dates.clean_timestamp,
    DATE: dates.clean_date,
    BOOLEAN: cleaning.clean_boolean,
}


@cache
def cleaned(name: str) -> Column:
    """Return the cleaning expression for business column ``name``, cached to avoid rebuilding it per micro-batch."""
    raw_col = F.col(name)
    column_type = BUSINESS_COLUMNS[name]
    if isinstance(column_type, DecimalType):
        return cleaning.clean_decimal(raw_col, column_type.precision, column_type.scale)
    return _RULE_BY_NAME.get(name, _RULE_BY_TYPE[column_type])(raw_col)


def clean_columns(raw_df: DataFrame, column_names: Iterable[str]) -> DataFrame:
    """Select and clean the given business columns."""
    return raw_df.select(*[cleaned(name).alias(name) for name in column_names])


def clean_banking(
    raw_df: DataFrame, fold_status_case: bool = False, strict_email: bool = False
) -> DataFrame:
    """Clean and cast the 45 business columns of a batch or streaming DataFrame; other columns are unchanged.

    ``fold_status_case`` uppercases loan and complaint statuses and priorities, so that
    ``Resolved`` counts as resolved. ``strict_email`` keeps only well-formed addresses.
    """
    columns = {name: cleaned(name) for name in BUSINESS_COLUMNS}
    if fold_status_case:
        columns |= {name: cleaning.clean_code(F.col(name)) for name in STATUS_COLUMNS}
    if strict_email:
        columns["customer_email"] = cleaning.clean_email(
            F.col("customer_email"), strict=True
        )
    return raw_df.withColumns(columns)


def deduplicate_transactions(silver: DataFrame) -> DataFrame:
    """Return the most recently loaded row per transaction. Rows with a null id are kept for the checks to report."""
    latest_df = get_latest_per_key(
        silver.filter(F.isnotnull("transaction_id")), ["transaction_id"], ["loaded_at"]
    )
    return latest_df.unionByName(silver.filter(F.isnull("transaction_id")))


def get_latest_versions(silver: DataFrame, up_to: str) -> DataFrame:
    """Deduplicate like ``deduplicate_transactions``, dropping null ids and the business columns after ``up_to``.

    Ties are broken from left to right, so later columns can't affect the result and can be pruned.
    """
    column_names = list(BUSINESS_COLUMNS)
    pruned_df = silver.filter(F.isnotnull("transaction_id")).select(
        *column_names[: column_names.index(up_to) + 1], "loaded_at"
    )
    return get_latest_per_key(pruned_df, ["transaction_id"], ["loaded_at"])
