"""Explicit schemas for the ledger tables. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
BOOLEAN = BooleanType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
RATE = DecimalType(8, 4)
WHOLE_NUMBER = DecimalType(38, 0)

# The 45 fields of a ledger record in CSV order, with their types after cleaning.
BUSINESS_COLUMNS = {
    "transaction_id": TEXT,
    "transaction_date": TIMESTAMP,
    "transaction_type": TEXT,
    "amount": MONEY,
    "currency": TEXT,
    "transaction_status": TEXT,
    "payment_channel": TEXT,
    "payment_method": TEXT,
    "running_balance": MONEY,
    "is_flagged_fraud": BOOLEAN,
    "merchant_name": TEXT,
    "merchant_category": TEXT,
    "customer_id": TEXT,
    "customer_name": TEXT,
    "customer_dob": DATE,
    "customer_gender": TEXT,
    "customer_email": TEXT,
    "customer_phone": TEXT,
    "customer_city": TEXT,
    "customer_country": TEXT,
    "customer_segment": TEXT,
    "kyc_status": TEXT,
    "customer_annual_income": MONEY,
    "credit_score": WHOLE_NUMBER,
    "account_id": TEXT,
    "account_type": TEXT,
    "account_open_date": DATE,
    "account_status": TEXT,
    "branch_id": TEXT,
    "branch_name": TEXT,
    "credit_card_id": TEXT,
    "card_type": TEXT,
    "card_network": TEXT,
    "credit_limit": MONEY,
    "card_status": TEXT,
    "loan_id": TEXT,
    "loan_type": TEXT,
    "loan_amount": MONEY,
    "interest_rate": RATE,
    "tenure_months": WHOLE_NUMBER,
    "loan_status": TEXT,
    "complaint_id": TEXT,
    "complaint_category": TEXT,
    "complaint_priority": TEXT,
    "complaint_status": TEXT,
}
LINEAGE_COLUMNS = {"source_file_name": TEXT, "loaded_at": TIMESTAMP}
# Partition column for the bronze and silver tables: the date of ``loaded_at``.
LOAD_DAY_COLUMN = "load_day"

TRANSACTION_COLUMNS = (
    "transaction_id",
    "customer_id",
    "branch_id",
    "loan_id",
    "date_key",
    "transaction_type",
    "amount",
    "payment_channel",
    "payment_method",
    "transaction_status",
    "is_flagged_fraud",
    "loaded_at",
)
# Columns compared between versions of a transaction: all except the ID and the load timestamp.
TRANSACTION_VALUE_COLUMNS = TRANSACTION_COLUMNS[1:-1]
CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_name",
    "customer_segment",
    "credit_score",
    "kyc_status",
    "customer_annual_income",
    "customer_city",
    "customer_country",
)
VERSION_COLUMNS = {
    "scd_id": TEXT,
    "updated_at": TIMESTAMP,
    "valid_from": TIMESTAMP,
    "valid_to": TIMESTAMP,
}

_COLUMN_TYPES = {
    **BUSINESS_COLUMNS,
    **LINEAGE_COLUMNS,
    **VERSION_COLUMNS,
    "date_key": TIMESTAMP,
}


def _build_schema(*names: str) -> StructType:
    return StructType([StructField(name, _COLUMN_TYPES[name]) for name in names])


RAW_SCHEMA = StructType([StructField(name, TEXT) for name in BUSINESS_COLUMNS])
BRONZE_SCHEMA = StructType([*RAW_SCHEMA, *_build_schema(*LINEAGE_COLUMNS)])
SILVER_SCHEMA = _build_schema(*BUSINESS_COLUMNS, *LINEAGE_COLUMNS)
TRANSACTION_SCHEMA = _build_schema(*TRANSACTION_COLUMNS)
HISTORY_SCHEMA = _build_schema(*CUSTOMER_COLUMNS, *VERSION_COLUMNS)
FILE_LOG_SCHEMA = (
    _build_schema(*LINEAGE_COLUMNS)
    .add("batch_id", LongType())
    .add("held_because", TEXT)
)
