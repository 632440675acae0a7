"""Generate small, fully synthetic test extracts that exercise edge cases.

Values are sampled from short lists, so nulls, ties, duplicates and zero sums are common. Keys are
skewed: the first value of each ID column accounts for about a third of the rows.
"""

import random
from pathlib import Path

import pyarrow.parquet as pq

from ledgerlake.schema import (
    BRONZE_SCHEMA,
    BUSINESS_COLUMNS,
    CUSTOMER_COLUMNS,
    DATE,
    BOOLEAN,
    HISTORY_SCHEMA,
    SILVER_SCHEMA,
    TEXT,
    TIMESTAMP,
    TRANSACTION_COLUMNS,
    TRANSACTION_SCHEMA,
)
from tests.support import as_arrow

TIMESTAMPS = [
    "2019-12-31",
    "2025-12-31",
    "2025-12-31 23:59:59.999999",
    "2026-01-01",
    "2026-03-08 02:30:00",
    "2026-03-31",
    "2026-04-01",
    "2026-04-01 00:00:00.000001",
    "2026-05-15",
    "2026-06-30",
    "2026-06-30 23:59:59",
    "2026-07-01",
    "2026-09-02",
]
LOAD_TIMESTAMPS = [
    "2026-01-02",
    "2026-04-02",
    "2026-07-01",
    "2026-07-01 00:00:00.000001",
    "2026-09-17",
]
NAMES = ["Ann", "ann", "Zoë", "Zoë", "\U0001d4d0", "Ａ", 'a,\n"b"', ""]
AMOUNTS = [
    "0",
    "0.01",
    "-0.01",
    "10",
    "-10",
    "999.99",
    "1000",
    "-2500.50",
    "123456789012.34",
]
VALUES_BY_COLUMN = {
    "transaction_date": TIMESTAMPS,
    "transaction_type": ["REPAYMENT", "REPAYMENT", "DEPOSIT", "FEE", "repayment"],
    "amount": AMOUNTS,
    "currency": ["USD", "EUR"],
    "transaction_status": [
        "SUCCESS",
        "SUCCESS",
        "FAILED",
        "PENDING",
        "success",
        "ON HOLD",
    ],
    "running_balance": AMOUNTS,
    "is_flagged_fraud": [True, False],
    "merchant_name": NAMES,
    "customer_name": NAMES[:5],
    "customer_dob": ["1950-01-01", "0001-01-01"],
    "customer_email": [*[None] * 60, *[f"{i}" for i in range(12)]],
    "customer_phone": [*[None] * 60, *[f"{i}" for i in range(12)]],
    "customer_annual_income": ["100", "100.01"],
    "credit_score": ["649", "650", "300"],
    "account_open_date": ["2020-02-29", "1582-10-10"],
    "branch_name": ["North", "NORTH", "South"],
    "credit_limit": AMOUNTS,
    "loan_amount": ["0", "1000", "1000", "2500.50", "99999.99"],
    "interest_rate": ["0", "0.0599", "0.06", "-0.03"],
    "tenure_months": ["12", "7"],
    "loan_status": [
        "OPEN",
        "OPEN",
        "Open",
        "RESTRUCTURED",
        "DEFAULT",
        "default",
        "CLOSED",
    ],
    "complaint_priority": ["CRITICAL", "HIGH", "MEDIUM", "LOW", "Low", "urgent"],
    "complaint_status": ["RESOLVED", "Resolved", "OPEN"],
}
ID_COUNTS = {
    "transaction_id": 300,
    "customer_id": 60,
    "account_id": 20,
    "branch_id": 6,
    "loan_id": 60,
    "complaint_id": 30,
}
RAW_DATES = [
    "2026-3-8 2:30:0",
    "03/04/2026",
    "4/4/2026",
    "13/04/2026",
    "5-4-2026",
    "2026-04-05",
    "2026-02-30",
    "3/4/26",
]
RAW_NUMBERS = [
    "10.005",
    "-10.005",
    "+1e3",
    "1.5E-2",
    ".5",
    "5.",
    "1,200",
    "NaN",
    "10000",
    "99999999999999999",
    "7\t",
]
RAW_VALUES_BY_COLUMN = {
    "customer_gender": ["m", "Male", "FEMALE", "other", "x"],
    "customer_email": [
        "Jo_AT_Example.com",
        "a_at_at_b.c",
        "jo@example",
        "jo@example.org",
        "pat",
        "nathan",
        "at.",
    ],
    "customer_phone": ["007", "123.0", "12.00", "+1 555", ".0"],
    "customer_country": [
        "isle d'orsanne",
        "VEL-MARISSA",
        "éskavia (north)",
        "st.quorin 2nd",
        "a\tb",
    ],
    "transaction_status": [
        "success",
        "SUCCESS",
        "Failed",
        "PENDING",
        "declined",
        "reversed",
        "lost",
    ],
}


def write_extracts(output_dir: Path, rows: int, seed: int = 7) -> str:
    """Write four Parquet extracts based on ledgers of about ``rows`` rows and return the output directory."""
    rng = random.Random(seed)
    silver = _with_duplicates(rng, [_random_typed_row(rng) for _ in range(rows)])
    bronze = _with_duplicates(rng, [_random_raw_row(rng) for _ in range(rows)])
    historical_rows = [
        *[_random_typed_row(rng) for _ in range(rows // 3)],
        *silver[: rows // 3],
    ]
    stored_transactions = {
        row["transaction_id"]: {
            column: row.get(column, row["transaction_date"])
            for column in TRANSACTION_COLUMNS
        }
        for row in historical_rows
        if row["transaction_id"] and row["loaded_at"] <= "2026-07-01"
    }
    versions = [
        _random_scd2_version(rng, row, i)
        for i, row in enumerate(historical_rows)
        if row["customer_id"]
    ]
    history = {
        (version["customer_id"], version["valid_from"]): version for version in versions
    }
    tables = {
        "silver_ledger": (SILVER_SCHEMA, silver),
        "bronze_ledger": (BRONZE_SCHEMA, bronze),
        "stored_transactions": (TRANSACTION_SCHEMA, list(stored_transactions.values())),
        "customer_history": (HISTORY_SCHEMA, list(history.values())),
    }
    for name, (schema, records) in tables.items():
        pq.write_table(as_arrow(schema, records), output_dir / f"{name}.parquet")
    return str(output_dir)


def _random_typed_row(rng: random.Random) -> dict:
    values = {
        column: None if rng.random() < 0.08 else _random_value(rng, column)
        for column in BUSINESS_COLUMNS
    }
    return values | _random_lineage(rng)


def _random_raw_row(rng: random.Random) -> dict:
    def random_raw_value(column: str) -> str | None:
        data_type = BUSINESS_COLUMNS[column]
        if data_type == TEXT:
            text = (
                rng.choice(RAW_VALUES_BY_COLUMN[column])
                if column in RAW_VALUES_BY_COLUMN
                else _random_value(rng, column)
            )
        elif data_type == BOOLEAN:
            text = rng.choice(["True", "Y", "on", "1", "no", "OFF", "f", "1.0"])
        else:
            text = rng.choice(
                RAW_DATES if data_type in (TIMESTAMP, DATE) else RAW_NUMBERS
            )
        return rng.choices([text, f" {text}  ", None, "", "  "], [80, 16, 1, 1, 1])[0]

    return {
        column: random_raw_value(column) for column in BUSINESS_COLUMNS
    } | _random_lineage(rng)


def _random_value(rng: random.Random, column: str):
    if column in ID_COUNTS:
        return f"{column[0]}{0 if rng.random() < 1 / 3 else rng.randrange(ID_COUNTS[column])}"
    return rng.choice(VALUES_BY_COLUMN.get(column, ["a", "B"]))


def _random_lineage(rng: random.Random) -> dict:
    return {
        "source_file_name": rng.choice(["a.csv", "b.csv"]),
        "loaded_at": rng.choice(LOAD_TIMESTAMPS),
    }


def _random_scd2_version(rng: random.Random, row: dict, version_id: int) -> dict:
    """Build an SCD2 row with independently sampled bounds, so intervals may overlap, leave gaps or be inverted."""
    valid_from = rng.choice(TIMESTAMPS)
    validity = {
        "updated_at": valid_from,
        "valid_from": valid_from,
        "valid_to": rng.choice([*TIMESTAMPS, *[None] * 6]),
    }
    return (
        {column: row[column] for column in CUSTOMER_COLUMNS}
        | validity
        | {"scd_id": f"version-{version_id}"}
    )


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.sample(rows, len(rows) // 10)
