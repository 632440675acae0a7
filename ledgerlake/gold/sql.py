"""DuckDB reference SQL for testing the dimension, fact, current-state and history tables."""

from ledgerlake.functions.sql import order_desc_nulls_first, over

_DATE_KEY_EXPR = "CAST(transaction_date AS DATE) AS date_key"
_CUSTOMER_COLUMNS = "customer_name customer_segment credit_score kyc_status customer_annual_income customer_city customer_country"
_LOAN_COLUMNS = "customer_id branch_id date_key loan_type loan_amount interest_rate tenure_months loan_status"
_COMPLAINT_COLUMNS = "customer_id branch_id date_key complaint_category complaint_priority complaint_status"
_TRANSACTION_COLUMNS = (
    "customer_id branch_id loan_id date_key transaction_type amount payment_channel payment_method "
    "transaction_status is_flagged_fraud"
)
_TRACKED_COLUMNS = (
    "customer_segment",
    "credit_score",
    "kyc_status",
    "customer_annual_income",
    "customer_city",
)


def _column_list_sql(columns: str) -> str:
    return ", ".join(columns.split())


def _seen(key: str, columns: str) -> str:
    return f"""
        SELECT {key}, {_column_list_sql(columns)} FROM (SELECT *, {_DATE_KEY_EXPR} FROM silver_ledger) WHERE {key} IS NOT NULL GROUP BY ALL
    """


def _recency_order_sql(columns: str) -> str:
    return order_desc_nulls_first(
        "transaction_date", "transaction_id", "loaded_at", *columns.split()
    )


def _latest_records_sql(key: str, columns: str, folded: str = "") -> str:
    replace_clause = (
        f"REPLACE ({', '.join(f'upper({name}) AS {name}' for name in folded.split())})"
        if folded
        else ""
    )
    return f"""
        SELECT {key}, {_column_list_sql(columns)} FROM (SELECT * {replace_clause}, {_DATE_KEY_EXPR} FROM silver_ledger WHERE {key} IS NOT NULL)
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {_recency_order_sql(columns)}) = 1
    """


def _tracked_columns_sql(alias: str) -> str:
    return f"row({', '.join(f'{alias}.{name}' for name in _TRACKED_COLUMNS)})"


DIM_CUSTOMER = _seen("customer_id", "customer_name customer_segment credit_score")
DIM_BRANCH = _seen("branch_id", "branch_name")
DIM_DATE = f"""
    SELECT date_key, year(date_key)::INT AS year, month(date_key)::INT AS month, quarter(date_key)::INT AS quarter
    FROM (SELECT {_DATE_KEY_EXPR} FROM silver_ledger GROUP BY ALL) WHERE date_key IS NOT NULL
"""
DIM_ACCOUNT = f"""
    SELECT *, md5(customer_id) AS customer_sk, md5(branch_id || '||' || account_id) AS branch_account_sk
    FROM ({_seen("account_id", "branch_id customer_id account_type account_open_date account_status")})
"""
FACT_LOAN = _seen("loan_id", _LOAN_COLUMNS)
FACT_COMPLAINT = _seen("complaint_id", _COMPLAINT_COLUMNS)
FACT_TRANSACTION = f"""
    SELECT transaction_id, {_column_list_sql(_TRANSACTION_COLUMNS)}, loaded_at
    FROM (SELECT *, transaction_date AS date_key FROM silver_ledger) WHERE transaction_id IS NOT NULL
"""
# Expects a relation named ``versions`` with the transaction fact schema.
LATEST_VERSIONS = f"""
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY transaction_id
        ORDER BY {order_desc_nulls_first("loaded_at", *_TRANSACTION_COLUMNS.split())}) = 1
"""

CUSTOMER_CURRENT = _latest_records_sql("customer_id", _CUSTOMER_COLUMNS)
BRANCH_CURRENT = _latest_records_sql("branch_id", "branch_name")
LOAN_CURRENT = _latest_records_sql("loan_id", _LOAN_COLUMNS, folded="loan_status")
COMPLAINT_CURRENT = _latest_records_sql(
    "complaint_id", _COMPLAINT_COLUMNS, folded="complaint_priority complaint_status"
)

_HASH_DIFF_EXPR = (
    """md5(concat(customer_segment, '||', credit_score, '||', kyc_status))"""
)
CUSTOMER_CHANGES = over(
    """
    SELECT *, CASE WHEN stored_hash_diff IS NULL THEN 'new'
        WHEN stored_hash_diff = customer_hash_diff THEN 'unchanged' ELSE 'changed' END AS change_type
    FROM now LEFT JOIN stored USING (customer_id)
    """,
    now=f"SELECT customer_id, {_HASH_DIFF_EXPR} AS customer_hash_diff FROM ({CUSTOMER_CURRENT})",
    stored=f"""
        SELECT customer_id, arg_max({_HASH_DIFF_EXPR}, valid_from) AS stored_hash_diff
        FROM customer_history WHERE valid_to IS NULL GROUP BY ALL
    """,
)


def build_snapshot_sql(as_of: str) -> str:
    """Build SQL that returns ``customer_history`` after applying a snapshot of ``silver_ledger`` at ``as_of``."""
    join_condition = "h.customer_id = now.customer_id AND h.valid_to IS NULL"
    return over(
        f"""
        SELECT h.* REPLACE (CASE WHEN EXISTS (
            FROM now WHERE {join_condition} AND {_tracked_columns_sql("h")} IS DISTINCT FROM {_tracked_columns_sql("now")}
        ) THEN TIMESTAMP '{as_of}' ELSE h.valid_to END AS valid_to)
        FROM customer_history h
        UNION ALL
        SELECT *, md5(customer_id || '||{as_of}'), TIMESTAMP '{as_of}', TIMESTAMP '{as_of}', NULL FROM now
        WHERE NOT EXISTS (
            FROM customer_history h WHERE {join_condition} AND {_tracked_columns_sql("h")} IS NOT DISTINCT FROM {_tracked_columns_sql("now")}
        )
        """,
        now=CUSTOMER_CURRENT,
    )


BACKFILLED_HISTORY = over(
    f"""
    SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to
    FROM (
        SELECT * FROM seen
        QUALIFY lag({_tracked_columns_sql("seen")}) OVER (PARTITION BY customer_id ORDER BY valid_from)
            IS DISTINCT FROM {_tracked_columns_sql("seen")}
    )
    """,
    runs="SELECT DISTINCT customer_id, loaded_at AS valid_from FROM silver_ledger",
    seen=f"""
        SELECT customer_id, {_column_list_sql(_CUSTOMER_COLUMNS)}, valid_from
        FROM runs JOIN silver_ledger USING (customer_id) WHERE loaded_at <= valid_from
        QUALIFY row_number() OVER (PARTITION BY customer_id, valid_from ORDER BY {_recency_order_sql(_CUSTOMER_COLUMNS)}) = 1
    """,
)
