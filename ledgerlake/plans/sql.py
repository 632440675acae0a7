"""DuckDB reference queries for the expected output of the warehouse jobs, used in tests."""

from ledgerlake.functions.sql import over
from ledgerlake.gold import sql as gold
from ledgerlake.reports import sql as reports
from ledgerlake.silver import sql as silver

# Maps each gold object to its kind, its query and the column summed for its control total.
GOLD_OBJECTS = {
    "dim_customer": ("table", gold.DIM_CUSTOMER, "NULL"),
    "dim_branch": ("table", gold.DIM_BRANCH, "NULL"),
    "dim_date": ("table", gold.DIM_DATE, "NULL"),
    "fact_transaction": ("table", gold.FACT_TRANSACTION, "amount"),
    "fact_loan": ("table", gold.FACT_LOAN, "loan_amount"),
    "fact_complaint": ("table", gold.FACT_COMPLAINT, "NULL"),
    "avg_transaction_amount": ("view", reports.AVG_TRANSACTION_AMOUNT, "NULL"),
    "payment_method_usage": ("view", reports.PAYMENT_METHOD_USAGE, "NULL"),
    "transaction_success_rate": (
        "view",
        reports.TRANSACTION_SUCCESS_RATE,
        "success_rate",
    ),
    "transaction_value_by_segment": (
        "view",
        reports.TRANSACTION_VALUE_BY_SEGMENT,
        "total_transaction_value",
    ),
    "mom_transaction_value": (
        "view",
        reports.MOM_TRANSACTION_VALUE,
        "total_transaction_value",
    ),
    "estimated_interest_income": (
        "view",
        reports.ESTIMATED_INTEREST_INCOME,
        "total_loan_exposure",
    ),
    "subprime_default_rate": ("view", reports.SUBPRIME_DEFAULT_RATE, "default_rate"),
    "complaint_resolution_rate": (
        "view",
        reports.COMPLAINT_RESOLUTION_RATE,
        "resolution_rate",
    ),
    "complaint_priority_distribution": (
        "view",
        reports.COMPLAINT_PRIORITY_DISTRIBUTION,
        "NULL",
    ),
    "top_customers_net_exposure": (
        "view",
        reports.TOP_CUSTOMERS_NET_EXPOSURE,
        "loan_amount",
    ),
    "monthly_transaction_view": (
        "view",
        reports.MONTHLY_TRANSACTION_VIEW,
        "total_transaction_amount",
    ),
    "monthly_customer_performance": (
        "view",
        reports.MONTHLY_CUSTOMER_PERFORMANCE,
        "current_month_transaction_amount",
    ),
    "monthly_branch_performance": (
        "view",
        reports.MONTHLY_BRANCH_PERFORMANCE,
        "total_transaction_amount",
    ),
}

GOLD_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{name}' AS object_name, '{kind}' AS object_kind, count(*) AS row_count,
        sum({column})::DECIMAL(38, 2) AS control_total FROM ({query})"""
    for name, (kind, query, column) in GOLD_OBJECTS.items()
)
BRONZE_CHECK_RESULTS = over(silver.CHECK_RESULTS, silver_ledger=silver.CLEAN_LEDGER)
UPDATED_HISTORY = gold.build_snapshot_sql("2026-09-18 00:00:00")
MERGED_TRANSACTIONS = over(
    "FROM delta UNION ALL FROM stored_transactions ANTI JOIN delta USING (transaction_id)",
    mark="SELECT ifnull(max(loaded_at), TIMESTAMP '1900-01-01') AS last_load FROM stored_transactions",
    versions=f"FROM ({gold.FACT_TRANSACTION}) SEMI JOIN mark ON loaded_at > last_load",
    delta=gold.LATEST_VERSIONS,
)
REBUILT_NET_EXPOSURE = over(
    reports.TOP_CUSTOMERS_NET_EXPOSURE, silver_ledger=silver.ACCEPTED_ROWS
)
