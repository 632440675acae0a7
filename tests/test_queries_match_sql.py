"""Verify that every query with an exact result matches its reference SQL on sample, messy and empty data."""

import pytest

from ledgerlake.analytics import queries as analytics
from ledgerlake.analytics import sql as analytics_sql
from ledgerlake.audits import queries as audits
from ledgerlake.audits import sql as audits_sql
from ledgerlake.gold import queries as gold
from ledgerlake.gold import sql as gold_sql
from ledgerlake.plans import queries as plans
from ledgerlake.plans import sql as plans_sql
from ledgerlake.reports import queries as reports
from ledgerlake.reports import sql as reports_sql
from ledgerlake.silver import queries as silver
from ledgerlake.silver import sql as silver_sql
from tests.support import assert_same_rows, public_functions, run_sql

EXPECTED_SQL = {
    silver.clean_text_columns: silver_sql.CLEAN_TEXT_COLUMNS,
    silver.clean_date_columns: silver_sql.CLEAN_DATE_COLUMNS,
    silver.clean_number_and_flag_columns: silver_sql.CLEAN_NUMBER_AND_FLAG_COLUMNS,
    silver.clean_contact_columns: silver_sql.CLEAN_CONTACT_COLUMNS,
    silver.deduplicate_transactions: silver_sql.DEDUPLICATED_LEDGER,
    silver.cleaning_loss_profile: silver_sql.CLEANING_LOSS_PROFILE,
    silver.date_format_audit: silver_sql.DATE_FORMAT_AUDIT,
    silver.check_required_values: silver_sql.MISSING_VALUES,
    silver.check_repeated_transactions: silver_sql.DUPLICATE_TRANSACTIONS,
    silver.check_status_values: silver_sql.INVALID_STATUSES,
    silver.check_plausible_values: silver_sql.PLAUSIBILITY_RESULTS,
    gold.dim_customer: gold_sql.DIM_CUSTOMER,
    gold.dim_branch: gold_sql.DIM_BRANCH,
    gold.dim_date: gold_sql.DIM_DATE,
    gold.dim_account_keys: gold_sql.DIM_ACCOUNT,
    gold.fact_transaction: gold_sql.FACT_TRANSACTION,
    gold.fact_loan: gold_sql.FACT_LOAN,
    gold.fact_complaint: gold_sql.FACT_COMPLAINT,
    gold.customer_current: gold_sql.CUSTOMER_CURRENT,
    gold.branch_current: gold_sql.BRANCH_CURRENT,
    gold.loan_current: gold_sql.LOAN_CURRENT,
    gold.complaint_current: gold_sql.COMPLAINT_CURRENT,
    gold.customer_hash_diff: gold_sql.CUSTOMER_CHANGES,
    gold.customer_history_backfill: gold_sql.BACKFILLED_HISTORY,
    plans.silver_build: silver_sql.CLEAN_LEDGER,
    plans.silver_quality_gate: plans_sql.BRONZE_CHECK_RESULTS,
    plans.quarantine_bad_rows: silver_sql.REJECTED_ROWS,
    plans.customer_snapshot: plans_sql.UPDATED_HISTORY,
    plans.fact_transaction_incremental: plans_sql.MERGED_TRANSACTIONS,
    plans.gold_build: plans_sql.GOLD_SUMMARY,
    plans.rebuild_from_bronze: plans_sql.REBUILT_NET_EXPOSURE,
    analytics.linked_customer_groups: analytics_sql.LINKED_CUSTOMER_GROUPS,
    **{
        query: getattr(reports_sql, query.__name__.upper())
        for query in public_functions(reports)
    },
    **{
        query: getattr(audits_sql, query.__name__.upper())
        for query in public_functions(audits)
    },
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize(
    "extracts", ["sample_extracts", "messy_extracts", "empty_extracts"]
)
def test_query_matches_sql(spark, request, extracts, query):
    data_dir = request.getfixturevalue(extracts)
    assert_same_rows(query(spark, data_dir), run_sql(EXPECTED_SQL[query], data_dir))
