"""Test that column types are consistent across query results, so consumers can rely on them."""

import pytest

from ledgerlake.analytics import queries as analytics
from ledgerlake.audits import queries as audits
from ledgerlake.gold import queries as gold
from ledgerlake.plans import queries as plans
from ledgerlake.reports import queries as reports
from ledgerlake.schema import HISTORY_SCHEMA, SILVER_SCHEMA
from ledgerlake.silver import queries as silver
from tests.support import public_functions

# Result columns that are not in any stored table, grouped by data type.
COLUMNS_BY_TYPE = {
    "bigint": """
        active_customers ambiguous_count amount_count charge_count cohort_size complaint_count corrected_transactions
        count_24h count_30d count_after count_before critical_priority_complaints customer_count declined_count
        defaulted_loans dimension_rows estimated_rows failed_transaction_count failures first_seen_in_default
        first_seen_resolved fraud_transaction_count gap_count group_size high_priority_complaints kept_values
        late_rows live_loan_count loan_count low_priority_complaints medium_priority_complaints missing_keys
        missing_values move_count new_defaults open_overdue open_versions open_within_target orphan_rows overlap_count
        record_count referring_rows rejected_values reported_count resent_rows resent_transactions resolved_complaints
        row_count successful_transaction_count successful_transactions timed_complaints total_complaints total_rows
        total_subprime_loans total_transactions transaction_count unresolved_complaints value_count version_count
    """,
    "boolean": """
        defaulted in_history is_sound passed
    """,
    "date": """
        cohort_month date_key load_day month_start vintage_start
    """,
    "decimal(18,2)": """
        p50_amount p90_amount p99_amount
    """,
    "decimal(19,2)": """
        balance_change
    """,
    "decimal(28,2)": """
        amount_24h amount_30d amount_after amount_before amount_change charged_amount closing_balance
        current_month_transaction_amount fraud_amount interest live_loan_amount mom_growth_pct mom_growth_percentage
        net_loan_exposure next_month_transaction_amount opening_balance orphan_amount previous_month_amount
        previous_month_transaction_amount previous_month_value repayments reported_amount settled_amount silver_amount
        stored_amount total_amount total_loan_amount total_loan_exposure total_repayments total_transaction_amount
        total_transaction_value
    """,
    "decimal(32,2)": """
        limit_used_pct
    """,
    "decimal(38,2)": """
        control_total overcounted_amount
    """,
    "decimal(5,2)": """
        by_day_1_pct by_day_30_pct by_day_7_pct corrected_pct default_rate fraud_rate rejected_pct reported_pct
        resolution_rate retention_rate success_rate within_target_rate
    """,
    "double": """
        average_amount average_days average_interest_rate average_score_change average_tenure_months
        average_transaction_amount average_transaction_value default_probability distance estimated_interest
        fraud_score usual_rows
    """,
    "int": """
        branch_rank cluster_id customer_rank day longest_days longest_delay_days month months_on_book
        months_since_first quarter rank_in_branch rank_in_category transaction_month transaction_year value_rank year
    """,
    "string": """
        branch_account_sk business_key change_type check_name column_name column_value customer_hash_diff customer_sk
        day_name dimension first_customer_id from_segment from_status group_id last_customer_id layout level
        month_name object_kind object_name outcome reason stored_hash_diff strict_email to_segment to_status volume
    """,
    "timestamp_ntz": """
        first_loaded_at first_transaction_date last_loaded_at last_transaction_date previous_transaction_date
    """,
}
EXPECTED_COLUMN_TYPES = {
    name: dtype for dtype, names in COLUMNS_BY_TYPE.items() for name in names.split()
}
EXPECTED_COLUMN_TYPES |= {
    field.name: field.dataType.simpleString()
    for field in [*SILVER_SCHEMA, *HISTORY_SCHEMA]
}
COLUMN_TYPE_OVERRIDES = {
    ("account_month_end_balance", "closing_balance"): "decimal(18,2)",
    ("fact_transaction", "date_key"): "timestamp_ntz",
    ("fact_transaction_incremental", "date_key"): "timestamp_ntz",
}


@pytest.mark.parametrize(
    "query",
    [
        query
        for module in (silver, gold, plans, reports, audits, analytics)
        for query in public_functions(module)
    ],
    ids=lambda query: query.__name__,
)
def test_column_types(spark, empty_extracts, query):
    dtypes = dict(query(spark, empty_extracts).dtypes)
    assert dtypes == {
        name: COLUMN_TYPE_OVERRIDES.get((query.__name__, name))
        or EXPECTED_COLUMN_TYPES[name]
        for name in dtypes
    }
