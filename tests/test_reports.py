"""Test the reports against hand-calculated results for a five-row synthetic ledger."""

from datetime import date
from decimal import Decimal

import pytest

from ledgerlake.gold import star
from ledgerlake.plans.gold import build_gold
from ledgerlake.reports import balances, credit, payments
from ledgerlake.reports.catalog import REPORT_NAMES
from ledgerlake.sources.warehouse import Warehouse
from tests.support import sort_rows, collect_rows, silver_rows


def make_record(columns: str, *values) -> dict:
    return dict(zip(columns.split(), values, strict=True))


CUSTOMER_FIELDS = (
    "customer_id customer_name customer_segment credit_score branch_id branch_name"
)
ANN = make_record(CUSTOMER_FIELDS, "CU1", "Ann", "Retail", 600, "B1", "North")
BOB = make_record(CUSTOMER_FIELDS, "CU2", "Bob", "Premium", 650, "B1", "North")
CY = make_record(CUSTOMER_FIELDS, "CU3", "Cy", "Retail", 649, "B2", "South")
LOAN_FIELDS = "loan_id loan_type loan_amount interest_rate tenure_months loan_status"
HOME_LOAN = make_record(LOAN_FIELDS, "L1", "Home", 1000, "0.10", 12, "OPEN")
AUTO_LOAN = make_record(LOAN_FIELDS, "L2", "Auto", 700, "0.05", 24, "RESTRUCTURED")
DEFAULTED_AUTO_LOAN = make_record(LOAN_FIELDS, "L3", "Auto", 500, "0.20", 6, "DEFAULT")
COMPLAINT_FIELDS = "complaint_id complaint_category complaint_priority complaint_status"
FEES_COMPLAINT = make_record(COMPLAINT_FIELDS, "CP1", "Fees", "HIGH", "RESOLVED")
FRAUD_COMPLAINT = make_record(COMPLAINT_FIELDS, "CP2", "Fraud", "CRITICAL", "OPEN")
MIXED_CASE_COMPLAINT = make_record(COMPLAINT_FIELDS, "CP3", "Fees", "Low", "Resolved")
PAYMENT_COLUMNS = (
    "transaction_id transaction_date transaction_type amount transaction_status "
    "payment_channel payment_method is_flagged_fraud"
)
TRANSACTION_ROWS = [
    make_record(
        PAYMENT_COLUMNS,
        "TX1",
        "2026-04-01",
        "REPAYMENT",
        100,
        "SUCCESS",
        "ATM",
        "CARD",
        False,
    )
    | ANN
    | HOME_LOAN,
    make_record(
        PAYMENT_COLUMNS,
        "TX2",
        "2026-05-01",
        "REPAYMENT",
        200,
        "FAILED",
        "ATM",
        "CARD",
        False,
    )
    | ANN
    | HOME_LOAN
    | FEES_COMPLAINT,
    make_record(
        PAYMENT_COLUMNS,
        "TX3",
        "2026-05-02 10:30:00",
        "DEPOSIT",
        50,
        "SUCCESS",
        "WEB",
        "CASH",
        True,
    )
    | BOB
    | AUTO_LOAN,
    make_record(
        PAYMENT_COLUMNS,
        "TX4",
        "2026-06-30",
        "DEPOSIT",
        300,
        "SUCCESS",
        "WEB",
        "CARD",
        False,
    )
    | CY
    | DEFAULTED_AUTO_LOAN
    | FRAUD_COMPLAINT,
    make_record(
        PAYMENT_COLUMNS,
        "TX5",
        "2026-07-01",
        "DEPOSIT",
        400,
        "PENDING",
        "WEB",
        None,
        None,
    )
    | ANN
    | MIXED_CASE_COMPLAINT,
]

TWO_THIRDS_PERCENT = Decimal("66.67")
EXPECTED_REPORT_ROWS = {
    "avg_transaction_amount": [("REPAYMENT", 150.0), ("DEPOSIT", 250.0)],
    "payment_method_usage": [("CARD", 3), ("CASH", 1), (None, 1)],
    "transaction_success_rate": [("ATM", 2, 1, 50), ("WEB", 3, 2, TWO_THIRDS_PERCENT)],
    "transaction_value_by_segment": [
        ("Retail", 4, 1000, 250.0),
        ("Premium", 1, 50, 50.0),
    ],
    # TX3's timestamp is not midnight, so the three monthly reports exclude it.
    "mom_transaction_value": [
        (4, 100, None, None),
        (5, 200, 100, 100),
        (6, 300, 200, 50),
        (7, 400, 300, Decimal("33.33")),
    ],
    # The home loan appears on two dates and is double-counted.
    "estimated_interest_income": [
        ("Home", 2, 2000, 0.1, 12.0, 200.0),
        ("Auto", 2, 1200, 0.125, 15.0, 120.0),
    ],
    "subprime_default_rate": [("North", "Home", 2, 0, 0), ("South", "Auto", 1, 1, 100)],
    "complaint_resolution_rate": [
        ("North", "Fees", 2, 1, 50),
        ("South", "Fraud", 1, 0, 0),
    ],
    "complaint_priority_distribution": [("North", 0, 1, 0, 0), ("South", 1, 0, 0, 0)],
    "top_customers_net_exposure": [
        ("North", "CU1", "Ann", "Home", 1000, 300, 700, 1),
        ("North", "CU1", "Ann", "Home", 1000, 300, 700, 1),
        ("North", "CU2", "Bob", "Auto", 700, 0, 700, 1),
    ],
    "monthly_transaction_view": [
        ("REPAYMENT", 2, 300, 150.0, 1, 1, 0, 0, 50),
        ("DEPOSIT", 3, 750, 250.0, 2, 0, 1, 50, TWO_THIRDS_PERCENT),
    ],
    "monthly_customer_performance": [
        ("CU1", 4, 2026, "Ann", "Retail", 100, None, 200, None, 1),
        ("CU1", 5, 2026, "Ann", "Retail", 200, 100, 400, 100, 1),
        ("CU1", 7, 2026, "Ann", "Retail", 400, 200, None, 100, 1),
        ("CU3", 6, 2026, "Cy", "Retail", 300, None, None, None, 1),
    ],
    "monthly_branch_performance": [
        ("B1", "North", 4, 2026, 1, 100, None, None, 1),
        ("B1", "North", 5, 2026, 1, 200, 100, 100, 1),
        ("B1", "North", 7, 2026, 1, 400, 200, 100, 1),
        ("B2", "South", 6, 2026, 1, 300, None, None, 1),
    ],
}


@pytest.fixture(scope="module")
def published(spark):
    build_gold(silver_rows(spark, *TRANSACTION_ROWS), Warehouse.temporary(spark))
    return {name: spark.sql(f"SELECT * FROM {name}") for name in REPORT_NAMES}


@pytest.mark.parametrize("name", REPORT_NAMES)
def test_published_report(published, name):
    assert collect_rows(published[name]) == sort_rows(EXPECTED_REPORT_ROWS[name])


def test_payment_methods_are_sorted_by_usage_descending(published):
    assert [
        row.transaction_count for row in published["payment_method_usage"].collect()
    ] == [3, 1, 1]


def test_day_key_joins_all_transactions_to_date_dimension(spark):
    silver = silver_rows(spark, *TRANSACTION_ROWS)
    report = payments.mom_transaction_value(
        star.fact_transaction(silver, day_key=True), star.dim_date(silver), True
    )
    assert collect_rows(report)[1] == (2026, 5, 250, 100, 150)


def test_credit_score_change_duplicates_customer_unless_one_per_key(spark):
    silver = silver_rows(
        spark, *TRANSACTION_ROWS[:4], TRANSACTION_ROWS[4] | {"credit_score": 610}
    )
    for one_per_key, expected_retail in (
        (False, ("Retail", 7, 1700)),
        (True, ("Retail", 4, 1000)),
    ):
        customers = star.dim_customer(silver, one_per_key)
        report = payments.transaction_value_by_segment(
            star.fact_transaction(silver), customers
        )
        assert collect_rows(report)[1][:3] == expected_retail


def test_one_per_key_deduplicates_loans(spark):
    report = credit.estimated_interest_income(
        star.fact_loan(silver_rows(spark, *TRANSACTION_ROWS), one_per_key=True)
    )
    assert collect_rows(report, "loan_type", "loan_count") == [("Auto", 2), ("Home", 1)]


def test_mom_growth_crosses_year_boundary_and_is_null_after_zero(spark):
    monthly_amounts = [("2025-11-01", 0), ("2025-12-01", 10), ("2026-01-01", 5)]
    silver = silver_rows(
        spark,
        *[
            {"transaction_date": day, "amount": amount}
            for day, amount in monthly_amounts
        ],
    )
    report = payments.mom_transaction_value(
        star.fact_transaction(silver), None, with_year=True
    )
    assert collect_rows(report) == [
        (2025, 11, 0, None, None),
        (2025, 12, 10, 0, None),
        (2026, 1, 5, 10, -50),
    ]


def test_net_exposure_ranks_null_principal_first_and_keeps_ties_at_cutoff(spark):
    principals = [None, 900, 800, 700, 600, 600, 500]
    loans = [
        {"loan_id": f"L{i}", "loan_amount": principal}
        for i, principal in enumerate(principals)
    ]
    silver = silver_rows(spark, *[ANN | HOME_LOAN | loan for loan in loans])
    tables = (
        star.fact_loan(silver),
        star.fact_transaction(silver),
        star.dim_customer(silver),
        star.dim_branch(silver),
    )
    ranks = collect_rows(
        credit.top_customers_net_exposure(*tables), "rank_in_branch", "loan_amount"
    )
    assert ranks == [(1, None), (2, 900), (3, 800), (4, 700), (5, 600), (5, 600)]
    assert credit.top_customers_net_exposure(*tables, n=2).count() == 2


def test_subprime_quarter_and_score_threshold_are_configurable(spark):
    days = ["2025-09-30", "2025-10-01", "2025-12-31 23:00:00", "2026-01-01"]
    silver = silver_rows(
        spark, *[BOB | DEFAULTED_AUTO_LOAN | {"transaction_date": day} for day in days]
    )
    tables = star.fact_loan(silver), star.dim_customer(silver), star.dim_branch(silver)
    report = credit.subprime_default_rate(
        *tables, score_below=651, year=2025, quarter=4
    )
    assert collect_rows(report) == [("North", "Auto", 2, 2, 100)]


def test_date_spine_has_no_gaps(spark):
    assert collect_rows(star.date_spine(spark, date(2024, 2, 28), 3)) == [
        (date(2024, 2, 28), 2024, 2, 28, 1, "Wed", "Feb"),
        (date(2024, 2, 29), 2024, 2, 29, 1, "Thu", "Feb"),
        (date(2024, 3, 1), 2024, 3, 1, 1, "Fri", "Mar"),
    ]


def test_loan_rollforward_includes_inactive_months_and_floors_at_zero(spark):
    repayments = [("2026-01-31", 100), ("2026-03-01", 5000)]
    loan = HOME_LOAN | {"interest_rate": "0.0599", "transaction_type": "REPAYMENT"}
    silver = silver_rows(
        spark,
        *[
            loan | {"transaction_date": day, "amount": amount}
            for day, amount in repayments
        ],
    )
    assert [
        row[1:] for row in collect_rows(balances.loan_balance_rollforward(silver))
    ] == [
        (date(2026, 1, 1), 1000, Decimal("4.99"), 100, Decimal("904.99")),
        (date(2026, 2, 1), Decimal("904.99"), Decimal("4.52"), 0, Decimal("909.51")),
        (date(2026, 3, 1), Decimal("909.51"), Decimal("4.54"), 5000, 0),
    ]


def test_loan_balance_stays_null_after_overflow(spark):
    loan = HOME_LOAN | {"loan_amount": "9e15", "interest_rate": "9588"}
    silver = silver_rows(
        spark,
        loan | {"transaction_date": "2026-01-01"},
        loan | {"transaction_date": "2026-06-01"},
    )
    closing_balances = collect_rows(
        balances.loan_balance_rollforward(silver), "month_start", "closing_balance"
    )
    assert [balance for _, balance in closing_balances] == [
        *[9 * 10**15 * 800**n for n in (1, 2, 3)],
        None,
        None,
        None,
    ]
