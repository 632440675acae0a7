"""Test reports and audits against hand-calculated results for small synthetic datasets.

Expected results use one string per row, with values separated by ``|`` and ``-`` for null.
"""

import hashlib
from datetime import date, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from ledgerlake.audits import queries as audits
from ledgerlake.gold import queries as gold
from ledgerlake.reports import queries as reports
from ledgerlake.schema import (
    BRONZE_SCHEMA,
    HISTORY_SCHEMA,
    SILVER_SCHEMA,
    TRANSACTION_SCHEMA,
)
from ledgerlake.silver import queries as silver
from tests.support import VALID_ROW, as_arrow, collect_rows


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


@pytest.fixture
def answer(spark, tmp_path):
    """Run a query on the given rows and format the result. Ledger rows default to valid values and a unique ID."""

    def run(query, ledger=(), bronze=(), stored=(), history=()) -> list[str]:
        def fill_defaults(overrides) -> list[dict]:
            return [
                VALID_ROW | {"transaction_id": f"T{i:04}"} | row
                for i, row in enumerate(overrides)
            ]

        for name, schema, records in [
            ("silver_ledger", SILVER_SCHEMA, fill_defaults(ledger)),
            ("bronze_ledger", BRONZE_SCHEMA, fill_defaults(bronze)),
            ("stored_transactions", TRANSACTION_SCHEMA, stored),
            ("customer_history", HISTORY_SCHEMA, history),
        ]:
            pq.write_table(as_arrow(schema, records), tmp_path / f"{name}.parquet")
        return [
            "|".join(
                "-" if value is None else str(value).removesuffix(" 00:00:00")
                for value in row
            )
            for row in collect_rows(query(spark, str(tmp_path)))
        ]

    return run


@pytest.mark.parametrize(
    "count, volume",
    [(200, "high"), (136, "high"), (135, "usual"), (65, "usual"), (50, "low")],
)
def test_load_volume_flags_anomalies_and_missing_latest_load(answer, count, volume):
    counts = [100] * 14 + [0, count]
    ledger = [
        {"loaded_at": str(date(2026, 9, 1) + timedelta(day))}
        for day, n in enumerate(counts)
        for _ in range(n)
    ]
    daily_volumes = answer(
        partial(audits.load_volume_watch, as_of=date(2026, 9, 17)), ledger
    )
    assert daily_volumes[0] == "2026-09-01|100|-|usual"
    assert daily_volumes[14:16] == [
        "2026-09-15|0|100.0|missing",
        f"2026-09-16|{count}|100.0|{volume}",
    ]
    assert daily_volumes[16:] == [f"2026-09-17|0|{(1200 + count) / 13}|missing"]


def test_fact_orphans_ignores_time_of_day_in_date_key(answer):
    stored = rows(
        "customer_id branch_id loan_id date_key amount",
        ("CU1", "B1", None, "2026-04-01 10:30", 1),
        ("cu1", "B1", "L9", "2026-04-02 08:00", 2),
        ("cu1", None, "L1", "2026-04-02 09:00", 4),
    )
    assert answer(audits.fact_orphans, [{"loan_id": "L1"}], stored=stored) == [
        "branch_id|2|0|0|0.00",
        "customer_id|3|1|2|6.00",
        "date_key|3|1|2|6.00",
        "loan_id|2|1|1|2.00",
    ]


def test_resolution_time_counts_unknown_duration_and_open_within_target_separately(
    answer,
):
    ledger = rows(
        "complaint_id transaction_date complaint_status",
        ("came resolved", "2026-04-01", "Resolved"),
        ("30 days", "2026-04-01", "OPEN"),
        ("30 days", "2026-05-01", "RESOLVED"),
        ("30 days", "2026-06-30", "RESOLVED"),
        ("31 days", "2026-04-01", None),
        ("31 days", "2026-05-02", "resolved"),
        ("open for 30", "2026-05-31", "OPEN"),
        ("open for 31", "2026-05-30", "OPEN"),
        ("undated", None, "OPEN"),
    )
    assert answer(reports.complaint_resolution_time, ledger) == [
        "-|-|5|1|1|1|2|30.5|31|33.33"
    ]


def test_vintage_curve_excludes_loans_first_seen_in_default_and_has_no_gaps(answer):
    ledger = rows(
        "loan_id transaction_date loan_status",
        ("came in default", "2026-01-05", "Default"),
        ("fails later", "2026-01-31", "OPEN"),
        ("fails later", "2026-03-01", "DEFAULT"),
        ("sound", "2026-03-31", "OPEN"),
        ("fails at once", "2026-04-01", "OPEN"),
        ("fails at once", "2026-04-02", "DEFAULT"),
    )
    assert answer(reports.loan_vintage_defaults, ledger) == [
        "2026-01-01|0|2|1|0|0|0.00",
        "2026-01-01|1|2|1|0|0|0.00",
        "2026-01-01|2|2|1|1|1|50.00",
        "2026-01-01|3|2|1|0|1|50.00",
        "2026-04-01|0|1|0|1|1|100.00",
    ]


def test_retention_includes_months_with_no_active_customers(answer):
    activity = [
        ("a", "2026-01-05"),
        ("a", "2026-01-06"),
        ("b", "2026-01-31"),
        ("a", "2026-03-01"),
        (None, "2026-04-30"),
    ]
    assert answer(
        reports.customer_retention, rows("customer_id transaction_date", *activity)
    ) == [
        "2026-01-01|0|2|2|100.00",
        "2026-01-01|1|0|2|0.00",
        "2026-01-01|2|1|2|50.00",
        "2026-01-01|3|0|2|0.00",
    ]


def test_velocity_window_includes_lower_bound_and_excludes_equal_timestamps(answer):
    ledger = rows(
        "transaction_id transaction_date currency amount",
        ("a", "2026-03-07 02:30", "USD", 1),
        ("a", "2026-03-07 02:30", "USD", 1),
        ("b", "2026-03-07 02:30", None, 2),
        ("c", "2026-03-08 02:30", "USD", None),
        ("d", "2026-03-08 02:30:00.000001", None, -8),
        ("e", "2026-04-06 02:30", None, 16),
        ("f", "2026-09-01", "USD", 32),
        ("undated", None, "USD", 64),
    )
    assert [
        line.split("|", 5)[5] for line in answer(reports.transaction_velocity, ledger)
    ] == [
        "-|0|0.00|0|0.00",
        "-|0|0.00|0|0.00",
        "2026-03-07 02:30:00|2|1.00|2|1.00",
        "2026-03-08 02:30:00|1|0.00|3|2.00",
        "2026-03-08 02:30:00.000001|0|0.00|4|-6.00",
        "2026-04-06 02:30:00|0|0.00|0|0.00",
    ]


def test_card_usage_uses_latest_credit_limit_per_month(answer):
    ledger = rows(
        "credit_card_id transaction_date transaction_status amount credit_limit",
        ("K", "2026-04-01", "SUCCESS", "0.05", 10),
        ("K", "2026-04-30 23:59", "DECLINED", 9, 500),
        ("K", "2026-04-30 23:59", "FAILED", 9, 1000),
        ("K", "2026-05-01", "SUCCESS", -3, 0),
        ("K", "2026-06-01", "success", 3, None),
    )
    assert answer(reports.card_limit_usage, ledger) == [
        "K|2026-04-01|CU1|-|-|1000.00|1|1|0.05|0.01",
        "K|2026-05-01|CU1|-|-|0.00|1|0|-3.00|-",
        "K|2026-06-01|CU1|-|-|-|0|0|0.00|-",
    ]


def test_settled_value_applies_corrections_and_groups_by_currency(answer):
    ledger = rows(
        "transaction_id transaction_date currency amount transaction_status loaded_at",
        ("a", "2026-04-01", "USD", 30, "SUCCESS", "2026-09-01"),
        ("b", "2026-04-02", "USD", 99, "SUCCESS", "2026-09-01"),
        ("b", "2026-04-02", "USD", 99, "REVERSED", "2026-09-02"),
        ("c", "2026-06-01", "USD", 10, "SUCCESS", "2026-09-01"),
        ("d", "2026-06-01", "EUR", 5, "SUCCESS", "2026-09-01"),
    )
    assert answer(reports.settled_value_by_currency, ledger) == [
        "EUR|2026-06-01|1|5.00|-|-",
        "USD|2026-04-01|1|30.00|-|-",
        "USD|2026-06-01|1|10.00|30.00|-66.67",
    ]


def test_report_coverage_is_share_of_midnight_timestamps(answer):
    payments = [
        ("2026-04-01", 1),
        ("2026-04-01 00:00:01", 2),
        ("2026-04-09", None),
        (None, 8),
    ]
    ledger = rows("transaction_date amount", *payments)
    assert answer(audits.monthly_report_coverage, ledger) == [
        "-|1|8.00|0|0.00|0.00",
        "2026-04-01|3|3.00|2|1.00|66.67",
    ]


def test_arrival_delay_uses_first_load_time(answer):
    loads = [
        ("a", "2026-04-02"),
        ("a", "2026-09-01"),
        ("b", "2026-04-08"),
        ("c", "2026-04-09"),
        ("d", "2026-05-02"),
    ]
    profile = answer(
        audits.late_arrival_profile, rows("transaction_id loaded_at", *loads)
    )
    assert profile == ["2026-04-01|4|25.00|50.00|75.00|31"]


def test_corrections_are_counted_per_column(answer):
    ledger = rows(
        "transaction_id amount",
        ("a", 1),
        ("a", None),
        ("b", 1),
        ("b", 1),
        ("c", 1),
        ("c", 2),
        ("d", 5),
    )
    profile = answer(audits.correction_profile, ledger)
    assert (
        len(profile),
        [line for line in profile if not line.endswith("|3|0|0.00")],
    ) == (10, ["amount|3|2|66.67"])


def test_plausible_value_bounds_are_inclusive(answer):
    ledger = rows(
        "credit_score amount transaction_date",
        (300, "0.01", "2026-09-01"),
        (850, None, None),
        (299, 0, "2026-09-01 00:00:01"),
        (851, 1, "2026-04-01"),
    )
    assert [
        line
        for line in answer(silver.check_plausible_values, ledger)
        if line.endswith("False")
    ] == [
        "in_range|credit_score|2|False",
        "not_after_load|transaction_date|1|False",
        "positive|amount|1|False",
    ]


def test_ownership_conflict_requires_two_non_null_customers(answer):
    owners = [
        ("a", "A1", "L1"),
        ("b", "A1", None),
        ("b", "A1", None),
        ("c", "A1", None),
        (None, "A2", "L1"),
    ]
    ledger = rows("customer_id account_id loan_id", *owners)
    assert answer(audits.ownership_conflicts, ledger) == ["account_id|A1|3|a|c"]


def test_cleaning_loss_distinguishes_missing_from_rejected_values(answer):
    profile = answer(
        silver.cleaning_loss_profile,
        bronze=[{"amount": text} for text in (None, " ", "N/A", "1", " 2 ")],
    )
    assert len(profile) == 45
    assert {"amount|2|1|2|33.33", "currency|0|0|5|0.00", "loan_id|5|0|0|-"} < set(
        profile
    )


def test_date_is_ambiguous_only_if_day_month_swap_gives_different_valid_date(answer):
    raw_dates = [
        "03/04/2026",
        "04/04/2026",
        "04/13/2026",
        "13/04/2026",
        "13-04-2026",
        "2026-4-1 1:2:3",
        "2026-02-30",
        "",
    ]
    assert answer(
        silver.date_format_audit,
        bronze=[{"transaction_date": text} for text in raw_dates],
    ) == [
        "account_open_date|missing|8|0",
        "customer_dob|missing|8|0",
        "transaction_date|dmy_dash|1|0",
        "transaction_date|dmy_slash|1|0",
        "transaction_date|mdy_slash|3|1",
        "transaction_date|missing|1|0",
        "transaction_date|unparsed|1|0",
        "transaction_date|ymd_time|1|0",
    ]


def test_each_missing_required_value_is_listed(answer):
    ledger = rows(
        "transaction_id amount currency",
        (None, None, ""),
        ("a", None, "N/A"),
        ("a", None, "USD"),
    )
    missing = [
        line.removesuffix("|first.csv|2026-09-01")
        for line in answer(silver.check_required_values, ledger)
    ]
    assert missing == ["amount|-", "amount|a", "amount|a", "transaction_id|-"]


def test_hash_diff_compares_against_latest_open_version(answer):
    ledger = rows(
        "customer_id credit_score", ("changed", 700), ("new", None), ("same", 700)
    )
    history = rows(
        "customer_id credit_score valid_from valid_to",
        ("changed", None, "2026-01-01", None),
        ("new", None, "2026-01-01", "2026-02-01"),
        ("same", 1, "2026-01-01", None),
        ("same", 700, "2026-02-01", None),
    )
    scored_hash, all_null_hash = (
        hashlib.md5(text).hexdigest() for text in (b"||700||", b"||||")
    )
    assert answer(gold.customer_hash_diff, ledger, history=history) == [
        f"changed|{scored_hash}|{all_null_hash}|changed",
        f"new|{all_null_hash}|-|new",
        f"same|{scored_hash}|{scored_hash}|unchanged",
    ]


def test_monthly_metrics_by_transaction_type(answer):
    ledger = rows(
        "transaction_date amount transaction_status is_flagged_fraud",
        ("2026-04-01", 1, "SUCCESS", None),
        ("2026-04-30 23:59", 2, "FAILED", True),
        ("2026-04-15", None, "PENDING", False),
        (None, None, "SUCCESS", True),
    )
    assert answer(reports.monthly_transactions_by_type, ledger) == [
        "-|DEPOSIT|1|-|-|1|0|1|-|100.00",
        "2026-04-01|DEPOSIT|3|3.00|1.5|1|1|1|2.00|33.33",
    ]


def test_segment_migration_includes_null_segments(answer):
    history = rows(
        "customer_id valid_from customer_segment credit_score",
        ("a", "2026-01-01", "Retail", 600),
        ("a", "2026-02-01", "Retail", 610),
        ("a", "2026-03-31", None, 615),
        ("a", "2026-04-01", "Premium", None),
        ("b", "2025-01-01", "Retail", 700),
        ("b", "2026-01-01", None, 690),
    )
    expected = ["2026|1|Retail|-|2|-2.5", "2026|2|-|Premium|1|-"]
    assert answer(reports.segment_migration, history=history) == expected


def test_subprime_loans_are_deduplicated_and_filtered_by_quarter_and_score(answer):
    ledger = rows(
        "loan_id customer_id credit_score transaction_date loan_status",
        ("L1", "low", 649, "2026-04-01", "OPEN"),
        ("L1", "low", 649, "2026-06-30 23:59", "Default"),
        ("L2", "low", 649, "2026-05-01", "OPEN"),
        ("L2", "low", 649, "2026-07-01", "DEFAULT"),
        ("L3", "low", 649, "2026-03-31 23:59", "DEFAULT"),
        ("L4", "edge", 650, "2026-05-01", "DEFAULT"),
        ("L5", "unscored", None, "2026-05-01", "DEFAULT"),
    )
    assert answer(reports.subprime_default_per_loan, ledger) == ["B1|-|-|2|1|50.00"]


def test_complaints_are_deduplicated_to_latest_state(answer):
    ledger = rows(
        "complaint_id transaction_date complaint_priority complaint_status",
        ("a", "2026-04-01", "LOW", "OPEN"),
        ("a", "2026-04-02", "High", "Resolved"),
        ("b", "2026-04-01", "urgent", None),
        ("c", "2026-04-01", "CRITICAL", "OPEN"),
    )
    assert answer(reports.complaint_handling_per_complaint, ledger) == [
        "B1|-|-|3|1|33.33|1|1|0|0"
    ]


def test_top_borrowers_include_ties_at_cutoff(answer):
    principals = dict(zip("abcdefg", [100, 90, 80, 70, 60, 60, 59]))
    ledger = rows(
        "customer_id loan_id loan_amount loan_status",
        *[(c, c, p, "Open") for c, p in principals.items()],
    )
    ledger.append(
        ledger[0]
        | {
            "transaction_type": "REPAYMENT",
            "amount": 15,
            "transaction_status": "FAILED",
        }
    )
    assert answer(reports.top_borrowers_by_branch, ledger) == [
        "B1|-|a|-|1|100.00|15.00|85.00|2",
        "B1|-|b|-|1|90.00|0.00|90.00|1",
        "B1|-|c|-|1|80.00|0.00|80.00|3",
        "B1|-|d|-|1|70.00|0.00|70.00|4",
        "B1|-|e|-|1|60.00|0.00|60.00|5",
        "B1|-|f|-|1|60.00|0.00|60.00|5",
    ]


def test_loan_and_complaint_joins_do_not_fan_out_transactions(answer):
    ledger = rows(
        "amount is_flagged_fraud loan_id loan_amount loan_status complaint_id complaint_status",
        (1, True, "L1", 100, "OPEN", "X1", "resolved"),
        (2, None, "L1", 100, "OPEN", "X2", None),
        (None, False, "L2", 50, "default", None, None),
    )
    ledger[0]["transaction_status"] = "FAILED"
    ledger.append({"transaction_id": None, "customer_id": "CU2", "branch_id": "B2"})
    assert answer(reports.customer_overview, ledger) == [
        "CU1|-|-|-|3|3.00|1|2026-04-01|1|100.00|2|1",
        "CU2|-|-|-|0|0.00|0|-|0|0.00|0|0",
    ]
    assert answer(reports.branch_scorecard, ledger) == [
        "B1|-|3|3.00|66.67|2|50.00|2|50.00|1",
        "B2|-|0|0.00|-|0|-|0|-|2",
    ]


def test_loan_status_transitions_skip_inactive_months(answer):
    ledger = rows(
        "loan_id transaction_date loan_status loan_amount",
        ("L1", "2026-01-05", "DEFAULT", 9),
        ("L1", "2026-01-06", "open", 9),
        ("L1", "2026-03-01", None, 7),
        ("L1", "2026-04-01", None, None),
        ("L2", "2026-03-01", "OPEN", 5),
    )
    assert answer(reports.loan_status_transitions, ledger) == [
        "2026-03-01|-|OPEN|-|1|7.00",
        "2026-04-01|-|-|-|1|-",
    ]


def test_fraud_top_merchants_include_ties_and_require_flagged_transaction(answer):
    sales = [
        (name, amount, True)
        for name, amount in zip("abcdefg", [9, 8, 7, 6, 5, 5, None])
    ]
    sales += [
        ("a", 50, None),
        ("a", 50, False),
        ("honest", 99, False),
        (None, 99, True),
    ]
    assert answer(
        reports.fraud_top_merchants,
        rows("merchant_name amount is_flagged_fraud", *sales),
    ) == [
        "-|a|3|1|9.00|33.33|1",
        "-|b|1|1|8.00|100.00|2",
        "-|c|1|1|7.00|100.00|3",
        "-|d|1|1|6.00|100.00|4",
        "-|e|1|1|5.00|100.00|5",
        "-|f|1|1|5.00|100.00|5",
    ]


def test_balance_is_forward_filled_through_inactive_month(answer):
    balances = [
        ("2026-01-31", 50),
        ("2026-01-31", 20),
        ("2026-02-10", None),
        ("2026-03-01", -5),
    ]
    assert answer(
        reports.account_month_end_balance,
        rows("transaction_date running_balance", *balances),
    ) == [
        "A1|2026-01-01|2|20.00|-",
        "A1|2026-02-01|0|20.00|0.00",
        "A1|2026-03-01|1|-5.00|-25.00",
    ]


def test_load_audit_counts_two_day_delay_as_late_and_reloaded_id_as_resent(answer):
    ledger = rows(
        "source_file_name loaded_at transaction_id transaction_date",
        ("one.csv", "2026-04-03", "a", "2026-04-02"),
        ("one.csv", "2026-04-03", "a", "2026-04-01 23:59"),
        ("one.csv", "2026-04-03", None, None),
        ("two.csv", "2026-04-04", "a", None),
        ("two.csv", "2026-04-04", None, None),
    )
    assert answer(audits.load_audit, ledger) == [
        "one.csv|2026-04-03|3|30.00|2026-04-01 23:59:00|2026-04-02|1|0",
        "two.csv|2026-04-04|2|20.00|-|-|0|1",
    ]


def test_transaction_date_correction_restates_both_months(answer):
    ledger = rows(
        "transaction_id transaction_date amount loaded_at",
        ("same", "2026-04-01", 1, "2026-09-01"),
        ("moved", "2026-05-01", 3, "2026-09-01"),
        ("at the mark", None, 8, "2026-07-01"),
    )
    defaults = {
        name: VALID_ROW[name]
        for name in (
            "customer_id",
            "branch_id",
            "transaction_type",
            "transaction_status",
        )
    }
    defaults |= {"date_key": "2026-04-01", "loaded_at": "2026-07-01"}
    stored = [
        defaults | row
        for row in rows("transaction_id amount", ("same", 1), ("moved", 2), ("gone", 4))
    ]
    assert answer(audits.fact_reconciliation, ledger, stored=stored) == [
        "-|only_silver|1|0.00|8.00",
        "2026-04-01|different|1|2.00|3.00",
        "2026-04-01|only_stored|1|4.00|0.00",
        "2026-04-01|same|1|1.00|1.00",
    ]
    assert answer(audits.monthly_restatement, ledger, stored=stored) == [
        "B1|2026-04-01|3|2|7.00|5.00|-2.00",
        "B1|2026-05-01|0|1|0.00|3.00|3.00",
    ]


def test_duplicate_dimension_keys_overcount_amounts(answer):
    ledger = rows(
        "transaction_id credit_score branch_name amount",
        ("a", 600, "North", 1),
        ("b", None, "North", 2),
        (None, 610, "NORTH", 4),
    )
    assert answer(audits.dimension_key_conflicts, ledger) == [
        "branch|B1|2|2|3.00",
        "customer|CU1|3|2|6.00",
    ]
