"""Tests for the daily load across consecutive runs, using synthetic files."""

from datetime import datetime

import pytest

from ledgerlake.__main__ import main
from ledgerlake.gold.star import TABLE_NAMES
from ledgerlake.plans.gold import build_gold
from ledgerlake.plans.refresh import rebuild, refresh, reload_files
from ledgerlake.plans.silver import check_silver, build_silver_with_quarantine
from ledgerlake.plans.summary import gold_summary, warehouse_summary
from ledgerlake.silver.checks import (
    AcceptedValues,
    NotNull,
    Unique,
    check_not_null,
    run_quality_checks,
)
from ledgerlake.silver.clean import clean_banking
from ledgerlake.sources import extracts
from ledgerlake.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    bronze_rows,
    write_landing_csv,
    make_df,
    collect_rows,
    silver_rows,
    stopping_at,
)

MONDAY, TUESDAY, WEDNESDAY = (datetime(2026, 9, day) for day in (21, 22, 23))
FIRST_FILE = [
    {"transaction_id": "T1", "customer_id": "mover", "customer_city": "Oldtown"},
    {"transaction_id": "T2", "customer_id": "renamed", "customer_name": "Ann"},
    {"transaction_id": "T3", "customer_id": "late", "customer_city": "Oldtown"},
]
SECOND_FILE = [
    {"transaction_id": "T4", "customer_id": "mover", "transaction_date": "2026-05-01"},
    {
        "transaction_id": "T5",
        "customer_id": "renamed",
        "transaction_date": "2026-05-01",
        "customer_name": "Anne",
    },
    {
        "transaction_id": "T6",
        "customer_id": "late",
        "transaction_date": "2025-01-01",
        "customer_city": "Birthplace",
    },
]
EXPECTED_FINAL_HISTORY = [
    ("late", MONDAY, None, None, "Oldtown"),
    ("mover", MONDAY, TUESDAY, None, "Oldtown"),
    ("mover", TUESDAY, None, None, None),
    ("renamed", MONDAY, None, "Ann", None),
]


def collect_history(warehouse: Warehouse) -> list[tuple]:
    return collect_rows(
        warehouse.history.read(),
        "customer_id",
        "valid_from",
        "valid_to",
        "customer_name",
        "customer_city",
    )


def published_rows(warehouse: Warehouse) -> list:
    return [
        collect_rows(table.read())
        for table in (warehouse.history, *map(warehouse.gold, TABLE_NAMES))
    ]


@pytest.fixture
def after_monday(spark, landing, warehouse) -> Warehouse:
    write_landing_csv(landing, "first.csv", *FIRST_FILE)
    assert refresh(spark, landing, warehouse.root, MONDAY).passed
    return warehouse


def test_next_day_refresh_adds_rows_and_versions_and_is_idempotent(
    spark, landing, after_monday
):
    write_landing_csv(landing, "second.csv", *SECOND_FILE)
    assert refresh(spark, landing, after_monday, TUESDAY).passed
    assert collect_history(after_monday) == EXPECTED_FINAL_HISTORY
    assert collect_rows(spark.sql("SELECT * FROM mom_transaction_value"))[0] == (
        1,
        10,
        None,
        None,
    )

    rows_before = published_rows(after_monday)
    write_landing_csv(landing, "too_late_for_tuesday.csv", {"transaction_id": "T7"})
    refresh(spark, landing, after_monday, TUESDAY)
    assert published_rows(after_monday) == rows_before

    refresh(spark, landing, after_monday, WEDNESDAY)
    assert collect_rows(
        after_monday.gold("fact_transaction").read(), "transaction_id", "loaded_at"
    )[-1] == ("T7", WEDNESDAY)


def test_invalid_rows_block_history_and_gold_updates(spark, landing, after_monday):
    rows_before = published_rows(after_monday)
    write_landing_csv(
        landing,
        "bad.csv",
        {"transaction_id": "T8", "amount": "n/a", "transaction_status": "lost"},
        FIRST_FILE[0],
    )
    result = refresh(spark, landing, after_monday, TUESDAY)

    expected_failures = [
        ("accepted_values", "transaction_status"),
        ("not_null", "amount"),
        ("unique", "transaction_id"),
    ]
    assert result.failures == dict.fromkeys(expected_failures, 1)
    assert published_rows(after_monday) == rows_before
    summary = {
        name: metrics
        for name, _, *metrics in collect_rows(warehouse_summary(after_monday))
    }
    assert summary["silver"] == [5, 40, TUESDAY]
    assert summary["fact_transaction"] == [3, 30, MONDAY]
    assert summary["monthly_transaction_view"] == [1, 30, MONDAY]


def test_duplicate_transaction_replaces_original_only_with_dedupe(
    spark, landing, after_monday
):
    write_landing_csv(landing, "correction.csv", FIRST_FILE[0] | {"amount": "9.00"})
    assert not refresh(spark, landing, after_monday, TUESDAY).passed
    assert refresh(spark, landing, after_monday, TUESDAY, dedupe=True).passed
    fact_df = after_monday.gold("fact_transaction").read()
    expected = [("T1", 9, TUESDAY), ("T2", 10, MONDAY), ("T3", 10, MONDAY)]
    assert collect_rows(fact_df, "transaction_id", "amount", "loaded_at") == expected
    assert after_monday.bronze.read().count() == 4


def test_refresh_recovers_from_interruption_at_each_step(spark, landing, after_monday):
    write_landing_csv(landing, "second.csv", *SECOND_FILE)
    fact_table = after_monday.gold("fact_transaction")
    failure_points = [
        (after_monday.bronze, False),
        (after_monday.bronze, True),
        (after_monday.history, False),
    ]
    for table, after_commit in [
        *failure_points,
        (after_monday.history, True),
        (fact_table, False),
        (fact_table, True),
    ]:
        with stopping_at(table, after_commit):
            refresh(spark, landing, after_monday.root, TUESDAY)
        assert len(collect_history(after_monday)) in (3, 4)
    for run_time in (TUESDAY, WEDNESDAY):
        assert refresh(spark, landing, after_monday.root, run_time).passed

    assert collect_history(after_monday) == EXPECTED_FINAL_HISTORY
    for table in (after_monday.bronze, fact_table):
        assert collect_rows(table.read(), "transaction_id") == [
            (f"T{number}",) for number in range(1, 7)
        ]


def test_summary_reports_unbuilt_objects_as_empty(spark, landing, warehouse):
    write_landing_csv(landing, "bad.csv", {"currency": None})
    assert not refresh(spark, landing, warehouse, MONDAY).passed
    summary = collect_rows(
        warehouse_summary(warehouse),
        "object_name",
        "row_count",
        "control_total",
        "refreshed_at",
    )
    assert len(summary) == 22
    assert {row[1:] for row in summary if row[0] not in ("bronze", "silver")} == {
        (0, None, None)
    }


def test_build_gold_is_idempotent(spark, warehouse, messy_extracts):
    silver_df = extracts.silver_ledger(spark, messy_extracts)
    build_gold(silver_df, warehouse)
    initial_summary = collect_rows(gold_summary(warehouse))
    build_gold(silver_df, warehouse)
    assert collect_rows(gold_summary(warehouse)) == initial_summary


def test_rebuild_overwrites_existing_warehouse_data(spark, warehouse):
    build_gold(
        silver_rows(spark, {"transaction_id": "stale", "loaded_at": "2030-01-01"}),
        warehouse,
    )
    assert rebuild(
        bronze_rows(spark, {}, {}, {"transaction_id": " "}), warehouse
    ).passed
    assert collect_rows(
        warehouse.gold("fact_transaction").read(), "transaction_id"
    ) == [("T1",)]
    assert collect_rows(warehouse.quarantine.read(), "transaction_id", "reason") == [
        (" ", "missing_transaction_id"),
        ("T1", "superseded"),
    ]


def test_reload_supersedes_rows_previously_loaded_from_same_files(
    spark, landing, after_monday
):
    thursday = datetime(2026, 9, 24)
    friday = datetime(2026, 9, 25)
    write_landing_csv(
        landing,
        "wrong.csv",
        FIRST_FILE[0] | {"amount": "99"},
        {"transaction_id": "T8", "customer_id": "gone"},
    )
    write_landing_csv(landing, "fixed.csv", {"transaction_id": "T9", "amount": "1"})
    assert refresh(spark, landing, after_monday, TUESDAY, dedupe=True).passed

    write_landing_csv(landing, "wrong.csv")
    write_landing_csv(landing, "fixed.csv", {"transaction_id": "T9", "amount": "2"})
    write_landing_csv(landing, "first.csv", {"customer_name": '"cut off'})
    write_landing_csv(landing, "not_named.csv", {"transaction_id": "T7"})
    file_names = ["wrong.csv", "fixed.csv", "first.csv"]
    with stopping_at(after_monday.bronze, after_commit=True):
        reload_files(spark, landing, after_monday, file_names, WEDNESDAY)
    assert (
        main(
            [
                after_monday.root,
                "reload",
                str(landing),
                *file_names,
                "--as-of",
                WEDNESDAY.isoformat(),
            ]
        )
        == 0
    )

    expected = [
        ("T1", 10, MONDAY),
        ("T2", 10, MONDAY),
        ("T3", 10, MONDAY),
        ("T9", 2, WEDNESDAY),
    ]
    assert (
        collect_rows(
            spark.table("fact_transaction"), "transaction_id", "amount", "loaded_at"
        )
        == expected
    )
    assert ("gone",) not in collect_rows(spark.table("dim_customer"), "customer_id")
    assert after_monday.bronze.read().count() == 7

    assert refresh(spark, landing, after_monday, friday).passed
    assert after_monday.silver.read().count() == 5
    with pytest.raises(ValueError, match="already has a load"):
        reload_files(spark, landing, after_monday, file_names, thursday)


def test_accepted_and_rejected_rows_reconcile_with_bronze(
    spark, warehouse, messy_extracts
):
    bronze_df = extracts.bronze_ledger(spark, messy_extracts)
    silver_df = build_silver_with_quarantine(bronze_df, warehouse)
    assert check_silver(warehouse).passed
    accepted_df = bronze_df.exceptAll(warehouse.quarantine.read().drop("reason"))
    assert_same_rows(clean_banking(accepted_df), silver_df)


def test_quality_checks_are_configurable(spark):
    df = make_df(
        spark, "code string", [("a",), ("a",), ("a",), ("b",), (None,), (None,)]
    )
    results_df = run_quality_checks(
        df, [NotNull("code"), Unique("code"), AcceptedValues("code", ["a", "b"])]
    )
    assert collect_rows(results_df, "check_name", "failures", "passed") == [
        ("accepted_values", 0, True),
        ("not_null", 2, False),
        ("unique", 1, False),
    ]
    assert check_not_null(df, "code").count() == 2


def test_command_line(spark, landing, warehouse, tmp_path, capsys):
    write_landing_csv(landing, "first.csv", *FIRST_FILE, FIRST_FILE[0])
    assert main([warehouse.root, "refresh", str(landing), "--as-of", "2026-09-21"]) == 1
    assert main([warehouse.root, "rebuild"]) == 0
    assert main([warehouse.root, "report", "avg_transaction_amount"]) == 0
    assert "DEPOSIT" in capsys.readouterr().out
    assert (
        main(
            [
                warehouse.root,
                "report",
                "payment_method_usage",
                "--output",
                str(tmp_path / "usage"),
            ]
        )
        == 0
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "usage"))) == [(None, 3)]

    for command, expected_output in [
        (["inspect", str(landing)], "first.csv"),
        (["query", "load_audit"], "first.csv"),
        (["sql", "SELECT reason FROM quarantine"], "superseded"),
        (["unused"], "/silver/ledger/write_id="),
        (["held"], "reason"),
        (["compact"], ""),
    ]:
        assert main([warehouse.root, *command]) == 0
        assert expected_output in capsys.readouterr().out
