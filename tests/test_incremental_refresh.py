"""Verify that the incremental daily load matches a full refresh, using synthetic files."""

import re
from datetime import datetime
from pathlib import Path

import pytest

from ledgerlake.__main__ import main
from ledgerlake.gold import star
from ledgerlake.gold.customers import backfilled_history
from ledgerlake.plans.gold import merge_transactions
from ledgerlake.plans.increments import read_loaded_after, get_promotion_watermark
from ledgerlake.plans.ingest import ingest_new_files
from ledgerlake.plans.refresh import rebuild, refresh, refresh_incrementally
from ledgerlake.plans.silver import build_silver
from ledgerlake.silver.checks import run_quality_checks
from ledgerlake.silver.clean import clean_banking
from ledgerlake.sources.warehouse import Warehouse
from tests.support import assert_same_rows, write_landing_csv, collect_rows, stopping_at

MONDAY, TUESDAY, WEDNESDAY = (datetime(2026, 9, day) for day in (21, 22, 23))
LOAN = {"loan_id": "L1", "loan_amount": "100", "loan_status": "OPEN"}
MONDAY_FILE = [
    {"transaction_id": "T1", "customer_city": "Oldtown"} | LOAN,
    {"transaction_id": "T2", "customer_id": "CU2"},
]
TUESDAY_FILE = [
    {
        "transaction_id": "T3",
        "transaction_date": "2026-05-01",
        "customer_city": "Newtown",
        "complaint_id": "X1",
    },
    {"transaction_id": "T4"} | LOAN,
]
WEDNESDAY_FILE = [
    {
        "transaction_id": "T5",
        "transaction_date": "2026-04-15",
        "customer_city": "Stopover",
        "branch_name": "North",
    },
    {"transaction_id": "T6", "customer_id": "CU3"},
]


@pytest.fixture
def after_monday(spark, landing, warehouse) -> Warehouse:
    write_landing_csv(landing, "monday.csv", *MONDAY_FILE)
    assert (
        main(
            [
                warehouse.root,
                "refresh",
                str(landing),
                "--incremental",
                "--as-of",
                MONDAY.isoformat(),
            ]
        )
        == 0
    )
    return warehouse


def assert_matches_full_build(warehouse: Warehouse) -> None:
    silver_df = warehouse.silver.read()
    assert_same_rows(silver_df, clean_banking(warehouse.bronze.read()))
    assert_same_rows(warehouse.history.read(), backfilled_history(silver_df))
    for table_name, build_table in (
        star.DISTINCT_TABLES | {"fact_transaction": star.fact_transaction}
    ).items():
        assert_same_rows(warehouse.spark.table(table_name), build_table(silver_df))


def test_interrupted_run_matches_full_build_without_rewriting_existing_files(
    spark, landing, after_monday
):
    silver = after_monday.silver
    existing_files = set(silver.read().inputFiles())
    write_landing_csv(landing, "tuesday.csv", *TUESDAY_FILE)
    for table, after_commit in [
        (silver, True),
        (after_monday.history, False),
        (after_monday.gold("fact_loan"), True),
    ]:
        with stopping_at(table, after_commit):
            refresh_incrementally(spark, landing, after_monday.root, TUESDAY)
    assert refresh_incrementally(spark, landing, after_monday.root, TUESDAY).passed

    assert_matches_full_build(after_monday)
    assert existing_files < set(silver.read().inputFiles())


def test_watermark_prunes_earlier_load_day_partitions(
    spark, landing, after_monday, capsys
):
    write_landing_csv(landing, "tuesday.csv", *TUESDAY_FILE)
    assert refresh(spark, landing, after_monday, TUESDAY).passed
    write_landing_csv(landing, "wednesday.csv", *WEDNESDAY_FILE)
    ingest_new_files(spark, landing, after_monday.bronze, WEDNESDAY)
    silver_df = build_silver(
        after_monday.bronze.read(with_load_day=True), after_monday, WEDNESDAY
    )
    monday_files = list(
        Path(after_monday.root).glob("silver/ledger/*/load_day=2026-09-21/*.parquet")
    )
    assert monday_files
    for file in monday_files:
        file.write_bytes(b"damaged on purpose")

    fact_table = after_monday.gold("fact_transaction")
    star.get_incremental_transactions(silver_df, fact_table.read()).explain("formatted")
    assert re.search(r"PartitionFilters: .*load_day#\d+ >=", capsys.readouterr().out)
    merge_transactions(silver_df, fact_table)
    assert fact_table.read().count() == 6
    assert read_loaded_after(after_monday.silver, TUESDAY).count() == 2


def test_full_and_incremental_runs_can_alternate(spark, landing, after_monday):
    write_landing_csv(landing, "tuesday.csv", *TUESDAY_FILE)
    assert refresh(spark, landing, after_monday, TUESDAY).passed
    write_landing_csv(landing, "wednesday.csv", *WEDNESDAY_FILE)
    assert refresh_incrementally(spark, landing, after_monday, WEDNESDAY).passed
    assert_matches_full_build(after_monday)


def test_invalid_rows_fail_every_run_until_rebuild_quarantines_them(
    spark, landing, after_monday
):
    write_landing_csv(
        landing,
        "bad.csv",
        MONDAY_FILE[0] | {"amount": "9"},
        {"transaction_id": "T9", "amount": "junk"},
    )
    for run_time in (TUESDAY, WEDNESDAY):
        result = refresh_incrementally(spark, landing, after_monday, run_time)
        assert result.failures == {
            ("unique", "transaction_id"): 1,
            ("not_null", "amount"): 1,
        }
    assert_same_rows(
        after_monday.check_results.read(),
        run_quality_checks(after_monday.silver.read()),
    )
    assert get_promotion_watermark(after_monday) == MONDAY

    assert rebuild(after_monday.bronze.read(), after_monday, WEDNESDAY).passed
    write_landing_csv(landing, "thursday.csv", {"transaction_id": "T3"})
    assert refresh_incrementally(
        spark, landing, after_monday, datetime(2026, 9, 24)
    ).passed
    assert collect_rows(
        spark.table("fact_transaction"), "transaction_id", "amount"
    ) == [("T1", 9), ("T2", 10), ("T3", 10)]

    # A full refresh restores the invalid rows to silver. They must still fail the checks despite their old load time.
    full_result = refresh(spark, landing, after_monday, datetime(2026, 9, 25))
    assert (
        refresh_incrementally(spark, landing, after_monday, datetime(2026, 9, 26))
        == full_result
        == result
    )
