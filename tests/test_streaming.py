"""Test that streaming jobs match their batch results despite failures before and after commits."""

import os
import time
from datetime import datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlake.audits.dimensions import history_integrity
from ledgerlake.functions.dates import truncate_to_month
from ledgerlake.functions.measures import count_equal, sum_or_zero
from ledgerlake.gold import star
from ledgerlake.gold.current import customer_current
from ledgerlake.gold.customers import backfilled_history
from ledgerlake.plans import increments
from ledgerlake.plans.gold import build_gold, merge_transactions
from ledgerlake.reports.payments import daily_channel_success
from ledgerlake.schema import BRONZE_SCHEMA, SILVER_SCHEMA
from ledgerlake.silver.checks import run_quality_checks
from ledgerlake.silver.clean import clean_banking, deduplicate_transactions
from ledgerlake.sources import extracts
from ledgerlake.sources.scratch import Scratch
from ledgerlake.streaming import continuous, monitors, tables
from ledgerlake.streaming.continuous import continuous_refresh
from tests.support import (
    assert_same_rows,
    write_landing_csv,
    collect_rows,
    silver_rows,
    stopping_at,
)


@pytest.fixture
def silver(spark, messy_extracts):
    return extracts.silver_ledger(spark, messy_extracts)


@pytest.fixture
def replay(spark, messy_extracts, landing):
    """Replay an extract through a job in micro-batches. Each batch after the first fails at one commit and is retried."""

    def run(job, *target_tables, name="silver_ledger", schema=SILVER_SCHEMA) -> None:
        failure_points = [
            None,
            *[
                (table, after_commit)
                for table in target_tables
                for after_commit in (False, True)
            ],
        ]
        rows = pq.read_table(f"{messy_extracts}/{name}.parquet")
        for i, failure_point in enumerate(failure_points):
            pq.write_table(rows[i :: len(failure_points)], landing / f"{i}.parquet")
            stream = spark.readStream.schema(schema).parquet(str(landing))
            if failure_point:
                with stopping_at(*failure_point):
                    job(stream).awaitTermination()
            job(stream).awaitTermination()

    return run


def test_silver_is_appended_exactly_once(spark, messy_extracts, warehouse, replay):
    table = warehouse.silver
    replay(
        lambda stream: tables.append_silver(stream, table),
        table,
        name="bronze_ledger",
        schema=BRONZE_SCHEMA,
    )
    assert_same_rows(
        table.read(), clean_banking(extracts.bronze_ledger(spark, messy_extracts))
    )


def test_upsert_keeps_latest_version_regardless_of_arrival_order(
    spark, messy_extracts, silver, warehouse, replay
):
    stored = extracts.stored_transactions(spark, messy_extracts)
    fact = warehouse.gold("fact_transaction")
    fact.replace(stored)
    replay(lambda stream: tables.upsert_transactions(stream, fact), fact)
    assert_same_rows(
        fact.read(),
        star.get_latest_transactions(stored.unionByName(star.fact_transaction(silver))),
    )


def test_published_reports_reflect_batch_and_streaming_upserts(
    spark, landing, warehouse
):
    fact = warehouse.gold("fact_transaction")
    build_gold(silver_rows(spark, {"amount": 10}), warehouse)
    merge_transactions(
        silver_rows(spark, {"amount": 99, "loaded_at": "2026-09-02"}), fact
    )
    assert collect_rows(spark.table("avg_transaction_amount")) == [("DEPOSIT", 99)]

    silver_rows(spark, {"amount": 7, "loaded_at": "2026-09-03"}).write.mode(
        "append"
    ).parquet(str(landing))
    tables.upsert_transactions(
        spark.readStream.schema(SILVER_SCHEMA).parquet(str(landing)), fact
    ).awaitTermination()
    assert collect_rows(spark.sql("SELECT * FROM avg_transaction_amount")) == [
        ("DEPOSIT", 7)
    ]


def test_track_customers_keeps_latest_record(silver, warehouse, replay):
    customers = warehouse.gold("customers")
    replay(lambda stream: tables.track_customers(stream, customers), customers)
    activity = silver.groupBy("customer_id").agg(
        F.count("*").alias("row_count"), F.max("loaded_at").alias("last_loaded_at")
    )
    assert_same_rows(
        customers.read(), customer_current(silver).join(activity, "customer_id")
    )


def test_daily_metrics_include_late_arriving_rows(silver, warehouse, replay):
    metrics = warehouse.gold("figures")
    replay(lambda stream: monitors.monitor_channels(stream, metrics), metrics)
    assert_same_rows(
        metrics.read(), daily_channel_success(star.fact_transaction(silver))
    )


def test_corrections_retract_previous_values_from_monthly_totals(
    silver, warehouse, replay
):
    totals = warehouse.gold("totals")
    state_table = warehouse.gold("counted")
    replay(
        lambda stream: monitors.monitor_monthly_totals(stream, totals, state_table),
        totals,
        state_table,
    )
    versions = silver.select(
        "transaction_id",
        "transaction_date",
        "transaction_type",
        "amount",
        "transaction_status",
        "loaded_at",
    )
    expected = (
        deduplicate_transactions(versions.filter("transaction_id IS NOT NULL"))
        .groupBy(
            truncate_to_month("transaction_date").alias("month_start"),
            "transaction_type",
        )
        .agg(
            F.count("*").alias("total_transactions"),
            sum_or_zero("amount").alias("total_transaction_amount"),
            count_equal("transaction_status", "SUCCESS").alias(
                "successful_transaction_count"
            ),
        )
    )
    assert_same_rows(totals.read(), expected)


def test_large_batch_join_keys_are_not_broadcast(
    spark, landing, warehouse, monkeypatch, capsys
):
    totals = warehouse.gold("totals")
    state_table = warehouse.gold("counted")
    original_keep = Scratch.keep
    monkeypatch.setattr(
        Scratch, "keep", lambda scratch, df: df.explain() or original_keep(scratch, df)
    )
    ids = spark.range(250_000).selectExpr("string(id) AS transaction_id")
    for version in {"amount": 10}, {"amount": 3, "loaded_at": "2026-09-02"}:
        ids.crossJoin(silver_rows(spark, version).drop("transaction_id")).write.mode(
            "append"
        ).parquet(str(landing))
        stream = spark.readStream.schema(SILVER_SCHEMA).parquet(str(landing))
        monitors.monitor_monthly_totals(stream, totals, state_table).awaitTermination()
    plans = capsys.readouterr().out
    assert "LeftSemi" in plans and "Broadcast" not in plans
    assert collect_rows(
        totals.read(), "total_transactions", "total_transaction_amount"
    ) == [(250_000, 750_000)]


def test_quality_checks_detect_duplicates_across_batches(silver, warehouse, replay):
    results = warehouse.check_results
    violations = warehouse.gold("violations")
    replay(
        lambda stream: monitors.monitor_quality(stream, results, violations),
        violations,
        results,
    )
    assert_same_rows(results.read(), run_quality_checks(silver))
    assert "RocksDB" in violations.folder.read_text("_checkpoint/offsets/0")


def test_empty_stream_creates_readable_tables(spark, landing, warehouse):
    stream = spark.readStream.schema(SILVER_SCHEMA).parquet(str(landing))
    monitors.monitor_quality(
        stream, warehouse.check_results, warehouse.gold("violations")
    ).awaitTermination()
    monitors.monitor_monthly_totals(
        stream, warehouse.gold("totals"), warehouse.gold("counted")
    ).awaitTermination()
    assert (
        collect_rows(warehouse.check_results.read(), "failures", "passed")
        == [(0, True)] * 11
    )
    assert warehouse.gold("totals").read().count() == 0


def test_continuous_refresh_matches_full_rebuild_of_valid_rows(
    spark, landing, warehouse
):
    loan = {"loan_id": "L1", "loan_amount": "100", "loan_status": "OPEN"}
    backdated_update = {"transaction_date": "2020-01-01", "customer_city": "Birthplace"}
    city_update = {"transaction_date": "2026-05-01", "customer_city": "Newtown"}
    batches = [
        [
            {"customer_city": "Oldtown"} | loan,
            {"transaction_id": "T2", "amount": "junk", "customer_id": "never valid"},
        ],
        [{"transaction_id": "T3"} | city_update, {"amount": "9"} | loan],
        [{"transaction_id": "T4", "complaint_id": "X1"} | backdated_update],
    ]

    def run_refresh() -> None:
        continuous_refresh(
            landing, warehouse, clock=lambda: datetime(2026, 9, 21)
        ).awaitTermination()

    for i, (records, failing_table) in enumerate(
        zip(batches, [warehouse.bronze, warehouse.history, warehouse.silver])
    ):
        # Give each file a much earlier modification time than the previous file.
        os.utime(
            write_landing_csv(landing, f"{i}.csv", *records),
            (0, datetime(2200 - 110 * i, 1, 1).timestamp()),
        )
        with stopping_at(failing_table, after_commit=True):
            run_refresh()
        run_refresh()

    silver = warehouse.silver.read()
    history = warehouse.history.read()
    assert collect_rows(warehouse.quarantine.read(), "amount", "reason") == [
        ("junk", "missing_amount")
    ]
    assert collect_rows(
        spark.table("fact_transaction"), "transaction_id", "amount"
    ) == [("T1", 9), ("T3", 10), ("T4", 10)]
    for name, build in star.DISTINCT_TABLES.items():
        assert_same_rows(spark.table(name), build(silver))
    assert_same_rows(history, backfilled_history(silver))
    assert collect_rows(history_integrity(history), "version_count", "is_sound") == [
        (2, True)
    ]
    check_log = warehouse.table("silver", "check_log").read()
    assert (
        check_log.count(),
        collect_rows(check_log.filter("NOT passed"), "column_name"),
    ) == (33, [("amount",)])


def test_continuous_refresh_does_not_reread_files_from_earlier_batches(
    landing, warehouse
):
    with (
        patch.object(
            continuous, "valid_rows", wraps=continuous.valid_rows
        ) as valid_rows_spy,
        patch.object(continuous, "promote", wraps=continuous.promote) as promote_spy,
        patch.object(
            increments, "customer_snapshot", wraps=increments.customer_snapshot
        ) as snapshot_spy,
    ):
        for i in range(2):
            write_landing_csv(
                landing,
                f"{i}.csv",
                {"transaction_id": f"T{i}", "customer_city": f"Town {i}"},
            )
            continuous_refresh(
                landing, warehouse, clock=lambda: datetime(2026, 9, 21, 12)
            ).awaitTermination()
    for spy, arg_index in (valid_rows_spy, 0), (promote_spy, 0), (snapshot_spy, 1):
        first_files, second_files = (
            set(call.args[arg_index].inputFiles()) for call in spy.call_args_list
        )
        assert first_files and second_files and not first_files & second_files
    assert collect_rows(
        warehouse.history.read().filter("valid_to IS NULL"), "customer_city"
    ) == [("Town 1",)]


def test_running_query_ingests_new_files_automatically(landing, warehouse, tmp_path):
    fact = warehouse.gold("fact_transaction")
    query = continuous_refresh(landing, warehouse, every="200 milliseconds")
    try:
        write_landing_csv(tmp_path, "upload.csv", {}).rename(landing / "upload.csv")
        deadline = time.monotonic() + 120
        while query.isActive and not fact.exists() and time.monotonic() < deadline:
            time.sleep(0.2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(fact.read(), "transaction_id") == [("T1",)]
