"""Streaming jobs that maintain daily success metrics, monthly totals and data quality results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.dates import truncate_to_month
from ledgerlake.functions.measures import sum_or_zero
from ledgerlake.gold.star import fact_transaction, get_latest_transactions
from ledgerlake.operators.joins import hint_merge_join_if_large
from ledgerlake.reports.payments import daily_channel_success
from ledgerlake.silver.checks import LEDGER_CHECKS, Check, Unique, check_results
from ledgerlake.sources.scratch import Scratch
from ledgerlake.sources.warehouse import Table
from ledgerlake.streaming.runner import start

# Columns stored for each counted transaction. They also break ties between versions with the same load time.
COUNTED_COLUMNS = (
    "transaction_id",
    "loaded_at",
    "date_key",
    "transaction_type",
    "amount",
    "transaction_status",
)


def monitor_channels(
    silver_df: DataFrame, metrics_table: Table, every: str | None = None
) -> StreamingQuery:
    """Maintain success and fraud metrics per day and channel. The table is small, so each batch overwrites it."""
    daily_df = daily_channel_success(fact_transaction(silver_df))
    metrics_table.touch(daily_df.schema)
    return start(
        daily_df,
        metrics_table.checkpoint,
        lambda df, _: metrics_table.replace(df),
        "complete",
        every,
    )


def monitor_monthly_totals(
    silver_df: DataFrame,
    totals_table: Table,
    state_table: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain totals per month and transaction type, counting only the latest version of each transaction.

    A streaming aggregation can't retract rows, so ``state_table`` stores the version counted for each ID.
    Each batch retracts the stored versions of its IDs and adds the latest ones. Replays are safe: the totals
    are committed first with the batch ID and skipped on replay, and the version upsert is idempotent.
    """
    versions_df = fact_transaction(silver_df).select(*COUNTED_COLUMNS)
    state_table.touch(versions_df.schema)
    totals_table.touch(_sum_deltas(_signed_deltas(versions_df, 1)).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(state_table.spark, "withdrawn") as scratch:
            ids_df = hint_merge_join_if_large(
                batch_df.select("transaction_id"), batch_df.count()
            )
            retracted_df = scratch.keep(
                state_table.read().join(ids_df, "transaction_id", "left_semi")
            )
            latest_df = scratch.keep(
                get_latest_transactions(retracted_df.unionByName(batch_df))
            )
            if not totals_table.has_batch(batch_id):
                deltas_df = _signed_deltas(latest_df, 1).unionByName(
                    _signed_deltas(retracted_df, -1)
                )
                totals_table.replace(
                    _sum_deltas(totals_table.read().unionByName(deltas_df)),
                    batch_id=batch_id,
                )
            state_table.append(latest_df, replacing=["transaction_id"])

    return start(versions_df, totals_table.checkpoint, process_batch, every=every)


def monitor_quality(
    silver_df: DataFrame,
    results_table: Table,
    violations_table: Table,
    checks: Sequence[Check] = LEDGER_CHECKS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain data quality check results. Failed checks don't stop the stream.

    The state holds one counter per row-level check and one per value that must be unique, since a
    duplicate may arrive at any time. Only counters that indicate a failure are written to ``violations_table``.
    """
    counters_df = (
        silver_df.select(
            F.inline(F.array(*[_check_counter_entry(check) for check in checks]))
        )
        .filter("counts")
        .groupBy("check_name", "column_name", "value")
        .agg(F.count("*").alias("record_count"))
        .filter(F.isnull("value") | (F.col("record_count") > 1))
    )

    def publish_results() -> None:
        results_table.replace(
            check_results(
                violations_table.read(),
                {check: _failure_count(check) for check in checks},
            )
        )

    def process_batch(updates_df: DataFrame, _: int) -> None:
        violations_table.append(
            updates_df, replacing=["check_name", "column_name", "value"]
        )
        publish_results()

    violations_table.touch(counters_df.schema)
    if not results_table.exists():
        publish_results()
    return start(
        counters_df, violations_table.checkpoint, process_batch, "update", every
    )


def _signed_deltas(versions_df: DataFrame, sign: int) -> DataFrame:
    return versions_df.select(
        truncate_to_month("date_key").alias("month_start"),
        "transaction_type",
        F.lit(sign).alias("total_transactions"),
        (F.col("amount") * sign).alias("total_transaction_amount"),
        F.when(F.col("transaction_status") == "SUCCESS", sign)
        .otherwise(0)
        .alias("successful_transaction_count"),
    )


def _sum_deltas(deltas_df: DataFrame) -> DataFrame:
    return (
        deltas_df.groupBy("month_start", "transaction_type")
        .agg(
            F.sum("total_transactions").alias("total_transactions"),
            sum_or_zero("total_transaction_amount").alias("total_transaction_amount"),
            F.sum("successful_transaction_count").alias("successful_transaction_count"),
        )
        .filter("total_transactions > 0")
    )


def _check_counter_entry(check: Check) -> Column:
    """Build a struct with the row's counter key for ``check`` and a flag for whether to increment that counter."""
    is_unique = isinstance(check, Unique)
    return F.struct(
        F.lit(check.name).alias("check_name"),
        F.lit(check.column).alias("column_name"),
        (F.col(check.column) if is_unique else F.lit(None))
        .cast("string")
        .alias("value"),
        (F.isnotnull(check.column) if is_unique else check.violated()).alias("counts"),
    )


def _failure_count(check: Check) -> Column:
    matches_check = (F.col("check_name") == check.name) & (
        F.col("column_name") == check.column
    )
    return (
        F.count_if(matches_check)
        if isinstance(check, Unique)
        else F.sum(F.when(matches_check, F.col("record_count")))
    )
