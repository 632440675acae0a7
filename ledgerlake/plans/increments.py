"""Incremental merges of new silver rows into the customer history and gold, without a full rebuild."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import timestamp_literal
from ledgerlake.gold import star
from ledgerlake.gold.current import RECENCY_COLUMNS, get_entity_records
from ledgerlake.gold.customers import customer_snapshot
from ledgerlake.operators.incremental import (
    filter_after_watermark,
    build_upsert_delta,
    exclude_existing_rows,
)
from ledgerlake.plans.gold import publish_reports
from ledgerlake.schema import CUSTOMER_COLUMNS, HISTORY_SCHEMA
from ledgerlake.session import run_concurrently
from ledgerlake.sources.views import views_renewed_once
from ledgerlake.sources.warehouse import Table, Warehouse


def promote(rows: DataFrame, warehouse: Warehouse, stamp: datetime) -> None:
    """Apply newly loaded rows to the history, gold tables and views. Each step is idempotent."""
    transactions_df = star.get_latest_transactions(star.fact_transaction(rows))
    jobs = [
        partial(_update_history, rows, warehouse, stamp),
        partial(
            warehouse.gold("fact_transaction").append,
            transactions_df,
            stamp,
            replacing=["transaction_id"],
        ),
    ]
    for name, build in star.DISTINCT_TABLES.items():
        jobs.append(partial(_append_new_rows, build(rows), warehouse.gold(name), stamp))
    with views_renewed_once(warehouse.spark):
        run_concurrently(warehouse.spark, jobs)
        publish_reports(warehouse)


def get_promotion_watermark(warehouse: Warehouse) -> datetime | None:
    """Return the timestamp up to which every table written by ``promote`` is complete, or None if there is none."""
    tables = [
        warehouse.latest_customer_rows,
        warehouse.history,
        *map(warehouse.gold, star.TABLE_NAMES),
    ]
    watermarks = [table.stamp for table in tables]
    return min(watermarks) if all(watermarks) else None


def read_loaded_after(table: Table, stamp: datetime | None) -> DataFrame:
    """Read the rows loaded after ``stamp``, or all rows if it is None."""
    return (
        filter_after_watermark(table.read(with_load_day=True), timestamp_literal(stamp))
        if stamp
        else table.read()
    )


def merge_latest(
    rows: DataFrame,
    table: Table,
    keys: Sequence[str],
    order_by: Sequence[str],
    stamp: datetime | None = None,
    count: int | None = None,
) -> None:
    """Upsert rows that may arrive out of order. An existing row is replaced only by a later version."""
    table.touch(rows.schema)
    table.append(
        build_upsert_delta(table.read(), rows, keys, order_by, count),
        stamp,
        replacing=keys,
    )


def _update_history(rows: DataFrame, warehouse: Warehouse, stamp: datetime) -> None:
    """Snapshot only the customers in ``rows``, and upsert the resulting closed and new versions.

    Each customer's latest row is persisted, so stale late-arriving rows can be ignored without scanning silver.
    """
    latest_table = warehouse.latest_customer_rows
    history_table = warehouse.history
    merge_latest(
        get_entity_records(rows, CUSTOMER_COLUMNS),
        latest_table,
        ["customer_id"],
        RECENCY_COLUMNS,
        stamp,
    )

    history_table.touch(HISTORY_SCHEMA)
    # The merge above wrote the latest row for exactly the affected customers.
    customers_df = latest_table.read_last_write().select(*CUSTOMER_COLUMNS)
    affected_ids_df = customers_df.select("customer_id")
    open_df = (
        history_table.read()
        .filter(F.isnull("valid_to"))
        .join(affected_ids_df, "customer_id", "left_semi")
    )
    is_changed = F.coalesce("valid_to", "valid_from") == timestamp_literal(stamp)
    history_table.append(
        customer_snapshot(open_df, customers_df, stamp).filter(is_changed),
        stamp,
        replacing=["scd_id"],
    )


def _append_new_rows(rows: DataFrame, table: Table, stamp: datetime) -> None:
    table.append(
        exclude_existing_rows(rows, table.read()) if table.exists() else rows, stamp
    )
