"""Jobs that update the customer history, the star schema and the report views."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from ledgerlake.gold import star
from ledgerlake.gold.current import customer_current
from ledgerlake.gold.customers import customer_snapshot
from ledgerlake.reports.catalog import PUBLISHED_REPORTS
from ledgerlake.session import run_concurrently
from ledgerlake.sources.views import publish_live_view, views_renewed_once
from ledgerlake.sources.warehouse import Table, Warehouse


def update_history(silver: DataFrame, history: Table, stamp: datetime) -> None:
    """Apply a customer snapshot to the history. Closed and new versions are written in one commit."""
    history.replace(
        customer_snapshot(history.read_if_exists(), customer_current(silver), stamp),
        stamp,
    )


def merge_transactions(
    silver: DataFrame, fact: Table, stamp: datetime | None = None
) -> None:
    """Upsert rows loaded after the fact table's high-water mark, or build the table if it doesn't exist."""
    if fact.exists():
        fact.append(
            star.get_incremental_transactions(silver, fact.read()),
            stamp,
            replacing=["transaction_id"],
        )
    else:
        fact.replace(star.fact_transaction(silver), stamp)


def build_gold(
    silver: DataFrame,
    warehouse: Warehouse,
    stamp: datetime | None = None,
    full: bool = False,
) -> None:
    """Upsert the transaction fact table, overwrite the other five tables and publish the reports.

    If ``full`` is set, the transaction fact table is overwritten too.
    """
    fact = warehouse.gold("fact_transaction")
    if full:
        update_fact = partial(fact.replace, star.fact_transaction(silver), stamp)
    else:
        update_fact = partial(merge_transactions, silver, fact, stamp)
    with views_renewed_once(warehouse.spark):
        run_concurrently(
            warehouse.spark,
            [update_fact, partial(build_distinct_tables, silver, warehouse, stamp)],
        )
        publish_reports(warehouse)


def build_distinct_tables(
    silver: DataFrame, warehouse: Warehouse, stamp: datetime | None = None
) -> None:
    """Overwrite the three dimensions and the loan and complaint facts. Each reads only the columns it needs."""
    jobs = [
        partial(warehouse.gold(name).replace, build(silver), stamp)
        for name, build in star.DISTINCT_TABLES.items()
    ]
    run_concurrently(warehouse.spark, jobs)


def has_gold(warehouse: Warehouse) -> bool:
    """Return whether all six gold tables exist."""
    return all(warehouse.gold(name).exists() for name in star.TABLE_NAMES)


def publish_reports(warehouse: Warehouse) -> None:
    """Register the gold tables and their 13 reports as session views that refresh on every write."""
    tables = {name: warehouse.gold(name) for name in star.TABLE_NAMES}
    with views_renewed_once(warehouse.spark):
        for name, table in tables.items():
            _publish_report_view(name, [table])
        for report, input_names in PUBLISHED_REPORTS.items():
            _publish_report_view(
                report.__name__, [tables[name] for name in input_names], report
            )


def publish_warehouse(warehouse: Warehouse) -> None:
    """Register every existing table and report as a session view for ad hoc SQL."""
    tables = {
        "bronze_ledger": warehouse.bronze,
        "silver_ledger": warehouse.silver,
        "quarantine": warehouse.quarantine,
        "check_results": warehouse.check_results,
        "check_log": warehouse.check_log,
        "customer_snapshot": warehouse.history,
    }
    for name, table in tables.items():
        if table.exists():
            _publish_report_view(name, [table])
    if has_gold(warehouse):
        publish_reports(warehouse)


def _publish_report_view(
    name: str, tables: list[Table], report: Callable[..., DataFrame] = lambda df: df
) -> None:
    paths = {table.folder.path for table in tables}
    publish_live_view(
        tables[0].spark,
        name,
        paths,
        lambda: report(*[table.read() for table in tables]),
    )
