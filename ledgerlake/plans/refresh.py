"""End-to-end daily refresh, file reloads and full rebuilds from bronze."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.functions.dates import to_naive_utc, utc_now
from ledgerlake.gold.current import get_latest_records
from ledgerlake.plans.gold import build_gold, update_history
from ledgerlake.plans.increments import (
    read_loaded_after,
    promote,
    get_promotion_watermark,
)
from ledgerlake.plans.ingest import (
    ingest_new_files,
    load_files,
    find_unloaded_files,
    get_superseded_loads,
)
from ledgerlake.plans.silver import (
    ValidationResult,
    build_silver,
    check_silver,
    append_to_silver,
    build_silver_with_quarantine,
    read_active_bronze,
)
from ledgerlake.schema import CUSTOMER_COLUMNS
from ledgerlake.sources.landing import file_names_to_df
from ledgerlake.sources.warehouse import Warehouse


def refresh(
    spark: SparkSession,
    landing_dir: str,
    warehouse: str | Warehouse,
    as_of: datetime | None = None,
    dedupe: bool = False,
    fold_status_case: bool = False,
) -> ValidationResult:
    """Ingest, clean and validate, then update the history and gold only if every check passes.

    A redelivered transaction fails the uniqueness check on this and every later run, unless ``dedupe``
    is set to keep only its latest version. See ``clean_banking`` for ``fold_status_case``.

    To resume an interrupted run, call this again with the same ``as_of``. Once bronze has committed that
    timestamp, new files are deferred to a later run, as the fact table only takes rows after its high-water mark.
    """
    warehouse = _resolve_warehouse(spark, warehouse)
    run_ts = _ingest_if_needed(landing_dir, warehouse, as_of)
    silver_df = build_silver(
        read_active_bronze(warehouse, with_load_day=True),
        warehouse,
        run_ts,
        dedupe,
        fold_status_case,
    )
    validation = check_silver(warehouse)
    if validation.passed:
        update_history(silver_df, warehouse.history, run_ts)
        build_gold(silver_df, warehouse, run_ts)
    return validation


def refresh_incrementally(
    spark: SparkSession,
    landing_dir: str,
    warehouse: str | Warehouse,
    as_of: datetime | None = None,
    fold_status_case: bool = False,
) -> ValidationResult:
    """Run the incremental equivalent of ``refresh``, for ledgers too large to reprocess every night.

    Only new rows are cleaned, and only rows loaded since the last successful run are validated and promoted
    to the history and gold. Only the id column of older silver rows is read, so applying a change to
    ``fold_status_case`` or a cleaning rule to those rows requires ``refresh``. Both functions can be used
    on the same warehouse, and interrupted runs are resumed the same way.
    """
    warehouse = _resolve_warehouse(spark, warehouse)
    run_ts = _ingest_if_needed(landing_dir, warehouse, as_of)
    append_to_silver(warehouse, fold_status_case)
    watermark = get_promotion_watermark(warehouse)
    validation = check_silver(warehouse, watermark)
    if validation.passed:
        promote(read_loaded_after(warehouse.silver, watermark), warehouse, run_ts)
    return validation


def reload_files(
    spark: SparkSession,
    landing_dir: str,
    warehouse: str | Warehouse,
    file_names: Sequence[str],
    as_of: datetime | None = None,
) -> ValidationResult:
    """Reload the given files and remove their previously loaded rows from silver and gold.

    Bronze retains both loads. A removed row may have superseded a version in any other file, so silver and gold
    are fully rebuilt with ``rebuild``. A truncated file is quarantined and replaces nothing. To resume or retry a
    reload, call this again with the same ``as_of``, which must be later than the loads it replaces.
    """
    warehouse = _resolve_warehouse(spark, warehouse)
    run_ts = to_naive_utc(as_of or utc_now())
    bronze = warehouse.bronze
    if bronze.stamp and run_ts < bronze.stamp:
        raise ValueError(
            f"bronze already has a load stamped {bronze.stamp}, which is after {run_ts}"
        )
    if any("/" in file_name for file_name in file_names):
        raise ValueError("only files directly in the landing folder can be loaded")
    load_files(
        landing_dir,
        find_unloaded_files(file_names_to_df(spark, file_names), bronze, since=run_ts),
        bronze,
        run_ts,
    )
    warehouse.withdrawn_loads.replace(get_superseded_loads(bronze), run_ts)
    return rebuild(read_active_bronze(warehouse), warehouse, run_ts)


def rebuild(
    bronze_df: DataFrame, warehouse: Warehouse, run_ts: datetime | None = None
) -> ValidationResult:
    """Rebuild silver and all gold tables from the valid rows of ``bronze_df``, and quarantine the rest.

    The customer history records snapshots from earlier runs, so it is left unchanged.
    """
    silver_df = build_silver_with_quarantine(bronze_df, warehouse, run_ts)
    validation = check_silver(warehouse)
    if validation.passed:
        build_gold(silver_df, warehouse, run_ts, full=True)
        if warehouse.latest_customer_rows.exists():
            warehouse.latest_customer_rows.replace(
                get_latest_records(silver_df, CUSTOMER_COLUMNS)
            )
    return validation


def _resolve_warehouse(spark: SparkSession, warehouse: str | Warehouse) -> Warehouse:
    return (
        warehouse if isinstance(warehouse, Warehouse) else Warehouse(spark, warehouse)
    )


def _ingest_if_needed(
    landing_dir: str, warehouse: Warehouse, as_of: datetime | None
) -> datetime:
    """Ingest new files unless bronze already has this run or a later one, and return the effective run timestamp."""
    requested_ts = to_naive_utc(as_of or utc_now())
    last_load_ts = warehouse.bronze.stamp
    if last_load_ts is None or last_load_ts < requested_ts:
        ingest_new_files(warehouse.spark, landing_dir, warehouse.bronze, requested_ts)
    return warehouse.bronze.stamp
