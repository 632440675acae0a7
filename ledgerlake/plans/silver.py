"""Build the silver layer and run the data quality checks that gate a load."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import timestamp_literal
from ledgerlake.plans.increments import read_loaded_after
from ledgerlake.schema import LINEAGE_COLUMNS, LOAD_DAY_COLUMN
from ledgerlake.session import run_concurrently
from ledgerlake.silver.checks import run_quality_checks
from ledgerlake.silver.clean import clean_banking, deduplicate_transactions
from ledgerlake.silver.quarantine import (
    accepted_rows,
    invalid_or_duplicate_rows,
    rejected_rows,
    duplicate_ids,
    unique_valid_rows,
)
from ledgerlake.sources.scratch import Scratch
from ledgerlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """Failure counts of the failed data quality checks, keyed by check name and column name."""

    failures: dict[tuple[str, str], int]

    @property
    def passed(self) -> bool:
        return not self.failures

    def __str__(self) -> str:
        failed = ", ".join(
            f"{check}({column}): {count}"
            for (check, column), count in sorted(self.failures.items())
        )
        return f"failed checks: {failed}" if failed else "all checks passed"


def build_silver(
    bronze: DataFrame,
    warehouse: Warehouse,
    load_timestamp: datetime | None = None,
    dedupe: bool = False,
    normalize_status_case: bool = False,
) -> DataFrame:
    """Clean all of ``bronze``, overwrite silver with the result and return the stored table.

    If ``bronze`` includes its partition column, silver is partitioned the same way and returned with that column.
    ``dedupe`` disables partitioning: it shuffles rows across load days, which would produce many small files.
    """
    silver = clean_banking(bronze.drop(LOAD_DAY_COLUMN), normalize_status_case)
    by_load_day = LOAD_DAY_COLUMN in bronze.columns and not dedupe
    warehouse.silver.replace(
        deduplicate_transactions(silver) if dedupe else silver,
        load_timestamp,
        by_load_day=by_load_day,
    )
    return warehouse.silver.read(with_load_day=True)


def read_active_bronze(warehouse: Warehouse, with_load_day: bool = False) -> DataFrame:
    """Read bronze, excluding rows from loads withdrawn by a reload."""
    bronze = warehouse.bronze.read(with_load_day)
    withdrawn = warehouse.withdrawn_loads
    if not withdrawn.exists():
        return bronze
    return bronze.join(withdrawn.read(), list(LINEAGE_COLUMNS), "left_anti").select(
        *bronze.columns
    )


def append_to_silver(warehouse: Warehouse, normalize_status_case: bool = False) -> None:
    """Clean and append the bronze rows that were loaded since silver was last written."""
    bronze = warehouse.bronze
    silver = warehouse.silver
    if silver.stamp != bronze.stamp:
        write = silver.append if silver.stamp else silver.replace
        write(
            clean_banking(
                read_loaded_after(bronze, silver.stamp), normalize_status_case
            ),
            bronze.stamp,
            by_load_day=True,
        )


def build_silver_with_quarantine(
    bronze: DataFrame, warehouse: Warehouse, load_timestamp: datetime | None = None
) -> DataFrame:
    """Overwrite silver with the accepted rows and the quarantine table with the rest, and return silver.

    The few rows that are invalid or have a duplicate id are staged separately, and only those are ranked. All
    other rows are cleaned once, as they are written to silver. The duplicate ids are also materialized, so Spark
    knows their size and shuffles bronze only if they are too large to broadcast.
    """
    with Scratch(warehouse.spark, "doubtful") as scratch:
        duplicate_keys = scratch.keep(duplicate_ids(bronze))
        flagged_rows = scratch.keep(invalid_or_duplicate_rows(bronze, duplicate_keys))
        accepted = unique_valid_rows(bronze, duplicate_keys).unionByName(
            accepted_rows(flagged_rows)
        )
        run_concurrently(
            warehouse.spark,
            [
                lambda: warehouse.silver.replace(accepted, load_timestamp),
                lambda: warehouse.quarantine.replace(
                    rejected_rows(flagged_rows), load_timestamp
                ),
            ],
        )
    return warehouse.silver.read()


def check_silver(
    warehouse: Warehouse, validated_until: datetime | None = None
) -> ValidationResult:
    """Run all data quality checks on the stored silver table, save the results and return the overall outcome.

    If silver has only been appended to since ``validated_until``, rows loaded up to that time are known to pass,
    so only their ids are read again.
    """
    silver = warehouse.silver
    if validated_until and (silver.replaced_at or validated_until) < validated_until:
        validated = silver.read().filter(
            F.col("loaded_at") <= timestamp_literal(validated_until)
        )
        unchecked = read_loaded_after(silver, validated_until)
    else:
        validated, unchecked = None, silver.read()
    warehouse.check_results.replace(
        run_quality_checks(unchecked, passed_before=validated), silver.stamp
    )
    failed_checks = warehouse.check_results.read().filter("NOT passed").collect()
    result = ValidationResult(
        {(row.check_name, row.column_name): row.failures for row in failed_checks}
    )
    log.log(
        logging.INFO if result.passed else logging.WARNING,
        "silver in %s: %s",
        warehouse.root,
        result,
    )
    return result
