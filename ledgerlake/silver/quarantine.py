"""Quarantine invalid and superseded rows so that the rest of a load can proceed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.joins import join_skewed
from ledgerlake.operators.latest import get_superseded_rows, get_latest_per_key
from ledgerlake.schema import BUSINESS_COLUMNS
from ledgerlake.silver.checks import REQUIRED_COLUMNS, STATUS_CHECK, check_unique
from ledgerlake.silver.clean import clean_banking, cleaned


def rejection_reason() -> Column:
    """Return the first row-level check that a cleaned row fails, such as ``missing_amount``, or null if valid."""
    missing_reasons = [
        F.when(F.isnull(name), f"missing_{name}") for name in REQUIRED_COLUMNS
    ]
    return F.coalesce(
        *missing_reasons, F.when(STATUS_CHECK.violated(), "unaccepted_status")
    )


def valid_rows(bronze: DataFrame) -> DataFrame:
    """Return the cleaned rows that pass the row-level checks, without deduplicating."""
    return clean_banking(bronze).filter(rejection_reason().isNull())


def accepted_rows(bronze: DataFrame) -> DataFrame:
    """Return the most recently loaded valid row per transaction. The result passes all ledger checks."""
    return get_latest_per_key(valid_rows(bronze), ["transaction_id"], ["loaded_at"])


def invalid_rows(bronze: DataFrame) -> DataFrame:
    """Return the rows that fail a row-level check, with their raw values and rejection ``reason``."""
    return _to_quarantine_rows(
        _clean_keeping_raw(bronze).filter(rejection_reason().isNotNull()),
        rejection_reason(),
    )


def rejected_rows(bronze: DataFrame) -> DataFrame:
    """Return exactly the rows that ``accepted_rows`` excludes: invalid rows and ``superseded`` versions.

    Only rows with a duplicate id can be superseded, so only those are cleaned and ranked.
    """
    duplicates_df = join_skewed(
        _with_clean_id(bronze), duplicate_ids(bronze), ["_id"], "left_semi"
    ).drop("_id")
    superseded_df = get_superseded_rows(
        _clean_keeping_raw(duplicates_df).filter(rejection_reason().isNull()),
        ["transaction_id"],
        ["loaded_at"],
    )
    return invalid_rows(bronze).unionByName(
        _to_quarantine_rows(superseded_df, F.lit("superseded"))
    )


def duplicate_ids(bronze: DataFrame) -> DataFrame:
    """Return the cleaned transaction ids that occur more than once. Only the id column is read."""
    return check_unique(_with_clean_id(bronze), "_id").select("_id")


def unique_valid_rows(bronze: DataFrame, duplicate_ids_df: DataFrame) -> DataFrame:
    """Return the cleaned, valid rows whose id is not in ``duplicate_ids_df``. They need no deduplication."""
    return valid_rows(
        _with_clean_id(bronze).join(duplicate_ids_df, "_id", "left_anti").drop("_id")
    )


def invalid_or_duplicate_rows(
    bronze: DataFrame, duplicate_ids_df: DataFrame
) -> DataFrame:
    """Return the raw rows that ``unique_valid_rows`` excludes, a superset of the rejected rows."""
    flagged_df = _with_clean_id(bronze).join(
        duplicate_ids_df.withColumn("_is_resent", F.lit(True)), "_id", "left"
    )
    candidates_df = _clean_keeping_raw(flagged_df).filter(
        F.col("_is_resent") | rejection_reason().isNotNull()
    )
    return candidates_df.select(
        *[
            f"_raw.{name}" if name in BUSINESS_COLUMNS else name
            for name in bronze.columns
        ]
    )


def _with_clean_id(bronze: DataFrame) -> DataFrame:
    return bronze.withColumn("_id", cleaned("transaction_id"))


def _clean_keeping_raw(bronze: DataFrame) -> DataFrame:
    return clean_banking(bronze.withColumn("_raw", F.struct(*BUSINESS_COLUMNS)))


def _to_quarantine_rows(df: DataFrame, reason: Column) -> DataFrame:
    return df.select("_raw.*", "source_file_name", "loaded_at", reason.alias("reason"))
