"""Cleaning, profiling and data quality queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.cleaning import clean_email
from ledgerlake.schema import BUSINESS_COLUMNS, DATE, TEXT, TIMESTAMP
from ledgerlake.silver import checks, clean, profile
from ledgerlake.sources.extracts import bronze_ledger, silver_ledger


def clean_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the 30 plain text columns: trim, convert blanks to null, uppercase codes and title-case countries."""
    column_names = [
        name
        for name, dtype in BUSINESS_COLUMNS.items()
        if dtype == TEXT and name not in clean.CONTACT_COLUMNS
    ]
    return clean.clean_columns(bronze_ledger(spark, data_dir), column_names)


def clean_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse transaction timestamps, birth dates and account opening dates from mixed formats."""
    column_names = [
        name for name, dtype in BUSINESS_COLUMNS.items() if dtype in (TIMESTAMP, DATE)
    ]
    return clean.clean_columns(
        bronze_ledger(spark, data_dir), ["transaction_id", *column_names]
    )


def clean_number_and_flag_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse amounts, rates, scores, loan terms and the fraud flag, converting invalid values to null."""
    column_names = [
        name
        for name, dtype in BUSINESS_COLUMNS.items()
        if dtype not in (TEXT, TIMESTAMP, DATE)
    ]
    return clean.clean_columns(
        bronze_ledger(spark, data_dir), ["transaction_id", *column_names]
    )


def clean_contact_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean gender, phone and email, returning email under both default and strict validation."""
    return bronze_ledger(spark, data_dir).select(
        *[
            clean.cleaned(name).alias(name)
            for name in ("transaction_id", "customer_gender", "customer_email")
        ],
        clean_email(F.col("customer_email"), strict=True).alias("strict_email"),
        clean.cleaned("customer_phone").alias("customer_phone"),
    )


def deduplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ledger, keeping the most recently loaded version of each transaction."""
    return clean.deduplicate_transactions(silver_ledger(spark, data_dir))


def cleaning_loss_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each raw column that are missing, rejected by cleaning or kept."""
    return profile.cleaning_loss_profile(bronze_ledger(spark, data_dir))


def date_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source date formats and how many dates have an ambiguous day/month order."""
    return profile.date_format_audit(bronze_ledger(spark, data_dir))


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each missing required value with its source file and load time."""
    return checks.missing_values(silver_ledger(spark, data_dir))


def check_repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate transaction ids with their counts and first and last load times."""
    load_time_aggs = F.min("loaded_at").alias("first_loaded_at"), F.max(
        "loaded_at"
    ).alias("last_loaded_at")
    return checks.check_unique(
        silver_ledger(spark, data_dir), "transaction_id", *load_time_aggs
    )


def check_status_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction statuses other than the five accepted values, with their counts."""
    return checks.check_accepted_values(
        silver_ledger(spark, data_dir), "transaction_status", checks.ACCEPTED_STATUSES
    )


def check_plausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that parse but are implausible, such as a transaction dated after its load time."""
    return checks.run_quality_checks(
        silver_ledger(spark, data_dir), checks.PLAUSIBILITY_CHECKS
    )
