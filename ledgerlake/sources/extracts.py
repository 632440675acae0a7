"""Readers for the four query input tables in a data directory.

A data directory is either a warehouse or a directory of extracts with one Parquet file or directory per
table, such as ``silver_ledger.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlake.schema import (
    BRONZE_SCHEMA,
    HISTORY_SCHEMA,
    SILVER_SCHEMA,
    TRANSACTION_SCHEMA,
)
from ledgerlake.sources.files import escape_glob
from ledgerlake.sources.warehouse import Table, Warehouse


def bronze_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw bronze records, with business columns still as strings."""
    return _read_table_or_extract(
        Warehouse(spark, data_dir).bronze,
        f"{data_dir}/bronze_ledger.parquet",
        BRONZE_SCHEMA,
    )


def silver_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed silver records, whether or not they passed the data quality checks."""
    return _read_table_or_extract(
        Warehouse(spark, data_dir).silver,
        f"{data_dir}/silver_ledger.parquet",
        SILVER_SCHEMA,
    )


def stored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transaction fact table written by previous runs."""
    fact_table = Warehouse(spark, data_dir).gold("fact_transaction")
    return _read_table_or_extract(
        fact_table, f"{data_dir}/stored_transactions.parquet", TRANSACTION_SCHEMA
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer version history written by previous runs."""
    return _read_table_or_extract(
        Warehouse(spark, data_dir).history,
        f"{data_dir}/customer_history.parquet",
        HISTORY_SCHEMA,
    )


def _read_table_or_extract(
    table: Table, extract_path: str, schema: StructType
) -> DataFrame:
    return (
        table.read()
        if table.exists()
        else table.spark.read.schema(schema).parquet(escape_glob(extract_path))
    )
