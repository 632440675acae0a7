"""Row counts and control totals of warehouse objects, for reconciliation across loads or sites."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlake.functions.dates import timestamp_literal
from ledgerlake.gold.star import TABLE_NAMES
from ledgerlake.plans.gold import has_gold, publish_reports
from ledgerlake.reports.catalog import REPORT_NAMES
from ledgerlake.sources.warehouse import Table, Warehouse


def gold_summary(warehouse: Warehouse) -> DataFrame:
    """Return one summary row for each of the six gold tables and 13 views, looked up by name.

    ``control_total`` is the sum of the object's first monetary column. An object that was never built has a zero
    row count and a null ``refreshed_at``. Views use the oldest refresh time among the gold tables.
    """
    spark = warehouse.spark
    tables = {name: warehouse.gold(name) for name in TABLE_NAMES}
    summaries = [table_summary(name, table) for name, table in tables.items()]
    if has_gold(warehouse):
        publish_reports(warehouse)
        refreshed_at = min(
            (table.stamp for table in tables.values() if table.stamp), default=None
        )
        summaries.append(report_summary(spark, refreshed_at))
    else:
        summaries += [
            _build_summary_row(spark, name, "view", None, None) for name in REPORT_NAMES
        ]
    return _union_all(summaries)


def report_summary(
    spark: SparkSession, refreshed_at: datetime | None = None
) -> DataFrame:
    """Return summary rows for the 13 report views as currently registered in this session."""
    return _union_all(
        [
            _build_summary_row(spark, name, "view", spark.table(name), refreshed_at)
            for name in REPORT_NAMES
        ]
    )


def warehouse_summary(warehouse: Warehouse) -> DataFrame:
    """Return ``gold_summary`` plus summary rows for bronze, silver and the customer history."""
    tables = {
        "bronze": warehouse.bronze,
        "silver": warehouse.silver,
        "customer_snapshot": warehouse.history,
    }
    return _union_all(
        [
            *[table_summary(name, table) for name, table in tables.items()],
            gold_summary(warehouse),
        ]
    )


def table_summary(name: str, table: Table) -> DataFrame:
    """Return the summary row for one table."""
    return _build_summary_row(
        table.spark, name, "table", table.read_if_exists(), table.stamp
    )


def _build_summary_row(
    spark: SparkSession,
    name: str,
    kind: str,
    df: DataFrame | None,
    refreshed_at: datetime | None,
) -> DataFrame:
    df = spark.range(0) if df is None else df
    decimal_fields = [
        field for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    money_columns = [
        field.name for field in decimal_fields if field.dataType.scale == 2
    ]
    return df.agg(
        F.lit(name).alias("object_name"),
        F.lit(kind).alias("object_kind"),
        F.count("*").alias("row_count"),
        (F.sum(money_columns[0]) if money_columns else F.lit(None))
        .cast(DecimalType(38, 2))
        .alias("control_total"),
        timestamp_literal(refreshed_at).alias("refreshed_at"),
    )


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
