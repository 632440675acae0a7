"""Test helpers for building small ledgers and comparing results with reference SQL."""

import inspect
import math
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import ModuleType
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from ledgerlake.schema import (
    BRONZE_SCHEMA,
    BUSINESS_COLUMNS,
    DATE,
    SILVER_SCHEMA,
    TIMESTAMP,
)
from ledgerlake.sources.files import Folder
from ledgerlake.sources.warehouse import Table

# A synthetic ledger row that passes every data quality check.
VALID_ROW = {
    "transaction_id": "T1",
    "transaction_date": "2026-04-01",
    "transaction_type": "DEPOSIT",
    "amount": "10.00",
    "currency": "USD",
    "transaction_status": "SUCCESS",
    "customer_id": "CU1",
    "account_id": "A1",
    "branch_id": "B1",
    "source_file_name": "first.csv",
    "loaded_at": "2026-09-01",
}


def data_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def public_functions(module: ModuleType) -> list[Callable]:
    """Return the public functions defined in ``module``, excluding imports."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return [
        function
        for name, function in functions
        if function.__module__ == module.__name__ and name[0] != "_"
    ]


def as_arrow(schema: StructType, rows: list[dict]) -> pa.Table:
    """Convert dict rows to an Arrow table.

    Timestamps, dates and decimals may be given as strings. Omitted columns are null.
    """

    def convert(value, data_type):
        if value is not None and isinstance(data_type, DecimalType):
            return Decimal(str(value))
        if isinstance(value, str) and data_type in (TIMESTAMP, DATE):
            return (datetime if data_type == TIMESTAMP else date).fromisoformat(value)
        return value

    assert all(set(row) <= set(schema.names) for row in rows)
    typed_rows = [
        {field.name: convert(row.get(field.name), field.dataType) for field in schema}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: list[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(as_arrow(schema, rows), schema)


def silver_rows(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build a silver DataFrame with one row per override dict, using ``VALID_ROW`` for defaults."""
    return make_df(
        spark, SILVER_SCHEMA, [VALID_ROW | override for override in overrides]
    )


def bronze_rows(spark: SparkSession, *overrides: dict) -> DataFrame:
    return make_df(
        spark, BRONZE_SCHEMA, [VALID_ROW | override for override in overrides]
    )


def write_landing_csv(landing_dir: Path, file_name: str, *overrides: dict) -> Path:
    """Write a CSV file with a header and one record per override dict, using ``VALID_ROW`` for defaults."""
    records = [
        [(VALID_ROW | override).get(column) or "" for column in BUSINESS_COLUMNS]
        for override in overrides
    ]
    landing_dir.mkdir(exist_ok=True)
    (landing_dir / file_name).write_text(
        "".join(",".join(fields) + "\n" for fields in [BUSINESS_COLUMNS, *records])
    )
    return landing_dir / file_name


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping_at(table: Table, after_commit: bool) -> Iterator[None]:
    """Inject and expect a crash just before or after the commit to ``table``, with the data files already written."""
    original_create_text = Folder.create_text

    def create_text_or_crash(folder: Folder, name: str, text: str) -> None:
        is_target = folder.path == table.folder.path
        if after_commit or not is_target:
            original_create_text(folder, name, text)
        if is_target:
            raise SimulatedCrash("stopped on purpose")

    with patch.object(Folder, "create_text", create_text_or_crash), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = table.select(list(columns)) if columns else table
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def sort_rows(rows) -> list[tuple]:
    """Sort rows, using floats only as tie-breakers so that rounding errors don't determine the order."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (
                value is not None,
                0 if value is None or isinstance(value, float) else value,
            )
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if "QueryStage" in node.nodeName():
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with each extract in ``data_dir`` as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns and rows match, including duplicates. Floats are compared within a tolerance."""
    assert actual.columns == list(expected.schema.names)
    got = collect_rows(actual)
    wanted = collect_rows(expected)
    for actual_row, expected_row in zip(got, wanted):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(got) == len(wanted)


def _close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return got == wanted
