"""Helpers for operators that must run without Python workers on the executors."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def literal(value: list, ddl: str) -> Column:
    """Build a nested literal from a single JSON string, avoiding one Spark call per element."""
    return F.from_json(F.lit(json.dumps(value)), ddl)


def literal_table(spark: SparkSession, rows: Sequence[Sequence], ddl: str) -> DataFrame:
    """Embed a small table in the query plan as a literal, since ``createDataFrame`` would start Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.range(0, 1, 1, 1).select(
        F.inline(literal(records, f"array<{schema.simpleString()}>"))
    )
