"""Validate landing files against the schema that the load assumes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.schema import RAW_SCHEMA
from ledgerlake.sources.landing import (
    Delivery,
    field_count,
    parse_csv_record,
    file_names_to_df,
)


def landing_file_audit(
    delivery: Delivery, schema: StructType = RAW_SCHEMA
) -> DataFrame:
    """Count each file's records, records with too few or too many fields, and header mismatches.

    The load maps fields by position and ignores the header, so swapped string columns pass every check and are
    only caught by this audit. Column name comparison ignores case and surrounding spaces.
    A file truncated inside a quoted value (``is_cut_off``) has null counts, as it can't be split into records.
    """
    is_header = F.col("is_header")
    expected_fields = len(schema)
    mismatches = [
        ~F.lower(F.trim(F.col("header")[name])).eqNullSafe(name.lower())
        for name in schema.names
    ]
    file_stats = (
        delivery.records()
        .withColumn("fields", F.when(~is_header, field_count("text")))
        .groupBy("source_file_name")
        .agg(
            F.count("fields").alias("record_count"),
            F.count_if(F.col("fields") < expected_fields).alias("short_records"),
            F.count_if(F.col("fields") > expected_fields).alias("long_records"),
            F.max(F.when(is_header, F.col("text"))).alias("header"),
        )
        .withColumn("header", parse_csv_record("header", schema))
        .withColumn(
            "misnamed_columns", F.size(F.array_remove(F.array(*mismatches), False))
        )
        .drop("header")
    )
    truncated_files = file_names_to_df(file_stats.sparkSession, delivery.cut_off)
    return file_stats.unionByName(truncated_files, allowMissingColumns=True).selectExpr(
        "*",
        "record_count IS NULL AS is_cut_off",
        "short_records + long_records + misnamed_columns <=> 0 AS is_sound",
    )
