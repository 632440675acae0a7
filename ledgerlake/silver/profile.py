"""Raw data profiling: cleaning rejection rates and date format ambiguity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.cleaning import clean_text
from ledgerlake.functions.dates import (
    DATE_FORMATS,
    DATETIME_FORMATS,
    TIMESTAMP_FORMATS,
    parse_datetime,
)
from ledgerlake.functions.measures import count_percentage
from ledgerlake.schema import BUSINESS_COLUMNS, DATE, TIMESTAMP
from ledgerlake.silver.clean import cleaned


def cleaning_loss_profile(bronze: DataFrame) -> DataFrame:
    """Count the values that are missing, rejected by cleaning or kept, per business column, in a single scan."""
    counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(clean_text(F.col(name))).alias("given"),
            F.count(cleaned(name)).alias("kept"),
        )
        for name in BUSINESS_COLUMNS
    ]
    non_blank_count = F.col("given")
    valid_count = F.col("kept")
    return (
        bronze.agg(F.count("*").alias("rows"), F.array(*counts).alias("counts"))
        .select("rows", F.inline("counts"))
        .select(
            "column_name",
            (F.col("rows") - non_blank_count).alias("missing_values"),
            (non_blank_count - valid_count).alias("rejected_values"),
            valid_count.alias("kept_values"),
            count_percentage(non_blank_count - valid_count, non_blank_count).alias(
                "rejected_pct"
            ),
        )
    )


def date_format_audit(bronze: DataFrame) -> DataFrame:
    """Count the values per date column and format, and how many have an ambiguous day/month order."""
    formats = {TIMESTAMP: TIMESTAMP_FORMATS, DATE: DATE_FORMATS}
    format_structs = [
        _classify_date_format(name, formats[dtype])
        for name, dtype in BUSINESS_COLUMNS.items()
        if dtype in formats
    ]
    return (
        bronze.select(F.inline(F.array(*format_structs)))
        .groupBy("column_name", "layout")
        .agg(
            F.count("*").alias("value_count"),
            F.count_if("is_ambiguous").alias("ambiguous_count"),
        )
    )


def _classify_date_format(column: str, formats: tuple[str, ...]) -> Column:
    text = F.trim(column)
    parsed_by_format = {fmt: parse_datetime(text, fmt) for fmt in formats}
    format_names = {fmt: name for name, fmt in DATETIME_FORMATS.items()}
    detected_format = F.coalesce(
        F.when(text.isNull() | (text == ""), "missing"),
        *[
            F.when(parsed.isNotNull(), format_names[fmt])
            for fmt, parsed in parsed_by_format.items()
        ],
        F.lit("unparsed"),
    )
    is_ambiguous = (
        parsed_by_format[DATETIME_FORMATS["mdy_slash"]]
        != parsed_by_format[DATETIME_FORMATS["dmy_slash"]]
    )
    return F.struct(
        F.lit(column).alias("column_name"),
        detected_format.alias("layout"),
        is_ambiguous.alias("is_ambiguous"),
    )
