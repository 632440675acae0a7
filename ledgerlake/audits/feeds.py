"""Source feed reliability audits: load volumes, late-arriving rows and corrections."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import truncate_to_day, truncate_to_month
from ledgerlake.functions.measures import count_percentage
from ledgerlake.operators.joins import join_skewed
from ledgerlake.schema import TRANSACTION_VALUE_COLUMNS
from ledgerlake.silver.checks import check_unique


def load_volume_watch(
    silver: DataFrame, as_of: date, lookback_days: int = 14, tolerance: float = 0.35
) -> DataFrame:
    """Compare each day's row count with the mean of the daily loads in the preceding ``lookback_days``.

    Covers every day from the first load to the later of ``as_of`` and the last load. A day is ``missing`` if it has
    no rows, ``low`` or ``high`` if its relative deviation exceeds ``tolerance``, and otherwise ``usual``. The default
    catches a duplicated load even on a low-volume day. This audit also flags days when no file arrived, which pass
    the validation checks.
    """
    # Unpartitioned windows are safe here because the input has one row per day.
    day_window = Window.orderBy("load_day")
    day = F.col("load_day")
    row_count = F.col("row_count")
    gap_end = F.coalesce(
        F.lead(day).over(day_window) - 1, F.greatest(day, F.lit(as_of))
    )
    deviation = (row_count - F.col("usual_rows")) / F.col("usual_rows")
    status = (
        F.when(row_count == 0, "missing")
        .when(deviation < -tolerance, "low")
        .when(deviation > tolerance, "high")
    )
    return (
        silver.groupBy(truncate_to_day("loaded_at").alias("load_day"))
        .agg(F.count("*").alias("row_count"))
        .withColumn("quiet_until", gap_end)
        .select(
            row_count,
            F.posexplode(F.sequence(day, "quiet_until")).alias(
                "days_quiet", "load_day"
            ),
        )
        .select(
            day,
            F.when(F.col("days_quiet") == 0, row_count).otherwise(0).alias("row_count"),
        )
        .withColumn(
            "usual_rows",
            F.avg(F.when(row_count > 0, row_count)).over(
                day_window.rowsBetween(-lookback_days, -1)
            ),
        )
        .withColumn("volume", status.otherwise("usual"))
    )


def late_arrival_profile(
    transactions: DataFrame, within_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute the monthly percentage of transactions first loaded within each of ``within_days`` of their date.

    This shows how long to wait before treating a month's figures as final.
    """
    count = F.count("*")
    delay = F.datediff(truncate_to_day("loaded_at"), truncate_to_day("date_key"))
    return (
        transactions.filter(F.isnotnull("date_key"))
        .groupBy("transaction_id")
        .agg(F.min("date_key").alias("date_key"), F.min("loaded_at").alias("loaded_at"))
        .groupBy(truncate_to_month("date_key").alias("month_start"))
        .agg(
            count.alias("transaction_count"),
            *[
                count_percentage(F.count_if(delay <= days), count).alias(
                    f"by_day_{days}_pct"
                )
                for days in within_days
            ],
            F.max(delay).alias("longest_delay_days"),
        )
    )


def correction_profile(transactions: DataFrame) -> DataFrame:
    """For each value column of the transaction fact, count the resent transactions whose versions differ in it."""
    resent_count = F.count("*")
    corrected_count = F.count_if("differs")
    return (
        join_skewed(
            transactions,
            check_unique(transactions, "transaction_id"),
            ["transaction_id"],
            "left_semi",
        )
        .groupBy("transaction_id")
        .agg(
            *[
                _has_multiple_values(name).alias(name)
                for name in TRANSACTION_VALUE_COLUMNS
            ]
        )
        .unpivot([], list(TRANSACTION_VALUE_COLUMNS), "column_name", "differs")
        .groupBy("column_name")
        .agg(
            resent_count.alias("resent_transactions"),
            corrected_count.alias("corrected_transactions"),
            count_percentage(corrected_count, resent_count).alias("corrected_pct"),
        )
    )


def _has_multiple_values(column: str) -> Column:
    """Check whether a group has multiple values, counting null. Unlike a distinct count, this aggregates map-side."""
    return (F.count(column) > 0) & (
        (F.count(column) < F.count("*")) | (F.min(column) != F.max(column))
    )
