"""Gap filling for monthly time series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import month_index


def forward_fill_months(df: DataFrame, key: str) -> DataFrame:
    """Forward-fill missing months between a key's rows. Expects one row per ``key`` and ``month_start``.

    Filled rows have ``is_quiet`` set to true. Each window partition holds at most one row per month.
    """
    next_month = F.lead("month_start").over(
        Window.partitionBy(key).orderBy("month_start")
    )
    return (
        df.withColumn(
            "_months",
            F.coalesce(
                month_index(next_month) - month_index(F.col("month_start")), F.lit(1)
            ),
        )
        .withColumn("_offset", F.explode(F.sequence(F.lit(0), F.col("_months") - 1)))
        .withColumns(
            {
                "month_start": F.add_months("month_start", "_offset"),
                "is_quiet": F.col("_offset") > 0,
            }
        )
        .drop("_months", "_offset")
    )
