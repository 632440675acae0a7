"""Transaction velocity and card utilization for fraud and limit reviews. Inputs must have one row per transaction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlake.functions.dates import truncate_to_month
from ledgerlake.functions.measures import (
    count_equal,
    zero_if_null,
    percent_of,
    sum_or_zero,
)
from ledgerlake.functions.nulls import all_not_null
from ledgerlake.operators.running import day_bucket_order, with_running_aggregates
from ledgerlake.schema import MONEY_TOTAL

# Length of each lookback window, in hours.
LOOKBACK_HOURS = {"24h": 24, "30d": 720}
CARD_STATE_COLUMNS = ("customer_id", "card_type", "card_status", "credit_limit")


def transaction_velocity(transactions: DataFrame) -> DataFrame:
    """Return each dated transaction with the customer's previous transaction time and lookback counts and amounts.

    A lookback window covers strictly earlier transactions and includes its lower bound. Counts cover all
    currencies; amounts cover only the transaction's currency. Each transaction is added to a running total at its
    timestamp and subtracted one window length later, so the cost doesn't grow with the number of rows in a window.
    """
    base_columns = [
        "transaction_id",
        "customer_id",
        "transaction_date",
        "currency",
        "amount",
    ]

    def build_event(offset_hours: int, signs: dict[str, int]) -> Column:
        event_time = F.col("transaction_date") + F.make_dt_interval(
            hours=F.lit(offset_hours)
        )
        count_deltas = [
            F.lit(signs.get(period, 0)).alias(f"count_{period}")
            for period in LOOKBACK_HOURS
        ]
        return F.struct(
            event_time.alias("time"),
            F.lit(offset_hours == 0).alias("is_own"),
            *count_deltas,
        )

    expiry_events = [
        build_event(hours, {period: -1}) for period, hours in LOOKBACK_HOURS.items()
    ]
    events = (
        transactions.filter(all_not_null(*base_columns[:3]))
        .select(
            *base_columns,
            F.inline(
                F.array(
                    build_event(0, dict.fromkeys(LOOKBACK_HOURS, 1)), *expiry_events
                )
            ),
        )
        .withColumns(
            {
                f"amount_{period}": F.col("amount") * F.col(f"count_{period}")
                for period in LOOKBACK_HOURS
            }
        )
        .withColumn("previous_transaction_date", F.when(F.col("is_own"), F.col("time")))
    )
    customer_aggs = {"previous_transaction_date": F.max} | {
        f"count_{period}": F.sum for period in LOOKBACK_HOURS
    }
    currency_aggs = {f"amount_{period}": F.sum for period in LOOKBACK_HOURS}
    for keys, aggs in (
        (["customer_id"], customer_aggs),
        (["customer_id", "currency"], currency_aggs),
    ):
        events = with_running_aggregates(
            events, keys, day_bucket_order("time"), aggs, strictly_before=True
        )
    metric_columns = [
        zero_if_null(f"{measure}_{period}").cast(data_type).alias(f"{measure}_{period}")
        for period in LOOKBACK_HOURS
        for measure, data_type in (("count", "long"), ("amount", MONEY_TOTAL))
    ]
    return events.filter("is_own").select(
        *base_columns, "previous_transaction_date", *metric_columns
    )


def card_limit_usage(transactions: DataFrame) -> DataFrame:
    """Return each credit card's monthly charges, declines, utilization and state at the month's last transaction.

    Charges are successful transactions of any type and currency. Utilization is null unless the limit is positive.
    """
    status_column = "transaction_status"
    limit = F.col("last.credit_limit")
    utilization = F.when(limit > 0, percent_of(F.col("charged_amount"), limit)).cast(
        DecimalType(32, 2)
    )
    return (
        transactions.filter(
            all_not_null("transaction_id", "credit_card_id", "transaction_date")
        )
        .groupBy(
            "credit_card_id", truncate_to_month("transaction_date").alias("month_start")
        )
        .agg(
            F.max(
                F.struct("transaction_date", "transaction_id", *CARD_STATE_COLUMNS)
            ).alias("last"),
            count_equal(status_column, "SUCCESS").alias("charge_count"),
            count_equal(status_column, "DECLINED").alias("declined_count"),
            sum_or_zero(
                F.when(F.col(status_column) == "SUCCESS", F.col("amount"))
            ).alias("charged_amount"),
        )
        .select(
            "credit_card_id",
            "month_start",
            *[f"last.{name}" for name in CARD_STATE_COLUMNS],
            "charge_count",
            "declined_count",
            "charged_amount",
            utilization.alias("limit_used_pct"),
        )
    )
