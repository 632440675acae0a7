"""Month-end balances of accounts and loans, for every month from the first to the last with activity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import truncate_to_month
from ledgerlake.functions.measures import sum_or_zero
from ledgerlake.functions.nulls import all_not_null
from ledgerlake.gold.current import RECENCY_COLUMNS, loan_current
from ledgerlake.operators.latest import build_sort_key
from ledgerlake.operators.months import forward_fill_months
from ledgerlake.reports.credit import is_repayment
from ledgerlake.schema import MONEY_TOTAL


def account_month_end_balance(silver: DataFrame) -> DataFrame:
    """Return each account's last balance of the month, forward-filled across months with no activity."""
    active_months = (
        silver.filter(all_not_null("account_id", "transaction_date", "running_balance"))
        .groupBy(
            "account_id", truncate_to_month("transaction_date").alias("month_start")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.max(build_sort_key([*RECENCY_COLUMNS, "running_balance"]))[
                "running_balance"
            ].alias("closing_balance"),
        )
        .withColumn(
            "previous_balance",
            F.lag("closing_balance").over(
                Window.partitionBy("account_id").orderBy("month_start")
            ),
        )
    )
    is_inactive = F.col("is_quiet")
    opening_balance = F.when(is_inactive, F.col("closing_balance")).otherwise(
        F.col("previous_balance")
    )
    return forward_fill_months(active_months, "account_id").select(
        "account_id",
        "month_start",
        F.when(is_inactive, 0).otherwise(F.col("row_count")).alias("row_count"),
        "closing_balance",
        (F.col("closing_balance") - opening_balance).alias("balance_change"),
    )


def loan_balance_rollforward(silver: DataFrame) -> DataFrame:
    """Roll each loan's balance forward monthly: add interest, subtract repayments and floor at zero.

    Interest is rounded to the cent each month, so a window sum cannot compute the balance. Instead, it is
    accumulated over an array with one element per month of the loan, regardless of the number of ledger rows.
    """
    repayment_amount = F.when(
        is_repayment() & F.isnotnull("transaction_id"), F.col("amount")
    )
    active_months = (
        silver.filter(all_not_null("loan_id", "transaction_date"))
        .groupBy("loan_id", truncate_to_month("transaction_date").alias("month_start"))
        .agg(sum_or_zero(repayment_amount).alias("repayments"))
    )
    schedules = (
        forward_fill_months(active_months, "loan_id")
        .withColumn(
            "repayments", F.when(F.col("is_quiet"), 0).otherwise(F.col("repayments"))
        )
        .groupBy("loan_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("month_start", "repayments"))).alias(
                "months"
            )
        )
    )
    balances = F.aggregate(
        "months",
        F.array(F.col("loan_amount").cast(MONEY_TOTAL)),
        lambda acc, month: F.array_append(
            acc, _closing_balance(F.element_at(acc, -1), month["repayments"])
        ),
    )
    month_count = F.size("months")
    statement = F.arrays_zip(
        F.col("months").alias("month"),
        F.slice("balances", 1, month_count).alias("opening_balance"),
        F.slice("balances", 2, month_count).alias("closing_balance"),
    )
    return (
        loan_current(silver)
        .filter(all_not_null("loan_amount", "interest_rate"))
        .join(schedules, "loan_id")
        .withColumn("balances", balances)
        .select("loan_id", "interest_rate", F.inline(statement))
        .select(
            "loan_id",
            "month.month_start",
            "opening_balance",
            _monthly_interest(F.col("opening_balance")).alias("interest"),
            "month.repayments",
            "closing_balance",
        )
    )


def _monthly_interest(balance: Column) -> Column:
    """Return one month's interest, rounded to the cent.

    The quotient has scale 7, which is enough to round a scale-6 value divided by 12 correctly.
    """
    return F.round(balance * F.col("interest_rate") / 12, 2).try_cast(MONEY_TOTAL)


def _closing_balance(opening_balance: Column, repayments: Column) -> Column:
    """Return the closing balance floored at zero, or null after an overflow (``greatest`` would return zero)."""
    balance = opening_balance + _monthly_interest(opening_balance) - repayments
    return F.when(balance < 0, 0).otherwise(balance).try_cast(MONEY_TOTAL)
