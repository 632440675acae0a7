"""Data quality checks that the silver layer must pass before downstream tables are built."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.measures import zero_if_null

# Non-nullable columns and allowed transaction statuses.
REQUIRED_COLUMNS = (
    "transaction_id",
    "transaction_date",
    "transaction_type",
    "amount",
    "currency",
    "transaction_status",
    "customer_id",
    "account_id",
    "branch_id",
)
ACCEPTED_STATUSES = ("SUCCESS", "FAILED", "REVERSED", "PENDING", "DECLINED")


@dataclass(frozen=True)
class NotNull:
    """Counts one failure per row where ``column`` is null."""

    column: str
    name = "not_null"

    def violated(self) -> Column:
        return F.isnull(self.column)


@dataclass(frozen=True)
class AcceptedValues:
    """Counts one failure per row where ``column`` is not in ``values``. Nulls are handled by ``NotNull``."""

    column: str
    values: Sequence[str] = field(hash=False)
    name = "accepted_values"

    def violated(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Rule:
    """Counts one failure per row where the SQL ``condition`` is false. Nulls are handled by ``NotNull``."""

    name: str
    column: str
    condition: str

    def violated(self) -> Column:
        return ~F.expr(self.condition)


@dataclass(frozen=True)
class Unique:
    """Counts one failure per duplicated value of ``column``. Nulls are handled by ``NotNull``."""

    column: str
    name = "unique"


Check = NotNull | AcceptedValues | Rule | Unique

STATUS_CHECK = AcceptedValues("transaction_status", ACCEPTED_STATUSES)
LEDGER_CHECKS: tuple[Check, ...] = (
    *map(NotNull, REQUIRED_COLUMNS),
    Unique("transaction_id"),
    STATUS_CHECK,
)

# Flag values that parse but are implausible, such as a date with day and month swapped, or a rate sent
# as a percentage. These are warnings only and never fail a load.
PLAUSIBILITY_CHECKS: tuple[Check, ...] = (
    Rule("not_after_load", "transaction_date", "transaction_date <= loaded_at"),
    Rule(
        "not_after_transaction",
        "customer_dob",
        "customer_dob <= CAST(transaction_date AS date)",
    ),
    Rule(
        "not_after_transaction",
        "account_open_date",
        "account_open_date <= CAST(transaction_date AS date)",
    ),
    Rule("in_range", "credit_score", "credit_score BETWEEN 300 AND 850"),
    Rule("in_range", "interest_rate", "interest_rate BETWEEN 0 AND 1"),
    Rule("positive", "amount", "amount > 0"),
    Rule("positive", "loan_amount", "loan_amount > 0"),
    Rule("positive", "tenure_months", "tenure_months > 0"),
    Rule(
        "given_for_repayment",
        "loan_id",
        "transaction_type != 'REPAYMENT' OR loan_id IS NOT NULL",
    ),
)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return df.filter(NotNull(column).violated())


def check_unique(df: DataFrame, column: str, *extra_aggs: Column) -> DataFrame:
    """Return each duplicated value of ``column`` with its ``record_count`` and any extra aggregates."""
    counts = (
        df.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(F.count("*").alias("record_count"), *extra_aggs)
    )
    return counts.filter("record_count > 1")


def check_accepted_values(
    df: DataFrame, column: str, values: Sequence[str]
) -> DataFrame:
    """Return each value of ``column`` that is not in ``values``, with its ``record_count``."""
    return (
        df.filter(AcceptedValues(column, values).violated())
        .groupBy(column)
        .agg(F.count("*").alias("record_count"))
    )


def missing_values(silver: DataFrame) -> DataFrame:
    """Return one row per missing required value, with its source file and load time for tracing."""
    null_columns = F.array_compact(
        F.array(*[F.when(F.isnull(name), name) for name in REQUIRED_COLUMNS])
    )
    incomplete_df = silver.filter(
        " OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS)
    )
    return incomplete_df.select(
        F.explode(null_columns).alias("column_name"),
        "transaction_id",
        "source_file_name",
        "loaded_at",
    )


def run_quality_checks(
    df: DataFrame,
    checks: Sequence[Check] = LEDGER_CHECKS,
    passed_before: DataFrame | None = None,
) -> DataFrame:
    """Run the checks and return one row for each: ``check_name``, ``column_name``, ``failures`` and ``passed``.

    All row-level checks share one scan. Only the column of a ``Unique`` check is shuffled.

    ``passed_before`` holds the table's other, previously validated rows. They are only searched for
    duplicates of values in ``df``, but the results still apply to the whole table.
    """
    row_checks = [check for check in checks if not isinstance(check, Unique)]
    results = (
        [
            check_results(
                df, {check: F.count_if(check.violated()) for check in row_checks}
            )
        ]
        if row_checks
        else []
    )
    for check in checks:
        if isinstance(check, Unique):
            keys_df = df.select(check.column)
            if passed_before is not None:
                matched_df = passed_before.join(
                    keys_df.distinct(), check.column, "left_semi"
                )
                keys_df = keys_df.union(matched_df.select(check.column))
            results.append(
                check_results(
                    check_unique(keys_df, check.column), {check: F.count("*")}
                )
            )
    return reduce(lambda left, right: left.unionByName(right), results)


def check_results(df: DataFrame, failure_counts: dict[Check, Column]) -> DataFrame:
    """Aggregate ``df`` into one result row per check, even if ``df`` is empty."""
    result_structs = [
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.lit(check.column).alias("column_name"),
            zero_if_null(count).alias("failures"),
        )
        for check, count in failure_counts.items()
    ]
    aggregated_df = df.agg(F.array(*result_structs).alias("results"))
    return aggregated_df.select(F.inline("results")).withColumn(
        "passed", F.col("failures") == 0
    )
