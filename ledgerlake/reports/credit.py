"""Reports on loans: income, default and exposure."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import truncate_to_day, truncate_to_month
from ledgerlake.functions.measures import (
    count_equal,
    mean,
    zero_if_null,
    count_percentage,
    total,
)
from ledgerlake.functions.nulls import all_not_null
from ledgerlake.gold.current import (
    LOAN_COLUMNS,
    RECENCY_COLUMNS,
    uppercase_columns,
    get_entity_records,
)
from ledgerlake.operators.joins import join_skewed
from ledgerlake.operators.latest import get_latest_per_key
from ledgerlake.operators.ranking import rank_in_small_groups, weighted_rank
from ledgerlake.schema import MONEY_TOTAL

# Statuses of outstanding loans, and the credit score below which a borrower is subprime.
ACTIVE_LOAN_STATUSES = ("OPEN", "RESTRUCTURED")
SUBPRIME_SCORE_THRESHOLD = 650


def is_active_loan() -> Column:
    """Return a predicate that matches outstanding loans."""
    return F.col("loan_status").isin(*ACTIVE_LOAN_STATUSES)


def is_repayment() -> Column:
    """Return a predicate that matches repayments, regardless of transaction status."""
    return F.col("transaction_type") == "REPAYMENT"


def in_quarter(column: str, year: int, quarter: int) -> Column:
    """Return a predicate for the quarter, expressed as a date range to allow Parquet pushdown on date columns."""
    if quarter not in (1, 2, 3, 4):
        raise ValueError(f"a year has no quarter {quarter}")
    next_year, next_month = divmod(year * 12 + quarter * 3, 12)
    day = truncate_to_day(column)
    return (day >= date(year, quarter * 3 - 2, 1)) & (
        day < date(next_year, next_month + 1, 1)
    )


def estimated_interest_income(loans: DataFrame) -> DataFrame:
    """Return the principal and full-term simple interest per loan type. Rates are fractions."""
    months = F.col("tenure_months").cast("double")
    yearly_interest = (F.col("loan_amount") * F.col("interest_rate")).cast("double")
    return loans.groupBy("loan_type").agg(
        F.count("*").alias("loan_count"),
        total("loan_amount").alias("total_loan_exposure"),
        mean("interest_rate").alias("average_interest_rate"),
        F.avg(months).alias("average_tenure_months"),
        (F.sum(yearly_interest * months) / 12).alias("estimated_interest"),
    )


def subprime_default_rate(
    loans: DataFrame,
    customers: DataFrame,
    branches: DataFrame,
    score_below: int = SUBPRIME_SCORE_THRESHOLD,
    year: int = 2026,
    quarter: int = 2,
    by_branch_id: bool = False,
) -> DataFrame:
    """Return the default rate of subprime customers' loan rows in a quarter, by branch and loan type.

    Joins fan out: a loan row counts once per matching subprime customer row and per name of its branch.
    Branches that share a name are grouped together unless ``by_branch_id`` is set.
    """
    subprime_row_counts = (
        customers.filter(F.col("credit_score") < score_below)
        .groupBy("customer_id")
        .agg(F.count("*").alias("copies"))
    )
    per_borrower = (
        loans.filter(in_quarter("date_key", year, quarter))
        .groupBy("customer_id", "branch_id", "loan_type")
        .agg(
            F.count("*").alias("loans"),
            count_equal("loan_status", "DEFAULT").alias("defaults"),
        )
    )
    per_branch = (
        per_borrower.join(subprime_row_counts, "customer_id")
        .groupBy("branch_id", "loan_type")
        .agg(
            *[
                F.sum(F.col(name) * F.col("copies")).alias(name)
                for name in ("loans", "defaults")
            ]
        )
    )
    return (
        per_branch.join(branches, "branch_id")
        .groupBy(*(["branch_id"] if by_branch_id else []), "branch_name", "loan_type")
        .agg(
            F.sum("loans").alias("total_subprime_loans"),
            F.sum("defaults").alias("defaulted_loans"),
            count_percentage(F.sum("defaults"), F.sum("loans")).alias("default_rate"),
        )
    )


def top_customers_net_exposure(
    loans: DataFrame,
    transactions: DataFrame,
    customers: DataFrame,
    branches: DataFrame,
    n: int = 5,
) -> DataFrame:
    """Return the active loan rows ranked in the top ``n`` per branch name by principal minus repayments.

    A loan row counts once per matching customer row and branch row, and a null principal ranks first. To limit
    join fan-out to the top-ranked rows, customer row counts are used as ranking weights, and each branch is
    filtered to its top ``n`` ranks before joining to its names.
    """
    exposure_column = "net_loan_exposure"
    active_loans = loans.filter(
        is_active_loan() & all_not_null("customer_id", "branch_id")
    )
    exposures = _net_of_repayments(active_loans, transactions).withColumn(
        exposure_column,
        (F.col("loan_amount") - F.col("total_repayments")).cast(MONEY_TOTAL),
    )
    customer_row_counts = customers.groupBy("customer_id").agg(
        F.count("*").alias("copies")
    )
    return (
        join_skewed(exposures, customer_row_counts, ["customer_id"])
        .withColumn("place", rank_in_small_groups(["branch_id"], exposure_column))
        .filter(F.col("place") <= n)
        .join(branches, "branch_id")
        .withColumn("rank", weighted_rank(["branch_name"], exposure_column, "copies"))
        .filter(F.col("rank") <= n)
        .withColumn("rank_in_branch", F.col("rank").cast("int"))
        .join(customers, "customer_id")
        .select(
            "branch_name",
            "customer_id",
            "customer_name",
            "loan_type",
            "loan_amount",
            "total_repayments",
            "net_loan_exposure",
            "rank_in_branch",
        )
    )


def top_borrowers_by_branch(
    loans: DataFrame,
    transactions: DataFrame,
    customers: DataFrame,
    branches: DataFrame,
    n: int = 5,
) -> DataFrame:
    """Return the customers ranked in the top ``n`` per branch by net exposure across their active loans.

    Loans, customers and branches must have one row per id.
    """
    active_loans = loans.filter(is_active_loan()).filter(
        all_not_null("customer_id", "branch_id", "loan_amount")
    )
    top_borrowers = (
        _net_of_repayments(active_loans, transactions)
        .groupBy("branch_id", "customer_id")
        .agg(
            F.count("*").alias("loan_count"),
            total("loan_amount").alias("total_loan_amount"),
            total("total_repayments").alias("total_repayments"),
            total(F.col("loan_amount") - F.col("total_repayments")).alias(
                "net_loan_exposure"
            ),
        )
        .withColumn(
            "rank_in_branch", rank_in_small_groups(["branch_id"], "net_loan_exposure")
        )
        .filter(F.col("rank_in_branch") <= n)
    )
    return (
        top_borrowers.join(customers, "customer_id")
        .join(branches, "branch_id")
        .select(
            "branch_id",
            "branch_name",
            "customer_id",
            "customer_name",
            *top_borrowers.columns[2:],
        )
    )


def loan_status_transitions(silver: DataFrame) -> DataFrame:
    """Count status transitions between each loan's successive months with activity, including unchanged statuses."""
    dated_rows = uppercase_columns(silver, "loan_status").filter(
        F.isnotnull("transaction_date")
    )
    loan_records = get_entity_records(dated_rows, LOAN_COLUMNS).withColumn(
        "month_start", truncate_to_month("date_key")
    )
    window = Window.partitionBy("loan_id").orderBy("month_start")
    return (
        get_latest_per_key(loan_records, ["loan_id", "month_start"], RECENCY_COLUMNS)
        .withColumns(
            {
                "from_status": F.lag("loan_status").over(window),
                "state": F.row_number().over(window),
            }
        )
        .filter("state > 1")
        .groupBy(
            "month_start",
            "loan_type",
            "from_status",
            F.col("loan_status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("loan_count"),
            total("loan_amount").alias("total_loan_amount"),
        )
    )


def _net_of_repayments(loans: DataFrame, transactions: DataFrame) -> DataFrame:
    repayments = (
        transactions.filter(is_repayment() & F.isnotnull("loan_id"))
        .groupBy("loan_id")
        .agg(total("amount").alias("total_repayments"))
    )
    loans_with_repayments = join_skewed(loans, repayments, ["loan_id"], "left")
    return loans_with_repayments.withColumn(
        "total_repayments", zero_if_null("total_repayments")
    )
