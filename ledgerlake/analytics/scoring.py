"""Logistic regression models for fraud and loan default scoring."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import is_midnight, timestamp_literal
from ledgerlake.functions.nulls import all_not_null
from ledgerlake.sources.scratch import Scratch

FRAUD_SCORING_START = datetime(2026, 7, 1)
FRAUD_CATEGORICAL_FEATURES = (
    "transaction_type",
    "transaction_status",
    "payment_channel",
    "payment_method",
    "merchant_category",
)
# A loan is held out if the MD5 of its id starts with one of these, giving a deterministic 25% split.
HELD_OUT_DIGITS = ("0", "1", "2", "3")

NUM_HASHED_FEATURES = 4096
# L2 regularization strength on the standardized coefficients, in rows; its effect shrinks as the training set grows.
PRIOR_STRENGTH = 10.0


def score_fraud(
    transactions: DataFrame, scoring_start: datetime = FRAUD_SCORING_START
) -> DataFrame:
    """Train on transactions before ``scoring_start`` and predict the probability of a fraud flag for the rest.

    ``transactions`` are silver rows, one per id, with at least the transaction and merchant columns.
    """
    timestamp = F.col("transaction_date")
    day_part = (
        F.when(is_midnight("transaction_date"), "unknown")
        .when(F.hour(timestamp) < 6, "night")
        .otherwise("day")
    )
    features = {
        **{name: F.col(name) for name in FRAUD_CATEGORICAL_FEATURES},
        "hours": day_part,
        "size": _bucketize(F.log1p(F.abs("amount")), centre=5, unit=2),
    }
    examples = transactions.filter(
        all_not_null("transaction_id", "transaction_date")
    ).select(
        "transaction_id",
        "is_flagged_fraud",
        (timestamp >= timestamp_literal(scoring_start)).alias("held_out"),
        *[value.alias(name) for name, value in features.items()],
    )
    return score_held_out(examples, list(features), "is_flagged_fraud", "fraud_score")


def predict_loan_defaults(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Train a loan default model on loan terms and borrower attributes, and score the 25% holdout.

    Both inputs must have one row per id, and loan statuses must be upper case.
    """
    features = {
        "loan_type": F.col("loan_type"),
        "customer_segment": F.col("customer_segment"),
        "score": _bucketize(F.col("credit_score"), centre=680, unit=80),
        "rate": _bucketize(F.col("interest_rate"), centre=0.09, unit=0.04),
        "term": _bucketize(F.log("tenure_months"), centre=4, unit=1),
        "burden": _bucketize(
            F.log("loan_amount") - F.log("customer_annual_income"), centre=-1, unit=1.5
        ),
    }
    examples = (
        loans.filter(F.isnotnull("loan_status"))
        .join(customers, "customer_id", "left")
        .select(
            "loan_id",
            (F.col("loan_status") == "DEFAULT").alias("defaulted"),
            F.left(F.md5("loan_id"), F.lit(1)).isin(*HELD_OUT_DIGITS).alias("held_out"),
            *[value.alias(name) for name, value in features.items()],
        )
    )
    return score_held_out(examples, list(features), "defaulted", "default_probability")


def score_held_out(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, score_col: str
) -> DataFrame:
    """Fit on the labelled rows that are not ``held_out``, and return the held-out rows with a predicted probability.

    All features are categorical or bucketized, so identical examples are aggregated into one weighted row and
    the optimizer iterates over distinct combinations rather than the full ledger. Feature hashing needs no
    vocabulary and handles null and unseen values.
    """
    examples = Scratch(examples.sparkSession, "examples").keep(examples)
    held_out = examples.filter("held_out")
    result_cols = [
        name for name in examples.columns if name not in (*feature_cols, "held_out")
    ]
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )

    with Scratch(examples.sparkSession, "training") as scratch:
        training = scratch.keep(
            examples.filter(~F.col("held_out") & F.isnotnull(label_col))
            .groupBy(*feature_cols, F.col(label_col).cast("double").alias("label"))
            .agg(F.count("*").alias("weight"))
        )
        label_counts = dict(training.groupBy("label").sum("weight").collect())
        row_count = sum(label_counts.values())
        if len(label_counts) < 2:
            # With fewer than two classes, fall back to the Laplace-smoothed positive rate for every row.
            return held_out.select(
                *result_cols,
                F.lit((label_counts.get(1.0, 0) + 1) / (row_count + 2)).alias(
                    score_col
                ),
            )
        regression = LogisticRegression(
            weightCol="weight", regParam=PRIOR_STRENGTH / row_count, tol=1e-5
        )
        model = regression.fit(hasher.transform(training))

    scored = model.transform(hasher.transform(held_out))
    return scored.select(
        *result_cols, vector_to_array("probability")[1].alias(score_col)
    )


def _bucketize(value: Column, centre: float, unit: float) -> Column:
    """Scale as ``(value - centre) / unit``, clip to [-4, 4] and round to the nearest 0.25. Nulls map to 0."""
    scaled = F.coalesce((value.cast("double") - centre) / unit, F.lit(0.0))
    return F.round(F.greatest(F.least(scaled, F.lit(4.0)), F.lit(-4.0)) * 4) / 4
