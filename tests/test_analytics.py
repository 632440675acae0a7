"""Test approximate aggregates against exact results and models on held-out data. All rows are synthetic."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.analytics import clusters, queries, scoring, sketches
from ledgerlake.gold.current import customer_current, loan_current
from ledgerlake.silver.clean import deduplicate_transactions
from ledgerlake.sources.extracts import silver_ledger
from tests.support import (
    assert_same_rows,
    data_folder,
    public_functions,
    collect_rows,
    silver_rows,
)


@pytest.fixture(scope="module", params=["messy", "large"])
def ledger(request, spark, messy_extracts):
    """Return the messy ledger, or a large one whose cardinality exceeds the capacity of every sketch."""
    if request.param == "messy":
        return silver_ledger(spark, messy_extracts)
    return spark.range(0, 300_000, numPartitions=6).selectExpr(
        "concat('T', id) AS transaction_id",
        "concat('C', if(id % 3 = 0, 0, if(id % 100 = 1, 1, id % 170001))) AS customer_id",
        "concat('A', if(id % 220 = 0, 0, id)) AS account_id",
        "concat('B', id % 2) AS branch_id",
        "if(id % 5 = 0, NULL, concat('M', floor(sqrt(id % 40000)))) AS merchant_name",
        "CAST(add_months(DATE '2026-01-15', id % 3) AS timestamp_ntz) AS transaction_date",
        "'FEE' AS transaction_type",
        "if(id % 7 = 0, NULL, 'USD') AS currency",
        "CAST(xxhash64(id) % 999999999999999999 * 0.01BD AS decimal(18, 2)) AS amount",
    )


def test_active_customer_estimates_are_within_five_percent(ledger):
    customers, counts = defaultdict(set), Counter()
    for row in collect_rows(
        ledger, "transaction_id", "customer_id", "branch_id", "transaction_date"
    ):
        if None not in row:
            _, customer, branch, timestamp = row
            month = timestamp.date().replace(day=1)
            groups = [
                ("branch_month", branch, month),
                ("branch", branch, None),
                ("month", None, month),
                ("bank", None, None),
            ]
            for group in groups:
                customers[group].add(customer)
                counts[group] += 1

    estimates_df = sketches.approx_active_customers(ledger)
    assert {row[:3]: row[3] for row in collect_rows(estimates_df)} == counts
    for *group, _, estimate in collect_rows(estimates_df):
        exact_count = len(customers[tuple(group)])
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)
    estimates_with_duplicates_df = sketches.approx_active_customers(
        ledger.union(ledger).repartition(3)
    )
    assert_same_rows(
        estimates_with_duplicates_df.drop("transaction_count"),
        estimates_df.drop("transaction_count"),
    )


def test_percentiles_are_observed_amounts_within_rank_tolerance(ledger):
    amounts = defaultdict(list)
    valid_df = ledger.dropna(subset=["transaction_id", "amount"])
    for *group, amount in collect_rows(
        valid_df, "transaction_type", "currency", "amount"
    ):
        amounts[tuple(group)].append(amount)

    results = collect_rows(sketches.approx_amount_percentiles(ledger))
    assert {row[:2]: row[2] for row in results} == {
        group: len(values) for group, values in amounts.items()
    }
    for txn_type, currency, count, *estimates in results:
        sorted_amounts = amounts[txn_type, currency]
        rank_tolerance = 0.001 * count + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(sorted_amounts, estimate) + 1
            max_rank = bisect_right(sorted_amounts, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * count
                <= max_rank + rank_tolerance
            )


def test_finds_heavy_hitters_and_excludes_rare_values(ledger):
    results = collect_rows(sketches.approx_activity_concentration(ledger))
    for column in sketches.ACTIVITY_COLUMNS:
        counts = Counter(
            value for (value,) in collect_rows(ledger, column) if value is not None
        )
        row_count = counts.total()
        heavy_hitters = {
            value: (estimate, total)
            for name, value, estimate, total in results
            if name == column
        }
        assert {
            value for value, count in counts.items() if count >= 0.01 * row_count
        } <= set(heavy_hitters)
        for value, (estimate, total) in heavy_hitters.items():
            assert total == row_count
            assert counts[value] >= 0.005 * total
            assert abs(estimate - counts[value]) <= 0.0025 * total


def roc_auc(labelled_scores: list[tuple[bool, float]]) -> float:
    """Return the probability that a positive example outscores a negative one, counting ties as half."""
    positives, negatives = (
        np.array([score for label, score in labelled_scores if label is target])
        for target in (True, False)
    )
    return float(
        np.mean(positives[:, None] > negatives)
        + np.mean(positives[:, None] == negatives) / 2
    )


def test_fraud_model_outperforms_amount_baseline(spark):
    transactions_df = deduplicate_transactions(
        silver_ledger(spark, data_folder("sf0.1"))
    )
    holdout_df = transactions_df.filter(
        "transaction_id IS NOT NULL AND transaction_date >= TIMESTAMP_NTZ '2026-07-01'"
    )
    scores_df = queries.fraud_flag_model(spark, data_folder("sf0.1"))
    assert collect_rows(
        scores_df, "transaction_id", "is_flagged_fraud"
    ) == collect_rows(holdout_df, "transaction_id", "is_flagged_fraud")
    amounts = collect_rows(holdout_df, "is_flagged_fraud", "amount")
    baseline_scores = [
        (flag, -math.inf if amount is None else float(amount))
        for flag, amount in amounts
    ]
    assert (
        roc_auc(collect_rows(scores_df, "is_flagged_fraud", "fraud_score"))
        > roc_auc(baseline_scores) + 0.05
    )


def test_loan_default_model_outperforms_base_rate(spark):
    loans_df = loan_current(silver_ledger(spark, data_folder("sf0.1"))).filter(
        "loan_status IS NOT NULL"
    )
    predictions = collect_rows(queries.loan_default_model(spark, data_folder("sf0.1")))
    train_df = loans_df.filter("md5(loan_id) >= '4'")
    assert len(predictions) + train_df.count() == loans_df.count()
    base_rate = train_df.agg(
        F.avg((F.col("loan_status") == "DEFAULT").cast("int"))
    ).first()[0]
    squared_error = sum(
        (probability - defaulted) ** 2 for _, defaulted, probability in predictions
    )
    assert squared_error < sum(
        (base_rate - defaulted) ** 2 for _, defaulted, _ in predictions
    )


def test_holdout_labels_do_not_leak_into_scores(spark, messy_extracts):
    silver_df = silver_ledger(spark, messy_extracts)
    transactions_df = deduplicate_transactions(silver_df)
    loans_df = loan_current(silver_df)
    masked_flags_df = transactions_df.withColumn(
        "is_flagged_fraud",
        F.expr(
            "if(transaction_date < TIMESTAMP_NTZ '2026-07-01', is_flagged_fraud, NULL)"
        ),
    )
    assert_same_rows(
        *[
            scoring.score_fraud(df).drop("is_flagged_fraud")
            for df in (transactions_df, masked_flags_df)
        ]
    )

    relabelled_loans_df = loans_df.withColumn(
        "loan_status",
        F.expr(
            "if(md5(loan_id) < '4' AND loan_status IS NOT NULL, 'DEFAULT', loan_status)"
        ),
    )
    scored_dfs = [
        scoring.predict_loan_defaults(df, customer_current(silver_df))
        for df in (loans_df, relabelled_loans_df)
    ]
    assert_same_rows(*[df.drop("defaulted") for df in scored_dfs])
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_rows(scored_dfs[0], "default_probability")
    )


@pytest.mark.parametrize(
    "earlier_flags", [[], [None], [False, False], [True], [True, False]]
)
def test_fraud_scoring_handles_little_or_no_training_data(spark, earlier_flags):
    train_rows = [
        {"transaction_id": f"E{i}", "is_flagged_fraud": flag}
        for i, flag in enumerate(earlier_flags)
    ]
    holdout_row = {
        "transaction_date": "2026-07-01",
        "amount": None,
        "transaction_type": "NEW",
        "transaction_status": None,
    }
    ((_, flag, score),) = collect_rows(
        scoring.score_fraud(silver_rows(spark, *train_rows, holdout_row))
    )
    assert flag is None
    assert 0 < score < 1


def assert_valid_clusters(silver_df) -> None:
    counts_by_customer = defaultdict(Counter)
    for row in collect_rows(
        silver_df, "transaction_id", "customer_id", "transaction_type"
    ):
        if None not in row:
            counts_by_customer[row[1]][row[2]] += 1
    txn_types = sorted(
        {txn_type for counts in counts_by_customer.values() for txn_type in counts}
    )
    profiles = {
        customer: tuple(counts[txn_type] / counts.total() for txn_type in txn_types)
        for customer, counts in counts_by_customer.items()
    }

    result = collect_rows(clusters.customer_behaviour_clusters(silver_df))
    assert [row[:2] for row in result] == sorted(
        (customer, counts.total()) for customer, counts in counts_by_customer.items()
    )
    members = defaultdict(list)
    for customer, _, cluster, _ in result:
        members[cluster].append(profiles[customer])
    assert sorted(members) == list(range(min(4, len(set(profiles.values())))))
    assert sum(len(set(group)) for group in members.values()) == len(
        set(profiles.values())
    )

    centroids = {cluster: np.mean(group, axis=0) for cluster, group in members.items()}
    num_assigned_to_nearest = 0
    for customer, _, cluster, distance in result:
        assert distance == pytest.approx(
            math.dist(profiles[customer], centroids[cluster]), abs=1e-9
        )
        num_assigned_to_nearest += all(
            distance <= math.dist(profiles[customer], centroid) + 1e-9
            for centroid in centroids.values()
        )
    assert num_assigned_to_nearest >= 0.95 * len(result)


@pytest.mark.parametrize("extracts", ["sample_extracts", "messy_extracts"])
def test_clustering_converges(spark, request, extracts):
    assert_valid_clusters(silver_ledger(spark, request.getfixturevalue(extracts)))


@pytest.mark.parametrize(
    "mixes", [["a"], ["a", "aa", "b"], ["a"] * 30 + ["b", "ab", "aabb", "abb"]]
)
def test_one_cluster_per_profile_with_few_distinct_profiles(spark, mixes):
    rows = [
        {"customer_id": f"C{i}", "transaction_type": txn_type}
        for i, txn_types in enumerate(mixes)
        for txn_type in txn_types
    ]
    assert_valid_clusters(silver_rows(spark, *rows))


def test_clustering_handles_high_cardinality_transaction_types(spark):
    """Each of 1,000 customers has 50 types unique to that customer and 50 rows of one of four common types."""
    ledger = spark.range(100_000).selectExpr(
        "string(id) AS transaction_id",
        "string(id % 1000) AS customer_id",
        "if(id < 50000, concat('own', id), concat('common', id % 4)) AS transaction_type",
    )
    result = collect_rows(clusters.customer_behaviour_clusters(ledger))
    assert len(result) == 1000
    assert (
        len({(int(customer) % 4, cluster) for customer, _, cluster, _ in result}) == 4
    )
    assert [row[3] for row in result] == pytest.approx(
        [math.sqrt(50 * 0.01**2 * 249 / 250)] * 1000
    )


@pytest.mark.parametrize(
    "query", public_functions(queries), ids=lambda query: query.__name__
)
def test_empty_input_returns_no_rows(spark, empty_extracts, query):
    assert collect_rows(query(spark, empty_extracts)) == []
