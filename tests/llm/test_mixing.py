"""Tests that balanced sampling preserves inclusion probabilities and balancing totals."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.cube import run_flight_phase, is_undecided, run_landing_phase
from ledgerlake.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
    compute_source_targets,
)
from tests.llm.corpus import DOCUMENT_SCHEMA, edge_case_documents
from tests.support import make_df, collect_rows


def test_flight_phase_preserves_both_balancing_totals():
    rng = np.random.default_rng(1)
    balancing_vars = np.column_stack(
        [rng.lognormal(4, 1.5, 5000).round(), np.ones(5000)]
    )
    probs = rng.random(5000)
    flight_probs = run_flight_phase(probs, balancing_vars, 2, rng)
    assert is_undecided(flight_probs).sum() <= 2
    assert flight_probs @ balancing_vars == pytest.approx(
        probs @ balancing_vars, rel=1e-9
    )


def test_sampling_preserves_inclusion_probabilities():
    rng = np.random.default_rng(2)
    balancing_vars = np.column_stack([[0, 0, 0, 5, 5, 5, 5, 9, 40, 300], np.ones(10)])
    probs = np.linspace(0.05, 0.95, 10)
    draws = np.array(
        [
            run_landing_phase(
                run_flight_phase(probs, balancing_vars, 5, rng), balancing_vars, rng
            )
            for _ in range(2000)
        ]
    )
    assert set(draws.ravel()) == {0, 1}
    assert draws.mean(axis=0) == pytest.approx(probs, abs=0.04)


def test_sample_stays_balanced_with_size_outlier():
    rng = np.random.default_rng(3)
    balancing_vars = np.column_stack([[20_000, *[100] * 2000], np.ones(2001)])
    probs = np.full(2001, 0.4)
    for _ in range(10):
        flight_probs = run_flight_phase(
            run_landing_phase(probs, balancing_vars, rng, above=2000),
            balancing_vars,
            20,
            rng,
        )
        assert (
            abs(
                (run_landing_phase(flight_probs, balancing_vars, rng) - probs)
                @ balancing_vars[:, 0]
            )
            < 100
        )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    names = ["B", "a", "s10", "s2", "￿", "\U0001f600", None]
    docs = make_df(spark, DOCUMENT_SCHEMA, [(0, "", name) for name in names[::-1] * 2])
    assert dict(collect_rows(assign_cyclic_weights(docs, (5, 2, 1)))) == dict(
        zip(names, [5, 2, 1, 5, 2, 1, 5])
    )


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sources = make_df(
        spark,
        "source_size long, weight double",
        [(0, 5), (10, 5), (80, 2), (410, 1), (500, 4)],
    )
    targets = collect_rows(
        compute_source_targets(sources, 1.0, 3), "source_size", "target"
    )
    assert targets == [(0, 0), (10, 30), (80, 240), (410, 146), (500, 584)]
    assert (
        collect_rows(
            compute_source_targets(sources, 9.0, 3).filter("target != 3 * source_size")
        )
        == []
    )


def test_mix_meets_targets_across_multiple_flight_phases_and_is_deterministic(spark):
    rng = random.Random(3)
    sources = ["hot"] * 6 + ["b", "c", "c", None]
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1)), rng.choice(sources))
        for n in range(3000)
    ]
    docs = make_df(spark, DOCUMENT_SCHEMA, rows)
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    plan = plan_mix(docs, weights, bucket_units=400)
    totals = plan.groupBy("target", "source_size").agg(
        F.sum("taken"), F.sum("copies"), F.count("*"), F.max("copies")
    )
    for target, source_size, sampled_size, copies, num_docs, max_copies in collect_rows(
        totals
    ):
        assert abs(sampled_size - target) < 30
        assert abs(copies - num_docs * target / source_size) <= 2
        assert max_copies <= 3

    mixed_df = mix_sources(
        make_df(spark, DOCUMENT_SCHEMA, rows[::-1]).repartition(3),
        weights,
        bucket_units=400,
    )
    expected = [
        (doc_id, n + 1)
        for doc_id, copies in collect_rows(plan, "doc_id", "copies")
        for n in range(copies)
    ]
    assert collect_rows(mixed_df, "doc_id", "copy_no") == expected


def test_source_with_only_duplicate_rows_meets_target(spark):
    docs = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(None, "same old words", "a")] * 1000 + [(7, "three other words", "b")] * 1000,
    )
    weights = make_df(spark, "source string, weight double", [("a", 3), ("b", 1)])
    plan = plan_mix(docs, weights)
    assert collect_rows(plan.groupBy("source", "target", "taken").count()) == [
        ("a", 4500, 3, 500),
        ("a", 4500, 6, 500),
        ("b", 1500, 0, 500),
        ("b", 1500, 3, 500),
    ]
    mixed_df = mix_sources(docs, weights)
    assert collect_rows(mixed_df.groupBy("source", "copy_no").count()) == [
        ("a", 1, 1000),
        ("a", 2, 500),
        ("b", 1, 500),
    ]


def test_rows_differing_only_in_null_position_stay_distinct(spark):
    docs = make_df(spark, DOCUMENT_SCHEMA, [(1, "news", None), (1, None, "news")])
    assert collect_rows(
        plan_mix(docs, assign_cyclic_weights(docs, (1,))), "size", "text"
    ) == [(0, None), (1, "news")]


def test_handles_edge_case_rows(spark):
    docs = edge_case_documents(spark, "one\ttwo\xa0half three").withColumn(
        "size", F.lit("mine")
    )
    weights = make_df(
        spark,
        "source string, weight double",
        [(None, 1), (None, 1), ("site", None), ("absent", 4)],
    )
    plan = plan_mix(docs, weights)
    assert plan.columns == [*docs.columns, "source_size", "target", "copies", "taken"]
    assert collect_rows(
        plan.filter("source IS NULL"), "size", "source_size", "target", "taken"
    ) == [
        (0, 3, 9, 0),
        (0, 3, 9, 0),
        (3, 3, 9, 9),
    ]
    assert (
        collect_rows(plan.filter("source = 'site'"), "source_size", "target", "taken")
        == [(150_129, 0, 0)] * 6
    )
    assert (
        mix_sources(docs.limit(0), assign_cyclic_weights(docs.limit(0), (1,))).collect()
        == []
    )
