"""Tests for the additive model and for quality scoring of clean and corrupted synthetic text."""

import math

import numpy as np
import pyarrow as pa
import pytest

from ledgerlake.llm.additive import fit_additive_model
from ledgerlake.llm.quality import (
    FEATURES,
    fit_quality_model,
    extract_features,
    score_quality,
)
from tests.llm.corpus import make_documents, edge_case_documents, generate_text
from tests.support import make_df, collect_rows

LABEL_SCHEMA = "doc_id long, quality int"
CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "### "),
    lambda text: "\n".join([text[:40]] * 12),
]


def test_features_match_hand_computed_values():
    features = extract_features(pa.array([None, "Go go go.\nGo go go.\n#1", ""]))
    assert dict(zip(FEATURES, features[1])) == pytest.approx(
        {
            "log_words": math.log(8),
            "mean_word_length": 13 / 7,
            "short_words": 1,
            "long_words": 0,
            "capitalised_words": 2 / 7,
            "capitals": 2 / 12,
            "digits": 1 / 23,
            "spaces": 7 / 23,
            "punctuation": 2 / 23,
            "symbols": 1 / 23,
            "distinct_words": 2 / 7,
            "commonest_word": 6 / 7,
            "stuttered_words": 5 / 7,
            "distinct_trigrams": 4 / 7,
            "log_line_length": math.log(1 + 20 / 3),
            "distinct_lines": 2 / 3,
            "punctuated_lines": 2 / 3,
        }
    )
    assert features[0].tolist() == features[2].tolist()


def test_pairwise_interactions_learn_xor_but_main_effects_do_not():
    features = np.random.default_rng(1).normal(size=(4000, 5))
    features[:, 4] = 0
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(int)
    main_effects_model, pairwise_model = (
        fit_additive_model(features[:3000], labels[:3000], pairs=pairs)
        for pairs in (0, 1)
    )
    accuracies = [
        np.mean((model.chances(features[3000:]) >= 0.5) == labels[3000:])
        for model in (main_effects_model, pairwise_model)
    ]
    assert pairwise_model.terms[-1].features == (1, 3)
    assert accuracies[0] < 0.6 and accuracies[1] > 0.93


def test_held_out_accuracy_with_capped_training_sample(spark):
    texts = [generate_text(seed, 30 + seed % 200) for seed in range(600)]
    texts = [
        text if doc_id % 4 else CORRUPTIONS[doc_id % 3](text)
        for doc_id, text in enumerate(texts)
    ]
    docs = make_documents(spark, texts)
    labels = make_df(
        spark,
        LABEL_SCHEMA,
        [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)]
        + [(None, 0), (401, None)],
    )
    scored_df = score_quality(
        docs.filter("doc_id >= 400"), fit_quality_model(docs, labels, max_rows=250)
    )
    scores = collect_rows(scored_df, "doc_id", "quality")
    assert sum(
        (score >= 0.3) == (doc_id % 4 > 0) for doc_id, score in scores
    ) >= 0.98 * len(scores)

    refitted_model = fit_quality_model(
        docs.repartition(3), labels.repartition(5), max_rows=250
    )
    assert (
        collect_rows(score_quality(scored_df, refitted_model), "doc_id", "quality")
        == scores
    )


@pytest.mark.parametrize(
    "labels, share",
    [([], 0.5), ([(5, 1)], 2 / 3), ([(1, 0), (4, 1), (4, 0), (5, 1)], None)],
)
def test_handles_edge_case_rows(spark, labels, share):
    docs = edge_case_documents(spark, generate_text(1))
    model = fit_quality_model(docs, make_df(spark, LABEL_SCHEMA, labels))
    scored_df = score_quality(docs, model)
    assert scored_df.columns == [*docs.columns, "quality"]
    scores = collect_rows(scored_df, "text", "quality")
    assert (
        len(scores) == 9
        and len(set(scores)) == 6
        and dict(scores)[None] == dict(scores)[""]
    )
    assert all(
        0 < score < 1 and score == pytest.approx(share or score) for _, score in scores
    )
    assert score_quality(scored_df.limit(0), model).collect() == []
