"""Test the toxicity language models on synthetic texts that use invented words as toxic terms."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.bigrams import CLASSES, count_bigrams, word_ids
from ledgerlake.llm.kneser_ney import fit_kneser_ney
from ledgerlake.llm.logistic import fit_platt, sigmoid
from ledgerlake.llm.toxicity import (
    fit_toxicity_model,
    compute_log_ratios,
    score_toxicity,
)
from ledgerlake.llm.words import TokenizedTexts
from tests.llm.corpus import make_documents, edge_case_documents, generate_text
from tests.support import make_df, collect_rows

LABEL_SCHEMA = "doc_id long, toxic int"
LABELLED_TEXT_SCHEMA = "label int, text string"


def extract_bigrams(text: str) -> list[tuple[int, int]]:
    return list(pairwise([0, *word_ids(TokenizedTexts([text])).tolist()]))


def count_bigrams_by_class(rows: list[tuple[int, str]]) -> list[Counter]:
    return [
        Counter(
            bigram
            for row_label, text in rows
            if row_label == label
            for bigram in extract_bigrams(text)
        )
        for label in (0, 1)
    ]


def kneser_ney(
    counts: dict[int, tuple[int, float]], lower_order: dict[int, float]
) -> dict[int, float]:
    """Compute standard interpolated Kneser-Ney probabilities from per-word (count, scale) pairs."""
    total = sum(count * scale for count, scale in counts.values())
    discounted = {
        word: (count - 0.75) * scale / total
        for word, (count, scale) in counts.items()
        if count
    }
    return {
        word: discounted.get(word, 0) + (1 - sum(discounted.values())) * prob
        for word, prob in lower_order.items()
    }


def generate_text_with_phrases(phrases: list[str], seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed).split()
    for phrase in rng.choices(phrases, k=4):
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    """Build a corpus in which every fourth document is toxic.

    Half of those contain a toxic word; the rest contain a toxic phrase of individually harmless words.
    """
    phrase_groups = [
        ["grunk", "Blarg!"],
        ["go", "rot"],
        ["go", "rot"],
        ["rot", "go"],
        ["go rot"],
        ["go"],
        ["rot"],
        ["rot"],
    ]
    return make_documents(
        spark,
        [generate_text_with_phrases(phrase_groups[i % 8], i) for i in range(1000)],
    )


@pytest.fixture(scope="module")
def model(spark, docs):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(800)]
    return fit_toxicity_model(
        docs,
        make_df(
            spark,
            LABEL_SCHEMA,
            [*labels, *labels[:9], (None, 1), (801, None), (5000, 1)],
        ),
    )


def test_held_out_accuracy_on_words_and_phrases(docs, model):
    scores = collect_rows(
        score_toxicity(docs.filter("doc_id >= 800"), model), "doc_id", "toxicity"
    )
    assert sum(
        (score >= 0.5) == (doc_id % 4 == 0) for doc_id, score in scores
    ) >= 0.97 * len(scores)


def test_detects_toxicity_at_end_of_long_text(spark, model):
    clean_text = generate_text(1, 100_000)
    scored_df = score_toxicity(
        make_documents(spark, [clean_text, clean_text + " so grunk" * 10_000]), model
    )
    assert [
        score >= 0.5 for _, score in collect_rows(scored_df, "doc_id", "toxicity")
    ] == [False, True]


def test_counts_all_bigrams_across_cells_and_buffers(spark):
    rows = [(i % 2, generate_text(i)) for i in range(40)]
    rows += [(0, "so very common " * 400_000), (0, "so"), (1, "")]
    ordinary_counts, toxic_counts = count_bigrams_by_class(rows)
    counts_df = count_bigrams(
        make_df(spark, LABELLED_TEXT_SCHEMA, rows).coalesce(2), chars=20_000_000
    )
    expected = sorted(
        (*bigram, ordinary_counts[bigram], toxic_counts[bigram])
        for bigram in ordinary_counts | toxic_counts
    )
    assert collect_rows(counts_df, "previous", "word", *CLASSES) == expected
    doc_frequencies = Counter(
        word for _, text in rows for word in {word for _, word in extract_bigrams(text)}
    )
    assert collect_rows(
        counts_df.groupBy("word").agg(F.expr("sum(ordinary_texts + toxic_texts)"))
    ) == sorted(doc_frequencies.items())


def test_feature_selection_ignores_topic_of_single_long_text(spark):
    rows = [(0, generate_text(i)) for i in range(100)] + [
        (1, generate_text_with_phrases(["grunk"], i)) for i in range(10)
    ]
    rows.append((1, generate_text(200, 3000).replace(".", " sailing")))
    assert collect_rows(
        fit_kneser_ney(make_df(spark, LABELLED_TEXT_SCHEMA, rows), 0, 0.75, 10).words,
        "word",
    ) == [extract_bigrams("grunk")[0][1:]]


def test_class_models_are_normalised_and_differ_only_on_selected_features(spark):
    """Compare with dense reference models for both classes, covering every possible bigram."""
    endings = ["go {0} rot {1}"] * 3 + ["{0} go rot {1} grunk"]
    rows = [
        (
            int(i % 4 == 3),
            generate_text(i // 4, 30, 40) + " " + endings[i % 4].format(i % 31, i % 37),
        )
        for i in range(200)
    ]
    estimates = fit_kneser_ney(make_df(spark, LABELLED_TEXT_SCHEMA, rows), 0, 0.75, 10)
    go, rot, grunk, unseen = word_ids(TokenizedTexts(["go rot grunk unseen"])).tolist()
    assert collect_rows(estimates.words, "word") == [(grunk,)]
    assert collect_rows(
        estimates.bigrams.filter(F.col("word") != grunk), "previous", "word"
    ) == [(go, rot)]

    def is_selected(previous: int, word: int) -> bool:
        return word == grunk or (previous, word) == (go, rot)

    counts = count_bigrams_by_class(rows)
    pooled_counts, models = counts[0] + counts[1], {}
    vocabulary = [unseen, *{word for _, word in pooled_counts}]
    for class_name, class_counts in zip(CLASSES, counts):
        scale = (pooled_counts.total() + 2) / (class_counts.total() + 1)
        continuation_counts = {
            word: (count, 1)
            for word, count in Counter(word for _, word in pooled_counts).items()
        }
        continuation_counts[grunk] = (
            sum(word == grunk for _, word in class_counts),
            scale,
        )
        continuation_probs, models[class_name] = (
            kneser_ney(
                continuation_counts, dict.fromkeys(vocabulary, 1 / len(vocabulary))
            ),
            {},
        )
        for previous in [0, *vocabulary]:
            bigrams = [bigram for bigram in pooled_counts if bigram[0] == previous]
            next_word_counts = {
                bigram[1]: (
                    (class_counts[bigram], scale)
                    if is_selected(*bigram)
                    else (pooled_counts[bigram], 1)
                )
                for bigram in bigrams
            }
            probs = kneser_ney(next_word_counts, continuation_probs)
            assert sum(probs.values()) == pytest.approx(1)
            unselected_mass = sum(
                prob for word, prob in probs.items() if not is_selected(previous, word)
            )
            models[class_name] |= {
                (previous, word): (
                    probs[word] if is_selected(previous, word) else unselected_mass
                )
                for word in vocabulary
            }

    texts = [text for _, text in rows[:8]] + [
        "grunk",
        "unseen grunk go rot",
        "rot grunk unseen unseen go go",
    ]
    expected = [
        np.mean(
            [
                np.log(models["toxic"][bigram] / models["ordinary"][bigram])
                for bigram in extract_bigrams(text)
            ]
        )
        for text in texts
    ]
    for limit in (0, 30, 10_000):
        actual = collect_rows(
            compute_log_ratios(
                make_documents(spark, texts), estimates, max_broadcast_rows=limit
            ),
            "doc_id",
            "log_ratio",
        )
        assert [ratio for _, ratio in actual] == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("room", [0, 500])
def test_join_fallback_matches_broadcast_on_edge_case_documents(spark, model, room):
    docs = edge_case_documents(spark, "grunk blarg")
    joined_df, broadcast_df = (
        compute_log_ratios(docs, model.estimates, max_broadcast_rows=limit)
        for limit in (room, 10**6)
    )
    assert joined_df.columns == broadcast_df.columns
    rounded_dfs = (
        df.select("doc_id", "text", F.round("log_ratio", 4).alias("ratio"))
        for df in (joined_df, broadcast_df)
    )
    assert collect_rows(next(rounded_dfs)) == collect_rows(next(rounded_dfs))


def test_join_fallback_handles_tokenless_texts_and_empty_input(spark, model):
    docs = make_documents(spark, [None, "", "?!"])
    assert (
        collect_rows(
            compute_log_ratios(docs, model.estimates, max_broadcast_rows=500),
            "log_ratio",
        )
        == [(None,)] * 3
    )
    assert (
        compute_log_ratios(
            docs.limit(0), model.estimates, max_broadcast_rows=500
        ).collect()
        == []
    )


def test_calibration_recovers_true_log_odds_from_stratified_sample():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=60_000)
    labels = (rng.random(60_000) < sigmoid(2 * scores - 3)).astype(int)
    sample_mask = (labels == 1) | (rng.random(60_000) < 0.2)
    assert fit_platt(
        scores[sample_mask], labels[sample_mask], np.bincount(labels)
    ) == pytest.approx((2, -3), abs=0.15)


def test_training_counts_all_distinct_texts_except_holdout(spark):
    docs = make_documents(spark, [f"word{i % 300} end" for i in range(400)])
    labels_df = docs.select("doc_id", (F.col("doc_id") % 4 == 0).alias("toxic"))
    contexts_df = fit_toxicity_model(
        docs.union(docs.filter("doc_id = 150")), labels_df, 10
    ).estimates.contexts
    assert collect_rows(contexts_df.filter("previous != 0"), "toxic_total") == [
        (1.0,)
    ] * (300 - 2 * 10)


def test_scoring_handles_edge_case_documents(spark, model):
    docs = edge_case_documents(spark, "grunk blarg")
    scored_df = score_toxicity(docs, model)
    assert scored_df.columns == [*docs.columns, "toxicity"]
    assert collect_rows(scored_df.filter("toxicity = 0"), "doc_id") == [
        (None,),
        (1,),
        (2,),
        (3,),
    ]
    assert collect_rows(scored_df.filter("toxicity >= 0.5"), "doc_id") == [
        (None,),
        (4,),
        (4,),
    ]
    assert score_toxicity(scored_df.limit(0), model).collect() == []


@pytest.mark.parametrize("labels, share", [([], 0.5), ([(1, 0), (4, 0)], 0.25)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, share):
    docs = edge_case_documents(spark, "grunk")
    scored_df = score_toxicity(
        docs.filter("doc_id = 4"),
        fit_toxicity_model(docs, make_df(spark, LABEL_SCHEMA, labels)),
    )
    assert [score for (score,) in collect_rows(scored_df, "toxicity")] == pytest.approx(
        [share] * 3
    )
