"""Tests that decontamination detects injected benchmark items and keeps clean documents."""

import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import Row

from ledgerlake.llm import decontamination, item_index, latent
from ledgerlake.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from ledgerlake.llm.latent import (
    Passages,
    fit_latent_space,
    compute_idf,
    count_passage_frequencies,
    hashes_to_slots,
)
from ledgerlake.llm.queries import read_table
from ledgerlake.llm.words import TokenizedTexts
from tests.llm.corpus import (
    make_documents,
    edge_case_documents,
    edge_case_rows,
    generate_text,
)
from tests.support import data_folder, make_df, sort_rows, collect_rows

BENCHMARK_SCHEMA = "item_id long, text string"


def lcs_length(left: str, right: str) -> int:
    right_words = re.findall(r"\w+", right.lower())
    row = [0] * (len(right_words) + 1)
    for word in re.findall(r"\w+", left.lower()):
        prev_row = row[:]
        for j, right_word in enumerate(right_words, 1):
            row[j] = (
                prev_row[j - 1] + 1
                if word == right_word
                else max(prev_row[j], row[j - 1])
            )
    return row[-1]


def perturb_text(text: str, rng: random.Random) -> str:
    """Apply a random deletion, substitution or insertion to about 20% of the words."""
    edits = [[word, "", "other", f"{word} rather"] for word in text.split()]
    return " ".join(rng.choices(options, [12, 1, 1, 1])[0] for options in edits)


def test_recall_against_brute_force_alignment_in_sample_documents(spark):
    rng = random.Random(1)
    data_dir = data_folder("sf0.1")
    benchmark = read_table(spark, data_dir, "benchmark")
    items = collect_rows(benchmark)
    sample = [
        text
        for (text,) in collect_rows(
            read_table(spark, data_folder("sf0.01"), "documents"), "text"
        )
    ]
    # Reverse the word order to remove existing leaks while preserving the vocabulary.
    clean_texts = [" ".join(text.split()[::-1]) for text in sample]
    texts, expected = [], set()
    for doc_id, (item_id, item) in enumerate(items * 2):
        injected = item if doc_id < len(items) else perturb_text(item, rng)
        context = clean_texts[doc_id].split()
        offset = rng.randint(0, len(context))
        texts.append(" ".join([*context[:offset], injected, *context[offset:]]))
        if lcs_length(item, injected) >= 0.6 * lcs_length(item, item):
            expected.add((doc_id, item_id))

    leaks = find_leaks(make_documents(spark, texts + clean_texts), benchmark)
    actual = set(collect_rows(leaks.selectExpr("doc_id", "explode(leaks.item_id)")))
    assert {pair for pair in expected if pair[0] < len(items)} <= actual
    assert len(actual & expected) >= 0.98 * len(expected)
    assert max(doc_id for doc_id, _ in actual) < len(texts)


def test_full_block_detects_items_of_all_lengths(spark):
    rng = random.Random(2)
    sample = [
        text
        for (text,) in collect_rows(
            read_table(spark, data_folder("sf0.01"), "documents"), "text"
        )
    ]
    words = re.findall(r"\b[a-z]+\b", " ".join(sample).lower())
    items = list(
        enumerate(
            " ".join(rng.sample(words, length))
            for length in (6, 8, 10, 16, 32, 59, 90) * 170
        )
    )
    assert (
        0.7
        < sum(len(item) + 1 for _, item in items) / LeakSearchConfig().block_chars
        <= 1
    )
    texts, expected = [], set()
    # Inject each item twice: verbatim, and with about 30% of its words replaced.
    for item_id, item in items:
        item_words = item.split()
        for num_replaced in (0, round(0.3 * len(item_words))):
            positions = rng.sample(range(len(item_words)), num_replaced)
            injected = [
                rng.choice(words) if i in positions else word
                for i, word in enumerate(item_words)
            ]
            texts.append(
                " ".join(
                    rng.sample(words, rng.randint(40, 80))
                    + injected
                    + rng.sample(words, 60)
                )
            )
            expected.add((len(texts) - 1, item_id, tuple(positions)))

    docs = make_documents(spark, texts)
    idf = compute_idf(count_passage_frequencies(docs.select("text"), 32))
    weights = [idf[hashes_to_slots(TokenizedTexts([item]).hashes)] for _, item in items]
    expected = {
        (doc, item)
        for doc, item, replaced in expected
        if weights[item][list(replaced)].sum() < 0.5 * weights[item].sum()
    }
    leaks = find_leaks(docs, make_df(spark, BENCHMARK_SCHEMA, items))
    missed = expected - set(
        collect_rows(leaks.selectExpr("doc_id", "explode(leaks.item_id)"))
    )
    assert (
        not missed
    ), f"missed {len(missed)} of {len(expected)}, {sum(doc % 2 == 0 for doc, _ in missed)} word for word"


@pytest.mark.parametrize("block_chars", [400, 250_000])
def test_reports_spans_overlaps_and_answer_matches(spark, block_chars):
    question = "Which river runs past the old mill, under nine stone bridges, into the northern bay?"
    paraphrase = (
        "A river flows past an old mill and beneath nine bridges to some northern gulf"
    )
    items = [
        (1, question, "the Quillon"),
        (2, generate_text(2, 80), None),
        (3, "too short", None),
        (4, None, None),
    ]
    texts = [
        f"\U0001f600 {generate_text(5, 70)} {question.upper().replace(' ', ' - ')} {generate_text(6)}",
        f"{paraphrase}: the Quillon.",
        f"{paraphrase}.",
        " ".join(question.split()[::-1]) + " too short",
        f"{generate_text(2, 80)} {question} {question}",
    ]
    benchmark = make_df(spark, f"{BENCHMARK_SCHEMA}, answer string", items * 2)
    docs = make_documents(
        spark, texts + [generate_text(seed) for seed in range(100, 200)]
    )
    leaks = find_leaks(
        docs, benchmark, LeakSearchConfig(block_chars=block_chars), answer_col="answer"
    )
    actual = collect_rows(leaks.selectExpr("doc_id", "inline(leaks)"))
    assert [
        (doc_id, item_id, texts[doc_id][start:end], *rest)
        for doc_id, item_id, start, end, *rest in actual
    ] == [
        (0, 1, question[:-1].upper().replace(" ", " - "), 1.0, False),
        (1, 1, paraphrase[2:-5], lcs_length(question, paraphrase) / 15, True),
        (4, 1, question[:-1], 1.0, False),
        (4, 2, generate_text(2, 80), 1.0, True),
    ]


def test_detects_excerpts_of_long_items(spark):
    items = [(i, generate_text(i, 400, vocabulary=50_000)) for i in range(10)]
    excerpts = [" ".join(item.split()[30 * i : 30 * i + 30 + i]) for i, item in items]
    shuffled = [
        " ".join(random.Random(1).sample(excerpt.split(), 30)) for excerpt in excerpts
    ]
    short = [" ".join(excerpt.split()[:23]) for excerpt in excerpts]
    too_short = [" ".join(excerpt.split()[:12]) for excerpt in excerpts]
    injected = enumerate(excerpts + shuffled + short + too_short)
    texts = [
        f"{generate_text(100 + seed, 50 + seed)} quote {text} unquote {generate_text(200 + seed)}"
        for seed, text in injected
    ]
    leaks = find_leaks(
        make_documents(spark, texts), make_df(spark, BENCHMARK_SCHEMA, items)
    )
    actual = collect_rows(leaks.selectExpr("doc_id", "inline(leaks)"))
    assert [
        (doc_id, item_id, texts[doc_id][start:end], overlap)
        for doc_id, item_id, start, end, overlap, _ in actual
    ] == [
        (i, i, excerpt.rstrip("."), (30 + i) / 400)
        for i, excerpt in enumerate(excerpts)
    ] + [
        (20 + i, i, excerpt.rstrip("."), 23 / 400) for i, excerpt in enumerate(short)
    ]


def test_detects_13_to_23_word_quotes_from_sample_benchmark(spark):
    rng = random.Random(3)
    benchmark = read_table(spark, data_folder("sf0.1"), "benchmark")
    sample = [
        text
        for (text,) in collect_rows(
            read_table(spark, data_folder("sf0.01"), "documents"), "text"
        )
    ]
    texts = [" ".join(text.split()[::-1]) for text in sample]
    expected = set()
    # Inject quotes into some of the reversed documents; the rest must not be flagged.
    for doc_id, (item_id, item) in enumerate(collect_rows(benchmark) * 2):
        words = re.findall(r"\w+", item)
        length = min(13 + doc_id % 11, len(words))
        start = rng.randint(0, len(words) - length)
        texts[doc_id] += " " + " ".join(words[start : start + length])
        expected.add((doc_id, item_id))
    actual = set(
        collect_rows(
            find_leaks(make_documents(spark, texts), benchmark).selectExpr(
                "doc_id", "explode(leaks.item_id)"
            )
        )
    )
    assert (
        actual == expected
    ), f"missed {len(expected - actual)} of {len(expected)}, {len(actual - expected)} not planted"


def test_flags_common_word_sequence_only_when_long_enough(spark):
    rng = random.Random(4)
    common_words = [f"common{i}" for i in range(24)]
    item = f"{' '.join(common_words)} {generate_text(1, 100)}"
    texts = [
        " ".join(common_words),
        " ".join(common_words[:23]),
        *(" ".join(rng.sample(common_words, 24)) for _ in range(50)),
    ]
    leaks = find_leaks(
        make_documents(spark, texts), make_df(spark, BENCHMARK_SCHEMA, [(1, item)])
    )
    assert collect_rows(leaks.selectExpr("doc_id", "explode(leaks.overlap)")) == [
        (0, 24 / 124)
    ]


def test_randomised_svd_matches_exact_svd(spark):
    texts = [generate_text(seed, 100, vocabulary=60) for seed in range(80)]
    text_df = make_documents(spark, texts).select("text").repartition(3)
    frequencies = count_passage_frequencies(text_df, 32)
    space = fit_latent_space(
        text_df, Passages(TokenizedTexts([]), 32), frequencies, 1.0, rank=8, passes=4
    )

    slots = Passages(TokenizedTexts(texts), 32).slots()
    vocabulary = np.flatnonzero(space.terms)
    counts = (slots[:, :, None] == vocabulary).sum(axis=1)
    assert frequencies[[0, *vocabulary]].tolist() == [
        len(slots),
        *(counts > 0).sum(axis=0),
    ]
    idf = compute_idf(frequencies)[vocabulary]
    matrix = counts * idf / np.linalg.norm(counts * idf, axis=1, keepdims=True)
    singular_values = 1 / np.linalg.norm(space.vectors[1:] / idf[:, None], axis=0)
    assert singular_values[::-1] == pytest.approx(np.linalg.svd(matrix).S[:8], rel=0.01)


def test_latent_space_is_fitted_on_all_passages_of_large_corpus(spark, monkeypatch):
    fitted_spaces = []
    item = " ".join(f"only{i}" for i in range(10))

    def spy_fit_latent_space(*args):
        fitted_spaces.append(fit_latent_space(*args))
        return fitted_spaces[-1]

    monkeypatch.setattr(decontamination, "fit_latent_space", spy_fit_latent_space)
    # A word unique to one document gets a latent component only if that document is included in the fit.
    texts = [generate_text(seed, 1_000, vocabulary=60) for seed in range(500)] * 2 + [
        f"only{n}" for n in range(30)
    ]
    find_leaks(
        make_documents(spark, texts), make_df(spark, BENCHMARK_SCHEMA, [(1, item)])
    )

    (space,), slots = (
        fitted_spaces,
        Passages(TokenizedTexts([*texts, item]), 32).slots(),
    )
    vocabulary = np.flatnonzero(space.terms)
    num_item_passages = len(Passages(TokenizedTexts([item]), 32).owners)
    counts = np.column_stack([(slots == slot).sum(axis=1) for slot in vocabulary])
    idf = np.log(
        (len(slots) - num_item_passages + 2)
        / ((counts[:-num_item_passages] > 0).sum(axis=0) + 1)
    )
    matrix = counts * idf / np.linalg.norm(counts * idf, axis=1, keepdims=True)
    matrix[:-num_item_passages] *= np.sqrt(
        num_item_passages / (len(slots) - num_item_passages)
    )
    components = space.vectors[1:] / idf[:, None]
    singular_values = np.linalg.norm(matrix @ components, axis=0) / np.linalg.norm(
        components, axis=0
    )
    assert singular_values[::-1] == pytest.approx(
        np.linalg.svd(matrix, compute_uv=False), rel=1e-3
    )


def test_final_pass_aggregates_small_gram_matrix_over_all_passages(spark, monkeypatch):
    # Cover texts with zero, one and many half-passages, and enough of them to span several batches in one task.
    texts = [
        generate_text(seed, length, vocabulary=60)
        for seed, length in enumerate([1, 16, 17, 33, 200] * 20)
    ]
    texts = [*texts, ""] * 100
    text_df = make_documents(spark, texts).select("text").coalesce(1)
    frequencies = count_passage_frequencies(text_df, 32)
    shapes = []
    sum_over_tasks = latent.sum_over_tasks

    def spy_sum_over_tasks(df, task_fn, shape):
        shapes.append(shape)
        return sum_over_tasks(df, task_fn, shape)

    monkeypatch.setattr(latent, "sum_over_tasks", spy_sum_over_tasks)
    space = fit_latent_space(
        text_df, Passages(TokenizedTexts([]), 32), frequencies, 1.0, rank=8
    )
    assert shapes == [(len(space.vectors), 24)] * 2 + [(24, 24)]

    slots = Passages(TokenizedTexts(texts), 32).slots()
    vocabulary = np.append(0, np.flatnonzero(space.terms))
    idf = compute_idf(frequencies)[vocabulary]
    matrix = np.column_stack([(slots == slot).sum(axis=1) for slot in vocabulary]) * idf
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    basis = np.random.default_rng(0).standard_normal((len(vocabulary), 24))
    for _ in range(2):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    singular_values = 1 / np.linalg.norm(space.vectors[1:] / idf[1:, None], axis=0)
    assert singular_values[::-1] == pytest.approx(
        np.linalg.svd(matrix @ basis, compute_uv=False)[:8], rel=1e-4
    )


def test_gram_product_of_frequent_word_is_correct_with_bounded_memory():
    passages = Passages(TokenizedTexts(["a " * 16_000]), 32)
    columns = (np.arange(latent.SLOTS) > 0).astype(np.uint8)
    chunks = [latent._MatrixRows.of(passages, columns, columns.astype(np.float32))] * 32
    total = np.zeros((2, 144))
    basis = np.repeat(np.float32([[0], [1]]), 144, axis=1)
    tracemalloc.start()
    latent._add_gram_product(total, chunks, basis)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert total == pytest.approx(32 * len(passages.owners) * basis)
    assert peak_bytes < 40_000_000


def test_skips_alignment_when_lcs_is_too_short(monkeypatch):
    item_words = [f"word{i}" for i in range(20)]
    items = [Row(item_id=1, text=" ".join(item_words), answer=None)]
    block = decontamination._BenchmarkBlock(
        items, np.ones(latent.SLOTS), LeakSearchConfig()
    )
    assert (
        block._verify(0, TokenizedTexts([" ".join(item_words[:12])]), 0, 12)["overlap"]
        == 0.6
    )
    monkeypatch.setattr(
        decontamination,
        "_align",
        lambda *_: pytest.fail("aligned a stretch that cannot leak"),
    )
    assert block._verify(0, TokenizedTexts([" ".join(item_words[::-1])]), 0, 20) is None
    assert block._verify(0, TokenizedTexts([" ".join(item_words[:11])]), 0, 11) is None


def test_alignment_matches_full_dp_table():
    rng = np.random.default_rng(5)
    for _ in range(200):
        item_hashes, span_hashes = (
            rng.integers(0, 4, rng.integers(1, limit), np.uint64) for limit in (80, 120)
        )
        match_scores, row = 1 + rng.dirichlet(np.ones(len(item_hashes))) / 2, [0.0] * (
            len(span_hashes) + 1
        )
        for item_hash, match_score in zip(item_hashes.tolist(), match_scores.tolist()):
            prev_row = row[:]
            for j, span_hash in enumerate(span_hashes.tolist(), 1):
                row[j] = max(
                    prev_row[j],
                    row[j - 1],
                    prev_row[j - 1] + match_score * (item_hash == span_hash),
                )
        end = next(j for j, score in enumerate(row) if score > row[-1] - 1e-9)
        assert decontamination._align(item_hashes, match_scores, span_hashes) == (
            row[-1],
            end,
        )
        assert decontamination._lcs_length(item_hashes, span_hashes) == int(row[-1])


def test_vocabulary_lookup_matches_exactly_the_indexed_item_word_pairs():
    items, queries = (
        TokenizedTexts([generate_text(seed, 40) for seed in range(start, start + 100)])
        for start in (0, 50)
    )
    indexed_pairs = set(zip(items.owners, items.hashes))
    item_ids = (queries.owners + 50).astype(np.uint64)
    index = item_index.ItemVocabulary(items, np.ones(len(items.hashes)))
    positions, entry_ids = index.find(item_ids, queries.hashes)
    assert positions.tolist() == [
        i
        for i, pair in enumerate(zip(item_ids, queries.hashes))
        if pair in indexed_pairs
    ]
    is_match = (items.owners == item_ids[positions, None]) & (
        items.hashes == queries.hashes[positions, None]
    )
    assert index.shares[entry_ids].tolist() == is_match.sum(axis=1).tolist()


def test_handles_edge_case_rows(spark):
    item = generate_text(1, 40)
    docs = edge_case_documents(spark, item)
    benchmark = make_df(spark, BENCHMARK_SCHEMA, [(None, item), (2, ""), (3, None)])
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    expected = [row for row in edge_case_rows(item) if item not in (row[1] or "")]
    assert collect_rows(clean_df, "doc_id", "text", "source") == sort_rows(expected)
    assert drop_contaminated(docs.filter("doc_id < 5"), benchmark.limit(0)).count() == 6
    assert drop_contaminated(docs.filter("doc_id < 4"), benchmark.limit(0)).count() == 3
    assert drop_contaminated(docs.limit(0), benchmark).collect() == []
