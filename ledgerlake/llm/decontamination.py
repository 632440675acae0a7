"""Detect verbatim or paraphrased benchmark items in a corpus.

Every document passage is compared with the benchmark passages by cosine similarity in a latent semantic space.
Surrounding words dilute a short item's signal in that space, especially for large benchmarks, so an exact word index
also compares each item with windows of similar length, and an n-gram index looks up its n-grams. All three methods
only generate candidates. A document is contaminated if the text around a candidate contains most of the item's words
in order, a substantial fraction of them together with the item's answer, or a contiguous excerpt.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerlake.llm.item_index import (
    ItemVocabulary,
    NgramIndex,
    WordIndex,
    deduplicate_windows,
)
from ledgerlake.llm.latent import (
    LatentSpace,
    Passages,
    fit_latent_space,
    compute_idf,
    count_passage_frequencies,
    hashes_to_slots,
)
from ledgerlake.llm.rows import (
    join_findings,
    limit_arrow_batch_size,
    row_key,
    unique_column_name,
)
from ledgerlake.llm.words import TokenizedTexts, iter_text_chunks
from ledgerlake.sources.scratch import Scratch

LEAK_TYPE = (
    "struct<item_id:bigint,start:bigint,end:bigint,overlap:double,has_answer:boolean>"
)
_LEAK = pa.struct(
    {
        "item_id": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "overlap": pa.float64(),
        "has_answer": pa.bool_(),
    }
)
_PASSAGES_AT_ONCE = 2_048
_WINDOWS_AT_ONCE = 2_048
_ITEM_WORDS_AT_ONCE = 32


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for candidate retrieval and leak verification.

    ``overlap`` is the fraction of an item's words in its longest common subsequence with a document window.
    Stop words match in any sufficiently long window, so the matched words must also account for ``answer_overlap`` of
    the item's total IDF. If an item has no answer, its last ``closing_words`` words serve as the answer. Items shorter
    than ``min_item_words`` are skipped because their matches can't be distinguished from chance.

    A contiguous match of ``excerpt_words`` words is a leak regardless of the fraction of the item it covers; otherwise
    lengthy quotes from a long item could go undetected. That fraction is then reported as the overlap. To exclude
    common phrases, the IDF of the excerpt's distinct words must sum to at least ``excerpt_idf``, unless the excerpt
    has at least ``long_excerpt_words`` words.

    The latent space is fitted on the benchmark and every corpus passage. The benchmark is collected and sent to the
    executors in blocks of about ``block_chars`` characters. Each block requires its own latent space and corpus scan.
    """

    passage_words: int = 32
    rank: int = 128
    min_cosine: float = 0.5
    min_overlap: float = 0.6
    answer_overlap: float = 0.4
    closing_words: int = 3
    min_item_words: int = 6
    excerpt_words: int = 13
    block_chars: int = 250_000
    excerpt_idf: float = 13.0
    long_excerpt_words: int = 24


def find_leaks(
    docs_df: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    answer_col: str | None = None,
    leaks_col: str = "leaks",
) -> DataFrame:
    """Add or replace ``leaks_col`` with the benchmark items found in each document, sorted by ``item_id``.

    ``benchmark`` has an integer ``item_id``, a ``text`` and an optional ``answer_col``. Each leak has the ``item_id``,
    the ``start`` and ``end`` of its best match (code point offsets, end exclusive; ties go to the earliest), its
    ``overlap`` and ``has_answer``. Matching ignores case, punctuation and whitespace.

    Null and empty texts never match, in either input. Document IDs may be null or duplicated: each row gets the leaks
    of its own text. Benchmark items are deduplicated, and an item without an ID is reported with a null ``item_id``.
    """
    answer = F.col(answer_col) if answer_col else F.lit(None)
    items_df = benchmark.select(
        F.col("item_id").cast("long"), "text", answer.cast("string").alias("answer")
    ).distinct()
    total_chars = (
        items_df.agg(F.sum(F.length(F.concat_ws(" ", "text", "answer")) + 1)).first()[0]
        or 1
    )
    num_blocks = math.ceil(total_chars / config.block_chars)

    join_key = row_key(id_col, text_col)
    texts_df = limit_arrow_batch_size(docs_df).select(
        join_key.alias("key"), F.col(text_col).alias("text")
    )
    schema = texts_df.select("key", F.lit(None).cast(LEAK_TYPE).alias("leak")).schema
    frequencies = count_passage_frequencies(
        texts_df.select("text"), config.passage_words
    )
    scratch = Scratch(docs_df.sparkSession, "leaks")
    findings = []
    for block_index in range(num_blocks):
        block_df = items_df.filter(
            F.pmod(F.xxhash64(*items_df.columns), F.lit(num_blocks)) == block_index
        )
        block = _BenchmarkBlock(
            sorted(block_df.collect(), key=str), compute_idf(frequencies), config
        )
        # Give the corpus the same total weight as the benchmark so that it doesn't dominate the latent space.
        corpus_weight = len(block.passages.owners) / max(frequencies[0], 1)
        space = fit_latent_space(
            texts_df.select("text"),
            block.passages,
            frequencies,
            corpus_weight,
            config.rank,
        )
        findings.append(
            scratch.keep(
                texts_df.mapInArrow(partial(block.find_in, space=space), schema)
            )
        )
    findings = reduce(DataFrame.union, findings)
    leaks_df = findings.groupBy("key").agg(
        F.sort_array(F.collect_set("leak")).alias("leaks")
    )
    empty_leaks = F.array().cast(f"array<{LEAK_TYPE}>")
    return join_findings(
        docs_df,
        join_key,
        leaks_df,
        lambda row: {leaks_col: F.coalesce(row["leaks"], empty_leaks)},
        count=findings.count(),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    answer_col: str | None = None,
) -> DataFrame:
    """Drop documents in which ``find_leaks`` detects a leak and return the remaining rows unchanged."""
    leaks_col = unique_column_name(docs_df, "_leaks")
    annotated_df = find_leaks(
        docs_df, benchmark, config, id_col, text_col, answer_col, leaks_col
    )
    return annotated_df.filter(F.size(leaks_col) == 0).drop(leaks_col)


class _BenchmarkBlock:
    """A group of benchmark items searched for in a single corpus scan."""

    def __init__(self, items: list[Row], idf: np.ndarray, config: LeakSearchConfig):
        lengths = TokenizedTexts([item.text or "" for item in items]).counts
        items = [
            item
            for item, length in zip(items, lengths)
            if length >= max(config.min_item_words, 1)
        ]
        self.search = config
        self.ids = [item.item_id for item in items]
        self.words = TokenizedTexts([item.text for item in items])
        self.answers = TokenizedTexts([item.answer or "" for item in items])
        self.passages = Passages(self.words, config.passage_words)
        self.idf = idf[hashes_to_slots(self.words.hashes)]
        self.idf_shares = self.idf / self.words.total(self.idf)[self.words.owners]
        self.item_words = ItemVocabulary(self.words, self.idf_shares)

    def find_in(
        self, batches: Iterator[pa.RecordBatch], space: LatentSpace
    ) -> Iterator[pa.RecordBatch]:
        benchmark_vectors = space.embed(self.passages)
        lengths = self.words.counts + self.answers.counts
        indexes = (
            WordIndex(self.words, self.idf_shares, lengths, self.search.answer_overlap),
            NgramIndex(self.words, self.search.excerpt_words),
        )
        for batch in batches:
            best_leaks, row_offset = {}, 0
            for chunk in iter_text_chunks(batch["text"]):
                for text_index, item, leak in self._leaks(
                    TokenizedTexts(chunk), space, benchmark_vectors, indexes
                ):
                    match_key = row_offset + text_index, item
                    best_leaks[match_key] = min(
                        leak, best_leaks.get(match_key, leak), key=_leak_sort_key
                    )
                row_offset += len(chunk)
            row_indices = pa.array(
                [row_index for row_index, _ in best_leaks], pa.int64()
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_indices),
                    "leak": pa.array(best_leaks.values(), _LEAK),
                }
            )

    def _leaks(
        self,
        words: TokenizedTexts,
        space: LatentSpace,
        benchmark_vectors: np.ndarray,
        indexes: tuple,
    ) -> Iterator[tuple]:
        """Yield ``(text index, item index, leak)`` for each verified match.

        Index candidates are skipped if they fall within a latent-space candidate already verified for the same item.
        """
        verified = {}
        for item, start, stop in self._retrieve(
            Passages(words, self.search.passage_words), space, benchmark_vectors
        ):
            if leak := self._verify(item, words, start, stop):
                verified.setdefault((words.owners[start], item), []).append(
                    (start, stop)
                )
                yield words.owners[start], item, leak
        windows = np.vstack([index.windows(words) for index in indexes])
        for offset in range(0, len(windows), _WINDOWS_AT_ONCE):
            window_batch = windows[offset : offset + _WINDOWS_AT_ONCE]
            for item, start, stop in window_batch[
                self._could_leak(words, *window_batch.T)
            ]:
                if any(
                    lower <= start and stop <= upper
                    for lower, upper in verified.get((words.owners[start], item), ())
                ):
                    continue
                if leak := self._verify(item, words, start, stop):
                    yield words.owners[start], item, leak

    def _retrieve(
        self, passages: Passages, space: LatentSpace, benchmark_vectors: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the item index and the start and stop word offsets of each candidate window, with no top-k limit."""
        words = passages.words
        vectors = space.embed(passages)
        for offset in range(0, len(vectors), _PASSAGES_AT_ONCE):
            is_similar = (
                vectors[offset : offset + _PASSAGES_AT_ONCE] @ benchmark_vectors.T
                >= self.search.min_cosine
            )
            doc_hits, benchmark_hits = np.divmod(
                np.flatnonzero(is_similar), max(len(benchmark_vectors), 1)
            )
            items = self.passages.owners[benchmark_hits]
            text_indices = passages.owners[doc_hits + offset]
            # Adjacent passages share one window, padded by the item's length on both sides.
            padding = self.words.counts[items]
            text_starts = words.bounds[text_indices]
            text_stops = words.bounds[text_indices + 1]
            anchors = (
                text_starts + passages.starts[doc_hits + offset] // padding * padding
            )
            stops = np.minimum(
                anchors + 2 * padding + self.search.passage_words, text_stops
            )
            windows = deduplicate_windows(
                items, np.maximum(anchors - padding, text_starts), stops
            )
            yield from windows[self._could_leak(words, *windows.T)]

    def _could_leak(
        self,
        words: TokenizedTexts,
        items: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of windows with enough of their item's IDF or a long enough run of its words, in any order."""
        lengths = stops - starts
        vocab_size = max(self.item_words.count, 1)
        positions = np.arange(lengths.sum()) + np.repeat(
            stops - np.cumsum(lengths), lengths
        )
        hits, vocab_ids = self.item_words.find(
            np.repeat(items.astype(np.uint64), lengths), words.hashes.take(positions)
        )
        window_ids = np.repeat(np.arange(len(items)), lengths)
        pair_keys = np.sort(window_ids.take(hits) * vocab_size + vocab_ids)
        hit_windows, hit_words = np.divmod(
            pair_keys.compress(np.diff(pair_keys, prepend=-1) > 0), vocab_size
        )
        is_candidate = (
            np.bincount(hit_windows, self.item_words.shares[hit_words], len(items))
            >= self.search.answer_overlap - 1e-6
        )
        run_ends = hits[self.search.excerpt_words - 1 :]
        is_candidate[
            window_ids[
                run_ends[run_ends - hits[: len(run_ends)] < self.search.excerpt_words]
            ]
        ] = True
        return is_candidate

    def _verify(
        self, item: int, words: TokenizedTexts, start: int, stop: int
    ) -> dict | None:
        item_slice = slice(*self.words.bounds[item : item + 2])
        item_hashes = self.words.hashes[item_slice]
        window = words.hashes[start:stop]
        answer = self.answers.hashes[slice(*self.answers.bounds[item : item + 2])]
        has_answer = (
            answer if len(answer) else item_hashes[-self.search.closing_words :]
        ).tobytes() in window.tobytes()
        required_overlap = (
            self.search.answer_overlap if has_answer else self.search.min_overlap
        )
        num_matched = _lcs_length(item_hashes, window)
        if (
            num_matched / len(item_hashes) < required_overlap
            and num_matched < self.search.excerpt_words
        ):
            return None
        # A score's integer part is the number of matched words; its fractional part is half their share of the IDF.
        weights = 1 + self.idf_shares[item_slice] / 2
        score, end = _align(item_hashes, weights, window)
        overlap = math.floor(score) / len(item_hashes)
        idf_share = 2 * (score % 1)
        if overlap >= required_overlap and idf_share >= self.search.answer_overlap:
            _, length = _align(item_hashes[::-1], weights[::-1], window[:end][::-1])
        elif score < self.search.excerpt_words:
            return None
        else:
            length, end = _find_longest_excerpt(
                item_hashes, self.idf[item_slice], window, self.search
            )
            if not length:
                return None
            overlap = length / len(item_hashes)
        text_offset = words.char_bounds[words.owners[start]]
        return {
            "item_id": self.ids[item],
            "start": words.starts[start + end - length] - text_offset,
            "end": words.ends[start + end - 1] - text_offset,
            "overlap": overlap,
            "has_answer": has_answer,
        }


def _leak_sort_key(leak: dict) -> tuple:
    return -leak["overlap"], leak["start"], not leak["has_answer"]


def _lcs_length(item_hashes: np.ndarray, window: np.ndarray) -> int:
    """Return the longest common subsequence length, storing a row of the DP table as an integer bit vector.

    See Hyyrö, "Bit-Parallel LCS-length Computation Revisited" (2004).
    """
    masks = {}
    for position, word in enumerate(item_hashes.tolist()):
        masks[word] = masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(item_hashes)) - 1
    for mask in filter(None, map(masks.get, window.tolist())):
        row = (row + (row & mask) | row & ~mask) & full_mask
    return len(item_hashes) - row.bit_count()


def _find_longest_excerpt(
    item_hashes: np.ndarray,
    idf: np.ndarray,
    window: np.ndarray,
    config: LeakSearchConfig,
) -> tuple[int, int]:
    """Return the length and earliest end offset in ``window`` of the longest contiguous match that counts as a leak."""
    run_lengths, best_lengths = np.zeros((2, len(window) + 1), np.int64)
    for stop, word in enumerate(item_hashes, 1):
        run_lengths[1:] = (run_lengths[:-1] + 1) * (window == word)
        # Other runs ending at this word are suffixes of the longest, so their total IDF can't be higher.
        end = run_lengths.argmax()
        if (length := run_lengths[end]) >= config.excerpt_words:
            distinct_positions = (
                stop
                - length
                + np.unique(item_hashes[stop - length : stop], return_index=True)[1]
            )
            if (
                length >= config.long_excerpt_words
                or idf[distinct_positions].sum() >= config.excerpt_idf
            ):
                best_lengths[end] = max(best_lengths[end], length)
    return int(best_lengths.max()), int(best_lengths.argmax())


def _align(
    item_hashes: np.ndarray, weights: np.ndarray, window: np.ndarray
) -> tuple[float, int]:
    """Return the maximum weight of a common subsequence and the shortest ``window`` prefix length that achieves it."""
    remaining = iter(window.tolist())
    # Fast path: if all the item's words appear in order, their earliest positions give the best alignment.
    if all(word in remaining for word in item_hashes.tolist()):
        return float(np.cumsum(weights)[-1]), len(window) - len(list(remaining))
    scores = np.zeros(len(window) + 1)
    diagonal_scores = scores[:-1]
    current_scores = scores[1:]
    for offset in range(0, len(item_hashes), _ITEM_WORDS_AT_ONCE):
        batch_slice = slice(offset, offset + _ITEM_WORDS_AT_ONCE)
        is_equal = item_hashes[batch_slice, None] == window
        for row in (is_equal * weights[batch_slice, None])[is_equal.any(axis=1)]:
            row += diagonal_scores
            np.maximum.accumulate(
                np.maximum(row, current_scores, out=row), out=current_scores
            )
    return float(scores[-1]), int(np.argmax(scores > scores[-1] - 1e-9))
