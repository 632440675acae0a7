"""Count word bigrams by class over a corpus of any size.

Each task pre-aggregates its bigrams and shuffles them as arrays, one per cell of a square partitioning grid. The first
word of a bigram determines the row and the second the column. This reduces skew by spreading a frequent word across a
whole row or column, while per-word totals still draw on only that row or column.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.rows import with_join_hint
from ledgerlake.llm.words import TokenizedTexts, iter_text_chunks, pair_hash

CLASSES = ("ordinary", "toxic")
BIGRAM_COLUMNS = ["previous", "word"]

_ID_BITS = 31
_WORDS_PER_BATCH = 1 << 20
_CHARS_PER_CELL = 4_000_000
# Once the grid reaches this size, the cells grow instead and Spark's aggregation spills to disk as needed.
_MAX_GRID_SIDE = 256


def word_ids(tokens: TokenizedTexts) -> np.ndarray:
    """Return each word's hash as a positive 32-bit integer. Zero is reserved for the start of a text."""
    return np.maximum(tokens.hashes >> (64 - _ID_BITS), 1).astype(np.int32)


def bigram_ids(previous_ids: np.ndarray, current_ids: np.ndarray) -> np.ndarray:
    return previous_ids.astype(np.int64) << _ID_BITS | current_ids


def count_bigrams(texts_df: DataFrame, chars: int) -> DataFrame:
    """Count bigrams in rows of ``label`` and ``text``, returning ``previous``, ``word`` and a count per class.

    ``chars`` is the approximate total character count. Columns such as ``toxic_texts`` count only the first occurrence
    of ``word`` in each text, so summing them by word gives its document frequency.
    """
    side = min(math.isqrt(chars // _CHARS_PER_CELL) + 1, _MAX_GRID_SIDE)
    schema = "cell int, label int, previous array<int>, word array<int>, is_new array<boolean>, count array<int>"
    return (
        texts_df.mapInArrow(partial(_aggregate_grid_cells, side=side), schema)
        .repartition(side * side, "cell")
        .select(
            "cell", "label", F.inline(F.arrays_zip(*BIGRAM_COLUMNS, "is_new", "count"))
        )
        .groupBy("cell", *BIGRAM_COLUMNS)
        .agg(
            *_sums_by_class("count", ""),
            *_sums_by_class("if(is_new, count, 0)", "_texts"),
        )
        .drop("cell")
    )


def compute_bigram_stats(texts_df: DataFrame, bigrams_df: DataFrame) -> DataFrame:
    """Return per-class occurrence, document and context counts for each bigram in the materialized ``bigrams_df``.

    The context count is the number of distinct words that precede the bigram.
    """
    schema = "label int, earlier int, previous int, word int, is_new boolean"
    return (
        texts_df.mapInArrow(partial(_extract_trigrams, of_pair=True), schema)
        .join(
            with_join_hint(bigrams_df.select(*BIGRAM_COLUMNS), bigrams_df.count()),
            BIGRAM_COLUMNS,
            "left_semi",
        )
        .groupBy("label", "earlier", *BIGRAM_COLUMNS)
        .agg(F.count("*").alias("count"), F.count_if("is_new").alias("texts"))
        .groupBy(*BIGRAM_COLUMNS)
        .agg(
            *_sums_by_class("count", ""),
            *_sums_by_class("texts", "_texts"),
            *_sums_by_class("1", "_contexts"),
        )
    )


def _sums_by_class(sql_expr: str, suffix: str) -> list[Column]:
    return [
        F.expr(f"sum(if(label = {label}, {sql_expr}, 0)) AS {name}{suffix}")
        for label, name in enumerate(CLASSES)
    ]


def _extract_trigrams(
    batches: Iterator[pa.RecordBatch], of_pair: bool
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per word, including the two preceding words and the text's label.

    ``is_new`` flags the first occurrence in a text of the word, or of the bigram if ``of_pair`` is set.
    """
    for batch in batches:
        labels = batch["label"].to_numpy()
        for tokens in map(TokenizedTexts, iter_text_chunks(batch["text"])):
            chunk_labels, labels = np.split(labels, [len(tokens.counts)])
            current_ids = word_ids(tokens)
            previous_ids = tokens.before(current_ids)
            is_new = np.zeros(len(current_ids), bool)
            ngram_ids = (
                bigram_ids(previous_ids, current_ids) if of_pair else current_ids
            ).astype(np.uint64)
            is_new[
                np.unique(
                    pair_hash(tokens.owners.astype(np.uint64), ngram_ids),
                    return_index=True,
                )[1]
            ] = True
            columns = [
                chunk_labels[tokens.owners],
                tokens.before(previous_ids),
                previous_ids,
                current_ids,
                is_new,
            ]
            yield pa.record_batch(
                columns, names=["label", "earlier", *BIGRAM_COLUMNS, "is_new"]
            )


def _aggregate_grid_cells(
    batches: Iterator[pa.RecordBatch], side: int
) -> Iterator[pa.RecordBatch]:
    buffers = [[] for _ in CLASSES]
    sizes = [0 for _ in CLASSES]
    for trigrams in _extract_trigrams(batches, of_pair=False):
        labels, _, previous_ids, current_ids, is_new = map(np.asarray, trigrams.columns)
        keys = 2 * bigram_ids(previous_ids, current_ids) + is_new
        for label, buffer in enumerate(buffers):
            buffer.append(keys[labels == label])
            sizes[label] += len(buffer[-1])
            if sizes[label] >= _WORDS_PER_BATCH:
                yield _build_cell_batch(np.concatenate(buffer), label, side)
                buffers[label], sizes[label] = [], 0
    yield from (
        _build_cell_batch(np.concatenate(buffer), label, side)
        for label, buffer in enumerate(buffers)
        if sizes[label]
    )


def _build_cell_batch(keys: np.ndarray, label: int, side: int) -> pa.RecordBatch:
    keys, counts = np.unique(keys, return_counts=True)
    previous_ids, current_ids = (
        ids.astype(np.int32) for ids in np.divmod(keys // 2, 1 << _ID_BITS)
    )
    cell_ids = (previous_ids % side * side + current_ids % side).astype(np.uint16)
    order = np.argsort(cell_ids, kind="stable")
    cells, starts = np.unique(cell_ids[order], return_index=True)
    offsets = np.append(starts, len(order)).astype(np.int32)
    columns = {
        "previous": previous_ids,
        "word": current_ids,
        "is_new": keys % 2 == 1,
        "count": counts.astype(np.int32),
    }
    arrays = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"cell": cells.astype(np.int32), "label": np.full(len(cells), label, np.int32)}
        | arrays
    )
