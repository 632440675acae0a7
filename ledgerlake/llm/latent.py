"""Latent semantic analysis of passages using TF-IDF and a distributed randomised SVD.

See Halko, Martinsson and Tropp, "Finding Structure with Randomness" (SIAM Review 2011). Passages form the rows of a
sparse matrix A that is never held on one machine. Each power iteration multiplies a thin basis B by AᵀA, and
a final pass computes the small Gram matrix (AB)ᵀAB. Each task processes its own partition, and Spark sums the
partial products. Only these sums, whose size depends on the vocabulary and rank, are collected to the driver.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlake.llm.words import TokenizedTexts, iter_text_chunks
from ledgerlake.sources.scratch import Scratch

# Number of hash slots used to count words. Slot 0 is reserved for padding.
SLOTS = 1 << 20
_OVERSAMPLING = 16
# Every task writes a full basis to the shuffle, so its input should be much larger than that.
_PASSAGES_PER_TASK = 2_000_000
# Small enough for the vectors to stay in the CPU cache while they are summed.
_ROWS_AT_ONCE = 2_048
# Each product updates most of a basis, so a batch should contain far more words than the vocabulary does.
_HALVES_AT_ONCE = 32_768


def hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return np.maximum(hashes.astype(np.int32) & (SLOTS - 1), 1)


class Passages:
    """Texts split into passages with 50% overlap, so any span of up to half a passage is fully contained in one.

    ``halves`` holds one padded row of slots per half-passage. Passage ``i`` belongs to text ``owners[i]``, starts at
    word offset ``starts[i]``, and consists of halves ``firsts[i]`` and ``seconds[i]``. The last row is all padding and
    serves as the second half for texts that have only one.
    """

    def __init__(self, words: TokenizedTexts, passage_words: int):
        stride = passage_words // 2
        half_counts = -(-words.counts // stride)
        offsets = np.cumsum(half_counts) - half_counts
        self.words = words
        self.halves = np.zeros((half_counts.sum() + 1, stride), np.int32)
        lengths = np.column_stack([words.counts, -words.counts % stride]).ravel()
        is_word = np.repeat(np.tile([True, False], len(words.counts)), lengths)
        self.halves[:-1].ravel()[is_word] = hashes_to_slots(words.hashes)
        self.owners, passage_idx = expand_ragged_indices(
            half_counts - (half_counts > 1)
        )
        self.starts = passage_idx * stride
        self.firsts = offsets[self.owners] + passage_idx
        self.seconds = np.where(half_counts[self.owners] > 1, self.firsts + 1, -1)

    def slots(self) -> np.ndarray:
        """Return one padded row of slots per passage."""
        pairs = self.halves.take(np.column_stack([self.firsts, self.seconds]), axis=0)
        return pairs.reshape(len(pairs), 2 * self.halves.shape[1])


def expand_ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return every index pair ``(i, j)`` with ``j < counts[i]``, in order, as two arrays."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - (np.cumsum(counts) - counts)[groups]


def read_passages(
    batches: Iterator[pa.RecordBatch], passage_words: int
) -> Iterator[Passages]:
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            yield Passages(TokenizedTexts(chunk), passage_words)


@dataclass(frozen=True)
class LatentSpace:
    """IDF-weighted term embeddings. ``terms`` maps a slot to a row of ``vectors``; row 0 is zero, for unknown words."""

    terms: np.ndarray
    vectors: np.ndarray

    def embed(self, passages: Passages) -> np.ndarray:
        """Return one unit vector per passage, or a zero vector if it has no known words.

        Each half is summed once and reused by both passages that contain it.
        """
        half_sums = _sum_rows(self.vectors, self.terms.take(passages.halves))
        embeddings = half_sums.take(passages.firsts, axis=0)
        embeddings += half_sums.take(passages.seconds, axis=0)
        embeddings /= np.maximum(
            np.sqrt(np.einsum("ij,ij->i", embeddings, embeddings)), 1e-30
        )[:, None]
        return embeddings


def count_passage_frequencies(texts: DataFrame, passage_words: int) -> np.ndarray:
    """Count the passages in the ``text`` column that contain each slot. Slot 0 holds the total passage count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        frequencies = np.zeros(SLOTS)
        for passages in read_passages(batches, passage_words):
            slots = np.sort(passages.slots(), axis=1)
            np.add.at(
                frequencies,
                slots.compress(
                    (~_is_consecutive_duplicate(slots) & (slots > 0)).ravel()
                ),
                1.0,
            )
            frequencies[0] += len(slots)
        return frequencies

    return sum_over_tasks(texts, count_partition, (SLOTS,))


def compute_idf(frequencies: np.ndarray) -> np.ndarray:
    """Return the smoothed IDF of each slot, with zero for the padding slot."""
    return np.append(0, np.log((frequencies[0] + 2) / (frequencies[1:] + 1))).astype(
        np.float32
    )


def fit_latent_space(
    texts: DataFrame,
    targets: Passages,
    frequencies: np.ndarray,
    text_weight: float,
    rank: int,
    common_terms: int = 8_192,
    passes: int = 2,
) -> LatentSpace:
    """Compute the top right singular vectors of the L2-normalised TF-IDF passages from ``targets`` and ``texts``.

    Passages from ``texts`` are weighted by ``text_weight`` relative to those in ``targets``. The vocabulary is every
    word in ``targets`` plus the ``common_terms`` most frequent words. Components stronger than one target passage
    are divided by their singular values (whitened) so that a language's function words don't dominate.

    The texts are tokenized only once: each pass reads the encoded matrix rows from shared scratch storage.
    """
    passage_words = targets.halves.shape[1] * 2
    idf = compute_idf(frequencies)
    common_slots = np.argsort(-frequencies, kind="stable")[
        : min(common_terms, np.count_nonzero(frequencies))
    ]
    vocab = np.unique(np.concatenate([[0], common_slots, targets.halves.ravel()]))
    terms = np.zeros(SLOTS, np.min_scalar_type(len(vocab)))
    terms[vocab] = np.arange(len(vocab))
    column_idf = idf[vocab, None]
    half_dtype = np.dtype((terms.dtype, (passage_words // 2,)))
    target_rows = _MatrixRows.of(targets, terms, idf)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for passages in read_passages(batches, passage_words):
            yield _MatrixRows.of(passages, terms, idf).packed()

    def multiply(
        matrix: DataFrame,
        basis: np.ndarray,
        add_product: Callable,
        shape: tuple[int, int],
    ) -> np.ndarray:
        weighted_basis = basis * column_idf

        def multiply_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            product = np.zeros(shape, np.float32)
            for parts in _batch_matrix_rows(_MatrixRows.unpacked(batches, half_dtype)):
                add_product(product, parts, weighted_basis)
            return product

        total = text_weight * sum_over_tasks(matrix, multiply_partition, shape)
        add_product(total, [target_rows], weighted_basis)
        return total

    width = min(rank + _OVERSAMPLING, len(vocab))
    basis = _orthonormalize(
        np.random.default_rng(0).standard_normal((len(vocab), width))
    )
    num_tasks = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(frequencies[0] / _PASSAGES_PER_TASK),
    )
    with Scratch(texts.sparkSession, "passages") as scratch:
        matrix = scratch.keep(texts.mapInArrow(encode, _MatrixRows.SCHEMA)).coalesce(
            num_tasks
        )
        for _ in range(passes):
            basis = _orthonormalize(
                multiply(matrix, basis, _add_gram_product, basis.shape) * column_idf
            )
        eigenvalues, eigenvectors = np.linalg.eigh(
            multiply(matrix, basis, _add_projected_gram, (width, width))
        )
    top_idx = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues.max())[-rank:]
    vectors = basis @ (
        eigenvectors[:, top_idx] / np.sqrt(np.maximum(eigenvalues[top_idx], 1))
    )
    return LatentSpace(terms, (vectors * column_idf).astype(np.float32))


def _orthonormalize(columns: np.ndarray) -> np.ndarray:
    return np.linalg.qr(columns.astype(np.float32)).Q


@dataclass(frozen=True)
class _MatrixRows:
    """A block of rows of A. Row ``i`` combines ``halves[i]`` and ``halves[i + 1]``, which hold column indices.

    ``scales`` holds each row's inverse squared norm, or zero where the halves don't form a passage, as in the last row.
    The rows omit the IDF weights, which the caller applies to the basis instead.
    """

    halves: np.ndarray
    scales: np.ndarray

    SCHEMA = "halves binary, scales binary"

    @classmethod
    def of(
        cls, passages: Passages, columns: np.ndarray, idf: np.ndarray
    ) -> "_MatrixRows":
        slots = np.sort(passages.slots(), axis=1)
        weights = idf.take(passages.halves)
        sq_sums = np.einsum("ij,ij->i", weights, weights)
        # A word occurring n times counts n² times in the squared norm: once per occurrence and twice per pair.
        repeats = np.flatnonzero(_is_consecutive_duplicate(slots))
        num_prior = (
            repeats
            - np.maximum.accumulate(repeats * (np.diff(repeats, prepend=-1) > 1))
            + 1
        )
        cross_terms = np.bincount(
            repeats // slots.shape[1],
            num_prior * idf.take(slots.take(repeats)) ** 2,
            len(slots),
        )
        scales = np.zeros(len(sq_sums), np.float32)
        scales[passages.firsts] = 1 / (
            sq_sums[passages.firsts] + sq_sums[passages.seconds] + 2 * cross_terms
        )
        pad_idx = passages.firsts[passages.seconds < 0] + 1
        return cls(
            np.insert(columns.take(passages.halves), pad_idx, 0, axis=0),
            np.insert(scales, pad_idx, 0),
        )

    def packed(self) -> pa.RecordBatch:
        return pa.record_batch(
            {name: [values.tobytes()] for name, values in vars(self).items()}
        )

    @classmethod
    def unpacked(
        cls, batches: Iterator[pa.RecordBatch], half_dtype: np.dtype
    ) -> Iterator["_MatrixRows"]:
        for batch in batches:
            for record in batch.to_pylist():
                yield cls(
                    *map(np.frombuffer, record.values(), (half_dtype, np.float32))
                )

    def project(self, basis: np.ndarray, scales: np.ndarray) -> np.ndarray:
        """Project the rows onto ``basis`` and multiply by ``scales``. The result has a zero row at each end."""
        half_sums = _sum_rows(basis, self.halves)
        projected = np.empty((len(half_sums) + 1, half_sums.shape[1]), half_sums.dtype)
        projected[0] = projected[-1] = 0
        np.add(half_sums[:-1], half_sums[1:], out=projected[1:-1])
        projected[1:] *= scales[:, None]
        return projected


def _batch_matrix_rows(parts: Iterator[_MatrixRows]) -> Iterator[list[_MatrixRows]]:
    """Group ``parts`` into batches of roughly ``_HALVES_AT_ONCE`` half-passages."""
    batch, batch_size = [], 0
    for rows in parts:
        batch.append(rows)
        batch_size += len(rows.halves)
        if batch_size >= _HALVES_AT_ONCE:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _add_gram_product(
    total: np.ndarray, parts: list[_MatrixRows], basis: np.ndarray
) -> None:
    """Add AᵀA times ``basis`` to ``total`` in place. The caller must still multiply its rows by the IDF."""
    halves = np.concatenate([rows.halves for rows in parts])
    half_vectors = np.empty((len(halves), basis.shape[1]), basis.dtype)
    for rows, chunk in zip(
        parts, np.split(half_vectors, np.cumsum([len(rows.halves) for rows in parts]))
    ):
        projected = rows.project(basis, rows.scales)
        np.add(projected[:-1], projected[1:], out=chunk)
    counts = np.bincount(halves.ravel())
    starts = np.cumsum(counts) - counts
    postings = np.argsort(halves, None, "stable")
    postings //= halves.shape[1]
    # Sum words with equal counts together, and very frequent words in batches. Column 0 is padding.
    order = np.argsort(counts[1:]) + 1
    unique_counts, group_starts = np.unique(counts[order], return_index=True)
    for count, chunk in zip(unique_counts, np.split(order, group_starts[1:])):
        for batch_start in range(0, count, _ROWS_AT_ONCE):
            offsets = np.arange(batch_start, min(batch_start + _ROWS_AT_ONCE, count))
            total[chunk] += _sum_rows(
                half_vectors, postings.take(starts[chunk, None] + offsets)
            )


def _add_projected_gram(
    total: np.ndarray, parts: list[_MatrixRows], basis: np.ndarray
) -> None:
    """Add (AB)ᵀAB to ``total``, where B is ``basis``. This avoids mapping passages back to their words."""
    projections = (rows.project(basis, np.sqrt(rows.scales)) for rows in parts)
    total += sum(projected.T @ projected for projected in projections)


def _is_consecutive_duplicate(slots: np.ndarray) -> np.ndarray:
    """Return a mask of the slots that equal the previous slot in the same row."""
    is_duplicate = slots == np.roll(slots, 1)
    is_duplicate[:, 0] = False
    return is_duplicate


def _sum_rows(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the ``values`` rows selected by each row of ``indices``. A dot product with ones is faster than ``sum``."""
    sums = np.empty((len(indices), values.shape[1]), values.dtype)
    ones = np.ones(indices.shape[1], values.dtype)
    batch_size = max(_ROWS_AT_ONCE // len(ones), 1)
    for start in range(0, len(indices), batch_size):
        rows = values.take(indices[start : start + batch_size].T, axis=0)
        ones.dot(
            rows.reshape(len(ones), -1), out=sums[start : start + batch_size].ravel()
        )
    return sums


def sum_over_tasks(
    rows: DataFrame,
    of_task: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``of_task`` to each partition and sum the resulting arrays.

    Each reducer receives a shard of every array and adds the shards incrementally.
    """
    num_shards = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = np.linspace(0, np.prod(shape), num_shards + 1).astype(int)
    schema = "part int, values binary"

    def to_batch(shard_ids: list[int], arrays: list[np.ndarray]) -> pa.RecordBatch:
        columns = [
            pa.array(shard_ids, pa.int32()),
            pa.array([values.tobytes() for values in arrays], pa.binary()),
        ]
        return pa.record_batch(columns, names=["part", "values"])

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield to_batch(
            list(range(num_shards)),
            np.split(of_task(batches).ravel().astype(np.float64), bounds[1:-1]),
        )

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for shard_id, values in zip(batch["part"].to_pylist(), batch["values"]):
                sums[shard_id] = sums.get(shard_id, 0) + np.frombuffer(values.as_py())
        yield to_batch(list(sums), list(sums.values()))

    summed = (
        rows.mapInArrow(scatter, schema)
        .repartition("part")
        .mapInArrow(reduce, schema)
        .toArrow()
        .sort_by("part")
    )
    arrays = [np.frombuffer(values) for values in summed["values"].to_pylist()]
    return np.concatenate(arrays).reshape(shape) if arrays else np.zeros(shape)
