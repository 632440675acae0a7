"""Exact indexes over benchmark items. An item's candidate windows are independent of the other items."""

import numpy as np

from ledgerlake.llm.latent import SLOTS, hashes_to_slots, expand_ragged_indices
from ledgerlake.llm.words import TokenizedTexts, pair_hash


class WordIndex:
    """Inverted index that finds every window where the ``weights`` of an item's words sum to at least ``min_weight``.

    For an item whose entry in ``lengths`` is L, windows have size 2L and stride L/2, so any match of up to 1.5L words
    is fully contained in one. The item's most common words, up to half of ``min_weight``, are assumed present rather
    than looked up. Like hash collisions, this can add false positives but never false negatives.
    """

    def __init__(
        self,
        items: TokenizedTexts,
        weights: np.ndarray,
        lengths: np.ndarray,
        min_weight: float,
    ):
        order = np.lexsort((weights, items.owners))
        cum_weights = np.append(0, np.cumsum(weights[order]))
        is_common = (
            cum_weights[1:] - cum_weights[items.bounds[items.owners]] < min_weight / 2
        )
        self._needed = min_weight - items.total(weights[order] * is_common) - 1e-6
        self._strides = (-(-lengths // 2)).astype(np.int32)
        rare_idx = order[~is_common]
        rare_idx = rare_idx[np.argsort(hashes_to_slots(items.hashes[rare_idx]))]
        self._items = items.owners[rare_idx]
        self._shares = weights[rare_idx]
        self._counts = np.bincount(
            hashes_to_slots(items.hashes[rare_idx]), minlength=SLOTS
        ).astype(np.int32)
        self._firsts = np.cumsum(self._counts, dtype=np.int32) - self._counts
        self._is_used = self._counts > 0

    def windows(self, words: TokenizedTexts) -> np.ndarray:
        """Return one (item, start, stop) row per candidate window."""
        slots = hashes_to_slots(words.hashes)
        size = max(len(words.hashes), 1)
        bits = len(self._items).bit_length()
        matched = np.flatnonzero(self._is_used.take(slots))
        hits, offsets = expand_ragged_indices(self._counts.take(slots[matched]))
        postings = self._firsts.take(slots[matched])[hits] + offsets
        items = self._items[postings]
        text_offsets = (matched - words.bounds[words.owners[matched]]).astype(np.int32)
        # A cell is a quarter of a window, keyed by item and start position. Each item word counts once per cell.
        cells = items * size + matched[hits] - text_offsets[hits] % self._strides[items]
        keys = np.sort(cells << bits | postings)
        keys = keys[np.diff(keys, prepend=-1) > 0]
        cell_starts = np.flatnonzero(np.diff(keys >> bits, prepend=-1) > 0)
        totals = np.append(0, np.cumsum(self._shares[keys & (1 << bits) - 1]))[
            np.append(cell_starts, len(keys))
        ]
        cells = keys[cell_starts] >> bits
        items = cells // size
        limits = cells + 4 * self._strides[items]
        ends = np.arange(1, len(cells) + 1)
        for step in (1, 2, 3):
            ends[:-step] += cells[step:] < limits[:-step]
        # A qualifying cell may be the first with a rare word in any of the four windows that contain it.
        items, positions = np.divmod(
            np.repeat(cells[totals[ends] - totals[:-1] >= self._needed[items]], 4), size
        )
        strides = self._strides[items]
        text_ids = words.owners[positions]
        starts = np.maximum(
            positions - np.arange(len(positions)) % 4 * strides, words.bounds[text_ids]
        )
        stops = np.minimum(starts + 4 * strides, words.bounds[text_ids + 1])
        return np.column_stack([items, starts, stops])[
            np.unique(items * size + starts, return_index=True)[1]
        ]


class NgramIndex:
    """Finds a candidate window around every run of at least ``ngram_size`` words shared by a text and an item."""

    def __init__(self, items: TokenizedTexts, ngram_size: int):
        positions, hashes = _hash_ngrams(items, ngram_size)
        pairs = np.unique(
            np.column_stack([hashes, items.owners[positions].astype(np.uint64)]), axis=0
        )
        self._hashes = pairs[:, 0].copy()
        self._items = pairs[:, 1].astype(np.int64)
        self._length = ngram_size
        self._reach = items.counts
        self._is_used = np.bincount(hashes_to_slots(hashes), minlength=SLOTS) > 0

    def windows(self, words: TokenizedTexts) -> np.ndarray:
        """Return one (item, start, stop) row per window. Windows span twice the item length to fit the whole match."""
        positions, hashes = _hash_ngrams(words, self._length)
        candidates = np.flatnonzero(self._is_used.take(hashes_to_slots(hashes)))
        lower, upper = (
            np.searchsorted(self._hashes, hashes[candidates], side)
            for side in ("left", "right")
        )
        hits, offsets = expand_ragged_indices(upper - lower)
        items = self._items[lower[hits] + offsets]
        positions = positions[candidates[hits]]
        item_lengths = self._reach[items]
        text_ids = words.owners[positions]
        starts = positions - (positions - words.bounds[text_ids]) % item_lengths
        stops = np.minimum(starts + 2 * item_lengths, words.bounds[text_ids + 1])
        return deduplicate_windows(items, starts, stops)


class ItemVocabulary:
    """Maps each distinct (item, word) pair to an ID below ``count``. ``shares`` holds its weight within the item."""

    def __init__(self, items: TokenizedTexts, weights: np.ndarray):
        keys, inverse = np.unique(
            pair_hash(items.owners.astype(np.uint64), items.hashes), return_inverse=True
        )
        self.count = len(keys)
        self.shares = np.bincount(inverse, weights)
        # Keys are uniformly distributed, so bucketing by their high bits finds a key within a probe or two.
        bits = len(keys).bit_length() + 4
        self._keys = np.append(keys, np.uint64(2**64 - 1))
        self._shift = np.uint64(64 - bits)
        bucket_sizes = np.bincount(
            (keys >> self._shift).view(np.int64), minlength=1 << bits
        )
        self._is_used = bucket_sizes > 0
        self._firsts = (np.cumsum(bucket_sizes) - bucket_sizes).astype(np.int32)

    def find(
        self, items: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and IDs of the (item, word) pairs found. ``items`` must be unsigned integers."""
        query_keys = pair_hash(items, hashes)
        buckets = (query_keys >> self._shift).view(np.int64)
        positions = np.flatnonzero(self._is_used.take(buckets))
        query_keys = query_keys.take(positions)
        word_ids = self._firsts.take(buckets.take(positions))
        pending = np.flatnonzero(self._keys.take(word_ids) < query_keys)
        while len(pending):
            word_ids[pending] += 1
            pending = pending[self._keys.take(word_ids[pending]) < query_keys[pending]]
        matched = np.flatnonzero(
            (self._keys.take(word_ids) == query_keys) & (word_ids < self.count)
        )
        return positions.take(matched), word_ids.take(matched)


def deduplicate_windows(
    items: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the distinct (item, start, stop) rows in sorted order."""
    windows = np.column_stack([items, starts, stops])[
        np.lexsort((stops, starts, items))
    ]
    return windows[np.diff(windows, axis=0, prepend=-1).any(axis=1)]


def _hash_ngrams(
    words: TokenizedTexts, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of every n-gram that lies within a single text."""
    hashes, span = words.hashes, 1
    # Combining two hashes up to doubles the span. The first is bit-mixed to keep the result sensitive to word order.
    while span < ngram_size:
        step = min(span, ngram_size - span)
        hashes = pair_hash(hashes[:-step] ^ (hashes[:-step] >> 32), hashes[step:])
        span = span + step
    positions = np.flatnonzero(
        words.owners[: len(hashes)] == words.owners[ngram_size - 1 :]
    )
    return positions, hashes.take(positions)
