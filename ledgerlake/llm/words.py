"""Tokenize batches of texts into word hashes within a task, without creating a Python object per word."""

import unicodedata
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

# Small enough for a chunk's working arrays to fit in the CPU cache.
CHUNK_CHARS = 1 << 17
# Code points at or above this value map to the last lookup table entry and are treated as symbols.
TABLE_SIZE = 0x20000
# Kana and CJK unified ideographs are written without spaces, so each character counts as a word.
UNSPACED_SCRIPT_RANGE = (0x3040, 0x9FFF)

LOWER, UPPER, DIGIT, SPACE, PUNCTUATION, SYMBOL = range(6)
# Punctuation used in ordinary prose. Other punctuation, such as # or *, is treated as a symbol.
PROSE_PUNCTUATION = ".,;:!?'\"()-¡¿«»–—‘’“”„…、。！，？"

_HASH_BASE = 0x9E3779B97F4A7C15
# Precomputed powers cover any chunk that does not contain a very long text.
_HASH_POWERS = np.cumprod(np.full(2 * CHUNK_CHARS, _HASH_BASE, np.uint64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the SplitMix64 finaliser, so that each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    return first * np.uint64(_HASH_BASE) + second


def iter_text_chunks(texts: pa.Array) -> Iterator[list[str]]:
    """Yield texts in order, in chunks of about ``CHUNK_CHARS``. Nulls become empty strings; texts are never split."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text.as_py() or "")
        size += len(chunk[-1]) + 1
        if size >= CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return UPPER if category == "Lu" else LOWER
    if category[0] == "N":
        return DIGIT
    if character.isspace():
        return SPACE
    return PUNCTUATION if character in PROSE_PUNCTUATION else SYMBOL


_CHAR_CLASSES = np.array(
    [_classify_character(chr(code)) for code in range(TABLE_SIZE)], np.uint8
)
# Maps letters and digits to their lowercase code point, and word separators to zero.
_LOWERCASE_CODE_POINTS = np.array(
    [ord(chr(code).lower()[0]) for code in range(TABLE_SIZE)], np.uint32
) * (_CHAR_CLASSES <= DIGIT)


class TokenizedTexts:
    """A batch of texts tokenized into words, which are case-insensitive runs of letters and digits.

    The texts are concatenated in ``codes``, each terminated by a newline. Text ``i`` spans the characters
    ``char_bounds[i]:char_bounds[i + 1]`` and the words ``bounds[i]:bounds[i + 1]``. For each word, ``hashes``
    holds its hash, ``starts`` and ``ends`` its offsets in ``codes``, and ``owners`` the index of its text.
    """

    def __init__(self, texts: Sequence[str]):
        self.codes = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le", "replace"), np.uint32
        )
        self.char_bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
        lowercased = _LOWERCASE_CODE_POINTS.take(self.codes, mode="clip")
        self._inside = lowercased != 0
        is_joinable = self._inside & (
            (lowercased < UNSPACED_SCRIPT_RANGE[0])
            | (lowercased > UNSPACED_SCRIPT_RANGE[1])
        )
        self._continues = np.concatenate(
            [[False], is_joinable[1:] & is_joinable[:-1], [False]]
        )
        self.starts = np.flatnonzero(self._inside & ~self._continues[:-1])
        self.bounds = np.searchsorted(self.starts, self.char_bounds)
        self.counts = np.diff(self.bounds)
        self.hashes = hash_segments(lowercased, self.starts)

    @cached_property
    def ends(self) -> np.ndarray:
        return np.flatnonzero(self._inside & ~self._continues[1:]) + 1

    @cached_property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def classes(self) -> np.ndarray:
        """Return the class (``LOWER``, ``UPPER``, etc.) of each character."""
        return _CHAR_CLASSES.take(self.codes, mode="clip")

    def before(self, values: np.ndarray) -> np.ndarray:
        """Lag the per-word ``values`` by one, filling with zero at the start of each text."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1][self.counts > 0]] = 0
        return shifted

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.bincount(self.owners, values, len(self.counts))


def hash_segments(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each segment between consecutive ``starts``. Trailing zeros do not affect it."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    size = len(values)
    powers = (
        _HASH_POWERS[:size]
        if size <= len(_HASH_POWERS)
        else np.cumprod(np.full(size, _HASH_BASE, np.uint64))
    )
    prefix_sums = values * powers
    np.cumsum(prefix_sums, out=prefix_sums)
    segment_sums = prefix_sums.take(np.append(starts[1:], size) - 1) - prefix_sums.take(
        starts - 1
    ) * (starts > 0)
    # Make hashes position-independent: scale every segment to the same power, then cancel it with its modular inverse.
    inverse_power = np.uint64(pow(_HASH_BASE, -size, 1 << 64))
    return mix64(segment_sums * powers.take(size - 1 - starts) * inverse_power)


def find_sorted_indices(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted ``keys``, or ``len(keys)`` if it is not found."""
    if not len(keys):
        return np.zeros(len(values), np.intp)
    unique_values, inverse = np.unique(values, return_inverse=True)
    positions = np.searchsorted(keys, unique_values)
    return np.where(
        keys.take(positions, mode="clip") == unique_values, positions, len(keys)
    )[inverse]
