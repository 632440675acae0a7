"""Score document quality with an additive model over structural text features.

The features don't depend on vocabulary, so one model works for every language. Its lookup tables are
interpretable: each shows how a value such as the fraction of symbols or repeated lines affects the odds.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.additive import AdditiveModel, fit_additive_model
from ledgerlake.llm.rows import (
    bounded_sample,
    limit_arrow_batch_size,
    join_labels,
    clean_labels,
)
from ledgerlake.llm.words import (
    DIGIT,
    LOWER,
    PUNCTUATION,
    SPACE,
    SYMBOL,
    UPPER,
    TokenizedTexts,
    iter_text_chunks,
    mix64,
    pair_hash,
)

# Terms in a fitted model reference features by their index in this tuple.
FEATURES = (
    "log_words",
    "mean_word_length",
    "short_words",
    "long_words",
    "capitalised_words",
    "capitals",
    "digits",
    "spaces",
    "punctuation",
    "symbols",
    "distinct_words",
    "commonest_word",
    "stuttered_words",
    "distinct_trigrams",
    "log_line_length",
    "distinct_lines",
    "punctuated_lines",
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 40_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> AdditiveModel:
    """Fit a quality model on a sample of at most ``max_rows`` labelled documents.

    Features are extracted on the executors, so no text is collected to the driver. Rows without an id or a label
    are ignored, and duplicates count once. If either class is missing, the model predicts the smoothed
    fraction of high-quality documents for every text, or 0.5 if there is no training data.
    """

    @F.arrow_udf("array<double>")
    def extract_features_udf(texts: pa.Array) -> pa.Array:
        return pa.array(list(extract_features(texts)), pa.list_(pa.float64()))

    labels = clean_labels(labels, id_col, label_col)
    texts = join_labels(
        docs,
        bounded_sample(labels, max_rows, labels.count()),
        max_rows,
        id_col,
        text_col,
    )
    examples = texts.select(
        extract_features_udf("text").alias("measures"), "label"
    ).distinct()
    # Limit again to enforce max_rows even if one id has many texts. Sorting makes the row order deterministic.
    sample = examples.orderBy(F.xxhash64("measures", "label")).limit(max_rows).toArrow()
    feature_matrix = (
        sample["measures"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(
        np.asfortranarray(feature_matrix), sample["label"].to_numpy()
    )


def score_quality(
    docs: DataFrame,
    model: AdditiveModel,
    text_col: str = "text",
    score_col: str = "quality",
) -> DataFrame:
    """Add or replace ``score_col`` with the probability that each row's full text is high quality.

    The score depends only on the text, so identical texts get the same score. Null is scored as empty text.
    No shuffle is required.
    """
    score_udf = F.arrow_udf(
        lambda texts: pa.array(model.chances(extract_features(texts))), "double"
    )
    return limit_arrow_batch_size(docs).withColumn(score_col, score_udf(text_col))


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Ratios with a zero denominator are 0."""
    blocks = [np.zeros((0, len(FEATURES)))]
    for chunk in iter_text_chunks(texts):
        words = TokenizedTexts(chunk)
        features = (
            _extract_character_features(words)
            | _extract_word_features(words)
            | _extract_line_features(chunk)
        )
        blocks.append(np.column_stack([features[name] for name in FEATURES]))
    return np.vstack(blocks)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _extract_character_features(words: TokenizedTexts) -> dict[str, np.ndarray]:
    char_classes = words.classes()
    text_lengths = np.diff(words.char_bounds)
    classes_by_text = np.split(char_classes, words.char_bounds[1:-1])
    counts = np.array(
        [
            np.bincount(text_classes, minlength=SYMBOL + 1)
            for text_classes in classes_by_text
        ]
    ).T
    return {
        "capitalised_words": _safe_ratio(
            words.total(char_classes[words.starts] == UPPER), words.counts
        ),
        "capitals": _safe_ratio(counts[UPPER], counts[UPPER] + counts[LOWER]),
        "digits": _safe_ratio(counts[DIGIT], text_lengths),
        "spaces": _safe_ratio(counts[SPACE], text_lengths),
        "punctuation": _safe_ratio(counts[PUNCTUATION], text_lengths),
        "symbols": _safe_ratio(counts[SYMBOL], text_lengths),
    }


def _extract_word_features(words: TokenizedTexts) -> dict[str, np.ndarray]:
    lengths = words.ends - words.starts
    prev_hashes = words.before(words.hashes)
    text_indices, frequencies = _count_hashes_per_text(words, words.hashes)
    max_frequencies = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_frequencies, text_indices, frequencies)
    trigram_text_indices, _ = _count_hashes_per_text(
        words,
        mix64(
            pair_hash(pair_hash(words.before(prev_hashes), prev_hashes), words.hashes)
        ),
    )
    totals = {
        "mean_word_length": words.total(lengths),
        "short_words": words.total(lengths <= 3),
        "long_words": words.total(lengths >= 15),
        "distinct_words": np.bincount(text_indices, minlength=len(words.counts)),
        "commonest_word": max_frequencies,
        "stuttered_words": words.total(words.hashes == prev_hashes),
        "distinct_trigrams": np.bincount(
            trigram_text_indices, minlength=len(words.counts)
        ),
    }
    return {"log_words": np.log1p(words.counts)} | {
        name: _safe_ratio(sums, words.counts) for name, sums in totals.items()
    }


def _count_hashes_per_text(
    words: TokenizedTexts, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count for each distinct (text, hash) pair."""
    text_index_bits = len(words.counts).bit_length()
    keys, counts = np.unique(
        hashes << text_index_bits | words.owners.astype(np.uint64), return_counts=True
    )
    return (keys % (1 << text_index_bits)).astype(np.intp), counts


def _extract_line_features(texts: list[str]) -> dict[str, np.ndarray]:
    line_stats = []
    for text in texts:
        lines = [line for line in map(str.strip, text.split("\n")) if line]
        num_punctuated = sum(line[-1] in '.!?"”。' for line in lines)
        line_stats.append(
            (len(lines), sum(map(len, lines)), len(set(lines)), num_punctuated)
        )
    lines, num_chars, num_distinct, num_punctuated = np.array(line_stats).T
    return {
        "log_line_length": np.log1p(_safe_ratio(num_chars, lines)),
        "distinct_lines": _safe_ratio(num_distinct, lines),
        "punctuated_lines": _safe_ratio(num_punctuated, lines),
    }
