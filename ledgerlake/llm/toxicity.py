"""Toxicity classification using two class-conditional Kneser-Ney language models.

A text is toxic if its per-word likelihood is higher under the toxic model than under the ordinary one. The models
are trained on all labelled texts and stored as tables, so they scale with the corpus. Scoring broadcasts small models
to the executors. For larger ones it broadcasts only the most frequent entries and joins the remaining words to the
tables. Both strategies produce the same scores.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.bigrams import BIGRAM_COLUMNS, bigram_ids, word_ids
from ledgerlake.llm.kneser_ney import KneserNeyModels, fit_kneser_ney
from ledgerlake.llm.logistic import fit_platt
from ledgerlake.llm.rows import (
    join_findings,
    with_join_hint,
    limit_arrow_batch_size,
    join_labels,
    row_key,
    clean_labels,
)
from ledgerlake.llm.words import TokenizedTexts, iter_text_chunks, find_sorted_indices
from ledgerlake.operators.joins import join_skewed
from ledgerlake.sources.scratch import Scratch

# Each model row takes 12 bytes on an executor.
MAX_BROADCAST_ROWS = 4_000_000
# Hash slots for flagging discriminative words and bigrams. A collision only sends an extra word to the join.
_FLAG_SLOTS = 4_000_037
# Log ratios are compressed beyond this many nats per word, so that very short toxic texts don't dominate the scale.
_RATIO_SCALE = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """Both language models and the Platt scaling parameters that map their compressed log ratio to log-odds."""

    estimates: KneserNeyModels
    slope: float
    intercept: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_calibration_rows: int = 2_000,
    discount: float = 0.75,
    min_evidence: float = 10.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit both smoothed language models in Spark, using all labelled texts without truncation.

    20% of each class, up to ``max_calibration_rows``, is held out for probability calibration; the rest is used for
    training. ``min_evidence`` is the minimum G statistic for an n-gram to count as discriminating between the classes.

    Rows missing an id, label or text are ignored, and texts are deduplicated within each class. If a class is
    missing, every text is scored with the smoothed fraction of toxic labels, which is 0.5 when there are no labels.
    """
    with Scratch(docs.sparkSession, "toxicity") as scratch:
        labels = scratch.keep(clean_labels(labels, id_col, label_col))
        label_counts = np.array(labels.agg(*_class_sizes()).first())
        texts = join_labels(docs, labels, int(label_counts.sum()), id_col, text_col)
        texts = scratch.keep(
            _deduplicate_texts(
                texts.select("label", "text").where("text != ''"), scratch
            )
        )
        total_chars, *class_sizes = texts.agg(F.sum("chars"), *_class_sizes()).first()
        is_calibration = _is_calibration_row(
            texts, [min((size + 3) // 5, max_calibration_rows) for size in class_sizes]
        )
        estimates = fit_kneser_ney(
            texts.where(~is_calibration).select("label", "text"),
            total_chars or 0,
            discount,
            min_evidence,
        )
        calibration_data = compute_log_ratios(
            texts.where(is_calibration), estimates, id_col="digest"
        ).where("log_ratio IS NOT NULL")
        calibration_data = (
            calibration_data.select(
                _compress_ratio("log_ratio").alias("ratio"), "label"
            )
            .toArrow()
            .sort_by("ratio")
        )
    return ToxicityModel(
        estimates,
        *map(
            float,
            fit_platt(
                *(column.to_numpy() for column in calibration_data.columns),
                label_counts,
            ),
        ),
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    score_col: str = "toxicity",
) -> DataFrame:
    """Add or replace ``score_col`` with the probability that each row's full text is toxic.

    Scores depend only on the text, so identical texts score the same. Texts that are null or have no words score 0.
    """
    log_odds = model.slope * _compress_ratio(score_col) + model.intercept
    scored = compute_log_ratios(docs, model.estimates, id_col, text_col, score_col)
    return scored.withColumn(score_col, F.zeroifnull(1 / (1 + F.exp(-log_odds))))


def compute_log_ratios(
    docs: DataFrame,
    estimates: KneserNeyModels,
    id_col: str = "doc_id",
    text_col: str = "text",
    ratio_col: str = "log_ratio",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add each row's per-word log-likelihood ratio (toxic minus ordinary), or null if its text has no words.

    Models of up to ``max_broadcast_rows`` need no shuffle. For larger ones, only words that are discriminative or
    follow a rare word are shuffled. The id, which may be null or duplicated, spreads identical texts across partitions.
    """

    def compute_log_ratio(metric: str) -> Column:
        return F.log(F.col(f"toxic_{metric}") / F.col(f"ordinary_{metric}")).cast(
            "float"
        )

    context_cols = (
        "previous",
        compute_log_ratio("backoff").alias("of_backoff"),
        compute_log_ratio("rest").alias("of_rest"),
    )
    tables = (
        estimates.words.select("word", compute_log_ratio("chance").alias("of_word")),
        estimates.bigrams.select(
            *BIGRAM_COLUMNS, compute_log_ratio("chance").alias("of_bigram")
        ),
        estimates.contexts.select(*context_cols),
    )
    unseen_ratio = math.log(
        estimates.unseen_rest["toxic"] / estimates.unseen_rest["ordinary"]
    )
    docs = limit_arrow_batch_size(docs)
    row_counts = [table.count() for table in tables]
    if sum(row_counts) <= max_broadcast_rows:
        return docs.withColumn(
            ratio_col, _mean_ratio_by_lookup(F.col(text_col), *tables, unseen_ratio)
        )
    key = row_key(id_col, text_col)
    lookup = _CommonBigramLookup(
        *tables[:2],
        _select_frequent_contexts(estimates.contexts, max_broadcast_rows).select(
            *context_cols
        ),
    )
    partial_sums = lookup.sum_up(
        docs.select(key.alias("key"), F.col(text_col).alias("text"))
    )
    means = _mean_ratio_by_join(
        partial_sums,
        *(
            with_join_hint(*table_and_count, max_broadcast_rows // 4)
            for table_and_count in zip(tables, row_counts)
        ),
        unseen_ratio,
    )
    return join_findings(docs, key, means, lambda row: {ratio_col: row["mean"]})


def _mean_ratio_by_lookup(
    text: Column,
    words: DataFrame,
    bigrams: DataFrame,
    contexts: DataFrame,
    unseen_ratio: float,
) -> Column:
    word_keys, word_ratios = _to_sorted_arrays(words, ["word"], np.nan)
    *bigram_word_ids, bigram_ratios = _to_sorted_arrays(bigrams, BIGRAM_COLUMNS, np.nan)
    context_keys, backoff_ratios, residual_ratios = _to_sorted_arrays(
        contexts, ["previous"], 0, unseen_ratio
    )
    bigram_keys = bigram_ids(*bigram_word_ids)

    @F.arrow_udf("double")
    def compute_mean_ratios(texts: pa.Array) -> pa.Array:
        means = [np.zeros(0)]
        for chunk in map(TokenizedTexts, iter_text_chunks(texts)):
            current_ids = word_ids(chunk)
            previous_ids = chunk.before(current_ids)
            context_idx = find_sorted_indices(context_keys, previous_ids)
            ratios = bigram_ratios[
                find_sorted_indices(bigram_keys, bigram_ids(previous_ids, current_ids))
            ]
            for fallback in (
                backoff_ratios[context_idx]
                + word_ratios[find_sorted_indices(word_keys, current_ids)],
                residual_ratios[context_idx],
            ):
                ratios = np.where(np.isnan(ratios), fallback, ratios)
            means.append(
                chunk.total(ratios) / np.where(chunk.counts, chunk.counts, np.nan)
            )
        return pa.array(np.concatenate(means), from_pandas=True)

    return compute_mean_ratios(text)


def _to_sorted_arrays(
    df: DataFrame, keys: list[str], *defaults: float
) -> list[np.ndarray]:
    """Collect the columns as arrays sorted by ``keys``, appending a default to each value array for lookup misses."""
    table = df.toArrow().sort_by([(key, "ascending") for key in keys])
    values = zip(table.drop_columns(keys).columns, defaults, strict=True)
    return [table[key].to_numpy() for key in keys] + [
        np.append(column, np.float32(default)) for column, default in values
    ]


def _select_frequent_contexts(contexts: DataFrame, max_rows: int) -> DataFrame:
    """Select up to ``max_rows`` of the most frequent contexts, using a histogram to find the cutoff without a sort."""
    count_bucket = F.floor(8 * F.log1p(F.col("ordinary_total") + F.col("toxic_total")))
    histogram = sorted(contexts.groupBy(count_bucket).count().collect(), reverse=True)
    buckets = [row[0] for row in histogram]
    cumulative_sizes = accumulate(row[1] for row in histogram)
    return contexts.where(
        count_bucket
        > next(
            (
                bucket
                for bucket, size in zip(buckets, cumulative_sizes)
                if size > max_rows
            ),
            -1,
        )
    )


class _CommonBigramLookup:
    """A size-bounded subset of large models for map-side scoring of non-discriminative words after a frequent word.

    These account for most words, and their ratio depends only on the previous word. Because the lookup covers all
    frequent words, few hot keys reach the join.
    """

    def __init__(
        self, words: DataFrame, bigrams: DataFrame, common_contexts: DataFrame
    ):
        self._contexts, self._of_rest = _to_sorted_arrays(
            common_contexts.drop("of_backoff"), ["previous"], np.nan
        )
        self._marked_words = _build_flag_table(words, F.col("word"))
        self._marked_pairs = _build_flag_table(
            bigrams.join(words, "word", "left_anti"), F.expr("3L * previous + word")
        )

    def sum_up(self, texts: DataFrame) -> DataFrame:
        """Materialise each text's ``key``, word count (``words``), partial sum (``total``) and unresolved bigrams."""
        placeholder_cols = (
            f"CAST(NULL AS array<int>) AS {name}" for name in BIGRAM_COLUMNS
        )
        schema = texts.selectExpr(
            "key", "0L AS words", "0D AS total", *placeholder_cols
        ).schema
        return Scratch(texts.sparkSession, "ratios").keep(
            texts.mapInArrow(self._sum_batches, schema)
        )

    def _sum_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for chunk in map(TokenizedTexts, iter_text_chunks(batch["text"])):
                yield pa.record_batch(
                    {"key": batch["key"].slice(offset, len(chunk.counts))}
                    | self._sum_chunk(chunk)
                )
                offset += len(chunk.counts)

    def _sum_chunk(self, chunk: TokenizedTexts) -> dict:
        current_ids = word_ids(chunk)
        previous_ids = chunk.before(current_ids)
        ratios = self._of_rest[find_sorted_indices(self._contexts, previous_ids)]
        needs_join = np.isnan(ratios) | self._marked_words[current_ids % _FLAG_SLOTS]
        needs_join |= self._marked_pairs[
            (3 * previous_ids.astype(np.int64) + current_ids) % _FLAG_SLOTS
        ]
        offsets = np.append(0, np.cumsum(needs_join))[chunk.bounds].astype(np.int32)
        unresolved_bigrams = {
            name: pa.ListArray.from_arrays(offsets, ids[needs_join])
            for name, ids in zip(BIGRAM_COLUMNS, (previous_ids, current_ids))
        }
        return {
            "words": chunk.counts,
            "total": chunk.total(np.where(needs_join, 0, ratios)).astype(float),
        } | unresolved_bigrams


def _build_flag_table(df: DataFrame, hash_code: Column) -> np.ndarray:
    flags = np.zeros(_FLAG_SLOTS, bool)
    flags[df.select(hash_code % _FLAG_SLOTS).distinct().toArrow()[0].to_numpy()] = True
    return flags


def _mean_ratio_by_join(
    partial_sums: DataFrame,
    words: DataFrame,
    bigrams: DataFrame,
    contexts: DataFrame,
    unseen_ratio: float,
) -> DataFrame:
    """Compute the ``mean`` ratio per ``key``. Duplicate rows repeat all their words, so they don't affect the mean."""
    unresolved_bigrams = partial_sums.select(
        "key", F.inline(F.arrays_zip(*BIGRAM_COLUMNS))
    )
    for table, join_keys in (
        (words, ["word"]),
        (bigrams, BIGRAM_COLUMNS),
        (contexts, ["previous"]),
    ):
        unresolved_bigrams = join_skewed(unresolved_bigrams, table, join_keys, "left")
    ratio = F.coalesce(
        "of_bigram",
        F.zeroifnull("of_backoff") + F.col("of_word"),
        "of_rest",
        F.lit(unseen_ratio),
    )
    contributions = partial_sums.select("key", "words", "total").union(
        unresolved_bigrams.select("key", F.lit(0), ratio)
    )
    return contributions.groupBy("key").agg(
        F.try_divide(F.sum("total"), F.sum("words")).alias("mean")
    )


def _compress_ratio(ratio_col: str) -> Column:
    return F.asinh(F.col(ratio_col) / _RATIO_SCALE)


def _class_sizes() -> list[Column]:
    return [F.count_if(F.col("label") == label) for label in (0, 1)]


def _deduplicate_texts(texts: DataFrame, scratch: Scratch) -> DataFrame:
    """Deduplicate texts within each class and add ``digest`` and ``chars`` columns.

    Otherwise the words of a heavily duplicated text would appear discriminative for its class. Duplicates are
    detected by digest, so only those texts are shuffled.
    """
    texts = texts.withColumns({"digest": F.xxhash64("text"), "chars": F.length("text")})
    duplicate_digests = scratch.keep(
        texts.groupBy("digest").count().where("count > 1").select("digest")
    )
    duplicate_digests = with_join_hint(duplicate_digests, duplicate_digests.count())
    return texts.join(duplicate_digests, "digest", "left_anti").union(
        texts.join(duplicate_digests, "digest", "left_semi").distinct()
    )


def _is_calibration_row(texts: DataFrame, sample_sizes: list[int]) -> Column:
    """Return a predicate that selects the ``sample_sizes[label]`` texts with the smallest digests in each class."""
    is_selected = F.lit(False)
    for label, size in enumerate(sample_sizes):
        if size:
            in_class = F.col("label") == label
            max_digest = (
                texts.where(in_class)
                .select("digest")
                .orderBy("digest")
                .limit(size)
                .agg(F.max("digest"))
                .first()[0]
            )
            is_selected |= in_class & (F.col("digest") <= max_digest)
    return is_selected
