"""Two class-conditional bigram models with interpolated Kneser-Ney smoothing and shared back-off counts.

Two independent models would differ mostly through sampling noise, since most n-grams are rare and each class observes
different ones. An n-gram is therefore *marked*, and keeps class-specific counts, only where the classes differ
significantly. For all other n-grams, both models discount and back off using the same pooled counts.

In any context, each model has some residual probability mass for the unmarked words, called ``rest``, and both
distribute it in the same proportions. These proportions cancel in a likelihood ratio, so although every bigram is
counted, only the marked ones need to be stored.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.bigrams import (
    BIGRAM_COLUMNS,
    CLASSES,
    count_bigrams,
    compute_bigram_stats,
)
from ledgerlake.llm.rows import with_join_hint
from ledgerlake.operators.joins import join_skewed
from ledgerlake.sources.scratch import Scratch

# Column suffixes for an n-gram's occurrence count, document frequency and distinct context count.
_COUNT_SUFFIXES = ("", "_texts", "_contexts")


class KneserNeyModels(NamedTuple):
    """Materialised model tables in back-off form. Each statistic has one column per class, such as ``toxic_chance``.

    ``words`` holds each marked ``word`` with its continuation probability (``chance``). ``bigrams`` holds the
    interpolated probability of each observed (``previous``, ``word``) pair where the pair or the word is marked.
    ``contexts`` holds every observed ``previous`` word with its ``backoff`` weight and residual mass (``rest``).
    Unseen contexts have a back-off weight of 1 and a residual mass of ``unseen_rest``.
    """

    words: DataFrame
    bigrams: DataFrame
    contexts: DataFrame
    unseen_rest: dict[str, float]


def fit_kneser_ney(
    texts: DataFrame, total_chars: int, discount: float, min_evidence: float
) -> KneserNeyModels:
    """Fit both models on all rows of ``label`` and ``text``. ``total_chars`` is the approximate total text length.

    ``min_evidence`` is the minimum G statistic required to mark an n-gram.
    """
    if not 0 < discount <= 1:
        raise ValueError("discount must be above 0 and at most 1")
    results = Scratch(texts.sparkSession, "language-models")
    with Scratch(texts.sparkSession, "bigrams") as scratch:
        counts = scratch.keep(count_bigrams(texts, total_chars))
        toxic_shares = counts.agg(_toxic_share(""), _toxic_share("_texts")).first()
        smoother = _Smoothing(*toxic_shares, discount, min_evidence)

        vocab, unseen_rest = smoother.continuations(
            scratch.keep(smoother.vocabulary(counts))
        )
        words = results.keep(vocab.filter("is_marked").drop("is_marked"))
        marked_words = with_join_hint(words.select("word"), words.count())
        # Compute document and context counts only for bigrams that already qualify on occurrence counts.
        candidates = scratch.keep(
            counts.filter(smoother.differs("")).join(marked_words, "word", "left_anti")
        )
        phrases = (
            compute_bigram_stats(texts, candidates)
            .filter(smoother.differs(*_COUNT_SUFFIXES))
            .select(*counts.columns)
        )
        marked = scratch.keep(
            counts.join(marked_words, "word", "left_semi")
            .unionByName(phrases)
            .join(vocab, "word")
        )

        contexts = results.keep(smoother.contexts(counts, marked, unseen_rest))
        return KneserNeyModels(
            words,
            results.keep(smoother.interpolate(marked, contexts)),
            contexts,
            unseen_rest,
        )


def _toxic_share(suffix: str) -> Column:
    ordinary, toxic = (F.zeroifnull(F.sum(label + suffix)) + 1 for label in CLASSES)
    return toxic / (ordinary + toxic)


class _Smoothing:
    """Kneser-Ney smoothing steps. Class-specific counts are discounted, then scaled up to match the pooled counts."""

    def __init__(
        self,
        toxic_share: float,
        toxic_text_share: float,
        discount: float,
        min_evidence: float,
    ):
        self._shares = dict(zip(CLASSES, (1 - toxic_share, toxic_share)))
        self._toxic_shares = dict(
            zip(_COUNT_SUFFIXES, (toxic_share, toxic_text_share, toxic_share))
        )
        self._discount = discount
        self._min_evidence = min_evidence

    def differs(self, *suffixes: str) -> Column:
        """Return whether the n-gram's rate is over four times as high in one class and passes each suffix's G-test.

        Context counts don't grow with repetition, which discounts near-duplicates and repeated phrases. Document
        counts don't grow with length, so a single long text can't mark words specific to its topic or language.
        """
        ordinary, toxic = (F.col(label) / self._shares[label] for label in CLASSES)
        g_stats = F.array(*map(self._evidence, suffixes))
        is_toxic = (toxic > 4 * ordinary) & (F.array_min(g_stats) >= self._min_evidence)
        return is_toxic | (ordinary > 4 * toxic) & (
            F.array_max(g_stats) <= -self._min_evidence
        )

    def vocabulary(self, counts: DataFrame) -> DataFrame:
        """Return each ``word`` with its ``is_marked`` flag and its raw and discounted continuation counts per class."""
        words = counts.groupBy("word").agg(
            F.count("*").alias("shared"),
            *(F.sum(name).alias(name) for name in counts.drop(*BIGRAM_COLUMNS).columns),
            *(
                F.count_if(F.col(label) > 0).alias(f"{label}_contexts")
                for label in CLASSES
            ),
        )
        columns = []
        for label, share in self._shares.items():
            count = F.when(F.col("is_marked"), F.col(f"{label}_contexts")).otherwise(
                F.col("shared")
            )
            scale = F.when(F.col("is_marked"), 1 / share).otherwise(1.0)
            columns += [
                (count * scale).alias(label),
                (self._discounted(count) * scale).alias(f"{label}_kept"),
            ]
        return words.withColumn("is_marked", self.differs(*_COUNT_SUFFIXES)).select(
            "word", "is_marked", *columns
        )

    def continuations(self, vocab: DataFrame) -> tuple[DataFrame, dict[str, float]]:
        """Return each word's continuation probability and the total mass of unmarked words per class.

        All out-of-vocabulary words count as one additional word.
        """
        sums = (
            F.expr(f"struct(sum({c}), sum({c}_kept), sum(if(is_marked, {c}_kept, 0)))")
            for c in CLASSES
        )
        vocab_size, num_marked, *class_sums = vocab.agg(
            F.count("*"), F.count_if("is_marked"), *sums
        ).first()
        prob_cols, residual_mass = [], {}
        for label, stats in zip(CLASSES, class_sums):
            total, discounted_total, discounted_marked = (
                stats if stats[0] else (1, 0, 0)
            )
            uniform_prob = (1 - discounted_total / total) / (vocab_size + 1)
            prob_cols.append(
                (F.col(f"{label}_kept") / total + uniform_prob).alias(f"{label}_chance")
            )
            residual_mass[label] = (
                1 - discounted_marked / total - num_marked * uniform_prob
            )
        return vocab.select("word", "is_marked", *prob_cols), residual_mass

    def contexts(
        self, counts: DataFrame, marked: DataFrame, unseen_rest: dict[str, float]
    ) -> DataFrame:
        """Compute ``total``, ``backoff`` and ``rest`` for each ``previous`` word.

        ``marked`` holds the bigrams that use class-specific counts.
        """
        pooled = F.col("ordinary") + F.col("toxic")
        pooled_totals = counts.groupBy("previous").agg(
            F.sum(pooled).alias("total"), F.sum(self._discounted(pooled)).alias("kept")
        )
        sums = {"own_total": pooled, "own_kept": self._discounted(pooled)}
        columns = []
        for label, share in self._shares.items():
            sums[label] = F.col(label) / share
            sums[f"{label}_kept"] = self._discounted(F.col(label)) / share
            sums[f"{label}_phrases"] = F.when(F.col("is_marked"), 0.0).otherwise(
                F.col(f"{label}_chance")
            )
            total = F.col("total") - F.col("own_total") + F.col(label)
            unmarked_mass = F.zeroifnull(
                F.try_divide(F.col("kept") - F.col("own_kept"), total)
            )
            backoff = (
                1 - unmarked_mass - F.zeroifnull(F.try_divide(f"{label}_kept", total))
            )
            rest = unmarked_mass + backoff * (
                unseen_rest[label] - F.col(f"{label}_phrases")
            )
            columns += [
                total.alias(f"{label}_total"),
                backoff.alias(f"{label}_backoff"),
                rest.alias(f"{label}_rest"),
            ]
        marked_totals = marked.groupBy("previous").agg(
            *(F.sum(value).alias(name) for name, value in sums.items())
        )
        return (
            pooled_totals.join(marked_totals, "previous", "left")
            .fillna(0)
            .select("previous", *columns)
        )

    def interpolate(self, marked: DataFrame, contexts: DataFrame) -> DataFrame:
        prob_cols = []
        for label, share in self._shares.items():
            prob = F.zeroifnull(
                F.try_divide(self._discounted(F.col(label)) / share, f"{label}_total")
            )
            prob_cols.append(
                (prob + F.col(f"{label}_backoff") * F.col(f"{label}_chance")).alias(
                    f"{label}_chance"
                )
            )
        return join_skewed(marked, contexts, ["previous"]).select(
            *BIGRAM_COLUMNS, *prob_cols
        )

    def _discounted(self, count: Column) -> Column:
        return F.greatest(count - self._discount, F.lit(0.0))

    def _evidence(self, suffix: str) -> Column:
        """Return the signed G statistic of the counts against the class proportions. Positive values indicate toxic."""
        ordinary, toxic = (F.col(label + suffix) for label in CLASSES)
        toxic_share = self._toxic_shares[suffix]
        terms = [
            F.when(
                count > 0, count * F.log(count / ((ordinary + toxic) * share))
            ).otherwise(0.0)
            for count, share in ((ordinary, 1 - toxic_share), (toxic, toxic_share))
        ]
        return (
            2
            * (terms[0] + terms[1])
            * F.signum(toxic - (ordinary + toxic) * toxic_share)
        )
