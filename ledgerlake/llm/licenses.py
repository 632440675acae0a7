"""Detect licence notices with a trained paragraph classifier and confirm them against templates.

A multinomial logistic regression over word unigrams and bigrams assigns each paragraph a probability for each
licence family and for ``unknown``. It is fitted with MLlib on a bounded number of rows. The corpus scan uses
only built-in Spark expressions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.expressions import bind, literal, literal_table
from ledgerlake.llm.license_templates import STOP_WORDS, HARD_NEGATIVES, TEMPLATES
from ledgerlake.llm.rows import (
    join_findings,
    bounded_sample,
    row_key,
    deterministic_uniform,
)
from ledgerlake.sources.scratch import Scratch

UNKNOWN = "unknown"
# The model is broadcast, so template sets with more distinct n-grams than this are rejected.
MAX_FEATURES = 100_000
NOTICES_TYPE = "array<struct<paragraph:int,family:string,chance:double,similarity:double,confirmed:boolean>>"

# A paragraph ends at a blank line or at a newline that follows a sentence end. Other newlines are line wraps.
_PARAGRAPH_END_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*+\n))\s*+"
_NUMBER_TOKEN = "0"


@dataclass(frozen=True)
class LicenseModel:
    """Fitted licence classifier. ``classes[0]`` is ``unknown``; features index the n-gram hashes in ``grams``.

    ``weights`` has one row per feature. Each row, like ``intercepts``, holds one calibrated value per class.
    ``templates`` holds a (class index, feature indices) pair for each template.
    """

    classes: list[str]
    grams: list[int]
    weights: list[list[float]]
    intercepts: list[float]
    templates: list[tuple[int, list[int]]]


def fit_license_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_background: int = 4_000,
    num_variants: int = 40,
    text_col: str = "text",
) -> LicenseModel:
    """Fit the licence classifier on each template plus ``num_variants`` copies with random word dropout.

    The ``unknown`` class is trained on hard negatives and at most ``max_background`` paragraphs from ``docs``,
    excluding paragraphs that resemble a template. ``docs`` may be empty. A quarter of the rows is held out to
    calibrate the temperature and the ``unknown`` offset.
    """
    spark = docs.sparkSession
    classes = [UNKNOWN, *templates]
    texts = [
        (label, text)
        for label, group in enumerate([HARD_NEGATIVES, *templates.values()])
        for text in group
    ]
    labelled_texts = literal_table(spark, texts, "label int, text string")
    ngram_rows = labelled_texts.select(
        "label", _hash_informative_ngrams(_tokenize(F.col("text"))).alias("grams")
    ).collect()
    vocabulary = sorted({ngram for row in ngram_rows for ngram in row.grams})
    if len(vocabulary) > MAX_FEATURES:
        raise ValueError(
            f"the templates have {len(vocabulary)} n-grams, and at most {MAX_FEATURES} are supported"
        )
    feature_index = {ngram: index for index, ngram in enumerate(vocabulary)}
    template_features = [
        (row.label, [feature_index[ngram] for ngram in row.grams])
        for row in ngram_rows
        if row.label
    ]

    examples = _augment_with_word_dropout(labelled_texts, num_variants).unionByName(
        _sample_background(
            docs,
            text_col,
            max_background,
            [row.grams for row in ngram_rows if row.label],
        )
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(map(str, vocabulary)), "grams", "features", binary=True
    )
    with Scratch(spark, "licenses") as scratch:
        examples = scratch.keep(
            examples.withColumn("grams", F.col("grams").cast("array<string>"))
        )
        # The training set is small and bounded, so use one sorted partition to make the fit deterministic.
        examples = vectorizer.transform(
            examples.coalesce(1).sortWithinPartitions("draw", "grams")
        )
        estimator = LogisticRegression(
            family="multinomial", regParam=1e-3, standardization=False, maxIter=40
        )
        model = estimator.fit(examples.filter("draw >= 0.25"))
        scale, offset = _calibrate(model.transform(examples.filter("draw < 0.25")))
    intercepts = (model.interceptVector.toArray() * scale).tolist()
    intercepts[0] += offset
    return LicenseModel(
        classes,
        vocabulary,
        (model.coefficientMatrix.toArray().T * scale).tolist(),
        intercepts,
        template_features,
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_similarity: float = 0.7,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``license_notices`` and ``licenses`` to every row of ``docs``, replacing columns with those names.

    A notice is a paragraph whose probability of being a licence exceeds 0.5. It holds the zero-based ``paragraph``
    index, the most likely ``family`` (the first on a tie), that family's probability in ``chance``, and
    ``similarity``: the highest fraction of a template's n-grams found in the paragraph, across the family's
    templates. A notice is ``confirmed`` when its similarity is at least ``min_similarity``. ``licenses`` lists
    the distinct confirmed families in sorted order. Unconfirmed notices are retained for review.

    A paragraph may declare several licences, so n-grams not covered by a confirmed family's templates are
    classified again. This repeats for as long as it produces confirmed notices.

    Both arrays are empty for null or empty text. Ids may be null or duplicated: each row gets the notices for its
    own text. Only feature indices are shuffled, and only for paragraphs with at least one feature.
    """
    spark = docs.sparkSession
    key = row_key(id_col, text_col)
    features = literal_table(
        spark,
        list(zip(model.grams, range(len(model.grams)), model.weights)),
        "gram long, feature int, w array<double>",
    )
    paragraphs = (
        docs.select(
            key.alias("key"),
            F.posexplode(F.split(text_col, _PARAGRAPH_END_PATTERN)).alias(
                "paragraph", "text"
            ),
        )
        .select(
            "key",
            "paragraph",
            F.explode(_hash_ngrams(_tokenize(F.col("text")))).alias("gram"),
        )
        .join(F.broadcast(features.select("gram", "feature")), "gram")
        .groupBy("key", "paragraph")
        .agg(F.sort_array(F.collect_set("feature")).alias("features"))
    )
    scratch = Scratch(spark, "notices")
    passes = [
        scratch.keep(
            _classify_paragraphs(
                paragraphs.selectExpr("*", "features AS open"),
                features,
                model,
                min_similarity,
            )
        )
    ]
    while not (
        remaining := passes[-1].filter("notice.confirmed AND size(open) > 0")
    ).isEmpty():
        passes.append(
            scratch.keep(
                _classify_paragraphs(remaining, features, model, min_similarity).filter(
                    "notice.confirmed"
                )
            )
        )
    doc_notices = (
        reduce(DataFrame.union, passes)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("notice")).alias("notices"))
    )

    def build_columns(row: Column) -> dict[str, Column]:
        notices = F.coalesce(row["notices"], F.array().cast(NOTICES_TYPE))
        confirmed = F.filter(notices, lambda notice: notice["confirmed"])
        return {
            "license_notices": notices,
            "licenses": F.sort_array(F.array_distinct(confirmed["family"])),
        }

    return join_findings(docs, key, doc_notices, build_columns)


def _classify_paragraphs(
    paragraphs: DataFrame,
    features: DataFrame,
    model: LicenseModel,
    min_similarity: float,
) -> DataFrame:
    """Classify paragraphs on their unmatched (``open``) features.

    Return each detected ``notice`` with the features still unmatched by its family's templates.
    """
    families = [
        (
            label,
            name,
            [template for class_id, template in model.templates if class_id == label],
        )
        for label, name in enumerate(model.classes)
    ]
    families = literal_table(
        features.sparkSession,
        families,
        "label int, family string, templates array<array<int>>",
    )
    is_unmatched = F.array_contains("open", F.col("feature"))
    logits = (
        F.sum(F.when(F.col("is_open"), F.col("w")[label])) + intercept
        for label, intercept in enumerate(model.intercepts)
    )
    family_probs = F.slice("chances", 2, len(model.classes))
    overlap_ratios = F.transform(
        "templates",
        lambda template: F.try_divide(
            F.size(F.array_intersect(template, "features")), F.size(template)
        ),
    )
    similarity = F.zeroifnull(F.array_max(overlap_ratios))
    family_features = F.flatten("templates")
    is_confirmed = (similarity >= min_similarity) & F.arrays_overlap(
        "open", family_features
    )
    notice = F.struct(
        "paragraph",
        "family",
        "chance",
        similarity.alias("similarity"),
        is_confirmed.alias("confirmed"),
    )
    return (
        paragraphs.withColumn("feature", F.explode("features"))
        .select("key", "paragraph", "feature", is_unmatched.alias("is_open"))
        .join(F.broadcast(features.select("feature", "w")), "feature")
        .groupBy("key", "paragraph")
        .agg(
            F.collect_list("feature").alias("features"),
            F.expr("collect_list(feature) FILTER (WHERE is_open) AS open"),
            _softmax(F.array(*logits)).alias("chances"),
        )
        .filter(F.col("chances")[0] < 0.5)
        .withColumn("chance", F.array_max(family_probs))
        .withColumn("label", F.array_position(family_probs, F.col("chance")))
        .join(F.broadcast(families), "label")
        .select(
            "key",
            "paragraph",
            "features",
            F.array_except("open", family_features).alias("open"),
            notice.alias("notice"),
        )
    )


def _tokenize(text: Column) -> Column:
    """Split text into lowercase words. All numbers (e.g. 2.0) map to one token, as a family has many versions."""
    normalised = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(
        F.regexp_replace(normalised, "[0-9][0-9.]*", f" {_NUMBER_TOKEN} "),
        F.lit(r"[\p{L}0]+"),
        0,
    )


def _drop_first(values: Column) -> Column:
    return F.slice(values, 2, F.size(values))


def _hash_ngrams(words: Column) -> Column:
    """Hash all unigrams and bigrams. ``xxhash64`` skips nulls, so the last word's unigram hash appears twice."""
    return bind(
        words,
        lambda tokens: F.concat(
            F.transform(tokens, lambda word: F.xxhash64(word)), _hash_bigrams(tokens)
        ),
    )


def _hash_bigrams(words: Column) -> Column:
    return F.zip_with(
        words, _drop_first(words), lambda first, second: F.xxhash64(first, second)
    )


def _hash_informative_ngrams(words: Column) -> Column:
    """Return the distinct ``_hash_ngrams`` values, excluding n-grams of only stop words and numbers."""
    is_informative = F.transform(
        words, lambda word: ~word.isin(_NUMBER_TOKEN, *STOP_WORDS)
    )
    flags = F.concat(
        is_informative,
        F.zip_with(
            is_informative,
            _drop_first(is_informative),
            lambda first, second: first | second,
        ),
    )
    return F.array_distinct(
        F.array_compact(
            F.zip_with(
                flags, _hash_ngrams(words), lambda flag, ngram: F.when(flag, ngram)
            )
        )
    )


def _augment_with_word_dropout(
    labelled_texts: DataFrame, num_variants: int
) -> DataFrame:
    """Add variants that drop each word with probability 1/8. Original texts always go to the training split."""
    is_original = F.col("variant") == 0
    words = F.filter(
        _tokenize(F.col("text")),
        lambda _, index: is_original
        | (deterministic_uniform("text", "variant", index) >= 1 / 8),
    )
    return labelled_texts.withColumn(
        "variant", F.explode(F.sequence(F.lit(0), F.lit(num_variants)))
    ).select(
        "label",
        _hash_ngrams(words).alias("grams"),
        F.when(is_original, 1.0)
        .otherwise(deterministic_uniform("text", "variant"))
        .alias("draw"),
    )


def _sample_background(
    docs: DataFrame, text_col: str, max_rows: int, template_ngrams: list[list[int]]
) -> DataFrame:
    texts = docs.select(F.col(text_col).alias("text")).filter(
        deterministic_uniform("text") < max_rows / 4 / max(docs.count(), 1)
    )
    paragraphs = texts.select(
        F.explode(F.split("text", _PARAGRAPH_END_PATTERN)).alias("text")
    )
    templates = literal(template_ngrams, "array<array<long>>")
    resembles_template = F.exists(
        templates,
        lambda template: 2 * F.size(F.array_intersect(template, "grams"))
        >= F.size(template),
    )
    ngrams = F.array_intersect(
        _hash_ngrams(_tokenize(F.col("text"))), F.flatten(templates)
    )
    return (
        bounded_sample(paragraphs, max_rows, max_rows)
        .select(
            F.explode(F.array(ngrams)).alias("grams"),
            deterministic_uniform("text", F.lit("fold")).alias("draw"),
        )
        .filter(~resembles_template)
        .withColumn("label", F.lit(0))
    )


def _softmax(logits: Column) -> Column:
    def normalise(exp_logits: Column) -> Column:
        total = F.aggregate(exp_logits, F.lit(0.0), lambda acc, x: acc + x)
        return bind(
            total, lambda divisor: F.transform(exp_logits, lambda x: x / divisor)
        )

    def exponentiate(values: Column) -> Column:
        return bind(
            F.array_max(values),
            lambda max_logit: F.transform(values, lambda x: F.exp(x - max_logit)),
        )

    return bind(bind(logits, exponentiate), normalise)


def _calibrate(holdout: DataFrame) -> tuple[float, float]:
    """Grid-search the logit scale and the ``unknown`` logit offset that minimise log loss."""
    grid = [
        list(point)
        for point in product(
            (0.5, 0.75, 1.0, 1.25, 1.5, 2.0), (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)
        )
    ]
    scale = F.col("point")[0]
    offset = F.col("point")[1]
    adjusted_logits = F.transform(
        "raw",
        lambda logit, label: logit * scale + F.when(label == 0, offset).otherwise(0.0),
    )
    best = (
        holdout.select("label", vector_to_array("rawPrediction").alias("raw"))
        .withColumn("point", F.explode(literal(grid, "array<array<double>>")))
        .groupBy("point")
        .agg(
            F.sum(-F.log(_softmax(adjusted_logits)[F.col("label")] + 1e-12)).alias(
                "loss"
            )
        )
        .orderBy("loss", "point")
        .first()
    )
    return tuple(best.point) if best else (1.0, 0.0)
