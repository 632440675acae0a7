"""Queries that run each operator on a full table of a corpus directory, with production parameters.

A corpus directory contains the Parquet tables ``documents``, ``labels``, ``pages``, ``embeddings`` and ``benchmark``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import simhash
from ledgerlake.llm.additive import AdditiveModel
from ledgerlake.llm.credentials import CREDENTIAL_PATTERNS, find_credentials
from ledgerlake.llm.decontamination import find_leaks
from ledgerlake.llm.html_extraction import extract_main_text
from ledgerlake.llm.licenses import fit_license_model, scan_licenses
from ledgerlake.llm.line_dedup import drop_boilerplate_lines
from ledgerlake.llm.mixing import assign_cyclic_weights, plan_mix
from ledgerlake.llm.neighbours import find_nearest_neighbours
from ledgerlake.llm.quality import fit_quality_model, score_quality
from ledgerlake.llm.toxicity import fit_toxicity_model, score_toxicity
from ledgerlake.sources.files import escape_glob

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels are used for evaluation and never for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def train_quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    return fit_quality_model(
        read_table(spark, data_dir, "documents"), read_training_labels(spark, data_dir)
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding, searching the full table."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with per-kind counts and a digest of the strong matches."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("credentials", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_credentials(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_spans(pattern.name)
            for pattern in CREDENTIAL_PATTERNS
            if pattern.strong
        ),
        F.sha2(
            format_spans(F.filter("credentials", lambda span: span.strong)), 256
        ).alias("base_sha256"),
        format_spans(F.col("credentials")).alias("spans"),
    )


def boilerplate_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that repeat across documents from the same source."""
    docs = drop_boilerplate_lines(read_table(spark, data_dir, "documents"))
    return docs.select(
        "doc_id",
        "source",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "lines_dropped",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, read_training_labels(spark, data_dir))
    return _select_predictions(
        score_toxicity(docs, model, score_col="score"), MIN_TOXICITY
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to take from each document for a weighted mix the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), share=1.0, max_repeats=3
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the leaked items."""
    docs = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return docs.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.zeroifnull(F.array_max("leaks.overlap")).alias("overlap"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def license_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences and the number of unconfirmed notices that need review."""
    docs = read_table(spark, data_dir, "documents")
    return scan_licenses(docs, fit_license_model(docs)).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        F.size("license_notices").cast("long").alias("n_notices"),
        F.size(F.filter("license_notices", lambda notice: ~notice.confirmed))
        .cast("long")
        .alias("n_unconfirmed"),
        F.array_max("license_notices.chance").alias("chance"),
        F.array_max("license_notices.similarity").alias("similarity"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of high enough quality for training."""
    docs = read_table(spark, data_dir, "documents")
    return _select_predictions(
        score_quality(docs, train_quality_model(spark, data_dir), score_col="score"),
        MIN_QUALITY,
    )


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
