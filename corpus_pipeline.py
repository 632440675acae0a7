"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Each stage consumes the output of the previous one. ``sf_dir`` is the corpus directory, which also holds the
labels and the benchmark. Every stage preserves its input columns, and the last adds one. Handling of nulls and
duplicate rows is documented on each operator.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.decontamination import drop_contaminated
from ledgerlake.llm.line_dedup import drop_boilerplate_lines
from ledgerlake.llm.mixing import assign_cyclic_weights, mix_sources
from ledgerlake.llm.quality import score_quality
from ledgerlake.llm.queries import (
    MIN_QUALITY,
    SOURCE_WEIGHTS,
    train_quality_model,
    read_table,
)
from ledgerlake.llm.rows import unique_column_name
from ledgerlake.llm.simhash import drop_near_duplicates
from ledgerlake.session import get_session
from ledgerlake.sources.scratch import Scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality model trained on the corpus labels. Null text is scored as an empty string."""
    score_col = unique_column_name(docs, "_quality")
    scored = score_quality(
        docs, train_quality_model(spark, sf_dir), score_col=score_col
    )
    return scored.filter(F.col(score_col) >= MIN_QUALITY).drop(score_col)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a source and drop documents left blank. Null and empty texts pass through.

    Duplicate documents count as one page here, so that the next stage can keep one of them with its text.
    """
    count_col = unique_column_name(docs, "_lines_dropped")
    cleaned = drop_boilerplate_lines(docs, copies_once=True, count_col=count_col)
    changed = F.col(count_col) > 0
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn(
            "n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
        )
    return cleaned.filter(~changed | F.col("text").rlike(r"\S")).drop(count_col)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Texts with no words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or paraphrased. Null and empty texts pass through."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the words; ``copy_no`` numbers the copies.

    Documents with a null source are grouped as the last source.
    """
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), share=1.0, max_repeats=3
    )


PIPELINE_STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", cut_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mix.

    Each stage is checkpointed to shared storage as Parquet, so losing an executor never recomputes an earlier stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch = Scratch(spark, "corpus")
    for _, stage in PIPELINE_STAGES:
        docs = scratch.keep_only(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus folder into a training mix."
    )
    parser.add_argument(
        "corpus", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder to write the mix to as Parquet")
    arguments = parser.parse_args()
    run_pipeline(get_session(), arguments.corpus).write.parquet(arguments.output)
