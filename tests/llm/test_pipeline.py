"""Tests for the classifier queries and the end-to-end pipeline on sample and synthetic documents."""

import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlake.llm import queries
from ledgerlake.sources.scratch import Scratch
from tests.llm.corpus import edge_case_documents, generate_text
from tests.support import data_folder, make_df, collect_rows

CLASSIFIERS = [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")]
ITEM = generate_text(9000, 30)
ARTICLE = generate_text(9001, 1500)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus to Parquet and return its directory.

    In ID order: 200 clean documents with a boilerplate line, 60 low-quality documents,
    40 exact duplicates, one near-duplicate and one document containing a benchmark item.
    """
    texts = [f"{generate_text(seed)}\nHome and away." for seed in range(200)]
    texts += [generate_text(seed).replace(" ", "$$$ ") for seed in range(200, 260)]
    texts += [*[ARTICLE] * 40, f"{ARTICLE} more", f"{generate_text(301)} {ITEM}"]
    rows = [
        (doc_id, text, "en", f"source{doc_id % 2}", len(text))
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id < 200), 0) for doc_id in range(260)]
    tables = {
        "documents": make_df(
            spark,
            "doc_id long, text string, lang string, source string, n_chars long",
            rows,
        ),
        "labels": make_df(spark, "doc_id long, quality int, toxic int", labels),
        "benchmark": make_df(spark, "item_id long, text string", [(1, ITEM)]),
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.mark.parametrize("query, label", CLASSIFIERS)
def test_held_out_accuracy_on_sample_corpus(spark, query, label):
    data_dir = data_folder("sf0.1")
    labels = dict(
        collect_rows(queries.read_table(spark, data_dir, "labels"), "doc_id", label)
    )
    result = query(spark, data_dir)
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"
    )
    rows = collect_rows(result)
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _, _ in rows
    )
    for value in (0, 1):
        is_correct = [
            predicted == value
            for doc_id, held_out, _, predicted in rows
            if held_out and labels.get(doc_id) == value
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct)


def test_held_out_labels_are_excluded_from_training(spark, corpus):
    training_ids = collect_rows(queries.read_training_labels(spark, corpus), "doc_id")
    assert training_ids == [
        (doc_id,) for doc_id in range(260) if zlib.crc32(str(doc_id).encode()) % 5
    ]


def test_each_stage_takes_effect_and_run_pipeline_chains_them(spark, corpus):
    docs = queries.read_table(spark, corpus, "documents")
    scratch = Scratch(spark, "test")
    stage_outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.dtypes == input_dtypes
        stage_outputs[name] = docs = scratch.keep(stage(spark, docs, corpus))

    ids_by_stage = {
        name: [doc_id for (doc_id,) in collect_rows(df, "doc_id")]
        for name, df in stage_outputs.items()
    }
    assert (
        ids_by_stage["quality"]
        == ids_by_stage["line_dedup"]
        == [*range(200), *range(260, 302)]
    )
    assert collect_rows(
        stage_outputs["line_dedup"].filter("doc_id = 7"), "text", "n_chars"
    ) == [(generate_text(7), len(generate_text(7)))]
    assert ids_by_stage["near_dedup"] == [*range(200), 260, 301]
    assert ids_by_stage["decontamination"] == [*range(200), 260]
    word_counts = dict(
        collect_rows(docs.groupBy("source").agg(F.sum(F.size(F.split("text", " ")))))
    )
    assert word_counts["source0"] / word_counts["source1"] == pytest.approx(
        5 / 2, rel=0.03
    )
    assert collect_rows(corpus_pipeline.run_pipeline(spark, corpus)) == collect_rows(
        docs
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.PIPELINE_STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(spark, corpus, name, stage):
    docs = edge_case_documents(spark, generate_text(1)).withColumns(
        {"n_chars": F.lit(None).cast("long"), "_quality": F.lit("mine")}
    )
    output_df = stage(spark, docs, corpus)
    assert output_df.drop("copy_no").dtypes == docs.dtypes
    assert set(collect_rows(output_df, "_quality", "key")) == {("mine", "mine")}
    assert stage(spark, docs.limit(0), corpus).collect() == []
