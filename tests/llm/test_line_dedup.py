"""Tests for boilerplate removal based on per-site line frequency."""

import random

import pytest

from ledgerlake.llm.line_dedup import drop_boilerplate_lines, extract_host
from ledgerlake.llm.queries import boilerplate_free_text
from ledgerlake.llm.sql import BOILERPLATE_FREE_TEXT
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents,
    plan_uses_python,
    edge_case_documents,
    edge_case_rows,
)
from tests.support import assert_same_rows, make_df, sort_rows, collect_rows, run_sql


def test_drops_lines_only_when_per_host_ratio_exceeds_threshold(spark):
    pages = [
        ("https://www.A.test/1", "Menu\none\n\n Menu \r\nHalf"),
        ("http://a.test:80/2", "Menu\ntwo\n\nHalf"),
        ("//ann@a.test", "Menu"),
        ("https://a.test?q", "Own\nOwn\nOwn\n\n"),
        ("https://b.test", "Menu"),
        ("not a url", "Menu"),
    ]
    docs = make_df(
        spark,
        "page_id long, url string, body string",
        [(n, *page) for n, page in enumerate(pages)],
    )
    clean_df = drop_boilerplate_lines(
        docs,
        extract_host("url"),
        max_ratio=0.5,
        min_pages=2,
        id_col="page_id",
        text_col="body",
    )
    assert not plan_uses_python(clean_df)
    assert [
        row[1:] for row in collect_rows(clean_df, "page_id", "body", "lines_dropped")
    ] == [
        ("one\n\nHalf", 2),
        ("two\n\nHalf", 1),
        ("", 1),
        ("Own\nOwn\nOwn\n\n", 0),
        ("Menu", 0),
        ("Menu", 0),
    ]


@pytest.mark.parametrize("copies_once, left", [(False, ""), (True, "Article")])
def test_duplicate_pages_are_optionally_counted_once(spark, copies_once, left):
    docs = make_documents(spark, ["Article\nMenu"] * 5 + ["a\nMenu", "b\nMenu"])
    clean_df = drop_boilerplate_lines(docs, copies_once=copies_once)
    assert [text for _, text in collect_rows(clean_df, "doc_id", "text")] == [
        left
    ] * 5 + ["a", "b"]


def test_query_matches_reference_sql(spark, sample_extracts, tmp_path):
    rng = random.Random(1)
    lines = ["", " ", "menu", " menu\t", "é\U0001f600", *map(str, range(150))]
    texts = [
        None,
        "",
        *("\n".join(rng.choices(lines, k=rng.randrange(9))) for _ in range(600)),
    ]
    rows = [
        (doc_id, text, rng.choice(["hot"] * 4 + ["b", None]))
        for doc_id, text in enumerate(texts)
    ]
    make_df(spark, DOCUMENT_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for data_dir in (str(tmp_path), sample_extracts):
        assert_same_rows(
            boilerplate_free_text(spark, data_dir),
            run_sql(BOILERPLATE_FREE_TEXT, data_dir),
        )


def test_handles_edge_case_rows(spark):
    docs = edge_case_documents(spark, "Menu")
    clean_df = drop_boilerplate_lines(docs)
    assert clean_df.columns == [*docs.columns, "lines_dropped"]
    expected = [
        (
            doc_id,
            text.removesuffix("Menu").removesuffix("\n") if text and source else text,
        )
        for doc_id, text, source in edge_case_rows("Menu")
    ]
    assert collect_rows(clean_df, "doc_id", "text") == sort_rows(expected)
    assert drop_boilerplate_lines(clean_df.limit(0)).collect() == []


def test_removes_all_boilerplate_from_very_long_page(spark):
    unique_lines = [str(i) for i in range(100_000)]
    clean_df = drop_boilerplate_lines(
        make_documents(spark, ["\nMenu\n".join(unique_lines), "Menu", "Menu"])
    )
    assert collect_rows(clean_df, "doc_id", "text", "lines_dropped")[0] == (
        0,
        "\n".join(unique_lines),
        len(unique_lines) - 1,
    )
