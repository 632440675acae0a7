"""Test credential spans against a brute-force reference implementation. All credentials here are synthetic."""

import hashlib
import random
import re

from ledgerlake.llm.credentials import find_credentials
from ledgerlake.llm.queries import credential_spans
from tests.llm.corpus import (
    make_documents,
    plan_uses_python,
    edge_case_documents,
    edge_case_rows,
)
from tests.support import sort_rows, collect_rows

ACCESS_ID = "AKIA" + "MADEUP0" * 2 + "00"
KEY = "MadeUp/Key+0" * 3 + "Made"
SECRET_ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def high_confidence_spans(text: str) -> list[str]:
    spans = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 12
    ]
    spans += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 16
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]


def detected_credentials(docs_df, **options) -> list[list[tuple]]:
    rows = find_credentials(docs_df, **options).orderBy("doc_id").collect()
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row.credentials]
        for row in rows
    ]


def test_high_confidence_spans_match_brute_force(spark, tmp_path):
    fragments = [
        "token",
        "PassWD",
        "api_key",
        "apikey",
        "ſecret",
        "=",
        "= ",
        ":",
        '"',
        "'",
        " ",
        "\n",
        "\n\n",
        "AKIA",
    ]
    fragments += [
        "0123456",
        "ABCDEFG",
        "abcdef",
        "\U0001f600",
        "é",
        "-",
        "secret=",
        "user=",
    ]
    rng = random.Random(1)
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(400)),
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = credential_spans(spark, str(tmp_path))
    assert not plan_uses_python(result_df)
    for text, (_, *counts, digest, spans) in zip(
        texts, collect_rows(result_df), strict=True
    ):
        expected = high_confidence_spans(text or "")
        assert counts == [
            sum(span.startswith(kind) for span in expected)
            for kind in ("assign", "access", "hex")
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [span for span in spans.split(",") if span in expected] == expected


def test_low_confidence_spans_require_nearby_complementary_match(spark):
    cases = {
        "password=hunter2": [],
        "user=ann host=db.example.test": [],
        KEY: [],
        "user=ann\npassword=hunter2": [
            ("user", "user=ann"),
            ("password", "password=hunter2"),
        ],
        "user=ann\n \npassword=hunter2": [],
        "[one]\nuser=ann\n[two]\npwd=hunter2": [],
        "user=ann password=${PASSWORD}": [],
        "user=ann"
        + " " * 292
        + "pwd=hunter2": [("user", "user=ann"), ("password", "pwd=hunter2")],
        "user=ann" + " " * 293 + "pwd=hunter2": [],
        f"\U0001f600 {ACCESS_ID} {KEY}": [("access", ACCESS_ID), ("key", KEY)],
        f"{ACCESS_ID}\n\n{KEY}": [("access", ACCESS_ID)],
        "see https://example.test/page": [],
        "db://ann:hunter2@db.example.test:5432/x": [
            ("endpoint", "db://ann:hunter2@db.example.test:5432"),
            ("url_login", "ann:hunter2"),
        ],
    }
    assert detected_credentials(make_documents(spark, list(cases))) == list(
        cases.values()
    )


def test_long_credential_list_is_not_truncated(spark):
    text = "\n".join(f"user=name{i} pwd=made{i}" for i in range(5000))
    (spans,) = detected_credentials(make_documents(spark, [text]))
    assert [span_text for _, span_text in spans] == text.split()


def test_handles_edge_case_rows(spark):
    text = "user=ann pwd=hunter2"
    docs_df = edge_case_documents(spark, text)
    result_df = find_credentials(docs_df)
    assert result_df.columns == [*docs_df.columns, "credentials"]
    expected = [
        (doc_id, 2 * (text in (doc_text or "")))
        for doc_id, doc_text, _ in edge_case_rows(text)
    ]
    assert collect_rows(
        result_df.selectExpr("doc_id", "size(credentials)")
    ) == sort_rows(expected)
    assert find_credentials(result_df.limit(0)).collect() == []
