"""Test vectorised word hashing against a reference regex tokenizer."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm.words import CHUNK_CHARS, TokenizedTexts, iter_text_chunks


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbéÉß7 .\n—\U0001f600", max_size=30), max_size=6))
def test_hashes_match_if_and_only_if_words_match(texts):
    words_per_text = [re.findall(r"\w+", text.lower()) for text in texts]
    expected_words = [word for words in words_per_text for word in words]
    tokenized = TokenizedTexts(texts)
    assert tokenized.counts.tolist() == list(map(len, words_per_text))
    assert tokenized.hashes.tolist() == [
        TokenizedTexts([word]).hashes[0] for word in expected_words
    ]
    assert len(set(tokenized.hashes)) == len(set(expected_words))
    assert [
        "\n".join(texts)[start:end].lower()
        for start, end in zip(tokenized.starts, tokenized.ends)
    ] == expected_words


def test_word_hashes_are_stable_across_chunks():
    assert (
        TokenizedTexts(["ab c " * CHUNK_CHARS]).hashes.tolist()
        == TokenizedTexts(["ab c"]).hashes.tolist() * CHUNK_CHARS
    )


def test_ideographs_are_separate_tokens():
    assert TokenizedTexts(["ab数据cd"]).counts.tolist() == [4]


def test_chunking_does_not_split_texts():
    texts = ["a", "b" * (2 * CHUNK_CHARS), None, "c"]
    assert list(iter_text_chunks(pa.array(texts))) == [texts[:2], ["", "c"]]
