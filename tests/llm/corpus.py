"""Small test corpora. All texts, labels and credentials in this directory are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Names that the operators use for temporary columns.
CONFLICTING_COLUMN_NAMES = "key _key _KEY_ _found _found_key _place id digest lines site root label kind grams rows".split()


def generate_text(seed: int, num_words: int = 120, vocabulary: int = 3000) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution, as in natural language."""
    rng = random.Random(seed)
    words = [make_word(int(vocabulary ** rng.random())) for _ in range(num_words)]
    return " ".join(word + "." * (i % 11 == 10) for i, word in enumerate(words))


def make_word(word_id: int) -> str:
    return "".join(
        ("ka", "lo", "mi", "nu", "ro", "si", "tu", "vo", "wi", "zu")[int(digit)]
        for digit in str(word_id)
    )


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0 and a single source."""
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, "site") for doc_id, text in enumerate(texts)],
    )


def edge_case_rows(text: str) -> list[tuple]:
    """Return rows covering null and empty values, duplicate rows, null and duplicate IDs, and a very long text."""
    return [
        (1, None, "site"),
        (2, "", None),
        (3, " \n\t", "site"),
        (4, text, "site"),
        (4, text, "site"),
        (4, generate_text(44), "site"),
        (None, text, None),
        (None, None, None),
        (5, generate_text(55, 150_000) + ".\n" + text, "site"),
    ]


def edge_case_documents(spark: SparkSession, text: str) -> DataFrame:
    return with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, edge_case_rows(text))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def plan_uses_python(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
