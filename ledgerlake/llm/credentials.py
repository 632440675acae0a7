"""Detect credentials in text, including those whose components are sensitive only in combination.

A long token is a strong match and is reported on its own. A username, short password or database address is a weak
match, but a short password next to an address can grant access. Each match therefore has a role, and a weak match is
reported only if a complementary one is nearby in the same scope. Only built-in Spark expressions are used.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.rows import join_findings, row_key
from ledgerlake.sources.scratch import Scratch

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPattern:
    """A credential regex, matched left to right without overlaps. Matches that fail the ``check`` regex are dropped.

    ``needs`` is a prefilter: every match contains one of these substrings, so texts with none of them skip the regex.
    """

    name: str
    role: str | None
    pattern: str
    strong: bool = False
    check: str | None = None
    needs: tuple[str, ...] = (":", "=")


_ASSIGNMENT_PATTERN = r"""["']?\x20*+[:=]\x20*+["']?"""
_SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
_TOKEN_CHARACTERS = "[A-Za-z0-9+/_.=-]"

# This order breaks ties between spans with the same start offset.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"(?i)(?:{_SECRET_NAME_PATTERN}){_ASSIGNMENT_PATTERN}{_TOKEN_CHARACTERS}+",
        strong=True,
        check=rf"\A[A-Za-z_]+{_ASSIGNMENT_PATTERN}{_TOKEN_CHARACTERS}{{12}}",
    ),
    CredentialPattern(
        "access", IDENTIFIER, "AKIA[A-Z0-9]{14,}", strong=True, needs=("AKIA",)
    ),
    CredentialPattern("hex", SECRET, "[0-9a-f]{16,}", strong=True, needs=("",)),
    CredentialPattern(
        "password",
        SECRET,
        rf"""(?i)(?:(?:{_SECRET_NAME_PATTERN}){_ASSIGNMENT_PATTERN}(?!{_TOKEN_CHARACTERS}{{12}})|p(?<![a-z]p)(?:wd|ass|assphrase){_ASSIGNMENT_PATTERN})[^\s"',;]{{4,}}""",
        # Exclude placeholders such as ${NAME}, <yours> or ****.
        check=rf"\A[A-Za-z_]+{_ASSIGNMENT_PATTERN}+(?![$%]?[{{<(]|\*+\z|[xX]+\z)",
    ),
    CredentialPattern(
        "key",
        SECRET,
        "[A-Za-z0-9+/]{30,}={0,2}",
        check=r"\A(?=.{30,100}\z)(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9+/])",
        needs=("",),
    ),
    CredentialPattern(
        "url_login", SECRET, r"(?<=://)[^\s:/@]*+:[^\s/@]++(?=@)", needs=("://",)
    ),
    CredentialPattern(
        "user",
        IDENTIFIER,
        rf"(?i)(?:user(?:_?name|[_ ]?id)?|login|(?:client|key|account)_?id|account_?name){_ASSIGNMENT_PATTERN}[\w.@-]{{2,}}",
    ),
    CredentialPattern(
        "endpoint",
        ENDPOINT,
        r"(?i)(?<![a-z])(?:[a-z][a-z0-9+]{1,15}+://(?:[^\s/@]++@)?|"
        rf"(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?![a-z0-9+]++://))[a-z0-9][a-z0-9.-]*+(?::[0-9]{{1,5}})?",
    ),
)

# A scope ends at a blank line, at a section header such as [staging], or at a line of dashes.
_SCOPE_DELIMITER = CredentialPattern(
    "break", None, r"\n[ \t\r]*+(?=\n|\[[^\]\n]{1,80}\][ \t\r]*\n|---)", needs=("\n",)
)

SPANS_TYPE = "array<struct<kind:string,role:string,start:bigint,end:bigint,strong:boolean,linked:boolean>>"


def find_credentials(
    docs_df: DataFrame,
    max_distance: int = 300,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a ``credentials`` column of detected spans, sorted by start offset and then ``CREDENTIAL_PATTERNS`` order.

    Each span has ``kind``, ``role``, ``start`` and ``end`` (zero-based code point offsets, end exclusive), ``strong``
    and ``linked``. A secret is linked to an identifier or endpoint in the same scope if their start offsets are at
    most ``max_distance`` characters apart. Strong spans are always reported; weak spans only when linked. Secret
    values are never shuffled or copied into the result.

    Null and empty texts produce an empty array. IDs may be null or duplicated: each row gets the spans of its
    own text. An existing ``credentials`` column is replaced.
    """
    if max_distance < 1:
        raise ValueError("reach must be positive")
    join_key = row_key(id_col, text_col)
    texts_df = docs_df.select(join_key.alias("key"), F.col(text_col).alias("text"))
    # Materialize the spans so that the two sides of the interval join don't each run the regexes over the corpus.
    spans_df = Scratch(docs_df.sparkSession, "credentials").keep(
        _locate_spans(texts_df)
    )
    findings_df = (
        _link_nearby_spans(spans_df, max_distance)
        .filter(F.col("linked") | _get_pattern_attribute("strong", F.col("kind")))
        .groupBy("key")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("start", "kind", "end", "linked"))
            ).alias("spans")
        )
        .withColumn("spans", F.transform("spans", _build_span_struct))
    )
    empty_spans = F.array().cast(SPANS_TYPE)
    return join_findings(
        docs_df,
        join_key,
        findings_df,
        lambda row: {"credentials": F.coalesce(row["spans"], empty_spans)},
    )


def _get_pattern_attribute(attribute: str, kind: Column) -> Column:
    return F.get(
        F.lit([getattr(pattern, attribute) for pattern in CREDENTIAL_PATTERNS]), kind
    )


def _build_span_struct(span: Column) -> Column:
    return F.struct(
        _get_pattern_attribute("name", span["kind"]).alias("kind"),
        _get_pattern_attribute("role", span["kind"]).alias("role"),
        span["start"].alias("start"),
        span["end"].alias("end"),
        _get_pattern_attribute("strong", span["kind"]).alias("strong"),
        span["linked"].alias("linked"),
    )


def _extract_matches(kind: CredentialPattern) -> Column:
    can_match = reduce(operator.or_, map(F.col("text").contains, kind.needs))
    return F.when(
        can_match, F.regexp_extract_all("text", F.lit(kind.pattern), 0)
    ).otherwise(F.array())


def _compute_match_offset_deltas(
    kind_index: int, kind: CredentialPattern, matches: Column
) -> Column:
    """Return each match's length and the size of the preceding gap.

    Spark doesn't expose match offsets, so they are derived from a running sum of these values.
    """
    gaps = F.when(
        F.size(matches) > 0, F.slice(F.split("text", kind.pattern), 1, F.size(matches))
    ).otherwise(matches)
    return F.transform(
        F.zip_with(
            gaps,
            matches,
            lambda gap, match: F.struct(
                F.length(gap).alias("gap"), match.alias("match")
            ),
        ),
        lambda segment, index: F.struct(
            F.lit(kind_index).alias("kind"),
            index.alias("index"),
            segment["gap"].alias("gap"),
            F.length(segment["match"]).alias("length"),
            (segment["match"].rlike(kind.check) if kind.check else F.lit(True)).alias(
                "valid"
            ),
        ),
    )


def _locate_spans(texts_df: DataFrame) -> DataFrame:
    """Return ``key``, ``scope``, ``kind`` (an index into ``CREDENTIAL_PATTERNS``), ``start`` and ``end`` per span."""
    # Pass the matches through a generator so that filter pushdown doesn't evaluate every regex a second time.
    matches_df = texts_df.select(
        "*",
        F.explode(F.array(F.array(*map(_extract_matches, CREDENTIAL_PATTERNS)))).alias(
            "matches"
        ),
    )
    deltas = [
        _compute_match_offset_deltas(index, kind, F.col("matches")[index])
        for index, kind in enumerate(CREDENTIAL_PATTERNS)
    ]
    delimiter_deltas = _compute_match_offset_deltas(
        len(CREDENTIAL_PATTERNS), _SCOPE_DELIMITER, _extract_matches(_SCOPE_DELIMITER)
    )
    is_delimiter = F.col("kind") == len(CREDENTIAL_PATTERNS)
    return (
        matches_df.filter(F.size(F.flatten("matches")) > 0)
        .select("key", F.inline(F.concat(*deltas, delimiter_deltas)))
        .distinct()
        .repartition("key")
        .withColumn(
            "end",
            F.expr("sum(gap + length)").over(
                Window.partitionBy("key", "kind").orderBy("index")
            ),
        )
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn(
            "scope",
            F.count_if(is_delimiter).over(Window.partitionBy("key").orderBy("start")),
        )
        .filter(F.col("valid") & ~is_delimiter)
        .select("key", "scope", "kind", "start", "end")
    )


def _link_nearby_spans(spans_df: DataFrame, max_distance: int) -> DataFrame:
    """Compute each span's ``linked`` flag using an interval join.

    Offsets are bucketed into ranges of ``max_distance`` characters. Each bucket holds a bounded number of spans,
    so the join scales linearly even on a long list of credentials.
    """
    bucket = F.floor(F.col("start") / max_distance)
    spans_df = spans_df.withColumn(
        "is_secret", _get_pattern_attribute("role", F.col("kind")) == SECRET
    )
    bucketed_df = spans_df.withColumn("stretch", bucket)
    neighbors_df = spans_df.select(
        "key",
        "scope",
        (~F.col("is_secret")).alias("is_secret"),
        F.explode(F.sequence(bucket - 1, bucket + 1)).alias("stretch"),
        F.col("start").alias("other_start"),
    )
    is_nearby = F.abs(F.col("start") - F.col("other_start")) <= max_distance
    return (
        bucketed_df.join(neighbors_df, ["key", "scope", "stretch", "is_secret"], "left")
        .groupBy("key", "kind", "start", "end")
        .agg((F.count_if(is_nearby) > 0).alias("linked"))
    )
