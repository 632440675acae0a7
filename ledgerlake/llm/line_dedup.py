"""Remove boilerplate lines repeated across a site's pages, such as menus, signatures and legal notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.expressions import bind
from ledgerlake.llm.rows import join_findings, row_key
from ledgerlake.operators.joins import join_skewed
from ledgerlake.sources.scratch import Scratch

_WHITESPACE_CHARACTERS = " \t\r"


def extract_host(url: str | Column) -> Column:
    """Return the URL's lowercase host without ``www.``, credentials or port, or null if it has no host."""
    host = F.regexp_extract(
        F.lower(url),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]+)",
        1,
    )
    return F.nullif(host, F.lit(""))


def drop_boilerplate_lines(
    docs: DataFrame,
    site: str | Column = "source",
    max_ratio: float = 0.02,
    min_pages: int = 3,
    copies_once: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_col: str = "lines_dropped",
) -> DataFrame:
    """Return every row of ``docs`` with boilerplate removed and the number of dropped lines in ``count_col``.

    A line is boilerplate if it appears on more than ``max_ratio`` of a site's pages and on at least
    ``min_pages`` of them. The minimum protects small sites. Use ``extract_host`` for ``site`` if the rows have URLs.

    Text is split on line feeds, and lines are trimmed for comparison. Each line is counted at most once per
    page. Blank lines are always kept, null and empty texts are unchanged but count as pages, and a page
    containing only boilerplate becomes empty. Rows with a null site are grouped as one site. Every row counts
    as a page regardless of its id. With ``copies_once``, identical texts within a site count as one page, so
    a heavily duplicated article isn't mistaken for boilerplate.

    Counting uses only line hashes, with partial aggregation before the shuffle. Texts are shuffled once,
    partitioned by id rather than by site.
    """
    site = F.col(site) if isinstance(site, str) else site
    key = row_key(id_col, site, text_col)
    lines = F.split(text_col, "\n")
    scratch = Scratch(docs.sparkSession, "lines")
    pages = scratch.keep(
        docs.select(
            key.alias("key"),
            F.xxhash64(site).alias("site"),
            F.transform(lines, _line_hash).alias("lines"),
        )
    )
    pages_to_count = (
        pages.select("key.digest", "site", "lines").distinct() if copies_once else pages
    )
    boilerplate = scratch.keep(
        _find_frequent_lines(pages_to_count, max_ratio, min_pages)
    )
    boilerplate_positions = (
        pages.select("key", "site", F.posexplode("lines").alias("position", "line"))
        .join(boilerplate, ["site", "line"])
        .groupBy("key")
        .agg(F.collect_set("position").alias("positions"))
    )

    def build_columns(row: Column) -> dict[str, Column]:
        cleaned_text = bind(
            lines,
            lambda page_lines: _join_remaining_lines(page_lines, row["positions"]),
        )
        return {
            text_col: F.when(row.isNull(), F.col(text_col)).otherwise(cleaned_text),
            count_col: F.coalesce(F.array_size(row["positions"]), F.lit(0)),
        }

    return join_findings(docs, key, boilerplate_positions, build_columns)


def _line_hash(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(_WHITESPACE_CHARACTERS))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _find_frequent_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    site_totals = pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    repeated_lines = (
        pages.select(
            "site", F.explode(F.array_distinct(F.array_compact("lines"))).alias("line")
        )
        .groupBy("site", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    is_frequent = F.col("pages") / F.col("site_pages") > max_ratio
    return (
        join_skewed(repeated_lines, site_totals, ["site"])
        .filter(is_frequent)
        .select("site", "line")
    )


def _join_remaining_lines(lines: Column, drop_positions: Column) -> Column:
    remaining_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), drop_positions
    )
    return F.array_join(
        F.transform(remaining_positions, lambda position: lines[position]), "\n"
    )
