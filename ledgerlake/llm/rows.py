"""Helpers for processing narrow projections of a table and joining the results back.

Operators keep their intermediate columns separate from the caller's to avoid name collisions. They select the
columns they need along with a join ``key``, and ``join_findings`` joins the results back to the input.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.sources.scratch import Scratch

MAX_BROADCAST_FINDINGS = 200_000
MAX_BROADCAST_KEYS = 2_000_000


def row_key(id_col: str, *content_cols: str | Column) -> Column:
    """Build a join key that tolerates null or duplicate ids. Rows share a key only if ``content_cols`` also match.

    Including the id spreads heavily duplicated content across partitions to avoid skew.
    """
    # xxhash64 skips nulls, so without these flags a value would hash the same regardless of its column.
    null_flags = map(F.isnull, content_cols[:-1])
    return F.struct(
        F.col(id_col).alias("id"),
        F.xxhash64(*content_cols, *null_flags).alias("digest"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, appending underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_join_hint(
    df: DataFrame, count: int | None, limit: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Hint the smaller side of a join: broadcast if ``count`` is known and within ``limit``, else shuffle hash."""
    return df.hint(
        "broadcast" if count is not None and count <= limit else "shuffle_hash"
    )


def join_findings(
    df: DataFrame,
    key: Column,
    findings: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    how: str = "left",
    count: int | None = None,
) -> DataFrame:
    """Join ``findings`` to ``df`` and add or replace the columns returned by ``build_columns``.

    ``findings`` must have at most one row per ``key``. ``build_columns`` receives that row as a struct, or null if
    there is no match. The join is null-safe so that Spark can split a skewed key across tasks (see ``join_skewed``).

    Findings are broadcast if their ``count`` is given and small. Otherwise ``df`` is shuffled, using a shuffle hash
    join to avoid sorting the texts.
    """
    left_key_col, right_key_col, finding_col = (
        unique_column_name(df, name) for name in ("_key", "_found_key", "_found")
    )
    packed = findings.select(
        F.col("key").alias(right_key_col),
        F.struct(*findings.drop("key").columns).alias(finding_col),
    )
    packed = with_join_hint(packed, count, MAX_BROADCAST_FINDINGS)
    joined = df.withColumn(left_key_col, key).join(
        packed, F.col(left_key_col).eqNullSafe(F.col(right_key_col)), how
    )
    return joined.withColumns(dict(build_columns(F.col(finding_col)))).drop(
        left_key_col, right_key_col, finding_col
    )


def add_group_row_number(df: DataFrame, key: Column, row_number_col: str) -> DataFrame:
    """Add a zero-based row number within each ``key``, in arbitrary order.

    Identical rows cannot be distinguished, so they are salted and materialised. Each salt bucket is then numbered
    separately, so that no single task receives all the rows of a key.
    """
    key_col, salt_col, offset_col = (
        unique_column_name(df, name) for name in ("_key", "_salt", "_earlier")
    )
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = Scratch(df.sparkSession, "repeats").keep(
        df.withColumns(
            {
                key_col: key,
                salt_col: F.pmod(
                    F.xxhash64(F.monotonically_increasing_id()), F.lit(num_salts)
                ),
            }
        )
    )
    running_count = F.sum("count").over(Window.partitionBy(key_col).orderBy(salt_col))
    offsets = (
        salted.groupBy(key_col, salt_col)
        .count()
        .select(key_col, salt_col, (running_count - F.col("count")).alias(offset_col))
    )
    row_number = (
        F.col(offset_col)
        + F.row_number().over(Window.partitionBy(key_col, salt_col).orderBy(offset_col))
        - 1
    )
    return (
        salted.join(offsets, [key_col, salt_col])
        .withColumn(row_number_col, row_number)
        .drop(key_col, salt_col, offset_col)
    )


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at 4 MB unless already configured, and return ``df`` unchanged.

    Spark's default is 64 MB, and both the JVM and the Python worker hold buffers of that size for every core.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if df.sparkSession.conf.get(conf_key, None) is None:
        df.sparkSession.conf.set(conf_key, "4m")
    return df


def deterministic_uniform(*columns: str | Column) -> Column:
    """Return a pseudo-random value in [0, 1) that depends only on ``columns``, so it is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, max_rows: int, total_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by hash, keeping all rows if ``total_rows`` is within the limit.

    Filtering first means the final limit sees about twice ``max_rows``, regardless of the number of partitions.
    """
    random_value = deterministic_uniform(*df.columns)
    return (
        df.filter(random_value < (2 * max_rows + 100) / max(total_rows, 1))
        .orderBy(random_value)
        .limit(max_rows)
    )


def clean_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Return one ``label`` (0 or 1) per ``id``. Nulls and other values are dropped, and conflicts resolve to 1."""
    parsed_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).try_cast("int").alias("label")
    )
    return (
        parsed_labels.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )


def join_labels(
    docs: DataFrame, labels: DataFrame, count: int, id_col: str, text_col: str
) -> DataFrame:
    """Return ``id``, ``text`` and ``label`` for labelled documents. ``labels`` has at most ``count`` rows.

    A small label table is broadcast, so the corpus is scanned but not shuffled.
    """
    texts = limit_arrow_batch_size(docs).select(
        F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    return texts.join(with_join_hint(labels, count), "id")
