"""Mix sources to target weights using balanced sampling.

A source's sampling rate is its target divided by its size, such as 1.4. The integer part is the number
of guaranteed copies of each document, and the fractional part is the probability of one more. Independent
draws would miss the target by about the square root of the source's size. The cube method correlates the
draws so that both the word count and the document count are accurate to about one document. If a text is
too long to satisfy both constraints, the document count constraint is relaxed.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.cube import run_flight_phase, run_landing_phase
from ledgerlake.llm.rows import (
    join_findings,
    add_group_row_number,
    row_key,
    unique_column_name,
)
from ledgerlake.operators.joins import join_null_safe
from ledgerlake.sources.scratch import Scratch

# The flight phase leaves this many documents undecided so the landing phase can compensate for a long one.
MAX_LANDING_UNITS = 200
# Documents above this multiple of the mean size are too long to compensate for, so they are decided
# before the flight phase.
OVERSIZED_UNIT_FACTOR = 20


def word_count(text: str | Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: tuple[float, ...], source_col: str = "source"
) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``weight_cycle`` round-robin in code point order, nulls last.

    Sources are numbered within range partitions, so the single-task window only sees one count per partition.
    """
    order = F.asc_nulls_last("source")
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    partitioned_sources = Scratch(docs.sparkSession, "sources").keep(
        sources.repartitionByRange(order).withColumn("part", F.spark_partition_id())
    )
    partition_offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    offsets = (
        partitioned_sources.groupBy("part")
        .count()
        .select("part", partition_offset.alias("earlier"))
    )
    source_index = (
        F.col("earlier")
        + F.row_number().over(Window.partitionBy("part").orderBy(order))
        - 1
    )
    weight = F.lit([float(value) for value in weight_cycle])[
        (source_index % len(weight_cycle)).cast("int")
    ]
    return partitioned_sources.join(offsets, "part").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    bucket_units: int = 4_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` to every row of ``docs``. All except
    ``copies`` are measured in words. Existing columns with these names are replaced.

    ``weights`` has the columns ``source`` and ``weight``. A budget of ``share`` times the total word count is
    allocated by weight, with each source capped at ``max_repeats`` times its size. Any excess is redistributed
    to the other sources by weight. Sources without a positive weight are not sampled, and weights for a source
    listed more than once are summed. Rows with a null source are grouped as one source.

    Null and empty texts have size 0 and are sampled normally unless their entire source is empty. Rows with the
    same id, source and text each count, and their copies are split as evenly as possible. The sample depends on
    the rows and ``seed``, not on row order or partitioning. Each sampling bucket holds at most about
    ``bucket_units`` documents and no text.
    """
    key = row_key(id_col, source_col, text_col)
    copy_counts = _sample_copy_counts(
        docs, key, source_col, text_col, weights, share, max_repeats, seed, bucket_units
    )

    def build_columns(unit: Column, copies: Column) -> dict[str, Column]:
        stats = {name: unit[name] for name in ("size", "source_size", "target")}
        return stats | {"copies": copies, "taken": copies * unit["size"]}

    return _distribute_copies(docs, key, copy_counts, build_columns)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    bucket_units: int = 4_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return as many copies of each row as ``plan_mix`` assigns. Copies are numbered from 1 in ``copy_no``, which
    replaces any existing column with that name."""
    key = row_key(id_col, source_col, text_col)
    copy_counts = _sample_copy_counts(
        docs, key, source_col, text_col, weights, share, max_repeats, seed, bucket_units
    )
    sampled_docs = _distribute_copies(
        docs,
        key,
        copy_counts.filter("copies > 0"),
        lambda _, copies: {"copy_no": copies},
    )
    return sampled_docs.filter("copy_no > 0").withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), "copy_no"))
    )


def compute_source_targets(
    sources: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Add a ``target`` word count to ``sources``, which must have ``source_size`` and ``weight`` columns.

    Uses water-filling: the words allocated per unit of weight increase until no more sources reach their cap.
    """
    cap = F.col("source_size") * float(max_repeats)
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= F.col("weight") * words_per_weight
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(cap, F.col("weight") * words_per_weight)
            )
        words_per_weight = max(
            words_per_weight, (share * total_words - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped


def _sample_copy_counts(
    docs: DataFrame,
    key: Column,
    source_col: str,
    text_col: str,
    weights: DataFrame,
    share: float,
    max_repeats: int,
    seed: int,
    bucket_units: int,
) -> DataFrame:
    """Return one row per ``key`` with its ``size``, source statistics, row count (``rows``) and total ``copies``."""
    if bucket_units < 2 * MAX_LANDING_UNITS:
        raise ValueError(f"bucket_units must be at least {2 * MAX_LANDING_UNITS}")
    scratch = Scratch(docs.sparkSession, "mix")
    doc_sizes = docs.select(
        key.alias("key"),
        F.col(source_col).alias("source"),
        word_count(text_col).alias("size"),
    )
    units = scratch.keep(
        doc_sizes.groupBy("key", "source", "size").agg(F.count("*").alias("rows"))
    )
    source_sizes = units.groupBy("source").agg(
        F.expr("sum(size * rows)").alias("source_size"), F.count("*").alias("units")
    )
    source_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = scratch.keep(
        join_null_safe(source_sizes, source_weights, ["source"], "left").fillna(
            0.0, "weight"
        )
    )

    rate = F.least(
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)),
        F.lit(max_repeats),
    )
    expected_copies = rate * F.col("rows")
    key_hash = F.xxhash64("key", F.lit(seed))
    num_buckets = F.ceil(F.col("units") / bucket_units)
    pending = join_null_safe(
        units, compute_source_targets(sources, share, max_repeats), ["source"]
    ).select(
        *units.columns,
        "source_size",
        "target",
        F.floor(expected_copies).alias("whole"),
        (expected_copies - F.floor(expected_copies)).alias("chance"),
        key_hash.alias("order"),
        num_buckets.alias("buckets"),
        F.pmod(key_hash, num_buckets).alias("bucket"),
    )
    decided = _run_cube_sampling(pending, bucket_units // MAX_LANDING_UNITS, scratch)
    return decided.selectExpr(
        "key",
        "size",
        "source_size",
        "target",
        "rows",
        "whole + bigint(chance) AS copies",
    )


def _distribute_copies(
    docs: DataFrame,
    key: Column,
    copy_counts: DataFrame,
    build_columns: Callable[[Column, Column], Mapping[str, Column]],
) -> DataFrame:
    """Inner-join ``docs`` to ``copy_counts`` and split each sampling unit's copies across its rows.

    ``build_columns`` derives the output columns from the unit and the row's copy count.
    """
    unit_col = unique_column_name(docs, "_unit")
    row_number_col = unique_column_name(docs, "_place")
    copies = F.col(unit_col)["copies"]
    num_rows = F.col(unit_col)["rows"]

    def join_docs(units: DataFrame) -> DataFrame:
        return join_findings(
            docs, key, units, lambda unit: {unit_col: unit}, how="inner"
        )

    numbered_docs = join_docs(copy_counts.filter("copies % rows = 0")).withColumn(
        row_number_col, F.lit(0)
    )
    uneven_units = copy_counts.filter("copies % rows != 0")
    if not uneven_units.isEmpty():
        numbered_docs = numbered_docs.union(
            add_group_row_number(join_docs(uneven_units), key, row_number_col)
        )
    row_copies = F.floor(copies / num_rows).cast("int") + (
        F.col(row_number_col) < copies % num_rows
    ).cast("int")
    return numbered_docs.withColumns(
        dict(build_columns(F.col(unit_col), row_copies))
    ).drop(unit_col, row_number_col)


def _run_cube_sampling(pending: DataFrame, fan_in: int, scratch: Scratch) -> DataFrame:
    """Run the flight phase per bucket, merging undecided units from ``fan_in`` buckets at a time until none remain."""
    flight_results = scratch.keep(
        pending.groupBy("source", "bucket").applyInArrow(
            _run_bucket_flight_phase, pending.schema
        )
    )
    is_decided = F.col("chance").isin(0.0, 1.0)
    undecided = flight_results.filter(~is_decided)
    if undecided.isEmpty():
        return flight_results
    merged_buckets = {
        "bucket": F.floor(F.col("bucket") / fan_in),
        "buckets": F.ceil(F.col("buckets") / fan_in),
    }
    return flight_results.filter(is_decided).unionByName(
        _run_cube_sampling(undecided.withColumns(merged_buckets), fan_in, scratch)
    )


def _run_bucket_flight_phase(units: pa.Table) -> pa.Table:
    units = units.sort_by("order")
    probs, sizes, key_hashes, num_buckets = (
        units[name].to_numpy() for name in ("chance", "size", "order", "buckets")
    )
    rng = np.random.default_rng([int(key_hashes[0]) % (1 << 64), int(num_buckets[0])])
    balancing_vars = np.column_stack([sizes, np.ones(len(sizes))])
    probs = run_landing_phase(
        probs,
        balancing_vars,
        rng,
        above=OVERSIZED_UNIT_FACTOR * balancing_vars[:, 0].mean(),
    )
    probs = run_flight_phase(probs, balancing_vars, MAX_LANDING_UNITS, rng)
    if num_buckets[0] == 1:
        probs = run_landing_phase(probs, balancing_vars, rng)
    return units.set_column(
        units.schema.get_field_index("chance"), "chance", pa.array(probs)
    )
