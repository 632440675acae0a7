"""Near-duplicate detection with SimHash (Charikar, STOC 2002), using deletion variants to generate candidates.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, at least one segment
differs by at most one bit (Zhang et al., "HmSearch", SSDBM 2013). Such segments match either exactly or after
masking one bit. The segments are twice as long as exact matching would require, so unrelated fingerprints
rarely collide.

Every stage deduplicates its input: identical fingerprints are searched once, identical segments are indexed
once, and each task emits only the edges needed to connect the matches it has found.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.rows import limit_arrow_batch_size, row_key, unique_column_name
from ledgerlake.operators.components import connected_components
from ledgerlake.operators.joins import join_skewed
from ledgerlake.sources.scratch import Scratch

FINGERPRINT_BITS = 64
_SHINGLES_PER_BATCH = 1 << 15
_PAIRS_PER_BATCH = 1 << 20


def simhash(text: str | Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text, as a signed long.

    A-Z are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the XXH64
    (seed 42) of more than half the shingles, including duplicates. A text shorter than ``shingle_words`` forms
    a single shingle, and a text that is null or has no words gets fingerprint zero.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(value.as_py() or b"", shingle_words)
                for value in texts
            ],
            pa.int64(),
        )

    return compute_fingerprints(
        (F.col(text) if isinstance(text, str) else text).cast("binary")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and near-duplicate group (``component_id``) of every row of ``docs``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. Each group is a connected
    component, identified by its smallest id (null only if all its ids are null). Texts that are null or have no
    words are linked like any other. Duplicate input rows are preserved, and other columns are ignored.
    """
    members, groups = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    )
    return join_skewed(members, groups, ["root"]).select(
        F.col("key.id").alias(id_col),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row per group of ``near_duplicate_groups``: the one with the smallest id.

    Null ids sort last. Ties on id are broken deterministically by the row values.
    """
    _, groups = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    )
    key_col = unique_column_name(docs, "_key")
    row_number_col = unique_column_name(docs, "_place")
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.to_json(F.struct("*").dropFields(text_col))
    )
    canonical_keys = groups.select(F.col("first").alias(key_col))
    # Rows are deduplicated both before and after the shuffle. The join reuses that shuffle only if the key
    # types match exactly and it is not a semi join, which Spark would push below the window.
    keyed = docs.withColumn(
        key_col, row_key(id_col, text_col).cast(canonical_keys.schema[key_col].dataType)
    )
    deduplicated = keyed.withColumn(
        row_number_col, F.row_number().over(dedup_window)
    ).filter(F.col(row_number_col) == 1)
    return deduplicated.join(canonical_keys, key_col).drop(key_col, row_number_col)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, tile_size: int = 512
) -> DataFrame:
    """Return edges ``(a, b)`` that form the same components as all ``fingerprint`` pairs within ``max_distance`` bits.

    Fingerprints that share a segment are hashed into tiles of about ``tile_size``, and each pair of matching
    tiles becomes one candidate row. This spreads a skewed segment across many tasks without losing matches.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be between 0 and {FINGERPRINT_BITS - 1}")
    scratch = Scratch(fingerprints.sparkSession, "segments")
    tiles = scratch.keep(
        _build_segment_tiles(
            fingerprints.select("fingerprint").distinct(),
            max_distance // 2 + 1,
            tile_size,
        )
    )
    segments = tiles.filter("tile = first_tile")
    exact_matches = segments.filter("members > 1").select(
        "segment", "value", F.col("value").alias("other_value")
    )
    other_tiles = tiles.select(
        "segment",
        *(
            F.col(name).alias(f"other_{name}")
            for name in ("value", "tile", "fingerprints")
        ),
    )
    candidates = (
        exact_matches.unionByName(_find_one_bit_pairs(segments))
        .join(tiles, ["segment", "value"])
        .join(other_tiles, ["segment", "other_value"])
        .filter("value != other_value OR tile <= other_tile")
        .repartition("segment", "value", "other_value", "tile", "other_tile")
        .select("fingerprints", "other_fingerprints")
    )
    return candidates.mapInArrow(
        lambda batches: _verify(batches, max_distance), "a long, b long"
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the group members (``key``, ``fingerprint``, ``root``) and each root's canonical key (``first``)."""
    docs, scratch = limit_arrow_batch_size(docs), Scratch(docs.sparkSession, "simhash")
    fingerprints = scratch.keep(
        docs.select(
            row_key(id_col, text_col).alias("key"),
            simhash(text_col, shingle_words).alias("fingerprint"),
        )
    )
    roots = connected_components(
        link_fingerprints(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = scratch.keep_only(
        fingerprints.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    canonical_key = F.min(F.struct(F.isnull("key.id"), "key"))["key"]
    return members, members.groupBy("root").agg(canonical_key.alias("first"))


def _build_segment_tiles(
    fingerprints: DataFrame, segment_count: int, tile_size: int
) -> DataFrame:
    """Build a tiled inverted index from segment values to fingerprints. Segments are identified by their lowest bit."""
    boundaries = [
        FINGERPRINT_BITS * i // segment_count for i in range(segment_count + 1)
    ]
    segment_structs = [
        F.struct(
            F.lit(low).alias("segment"),
            F.lit(high - low).alias("width"),
            F.shiftrightunsigned(
                F.shiftleft("fingerprint", FINGERPRINT_BITS - high),
                FINGERPRINT_BITS - high + low,
            ).alias("value"),
        )
        for low, high in zip(boundaries, boundaries[1:])
    ]
    entries = fingerprints.select("fingerprint", F.inline(F.array(*segment_structs)))
    segment_stats = entries.groupBy("segment", "value").agg(
        F.count("*").alias("members"), F.min("fingerprint").alias("least")
    )

    def assign_tile(fingerprint_col: str) -> Column:
        return F.pmod(F.xxhash64(fingerprint_col), F.ceil(F.col("members") / tile_size))

    return (
        join_skewed(entries, segment_stats, ["segment", "value"])
        .withColumns(
            {"tile": assign_tile("fingerprint"), "first_tile": assign_tile("least")}
        )
        .groupBy("segment", "width", "value", "members", "tile", "first_tile")
        .agg(F.collect_list("fingerprint").alias("fingerprints"))
    )


def _find_one_bit_pairs(segments: DataFrame) -> DataFrame:
    """Pair segment values that differ by one bit by joining on masked variants. Each variant has at most two values."""
    bit_mask = F.expr("shiftleft(1L, position)")
    variants = segments.withColumn(
        "position", F.explode(F.expr("sequence(0, width - 1)"))
    ).select(
        "segment",
        "position",
        F.col("value").bitwiseAND(F.bitwise_not(bit_mask)).alias("variant"),
        (F.col("value").bitwiseAND(bit_mask) != 0).alias("is_set"),
    )
    bit_clear_df, bit_set_df = (
        variants.filter(condition).drop("is_set")
        for condition in ("NOT is_set", "is_set")
    )
    return bit_clear_df.join(
        bit_set_df.hint("merge"), ["segment", "position", "variant"]
    ).select(
        "segment",
        F.col("variant").alias("value"),
        F.col("variant").bitwiseOR(bit_mask).alias("other_value"),
    )


def _verify(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each row's two tiles in fixed-size batches of pairs, and yield edges that connect the matches."""
    for batch in batches:
        left, right = (column.flatten().to_numpy() for column in batch.columns)
        left_sizes, right_sizes = (
            column.value_lengths().to_numpy().astype(np.int64)
            for column in batch.columns
        )
        left_offsets, right_offsets, pair_offsets = (
            np.cumsum(np.append(0, sizes))
            for sizes in (left_sizes, right_sizes, left_sizes * right_sizes)
        )
        for start in range(0, pair_offsets[-1], _PAIRS_PER_BATCH):
            pair_idx = np.arange(start, min(start + _PAIRS_PER_BATCH, pair_offsets[-1]))
            row_idx = np.searchsorted(pair_offsets, pair_idx, "right") - 1
            left_idx, right_idx = np.divmod(
                pair_idx - pair_offsets[row_idx], right_sizes[row_idx]
            )
            a = left[left_offsets[row_idx] + left_idx]
            b = right[right_offsets[row_idx] + right_idx]
            is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            yield pa.record_batch(
                list(_build_spanning_edges(a[is_match], b[is_match])), names=["a", "b"]
            )


def _build_spanning_edges(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.stack([a, b]), return_inverse=True)
    roots = np.arange(len(nodes))
    while ((endpoint_roots := roots[endpoints])[0] != endpoint_roots[1]).any():
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_non_root = nodes[roots] != nodes
    return nodes[is_non_root], nodes[roots][is_non_root]
