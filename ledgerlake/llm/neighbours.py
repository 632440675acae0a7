"""Nearest-neighbour search by inner product, using one vantage-point tree per shard."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.vantage_tree import KnnSearch, VantagePointTree, cumcount_sorted

_NEIGHBOURS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    relaxation: float = 1.0,
    shard_rows: int = 32_768,
    block_queries: int = 8_192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours as ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    The score is the inner product in double precision. Ties go to the smaller id, and a query never matches
    its own id. With the default ``relaxation`` of 1, the search is exact. Larger values prune more of each
    tree and are only suitable for vectors of equal norm: one large-norm vector can cause most neighbours in its
    shard to be missed. Use ``recall`` to measure the accuracy loss.

    Rows with a null id are skipped, as are vectors that are null, empty or all zeros, or that contain a null or
    non-finite component. Only vectors of the same dimension are compared. Duplicate ids are resolved by
    keeping the lexicographically greatest vector. Other columns are ignored. If either input is empty, so is
    the result.

    Vectors are hash-partitioned by id into shards of about ``shard_rows``, so frequent vectors don't cause skew.
    Queries are partitioned into blocks, and each task searches one shard for one block. Nothing is broadcast.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1")
    vectors, queries = (
        _prepare_vectors(df, id_col, vector_col) for df in (vectors, queries)
    )
    num_shards = max(1, math.ceil(vectors.count() / shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / block_queries))
    group_keys = ("shard", "block", "length")
    grouped_vectors = (
        vectors.withColumn("shard", _hash_bucket(num_shards))
        .withColumn("block", _explode_buckets(num_blocks))
        .groupBy(*group_keys)
    )
    grouped_queries = (
        queries.withColumn("shard", _explode_buckets(num_shards))
        .withColumn("block", _hash_bucket(num_blocks))
        .groupBy(*group_keys)
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return _NEIGHBOURS_SCHEMA.empty_table()
        tree = VantagePointTree(
            *_limit_duplicate_vectors(*_to_sorted_arrays(shard), k + 1)
        )
        return pa.table(
            list(
                KnnSearch(tree, *_to_sorted_arrays(block), k, relaxation).neighbours()
            ),
            schema=_NEIGHBOURS_SCHEMA,
        )

    candidates = grouped_vectors.cogroup(grouped_queries).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``retrieved``, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(*join_keys).join(
        retrieved.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    hits, total = joined.agg(F.count("hit"), F.count("*")).first()
    return hits / total if total else 1.0


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    valid_vectors = df.filter(
        F.isnotnull("id")
        & is_finite
        & F.exists("vector", lambda component: component != 0)
    )
    return (
        valid_vectors.groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("length", F.size("vector"))
    )


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))


def _to_sorted_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return id and vector arrays sorted by id, so the tree doesn't depend on input row order."""
    table = table.sort_by("id")
    components = table["vector"].combine_chunks().flatten().to_numpy()
    return table["id"].to_numpy(), components.astype(np.float64).reshape(
        table.num_rows, -1
    )


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the first ``max_copies`` rows per vector. Later duplicates lose every tie, so results are unaffected."""
    _, group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.argsort(group_ids, kind="stable")
    keep_indices = np.sort(order[cumcount_sorted(group_ids[order]) < max_copies])
    return ids[keep_indices], vectors[keep_indices]
