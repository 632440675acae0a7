"""Tests comparing vantage-point tree k-NN search with a brute-force baseline."""

import math

import numpy as np
import pytest

from ledgerlake.llm.neighbours import find_nearest_neighbours, recall
from ledgerlake.llm.queries import embedding_neighbours, read_table
from ledgerlake.llm.vantage_tree import KnnSearch, VantagePointTree
from tests.llm.corpus import with_conflicting_columns
from tests.support import data_folder, make_df, collect_rows

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    neighbours = []
    for query_id, query in queries:
        scores = [
            (-np.cumsum(np.multiply(query, vector))[-1], vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(neighbours)


def test_unrelaxed_search_is_exact_across_shards_with_varying_norms_and_duplicate_vectors(
    spark,
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 4)) * rng.lognormal(size=(1500, 1))
    vectors[::3] = vectors[0]
    vectors[1::7] = np.round(vectors[1::7]) + 0.5
    rows = list(enumerate(vectors.tolist()))
    embeddings = make_df(spark, SCHEMA, rows)
    neighbours_df = find_nearest_neighbours(
        embeddings,
        embeddings.filter("vec_id % 50 = 0"),
        7,
        1,
        shard_rows=600,
        block_queries=20,
    )
    assert collect_rows(neighbours_df) == brute_force_knn(rows, rows[::50], 7)


def test_higher_relaxation_compares_fewer_pairs():
    vectors = np.random.default_rng(2).normal(size=(8000, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tree = VantagePointTree(np.arange(8000), vectors, leaf_size=16)
    query_ids = np.arange(0, 8000, 50)
    exact, relaxed = (
        KnnSearch(tree, query_ids, vectors[query_ids], 10, relaxation)
        for relaxation in (1, 2)
    )
    assert relaxed.compared < 0.7 * exact.compared < 0.3 * len(query_ids) * 8000

    top_k = np.argsort(-vectors[query_ids] @ vectors.T)[:, 1:11]
    expected = {
        (query_id, vec_id)
        for query_id, vec_ids in zip(query_ids, top_k)
        for vec_id in vec_ids
    }
    assert set(zip(*exact.neighbours()[:2])) == expected
    assert len(expected.intersection(zip(*relaxed.neighbours()[:2]))) >= 0.9 * len(
        expected
    )


def test_recall_on_sample_embeddings(spark):
    rows = collect_rows(
        read_table(spark, data_folder("sf0.1"), "embeddings"), "vec_id", "embedding"
    )
    neighbours_df = embedding_neighbours(spark, data_folder("sf0.1"))
    expected = brute_force_knn(rows, [row for row in rows if row[0] % 20 == 0], 20)
    assert (
        neighbours_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    assert recall(neighbours_df, make_df(spark, neighbours_df.schema, expected)) >= 0.9


@pytest.mark.parametrize("norms", ["one long", "log-normal"])
def test_production_config_is_exact_with_varying_norms(spark, tmp_path, norms):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(2000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if norms == "one long":
        vectors[7] *= 3
    else:
        vectors *= rng.lognormal(sigma=0.25, size=(2000, 1))
    rows = list(enumerate(vectors.tolist()))
    make_df(spark, SCHEMA, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    neighbours_df = embedding_neighbours(spark, str(tmp_path))
    expected = brute_force_knn(rows, rows[::20], 20)
    assert recall(neighbours_df, make_df(spark, neighbours_df.schema, expected)) == 1
    assert collect_rows(neighbours_df) == expected


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0, 0.0]),
        (2, [1.0, 5.0]),
        (3, [1.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings = with_conflicting_columns(
        make_df(spark, SCHEMA, [*rows, *enumerate(invalid_vectors, 10)])
    )
    assert collect_rows(find_nearest_neighbours(embeddings, embeddings)) == [
        (1, 1, 2, 2.0),
        (2, 1, 1, 2.0),
    ]
    assert collect_rows(find_nearest_neighbours(embeddings.limit(0), embeddings)) == []
    assert collect_rows(find_nearest_neighbours(embeddings, embeddings.limit(0))) == []
    with pytest.raises(ValueError, match="at least 1"):
        find_nearest_neighbours(embeddings, embeddings, relaxation=0.5)
