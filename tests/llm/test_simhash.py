"""Test SimHash fingerprints against Spark's xxhash64 and duplicate groups against brute-force comparison."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import queries
from ledgerlake.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
    simhash,
)
from tests.llm.corpus import make_documents, edge_case_documents, generate_text
from tests.support import make_df, collect_rows


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def find_component_roots(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted([find(a), find(b)])
        parent[high] = low
    return {node: find(node) for node in nodes}


def pairs_within_hamming_distance(
    values: list[int], max_distance: int
) -> list[list[int]]:
    bits = np.array(values, np.uint64)
    return np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance).tolist()


def test_simhash_is_bitwise_majority_of_shingle_hashes(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "ÉA  b",
        "a b\x0bc\xa0d E",
        "a b c d",
        "x " * 70_000 + generate_text(1),
        generate_text(2),
    ]
    shingles = []
    for text in texts:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingles.append(
            [
                " ".join(words[start : start + 3])
                for start in range(max(len(words) - 2, bool(words)))
            ]
        )
    shingles_df = make_df(
        spark, "shingle string", [(shingle,) for shingle in set().union(*shingles)]
    )
    hashes = dict(collect_rows(shingles_df.select("shingle", F.xxhash64("shingle"))))
    expected = [
        signed(
            sum(
                (
                    2 * sum(hashes[shingle] >> bit & 1 for shingle in doc_shingles)
                    > len(doc_shingles)
                )
                << bit
                for bit in range(64)
            )
        )
        for doc_shingles in shingles
    ]
    assert collect_rows(
        make_documents(spark, texts).select("doc_id", simhash("text"))
    ) == list(enumerate(expected))


@pytest.mark.parametrize(
    "max_distance, tile_size", [(0, 512), (1, 512), (3, 512), (3, 4), (4, 16)]
)
def test_connected_components_match_brute_force(spark, max_distance, tile_size):
    rng = random.Random(max_distance)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), rng.randint(1, max_distance + 2))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    values += [7 << 32 | rng.getrandbits(18) for _ in range(300)]
    fingerprints = list(map(signed, values))
    fingerprints_df = make_df(
        spark, "fingerprint long", [(fingerprint,) for fingerprint in fingerprints]
    )
    edges = collect_rows(link_fingerprints(fingerprints_df, max_distance, tile_size))
    assert find_component_roots(fingerprints, edges) == find_component_roots(
        fingerprints,
        [
            (fingerprints[a], fingerprints[b])
            for a, b in pairs_within_hamming_distance(values, max_distance)
        ],
    )


def test_groups_exact_and_near_duplicates(spark, tmp_path):
    article = generate_text(1, 900)
    texts = [generate_text(i) for i in range(50)] + [
        f"{article} edit{i}" for i in range(150)
    ]
    docs = make_documents(spark, texts + [generate_text(7).upper()] * 100)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    ids, fingerprints, components = zip(
        *collect_rows(queries.near_duplicate_groups(spark, str(tmp_path)))
    )
    assert all(
        re.fullmatch("[0-9a-f]{16}", fingerprint) for fingerprint in fingerprints
    )
    assert dict(zip(ids, components)) == find_component_roots(
        ids,
        pairs_within_hamming_distance(
            [int(fingerprint, 16) for fingerprint in fingerprints], 3
        ),
    )
    assert len(set(components)) < 55
    assert collect_rows(drop_near_duplicates(docs), "doc_id") == [
        (doc_id,) for doc_id in sorted(set(components))
    ]


def test_deduplication_handles_edge_case_documents(spark):
    docs = edge_case_documents(spark, generate_text(1))
    expected_groups = [
        (None, 1),
        (None, 4),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (4, 4),
        (4, 4),
        (5, 5),
    ]
    assert (
        collect_rows(near_duplicate_groups(docs), "doc_id", "component_id")
        == expected_groups
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_rows(deduplicated_df, "doc_id") == [(1,), (4,), (4,), (5,)]
    assert drop_near_duplicates(docs.limit(0)).collect() == []
