"""SimHash fingerprints, the similarity join and connected components match brute-force references."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import pytest
import xxhash

from gridtide.llm.components import find_connected_components
from gridtide.llm.queries import near_duplicate_report
from gridtide.llm.simhash import (
    find_similar_pairs,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    lower_ascii,
    generate_prose,
    split_on_whitespace,
)


def fingerprint(text):
    words = split_on_whitespace(lower_ascii(text))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def test_near_duplicate_groups_match_all_pairs_comparison(spark, tmp_path):
    variants = [
        f"{generate_prose(n % 3, 300)} {generate_prose(100 + n, n % 11)}"
        for n in range(90)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB",
        "Ä b",
        *variants,
        generate_prose(9, 30_000),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = list(map(fingerprint, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    assert any(
        (fingerprints[n] ^ fingerprints[root]).bit_count() > 2
        for n, root in roots.items()
    )
    expected = [
        {
            "doc_id": n,
            "fingerprint": f"{fingerprints[n]:016x}",
            "component_id": roots[n],
        }
        for n in roots
    ]
    assert collect_sorted_by_id(near_duplicate_report(spark, str(tmp_path))) == expected


@pytest.mark.parametrize(("distance", "segments"), [(2, 32), (1, 16), (3, 8), (0, 4)])
def test_similarity_join_finds_all_pairs_within_hamming_distance(
    spark, distance, segments
):
    rng, values = random.Random(6), set()
    for centre in (0, 2**64 - 1, 0x5555_5555_5555_5555, rng.getrandbits(64)):
        for n in range(80):
            values.add(
                centre
                ^ sum(
                    1 << bit
                    for bit in rng.sample([0, 1, 2, 3, 8, 31, 32, 60, 62, 63], n % 5)
                )
            )
    signed = sorted(value - (value >> 63 << 64) for value in values)
    pairs = find_similar_pairs(
        spark.createDataFrame([(value,) for value in signed], "fingerprint long"),
        distance,
        segments,
    )
    expected = {
        (a, b)
        for a, b in combinations(signed, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }
    assert set(map(tuple, pairs.collect())) == expected


def test_connected_components_handle_long_chains_and_hubs_without_broadcast(
    spark, tight_limits
):
    nodes = random.Random(7).sample(range(-500, 500), 400)
    edges = [
        *pairwise(nodes[:60]),
        *((nodes[60], node) for node in nodes[61:300]),
        (nodes[301], nodes[302]),
        (7, 7),
    ]
    roots = dict(
        find_connected_components(
            spark.createDataFrame(edges, "a long, b long")
        ).collect()
    )
    assert roots == {
        node: root
        for node, root in reference_connected_components([*nodes, 7], edges).items()
        if node != root
    }


def test_deduplication_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    rows = [
        (4, "a b"),
        (4, "a b"),
        (None, "A B"),
        (4, "other"),
        (None, "nameless"),
        (2, None),
        (3, ""),
    ]
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    groups = sorted(
        (str(row.doc_id), str(row.component_id))
        for row in group_near_duplicates(docs).collect()
    )
    assert groups == [
        ("2", "2"),
        ("3", "2"),
        *[("4", "4")] * 3,
        ("None", "4"),
        ("None", "None"),
    ]
    deduplicated = sorted(map(tuple, drop_near_duplicates(docs).collect()), key=str)
    assert deduplicated == [(2, None), (4, "a b"), (4, "other"), (None, "nameless")]
