import random

import numpy as np
import pytest
import xxhash

from logtally.llm.queries import simhash_components
from logtally.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import make_df, collect_sorted


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        2**bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_edges(fingerprints, distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def brute_force_clusters(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    distinct = {fp for _, fp in fingerprints}
    components = reference_components(distinct, brute_force_edges(distinct, 4))

    def get_min_doc_id(members):
        return min(
            (n for n, fp in fingerprints if fp in members and n is not None),
            default=None,
        )

    return [(doc_id, fp, get_min_doc_id(components[fp])) for doc_id, fp in fingerprints]


def test_sample_matches_brute_force(spark, medium_dir):
    expected = brute_force_clusters(
        read_sample_rows(medium_dir, "documents", "doc_id", "text")
    )
    assert any(doc_id != component for doc_id, _, component in expected)
    assert collect_sorted(simhash_components(spark, medium_dir)) == sort_rows(
        (doc_id, f"{fp:016x}", component) for doc_id, fp, component in expected
    )


def test_edge_case_rows_match_brute_force(any_spark):
    long_text = generate_text(1, 70_000)
    rows = [
        (1, long_text),
        (2, long_text + " more"),
        (3, "ÉA\x0bB"),
        (4, "Éa b"),
        (5, "éa b"),
    ]
    actual = collect_sorted(
        find_near_duplicates(documents(any_spark, rows + EDGE_CASE_ROWS))
    )
    assert sort_rows(
        (n, fp % 2**64, component) for n, fp, component, _ in actual
    ) == sort_rows(brute_force_clusters(rows + EDGE_CASE_ROWS))
    assert [row[2] for row in actual if row[0] in range(6)] == [1, 1, 3, 3, 5]


@pytest.mark.parametrize(
    ("distance", "max_leaves"), [(0, 4096), (2, 40), (4, 250), (4, 4096)]
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, distance, max_leaves
):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(150)]
    for _ in range(450):
        flipped_bits = rng.sample(range(64), rng.randint(1, 6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(2**bit for bit in flipped_bits)
        )
    fingerprints += [fingerprints[0] ^ (rng.getrandbits(11) << 53) for _ in range(900)]
    fingerprints = {fp - 2**63 for fp in fingerprints}
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(fp,) for fp in fingerprints]
    )
    edges = collect_sorted(find_hamming_edges(fingerprints_df, distance, max_leaves))
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, brute_force_edges(fingerprints, distance)
    )
    if max_leaves > len(fingerprints):
        assert len(edges) < (distance + 1) * len(fingerprints)


def test_keeps_one_row_per_cluster_and_preserves_schema(any_spark):
    text = generate_text(2, 600)
    rows = [
        (7, text),
        (3, text + " end"),
        (5, text.upper()),
        (8, generate_text(3, 600)),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(any_spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert [n for (n,) in collect_sorted(deduplicated_df, "doc_id")] == [
        None,
        3,
        8,
        9001,
        9004,
        9005,
        9005,
    ]


def test_empty_table(spark):
    assert collect_sorted(drop_near_duplicates(documents(spark, []))) == []
