import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from stallbook.llm import arrays, bit_planes, queries, simhash
from stallbook.llm.simhash import (
    SimHash,
    drop_simhash_duplicates,
    build_fingerprint_edges,
    cluster_by_simhash,
)
from tests.helpers import LazyParquetTables, get_data_folder, collect_sorted_tuples
from tests.helpers import override_spark_conf as session_settings
from tests.llm.corpus import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split_on_whitespace,
    table,
    add_conflicting_columns,
)


def reference_fingerprint(text, shingle_words=4):
    words = split_on_whitespace((text or "").translate(ASCII_LOWER))
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(
            " ".join(words[start : start + shingle_words]).encode(), 42
        )
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def group_by_hamming_distance(fingerprints, radius):
    return find_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(set(fingerprints), 2)
            if (a ^ b).bit_count() <= radius
        ],
    )


def brute_force_groups(rows, radius=4, shingle_words=4):
    fingerprints = [reference_fingerprint(text, shingle_words) for _, text in rows]
    groups = group_by_hamming_distance(fingerprints, radius)
    docs_with_ids = [
        (doc_id, fingerprint)
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, other in docs_with_ids
                    if other in groups[fingerprint]
                ),
                default=None,
            ),
        )
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]


def collect_unsigned_groups(groups_df):
    return [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in collect_sorted_tuples(groups_df)
    ]


def generate_fingerprint_cluster(seed, size, n_bits, max_flips):
    """Generate up to `size` distinct fingerprints around a random centre.

    Each differs from the centre in at most `max_flips` of the same `n_bits` bit positions.
    """
    rng = random.Random(seed)
    centre = rng.getrandbits(64)
    bit_positions = rng.sample(range(64), n_bits)
    return {
        centre
        ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(0, max_flips)))
        for _ in range(size)
    }


def test_simhash_query_matches_brute_force(spark):
    folder = get_data_folder("sf0.001")
    rows = [
        (row["doc_id"], row["text"]) for row in LazyParquetTables(folder)["documents"]
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in brute_force_groups(rows)
    ]
    assert collect_sorted_tuples(queries.simhash_components(spark, folder)) == sorted(
        expected
    )
    assert any(doc_id != component for doc_id, _, component in expected)


@pytest.mark.parametrize("radius, shingle_words", [(4, 4), (9, 1)])
def test_clustering_handles_near_duplicates_edge_cases_and_long_texts(
    spark, radius, shingle_words
):
    words = generate_text(1, 400).split()
    near_duplicates = [
        " ".join(words[step:] + generate_text(2, step).split())
        for step in range(0, 60, 2)
    ]
    tie_cases = ["a b c d e", "A  B\tC D\nE ", "one two three", "la " * 50]
    texts = [*near_duplicates, *tie_cases, *EDGE_CASE_TEXTS, generate_text(3, 70_000)]
    clusters_df = cluster_by_simhash(
        documents(spark, texts), SimHash(shingle_words, radius)
    )
    assert collect_unsigned_groups(clusters_df) == brute_force_groups(
        list(enumerate(texts)), radius, shingle_words
    )


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    a, b, c = (generate_text(seed, 50) for seed in range(3))
    rows = [(None, a), (None, c), (1, b), (2, a), (2, a), (3, a), (3, b)]
    docs_df = add_conflicting_columns(
        table(spark, rows), "fingerprint", "component_id", "bucket"
    )
    assert sorted(
        collect_unsigned_groups(cluster_by_simhash(docs_df)), key=str
    ) == sorted(brute_force_groups(rows), key=str)
    deduplicated_df = drop_simhash_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "fingerprint") == [
        (doc_id, "extra") for doc_id in (None, None, 1, 2, 2)
    ]


def test_splitting_oversized_buckets_preserves_components(spark):
    fingerprints = sorted(
        generate_fingerprint_cluster(1, 300, 30, 9)
        | generate_fingerprint_cluster(2, 150, 8, 8)
        | generate_fingerprint_cluster(3, 100, 64, 32)
    )
    signed_df = table(
        spark,
        zip(np.array(fingerprints, np.uint64).view(np.int64).tolist()),
        "fingerprint long",
    )
    config = SimHash(radius=3, max_bucket=40)
    bucket_sizes = collect_sorted_tuples(
        simhash._assign_bounded_buckets(signed_df, config).groupBy("bucket").count(),
        "count",
    )
    assert bucket_sizes[-1] <= (40,)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    ):
        edges = [
            (a % 2**64, b % 2**64)
            for a, b in collect_sorted_tuples(
                build_fingerprint_edges(signed_df, config)
            )
        ]
    assert find_connected_components(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, 3
    )
    assert len(edges) < sum(size for (size,) in bucket_sizes)


@settings(max_examples=60, deadline=None)
@given(
    st.integers(0, 2**32), st.integers(0, 200), st.integers(0, 17), st.integers(1, 5)
)
def test_bit_plane_search_matches_brute_force_within_each_bucket(
    seed, size, radius, n_buckets
):
    fingerprints = list(generate_fingerprint_cluster(seed, size, 64, radius + 2))
    buckets = np.sort(
        np.random.default_rng(seed).integers(n_buckets, size=len(fingerprints))
    )
    pair_batches = bit_planes.find_pairs_within_radius(
        np.array(fingerprints, np.uint64),
        np.searchsorted(buckets, buckets, "right"),
        radius,
    )
    assert [pair for left, right in pair_batches for pair in zip(left, right)] == [
        (i, j)
        for i, j in combinations(range(len(fingerprints)), 2)
        if buckets[i] == buckets[j]
        and (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


def test_block_scan_exits_early_when_all_lanes_exceed_radius():
    first_planes = bit_planes.to_bit_planes(np.full(64, 0xFF, np.uint64))[:8]
    probe = np.zeros(1, np.uint64)
    lanes = np.full(1, bit_planes.ALL_LANES_MASK)
    assert not len(
        bit_planes.find_lanes_within_radius(
            first_planes, probe, np.zeros(1, int), lanes, 4
        )[0]
    )


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_union_components_uses_minimum_node_as_root(edges):
    roots = arrays.union_components(
        np.arange(20), *np.array(edges, int).reshape(-1, 2).T
    )
    assert roots.tolist() == [
        min(component)
        for component in find_connected_components(range(20), edges).values()
    ]


@pytest.mark.parametrize(
    "wrong", [{"shingle_words": 0}, {"radius": -1}, {"max_bucket": 15}]
)
def test_rejects_invalid_config(wrong):
    with pytest.raises(ValueError):
        SimHash(**wrong)
