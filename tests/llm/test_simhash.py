from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.comparison import collect_sorted_rows
from tests.llm.corpora import make_documents_df, generate_text, read_texts
from trailset.llm.gray_index import GrayIndex, gray_rank
from trailset.llm.queries import simhash_groups
from trailset.llm.simhash import drop_near_duplicates, link_fingerprints


def reference_simhash(text: str) -> int:
    words = text.encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
        for i in range(max(len(words) - 3, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def find_close_pairs(
    fingerprints: list[int], max_distance: int = 4
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (a ^ b).bit_count() <= max_distance
    ]


def make_clustered_fingerprints(seed: int) -> np.ndarray:
    """Generate distinct fingerprints at Hamming distance 2 to 7 from one of four random cluster centres."""
    rng = np.random.default_rng(seed)
    fingerprints = set()
    for centre in rng.integers(0, 2**64, 4, np.uint64).tolist():
        for _ in range(150):
            flipped_bits = rng.choice(
                np.arange(0, 64, 3), rng.integers(2, 8), replace=False
            )
            fingerprints.add(centre ^ sum(1 << bit for bit in flipped_bits.tolist()))
    return np.array(sorted(fingerprints), np.uint64)


def test_query_matches_all_pairs_comparison(spark, corpus):
    doc_fingerprints = [
        (doc_id, reference_simhash(text)) for doc_id, text in read_texts(corpus)
    ]
    distinct_fingerprints = list({fingerprint for _, fingerprint in doc_fingerprints})
    components = reference_components(
        distinct_fingerprints, find_close_pairs(distinct_fingerprints)
    )
    expected = []
    for doc_id, fingerprint in doc_fingerprints:
        ids = [
            other_id
            for other_id, other_hash in doc_fingerprints
            if other_hash in components[fingerprint]
        ]
        expected.append(
            (
                doc_id,
                f"{fingerprint:016x}",
                min(set(ids) - {None}, default=None),
                len(ids),
            )
        )
    assert collect_sorted_rows(simhash_groups(spark, corpus)) == sorted(
        expected, key=repr
    )


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 77, 2**63, 2**64 - 1], np.uint64)
    assert gray_rank(ranks ^ (ranks >> 1)).tolist() == ranks.tolist()


@pytest.mark.parametrize("distance", [0, 1, 4, 6])
def test_index_finds_exactly_the_pairs_within_hamming_distance(distance):
    fingerprints = make_clustered_fingerprints(distance)
    index = GrayIndex(np.zeros(len(fingerprints), int), fingerprints)
    pair_indices = index.earlier_neighbours(np.arange(len(fingerprints)), distance)
    pairs = zip(*(index.fingerprints[indices].tolist() for indices in pair_indices))
    assert sorted(tuple(sorted(pair)) for pair in pairs) == find_close_pairs(
        fingerprints.tolist(), distance
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = make_clustered_fingerprints(9)
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": fingerprints.view(np.int64)})
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in collect_sorted_rows(
            link_fingerprints(fingerprints_df, 4, bucket_size=16)
        )
    ]
    nodes = fingerprints.tolist()
    assert reference_components(nodes, edges) == reference_components(
        nodes, find_close_pairs(nodes)
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = generate_text("original", 3000)
    rows = [
        (8, text),
        (5, text.upper()),
        (5, text.upper()),
        (None, text),
        (9, f"{text} more"),
        (7, generate_text(7, 90)),
    ]
    rows += [
        (None, generate_text("no id", 90)),
        (3, None),
        (2, " "),
        *((n, "a crowd of copies") for n in range(100, 1400)),
    ]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == [
        (100,),
        (2,),
        (5,),
        (7,),
        (None,),
    ]
