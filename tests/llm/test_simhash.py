"""Tests for SimHash, vantage-point search and connected components against brute-force references."""

import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import example, given, settings
from hypothesis import strategies as st

from candlewick.llm import queries, simhash, vantage
from candlewick.llm.components import connected_components, find_local_roots
from candlewick.settings import overridden
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    make_df,
    ids,
    prose,
    read_rows,
)
from tests.support import LARGE_TABLE_STRATEGIES


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, 1)) if tokens
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        2**bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & 2**bit) > len(hashes)
    )


def brute_force_close_pairs(points, radius):
    points = np.asarray(points).view(np.uint64)
    neighbors = (
        np.flatnonzero(np.bitwise_count(points ^ point) <= radius) for point in points
    )
    return [
        (a, b) for a, indices in enumerate(neighbors) for b in indices.tolist() if a < b
    ]


def reference_connected_components(labels, edges):
    labels = list(labels)
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def clustered_points():
    """Generate random fingerprints, chains of near-duplicates, and one dense cluster."""
    rng = np.random.default_rng(3)
    chains = [np.frombuffer(rng.bytes(8 * 250), np.int64)]
    for _ in range(4):
        chains.append(
            chains[-1] ^ np.bitwise_xor.reduce(1 << rng.integers(64, size=(2, 250)))
        )
    dense_cluster = [sum(2**bit for bit in bits) for bits in combinations(range(12), 3)]
    return np.unique(np.concatenate([*chains, dense_cluster]))


@settings(deadline=None)
@given(st.text("aAbÉé😀 \n\x0b\x1c\u00a0\u0085", max_size=25))
@example("same same same " * 400 + "and a few others")
def test_fingerprint_matches_reference(text):
    assert simhash.SimHashConfig().fingerprint(
        text.encode()
    ) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 4])
def test_vantage_point_search_matches_brute_force(radius):
    points = clustered_points()
    batches = list(vantage.find_pairs_within_radius(points, radius))
    expected = brute_force_close_pairs(points, radius)
    assert len(batches) > 8
    assert sorted(pair for batch in batches for pair in zip(*batch)) == expected
    roots = find_local_roots(len(points), batches)
    assert roots.tolist() == reference_connected_components(
        range(len(points)), expected
    )


def test_multi_pass_sharding_preserves_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vantage, "_LEVELS_PER_PASS", 3)
    points = clustered_points().tolist()
    df = make_df(spark, [(point,) for point in points * 2], "fingerprint long")
    actual = simhash.find_fingerprint_pairs(
        df, simhash.SimHashConfig(shard_rows=200)
    ).collect()
    expected = [(points[a], points[b]) for a, b in brute_force_close_pairs(points, 2)]
    assert sorted(row[:2] for row in actual) == expected

    shard_sizes = (
        vantage.assign_overlapping_shards(df.distinct(), 2, 600)
        .groupBy("shard")
        .count()
        .collect()
    )
    assert len(shard_sizes) > 2 and max(size for _, size in shard_sizes) <= 600


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = [5, 11, 2, 9, 4, 12, 1, 8]
    edges = [*zip(chain, chain[1:]), *((99, leaf) for leaf in range(50, 70)), (99, 50)]
    df = make_df(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    expected = {node: 1 for node in chain if node != 1} | dict.fromkeys(
        [*range(51, 70), 99], 50
    )
    assert sorted(connected_components(df).collect()) == sorted(expected.items())


def test_near_duplicates_match_reference_on_larger_corpus(spark, larger_corpus):
    docs = read_rows(larger_corpus, "documents")
    fingerprints = np.array(
        [reference_fingerprint(row["text"]) for row in docs], np.uint64
    )
    doc_ids = [row["doc_id"] for row in docs]
    component_ids = reference_connected_components(
        doc_ids, brute_force_close_pairs(fingerprints, 2)
    )
    actual = queries.near_duplicates(spark, larger_corpus).collect()
    expected = zip(doc_ids, (f"{value:016x}" for value in fingerprints), component_ids)
    assert sorted(row[:3] for row in actual) == sorted(expected)
    assert len(set(component_ids)) < len(set(fingerprints))
    assert all(
        row.component_size == component_ids.count(row.component_id) for row in actual
    )


def test_handles_edge_cases_and_skewed_duplicate_group(spark):
    duplicates = [
        (None, prose(50, "hot")),
        *((n, prose(50, "hot").upper()) for n in range(7, 27)),
    ]
    docs = make_documents(
        spark, [*duplicates, *EDGE_CASE_DOCUMENTS], "fingerprint", "first", "root"
    )
    with overridden(spark, LARGE_TABLE_STRATEGIES):
        actual = simhash.find_near_duplicate_groups(docs).collect()
    assert ids(actual) == ids([*duplicates, *EDGE_CASE_DOCUMENTS])
    component_sizes = {(row.component_id, row.component_size) for row in actual}
    assert component_sizes == {
        (7, 21),
        (901, 3),
        (904, 1),
        (905, 2),
        (906, 1),
        (None, 1),
    }


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicate_groups(make_documents(spark, [])).collect() == []
