"""Test near-duplicate grouping against all-pairs comparison, and its steps in isolation."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from jobloom.llm import near_dedup
from jobloom.llm.arrays import hash64, lengths_to_offsets
from jobloom.llm.near_dedup import SimilarityConfig, near_duplicate_groups
from jobloom.llm.superminhash import signatures
from jobloom.llm.union_find import connected_components
from jobloom.session import session_settings
from tests import brute_force
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import create_dataframe, collect_sorted_rows

TRIGRAM_SIMILARITY = SimilarityConfig(shingle_words=3, threshold=0.85)


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return {tuple(words[start : start + shingle_size]) for start in starts}


def expected_groups(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text, *_ in rows}
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2)
        if (overlap := len(set_a & set_b))
        and 100 * overlap >= threshold_pct * len(set_a | set_b)
    ]
    labels = {
        doc_id: min(group)
        for group in brute_force.components(edges)
        for doc_id in group
    }
    return sorted(
        (d, len(shingle_sets[d]), labels.get(d, d), labels.get(d, d) == d)
        for d in shingle_sets
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture
def tangle(chance) -> list[tuple]:
    """Return variants on both sides of the threshold, an edit chain and texts sharing a passage."""
    original, passage, chain_text = (generate_text(chance, 120) for _ in range(3))
    texts = [
        apply_random_edits(chance, original, chance.randint(0, 5)) for _ in range(60)
    ]
    texts += [apply_random_edits(chance, text, 1) for text in texts[:30]]
    texts += [
        f"{passage} {generate_text(chance, chance.randint(5, 40))}" for _ in range(50)
    ]
    texts += [
        chain_text := apply_random_edits(chance, chain_text, 2) for _ in range(30)
    ]
    texts += [original.upper(), "One", "one", "one two", "ONE\ttwo", "É", "é", "", None]
    return list(zip(chance.sample(range(1000), len(texts)), texts))


def test_groups_match_all_pairs_reference(spark, tangle):
    groups_df = near_duplicate_groups(documents(spark, tangle)).drop("doc_key")
    assert collect_sorted_rows(groups_df) == expected_groups(tangle, 5, 80)


def test_tiling_candidate_groups_preserves_matches(spark, tangle, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE_SHINGLES", 8000)
    groups_df = near_duplicate_groups(
        documents(spark, tangle), TRIGRAM_SIMILARITY
    ).drop("doc_key")
    assert collect_sorted_rows(groups_df) == expected_groups(tangle, 3, 85)


def test_hot_buckets_of_near_duplicates_or_shared_passages_skip_tile_pairing(
    spark, chance, monkeypatch
):
    monkeypatch.setattr(near_dedup, "TILE_SHINGLES", 80_000)
    monkeypatch.setattr(near_dedup, "_tile_pairs", pytest.fail)
    original = generate_text(chance, 200)
    passage = generate_text(chance, 80)
    texts = [apply_random_edits(chance, original, 1) for _ in range(600)]
    texts += [passage + "".join(f" {n}-{i}" for i in range(20)) for n in range(600)]
    groups_df = near_duplicate_groups(
        documents(spark, enumerate(texts)), TRIGRAM_SIMILARITY
    )
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == [
        (n, n * (n >= 600)) for n in range(1200)
    ]


def test_replicates_large_group_leader_to_tiles_across_partitions(spark, as_if_large):
    candidates_df = spark.range(4000).selectExpr("0L AS leader", "id AS node")
    shingles_df = candidates_df.selectExpr("node", "array(node) AS shingles")
    members_df = near_dedup._assign_tiles(
        candidates_df, create_dataframe(spark, [(0, 200)], "leader long, tiles long")
    )
    assignments = to_multiset(
        near_dedup._with_shingles(members_df, shingles_df),
        "node",
        "tile",
        "spark_partition_id()",
    )
    assert sorted(node for node, _, _ in assignments.elements() if node) == list(
        range(1, 4000)
    )
    assert sorted(tile for node, tile, _ in assignments.elements() if not node) == list(
        range(200)
    )
    assert (
        max(
            Counter(
                partition_id for node, _, partition_id in assignments if not node
            ).values()
        )
        < 80
    )


def test_jaccard_threshold_is_exact(spark):
    lengths = {"a": (22, 19), "b": (1002, 851)}
    texts = [
        " ".join(f"{k}{n}" for n in range(size)) for k in lengths for size in lengths[k]
    ]
    groups_df = near_duplicate_groups(
        documents(spark, enumerate(texts)), TRIGRAM_SIMILARITY
    )
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_handles_edge_case_rows(spark, without_broadcasts):
    groups_df = near_duplicate_groups(
        with_clashing_columns(documents(spark, make_edge_case_rows()))
    )
    singletons = [
        (doc_id, doc_id, True) for doc_id in (1, None, None, 3, 4, 5, -(2**63), 7)
    ]
    grouped = [(1, 1, True), (1, 1, True), (2, 1, False), (None, 1, False)]
    grouped += [(6, 6, True), (2**63 - 1, 6, False)]
    assert to_multiset(groups_df, "doc_id", "component_id", "kept") == Counter(
        singletons + grouped
    )


def test_handles_empty_input(spark):
    assert collect_sorted_rows(near_duplicate_groups(documents(spark, []))) == []


@pytest.mark.parametrize("set_size", [1, 3, 40, 500])
def test_signature_with_early_stopping_matches_full_permutations(set_size):
    size = 24
    elements = np.arange(set_size, dtype=np.uint64)
    expected = [2**64] * size
    for hashes in zip(*(hash64(elements, rank).tolist() for rank in range(size))):
        slots = list(range(size))
        for rank, hash_value in enumerate(hashes):
            swap_index = rank + (hash_value >> 40) * (size - rank) // 2**24
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            expected[slots[rank]] = min(
                expected[slots[rank]], rank * 2**40 + hash_value % 2**40
            )
    assert (
        signatures(elements, np.array([0, 0, set_size]), size)[1].tolist() == expected
    )


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    num_pairs, signature_size = 2000, 128
    overlapping_sets = np.r_[0:30, 10:40] + 100 * np.arange(num_pairs)[:, None]
    signature_matrix = signatures(
        overlapping_sets.ravel(),
        lengths_to_offsets([30] * 2 * num_pairs),
        signature_size,
    )
    estimates = (signature_matrix[::2] == signature_matrix[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / signature_size


def test_connected_components_merge_across_forests_and_partitions(
    spark, chance, monkeypatch
):
    monkeypatch.setattr("jobloom.llm.union_find.EDGES_PER_FOREST", 50)
    path = chance.sample(range(1000, 1300), 300)
    edges = [
        *zip(path, path[1:]),
        *((0, leaf) for leaf in range(1, 200)),
        (1, 0),
        (500, 500),
    ]
    edges += [tuple(chance.sample(range(2000, 2300), 2)) for _ in range(120)]
    chance.shuffle(edges)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    ):
        labels = collect_sorted_rows(
            connected_components(create_dataframe(spark, edges, "a long, b long"))
        )
    nodes_by_label = brute_force.group_by_key((label, node) for node, label in labels)
    assert set(map(frozenset, nodes_by_label.values())) == brute_force.components(edges)
    assert len(labels) == len(dict(labels))
