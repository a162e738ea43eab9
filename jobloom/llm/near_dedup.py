"""Detect near duplicates with SuperMinHash LSH, verifying candidates on their full shingle sets.

Documents with identical shingle sets collapse into one node. The smallest node in each LSH bucket
is its *leader*, and buckets with the same leader form a *candidate group*. Candidate pairs are never
materialized: each task takes one *tile* (a partition of a group), compares the members that are not
yet connected, and returns a spanning forest. Groups that span several tiles get an exact second pass.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.llm.arrays import (
    factorize,
    list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from jobloom.llm.documents import (
    apply_verdicts,
    join_by_size,
    select_keyed_texts,
    map_texts,
)
from jobloom.llm.overlap import count_shared_shingles
from jobloom.llm.superminhash import band_hashes, shingle_sets, signatures
from jobloom.llm.union_find import connected_components, relabel
from jobloom.operators.dedup import first_per_key
from jobloom.operators.joins import skew_join
from jobloom.session import materialize

# Approximate shingles per tile. Each member adds a fixed overhead, to bound the members per tile.
TILE_SHINGLES = 500_000
_MEMBER_COST = 2500

# Sort key for choosing a representative document: ascending id, nulls last.
_PRECEDENCE = "struct(doc_key.doc_id IS NULL AS nameless, doc_key)"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching and LSH candidate generation.

    Attributes:
        shingle_words: Number of words per shingle.
        threshold: Minimum Jaccard similarity for two shingle sets to match, compared exactly.
        bands: Number of LSH bands. A pair is a candidate if its signatures match in any band.
        miss_rate: Maximum false negative rate for a pair exactly at the threshold. Bands use as
            many rows as this allows. More similar pairs are missed far less often.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 36
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or self.shingle_words < 1
            or not 1 <= self.bands <= 1024
        ):
            raise ValueError(f"not a usable similarity: {self}")

    @property
    def band_rows(self) -> int:
        miss_rates = {
            rows: (1 - self.threshold**rows) ** self.bands for rows in range(1, 17)
        }
        return max(
            (rows for rows, rate in miss_rates.items() if rate <= self.miss_rate),
            default=1,
        )

    def reached(self, part, total):
        """Return whether ``part / total`` meets the threshold, for integer arrays or columns."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return part * ratio.denominator >= total * ratio.numerator


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row of ``docs`` to a connected component of near duplicates.

    The output has one row per input row, with doc_id, n_shingles, component_id, kept and doc_key.
    ``component_id`` is the smallest ``doc_id`` in the component (nulls last), and that document is
    kept. A text that is null or has no words matches nothing. Rows with the same id and text get
    the same result, and empty input gives empty output.
    """
    texts = select_keyed_texts(docs)
    sketches = materialize(_compute_sketches(texts, similarity))
    nodes = sketches.filter("n_shingles > 0").groupBy("set_digest", "n_shingles")
    nodes = nodes.agg(
        F.expr(f"min({_PRECEDENCE}).doc_key AS doc_key"),
        F.expr("first(buckets) AS buckets"),
        F.count("*").alias("documents"),
    )
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))

    groups = materialize(_find_candidate_groups(nodes))
    candidates = nodes.join(groups.select("node"), "node", "left_semi").select(
        "node", "doc_key"
    )
    shingles = materialize(
        _build_candidate_shingles(texts, materialize(candidates), similarity)
    )
    labels = _find_verified_components(groups, shingles, similarity)

    duplicates = join_by_size(nodes, labels, "node").filter(
        "documents > 1 OR component IS NOT NULL"
    )
    duplicates = duplicates.selectExpr(
        "set_digest", "doc_key", "coalesce(component, node) AS component"
    )
    representatives = duplicates.groupBy("component").agg(
        F.expr(f"min({_PRECEDENCE}).doc_key AS head")
    )
    representatives = join_by_size(
        duplicates, materialize(representatives), "component"
    ).select("set_digest", "head")
    return join_by_size(
        sketches, materialize(representatives), "set_digest"
    ).selectExpr(
        "doc_key.doc_id",
        "n_shingles",
        "coalesce(head, doc_key).doc_id AS component_id",
        "coalesce(head, doc_key) = doc_key AS kept",
        "doc_key",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs`` to one row per :func:`near_duplicate_groups` group, keeping all columns."""
    return apply_verdicts(
        docs, near_duplicate_groups(docs, similarity), F.expr("max(int(kept))")
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    bands = similarity.bands
    signature_size = similarity.bands * similarity.band_rows

    def sketch_batch(batch: pa.Array) -> tuple:
        shingles, offsets = shingle_sets(batch, similarity.shingle_words)
        digests = [
            xxhash.xxh3_128_digest(shingle_set)
            for shingle_set in np.split(shingles, offsets[1:-1])
        ]
        buckets = band_hashes(
            signatures(shingles, offsets, signature_size, similarity.seed), bands
        )
        buckets = list_array(buckets.ravel(), bands * np.arange(len(batch) + 1))
        return np.diff(offsets), digests, buckets

    return map_texts(
        texts, sketch_batch, "n_shingles long, set_digest binary, buckets array<long>"
    )


def _find_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return ``leader``, ``node`` and ``cost`` rows such that every candidate pair shares a group."""
    members = nodes.selectExpr(
        "node", f"n_shingles + {_MEMBER_COST} AS cost", "explode(buckets) AS bucket"
    )
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    shared_buckets = materialize(buckets.filter("n > 1").drop("n"))
    return (
        join_by_size(members, shared_buckets, "bucket", "inner")
        .select("leader", "node", "cost")
        .distinct()
    )


def _build_candidate_shingles(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute ``shingles`` for each candidate ``node``. Non-candidate shingles are never stored."""

    def shingle_batch(batch: pa.Array) -> tuple:
        shingles, offsets = shingle_sets(batch, similarity.shingle_words)
        return (list_array(shingles.view(np.int64), offsets),)

    candidate_texts = first_per_key(
        join_by_size(texts, candidates, "doc_key", "inner"), ["node"], ["doc_key"]
    )
    return map_texts(
        candidate_texts.select("node", "text"), shingle_batch, "shingles array<long>"
    )


def _find_verified_components(
    groups: DataFrame, shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and ``component`` for every node with a verified match."""
    tile_count = F.ceil(F.sum("cost") / TILE_SHINGLES).alias("tiles")
    large_groups = materialize(
        groups.groupBy("leader").agg(tile_count).filter("tiles > 1")
    )
    labels = connected_components(
        _find_spanning_edges(_assign_tiles(groups, large_groups), shingles, similarity)
    )
    if large_groups.isEmpty():
        return labels

    members = join_by_size(groups, large_groups, "leader", "left_semi").withColumn(
        "component", F.col("node")
    )
    unresolved = _find_unresolved_members(
        materialize(relabel(members, labels)), shingles, similarity
    )
    if unresolved.isEmpty():
        return labels
    merges = connected_components(
        _find_spanning_edges(_tile_pairs(unresolved), shingles, similarity)
    )
    return materialize(relabel(labels, merges).unionByName(merges).distinct())


def _assign_tiles(groups: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Hash-partition each candidate group into tiles, replicating its leader to every ``tile``.

    This connects a large cluster of near duplicates in linear time. Leader rows are derived from
    each tile's members, so no single task has to generate all of them.
    """
    members = join_by_size(groups.filter("node != leader"), large_groups, "leader")
    tile = "pmod(xxhash64(node), coalesce(tiles, 1)) AS tile"
    members = materialize(members.selectExpr("leader", "node", tile))
    leaders = members.selectExpr("leader", "leader AS node", "tile").distinct()
    return members.unionByName(leaders).withColumn("component", F.col("node"))


def _find_unresolved_members(
    members: DataFrame, shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of large groups that could still match another component.

    A match requires the fraction of a node's shingles found in other components to meet the
    threshold. This prunes complete clusters, and documents that only share a passage, in linear time.
    """
    nodes = members.select("node", "component", "cost").distinct()
    block_count = -(-nodes.select(F.sum("cost")).first()[0] // TILE_SHINGLES)
    overlaps = count_shared_shingles(nodes.join(shingles, "node"), block_count)
    candidates = overlaps.filter(similarity.reached(F.col("foreign"), F.col("size")))
    return materialize(members.join(candidates, "node", "left_semi"))


def _tile_pairs(members: DataFrame) -> DataFrame:
    """Assign tiles so that every cross-component pair in a candidate group shares a ``tile``.

    The group's largest component is its ``core``. Non-core blocks (``rim_blocks``) are paired with
    every block; two core blocks are never paired.
    """
    component_costs = members.groupBy("leader", "component").agg(
        F.sum("cost").alias("cost")
    )
    layout = component_costs.groupBy("leader").agg(
        F.expr("max(struct(cost, component)).component AS core"),
        F.ceil(F.max("cost") / TILE_SHINGLES).alias("core_blocks"),
        F.ceil((F.sum("cost") - F.max("cost")) / TILE_SHINGLES).alias("rim_blocks"),
    )
    with_layout = join_by_size(
        members, materialize(layout.filter("rim_blocks > 0")), "leader", "inner"
    )
    in_core = F.expr("component = core")
    block_count = F.expr("rim_blocks + core_blocks")
    block_id = F.when(in_core, F.expr("rim_blocks + pmod(xxhash64(node), core_blocks)"))
    block_id = block_id.otherwise(F.expr("pmod(xxhash64(node), rim_blocks)"))
    pair_count = F.when(in_core, F.col("rim_blocks")).otherwise(block_count)
    return (
        with_layout.withColumn("other", F.explode(F.sequence(F.lit(0), pair_count - 1)))
        .withColumn(
            "tile",
            F.least(block_id, "other") * block_count + F.greatest(block_id, "other"),
        )
        .select("leader", "node", "component", "tile")
    )


def _with_shingles(members: DataFrame, shingles: DataFrame) -> DataFrame:
    """Add the ``shingles`` column, using a skew join because a node can appear in many tiles."""
    return skew_join(members, shingles, "node", spread_by="tile", how="inner")


def _find_spanning_edges(
    members: DataFrame, shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, similarity)

    tiles = _with_shingles(members, shingles).groupBy("leader", "tile")
    return materialize(tiles.applyInArrow(find_edges, "a long, b long"))


def _find_tile_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return spanning forest edges that connect components with similar members in this tile."""
    shingles = tile["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    row_ids = offsets_to_segment_ids(lengths_to_offsets(sizes))
    codes, _ = factorize(shingles.flatten().to_numpy())
    is_shared = np.bincount(codes)[codes] > 1
    is_candidate = similarity.reached(
        np.bincount(row_ids[is_shared], minlength=len(sizes)), sizes
    )

    # Only shared shingles can be in an intersection, so only they get a bit in the member bitsets.
    mask = is_shared & is_candidate[row_ids]
    bit_indices, distinct_codes = factorize(codes[mask])
    bitsets = np.zeros((len(sizes), len(distinct_codes) // 64 + 1), np.uint64)
    word_indices = row_ids[mask] * bitsets.shape[1] + bit_indices // 64
    np.add.at(
        bitsets.reshape(-1),
        word_indices,
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )

    labels = tile["component"].to_numpy().copy()
    members = np.flatnonzero(is_candidate)
    src = []
    dst = []
    for position, member in enumerate(members, start=1):
        others = members[position:]
        others = others[labels[others] != labels[member]]
        if not len(others):
            continue
        intersection = np.bitwise_count(bitsets[others] & bitsets[member]).sum(
            axis=1, dtype=np.int64
        )
        is_similar = similarity.reached(
            intersection, sizes[others] + sizes[member] - intersection
        )
        matched_labels = np.unique(labels[others[is_similar]])
        src += [labels[member]] * len(matched_labels)
        dst += matched_labels.tolist()
        labels[np.isin(labels, matched_labels)] = labels[member]
    return pa.table({"a": pa.array(src, pa.int64()), "b": pa.array(dst, pa.int64())})
