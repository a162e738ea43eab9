"""Detect mass duplicates: clusters of exact or near duplicates that form a large share of a language.

Each text has a signature of SuperMinHash values (the ``marks`` column), which ignores whitespace and
is mostly stable under small edits. A hash is *frequent* if many documents in the language have it,
and a text is a mass duplicate if most of its hashes are frequent. Detection only counts hashes, so
no pairwise document comparison is needed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.llm.arrays import list_array
from jobloom.llm.documents import join_by_size
from jobloom.llm.superminhash import band_hashes, shingle_sets, signatures
from jobloom.session import materialize

_SIGNATURE_SIZE = 16
_SHINGLE_WORDS = 5


def compute_signatures(texts: pa.Array) -> pa.ListArray:
    minhashes = signatures(*shingle_sets(texts, _SHINGLE_WORDS), _SIGNATURE_SIZE)
    hashes = band_hashes(minhashes, _SIGNATURE_SIZE).astype(np.int32)
    return list_array(hashes.ravel(), _SIGNATURE_SIZE * np.arange(len(texts) + 1))


def find_mass_duplicates(docs: DataFrame, threshold_percent: float) -> DataFrame | None:
    """Return the ``doc_key`` of each mass duplicate, or None if no hash is frequent.

    ``docs`` must have ``doc_key``, ``language``, ``marks`` and ``base_failed``. A hash is frequent
    if its repeat count exceeds ``threshold_percent`` of the language's non-failed rows. The
    ``leads`` output column flags each cluster's representative: its most typical text, preferring
    one that did not fail.
    """
    doc_counts = docs.groupBy("language").agg(
        F.expr("count_if(NOT base_failed) AS documents")
    )
    hashes = docs.withColumn("mark", F.explode("marks"))
    repeat_counts = hashes.groupBy("language", "mark").agg(
        F.expr("count(*) - 1 AS repeats")
    )
    is_frequent = 100 * F.col("repeats") > threshold_percent * F.col("documents")
    join_key = F.xxhash64("language", "mark").alias("mark")
    frequent = join_by_size(
        repeat_counts.filter("repeats > 0"), materialize(doc_counts), "language"
    ).filter(is_frequent)
    frequent = materialize(frequent.select(join_key, "repeats"))
    if frequent.isEmpty():
        return None

    matches = join_by_size(
        hashes.select("doc_key", "base_failed", join_key), frequent, "mark", "inner"
    )
    matched_hashes = F.expr("collect_set(struct(mark, repeats)) AS found")
    members = (
        matches.groupBy("doc_key", "base_failed")
        .agg(matched_hashes)
        .withColumn("size", F.size("found"))
    )
    members = materialize(members.filter(2 * F.col("size") > _SIGNATURE_SIZE))

    # Pick representatives by majority vote: each hash votes for its most typical text, so clusters
    # that share only a few hashes each keep their own representative.
    weight = "aggregate(found, 0L, (total, hit) -> total + hit.repeats) AS weight"
    candidate = (
        f"struct(NOT base_failed AS passed, {weight}, doc_key, size) AS candidate"
    )
    representatives = (
        members.selectExpr("explode(found.mark) AS mark", candidate)
        .groupBy("mark")
        .agg(F.max("candidate").alias("chosen"))
        .groupBy("chosen")
        .count()
        .selectExpr("chosen.doc_key", "2 * count > chosen.size AS leads")
    )
    flagged = join_by_size(
        members.select("doc_key"), materialize(representatives), "doc_key"
    )
    return materialize(flagged.fillna({"leads": False}))
