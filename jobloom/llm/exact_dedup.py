"""Exact deduplication that avoids shuffling heavy hitters, using only DataFrame functions.

Texts are duplicates if they match after removing ASCII whitespace; null is treated as empty. Each
group keeps the longest original text, with ties broken by the smallest ``doc_id`` (nulls last).

A Misra-Gries summary finds candidate heavy-hitter digests, which are then counted exactly. The
canonical keys of confirmed heavy hitters are broadcast, so their duplicates are resolved map-side.
The remaining digests, each covering at most ``1 / (counters + 1)`` of the rows, are grouped with a
regular shuffle. The text itself is never shuffled to find the groups.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobloom.llm.documents import apply_verdicts, clean_text, doc_key
from jobloom.operators.sizing import repartition_if_small
from jobloom.session import materialize

DEFAULT_NUM_COUNTERS = 4096

_WHITE_SPACE = " \t\n\v\f\r"
_ROWS_PER_SUMMARY = 1_000_000
_SUMMARIES_PER_MERGE = 64


def exact_duplicate_groups(
    docs: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept, text_sha256 and is_frequent for each input row.

    Rows with the same id and text all count towards ``group_size`` and get the same verdict. Empty
    input produces empty output.
    """
    verdicts, _ = _compute_verdicts_and_heavy_hitters(docs, counters)
    return verdicts.selectExpr(
        "doc_key.doc_id",
        "keep_key.doc_id AS keep_id",
        "group_size",
        "kept",
        "lower(hex(digest)) AS text_sha256",
        "is_frequent",
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Keep one row per distinct text, with all its columns, even when rows are fully identical."""
    verdicts, heavy_hitters = _compute_verdicts_and_heavy_hitters(docs, counters)
    prefiltered_docs = (
        docs.select(doc_key(), _text_digest(), F.struct("*").alias("doc"))
        .join(F.broadcast(heavy_hitters), "digest", "left")
        .filter("keep_key IS NULL OR keep_key = doc_key")
        .select("doc.*")
    )
    remaining_verdicts = verdicts.filter("kept OR NOT is_frequent")
    return apply_verdicts(
        prefiltered_docs, remaining_verdicts, F.expr("max(int(kept))")
    )


def misra_gries(df: DataFrame, column: str, counters: int, row_count: int) -> DataFrame:
    """Return up to ``counters`` candidate heavy hitters of ``column``, each with a ``weight``.

    A weight underestimates the true count by at most ``row_count / (counters + 1)``, so every value
    with a higher count is included. One summary is built per group of input partitions, and the
    summaries are merged in a tree (Agarwal et al., "Mergeable Summaries", PODS 2012).
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_summaries = max(parallelism, -(-row_count // _ROWS_PER_SUMMARY))
    weighted_items = df.selectExpr(
        column, f"spark_partition_id() % {num_summaries} AS summary", "1L AS weight"
    )
    summaries = _merge_and_prune_counters(weighted_items, column, counters)
    while num_summaries > 1:
        num_summaries = -(-num_summaries // _SUMMARIES_PER_MERGE)
        merged = summaries.withColumn("summary", F.col("summary") % num_summaries)
        summaries = _merge_and_prune_counters(merged, column, counters)
    return summaries.drop("summary")


def _merge_and_prune_counters(
    weighted_items: DataFrame, column: str, counters: int
) -> DataFrame:
    """Sum weights per value in each summary, then decrement until at most ``counters`` remain."""
    totals = weighted_items.groupBy("summary", column).agg(
        F.sum("weight").alias("weight")
    )
    weight_window = Window.partitionBy("summary").orderBy(F.desc("weight"))
    unbounded_window = weight_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = F.coalesce(
        F.nth_value("weight", counters + 1).over(unbounded_window), F.lit(0)
    )
    return totals.withColumn("weight", F.col("weight") - decrement).filter("weight > 0")


def _compute_verdicts_and_heavy_hitters(
    docs: DataFrame, counters: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row verdicts and the canonical keys of up to ``counters`` heavy-hitter digests."""
    texts = repartition_if_small(docs.select("doc_id", "text"))
    digests = materialize(
        texts.select(doc_key(), _text_digest(), F.length(clean_text()).alias("chars"))
    )
    row_count = digests.count()
    candidates = misra_gries(digests, "digest", counters, row_count)
    candidate_groups = _select_canonical_docs(
        digests.join(F.broadcast(candidates), "digest", "left_semi")
    )
    heavy_hitters = materialize(
        candidate_groups.filter(
            F.col("group_size") > max(1, row_count / (counters + 1))
        )
    )

    frequent_rows = digests.join(F.broadcast(heavy_hitters), "digest")
    rare_rows = digests.join(F.broadcast(heavy_hitters), "digest", "left_anti")
    verdicts = frequent_rows.withColumn("is_frequent", F.lit(True)).unionByName(
        rare_rows.join(_select_canonical_docs(rare_rows), "digest").withColumn(
            "is_frequent", F.lit(False)
        )
    )
    return verdicts.withColumn("kept", F.expr("doc_key = keep_key")), heavy_hitters


def _select_canonical_docs(digests: DataFrame) -> DataFrame:
    canonical_expr = (
        "min(struct(-chars AS shortness, doc_key.doc_id IS NULL AS nameless, doc_key))"
    )
    return digests.groupBy("digest").agg(
        F.expr(f"{canonical_expr}.doc_key AS keep_key"),
        F.count("*").alias("group_size"),
    )


def _text_digest() -> Column:
    # Literal replacement operates directly on UTF-8 bytes; a regex would decode every text.
    text = clean_text()
    for character in _WHITE_SPACE:
        text = F.replace(text, F.lit(character))
    return F.unhex(F.sha2(text, 256)).alias("digest")
