"""Mix sources to target weights, fitting each source's token budget as a subset-sum problem.

Each source is repeated for as many full epochs as its target allows. The remainder depends only on
the histogram of document lengths: a bounded knapsack chooses how many documents of each length fit
the budget, and that many are then sampled in a seeded order.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from jobloom.llm.documents import WORD_PATTERN, apply_verdicts, clean_text, doc_key
from jobloom.operators.sizing import repartition_if_small
from jobloom.session import materialize

# Tokens of each budget reserved for the knapsack solver. The rest are sampled proportionally from
# every length, which preserves the source's length distribution.
KNAPSACK_TOKENS = 1 << 16
# Documents of the same source and length are ranked in this many buckets to guard against skew.
_NUM_BUCKETS = 4096
# Duplicate rows are collapsed for planning, then expanded again in chunks of this many rows.
_ROWS_PER_PIECE = 100_000

_QUOTA_SCHEMA = (
    "source string, size long, source_size long, target double, epochs long, quota long"
)


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Build a sampling plan with one row per row of ``docs``.

    The output columns are doc_id, source, size, source_size, target, copies and doc_key.

    Args:
        docs: Has ``doc_id``, ``text`` and ``source``. Null is treated as its own source, and
            duplicate rows count as separate documents. Empty input gives an empty plan.
        weights: Has ``source`` and ``weight``. Weights for the same source are summed. A source
            without a positive weight is excluded from the mixture.
        budget_ratio: Total token budget, as a multiple of the token count of ``docs``.
        max_epochs: Caps each target at this multiple of its source's size. The excess is
            redistributed by weight.
        seed: Sampling seed. The sample does not depend on row order.
        size: Token count per document, defaulting to the word count. Documents with a null or zero
            count are never sampled.
    """
    size = F.regexp_count(clean_text(), F.lit(WORD_PATTERN)) if size is None else size
    size = F.greatest(size.cast("long"), F.lit(0)).alias("size")
    # Wrap the source in a struct to get a null-safe join key.
    source_key = F.struct(F.col("source").cast("string").alias("source")).alias("pool")
    doc_sizes = repartition_if_small(docs).select(doc_key("source"), source_key, size)
    doc_sizes = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("equal_rows"))
    )
    doc_sizes = doc_sizes.withColumn("draw", F.xxhash64(F.lit(seed), "doc_key"))
    doc_sizes = doc_sizes.withColumn("lot", F.pmod("draw", F.lit(_NUM_BUCKETS)))

    doc_count = F.sum("equal_rows").alias("documents")
    histogram = materialize(doc_sizes.groupBy("pool", "size").agg(doc_count))
    weights = (
        weights.select(source_key, "weight")
        .groupBy("pool")
        .agg(F.sum("weight").alias("weight"))
    )
    targets = _compute_source_targets(histogram, weights, budget_ratio, max_epochs)
    quotas = (
        histogram.join(targets, "pool")
        .selectExpr("* EXCEPT (pool)", "pool.source", f"xxhash64({seed}, pool) AS seed")
        .groupBy("source")
        .applyInArrow(_fit_source_budget, _QUOTA_SCHEMA)
        .select(source_key, "size", "source_size", "target", "epochs", "quota")
    )

    bucket_window = Window.partitionBy("pool", "size").orderBy("lot")
    buckets = (
        doc_sizes.groupBy("pool", "size", "lot")
        .agg(doc_count)
        .join(quotas, ["pool", "size"])
    )
    buckets = buckets.withColumn("quota", _remaining_quota("documents", bucket_window))
    doc_window = Window.partitionBy("pool", "size", "lot").orderBy("draw", "doc_key")
    doc_quotas = doc_sizes.join(buckets, ["pool", "size", "lot"])
    doc_quotas = doc_quotas.withColumn(
        "quota", _remaining_quota("equal_rows", doc_window)
    )
    return _explode_duplicates(doc_quotas).selectExpr(
        "doc_key.doc_id",
        "pool.source",
        "size",
        "source_size",
        "target",
        "epochs + int(row < quota) AS copies",
        "doc_key",
    )


def apply_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat or drop rows of ``docs`` as planned by :func:`plan_mixture`, keeping all columns."""
    return apply_verdicts(docs, plan, F.sum("copies"), "source")


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents of each length to select to fill ``budget`` tokens.

    ``lengths`` must be positive, and ``counts`` gives the number of documents available for each.
    """
    total_tokens = int(lengths @ counts)
    if budget >= total_tokens:
        return counts
    proportional_budget = max(0, budget - KNAPSACK_TOKENS)
    fractional_part, integer_part = np.modf(
        counts * (proportional_budget / total_tokens)
    )
    selected = integer_part.astype(np.int64)
    # Always rounding down would never select a rare length, so round some counts up at random.
    order = np.argsort(-fractional_part / (1 - rng.random(len(lengths))), kind="stable")
    selected[
        order[np.cumsum(lengths[order]) <= proportional_budget - selected @ lengths]
    ] += 1
    return selected + _solve_knapsack(
        lengths, counts - selected, budget - int(selected @ lengths), rng
    )


def _solve_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Solve a bounded knapsack for the total closest to ``budget``, preferring the lower on ties."""
    limit = budget + min(budget, int(lengths.max()))
    reachable = np.zeros(limit + 1, bool)
    reachable[0] = True
    # For each sum, record the (length index, document count) of the chunk that first reached it.
    backpointers = np.zeros((limit + 1, 2), np.int32)
    for index in rng.permutation(len(lengths)):
        available = min(counts[index], limit // lengths[index])
        chunk_size = 1
        # Binary splitting: chunks of 1, 2, 4, ... documents can form any available count.
        while available and not reachable[budget]:
            chunk_size = min(chunk_size, available)
            tokens = chunk_size * lengths[index]
            new_sums = (
                np.flatnonzero(reachable[: limit + 1 - tokens] & ~reachable[tokens:])
                + tokens
            )
            reachable[new_sums], backpointers[new_sums] = True, (index, chunk_size)
            available = available - chunk_size
            chunk_size = 2 * chunk_size

    sums = np.flatnonzero(reachable)
    remaining_tokens = sums[np.abs(sums - budget).argmin()]
    selected = np.zeros_like(counts)
    while remaining_tokens:
        index, chunk_size = backpointers[remaining_tokens]
        selected[index] += chunk_size
        remaining_tokens -= chunk_size * lengths[index]
    return selected


def _remaining_quota(count_col: str, window: WindowSpec) -> Column:
    """Return ``quota`` minus the sum of ``count_col`` over the preceding rows in ``window``."""
    return F.col("quota") - F.sum(count_col).over(window) + F.col(count_col)


def _explode_duplicates(collapsed: DataFrame) -> DataFrame:
    """Repeat each row ``equal_rows`` times, adding a zero-based index in ``row``."""
    chunk_starts = F.expr(f"explode(sequence(0L, equal_rows - 1, {_ROWS_PER_PIECE}))")
    row_indices = F.expr(
        f"explode(sequence(first, least(first + {_ROWS_PER_PIECE}, equal_rows) - 1))"
    )
    chunks = collapsed.withColumn("first", chunk_starts).repartition("doc_key", "first")
    return chunks.withColumn("row", row_indices)


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, budget_ratio: float, max_epochs: float
) -> DataFrame:
    """Compute each source's token target by water-filling.

    The tokens per unit of weight increase until the budget is allocated or every weighted source
    has reached its cap.
    """
    source_sizes = histogram.groupBy("pool").agg(
        F.expr("sum(size * documents) AS source_size")
    )
    sources = materialize(source_sizes.join(weights, "pool", "left"))
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        remaining_budget = F.sum("source_size") * budget_ratio - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.select(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            target = F.least(cap, weight * level).alias("target")
            return sources.select("pool", "source_size", target)
        level = next_level


def _fit_source_budget(histogram: pa.Table) -> pa.Table:
    """Compute the full ``epochs`` and the per-length sampling ``quota`` for one source.

    ``histogram`` has one row per distinct length, so its size is bounded by the token count of the
    source's longest document.
    """
    histogram = histogram.sort_by("size")
    source = histogram.slice(0, 1).to_pylist()[0]
    lengths = histogram["size"].to_numpy()
    counts = histogram["documents"].to_numpy()
    epochs, budget = divmod(round(source["target"]), max(1, source["source_size"]))
    rng = np.random.default_rng(source["seed"] % 2**64)
    has_tokens = lengths > 0
    quota = np.zeros_like(counts)
    quota[has_tokens] = fit_budget(lengths[has_tokens], counts[has_tokens], budget, rng)
    result = histogram.select(["source", "size", "source_size", "target"])
    return result.append_column("epochs", [epochs * has_tokens]).append_column(
        "quota", [quota]
    )
