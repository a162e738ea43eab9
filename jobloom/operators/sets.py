"""Co-occurrence and set cover over many small sets, such as the searches that find each listing.

Identical sets are first deduplicated into one weighted row, so pairwise work scales with the number
of distinct sets rather than the number of underlying listings or jobs.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobloom.operators.joins import skew_join
from jobloom.session import materialize

# Number of top-ranked members compared in one pass of the greedy set cover.
MAX_CANDIDATES = 100
_PAIRS_PER_STRIPE = 20_000


def weighted_sets(df: DataFrame, array_col: str) -> DataFrame:
    """Return each distinct non-empty set as sorted ``members`` with its row count as ``weight``."""
    sets = df.groupBy(F.sort_array(array_col).alias("members")).agg(
        F.expr("count(*) AS weight")
    )
    return materialize(sets).filter("size(members) > 0")


def member_weights(sets: DataFrame) -> DataFrame:
    """Return the total ``weight`` of the sets that contain each ``member``."""
    members = sets.selectExpr("explode(members) AS member", "weight")
    return members.groupBy("member").agg(F.expr("sum(weight) AS weight"))


def member_pairs(sets: DataFrame) -> DataFrame:
    """Explode each set into pairs ``a < b`` with its ``weight``, striping large sets over tasks."""
    stripes = f"least(size(members), int(pow(size(members), 2) / {2 * _PAIRS_PER_STRIPE}) + 1)"
    num_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        sets.filter("size(members) > 1")
        .selectExpr("members", "weight", f"{stripes} AS stripes")
        .selectExpr("*", "explode(sequence(0, stripes - 1)) AS stripe")
        .repartition(num_partitions, "members", "stripe")
        .selectExpr(
            "*", "explode(sequence(stripe, size(members) - 1, stripes)) AS place"
        )
        .selectExpr(
            "members[place] AS a",
            "explode(slice(members, place + 2, size(members))) AS b",
            "weight",
        )
    )


def _pair_weights(sets: DataFrame) -> DataFrame:
    return member_pairs(sets).groupBy("a", "b").agg(F.expr("sum(weight) AS together"))


def co_occurrence(sets: DataFrame) -> DataFrame:
    """Return co-occurring pairs ``a < b`` with weights ``together``, ``weight_a``, ``weight_b``."""
    weights = materialize(member_weights(sets))
    pairs = materialize(_pair_weights(sets))
    pairs = skew_join(pairs, weights.toDF("a", "weight_a"), "a", spread_by="b")
    return skew_join(pairs, weights.toDF("b", "weight_b"), "b", spread_by="a")


def greedy_cover(
    sets: DataFrame, percent: int, max_candidates: int = MAX_CANDIDATES
) -> DataFrame:
    """Greedily pick members until the sets containing them cover ``percent`` of the total weight.

    Each pick has the largest marginal gain; ties go to the smallest member. Returns ``pick_no``,
    ``member``, the marginal weight ``gained`` and the cumulative weight ``covered``.
    """
    total_weight = sets.selectExpr("coalesce(sum(weight), 0)").first()[0]
    target_weight = -(-total_weight * percent // 100)
    picks, uncovered, covered_weight = [], sets, 0
    while covered_weight < target_weight:
        picks.extend(_iter_guaranteed_picks(uncovered, max_candidates))
        uncovered = sets.filter(~F.arrays_overlap("members", F.lit(picks)))
        covered_weight = (
            total_weight - uncovered.selectExpr("coalesce(sum(weight), 0)").first()[0]
        )

    with_picks = sets.withColumn(
        "picks", F.lit(picks).cast(sets.schema["members"].dataType)
    )
    attributed = with_picks.selectExpr(
        "get(array_intersect(picks, members), 0) AS member",
        "CAST(array_position(picks, member) AS int) AS pick_no",
        "weight",
    )
    gains = attributed.groupBy("pick_no", "member").agg(F.expr("sum(weight) AS gained"))
    # The unpartitioned window is safe because there is only one row per pick.
    return (
        gains.filter("pick_no IS NOT NULL")
        .withColumn("covered", F.sum("gained").over(Window.orderBy("pick_no")))
        .filter(f"covered - gained < {target_weight}")
    )


def _iter_guaranteed_picks(sets: DataFrame, max_candidates: int) -> Iterator:
    """Yield greedy picks while the top candidates' gains and pairwise overlaps determine them.

    A member's gain drops by at least its largest overlap with a previous pick and at most the sum
    of those overlaps. It is the next pick if its lower bound beats every other upper bound.
    """
    ranked = (
        member_weights(sets)
        .orderBy(F.desc("weight"), "member")
        .take(max_candidates + 1)
    )
    gains = dict(ranked[:max_candidates])
    best_excluded = dict(ranked[max_candidates:])
    candidate_sets = sets.withColumn(
        "members", F.array_intersect("members", F.lit(list(gains)))
    )
    overlaps = {
        frozenset((a, b)): weight
        for a, b, weight in _pair_weights(candidate_sets).collect()
    }

    lower_bounds = dict(gains)
    upper_bounds = gains | best_excluded
    while lower_bounds:
        pick = min(lower_bounds, key=lambda member: (-lower_bounds[member], member))
        min_gain = lower_bounds.pop(pick)
        del upper_bounds[pick]
        if min_gain <= 0 or any(
            (-upper_bounds[m], m) < (-min_gain, pick) for m in upper_bounds
        ):
            return
        yield pick
        for member in lower_bounds:
            overlap = overlaps.get(frozenset((member, pick)), 0)
            lower_bounds[member] -= overlap
            upper_bounds[member] = min(upper_bounds[member], gains[member] - overlap)
