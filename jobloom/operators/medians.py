"""Exact medians without collecting a group's values into a single partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.operators.joins import skew_join
from jobloom.operators.running import with_running_aggregates


def exact_medians(histogram: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute the ``median`` per key from a histogram with one ``count`` per key and non-null value."""
    cumulative = with_running_aggregates(
        histogram, {"below": (F.sum, F.col("count"))}, key=[key], order=[value_col]
    )
    group_sizes = histogram.groupBy(key).agg(F.expr("sum(count) AS size"))
    contains_midpoint = (
        "size BETWEEN 2 * coalesce(below, 0) AND 2 * (coalesce(below, 0) + count)"
    )
    middle_values = skew_join(cumulative, group_sizes, key, spread_by=value_col).filter(
        contains_midpoint
    )
    return middle_values.groupBy(key).agg(F.expr(f"avg({value_col}) AS median"))
