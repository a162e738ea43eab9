"""Single-pass heavy hitter detection using Spark's mergeable frequent-items sketch."""

import math

from pyspark.sql import DataFrame

# The sketch's error bound is this factor * rows / counters (Anderson et al., IMC 2017).
_ERROR_FACTOR = 3.5


def frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return each frequent ``value`` of a string column with an ``estimate`` of its count.

    A value is frequent if its fraction of the non-null rows is at least ``min_support``. Estimates
    are off by at most ``min_support / 4`` of those rows, and values within that margin of the
    threshold may also be returned. Each task holds and shuffles about ``14 / min_support`` counters.
    """
    max_error = min_support / 4
    max_values = math.ceil(1 / max_error)
    num_counters = math.ceil(_ERROR_FACTOR / max_error)
    return (
        df.select(column)
        .dropna()
        .selectExpr(
            f"approx_top_k({column}, {max_values}, {num_counters}) AS top",
            "count(*) AS n",
        )
        .selectExpr("inline(top) AS (value, estimate)", "n")
        .filter(f"estimate >= n * {min_support - max_error}D")
        .drop("n")
    )
