"""Deduplication and top-N selection by key.

Spark applies a limit on ``row_number`` both before and after the shuffle, so each input partition
shuffles only its local top rows per key, even for heavily skewed keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with their 1-based rank in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key when sorted by ``order``."""
    return top_per_key(df, key, order, 1, "_rank").drop("_rank")


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key when sorted by the ``order`` columns."""
    return first_per_key(df, key, [F.desc(column) for column in order])
