"""Skew-resistant running aggregates that split a key's rows across tasks."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobloom.session import materialize

Aggregate = Callable[[str], Column]


def with_range_slices(df: DataFrame, *order: Column | str) -> DataFrame:
    """Range-partition rows into evenly sized slices and add the partition ID as ``_slice``.

    Range boundaries vary between evaluations, so materialize the result before reading it twice.
    """
    return df.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id())


def repartition_by_slice(df: DataFrame) -> DataFrame:
    """Put each ``_slice`` in its own partition, for windows that are partitioned by it."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(num_partitions, "_slice")


def with_running_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, tuple[Aggregate, Column]],
    *,
    key: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Add aggregates over the preceding rows with the same key. ``order`` must have no ties.

    ``aggregates`` maps each new column to ``F.sum``, ``F.min``, ``F.max`` or ``F.bit_xor`` and its
    input. To get the previous row, take the maximum of a struct that starts with the order columns.
    The result is null when there is no preceding value.

    Range partitioning splits the rows into consecutive, evenly sized slices regardless of skew in
    keys or time. One window over the per-slice totals computes each slice's starting value; a
    second window runs within each slice.
    """

    def aggregate_preceding(
        partition_cols: Sequence[str], *order_cols: Column | str
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregates.items()
        }

    inputs = {name: value for name, (_, value) in aggregates.items()}
    sliced = materialize(with_range_slices(df, *key, *order))
    sliced = sliced.withColumns({**inputs, "_is_row": F.lit(True)})
    totals = sliced.groupBy(*key, "_slice").agg(
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items())
    )
    prefix_totals = totals.withColumns(
        {**aggregate_preceding(key, "_slice"), "_is_row": F.lit(False)}
    )
    prefix_totals = prefix_totals.filter(
        " OR ".join(f"{name} IS NOT NULL" for name in aggregates)
    )
    return (
        repartition_by_slice(
            sliced.unionByName(prefix_totals, allowMissingColumns=True)
        )
        .withColumns(aggregate_preceding([*key, "_slice"], "_is_row", *order))
        .filter("_is_row")
        .drop("_slice", "_is_row")
    )
