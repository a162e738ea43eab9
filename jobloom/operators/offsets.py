"""Topic offsets and consumer positions. Records from multi-partition topics have ``msg_partition``."""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.operators.running import with_running_aggregates

# The next offset to read for each partition. Missing partitions are read from the beginning.
Positions = dict[int, int]


class OffsetRange(NamedTuple):
    """An inclusive range of records, ordered by offset and then partition."""

    first_offset: int
    first_partition: int
    last_offset: int
    last_partition: int

    def of(self, records: DataFrame) -> DataFrame:
        """Return the records in this range.

        The offset-only predicate is pushed down to the scan to skip row groups outside the range.
        """
        in_range = _position_struct(records).between(
            *(_position_literal(*bound) for bound in (self[:2], self[2:]))
        )
        return records.filter(F.col("msg_offset").between(self[0], self[2]) & in_range)

    def behind(self, records: DataFrame) -> DataFrame:
        after_range = _position_struct(records) > _position_literal(
            self.last_offset, self.last_partition
        )
        return records.filter((F.col("msg_offset") >= self.last_offset) & after_range)


def partition_column(records: DataFrame) -> Column:
    return F.col("msg_partition") if "msg_partition" in records.columns else F.lit(0)


def end_positions(records: DataFrame) -> Positions:
    """Return the next offset to read for each partition after consuming ``records``."""
    end_offsets = records.groupBy(partition_column(records).cast("long")).agg(
        F.max("msg_offset") + 1
    )
    return dict(sorted(end_offsets.collect()))


def filter_from_positions(
    records: DataFrame, positions: Mapping[int, int]
) -> DataFrame:
    return records.filter(~_is_before_positions(records, positions))


def filter_before_positions(
    records: DataFrame, positions: Mapping[int, int]
) -> DataFrame:
    return records.filter(_is_before_positions(records, positions))


def offset_ranges(records: DataFrame, max_records: int) -> Iterator[OffsetRange]:
    """Split ``records`` into ascending offset ranges of ``max_records`` records each.

    The last range may be smaller. Only the offset and partition columns are read.
    """
    if max_records < 1:
        raise ValueError("a batch must be allowed at least one record")
    positions = records.select(_position_struct(records).alias("place"))
    numbered = with_running_aggregates(
        positions, {"earlier": (F.sum, F.lit(1))}, key=[], order=["place"]
    )
    batches = numbered.groupBy(
        F.expr(f"coalesce(earlier, 0) DIV {max_records} AS part")
    )
    ranges = batches.agg(F.min("place"), F.max("place")).orderBy("part")
    return (OffsetRange(*first, *last) for _, first, last in ranges.toLocalIterator())


def _is_before_positions(records: DataFrame, positions: Mapping[int, int]) -> Column:
    """Build a predicate matching records before ``positions``.

    Uses a balanced tree of simple comparisons so Parquet can evaluate it against its statistics.
    """
    partition = partition_column(records)
    offset = F.col("msg_offset")
    predicates = [
        (partition == partition_id) & (offset < end)
        for partition_id, end in positions.items()
    ]
    while len(predicates) > 1:
        predicates.append(predicates.pop(0) | predicates.pop(0))
    return predicates[0] if predicates else F.lit(False)


def _position_struct(records: DataFrame) -> Column:
    return F.struct(
        F.col("msg_offset").alias("offset"),
        partition_column(records).alias("partition"),
    )


def _position_literal(offset: int, partition: int) -> Column:
    return F.expr(f"named_struct('offset', {offset}L, 'partition', {partition})")
