"""Conversions between raw topic records and listings or work items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.functions.lines import parse_line
from jobloom.operators.dedup import first_per_key
from jobloom.operators.offsets import partition_column
from jobloom.schemas import LISTING_COLUMNS


def value_text() -> Column:
    """Decode ``msg_value`` as UTF-8 text."""
    return F.expr("CAST(msg_value AS string)")


def with_listing(df: DataFrame, line: Column | str) -> DataFrame:
    """Add the five listing columns parsed from ``line``; all are null if it is not a valid listing."""
    parsed = df.withColumn("_fields", parse_line(line))
    # The explode stops the optimizer from inlining the parse into every filter and projection.
    parsed = parsed.withColumn("_fields", F.expr("explode(array(_fields))"))
    fields = (
        f"_fields[{index}] AS {name}" for index, name in enumerate(LISTING_COLUMNS)
    )
    return parsed.selectExpr("* EXCEPT (_fields)", *fields)


def parse_valid_listings(records: DataFrame) -> DataFrame:
    """Return ``msg_offset``, ``msg_time`` and the listing columns for each valid listing record."""
    parsed = with_listing(records, value_text())
    return parsed.filter("fingerprint IS NOT NULL").drop("msg_key", "msg_value")


def deduplicate_listings(records: DataFrame) -> DataFrame:
    """One listing per fingerprint, from its record with the lowest offset and then partition."""
    order = ["msg_offset", partition_column(records)]
    return first_per_key(parse_valid_listings(records), ["fingerprint"], order)


def deduplicate_listings_with_rejects(records: DataFrame) -> DataFrame:
    """Return the output of :func:`deduplicate_listings` plus all invalid records in a single scan.

    Invalid records have a null ``fingerprint`` and keep their original value in ``raw_value``.
    """
    position_cols = ["msg_offset", "msg_partition"]
    is_reject = F.isnull("fingerprint")
    parsed = with_listing(
        records.withColumn("msg_partition", partition_column(records)), value_text()
    )
    keyed = parsed.select(
        *position_cols,
        "msg_time",
        *LISTING_COLUMNS,
        F.when(is_reject, value_text()).alias("raw_value"),
        F.when(is_reject, F.struct(*position_cols)).alias("_reject"),
    )
    return first_per_key(keyed, ["fingerprint", "_reject"], position_cols).drop(
        "_reject"
    )


def to_line_messages(lines: DataFrame) -> DataFrame:
    """Convert each line (``value``) of a text file to a message with a null key."""
    return lines.selectExpr(
        "* EXCEPT (value)", "string(NULL) AS msg_key", "value AS msg_value"
    )


def parse_work_items(records: DataFrame) -> DataFrame:
    """Decode the key and value of each work topic record as ``fingerprint`` and ``url``."""
    return records.selectExpr(
        "msg_offset",
        "msg_time",
        "CAST(msg_key AS string) AS fingerprint",
        "CAST(msg_value AS string) AS url",
    )


def to_work_messages(jobs: DataFrame) -> DataFrame:
    """Convert each job to a work message requesting a fetch of its posting."""
    return jobs.selectExpr("fingerprint AS msg_key", "url AS msg_value")
