"""Approximate queries over the listing topic, using compact probabilistic sketches."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.functions.times import utc_date
from jobloom.operators import bloom
from jobloom.operators.frequent import frequent_values
from jobloom.operators.records import parse_valid_listings
from jobloom.sources.batches import overwrite_table

# 2^14 registers: about 8 KB per sketch, and a standard error below one percent.
_SKETCH_PRECISION = 14


def build_daily_sketches(records: DataFrame) -> DataFrame:
    """Return each day's valid record count and a HyperLogLog ``sketch`` of its fingerprints."""
    return (
        parse_valid_listings(records)
        .groupBy(utc_date("msg_time").alias("msg_date"))
        .agg(
            F.expr("count(*) AS records"),
            F.hll_sketch_agg("fingerprint", _SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_distinct_listings(
    sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate the number of distinct listings in an inclusive date range."""
    sketches_in_range = sketches.filter(F.col("msg_date").between(start_date, end_date))
    return sketches_in_range.select(
        F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    ).first()[0]


def estimate_trailing_distinct_listings(sketches: DataFrame) -> DataFrame:
    """Estimate distinct listings for each day and its trailing 7-day window."""
    exploded_sketches = sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
    estimates = exploded_sketches.groupBy(
        F.expr("date_add(msg_date, age) AS msg_date")
    ).agg(
        F.expr("max(records) FILTER (WHERE age = 0) AS records"),
        F.expr(
            "max(hll_sketch_estimate(sketch)) FILTER (WHERE age = 0) AS listings_day"
        ),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS listings_7_days"),
    )
    return estimates.filter("records IS NOT NULL")


def find_frequent_listings(records: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find fingerprints that make up at least a ``min_support`` fraction of the valid records."""
    heavy_hitters = frequent_values(
        parse_valid_listings(records), "fingerprint", min_support
    )
    return heavy_hitters.toDF("fingerprint", "approx_records")


def apply_bloom_filter(
    records: DataFrame, jobs: DataFrame, filter_path: str
) -> DataFrame:
    """Write a Bloom filter of job fingerprints and probe it with the topic's fingerprints."""
    bloom_filter = overwrite_table(bloom.build_filter(jobs, "fingerprint"), filter_path)
    return bloom.probe_filter(
        parse_valid_listings(records), "fingerprint", bloom_filter
    )
