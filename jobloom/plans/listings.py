"""Reports on the listing topic: incoming records, data quality and ingestion outcomes."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobloom.functions.fingerprints import listing_fingerprint, looks_like_fingerprint
from jobloom.functions.times import DAY_US, utc_date, utc_week
from jobloom.operators.dedup import first_per_key
from jobloom.operators.joins import skew_join
from jobloom.operators.records import parse_valid_listings, value_text, with_listing
from jobloom.plans.listing_files import explode_archived_lines
from jobloom.plans.scrape import cards_of
from jobloom.schemas import LISTING_COLUMNS, LISTING_FIELDS
from jobloom.session import materialize
from jobloom.sources.batches import overwrite_table

# Matches an entire value, from its opening quote to a final field in fingerprint format.
_REPAIR_LINE_PATTERN = r'(?s)\A"(.*)","([0-9a-fA-F]{64})"[\r\n]*\z'


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each record's five fields: empty strings if unparseable, nulls if its value is null."""
    fields = (
        f"if(msg_value IS NULL, NULL, coalesce({name}, '')) AS {name}"
        for name in LISTING_COLUMNS
    )
    return with_listing(records, value_text()).selectExpr("msg_offset", *fields)


def validate_records(records: DataFrame) -> DataFrame:
    """Add the listing columns and a rejection ``reason``, which is null for valid listings."""
    fingerprint = F.col("fingerprint")
    reason = (
        F.when(F.isnull("msg_value"), "null_value")
        .when(fingerprint.isNull(), "no_match")
        .when(fingerprint == listing_fingerprint(), None)
        .when(looks_like_fingerprint(fingerprint), "wrong_fingerprint")
        .otherwise("bad_fingerprint")
    )
    return with_listing(records, value_text()).withColumn("reason", reason)


def quarantine_records(
    records: DataFrame, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid and invalid records to separate tables and return the quarantine table."""
    validated = validate_records(records)
    overwrite_table(
        validated.filter("reason IS NULL").select("msg_offset", *LISTING_COLUMNS),
        accepted_path,
    )
    rejected = validated.filter("reason IS NOT NULL")
    rejected = rejected.select("msg_offset", "reason", value_text().alias("raw_value"))
    return overwrite_table(rejected, quarantine_path)


def repair_records(records: DataFrame) -> DataFrame:
    """Recover listings from rejected records, using the fingerprint as a checksum.

    The line pattern rejects listings with an empty field or a line break, and misaligns those with
    ``","`` in a field. Each of the four fields is tried as the one that contains the extra
    delimiters, and a candidate is accepted only if its hash matches the line's fingerprint.
    """
    body, fingerprint = (
        F.regexp_extract(value_text(), _REPAIR_LINE_PATTERN, group) for group in (1, 2)
    )
    rejected = validate_records(records).filter("reason IS NOT NULL")
    tokenized = rejected.select(
        "msg_offset",
        F.split(body, '","').alias("pieces"),
        F.lower(fingerprint).alias("fingerprint"),
    )
    candidates = """
        transform(sequence(1, 4), wide -> concat(
            slice(pieces, 1, wide - 1),
            array(array_join(slice(pieces, wide, size(pieces) - 3), '","')),
            slice(pieces, wide + size(pieces) - 3, 4)))"""
    matches = f"filter({candidates}, fields -> sha2(array_join(fields, ''), 256) = fingerprint)"
    repaired = tokenized.selectExpr(
        "*", f"explode(if(size(pieces) < 4, NULL, slice({matches}, 1, 1))) AS fields"
    )
    fields = (
        f"fields[{position}] AS {name}" for position, name in enumerate(LISTING_FIELDS)
    )
    return repaired.selectExpr("msg_offset", *fields, "fingerprint")


def summarize_sightings(records: DataFrame) -> DataFrame:
    """Return each listing's first version with its occurrence counts and first/last seen times."""
    summary = (
        parse_valid_listings(records)
        .withColumn("msg_date", utc_date("msg_time"))
        .groupBy("fingerprint")
        .agg(
            F.min_by(F.struct(*LISTING_FIELDS), "msg_offset").alias("listing"),
            F.expr("min(msg_offset) AS first_offset"),
            F.expr("count(*) AS sightings"),
            F.expr("min(msg_time) AS first_seen"),
            F.expr("max(msg_time) AS last_seen"),
            F.expr("CAST(size(collect_set(msg_date)) AS bigint) AS days_seen"),
        )
    )
    return summary.selectExpr(
        "fingerprint", "listing.*", "* EXCEPT (fingerprint, listing)"
    )


def find_fingerprint_conflicts(records: DataFrame) -> DataFrame:
    """Return the distinct listings that share a fingerprint with another listing."""
    variants = materialize(
        parse_valid_listings(records)
        .groupBy(*LISTING_COLUMNS)
        .agg(F.expr("min(msg_offset) AS first_offset"), F.expr("count(*) AS records"))
    )
    conflicts = variants.groupBy("fingerprint").count().filter("count > 1")
    return skew_join(
        variants, conflicts, "fingerprint", spread_by="first_offset", how="inner"
    ).select(
        "first_offset",
        "fingerprint",
        *LISTING_FIELDS,
        "records",
        (F.col("fingerprint") == listing_fingerprint()).alias("hash_matches"),
    )


def count_daily_ingest_outcomes(records: DataFrame, jobs: DataFrame) -> DataFrame:
    """Count each day's records by the outcome they would have if ingested into ``jobs``."""
    daily_counts = (
        with_listing(records, value_text())
        .groupBy("fingerprint", utc_date("msg_time").alias("msg_date"))
        .agg(F.expr("count(*) AS n"), F.expr("min(msg_offset) AS first_of_day"))
    )
    # Pre-aggregation limits skew: even a hot fingerprint has only one row per day.
    outcomes = (
        daily_counts.join(
            jobs.selectExpr("fingerprint", "true AS stored"), "fingerprint", "left"
        )
        .withColumn(
            "first", F.min("first_of_day").over(Window.partitionBy("fingerprint"))
        )
        .selectExpr(
            "msg_date",
            "n",
            "if(fingerprint IS NULL, n, 0) AS rejected",
            "if(stored, n, 0) AS known",
            "if(rejected + known = 0 AND first_of_day = first, 1, 0) AS inserted",
        )
    )
    return outcomes.groupBy("msg_date").agg(
        F.expr("sum(n) AS records"),
        F.expr("sum(rejected) AS rejected"),
        F.expr("sum(known) AS known"),
        F.expr("sum(inserted) AS inserted"),
        F.expr("sum(n - rejected - known - inserted) AS repeated"),
    )


def count_weekly_new_listings(records: DataFrame) -> DataFrame:
    """Count new listings per company and calendar week, with the week-over-week change."""
    earliest = first_per_key(
        parse_valid_listings(records), ["fingerprint"], ["msg_time", "msg_offset"]
    )
    weekly_counts = earliest.groupBy(
        "company", utc_week("msg_time").alias("week_start")
    ).agg(F.expr("count(*) AS new_listings"))
    company_window = Window.partitionBy("company").orderBy(F.unix_date("week_start"))
    prev_count = F.sum("new_listings").over(company_window.rangeBetween(-7, -7))
    return weekly_counts.withColumn(
        "week_change", F.col("new_listings") - F.zeroifnull(prev_count)
    )


def estimate_survival_curve(records: DataFrame, inactivity_days: int = 7) -> DataFrame:
    """Estimate the share of listings ``still_listed`` after each number of days (Kaplan-Meier).

    A listing has ended if it is absent from the topic's last ``inactivity_days``. The others are
    right-censored at their observed duration, so that recent listings do not bias the curve down.
    """
    latest_time_us = records.selectExpr("unix_micros(max(msg_time))").scalar()
    lifetimes = (
        parse_valid_listings(records)
        .selectExpr("fingerprint", "unix_micros(msg_time) AS seen")
        .groupBy("fingerprint")
        .agg(F.expr("min(seen) AS first_seen"), F.expr("max(seen) AS last_seen"))
        .withColumn(
            "has_ended", latest_time_us - F.col("last_seen") > inactivity_days * DAY_US
        )
    )
    histogram = lifetimes.groupBy(
        F.expr(f"int((last_seen - first_seen) DIV {DAY_US}) AS days_listed")
    ).agg(F.expr("count(*) AS listings"), F.expr("count_if(has_ended) AS ended"))
    # Unpartitioned windows are safe here: there is one row per day regardless of input size.
    at_risk = histogram.selectExpr(
        "days_listed",
        "sum(listings) OVER (ORDER BY days_listed DESC) AS reached",
        "ended",
    )
    survival = "exp(sum(ln(1 - ended / reached)) OVER (ORDER BY days_listed))"
    return at_risk.selectExpr(
        "*", f"if(ended = reached, 0, {survival}) AS still_listed"
    )


def reconcile_stages(
    pages: DataFrame, files: DataFrame, records: DataFrame, jobs: DataFrame
) -> DataFrame:
    """For every fingerprint, which of the collector's four stages have it."""
    stages = {
        "on_page": cards_of(pages),
        "in_file": with_listing(explode_archived_lines(files), "line").filter(
            "fingerprint IS NOT NULL"
        ),
        "in_topic": parse_valid_listings(records),
        "in_table": jobs,
    }
    stage_dfs = (
        df.selectExpr("fingerprint", f"'{name}' AS stage")
        for name, df in stages.items()
    )
    flags = (F.expr(f"any(stage = '{name}') AS {name}") for name in stages)
    return reduce(DataFrame.union, stage_dfs).groupBy("fingerprint").agg(*flags)
