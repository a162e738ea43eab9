"""Load listing files into the topic or directly into the jobs table, and export jobs as lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.functions.lines import (
    format_line,
    is_listing_line,
    parse_line,
    split_lines,
)
from jobloom.operators.dedup import first_per_key
from jobloom.operators.records import to_line_messages, with_listing
from jobloom.schemas import LISTING_COLUMNS
from jobloom.session import materialize
from jobloom.sources.batches import TextOutput, overwrite_table
from jobloom.sources.jobs_table import JobsTable
from jobloom.sources.text_files import LISTING_SUFFIX, list_listing_files, read_lines
from jobloom.sources.topics import Topic

_SCRAPED_PATH_PATTERN = r"(?:^|/)run-(-?\d+)/(\d+)\.csv$"


def publish_files(folder: str, topic: Topic) -> None:
    """Recreate the topic, then publish every line of the listing files as an unkeyed record."""
    files = materialize(list_listing_files(topic.spark, folder))
    topic.recreate()
    send_files(files, folder, topic)


def send_files(
    files: DataFrame, folder: str, topic: Topic, name: str | None = None
) -> None:
    """Publish the lines of ``files``, ordered by crawl, page offset and position in the file."""
    crawl_id, page_offset = (
        F.regexp_extract("file_path", _SCRAPED_PATH_PATTERN, n).try_cast("long")
        for n in (1, 2)
    )
    topic.send(
        to_line_messages(
            read_lines(files, folder, [crawl_id, page_offset, "file_path"])
        ),
        name,
    )


def explode_archived_lines(files: DataFrame) -> DataFrame:
    """Explode archived listing files into one row per ``line``, with a 1-based ``line_no``."""
    listing_files = files.filter(F.endswith("file_path", F.lit(LISTING_SUFFIX)))
    lines = listing_files.select(
        "file_path", "modified_at", F.posexplode(split_lines("file_text"))
    )
    return lines.selectExpr(
        "file_path", "modified_at", "pos + 1 AS line_no", "col AS line"
    )


def backfill(files: DataFrame, table: JobsTable, rejects_path: str) -> None:
    """Insert each new listing from its earliest archived line; write invalid lines as rejects."""
    lines = explode_archived_lines(files)
    overwrite_table(
        lines.filter(~is_listing_line("line")).select("file_path", "line_no", "line"),
        rejects_path,
    )
    listings = with_listing(lines, "line").filter("fingerprint IS NOT NULL")
    earliest = first_per_key(
        listings, ["fingerprint"], ["modified_at", "file_path", "line_no"]
    )
    table.insert_new(earliest)


def export_lines(jobs: DataFrame, output: TextOutput) -> DataFrame:
    """Write the jobs as listing lines and report whether each ``line`` parses back unchanged.

    ``round_trip`` is ``same``, ``changed`` (shifted or truncated fields) or ``lost`` (unparseable).
    """
    lines = jobs.withColumn("line", format_line())
    output.replace(lines.select("line"))
    parsed = lines.withColumn("parsed", parse_line("line"))
    return parsed.selectExpr(
        "fingerprint",
        "line",
        f"""CASE WHEN parsed IS NULL THEN 'lost'
                 WHEN parsed = array({", ".join(LISTING_COLUMNS)}) THEN 'same'
                 ELSE 'changed' END AS round_trip""",
    )
