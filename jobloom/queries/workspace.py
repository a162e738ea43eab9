"""An isolated workspace for a single job run on captured tables."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.operators.offsets import offset_ranges
from jobloom.session import new_workspace
from jobloom.settings import Config
from jobloom.sources.filesystem import Location
from jobloom.sources.jobs_table import JobsTable
from jobloom.sources.tables import Tables
from jobloom.sources.topics import CapturedTopic, FileTopic
from jobloom.streaming.runner import RunOptions


class Workspace:
    """The captured input ``tables`` in ``data_dir`` and a new folder for a job's output."""

    def __init__(self, spark: SparkSession, data_dir: str, prefix: str):
        self.spark = spark
        self.tables = Tables(spark, data_dir)
        self.home = new_workspace(spark, prefix)

    def path(self, name: str) -> str:
        return f"{self.home}/{name}"

    def jobs_table(self) -> JobsTable:
        """Create a jobs table initialized from the captured ``jobs`` table."""
        return JobsTable.adopt(self.spark, self.path("jobs"), self.tables.path("jobs"))

    def captured_topic(self, name: str) -> CapturedTopic:
        return CapturedTopic(self.spark, self.tables.path(name))

    def empty_topic(self, name: str) -> FileTopic:
        return FileTopic(self.spark, self.path(f"topics/{name}"))

    def share_of(self, name: str, num_batches: int) -> int:
        """Return the batch size that splits a captured topic into at most ``num_batches``."""
        return max(1, -(-self.tables.read(name).count() // num_batches))

    def halves_of(self, name: str) -> tuple[DataFrame, DataFrame]:
        """Split a captured topic by offset into its first half (rounded down) and the remainder."""
        records = self.tables.read(name)
        if not (half_count := records.count() // 2):
            return records.filter("false"), records
        first_range, *_ = offset_ranges(records, half_count)
        return first_range.of(records), first_range.behind(records)

    def options(self, job_name: str, **options) -> RunOptions:
        return RunOptions(self.path(f"checkpoints/{job_name}"), **options)

    def config(self, captured_listings: bool = False) -> Config:
        """Build a collector config that reads the captured pages and writes to this workspace."""

        def get_captured_path(name: str) -> str:
            return Location(self.spark, self.tables.path(name)).absolute()

        page_paths = {
            name: get_captured_path(name) for name in ("result_pages", "posting_pages")
        }
        listing_settings = {
            "topic_dump": (
                get_captured_path("listing_topic") if captured_listings else ""
            )
        }
        return Config(
            {"home": self.home, **page_paths},
            {"ingest": listing_settings, "expire": listing_settings},
        )
