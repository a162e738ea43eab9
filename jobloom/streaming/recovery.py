"""Fault injection on a real topic and table, to verify that ingest recovers without duplicates."""

from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from jobloom.sources.jobs_table import JobsTable
from jobloom.sources.topics import TopicSource
from jobloom.streaming.ingest import start_ingest
from jobloom.streaming.runner import RunOptions


class PlannedCrash(RuntimeError):
    """Raised deliberately to simulate a crash."""


class _Meter:
    """Counts a run's records, counting retried batches once. Optionally fails the first batch."""

    def __init__(self, crash: bool = False):
        self._crash = crash
        self._records: dict[str, int] = {}

    def __call__(self, batch: DataFrame, name: str) -> None:
        if name not in self._records:
            self._records[name] = batch.count()
        if self._crash:
            self._crash = False
            raise PlannedCrash(f"batch {name} is written but not committed")

    @property
    def records_read(self) -> int:
        return sum(self._records.values())


def simulate_crash_recovery(
    topic: TopicSource, table: JobsTable, rejects_path: str, options: RunOptions
) -> DataFrame:
    """Run ingest three times and report the records read and table row counts for each run.

    ``first`` crashes between writing and committing a batch and is restarted, ``resume`` continues
    from its checkpoint, and ``reset`` replays the whole topic.
    """

    def ingest(counter: _Meter, reset: bool) -> None:
        run_options = replace(options, reset=reset, after_batch=counter)
        start_ingest(topic, table, rejects_path, run_options).wait()

    def run(name: str, crash: bool = False, reset: bool = False) -> DataFrame:
        rows_before = table.fingerprints().count()
        counter = _Meter(crash)
        try:
            ingest(counter, reset)
        except StreamingQueryException as exc:
            if PlannedCrash.__name__ not in str(exc):
                raise
            ingest(counter, reset=False)
        return table.read().selectExpr(
            f"'{name}' AS run_name",
            f"{counter.records_read}L AS records_read",
            f"count(*) - {rows_before} AS rows_inserted",
            "count(*) AS table_rows",
            "count_if(posting IS NULL) AS pending_rows",
        )

    return run("first", crash=True).union(run("resume")).union(run("reset", reset=True))
