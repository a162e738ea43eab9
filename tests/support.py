"""Helpers for building test data and comparing results. All listings and pages are synthetic."""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from html import escape
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from jobloom import schemas
from jobloom.session import create_report_df

START = datetime(2024, 3, 4, tzinfo=UTC)


def local_session(shared_folder: str) -> SparkSession:
    spark_conf = {
        "spark.checkpoint.dir": shared_folder,
        "spark.driver.memory": "6g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.retainedExecutions": "100000",
        "spark.sql.warehouse.dir": f"{shared_folder}/warehouse",
        # A time zone with a half-hour offset and DST exposes any dependence on local time.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    # Use four cores and retry each failed task once.
    spark = (
        SparkSession.builder.master("local[4,2]").config(map=spark_conf).getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def make_listing(
    title: str, company: str = "Acme", place: str = "Remote", url: str | None = None
):
    """Return the five fields of a valid listing."""
    fields = (title, company, place, url or f"https://jobs.example/view?ad={title}")
    return (*fields, sha256("".join(fields)))


def make_csv_line(fields: Iterable[str]) -> str:
    return ",".join(f'"{field}"' for field in fields)


def job(title: str, posting: str | None = None, **fields: str) -> tuple:
    return (
        *make_listing(title, **fields),
        posting,
        None if posting is None else sha256(posting),
    )


def card(
    title: str, company: str = "Acme", place: str = "Remote", href: str | None = None
) -> str:
    """Return the HTML job card for the listing that :func:`make_listing` builds."""
    return (
        '<li><table class="jobCard_mainContent big6_visualChanges"><tr><td class="resultContent">'
        f'<h2 class="jobTitle"><a href="{escape(href or f"/view?ad={title}")}">{title}</a></h2>'
        f'<span class="companyName">{company}</span><div class="companyLocation">{place}</div>'
        "</td></tr></table></li>"
    )


def make_result_page(*items: str) -> str:
    return (
        '<html><body><div id="mosaic-provider-jobcards"><ul class="jobsearch-ResultsList">'
        f"{''.join(items)}</ul></div></body></html>"
    )


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame; ``schema`` is a DDL string or the name of a source table."""
    return create_report_df(spark, list(rows), schemas.TABLES.get(schema, schema))


def make_kafka_record(
    offset: int, value: str | None, key: str | None = None, time: datetime = START
) -> tuple:
    return (
        offset,
        time,
        *(None if text is None else text.encode() for text in (key, value)),
    )


def make_fetch_attempt(
    fetch_id: int,
    url: str,
    html: str | None,
    time: datetime = START,
    status: int | None = 200,
    redirect: str | None = None,
) -> tuple:
    return fetch_id, url, time, status, 100 + fetch_id % 50, redirect, html


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    return tuple(value) if isinstance(value, list) else value


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    rows = _arrow_to_tuples((df.selectExpr(*columns) if columns else df).toArrow())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    for name in schemas.TABLES:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def run_duckdb_query(sql: str, data_dir: str) -> list[tuple]:
    return _arrow_to_tuples(connect_duckdb(data_dir).sql(sql).to_arrow_table())


def assert_equals_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual_df.columns == expected.column_names
    actual_counts = Counter(collect_sorted_rows(actual_df))
    expected_counts = Counter(_arrow_to_tuples(expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"extra rows {extra[:3]}, missing rows {missing[:3]}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every query executed in the block.

    The yielded list is populated on exit and includes materialized intermediates and batches.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def count_executions() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsCount()

    initial_count = count_executions()
    yield plans
    executions = status_store.executionsList(
        initial_count, max(1, count_executions() - initial_count)
    )
    plans += [
        executions.apply(n).physicalPlanDescription() for n in range(executions.size())
    ]
