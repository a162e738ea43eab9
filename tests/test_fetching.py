"""Tests for fetching pages with a user-supplied function or a browser, and for crawling searches."""

import io
import urllib.request
from email.message import Message
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from jobloom.operators.fetch import with_fetched_html
from jobloom.plans.crawler import crawl_searches
from jobloom.plans.requests import fetch_records
from jobloom.sources.batches import BatchTable
from jobloom.sources.clients import BrowserClient, HttpClient
from jobloom.sources.jobs_table import JobsTable
from jobloom.sources.pages import FETCH_LOG_SCHEMA, make_live_page_source
from jobloom.sources.tables import read_table
from jobloom.sources.topics import FileTopic
from jobloom.streaming.fetch import start_fetch
from jobloom.streaming.runner import RunOptions
from tests.fakes import FakeJobBoard, FakeBrowser, CallLog
from tests.support import (
    card,
    create_dataframe,
    job,
    make_kafka_record,
    make_result_page,
    collect_sorted_rows,
    sha256,
)


@pytest.fixture
def journal(tmp_path) -> CallLog:
    return CallLog(tmp_path / "journal")


def test_fetch_function_is_called_once_per_record_across_actions(spark, journal):
    urls = ["/view?ad=1", "/view?ad=1", "/broken", None]
    records_df = create_dataframe(
        spark,
        [make_kafka_record(offset, url) for offset, url in enumerate(urls)],
        "work_topic",
    )
    fetched_df = fetch_records(records_df, FakeJobBoard({}, journal))
    assert fetched_df.filter("posting LIKE '<p>%'").count() == 2
    assert collect_sorted_rows(
        fetched_df, "msg_offset", "outcome", "posting", "posting_fingerprint"
    ) == [
        (0, "fetched", "<p>1</p>", sha256("<p>1</p>")),
        (1, "fetched", "<p>1</p>", sha256("<p>1</p>")),
        (2, "failed", None, None),
        (3, "skipped", None, None),
    ]
    assert journal.notes() == sorted(filter(None, urls))


def test_each_task_opens_and_closes_one_browser(spark, journal):
    urls = [
        "https://a.example/1",
        "https://a.example/slow",
        "file:///etc/hosts",
        None,
    ] * 10
    client = BrowserClient(max_tasks=2, start_browser=partial(FakeBrowser, journal))
    fetched_df = with_fetched_html(
        create_dataframe(spark, zip(urls), "url string"), client
    )
    outcomes = set(
        collect_sorted_rows(
            fetched_df, "url", "html", "substring_index(fetch_error, '(', 1)"
        )
    )
    assert outcomes == {
        ("https://a.example/1", "<p>\n https://a.example/1\n</p>\n", None),
        ("https://a.example/slow", None, "TimeoutError"),
        ("file:///etc/hosts", None, "ValueError"),
        (None, None, None),
    }
    assert journal.notes() == ["quit", "quit", "started", "started"]


def test_http_client_decodes_with_declared_charset(monkeypatch):
    response = io.BytesIO("Café".encode("latin-1"))
    response.headers = Message()
    response.headers["Content-Type"] = "text/html; charset=latin-1"
    monkeypatch.setattr(urllib.request, "urlopen", lambda url, timeout: response)
    assert HttpClient()("https://a.example") == "Café"
    with pytest.raises(ValueError):
        HttpClient()("file:///etc/hosts")


def test_replayed_batch_does_not_refetch_pages(spark, tmp_path, journal):
    cook = job("Cook")
    nurse = job("Nurse", url="/broken")
    table = JobsTable.create(
        spark, f"{tmp_path}/jobs", create_dataframe(spark, [cook, nurse], "jobs")
    )
    topic = FileTopic(spark, f"{tmp_path}/work")
    requested_jobs = enumerate([cook, cook, nurse, job("Unknown")])
    topic.forward(
        create_dataframe(
            spark,
            [
                make_kafka_record(offset, row[3], row[4])
                for offset, row in requested_jobs
            ],
            "work_topic",
        )
    )
    page_source = make_live_page_source(FakeJobBoard({}, journal), f"{tmp_path}/log")

    failing_options = RunOptions(
        f"{tmp_path}/progress", reset=True, after_batch=lambda *_: 1 / 0
    )
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        start_fetch(topic, table, page_source, failing_options).wait()
    start_fetch(
        topic, table, page_source, RunOptions(failing_options.checkpoint)
    ).wait()

    assert collect_sorted_rows(table.read()) == [job("Cook", "<p>Cook</p>"), nurse]
    assert journal.notes() == [nurse[3], cook[3]]
    failures_df = (
        BatchTable(spark, f"{tmp_path}/log", FETCH_LOG_SCHEMA)
        .read()
        .filter("html IS NULL")
    )
    assert collect_sorted_rows(failures_df, "url", "fetch_error") == [
        ("/broken", "KeyError('ad')")
    ]


def test_each_crawl_ends_at_its_stop_condition(spark, tmp_path, journal):
    def make_pages(*titles_per_page: str) -> list[str]:
        return [make_result_page(*map(card, titles)) for titles in titles_per_page]

    pages_by_term = {
        "repeats": make_pages("ab", "bc", "ca", "never"),
        "runs dry": make_pages("a", "", "never"),
        "fails": make_pages(),
        "endless": make_pages(*"abcdef"),
    }
    searches_df = create_dataframe(
        spark,
        [(i * 1024, term, None) for i, term in enumerate(pages_by_term)],
        "searches",
    )
    crawls_path = f"{tmp_path}/crawls"
    pages_path = f"{tmp_path}/pages"
    for last_page_start in (30, 0):
        board = FakeJobBoard(pages_by_term, journal)
        limits = {"pause_seconds": (0, 0), "last_page_start": last_page_start}
        crawl_searches(searches_df, board, crawls_path, pages_path, **limits)

    pages_df = read_table(spark, "result_pages", pages_path)
    assert (
        pages_df.select("page_id").distinct().count()
        == len(journal.notes())
        == 3 + 2 + 1 + 4 + 4
    )
    crawls_df = read_table(spark, "crawls", crawls_path).join(searches_df, "search_id")
    max_page_starts_df = (
        pages_df.join(crawls_df, "crawl_id")
        .groupBy("crawl_id", "term")
        .max("page_start")
    )
    max_page_starts = [row[1:] for row in collect_sorted_rows(max_page_starts_df)]
    assert dict(max_page_starts[:4]) == {
        "repeats": 20,
        "runs dry": 10,
        "fails": 0,
        "endless": 30,
    }
    assert dict(max_page_starts[4:]) == dict.fromkeys(pages_by_term, 0)
