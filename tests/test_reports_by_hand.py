"""Test reports on small synthetic inputs against hand-computed results."""

import math

import pytest

from jobloom.plans import archive, consumers, crawler, crawls, listings, requests
from tests.support import (
    START,
    at,
    make_fetch_attempt,
    card,
    create_dataframe,
    job,
    make_csv_line,
    make_listing,
    make_kafka_record,
    make_result_page,
    collect_sorted_rows,
    sha256,
)


def make_page_with_titles(titles: str) -> str:
    return make_result_page(*map(card, titles))


def create_result_pages_df(spark, pages: list[tuple]):
    rows = [
        (n, crawl_id, page_start, "url", START, html)
        for n, (crawl_id, page_start, html) in enumerate(pages)
    ]
    return create_dataframe(spark, rows, "result_pages")


def test_repair_records(spark):
    shifted = make_listing('A","B', url="u")
    empty_company = make_listing("Cook", company="")
    valid = make_listing("Nurse")
    values = [
        make_csv_line(shifted),
        make_csv_line(empty_company),
        make_csv_line(valid),
        make_csv_line(("Edited", *valid[1:])),
        "noise",
    ]
    records = create_dataframe(
        spark, [make_kafka_record(*pair) for pair in enumerate(values)], "listing_topic"
    )
    assert collect_sorted_rows(listings.repair_records(records)) == [
        (0, *shifted),
        (1, *empty_company),
    ]


def test_estimate_survival_curve(spark):
    days_by_title = {
        "gone at once": [0],
        "gone": [0, 2],
        "young": [18, 20],
        "lasting": [0, 20],
    }
    observations = [
        (make_csv_line(make_listing(title)), None, at(days=day))
        for title in days_by_title
        for day in days_by_title[title]
    ]
    records = create_dataframe(
        spark,
        [make_kafka_record(n, *row) for n, row in enumerate(observations)],
        "listing_topic",
    )
    assert collect_sorted_rows(listings.estimate_survival_curve(records)) == [
        (0, 4, 1, 3 / 4),
        (2, 3, 1, 3 / 4 * 2 / 3),
        (20, 1, 0, 1 / 2),
    ]


def test_change_rates_include_every_successfully_fetched_url(spark):
    attempts = [
        make_fetch_attempt(n, "often", html, at(days=2 * n))
        for n, html in enumerate("aab")
    ]
    attempts += [
        make_fetch_attempt(3, "once", "a"),
        make_fetch_attempt(4, "never", None, at(days=6)),
    ]
    rates = archive.estimate_change_rates(
        create_dataframe(spark, attempts, "posting_pages")
    )
    assert collect_sorted_rows(rates) == [
        (
            "often",
            3,
            1,
            at(days=4),
            pytest.approx(math.log(2.5 / 1.5) / 2),
            pytest.approx(0.4),
        ),
        ("once", 1, 0, START, None, None),
    ]


def test_versions_are_merged_across_time_slices(spark, as_if_large):
    attempts = [
        make_fetch_attempt(n, "url", html, at(days=n))
        for n, html in enumerate("a" * 30 + "bba")
    ]
    assert collect_sorted_rows(
        archive.build_version_history(
            create_dataframe(spark, attempts * 2, "posting_pages")
        )
    ) == [
        ("url", 1, sha256("a"), START, at(days=30), 30),
        ("url", 2, sha256("b"), at(days=30), at(days=32), 2),
        ("url", 3, sha256("a"), at(days=32), None, 1),
    ]


def test_compute_consumer_lag(spark):
    records = [
        make_kafka_record(2, "a", time=at(hours=1)),
        make_kafka_record(5, "b", time=at(hours=3)),
    ]
    records += [make_kafka_record(9, "late", time=at(hours=2))]
    commits = [
        (1, "rewound", "work", 10, START),
        (2, "rewound", "work", 3, at(hours=1)),
    ]
    commits += [(3, "done", "work", 10, START), (4, "lost", "gone", 0, START)]
    topics = {"work": create_dataframe(spark, records, "work_topic")}
    assert collect_sorted_rows(
        consumers.compute_consumer_lag(
            create_dataframe(spark, commits, "group_commits"), topics
        )
    ) == [
        ("done", "work", 10, 0, None),
        ("lost", "gone", 0, None, None),
        ("rewound", "work", 3, 2, at(hours=2)),
    ]


def test_find_stop_points(spark):
    pages = [
        (1, 0, make_page_with_titles("AB")),
        (1, 10, make_page_with_titles("B")),
        (1, 20, make_page_with_titles("C")),
    ]
    pages += [
        (2, 0, make_page_with_titles("A")),
        (2, 20, make_page_with_titles("BC")),
        (3, 0, None),
    ]
    assert collect_sorted_rows(
        crawls.find_stop_points(create_result_pages_df(spark, pages))
    ) == [
        (1, 10, "nothing_new", 2, 1),
        (2, 10, "missing_page", 1, 2),
        (3, 0, "no_cards", 0, 0),
    ]


def test_find_pages_to_refetch(spark):
    pages = [
        (1, 0, None),
        (1, 0, make_page_with_titles("A")),
        (1, 10, make_page_with_titles("B")),
        (1, 10, None),
        (1, 30, "Blocked"),
    ]
    crawl_runs = create_dataframe(spark, [(1, 7, START), (2, 8, START)], "crawls")
    assert collect_sorted_rows(
        crawls.find_pages_to_refetch(crawl_runs, create_result_pages_df(spark, pages))
    ) == [
        (1, 10, 7, "failed", 2),
        (1, 20, 7, "missing", 0),
        (1, 30, 7, "no_list", 1),
        (2, 0, 8, "missing", 0),
    ]


def test_find_dead_urls(spark):
    statuses_by_url = {
        "gone": [200, 404],
        "failing": [500, 500, None],
        "shaky": [500, 500, 200, 500],
    }
    attempts = [
        make_fetch_attempt(
            10 * url_index + day,
            url,
            "page" if status == 200 else None,
            at(days=day),
            status,
        )
        for url_index, url in enumerate(statuses_by_url)
        for day, status in enumerate(statuses_by_url[url])
    ]
    jobs = create_dataframe(
        spark, [job("Cook", url="gone"), job("Nurse", "page", url="gone")], "jobs"
    )
    assert collect_sorted_rows(
        archive.find_dead_urls(
            create_dataframe(spark, attempts * 2, "posting_pages"), jobs
        )
    ) == [
        ("failing", 3, START, None, 0),
        ("gone", 1, at(days=1), 404, 1),
    ]


def test_compute_hourly_backlog(spark):
    fetch_requests = [("a", 0), ("b", 30), ("a", 70), ("c", 130)]
    records = [
        make_kafka_record(n, url, time=at(minutes=minute))
        for n, (url, minute) in enumerate(fetch_requests)
    ]
    attempts = [
        make_fetch_attempt(1, "a", "page", at(minutes=125)),
        make_fetch_attempt(2, "b", "too early", START),
    ]
    tables = create_dataframe(spark, records, "work_topic"), create_dataframe(
        spark, attempts, "posting_pages"
    )
    assert collect_sorted_rows(requests.compute_hourly_backlog(*tables)) == [
        (START, 2, 0, 2),
        (at(hours=2), 1, 1, 2),
    ]


def test_crawler_reads_pages_as_of_crawl_time_and_throttles_requests(
    spark, tmp_path, monkeypatch
):
    pause_bounds = []
    monkeypatch.setattr(
        crawler.random, "uniform", lambda *bounds: pause_bounds.append(bounds) or 0
    )
    url = "https://jobs.example/jobs?q=cook&l=&sort=date&filter=0&start=%d"
    site_pages = [
        (1, url % 0, START, make_page_with_titles("AAB")),
        (2, url % 10, START, make_page_with_titles("BC")),
    ]
    site_pages += [
        (3, url % 30, START, make_page_with_titles("D")),
        (4, url % 0, at(days=1), None),
    ]
    files = crawler.crawl_stored_site(
        create_dataframe(spark, [(7, "cook", None)], "searches"),
        create_dataframe(
            spark, [(1, 7, START), (2, 7, at(days=1)), (3, 8, START)], "crawls"
        ),
        create_dataframe(spark, site_pages * 2, "site_pages"),
        str(tmp_path),
        pause_seconds=(2, 5),
    )
    assert collect_sorted_rows(files.drop("url", "file_text")) == [
        (1, 0, 1, 2, 2),
        (1, 10, 2, 2, 1),
        (1, 20, None, 0, 0),
        (2, 0, 4, 0, 0),
    ]
    assert (tmp_path / "run-1/10.csv").read_text().split() == [
        make_csv_line(make_listing(t)) for t in "BC"
    ]
    assert pause_bounds == [(2, 5)] * 2
