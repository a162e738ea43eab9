"""Test queries with no SQL equivalent against brute force, error bounds or held-out accuracy."""

import statistics
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta

import pytest

from jobloom.functions.prettify import prettify
from jobloom.plans import models, names, sketches
from jobloom.queries import (
    archive,
    collecting,
    crawling,
    listings,
    market,
    requests,
    upkeep,
)
from jobloom.queries.shared_sql import CARDS, LATEST_PAGES, VALID_RECORDS, WORK_ITEMS
from jobloom.sources.tables import Tables
from tests import brute_force
from tests.support import (
    create_dataframe,
    job,
    collect_sorted_rows,
    sha256,
    run_duckdb_query,
)


def query_valid_records(columns: str, data_dir: str) -> list[tuple]:
    return run_duckdb_query(
        f"WITH {VALID_RECORDS} SELECT {columns} FROM valid", data_dir
    )


def test_search_cover(spark, data_dir):
    search_listings = run_duckdb_query(
        f"""WITH {CARDS} SELECT search_id, fingerprint
        FROM cards JOIN stored_pages USING (page_id) JOIN crawls USING (crawl_id)""",
        data_dir,
    )
    expected = brute_force.greedy_cover(
        brute_force.group_by_key(search_listings), percent=90
    )
    assert collect_sorted_rows(crawling.search_cover(spark, data_dir)) == expected


def test_repost_clusters(spark, data_dir):
    groups = run_duckdb_query(
        """SELECT list(fingerprint) FROM jobs GROUP BY job_title, company, job_location
        UNION ALL SELECT list(fingerprint)
        FROM (SELECT *, regexp_extract(url, '[?&]ad=([^&#]+)', 1) AS ad FROM jobs)
        WHERE ad <> '' GROUP BY ad""",
        data_dir,
    )
    clusters = brute_force.components(members for (members,) in groups)
    expected = [
        (key, min(cluster), len(cluster)) for cluster in clusters for key in cluster
    ]
    assert collect_sorted_rows(upkeep.repost_clusters(spark, data_dir)) == sorted(
        expected
    )


def test_partitioned_topic_read(spark, data_dir):
    ordered_items_sql = (
        f"WITH {WORK_ITEMS} SELECT fingerprint, url FROM items ORDER BY msg_offset"
    )
    messages = run_duckdb_query(ordered_items_sql, data_dir)
    end_offsets, expected = Counter(), []
    for index, (key, value) in enumerate(messages):
        partition = int(sha256(key or "")[:2], 16) % 4
        expected.append(
            (
                partition,
                end_offsets[partition],
                1 + (index >= len(messages) // 2),
                key,
                value,
            )
        )
        end_offsets[partition] += 1
    actual = collect_sorted_rows(requests.partitioned_topic_read(spark, data_dir))
    assert [row[:3] + row[4:] for row in actual] == sorted(expected)

    batches = [
        (partition, run_no, batch_no) for partition, _, run_no, batch_no, *_ in actual
    ]
    assert batches == sorted(batches)
    batch_sizes = Counter(batch[1:] for batch in batches)
    for (run_no, batch_no), size in batch_sizes.items():
        assert size <= -(-len(messages) // {1: 4, 2: 6}[run_no])
        assert batch_no == 0 or (run_no, batch_no - 1) in batch_sizes


def test_rate_limited_read(spark, data_dir):
    offsets = [
        n
        for (n,) in run_duckdb_query(
            "SELECT msg_offset FROM work_topic ORDER BY 1", data_dir
        )
    ]
    limit, num_consumed = -(-len(offsets) // 8), 0
    for batch_no, batch in enumerate(
        collect_sorted_rows(requests.rate_limited_read(spark, data_dir))
    ):
        size = batch[-1]
        assert 1 <= size <= limit
        assert batch == (
            batch_no,
            offsets[num_consumed],
            offsets[num_consumed + size - 1],
            size,
        )
        num_consumed += size
    assert num_consumed == len(offsets)


def test_concurrent_ingest_and_fetch(spark, data_dir):
    jobs = collect_sorted_rows(collecting.concurrent_ingest_and_fetch(spark, data_dir))
    ingested = run_duckdb_query(collecting.INGEST_LISTINGS_SQL, data_dir)
    assert [row[:5] for row in jobs] == sorted(row[:5] for row in ingested)

    existing_jobs = set(run_duckdb_query(collecting.FETCH_POSTINGS_SQL, data_dir))
    assert existing_jobs <= set(jobs)
    expected_postings = run_duckdb_query(
        f"""WITH {WORK_ITEMS}, {LATEST_PAGES}
        SELECT fingerprint, arg_max(html, msg_offset) AS page, sha256(page)
        FROM items JOIN latest_pages USING (url) GROUP BY fingerprint""",
        data_dir,
    )
    assert {
        row[4:] for row in set(jobs) - existing_jobs if row[5:] != (None, None)
    } <= set(expected_postings)


def test_posting_html_prettify(spark, data_dir):
    pages = run_duckdb_query(
        "SELECT DISTINCT fetch_id, url, html FROM posting_pages WHERE html IS NOT NULL",
        data_dir,
    )
    expected = [
        (*key, prettify(html), sha256(prettify(html))) for *key, html in sorted(pages)
    ]
    assert (
        collect_sorted_rows(archive.posting_html_prettify(spark, data_dir)) == expected
    )


def test_approx_distinct_listings(spark, data_dir):
    records = query_valid_records(
        "make_timestamp(epoch_us(msg_time))::DATE, fingerprint", data_dir
    )
    fingerprints_by_day = brute_force.group_by_key(records)
    result = collect_sorted_rows(listings.approx_distinct_listings(spark, data_dir))
    assert [row[:2] for row in result] == sorted(
        Counter(day for day, _ in records).items()
    )
    for day, _, daily_estimate, weekly_estimate in result:
        weekly_fingerprints = set().union(
            *(fingerprints_by_day[day - timedelta(lag)] for lag in range(7))
        )
        assert daily_estimate == pytest.approx(
            len(fingerprints_by_day[day]), rel=0.05, abs=2
        )
        assert weekly_estimate == pytest.approx(
            len(weekly_fingerprints), rel=0.05, abs=2
        )


def test_daily_sketches_estimate_distinct_count_for_any_date_range(spark, captured_dir):
    daily_sketches = sketches.build_daily_sketches(
        Tables(spark, captured_dir).read("listing_topic")
    )
    distinct_count = len(set(query_valid_records("fingerprint", captured_dir)))
    yearly_estimate = sketches.estimate_distinct_listings(
        daily_sketches, date(2024, 1, 1), date(2024, 12, 31)
    )
    assert yearly_estimate == pytest.approx(distinct_count, rel=0.05)
    assert (
        sketches.estimate_distinct_listings(
            daily_sketches, date(2020, 1, 1), date(2020, 1, 2)
        )
        == 0
    )


def test_approx_frequent_listings(spark, data_dir):
    counts = Counter(key for (key,) in query_valid_records("fingerprint", data_dir))
    error_bound = 0.001 * counts.total()
    estimates = dict(
        collect_sorted_rows(listings.approx_frequent_listings(spark, data_dir))
    )
    assert {key for key, count in counts.items() if count >= 2 * error_bound} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert abs(estimate - counts[key]) <= error_bound <= counts[key]


def test_approx_known_listing_filter(spark, data_dir):
    is_known_sql = "fingerprint IN (SELECT fingerprint FROM jobs)"
    is_known = dict(query_valid_records(f"fingerprint, {is_known_sql}", data_dir))
    result = collect_sorted_rows(listings.approx_known_listing_filter(spark, data_dir))
    assert [key for key, _ in result] == sorted(is_known)
    confusion_matrix = Counter(
        (is_known[key], maybe_known) for key, maybe_known in result
    )
    assert confusion_matrix[True, True] == sum(is_known.values())
    assert confusion_matrix[False, True] <= 0.01 * confusion_matrix[False, False] + 3


def test_approx_fetch_time_quantiles(spark, data_dir):
    groups = run_duckdb_query(
        """SELECT lower(regexp_extract(url, '://([^/?#]*)', 1)),
            make_timestamp(epoch_us(fetched_at))::DATE, list(elapsed_ms ORDER BY elapsed_ms)
        FROM (SELECT DISTINCT * FROM posting_pages) WHERE elapsed_ms IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    result = collect_sorted_rows(archive.approx_fetch_time_quantiles(spark, data_dir))
    for row, (host, day, durations) in zip(result, sorted(groups), strict=True):
        assert row[:3] == (host, day, len(durations))
        rank_tolerance = 0.005 * len(durations) + 1
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect_left(durations, value) + 1
            max_rank = bisect_right(durations, value)
            assert value in durations
            assert (
                min_rank - rank_tolerance
                <= quantile * len(durations)
                <= max_rank + rank_tolerance
            )


@pytest.mark.parametrize(
    ("scale", "least_accuracy"), [("sf0.01", 0.7), ("sf0.1", 0.85)]
)
def test_job_families_match_held_out_labels(spark, data_root, scale, least_accuracy):
    tables = Tables(spark, f"{data_root}/{scale}")
    result = models.classify_families(tables.read("jobs"), tables.read("job_labels"))
    predicted = dict(collect_sorted_rows(result.predictions))
    held_out = collect_sorted_rows(
        tables.read("job_labels").filter("held_out AND job_family IS NOT NULL")
    )
    is_correct = [
        predicted[key] == family for key, family, _ in held_out if key in predicted
    ]
    assert result.held_out_accuracy == pytest.approx(statistics.mean(is_correct))
    assert result.held_out_accuracy >= least_accuracy


def test_held_out_labels_do_not_leak_into_predictions(spark, captured_dir):
    jobs, labels = map(Tables(spark, captured_dir).read, ("jobs", "job_labels"))
    with_held_out = models.classify_families(jobs, labels).predictions
    without_held_out = models.classify_families(
        jobs, labels.filter("NOT held_out")
    ).predictions
    assert collect_sorted_rows(with_held_out) == collect_sorted_rows(without_held_out)


def test_every_job_is_assigned_a_family_from_training_labels(spark, data_dir):
    training_families = run_duckdb_query(
        """SELECT DISTINCT job_family FROM job_labels JOIN jobs USING (fingerprint)
        WHERE NOT held_out AND job_family IS NOT NULL""",
        data_dir,
    )
    result = collect_sorted_rows(market.job_family_classifier(spark, data_dir))
    assert [row[:1] for row in result] == sorted(
        run_duckdb_query("SELECT fingerprint FROM jobs", data_dir)
    )
    assert {row[1:] for row in result} <= set(training_families)


@pytest.mark.parametrize(("scale", "most_error"), [("sf0.01", 0.8), ("sf0.1", 0.55)])
def test_pay_estimates_outperform_median_baseline(spark, data_root, scale, most_error):
    jobs_with_pay = market.pay_estimate(spark, f"{data_root}/{scale}").filter(
        "stated_pay IS NOT NULL"
    )
    ((median,),) = collect_sorted_rows(
        jobs_with_pay.filter("NOT held_out"), "median(stated_pay)"
    )
    held_out = collect_sorted_rows(
        jobs_with_pay.filter("held_out"), "stated_pay", "estimated_pay"
    )
    error = sum(abs(pay - estimate) for pay, estimate in held_out)
    assert error <= most_error * sum(abs(pay - median) for pay, _ in held_out)


def test_every_job_gets_a_finite_pay_estimate(spark, data_dir):
    result = collect_sorted_rows(
        market.pay_estimate(spark, data_dir), "fingerprint", "estimated_pay"
    )
    assert [row[:1] for row in result] == sorted(
        run_duckdb_query("SELECT fingerprint FROM jobs", data_dir)
    )
    assert all(0 <= estimate < float("inf") for _, estimate in result)


@pytest.mark.parametrize(
    ("pay", "estimate"), [(None, None), ("$0 a year", 0), ("$50,000 a year", 50_000)]
)
def test_estimate_pay_handles_zero_or_one_training_example(spark, pay, estimate):
    jobs = create_dataframe(
        spark, [job("Cook", pay and f'<span class="pay">{pay}</span>'), job("")], "jobs"
    )
    result = models.estimate_pay(jobs, jobs.job_title == "")
    assert collect_sorted_rows(result.estimates, "estimated_pay") == [
        (estimate,),
        (estimate,),
    ]


def test_estimate_pay_handles_high_company_cardinality(spark):
    jobs = spark.range(12_000 * 6).selectExpr(
        "'Cook' AS job_title",
        "concat('Company ', id DIV 6) AS company",
        "'Remote' AS job_location",
        "string(id) AS fingerprint",
        """format_string('<span class="pay">$%d a year</span>',
            30000 + pmod(xxhash64(id DIV 6), 90000)) AS posting""",
    )
    result = models.estimate_pay(jobs, jobs.fingerprint % 6 == 0)
    ((baseline_error,),) = collect_sorted_rows(
        result.estimates.filter("held_out"), "avg(abs(stated_pay - 75000))"
    )
    assert result.held_out_error <= 0.55 * baseline_error


def test_title_prefix_does_not_change_predicted_family(spark):
    train_jobs = {
        job("Line Cook"): "food",
        job("Prep Cook"): "food",
        job("Ward Nurse"): "care",
    }
    prefixed_jobs = [
        job(f"{prefix} Ward Nurse") for prefix in ("Urgent -", "Part time,", "Leeds |")
    ]
    labels = create_dataframe(
        spark,
        [(row[4], family, False) for row, family in train_jobs.items()],
        "job_labels",
    )
    result = models.classify_families(
        create_dataframe(spark, [*train_jobs, *prefixed_jobs], "jobs"), labels
    )
    predicted = dict(collect_sorted_rows(result.predictions))
    assert [predicted[row[4]] for row in prefixed_jobs] == ["care"] * 3


@pytest.mark.parametrize("family", [None, "food"])
def test_classify_families_handles_zero_or_one_training_example(spark, family):
    jobs = [job("Cook"), job("")]
    labels = create_dataframe(spark, [(jobs[0][4], family, False)], "job_labels")
    result = models.classify_families(create_dataframe(spark, jobs, "jobs"), labels)
    assert collect_sorted_rows(result.predictions, "predicted_family") == [
        (family,),
        (family,),
    ]


def test_company_name_variants_resolve_to_canonical_name(spark):
    company_variants = {
        "Café Bleu": ["Café Bleu", "Café Bleu", "CAFÉ  BLEU", "Cafe Bleu, Inc."],
        "Acme Holdings": ["Acme Holdings", "Acme Holdings", "Acme Ltd."],
        "Bolt Holdings": ["Bolt Holdings"],
        "Bolt Foods": ["Bolt Foods"],
        "Bolt": ["Bolt"],
        "Dart Holdings": ["Dart Holdings"],
        "North Star": ["North Star", "NorthStar"],
        "Ørsted": ["Ørsted", "Ørsted", "Orsted"],
        "Elm Tree Care of the North": ["Elm Tree Care of the North", "Elm"],
        "🙂": ["🙂"],
        "": [""],
    }
    jobs = [
        job("Cook", company=name)
        for variants in company_variants.values()
        for name in variants
    ]
    resolved = names.resolve_companies(create_dataframe(spark, jobs, "jobs"))
    assert dict(collect_sorted_rows(resolved, "company", "canonical_company")) == {
        name: canonical_name
        for canonical_name, variants in company_variants.items()
        for name in variants
    }


def test_short_company_name_is_not_merged_into_longer_name_without_shared_ad(spark):
    companies = [
        "Delta",
        "Delta Dental",
        "Smile Dental",
        "Bright Dental",
        "Park Dental",
    ]
    jobs = [
        job("Cook", company=name, url=f"/view?ad={n}")
        for n, name in enumerate(companies)
    ]
    resolved = names.resolve_companies(create_dataframe(spark, jobs, "jobs"))
    assert resolved.filter("company != canonical_company").isEmpty()


def test_title_grouping_considers_all_tokens(spark):
    groups = {
        "ward nurse": ["Ward Nurse", "Senior Ward Nurse", "Urgent - Ward Nurse"],
        "line cook": ["Urgent - Line Cook", "Line Cook (Days)"],
        "python developer": ["Remote | Python Developer"],
        "software engineer": ["Software Engineer"] * 3,
        "train engineer": ["Train Engineer"],
        "restaurant manager": [
            "Restaurant Manager",
            "Restaurant Manager",
            "Manager, Restaurant",
        ],
        "manager software engineering": ["Manager, Software Engineering"],
        "head of fruit and nut buying": ["Head of Fruit and Nut Buying"] * 3,
    }
    groups["ward nurse"].append("Newly Qualified Ward Nurse")
    groups["head of fruit and nut buying"].append("Leeds: Head of Fruit and Nut Buying")
    jobs = create_dataframe(
        spark, [job(title) for titles in groups.values() for title in titles], "jobs"
    )
    assert collect_sorted_rows(
        names.title_groups(jobs), "job_title", "title_group", "group_jobs"
    ) == sorted(
        {
            (title, group, len(titles))
            for group, titles in groups.items()
            for title in titles
        }
    )


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (market.company_name_resolution, "company"),
        (market.job_title_groups, "job_title"),
    ],
)
def test_name_grouping_preserves_job_counts(spark, data_dir, query, column):
    expected = run_duckdb_query(
        f"SELECT {column}, count(*) FROM jobs GROUP BY ALL", data_dir
    )
    assert collect_sorted_rows(query(spark, data_dir), column, "job_count") == sorted(
        expected
    )


def test_title_groups_have_high_purity_against_unseen_labels(spark, data_root):
    tables = Tables(spark, f"{data_root}/sf0.1")
    labelled = tables.read("jobs").join(
        tables.read("job_labels").dropna(), "fingerprint"
    )
    grouped = labelled.join(names.title_groups(tables.read("jobs")), "job_title")
    counts = collect_sorted_rows(
        grouped.groupBy("title_group", "job_family").count(), "title_group", "count"
    )
    top_family_counts = dict(counts)
    assert len(top_family_counts) < 100
    assert sum(top_family_counts.values()) >= 0.8 * sum(count for _, count in counts)
