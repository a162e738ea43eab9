"""Small synthetic source tables with ties, duplicates, boundary values and malformed records."""

import random
from collections.abc import Mapping
from datetime import datetime
from pathlib import Path
from urllib.parse import urlencode

from pyspark.sql import SparkSession

from jobloom import schemas
from jobloom.session import session_settings
from tests.support import (
    at,
    card,
    create_dataframe,
    make_csv_line,
    make_listing,
    make_kafka_record,
    make_result_page,
    sha256,
)

TITLES = [
    "Cook",
    "cook",
    " Cook\t",
    "newNurse",
    "news editor",
    "ÉCOLE aide",
    "🙂 host",
    "～ host",
]
TITLES += ['Say "hi"', 'A","B', "Two\nlines", ""]
COMPANIES = ["Acme", "Acme", "ACME", "", "Bolt", "Île", "Dart", "🙂", "～"]
PLACES = ["Remote", "Remote", "remote ", "North, Île", ""]
LINKS = ["/view?ad=hot"] * 5 + [
    "/view?ad=1",
    "/view?x=1&ad=1#top",
    "/view?ad=",
    "/view?load=1",
]
LINKS += [f"/view?ad={number}" for number in range(2, 14)]
URLS = [
    "",
    "HTTPS://Jobs.example/é",
    *(f"https://jobs.example{link}" for link in LINKS),
]
ATTEMPTED_URLS = URLS[:-2]
COLLIDING_CARDS = [
    ("Cook", "Acme", "Remote", LINKS[0]),
    ("CookA", "cme", "Remote", LINKS[0]),
]
OTHER_ITEMS = [
    "<li>banner</li>",
    "<!-- <li> -->",
    card("No link").replace("href", "name"),
]
FOLDERS = ["run-1", "run-2/deep", "_é x", ".a"]
SUFFIXES = [".csv"] * 4 + [".CSV", ".csv.bak"]
PAY_TEXTS = [
    "$20 an hour",
    "$19.50 - $22 an hour",
    "$4,000 a month",
    "$52,000 a year",
    "Good",
    "",
]
SKILLS = ["SQL", " sql\n", "Excel", "c++ &amp; c", "École", ""]
# Hour offsets at the one-hour, one-day, one-week, 30-day and rebuild cutoff boundaries.
HOURS = [-1, 0, 0, 1, 2, 23, 24, 25, 48, 167, 168, 336, 672, 719, 720, 721]
SECONDS = [0, 0, 0, -0.000001, 0.000001, 3, 5.999999]


def write_tables(
    spark: SparkSession, output_dir: Path, tables: Mapping[str, list[tuple]]
) -> str:
    """Write all source tables to ``output_dir`` as Parquet; omitted tables are written empty."""
    with session_settings(
        spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    ):
        for name in schemas.TABLES:
            df = create_dataframe(spark, tables.get(name, []), name).repartition(2)
            df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


class EdgeCaseTableGenerator:
    """Generate rows from low-cardinality values so that duplicates and join matches are common."""

    def __init__(self, seed: int):
        self._chance = random.Random(seed)
        self._pick = self._chance.choice
        self._searches: list[tuple] = []
        random_cards = [
            tuple(map(self._pick, (TITLES, COMPANIES, PLACES, LINKS)))
            for _ in range(90)
        ]
        self._cards = COLLIDING_CARDS + random_cards
        self._listings = [
            make_listing(*fields, f"https://jobs.example{link}")
            for *fields, link in self._cards
        ]

    def all(self) -> dict[str, list[tuple]]:
        return {name: getattr(self, name)() for name in schemas.TABLES}

    def searches(self) -> list[tuple]:
        terms = ["cook", "cook", "COOK ", "", "é", "école", "🙂", ".", "c++ & more~"]
        locations = [self._pick([None, "", "ÎLE", "remote"]) for _ in terms]
        self._searches = list(zip(range(len(terms)), terms, locations))
        return self._searches

    def crawls(self) -> list[tuple]:
        return [
            (crawl_id, self._pick([0, 0, 0, 1, 2, 3, 99]), self._time())
            for crawl_id in range(1, 22)
        ]

    def result_pages(self) -> list[tuple]:
        offsets = [0, 0, 0, 10, 10, 20, 20, 30, 40, 5, -10, 890, 900]
        fetches = [
            (self._pick(range(16)), self._pick(offsets), self._page())
            for _ in range(130)
        ]
        fetches += [(16, 900, self._page()), (17, -10, None)]
        fetches += [
            (18, start, make_result_page(card(f"Job {start}")))
            for start in range(0, 910, 10)
        ]
        pages = [
            (n, *fetch[:2], "url", self._time(), fetch[2])
            for n, fetch in enumerate(fetches)
        ]
        return pages + self._chance.choices(pages, k=30)

    def listing_files(self) -> list[tuple]:
        def make_file_content() -> str:
            lines = [self._value() or "" for _ in range(self._pick(range(8)))]
            return self._pick(["\n", "\r\n", "\r"]).join(lines)

        paths = [
            f"{self._pick(FOLDERS)}/{number}{self._pick(SUFFIXES)}"
            for number in range(45)
        ]
        return [(path, self._time(), make_file_content()) for path in paths]

    def listing_topic(self) -> list[tuple]:
        keys = [None, None, "", "é%s"]
        return [
            make_kafka_record(n, self._value(), self._pick(keys), self._time())
            for n in self._ids(300)
        ]

    def jobs(self) -> list[tuple]:
        invalid_listings = [("", "", "", "", ""), ("A", "B", "Acme", "Remote", URLS[2])]
        invalid_listings += [
            (*fields[:4], fields[4].upper()) for fields in self._listings[:12]
        ]
        jobs_by_key = {}
        for fields in self._listings[::2] + invalid_listings:
            posting = self._pick(
                [None, None, "<p>Closed</p>", self._posting(), self._posting()]
            )
            posting_hash = self._pick(
                [None, "wrong", *[posting and sha256(posting)] * 4]
            )
            jobs_by_key[fields[4]] = (*fields, posting, posting_hash)
        return list(jobs_by_key.values())

    def work_topic(self) -> list[tuple]:
        def make_request(offset: int) -> tuple:
            *_, url, key = self._hot_pick(self._listings)
            key = self._pick([key] * 6 + [None, "", key.upper()])
            url = self._pick([url] * 4 + [None, self._pick(URLS)])
            return make_kafka_record(offset, url, key, self._time())

        return [make_request(offset) for offset in self._ids(300)]

    def posting_pages(self) -> list[tuple]:
        def make_attempt(fetch_id: int) -> tuple:
            html = self._pick([None] * 4 + ["", "<p>Closed</p>", self._posting()])
            status = self._pick([200, 404, 410, 500, None])
            elapsed = self._pick([None, 0, 5, 900])
            redirect = self._pick(
                [None] * 4 + [self._pick(URLS), self._pick(URLS), "elsewhere"]
            )
            return (
                fetch_id,
                self._pick(ATTEMPTED_URLS),
                self._time(),
                status,
                elapsed,
                redirect,
                html,
            )

        attempts = [make_attempt(fetch_id) for fetch_id in self._ids(160)]
        return attempts + self._chance.choices(attempts, k=40)

    def group_commits(self) -> list[tuple]:
        groups = ["console", "Console", ""]
        topics = ["listing_topic", "work_topic", "gone"]
        return [
            (commit_id, self._pick(groups), self._pick(topics), offset, self._time())
            for commit_id, offset in enumerate(self._ids(30))
        ]

    def job_labels(self) -> list[tuple]:
        keys = sorted({fields[4] for fields in self._listings})
        families = ["food", "care", "", None]
        return [(key, self._pick(families), self._pick([True, False])) for key in keys]

    def site_pages(self) -> list[tuple]:
        def make_version(version_id: int) -> tuple:
            _, term, location = self._pick(self._searches[:4])
            query_string = urlencode(
                {"q": term, "l": location or "", "sort": "date", "filter": 0}
            )
            url = f"https://jobs.example/jobs?{query_string}&start={self._pick([0, 0, 10, 20, 30, 50])}"
            return version_id, url, self._time(), self._page()

        versions = [make_version(version_id) for version_id in self._ids(200)]
        return versions + self._chance.choices(versions, k=30)

    def _ids(self, count: int) -> list[int]:
        """Return distinct, non-contiguous IDs, including negative values and ones over 32 bits."""
        numbers = self._chance.sample(range(-10, 390), count)
        return [number * 2**17 + (2**40 if number > 200 else 0) for number in numbers]

    def _time(self) -> datetime:
        return at(hours=self._pick(HOURS), seconds=self._pick(SECONDS))

    def _hot_pick(self, values: list[tuple]) -> tuple:
        return self._pick(values[:2] if self._chance.random() < 0.4 else values)

    def _page(self) -> str | None:
        items = [
            card(*self._hot_pick(self._cards)) for _ in range(self._pick(range(7)))
        ]
        items += self._chance.sample(OTHER_ITEMS, 2)
        self._chance.shuffle(items)
        return self._pick(
            [make_result_page(*items)] * 12 + [None, "", "<p>Blocked</p>"]
        )

    def _value(self) -> str | None:
        fields = self._hot_pick(self._listings)
        valid_line = make_csv_line(fields)
        malformed = [
            None,
            "",
            valid_line[:30],
            f"x {valid_line} y",
            f"{valid_line}\n{make_csv_line('abcde')}",
            valid_line.upper(),
        ]
        return self._pick(
            [valid_line, f"{valid_line}\n"] * 5
            + [make_csv_line(("Edited", *fields[1:])), *malformed]
        )

    def _posting(self) -> str:
        skills = self._chance.choices(SKILLS, k=self._pick(range(5)))
        parts = [f'<li class="skill">{skill}</li>' for skill in skills]
        parts.append(f'<span class="pay"> {self._pick(PAY_TEXTS)}</span>')
        parts.append('<span class="wide jobType">Full-time</span>')
        return "".join(part for part in parts if self._chance.random() < 0.8)
