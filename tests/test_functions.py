"""Tests for the URL, UTC time truncation and name normalization functions."""

from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from jobloom.functions.names import company_key, title_core
from jobloom.functions.times import utc_date, utc_hour, utc_week
from jobloom.functions.urls import ad_key, host, search_url
from tests.support import at, create_dataframe, collect_sorted_rows


def apply_to_texts(spark, column_fn, texts) -> dict:
    df = create_dataframe(spark, [(text,) for text in texts], "text string")
    return dict(collect_sorted_rows(df.select("text", column_fn("text"))))


def test_search_terms_are_form_encoded(spark):
    searches_df = create_dataframe(
        spark, [(" c++ & é~*", None)], "term string, place string"
    )
    assert collect_sorted_rows(
        searches_df.select(search_url("term", "place", F.lit(20)))
    ) == [
        (
            "https://jobs.example/jobs?q=+c%2B%2B+%26+%C3%A9%7E*&l=&sort=date&filter=0&start=20",
        )
    ]


def test_ad_key(spark):
    expected = {
        "/v?ad=A%20b&x=1": "A%20b",
        "/v?load=1&ad=2#top": "2",
        "/v?ad=&x": None,
        "": None,
    }
    assert apply_to_texts(spark, ad_key, expected) == expected


def test_host(spark):
    expected = {
        "https://Jobs.Example:81/a": "jobs.example:81",
        "x://h?u=y://z": "h",
        "/view": "",
    }
    assert apply_to_texts(spark, host, expected) == expected


def test_utc_truncation_ignores_session_time_zone(spark):
    timestamps = [datetime(1969, 12, 31, 23, 59, tzinfo=UTC), at(days=7, minutes=10)]
    df = create_dataframe(
        spark, [(timestamp,) for timestamp in timestamps], "t timestamp"
    )
    assert collect_sorted_rows(
        df.select(utc_hour("t"), utc_date("t"), utc_week("t"))
    ) == [
        (
            datetime(1969, 12, 31, 23, tzinfo=UTC),
            date(1969, 12, 31),
            date(1969, 12, 29),
        ),
        (datetime(2024, 3, 11, tzinfo=UTC), date(2024, 3, 11), date(2024, 3, 11)),
    ]


def test_company_key(spark):
    expected = {
        "The  CAFÉ Bleu, Inc.": "cafe bleu",
        "Cafe\u0301\xa0Bleu Ltée": "cafe bleu",
        "Smith & Co.": "smith",
        "Smith&Jones L.L.C.": "smith and jones",
        "Smith’s Depot": "smiths depot",
        "Limited": "limited",
        "Ørsted Łódź Æther": "orsted lodz aether",
    }
    assert apply_to_texts(spark, company_key, expected) == expected


def test_title_core(spark):
    expected = {
        "Senior Line Cook (Nights)": "line cook",
        "C++ Developer II - Start Now": "c++ developer",
        "Part-time Nurse, Ward 3": "nurse ward 3",
        "Urgent - Ward Nurse": "ward nurse",
        "Trainee": "trainee",
    }
    assert apply_to_texts(spark, title_core, expected) == expected
