"""Tests for formatting, parsing and fingerprinting listing lines. Malformed lines are synthetic."""

import random
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobloom import schemas
from jobloom.functions.fingerprints import (
    UNIT_SEPARATOR,
    content_fingerprint,
    listing_fingerprint,
    looks_like_fingerprint,
)
from jobloom.functions.lines import (
    LINE_PATTERN,
    format_line,
    is_listing_line,
    parse_line,
    split_lines,
)
from tests.support import create_dataframe, collect_sorted_rows, sha256

DEFAULT_FIELDS = ("T", "C", "L", "U", "H")
EDGE_CASE_LINES = {
    '"T","C","L","U","H"\n': DEFAULT_FIELDS,
    '"T","C","L","U","H"\r\n': DEFAULT_FIELDS,
    'junk "T","C","L","U","H" tail': DEFAULT_FIELDS,
    '"T","C","L","U","H"\n"a","b","c","d","e"': DEFAULT_FIELDS,
    '"cut","off\n"T","C","L","U","H"': DEFAULT_FIELDS,
    '"T "x" y","C","L","U","H"': ('T "x" y', "C", "L", "U", "H"),
    '"T","2","C","L","U","H"': ("T", "2", "C", "L", "U"),
    '"","C","L","U","H","X"': ('","C', "L", "U", "H", "X"),
    '" T\t","Ç","🙂","U","H"': (" T\t", "Ç", "🙂", "U", "H"),
    '"","C","L","U","H"': None,
    '"T","C","L","U",""': None,
    '"T\nx","C","L","U","H"': None,
    '"T","C\u2028","L","U","H"': None,
    '"T","C","L\x85","U","H"': None,
    "T,C,L,U,H": None,
    '"T","C","L","U"': None,
    "": None,
    None: None,
}


def parse_texts(spark, texts) -> dict:
    df = create_dataframe(spark, [(text,) for text in texts], "text string")
    parsed_rows = collect_sorted_rows(
        df.select("text", parse_line("text"), is_listing_line("text"))
    )
    assert all(is_valid == (fields is not None) for _, fields, is_valid in parsed_rows)
    return {text: fields for text, fields, _ in parsed_rows}


def test_parse_line_edge_cases(spark):
    assert parse_texts(spark, EDGE_CASE_LINES) == EDGE_CASE_LINES


def test_parse_line_matches_reference_regex_on_random_text(spark):
    pattern = re.compile(LINE_PATTERN.replace(".", "[^\n\r\x85\u2028\u2029]"))
    token_weights = {
        '","': 20,
        '"': 5,
        ",": 2,
        "a": 20,
        "é": 3,
        "\n": 1,
        "\r": 0.3,
        "\u2029": 0.3,
    }
    rng = random.Random(1)
    texts = {
        '"'
        + "".join(
            rng.choices(
                list(token_weights), token_weights.values(), k=rng.randint(6, 18)
            )
        )
        + '"'
        for _ in range(30_000)
    }
    expected = {
        text: (match := pattern.search(text)) and match.groups() for text in texts
    }
    assert sum(map(bool, expected.values())) > 3_000
    assert parse_texts(spark, texts) == expected


def test_long_non_matching_line_is_rejected_quickly(spark):
    start_time = time.monotonic()
    text = '"a' * 200_000 + '","b","c","d'
    assert parse_texts(spark, [text]) == {text: None}
    assert time.monotonic() - start_time < 20


CHARACTER_STRATEGY = st.characters(
    codec="utf-8", exclude_characters='"\n\r\x85\u2028\u2029'
)
FIELD_STRATEGY = st.text(CHARACTER_STRATEGY, min_size=1)


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(
            FIELD_STRATEGY,
            FIELD_STRATEGY,
            FIELD_STRATEGY,
            FIELD_STRATEGY,
            FIELD_STRATEGY,
        ),
        min_size=5,
    )
)
def test_fields_without_quotes_or_line_breaks_round_trip(spark, listings):
    lines_df = create_dataframe(spark, listings, schemas.LISTING_SCHEMA).select(
        format_line().alias("line")
    )
    assert collect_sorted_rows(lines_df.select(parse_line("line"))) == sorted(
        (fields,) for fields in listings
    )


def test_split_lines(spark):
    expected = {
        "": (),
        "\n": ("",),
        "a": ("a",),
        "a\n": ("a",),
        "a\r\nb\rc\n\nd": ("a", "b", "c", "", "d"),
        "a\n\r": ("a", ""),
        "a\u2028b\x85": ("a\u2028b\x85",),
    }
    files_df = create_dataframe(spark, [(text,) for text in expected], "text string")
    assert (
        dict(collect_sorted_rows(files_df.select("text", split_lines("text"))))
        == expected
    )


def test_fingerprints_collide_only_without_a_separator(spark):
    df = create_dataframe(
        spark,
        [("Café", "s", "L", "U", ""), ("Caf", "és", "L", "U", "")],
        schemas.LISTING_SCHEMA,
    )
    assert collect_sorted_rows(df.select(listing_fingerprint()).distinct()) == [
        (sha256("CafésLU"),)
    ]
    assert (
        df.select(listing_fingerprint(separator=UNIT_SEPARATOR)).distinct().count() == 2
    )


def test_content_fingerprint_and_format_validation(spark):
    valid_hash = sha256("")
    texts = [
        None,
        "",
        valid_hash,
        valid_hash.upper(),
        valid_hash + "\n",
        valid_hash[1:],
    ]
    df = create_dataframe(spark, [(text,) for text in texts], "text string")
    fingerprints = dict(
        collect_sorted_rows(df.select("text", content_fingerprint("text")))
    )
    assert fingerprints == {
        text: None if text is None else sha256(text) for text in texts
    }
    assert collect_sorted_rows(df.filter(looks_like_fingerprint(F.col("text")))) == [
        (valid_hash,)
    ]
