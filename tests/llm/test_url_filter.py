"""Test the URL filter against a per-capture replay of the changelog. All URLs are synthetic."""

from collections import Counter

from jobloom.llm.url_filter import (
    VERDICT_COLUMNS,
    classify_captures,
    build_validity_intervals,
)
from tests.llm.corpus import to_multiset, with_clashing_columns
from tests.support import at, executed_plans, create_dataframe, collect_sorted_rows

ENTRY_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp"
CAPTURE_SCHEMA = "id long, url string, fetched_at timestamp"


def day(offset: int | None):
    return None if offset is None else at(days=offset)


def entries(spark, rows: list[tuple]):
    return create_dataframe(
        spark, [(*row[:3], day(row[3]), day(row[4])) for row in rows], ENTRY_SCHEMA
    )


def make_captures_df(spark, rows: list[tuple]):
    return create_dataframe(
        spark,
        [(n, url, day(fetch_day)) for n, (url, fetch_day) in enumerate(rows)],
        CAPTURE_SCHEMA,
    )


def test_builds_validity_intervals_from_changelog(spark):
    changelog = [
        ("ads", "A.example", "block", None, None),
        ("ads", "a.example.", "remove", 2, None),
        ("ads", "*.a.example", "block", 4, 6),
        ("ads", "a.example", "block", 4, 5),
        ("ads", "a.example", "remove", 4, None),
        ("ads", "http://a.example/", "ALLOW", 8, None),
        (None, "a.example//x/", "block", 1, 9),
        (None, "a.example/x", "block", 3, 3),
        ("ads", None, "block", 0, None),
        ("ads", "/x", "block", 0, None),
        ("ads", "a.example", None, 9, None),
    ]
    assert collect_sorted_rows(
        build_validity_intervals(entries(spark, changelog * 2))
    ) == [
        ("", "a.example/x", "block", day(1), day(3)),
        ("ads", "a.example", "allow", day(8), None),
        ("ads", "a.example", "block", None, day(2)),
        ("ads", "a.example", "block", day(4), day(6)),
    ]


def test_classification_matches_replay_without_python_udfs(
    spark, chance, without_broadcasts
):
    hosts = ["a.example"] * 4 + ["m.a.example", "ba.example"]
    paths = ["", "/x", "/x/y", "/xy"]
    changes = {
        (
            chance.choice("pq"),
            chance.choice(hosts),
            chance.choice(paths),
            chance.randrange(30),
        ): (
            chance.choice(["block", "block", "allow", "remove"]),
            chance.choice([None, chance.randrange(40)]),
        )
        for _ in range(80)
    }
    fetches = [(chance.choice(hosts), chance.choice(paths), n % 40) for n in range(500)]

    def replay_changes(host: str, path: str, fetch_day: int) -> tuple:
        applied_keys = sorted(
            (key for key in changes if key[3] <= fetch_day), key=lambda key: key[3]
        )
        active_rules = [
            (-len(domain), -len(prefix), action != "block", name, domain + prefix)
            for (name, domain, prefix), (action, expiry) in {
                k[:3]: changes[k] for k in applied_keys
            }.items()
            if f".{host}".endswith(f".{domain}") and f"{path}/".startswith(f"{prefix}/")
            if action != "remove" and (expiry is None or fetch_day < expiry)
        ]
        *_, allowed, name, pattern = min(active_rules, default=(True, None, None))
        return not allowed, name, pattern

    changelog = [
        (k[0], k[1] + k[2], action, k[3], expiry)
        for k, (action, expiry) in changes.items()
    ]
    captures = [
        (f"https://{host}{path}?q=/x", fetch_day) for host, path, fetch_day in fetches
    ]
    with executed_plans(spark) as plans:
        classified_df = classify_captures(
            make_captures_df(spark, captures), entries(spark, changelog)
        )
        actual = collect_sorted_rows(
            classified_df, "id", "blocked", "list_name", "pattern"
        )
    assert actual == [(n, *replay_changes(*fetch)) for n, fetch in enumerate(fetches)]
    assert plans and not any(
        operator in plan for plan in plans for operator in ("Python", "InArrow")
    )


def test_classifies_edge_case_rows(spark):
    changelog = [
        ("ads", "a.example/é x", "block", 1, None),
        ("ads", "[::1]", "block", None, 5),
    ]
    blocked = [
        (" HTTPS://me:pw@WWW.A.example.:8080//%C3%A9%20x/page#top", 1),
        ("a.example/é x", None),
        ("a.example/é x", None),
        ("http://" + "w." * 5000 + "a.example/é x" + "/y" * 5000, 2),
        ("http://[::1]:80/%zz", -9),
    ]
    allowed = [
        (None, 1),
        ("", 1),
        ("not a url", 1),
        ("http://[::1]/", None),
        ("http://[::1]/", 5),
    ]
    allowed += [
        ("a.example/é x", 0),
        ("http://a.example@b.example/é x", 1),
        (None, None),
    ]
    captures_df = with_clashing_columns(
        make_captures_df(spark, blocked + allowed)
    ).selectExpr("*", "1 AS pattern")
    classified_df = classify_captures(
        captures_df, with_clashing_columns(entries(spark, changelog))
    )
    assert classified_df.columns == [*captures_df.columns[:-1], *VERDICT_COLUMNS]
    assert to_multiset(classified_df, "id", "blocked", "time") == Counter(
        (n, n < len(blocked), "own time") for n in range(len(blocked + allowed))
    )


def test_handles_empty_tables(spark):
    unmatched_df = classify_captures(
        make_captures_df(spark, [("a.example", 1)]), entries(spark, [])
    )
    assert collect_sorted_rows(unmatched_df, *VERDICT_COLUMNS) == [
        (False, None, None, None, None)
    ]
    changelog_df = entries(spark, [("ads", "a.example", "block", 1, None)])
    assert (
        collect_sorted_rows(
            classify_captures(make_captures_df(spark, []), changelog_df)
        )
        == []
    )
