"""Test exact deduplication against a reference grouping, and check the Misra-Gries error bound."""

from collections import Counter, defaultdict

import pytest

from jobloom.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    misra_gries,
)
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import executed_plans, create_dataframe, collect_sorted_rows, sha256


def expected_groups(rows: list[tuple]) -> Counter:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join(split_words(text))].append((doc_id, text or ""))
    expected = Counter()
    for normalized_text, members in groups.items():
        canonical = min(members, key=lambda row: (-len(row[1]), row[0] is None, row[0]))
        expected.update(
            (m[0], canonical[0], len(members), m == canonical, sha256(normalized_text))
            for m in members
        )
    return expected


@pytest.fixture
def skewed(chance) -> list[tuple]:
    texts = ["hot text", "hot  text", "h\totte\nxt"] * 40 + [
        f"text {n % 90}" for n in range(200)
    ]
    texts += ["Hot text", "hot text", "é 🙂", "é\r\n🙂"]
    return list(zip(chance.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize("counters", [1, 3, 4096])
def test_heavy_hitter_split_does_not_change_groups(spark, skewed, counters):
    groups_df = exact_duplicate_groups(documents(spark, skewed), counters)
    assert to_multiset(groups_df.drop("is_frequent")) == expected_groups(skewed)
    is_frequent = f"group_size > 1 AND group_size * {counters + 1} > {len(skewed)}"
    assert groups_df.filter(f"is_frequent != ({is_frequent})").isEmpty()


def test_misra_gries_respects_size_and_error_bounds(spark, chance, monkeypatch):
    monkeypatch.setattr("jobloom.llm.exact_dedup._SUMMARIES_PER_MERGE", 2)
    values = [int(chance.paretovariate(0.6)) for _ in range(5000)]
    df = create_dataframe(spark, zip(values), "value long").repartition(7)
    summary = dict(collect_sorted_rows(misra_gries(df, "value", 10, len(values))))
    assert 0 < len(summary) <= 10
    for value, count in Counter(values).items():
        assert 0 <= count - summary.get(value, 0) <= len(values) / 11


def test_handles_edge_case_rows(spark):
    groups_df = exact_duplicate_groups(
        with_clashing_columns(documents(spark, make_edge_case_rows()))
    )
    assert to_multiset(groups_df.drop("is_frequent")) == expected_groups(
        make_edge_case_rows()
    )


def test_handles_empty_input(spark):
    assert collect_sorted_rows(exact_duplicate_groups(documents(spark, []))) == []


def test_drop_duplicates_keeps_one_row_per_group_without_python_udfs(
    spark, skewed, without_broadcasts
):
    rows = skewed + skewed[:150]
    with executed_plans(spark) as plans:
        actual = to_multiset(
            drop_exact_duplicates(documents(spark, rows), counters=3), "doc_id"
        )
    assert actual == Counter({row[:1] for row in expected_groups(rows) if row[3]})
    assert plans and not any(
        operator in plan for plan in plans for operator in ("Python", "InArrow")
    )
