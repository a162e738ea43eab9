"""Test budget fitting against exhaustive search and source mixing against hand-computed targets."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobloom.llm.mixing import apply_mixture, fit_budget, plan_mixture
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import create_dataframe, collect_sorted_rows


def weights(spark, weight_by_source: dict):
    return create_dataframe(
        spark, weight_by_source.items(), "source string, weight double"
    )


@settings(max_examples=200, deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 6), max_size=4),
    st.integers(0, 400),
)
def test_fit_budget_finds_closest_total(histogram, budget):
    lengths, counts = (
        np.array(list(values), np.int64) for values in (histogram, histogram.values())
    )
    selected_counts = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    totals = {
        int(lengths @ choice)
        for choice in product(*(range(count + 1) for count in counts))
    }
    assert ((selected_counts >= 0) & (selected_counts <= counts)).all()
    assert selected_counts @ lengths == min(
        totals, key=lambda total: (abs(total - budget), total)
    )


def test_fits_large_budget_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 20_001)
    counts = np.where(lengths <= 1000, 10**9, 1)
    budget = int(lengths @ counts) // 3
    selected_counts = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    assert selected_counts @ lengths == budget
    assert selected_counts[:1000] == pytest.approx(10**9 / 3, rel=1e-3)
    assert selected_counts[1000:].mean() == pytest.approx(1 / 3, abs=0.02)


@pytest.fixture
def three_sources() -> list[tuple]:
    """Return rows totaling 1,100 words from web, 110 from books and 550 with a null source."""
    sources = ["web"] * 200 + ["books"] * 20 + [None] * 100
    return [
        (n, "word " * (n % 10 + 1), "en", source) for n, source in enumerate(sources)
    ]


def test_redistributes_excess_budget_from_capped_sources(spark, three_sources):
    weights_df = weights(spark, {"web": 1, "books": 5, None: 3})
    plan_df = plan_mixture(
        documents(spark, three_sources), weights_df, budget_ratio=1.25, max_epochs=2
    )
    by_source = plan_df.groupBy("source", "source_size", "target")
    assert collect_sorted_rows(
        by_source.agg(F.expr("sum(size * copies)"), F.max("copies"))
    ) == [
        (None, 550, 1100, 1100, 2),
        ("books", 110, 220, 220, 2),
        ("web", 1100, 880, 880, 1),
    ]


def test_sampling_depends_on_seed_not_partitioning(spark, three_sources):
    def sample_documents(num_partitions: int, seed: int) -> list[tuple]:
        docs_df = documents(spark, three_sources, num_partitions)
        plan_df = plan_mixture(
            docs_df, weights(spark, {"web": 1, "books": -1}), 0.25, seed=seed
        )
        return collect_sorted_rows(plan_df.filter("copies > 0"), "source", "doc_id")

    baseline = sample_documents(1, seed=0)
    assert baseline == sample_documents(5, seed=0) != sample_documents(1, seed=1)
    assert {source for source, _ in baseline} == {"web"}


def test_samples_documents_with_same_source_and_length_across_partitions(
    spark, as_if_large
):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'' AS text", "'web' AS source"
    )
    plan_df = plan_mixture(docs_df, weights(spark, {"web": 1}), 0.3, size=F.lit(7))
    partition_totals = collect_sorted_rows(
        plan_df.groupBy(F.spark_partition_id()).agg(F.sum("copies"))
    )
    assert sum(copies for _, copies in partition_totals) == 6000
    assert max(copies for _, copies in partition_totals) < 2000


def test_handles_edge_case_rows(spark):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    plan_df = plan_mixture(
        docs_df, weights(spark, {"web": 1, "books": 200, None: None}), 1.5, 2
    )
    assert to_multiset(plan_df, "doc_id", "size") == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, *_ in make_edge_case_rows()
    )
    assert plan_df.filter(
        "copies > 2 OR copies > 0 AND (size = 0 OR source IS NULL)"
    ).isEmpty()
    expected_df = plan_df.selectExpr(
        "doc_id", "source", "explode(array_repeat(0, int(copies)))"
    )
    assert to_multiset(
        apply_mixture(docs_df, plan_df), "doc_id", "source"
    ) == to_multiset(expected_df.drop("col"))


def test_samples_subset_of_duplicate_rows(spark):
    docs_df = documents(spark, [(1, "word")] * 5)
    assert (
        apply_mixture(
            docs_df, plan_mixture(docs_df, weights(spark, {"web": 1}), 0.6)
        ).count()
        == 3
    )


def test_plans_heavily_duplicated_rows_across_partitions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("jobloom.llm.mixing._ROWS_PER_PIECE", 70)
    docs_df = spark.range(10_000).selectExpr(
        "1L AS doc_id", "'word' AS text", "'web' AS source"
    )
    plan_df = plan_mixture(docs_df, weights(spark, {"web": 1}), 0.3)
    partition_totals = collect_sorted_rows(
        plan_df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.sum("copies"))
    )
    _, row_counts, copy_counts = zip(*partition_totals)
    assert (sum(row_counts), sum(copy_counts)) == (10_000, 3000)
    assert max(row_counts) < 4000


def test_handles_empty_input(spark):
    assert (
        collect_sorted_rows(
            plan_mixture(documents(spark, []), weights(spark, {"web": 1}))
        )
        == []
    )
