"""Test individual stages on edge-case rows and the full pipeline on injected bad records."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import collect_sorted_rows, sha256

FILTERS = dict(corpus_pipeline.STAGES[:-1])


@pytest.mark.parametrize(
    ("stage", "doc_ids"),
    [
        ("quality", [1, 1, 1, 2, None, None, 6, 2**63 - 1]),
        ("exact_dedup", [1, None, None, 5, 6, 7, -(2**63), 2**63 - 1]),
        ("near_dedup", [1, 1, None, None, 3, 4, 5, 6, 7, -(2**63)]),
    ],
)
def test_filter_stage_preserves_schema_and_values_of_edge_case_rows(
    spark, stage, doc_ids
):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    result_df = FILTERS[stage](spark, docs_df, "")
    assert result_df.dtypes == docs_df.dtypes
    output_rows = to_multiset(result_df)
    assert output_rows <= to_multiset(docs_df)
    assert Counter(row[0] for row in output_rows.elements()) == Counter(doc_ids)


def test_mixing_upsamples_edge_case_rows_unchanged(spark):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    result_df = corpus_pipeline.mix_sources(spark, docs_df, "")
    assert result_df.dtypes == docs_df.dtypes
    output_rows = to_multiset(result_df)
    input_rows = to_multiset(docs_df)
    assert set(output_rows) == {row for row in input_rows if split_words(row[1])}
    assert output_rows <= input_rows + input_rows


def test_pipeline_applies_every_stage(spark, chance, tmp_path):
    clean_texts = [generate_text(chance, 200) for _ in range(60)]
    noise = " ".join(f"{chance.getrandbits(40):x}" for _ in range(100))
    bad_texts = [clean_texts[0], clean_texts[1] + " th", noise, "too short", None]
    documents(spark, enumerate(clean_texts + bad_texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    copy_counts = to_multiset(
        encoded_df.filter("n_tokens = size(ids)"), "doc_id", "decoded_sha256"
    )
    assert set(copy_counts) == {(n, sha256(text)) for n, text in enumerate(clean_texts)}
    assert Counter(copy_counts.values()) == {1: 30, 2: 30}


def test_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
