"""Test queries on the stored tables against SQL, brute-force results or held-out labels."""

import hashlib
import zlib
from itertools import accumulate, cycle

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobloom.llm import queries
from jobloom.llm.chunks import read_tokenizer
from tests.llm.corpus import split_words
from tests.llm.test_near_dedup import expected_groups
from tests.llm.test_quality import METRIC_COLUMNS, expected_metrics
from tests.support import collect_sorted_rows, sha256


def run_corpus_sql(sql: str, data_dir: str) -> list[tuple]:
    connection = duckdb.connect()
    for name in ("documents", "labels", "pages", "conversations"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return sorted(
        tuple(row.values()) for row in connection.sql(sql).to_arrow_table().to_pylist()
    )


@pytest.fixture(scope="module")
def texts(captured_dir) -> list[tuple]:
    return run_corpus_sql("SELECT doc_id, text FROM documents", captured_dir)


@pytest.fixture(scope="module")
def token_ids(texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return [tokenizer.encode(text, add_special_tokens=False).ids for _, text in texts]


@pytest.mark.parametrize(
    "name", ["exact_duplicates", "warc_round_trip", "maximal_conversations"]
)
def test_query_matches_reference_sql(spark, captured_dir, name):
    expected = run_corpus_sql(getattr(queries, f"{name.upper()}_SQL"), captured_dir)
    assert collect_sorted_rows(getattr(queries, name)(spark, captured_dir)) == expected


def test_near_duplicates(spark, captured_dir, texts):
    assert collect_sorted_rows(
        queries.near_duplicates(spark, captured_dir)
    ) == expected_groups(texts, 3, 85)


def test_source_mixture(spark, captured_dir, texts):
    mixture_df = queries.source_mixture(spark, captured_dir)
    assert collect_sorted_rows(mixture_df, "doc_id", "size") == [
        (n, len(split_words(text))) for n, text in texts
    ]
    sources = collect_sorted_rows(
        mixture_df.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    )
    _, sizes, targets, _ = map(np.array, zip(*sources))
    weights = np.fromiter(cycle([3, 1, 2]), float, len(sizes))
    assert targets.sum() == pytest.approx(1.5 * sizes.sum())
    assert targets == pytest.approx(
        np.minimum(2 * sizes, weights * (targets / weights).max())
    )
    lengths = collect_sorted_rows(mixture_df, "source", "size")
    for source, size, target, sampled_size in sources:
        bitset = 1 << (round(target) // size * size)
        for length in (
            length for doc_source, length in lengths if doc_source == source
        ):
            bitset |= bitset << length
        reachable_sums = [
            total for total, bit in enumerate(reversed(f"{bitset:b}")) if bit == "1"
        ]
        assert sampled_size == min(
            reachable_sums, key=lambda total: (abs(total - round(target)), total)
        )


def test_bpe_round_trip(spark, captured_dir, texts, token_ids):
    assert collect_sorted_rows(queries.bpe_round_trip(spark, captured_dir)) == [
        (
            doc_id,
            len(ids),
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(text),
        )
        for (doc_id, text), ids in zip(texts, token_ids)
    ]


def test_token_records_round_trip(spark, captured_dir, texts, token_ids):
    offsets = accumulate((len(ids) + 1 for ids in token_ids), initial=0)
    assert collect_sorted_rows(
        queries.token_records_round_trip(spark, captured_dir)
    ) == [
        (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        for (doc_id, _), offset, ids in zip(texts, offsets, token_ids)
    ]


def test_quality_verdicts(spark, captured_dir, texts):
    verdicts_df = queries.quality_verdicts(spark, captured_dir)
    assert collect_sorted_rows(verdicts_df, *METRIC_COLUMNS) == [
        expected_metrics(*row) for row in texts
    ]
    labelled_df = verdicts_df.join(
        spark.read.parquet(f"{captured_dir}/labels.parquet"), "doc_id"
    )
    pass_rates_df = (
        labelled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.expr("avg(int(kept))"))
    )
    (_, low_quality_pass_rate), (_, high_quality_pass_rate) = collect_sorted_rows(
        pass_rates_df
    )
    assert low_quality_pass_rate <= 0.1 and high_quality_pass_rate >= 0.99


def test_toxicity_scores(spark, data_root):
    scores_df = queries.toxicity_scores(spark, f"{data_root}/sf0.1")
    labels = dict(
        run_corpus_sql("SELECT doc_id, toxic FROM labels", f"{data_root}/sf0.1")
    )
    correct_by_class = {0: [], 1: []}
    for doc_id, held_out, score, predicted in collect_sorted_rows(scores_df):
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
        if held_out and doc_id in labels:
            correct_by_class[labels[doc_id]].append(predicted == labels[doc_id])
    # Allow for label noise: about 5% of the texts labelled toxic here contain no toxic word.
    assert np.mean(correct_by_class[0]) >= 0.98 and np.mean(correct_by_class[1]) >= 0.9
