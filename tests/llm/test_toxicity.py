"""Test the toxicity model's gradients, training and scoring. The insults are made-up words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from jobloom.llm import gru, toxicity
from jobloom.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import create_dataframe, collect_sorted_rows

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["blorgface", "blorghead", "zibwit"]
FAST_TRAINING = TrainingConfig(passes=2, steps_per_pass=40, batch_size=32)


def add_insults(rng: random.Random, text: str) -> str:
    words = text.split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(2)
    texts = [generate_text(rng, rng.randint(10, 150)) for _ in range(400)]
    rows = [
        (n, add_insults(rng, text) if n % 4 == 0 else text)
        for n, text in enumerate(texts)
    ]
    labels_df = create_dataframe(
        spark, [(n, int(n % 4 == 0)) for n in range(400)], LABEL_SCHEMA
    )
    return fit_toxicity_model(documents(spark, rows), labels_df, FAST_TRAINING)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        name: weight.shape for name, weight in gru.init_weights(3, 4, rng).items()
    }
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    inputs = rng.normal(size=(5, 3))
    labels = np.array([1, 0])
    windows = np.array([[1, 2, 3, 1], [4, 2, 0, 0]])

    def compute_loss() -> float:
        logits = gru.logits(weights, inputs, windows)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    weight_grads, input_grads = gru.compute_gradients(weights, inputs, windows, labels)
    for values, gradient in [
        *zip(weights.values(), weight_grads.values()),
        (inputs, input_grads),
    ]:
        for index in np.ndindex(values.shape):
            baseline_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            values[index] -= 1e-7


def test_classifies_unseen_documents(model, chance):
    clean_texts = [generate_text(chance, chance.randint(5, 400)) for _ in range(100)]
    assert (model.scores(pa.array(clean_texts)) < 0.5).mean() >= 0.98
    assert (
        model.scores(pa.array([add_insults(chance, text) for text in clean_texts]))
        > 0.5
    ).all()


def test_character_features_generalize_to_unseen_words(model, chance):
    assert (
        model.scores(pa.array([f"{generate_text(chance, 30)} BLORGFACES, zibwitted!"]))[
            0
        ]
        > 0.5
    )


@pytest.mark.parametrize("place", [0, 47, 10_000, 20_001])
def test_detects_short_toxic_span_anywhere_in_long_text(model, chance, place):
    words = generate_text(chance, 20_001).split()
    words[place:place] = INSULTS[:2]
    assert model.scores(pa.array([" ".join(words)]))[0] > 0.5


def test_batch_scores_match_per_row_scores_for_edge_cases(spark, model):
    scores_df = score_toxicity(
        with_clashing_columns(documents(spark, make_edge_case_rows())), model
    )
    per_row_scores = [
        (n, model.scores(pa.array([text or ""]))[0])
        for n, text, *_ in make_edge_case_rows()
    ]
    expected = collect_sorted_rows(
        create_dataframe(spark, per_row_scores, "doc_id long, score double")
    )
    assert collect_sorted_rows(scores_df) == [
        (n, pytest.approx(score, abs=1e-5)) for n, score in expected
    ]
    assert [score == 0 for _, score in per_row_scores] == [
        not split_words(row[1]) for row in make_edge_case_rows()
    ]


def test_training_sample_is_bounded_untruncated_and_partition_independent(spark):
    rows = make_edge_case_rows() + [(n, f"text {n}") for n in range(100, 200)]
    labels = [(n, n % 2) for n in range(300)] + [
        (None, 1),
        (100, 1),
        (102, None),
        (104, 7),
    ]
    labels = with_clashing_columns(create_dataframe(spark, labels, LABEL_SCHEMA))
    config = TrainingConfig(docs_per_class=30, bytes_per_class=160)
    sample, repartitioned_sample = (
        toxicity._sample_labelled_docs(
            documents(spark, rows, num_partitions), labels, config
        )
        for num_partitions in (1, 5)
    )
    assert sample == repartitioned_sample
    assert sample["toxic"].to_pylist() == [False] * 20 + [True] * 20
    for row in sample.to_pylist():
        assert row["text"] == f"text {row['doc_id']}"
        assert row["toxic"] == (row["doc_id"] % 2 == 1 or row["doc_id"] == 100)


@pytest.mark.parametrize("labels", [[], [(1, 1), (3, 0)]])
def test_predicts_non_toxic_when_a_training_class_is_missing(spark, labels):
    docs_df = documents(spark, make_edge_case_rows())
    untrained_model = fit_toxicity_model(
        docs_df, create_dataframe(spark, labels, LABEL_SCHEMA)
    )
    assert all(
        0 <= score < 0.01
        for (score,) in collect_sorted_rows(
            score_toxicity(docs_df, untrained_model), "score"
        )
    )


def test_handles_empty_input(spark):
    untrained_model = fit_toxicity_model(
        documents(spark, []), create_dataframe(spark, [(1, 1)], LABEL_SCHEMA)
    )
    assert (
        collect_sorted_rows(score_toxicity(documents(spark, []), untrained_model)) == []
    )
