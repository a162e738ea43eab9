"""Toxicity scoring with a recurrent network applied to overlapping windows of each text.

Each word is represented by the embedding of its hash, concatenated with the sum of its character
n-gram embeddings, which generalize to inflections and spellings not seen in training. A document's
score is the maximum over its windows, so a short toxic passage is not diluted by the length of the
surrounding text.
"""

import string
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobloom.llm import gru
from jobloom.llm.arrays import (
    get_bytes_and_offsets,
    factorize,
    hash_strings,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    sorted_distinct,
    split_words,
)
from jobloom.llm.documents import clean_text, map_texts, release_memory

WINDOW_WORDS, WINDOW_STRIDE = 48, 36

_NGRAM_BYTES = (3, 5, 7)
_EMBEDDING_SIZE, _HIDDEN_SIZE = 4, 16
# Minimum frequency in the sample for a key to get its own embedding; rarer keys map to unknown.
_MIN_FREQUENCY = 3


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The first two limit the size of the in-memory sample.

    Attributes:
        docs_per_class: Maximum number of documents sampled per class (toxic, clean) using ``seed``.
        bytes_per_class: Maximum total text size per class. Documents are never truncated.
        passes: Number of training passes. All windows are rescored before each pass but the first.
        steps_per_pass: Gradient steps per pass, each on ``batch_size`` class-balanced windows.
    """

    docs_per_class: int = 2000
    bytes_per_class: int = 6 << 20
    passes: int = 4
    steps_per_pass: int = 60
    batch_size: int = 96
    rate: float = 0.02
    embedding_rate: float = 0.1
    seed: int = 0


class _TextFeatures(NamedTuple):
    """Model features for a batch of texts: distinct words, their n-grams, and word windows."""

    words: np.ndarray
    ngrams: np.ndarray
    ngram_offsets: np.ndarray
    windows: np.ndarray
    window_offsets: np.ndarray


@dataclass
class ToxicityModel:
    """Word and character n-gram embeddings, plus the network weights.

    Each embedding table has one row per key and a final row for unknown keys. Table sizes are
    bounded by the training sample.
    """

    word_keys: pd.Index
    ngram_keys: pd.Index
    words: np.ndarray
    ngrams: np.ndarray
    weights: gru.Weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum toxicity probability over its windows, or 0 if it has no words."""
        features = self.located(_featurize(texts))
        scores = np.zeros(len(texts))
        has_words = np.diff(features.window_offsets) > 0
        max_logits = np.maximum.reduceat(
            self.logits(features), features.window_offsets[:-1][has_words]
        )
        scores[has_words] = gru.sigmoid(max_logits.astype(np.float64))
        return scores

    def located(self, features: _TextFeatures) -> _TextFeatures:
        """Return ``features`` with word and n-gram keys replaced by embedding row indices."""
        word_indices = self.word_keys.get_indexer(features.words)
        ngram_indices = self.ngram_keys.get_indexer(features.ngrams).astype(np.int32)
        return features._replace(words=word_indices, ngrams=ngram_indices)

    def logits(self, features: _TextFeatures) -> np.ndarray:
        inputs = self.embed(features.words, features.ngrams, features.ngram_offsets)
        return gru.logits(self.weights, inputs, features.windows)

    def embed(
        self, word_indices: np.ndarray, ngram_indices: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Build the network's input matrix: a padding row followed by one row per word."""
        inputs = np.zeros((len(word_indices) + 1, 2 * _EMBEDDING_SIZE), np.float32)
        inputs[1:, :_EMBEDDING_SIZE] = self.words.take(word_indices, axis=0)
        words_with_ngrams = np.flatnonzero(np.diff(offsets))
        ngram_embeddings = self.ngrams.take(ngram_indices, axis=0)
        inputs[words_with_ngrams + 1, _EMBEDDING_SIZE:] = np.add.reduceat(
            ngram_embeddings, offsets[words_with_ngrams]
        )
        return inputs


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on a bounded sample of the texts whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Null labels, null ids and texts without words are ignored. An id with both labels is treated as
    toxic. If either class is missing, training is skipped and the model predicts non-toxic for every
    text. The result is deterministic for the same rows and config.
    """
    sample = _sample_labelled_docs(docs, labels, config)
    toxic_fraction = _clean_labels(labels).selectExpr("avg(int(toxic))").first()[0]
    return train(
        sample["text"].combine_chunks(),
        sample["toxic"].to_numpy(),
        toxic_fraction,
        config,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, using all windows of its ``text``.

    Null texts and texts without words score 0. Rows are scored independently, regardless of id or
    duplicates, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(asdict(model))

    def score_batch(texts: pa.Array) -> tuple:
        return (ToxicityModel(**broadcast_model.value).scores(texts),)

    texts = docs.select(F.col("doc_id").cast("long"), clean_text().alias("text"))
    return map_texts(texts, score_batch, "score double")


def train(
    texts: pa.Array,
    is_toxic: np.ndarray,
    toxic_fraction: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model to texts and their boolean labels. Every text must contain at least one word.

    Labels are per document, so each step samples documents and then one window from each. Windows
    are sampled uniformly in the first pass. Later passes favour high-scoring windows, which most
    likely explain a toxic text's label and act as hard negatives in a clean text. Finally, the
    scores are calibrated to a class prior of ``toxic_fraction``.
    """
    rng = np.random.default_rng(config.seed)
    features = _featurize(texts)
    release_memory()
    weights = gru.init_weights(2 * _EMBEDDING_SIZE, _HIDDEN_SIZE, rng)
    model = ToxicityModel(*_init_embeddings_from_counts(features, is_toxic), weights)
    if is_toxic.all() or not is_toxic.any():
        model.weights["bias"][:] = -10
        return model

    features = model.located(features)
    optimizer = gru.Adam(model.weights)
    offsets = features.window_offsets
    text_ids = offsets_to_segment_ids(features.window_offsets)
    class_indices = np.flatnonzero(is_toxic), np.flatnonzero(~is_toxic)
    total_steps = config.passes * config.steps_per_pass
    for step in range(total_steps):
        if step % config.steps_per_pass == 0:
            logits = (
                model.logits(features).astype(np.float64)
                if step
                else np.zeros(len(text_ids))
            )
            odds = np.exp(logits - np.maximum.reduceat(logits, offsets[:-1])[text_ids])
            cumulative_probs = np.cumsum(odds / np.bincount(text_ids, odds)[text_ids])
        sampled_ids = np.concatenate(
            [rng.choice(indices, config.batch_size // 2) for indices in class_indices]
        )
        window_indices = np.searchsorted(
            cumulative_probs, sampled_ids + rng.random(len(sampled_ids))
        )
        batch = _select_windows(
            features,
            window_indices.clip(offsets[sampled_ids], offsets[sampled_ids + 1] - 1),
        )
        inputs = model.embed(batch.words, batch.ngrams, batch.ngram_offsets)
        weight_grads, input_grads = gru.compute_gradients(
            model.weights, inputs, batch.windows, is_toxic[sampled_ids]
        )

        lr_decay = min(1, 2 * (1 - step / total_steps))
        optimizer.step(weight_grads, lr_decay * config.rate)
        # Plain SGD keeps rare-word embeddings near zero; Adam would let them memorize documents.
        word_updates, ngram_updates = np.hsplit(
            -lr_decay * config.embedding_rate * input_grads[1:], 2
        )
        np.add.at(model.words, batch.words, word_updates)
        np.add.at(
            model.ngrams,
            batch.ngrams,
            ngram_updates[offsets_to_segment_ids(batch.ngram_offsets)],
        )

    max_logits = np.maximum.reduceat(model.logits(features), offsets[:-1]).astype(
        np.float64
    )
    model.weights["bias"] += _fit_calibration_bias(max_logits, is_toxic, toxic_fraction)
    return model


def _fit_calibration_bias(
    logits: np.ndarray, is_toxic: np.ndarray, toxic_fraction: float
) -> float:
    """Find the logit shift that makes the class-weighted mean score equal ``toxic_fraction``.

    Training on single windows from class-balanced batches biases document scores upward.
    """
    sample_weights = np.where(
        is_toxic,
        toxic_fraction / is_toxic.sum(),
        (1 - toxic_fraction) / (~is_toxic).sum(),
    )
    low, high = -30.0, 30.0
    while high - low > 1e-3:
        shift = (low + high) / 2
        too_high = sample_weights @ gru.sigmoid(logits + shift) > toxic_fraction
        low, high = (low, shift) if too_high else (shift, high)
    return low


def _featurize(texts: pa.Array) -> _TextFeatures:
    vocabulary, codes, offsets = split_words(texts)
    normalized = pc.utf8_trim(
        pc.utf8_lower(vocabulary), string.punctuation
    ).dictionary_encode()
    input_rows = np.append(normalized.indices.to_numpy()[codes] + 1, np.int32(0))
    word_hashes = hash_strings(normalized.dictionary)

    # Align the last window to the end of the text, so only texts shorter than a window are padded.
    lengths = np.diff(offsets)
    last_start = np.maximum(lengths - WINDOW_WORDS, 0)
    window_counts = np.where(lengths > 0, -(-last_start // WINDOW_STRIDE) + 1, 0)
    text_ids = offsets_to_segment_ids(lengths_to_offsets(window_counts))
    starts = np.minimum(
        ranges(np.zeros_like(window_counts), window_counts) * WINDOW_STRIDE,
        last_start[text_ids],
    )
    positions = (offsets[text_ids] + starts)[:, None] + np.arange(WINDOW_WORDS)
    positions[positions >= offsets[text_ids + 1, None]] = -1
    return _TextFeatures(
        word_hashes,
        *_character_ngrams(normalized.dictionary),
        input_rows[positions],
        lengths_to_offsets(window_counts)
    )


def _select_windows(
    features: _TextFeatures, window_indices: np.ndarray
) -> _TextFeatures:
    """Return features for the given windows, treating each as a text and dropping unused words."""
    codes, input_rows = factorize(np.append(0, features.windows[window_indices]))
    word_indices = input_rows[1:] - 1
    starts = features.ngram_offsets[word_indices]
    lengths = features.ngram_offsets[word_indices + 1] - starts
    return _TextFeatures(
        features.words[word_indices],
        features.ngrams[ranges(starts, lengths)],
        lengths_to_offsets(lengths),
        codes[1:].reshape(len(window_indices), WINDOW_WORDS),
        np.arange(len(window_indices) + 1),
    )


def _character_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each space-padded word's byte n-grams, packed as integers, and per-word offsets."""
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    )
    padded = np.append(data, np.zeros(8, np.uint8))
    byte_windows = np.ndarray(len(data), "<u8", padded, strides=(1,)).copy()
    counts = [np.maximum(np.diff(offsets) - n + 1, 0) for n in _NGRAM_BYTES]
    ngram_offsets = lengths_to_offsets(sum(counts))
    ngrams = np.zeros(ngram_offsets[-1], np.uint64)
    write_offsets = ngram_offsets[:-1]
    for n, count in zip(_NGRAM_BYTES, counts):
        ngrams[ranges(write_offsets, count)] = byte_windows[
            ranges(offsets[:-1], count)
        ] & (256**n - 1)
        write_offsets = write_offsets + count
    return ngrams, ngram_offsets


def _clean_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
        .where("toxic IN (0, 1) AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("max(toxic) = 1 AS toxic"))
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    texts = docs.select(F.col("doc_id").cast("long"), clean_text().alias("text"))
    labelled_ids = _clean_labels(labels).join(
        texts.select("doc_id").distinct(), "doc_id"
    )
    labelled_ids = labelled_ids.withColumn(
        "draw", F.xxhash64(F.lit(config.seed), "doc_id")
    )
    toxic_ids, clean_ids = (
        labelled_ids.where(condition).orderBy("draw").limit(config.docs_per_class)
        for condition in ("toxic", "NOT toxic")
    )
    sampled = texts.join(F.broadcast(toxic_ids.unionByName(clean_ids)), "doc_id")
    text_bytes = F.octet_length("text")
    sampled = sampled.where(
        F.col("text").rlike(r"\S") & (text_bytes <= config.bytes_per_class)
    ).distinct()
    cumulative_bytes = F.sum(text_bytes).over(
        Window.partitionBy("toxic").orderBy("draw", F.xxhash64("text"))
    )
    within_budget = sampled.withColumn("so_far", cumulative_bytes).where(
        F.col("so_far") <= config.bytes_per_class
    )
    return within_budget.toArrow().sort_by(
        [("toxic", "ascending"), ("so_far", "ascending")]
    )


def _init_embeddings_from_counts(features: _TextFeatures, is_toxic: np.ndarray) -> list:
    """Return the word and n-gram keys, followed by their initial embedding tables.

    The first dimension is initialized from each key's toxic-to-clean log frequency ratio.
    """
    n_rows = len(features.words) + 1
    text_word_pairs = (
        offsets_to_segment_ids(features.window_offsets)[:, None] * n_rows
        + features.windows
    )
    text_ids, input_rows = np.divmod(sorted_distinct(text_word_pairs.ravel()), n_rows)
    doc_freqs = [
        np.bincount(input_rows[is_toxic[text_ids] == label], minlength=n_rows)[1:]
        for label in (1, 0)
    ]
    keys, tables = [], []
    for feature_keys, keys_per_word, scale in (
        (features.words, 1, 0.5),
        (features.ngrams, np.diff(features.ngram_offsets), 0.2),
    ):
        codes, distinct_keys = pd.factorize(feature_keys, size_hint=n_rows)
        counts = [
            np.bincount(codes, np.repeat(freqs * 1.0, keys_per_word))
            for freqs in doc_freqs
        ]
        is_frequent = sum(counts) >= _MIN_FREQUENCY
        keys.append(pd.Index(distinct_keys[is_frequent]))
        tables.append(np.zeros((is_frequent.sum() + 1, _EMBEDDING_SIZE), np.float32))
        tables[-1][:-1, 0] = scale * _shrunk_log_ratio(*counts)[is_frequent]
    return keys + tables


def _shrunk_log_ratio(toxic_counts: np.ndarray, clean_counts: np.ndarray) -> np.ndarray:
    """Return the toxic-to-clean log rate ratio in excess of log(3).

    The result is shrunk toward zero where a G-test shows low significance.
    """
    total_counts = toxic_counts + clean_counts
    toxic_fraction = (toxic_counts.sum() + 1) / (total_counts.sum() + 2)
    log_ratio = np.log(
        (toxic_counts / toxic_fraction + 1) / (clean_counts / (1 - toxic_fraction) + 1)
    )
    g_statistic = sum(
        2
        * counts
        * np.log(
            np.maximum(counts, 1) / (np.maximum(total_counts, 1) * expected_fraction)
        )
        for counts, expected_fraction in (
            (toxic_counts, toxic_fraction),
            (clean_counts, 1 - toxic_fraction),
        )
    )
    return np.maximum(log_ratio - np.log(3), 0) * np.clip((g_statistic - 12) / 12, 0, 1)
