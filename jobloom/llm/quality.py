"""Quality filtering: length and repetition rules, followed by a per-language perplexity band.

High perplexity indicates noise, markup or keyword lists; low perplexity indicates boilerplate.
Perplexity is normalized per *term* (a run of letters and digits), so symbols increase a text's
negative log-likelihood without increasing its length. Each CJK character counts as one term.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.llm.arrays import (
    Words,
    get_bytes_and_offsets,
    offsets_to_segment_ids,
    sum_segments,
    sorted_distinct,
    split_words,
)
from jobloom.llm.documents import (
    apply_verdicts,
    join_by_size,
    select_keyed_texts,
    map_texts,
)
from jobloom.llm.mass_copies import compute_signatures, find_mass_duplicates
from jobloom.llm.ngram_model import (
    FREE_SHUFFLES_EARLY,
    NgramModel,
    fit_ngram_model,
    log_probabilities,
)
from jobloom.operators.joins import skew_join
from jobloom.session import materialize, session_settings

_IS_SYMBOL = np.array([byte in b"#*$%&|<>" for byte in range(256)])
_IS_IN_TERM = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_STARTS_CJK = np.array([0xE3 <= byte <= 0xE9 for byte in range(256)])

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_terms",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    Attributes:
        min_words: Documents with fewer words fail the basic rules.
        max_repeat_percent: Documents with a higher percentage of words in repeated trigrams fail
            the basic rules.
        lower_ratio: Lower bound of a language's log-perplexity band, as a multiple of its median.
        upper_ratio: Upper bound of the band, as a multiple of the median.
        fence: For languages with a wider spread, the band extends this many interquartile ranges
            beyond the quartiles instead, but no further below the median than above it. No fixed
            fraction is dropped, so a clean corpus is kept in full.
        memorized_percent: A text whose exact or near duplicates exceed this percentage of a
            language's documents counts only once in the model and the band. Otherwise duplication
            alone would give it a low perplexity.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    lower_ratio: float = 0.6
    upper_ratio: float = 1.25
    fence: float = 3.0
    memorized_percent: float = 1.0


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: NgramModel | None = None,
) -> DataFrame:
    """Return metrics and a verdict for each row of ``docs`` (``doc_id``, ``text``, ``lang``).

    Output columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, lang, log_perplexity, band_lower, band_upper and doc_key.

    Unless a ``model`` from another corpus is given, a leave-one-out model is fitted on ``docs``,
    counting each mass-duplicate group once. Every duplicate is still scored and filtered like any
    other document. A language's band is computed from all its distinct texts that pass the basic
    rules, and is null if there are none.

    Null text is treated as empty and fails the basic rules; a null ``lang`` is a separate language.
    Duplicate rows get the same verdict, and empty input returns no rows.
    """
    metrics_schema = ", ".join(f"{name} long" for name in _METRIC_COLUMNS)
    metrics = map_texts(
        select_keyed_texts(docs, "lang"),
        _compute_metrics,
        f"{metrics_schema}, marks array<int>",
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    derived_columns = {
        "base_failed": (F.col("n_words") < rules.min_words) | too_repetitive,
        "language": F.xxhash64("lang"),
    }
    metrics = _flag_representatives(
        materialize(metrics.withColumns(derived_columns)), rules
    ).drop("marks")
    model = model or fit_ngram_model(
        _collapse_mass_duplicates(docs, metrics), leave_one_out=True
    )
    scores = log_probabilities(docs, model)
    scored = skew_join(
        metrics, scores, "doc_key", spread_by="spark_partition_id()", how="inner"
    )
    log_perplexity = -F.col("log_probability") / (F.col("n_terms") + 1)
    with_perplexity = materialize(scored.withColumn("log_perplexity", log_perplexity))
    return join_by_size(
        with_perplexity,
        materialize(_compute_perplexity_bands(with_perplexity, rules)),
        "language",
    ).selectExpr(
        "doc_key.doc_id",
        *_METRIC_COLUMNS[:-1],
        "base_failed",
        "NOT base_failed AND log_perplexity BETWEEN band_lower AND band_upper AS kept",
        "lang",
        "log_perplexity",
        "band_lower",
        "band_upper",
        "doc_key",
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: NgramModel | None = None,
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`assess_quality`, preserving all columns."""
    verdicts = assess_quality(docs, rules, model)
    return apply_verdicts(docs, verdicts, F.count_if("kept"), "lang")


def _flag_representatives(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Add ``leads``: whether a row represents its mass-duplicate group, or null if it has none."""
    with session_settings(metrics.sparkSession, FREE_SHUFFLES_EARLY):
        duplicates = find_mass_duplicates(metrics, rules.memorized_percent)
    if duplicates is None:
        return metrics.withColumn("leads", F.lit(None).cast("boolean"))
    return join_by_size(metrics, duplicates, "doc_key")


def _collapse_mass_duplicates(docs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return ``docs`` with each mass-duplicate group reduced to one representative row."""
    duplicates = metrics.filter("leads IS NOT NULL")
    if duplicates.isEmpty():
        return docs
    texts = docs.select("doc_id", "text", "lang")
    return apply_verdicts(texts, duplicates, F.max("leads").cast("long"), "lang")


def _compute_perplexity_bands(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the lower and upper log-perplexity bounds for each language.

    Each distinct text and mass-duplicate group counts once, so duplicates cannot dominate a quartile.
    """
    # Rounding leaves a few thousand distinct values, so exact quartiles need little memory.
    rounded = F.round(F.min("log_perplexity"), 2).alias("rounded")
    eligible = metrics.filter("NOT base_failed AND coalesce(leads, true)")
    distinct_texts = eligible.groupBy("language", "doc_key.content").agg(rounded)
    histogram = distinct_texts.groupBy("language", "rounded").agg(
        F.count("*").alias("texts")
    )
    language_quartiles = histogram.groupBy("language").agg(
        F.percentile("rounded", [0.25, 0.5, 0.75], F.col("texts")).alias("quartiles")
    )
    # Clamp Q1: a cluster of low-perplexity texts may pull it down and must not widen either bound.
    q1, median, q3 = (F.col("quartiles")[i] for i in range(3))
    q1 = F.greatest(q1, median - (q3 - median))
    lower_fence, upper_fence = (
        quartile + 2 * rules.fence * (quartile - median) for quartile in (q1, q3)
    )
    return language_quartiles.select(
        "language",
        F.least(rules.lower_ratio * median, lower_fence).alias("band_lower"),
        F.greatest(rules.upper_ratio * median, upper_fence).alias("band_upper"),
    )


def _compute_metrics(texts: pa.Array) -> tuple:
    """Compute the ``_METRIC_COLUMNS`` values and the signature (``marks``) of each text.

    Word-level counts are computed once per distinct word, then summed per text.
    """
    words = split_words(texts)
    data, offsets = get_bytes_and_offsets(words.vocabulary)
    continues_term = np.roll(_IS_IN_TERM[data], 1)
    continues_term[offsets[:-1]] = False
    starts_term = (_IS_IN_TERM[data] & ~continues_term) | _STARTS_CJK[data]

    def sum_per_text(per_word: np.ndarray) -> np.ndarray:
        return sum_segments(per_word[words.codes], words.offsets)

    return (
        np.diff(words.offsets),
        sum_per_text(pc.utf8_length(words.vocabulary).to_numpy()),
        sum_per_text(sum_segments(_IS_SYMBOL[data], offsets)),
        _count_duplicate_lines(texts),
        _count_words_in_repeated_trigrams(words),
        sum_per_text(sum_segments(starts_term, offsets)),
        compute_signatures(texts),
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    is_nonblank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.values)).to_numpy() > 0
    )
    text_ids = offsets_to_segment_ids(lines.offsets.to_numpy())[is_nonblank]
    codes = lines.values.dictionary_encode().indices.to_numpy()[is_nonblank]
    distinct_line_text_ids = sorted_distinct(text_ids << 32 | codes) >> 32
    return np.bincount(text_ids, minlength=len(texts)) - np.bincount(
        distinct_line_text_ids, minlength=len(texts)
    )


def _count_words_in_repeated_trigrams(words: Words) -> np.ndarray:
    text_ids = offsets_to_segment_ids(words.offsets)
    codes = words.codes
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    bigrams = (text_ids[starts] * vocab_size + codes[starts]) * vocab_size + codes[
        starts + 1
    ]
    # Map bigrams to dense ids first so that the trigram keys fit in 64 bits.
    trigrams = (
        np.unique_inverse(bigrams).inverse_indices * vocab_size + codes[starts + 2]
    )
    trigrams = np.unique_inverse(trigrams).inverse_indices
    repeat_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    in_repeat = np.zeros(len(codes), bool)
    in_repeat[repeat_starts] = in_repeat[repeat_starts + 1] = in_repeat[
        repeat_starts + 2
    ] = True
    return sum_segments(in_repeat, words.offsets)
