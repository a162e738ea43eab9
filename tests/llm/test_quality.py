"""Test the n-gram model against a reference model and the filter on clean and low-quality text."""

import math
from collections import Counter, defaultdict

import pytest

from jobloom.llm import ngram_model
from jobloom.llm.ngram_model import (
    END,
    FALLBACK_DISCOUNTS,
    START,
    fit_ngram_model,
    log_probabilities,
)
from jobloom.llm.quality import assess_quality
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import collect_sorted_rows

METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


class ReferenceKneserNeyModel:
    """Dictionary-based implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str], order: int):
        self.order = order
        self.discounts = {}
        self.followers = defaultdict(dict)
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            count_of_counts, self.discounts[n] = (
                Counter(counts.values()),
                FALLBACK_DISCOUNTS,
            )
            if all(count_of_counts[k] for k in (1, 2, 3, 4)):
                y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
                estimates = [
                    k - (k + 1) * y * count_of_counts[k + 1] / count_of_counts[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[n] = (
                    estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS
                )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: str) -> list[bytes]:
        padded = START * (self.order - 1) + text.encode() + END
        return [padded[i : i + self.order] for i in range(len(padded) - self.order + 1)]

    def probability(self, ngram: bytes, left_out: bool = False) -> float:
        counts = Counter(self.followers[ngram[:-1]]) - Counter(ngram[-1:] * left_out)
        leave_out_suffix = left_out and ngram[-1] not in counts
        lower_order_prob = (
            self.probability(ngram[1:], leave_out_suffix) if len(ngram) > 1 else 1 / 256
        )
        if not counts:
            return lower_order_prob
        discounts = {
            b: self.discounts[len(ngram)][min(count, 3) - 1]
            for b, count in counts.items()
        }
        discounted_count = counts.get(ngram[-1], 0) - discounts.get(ngram[-1], 0)
        return (discounted_count + sum(discounts.values()) * lower_order_prob) / sum(
            counts.values()
        )

    def log_probability(self, text: str, left_out: bool = False) -> float:
        return sum(
            math.log(self.probability(ngram, left_out)) for ngram in self.grams(text)
        )


def expected_metrics(doc_id: int | None, text: str | None, *_) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def generate_filler_text(rng, syllable: str = "la") -> str:
    """Generate synthetic text that passes the basic rules but has abnormally low perplexity."""
    return " ".join(
        f"{syllable}-" * 4 + word for word in generate_text(rng, 60).split()
    )


def test_reference_model_probabilities_sum_to_one(chance):
    model = ReferenceKneserNeyModel([generate_text(chance, 300)], 4)
    for context in (b"the", START * 3, b"xyz"):
        assert sum(
            model.probability(context + bytes([b])) for b in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [2, 7])
def test_sharded_scores_match_reference(spark, chance, monkeypatch, order):
    monkeypatch.setattr(ngram_model, "BLOCK_BYTES", 600)
    monkeypatch.setattr(ngram_model, "SHARD_ENTRIES", 2000)
    monkeypatch.setattr(ngram_model, "_COUNTS_PER_TASK", 100)
    train_rows = [
        (n, generate_text(chance, 40, lang or "en"), lang)
        for n, lang in enumerate(["fi", None] * 12)
    ]
    held_out_rows = [
        (30, generate_text(chance, 30), "fi"),
        (31, "", None),
        (32, "Zoë 🙂", None),
        (33, "ab", "de"),
    ]
    model = fit_ngram_model(documents(spark, train_rows), order)
    scores_df = log_probabilities(documents(spark, train_rows + held_out_rows), model)

    reference_models = {
        lang: ReferenceKneserNeyModel(
            [text for _, text, doc_lang in train_rows if doc_lang == lang], order
        )
        for lang in ("fi", None, "de")
    }
    expected = {
        n: reference_models[lang].log_probability(text)
        for n, text, lang in train_rows + held_out_rows
    }
    assert dict(
        collect_sorted_rows(scores_df, "doc_key.doc_id", "log_probability")
    ) == pytest.approx(expected)
    assert expected[33] == pytest.approx(3 * math.log(1 / 256))
    assert model.shards.filter("hashes != sort_array(hashes)").isEmpty()


def test_leave_one_out_scores_match_reference(spark, chance):
    texts = [generate_text(chance, 60) for _ in range(10)] + [
        "",
        "qzx 🙂 qzx",
        "only here",
    ]
    docs_df = documents(spark, enumerate(texts))
    reference = ReferenceKneserNeyModel(texts, 5)
    scores_df = log_probabilities(docs_df, fit_ngram_model(docs_df, leave_one_out=True))
    expected = {
        n: reference.log_probability(text, left_out=True)
        for n, text in enumerate(texts)
    }
    assert dict(
        collect_sorted_rows(scores_df, "doc_key.doc_id", "log_probability")
    ) == pytest.approx(expected)


def test_leave_one_out_does_not_adjust_unseen_ngrams(spark, chance):
    texts = [generate_text(chance, 60) for _ in range(10)]
    model = fit_ngram_model(documents(spark, enumerate(texts)), leave_one_out=True)
    # Append synthetic noise to a training text to create a near-duplicate.
    edited_text = f"{texts[0]} thx nga 🙂"
    reference = ReferenceKneserNeyModel(texts, 5)
    expected = sum(
        math.log(
            reference.probability(
                ngram, left_out=ngram[-1] in reference.followers[ngram[:-1]]
            )
        )
        for ngram in reference.grams(edited_text)
    )
    scores_df = log_probabilities(documents(spark, [(0, edited_text)]), model)
    assert collect_sorted_rows(scores_df, "log_probability") == [
        (pytest.approx(expected),)
    ]


def test_keeps_clean_text_per_language_and_rejects_high_and_low_perplexity(
    spark, chance
):
    clean_rows = [
        (generate_text(chance, chance.randint(80, 300), lang), lang)
        for lang in ["en", "fi"] * 60
    ]
    clean_rows += clean_rows[:1] * 20
    noise = " ".join(
        "".join(chance.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(99)
    )
    symbols = " ".join(
        word + chance.choice("#$%&") * 3 for word in generate_text(chance, 99).split()
    )
    filler = " ".join("la-" * 9 + word for word in generate_text(chance, 60).split())
    rows = [
        (n, *row)
        for n, row in enumerate([(noise,), (symbols,), (filler,), *clean_rows])
    ]
    rejected_df = assess_quality(documents(spark, rows)).filter("NOT kept")
    assert collect_sorted_rows(
        rejected_df, "doc_id", "base_failed", "log_perplexity > band_upper"
    ) == [
        (0, False, True),
        (1, False, True),
        (2, False, False),
    ]


def test_keeps_heavily_duplicated_text_without_raising_upper_perplexity_bound(
    spark, chance
):
    def generate_noise(bits: int) -> str:
        return " ".join(f"{chance.getrandbits(bits):x}" for _ in range(99))

    rows = [(generate_noise(40), "en"), (generate_noise(12), "fi")]
    rows += [(generate_text(chance, 150, lang), lang) for lang in ["en", "fi"] * 60]
    rows += [(generate_text(chance, 60), "en")] * 3000
    template = generate_text(chance, 60, "fi")
    rows += [(f"{template} {generate_text(chance, 2, 'fi')}", "fi") for _ in range(45)]
    rows += [(generate_filler_text(chance), "en")]
    quality_df = assess_quality(
        documents(spark, ((n, *row) for n, row in enumerate(rows)))
    )
    assert collect_sorted_rows(quality_df.filter("NOT kept"), "doc_id") == [
        (0,),
        (1,),
        (len(rows) - 1,),
    ]
    in_band_df = quality_df.filter(
        "lang = 'en' AND n_words = 60 AND log_perplexity > band_lower"
    )
    assert in_band_df.count() == 3000
    assert quality_df.filter(
        "n_words = 150 AND band_upper > 1.5 * log_perplexity"
    ).isEmpty()


def test_heavy_duplication_does_not_change_scores_bounds_or_filtering(spark, chance):
    texts = [generate_filler_text(chance), generate_filler_text(chance, "do")]
    rows = list(enumerate(texts + [generate_text(chance, 150) for _ in range(60)]))
    duplicates = [(100 + n, rows[2][1]) for n in range(30)] + rows[1:2] * 30
    columns = "doc_id", "kept", "log_perplexity", "band_lower", "band_upper"
    baseline = collect_sorted_rows(assess_quality(documents(spark, rows)), *columns)
    assert [doc_id for doc_id, is_kept, *_ in baseline if not is_kept] == [0, 1]
    expected = (
        baseline + [(100 + n, *baseline[2][1:]) for n in range(30)] + baseline[1:2] * 30
    )
    actual = collect_sorted_rows(
        assess_quality(documents(spark, rows + duplicates)), *columns
    )
    assert actual == [pytest.approx(row) for row in sorted(expected)]


def test_rejects_filler_in_corpora_with_many_near_duplicates_or_filler_texts(
    spark, chance
):
    text_a = generate_text(chance, 100)
    text_b = generate_text(chance, 100)
    space_positions = [i for i, character in enumerate(text_a) if character == " "]
    scenarios = {
        "a third": [f"{text_a} {generate_text(chance, 2)}" for _ in range(60)],
        "nearly all": [f"{text_a} {generate_text(chance, 2)}" for _ in range(1000)],
        "white space": [f"{text_a[:i]} {text_a[i:]}" for i in space_positions[:60]],
        "two groups": [
            f"{text} {generate_text(chance, 2)}" for text in [text_a, text_b] * 60
        ],
        "much filler": [],
    }
    rows = [
        (generate_filler_text(chance), lang)
        for lang in [*scenarios, *["much filler"] * 59]
    ]
    filler_ids = [(n,) for n in range(len(rows))]
    for lang, near_duplicates in scenarios.items():
        rows += [
            (text, lang)
            for text in near_duplicates
            + [generate_text(chance, 150) for _ in range(120)]
        ]
    quality_df = assess_quality(
        documents(spark, ((n, *row) for n, row in enumerate(rows)))
    )
    assert collect_sorted_rows(quality_df.filter("NOT kept"), "doc_id") == filler_ids
    assert (
        collect_sorted_rows(quality_df.filter("log_perplexity < band_lower"), "doc_id")
        == filler_ids
    )


def test_trusted_corpus_model_rejects_other_language(spark, chance):
    texts = [generate_text(chance, 100, "en" if i else "fi") for i in range(60)]
    model = fit_ngram_model(documents(spark, enumerate(texts[20:])))
    quality_df = assess_quality(documents(spark, enumerate(texts[:20])), model=model)
    assert collect_sorted_rows(quality_df.filter("NOT kept"), "doc_id") == [(0,)]


def test_handles_edge_case_rows_and_basic_rule_boundaries(spark, without_broadcasts):
    unique_words = [f"w{n}" for n in range(50)]
    texts = ["a b\n\n \na b\r\na b\n \n<|#> a b a b", "a a a a", "a b", "a b"]
    texts += [" ".join(unique_words[:size]) for size in (49, 50)]
    texts += [" ".join(unique_words + ["a"] * size) for size in (50, 51)]
    rows = make_edge_case_rows() + list(enumerate(texts, start=100))
    quality_df = assess_quality(with_clashing_columns(documents(spark, rows)))
    assert to_multiset(quality_df, *METRIC_COLUMNS) == Counter(
        expected_metrics(*row) for row in rows
    )
    assert quality_df.filter(
        "kept IS NULL OR kept AND base_failed OR log_perplexity <= 0"
    ).isEmpty()


def test_scores_heavily_duplicated_row_once(spark, chance, as_if_large, monkeypatch):
    original_in_blocks = ngram_model._in_blocks
    scored_counts = Counter()

    def spy_in_blocks(texts_df):
        scored_counts.update(to_multiset(texts_df, "doc_key.doc_id"))
        return original_in_blocks(texts_df)

    monkeypatch.setattr(ngram_model, "_in_blocks", spy_in_blocks)
    monkeypatch.setattr(ngram_model, "_PORTION_BYTES", 5000)
    texts = [generate_text(chance, 60) for _ in range(3)]
    copy_counts = [1, 2, 100]
    rows = [(n, text) for n, text in enumerate(texts) for _ in range(copy_counts[n])]
    actual = collect_sorted_rows(
        assess_quality(documents(spark, rows)), "doc_id", "log_perplexity"
    )
    reference = ReferenceKneserNeyModel([texts[0], texts[1], texts[1], texts[2]], 5)
    expected = [-reference.log_probability(text, left_out=True) / 61 for text in texts]
    assert actual == [(n, pytest.approx(expected[n])) for n, _ in rows]
    assert scored_counts == {(0,): 1, (1,): 2, (2,): 1}


def test_handles_empty_input(spark):
    assert collect_sorted_rows(assess_quality(documents(spark, []))) == []
