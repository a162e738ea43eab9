"""Substring matching between texts and terms, implemented as an equi-join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GRAM_LENGTH = 3


def join_on_substring(
    texts: DataFrame, text_col: str, terms: DataFrame, term_col: str
) -> DataFrame:
    """Join ``texts`` to ``terms`` where ``text_col`` contains ``term_col``.

    The join key is each term's leading trigram, so the full substring check runs only when a text
    contains that trigram. Shorter terms, including the empty string, use the whole term as the key.
    """
    keyed_terms = terms.withColumn("_gram", F.substring(term_col, 1, _GRAM_LENGTH))
    lengths = keyed_terms.selectExpr("collect_set(length(_gram))").first()[0] or [
        _GRAM_LENGTH
    ]
    ngrams = (
        F.regexp_extract_all(text_col, F.lit(f"(?s)(?=(.{{{n}}}))")) for n in lengths
    )
    keyed_texts = texts.withColumn(
        "_gram", F.explode(F.array_distinct(F.concat(*ngrams)))
    )
    return (
        keyed_texts.join(keyed_terms, "_gram")
        .filter(F.contains(text_col, term_col))
        .drop("_gram")
    )
