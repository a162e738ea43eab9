"""Small test corpora and pure-Python reference helpers. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally.
CLASHING_COLUMNS = """doc doc_key found wanted digest size pool lot draw count copies target kept node
    component language block col ids score n_tokens part keep_key head row time capture""".split()

_SYLLABLES = {"en": "th er an ing ou re st ly", "fi": "ka lä ssa kin ty mö pu inen"}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    syllables = _SYLLABLES[lang].split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return create_dataframe(spark, padded_rows, DOCUMENT_SCHEMA).repartition(
        num_partitions
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = (
        F.lit(f"own {name}").alias(name) for name in [*CLASHING_COLUMNS, "odd.name"]
    )
    return df.select("*", *extra_columns)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, and duplicate IDs, texts and rows."""
    rng = random.Random(1)
    base_text = generate_text(rng, 80)
    other_text = generate_text(rng, 90)
    long_text = generate_text(rng, 30_000)
    return [
        (1, base_text, "en", "web"),
        (1, base_text, "en", "web"),
        (1, other_text, "en", "web"),
        (2, base_text, None, None),
        (None, base_text + " ", "en", "web"),
        (None, generate_text(rng, 70), "en", None),
        (None, None, None, None),
        (3, None, "en", "books"),
        (4, "", "en", "books"),
        (5, " \t\n\v\f\r", "", ""),
        (-(2**63), "één 🙂 \0 世界", "en", "web"),
        (2**63 - 1, long_text, "en", "books"),
        (6, long_text + " tail", "en", "books"),
        (7, "x" * 5000, "en", "web"),
    ]


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.selectExpr(*columns) if columns else df).collect()))
