"""A blocked Bloom filter stored as a DataFrame, so it never has to fit on a single machine.

A key maps to block ``xxhash64(key) mod blocks`` and sets one bit in each of the block's eight
words. The bit index for word ``i`` comes from bits ``6i`` to ``6i + 5`` of ``xxhash64(key, key)``.
At 16 bits per key, the false positive rate is about 0.1%.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS_PER_BLOCK = 32
_WORDS = range(8)


def _with_hashes(keys: DataFrame, key: str, num_blocks: int) -> DataFrame:
    return keys.selectExpr(
        key,
        f"pmod(xxhash64({key}), {num_blocks}) AS block",
        f"xxhash64({key}, {key}) AS bits",
    )


def _bit_mask_sql(word: int) -> str:
    return f"shiftleft(1L, CAST(shiftright(bits, {6 * word}) & 63 AS int))"


def build_filter(keys: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter with one row per non-empty ``block``.

    Each row has ``word_0`` to ``word_7`` and the total number of ``blocks``.
    """
    num_blocks = keys.count() // KEYS_PER_BLOCK + 1
    word_aggs = (
        F.expr(f"bit_or({_bit_mask_sql(word)}) AS word_{word}") for word in _WORDS
    )
    bloom_filter = _with_hashes(keys, key, num_blocks).groupBy("block").agg(*word_aggs)
    return bloom_filter.selectExpr("*", f"{num_blocks}L AS blocks")


def probe_filter(keys: DataFrame, key: str, bloom_filter: DataFrame) -> DataFrame:
    """Return each distinct key with a ``maybe_known`` membership flag (no false negatives)."""
    first_row = bloom_filter.select("blocks").first()
    probes = _with_hashes(
        keys.select(key).distinct(), key, first_row.blocks if first_row else 1
    )
    all_bits_set = " AND ".join(
        f"word_{word} & {_bit_mask_sql(word)} != 0" for word in _WORDS
    )
    return probes.join(bloom_filter, "block", "left").selectExpr(
        key, f"coalesce({all_bits_set}, false) AS maybe_known"
    )
