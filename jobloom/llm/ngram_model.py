"""Train and query a modified Kneser-Ney language model per language on Spark.

The n-grams are sequences of UTF-8 bytes, so the model covers every script and has no
out-of-vocabulary words. Smoothing follows Chen and Goodman (1998) in its interpolated form, where
``share`` is the discounted probability::

    P(byte | context) = share(context + byte) + backoff(context) * P(byte | shorter context)

The model is unpruned, and no machine holds all of it. It is stored as shards, each a sorted array of
n-gram hashes with parallel arrays of shares and backoff weights. For scoring, each block of documents
sends its distinct hashes to the shards, which look them up by binary search.

A model overestimates the likelihood of its training corpus: noisy text consists of n-grams that occur
nowhere else, so it is predicted by its own counts. A *leave-one-out* model therefore scores each byte
with that occurrence removed from the counts. Unseen n-grams are not adjusted.

An n-gram is encoded as an integer: a leading 1 followed by its bytes. Dropping the last byte gives
its context. The negated integer is the key for its leave-one-out share and context backoff.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.llm.arrays import (
    get_bytes_and_offsets,
    factorize,
    hash64,
    list_array,
    lengths_to_offsets,
    iter_batch_slices,
    sorted_distinct,
)
from jobloom.llm.documents import (
    join_by_size,
    select_keyed_texts,
    map_texts,
    release_memory,
    split_text_batches,
)
from jobloom.operators.dedup import first_per_key
from jobloom.operators.sizing import repartition_if_small
from jobloom.session import materialize, session_settings

# Start-of-text and end-of-text sentinels. Neither byte occurs in valid UTF-8.
START, END = b"\xfe", b"\xff"
_ALPHABET = 256
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

SHARD_ENTRIES = 1_000_000
BLOCK_BYTES = 32 << 20
_ROW_BYTES = 64
_PORTION_BYTES = 1 << 20
_COUNTS_PER_TASK = 1_200_000
_SPARK_HASH_SEED = 42
# Each counting step is materialized, so its shuffle files can be deleted without waiting for GC.
FREE_SHUFFLES_EARLY = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class ModelLayout(NamedTuple):
    """Metadata that a task needs to query the model."""

    order: int
    leave_one_out: bool
    shard_count: int


@dataclass(frozen=True)
class NgramModel:
    """A sharded n-gram language model.

    ``shards`` has one row per shard: ``shard`` and the arrays ``hashes, shares, backoffs``.
    """

    layout: ModelLayout
    shards: DataFrame


def fit_ngram_model(
    docs: DataFrame, order: int = 5, leave_one_out: bool = False
) -> NgramModel:
    """Fit a model per ``lang`` on all n-grams in ``text``.

    A null ``lang`` is treated as its own language, and a null ``text`` as empty. Use
    ``leave_one_out`` when scoring the training documents or their near duplicates.
    """
    if not 2 <= order <= 7:
        raise ValueError("the order must be from 2 to 7")
    texts = select_keyed_texts(docs, "lang").select(
        F.xxhash64("lang").alias("language"), "text"
    )
    partial_counts = repartition_if_small(texts).mapInArrow(
        lambda batches: _count_ngrams(batches, order),
        "language long, gram long, count long",
    )
    max_order_counts = partial_counts.groupBy("language", "gram").agg(
        F.sum("count").alias("count")
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    with session_settings(docs.sparkSession, FREE_SHUFFLES_EARLY):
        counts = materialize(
            _with_continuation_counts(materialize(max_order_counts), order)
        )
        shard_count = max(parallelism, -(-counts.count() // SHARD_ENTRIES))
        shards = materialize(
            _smooth_counts(counts, order, leave_one_out)
            .groupBy(F.pmod("hash", F.lit(shard_count)).alias("shard"))
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(hash, share, backoff))) AS entries"
                )
            )
            .select("shard", "entries.hash", "entries.share", "entries.backoff")
            .toDF("shard", "hashes", "shares", "backoffs")
        )
    return NgramModel(ModelLayout(order, leave_one_out, shard_count), shards)


def log_probabilities(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return the natural ``log_probability`` per distinct ``doc_key``, including the end sentinel.

    Languages that the model has not seen are scored with a uniform distribution over bytes.
    """
    layout = model.layout
    shard_count = model.layout.shard_count
    texts = select_keyed_texts(docs, "lang").selectExpr(
        "doc_key", "xxhash64(lang) AS language", "text"
    )
    texts, block_count = _in_blocks(_collapse_frequent_duplicates(texts))
    blocks = map_texts(texts, _compress_texts, "size int, packed binary").repartition(
        "block"
    )

    def build_requests(block: pa.Table) -> pa.Table:
        hashes = _get_lookup_hashes(block, layout)
        shard_ids, sizes = np.unique(hashes % shard_count, return_counts=True)
        block_ids = np.full(len(shard_ids), block["block"][0].as_py())
        hashes_by_shard = list_array(hashes, lengths_to_offsets(sizes))
        return pa.table(
            {"asker": block_ids, "shard": shard_ids, "wanted": hashes_by_shard}
        )

    def score(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_block(block, responses.sort_by("shard"), layout)

    # Replicate the shards so that each replica receives about four blocks' worth of hashes.
    replica_count = -(-block_count // (4 * shard_count))
    shards = model.shards.withColumn(
        "copy", F.expr(f"explode(sequence(0L, {replica_count - 1}))")
    )
    responses = (
        blocks.groupBy("block")
        .applyInArrow(build_requests, "asker long, shard long, wanted array<long>")
        .withColumn("copy", F.pmod("asker", F.lit(replica_count)))
        .groupBy("shard", "copy")
        .cogroup(shards.groupBy("shard", "copy"))
        .applyInArrow(
            _lookup_in_shard,
            "asker long, shard long, shares array<float>, backoffs array<float>",
        )
    )
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("asker"))
    key_type = dict(texts.dtypes)["doc_key"]
    scores = cogrouped.applyInArrow(
        score, f"doc_key {key_type}, log_probability double"
    )
    return scores.groupBy("doc_key").agg(
        F.max("log_probability").alias("log_probability")
    )


def _collapse_frequent_duplicates(texts: DataFrame) -> DataFrame:
    """Deduplicate heavily repeated rows, which would all hash to one block and cause skew."""
    duplicate_bytes = (F.count("*") - 1) * F.max(F.octet_length("text") + _ROW_BYTES)
    key_stats = texts.groupBy("doc_key").agg(duplicate_bytes.alias("surplus"))
    hot_keys = materialize(
        key_stats.where(F.col("surplus") > _PORTION_BYTES).select("doc_key")
    )
    if hot_keys.isEmpty():
        return texts
    deduplicated = first_per_key(
        join_by_size(texts, hot_keys, "doc_key", "left_semi"), ["doc_key"], ["doc_key"]
    )
    return join_by_size(texts, hot_keys, "doc_key", "left_anti").unionByName(
        deduplicated
    )


def _in_blocks(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return ``texts`` with a ``block`` column, and the estimated number of blocks.

    Blocks are split by language because texts in the same language share many lookups.
    """
    size = F.sum(F.octet_length("text") + _ROW_BYTES).alias("bytes")
    language_sizes = materialize(texts.groupBy("language").agg(size))
    total_bytes = language_sizes.select(F.sum("bytes")).first()[0] or 1
    block_count = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        -(-total_bytes // BLOCK_BYTES),
    )
    block_index = F.pmod(
        F.xxhash64("doc_key"), F.ceil(F.col("bytes") * (block_count / total_bytes))
    )
    assigned = join_by_size(texts, language_sizes, "language").withColumn(
        "block", F.xxhash64("language", block_index)
    )
    return assigned.drop("bytes"), block_count


def _with_continuation_counts(max_order_counts: DataFrame, order: int) -> DataFrame:
    """Return counts for n-grams of every length ``n``.

    Lower-order n-grams get continuation counts: the number of distinct bytes that precede them.
    """

    def get_suffix(n: str) -> Column:
        return F.expr(
            f"gram % shiftleft(1L, 8 * ({n})) + shiftleft(1L, 8 * ({n})) AS gram"
        )

    extensions = max_order_counts.withColumn(
        "n", F.explode(F.sequence(F.lit(1), F.lit(order - 1)))
    )
    extensions = extensions.select("language", "n", get_suffix("n + 1")).distinct()
    continuation_counts = (
        extensions.select("language", "n", get_suffix("n"))
        .groupBy("language", "n", "gram")
        .count()
    )
    return max_order_counts.withColumn("n", F.lit(order)).unionByName(
        continuation_counts
    )


def _smooth_counts(counts: DataFrame, order: int, leave_one_out: bool) -> DataFrame:
    """Apply Kneser-Ney smoothing to get ``hash``, ``share`` and ``backoff`` per n-gram or context."""
    counts = counts.withColumn("level", F.struct("language", "n"))
    count_of_counts = counts.groupBy("level").agg(
        *(F.expr(f"count_if(count = {k}) n{k}") for k in "1234")
    )
    discount_sql = "{0} - {1} * try_divide(n1, n1 + 2 * n2) * try_divide(n{1}, n{0})"
    estimates = F.array(*(F.expr(discount_sql.format(k, k + 1)) for k in (1, 2, 3)))
    in_range = F.transform(
        estimates, lambda discount, k: (discount > 0) & (discount < k + 1)
    )
    all_valid = F.forall(in_range, lambda is_valid: is_valid)
    discounts = F.when(all_valid, estimates).otherwise(F.lit(list(FALLBACK_DISCOUNTS)))
    counts = join_by_size(
        counts,
        materialize(count_of_counts.select("level", discounts.alias("by_count"))),
        "level",
    )

    # Window partitions stay small because a context has at most 256 continuations.
    context_window = "OVER (PARTITION BY language, shiftright(gram, 8))"
    counts = counts.selectExpr(
        "* EXCEPT (level, by_count)",
        "by_count[int(least(count, 3)) - 1] AS cut",
        "coalesce(get(by_count, int(least(count - 1, 3)) - 1), 0) AS lesser_cut",
    ).selectExpr(
        "*",
        f"sum(count) {context_window} AS total",
        f"sum(cut) {context_window} AS spared",
    )

    def build_entry(gram: str, share: str, backoff: str) -> Column:
        values = f"float({share}) AS share, float({backoff}) AS backoff"
        return F.expr(f"struct(xxhash64(language, {gram}) AS hash, {values})")

    entries = [
        build_entry("gram", "(count - cut) / total", "NULL"),
        build_entry("shiftright(gram, 8)", "NULL", "spared / total"),
    ]
    if leave_one_out:
        share = "count - 1 - lesser_cut"
        backoff = "spared - cut + lesser_cut"
        entries[0] = F.when(F.col("n") < order, entries[0])
        entries.append(
            build_entry(
                "-gram", *(f"try_divide({x}, total - 1)" for x in (share, backoff))
            )
        )
    return (
        counts.select(F.inline(F.array(*entries)))
        .where("hash IS NOT NULL")
        .groupBy("hash")
        .agg(F.max("share").alias("share"), F.max("backoff").alias("backoff"))
        .fillna({"share": 0.0, "backoff": 1.0})
    )


def _extract_ngrams(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and end sentinel, along with per-text offsets."""
    padding = START * (order - 1)
    data = np.frombuffer(padding + (END + padding).join(texts) + END, np.uint8)
    ngrams = np.ones(len(data) - order + 1, np.int64)
    for position in range(order):
        ngrams <<= 8
        ngrams |= data[position : position + len(ngrams)]
    return ngrams[data[order - 1 :] != START[0]], lengths_to_offsets(
        [len(text) + 1 for text in texts]
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts, aggregating map-side and flushing to bound task memory."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by(
            ["language", "gram"], use_threads=False
        )
        return groups.aggregate([("count", "sum")]).rename_columns(
            ["language", "gram", "count"]
        )

    buffer: list[pa.Table] = []
    for batch in split_text_batches(batches):
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            ngrams, _ = _extract_ngrams(texts.cast(pa.binary()).to_pylist(), order)
            ngrams, counts = np.unique(ngrams, return_counts=True)
            languages = pa.repeat(language, len(ngrams))
            buffer.append(
                pa.table({"language": languages, "gram": ngrams, "count": counts})
            )
        if sum(map(len, buffer)) > _COUNTS_PER_TASK:
            buffer = [merge_counts(buffer)]
            if len(buffer[0]) > _COUNTS_PER_TASK * 2 // 3:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from merge_counts(buffer).to_batches()


def _compress_texts(texts: pa.Array) -> tuple:
    """Return each text's byte length and its zstd-compressed bytes.

    Texts are shuffled once, and take far less space this way than with Spark's default codec.
    """
    data, offsets = get_bytes_and_offsets(texts)
    compress = zstandard.ZstdCompressor().compress
    return np.diff(offsets).astype(np.int32), list(
        map(compress, np.split(data, offsets[1:-1]))
    )


def _unpack_block(
    block: pa.Table, order: int
) -> Iterator[tuple[np.ndarray, int, tuple]]:
    """Decompress a block in single-language chunks.

    Yields the row indices, language and :func:`_extract_ngrams` result for each chunk.
    """
    decompress = zstandard.ZstdDecompressor().decompress
    languages = block["language"].to_numpy()
    sizes = block["size"].to_numpy()
    compressed = [text for chunk in block["packed"].chunks for text in chunk]
    for language in np.unique(languages):
        rows = np.flatnonzero(languages == language)
        for batch_slice in iter_batch_slices(sizes[rows] + order, _PORTION_BYTES):
            texts = [
                decompress(compressed[row].as_buffer()) for row in rows[batch_slice]
            ]
            yield rows[batch_slice], int(language), _extract_ngrams(texts, order)
    release_memory()


def _iter_suffix_hashes(
    language: int, ngrams: np.ndarray, layout: ModelLayout
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``(codes, hashes)`` for each suffix length, longest first.

    ``codes`` maps each n-gram to its distinct suffix. The hashes match Spark's
    ``xxhash64(language, ...)`` of the suffix's context and of the suffix itself. A leave-one-out
    model also hashes the negated suffix, which replaces the plain suffix at the highest order.
    """
    seed = int(hash64(np.array([language]), _SPARK_HASH_SEED)[0])
    codes, suffixes = np.arange(len(ngrams)), ngrams
    for n in range(layout.order, 0, -1):
        if n < layout.order:
            suffix_codes, suffixes = factorize(256**n | (suffixes & (256**n - 1)))
            codes = suffix_codes[codes]
        keys = [suffixes >> 8, suffixes]
        if layout.leave_one_out:
            keys = [*keys, -suffixes] if n < layout.order else [keys[0], -suffixes]
        yield codes, hash64(np.stack(keys), seed).view(np.int64)


def _get_lookup_hashes(block: pa.Table, layout: ModelLayout) -> np.ndarray:
    """Return a block's distinct lookup hashes, sorted by shard then hash. Responses use this order."""
    by_language: dict[int, np.ndarray] = {}
    for _, language, (ngrams, _) in _unpack_block(block, layout.order):
        by_language[language] = sorted_distinct(
            np.concatenate([by_language.get(language, ngrams[:0]), ngrams])
        )
    hash_arrays = [
        hashes.ravel()
        for item in by_language.items()
        for _, hashes in _iter_suffix_hashes(*item, layout)
    ]
    hashes = sorted_distinct(np.concatenate(hash_arrays))
    return hashes[np.argsort(hashes % layout.shard_count, kind="stable")]


def _lookup_in_shard(questions: pa.Table, shard: pa.Table) -> pa.Table:
    keys = questions["wanted"].combine_chunks()
    offsets = lengths_to_offsets(keys.value_lengths().to_numpy())
    keys = keys.flatten().to_numpy()
    hashes = pc.list_flatten(shard["hashes"]).to_numpy()
    indices = np.searchsorted(hashes, keys)
    indices[np.append(hashes, 0)[indices] != keys] = len(hashes)
    responses = {"asker": questions["asker"], "shard": questions["shard"]}
    for name, default in (("shares", np.nan), ("backoffs", 1)):
        values = np.append(pc.list_flatten(shard[name]).to_numpy(), np.float32(default))
        responses[name] = list_array(values[indices], offsets)
    return pa.table(responses)


def _score_block(block: pa.Table, responses: pa.Table, layout: ModelLayout) -> pa.Table:
    hash_index = pd.Index(_get_lookup_hashes(block, layout))
    shares = pc.list_flatten(responses["shares"]).to_numpy()
    is_seen = ~np.isnan(shares)
    shares = np.nan_to_num(shares)
    backoffs = pc.list_flatten(responses["backoffs"]).to_numpy()
    log_probs = np.zeros(len(block))
    for rows, language, (ngrams, offsets) in _unpack_block(block, layout.order):
        ngram_codes, ngrams = factorize(ngrams)
        probability = np.zeros(len(ngrams))
        weight = np.ones(len(ngrams))
        is_left_out = np.full(len(ngrams), layout.leave_one_out)
        for codes, hashes in _iter_suffix_hashes(language, ngrams, layout):
            indices = hash_index.get_indexer(hashes.ravel()).reshape(hashes.shape)[
                :, codes
            ]
            is_left_out &= is_seen[indices[-1]]
            context_indices, ngram_indices = np.where(
                is_left_out, indices[-1], indices[:2]
            )
            probability += weight * shares[ngram_indices]
            weight *= backoffs[context_indices]
            # The suffix's continuation count drops only if no occurrence of this n-gram remains.
            is_left_out &= shares[ngram_indices] == 0
        probability += weight / _ALPHABET
        log_probs[rows] = np.add.reduceat(
            np.log(probability)[ngram_codes], offsets[:-1]
        )
    return pa.table({"doc_key": block["doc_key"], "log_probability": log_probs})
