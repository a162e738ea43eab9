"""Tokenize text with a chunk-level cache, since most words in a corpus repeat many times.

A chunk is a word with its leading whitespace. Byte-level BPE tokens never cross from non-whitespace
into whitespace, so a text's token ids are the concatenation of its chunks' ids.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from jobloom.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    hash_strings,
    concat_lists,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_LISTS = pa.list_(pa.int32())
Encoder = Callable[[pa.Array], pa.ListArray]

REMEMBERED_BYTES = 20 << 20
_SLOTS = 1 << 22
_CHUNKS_PER_CALL = 10_000


def read_tokenizer(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file, by default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


def supports_chunking(spec: dict) -> bool:
    """Return whether chunked encoding is known to match whole-text encoding for this tokenizer."""
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    return (
        spec.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not spec["model"].get("dropout")
        and all(
            token["content"].split() == [token["content"]]
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in spec.get("added_tokens", [])
        )
    )


class ChunkEncoder:
    """Encodes texts into lists of token ids, calling ``encode`` only for uncached chunks.

    Each hash slot points to one cached chunk, which is compared by value to detect collisions.
    """

    def __init__(self, encode: Encoder):
        self._encode = encode
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._chunks.nbytes > REMEMBERED_BYTES:
            self._forget()
        chunks, offsets = _split_chunks(texts)
        dict_array = chunks.dictionary_encode()
        slots = hash_strings(dict_array.dictionary) % _SLOTS
        cache_indices = self._places[slots]
        miss_mask = pc.not_equal(
            self._chunks.take(cache_indices), dict_array.dictionary
        )
        misses = dict_array.dictionary.filter(miss_mask)
        is_miss = miss_mask.to_numpy(zero_copy_only=False)
        self._places[slots[is_miss]] = cache_indices[is_miss] = len(
            self._chunks
        ) + np.arange(len(misses))
        batches = (
            misses[i : i + _CHUNKS_PER_CALL]
            for i in range(0, len(misses), _CHUNKS_PER_CALL)
        )
        encoded = [self._encode(batch.cast(pa.string())) for batch in batches]
        self._chunks = pa.concat_arrays([self._chunks, misses])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        ids = self._ids.take(cache_indices).take(dict_array.indices)
        return concat_lists(ids, offsets)

    def _forget(self) -> None:
        self._chunks, self._ids = pa.array([b""]), pa.array([[]], ID_LISTS)
        self._places = np.zeros(_SLOTS, np.int32)


def cache_encoder_per_worker(
    spark: SparkSession, factory: Callable[..., Encoder], *args
) -> Encoder:
    """Broadcast ``args`` and return an encoder that ``factory`` builds once per Python worker.

    Workers retain broadcast values between tasks, so the encoder and its cache are reused too.
    """
    state_bc = spark.sparkContext.broadcast({"given": args})

    def encode(texts: pa.Array) -> pa.ListArray:
        if "encoder" not in state_bc.value:
            state_bc.value["encoder"] = factory(*state_bc.value["given"])
        return state_bc.value["encoder"](texts)

    return encode


def _split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all chunks and each text's offsets into that array."""
    data, offsets = get_bytes_and_offsets(texts)
    is_space = (data == 32) | (data - np.uint8(9) <= 4)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    # Don't split after a character that may be non-ASCII whitespace: U+0080-00BF, U+1000-3FFF.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= data[:-3] - np.uint8(0xE1) > 2
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    return binary_array(data, starts), np.searchsorted(starts, offsets)
