"""Row-wise byte-level BPE encoding and decoding using a compiled automaton."""

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers.pre_tokenizers import ByteLevel

from jobloom.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    concat_lists,
    lengths_to_offsets,
    iter_batch_slices,
)
from jobloom.llm.bpe_automaton import Automaton, compile_merges
from jobloom.llm.chunks import (
    ID_LISTS,
    ChunkEncoder,
    cache_encoder_per_worker,
    read_tokenizer,
    supports_chunking,
)
from jobloom.llm.documents import clean_text, map_texts

_IDS_PER_BATCH = 1 << 20
# Vocabulary files store these bytes as is and map the rest to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
_OTHER_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_TO_BYTES = dict(enumerate(_OTHER_BYTES, start=256))


class BpeCodec:
    """A byte-level BPE codec, compiled once from a ``tokenizers`` file and broadcast to tasks.

    Token ids and decoded text match the ``tokenizers`` library. Only its pre-tokenizer is reused,
    because which characters count as letters depends on the Unicode version.
    """

    def __init__(self, tokenizer_path: str | None = None):
        spec = json.loads(read_tokenizer(tokenizer_path))
        model = spec["model"]
        unsupported_options = (
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            model["type"] != "BPE"
            or any(map(model.get, unsupported_options))
            or not supports_chunking(spec)
        ):
            raise ValueError("only plain byte-level BPE tokenizers can be compiled")

        vocab = model["vocab"]
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        token_bytes = [b""] * (max([*vocab.values(), *self.added.values()]) + 1)
        for token, token_id in vocab.items():
            if token not in self.added:
                token_bytes[token_id] = token.translate(_TO_BYTES).encode("latin-1")
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self.automaton = compile_merges(token_bytes, merges)
        for token, token_id in self.added.items():
            token_bytes[token_id] = token.encode()
        # All unknown ids map to the trailing empty entry.
        self._labels = pa.array([*token_bytes, b""], pa.binary())

    def encode(
        self, docs: DataFrame, packed: bool = False, decoded: bool = False
    ) -> DataFrame:
        """Tokenize each row's full ``text`` and return ``doc_id``, ``n_tokens`` and ``ids``.

        ``ids`` is an array or, if ``packed`` is set, a binary of little-endian uint32 values.
        Null text produces no ids. Special tokens in the text map to their ids; none are inserted.
        Rows are encoded independently, regardless of id or duplicates. If ``decoded`` is set, the
        ids are decoded into ``text`` in the same pass, which avoids a second Python worker.
        """
        encoder = cache_encoder_per_worker(
            docs.sparkSession, _build_text_encoder, tuple(self.automaton), self.added
        )
        token_bytes_bc = docs.sparkSession.sparkContext.broadcast(self._labels)

        def encode_batch(texts: pa.Array) -> tuple:
            ids = encoder(texts)
            flat_ids = ids.values.to_numpy()
            offsets = ids.offsets.to_numpy().astype(np.int64)
            columns = np.diff(offsets), (
                binary_array(flat_ids.astype("<u4"), offsets) if packed else ids
            )
            return (
                (*columns, _decode_ids(flat_ids, offsets, token_bytes_bc.value))
                if decoded
                else columns
            )

        texts = docs.select(F.col("doc_id").cast("long"), clean_text().alias("text"))
        output_ddl = (
            "n_tokens long, ids binary" if packed else "n_tokens long, ids array<int>"
        )
        return map_texts(
            texts, encode_batch, f"{output_ddl}, text string" if decoded else output_ddl
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode each row's ``ids`` (array or packed) into ``text``, replacing it if present.

        Null and unknown ids are skipped. Invalid UTF-8 is replaced with U+FFFD.
        """
        token_bytes_bc = encoded.sparkSession.sparkContext.broadcast(self._labels)
        encoded = encoded.drop("text")

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, offsets = _flatten_ids(batch["ids"])
                for row_slice in iter_batch_slices(np.diff(offsets), _IDS_PER_BATCH):
                    bounds = offsets[row_slice.start : row_slice.stop + 1]
                    texts = _decode_ids(
                        ids[bounds[0] : bounds[-1]],
                        bounds - bounds[0],
                        token_bytes_bc.value,
                    )
                    yield batch[row_slice].append_column("text", texts)

        schema = StructType([*encoded.schema, StructField("text", StringType())])
        return encoded.mapInArrow(decode_batches, schema)


def encode_chunks(
    chunks: pa.Array, automaton: Automaton, added: dict[str, int]
) -> pa.ListArray:
    """Encode each chunk: extract ``added`` tokens, pre-tokenize the rest and run the automaton."""
    added_tokens = sorted(added, key=len, reverse=True)
    split_on_added = re.compile(
        f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})"
    ).split
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    lengths, offsets = [], [0]
    for chunk in chunks.to_pylist():
        for segment in split_on_added(chunk):
            if segment in added:
                lengths.append(len(segment.encode()))
            else:
                # The pre-tokenizer emits one character per byte, so len(word) is the byte length.
                lengths += [len(word) for word, _ in pre_tokenize(segment)]
        offsets.append(len(lengths))

    words = binary_array(
        get_bytes_and_offsets(chunks)[0], lengths_to_offsets(lengths)
    ).dictionary_encode()
    added_ids = pa.array([[added[token]] for token in added_tokens], ID_LISTS)
    ids = pa.concat_arrays([added_ids, automaton.encode(words.dictionary)])
    bpe_indices = pa.array(np.arange(len(added_tokens), len(ids), dtype=np.int32))
    indices = pc.coalesce(
        pc.index_in(words.dictionary, pa.array(added_tokens, pa.binary())), bpe_indices
    )
    return concat_lists(ids.take(indices.take(words.indices)), np.array(offsets))


def _build_text_encoder(
    tables: tuple[np.ndarray, ...], added: dict[str, int]
) -> ChunkEncoder:
    return ChunkEncoder(lambda chunks: encode_chunks(chunks, Automaton(*tables), added))


def _flatten_ids(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if pa.types.is_list(ids.type):
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        return ids.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(lengths)
    data, offsets = get_bytes_and_offsets(ids)
    if (offsets % 4).any():
        raise ValueError("packed ids take four bytes each")
    return data.view("<u4"), offsets // 4


def _decode_ids(
    ids: np.ndarray, offsets: np.ndarray, token_bytes: pa.Array
) -> pa.Array:
    unknown_id = len(token_bytes) - 1
    data, byte_offsets = get_bytes_and_offsets(
        token_bytes.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    )
    raw_texts = binary_array(data, byte_offsets[offsets])
    try:
        return raw_texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts.to_pylist()]
        )
