"""Token ids in length-delimited binary records, with an offset index for random access.

A dataset is a directory of ``*.tfrecord`` files plus a Parquet table named ``index``. File names and
records are ordered by ``doc_id``. Records use TFRecord framing; all numbers are little-endian::

    uint64 length, uint32 masked CRC-32C of the length, payload, uint32 masked CRC-32C of the payload
    payload: int64 doc_id, uint8 1 if doc_id is not null, uint8 bytes per id (2 or 4), token ids

The index stores each record's ``file``, byte ``offset`` and ``length``, ``doc_id``, ``n_tokens``,
and ``start``, the total number of tokens in all preceding records.
"""

import json
import os
import struct
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobloom.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    iter_batch_slices,
)
from jobloom.llm.chunks import (
    ID_LISTS,
    ChunkEncoder,
    Encoder,
    cache_encoder_per_worker,
    read_tokenizer,
    supports_chunking,
)
from jobloom.llm.crc32c import masked_crc32c
from jobloom.llm.documents import (
    TEXT_BATCH_BYTES,
    join_by_size,
    select_keyed_texts,
    split_text_batches,
)
from jobloom.llm.files import TaskFolder
from jobloom.operators.sizing import repartition_if_small
from jobloom.session import materialize
from jobloom.sources.filesystem import Location

INDEX = "doc_id long, start long, n_tokens long, file string, offset long, length long"

_LENGTH_BYTES, _CHECKSUM_BYTES = 8, 4
_PAYLOAD_HEAD = "<q?B"
_BYTES_PER_READER = 32 << 20
_LOWEST = -(2**63)


class CorruptRecordError(OSError):
    """Raised when a record fails length or checksum validation."""


def write_token_records(
    docs: DataFrame,
    path: str,
    eos_token_id: int,
    tokenizer_path: str | None = None,
    docs_per_file: int = 20_000,
) -> DataFrame:
    """Tokenize each ``text``, write the records to a new directory and return the index.

    Accepts any tokenizer file from the ``tokenizers`` library. Texts are not truncated, and the only
    special token added is a trailing ``eos_token_id``. Every row produces a record: null text yields
    only ``eos_token_id``, null doc ids sort first, and ties are broken by a hash of the text. Empty
    input returns an empty index. The directory becomes visible only once it is complete, and a
    retried task rewrites the same file.
    """
    if not 0 <= eos_token_id < 2**31:
        raise ValueError("the end id must be a non-negative 32-bit integer")
    spark = docs.sparkSession
    target = Location(docs.sparkSession, path)
    if target.exists():
        raise FileExistsError(path)
    boundaries = _compute_file_boundaries(docs, docs_per_file)
    payloads = _encode_payloads(
        select_keyed_texts(docs),
        read_tokenizer(tokenizer_path),
        eos_token_id,
        boundaries,
    )
    sorted_payloads = payloads.repartitionById(
        len(boundaries) + 1, "part"
    ).sortWithinPartitions("doc_key")
    with target.staged() as staging:
        staging.make_folder()
        folder = TaskFolder.at(staging)
        index = sorted_payloads.select(
            "doc_key.doc_id", "n_tokens", "payload"
        ).mapInArrow(lambda batches: _write_file(batches, folder), INDEX)
        _with_global_starts(materialize(index)).write.parquet((staging / "index").path)
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX).parquet(f"{path}/index")


def read_token_records(
    spark: SparkSession,
    path: str,
    index: DataFrame | None = None,
    shuffle_seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read each record's ``doc_id``, ``start``, ``n_tokens`` and ``ids``, verifying its checksums.

    Args:
        index: Index rows of the records to read. Defaults to the full index.
        shuffle_seed: If set, return the records in a random order determined by this seed. Only the
            index is shuffled; each task then reads its records by offset.
        packed: Return ``ids`` as binary (little-endian uint32 values) instead of an array.
    """
    index = read_index(spark, path) if index is None else index
    index = index.select("start", "file", "offset", "length")
    total_bytes = index.select(F.sum("length")).first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_READER
    )
    sort_key = (
        F.col("start")
        if shuffle_seed is None
        else F.xxhash64(F.lit(shuffle_seed), "start")
    )
    index = index.repartitionByRange(n_partitions, sort_key).sortWithinPartitions(
        sort_key
    )
    folder = TaskFolder.at(Location(spark, path))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(
                batch["length"].to_numpy(), TEXT_BATCH_BYTES
            ):
                doc_ids, ids, offsets = _parse_payloads(
                    unframe_records(_fetch_records(batch[row_slice], folder))
                )
                ids = binary_array(ids, offsets) if packed else list_array(ids, offsets)
                columns = [doc_ids, batch["start"][row_slice], np.diff(offsets), ids]
                yield pa.record_batch(
                    columns, names=["doc_id", "start", "n_tokens", "ids"]
                )

    ids_type = "binary" if packed else "array<int>"
    return index.mapInArrow(
        read_partition, f"doc_id long, start long, n_tokens long, ids {ids_type}"
    )


def frame_records(payloads: Sequence[bytes]) -> list[bytes]:
    """Wrap each payload in a TFRecord frame: length, length checksum, payload, payload checksum."""

    def compute_checksums(values: Sequence[bytes]) -> list[bytes]:
        return [
            crc.to_bytes(_CHECKSUM_BYTES, "little")
            for crc in masked_crc32c(values).tolist()
        ]

    lengths = [len(payload).to_bytes(_LENGTH_BYTES, "little") for payload in payloads]
    return list(
        map(
            b"".join,
            zip(
                lengths,
                compute_checksums(lengths),
                payloads,
                compute_checksums(payloads),
            ),
        )
    )


def unframe_records(records: Sequence[bytes]) -> list[bytes]:
    payloads = [
        record[_LENGTH_BYTES + _CHECKSUM_BYTES : -_CHECKSUM_BYTES] for record in records
    ]
    if frame_records(payloads) != list(records):
        raise CorruptRecordError(
            "a token record does not match its length or checksums"
        )
    return payloads


def _compute_file_boundaries(docs: DataFrame, docs_per_file: int) -> list[int]:
    """Return the starting ``doc_id`` of every file except the first.

    Range partitioning only the ids avoids tokenizing the texts twice.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LOWEST)).alias("doc_id")
    doc_ids = docs.select(doc_id, F.monotonically_increasing_id().alias("row"))
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    partitioned = doc_ids.repartitionByRange(
        max(parallelism, -(-doc_ids.count() // docs_per_file)), "doc_id", "row"
    )
    min_ids = (
        partitioned.withColumn("part", F.spark_partition_id())
        .groupBy("part")
        .min("doc_id")
    )
    return sorted(min_ids.toArrow().column(1).to_pylist())[1:]


def _assign_file_number(
    boundaries: list[int], doc_id: int | None, content_hash: int
) -> int:
    """Return the output file number for a document.

    A skewed id that starts several files is split across them by content hash, preserving order.
    """
    sort_key = _LOWEST if doc_id is None else doc_id
    left = bisect_left(boundaries, sort_key)
    right = bisect_right(boundaries, sort_key)
    if left == right or doc_id == _LOWEST:
        return right
    return left + 1 + (content_hash - _LOWEST) * (right - left) // 2**64


def _encode_payloads(
    texts: DataFrame, tokenizer_json: str, eos_token_id: int, boundaries: list[int]
) -> DataFrame:
    by_chunks = supports_chunking(json.loads(tokenizer_json))
    encode = cache_encoder_per_worker(
        texts.sparkSession, _build_library_encoder, tokenizer_json, by_chunks
    )

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            token_lists = encode(batch["text"])
            end_offsets = token_lists.offsets.to_numpy()[1:]
            ids = np.insert(token_lists.values.to_numpy(), end_offsets, eos_token_id)
            sequences = np.split(ids, end_offsets[:-1] + np.arange(1, len(end_offsets)))
            doc_ids, content_hashes = (
                field.to_pylist() for field in batch["doc_key"].flatten()
            )
            file_numbers = [
                _assign_file_number(boundaries, *key)
                for key in zip(doc_ids, content_hashes)
            ]
            yield pa.record_batch(
                {
                    "doc_key": batch["doc_key"],
                    "part": pa.array(file_numbers, pa.int32()),
                    "n_tokens": list(map(len, sequences)),
                    "payload": list(map(_serialize_payload, doc_ids, sequences)),
                }
            )

    key_type = dict(texts.dtypes)["doc_key"]
    schema = f"doc_key {key_type}, part int, n_tokens long, payload binary"
    return repartition_if_small(texts).mapInArrow(serialize_partition, schema)


def _build_library_encoder(tokenizer_json: str, by_chunks: bool) -> Encoder:
    # Each Spark task has one core, but by default the library starts a thread per machine core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> pa.ListArray:
        encodings = tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], ID_LISTS)

    return ChunkEncoder(encode) if by_chunks else encode


def _serialize_payload(doc_id: int | None, ids: np.ndarray) -> bytes:
    bytes_per_id = 2 if ids.max() < 1 << 16 else 4
    header = struct.pack(_PAYLOAD_HEAD, doc_id or 0, doc_id is not None, bytes_per_id)
    return header + ids.astype(f"<u{bytes_per_id}").tobytes()


def _parse_payloads(
    payloads: Sequence[bytes],
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    doc_ids = []
    sequences = []
    header_size = struct.calcsize(_PAYLOAD_HEAD)
    for payload in payloads:
        doc_id, has_id, bytes_per_id = struct.unpack_from(_PAYLOAD_HEAD, payload)
        doc_ids.append(doc_id if has_id else None)
        sequences.append(
            np.frombuffer(payload, f"<u{bytes_per_id}", offset=header_size)
        )
    offsets = lengths_to_offsets(list(map(len, sequences)))
    return (
        pa.array(doc_ids, pa.int64()),
        np.concatenate(sequences).astype("<i4"),
        offsets,
    )


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: TaskFolder
) -> Iterator[pa.RecordBatch]:
    """Write a partition to one file and yield its index, with ``start`` relative to that file."""
    entries, digest = [], xxhash.xxh3_64()

    def iter_blocks() -> Iterator[bytes]:
        for batch in batches:
            for row_slice in iter_batch_slices(
                pc.binary_length(batch["payload"]).to_numpy(), TEXT_BATCH_BYTES
            ):
                records = frame_records(batch["payload"][row_slice].to_pylist())
                metadata = (
                    batch[name][row_slice].to_pylist()
                    for name in ("doc_id", "n_tokens")
                )
                entries.extend(zip(*metadata, map(len, records)))
                block = b"".join(records)
                digest.update(block)
                yield block

    temp_file = folder.write_draft(iter_blocks())
    # Put the content hash in the name so an index can only reference the file it was built for.
    file_name = (
        f"part-{TaskContext.get().partitionId():07d}-{digest.hexdigest()}.tfrecord"
    )
    folder.publish(temp_file, file_name)
    if entries:
        doc_ids, n_tokens, lengths = zip(*entries)
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "start": lengths_to_offsets(n_tokens)[:-1],
                "n_tokens": n_tokens,
                "file": pa.repeat(file_name, len(entries)),
                "offset": lengths_to_offsets(lengths)[:-1],
                "length": lengths,
            }
        )


def _with_global_starts(index: DataFrame) -> DataFrame:
    """Convert ``start`` to a global offset by adding the token count of all preceding files.

    The unpartitioned window processes only one row per file.
    """
    file_totals = index.groupBy("file").agg(F.sum("n_tokens").alias("in_file"))
    preceding_tokens = F.sum("in_file").over(Window.orderBy("file")) - F.col("in_file")
    joined = join_by_size(
        index,
        materialize(file_totals.select("file", preceding_tokens.alias("before"))),
        "file",
    )
    return joined.withColumn("start", F.col("start") + F.col("before")).select(
        *index.columns
    )


def _fetch_records(entries: pa.RecordBatch, folder: TaskFolder) -> list[bytes]:
    """Read the records for the given index entries, preserving entry order.

    Each file is opened once and read in offset order.
    """
    locations = zip(
        *(entries[name].to_pylist() for name in ("file", "offset", "length"))
    )
    sorted_locations = sorted(
        (*location, row_index) for row_index, location in enumerate(locations)
    )
    records = [b""] * len(entries)
    for file_name, file_locations in groupby(
        sorted_locations, key=lambda location: location[0]
    ):
        _, offsets, lengths, row_indices = map(np.array, zip(*file_locations))
        gaps = np.flatnonzero(offsets[1:] != (offsets + lengths)[:-1]) + 1
        with folder.open(file_name) as file:
            for contiguous_run in np.split(np.arange(len(row_indices)), gaps):
                bounds = lengths_to_offsets(lengths[contiguous_run]).tolist()
                data = file.read_at(bounds[-1], offsets[contiguous_run[0]])
                for row_index, start, end in zip(
                    row_indices[contiguous_run], bounds, bounds[1:]
                ):
                    records[row_index] = data[start:end]
    return records
