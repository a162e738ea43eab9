"""WARC 1.1 archives compressed with a Zstandard dictionary (the IIPC's proposed ``.warc.zst``).

Each task writes one archive. It trains a dictionary on its first records and stores it in a leading
skippable frame. Each record is then compressed as a separate frame, which allows random access by
offset using only the dictionary while still exploiting redundancy across pages.
"""

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from jobloom.llm.documents import TEXT_BATCH_BYTES, join_by_size, clean_text
from jobloom.llm.files import TaskFolder
from jobloom.operators.sizing import repartition_if_small
from jobloom.session import materialize
from jobloom.sources.filesystem import Location

SUFFIX = ".warc.zst"
RECORD = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "refers_to": pa.int64(),
        "refers_to_record_id": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

# Constants defined by the WARC, Zstandard and URI specifications.
_DICTIONARY_MAGIC = 0x184D2A5D
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="

_NO_URL = "about:blank"
_DICTIONARY_BYTES = 112 << 10
_TRAINING_BYTES = 4 << 20
_MIN_TRAINING_RECORDS = 16
_READ_BYTES = 16 << 10


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    captured_at: Column | None = None,
    level: int = 6,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder of archives.

    Payloads of at least ``min_revisit_bytes`` are deduplicated. The page with the highest ID (then
    URL and timestamp, with nulls lowest) is written as a response, as are its exact duplicates. The
    other pages become revisit records with no payload. Null HTML is written as an empty payload, a
    null URL as ``about:blank``, and a missing timestamp as the time of this call. Characters that
    are invalid in a URI are percent-encoded.

    Returns the ``file`` name and ``records`` count of each archive; empty input produces no archives.
    The folder is published only once complete, and a retried task overwrites its own archive.
    """
    target = Location(pages.sparkSession, path)
    if target.exists():
        raise FileExistsError(path)
    now = F.lit(datetime.now(UTC))
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        (now if captured_at is None else F.coalesce(captured_at, now)).alias("time"),
        clean_text("html").cast("binary").alias("payload"),
    )
    # Deduplicate on SHA-256, since the archive's SHA-1 digests are open to collision attacks.
    is_large = F.octet_length("payload") >= min_revisit_bytes
    content_hash = F.when(is_large, F.unhex(F.sha2("payload", 256)))
    captures = repartition_if_small(captures).withColumn("content", content_hash)
    originals = (
        captures.where(is_large)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url", "time")).alias("last"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
        .select("content", "last.*")
        .toDF("content", "original_id", "original_url", "original_time")
    )
    records = join_by_size(captures, materialize(originals), "content").drop("content")
    with target.staged() as staging:
        staging.make_folder()
        folder = TaskFolder.at(staging)
        archives = records.mapInArrow(
            lambda batches: _write_archive(batches, folder, level),
            "file string, records long",
        )
        return materialize(archives)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read response and revisit records from a folder of archives, using the ``RECORD`` schema.

    A revisit has a null ``payload`` but reports the size and hex SHA-1 of the referenced payload.
    Archives are streamed. A corrupt or truncated record, or a digest mismatch, fails the read.
    """
    folder = TaskFolder.at(Location(spark, path))
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )

    def read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in chain.from_iterable(batch["name"].to_pylist() for batch in batches):
            with pa.input_stream(folder.open(name), buffer_size=1 << 20) as stream:
                rows = (
                    _record_to_row(name, fields, block)
                    for fields, block in _parse_records(_decompress_frames(stream))
                    if fields["warc-type"] in ("response", "revisit")
                )
                sized_rows = ((row, len(row["payload"] or b"") + 512) for row in rows)
                while chunk := _take_up_to_size(sized_rows, TEXT_BATCH_BYTES):
                    yield pa.RecordBatch.from_pylist(chunk, RECORD)

    file_names = files.selectExpr("substring_index(path, '/', -1) AS name")
    return file_names.mapInArrow(read_archives, from_arrow_schema(RECORD))


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: TaskFolder, level: int
) -> Iterator[pa.RecordBatch]:
    num_records = 0

    def serialize_records() -> Iterator[bytes]:
        nonlocal num_records
        for batch in batches:
            num_records += batch.num_rows
            for start in range(0, batch.num_rows, 256):
                yield from map(_build_page_record, batch.slice(start, 256).to_pylist())

    records = serialize_records()
    samples = _take_up_to_size(
        ((record, len(record)) for record in records), _TRAINING_BYTES
    )
    if not samples:
        return
    name = f"part-{TaskContext.get().partitionId():07d}{SUFFIX}"
    dictionary = _train_dictionary(samples, level)
    compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    frames = map(
        compressor.compress, chain([_build_info_record(name)], samples, records)
    )
    dict_frame = (
        struct.pack("<II", _DICTIONARY_MAGIC, len(compressed_dict)) + compressed_dict
    )
    folder.publish(folder.write_draft(chain([dict_frame], frames)), name)
    yield pa.record_batch({"file": [name], "records": [num_records]})


def _train_dictionary(
    samples: list[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    """Train a dictionary scaled to the input size, repeating samples if there are too few to train."""
    dict_size = min(_DICTIONARY_BYTES, max(1024, sum(map(len, samples)) // 32))
    samples = [sample[:_DICTIONARY_BYTES] for sample in samples]
    samples *= -(-_MIN_TRAINING_RECORDS // len(samples))
    return zstandard.train_dictionary(
        dict_size, samples, k=512, d=8, split_point=1.0, level=level
    )


def _take_up_to_size(sized_items: Iterator[tuple], limit: int) -> list:
    """Take items from ``(item, size)`` pairs until their total size reaches or exceeds ``limit``."""
    items = []
    for item, size in sized_items:
        items.append(item)
        if (limit := limit - size) <= 0:
            break
    return items


def _build_page_record(page: dict) -> bytes:
    payload = page["payload"]
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    page_key = page["page_id"], page["url"], page["time"]
    original_key = page["original_id"], page["original_url"], page["original_time"]
    record_id, url, date = _record_identity(*page_key, digest)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    if page["original_time"] is not None and page_key != original_key:
        record_id, url, date = _record_identity(*original_key, digest)
        payload = b""
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": record_id,
            "WARC-Refers-To-Target-URI": url,
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": page["original_id"],
        }
    return _build_record(
        fields, _format_headers("HTTP/1.1 200 OK", http_headers) + payload
    )


def _record_identity(
    page_id: int | None, url: str | None, time: datetime, digest: str
) -> tuple[str, ...]:
    """Return the record ID, target URI and date.

    The ID is deterministic, so a revisit can reference its response without reading that record.
    """
    uri = quote(url, _URI_PUNCTUATION) if url else _NO_URL
    date = _format_date(time)
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{uri} {date} {page_id} {digest}').urn}>",
        uri,
        date,
    )


def _format_date(time: datetime) -> str:
    return time.astimezone(UTC).isoformat().replace("+00:00", "Z")


def _build_info_record(name: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": _format_date(datetime.now(UTC)),
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        fields, b"software: jobloom\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_record(fields: dict, block: bytes) -> bytes:
    return (
        _format_headers("WARC/1.1", fields | {"Content-Length": len(block)})
        + block
        + b"\r\n\r\n"
    )


def _format_headers(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _decompress_frames(stream: pa.NativeFile) -> Iterator[bytes]:
    """Yield each decompressed frame.

    Avoids Zstandard's built-in reader, which silently ignores a truncated final frame.
    """
    data, dictionary = stream.read(8), None
    magic, size = struct.unpack("<II", data)
    if magic == _DICTIONARY_MAGIC:
        data, dict_bytes = b"", stream.read(size)
        is_compressed = dict_bytes.startswith(zstandard.FRAME_HEADER)
        dictionary = zstandard.decompress(dict_bytes) if is_compressed else dict_bytes
        dictionary = zstandard.ZstdCompressionDict(dictionary)
    decompressor = zstandard.ZstdDecompressor(dictionary)
    while data := data or stream.read(_READ_BYTES):
        frame = decompressor.decompressobj()
        chunks = [frame.decompress(data)]
        while not frame.eof:
            if not (data := stream.read(_READ_BYTES)):
                raise EOFError("the archive ends inside a record")
            chunks.append(frame.decompress(data))
        data = frame.unused_data
        yield b"".join(chunks)


def _parse_records(frames: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and content block.

    A record starts on a frame boundary but may span several frames.
    """
    frames = filter(None, frames)
    for frame in frames:
        fields, body = _split_headers(frame)
        length = int(fields["content-length"])
        while len(body) < length + 4 and (next_frame := next(frames, None)):
            body += next_frame
        if not frame.startswith(b"WARC/") or body[length:] != b"\r\n\r\n":
            raise ValueError(f"damaged record {fields.get('warc-record-id')}")
        yield fields, body[:length]


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(b"\r\n\r\n")
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _record_to_row(name: str, fields: dict[str, str], block: bytes) -> dict:
    def parse_int(text: str | None) -> int | None:
        return int(text) if text else None

    http_headers, payload = _split_headers(block)
    algorithm, _, encoded_digest = fields.get("warc-payload-digest", "").partition(":")
    expected_digest = (
        base64.b32decode(encoded_digest).hex() if algorithm == "sha1" else None
    )
    if fields["warc-type"] == "revisit":
        size = parse_int(http_headers.get("content-length"))
        digest = expected_digest
        payload = None
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
        if expected_digest not in (None, digest):
            raise ValueError(
                f"wrong payload digest in record {fields['warc-record-id']}"
            )
    url = fields.get("warc-target-uri")
    return {
        "file": name,
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "page_id": parse_int(fields.get("warc-page-id")),
        "url": None if url == _NO_URL else url,
        "captured_at": datetime.fromisoformat(fields["warc-date"]),
        "refers_to": parse_int(fields.get("warc-refers-to-page-id")),
        "refers_to_record_id": fields.get("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }
