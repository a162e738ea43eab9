"""Test token record checksums, on-disk format, indexing, and shuffled or filtered reads."""

import os
import struct
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from jobloom.llm import token_records
from jobloom.llm.chunks import read_tokenizer
from jobloom.llm.crc32c import crc32c
from jobloom.llm.token_records import read_token_records, write_token_records
from tests.fakes import fail_first_attempt
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


def bitwise_crc32c(data: bytes) -> int:
    register = 0xFFFFFFFF
    for byte in data:
        register ^= byte
        for _ in range(8):
            register = register >> 1 ^ 0x82F63B78 * (register & 1)
    return register ^ 0xFFFFFFFF


def masked_crc(data: bytes) -> bytes:
    crc = bitwise_crc32c(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)


def encode_token_ids(text: str | None, tokenizer: Tokenizer) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture
def rows(chance) -> list[tuple]:
    return [
        (n, generate_text(chance, n % 30)) for n in chance.sample(range(-50, 500), 60)
    ]


def test_crc32c_matches_standard_check_value():
    assert crc32c([b"123456789"]).tolist() == [0xE3069283]


@settings(deadline=None)
@given(
    st.lists(
        st.binary(max_size=20).flatmap(lambda b: st.sampled_from([b, b * 16])),
        min_size=1,
    )
)
def test_crc32c_matches_bitwise_reference(strings):
    assert crc32c(strings).tolist() == list(map(bitwise_crc32c, strings))


def test_writes_framed_records_in_id_order_despite_task_failures(
    spark, rows, library, tmp_path, monkeypatch
):
    original_write = token_records._write_file
    monkeypatch.setattr(
        token_records,
        "_write_file",
        lambda *args: fail_first_attempt(original_write(*args)),
    )
    write_token_records(documents(spark, rows), f"{tmp_path}/out", 2, docs_per_file=7)
    expected = b""
    for doc_id, text in sorted(rows):
        token_ids = [*encode_token_ids(text, library), 2]
        payload = struct.pack(f"<q?B{len(token_ids)}H", doc_id, True, 2, *token_ids)
        length = struct.pack("<Q", len(payload))
        expected += length + masked_crc(length) + payload + masked_crc(payload)
    files = sorted(Path(tmp_path, "out").glob("*.tfrecord"))
    assert len(files) == 9
    assert b"".join(file.read_bytes() for file in files) == expected


@pytest.mark.parametrize("hot_id", [None, 50])
def test_skewed_doc_id_is_split_across_files(spark, tmp_path, hot_id):
    docs_df = documents(
        spark, [(n if n % 2 else hot_id, f"text {n}") for n in range(400)]
    )
    index_df = write_token_records(docs_df, f"{tmp_path}/out", 2, docs_per_file=40)
    assert (
        max(count for _, count in collect_sorted_rows(index_df.groupBy("file").count()))
        < 100
    )
    ids_by_offset = [
        row[1:] for row in collect_sorted_rows(index_df, "start", "doc_id")
    ]
    assert ids_by_offset == collect_sorted_rows(docs_df, "doc_id")


def test_supports_shuffled_and_filtered_reads(spark, rows, tmp_path):
    path = f"{tmp_path}/out"
    index_df = write_token_records(documents(spark, rows), path, 2)
    unshuffled, shuffled, same_seed, other_seed = (
        read_token_records(spark, path, shuffle_seed=seed).collect()
        for seed in (None, 1, 1, 2)
    )
    assert unshuffled == sorted(shuffled) == sorted(other_seed)
    assert unshuffled != shuffled == same_seed != other_seed
    assert read_token_records(
        spark, path, index_df.filter("doc_id % 2 = 0")
    ).collect() == [record for record in unshuffled if record.doc_id % 2 == 0]


@pytest.mark.parametrize(
    ("name", "end_id"), [("byte_bpe_50k", 0), ("word_bpe_49k", 70_000)]
)
def test_edge_case_rows_round_trip(spark, tmp_path, name, end_id):
    tokenizer_path = f"{os.environ['TOKENIZER_DIR']}/{name}.json"
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    tokenizer = Tokenizer.from_file(tokenizer_path)
    write_token_records(docs_df, f"{tmp_path}/out", end_id, tokenizer_path)
    records = read_token_records(spark, f"{tmp_path}/out").collect()
    doc_ids, offsets, sizes, token_ids = zip(*records)
    assert Counter(zip(doc_ids, map(tuple, token_ids))) == Counter(
        (doc_id, (*encode_token_ids(text, tokenizer), end_id))
        for doc_id, text, *_ in make_edge_case_rows()
    )
    assert doc_ids == (None, None, None, *sorted(doc_ids[3:]))
    assert sizes == tuple(map(len, token_ids))
    assert offsets == tuple(accumulate(sizes[:-1], initial=0))


@pytest.mark.parametrize("place", [0, 9, 15, -1])
def test_detects_corrupt_records(spark, rows, tmp_path, place):
    write_token_records(documents(spark, rows), f"{tmp_path}/out", 2)
    # Flip one bit in the length, the length checksum, the payload or the payload checksum.
    file = min(Path(tmp_path, "out").glob("*.tfrecord"))
    content = bytearray(file.read_bytes())
    content[place] ^= 1
    file.write_bytes(content)
    with pytest.raises(PySparkException, match="CorruptRecordError"):
        read_token_records(spark, f"{tmp_path}/out").collect()


def test_handles_empty_input_and_rejects_overwrite(spark, tmp_path):
    assert (
        collect_sorted_rows(
            write_token_records(documents(spark, []), f"{tmp_path}/out", 2)
        )
        == []
    )
    assert collect_sorted_rows(read_token_records(spark, f"{tmp_path}/out")) == []
    with pytest.raises(FileExistsError):
        write_token_records(documents(spark, []), f"{tmp_path}/out", 2)
