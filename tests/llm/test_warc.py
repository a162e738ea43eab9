"""Test the WARC on-disk format, revisit records and round trips. All pages are synthetic."""

import hashlib
import struct
from collections import Counter
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from jobloom.llm import warc
from jobloom.llm.warc import read_warc, write_warc
from tests.fakes import fail_first_attempt
from tests.llm.corpus import to_multiset, generate_text, with_clashing_columns
from tests.support import START, create_dataframe, collect_sorted_rows

PAGE_SCHEMA = "page_id long, url string, html string"


@pytest.fixture
def site(spark, chance):
    page_template = f"<html><nav>{generate_text(chance, 300)}</nav><p>%s</p></html>"
    pages = [
        (n, f"https://a.example/{n}", page_template % generate_text(chance, 20))
        for n in range(400)
    ]
    return create_dataframe(spark, pages, PAGE_SCHEMA)


def test_writes_zstd_dictionary_then_one_frame_per_record(site, tmp_path):
    record_counts = dict(collect_sorted_rows(write_warc(site, f"{tmp_path}/out")))
    assert sum(record_counts.values()) == 400
    file_name = min(record_counts)
    content = Path(tmp_path, "out", file_name).read_bytes()
    magic, size = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )

    records, remaining = [], content[8 + size :]
    while remaining:
        frame_header = zstandard.get_frame_parameters(remaining)
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        records.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
        assert frame_header.dict_id == dictionary.dict_id() != 0
        assert frame_header.has_checksum and frame_header.content_size == len(
            records[-1]
        )
        warc_header, _, block = records[-1].partition(b"\r\n\r\n")
        assert warc_header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
        assert warc_header.endswith(b"Content-Length: %d" % (len(block) - 4))
    assert (
        len(records) == record_counts[file_name] + 1
        and b"WARC-Type: warcinfo" in records[0]
    )
    assert len(content) < 0.5 * sum(
        len(zstandard.compress(record, 6)) for record in records
    )


@pytest.mark.parametrize("joins", ["chance", "without_broadcasts"])
def test_edge_case_rows_and_revisit_records_round_trip(spark, tmp_path, request, joins):
    request.getfixturevalue(joins)
    large_html, small_html = "é" * 500, "x" * 999
    adversarial_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0🙂" * 50_000
    pages = [
        (1, "u1", large_html),
        (9, "u9", large_html),
        (9, "u9", large_html),
        (None, None, large_html),
    ]
    pages += [
        (2, "u2", small_html),
        (3, "u3", small_html),
        (4, "", None),
        (5, "u5", ""),
    ]
    pages += [(6, "https://a.example/é b\r\nWARC-Type: x", adversarial_html)]
    pages_df = with_clashing_columns(create_dataframe(spark, pages, PAGE_SCHEMA))
    write_warc(pages_df, f"{tmp_path}/out", captured_at=F.lit(START))
    records_df = read_warc(spark, f"{tmp_path}/out")

    def make_expected_record(page_id: int | None, _, html: str | None) -> tuple:
        payload = (html or "").encode()
        type_fields = (
            ("revisit", 9, None)
            if page_id in (1, None)
            else ("response", None, payload)
        )
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_fields

    columns = (
        "page_id payload_bytes payload_digest record_type refers_to payload".split()
    )
    assert Counter(collect_sorted_rows(records_df, *columns)) == Counter(
        make_expected_record(*page) for page in pages
    )
    assert set(collect_sorted_rows(records_df, "captured_at")) == {(START,)}
    metadata_by_id = {row.page_id: row for row in records_df.drop("payload").collect()}
    assert metadata_by_id[1].refers_to_record_id == metadata_by_id[9].record_id
    assert metadata_by_id[6].url == "https://a.example/%C3%A9%20b%0D%0AWARC-Type:%20x"
    assert metadata_by_id[4].url is metadata_by_id[None].url is None


def test_task_retries_write_each_record_exactly_once(
    spark, site, tmp_path, monkeypatch
):
    original_write = warc._write_archive
    monkeypatch.setattr(
        warc, "_write_archive", lambda *args: fail_first_attempt(original_write(*args))
    )
    write_warc(site, f"{tmp_path}/out")
    records_df = read_warc(spark, f"{tmp_path}/out")
    assert to_multiset(records_df, "page_id", "url", "string(payload)") == to_multiset(
        site
    )


def test_read_fails_on_truncated_archive(spark, site, tmp_path):
    write_warc(site, f"{tmp_path}/out")
    file = min(Path(tmp_path, "out").glob("*.zst"))
    file.write_bytes(file.read_bytes()[:-3])
    with pytest.raises(PySparkException, match="ends inside a record"):
        read_warc(spark, f"{tmp_path}/out").collect()


def test_handles_empty_input_and_rejects_overwrite(spark, tmp_path):
    assert (
        collect_sorted_rows(
            write_warc(create_dataframe(spark, [], PAGE_SCHEMA), f"{tmp_path}/out")
        )
        == []
    )
    assert collect_sorted_rows(read_warc(spark, f"{tmp_path}/out")) == []
    with pytest.raises(FileExistsError):
        write_warc(create_dataframe(spark, [], PAGE_SCHEMA), f"{tmp_path}/out")
