import base64
import hashlib
import io
import os
import struct
from collections import Counter
from datetime import UTC, datetime

import pytest
import zstandard

from basinflow.llm.queries import warc_round_trip
from basinflow.llm.warc import (
    list_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from basinflow.llm.warc_format import read_records
from tests.llm.support import (
    SCHEMAS,
    collect_multiset,
    frame,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import snapshot_files, write_files

# This record and its corrupted variants below are synthetic test data.
RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2020-01-02T03:04:05Z\r\n"
    b"WARC-Target-URI:\r\n http://example.org/\r\nWARC-Block-Digest: md5:5d41402abc4b2a76b9719d911017c592\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)
DICTIONARY = zstandard.train_dictionary(
    1024, [RECORD + generate_text(seed, 30).encode() for seed in range(40)]
)
compress = zstandard.ZstdCompressor(dict_data=DICTIONARY, write_checksum=True).compress


def skippable_frame(content, magic_variant=0xD):
    return struct.pack("<II", 0x184D2A50 + magic_variant, len(content)) + content


def read_payloads_or_errors(
    *frames, head=skippable_frame(DICTIONARY.as_bytes()), max_record_bytes=10_000
):
    records = read_records(io.BytesIO(b"".join([head, *frames])), max_record_bytes)
    return [record.get("error") or record["payload"] for record in records]


def digest(page):
    return base64.b32encode(hashlib.sha1((page or "").encode()).digest()).decode()


def test_reader_handles_raw_compressed_or_missing_dictionary_and_ignores_other_skippable_frames():
    assert (
        read_payloads_or_errors(
            compress(RECORD),
            skippable_frame(b"note", 3),
            skippable_frame(b""),
            compress(RECORD),
        )
        == [b"hello"] * 2
    )
    assert read_payloads_or_errors(
        compress(RECORD),
        head=skippable_frame(zstandard.compress(DICTIONARY.as_bytes())),
    ) == [b"hello"]
    assert read_payloads_or_errors(
        zstandard.ZstdCompressor(write_content_size=False).compress(RECORD), head=b""
    ) == [b"hello"]
    assert "ictionary" in read_payloads_or_errors(compress(RECORD), head=b"")[0]


@pytest.mark.parametrize(
    ("old", "new", "error"),
    [
        (b"WARC/1.0", b"HTTP/1.0", "no WARC version line"),
        (b"Length: 5", b"Length: 4", "Content-Length does not fit the block"),
        (b"Length: 5", b"Length: 50", "Content-Length does not fit the block"),
        (b"Length: 5", b"Length: -5", "malformed header content-length"),
        (
            b"Length: 5",
            b"Length: 5\r\nContent-Length: 5",
            "repeated header content-length",
        ),
        (b"2020-01-02T", b"yesterday ", "malformed header warc-date"),
        (b"WARC-Record-ID", b"Other", "missing header warc-record-id"),
        (b"resource", b"revisit", "missing header warc-profile"),
        (b"hello", b"jello", "warc-block-digest does not fit the content"),
        (
            b"Block-Digest: md5:5",
            b"Payload-Digest: md5:6",
            "warc-payload-digest does not fit the content",
        ),
        (RECORD, RECORD * 2, "Content-Length does not fit the block"),
        (b"hello", b"hello" * 5000, "record is too large"),
    ],
    ids=range(12),
)
def test_reader_reports_invalid_record_and_continues(old, new, error):
    assert read_payloads_or_errors(
        compress(RECORD.replace(old, new)), compress(RECORD)
    ) == [error, b"hello"]


def test_reader_reports_corrupt_frames():
    frame_bytes = compress(RECORD)
    checksum_error, payload = read_payloads_or_errors(
        frame_bytes[:-1] + bytes([frame_bytes[-1] ^ 1]), frame_bytes
    )
    assert "checksum" in checksum_error and payload == b"hello"
    assert read_payloads_or_errors(frame_bytes, b"junk", frame_bytes) == [
        b"hello",
        "not a Zstandard frame",
    ]
    for offset in range(4, len(frame_bytes)):
        assert read_payloads_or_errors(frame_bytes, frame_bytes[:offset]) == [
            b"hello",
            "file ends within a frame",
        ]
        corrupted = (
            frame_bytes[:offset]
            + bytes([frame_bytes[offset] ^ 0xFF])
            + frame_bytes[offset + 1 :]
        )
        assert isinstance(read_payloads_or_errors(corrupted)[0], str)


def test_round_trip_preserves_edge_case_pages_and_deduplicates_payloads(
    spark, tmp_path, as_if_large
):
    large_page = os.urandom(300_000).hex() + "é" * 300_000
    warc_like_page = "a\r\n\r\nWARC/1.1\r\n\x00"
    pages = [
        (3, "u", "same"),
        (2, "u", "same"),
        (2, "u", "same"),
        (None, "u", "same"),
        (5, None, None),
        (4, "u", ""),
    ]
    pages += [
        (6, "http://é/\r\nWARC-Type: x", warc_like_page),
        (-7, "u", large_page),
        (None, "u", "alone"),
    ]
    listing = write_archives(
        with_conflicting_columns(frame(spark, pages, SCHEMAS["pages"])), str(tmp_path)
    )
    records = read_archives(listing, str(tmp_path))

    responses = collect_multiset(
        records.where("record_type = 'response'").selectExpr(
            "page_id", "string(payload)"
        )
    )
    assert responses == Counter(
        [
            (2, "same"),
            (2, "same"),
            (4, ""),
            (6, warc_like_page),
            (-7, large_page),
            (None, "alone"),
        ]
    )
    resolved = resolve_revisits(records)
    assert collect_multiset(
        resolved.select("page_id", "payload_bytes", "payload_digest", "refers_to")
    ) == Counter(
        (page_id, len((page or "").encode()), digest(page), refers_to)
        for (page_id, _, page), refers_to in zip(
            pages, [2, None, None, 2, 4, None, None, None, None]
        )
    )
    assert {row.url for row in resolved.collect()} == {
        "u",
        "about:blank",
        "http://%C3%A9/%0D%0AWARC-Type:%20x",
    }


def test_writer_rolls_over_files_is_idempotent_and_emits_standard_zstd(spark, tmp_path):
    rows = [
        (page_id, "u", generate_text(page_id % 20, 200) if page_id > 1 else "tiny")
        for page_id in range(30)
    ]
    pages = frame(spark, rows, SCHEMAS["pages"])
    options = {
        "min_revisit_bytes": 5,
        "captured_at": datetime(2020, 1, 2, tzinfo=UTC),
        "file_bytes": 5000,
    }
    write_archives(pages.coalesce(1), str(tmp_path), **options)
    files = snapshot_files(tmp_path)
    write_archives(pages.coalesce(1), str(tmp_path), **options)
    assert len(files) > 2 and snapshot_files(tmp_path) == files

    decompressed = b""
    for content, _ in files.values():
        magic, size = struct.unpack("<II", content[:8])
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        frames = content[8 + size :]
        assert (
            magic == 0x184D2A5D
            and zstandard.get_frame_parameters(frames).dict_id == dictionary.dict_id()
        )
        decompressed += (
            zstandard.ZstdDecompressor(dictionary)
            .stream_reader(frames, read_across_frames=True)
            .read()
        )
    assert (
        decompressed.count(b"WARC-Type: response"),
        decompressed.count(b"WARC-Type: revisit"),
    ) == (22, 8)

    write_files(
        tmp_path,
        {
            "empty.warc.zst": b"",
            "more/foreign.warc.zst": b"not an archive",
            "notes.txt": b"x",
        },
    )
    errors = collect_multiset(
        read_archives(list_archives(spark, str(tmp_path)), str(tmp_path)).select(
            "error"
        )
    )
    assert errors == {(None,): 30, ("not a Zstandard frame",): 1}


def test_sample_pages_round_trip(spark, data_dir):
    pages = sorted(read_rows(data_dir, "pages", "page_id", "html"))
    first_page_ids = {page: page_id for page_id, page in reversed(pages)}
    assert collect_multiset(warc_round_trip(spark, data_dir)) == Counter(
        (page_id, len(page.encode()), digest(page), *type_and_ref, None)
        for page_id, page in pages
        for type_and_ref in [
            (
                ("response", None)
                if first_page_ids[page] == page_id
                else ("revisit", first_page_ids[page])
            )
        ]
    )
