"""Serialisation and parsing of WARC records (ISO 28500) and their enclosing Zstandard frames (RFC 8878)."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import BinaryIO

import zstandard

from basinflow.sources.files import UnreadableFileError

# Magic numbers for a standard frame, the 16 skippable frame types, and the skippable frame holding the dictionary.
_FRAME_MAGIC = 0xFD2FB528
_SKIPPABLE_MAGIC = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

_RUN_LENGTH_BLOCK = 1
_DICTIONARY_BYTES = 2**15
_DICTIONARY_SAMPLE_BYTES = 2**20
_BLANK_LINE = b"\r\n\r\n"
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_REQUIRED_HEADERS_BY_TYPE = {
    **dict.fromkeys(
        ["response", "request", "resource", "conversion", "continuation"],
        ("warc-target-uri",),
    ),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_HEADER_PATTERNS = {
    "warc-record-id": re.compile(r"<\S+:\S+>"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?"),
    "content-length": re.compile(r"[0-9]{1,18}"),
}


def labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record, omitting headers set to None and adding the block's digest and length."""
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header_text = "WARC/1.1" + "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def compress_archive(records: Iterator[bytes], target_bytes: int) -> bytes:
    """Compress records until the archive reaches `target_bytes`, using a dictionary trained on the first records."""
    sampled_records, sampled_bytes = [], 0
    for record in records:
        sampled_records.append(record)
        sampled_bytes += len(record)
        if sampled_bytes >= min(_DICTIONARY_SAMPLE_BYTES, target_bytes):
            break
    # Dictionary training needs several samples, so repeat them if the file has too few records.
    training_samples = [
        record[:_DICTIONARY_SAMPLE_BYTES] for record in sampled_records
    ] * -(-8 // len(sampled_records))
    dict_size = min(_DICTIONARY_BYTES, max(1024, sampled_bytes // 16))
    dictionary = zstandard.train_dictionary(
        dict_size, training_samples, k=256, d=8, f=16, split_point=1.0
    )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    archive = bytearray(
        struct.pack("<II", DICTIONARY_MAGIC, len(compressed_dict)) + compressed_dict
    )
    for n_written, record in enumerate(chain(sampled_records, records), 1):
        archive += compressor.compress(record)
        if n_written >= len(sampled_records) and len(archive) >= target_bytes:
            break
    return bytes(archive)


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[dict]:
    """Yield each record's parsed fields, or an `error`, with the `offset` and `frame_bytes` of its frame."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        for magic, frame in _read_frames(stream, max_record_bytes):
            if magic == _FRAME_MAGIC:
                try:
                    fields = _parse_record(
                        _decompress(decompressor, frame, max_record_bytes)
                    )
                except (UnreadableFileError, zstandard.ZstdError) as error:
                    fields = {"error": str(error)}
                yield {"offset": offset, "frame_bytes": len(frame), **fields}
            elif magic == DICTIONARY_MAGIC and offset == 0:
                dict_data = frame[8:]
                if dict_data.startswith(zstandard.FRAME_HEADER):
                    dict_data = _decompress(decompressor, dict_data, max_record_bytes)
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dict_data)
                )
            offset += len(frame)
    except (UnreadableFileError, zstandard.ZstdError) as error:
        yield {"offset": offset, "error": str(error)}


def _read_frames(stream: BinaryIO, max_bytes: int) -> Iterator[tuple[int, bytes]]:
    """Yield (magic number, frame) pairs. Block headers delimit frames, so corrupt block data affects only one frame."""

    def read_into_frame(n_bytes: int) -> bytes:
        if len(frame) + n_bytes > max_bytes:
            raise UnreadableFileError("frame is too large")
        chunk = stream.read(n_bytes) if n_bytes else b""
        if len(chunk) < n_bytes:
            raise UnreadableFileError("file ends within a frame")
        frame.extend(chunk)
        return chunk

    while frame := bytearray(stream.read(4)):
        magic = int.from_bytes(frame, "little")
        if magic in _SKIPPABLE_MAGIC:
            read_into_frame(int.from_bytes(read_into_frame(4), "little"))
        elif magic == _FRAME_MAGIC:
            has_checksum = read_into_frame(1)[0] & 4
            is_last_block = False
            read_into_frame(zstandard.frame_header_size(bytes(frame)) - len(frame))
            while not is_last_block:
                block_header = int.from_bytes(read_into_frame(3), "little")
                is_last_block = block_header & 1
                read_into_frame(
                    1
                    if block_header >> 1 & 3 == _RUN_LENGTH_BLOCK
                    else block_header >> 3
                )
            read_into_frame(4 if has_checksum else 0)
        else:
            raise UnreadableFileError("not a Zstandard frame")
        yield magic, bytes(frame)


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise UnreadableFileError("record is too large")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise UnreadableFileError("no WARC version line")
    headers = {}
    for name, colon, value in (line.partition(":") for line in lines):
        name, value = name.lower(), value.strip()
        if (
            not (name and colon)
            or name in _HEADER_PATTERNS
            and not _HEADER_PATTERNS[name].fullmatch(value)
        ):
            raise UnreadableFileError(f"malformed header {name[:40]}")
        if name in headers and name in _REQUIRED_HEADERS:
            raise UnreadableFileError(f"repeated header {name}")
        headers[name] = value
    for name in _REQUIRED_HEADERS + _REQUIRED_HEADERS_BY_TYPE.get(
        headers.get("warc-type"), ()
    ):
        if name not in headers:
            raise UnreadableFileError(f"missing header {name}")
    return headers


def _parse_record(record: bytes) -> dict:
    raw_headers, _, body = record.partition(_BLANK_LINE)
    headers = _parse_headers(raw_headers)
    content_length = int(headers["content-length"])
    if body[content_length:] != _BLANK_LINE:
        raise UnreadableFileError("Content-Length does not fit the block")
    payload = block = body[:content_length]
    _check_digest(headers, "warc-block-digest", block)
    if headers.get("content-type", "").startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]
    fields = {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "refers_to_id": headers.get("warc-refers-to"),
        "date": headers["warc-date"],
        "url": headers.get("warc-target-uri"),
        "page_id": _parse_long(headers.get("warc-page-id", "")),
    }
    if fields["record_type"] == "revisit":
        return fields | {
            "payload_digest": headers.get("warc-payload-digest", "").partition(":")[2]
            or None
        }
    digest = labelled_digest(payload)
    if digest != headers.get("warc-payload-digest"):
        _check_digest(headers, "warc-payload-digest", payload)
    return fields | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest.partition(":")[2],
    }


def _parse_long(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def _check_digest(headers: Mapping[str, str], header_name: str, content: bytes) -> None:
    """Validate `content` against the header's Base32 or hex digest. Skip missing digests and unknown algorithms."""
    algorithm, _, expected_digest = headers.get(header_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected_digest.rstrip("=") not in (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        ):
            raise UnreadableFileError(f"{header_name} does not fit the content")
