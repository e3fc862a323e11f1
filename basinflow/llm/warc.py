"""Read and write Zstandard-compressed WARC 1.1 archives: a dictionary in a skippable frame, then one frame per record."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, sha2

from basinflow.llm.tables import row_salt
from basinflow.llm.text import to_utf8
from basinflow.llm.warc_format import (
    compress_archive,
    format_record,
    labelled_digest,
    read_records,
)
from basinflow.operators.joins import lookup_join
from basinflow.sources.files import (
    list_files,
    map_files,
    repartition_by_size,
    write_once,
)
from basinflow.storage import Folder, materialize, open_folder

SUFFIX = ".warc.zst"
# Upper bound on the size of a record built from one Spark row, even if its entire URL is percent-encoded.
MAX_RECORD_BYTES = 2**33
RECORD_SCHEMA = (
    "file_path string, offset long, frame_bytes long, record_type string, record_id string, refers_to_id string, "
    "date string, url string, page_id long, payload_bytes long, payload_digest string, payload binary, error string"
)

# The WARC 1.1 profile for a revisit record, whose payload is stored in another record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"


def write_archives(
    pages: DataFrame,
    root: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row under `root`, and return `file_path` and `size_bytes`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest ID is written as a response
    and the others as revisit records. Null IDs sort last, and rows tied for the lowest ID are all written as that
    response. Null HTML becomes an empty payload and a null URL becomes `about:blank`. Whitespace, control and
    non-ASCII characters in URLs are percent-encoded. Pages are never truncated, other columns are ignored, and empty
    input produces no files.

    Output rolls over to a new file at `file_bytes`. Files are content-addressed and written atomically, so task
    retries are safe. The returned listing contains exactly the files written by successful task attempts.
    """
    folder = Folder(pages.sparkSession, root)
    folder.create()
    uri = folder.uri
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    df = pages.select(
        col("page_id").cast("long"),
        to_utf8("url").alias("url"),
        to_utf8("html").alias("payload"),
    )
    df = df.withColumn("content", sha2("payload", 256))
    duplicate_payloads = (
        df.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("first_id"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    df = df.withColumn("origin", row_salt(df, "page_id", "url"))
    joined_df = lookup_join(
        df,
        materialize(duplicate_payloads, "repeated-payloads"),
        ["content"],
        "left",
        spread_by="origin",
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, 64)
            for batch in batches
            for start in range(0, batch.num_rows, 64)
        )
        records = (
            _format_page_record(date, **page)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        for first_record in records:
            archive = compress_archive(chain([first_record], records), file_bytes)
            file_name = hashlib.sha256(archive).hexdigest()[:32] + SUFFIX
            write_once(open_folder(uri), file_name, archive)
            yield pa.record_batch(
                {"file_path": [file_name], "size_bytes": [len(archive)]}
            )

    return materialize(
        joined_df.drop("origin").mapInArrow(
            write_partition, "file_path string, size_bytes long"
        ),
        "archives",
    )


def list_archives(spark: SparkSession, root: str) -> DataFrame:
    """List all archives under `root`, as input for `read_archives`."""
    return list_files(spark, root).where(col("file_path").endswith(SUFFIX))


def read_archives(
    listing: DataFrame,
    root: str,
    *,
    with_payload: bool = True,
    max_record_bytes: int = 2**30,
) -> DataFrame:
    """Read the listed files into one `RECORD_SCHEMA` row per record, streaming one frame at a time.

    `payload` is the record's block without any HTTP header, and `payload_digest` is its Base32 SHA-1. A revisit
    record has its declared digest and no payload. A record with an invalid frame, header, length or digest, or one
    that exceeds `max_record_bytes`, yields only its location and an `error`, and reading continues. If the next frame
    cannot be located, the error row is the last for that file. Empty files and an empty listing produce no rows.
    """
    files = repartition_by_size(listing.select("file_path", "size_bytes")).select(
        "file_path"
    )
    read_file = partial(
        _read_file, with_payload=with_payload, max_record_bytes=max_record_bytes
    )
    return map_files(files, root, read_file, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response to fill in `payload_bytes` and add the response's page ID as `refers_to`.

    Both are null if the response is not in `records`. The `payload` column is dropped.
    """
    records = materialize(records.drop("payload", "refers_to"), "records")
    referenced_ids = records.selectExpr("refers_to_id AS record_id").dropna().distinct()
    responses = (
        records.where("record_type != 'revisit'")
        .groupBy("record_id")
        .agg(
            F.min("page_id").alias("refers_to"),
            F.min("payload_bytes").alias("original_bytes"),
        )
        .join(referenced_ids, "record_id", "semi")
        .withColumnRenamed("record_id", "refers_to_id")
    )
    resolved_df = lookup_join(
        records,
        materialize(responses, "revisited"),
        ["refers_to_id"],
        "left",
        spread_by="offset",
    )
    return resolved_df.withColumn(
        "payload_bytes", coalesce("payload_bytes", "original_bytes")
    ).drop("original_bytes")


def _format_page_record(
    date: str,
    content: str,
    page_id: int | None,
    url: bytes,
    payload: bytes,
    first_id: int | None,
) -> bytes:
    def make_record_id(target_page_id: int | None) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{date}/{target_page_id}/{content}')}>"

    is_revisit = first_id is not None and first_id != page_id
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=punctuation) or _PLACEHOLDER_URL,
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": labelled_digest(payload),
        "WARC-Refers-To": make_record_id(first_id) if is_revisit else None,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    return format_record(
        headers, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    )


def _read_file(
    folder: fs.FileSystem, file_path: str, with_payload: bool, max_record_bytes: int
) -> Iterable[dict]:
    with folder.open_input_stream(
        file_path, compression=None, buffer_size=2**20
    ) as stream:
        for record in read_records(stream, max_record_bytes):
            yield record | {"file_path": file_path} | (
                {} if with_payload else {"payload": None}
            )
