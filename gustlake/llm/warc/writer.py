"""Write web pages as WARC captures, each with a request, a response and a metadata record.

Payloads are deduplicated: among pages sharing a payload, the one with the largest ``page_id`` gets
the response record and the others get revisit records that refer to it. Revisits are resolved from
digests, so pages are shuffled only once, by capture ID, regardless of the number of duplicates.
"""

from __future__ import annotations

import datetime as dt
import re
import string
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import Any
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, md5, octet_length, sha2, struct, to_json

from gustlake.llm.common import storage
from gustlake.llm.common.columns import text_or_empty
from gustlake.llm.common.skew import salted_join
from gustlake.llm.common.tasks import Batches, map_batches, slice_batches
from gustlake.llm.common.workspace import Workspace
from gustlake.llm.warc.records import CRLF, format_fields, format_record, sha1_base32
from gustlake.operators.ranking import top_n_per_group
from gustlake.sources import files

TARGET_FILE_BYTES = 10**9
PAGE_ID_FIELD = "page-id"
# Standard WARC profile for a revisit with an identical payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
PLACEHOLDER_URL = "about:blank"
HOST_AND_PATH = re.compile(r"(?:[^:/?#]*://(?:[^/?#]*@)?([^/?#]*)/?([^#]*))?")
GZIP_WBITS = 16 + zlib.MAX_WBITS

ARCHIVE_SCHEMA = pa.schema(
    [("name", pa.string()), ("n_captures", pa.int64()), ("n_bytes", pa.int64())]
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: dt.datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = TARGET_FILE_BYTES,
    compression_level: int = 3,
) -> DataFrame:
    """Write rows of ``page_id``, ``url`` and ``html`` to a new directory and return its manifest.

    Each record is a separate gzip member, and files roll over once they reach ``file_bytes``.
    Payloads smaller than ``min_revisit_bytes`` are not deduplicated. Records are timestamped with
    ``captured_at``, which defaults to the current time.

    A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. Bytes not
    allowed in a URI are percent-encoded. A null ``page_id`` is omitted from the metadata and ranks
    lowest when choosing the original. Record IDs are derived from the three columns, so duplicate
    rows produce a single capture.
    """
    spark = pages.sparkSession
    captured_at_utc = (captured_at or dt.datetime.now(dt.UTC)).astimezone(dt.UTC)
    write_partition = partial(
        _write_files,
        uri=storage.create_output_dir(spark, output_dir),
        date=f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}",
        file_bytes=file_bytes,
        level=compression_level,
    )
    captures = _with_capture_id(pages)
    with Workspace(spark) as scratch:
        revisit_candidates = captures.filter(
            octet_length("payload") >= min_revisit_bytes
        )
        revisits = _find_revisits(scratch.store(revisit_candidates.drop("payload")))
        deduplicated = top_n_per_group(
            captures.drop("digest"), ["capture"], ["page_id"], 1
        )
        entries = map_batches(
            deduplicated.join(revisits, "capture", "left"),
            write_partition,
            ARCHIVE_SCHEMA,
        )
        return storage.publish_manifest(entries, output_dir)


def _with_capture_id(pages: DataFrame) -> DataFrame:
    url = col("url").cast("string").cast("binary")
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        "page_id",
        url.alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    return hashed_pages.withColumn(
        "capture", md5(to_json(struct("page_id", "url", "digest")))
    )


def _find_revisits(digest_index: DataFrame) -> DataFrame:
    """Map each capture with a duplicate payload to its ``original`` and ``original_url``."""
    original = F.max(struct("page_id", "capture", "url")).alias("holder")
    duplicate_digests = (
        digest_index.groupBy("digest")
        .agg(original, count("*").alias("pages"))
        .filter("pages > 1")
    )
    matched = salted_join(
        digest_index.select("digest", "capture"),
        duplicate_digests,
        ["digest"],
        "capture",
    )
    revisits = matched.filter("capture != holder.capture").distinct()
    return revisits.selectExpr(
        "capture", "holder.capture AS original", "holder.url AS original_url"
    )


def _record_id(capture_id: str, record_type: str) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{capture_id}/{record_type}')}>"


def _encode_target_uri(url: bytes | None) -> str:
    return quote(url or PLACEHOLDER_URL, safe=re.sub("[<>]", "", string.punctuation))


def _capture_records(page: dict[str, Any], date: str) -> Iterator[bytes]:
    target_uri = _encode_target_uri(page["url"])
    payload = page["payload"]
    capture_id = page["capture"]
    response_id = _record_id(capture_id, "response")

    def build_record(
        record_type: str, record_id: str, fields: dict[str, str], block: bytes
    ) -> bytes:
        common_fields = {
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": target_uri,
        }
        return format_record(
            {"WARC-Type": record_type, **common_fields, **fields}, block
        )

    def build_auxiliary_record(
        record_type: str, content_type: str, block: str
    ) -> bytes:
        fields = {"WARC-Concurrent-To": response_id, "Content-Type": content_type}
        return build_record(
            record_type, _record_id(capture_id, record_type), fields, block.encode()
        )

    host, path = HOST_AND_PATH.match(target_uri).groups("")
    request = f"GET /{path} HTTP/1.1{CRLF}Host: {host}{CRLF}{CRLF}"
    yield build_auxiliary_record("request", "application/http;msgtype=request", request)

    headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_head = f"HTTP/1.1 200 OK{CRLF}{format_fields(headers)}{CRLF}".encode()
    fields = {
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page["original"] is None:
        yield build_record("response", response_id, fields, http_head + payload)
    else:
        revisit_fields = {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(page["original"], "response"),
            "WARC-Refers-To-Target-URI": _encode_target_uri(page["original_url"]),
            "WARC-Refers-To-Date": date,
        }
        yield build_record("revisit", response_id, revisit_fields | fields, http_head)

    metadata = format_fields({PAGE_ID_FIELD: page["page_id"]})
    yield build_auxiliary_record("metadata", "application/warc-fields", metadata)


def _file_header(filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename, "warcinfo"),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    warcinfo = {"software": "gustlake", "format": "WARC File Format 1.1"}
    return format_record(fields, format_fields(warcinfo).encode())


def _write_files(
    batches: Batches, uri: str, date: str, file_bytes: int, level: int
) -> Batches:
    pages = (
        page
        for batch in slice_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    for first_page in pages:
        filename = f"{uuid4().hex}.warc.gz"
        capture_count = 0
        filesystem, path = files.resolve_arrow_path(f"{uri}/{filename}")
        with filesystem.open_output_stream(
            path, compression=None, buffer_size=2**20
        ) as stream:
            bytes_written = stream.write(
                zlib.compress(_file_header(filename, date), level, GZIP_WBITS)
            )
            for page in chain([first_page], pages):
                for record in _capture_records(page, date):
                    bytes_written += stream.write(
                        zlib.compress(record, level, GZIP_WBITS)
                    )
                capture_count += 1
                if bytes_written >= file_bytes:
                    break
        yield pa.record_batch(
            [[filename], [capture_count], [bytes_written]], schema=ARCHIVE_SCHEMA
        )
