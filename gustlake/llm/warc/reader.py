"""Read plain or gzipped WARC files as one row per record, streaming one file per task."""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from gustlake.llm.common import storage
from gustlake.llm.common.tasks import SLICE_BYTES, Batches, map_batches
from gustlake.llm.warc.records import (
    Fields,
    MalformedArchiveError,
    parse_fields,
    parse_records,
    sha1_base32,
    split_http,
)
from gustlake.sources import files

# Record types whose block contains fetched content.
CONTENT_RECORD_TYPES = ("response", "resource")
FIELD_BYTES = 1024

RECORD_SCHEMA = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("target_uri", pa.string()),
        ("date", pa.string()),
        ("concurrent_to", pa.list_(pa.string())),
        ("refers_to", pa.string()),
        ("declared_digest", pa.string()),
        ("http_head", pa.string()),
        ("fields", pa.map_(pa.string(), pa.string())),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
    ]
)


def list_manifest_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the ``uri`` of each file in the manifest of a ``write_archives`` output directory."""
    prefix = lit(f"{files.to_qualified_uri(spark, archive_dir)}/")
    return storage.read_manifest(spark, archive_dir).select(
        concat(prefix, "name").alias("uri")
    )


def find_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``uri`` of each WARC file under the matching paths. No manifest is required."""
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    archives = reader.format("binaryFile").load(pattern)
    return archives.select(col("_metadata.file_path").alias("uri"))


def read_records(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Read all records from the given WARC files. Missing fields are null.

    HTTP blocks are split into ``http_head`` and ``payload``. Named-field blocks are parsed into the
    ``fields`` map, with repeated values joined by newlines. ``payload_bytes`` and, for responses
    and resources, the SHA-1 ``payload_digest`` are computed from the bytes read, even when
    ``payloads=False`` omits the payload. A corrupt file fails the job, and the error names it.
    """
    partitioned_uris = archives.select("uri").repartition(max(archives.count(), 1))
    return map_batches(
        partitioned_uris, partial(_read_files, payloads=payloads), RECORD_SCHEMA
    )


def _record_to_row(fields: Fields, block: bytes, payloads: bool) -> dict[str, Any]:
    headers = {name: values[0].strip("<>") for name, values in fields.items()}
    record_type = headers.get("warc-type")
    content_type = headers.get("content-type", "").lower()
    http_head = None
    payload = block
    block_fields = None
    if content_type.startswith("application/http"):
        http_head, payload = split_http(block)
    if content_type.startswith("application/warc-fields"):
        block_fields = [
            (name, "\n".join(values))
            for name, values in parse_fields(io.BytesIO(block)).items()
        ]
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": record_type,
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "concurrent_to": [
            linked_id.strip("<>") for linked_id in fields.get("warc-concurrent-to", ())
        ],
        "refers_to": headers.get("warc-refers-to"),
        "declared_digest": headers.get("warc-payload-digest"),
        "http_head": http_head,
        "fields": block_fields,
        "payload": payload if payloads else None,
        "payload_bytes": len(payload),
        "payload_digest": (
            sha1_base32(payload) if record_type in CONTENT_RECORD_TYPES else None
        ),
    }


def _iter_file_records(uri: str) -> Iterator[tuple[Fields, bytes]]:
    filesystem, path = files.resolve_arrow_path(uri)
    with io.BufferedReader(filesystem.open_input_stream(path), 2**20) as stream:
        try:
            yield from parse_records(stream)
        except (MalformedArchiveError, OSError) as error:
            error.add_note(f"while reading {uri}")
            raise


def _read_files(batches: Batches, payloads: bool) -> Batches:
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        for fields, block in _iter_file_records(uri):
            rows.append(_record_to_row(fields, block, payloads))
            buffered_bytes += FIELD_BYTES + len(block)
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
