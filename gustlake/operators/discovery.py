"""Schema discovery for uploaded JSON files."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gustlake.functions.documents import LEADING_TRIM_CHARS

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}
FIELD_STATS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "kind": pa.string(),
        "ingest_date": pa.date32(),
        "records": pa.int64(),
        "files": pa.int64(),
    }
)


def discover_fields(uploads: DataFrame) -> DataFrame:
    """Return the record count, file count and first ingest date for each JSON path and type.

    Spark has no expression for traversing arbitrarily nested JSON, so tasks traverse their files
    in Python and emit partial counts per batch. The helpers are nested so that they are serialized
    with the job and executors do not need the package installed.
    """

    def parse_records(body: str) -> list[dict]:
        try:
            # int() rejects NaN and Infinity, which are not valid JSON.
            document = json.loads(body.lstrip(LEADING_TRIM_CHARS), parse_constant=int)
        except (ValueError, RecursionError):
            return []
        if isinstance(document, dict) and len(document) == 1:
            (inner,) = document.values()
            document = inner if isinstance(inner, list) else document
        candidates = document if isinstance(document, list) else [document]
        return [candidate for candidate in candidates if isinstance(candidate, dict)]

    def extract_fields(record: dict) -> set[tuple[str, str]]:
        nodes: list[tuple[str, Any]] = list(record.items())
        for path, value in nodes:
            if isinstance(value, dict):
                nodes += [(f"{path}.{name}", child) for name, child in value.items()]
            elif isinstance(value, list):
                nodes += [(f"{path}[]", element) for element in value]
        return {
            (path, JSON_TYPE_NAMES.get(type(value), "number")) for path, value in nodes
        }

    def count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            record_counts, file_counts = Counter(), Counter()
            for date, body in zip(
                batch["ingest_date"].to_pylist(), batch["body"], strict=True
            ):
                field_counts = Counter()
                for record in parse_records(body.as_py()):
                    field_counts.update(extract_fields(record))
                for (path, json_type), count in field_counts.items():
                    key = path.encode(errors="replace").decode(), json_type, date
                    record_counts[key] += count
                    file_counts[key] += 1
            rows = [
                (*key, count, file_counts[key]) for key, count in record_counts.items()
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(FIELD_STATS_SCHEMA))
            )

    return (
        uploads.select("ingest_date", "body")
        .mapInArrow(count_fields, from_arrow_schema(FIELD_STATS_SCHEMA))
        .groupBy("path", "kind")
        .agg(
            F.sum("records").alias("record_count"),
            F.sum("files").alias("file_count"),
            F.min("ingest_date").alias("first_ingest_date"),
        )
    )
