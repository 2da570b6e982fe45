"""File and directory utilities for any file system accessible to the Spark session."""

from __future__ import annotations

import json
import os
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import cache
from itertools import batched
from typing import Any
from urllib.parse import unquote, urlsplit

from pyarrow import ArrowException, fs
from pyspark.sql import SparkSession

LISTED_AT_ONCE = 1_024


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark readers treat paths as glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def get_directory_size(spark: SparkSession, path: str) -> int:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a percent-encoded URI with its scheme and authority."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toString()


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a :func:`to_qualified_uri` URI to an Arrow file system and path for Python tasks."""
    scheme, authority, path, *_ = urlsplit(uri)
    filesystem, root = _arrow_store(
        "s3" if scheme in ("s3a", "s3n") else scheme, authority
    )
    return filesystem, root.rstrip("/") + unquote(path)


def list_directory(store: fs.FileSystem, directory: str) -> Iterator[fs.FileInfo]:
    """List a directory non-recursively, yielding nothing if it does not exist.

    Arrow loads the whole listing at once. Only locally mounted directories are listed in batches.
    """
    if not isinstance(store, fs.LocalFileSystem):
        yield from store.get_file_info(fs.FileSelector(directory, allow_not_found=True))
        return
    with suppress(FileNotFoundError), os.scandir(directory) as entries:
        for batch in batched(entries, LISTED_AT_ONCE):
            yield from store.get_file_info([entry.path for entry in batch])


def is_arrow_supported(spark: SparkSession, path: str) -> bool:
    """Return whether Arrow supports the path's file system. Spark supports more than Arrow does."""
    try:
        resolve_arrow_path(to_qualified_uri(spark, path))
    except (ArrowException, OSError):
        return False
    return True


@cache
def _arrow_store(scheme: str, store: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{scheme}://{store}/")


def make_directory(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(
            f"could not rename {path} to {new_path}; is another job writing here?"
        )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    filesystem, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename(spark, temp_path, path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class ManagedDirectory:
    """A directory with a unique random name. The library never deletes any other directories."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        filesystem, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        filesystem.delete(hadoop_path, True)


@dataclass(frozen=True)
class MetadataLog:
    """Append-only job progress log of numbered JSON entries. The latest is the current state."""

    spark: SparkSession
    folder: str

    def _entry(self, number: int) -> str:
        return f"{self.folder}/{number:08d}.json"

    def _count(self) -> int:
        """Count entries by exponential search, since listing a long streaming log is slow."""

        def is_missing(number: int) -> bool:
            return not exists(self.spark, self._entry(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def latest(self) -> dict[str, Any] | None:
        count = self._count()
        return json.loads(read_text(self.spark, self._entry(count))) if count else None

    def append(self, entry: dict[str, Any]) -> int:
        """Append an entry and return its 1-based sequence number."""
        number = self._count() + 1
        write_text(self.spark, self._entry(number), json.dumps(entry))
        return number
