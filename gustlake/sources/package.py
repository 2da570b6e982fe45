"""Make this package importable on executors, regardless of how the job was launched."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

import gustlake
from gustlake.sources import files
from gustlake.sources.scratch import new_scratch_path

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to executors once per context, unless it was imported from an archive."""
    package_dir = Path(gustlake.__file__).parent
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        path = f"{new_scratch_path(spark, 'package')}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)
