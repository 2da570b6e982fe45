"""Materialize intermediate tables in shared storage so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from gustlake.session import is_local_mode
from gustlake.sources.files import ManagedDirectory, escape_glob

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Either ``materialize`` or ``ScratchSpace.store``; the choice determines the table's lifetime.
Materializer = Callable[[DataFrame], DataFrame]


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Local mode defaults to a temporary one deleted at exit."""
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured_dir:
        return configured_dir
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="gustlake-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return ManagedDirectory(spark, get_scratch_root(spark), prefix).path


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage, for results that outlive the call.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the optimizer accurate
    size statistics.
    """
    return _materialize(rows, new_scratch_path(rows.sparkSession, "rows"))


class ScratchSpace:
    """Context manager that stores a job's intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: dict[DataFrame, ManagedDirectory] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        directory = ManagedDirectory(self._spark, get_scratch_root(self._spark), "rows")
        try:
            materialized_df = _materialize(rows, directory.path)
        except BaseException:
            directory.remove()
            raise
        self._folders[materialized_df] = directory
        return materialized_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete tables returned by :meth:`store`. They must not be read afterwards."""
        for df in dfs:
            self._folders.pop(df).remove()


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table when the ``with`` block exits."""
    with ScratchSpace(rows.sparkSession) as scratch:
        yield scratch.store(rows)
