"""Scratch storage for jobs whose intermediate data is as large as the corpus."""

from __future__ import annotations

from typing import Self

from gustlake.sources.scratch import ScratchSpace

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace(ScratchSpace):
    """Scratch space with eager shuffle file cleanup.

    Stored tables are never recomputed from their upstream shuffles, so inside this context Spark
    is configured to delete shuffle files immediately instead of waiting for garbage collection.
    """

    def __enter__(self) -> Self:
        self._cleanup_before = self._spark.conf.get(SHUFFLE_CLEANUP_CONF)
        self._spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._spark.conf.set(SHUFFLE_CLEANUP_CONF, self._cleanup_before)
        super().__exit__(*exc_info)
