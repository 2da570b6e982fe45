"""Test that Python task batch sizes stay bounded regardless of bronze file or reading count."""

from __future__ import annotations

import pytest

from gustlake.session import ARROW_BATCH_BYTES
from gustlake.sources.upload_files import land_uploads


@pytest.fixture
def refuse_batches(spark, monkeypatch):
    """Return a function that sets row and byte limits on Arrow batches.

    Any mapInArrow task fails if an input or output batch exceeds either limit.
    """
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow

    def set_batch_limits(rows: int, size: int) -> None:
        def check_limits(batches):
            for batch in batches:
                if len(batch) > rows or batch.nbytes > size:
                    raise MemoryError(
                        f"a batch of {len(batch)} rows and {batch.nbytes} bytes"
                    )
                yield batch

        def map_with_limits(df, func, schema):
            return map_in_arrow(
                df, lambda batches: check_limits(func(check_limits(batches))), schema
            )

        monkeypatch.setattr(df_class, "mapInArrow", map_with_limits)

    return set_batch_limits


def test_land_uploads_writes_complete_files_in_bounded_batches(
    spark, configure, tmp_path, refuse_batches
):
    configure(ARROW_BATCH_BYTES, "64m")
    # The upload bodies are synthetic filler.
    uploads_df = spark.range(100, numPartitions=1).selectExpr(
        "id AS file_id",
        "'A' AS city",
        "DATE '2025-10-22' AS ingest_date",
        "repeat('x', if(id = 50, 3000000, 200000)) AS body",
    )
    refuse_batches(rows=100, size=8 * 2**20)
    assert land_uploads(uploads_df, str(tmp_path)) == 100
    sizes = sorted(file.stat().st_size for file in tmp_path.rglob("*.json"))
    assert sizes == [200_000] * 99 + [3_000_000]
    assert spark.conf.get(ARROW_BATCH_BYTES) == "64m"
