"""Tests for table storage: file-level updates and recovery from interrupted writes."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from gustlake.session import BROADCAST_BYTES
from gustlake.sources.files import MetadataLog
from gustlake.sources.inputs import preview, read_parquet_recursive
from gustlake.sources.scratch import ScratchSpace, materialized, get_scratch_root
from gustlake.sources.table import Table
from tests.comparing import assert_rows_equal, list_data_files, count_rows

SCHEMA = {"city": "string", "day": "int", "value": "int"}
INITIAL_ROWS = [("a", 1, 0), ("b", 1, 0), ("a", 2, 0), ("b", 3, 0)]


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        [*values], "city string, day int, value int"
    )


@pytest.fixture(params=[1, 4], ids=["plain", "bucketed"])
def table(spark, tmp_path, rows, request):
    path = f"{tmp_path}/odd [name] 100%/table"
    table = Table(spark, path, SCHEMA, ("day",), ("city",), buckets=request.param)
    table.overwrite(rows(*INITIAL_ROWS))
    return table


def test_replace_rewrites_only_affected_partitions(table, rows):
    unaffected_files = list_data_files(table.path, "day=2")
    incoming = rows(("a", 1, 9), ("c", 4, 9))
    for _ in range(2):
        table.replace(incoming, incoming.select("city", "day"))
        assert_rows_equal(table.read(), [("a", 1, 9), ("c", 4, 9), *INITIAL_ROWS[1:]])
    assert unaffected_files and list_data_files(table.path, "day=2") == unaffected_files
    assert_rows_equal(table.read(["b", "nobody"]), [("b", 1, 0), ("b", 3, 0)])


def test_append_preserves_existing_files(table, rows):
    files_before = list_data_files(table.path, "day=1")
    table.append(rows(("a", 1, 9)), batch=1)
    table.append(rows(), batch=2)
    assert_rows_equal(table.read(), [*INITIAL_ROWS, ("a", 1, 9)])
    assert set(files_before) < set(list_data_files(table.path, "day=1"))
    assert table.progress() == {"batch": 2} and not table.version().skipped


def test_replace_rewrites_only_matching_files_once(table, rows):
    initial_rows = [(f"{n:03}", 1, n) for n in range(200)]
    table = replace(table, rows_per_file=10)
    table.overwrite(rows(*initial_rows))
    files_before = list_data_files(table.path)
    incoming = rows(("077", 1, -1), ("new", 1, -1))
    table.replace(incoming, incoming.select("city", "day"))
    assert count_rows(list_data_files(table.path) - files_before) <= 10 + 1
    assert_rows_equal(
        table.read(),
        [*initial_rows[:77], *initial_rows[78:], ("077", 1, -1), ("new", 1, -1)],
    )

    # Readers never open a skipped file, so corrupting it has no effect.
    (skipped_file,) = table.version().skipped
    Path(table.path, table.version().side, skipped_file).write_text("made-up damage")
    assert table.read().count() == 201


def test_replace_can_delete_all_rows_in_partition(table, rows):
    table.replace(rows(), rows(("b", 3, 0)).select("city", "day"))
    assert_rows_equal(table.read(), INITIAL_ROWS[:3])


def test_overwrite_drops_partitions_missing_from_input(table, rows):
    table.overwrite(rows(("z", 9, 9)))
    assert_rows_equal(table.read(), [("z", 9, 9)])


def stop(*_):
    raise InterruptedError


@pytest.mark.parametrize("change", ["overwrite", "replace"])
@pytest.mark.parametrize("moment", ["while writing", "before the commit"])
def test_interrupted_write_leaves_table_unchanged(
    table, rows, monkeypatch, change, moment
):
    incoming = rows(("a", 1, 9), ("lost", 5, 9))
    scope_args = [incoming.select("city", "day")] if change == "replace" else []
    with monkeypatch.context() as patch, pytest.raises(
        (InterruptedError, PySparkException)
    ):
        if moment == "while writing":
            incoming = incoming.withColumn(
                "value", raise_error("made-up failure").cast("int")
            )
        else:
            patch.setattr(Table, "_commit", stop)
        getattr(table, change)(incoming, *scope_args)
    assert_rows_equal(table.read(), INITIAL_ROWS)

    for incoming in (rows(("c", 2, 5)), rows(("a", 1, 7)), rows(("c", 2, 6))):
        table.replace(incoming, incoming.select("city", "day"))
    assert_rows_equal(table.read(), [("a", 1, 7), ("c", 2, 6), *INITIAL_ROWS[1:]])
    table.overwrite(rows(("z", 9, 9)))
    assert_rows_equal(table.read(), [("z", 9, 9)])


def test_interrupted_first_write_does_not_create_table(
    spark, tmp_path, rows, monkeypatch
):
    table = Table(spark, str(tmp_path), SCHEMA, ("day",), ("city",))
    monkeypatch.setattr(Table, "_commit", stop)
    with pytest.raises(InterruptedError):
        table.overwrite(rows(*INITIAL_ROWS))
    assert not table.exists() and table.read().isEmpty()


@pytest.mark.parametrize("write_bytes", [0, 10**6])
def test_repeated_merges_reclaim_obsolete_files(table, rows, monkeypatch, write_bytes):
    monkeypatch.setattr("gustlake.sources.table.WRITE_BYTES", write_bytes)
    monkeypatch.setattr("gustlake.sources.table.FEWEST_RECLAIMED_BYTES", 0)
    for number in range(6):
        table.merge(
            rows(*INITIAL_ROWS).select("day").distinct(), lambda df: df, number=number
        )
    assert_rows_equal(table.read(), INITIAL_ROWS)
    assert table.progress() == {"number": 5} and count_rows(
        list_data_files(table.path)
    ) <= 5 * len(INITIAL_ROWS)


def test_replace_across_all_large_files_writes_rows_once_and_shuffles_only_changes(
    spark, table, rows, monkeypatch, shuffles_of
):
    monkeypatch.setattr("gustlake.sources.table.FEWEST_RECLAIMED_BYTES", 0)
    monkeypatch.setattr("gustlake.sources.table.LARGE_FILE_BYTES", 1)
    initial_rows = [("a", n % 3, n) for n in range(300)]
    table.overwrite(rows(*initial_rows), batch=1)
    files_before = list_data_files(table.path)
    incoming = [("b", day, -1) for day in range(3)]

    shuffle_row_counts = shuffles_of(
        lambda: table.replace(rows(*incoming), rows(*initial_rows[:3]))
    )

    assert max(shuffle_row_counts) < 10 and count_rows(
        list_data_files(table.path) - files_before
    ) == len(initial_rows)
    assert_rows_equal(table.read(), [*incoming, *initial_rows[3:]])
    assert table.progress() == {"batch": 1} and not table.version().skipped
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


@pytest.mark.parametrize(("limit", "most_shuffled"), [(4000, 300), (0, 3001)])
def test_merge_shuffles_only_prefiltered_rows_when_scope_exceeds_broadcast_limit(
    table, rows, configure, monkeypatch, shuffles_of, limit, most_shuffled
):
    configure(BROADCAST_BYTES, limit)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("gustlake.sources.table.LARGE_FILE_BYTES", 1)
    initial_rows = [*((f"{n % 7}", n % 2, n) for n in range(3000)), (None, 1, None)]
    table.overwrite(rows(*initial_rows))
    scope = rows(*initial_rows[:100], initial_rows[-1]).withColumn(
        "value", col("value").cast("bigint")
    )

    def negate_values(df):
        return df.withColumn("value", -col("value"))

    assert max(shuffles_of(lambda: table.merge(scope, negate_values))) <= most_shuffled
    updated_rows = [(city, day, -value) for city, day, value in initial_rows[:100]]
    assert_rows_equal(table.read(), [*updated_rows, *initial_rows[100:]])


def test_metadata_log_returns_latest_entry(spark, tmp_path):
    metadata_log = MetadataLog(spark, str(tmp_path))
    assert metadata_log.latest() is None
    for number in range(1, 11):
        assert (
            metadata_log.append({"number": number})
            == metadata_log.latest()["number"]
            == number
        )


def test_files_are_sorted_compressed_and_within_row_limit(table, rows):
    unsorted = rows(*((f"{n * 7 % 95:02}", 1, n) for n in range(95)))
    files_before = list_data_files(table.path)
    replace(table, rows_per_file=10).overwrite(unsorted)
    for file in list_data_files(table.path) - files_before:
        parquet_file = pq.ParquetFile(file)
        cities = parquet_file.read()["city"].to_pylist()
        assert cities == sorted(cities) and len(cities) <= 10
        assert parquet_file.metadata.row_group(0).column(0).compression == "SNAPPY"


def test_only_skewed_partition_is_split_by_range(table, rows, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_rows = [("a", 5, n) for n in range(200)] + [("a", 6, n) for n in range(10)]
    replace(table, order=("city", "value"), ranged=True).overwrite(rows(*skewed_rows))
    assert (
        len(list_data_files(table.path, "day=5"))
        > 1
        == len(list_data_files(table.path, "day=6"))
    )
    assert_rows_equal(table.read(), skewed_rows)


def test_reads_and_previews_nested_parquet_directories(spark, table):
    df = read_parquet_recursive(spark, table.path)
    assert_rows_equal(preview(df, 1, last_by=["day"]).select(*SCHEMA), [("b", 3, 0)])
    assert read_parquet_recursive(spark, table.path, plain_folders=True).columns == [
        "city",
        "value",
    ]


def test_materialized_data_stays_in_scratch_root_until_context_exit(spark, rows):
    with materialized(rows(*INITIAL_ROWS)) as materialized_df:
        assert_rows_equal(materialized_df, INITIAL_ROWS)
        file = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
        assert (
            file.is_relative_to(get_scratch_root(spark).removeprefix("file:"))
            and file.exists()
        )
    assert not file.parent.exists()


def test_scratch_tables_are_deleted_on_failure(spark, rows):
    with pytest.raises(InterruptedError), ScratchSpace(spark) as scratch:
        file = Path(
            scratch.store(rows(*INITIAL_ROWS)).inputFiles()[0].removeprefix("file://")
        )
        stop()
    assert not file.parent.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
