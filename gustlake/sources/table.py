"""A Parquet table with atomic commits, supporting full overwrites and file-level merges.

Each write goes to its own directory, ``<table>/<side>/write=<n>``, and becomes visible only once a
commit in ``<table>/_commits`` lists it, so an interrupted writer leaves the table unchanged. Merges
are copy-on-write: only files with affected rows are rewritten, and the commit marks the old files
as superseded so that readers skip them.

An overwrite goes to the inactive side, replacing the version before last. This also reclaims
space: the table is compacted by overwriting it with itself once the overhead of superseded files
and small writes exceeds the live data size. A merge that would cross that threshold runs directly
as an overwrite. Only one writer at a time is supported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    least,
    lit,
    pmod,
    spark_partition_id,
    substring_index,
    xxhash64,
)

from gustlake.operators.joins import (
    JoinType,
    BloomFilter,
    join_lookup,
    rebalance,
    estimate_row_bytes,
)
from gustlake.schemas import Schema, to_ddl
from gustlake.session import MAX_PARTITION_BYTES, get_broadcast_threshold, lowered
from gustlake.sources import files
from gustlake.sources.inputs import create_empty_df
from gustlake.sources.scratch import ScratchSpace, Materializer, materialize

ROWS_PER_FILE = 150_000
FEWEST_RECLAIMED_BYTES = 128 * 2**20
# Read overhead of listing and opening the files of each additional write, expressed in bytes.
WRITE_BYTES = 4 * 2**20
# A merge rewrites files of at least this size in the task that reads them and shuffles the rest.
LARGE_FILE_BYTES = 2**20
# Input split size for write tasks. Each task sorts its rows, which are ten times larger in memory.
WRITER_SPLIT_BYTES = 16 * 2**20
BUCKET = "city_bucket"
WRITE = "write"
FILE = "stored_in"
FILE_BYTES = "stored_bytes"
SIDES = ("a", "b")


def _select(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    return rows.selectExpr(*(f"`{name}`" for name in columns))


def _commit_log(spark: SparkSession, path: str) -> files.MetadataLog:
    return files.MetadataLog(spark, f"{path}/_commits")


@dataclass(frozen=True)
class Version:
    """A commit log entry recording the table's layout, committed writes and superseded files.

    ``progress`` holds arbitrary writer metadata, committed atomically with the data.
    """

    schema: Schema
    folders: list[str]
    buckets: int
    side: str
    writes: list[int] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)
    live_bytes: int = 0
    skipped_bytes: int = 0
    progress: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> Version | None:
        commit = _commit_log(spark, path).latest()
        return None if commit is None else cls(**commit)

    @property
    def levels(self) -> list[str]:
        return [*self.folders, BUCKET] if self.buckets > 1 else self.folders

    def is_wasteful(self, extra_bytes: int = 0) -> bool:
        """Return whether superseded files, small writes and ``extra_bytes`` warrant compaction."""
        overhead_bytes = (
            self.skipped_bytes + WRITE_BYTES * len(self.writes) + extra_bytes
        )
        return overhead_bytes > max(self.live_bytes, FEWEST_RECLAIMED_BYTES)


@dataclass(frozen=True)
class DerivedColumns:
    """Derives the remaining columns from ``given``, which includes partition and sort columns."""

    given: tuple[str, ...]
    complete: Callable[[DataFrame], DataFrame]


class _Scope(NamedTuple):
    """Join keys that select stored rows, with their size, partition count and partition filter.

    If the keys are too large to broadcast, a Bloom filter (``sieve``) keeps most non-matching rows
    out of the shuffle.
    """

    keys: DataFrame
    key_bytes: int
    folder_count: int
    in_folders: Column
    sieve: BloomFilter | None

    def matches(self, df: DataFrame) -> DataFrame:
        return self._join(self.sieve.passed(df) if self.sieve else df, "left_semi")

    def misses(self, df: DataFrame) -> DataFrame:
        """Return the non-matching rows that can be identified without a shuffle."""
        return self.sieve.stopped(df) if self.sieve else self._join(df, "left_anti")

    def near_misses(self, df: DataFrame) -> DataFrame:
        """Return the Bloom filter's false positives: rows that pass it but match no key."""
        return self._join(self.sieve.passed(df), "left_anti")

    def _join(self, df: DataFrame, how: JoinType) -> DataFrame:
        return join_lookup(df, self.keys, self.keys.columns, how, self.key_bytes)


@dataclass(frozen=True)
class Table:
    """A table's location and storage layout. The layout is fixed between overwrites.

    ``folders`` lists the partition columns, which must hold non-null numbers, dates or simple
    strings. ``order`` lists the sort columns, starting with the city, so single-city reads can skip
    Parquet pages without partitioning by city. If ``buckets`` is greater than 1, each partition is
    also hash-bucketed by city. With a ``derivation``, writers supply and shuffle only its input
    columns.

    ``ranged`` enables range partitioning on write, which samples the rows and splits the sort order
    into even ranges. Each city then spans few files regardless of partition size. Use it for input
    that is cheap to read twice.
    """

    spark: SparkSession
    path: str
    schema: Schema
    folders: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    buckets: int = 1
    rows_per_file: int = ROWS_PER_FILE
    derivation: DerivedColumns | None = None
    ranged: bool = False

    def version(self) -> Version | None:
        return Version.of(self.spark, self.path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() is not None

    def progress(self) -> dict[str, Any]:
        return self._current().progress

    def read(self, cities: Sequence[str | Column] | None = None) -> DataFrame:
        """Read the table, optionally filtered by city. A table with no commits reads as empty."""
        version = self._current()
        rows = self._scan(version)
        if cities is not None:
            city_values = [
                lit(city).cast(self.schema[self.order[0]]) for city in cities
            ]
            rows = rows.filter(col(self.order[0]).isin(city_values))
            if version.buckets > 1:
                buckets = [city_shard(city, version.buckets) for city in city_values]
                rows = rows.filter(col(BUCKET).isin(buckets))
        return _select(rows, self.schema)

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read rows matching ``keys_df`` on all its columns, pruning unrelated partitions."""
        version = self._current()
        scope = self._sized(keys_df, version)
        pruned_df = _select(self._scan(version).filter(scope.in_folders), self.schema)
        return scope.matches(pruned_df)

    def overwrite(
        self, rows: DataFrame, gathered: bool = False, **progress: Any
    ) -> None:
        """Replace the table's contents with ``rows``, which may be read from this table.

        Rows are shuffled by the partition columns. Set ``gathered`` to skip the shuffle when each
        task already holds only a few table partitions.
        """
        previous = self.version()
        side = SIDES[previous is not None and previous.side == SIDES[0]]
        version = replace(
            self._nothing_stored(), side=side, writes=[0], progress=progress
        )
        bucketed_df = self._with_bucket(self._given_columns(rows), version)
        partitioned_df = (
            bucketed_df if gathered else self._dealt(bucketed_df, version, self.ranged)
        )
        # A literal zero would be folded out of the sort, and Spark would sort by partition only.
        output_df = partitioned_df.withColumn(
            WRITE, least(spark_partition_id(), lit(0))
        )
        bytes_written = self._write(
            output_df, f"{self.path}/{side}", [WRITE, *version.levels]
        )
        self._commit(replace(version, live_bytes=bytes_written))

    def append(self, rows: DataFrame, **progress: Any) -> None:
        """Append ``rows`` as new files."""
        version = self.version()
        if version is None:
            self.overwrite(rows, **progress)
        else:
            bucketed_df = self._with_bucket(self._given_columns(rows), version)
            self._add(
                version, self._dealt(bucketed_df, version, self.ranged), {}, progress
            )

    def replace(
        self, rows: DataFrame, keys_df: DataFrame, gathered: bool = False
    ) -> None:
        """Replace the stored rows matching ``keys_df`` on all its columns with ``rows``."""
        self.merge(keys_df, lambda _: rows, gathered)

    def merge(
        self,
        keys_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        gathered: bool = False,
        **progress: Any,
    ) -> None:
        """Pass stored rows matching ``keys_df`` to ``merge_fn`` and replace them with the result.

        ``gathered`` skips the shuffle of the merged rows, as in :meth:`overwrite`.
        """
        version = self.version()
        if version is None:
            empty_df = self._given_columns(create_empty_df(self.spark, self.schema))
            self.overwrite(merge_fn(empty_df), gathered, **progress)
            return
        with ScratchSpace(self.spark) as scratch:
            scope = self._sized(keys_df, version, scratch.store)
            self._merge(version, scope, merge_fn, gathered, progress)

    def _merge(
        self,
        version: Version,
        scope: _Scope,
        merge_fn: Callable[[DataFrame], DataFrame],
        gathered: bool,
        progress: dict[str, Any],
    ) -> None:
        table_df = self._scan(version)
        matched_df = scope.matches(table_df.filter(scope.in_folders))
        affected_files = dict(matched_df.select(FILE, FILE_BYTES).distinct().collect())
        affected_df = self._scan_paths(version, affected_files)
        merged_df = merge_fn(scope.matches(self._given_columns(affected_df)))

        same_layout = (version.folders, version.buckets) == (
            [*self.folders],
            self.buckets,
        )
        rewrite_all = same_layout and version.is_wasteful(
            sum(affected_files.values()) + WRITE_BYTES
        )
        rewrite_df = table_df if rewrite_all else affected_df
        is_large = lit(False)
        shuffle_dfs, passthrough_dfs = (
            ([], [merged_df]) if gathered else ([merged_df], [])
        )
        if rewrite_all or max(affected_files.values(), default=0) >= LARGE_FILE_BYTES:
            is_large = col(FILE_BYTES) >= LARGE_FILE_BYTES
            passthrough_dfs.append(scope.misses(rewrite_df.filter(is_large)))
        shuffle_dfs.append(scope.misses(rewrite_df.filter(~is_large)))
        if scope.sieve:
            shuffle_dfs.append(scope.near_misses(rewrite_df))

        def union_and_bucket(dfs: list[DataFrame]) -> DataFrame:
            rows = reduce(DataFrame.unionByName, map(self._given_columns, dfs))
            return self._with_bucket(rows, version)

        by_range = self.ranged or len(affected_files) > scope.folder_count
        rows = self._dealt(union_and_bucket(shuffle_dfs), version, by_range)
        if passthrough_dfs:
            rows = rows.unionByName(union_and_bucket(passthrough_dfs))
        if rewrite_all:
            self.overwrite(rows, True, **(version.progress | progress))
        else:
            self._add(version, rows, affected_files, progress)

    def compact(self) -> None:
        """Rewrite the table in this instance's layout, without superseded or fragmented files."""
        self.overwrite(self.read(), **self.progress())

    def _add(
        self,
        version: Version,
        df: DataFrame,
        superseded: dict[str, int],
        progress: dict,
    ) -> None:
        """Write and commit ``df``, replacing the ``superseded`` files (path to size in bytes)."""
        write_id = max(version.writes) + 1
        superseded_bytes = sum(superseded.values())
        new_bytes = self._write(
            df, f"{self.path}/{version.side}/{WRITE}={write_id}", version.levels
        )
        new_version = replace(
            version,
            writes=[*version.writes, write_id],
            skipped=[*version.skipped, *superseded],
            live_bytes=version.live_bytes + new_bytes - superseded_bytes,
            skipped_bytes=version.skipped_bytes + superseded_bytes,
            progress=version.progress | progress,
        )
        self._commit(new_version)
        if new_version.is_wasteful():
            self.compact()

    def _nothing_stored(self) -> Version:
        return Version(self.schema, [*self.folders], self.buckets, SIDES[0])

    def _current(self) -> Version:
        return self.version() or self._nothing_stored()

    def _commit(self, version: Version) -> None:
        _commit_log(self.spark, self.path).append(asdict(version))

    def _given_columns(self, rows: DataFrame) -> DataFrame:
        return _select(rows, self.derivation.given if self.derivation else self.schema)

    def _with_bucket(self, rows: DataFrame, version: Version) -> DataFrame:
        if version.buckets == 1 or self.order[0] not in rows.columns:
            return rows
        return rows.withColumn(BUCKET, city_shard(col(self.order[0]), version.buckets))

    def _sized(
        self,
        keys_df: DataFrame,
        version: Version,
        materializer: Materializer = materialize,
    ) -> _Scope:
        """Build the scope for the keys. Collects one row per partition, at most dates x buckets."""
        bucketed_df = self._with_bucket(keys_df, version)
        partition = concat_ws(
            "/", *(name for name in version.levels if name in bucketed_df.columns)
        )
        sizes = dict(
            bucketed_df.groupBy(partition)
            .agg(F.sum(estimate_row_bytes(keys_df)))
            .collect()
        )
        key_bytes = sum(sizes.values())
        can_broadcast = key_bytes <= get_broadcast_threshold(self.spark)
        bloom_filter = (
            None
            if can_broadcast
            else BloomFilter.of(keys_df, self.schema, materializer)
        )
        return _Scope(
            keys_df, key_bytes, len(sizes), partition.isin(*sizes), bloom_filter
        )

    def _scan_paths(self, version: Version, paths: Iterable[str]) -> DataFrame:
        schema = (
            self.schema
            | {WRITE: "int"}
            | ({BUCKET: "int"} if version.buckets > 1 else {})
        )
        base = f"{self.path}/{version.side}"
        patterns = [files.escape_glob(f"{base}/{path}") for path in paths]
        if not patterns:
            return create_empty_df(self.spark, schema | {FILE_BYTES: "bigint"})
        rows = (
            self.spark.read.schema(to_ddl(schema))
            .option("basePath", base)
            .parquet(*patterns)
        )
        return rows.withColumn(FILE_BYTES, col("_metadata.file_size"))

    def _scan(self, version: Version) -> DataFrame:
        """Read live rows with their file paths. Superseded files are pruned before being opened."""
        write_dirs = [f"{WRITE}={write_id}" for write_id in version.writes]
        # An empty overwrite creates no directory.
        if write_dirs and not files.exists(
            self.spark, f"{self.path}/{version.side}/{write_dirs[0]}"
        ):
            del write_dirs[0]
        rows = self._scan_paths(version, write_dirs)
        if not write_dirs:
            return rows.withColumn(FILE, lit(""))
        relative_path = substring_index(
            "_metadata.file_path", "/", -len(version.levels) - 2
        )
        if version.skipped:
            rows = rows.filter(~relative_path.isin(version.skipped))
        return rows.withColumn(FILE, relative_path)

    def _dealt(self, rows: DataFrame, version: Version, by_range: bool) -> DataFrame:
        """Repartition so small table partitions get one task and file, and large ones get many."""
        if by_range:
            return rows.repartitionByRange(*version.levels, *self.order)
        return rebalance(rows, version.levels)

    def _write(
        self, rows: DataFrame, output_dir: str, partition_cols: list[str]
    ) -> int:
        """Overwrite ``output_dir`` with ``rows`` and return the number of bytes written."""
        df = rows.sortWithinPartitions(*partition_cols, *self.order)
        if self.derivation:
            df = _select(
                self.derivation.complete(df),
                dict.fromkeys([*self.schema, *partition_cols]),
            )
        writer = df.write.options(
            partitionOverwriteMode="static", maxRecordsPerFile=self.rows_per_file
        )
        with lowered(rows.sparkSession, MAX_PARTITION_BYTES, WRITER_SPLIT_BYTES):
            writer.parquet(output_dir, "overwrite", partition_cols, "snappy")
        return files.get_directory_size(self.spark, output_dir)


def city_shard(city: Column, num_shards: Column | int) -> Column:
    """Return the hash shard index for a city.

    If ``num_shards`` is a multiple of the bucket count, no shard spans two buckets.
    """
    return pmod(xxhash64(city), num_shards).cast("int")
