"""Silver and gold table definitions and their storage layout.

Tables are partitioned by time and sorted by city within files; partitioning by city would create
millions of small files. Updates scan the affected partitions, so larger tables use finer ones.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gustlake import schemas
from gustlake.functions.keys import city_key
from gustlake.operators.enrich import with_derived_measures
from gustlake.sources.files import MetadataLog
from gustlake.sources.table import ROWS_PER_FILE, DerivedColumns, Table, Version

# Layouts are sized for three years of history.
PLANNED_MONTHS = 36
PLANNED_DAYS = 1096
ROWS_PER_MONTH_PARTITION = 5_000_000
ROWS_PER_BUCKET_FOLDER = 50_000_000
SILVER_ROWS_PER_FILE = 1_000_000
SILVER_ROW_BYTES = 50
# Approximate number of hourly fact rows aggregated into one daily fact or report row.
READINGS_PER_SUMMARY = 24

FACT_PARTITION_COLUMNS = ("event_year", "event_month")
DAY_PARTITION_COLUMNS = (*FACT_PARTITION_COLUMNS, "event_day")
REPORT_PARTITION_COLUMNS = ("year", "month")
HOUR_SORT_COLUMNS = ("city_name", "local_hour")
DATE_SORT_COLUMNS = ("city_name", "date")
CONDITION_SORT_COLUMNS = ("city_name", "weather_main")
COMPARISON_TABLE = "day_vs_last_year"

# Schema, partition columns and sort columns per gold table. position_ts lets an incremental run
# pick the latest coordinates; revision counts the incremental runs since the last full build.
METADATA_COLUMNS = ("position_ts", "revision")
GOLD_TABLES = {
    "dim_date": (schemas.DIM_DATE, (), ("date_key",)),
    "dim_city": (schemas.DIM_CITY | {"position_ts": "timestamp"}, (), ("city_name",)),
    "dim_weather_condition": (
        schemas.DIM_WEATHER_CONDITION,
        (),
        ("weather_main", "weather_desc"),
    ),
    "fact_weather_hourly": (
        schemas.FACT_HOURLY,
        FACT_PARTITION_COLUMNS,
        ("city_key", "event_ts"),
    ),
    "fact_weather_daily": (
        schemas.FACT_DAILY | {"revision": "int"},
        FACT_PARTITION_COLUMNS,
        ("city_key", "event_date"),
    ),
    "solar_hour_by_month": (
        schemas.SOLAR_HOUR_BY_MONTH,
        REPORT_PARTITION_COLUMNS,
        HOUR_SORT_COLUMNS,
    ),
    "wind_hour_by_month": (
        schemas.WIND_HOUR_BY_MONTH,
        REPORT_PARTITION_COLUMNS,
        HOUR_SORT_COLUMNS,
    ),
    "score_by_condition": (
        schemas.SCORE_BY_CONDITION,
        REPORT_PARTITION_COLUMNS,
        CONDITION_SORT_COLUMNS,
    ),
    "best_days": (schemas.RANKED_DAYS, REPORT_PARTITION_COLUMNS, DATE_SORT_COLUMNS),
    "worst_days": (schemas.RANKED_DAYS, REPORT_PARTITION_COLUMNS, DATE_SORT_COLUMNS),
    "hottest_days": (schemas.RANKED_DAYS, REPORT_PARTITION_COLUMNS, DATE_SORT_COLUMNS),
    "coldest_days": (schemas.RANKED_DAYS, REPORT_PARTITION_COLUMNS, DATE_SORT_COLUMNS),
    COMPARISON_TABLE: (schemas.DAY_VS_LAST_YEAR, ("date",), ("city_name",)),
}


@dataclass(frozen=True)
class Lake:
    """Root paths of the bronze, silver and gold layers."""

    bronze: str
    silver: str
    gold: str

    @classmethod
    def under(cls, root: str) -> Lake:
        return cls(f"{root}/bronze", f"{root}/silver", f"{root}/gold")


def compute_bucket_count(num_rows: int, num_partitions: int) -> int:
    """Return the number of city buckets per time partition."""
    return max(1, math.ceil(num_rows / num_partitions / ROWS_PER_BUCKET_FOLDER))


@dataclass(frozen=True)
class SilverLayout:
    """Silver table partitioning: monthly or daily partitions, bucketed by city."""

    by_day: bool = False
    buckets: int = 1

    @classmethod
    def for_rows(cls, num_rows: int) -> SilverLayout:
        return cls(
            num_rows > PLANNED_MONTHS * ROWS_PER_MONTH_PARTITION,
            compute_bucket_count(num_rows, PLANNED_DAYS),
        )

    @classmethod
    def of(cls, version: Version) -> SilverLayout:
        return cls(tuple(version.folders) == DAY_PARTITION_COLUMNS, version.buckets)

    @classmethod
    def grown_from(cls, version: Version) -> SilverLayout:
        """Return the current layout, or a finer one if daily partitions or 2x buckets are needed."""
        current = cls.of(version)
        target = cls.for_rows(version.live_bytes // SILVER_ROW_BYTES)
        needs_repartition = (
            target.by_day > current.by_day or target.buckets >= 2 * current.buckets
        )
        return target if needs_repartition else current


def silver_table(
    spark: SparkSession, location: str, layout: SilverLayout | None = None
) -> Table:
    """Return the silver table. It must exist unless given a ``layout`` for the next overwrite."""
    path = f"{location}/observations"
    if layout is None:
        version = Version.of(spark, path)
        if version is None:
            raise FileNotFoundError(f"no silver table has been loaded at {location}")
        layout = SilverLayout.of(version)
    return Table(
        spark,
        path,
        schemas.SILVER,
        DAY_PARTITION_COLUMNS if layout.by_day else FACT_PARTITION_COLUMNS,
        schemas.SILVER_KEY,
        layout.buckets,
        SILVER_ROWS_PER_FILE,
        DerivedColumns(
            (*schemas.OBSERVATIONS, "event_date", *DAY_PARTITION_COLUMNS),
            with_derived_measures,
        ),
        ranged=True,
    )


@dataclass(frozen=True)
class GoldState:
    """State persisted between gold runs.

    ``read_until`` is the high-water mark: the load time, in epoch microseconds, up to which all
    silver rows have been processed into the fact tables. It is None if no full build has completed
    or silver was empty. ``outdated`` lists the monthly reports that are stale relative to the fact
    tables, and ``compared`` lists the dates whose comparison snapshot is up to date.
    """

    hourly_buckets: int = 1
    revision: int = 0
    read_until: int | None = None
    outdated: Sequence[str] = ()
    compared: Sequence[str] = ()


class Gold:
    """Access to the gold tables and run state under one location."""

    def __init__(
        self, spark: SparkSession, location: str, rows_per_file: int = ROWS_PER_FILE
    ):
        self.spark = spark
        self.location = location
        self.rows_per_file = rows_per_file
        self._logbook = MetadataLog(spark, f"{location}/runs")
        self.state = GoldState(**(self._logbook.latest() or {}))

    def save(self, state: GoldState) -> None:
        self._logbook.append(asdict(state))
        self.state = state

    def table(self, name: str) -> Table:
        """Return a handle to one of the ``GOLD_TABLES``, which may not exist yet."""
        schema, partition_cols, sort_cols = GOLD_TABLES[name]
        num_buckets = (
            self.state.hourly_buckets
            if partition_cols in (FACT_PARTITION_COLUMNS, REPORT_PARTITION_COLUMNS)
            else 1
        )
        if name != "fact_weather_hourly":
            num_buckets = math.ceil(num_buckets / READINGS_PER_SUMMARY)
        path = f"{self.location}/{name}"
        return Table(
            self.spark,
            path,
            schema,
            partition_cols,
            sort_cols,
            num_buckets,
            self.rows_per_file,
        )

    def write_snapshot(self, comparison_df: DataFrame, date: dt.date) -> None:
        """Overwrite only the ``date`` partition of the comparison table, even with empty input."""
        scope_df = self.spark.range(1, numPartitions=1).select(lit(date).alias("date"))
        self.table(COMPARISON_TABLE).replace(comparison_df, scope_df)

    def read(self, name: str, cities: Sequence[str] = ()) -> DataFrame:
        """Read an existing gold table, optionally filtered by city."""
        table = self.table(name)
        if not table.exists():
            raise FileNotFoundError(
                f"{self.location} lacks the table {name}; run the gold job"
            )
        if not cities or table.order[0] not in ("city_key", "city_name"):
            return table.read()
        uses_city_key = table.order[0] == "city_key"
        return table.read(
            [city_key(lit(city)) if uses_city_key else city for city in cities]
        )
