"""Load bronze files into the silver table, with one enriched row per city and timestamp."""

from __future__ import annotations

import datetime as dt
import logging
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from gustlake.operators.dedup import keep_latest
from gustlake.operators.enrich import with_utc_date
from gustlake.operators.joins import join_lookup, measure_size_bytes
from gustlake.operators.records import (
    API_PRECEDENCE,
    UPLOAD_PRECEDENCE,
    flatten_uploads,
)
from gustlake.plans.together import run_concurrently
from gustlake.schemas import MEASUREMENT_COLUMNS, SILVER_KEY
from gustlake.session import get_broadcast_threshold
from gustlake.sources import files
from gustlake.sources.api_files import (
    build_api_city_lookup,
    list_api_files,
    read_listed_files,
)
from gustlake.sources.bronze import API_FOLDER, UPLOAD_FOLDER, CityChoice
from gustlake.sources.lake import SilverLayout, silver_table
from gustlake.sources.scratch import ScratchSpace
from gustlake.sources.table import Table
from gustlake.sources.upload_files import read_upload_files, build_upload_city_lookup

log = logging.getLogger(__name__)

CITY_DAY_KEYS = ("city", "event_year", "event_month", "event_day")


class Mode(StrEnum):
    """The source a load reads and how it is merged with existing rows."""

    HISTORY = "historical_mode"
    """Load uploads, overwriting each uploaded city-day in full."""
    HISTORY_MERGE = "historical_merge"
    """Upsert uploads, keeping existing hours that are absent from them."""
    DAY = "day_mode"
    """Upsert API readings, regardless of their event date."""


@dataclass(frozen=True)
class LoadReport:
    """Row and file counts for one load.

    Rejected rows have no timestamp or no configured city. Repeated rows are duplicates superseded
    by a later version. An unreadable file is an upload that is not a complete JSON array or object.
    """

    mode: Mode
    loaded_at: dt.datetime
    rows_read: int
    rows_rejected: int
    rows_kept: int
    files_unreadable: int = 0

    @property
    def rows_repeated(self) -> int:
        return self.rows_read - self.rows_rejected - self.rows_kept

    def __str__(self) -> str:
        unreadable_suffix = (
            f"; {self.files_unreadable} unreadable files"
            if self.files_unreadable
            else ""
        )
        return (
            f"{self.mode}: {self.rows_read} rows read, {self.rows_rejected} rejected, "
            f"{self.rows_repeated} repeated, {self.rows_kept} kept{unreadable_suffix}"
        )


def parse_date(date: dt.date | str) -> dt.date:
    """Parse a strict YYYY-MM-DD string, rejecting other formats. Dates are returned unchanged."""
    if isinstance(date, dt.date):
        return date
    if not re.fullmatch(r"\d{4}-\d\d-\d\d", date):
        raise ValueError(f"{date!r} is not a date written YYYY-MM-DD")
    return dt.date.fromisoformat(date)


def load_silver(
    spark: SparkSession,
    mode: Mode | str,
    bronze: str,
    silver: str,
    cities: CityChoice,
    dates: Sequence[dt.date | str] | None,
    layout: SilverLayout | None = None,
) -> LoadReport:
    """Load the bronze partitions for the given ingest or sync dates, or all if None. Idempotent.

    The table is rewritten if ``layout`` differs from its current layout or, when none is given,
    if it has outgrown that layout.
    """
    mode = Mode(mode)
    if dates is not None and not dates:
        raise ValueError(
            f"{mode} needs {'a date' if mode is Mode.DAY else 'an ingest date'}"
        )
    parsed_dates = None if dates is None else [parse_date(date) for date in dates]
    with ScratchSpace(spark) as scratch:
        validated_df = _deduplicate_and_validate(
            mode, bronze, cities, parsed_dates, scratch
        )
        report = _count(validated_df, mode, dt.datetime.now(dt.UTC))
        table = silver_table(
            spark, silver, layout or SilverLayout.for_rows(report.rows_kept)
        )
        accepted_df = validated_df.filter("is_accepted")
        upsert_readings(
            table, accepted_df, report.loaded_at, whole_days=mode is Mode.HISTORY
        )
    current_version = table.version()
    target_layout = layout or SilverLayout.grown_from(current_version)
    if target_layout != SilverLayout.of(current_version):
        log.info("laying silver out anew as %s", target_layout)
        silver_table(spark, silver, target_layout).compact()
    _write_load_report(spark, silver, report)
    return report


def rebuild_silver(
    spark: SparkSession, bronze: str, silver: str, cities: DataFrame
) -> list[LoadReport]:
    """Overwrite silver with all accepted bronze readings, choosing the layout by row count."""
    with ScratchSpace(spark) as scratch:
        readings, reports = read_bronze_readings(bronze, cities, scratch)
        layout = SilverLayout.for_rows(sum(report.rows_kept for report in reports))
        silver_table(spark, silver, layout).overwrite(
            _with_load_metadata(readings, reports[0].loaded_at)
        )
    for report in reports:
        _write_load_report(spark, silver, report)
    return reports


def read_bronze_readings(
    bronze: str, cities: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, list[LoadReport]]:
    """Read all accepted bronze readings, one per city and timestamp, preferring API over uploads."""
    spark = cities.sparkSession
    now = dt.datetime.now(dt.UTC)
    if not any(
        files.exists(spark, f"{bronze}/{folder}")
        for folder in (API_FOLDER, UPLOAD_FOLDER)
    ):
        raise FileNotFoundError(f"{bronze} holds neither feed")

    def read_feed(mode: Mode) -> tuple[DataFrame, LoadReport]:
        validated_df = _deduplicate_and_validate(
            mode, bronze, CityChoice(cities), None, scratch
        )
        accepted_df = validated_df.filter("is_accepted").select(
            *SILVER_KEY, *MEASUREMENT_COLUMNS
        )
        return accepted_df, _count(validated_df, mode, now)

    feeds = run_concurrently(
        spark, partial(read_feed, Mode.HISTORY), partial(read_feed, Mode.DAY)
    )
    (upload_df, api_df), reports = zip(*feeds, strict=True)
    return api_df.unionByName(upload_df.join(api_df, [*SILVER_KEY], "left_anti")), [
        *reports
    ]


def _write_load_report(spark: SparkSession, silver: str, report: LoadReport) -> None:
    """Append the report to the metadata log at ``<silver>/loads``."""
    entry = asdict(report) | {"loaded_at": report.loaded_at.isoformat()}
    files.MetadataLog(spark, f"{silver}/loads").append(entry)
    log.log(logging.WARNING if report.files_unreadable else logging.INFO, "%s", report)


def _deduplicate_and_validate(
    mode: Mode,
    bronze: str,
    cities: CityChoice,
    dates: list[dt.date] | None,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the latest version of each reading with its delivery count and ``is_accepted`` flag."""
    spark = cities.configured.sparkSession
    if mode is Mode.DAY:
        readings = read_listed_files(
            list_api_files(spark, bronze, cities, dates), scratch.store
        )
        city_lookup, precedence, is_record = (
            build_api_city_lookup(cities.configured),
            API_PRECEDENCE,
            lit(True),
        )
    else:
        uploads = read_upload_files(spark, bronze, cities, dates, scratch.store)
        readings = flatten_uploads(
            uploads, uploads.drop("body").columns, with_unreadable=True
        )
        city_lookup, precedence = (
            build_upload_city_lookup(cities.configured),
            UPLOAD_PRECEDENCE,
        )
        is_record = col("position").isNotNull()
    count_columns = {
        "deliveries": is_record.cast("bigint"),
        "unreadable": (~is_record).cast("bigint"),
    }
    versions = readings.withColumns(count_columns).select(
        "owner", "event_ts", *MEASUREMENT_COLUMNS, *precedence, *count_columns
    )

    def deduplicate(df: DataFrame, key_column: str) -> DataFrame:
        sums = {name: F.sum(name) for name in count_columns}
        return keep_latest(df, [key_column, "event_ts"], precedence, **sums)

    lookup_bytes = measure_size_bytes(city_lookup)
    if lookup_bytes > get_broadcast_threshold(spark):
        # A split join scans its input more than once, so materialize it to avoid reparsing the files.
        versions = scratch.store(deduplicate(versions, "owner"))
    joined_df = cities.narrow(
        join_lookup(versions, city_lookup, ["owner"], "left", lookup_bytes)
    ).drop("owner")
    is_accepted = col("city").isNotNull() & col("event_ts").isNotNull()
    return scratch.store(
        deduplicate(joined_df, "city")
        .drop(*precedence)
        .withColumn("is_accepted", is_accepted)
    )


def _count(validated_df: DataFrame, mode: Mode, loaded_at: dt.datetime) -> LoadReport:
    counts = validated_df.agg(
        F.sum("deliveries"),
        F.sum(when(~col("is_accepted"), col("deliveries"))),
        count_if("is_accepted"),
        F.sum("unreadable"),
    ).first()
    return LoadReport(mode, loaded_at, *(count or 0 for count in counts))


def _with_load_metadata(readings: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    return with_utc_date(readings).withColumn("etl_run_ts", lit(loaded_at))


def upsert_readings(
    table: Table, readings: DataFrame, loaded_at: dt.datetime, whole_days: bool = False
) -> None:
    """Add load metadata to deduplicated readings, then upsert by key or replace whole city-days."""
    df = _with_load_metadata(readings, loaded_at)
    scope = (
        df.select(*CITY_DAY_KEYS).distinct()
        if whole_days
        else df.select(*CITY_DAY_KEYS, "event_ts")
    )
    table.replace(df, scope)


def adopt_silver(
    observations: DataFrame, silver: str, layout: SilverLayout | None = None
) -> Table:
    """Create a silver table from one in another layout. Derived columns are not required."""
    layout = layout or SilverLayout.for_rows(observations.count())
    table = silver_table(observations.sparkSession, silver, layout)
    table.overwrite(with_utc_date(observations))
    return table


def with_merge_outcomes(
    after_df: DataFrame, before_df: DataFrame, loaded_at: dt.datetime
) -> DataFrame:
    """Label rows loaded at ``loaded_at`` as 'inserted' or 'updated', and all others as 'kept'."""
    is_loaded = col("etl_run_ts") == lit(loaded_at)
    existing_keys = before_df.select(*SILVER_KEY, lit("updated").alias("outcome"))
    loaded_df = after_df.filter(is_loaded).join(existing_keys, [*SILVER_KEY], "left")
    unchanged_df = after_df.filter(~is_loaded).withColumn("outcome", lit("kept"))
    return unchanged_df.unionByName(loaded_df.fillna({"outcome": "inserted"}))
