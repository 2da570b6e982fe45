"""Scheduler entry points that run the silver stage followed by the gold stage."""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable
from dataclasses import replace
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from gustlake.plans.gold import GoldOptions, build_gold, refresh_gold
from gustlake.plans.silver import (
    LoadReport,
    Mode,
    load_silver,
    parse_date,
    rebuild_silver,
)
from gustlake.sources.bronze import CityChoice
from gustlake.sources.lake import Lake, silver_table

log = logging.getLogger(__name__)

RETRY_SECONDS = 600

Result = TypeVar("Result")


def _run_with_retry(
    name: str, stage: Callable[[], Result], retry_seconds: float
) -> Result:
    try:
        return stage()
    except Exception:
        log.exception(
            "the %s stage failed; trying once more in %s seconds", name, retry_seconds
        )
    time.sleep(retry_seconds)
    return stage()


def run_day(
    spark: SparkSession,
    lake: Lake,
    cities: DataFrame,
    run_date: dt.date | str,
    options: GoldOptions = GoldOptions(),
    incremental: bool = False,
    retry_seconds: float = RETRY_SECONDS,
) -> LoadReport:
    """Load the day's API readings, then rebuild gold with that day's year-over-year comparison.

    Gold starts only after silver has succeeded. Both stages are idempotent, so a failed stage is
    retried once. ``incremental`` produces the same tables but rescores only the affected rows.
    """
    run_date = parse_date(run_date)
    update_gold = refresh_gold if incremental else build_gold

    def run_silver_stage() -> LoadReport:
        all_cities = CityChoice(cities)
        return load_silver(
            spark, Mode.DAY, lake.bronze, lake.silver, all_cities, [run_date]
        )

    def run_gold_stage() -> None:
        silver = silver_table(spark, lake.silver).read()
        update_gold(silver, lake.gold, replace(options, compare_date=run_date))

    report = _run_with_retry("silver", run_silver_stage, retry_seconds)
    _run_with_retry("gold", run_gold_stage, retry_seconds)
    return report


def rebuild_lake(
    spark: SparkSession,
    lake: Lake,
    cities: DataFrame,
    options: GoldOptions = GoldOptions(),
) -> list[LoadReport]:
    """Rebuild silver and gold from bronze, overwriting their existing contents."""
    reports = rebuild_silver(spark, lake.bronze, lake.silver, cities)
    build_gold(silver_table(spark, lake.silver).read(), lake.gold, options)
    return reports
