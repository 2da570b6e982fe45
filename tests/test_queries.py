"""Check every query that can be expressed in SQL against its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from typing import ClassVar

import pytest

from gustlake.queries import gold, gold_sql, live, live_sql
from gustlake.queries.catalog import CATALOG, Query
from gustlake.session import BROADCAST_BYTES, GROUP_ROWS
from tests.comparing import assert_matches_sql

MAX_CONCURRENT_CHECKS = 4
UNSPECIFIED_COLUMNS = ("city_key", "weather_key", "file_count")
PARTIAL_REFERENCE_SQL = {
    gold.dim_city: gold_sql.DIM_CITY_WITHOUT_KEYS,
    gold.dim_weather_condition: gold_sql.DIM_WEATHER_CONDITION_WITHOUT_KEYS,
    gold.fact_weather_hourly: gold_sql.FACT_WEATHER_HOURLY_WITHOUT_KEYS,
    live.stream_archive_compaction: live_sql.ARCHIVE_DAYS_WITHOUT_FILES,
}


def get_reference_sql(query: Query) -> str | None:
    sql_module = import_module(f"{query.__module__}_sql")
    return getattr(sql_module, query.__name__.upper(), PARTIAL_REFERENCE_SQL.get(query))


QUERIES_WITH_SQL = [name for name, query in CATALOG.items() if get_reference_sql(query)]


def check(spark, name: str, data_dir: str) -> None:
    query = CATALOG[name]
    result_df = query(spark, data_dir)
    comparable_df = (
        result_df.drop(*UNSPECIFIED_COLUMNS)
        if query in PARTIAL_REFERENCE_SQL
        else result_df
    )
    assert_matches_sql(comparable_df, get_reference_sql(query), data_dir)


@pytest.fixture(scope="class")
def outcomes(request, spark):
    """Yield a future for each of the class's selected checks, run concurrently as each is small."""
    session = spark.newSession()
    for key, value in request.cls.settings.items():
        session.conf.set(key, value)
    data_dir = request.getfixturevalue(request.cls.data)
    tests = (test for test in request.session.items if test.cls is request.cls)
    query_names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_CHECKS)
    yield {name: pool.submit(check, session, name, data_dir) for name in query_names}
    pool.shutdown(cancel_futures=True)


class Scenario:
    """Base class defining a scenario's dataset fixture and Spark session configuration."""

    data = "awkward_dir"
    settings: ClassVar[dict] = {}

    def test_query(self, outcomes, name):
        outcomes[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
class TestSampleData(Scenario):
    data = "tiny_dir"


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
class TestAwkwardRowsInAZoneWithHalfHourClockChanges(Scenario):
    settings: ClassVar[dict] = {"spark.sql.session.timeZone": "Australia/Lord_Howe"}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
class TestEmptyTables(Scenario):
    data = "empty_dir"


@pytest.mark.parametrize(
    "name", ["fact_weather_hourly", "gold_incremental_refresh", "hourly_grid"]
)
class TestManyRowsInFewGroups(Scenario):
    settings: ClassVar[dict] = {GROUP_ROWS: 50}


@pytest.mark.parametrize(
    "name",
    [
        "hourly_scores",
        "hourly_grid",
        "gold_build",
        "gold_build_filtered",
        "temperature_spike_clipping",
        "stream_wind_score",
    ],
)
class TestDataTooLargeToBroadcastOrSort(Scenario):
    settings: ClassVar[dict] = {
        BROADCAST_BYTES: 0,
        GROUP_ROWS: 50,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }


@pytest.mark.parametrize(
    "name",
    [
        "api_records",
        "history_records",
        "fact_weather_daily",
        "stream_archive",
        "site_ranking",
    ],
)
class TestWithoutAnsiModeOrAdaptiveExecution(Scenario):
    settings: ClassVar[dict] = {
        "spark.sql.ansi.enabled": False,
        "spark.sql.adaptive.enabled": False,
    }


@pytest.mark.parametrize(
    "name", [name for name in CATALOG if name not in QUERIES_WITH_SQL]
)
def test_queries_without_reference_sql_return_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert CATALOG[name](spark, empty_dir).collect() == []
