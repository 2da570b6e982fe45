"""Tests for loading bronze data into the silver table."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gustlake.operators.discovery import discover_fields
from gustlake.operators.records import flatten_uploads
from gustlake.plans.silver import adopt_silver, rebuild_silver
from gustlake.sources.api_files import land_api_readings
from gustlake.sources.lake import Lake, SilverLayout, silver_table
from gustlake.sources.upload_files import land_uploads
from tests.building import (
    make_api_reading,
    city,
    make_df,
    make_observation,
    record,
    make_upload,
)
from tests.comparing import assert_rows_equal

DAY = "2025-10-22"
SPECIAL_CHARS_NAME = "Peña Alta+{1,2}%"


@pytest.fixture
def lake(tmp_path):
    return Lake.under(f"{tmp_path}/the lake")


@pytest.fixture
def cities(spark):
    return make_df(spark, "cities", [city("A"), city("B"), city(SPECIAL_CHARS_NAME)])


def stored(spark, lake):
    return (
        silver_table(spark, lake.silver)
        .read()
        .select("city", "event_day", "hour", "temp")
    )


def test_last_duplicate_json_key_wins_in_flattening_and_discovery(spark):
    bodies = [
        '[{"dt":1},{"dt":0,"dt":2,"name":"a","name":"a"},{"dt":3}]',
        '\ufeff {"list":[{"dt":0}],"list":[{"dt":4,"main":{"temp":1,"temp":2}}]}',
    ]
    uploads = make_df(
        spark, "history_uploads", [make_upload(1, "A", body) for body in bodies]
    )
    actual = flatten_uploads(uploads, []).selectExpr("unix_seconds(event_ts)", "temp")
    assert_rows_equal(actual, [(1, None), (2, None), (3, None), (4, 2.0)])
    assert discover_fields(uploads).filter("path = 'dt'").first().record_count == 4


def test_json_like_strings_are_not_parsed(spark):
    texts = ["{a}", "  [b]", 'say "{c}"', "\\", " d"]
    records = [record(DAY, weather=[{"main": text}]) for text in texts]
    records += [
        record(DAY, weather='[{"main": "quoted"}]'),
        record(DAY, weather=['{"main": "quoted"}']),
    ]
    bodies = [records, '["\\u007b}", " {}", "{}"]', {"list": "[{}, {}]"}]
    uploads = make_df(
        spark, "history_uploads", [make_upload(1, "A", body) for body in bodies]
    )
    actual = flatten_uploads(uploads, []).select("weather_main")
    assert_rows_equal(actual, [(text,) for text in [*texts, None, None, None]])


def test_flattens_all_records_of_document_over_128_mib(spark):
    padded_record = "concat('{\"dt\":7,\"pad\":\"', repeat('x', 100000 + id), '\"},')"
    uploads = spark.range(1).selectExpr(
        f"concat('[', repeat({padded_record}, 1400), '{{}}]') AS body"
    )
    assert (
        flatten_uploads(uploads, [], ["dt"]).selectExpr("count(event_ts)").first()[0]
        == 1400
    )


def test_rebuild_overwrites_silver_with_bronze_data(spark, lake, cities):
    adopt_silver(
        make_df(spark, "observations", [make_observation("B", "2020-01-01")]),
        lake.silver,
    )
    with pytest.raises(FileNotFoundError, match="neither feed"):
        rebuild_silver(spark, lake.bronze, lake.silver, cities)
    upload_records = [record(f"{DAY}T0{hour}:00", 1.0) for hour in (5, 6)]
    land_uploads(
        make_df(spark, "history_uploads", [make_upload(1, "A", upload_records)]),
        lake.bronze,
    )
    api_readings = [
        make_api_reading(1, "A", f"{DAY}T06:00", 2.0),
        make_api_reading(2, "Nowhere", DAY),
    ]
    land_api_readings(make_df(spark, "api_readings", api_readings), lake.bronze)
    for _ in range(2):
        reports = rebuild_silver(spark, lake.bronze, lake.silver, cities)
        assert [(report.rows_rejected, report.rows_kept) for report in reports] == [
            (0, 2),
            (1, 1),
        ]
        assert_rows_equal(stored(spark, lake), [("A", 22, 5, 1.0), ("A", 22, 6, 2.0)])


def test_larger_tables_use_finer_partitioning():
    layouts = [SilverLayout.for_rows(row_count) for row_count in (0, 10**9, 10**12)]
    assert layouts == [SilverLayout(), SilverLayout(True, 1), SilverLayout(True, 19)]
