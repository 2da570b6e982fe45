"""Builders for small input tables. All locations and readings are synthetic test data."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gustlake.operators.enrich import enrich

TIMESTAMP = pa.timestamp("us", "UTC")
TEXT = pa.string()
REAL = pa.float64()
WHOLE = pa.int32()
LONG = pa.int64()
DATE = pa.date32()

SCHEMAS = {
    "cities": dict(city=TEXT, lat=REAL, lon=REAL, api_stream=TEXT, upload_prefix=TEXT),
    "api_readings": dict(
        record_id=LONG,
        city=TEXT,
        sync_date=DATE,
        extracted_at=TIMESTAMP,
        dt=LONG,
        timezone=WHOLE,
        coord=pa.struct(dict(lat=REAL, lon=REAL)),
        main=pa.struct(dict(temp=REAL, feels_like=REAL, humidity=LONG, pressure=LONG)),
        wind=pa.struct(dict(speed=REAL, deg=LONG)),
        clouds=pa.struct(dict(all=LONG)),
        weather=pa.list_(pa.struct(dict(main=TEXT, description=TEXT))),
        rain=pa.struct(dict(_1h=REAL, _3h=REAL)),
        snow=pa.struct(dict(_1h=REAL)),
        uv_index=REAL,
    ),
    "history_uploads": dict(
        file_id=LONG, city=TEXT, ingest_date=DATE, file_name=TEXT, body=TEXT
    ),
    "weather_messages": dict(message_id=LONG, received_at=TIMESTAMP, payload=TEXT),
    "observations": dict(
        city=TEXT,
        event_ts=TIMESTAMP,
        timezone_off=WHOLE,
        lat=REAL,
        lon=REAL,
        temp=REAL,
        feels_like=REAL,
        humidity=WHOLE,
        pressure=WHOLE,
        wind_speed=REAL,
        wind_deg=WHOLE,
        clouds_pct=WHOLE,
        rain_1h=REAL,
        snow_1h=REAL,
        weather_main=TEXT,
        weather_desc=TEXT,
        uv_index=REAL,
        src_system=TEXT,
        etl_run_ts=TIMESTAMP,
    ),
}


def at(timestamp: str | dt.datetime) -> dt.datetime:
    return (
        dt.datetime.fromisoformat(timestamp).replace(tzinfo=dt.UTC)
        if isinstance(timestamp, str)
        else timestamp
    )


def to_epoch_seconds(timestamp: str | dt.datetime) -> int:
    return int(at(timestamp).timestamp())


def city(name: str, **changes) -> dict:
    source_dirs = dict(
        api_stream=f"Current{name}", upload_prefix=f"city_{name.lower()}"
    )
    return dict(city=name, lat=1.0, lon=2.0, **source_dirs) | changes


def make_observation(name: str, event_time: str | dt.datetime, **changes) -> dict:
    metadata = dict(
        city=name, event_ts=at(event_time), timezone_off=0, lat=1.0, lon=2.0
    )
    measurements = dict(
        temp=15.0,
        feels_like=14.0,
        humidity=50,
        pressure=1013,
        wind_speed=4.0,
        wind_deg=90,
    )
    conditions = dict(
        clouds_pct=30,
        rain_1h=0.0,
        snow_1h=0.0,
        weather_main="Clouds",
        weather_desc="thin",
    )
    return (
        metadata
        | measurements
        | conditions
        | dict(src_system="manual", etl_run_ts=at("2025-10-01"))
        | changes
    )


def record(event_time: str | dt.datetime, temp: object = 20.0, **changes) -> dict:
    """Build a reading in the provider's nested schema."""
    return {
        "dt": to_epoch_seconds(event_time),
        "timezone": 3600,
        "coord": {"lat": 1.5, "lon": 2.5},
        "main": {"temp": temp, "feels_like": 19.0, "humidity": 60, "pressure": 1000},
        "wind": {"speed": 5.0, "deg": 180},
        "clouds": {"all": 40},
        "weather": [{"main": "Rain", "description": "light"}],
    } | changes


def make_api_reading(
    record_id: int, name: str, event_time: str, temp: float = 20.0, **changes
) -> dict:
    extracted_at = at(event_time)
    metadata = dict(
        record_id=record_id,
        city=name,
        sync_date=extracted_at.date(),
        extracted_at=extracted_at,
    )
    return metadata | record(event_time, temp) | changes


def make_upload(
    file_id: int, name: str, content: object, ingest_date: str = "2025-10-22"
) -> dict:
    body = content if isinstance(content, str) else json.dumps(content, indent=1)
    parsed_date = at(ingest_date).date()
    return dict(
        file_id=file_id,
        city=name,
        ingest_date=parsed_date,
        file_name="hours.json",
        body=body,
    )


def payload(name: str | None, event_time: str | dt.datetime, **changes) -> str:
    metadata = dict(
        source="poller",
        city=name,
        lat=1.0,
        lon=2.0,
        ts=to_epoch_seconds(event_time) * 1000,
    )
    measurements = dict(temp_c=10.0, humidity=55, pressure=1005, wind_speed=3.0)
    datetime_utc = at(event_time).strftime("%Y-%m-%dT%H:%M:%SZ")
    return json.dumps(
        metadata | measurements | {"datetime_utc": datetime_utc} | changes
    )


def make_message(
    message_id: int,
    name: str | None,
    event_time: str | dt.datetime,
    received: str | None = None,
    **changes,
) -> dict:
    payload_json = payload(name, event_time, **changes)
    return dict(
        message_id=message_id,
        received_at=at(received or event_time),
        payload=payload_json,
    )


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_silver_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return enrich(make_df(spark, "observations", rows))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
