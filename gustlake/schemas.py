"""Column names and types for every table, in storage order.

Units are degrees Celsius, hPa, m/s, mm, percent and degrees. Timestamps are UTC instants.
"""

from __future__ import annotations

Schema = dict[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


CITIES: Schema = {
    "city": "string",
    "lat": "double",
    "lon": "double",
    "api_stream": "string",
    "upload_prefix": "string",
}

UPLOADS: Schema = {
    "file_id": "bigint",
    "city": "string",
    "ingest_date": "date",
    "file_name": "string",
    "body": "string",
}

# Target schema for API files, regardless of their source fields and numeric types.
API_READINGS: Schema = {
    "record_id": "bigint",
    "city": "string",
    "extracted_at": "timestamp",
    "dt": "double",
    "timezone": "double",
    "coord": "struct<lat: double, lon: double>",
    "lat": "double",
    "lon": "double",
    "main": "struct<temp: double, feels_like: double, humidity: double, pressure: double>",
    "wind": "struct<speed: double, deg: double>",
    "clouds": "struct<all: double>",
    "weather": "array<struct<main: string, description: string>>",
    "rain": "struct<`1h`: double, _1h: double>",
    "snow": "struct<`1h`: double, _1h: double>",
    "uv_index": "double",
}

# The same record in uploaded JSON. Numeric fields are read as strings so that quoted numbers are
# accepted and booleans are rejected.
UPLOADED_RECORD: Schema = {
    "dt": "string",
    "timezone": "string",
    "coord": "struct<lat: string, lon: string>",
    "lat": "string",
    "lon": "string",
    "main": "struct<temp: string, feels_like: string, humidity: string, pressure: string>",
    "wind": "struct<speed: string, deg: string>",
    "clouds": "struct<all: string>",
    "weather": "array<struct<main: string, description: string>>",
    "rain": "struct<`1h`: string, _1h: string>",
    "snow": "struct<`1h`: string, _1h: string>",
    "uv_index": "string",
}

MESSAGE_LOG: Schema = {
    "message_id": "bigint",
    "received_at": "timestamp",
    "payload": "string",
}

# Live message fields: ts is the poll time in epoch milliseconds, and datetime_utc is the event
# time of the reading.
PAYLOAD: Schema = {
    "source": "string",
    "city": "string",
    "lat": "double",
    "lon": "double",
    "ts": "bigint",
    "datetime_utc": "string",
    "temp_c": "double",
    "humidity": "double",
    "pressure": "double",
    "wind_speed": "double",
}

SILVER: Schema = {
    "city": "string",
    "event_ts": "timestamp",
    "event_date": "date",
    "hour": "int",
    "timezone_off": "int",
    "local_ts": "timestamp",
    "local_hour": "int",
    "is_daylight": "int",
    "event_year": "int",
    "event_month": "int",
    "event_day": "int",
    "lat": "double",
    "lon": "double",
    "temp": "double",
    "feels_like": "double",
    "humidity": "int",
    "pressure": "int",
    "wind_speed": "double",
    "wind_deg": "int",
    "clouds_pct": "int",
    "rain_1h": "double",
    "snow_1h": "double",
    "precip_1h": "double",
    "weather_main": "string",
    "weather_desc": "string",
    "uv_index": "double",
    "solar_uv_proxy": "double",
    "solar_cloud_proxy": "double",
    "solar_potential_raw": "double",
    "air_density": "double",
    "wind_power_wm2": "double",
    "cloud_bin": "string",
    "wind_bin": "string",
    "humidity_bin": "string",
    "src_system": "string",
    "etl_run_ts": "timestamp",
}
SILVER_KEY = ("city", "event_ts")

# Columns that the source feeds provide per reading; other silver columns are derived from these.
MEASUREMENT_COLUMNS = (
    "timezone_off",
    "lat",
    "lon",
    "temp",
    "feels_like",
    "humidity",
    "pressure",
    "wind_speed",
    "wind_deg",
    "clouds_pct",
    "rain_1h",
    "snow_1h",
    "weather_main",
    "weather_desc",
    "uv_index",
    "src_system",
)

OBSERVATIONS: Schema = {
    name: SILVER[name] for name in (*SILVER_KEY, *MEASUREMENT_COLUMNS, "etl_run_ts")
}

YEAR_MONTH: Schema = {"year": "int", "month": "int"}
DIM_DATE: Schema = {"date_key": "int", "date": "date", **YEAR_MONTH, "day": "int"}
DIM_CITY: Schema = {
    "city_key": "bigint",
    "city_name": "string",
    "lat": "double",
    "lon": "double",
}
DIM_WEATHER_CONDITION: Schema = {
    "weather_key": "bigint",
    "weather_main": "string",
    "weather_desc": "string",
}

FACT_KEYS: Schema = {
    "city_key": "bigint",
    "event_date": "date",
    "date_key": "int",
    "event_year": "int",
    "event_month": "int",
}
HOURLY_MEASURES: Schema = {
    "local_hour": "int",
    "is_daylight": "int",
    "solar_norm": "double",
    "wind_norm": "double",
    "rps_hour": "double",
    "wind_power_wm2": "double",
    "wind_speed": "double",
    "clouds_pct": "int",
    "precip_1h": "double",
    "humidity": "int",
    "temp": "double",
    "feels_like": "double",
}
DAILY_MEASURES: Schema = {
    "hours_observed": "bigint",
    "solar_idx_day": "double",
    "wind_idx_day": "double",
    "rps_day": "double",
    "precip_1d_sum": "double",
    "hours_daylight": "bigint",
    "avg_clouds": "double",
    "avg_humidity": "double",
    "max_temp": "double",
    "min_temp": "double",
    "pct_sunny_hours": "double",
    "pct_windy_hours": "double",
}
FACT_HOURLY: Schema = {
    **FACT_KEYS,
    "weather_key": "bigint",
    "event_ts": "timestamp",
    **HOURLY_MEASURES,
}
FACT_DAILY: Schema = {**FACT_KEYS, **DAILY_MEASURES}

CITY_MONTH: Schema = {"city_name": "string", **YEAR_MONTH}
SOLAR_HOUR_BY_MONTH: Schema = {
    **CITY_MONTH,
    "local_hour": "int",
    "solar_idx_mean": "double",
    "avg_clouds": "double",
    "precip_1h_mean": "double",
    "obs_days": "bigint",
}
WIND_HOUR_BY_MONTH: Schema = {
    **CITY_MONTH,
    "local_hour": "int",
    "wind_idx_mean": "double",
    "wind_power_wm2_mean": "double",
}
SCORE_BY_CONDITION: Schema = {
    **CITY_MONTH,
    "weather_main": "string",
    "rps_mean": "double",
    "rps_baseline": "double",
    "rps_delta_pct": "double",
}
RANKED_DAYS: Schema = {
    "city_name": "string",
    "date": "date",
    **YEAR_MONTH,
    "day": "int",
    **DAILY_MEASURES,
}
DAY_VS_LAST_YEAR: Schema = {
    "city_name": "string",
    "date": "date",
    "rps_today": "double",
    "rps_last_year": "double",
    "diff_abs": "double",
    "diff_pct": "double",
}
