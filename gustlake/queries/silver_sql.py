"""DuckDB queries that reproduce the results of :mod:`gustlake.queries.silver`."""

from gustlake.queries.bronze_sql import (
    API_DELIVERIES,
    IS_ACCEPTED,
    STORED_READINGS,
    UPLOAD_DELIVERIES,
    finite_or_null,
)
from gustlake.schemas import MEASUREMENT_COLUMNS, SILVER, SILVER_KEY

_MAIN_COLUMNS = (
    "city, event_ts, temp, pressure, wind_speed, clouds_pct, weather_main, src_system"
)
SILVER_COLUMNS = ", ".join(name for name in SILVER if name != "etl_run_ts")


def _percent_bin(column: str) -> str:
    return f"""CASE WHEN {column} >= 80 THEN '80+' WHEN {column} >= 60 THEN '60-80'
        WHEN {column} >= 40 THEN '40-60' WHEN {column} >= 20 THEN '20-40'
        WHEN {column} < 20 THEN '<20' END"""


def enrich(readings_sql: str) -> str:
    """Build a query that adds all derived silver columns to the readings."""
    return f"""
SELECT *, event_ts::DATE AS event_date, hour(event_ts)::INTEGER AS hour,
    year(event_ts)::INTEGER AS event_year, month(event_ts)::INTEGER AS event_month,
    day(event_ts)::INTEGER AS event_day, event_ts + to_seconds(timezone_off) AS local_ts,
    hour(local_ts)::INTEGER AS local_hour, (local_hour BETWEEN 7 AND 19)::INTEGER AS is_daylight,
    coalesce(rain_1h, 0) + coalesce(snow_1h, 0) AS precip_1h, uv_index AS solar_uv_proxy,
    if(is_daylight = 1 AND uv_index IS NULL, 1 - clouds_pct / 100, 0) AS solar_cloud_proxy,
    coalesce(uv_index, solar_cloud_proxy) AS solar_potential_raw,
    0.0289644e0 * (100e0 * pressure) / nullif(8.314462618e0 * (temp + 273.15e0)
        * (1 - 1e-7 * (100e0 * pressure) / nullif(temp + 273.15e0, 0)), 0) AS air_density,
    if(wind_speed > 0, 0.5e0 * air_density * pow(wind_speed, 3) * 0.4e0 * 0.9e0, 0)
        AS wind_power_wm2,
    {_percent_bin("clouds_pct")} AS cloud_bin, {_percent_bin("humidity")} AS humidity_bin,
    CASE WHEN wind_speed >= 10 THEN '10.0+' WHEN wind_speed >= 7.5 THEN '7.5-10.0'
        WHEN wind_speed >= 5 THEN '5.0-7.5' WHEN wind_speed >= 2.5 THEN '2.5-5.0'
        WHEN wind_speed < 2.5 THEN '<2.5' END AS wind_bin
FROM ({readings_sql})
"""


def upsert(target_sql: str, source_sql: str) -> str:
    """Build a query for the result of upserting source rows into the target on (city, event_ts)."""
    return f"""
SELECT * EXCLUDE (is_incoming), CASE WHEN NOT is_incoming THEN 'kept'
    WHEN count(*) OVER reading = 2 THEN 'updated' ELSE 'inserted' END AS outcome
FROM (SELECT *, false AS is_incoming FROM ({target_sql})
    UNION ALL BY NAME SELECT *, true AS is_incoming FROM ({source_sql}))
WINDOW reading AS (PARTITION BY city, event_ts)
QUALIFY is_incoming = max(is_incoming) OVER reading
"""


def latest_api_readings(condition: str = "true") -> str:
    """Build a query for the latest version of each accepted API reading matching ``condition``."""
    return f"""
SELECT * FROM ({API_DELIVERIES}) WHERE {IS_ACCEPTED} AND {condition}
QUALIFY row_number() OVER (PARTITION BY city, event_ts
    ORDER BY extracted_at DESC, record_id DESC) = 1
"""


LATEST_UPLOAD_READINGS = f"""
SELECT * FROM ({UPLOAD_DELIVERIES}) WHERE {IS_ACCEPTED}
QUALIFY row_number() OVER (PARTITION BY city, event_ts
    ORDER BY ingest_date DESC, file_id DESC, position DESC) = 1
"""

SILVER_ROWS = enrich(STORED_READINGS)

SILVER_HISTORY_LOAD = f"SELECT {SILVER_COLUMNS} FROM ({enrich(LATEST_UPLOAD_READINGS)})"

SILVER_HISTORY_RELOAD = f"""
WITH incoming AS ({LATEST_UPLOAD_READINGS})
SELECT {_MAIN_COLUMNS} FROM incoming
UNION ALL
SELECT {_MAIN_COLUMNS} FROM ({STORED_READINGS}) s
ANTI JOIN incoming i ON s.city = i.city AND s.event_ts::DATE = i.event_ts::DATE
"""

SILVER_HISTORY_MERGE = f"""
SELECT {_MAIN_COLUMNS}, outcome FROM ({upsert(STORED_READINGS, LATEST_UPLOAD_READINGS)})
"""

SILVER_DAY_LOAD = f"""
SELECT {SILVER_COLUMNS} FROM ({enrich(upsert(STORED_READINGS, latest_api_readings()))})
"""

LOCAL_TIME_DAYLIGHT = f"""
SELECT city, event_ts, event_date, hour, event_year, event_month, event_day, local_ts, local_hour,
    is_daylight
FROM ({SILVER_ROWS})
"""

ENERGY_MEASURES = f"""
SELECT city, event_ts, precip_1h, solar_uv_proxy, solar_cloud_proxy, solar_potential_raw,
    air_density, wind_power_wm2
FROM ({SILVER_ROWS})
"""

WEATHER_BINS = (
    f"SELECT city, event_ts, cloud_bin, wind_bin, humidity_bin FROM ({SILVER_ROWS})"
)

IS_SELECTED_CITY_YEAR = (
    "(event_year IN (2024, 2025) AND city IN ('Zelvarra', 'Orquivel'))"
)

SILVER_SELECTION = f"""
WITH silver AS ({SILVER_ROWS})
SELECT selection, city, event_year, event_month, count(*) AS row_count,
    min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM (SELECT 'all' AS selection, * FROM silver
    UNION ALL SELECT 'pair', * FROM silver WHERE {IS_SELECTED_CITY_YEAR}
    UNION ALL SELECT 'season', * FROM silver
    WHERE event_year IN (2024, 2025) AND event_month IN (8, 9, 10))
GROUP BY ALL
"""

MONTH_COVERAGE = f"""
SELECT city AS city_name, event_year AS year, event_month AS month,
    count(DISTINCT event_date) AS obs_days, count(DISTINCT (event_date, hour)) AS obs_hours,
    max(day(last_day(event_date)))::INTEGER AS days_in_month,
    obs_days / days_in_month AS day_coverage, obs_hours / (24 * days_in_month) AS hour_coverage
FROM ({SILVER_ROWS}) GROUP BY 1, 2, 3
"""

OBSERVATION_GAPS = f"""
SELECT city, lag(covered) OVER (PARTITION BY city ORDER BY covered) + INTERVAL 1 HOUR AS gap_start,
    covered AS gap_end, date_diff('hour', gap_start, gap_end) AS missing_hours
FROM (SELECT DISTINCT city, date_trunc('hour', event_ts) AS covered FROM ({STORED_READINGS}))
QUALIFY missing_hours > 0
"""

HOURLY_GRID = f"""
WITH used AS (
    SELECT city, event_ts, temp, lead(event_ts) OVER line AS next_ts,
        lead(temp) OVER line AS next_temp
    FROM ({STORED_READINGS}) WHERE temp IS NOT NULL
    WINDOW line AS (PARTITION BY city ORDER BY event_ts))
SELECT city, event_ts AS hour_ts, temp, false AS interpolated
FROM used WHERE event_ts = date_trunc('hour', event_ts)
UNION ALL
SELECT city, hour_ts, temp + (next_temp - temp) * (epoch_us(hour_ts) - epoch_us(event_ts))
    / (epoch_us(next_ts) - epoch_us(event_ts)), true
FROM (SELECT *, date_trunc('hour', event_ts) + to_hours(unnest(range(1, 7))) AS hour_ts FROM used)
WHERE hour_ts < next_ts AND next_ts <= event_ts + INTERVAL 6 HOUR
"""

STUCK_SENSOR_RUNS = f"""
WITH steady AS (
    SELECT city, column_name, date_trunc('hour', event_ts) AS hour_ts,
        if(min(value) = max(value), min(value), NULL) AS stuck_value
    FROM (SELECT city, event_ts, unnest(['temp', 'wind_speed', 'humidity']) AS column_name,
            unnest([temp, wind_speed, humidity]) AS value
        FROM ({STORED_READINGS}))
    GROUP BY ALL),
marked AS (
    SELECT *, stuck_value IS DISTINCT FROM lag(stuck_value) OVER series
        OR hour_ts > lag(hour_ts) OVER series + INTERVAL 3 HOUR AS opens
    FROM steady WINDOW series AS (PARTITION BY city, column_name ORDER BY hour_ts))
SELECT city, column_name, min(hour_ts) AS first_hour, max(hour_ts) AS last_hour,
    date_diff('hour', min(hour_ts), max(hour_ts)) + 1 AS hour_count, stuck_value
FROM (SELECT *, count(*) FILTER (opens)
    OVER (PARTITION BY city, column_name ORDER BY hour_ts) AS run FROM marked)
WHERE stuck_value IS NOT NULL
GROUP BY city, column_name, stuck_value, run
HAVING hour_count >= if(column_name = 'humidity', 24, 12)
"""


def _column_profile(name: str) -> str:
    valid_expr = finite_or_null(name) if SILVER[name] == "double" else name
    numeric_expr = valid_expr if SILVER[name] in ("int", "double") else "NULL"
    return f"""
SELECT '{name}' AS column_name, '{SILVER[name]}' AS data_type, count(*) AS row_count,
    count(*) - count({name}) AS null_count, count({name}) - count({valid_expr}) AS non_finite_count,
    count(DISTINCT {valid_expr}) AS distinct_count, min({numeric_expr}::DOUBLE) AS min_value,
    max({numeric_expr}::DOUBLE) AS max_value
FROM observations
"""


OBSERVATION_PROFILE = "UNION ALL".join(
    map(_column_profile, (*SILVER_KEY, *MEASUREMENT_COLUMNS, "etl_run_ts"))
)


def _out_of_range_values(name: str, min_value: int, max_value: int) -> str:
    return f"""
SELECT city, make_timestamp(epoch_us(event_ts)) AS event_ts, '{name}' AS column_name,
    CASE WHEN NOT isfinite({name}::DOUBLE) THEN 'not_finite' WHEN {name} < {min_value} THEN 'too_low'
        WHEN {name} > {max_value} THEN 'too_high' END AS problem,
    {finite_or_null(f"{name}::DOUBLE")} AS bad_value, src_system
FROM observations WHERE problem IS NOT NULL
"""


IMPLAUSIBLE_READINGS = f"""
{_out_of_range_values("temp", -90, 60)} UNION ALL {_out_of_range_values("humidity", 0, 100)}
UNION ALL {_out_of_range_values("pressure", 800, 1100)} UNION ALL {_out_of_range_values("wind_speed", 0, 115)}
UNION ALL {_out_of_range_values("wind_deg", 0, 360)} UNION ALL {_out_of_range_values("clouds_pct", 0, 100)}
"""
