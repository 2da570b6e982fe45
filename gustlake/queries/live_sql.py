"""DuckDB batch queries that reproduce the exact results of :mod:`gustlake.queries.live`."""

from gustlake.queries.bronze_sql import STORED_READINGS, finite_or_null, to_utc
from gustlake.queries.gold_sql import PERCENTILE_BOUNDS, normalise_measure
from gustlake.queries.silver_sql import (
    SILVER_COLUMNS,
    latest_api_readings,
    enrich,
    upsert,
)

_READING_COLUMNS = "city, event_ts, message_id, temp_c, humidity, pressure, wind_speed"
_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-][01]\d:[0-5]\d)"
)


def _json_number(field: str) -> str:
    is_number = f"json_type(doc, '{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    value = finite_or_null(f"TRY_CAST(doc ->> '{field}' AS DOUBLE)")
    return f"if({is_number}, {value}, NULL) AS {field}"


PARSED_MESSAGES = f"""
SELECT message_id, {to_utc("received_at")} AS received_at, payload,
    json_type(doc) = 'OBJECT' AS is_object, doc ->> '$.source' AS source, doc ->> '$.city' AS city,
    {_json_number("lat")}, {_json_number("lon")},
    if(json_type(doc, 'ts') LIKE '%BIGINT', TRY_CAST(doc ->> 'ts' AS BIGINT), NULL) AS ts,
    doc ->> '$.datetime_utc' AS datetime_utc, {_json_number("temp_c")}, {_json_number("humidity")},
    {_json_number("pressure")}, {_json_number("wind_speed")},
    if(regexp_full_match(datetime_utc, '{_ISO_TIMESTAMP_PATTERN}'),
        {to_utc("TRY_CAST(datetime_utc AS TIMESTAMPTZ)")}, NULL) AS event_ts,
    strftime(event_ts, '%Y') AS year, strftime(event_ts, '%m') AS month,
    strftime(event_ts, '%d') AS day
FROM (SELECT *, if(json_valid(payload), payload, 'null')::JSON AS doc FROM weather_messages)
"""

USABLE_MESSAGES = (
    f"SELECT * FROM ({PARSED_MESSAGES}) WHERE event_ts IS NOT NULL AND city <> ''"
)

STREAM_ARCHIVE = f"""
SELECT * EXCLUDE (received_at, payload, is_object, event_ts) FROM ({PARSED_MESSAGES})
"""

STREAM_ARCHIVE_RESTART = f"""
SELECT message_id, city, datetime_utc, year, month, day,
    if(received_at < '2025-10-26', 1, 2) AS run_number
FROM ({PARSED_MESSAGES}) WHERE received_at >= '2025-10-19'
"""

STREAM_DEAD_LETTERS = f"""
SELECT message_id, received_at,
    CASE WHEN NOT is_object THEN 'not_an_object' WHEN city IS NULL OR city = '' THEN 'no_city'
        WHEN event_ts IS NULL THEN 'no_time' END AS reason,
    payload
FROM ({PARSED_MESSAGES}) WHERE reason IS NOT NULL
"""

ARCHIVE_DAYS_WITHOUT_FILES = f"""
SELECT coalesce(strftime(event_ts, '%Y-%m-%d'), 'none') AS archive_day, count(*) AS message_count,
    min(message_id) AS min_message_id, max(message_id) AS max_message_id
FROM ({PARSED_MESSAGES}) GROUP BY ALL
"""

DEDUPLICATED_MESSAGES = f"""
SELECT *, count(*) OVER reading AS message_count FROM ({USABLE_MESSAGES})
WINDOW reading AS (PARTITION BY city, event_ts)
QUALIFY row_number() OVER (reading ORDER BY ts DESC NULLS LAST, message_id DESC) = 1
"""

STREAM_DISTINCT_READINGS = (
    f"SELECT {_READING_COLUMNS}, message_count FROM ({DEDUPLICATED_MESSAGES})"
)

STREAM_LATEST_CONDITIONS = f"""
SELECT {_READING_COLUMNS} FROM ({DEDUPLICATED_MESSAGES})
QUALIFY event_ts = max(event_ts) OVER (PARTITION BY city)
"""


def _messages_to_readings(messages_sql: str) -> str:
    return f"""
SELECT message_id, city, event_ts, 0 AS timezone_off, lat, lon, temp_c AS temp, humidity, pressure,
    wind_speed, NULL::INTEGER AS clouds_pct, 0e0 AS rain_1h, 0e0 AS snow_1h,
    NULL::DOUBLE AS uv_index, coalesce(source, 'openweather') AS src_system
FROM ({messages_sql})
"""


LIVE_SILVER_ROWS = f"""
SELECT * REPLACE (TRY_CAST(trunc(humidity) AS INTEGER) AS humidity,
    TRY_CAST(trunc(pressure) AS INTEGER) AS pressure)
FROM ({_messages_to_readings(DEDUPLICATED_MESSAGES)}) WHERE city IN (SELECT city FROM cities)
"""

STREAM_TO_SILVER = f"""
SELECT {SILVER_COLUMNS} FROM ({enrich(upsert(STORED_READINGS, LIVE_SILVER_ROWS))})
"""


def _hourly_metrics(messages_sql: str) -> str:
    return f"""
SELECT city, date_trunc('hour', event_ts) AS hour_start, count(*) AS message_count,
    count(DISTINCT event_ts) AS reading_count, avg(temp_c) AS avg_temp, min(temp_c) AS min_temp,
    max(temp_c) AS max_temp, max(wind_speed) AS max_wind_speed
FROM ({messages_sql}) GROUP BY ALL
"""


STREAM_HOURLY_SUMMARY = _hourly_metrics(USABLE_MESSAGES)

STREAM_LATE_CUTOFF = f"""
WITH judged AS (
    SELECT *, received_at < date_trunc('hour', event_ts) + INTERVAL 90 MINUTE
        AND event_ts <= received_at + INTERVAL 5 MINUTE AS counts
    FROM ({USABLE_MESSAGES})),
placed AS (
    SELECT *, CASE WHEN NOT counts THEN 'set_aside'
        WHEN date_trunc('hour', event_ts) + INTERVAL 105 MINUTE
            <= max(event_ts) FILTER (counts) OVER () THEN 'published'
        ELSE 'open' END AS status
    FROM judged)
SELECT 'published' AS status, * FROM ({_hourly_metrics("FROM placed WHERE status = 'published'")})
UNION ALL BY NAME
SELECT status, city, date_trunc('hour', event_ts) AS hour_start, count(*) AS message_count
FROM placed WHERE status <> 'published' GROUP BY ALL
"""

STREAM_POLL_SESSIONS = f"""
WITH polls AS (
    SELECT city, ts, ts - lag(ts) OVER (PARTITION BY city ORDER BY ts) > 600000 AS after_pause
    FROM ({USABLE_MESSAGES}) WHERE ts BETWEEN 0 AND 253402300799999)
SELECT city, epoch_ms(min(ts)) AS first_poll, epoch_ms(max(ts)) AS last_poll,
    count(*) AS message_count
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY city ORDER BY ts) AS pauses
    FROM polls)
GROUP BY city, pauses
"""

STREAM_WIND_SCORE = f"""
SELECT message_id, city, event_ts, air_density, wind_power_wm2, wind_p5 IS NOT NULL AS has_bounds,
    {normalise_measure("wind_power_wm2", "wind")} AS wind_norm
FROM ({enrich(_messages_to_readings(USABLE_MESSAGES))})
LEFT JOIN ({PERCENTILE_BOUNDS}) USING (city, event_month)
"""

STREAM_API_DAILY_WEATHER = f"""
SELECT city, event_date, count(*) AS reading_count, min(temp) AS min_temp, max(temp) AS max_temp,
    sum(precip_1h) AS precip_1d_sum, avg(wind_power_wm2) AS wind_power_wm2_mean
FROM ({enrich(latest_api_readings())}) GROUP BY ALL
"""
