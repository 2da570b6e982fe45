"""DuckDB SQL equivalents of the queries in :mod:`gustlake.queries.bronze`.

All ``*_sql`` modules use naive UTC timestamps, so results do not depend on the connection's
time zone.
"""

_DOUBLE_COLUMNS = (
    "lat",
    "lon",
    "temp",
    "feels_like",
    "wind_speed",
    "rain_1h",
    "snow_1h",
    "uv_index",
)


def finite_or_null(value: str) -> str:
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def _event_ts(seconds: str) -> str:
    return f"make_timestamp(1000000 * if({seconds} BETWEEN 0 AND 253402300799, {seconds}, NULL))"


def _json_number(path: str) -> str:
    return finite_or_null(
        f"TRY_CAST(json_extract_string(record, '$.{path}') AS DOUBLE)"
    )


def _json_integer(path: str, data_type: str = "INTEGER") -> str:
    return f"TRY_CAST(trunc({_json_number(path)}) AS {data_type})"


STORED_READINGS = f"""
SELECT * REPLACE ({to_utc("event_ts")} AS event_ts, {to_utc("etl_run_ts")} AS etl_run_ts,
    {", ".join(f"{finite_or_null(name)} AS {name}" for name in _DOUBLE_COLUMNS)})
FROM observations
"""

API_DELIVERIES = f"""
SELECT record_id, city, sync_date, {to_utc("extracted_at")} AS extracted_at,
    {_event_ts("dt")} AS event_ts, coalesce(timezone, 0) AS timezone_off,
    {finite_or_null("coord.lat")} AS lat, {finite_or_null("coord.lon")} AS lon,
    {finite_or_null("a.main.temp")} AS temp, {finite_or_null("a.main.feels_like")} AS feels_like,
    TRY_CAST(a.main.humidity AS INTEGER) AS humidity,
    TRY_CAST(a.main.pressure AS INTEGER) AS pressure,
    {finite_or_null("wind.speed")} AS wind_speed, TRY_CAST(wind.deg AS INTEGER) AS wind_deg,
    TRY_CAST(clouds."all" AS INTEGER) AS clouds_pct,
    coalesce({finite_or_null("rain._1h")}, 0) AS rain_1h, coalesce({finite_or_null("snow._1h")}, 0) AS snow_1h,
    weather[1].main AS weather_main, weather[1].description AS weather_desc,
    {finite_or_null("uv_index")} AS uv_index, 'airbyte' AS src_system
FROM api_readings a
"""

API_RECORDS = f"SELECT * EXCLUDE (sync_date, extracted_at) FROM ({API_DELIVERIES})"

UPLOADED_OBJECTS = """
WITH documents AS (SELECT *, if(json_valid(body), body, 'null')::JSON AS doc FROM history_uploads),
listed AS (
    SELECT *, CASE
        WHEN json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]')
        WHEN len(json_keys(doc)) = 1 AND json_type(json_extract(doc, '$.*')[1]) = 'ARRAY'
            THEN json_extract(doc, '$.*[*]')
        ELSE [doc] END AS candidates
    FROM documents),
kept AS (SELECT *, [c FOR c IN candidates IF json_type(c) = 'OBJECT'] AS records FROM listed)
SELECT file_id, generate_subscripts(records, 1)::INTEGER AS position, city, ingest_date,
    unnest(records) AS record
FROM kept
"""

UPLOAD_DELIVERIES = f"""
SELECT file_id, position, city, ingest_date, {_event_ts(_json_integer("dt", "BIGINT"))} AS event_ts,
    coalesce({_json_integer("timezone")}, 0) AS timezone_off,
    if(json_type(record, 'coord') = 'OBJECT', {_json_number("coord.lat")}, {_json_number("lat")}) AS lat,
    if(json_type(record, 'coord') = 'OBJECT', {_json_number("coord.lon")}, {_json_number("lon")}) AS lon,
    {_json_number("main.temp")} AS temp, {_json_number("main.feels_like")} AS feels_like,
    {_json_integer("main.humidity")} AS humidity, {_json_integer("main.pressure")} AS pressure,
    {_json_number("wind.speed")} AS wind_speed, {_json_integer("wind.deg")} AS wind_deg,
    {_json_integer("clouds.all")} AS clouds_pct,
    coalesce({_json_number("rain.1h")}, {_json_number("rain._1h")}, 0) AS rain_1h,
    coalesce({_json_number("snow.1h")}, {_json_number("snow._1h")}, 0) AS snow_1h,
    record ->> '$.weather[0].main' AS weather_main,
    record ->> '$.weather[0].description' AS weather_desc,
    {_json_number("uv_index")} AS uv_index, 'manual' AS src_system
FROM ({UPLOADED_OBJECTS})
"""

HISTORY_RECORDS = f"SELECT * EXCLUDE (ingest_date) FROM ({UPLOAD_DELIVERIES})"

IS_ACCEPTED = "(event_ts IS NOT NULL AND city IN (SELECT city FROM cities))"

LOAD_QUALITY_COUNTS = f"""
WITH delivered AS (
    SELECT src_system, city, sync_date AS load_date, event_ts, true AS is_row
    FROM ({API_DELIVERIES})
    UNION ALL SELECT src_system, city, ingest_date, event_ts, true FROM ({UPLOAD_DELIVERIES})
    UNION ALL SELECT 'manual', city, ingest_date, NULL, false FROM history_uploads),
counted AS (
    SELECT src_system, city, load_date, count(*) FILTER (is_row) AS rows_read,
        count(*) FILTER (is_row AND NOT is_accepted) AS rows_rejected,
        count(DISTINCT event_ts) FILTER (is_accepted) AS rows_kept
    FROM (SELECT *, {IS_ACCEPTED} AS is_accepted FROM delivered) GROUP BY ALL)
SELECT * EXCLUDE (rows_kept), rows_read - rows_rejected - rows_kept AS rows_repeated, rows_kept
FROM counted
"""

BRONZE_FOLDER_SCAN = f"""
SELECT city, year(sync_date)::INTEGER AS year, month(sync_date)::INTEGER AS month,
    day(sync_date)::INTEGER AS day, api_stream, count(*) AS row_count,
    count(*) FILTER (event_ts IS NULL) AS rows_undated,
    count(*) FILTER (event_ts::DATE <> sync_date) AS rows_other_day
FROM ({API_DELIVERIES}) LEFT JOIN cities USING (city) GROUP BY ALL
"""

UPLOAD_SCHEMA_DISCOVERY = f"""
WITH RECURSIVE nodes AS (
    SELECT file_id, position, ingest_date, NULL::VARCHAR AS path, record AS node
    FROM ({UPLOADED_OBJECTS})
    UNION ALL
    SELECT file_id, position, ingest_date,
        if(name IS NULL, path || '[]', concat_ws('.', path, name)), child
    FROM (
        SELECT *, unnest(json_keys(node)) AS name,
            unnest(json_extract(node, '$.*') || json_extract(node, '$[*]')) AS child
        FROM nodes))
SELECT path,
    CASE coalesce(json_type(node), 'NULL') WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        ELSE 'number' END AS kind,
    count(DISTINCT (file_id, position)) AS record_count, count(DISTINCT file_id) AS file_count,
    min(ingest_date) AS first_ingest_date
FROM nodes WHERE path IS NOT NULL GROUP BY ALL
"""

API_REVISIONS = f"""
SELECT city, event_ts, record_id, extracted_at, count(*) OVER reading AS delivery_count,
    count(DISTINCT record_id) OVER reading AS version_count,
    first_value(temp) OVER (reading ORDER BY extracted_at, record_id) AS first_temp, temp
FROM ({API_DELIVERIES}) WHERE event_ts IS NOT NULL
WINDOW reading AS (PARTITION BY city, event_ts)
QUALIFY row_number() OVER (reading ORDER BY extracted_at DESC, record_id DESC) = 1
"""

API_SYNC_COVERAGE = f"""
SELECT city, count(DISTINCT sync_date) FILTER (event_ts IS NOT NULL) AS days_synced,
    count(DISTINCT sync_date) - days_synced AS days_failed,
    (SELECT coalesce(max(sync_date) - min(sync_date) + 1, 0) FROM api_readings)
        - count(DISTINCT sync_date) AS days_missing,
    max(sync_date) FILTER (event_ts IS NOT NULL) AS last_good_date
FROM cities LEFT JOIN ({API_DELIVERIES}) USING (city) GROUP BY city
"""

SOURCE_AGREEMENT = f"""
WITH matches AS (
    SELECT r.city, r.temp - o.temp AS difference
    FROM ({API_REVISIONS}) r LEFT JOIN (
        SELECT * FROM ({STORED_READINGS}) WHERE src_system = 'manual' AND temp IS NOT NULL) o
    ON r.city = o.city AND abs(epoch_us(r.event_ts) - epoch_us(o.event_ts)) <= 1800000000
    WHERE r.temp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r.city, r.event_ts
        ORDER BY abs(epoch_us(r.event_ts) - epoch_us(o.event_ts)), o.event_ts) = 1)
SELECT city, count(*) AS reading_count, count(difference) AS matched_count,
    avg(difference) AS temp_bias, avg(abs(difference)) AS temp_abs_diff
FROM matches GROUP BY city
"""
