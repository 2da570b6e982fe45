"""DuckDB queries that reproduce the results of :mod:`gustlake.queries.upkeep`."""

from gustlake.queries import gold_sql
from gustlake.queries.bronze_sql import API_DELIVERIES, STORED_READINGS
from gustlake.queries.live_sql import PARSED_MESSAGES
from gustlake.queries.silver_sql import (
    IMPLAUSIBLE_READINGS,
    LATEST_UPLOAD_READINGS,
    latest_api_readings,
    enrich,
    upsert,
)
from gustlake.schemas import MEASUREMENT_COLUMNS

# Table name -> (source query, partition columns within each city, measure to sum).
_EXPORTED_TABLES = {
    "fact_weather_hourly": (gold_sql.HOURLY_ROWS, "event_date", "rps_hour"),
    "fact_weather_daily": (
        gold_sql.FACT_WEATHER_DAILY,
        "event_year, event_month",
        "rps_day",
    ),
    "solar_hour_by_month": (
        gold_sql.SOLAR_HOUR_BY_MONTH,
        "year, month",
        "solar_idx_mean",
    ),
    "wind_hour_by_month": (gold_sql.WIND_HOUR_BY_MONTH, "year, month", "wind_idx_mean"),
    "score_by_condition": (gold_sql.SCORE_BY_CONDITION, "year, month", "rps_mean"),
    "day_vs_last_year": (gold_sql.DAY_VS_LAST_YEAR, "date", "rps_today"),
    "best_days": (gold_sql.BEST_DAYS, "year, month", "rps_day"),
    "worst_days": (gold_sql.WORST_DAYS, "year, month", "rps_day"),
    "hottest_days": (gold_sql.HOTTEST_DAYS, "year, month", "max_temp"),
    "coldest_days": (gold_sql.COLDEST_DAYS, "year, month", "min_temp"),
}

GOLD_CITY_EXPORT = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, city_name, count(DISTINCT ({partition_columns})) AS folder_count,
        count(*) AS row_count, sum({measure}) AS measure_sum FROM ({source_sql}) GROUP BY city_name"""
    for name, (source_sql, partition_columns, measure) in _EXPORTED_TABLES.items()
)

_CLEANED_READINGS = f"""
SELECT * REPLACE (
    if(temp BETWEEN -90 AND 60, temp, NULL) AS temp,
    if(humidity BETWEEN 0 AND 100, humidity, NULL) AS humidity,
    if(pressure BETWEEN 800 AND 1100, pressure, NULL) AS pressure,
    if(wind_speed BETWEEN 0 AND 115, wind_speed, NULL) AS wind_speed,
    if(wind_deg BETWEEN 0 AND 360, wind_deg, NULL) AS wind_deg,
    if(clouds_pct BETWEEN 0 AND 100, clouds_pct, NULL) AS clouds_pct)
FROM ({STORED_READINGS})
"""

SILVER_CLEANUP = f"""
SELECT city_name, event_date, {gold_sql.DAILY_MEASURES}, coalesce(removed, 0) AS values_removed
FROM ({gold_sql.daily_facts(enrich(_CLEANED_READINGS))}) LEFT JOIN (
    SELECT city AS city_name, event_ts::DATE AS event_date, count(*) AS removed
    FROM ({IMPLAUSIBLE_READINGS}) WHERE problem <> 'not_finite' GROUP BY ALL
) USING (city_name, event_date)
"""

_COLUMNS_MATCH = " AND ".join(
    f"e.{name} IS NOT DISTINCT FROM s.{name}"
    for name in MEASUREMENT_COLUMNS
    if name != "src_system"
)

BRONZE_SILVER_AUDIT = f"""
SELECT coalesce(e.city, s.city) AS city, coalesce(e.event_ts, s.event_ts)::DATE AS event_date,
    count(*) FILTER (e.city = s.city AND {_COLUMNS_MATCH}) AS rows_equal,
    count(*) FILTER (e.city = s.city AND NOT ({_COLUMNS_MATCH})) AS rows_different,
    count(*) FILTER (s.city IS NULL) AS rows_missing,
    count(*) FILTER (e.city IS NULL) AS rows_unsourced
FROM ({upsert(LATEST_UPLOAD_READINGS, latest_api_readings())}) e
FULL JOIN ({STORED_READINGS}) s ON e.city = s.city AND e.event_ts = s.event_ts
GROUP BY ALL
"""

UNKNOWN_CITY_MATCHING = f"""
WITH strays AS (
    SELECT *, coalesce(abs(lat) <= 90 AND abs(lon) <= 180, false) AS is_placed
    FROM (
        SELECT 'api' AS feed, record_id AS reading_id, event_ts, city, lat, lon
        FROM ({API_DELIVERIES})
        UNION SELECT 'live', message_id, event_ts, city, lat, lon FROM ({PARSED_MESSAGES}))
    ANTI JOIN cities USING (city) WHERE event_ts IS NOT NULL),
near AS (
    SELECT feed, reading_id, c.city AS matched_city, round(2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(c.lat - s.lat) / 2), 2)
        + cos(radians(s.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - s.lon) / 2), 2)))), 6)
        AS distance_km
    FROM (FROM strays WHERE is_placed) s, (FROM cities WHERE abs(lat) <= 90 AND abs(lon) <= 180) c
    WHERE distance_km <= 25
    QUALIFY row_number() OVER (PARTITION BY feed, reading_id ORDER BY distance_km, c.city) = 1)
SELECT feed, reading_id, event_ts, city AS sent_city,
    if(is_placed, if(matched_city IS NULL, 'too_far', 'matched'), 'no_position') AS outcome,
    matched_city, distance_km
FROM strays LEFT JOIN near USING (feed, reading_id)
"""
