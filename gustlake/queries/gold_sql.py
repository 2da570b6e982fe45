"""DuckDB SQL equivalents of the queries in :mod:`gustlake.queries.gold`.

DuckDB lacks Spark's hash functions, so the statements named ``..._WITHOUT_KEYS`` omit the
surrogate keys.
"""

from gustlake.queries.bronze_sql import STORED_READINGS
from gustlake.queries.silver_sql import (
    IS_SELECTED_CITY_YEAR,
    SILVER_ROWS,
    LATEST_UPLOAD_READINGS,
    latest_api_readings,
    enrich,
    upsert,
)

_SCORE_COLUMNS = "hours_observed, solar_idx_day, wind_idx_day, rps_day"
DAILY_MEASURES = f"""{_SCORE_COLUMNS}, precip_1d_sum, hours_daylight, avg_clouds, avg_humidity, max_temp,
    min_temp, pct_sunny_hours, pct_windy_hours"""
_CITY_MONTH = "city_name, event_year AS year, event_month AS month"


def _bounds(silver_sql: str) -> str:
    return f"""
SELECT city, event_month, solar[(len(solar) + 19) // 20] AS solar_p5,
    greatest(solar[(19 * len(solar) + 19) // 20], solar_p5 + 1e-6) AS solar_p95,
    wind[(len(wind) + 19) // 20] AS wind_p5,
    greatest(wind[(19 * len(wind) + 19) // 20], wind_p5 + 1e-6) AS wind_p95
FROM (
    SELECT city, event_month,
        list_sort(list(solar_potential_raw) FILTER (solar_potential_raw IS NOT NULL)) AS solar,
        list_sort(list(wind_power_wm2) FILTER (wind_power_wm2 IS NOT NULL)) AS wind
    FROM ({silver_sql}) GROUP BY ALL)
"""


def normalise_measure(value: str, measure: str) -> str:
    low = f"coalesce({measure}_p5, 0)"
    high = f"coalesce({measure}_p95, 1)"
    return f"""CASE WHEN {value} IS NULL OR abs({high} - {low}) < 1e-9 OR {value} < {low} THEN 0
        WHEN {value} > {high} THEN 1 ELSE ({value} - {low}) / ({high} - {low}) END"""


def _hourly_facts(silver_sql: str) -> str:
    return f"""
WITH scored_rows AS ({silver_sql})
SELECT * REPLACE (coalesce(weather_main, 'Unknown') AS weather_main,
        coalesce(weather_desc, 'Unknown') AS weather_desc),
    city AS city_name, strftime(event_date, '%Y%m%d')::INTEGER AS date_key,
    if(is_daylight = 1, {normalise_measure("solar_potential_raw", "solar")}, 0) AS solar_norm,
    {normalise_measure("wind_power_wm2", "wind")} AS wind_norm,
    if(is_daylight = 1, 0.6e0 * solar_norm + 0.4e0 * wind_norm, wind_norm) AS rps_hour
FROM scored_rows JOIN ({_bounds("FROM scored_rows")}) USING (city, event_month)
"""


def daily_facts(silver_sql: str) -> str:
    return f"""
SELECT city_name, event_date, date_key, event_year, event_month, count(*) AS hours_observed,
    avg(solar_norm) FILTER (is_daylight = 1) AS solar_idx_day, avg(wind_norm) AS wind_idx_day,
    avg(rps_hour) AS rps_day, sum(precip_1h) AS precip_1d_sum,
    count(*) FILTER (is_daylight = 1) AS hours_daylight, avg(clouds_pct) AS avg_clouds,
    avg(humidity) AS avg_humidity, max(temp) AS max_temp, min(temp) AS min_temp,
    count(*) FILTER (round(solar_norm, 9) > 0.6e0) / count(*) AS pct_sunny_hours,
    count(*) FILTER (round(wind_norm, 9) > 0.6e0) / count(*) AS pct_windy_hours
FROM ({_hourly_facts(silver_sql)}) GROUP BY ALL
"""


def _year_over_year(daily_sql: str) -> str:
    return f"""
WITH days AS ({daily_sql})
SELECT t.city_name, t.event_date AS date, (t.event_date - INTERVAL 1 YEAR)::DATE AS last_year_date,
    t.rps_day AS rps_today, l.rps_day AS rps_last_year, t.rps_day - l.rps_day AS diff_abs,
    if(l.rps_day >= 1e-6, 100 * diff_abs / l.rps_day, NULL) AS diff_pct
FROM days t LEFT JOIN days l
ON t.city_name = l.city_name AND l.event_date = (t.event_date - INTERVAL 1 YEAR)::DATE
"""


def _snapshot(daily_sql: str, date: str) -> str:
    return f"SELECT * EXCLUDE (last_year_date) FROM ({_year_over_year(daily_sql)}) WHERE date = '{date}'"


PERCENTILE_BOUNDS = _bounds(SILVER_ROWS)
HOURLY_ROWS = _hourly_facts(SILVER_ROWS)
FACT_WEATHER_DAILY = daily_facts(SILVER_ROWS)

HOURLY_SCORES = f"""
SELECT city, event_ts, is_daylight, solar_norm, wind_norm, rps_hour FROM ({HOURLY_ROWS})
"""

DIM_DATE = f"""
SELECT DISTINCT strftime(event_date, '%Y%m%d')::INTEGER AS date_key, event_date AS date,
    event_year AS year, event_month AS month, event_day AS day
FROM ({SILVER_ROWS})
"""

DIM_CITY_WITHOUT_KEYS = f"""
SELECT city AS city_name,
    first(lat ORDER BY event_ts DESC) FILTER (lat + lon IS NOT NULL) AS lat,
    first(lon ORDER BY event_ts DESC) FILTER (lat + lon IS NOT NULL) AS lon
FROM ({STORED_READINGS}) GROUP BY city
"""

DIM_WEATHER_CONDITION_WITHOUT_KEYS = """
SELECT DISTINCT coalesce(weather_main, 'Unknown') AS weather_main,
    coalesce(weather_desc, 'Unknown') AS weather_desc
FROM observations
"""

FACT_WEATHER_HOURLY_WITHOUT_KEYS = f"""
SELECT city_name, event_ts, date_key, weather_main, weather_desc, event_date, event_year,
    event_month, local_hour, is_daylight, solar_norm, wind_norm, rps_hour, wind_power_wm2,
    wind_speed, clouds_pct, precip_1h, humidity, temp, feels_like
FROM ({HOURLY_ROWS})
"""

SOLAR_HOUR_BY_MONTH = f"""
SELECT {_CITY_MONTH}, local_hour, avg(solar_norm) AS solar_idx_mean, avg(clouds_pct) AS avg_clouds,
    avg(precip_1h) AS precip_1h_mean, count(DISTINCT event_date) AS obs_days
FROM ({HOURLY_ROWS}) WHERE is_daylight = 1 GROUP BY ALL
"""

WIND_HOUR_BY_MONTH = f"""
SELECT {_CITY_MONTH}, local_hour, avg(wind_norm) AS wind_idx_mean,
    avg(wind_power_wm2) AS wind_power_wm2_mean
FROM ({HOURLY_ROWS}) GROUP BY ALL
"""

DELTA_PCT = (
    "if(rps_baseline >= 1e-6, 100 * (rps_mean - rps_baseline) / rps_baseline, NULL)"
)

SCORE_BY_CONDITION = f"""
SELECT DISTINCT {_CITY_MONTH}, weather_main,
    avg(rps_hour) OVER (PARTITION BY city, event_year, event_month, weather_main) AS rps_mean,
    avg(rps_hour) OVER (PARTITION BY city, event_year, event_month) AS rps_baseline,
    {DELTA_PCT} AS rps_delta_pct
FROM ({HOURLY_ROWS})
"""


def _ranked_days(order_by: str) -> str:
    return f"""
SELECT city_name, event_date AS date, event_year AS year, event_month AS month,
    day(event_date)::INTEGER AS day, {DAILY_MEASURES}
FROM ({FACT_WEATHER_DAILY})
QUALIFY row_number() OVER (PARTITION BY city_name, event_year, event_month
    ORDER BY {order_by} NULLS LAST, event_date) <= 5
"""


BEST_DAYS = _ranked_days("round(rps_day, 9) DESC")
WORST_DAYS = _ranked_days("round(rps_day, 9)")
HOTTEST_DAYS = _ranked_days("max_temp DESC")
COLDEST_DAYS = _ranked_days("min_temp")

EVERY_DAY_VS_LAST_YEAR = _year_over_year(FACT_WEATHER_DAILY)
DAY_VS_LAST_YEAR = _snapshot(FACT_WEATHER_DAILY, "2025-10-10")

COMPARISON_SNAPSHOTS = f"""
SELECT * EXCLUDE (last_year_date) REPLACE (date::VARCHAR AS date)
FROM ({EVERY_DAY_VS_LAST_YEAR}) WHERE date IN ('2025-10-10', '2025-10-23', '2024-02-29')
"""


def control_totals(label_column: str, **tables: tuple[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"""SELECT '{name}' AS {label_column}, count(*) AS row_count,
            sum({measure})::DOUBLE AS measure_sum FROM ({table_sql})"""
        for name, (table_sql, measure) in tables.items()
    )


GOLD_BUILD = control_totals(
    "table_name",
    dim_date=(DIM_DATE, "NULL"),
    dim_city=(DIM_CITY_WITHOUT_KEYS, "NULL"),
    dim_weather_condition=(DIM_WEATHER_CONDITION_WITHOUT_KEYS, "NULL"),
    fact_weather_hourly=(HOURLY_ROWS, "rps_hour"),
    fact_weather_daily=(FACT_WEATHER_DAILY, "rps_day"),
    solar_hour_by_month=(SOLAR_HOUR_BY_MONTH, "solar_idx_mean"),
    wind_hour_by_month=(WIND_HOUR_BY_MONTH, "wind_idx_mean"),
    score_by_condition=(SCORE_BY_CONDITION, "rps_mean"),
    day_vs_last_year=(DAY_VS_LAST_YEAR, "rps_today"),
    best_days=(BEST_DAYS, "rps_day"),
    worst_days=(WORST_DAYS, "rps_day"),
    hottest_days=(HOTTEST_DAYS, "max_temp"),
    coldest_days=(COLDEST_DAYS, "min_temp"),
)

GOLD_BUILD_FILTERED = f"""
WITH rerun AS ({daily_facts(f"SELECT * FROM ({SILVER_ROWS}) WHERE {IS_SELECTED_CITY_YEAR}")})
SELECT city_name, event_date, {_SCORE_COLUMNS}, true AS rebuilt FROM rerun
UNION ALL
SELECT city_name, event_date, {_SCORE_COLUMNS}, false
FROM ({FACT_WEATHER_DAILY}) ANTI JOIN rerun USING (city_name, event_date)
"""

GOLD_INCREMENTAL_REFRESH = f"""
SELECT city_name, event_date, {_SCORE_COLUMNS}, refreshed
FROM ({FACT_WEATHER_DAILY}) JOIN (
    SELECT city AS city_name, event_month, max(etl_run_ts) >= '2025-10-24' AS refreshed
    FROM ({SILVER_ROWS}) GROUP BY 1, 2) USING (city_name, event_month)
"""

DAILY_RUN = _snapshot(
    daily_facts(
        enrich(upsert(STORED_READINGS, latest_api_readings("sync_date = '2025-10-23'")))
    ),
    "2025-10-23",
)

LAKE_REBUILD = f"""
SELECT city_name, event_date, {DAILY_MEASURES}
FROM ({daily_facts(enrich(upsert(LATEST_UPLOAD_READINGS, latest_api_readings())))})
"""
