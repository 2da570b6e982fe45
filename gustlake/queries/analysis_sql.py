"""DuckDB SQL equivalents of the exact queries in :mod:`gustlake.queries.analysis`."""

from gustlake.queries.gold_sql import DELTA_PCT, FACT_WEATHER_DAILY, HOURLY_ROWS
from gustlake.queries.silver_sql import SILVER_ROWS

SITE_RANKING = f"""
SELECT *, (rank() OVER (PARTITION BY year ORDER BY round(rps_mean, 6) DESC))::INTEGER AS score_rank,
    if(wind_power_wm2_mean IS NULL, NULL, rank() OVER (PARTITION BY year
        ORDER BY round(wind_power_wm2_mean, 6) DESC NULLS LAST))::INTEGER AS wind_rank
FROM (SELECT city_name, event_year AS year, count(DISTINCT event_date) AS obs_days,
        avg(rps_hour) AS rps_mean, avg(wind_power_wm2) AS wind_power_wm2_mean
    FROM ({HOURLY_ROWS}) GROUP BY ALL)
"""

LOW_SCORE_SPELLS = f"""
WITH low AS (
    SELECT *, event_date - 1 IS DISTINCT FROM
        lag(event_date) OVER (PARTITION BY city_name ORDER BY event_date) AS opens
    FROM ({FACT_WEATHER_DAILY}) WHERE round(rps_day, 9) < 0.2e0)
SELECT city_name, start_date, max(event_date) AS end_date, count(*) AS day_count,
    avg(rps_day) AS rps_mean
FROM (SELECT *, max(event_date) FILTER (opens)
    OVER (PARTITION BY city_name ORDER BY event_date) AS start_date FROM low)
GROUP BY ALL HAVING count(*) >= 3
"""

ROLLING_SCORES = f"""
SELECT city_name, event_date, rps_day, count(*) OVER short AS days_7,
    avg(rps_day) OVER short AS rps_7, count(*) OVER long AS days_30,
    avg(rps_day) OVER long AS rps_30
FROM ({FACT_WEATHER_DAILY})
WINDOW short AS (PARTITION BY city_name ORDER BY event_date RANGE INTERVAL 6 DAY PRECEDING),
    long AS (PARTITION BY city_name ORDER BY event_date RANGE INTERVAL 29 DAY PRECEDING)
"""

WIND_ROSE = f"""
SELECT city, (wind_deg + 15) % 360 // 30 AS sector, wind_bin, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY city) AS share,
    avg(wind_power_wm2) AS wind_power_wm2_mean
FROM ({SILVER_ROWS}) WHERE wind_speed > 0 AND wind_deg BETWEEN 0 AND 360 GROUP BY 1, 2, 3
"""

SCORE_BY_BINS = f"""
SELECT city, factor, coalesce(label, 'Unknown') AS bin, count(*) AS row_count,
    avg(rps_hour) AS rps_mean, max(city_mean) AS rps_baseline, {DELTA_PCT} AS rps_delta_pct
FROM (SELECT city, rps_hour, avg(rps_hour) OVER (PARTITION BY city) AS city_mean,
        unnest(['cloud', 'wind', 'humidity']) AS factor,
        unnest([cloud_bin, wind_bin, humidity_bin]) AS label
    FROM ({HOURLY_ROWS}))
GROUP BY 1, 2, 3
"""

SOLAR_WIND_CORRELATION = f"""
SELECT city_name, count(*) AS day_count, stddev_samp(solar_idx_day) AS solar_std,
    stddev_samp(wind_idx_day) AS wind_std,
    if(day_count >= 3 AND solar_std >= 1e-6 AND wind_std >= 1e-6,
        corr(solar_idx_day, wind_idx_day), NULL) AS correlation
FROM ({FACT_WEATHER_DAILY}) WHERE solar_idx_day IS NOT NULL GROUP BY city_name
"""

LOCAL_DAY_SCORES = f"""
SELECT city_name, local_ts::DATE AS local_date, count(*) AS hours_observed,
    avg(solar_norm) FILTER (is_daylight = 1) AS solar_idx_day, avg(wind_norm) AS wind_idx_day,
    avg(rps_hour) AS rps_day, max(temp) AS max_temp, min(temp) AS min_temp
FROM ({HOURLY_ROWS}) GROUP BY ALL
"""

WEIGHTED_HOUR_PROFILE = f"""
SELECT city_name, local_hour, count(*) AS row_count, count(DISTINCT event_date) AS obs_days,
    avg(solar_norm) AS solar_idx_mean, avg(wind_norm) AS wind_idx_mean, avg(rps_hour) AS rps_mean,
    avg(wind_power_wm2) AS wind_power_wm2_mean
FROM ({HOURLY_ROWS}) GROUP BY ALL
"""

WIND_TURBINE_YIELD = f"""
WITH at_hub AS (
    SELECT city, event_year, event_date, wind_speed * pow(10, 1 / 7) AS speed,
        speed * if(temp BETWEEN -90 AND 60 AND pressure BETWEEN 800 AND 1100,
            cbrt(air_density / 1.225e0), 1) AS standard_speed
    FROM ({SILVER_ROWS}) WHERE wind_speed BETWEEN 0 AND 115),
days AS (
    SELECT city, event_year, event_date, avg(speed) AS day_speed,
        avg(CASE WHEN speed >= 25 OR standard_speed < 3 THEN 0 WHEN standard_speed > 12 THEN 1
            ELSE (pow(standard_speed, 3) - 27) / (1728 - 27) END) AS day_load
    FROM at_hub GROUP BY ALL)
SELECT city, event_year AS year, count(*) AS obs_days, avg(day_speed) AS hub_speed_mean,
    avg(day_load) AS capacity_factor, 3 * 8766 * capacity_factor AS annual_mwh
FROM days GROUP BY 1, 2
"""

SOLAR_IRRADIATION = f"""
WITH days AS (
    SELECT city, event_year, event_month, radians(avg(lat)) AS phi, avg(clouds_pct) AS clouds,
        2 * pi() * dayofyear(event_date) / 365 AS season, 0.409e0 * sin(season - 1.39e0) AS delta,
        acos(greatest(-1, least(1, -tan(phi) * tan(delta)))) AS omega
    FROM ({SILVER_ROWS})
    WHERE is_daylight = 1 AND abs(lat) <= 90 AND clouds_pct BETWEEN 0 AND 100
    GROUP BY city, event_year, event_month, event_date)
SELECT city, event_year AS year, event_month AS month, count(*) AS obs_days,
    avg(24 * omega / pi()) AS day_length_hours,
    avg((0.75e0 - clouds / 200) * 24 / pi() * 1.367e0 * (1 + 0.033e0 * cos(season))
        * (omega * sin(phi) * sin(delta) + cos(phi) * cos(delta) * sin(omega))) AS kwh_per_m2_day
FROM days GROUP BY ALL
"""

STORAGE_NEED = f"""
WITH supplied AS (
    SELECT *, 0.8e0 * avg(rps_day) OVER (PARTITION BY city_name) AS demand
    FROM ({FACT_WEATHER_DAILY})),
drawn AS (
    SELECT *, sum(demand - rps_day) OVER (PARTITION BY city_name ORDER BY event_date) AS taken
    FROM supplied),
levels AS (
    SELECT *, taken - least(0, min(taken) OVER (PARTITION BY city_name ORDER BY event_date)) AS lack
    FROM drawn)
SELECT city_name, count(*) AS day_count, max(demand) AS daily_demand,
    if(daily_demand >= 1e-6, max(lack) / daily_demand, NULL) AS storage_days,
    first(event_date ORDER BY round(lack, 9) DESC, event_date) FILTER (round(lack, 9) > 0)
        AS emptiest_date
FROM levels GROUP BY city_name
"""

TEMPERATURE_SPIKE_CLIPPING = f"""
WITH RECURSIVE passes AS (
    SELECT city, event_year AS year, event_month AS month, count(*) AS value_count, 0 AS rounds,
        list(temp) AS kept
    FROM ({SILVER_ROWS}) WHERE temp IS NOT NULL GROUP BY 1, 2, 3
    UNION ALL
    SELECT city, year, month, value_count, rounds + 1, rest
    FROM (SELECT *, [t FOR t IN kept IF abs(t - mean) <= 4 * deviation + 1e-9] AS rest
        FROM (SELECT *, list_avg(kept) AS mean, coalesce(list_stddev_samp(kept), 0) AS deviation
            FROM passes))
    WHERE len(rest) < len(kept))
SELECT city, year, month, len(kept) AS kept_count, value_count - len(kept) AS removed_count, rounds,
    list_avg(kept) AS mean_temp, list_min(kept) AS min_temp, list_max(kept) AS max_temp
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY city, year, month)
"""
