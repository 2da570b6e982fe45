"""DuckDB queries that reproduce the results of :mod:`gustlake.queries.reports`."""

from gustlake.queries.gold_sql import (
    BEST_DAYS,
    SCORE_BY_CONDITION,
    SOLAR_HOUR_BY_MONTH,
    WIND_HOUR_BY_MONTH,
    WORST_DAYS,
    control_totals,
)
from gustlake.queries.silver_sql import SILVER_ROWS

_WIND_MEANS = "avg(wind_idx_mean) AS wind_idx_mean, avg(wind_power_wm2_mean) AS wind_power_wm2_mean"
_YEAR_MONTH = "printf('%04d-%02d', year, month) AS year_month"

SOLAR_MONTH_PIVOT = f"""
SELECT local_hour, max(solar_idx_mean) FILTER (city_name = 'Zelvarra') AS zelvarra,
    max(solar_idx_mean) FILTER (city_name = 'Orquivel') AS orquivel
FROM ({SOLAR_HOUR_BY_MONTH})
WHERE city_name IN ('Zelvarra', 'Orquivel') AND year = 2024 AND month = 12 GROUP BY local_hour
"""

SOLAR_HOUR_BAND = f"""
SELECT city_name, local_hour, count(*) AS months, avg(solar_idx_mean) AS solar_mean,
    stddev_samp(solar_idx_mean) AS solar_std, solar_mean - solar_std AS band_lo,
    solar_mean + solar_std AS band_hi
FROM ({SOLAR_HOUR_BY_MONTH}) GROUP BY city_name, local_hour
"""

SOLAR_BAND_PIVOT = f"""
SELECT local_hour, avg(solar_idx_mean) FILTER (city_name = 'Zelvarra') AS zelvarra_mean,
    stddev_samp(solar_idx_mean) FILTER (city_name = 'Zelvarra') AS zelvarra_std,
    avg(solar_idx_mean) FILTER (city_name = 'Orquivel') AS orquivel_mean,
    stddev_samp(solar_idx_mean) FILTER (city_name = 'Orquivel') AS orquivel_std
FROM ({SOLAR_HOUR_BY_MONTH}) WHERE city_name IN ('Zelvarra', 'Orquivel') GROUP BY local_hour
"""

SOLAR_MONTHLY_MEAN = f"""
SELECT city_name, year, month, {_YEAR_MONTH}, avg(solar_idx_mean) AS solar_idx_mean
FROM ({SOLAR_HOUR_BY_MONTH}) GROUP BY ALL
"""

WIND_HOUR_PROFILE = f"""
SELECT city_name, local_hour, {_WIND_MEANS} FROM ({WIND_HOUR_BY_MONTH}) GROUP BY ALL
"""

WIND_MONTHLY_MEAN = f"""
SELECT city_name, year, month, make_date(year, month, 1) AS month_start, {_WIND_MEANS}
FROM ({WIND_HOUR_BY_MONTH}) GROUP BY ALL
"""

PEAK_HOURS = f"""
SELECT * FROM (
    SELECT city_name, 'solar' AS measure, local_hour AS peak_hour, avg(solar_idx_mean) AS peak_value
    FROM ({SOLAR_HOUR_BY_MONTH}) GROUP BY ALL
    UNION ALL
    SELECT city_name, 'wind', local_hour, avg(wind_power_wm2_mean)
    FROM ({WIND_HOUR_BY_MONTH}) GROUP BY ALL)
WHERE peak_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city_name, measure
    ORDER BY round(peak_value, 9) DESC, peak_hour) = 1
"""

SCORE_DELTA_MONTHLY = f"""
SELECT city_name, {_YEAR_MONTH}, avg(rps_delta_pct) AS rps_delta_pct
FROM ({SCORE_BY_CONDITION}) GROUP BY ALL
"""

BEST_WORST_SUMMARY = f"""
SELECT city_name, type, count(*) AS day_count, avg(rps_day) AS rps_day
FROM (SELECT 'best' AS type, * FROM ({BEST_DAYS}) UNION ALL SELECT 'worst', * FROM ({WORST_DAYS}))
GROUP BY ALL
"""


def _extreme_temperature_days(label: str, agg_func: str, sort_order: str) -> str:
    return f"""
SELECT '{label}' AS type,
    (row_number() OVER (ORDER BY temp {sort_order}, date, city_name))::INTEGER AS position, *
FROM (SELECT city AS city_name, event_date AS date, event_year AS year, event_month AS month,
        {agg_func}(temp) AS temp
    FROM ({SILVER_ROWS}) WHERE temp IS NOT NULL GROUP BY ALL)
QUALIFY position <= 5
"""


RECORD_TEMPERATURE_DAYS = f"""
{_extreme_temperature_days("hot", "max", "DESC")} UNION ALL {_extreme_temperature_days("cold", "min", "ASC")}
"""

MONTHLY_TEMPERATURE_EXTREMES = f"""
SELECT city AS city_name, event_year AS year, event_month AS month, type,
    max(temp) FILTER (type = 'hot') AS max_temp, min(temp) FILTER (type = 'cold') AS min_temp
FROM (SELECT *, unnest(['hot', 'cold']) AS type FROM ({SILVER_ROWS})) GROUP BY ALL
"""

REPORT_BUILD = control_totals(
    "report_name",
    solar_month_pivot=(SOLAR_MONTH_PIVOT, "abs(zelvarra)"),
    solar_hour_band=(SOLAR_HOUR_BAND, "abs(solar_mean)"),
    solar_band_pivot=(SOLAR_BAND_PIVOT, "abs(zelvarra_mean)"),
    solar_monthly_mean=(SOLAR_MONTHLY_MEAN, "abs(solar_idx_mean)"),
    wind_hour_profile=(WIND_HOUR_PROFILE, "abs(wind_power_wm2_mean)"),
    wind_monthly_mean=(WIND_MONTHLY_MEAN, "abs(wind_power_wm2_mean)"),
    peak_hours=(PEAK_HOURS, "abs(peak_value)"),
    score_delta_monthly=(SCORE_DELTA_MONTHLY, "abs(rps_delta_pct)"),
    best_worst_summary=(BEST_WORST_SUMMARY, "abs(rps_day)"),
    record_temperature_days=(RECORD_TEMPERATURE_DAYS, "abs(temp)"),
    monthly_temperature_extremes=(MONTHLY_TEMPERATURE_EXTREMES, "abs(max_temp)"),
)
