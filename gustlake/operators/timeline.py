"""Per-city time series operations: coverage, gaps, stuck sensors, resampling and as-of joins.

Readings are pre-aggregated by day, hour or second before any window function runs, so the time
range bounds the partition size regardless of how often a city reports.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_prepend,
    arrays_zip,
    bit_count,
    bit_get,
    broadcast,
    col,
    count,
    day,
    explode,
    expr,
    floor,
    inline,
    lag,
    last_day,
    lead,
    least,
    lit,
    max_by,
    min_by,
    month,
    sequence,
    struct,
    timestamp_micros,
    timestamp_seconds,
    transform,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from gustlake.functions import clock
from gustlake.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
)
from gustlake.functions.numeric import bitset_agg
from gustlake.operators.groups import apply_per_group

HOUR_MICROS = SECONDS_PER_HOUR * MICROS_PER_SECOND

# Minimum hours without a change before a sensor is suspected of being stuck.
STUCK_HOURS = {"temp": 12, "wind_speed": 12, "humidity": 24}
# Some cities report only every few hours.
MAX_REPORTING_INTERVAL_HOURS = 3


def _covered_hours(silver: DataFrame) -> DataFrame:
    """Return one row per city-day, with a bitset of the UTC hours that have readings."""
    return silver.groupBy("city", "event_date").agg(
        bitset_agg(col("hour")).alias("hour_bits")
    )


def month_coverage(silver: DataFrame) -> DataFrame:
    """Compute the fraction of days and hours with at least one reading, per city and month."""
    month_end = col("month_end")
    days_in_month = day(month_end)
    return (
        _covered_hours(silver)
        .groupBy("city", last_day("event_date").alias("month_end"))
        .agg(
            count("*").alias("obs_days"),
            F.sum(bit_count("hour_bits")).alias("obs_hours"),
        )
        .select(
            col("city").alias("city_name"),
            year(month_end).alias("year"),
            month(month_end).alias("month"),
            "obs_days",
            "obs_hours",
            days_in_month.alias("days_in_month"),
            (col("obs_days") / days_in_month).alias("day_coverage"),
            (col("obs_hours") / (24 * days_in_month)).alias("hour_coverage"),
        )
    )


def find_gaps(silver: DataFrame) -> DataFrame:
    """Find runs of missing clock hours between each city's consecutive readings."""
    day_start_hour = unix_date("event_date").cast("bigint") * 24
    hours_of_day = sequence(lit(0), lit(23))
    observed_hours = F.filter(
        hours_of_day, lambda hour: bit_get("hour_bits", hour) == 1
    )
    days = _covered_hours(silver).withColumn(
        "hours", transform(observed_hours, lambda h: day_start_hour + h)
    )

    city_window = Window.partitionBy("city").orderBy("event_date")
    prev_last_hour = lag(array_max("hours")).over(city_window)
    hour_pairs = arrays_zip(
        array_prepend("hours", col("carried_over")).alias("previous"),
        col("hours").alias("current"),
    )
    missing_hours = col("current") - col("previous") - 1
    return (
        days.withColumn("carried_over", prev_last_hour)
        .select("city", inline(hour_pairs))
        .filter(missing_hours > 0)
        .select(
            "city",
            timestamp_seconds((col("previous") + 1) * SECONDS_PER_HOUR).alias(
                "gap_start"
            ),
            timestamp_seconds(col("current") * SECONDS_PER_HOUR).alias("gap_end"),
            missing_hours.alias("missing_hours"),
        )
    )


def find_stuck_runs(
    readings: DataFrame,
    min_hours: Mapping[str, int] = STUCK_HOURS,
    longest_step: int = MAX_REPORTING_INTERVAL_HOURS,
) -> DataFrame:
    """Find runs of clock hours in which a measure stays constant for a city.

    A run ends when the measure is null for a whole hour, or when the next hour with readings is
    more than ``longest_step`` hours later. ``hour_count`` spans the first to last hour, inclusive.
    """
    find_runs = partial(
        _find_stuck_runs, min_hours=min_hours, longest_step=longest_step
    )
    return apply_per_group(readings, ["city"], find_runs)


def _find_stuck_runs(
    readings: DataFrame, min_hours: Mapping[str, int], longest_step: int
) -> DataFrame:
    """Find stuck runs for all measures with a single sort of each city's hours."""
    hour = col("hour")
    city_window = Window.partitionBy("city").orderBy("hour")

    def constant_or_null(name: str) -> Column:
        return when(F.min(name) == F.max(name), F.min(name)).cast("double").alias(name)

    def is_run_boundary(name: str, offset: int) -> Column:
        is_adjacent = F.abs(lead(hour, offset).over(city_window) - hour) <= longest_step
        return ~col(name).eqNullSafe(
            when(is_adjacent, lead(name, offset).over(city_window))
        )

    def get_completed_run(name: str) -> Column:
        first_hour = col(f"{name}_since")
        run = struct(
            lit(name).alias("column_name"),
            timestamp_seconds(first_hour * SECONDS_PER_HOUR).alias("first_hour"),
            timestamp_seconds(hour * SECONDS_PER_HOUR).alias("last_hour"),
            (hour - first_hour + 1).alias("hour_count"),
            col(name).alias("stuck_value"),
        )
        return when(
            col(f"{name}_ends") & (hour - first_hour + 1 >= min_hours[name]), run
        )

    run_starts = {
        f"{name}_since": when(is_run_boundary(name, -1), hour) for name in min_hours
    }
    run_ends = {f"{name}_ends": is_run_boundary(name, 1) for name in min_hours}
    return (
        readings.groupBy(
            "city",
            clock.periods_since_epoch(col("event_ts"), SECONDS_PER_HOUR).alias("hour"),
        )
        .agg(*map(constant_or_null, min_hours))
        .withColumns(run_starts | run_ends)
        .withColumns({name: F.max(name).over(city_window) for name in run_starts})
        .select("city", inline(array(*map(get_completed_run, min_hours))))
        .filter(col("stuck_value").isNotNull())
    )


def _first_last_per_period(
    readings: DataFrame, measure: str, period_seconds: int
) -> DataFrame:
    """Return the first and last non-null values and their epoch microseconds per city and period."""
    event_micros = unix_micros("event_ts")
    return (
        readings.filter(col(measure).isNotNull())
        .groupBy(
            "city",
            clock.periods_since_epoch(col("event_ts"), period_seconds).alias("period"),
        )
        .agg(
            F.min(event_micros).alias("first_at"),
            min_by(measure, event_micros).alias("first_value"),
            F.max(event_micros).alias("last_at"),
            max_by(measure, event_micros).alias("last_value"),
        )
    )


def hourly_grid(
    silver: DataFrame, measure: str = "temp", max_gap_hours: int = 6
) -> DataFrame:
    """Resample the measure to full hours, linearly interpolating gaps up to ``max_gap_hours``."""
    return apply_per_group(
        silver, ["city"], lambda df: _interpolate_hourly(df, measure, max_gap_hours)
    )


def _interpolate_hourly(
    silver: DataFrame, measure: str, max_gap_hours: int
) -> DataFrame:
    city_window = Window.partitionBy("city").orderBy("period")
    hourly = _first_last_per_period(silver, measure, SECONDS_PER_HOUR).withColumns(
        {
            "before_period": lag("period").over(city_window),
            "before_at": lag("last_at").over(city_window),
            "before_value": lag("last_value").over(city_window),
        }
    )
    period = col("period")
    prev_micros = col("before_at")
    next_micros = col("first_at")
    prev_value = col("before_value")
    next_value = col("first_value")
    grid_hours = when(
        next_micros - prev_micros <= max_gap_hours * HOUR_MICROS,
        sequence(col("before_period") + 1, period),
    ).when(next_micros == period * HOUR_MICROS, array(period))

    grid_micros = col("full_hour") * HOUR_MICROS
    interpolated_value = prev_value + (next_value - prev_value) * (
        (grid_micros - prev_micros) / (next_micros - prev_micros)
    )
    return hourly.withColumn("full_hour", explode(grid_hours)).select(
        "city",
        timestamp_micros(grid_micros).alias("hour_ts"),
        when(grid_micros == next_micros, next_value)
        .otherwise(interpolated_value)
        .alias(measure),
        (grid_micros != next_micros).alias("interpolated"),
    )


def join_nearest_in_time(
    probes: DataFrame, history: DataFrame, measure: str, tolerance_seconds: int
) -> DataFrame:
    """Return each probe's city, time and measure, with the nearest history value as ``matched``.

    Probe timestamps must be whole seconds and unique per city. Ties go to the earlier value, and
    values more than ``tolerance_seconds`` away do not match. To avoid a range join, both sides are
    unioned and sorted per city and day, with history near midnight replicated to both days.
    """
    epoch_seconds = unix_seconds("event_ts")
    epoch_day = clock.periods_since_epoch(col("event_ts"), SECONDS_PER_DAY)

    def explode_days_in_tolerance(seconds: Column) -> Column:
        day_bounds = [
            floor((seconds + sign * tolerance_seconds) / SECONDS_PER_DAY)
            for sign in (-1, 1)
        ]
        return explode(sequence(*day_bounds))

    # One row per calendar day, so small enough to broadcast regardless of the number of probes.
    probed_days = probes.select(
        explode_days_in_tolerance(epoch_seconds).alias("probed_day")
    ).distinct()
    pruned_history = history.join(
        broadcast(probed_days), epoch_day == col("probed_day"), "left_semi"
    )

    first_reading, last_reading = (
        struct(col(f"{prefix}_at").alias("at"), col(f"{prefix}_value").alias("value"))
        for prefix in ("first", "last")
    )
    candidates = (
        _first_last_per_period(pruned_history, measure, 1)
        .withColumn("day", explode_days_in_tolerance(col("period")))
        .select(
            "city",
            "day",
            explode(array_distinct(array(first_reading, last_reading))).alias(
                "candidate"
            ),
        )
        .withColumn("at", col("candidate.at"))
    )
    keyed_probes = probes.select(
        "city",
        "event_ts",
        measure,
        epoch_day.alias("day"),
        unix_micros("event_ts").alias("at"),
    )

    # On equal timestamps the probe sorts first, so lead() picks up the candidate.
    city_day_window = Window.partitionBy("city", "day").orderBy(
        "at", col("event_ts").asc_nulls_last()
    )
    neighbours = {
        "earlier": expr("lag(candidate) IGNORE NULLS").over(city_day_window),
        "later": expr("lead(candidate) IGNORE NULLS").over(city_day_window),
    }
    prev_gap = col("at") - col("earlier.at")
    next_gap = col("later.at") - col("at")
    tolerance_micros = lit(tolerance_seconds * MICROS_PER_SECOND)
    matched = when(
        prev_gap <= least(next_gap, tolerance_micros), col("earlier.value")
    ).when(next_gap <= tolerance_micros, col("later.value"))
    return (
        keyed_probes.unionByName(candidates, allowMissingColumns=True)
        .withColumns(neighbours)
        .filter(col("event_ts").isNotNull())
        .select("city", "event_ts", measure, matched.alias("matched"))
    )
