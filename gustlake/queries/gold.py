"""Gold layer queries: scores, the star schema, analytics tables and the jobs that write them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gustlake.functions.keys import city_key
from gustlake.operators import answers, scoring, star
from gustlake.operators.enrich import with_finite_measures, with_utc_date
from gustlake.operators.quality import control_totals
from gustlake.operators.selection import Selection
from gustlake.plans.gold import (
    GoldOptions,
    build_gold,
    refresh_gold,
    write_hourly_facts,
)
from gustlake.plans.schedule import rebuild_lake, run_day
from gustlake.plans.together import run_concurrently
from gustlake.queries.stages import (
    daily_rows,
    hourly_rows,
    create_seeded_lake,
    create_gold,
    create_lake,
    silver_rows,
    read_daily_facts,
    round_trip_gold_table,
)
from gustlake.schemas import DAILY_MEASURES, DIM_CITY, HOURLY_MEASURES, SILVER_KEY
from gustlake.sources.inputs import read_table
from gustlake.sources.lake import COMPARISON_TABLE, GOLD_TABLES, Gold
from gustlake.sources.scratch import materialized

COMPARE_DATE = dt.date(2025, 10, 10)
RUN_DATE = dt.date(2025, 10, 23)
SNAPSHOT_DATES = (COMPARE_DATE, RUN_DATE, dt.date(2024, 2, 29), COMPARE_DATE)
FIRST_BUILD_AT = dt.datetime(2025, 10, 24, tzinfo=dt.UTC)
OPTIONS = GoldOptions(compare_date=COMPARE_DATE)
FACTS_ONLY = GoldOptions(only_answers=())
RERUN = Selection.parse(years="2024,2025", cities="Zelvarra,Orquivel")
SKETCH_ACCURACY = 1000

CITY_DAY = ("city_name", "event_date")
DAILY_SCORES = ("hours_observed", "solar_idx_day", "wind_idx_day", "rps_day")

# Column summed to produce each gold table's control total.
CONTROL_COLUMNS = {
    "fact_weather_hourly": "rps_hour",
    "fact_weather_daily": "rps_day",
    "solar_hour_by_month": "solar_idx_mean",
    "wind_hour_by_month": "wind_idx_mean",
    "score_by_condition": "rps_mean",
    "day_vs_last_year": "rps_today",
    "best_days": "rps_day",
    "worst_days": "rps_day",
    "hottest_days": "max_temp",
    "coldest_days": "min_temp",
}


def percentile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p5 and p95 bounds used to normalise scores, per city and calendar month."""
    return scoring.exact_bounds(silver_rows(spark, data_dir))


def percentile_bounds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the percentile bounds using sketches, with a rank error of at most 0.1%."""
    return scoring.approximate_bounds(silver_rows(spark, data_dir), SKETCH_ACCURACY)


def hourly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each observation's solar, wind and combined score."""
    scored = scoring.score_hours(silver_rows(spark, data_dir))
    return scored.select(
        *SILVER_KEY, "is_daylight", "solar_norm", "wind_norm", "rps_hour"
    )


def daily_scores_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily scores using approximate percentile bounds."""
    approx_options = scoring.Scoring(accuracy=SKETCH_ACCURACY)
    hourly = star.hourly_facts(silver_rows(spark, data_dir), approx_options)
    return star.daily_facts(hourly).select(*CITY_DAY, *DAILY_SCORES)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the date dimension, covering the UTC dates that have observations."""
    dates = star.date_dimension(
        with_utc_date(read_table(spark, data_dir, "observations"))
    )
    return round_trip_gold_table("dim_date", dates)


def dim_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the city dimension, with stable surrogate keys and latest coordinates."""
    cities = star.city_dimension(
        with_finite_measures(read_table(spark, data_dir, "observations"))
    )
    return round_trip_gold_table("dim_city", cities).select(*DIM_CITY)


def dim_weather_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the weather condition dimension, with stable surrogate keys."""
    conditions = star.condition_dimension(read_table(spark, data_dir, "observations"))
    return round_trip_gold_table("dim_weather_condition", conditions)


def short_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each configured or observed city's six-digit key and how many cities share it."""
    configured_cities, observed_cities = (
        read_table(spark, data_dir, name).select("city")
        for name in ("cities", "observations")
    )
    return star.short_key_collisions(configured_cities.union(observed_cities))


def fact_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly fact table and return it joined to the city and condition dimensions."""
    silver = silver_rows(spark, data_dir)
    facts = create_gold(spark).table("fact_weather_hourly")
    _, cities, conditions = run_concurrently(
        spark,
        lambda: write_hourly_facts(facts, silver),
        lambda: round_trip_gold_table("dim_city", star.city_dimension(silver)),
        lambda: round_trip_gold_table(
            "dim_weather_condition", star.condition_dimension(silver)
        ),
    )
    dim_columns = (
        "date_key",
        "city_key",
        "weather_key",
        "weather_main",
        "weather_desc",
    )
    date_columns = ("event_date", "event_year", "event_month")
    joined = star.join_dimension(star.join_dimension(facts.read(), cities), conditions)
    return joined.select(
        "city_name", "event_ts", *dim_columns, *date_columns, *HOURLY_MEASURES
    )


def fact_weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily fact table and return it joined to the city dimension."""
    silver = silver_rows(spark, data_dir)

    def write_daily_facts() -> DataFrame:
        daily = star.daily_facts(star.hourly_facts(silver))
        extra_columns = {"city_key": city_key(col("city_name")), "revision": lit(0)}
        return round_trip_gold_table(
            "fact_weather_daily", daily.withColumns(extra_columns)
        )

    def write_city_dimension() -> DataFrame:
        return round_trip_gold_table("dim_city", star.city_dimension(silver))

    joined = star.with_city_names(
        *run_concurrently(spark, write_daily_facts, write_city_dimension)
    )
    return joined.select(
        *CITY_DAY, "date_key", "event_year", "event_month", *DAILY_MEASURES
    )


def solar_hour_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return mean solar potential per city, month and daylight hour."""
    result = answers.solar_hour_by_month(hourly_rows(spark, data_dir))
    return round_trip_gold_table("solar_hour_by_month", result)


def wind_hour_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return mean wind potential per city, month and hour."""
    result = answers.wind_hour_by_month(hourly_rows(spark, data_dir))
    return round_trip_gold_table("wind_hour_by_month", result)


def score_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each weather condition's mean score against the city-month baseline."""
    result = answers.score_by_condition(hourly_rows(spark, data_dir))
    return round_trip_gold_table("score_by_condition", result)


def best_days(
    spark: SparkSession, data_dir: str, count: int = answers.TOP_DAYS
) -> DataFrame:
    """Write and return the highest-scoring days per city-month."""
    return round_trip_gold_table(
        "best_days", answers.best_days(daily_rows(spark, data_dir), count)
    )


def worst_days(
    spark: SparkSession, data_dir: str, count: int = answers.TOP_DAYS
) -> DataFrame:
    """Write and return the lowest-scoring days per city-month."""
    return round_trip_gold_table(
        "worst_days", answers.worst_days(daily_rows(spark, data_dir), count)
    )


def hottest_days(
    spark: SparkSession, data_dir: str, count: int = answers.TOP_DAYS
) -> DataFrame:
    """Write and return the hottest days per city-month."""
    return round_trip_gold_table(
        "hottest_days", answers.hottest_days(daily_rows(spark, data_dir), count)
    )


def coldest_days(
    spark: SparkSession, data_dir: str, count: int = answers.TOP_DAYS
) -> DataFrame:
    """Write and return the coldest days per city-month."""
    return round_trip_gold_table(
        "coldest_days", answers.coldest_days(daily_rows(spark, data_dir), count)
    )


def every_day_vs_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's daily score with its score on the same date a year earlier."""
    return answers.every_day_vs_last_year(daily_rows(spark, data_dir))


def _daily_facts_for_months(silver: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Build daily facts for the dates' calendar months; other months do not affect their scores."""
    month_filter = Selection(months=tuple({date.month for date in dates}))
    return star.daily_facts(star.hourly_facts(silver.filter(month_filter.condition())))


def day_vs_last_year(
    spark: SparkSession, data_dir: str, compare_date: dt.date | None = COMPARE_DATE
) -> DataFrame:
    """Write and return the year-over-year snapshot for ``compare_date`` (latest date if None)."""
    silver = silver_rows(spark, data_dir)
    gold = create_gold(spark)
    date = compare_date or silver.agg(F.max("event_date")).first()[0]
    if date is not None:
        gold.write_snapshot(
            answers.day_vs_last_year(_daily_facts_for_months(silver, [date]), date),
            date,
        )
    return gold.table(COMPARISON_TABLE).read()


def comparison_snapshots(
    spark: SparkSession, data_dir: str, dates: Sequence[dt.date] = SNAPSHOT_DATES
) -> DataFrame:
    """Write a snapshot per date and return the table. A repeated date overwrites its snapshot."""
    gold = create_gold(spark)
    with materialized(
        _daily_facts_for_months(silver_rows(spark, data_dir), dates)
    ) as daily:
        for date in dates:
            gold.write_snapshot(answers.day_vs_last_year(daily, date), date)
    return (
        gold.table(COMPARISON_TABLE)
        .read()
        .withColumn("date", col("date").cast("string"))
    )


def gold_build(
    spark: SparkSession, data_dir: str, options: GoldOptions = OPTIONS
) -> DataFrame:
    """Run the gold job and return each table's row count and control total."""
    gold = build_gold(silver_rows(spark, data_dir), create_lake(spark).gold, options)
    measures = {name: col(column) for name, column in CONTROL_COLUMNS.items()}
    null_measure = lit(None).cast("double")
    return control_totals(
        "table_name",
        {
            name: (gold.table(name).read(), measures.get(name, null_measure))
            for name in GOLD_TABLES
        },
    )


def _scores_with_revision_flag(gold: Gold, flag_column: str) -> DataFrame:
    return read_daily_facts(gold).select(
        *CITY_DAY, *DAILY_SCORES, (col("revision") > 0).alias(flag_column)
    )


def gold_build_filtered(
    spark: SparkSession, data_dir: str, selection: Selection = RERUN
) -> DataFrame:
    """Run a full gold build, rerun it for ``selection`` and return the stored daily scores."""
    silver = silver_rows(spark, data_dir)
    gold_path = create_lake(spark).gold
    build_gold(silver, gold_path, OPTIONS)
    return _scores_with_revision_flag(
        build_gold(silver, gold_path, OPTIONS, selection), "rebuilt"
    )


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, first_build_at: dt.datetime = FIRST_BUILD_AT
) -> DataFrame:
    """Return the stored daily scores after an initial build and an incremental refresh.

    The initial build uses only silver rows loaded before ``first_build_at``.
    """
    silver = silver_rows(spark, data_dir)
    gold_path = create_lake(spark).gold
    build_gold(silver.filter(col("etl_run_ts") < first_build_at), gold_path, FACTS_ONLY)
    return _scores_with_revision_flag(
        refresh_gold(silver, gold_path, FACTS_ONLY), "refreshed"
    )


def daily_run(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Load one day's API readings, rebuild gold and return that day's year-over-year snapshot."""
    lake = create_seeded_lake(spark, data_dir, "api_readings", "observations")
    run_day(
        spark, lake, read_table(spark, data_dir, "cities"), run_date, retry_seconds=0
    )
    return Gold(spark, lake.gold).table(COMPARISON_TABLE).read()


def lake_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the lake from only the uploads and API readings and return the stored daily facts."""
    lake = create_seeded_lake(spark, data_dir, "history_uploads", "api_readings")
    rebuild_lake(spark, lake, read_table(spark, data_dir, "cities"), FACTS_ONLY)
    return read_daily_facts(Gold(spark, lake.gold)).select(*CITY_DAY, *DAILY_MEASURES)
