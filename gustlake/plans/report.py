"""Build the report table for each chart and summary from the gold answer tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, struct

from gustlake.operators import reports
from gustlake.plans.gold import MONTHLY_ANSWERS
from gustlake.plans.together import run_concurrently
from gustlake.sources import files
from gustlake.sources.lake import Gold

DEFAULT_COMPARED_CITY_COUNT = 2


def build_reports(
    spark: SparkSession,
    gold: str,
    cities: Sequence[str] = (),
    compared_cities: Sequence[str] = (),
    year_month: tuple[int, int] | None = None,
) -> dict[str, DataFrame]:
    """Build the eleven reports for the given cities, or for all cities by default.

    The two pivots show ``compared_cities`` side by side, defaulting to ``cities`` or else the two
    cities with the most data. The monthly pivot shows ``year_month``, defaulting to the latest.
    """
    answers = _read_answers(Gold(spark, gold), cities)
    solar_df = answers["solar_hour_by_month"]
    wind_df = answers["wind_hour_by_month"]
    hottest_df = answers["hottest_days"]
    coldest_df = answers["coldest_days"]
    compared_cities = compared_cities or cities or _top_cities_by_coverage(solar_df)
    year, month = year_month or _latest_month(solar_df)
    return {
        "solar_month_pivot": reports.solar_month_pivot(
            solar_df, compared_cities, year, month
        ),
        "solar_hour_band": reports.solar_hour_band(solar_df),
        "solar_band_pivot": reports.solar_band_pivot(solar_df, compared_cities),
        "solar_monthly_mean": reports.solar_monthly_mean(solar_df),
        "wind_hour_profile": reports.wind_hour_profile(wind_df),
        "wind_monthly_mean": reports.wind_monthly_mean(wind_df),
        "peak_hours": reports.peak_hours(
            solar_df.unionByName(wind_df, allowMissingColumns=True)
        ),
        "score_delta_monthly": reports.score_delta_monthly(
            answers["score_by_condition"]
        ),
        "best_worst_summary": reports.best_worst_summary(
            reports.union_with_label(
                "type", best=answers["best_days"], worst=answers["worst_days"]
            )
        ),
        "record_temperature_days": reports.record_temperature_days(
            hottest_df, coldest_df
        ),
        "monthly_temperature_extremes": reports.monthly_temperature_extremes(
            hottest_df.unionByName(coldest_df)
        ),
    }


def write_reports(
    spark: SparkSession, report_dfs: dict[str, DataFrame], location: str
) -> dict[str, DataFrame]:
    """Write each report as plain Parquet, sorted for plotting, overwriting any previous version."""

    def write(name: str) -> DataFrame:
        df, path = report_dfs[name], f"{location}/{name}"
        sort_columns = [
            column for column, data_type in df.dtypes if data_type != "double"
        ]
        df.sortWithinPartitions(*sort_columns).write.parquet(
            path, "overwrite", compression="snappy"
        )
        return spark.read.schema(df.schema).parquet(files.escape_glob(path))

    return dict(
        zip(
            report_dfs,
            run_concurrently(spark, *(partial(write, name) for name in report_dfs)),
            strict=True,
        )
    )


def _read_answers(gold: Gold, cities: Sequence[str]) -> dict[str, DataFrame]:
    missing = [
        name
        for name in MONTHLY_ANSWERS
        if name in gold.state.outdated or not gold.table(name).exists()
    ]
    if missing:
        raise FileNotFoundError(
            f"{gold.location} lacks current answers {missing}; run the gold job"
        )
    answers = {name: gold.table(name).read(cities or None) for name in MONTHLY_ANSWERS}
    if cities and answers["wind_hour_by_month"].isEmpty():
        raise ValueError(f"{gold.location} has no answers for any of {list(cities)}")
    return answers


def _top_cities_by_coverage(solar_df: DataFrame) -> list[str]:
    coverage_df = solar_df.groupBy("city_name").agg(F.sum("obs_days").alias("days"))
    top_cities = coverage_df.orderBy(desc("days"), "city_name").take(
        DEFAULT_COMPARED_CITY_COUNT
    )
    return [row.city_name for row in top_cities]


def _latest_month(solar_df: DataFrame) -> tuple[int | None, int | None]:
    return solar_df.agg(F.max(struct("year", "month"))).first()[0] or (None, None)
