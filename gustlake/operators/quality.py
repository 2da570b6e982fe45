"""Data quality checks for the source feeds and the silver table."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    datediff,
    day,
    inline,
    lit,
    min_by,
    month,
    nvl2,
    posexplode,
    struct,
    when,
    year,
)
from pyspark.sql.types import DataType, NumericType

from gustlake.functions import clock
from gustlake.functions.numeric import finite_or_null
from gustlake.operators.dedup import keep_latest
from gustlake.operators.records import API_PRECEDENCE
from gustlake.operators.timeline import join_nearest_in_time
from gustlake.schemas import SILVER_KEY

# Physically plausible (min, max) bounds for each measure, inclusive.
VALID_RANGES = {
    "temp": (-90, 60),
    "humidity": (0, 100),
    "pressure": (800, 1100),
    "wind_speed": (0, 115),
    "wind_deg": (0, 360),
    "clouds_pct": (0, 100),
}
LOAD_KEYS = ("src_system", "city", "load_date")


def count_load_outcomes(
    readings: DataFrame, loads: DataFrame, cities: DataFrame
) -> DataFrame:
    """Count the rejected, duplicate and retained readings in each load.

    ``loads`` lists additional loads to report even if they produced no readings.
    """
    combined_df = readings.select(
        *LOAD_KEYS, "event_ts", lit(1).alias("copies")
    ).unionByName(
        loads.select(*LOAD_KEYS, lit(0).alias("copies")), allowMissingColumns=True
    )
    load_counts = (
        combined_df.groupBy(*LOAD_KEYS, "event_ts")
        .agg(F.sum("copies").alias("copies"))
        .groupBy(*LOAD_KEYS)
        .agg(
            F.sum("copies").alias("rows_read"),
            F.sum(nvl2("event_ts", "copies", lit(0))).alias("dated"),
            count("event_ts").alias("times"),
        )
    )
    known_cities = cities.select("city", lit(True).alias("is_known"))
    valid_count = nvl2("is_known", "dated", lit(0))
    distinct_count = nvl2("is_known", "times", lit(0))
    return load_counts.join(known_cities, "city", "left").select(
        *LOAD_KEYS,
        "rows_read",
        (col("rows_read") - valid_count).alias("rows_rejected"),
        (valid_count - distinct_count).alias("rows_repeated"),
        distinct_count.alias("rows_kept"),
    )


def count_partition_mismatches(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Count readings with a null or mismatched event date per city and ``sync_date`` partition."""
    event_ts = col("event_ts")
    partition_date = col("sync_date")
    counts = readings.groupBy("city", partition_date).agg(
        count("*").alias("row_count"),
        count_if(event_ts.isNull()).alias("rows_undated"),
        count_if(clock.utc_date(event_ts) != partition_date).alias("rows_other_day"),
    )
    return counts.join(cities.select("city", "api_stream"), "city", "left").select(
        "city",
        year(partition_date).alias("year"),
        month(partition_date).alias("month"),
        day(partition_date).alias("day"),
        "api_stream",
        "row_count",
        "rows_undated",
        "rows_other_day",
    )


def summarise_revisions(readings: DataFrame) -> DataFrame:
    """Return the latest version of each API reading, with a summary of its revision history."""
    valid_df = readings.filter(col("event_ts").isNotNull())
    return keep_latest(
        valid_df.select(*SILVER_KEY, *API_PRECEDENCE, "temp"),
        SILVER_KEY,
        API_PRECEDENCE,
        delivery_count=count("*"),
        version_count=count_distinct("record_id"),
        first_temp=min_by("temp", struct(*API_PRECEDENCE)),
    ).select(
        *SILVER_KEY,
        "record_id",
        "extracted_at",
        "delivery_count",
        "version_count",
        "first_temp",
        "temp",
    )


def sync_coverage(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Count the days with a successful, failed or missing API sync for each configured city."""
    span = datediff(F.max("sync_date"), F.min("sync_date")) + 1
    expected_days = readings.agg(span).first()[0] or 0
    succeeded = col("worked")
    syncs = readings.groupBy("city", "sync_date").agg(
        (count("event_ts") > 0).alias("worked")
    )
    return (
        cities.select("city")
        .join(syncs, "city", "left")
        .groupBy("city")
        .agg(
            count_if(succeeded).alias("days_synced"),
            count_if(~succeeded).alias("days_failed"),
            (expected_days - count("sync_date")).alias("days_missing"),
            F.max(when(succeeded, col("sync_date"))).alias("last_good_date"),
        )
    )


def temperature_agreement(
    readings: DataFrame, history: DataFrame, tolerance_seconds: int = 1800
) -> DataFrame:
    """Compare distinct readings with the nearest-in-time historical temperature, per city."""
    valid_df = readings.filter(col("temp").isNotNull())
    difference = col("temp") - col("matched")
    return (
        join_nearest_in_time(valid_df, history, "temp", tolerance_seconds)
        .groupBy("city")
        .agg(
            count("*").alias("reading_count"),
            count("matched").alias("matched_count"),
            avg(difference).alias("temp_bias"),
            avg(F.abs(difference)).alias("temp_abs_diff"),
        )
    )


def has_out_of_range_value(
    ranges: dict[str, tuple[float, float]] = VALID_RANGES,
) -> Column:
    """Return a predicate matching rows with any value outside its valid range."""
    return reduce(or_, (~col(name).between(*bounds) for name, bounds in ranges.items()))


def find_out_of_range_values(
    observations: DataFrame, ranges: dict[str, tuple[float, float]] = VALID_RANGES
) -> DataFrame:
    """Return one row per out-of-range value. Expects the rows as stored, including NaN values."""

    def build_violation(name: str) -> Column:
        value = finite_or_null(col(name).cast("double"))
        problem = (
            when(value.isNull(), "not_finite")
            .when(value < ranges[name][0], "too_low")
            .otherwise("too_high")
        )
        violation = struct(
            lit(name).alias("column_name"),
            problem.alias("problem"),
            value.alias("bad_value"),
        )
        return when(has_out_of_range_value({name: ranges[name]}), violation)

    return (
        observations.filter(has_out_of_range_value(ranges))
        .select(*SILVER_KEY, inline(array(*map(build_violation, ranges))), "src_system")
        .filter(col("problem").isNotNull())
    )


def nullify_out_of_range(
    readings: DataFrame, ranges: dict[str, tuple[float, float]] = VALID_RANGES
) -> DataFrame:
    """Replace out-of-range values with null."""
    return readings.withColumns(
        {
            name: when(col(name).between(*bounds), col(name))
            for name, bounds in ranges.items()
        }
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column: data type, missing and distinct counts, and min and max if numeric.

    Columns of the same type are unpivoted and counted by value together, so each is scanned once
    and only distinct values are shuffled.
    """
    columns_by_type: dict[DataType, list[str]] = {}
    for field in df.schema:
        columns_by_type.setdefault(field.dataType, []).append(field.name)

    def count_values(data_type: DataType, names: list[str]) -> DataFrame:
        value = col("value")
        is_numeric = isinstance(data_type, NumericType)
        number = (
            finite_or_null(value.cast("double"))
            if is_numeric
            else lit(None).cast("double")
        )
        unpivoted_df = df.select(posexplode(array(*names)).alias("index", "value"))
        return (
            unpivoted_df.groupBy("index", value)
            .count()
            .select(
                lit(names)[col("index")].alias("column_name"),
                lit(data_type.simpleString()).alias("data_type"),
                "count",
                value.isNull().alias("is_null"),
                (number if is_numeric else value).isNotNull().alias("is_usable"),
                number.alias("number"),
            )
        )

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    # List the columns from the schema so they still appear in the profile of an empty table.
    type_map = create_map(*(lit(text) for column in df.dtypes for text in column))
    schema_df = df.sparkSession.tvf.explode(type_map).toDF("column_name", "data_type")
    counts = reduce(
        DataFrame.unionByName,
        (count_values(*group) for group in columns_by_type.items()),
    )
    return (
        counts.unionByName(schema_df, allowMissingColumns=True)
        .groupBy("column_name", "data_type")
        .agg(
            count_rows_where(lit(True)).alias("row_count"),
            count_rows_where(col("is_null")).alias("null_count"),
            count_rows_where(~col("is_null") & ~col("is_usable")).alias(
                "non_finite_count"
            ),
            count_if("is_usable").alias("distinct_count"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )


def control_totals(
    label_column: str, tables: dict[str, tuple[DataFrame, Column]]
) -> DataFrame:
    """Return the row count and measure sum for each named table, including empty tables."""
    dfs = [
        df.select(
            lit(index).alias("id"), lit(True).alias("is_row"), measure.alias("value")
        )
        for index, (df, measure) in enumerate(tables.values())
    ]
    table_ids = dfs[0].sparkSession.range(len(dfs), numPartitions=1)
    return (
        reduce(DataFrame.union, dfs)
        .unionByName(table_ids, allowMissingColumns=True)
        .groupBy("id")
        .agg(count("is_row").alias("row_count"), F.sum("value").alias("measure_sum"))
        .select(
            lit([*tables])[col("id")].alias(label_column), "row_count", "measure_sum"
        )
    )
