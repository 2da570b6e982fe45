"""Export gold tables with legacy six-digit keys, and migrate such tables to the current keys.

Legacy facts store only surrogate keys, not names. When two dimension members collide on a short
key, their fact rows cannot be attributed to either and are quarantined.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    lit,
    nvl2,
    size,
)

from gustlake import schemas
from gustlake.functions import keys
from gustlake.operators import star
from gustlake.operators.joins import join_lookup
from gustlake.plans.gold import DAILY, HOURLY, MONTHLY_ANSWERS
from gustlake.plans.together import run_concurrently
from gustlake.schemas import Schema, to_ddl
from gustlake.sources import files
from gustlake.sources.lake import PLANNED_MONTHS, Gold, GoldState, compute_bucket_count
from gustlake.sources.table import Table

FACT_SCHEMAS = {HOURLY: schemas.FACT_HOURLY, DAILY: schemas.FACT_DAILY}
KEY_MAP_SCHEMA: Schema = {
    "dimension": "string",
    "name": "string",
    "detail": "string",
    "short_key": "int",
    "new_key": "bigint",
    "members_sharing": "bigint",
}


@dataclass(frozen=True)
class _Dimension:
    label: str
    table: str
    schema: Schema
    key: str
    names: tuple[str, ...]
    key_function: Callable[..., Column]

    @property
    def short_key(self) -> Column:
        return keys.short_key(concat_ws("_", *self.names))

    @property
    def new_key(self) -> Column:
        return self.key_function(*map(col, self.names))


CITY_DIMENSION = _Dimension(
    "city", "dim_city", schemas.DIM_CITY, "city_key", ("city_name",), keys.city_key
)
CONDITION_DIMENSION = _Dimension(
    "condition",
    "dim_weather_condition",
    schemas.DIM_WEATHER_CONDITION,
    "weather_key",
    ("weather_main", "weather_desc"),
    keys.weather_key,
)


def _referenced_dimensions(rows: DataFrame) -> list[_Dimension]:
    return [
        dimension
        for dimension in (CITY_DIMENSION, CONDITION_DIMENSION)
        if dimension.key in rows.columns
    ]


def _to_short_key_schema(schema: Schema) -> Schema:
    return schema | {
        key: "int"
        for key in (CITY_DIMENSION.key, CONDITION_DIMENSION.key)
        if key in schema
    }


def key_map_table(gold: Gold) -> Table:
    """Return the table mapping legacy keys to new keys for every city and condition."""
    return Table(
        gold.spark,
        f"{gold.location}/key_map",
        KEY_MAP_SCHEMA,
        order=("dimension", "short_key"),
    )


def quarantine_table(gold: Gold, fact_name: str) -> Table:
    """Return the table holding the unmodified legacy fact rows whose keys are ambiguous."""
    path = f"{gold.location}/quarantine/{fact_name}"
    return Table(
        gold.spark,
        path,
        _to_short_key_schema(FACT_SCHEMAS[fact_name]),
        order=(CITY_DIMENSION.key,),
    )


def write_short_key_gold(gold: Gold, location: str) -> None:
    """Export both fact tables and the city and condition dimensions with six-digit keys."""

    def write(name: str, rows: DataFrame, schema: Schema) -> None:
        rows.select(*schema).write.parquet(
            f"{location}/{name}", "overwrite", compression="snappy"
        )

    def write_dimension(dimension: _Dimension) -> None:
        members = gold.read(dimension.table).withColumn(
            dimension.key, dimension.short_key
        )
        write(dimension.table, members, dimension.schema)

    def write_fact(name: str) -> None:
        rows = gold.read(name)
        for dimension in _referenced_dimensions(rows):
            key = dimension.key
            short_key = dimension.short_key.alias("short")
            rows = star.join_dimension(
                rows, gold.read(dimension.table).select(key, short_key)
            )
            rows = rows.drop(key).withColumnRenamed("short", key)
        write(name, rows, FACT_SCHEMAS[name])

    dimension_steps = (
        partial(write_dimension, dimension)
        for dimension in (CITY_DIMENSION, CONDITION_DIMENSION)
    )
    run_concurrently(
        gold.spark,
        *dimension_steps,
        *(partial(write_fact, name) for name in FACT_SCHEMAS),
    )


def migrate_short_keys(
    spark: SparkSession, legacy_location: str, location: str
) -> Gold:
    """Build dimensions and facts with the current keys from only the legacy tables. Idempotent.

    A fact row is migrated if each of its keys resolves to exactly one dimension member; a null
    condition key maps to the unknown condition. All other rows are quarantined. The legacy tables
    are not modified.
    """

    def read_legacy(name: str, schema: Schema) -> DataFrame:
        return spark.read.schema(to_ddl(_to_short_key_schema(schema))).parquet(
            files.escape_glob(f"{legacy_location}/{name}")
        )

    cities, conditions = (
        read_legacy(dim.table, dim.schema)
        for dim in (CITY_DIMENSION, CONDITION_DIMENSION)
    )
    facts = {name: read_legacy(name, schema) for name, schema in FACT_SCHEMAS.items()}
    gold = Gold(spark, location)
    num_buckets = compute_bucket_count(facts[HOURLY].count(), PLANNED_MONTHS)
    gold.save(GoldState(num_buckets, outdated=MONTHLY_ANSWERS))
    key_map_table(gold).overwrite(
        _build_key_map(CITY_DIMENSION, cities).union(
            _build_key_map(CONDITION_DIMENSION, conditions)
        )
    )

    cities_with_null_ts = cities.withColumn("position_ts", lit(None).cast("timestamp"))
    null_condition_df = (
        facts[HOURLY].filter(col(CONDITION_DIMENSION.key).isNull()).limit(1)
    )
    unknown_member = null_condition_df.select(
        CONDITION_DIMENSION.key, lit(keys.UNKNOWN), lit(keys.UNKNOWN)
    )
    run_concurrently(
        spark,
        partial(_migrate_dimension, gold, CITY_DIMENSION, cities_with_null_ts),
        partial(
            _migrate_dimension,
            gold,
            CONDITION_DIMENSION,
            conditions.union(unknown_member),
        ),
        partial(gold.table("dim_date").overwrite, star.date_dimension(facts[DAILY])),
        *(partial(_migrate_fact, gold, name, rows) for name, rows in facts.items()),
    )
    return gold


def _migrate_dimension(gold: Gold, dimension: _Dimension, members: DataFrame) -> None:
    rekeyed_df = members.withColumn(dimension.key, dimension.new_key).distinct()
    gold.table(dimension.table).overwrite(
        star.assert_unique_key(rekeyed_df, dimension.key)
    )


def _migrate_fact(gold: Gold, name: str, rows: DataFrame) -> None:
    unique_key_map = key_map_table(gold).read().filter("members_sharing = 1")
    new_keys = {}
    for dimension in _referenced_dimensions(rows):
        lookup_df = unique_key_map.filter(col("dimension") == dimension.label).select(
            "short_key", "new_key"
        )
        rows = join_lookup(
            rows, lookup_df.toDF(dimension.key, dimension.label), [dimension.key]
        )
        new_keys[dimension.key] = col(dimension.label)
    if CONDITION_DIMENSION.key in new_keys:
        unknown_key = keys.weather_key(lit(None), lit(None))
        new_keys[CONDITION_DIMENSION.key] = nvl2(
            CONDITION_DIMENSION.key, CONDITION_DIMENSION.label, unknown_key
        )
    is_resolved = size(array_compact(array(*new_keys.values()))) == len(new_keys)
    migrated_df = rows.filter(is_resolved).withColumns(new_keys | {"revision": lit(0)})
    run_concurrently(
        gold.spark,
        partial(gold.table(name).overwrite, migrated_df),
        partial(quarantine_table(gold, name).overwrite, rows.filter(~is_resolved)),
    )


def _build_key_map(dimension: _Dimension, members: DataFrame) -> DataFrame:
    name, detail, *_ = *dimension.names, lit("")
    members_per_key = count("*").over(Window.partitionBy(dimension.key))
    key_map = members.select(
        lit(dimension.label),
        name,
        detail,
        dimension.key,
        dimension.new_key,
        members_per_key,
    )
    return key_map.toDF(*KEY_MAP_SCHEMA)


def summarise_migration(gold: Gold) -> DataFrame:
    """Return the key map with counts of migrated and quarantined hourly facts per short key."""
    outcomes = {
        "rows_migrated": (gold.read(HOURLY), "new_key"),
        "rows_quarantined": (quarantine_table(gold, HOURLY).read(), "short_key"),
    }

    def with_count(key_map: DataFrame, outcome: str) -> DataFrame:
        rows, join_key = outcomes[outcome]
        key_columns = [
            col(dimension.key).alias(dimension.label)
            for dimension in (CITY_DIMENSION, CONDITION_DIMENSION)
        ]
        counts = (
            rows.unpivot([], key_columns, "dimension", join_key)
            .groupBy("dimension", join_key)
            .count()
        )
        return key_map.join(
            counts.withColumnRenamed("count", outcome), ["dimension", join_key], "left"
        )

    summary_df = reduce(with_count, outcomes, key_map_table(gold).read())
    return summary_df.select(*KEY_MAP_SCHEMA, *outcomes).fillna(0, [*outcomes])
