"""Check physical plan properties that matter at scale but are not visible in small results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from gustlake.operators import answers, timeline
from gustlake.plans.gold import build_gold, write_hourly_facts
from gustlake.queries import bronze, gold, live, reports
from gustlake.queries.silver import silver_history_load
from gustlake.queries.silver_sql import SILVER_HISTORY_LOAD
from gustlake.queries.stages import daily_rows, hourly_rows, silver_rows
from gustlake.session import BROADCAST_BYTES, GROUP_ROWS
from gustlake.sources.inputs import read_table, spread
from gustlake.sources.lake import Gold, GoldState
from gustlake.sources.scratch import ScratchSpace
from tests.comparing import assert_matches_sql, assert_rows_equal, list_data_files


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count(node: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node}", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("answer", "facts"),
    [
        (answers.solar_hour_by_month, hourly_rows),
        (answers.wind_hour_by_month, hourly_rows),
        (answers.score_by_condition, hourly_rows),
        (answers.best_days, daily_rows),
        (answers.every_day_vs_last_year, daily_rows),
    ],
)
def test_analytical_query_uses_one_scan_and_one_shuffle(
    spark, tiny_dir, plan_of, answer, facts
):
    plan = plan_of(answer(facts(spark, tiny_dir)))
    assert (count("Scan parquet", plan), count("Exchange", plan)) == (1, 1)
    assert "Join" not in plan and "weather_desc" not in plan


def test_small_bounds_table_is_broadcast(spark, configure, small_dir, plan_of):
    configure(GROUP_ROWS, 500)
    plan = plan_of(gold.hourly_scores(spark, small_dir))
    assert "BroadcastHashJoin LeftOuter" in plan and "Window" not in plan


def test_only_non_skewed_groups_are_shuffled_above_broadcast_threshold(
    spark, configure, small_dir, plan_of
):
    configure(GROUP_ROWS, 500)
    configure(BROADCAST_BYTES, 10_000)
    plan = plan_of(gold.hourly_scores(spark, small_dir))
    assert count("Window", plan) == 1 and "Join type: LeftAnti" in plan
    assert "SortMergeJoin" not in plan
    assert re.search(r"PushedFilters: .*(In|EqualTo)\(city", plan)


def test_lookup_above_threshold_is_not_broadcast(spark, configure, tiny_dir, plan_of):
    configure(BROADCAST_BYTES, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "Broadcast" not in plan_of(gold.daily_scores_approx(spark, tiny_dir))


@pytest.mark.parametrize(
    "query",
    [
        reports.best_worst_summary,
        live.feed_health_approx,
        reports.peak_hours,
        reports.monthly_temperature_extremes,
    ],
)
def test_input_is_scanned_and_parsed_once_without_python_udfs(
    spark, tiny_dir, plan_of, query
):
    plan = plan_of(query(spark, tiny_dir))
    assert count("Scan parquet", plan) == 1
    assert len(re.findall("from_json|parseJson", plan)) <= 1 and "Python" not in plan


def test_upload_is_split_once_and_each_record_parsed_once(spark, tiny_dir, plan_of):
    plan = plan_of(bronze.history_records(spark, tiny_dir))
    assert (
        count("Scan parquet", plan),
        plan.count("ltrim("),
        plan.count("StructField(dt,"),
    ) == (1, 1, 1)
    assert "Python" not in plan and "Arrow" not in plan


def test_load_does_not_shuffle_raw_json_with_broadcast_disabled(
    spark, configure, tiny_dir, plan_of, monkeypatch
):
    configure(BROADCAST_BYTES, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plans, original_store = [], ScratchSpace.store

    def capture_plan_and_store(scratch, df):
        plans.append(plan_of(df))
        return original_store(scratch, df)

    monkeypatch.setattr(ScratchSpace, "store", capture_plan_and_store)
    assert_matches_sql(
        silver_history_load(spark, tiny_dir), SILVER_HISTORY_LOAD, tiny_dir
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", "".join(plans))
    assert shuffle_inputs and not any("body" in columns for columns in shuffle_inputs)
    assert sum("body" in plan for plan in plans) == 1


@pytest.mark.parametrize(("group_rows", "scans"), [(10**6, 2), (700, 3)])
def test_gold_build_without_skew_scans_silver_at_most_three_times(
    spark, configure, tiny_dir, tmp_path, group_rows, scans
):
    configure(GROUP_ROWS, group_rows)
    silver_df = silver_rows(spark, tiny_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    build_gold(silver_df.mapInArrow(count_rows, silver_df.schema), str(tmp_path))
    assert rows_read.value == scans * silver_df.count()


def test_flattening_codegen_stays_below_jit_method_size_limit(
    spark, configure, tiny_dir, capsys
):
    configure("spark.sql.adaptive.enabled", False)
    bronze.history_records(spark, tiny_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000


def test_scoring_shuffle_produces_one_file_per_small_partition(
    spark, configure, tiny_dir, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    gold_tables = Gold(spark, str(tmp_path))
    gold_tables.save(GoldState(hourly_buckets=2))
    fact_table = gold_tables.table("fact_weather_hourly")
    silver_df = silver_rows(spark, tiny_dir)
    write_hourly_facts(fact_table, silver_df)
    data_files = list_data_files(fact_table.path)
    assert len(data_files) == len({file.parent for file in data_files})
    assert fact_table.read().count() == silver_df.count()


def test_sharding_a_month_does_not_change_scores(
    spark, tiny_dir, tmp_path, monkeypatch
):
    silver_df = silver_rows(spark, tiny_dir)
    unsharded, sharded = (
        Gold(spark, f"{tmp_path}/{n}").table("fact_weather_hourly") for n in range(2)
    )
    write_hourly_facts(unsharded, silver_df)
    monkeypatch.setattr("gustlake.plans.gold.ROWS_PER_SHARE", 100)
    write_hourly_facts(sharded, silver_df)
    assert_rows_equal(sharded.read(), unsharded.read())


def test_repartitions_only_scans_with_too_few_splits(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert spread(partitioned_df) is partitioned_df
    assert (
        spread(spark.range(100, numPartitions=1)).rdd.getNumPartitions() == parallelism
    )


def make_constant_readings(spark, num_cities: int):
    """Generate one day of constant hourly readings for each of `num_cities` cities."""
    return spark.range(24 * num_cities).selectExpr(
        "string(id div 24) AS city",
        "timestamp_seconds(id % 24 * 3600) AS event_ts",
        "1D AS temp",
    )


def max_cities_per_task(df) -> int:
    city_partitions = df.select("city", spark_partition_id().alias("task")).toPandas()
    return city_partitions.groupby("task")["city"].nunique().max()


def test_hourly_grid_partition_size_stays_bounded_with_many_cities(spark, configure):
    configure(GROUP_ROWS, 24 * 50)
    grid_df = timeline.hourly_grid(make_constant_readings(spark, 1500))
    assert grid_df.count() == 24 * 1500 and max_cities_per_task(grid_df) <= 2 * 50


def test_stuck_run_partition_size_stays_bounded_with_skewed_city(spark, configure):
    configure(GROUP_ROWS, 24 * 50)
    skewed_df = make_constant_readings(spark, 60).withColumn("city", lit("busy"))
    runs_df = timeline.find_stuck_runs(
        make_constant_readings(spark, 1500).union(skewed_df), {"temp": 12}
    )
    assert_rows_equal(runs_df.groupBy("hour_count").count(), [(24, 1501)])
    assert max_cities_per_task(runs_df) <= 2 * 50
