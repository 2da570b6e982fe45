"""Build the gold tables from silver: in full, for a selection, or incrementally.

A single pass summarises silver, yielding the dimensions and the row counts used to plan scoring.
Scores are computed once and stored in the hourly fact table. Everything else is aggregated from
the stored facts, and independent tables are written concurrently.
"""

from __future__ import annotations

import datetime as dt
import math
from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, timestamp_micros, unix_micros

from gustlake.functions.keys import city_key
from gustlake.operators import answers, star
from gustlake.operators.dedup import keep_latest
from gustlake.operators.groups import GroupSelection
from gustlake.operators.percentiles import PartitioningHints
from gustlake.operators.scoring import BOUND_KEYS, Scoring
from gustlake.operators.selection import Selection
from gustlake.plans.together import run_concurrently
from gustlake.schemas import FACT_HOURLY, SILVER
from gustlake.session import get_broadcast_threshold
from gustlake.sources.lake import (
    COMPARISON_TABLE,
    PLANNED_MONTHS,
    Gold,
    GoldState,
    compute_bucket_count,
)
from gustlake.sources.scratch import ScratchSpace, materialized
from gustlake.sources.table import ROWS_PER_FILE, Table, city_shard

HOURLY = "fact_weather_hourly"
DAILY = "fact_weather_daily"
BY_CONDITION = "score_by_condition"
DIMENSIONS = {
    "dim_date": lambda summary_df: star.date_dimension(
        star.dates_from_summary(summary_df)
    ),
    "dim_city": star.city_dimension,
    "dim_weather_condition": star.condition_dimension,
}
SOLAR = "solar_hour_by_month"
WIND = "wind_hour_by_month"
DAY_RANKINGS = {
    "best_days": answers.best_days,
    "worst_days": answers.worst_days,
    "hottest_days": answers.hottest_days,
    "coldest_days": answers.coldest_days,
}
MONTHLY_ANSWERS = (SOLAR, WIND, BY_CONDITION, *DAY_RANKINGS)
ANSWERS = (*MONTHLY_ANSWERS, COMPARISON_TABLE)

# The silver columns required to build gold.
GOLD_INPUT_COLUMNS = (
    *(
        "city",
        "lat",
        "lon",
        "weather_main",
        "weather_desc",
        "solar_potential_raw",
        "etl_run_ts",
    ),
    *(name for name in FACT_HOURLY if name in SILVER),
)

# Target row count per calendar month and city shard, the unit that is scored and written together.
ROWS_PER_SHARE = 300_000
# A refresh materializes stale rows before scoring if they are at most this fraction of those scanned.
MAX_COPY_FRACTION = 0.25


@dataclass(frozen=True)
class GoldOptions:
    """Gold build options. The year-over-year ``compare_date`` defaults to the latest fact date."""

    compare_date: dt.date | None = None
    top_k: int = answers.TOP_DAYS
    only_answers: tuple[str, ...] = ANSWERS
    rows_per_file: int = ROWS_PER_FILE
    scoring: Scoring = Scoring()

    def __post_init__(self) -> None:
        unknown = [name for name in self.only_answers if name not in ANSWERS]
        if unknown:
            raise ValueError(f"unknown answers {unknown}; choose from {list(ANSWERS)}")
        if self.top_k < 1 or self.rows_per_file < 1:
            raise ValueError("top-k and the rows per file must be at least 1")

    @property
    def skipped_answers(self) -> list[str]:
        return [name for name in MONTHLY_ANSWERS if name not in self.only_answers]


def build_gold(
    silver: DataFrame,
    location: str,
    options: GoldOptions = GoldOptions(),
    selection: Selection = Selection(),
) -> Gold:
    """Write the three dimensions, both fact tables and the answer tables. Idempotent.

    With a selection, only the selected rows are used, including for percentile bounds. Their
    city-months are replaced in the fact and answer tables, and the dimensions are upserted.
    """
    gold = Gold(silver.sparkSession, location, options.rows_per_file)
    if not selection.is_everything:
        if _update_city_months(silver.filter(selection.condition()), gold, options):
            _refresh_stale_answers(gold, options)
        return gold

    with materialized(star.summarise_silver(silver)) as summary_df:
        month_stats = (
            summary_df.groupBy("event_month")
            .agg(F.sum("count"), F.max("newest"))
            .collect()
        )
        month_counts = {month: row_count for month, row_count, _ in month_stats}
        num_buckets = compute_bucket_count(sum(month_counts.values()), PLANNED_MONTHS)
        gold.save(GoldState(num_buckets, outdated=MONTHLY_ANSWERS))
        _FullRun(gold, options, 0, month_counts).publish(silver, summary_df)
    watermark = max((loaded_at for _, _, loaded_at in month_stats), default=None)
    gold.save(
        replace(gold.state, read_until=watermark, outdated=options.skipped_answers)
    )
    return gold


def refresh_gold(
    silver: DataFrame, location: str, options: GoldOptions = GoldOptions()
) -> Gold:
    """Incrementally update gold with the silver rows loaded after its watermark. Idempotent.

    Percentile bounds are computed per city and calendar month across all years, so only the groups
    with new rows are rescored, each in full. Requested answer tables are brought up to date even
    if there are no new rows.
    """
    gold = Gold(silver.sparkSession, location, options.rows_per_file)
    if gold.state.read_until is None:
        return build_gold(silver, location, options)

    new_df = silver.filter(
        col("etl_run_ts") > timestamp_micros(lit(gold.state.read_until))
    )
    latest_load = unix_micros(F.max("etl_run_ts")).alias("newest")
    with ScratchSpace(silver.sparkSession) as scratch:
        affected_df = scratch.store(new_df.groupBy(*BOUND_KEYS).agg(latest_load))
        watermark, months = affected_df.agg(
            F.max("newest"), collect_set("event_month")
        ).first()
        if watermark is not None:
            candidate_df = silver.filter(Selection(months=tuple(months)).condition())
            groups = GroupSelection.of(affected_df.drop("newest"))
            stale_df = groups.within(candidate_df.select(*GOLD_INPUT_COLUMNS))
            needs_shuffle = groups.key_bytes > get_broadcast_threshold(
                silver.sparkSession
            )
            if (
                needs_shuffle
                or stale_df.count() <= MAX_COPY_FRACTION * candidate_df.count()
            ):
                stale_df = scratch.store(stale_df)
            _update_city_months(stale_df, gold, options)
            gold.save(replace(gold.state, read_until=watermark))
    _refresh_stale_answers(gold, options)
    return gold


def _update_city_months(silver: DataFrame, gold: Gold, options: GoldOptions) -> bool:
    """Replace the city-months present in ``silver`` and return whether there were any.

    Answer tables that are already stale are left to :func:`_refresh_stale_answers`. All answer
    tables are marked stale until the run completes.
    """
    previous_state = gold.state
    current_answers = tuple(
        name for name in options.only_answers if name not in previous_state.outdated
    )
    run_options = replace(options, only_answers=current_answers)
    with materialized(star.summarise_silver(silver)) as summary_df:
        if summary_df.isEmpty():
            return False
        gold.save(replace(previous_state, outdated=MONTHLY_ANSWERS, compared=()))
        _IncrementalRun(
            gold, run_options, previous_state.revision + 1, summary_df
        ).publish(silver, summary_df)
    stale_answers = run_options.skipped_answers
    gold.save(
        replace(
            gold.state, revision=previous_state.revision + 1, outdated=stale_answers
        )
    )
    return True


def _refresh_stale_answers(gold: Gold, options: GoldOptions) -> None:
    """Rebuild requested stale answers from the stored facts, then write the comparison snapshot."""
    stale_answers = tuple(
        name for name in options.only_answers if name in gold.state.outdated
    )
    if stale_answers:
        run = _FullRun(
            gold, replace(options, only_answers=stale_answers), gold.state.revision, {}
        )
        run_concurrently(gold.spark, run.answer_from_hours, run.answer_from_days)
        gold.save(
            replace(
                gold.state, outdated=sorted({*gold.state.outdated} - {*stale_answers})
            )
        )
    _write_comparison_snapshot(gold, options)


def _write_comparison_snapshot(gold: Gold, options: GoldOptions) -> None:
    """Write a date's year-over-year snapshot from all daily facts, unless it is already current."""
    if COMPARISON_TABLE not in options.only_answers:
        return
    daily_df = gold.read(DAILY)
    date = options.compare_date or daily_df.agg(F.max("event_date")).first()[0]
    if date is not None and str(date) not in gold.state.compared:
        comparison_df = answers.day_vs_last_year(daily_df, date, "city_key")
        gold.write_snapshot(
            star.with_city_names(comparison_df, gold.read("dim_city")), date
        )
        gold.save(replace(gold.state, compared=[*gold.state.compared, str(date)]))


@dataclass(frozen=True)
class _GoldRun(ABC):
    """One build of the dimensions, facts and monthly answers. Subclasses define the write mode."""

    gold: Gold
    options: GoldOptions
    revision: int

    @abstractmethod
    def store(self, table: Table, df: DataFrame) -> None:
        """Write this run's rows to a fact or answer table."""

    @abstractmethod
    def stored(self, table: Table) -> DataFrame:
        """Read back the rows this run wrote to a table."""

    @abstractmethod
    def store_members(self, table: Table, members: DataFrame) -> None:
        """Write the dimension members found in this run."""

    @abstractmethod
    def store_hours(
        self, table: Table, silver: DataFrame, summary_df: DataFrame
    ) -> None:
        """Score the silver rows and write them as this run's hourly facts."""

    def publish(self, silver: DataFrame, summary_df: DataFrame) -> None:
        def store_dimension(name: str) -> None:
            self.store_members(self.gold.table(name), DIMENSIONS[name](summary_df))

        def publish_daily_tables() -> None:
            daily_df = star.daily_facts(self.stored(hourly_table), "city_key")
            self.store(
                self.gold.table(DAILY),
                daily_df.withColumn("revision", lit(self.revision)),
            )
            write_snapshot = partial(
                _write_comparison_snapshot, self.gold, self.options
            )
            run_concurrently(spark, self.answer_from_days, write_snapshot)

        spark = self.gold.spark
        hourly_table = self.gold.table(HOURLY)
        dimension_steps = (partial(store_dimension, name) for name in DIMENSIONS)
        run_concurrently(
            spark,
            partial(self.store_hours, hourly_table, silver, summary_df),
            *dimension_steps,
        )
        run_concurrently(spark, publish_daily_tables, self.answer_from_hours)

    def answer_from_hours(self) -> None:
        answers_by_step = {
            self._profile_hours: (SOLAR, WIND),
            self._score_conditions: (BY_CONDITION,),
        }
        required_steps = [
            step for step, names in answers_by_step.items() if self._asked_for(names)
        ]
        if required_steps:
            hourly_df = self.stored(self.gold.table(HOURLY))
            run_concurrently(
                self.gold.spark, *(partial(step, hourly_df) for step in required_steps)
            )

    def answer_from_days(self) -> None:
        if names := self._asked_for(DAY_RANKINGS):
            daily_df = self.stored(self.gold.table(DAILY))
            top_k = self.options.top_k
            self._answer(
                {
                    name: DAY_RANKINGS[name](daily_df, top_k, "city_key")
                    for name in names
                }
            )

    def _profile_hours(self, hourly_df: DataFrame) -> None:
        with materialized(
            answers.hourly_solar_wind_profiles(hourly_df, "city_key")
        ) as profiles:
            self._answer({SOLAR: profiles.dropna(subset="obs_days"), WIND: profiles})

    def _score_conditions(self, hourly_df: DataFrame) -> None:
        enriched_df = star.join_dimension(
            hourly_df, self.gold.read("dim_weather_condition")
        )
        self._answer(
            {BY_CONDITION: answers.score_by_condition(enriched_df, "city_key")}
        )

    def _asked_for(self, names: Iterable[str]) -> list[str]:
        return [name for name in names if name in self.options.only_answers]

    def _answer(self, answer_dfs: dict[str, DataFrame]) -> None:
        def store_answer(name: str) -> None:
            enriched_df = star.with_city_names(
                answer_dfs[name], self.gold.read("dim_city")
            )
            self.store(self.gold.table(name), enriched_df)

        requested_answers = self._asked_for(answer_dfs)
        run_concurrently(
            self.gold.spark,
            *(partial(store_answer, name) for name in requested_answers),
        )


@dataclass(frozen=True)
class _FullRun(_GoldRun):
    """Overwrites the tables. ``month_sizes`` maps each calendar month to its silver row count."""

    month_sizes: dict[int, int]

    def store(self, table: Table, df: DataFrame) -> None:
        table.overwrite(df)

    def stored(self, table: Table) -> DataFrame:
        return table.read()

    def store_members(self, table: Table, members: DataFrame) -> None:
        table.overwrite(star.assert_unique_key(members, members.columns[0]))

    def store_hours(
        self, table: Table, silver: DataFrame, summary_df: DataFrame
    ) -> None:
        _overwrite_hourly_facts(
            table, silver, self.options.scoring, summary_df, self.month_sizes
        )


@dataclass(frozen=True)
class _IncrementalRun(_GoldRun):
    """Replaces only the city-months listed in ``outlined``, the silver summary."""

    outlined: DataFrame

    def store(self, table: Table, df: DataFrame) -> None:
        table.replace(df, self._scope_in(table))

    def stored(self, table: Table) -> DataFrame:
        return table.read_matching(self._scope_in(table))

    def store_members(self, table: Table, members: DataFrame) -> None:
        def upsert_members(existing_df: DataFrame) -> DataFrame:
            combined_df = existing_df.withColumn("is_new", lit(False)).unionByName(
                members.withColumn("is_new", lit(True))
            )
            order_columns = [
                column
                for column in ("position_ts", "is_new")
                if column in combined_df.columns
            ]
            return star.assert_unique_key(
                keep_latest(combined_df, table.order, order_columns), members.columns[0]
            )

        table.merge(members.select(members.columns[0]), upsert_members)

    def store_hours(
        self, table: Table, silver: DataFrame, summary_df: DataFrame
    ) -> None:
        scoring = self.options.scoring
        month_counts = _collect_month_counts(summary_df)
        if sum(month_counts.values()) <= ROWS_PER_SHARE:
            self.store(
                table, star.hourly_facts(silver, scoring, PartitioningHints(summary_df))
            )
        else:
            hourly_df = _score_and_repartition(
                table, silver, scoring, summary_df, month_counts
            )
            table.replace(hourly_df, self._scope_in(table), gathered=True)

    def _scope_in(self, table: Table) -> DataFrame:
        city = city_key(col("city")) if table.order[0] == "city_key" else col("city")
        city_months = self.outlined.select(city, "event_year", "event_month").distinct()
        return city_months.toDF(table.order[0], *table.folders)


def write_hourly_facts(
    table: Table, silver: DataFrame, scoring: Scoring = Scoring()
) -> None:
    """Score the silver rows and overwrite the hourly fact table, leaving other tables unchanged."""
    with materialized(silver.groupBy(*BOUND_KEYS).count()) as group_counts:
        _overwrite_hourly_facts(
            table, silver, scoring, group_counts, _collect_month_counts(group_counts)
        )


def _collect_month_counts(group_counts: DataFrame) -> dict[int, int]:
    return dict(group_counts.groupBy("event_month").sum("count").collect())


def _overwrite_hourly_facts(
    table: Table,
    silver: DataFrame,
    scoring: Scoring,
    group_counts: DataFrame,
    month_counts: dict[int, int],
) -> None:
    table.overwrite(
        _score_and_repartition(table, silver, scoring, group_counts, month_counts),
        gathered=True,
    )


def _score_and_repartition(
    table: Table,
    silver: DataFrame,
    scoring: Scoring,
    group_counts: DataFrame,
    month_counts: dict[int, int],
) -> DataFrame:
    """Score the rows and partition them for writing, using at most one shuffle.

    Repartitioning by calendar month and city shard gives each task all the rows needed for its
    cities' percentile bounds, and only a few output partitions. Larger months get more shards.
    No shuffle is needed if the input is partitioned by month and the bounds are broadcast.
    """
    shards_per_bucket = (
        month_counts.get(month, 1) / table.buckets / ROWS_PER_SHARE
        for month in range(13)
    )
    shard_counts = [table.buckets * math.ceil(count) for count in shards_per_bucket]
    shard = city_shard(city_key(col("city")), lit(shard_counts)[col("event_month")])
    num_partitions = math.ceil(sum(month_counts.values()) / ROWS_PER_SHARE)
    input_files = silver.inputFiles()
    is_partitioned = bool(input_files) and all(
        "/event_month=" in path for path in input_files
    )
    hints = PartitioningHints(
        group_counts,
        ("event_month", "share"),
        num_partitions,
        is_partitioned and table.buckets == 1,
    )
    return star.hourly_facts(silver.withColumn("share", shard), scoring, hints)
