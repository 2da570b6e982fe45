"""The command line: one subcommand per job."""

from __future__ import annotations

import logging
from argparse import Action, ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gustlake.operators.answers import TOP_DAYS
from gustlake.operators.scoring import Scoring, exact_bounds
from gustlake.operators.selection import Selection, split_list
from gustlake.plans.audit import audit_silver
from gustlake.plans.cleanup import clean_up
from gustlake.plans.export import export_by_city
from gustlake.plans.gold import ANSWERS, GoldOptions, build_gold, refresh_gold
from gustlake.plans.migration import migrate_short_keys, write_short_key_gold
from gustlake.plans.report import build_reports, write_reports
from gustlake.plans.schedule import RETRY_SECONDS, rebuild_lake, run_day
from gustlake.plans.silver import Mode, adopt_silver, load_silver, parse_date
from gustlake.plans.summaries import summarise_wind
from gustlake.queries.catalog import CATALOG
from gustlake.session import SHUFFLE_PARTITIONS, create_job_session
from gustlake.sources.bronze import CityChoice
from gustlake.sources.inputs import preview, read_parquet_recursive
from gustlake.sources.lake import Gold, Lake, SilverLayout, silver_table
from gustlake.sources.live import KafkaTopic, MessageLog, MessageSource
from gustlake.sources.scratch import materialized
from gustlake.sources.table import ROWS_PER_FILE, Table, Version
from gustlake.streaming import api_days, archive, hourly, readings, sessions, wind
from gustlake.streaming.sinks import DAILY_TRIGGER_SECONDS, await_termination

CONSUMERS = {
    "archive": archive.archive_messages,
    "validated-archive": archive.validate_messages,
    "readings": readings.keep_distinct_readings,
    "conditions": readings.keep_latest_conditions,
    "hourly": hourly.keep_hourly_summary,
    "final-hours": hourly.publish_final_hours,
    "sessions": sessions.keep_poll_sessions,
}


def _read_cities(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.parquet(args.cities_table)


def _silver_layout(args: Namespace) -> SilverLayout | None:
    return (
        None if args.planned_rows is None else SilverLayout.for_rows(args.planned_rows)
    )


def _gold_options(args: Namespace) -> GoldOptions:
    return GoldOptions(
        compare_date=getattr(args, "compare_date", None),
        top_k=args.top_k,
        only_answers=args.only_answers,
        rows_per_file=args.max_records_per_file,
        scoring=Scoring(accuracy=args.percentile_accuracy),
    )


def _read_selected_silver(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, Selection]:
    selection = Selection.parse(args.years_keep, args.months_keep, args.cities)
    return silver_table(spark, args.silver).read(selection.cities or None), selection


def _message_source(args: Namespace) -> MessageSource:
    if args.log:
        return MessageLog(args.log, not args.from_start, args.files_per_batch)
    if not args.topic:
        raise ValueError("--kafka needs a --topic")
    return KafkaTopic(args.kafka, args.topic, skip_backlog=not args.from_start)


def silver(spark: SparkSession, args: Namespace) -> None:
    """Load uploads or API readings into silver."""
    dates = args.date if args.mode == Mode.DAY else args.ingest_date
    cities = CityChoice(_read_cities(spark, args), args.city)
    print(
        load_silver(
            spark,
            args.mode,
            args.bronze,
            args.silver,
            cities,
            dates,
            _silver_layout(args),
        )
    )


def adopt(spark: SparkSession, args: Namespace) -> None:
    """Start a silver table from observations stored in another layout."""
    adopt_silver(
        spark.read.parquet(args.observations), args.silver, _silver_layout(args)
    )


def gold(spark: SparkSession, args: Namespace) -> None:
    """Build the dimensions, facts and answers from silver."""
    rows, selection = _read_selected_silver(spark, args)
    build_gold(rows, args.gold, _gold_options(args), selection)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Rescore only what has been loaded into silver since the last gold run."""
    refresh_gold(
        silver_table(spark, args.silver).read(), args.gold, _gold_options(args)
    )


def daily(spark: SparkSession, args: Namespace) -> None:
    """Load one day of API readings, then update gold."""
    lake = Lake(args.bronze, args.silver, args.gold)
    cities = _read_cities(spark, args)
    options = _gold_options(args)
    print(
        run_day(
            spark,
            lake,
            cities,
            args.date,
            options,
            args.incremental,
            args.retry_seconds,
        )
    )


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Make silver and gold from everything in bronze."""
    lake = Lake(args.bronze, args.silver, args.gold)
    print(
        *rebuild_lake(spark, lake, _read_cities(spark, args), _gold_options(args)),
        sep="\n",
    )


def summarise(spark: SparkSession, args: Namespace) -> None:
    """Store monthly sketches of wind power, for percentiles over any months."""
    rows, selection = _read_selected_silver(spark, args)
    summarise_wind(rows, args.output, selection)


def report(spark: SparkSession, args: Namespace) -> None:
    """Write the report tables from the gold answers."""
    year_month = args.month and (args.month.year, args.month.month)
    built = build_reports(spark, args.gold, args.cities, args.compare, year_month)
    write_reports(spark, built, args.output)


def export(spark: SparkSession, args: Namespace) -> None:
    """Copy gold to plain Parquet with a folder per city."""
    export_by_city(
        Gold(spark, args.gold, args.max_records_per_file), args.output, args.cities
    )


def export_short_keys(spark: SparkSession, args: Namespace) -> None:
    """Copy the facts and their dimensions with six-digit keys, for readers that need those."""
    write_short_key_gold(Gold(spark, args.gold), args.output)


def migrate(spark: SparkSession, args: Namespace) -> None:
    """Give facts with six-digit keys the current ones, and set the ambiguous facts aside."""
    migrate_short_keys(spark, args.old, args.gold)


def cleanup(spark: SparkSession, args: Namespace) -> None:
    """Move implausible measurements from silver to a quarantine, and bring gold in line."""
    clean_up(spark, args.silver, args.gold, _gold_options(args))


def audit(spark: SparkSession, args: Namespace) -> None:
    """List the readings in bronze that silver lacks or holds otherwise."""
    days = audit_silver(
        spark, args.bronze, args.silver, _read_cities(spark, args), args.output
    )
    days.groupBy().sum().show()


def relayout(spark: SparkSession, args: Namespace) -> None:
    """Write silver anew in few, well-filled files, laid out for its present or a planned size."""
    layout = _silver_layout(args) or SilverLayout.for_rows(
        silver_table(spark, args.silver).read().count()
    )
    silver_table(spark, args.silver, layout).compact()


def consume(spark: SparkSession, args: Namespace) -> None:
    """Archive the live feed, or keep a table current from it."""
    await_termination(
        CONSUMERS[args.job](
            spark, _message_source(args), args.output, args.trigger_seconds
        )
    )


def live_silver(spark: SparkSession, args: Namespace) -> None:
    """Upsert the live feed into silver."""
    table = silver_table(spark, args.silver)
    cities = _read_cities(spark, args)
    source = _message_source(args)
    await_termination(
        readings.feed_silver(
            spark, source, args.output, table, cities, args.trigger_seconds
        )
    )


def live_wind(spark: SparkSession, args: Namespace) -> None:
    """Score live wind readings against the history in silver."""
    source = _message_source(args)
    with materialized(exact_bounds(silver_table(spark, args.silver).read())) as bounds:
        await_termination(
            wind.score_live_wind(
                spark, source, args.output, bounds, args.trigger_seconds
            )
        )


def watch_api(spark: SparkSession, args: Namespace) -> None:
    """Keep daily weather figures current as API files land."""
    cities = _read_cities(spark, args)
    pace = (args.trigger_seconds, args.files_per_batch)
    await_termination(
        api_days.maintain_api_daily_weather(
            spark, args.files, args.output, cities, *pace
        )
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Bring a compacted copy of the message archive up to date."""
    live = archive.read_archive(spark, args.archive)
    archive.compact_archive(live, args.output, args.max_records_per_file)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of the input tables; store or print its result."""
    result = CATALOG[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows)


def show(spark: SparkSession, args: Namespace) -> None:
    """Print the columns, the row count and some rows of any Parquet table."""
    version = Version.of(spark, args.table)
    if version is None:
        rows = read_parquet_recursive(spark, args.table, args.plain_folders)
    else:
        rows = Table(spark, args.table, version.schema).read()
    rows.printSchema()
    print(f"{rows.count()} rows")
    preview(rows, args.rows, args.last_by).show(args.rows)


def _option_group(*locations: str) -> ArgumentParser:
    """A group of options that several commands share, starting with required locations."""
    group = ArgumentParser(add_help=False)
    for name in locations:
        group.add_argument(f"--{name}", required=True, metavar="PATH")
    return group


def _layout_options() -> ArgumentParser:
    group = _option_group("silver")
    group.add_argument(
        "--planned-rows", type=int, help="the size to lay the table out for"
    )
    return group


def _selection_options() -> ArgumentParser:
    group = _option_group()
    for name in ("--years-keep", "--months-keep", "--cities"):
        group.add_argument(name, metavar="A,B", help="default: all")
    return group


def _gold_job_options(compare_date: bool = True) -> ArgumentParser:
    group = _option_group("silver", "gold")
    if compare_date:
        group.add_argument(
            "--compare-date", type=parse_date, help="default: the latest date"
        )
    group.add_argument("--top-k", type=int, default=TOP_DAYS)
    group.add_argument(
        "--only-answers", type=split_list, default=ANSWERS, metavar="A,B"
    )
    group.add_argument("--max-records-per-file", type=int, default=ROWS_PER_FILE)
    group.add_argument("--percentile-accuracy", type=int, help="use approximate bounds")
    return group


def _trigger_options() -> ArgumentParser:
    group = _option_group("output")
    group.add_argument(
        "--files-per-batch", type=int, help="default: all that have arrived"
    )
    group.add_argument("--trigger-seconds", type=int, default=DAILY_TRIGGER_SECONDS)
    group.add_argument(
        "--once",
        dest="trigger_seconds",
        action="store_const",
        const=None,
        help="catch up and stop",
    )
    return group


def _feed_options() -> ArgumentParser:
    group = _trigger_options()
    origin = group.add_mutually_exclusive_group(required=True)
    origin.add_argument("--kafka", metavar="HOST:PORT")
    origin.add_argument(
        "--log", metavar="PATH", help="a message log kept as Parquet files"
    )
    group.add_argument("--topic")
    group.add_argument("--from-start", action="store_true", help="read the backlog too")
    return group


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="gustlake", description="Jobs of the weather lake.")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[..., None], *groups: ArgumentParser
    ) -> Callable[..., Action]:
        name = run.__name__.replace("_", "-")
        own = commands.add_parser(
            name, parents=groups, help=run.__doc__, description=run.__doc__
        )
        own.add_argument("--shuffle-partitions", type=int)
        own.set_defaults(run=run)
        return own.add_argument

    add = command(silver, _option_group("bronze", "cities-table"), _layout_options())
    add("--mode", required=True, choices=[mode.value for mode in Mode])
    add(
        "--city",
        action="append",
        default=[],
        help="may be repeated; default: all configured",
    )
    add("--date", type=split_list, default=(), help="sync dates, for day_mode")
    add(
        "--ingest-date",
        type=split_list,
        default=(),
        help="ingest dates, for the other modes",
    )

    command(adopt, _option_group("observations"), _layout_options())
    command(gold, _gold_job_options(), _selection_options())
    command(refresh, _gold_job_options())
    command(summarise, _option_group("silver", "output"), _selection_options())

    add = command(
        daily,
        _option_group("bronze", "cities-table"),
        _gold_job_options(compare_date=False),
    )
    add("--date", required=True, type=parse_date)
    add(
        "--incremental",
        action="store_true",
        help="refresh gold instead of rebuilding it",
    )
    add("--retry-seconds", type=float, default=RETRY_SECONDS)

    command(rebuild, _option_group("bronze", "cities-table"), _gold_job_options())

    add = command(report, _option_group("gold", "output"))
    add("--cities", type=split_list, default=(), metavar="A,B")
    add(
        "--compare",
        type=split_list,
        default=(),
        metavar="A,B",
        help="the pivots' cities",
    )
    add("--month", type=lambda text: parse_date(f"{text}-01"), metavar="YYYY-MM")

    add = command(export, _option_group("gold", "output"))
    add("--cities", type=split_list, default=(), metavar="A,B", help="default: all")
    add("--max-records-per-file", type=int, default=ROWS_PER_FILE)

    command(export_short_keys, _option_group("gold", "output"))
    command(migrate, _option_group("old", "gold"))
    command(cleanup, _gold_job_options())
    command(audit, _option_group("bronze", "silver", "cities-table", "output"))
    command(relayout, _layout_options())

    command(consume, _feed_options())("job", choices=CONSUMERS)
    command(live_silver, _feed_options(), _option_group("silver", "cities-table"))
    command(live_wind, _feed_options(), _option_group("silver"))
    command(watch_api, _trigger_options(), _option_group("files", "cities-table"))

    add = command(compact, _option_group("archive", "output"))
    add("--max-records-per-file", type=int, default=ROWS_PER_FILE)

    add = command(query, _option_group("data"))
    add("name", choices=CATALOG, metavar="NAME", help="one of: %(choices)s")
    add(
        "--output",
        metavar="PATH",
        help="a new folder for the result; default: print some rows",
    )
    add("--rows", type=int, default=20)

    add = command(show, _option_group("table"))
    add("--rows", type=int, default=5)
    add(
        "--last-by",
        type=split_list,
        default=(),
        metavar="A,B",
        help="show the last rows by these",
    )
    add(
        "--plain-folders", action="store_true", help="folder names are not column=value"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Refused arguments end in a usage message, not in a traceback."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gustlake").setLevel(logging.INFO)
    settings = (
        {SHUFFLE_PARTITIONS: args.shuffle_partitions}
        if args.shuffle_partitions
        else None
    )
    spark = create_job_session(f"gustlake {args.run.__name__}", settings)
    try:
        args.run(spark, args)
    except (ValueError, FileNotFoundError) as refusal:
        parser.error(str(refusal))
