"""Run batch loads, streaming jobs and queries from the command line. A load that skips an invalid file exits with 1."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame

from tickloom.catalog import QUERIES
from tickloom.plans.backfill import run_backfill
from tickloom.plans.daily import run_daily
from tickloom.plans.database import load_archives_into_database
from tickloom.plans.history import restate_history
from tickloom.plans.runs import build_archive_requests
from tickloom.plans.scheduled import run_concurrently, run_scheduled
from tickloom.plans.stage import load_bar_folder
from tickloom.plans.ticks import load_tick_files
from tickloom.session import build_session
from tickloom.sources.publishers import TableArchiveSource, create_archive_source
from tickloom.sources.tick_files import read_tick_files
from tickloom.stores.database import Database
from tickloom.stores.stage import LOAD_ORDER
from tickloom.stores.warehouse import Warehouse
from tickloom.streaming.aggregates import LatestTrades, PriceAlerts, SlidingVolume
from tickloom.streaming.bars import FinalizedBars, LiveBars
from tickloom.streaming.loads import ArchiveLoader, LandingLoader, LiveFrontMonth
from tickloom.streaming.spells import TradingSessions

STREAMING_JOBS = {
    "archives": lambda warehouse, job_dir: ArchiveLoader(
        warehouse.spark, job_dir, warehouse.history
    ),
    "closed-bars": lambda warehouse, job_dir: FinalizedBars(warehouse.spark, job_dir),
    "front-month": lambda warehouse, job_dir: LiveFrontMonth(warehouse.spark, job_dir),
    "landing": lambda warehouse, job_dir: LandingLoader(
        warehouse.spark, job_dir, warehouse.history
    ),
    "last-trade": lambda warehouse, job_dir: LatestTrades(warehouse.spark, job_dir),
    "minute-bars": lambda warehouse, job_dir: LiveBars(warehouse.spark, job_dir),
    "price-alerts": lambda warehouse, job_dir: PriceAlerts(
        warehouse.spark, job_dir, warehouse.history.read
    ),
    "sliding-volume": lambda warehouse, job_dir: SlidingVolume(
        warehouse.spark, job_dir
    ),
    "spells": lambda warehouse, job_dir: TradingSessions(warehouse.spark, job_dir),
}


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse)


def _fetch_archives(
    options: argparse.Namespace,
    start_date: datetime.date | None,
    end_date: datetime.date | None,
) -> DataFrame:
    spark = build_session()
    source = create_archive_source(spark, options.source)
    if isinstance(source, TableArchiveSource):
        return source.copies
    if start_date is None or end_date is None:
        raise SystemExit("a download site lists no days, so give --first and --last")
    return source.fetch(
        build_archive_requests(spark, options.feeds, start_date, end_date)
    )


def _open_database(options: argparse.Namespace) -> Database:
    return Database(
        build_session(), options.url, None, options.stage_table, options.history_table
    )


def _exit_on_failures(failures_df: DataFrame, options: argparse.Namespace) -> None:
    """Exit with a non-zero status if any input failed, so that a scheduler can detect a partial load."""
    if failure_count := failures_df.count():
        raise SystemExit(
            f"{failure_count} of the inputs failed and the rest was loaded; see {options.warehouse}/reports"
        )


def _daily(options: argparse.Namespace) -> None:
    """Load one day's archives into bar files and the staging and history tables, plus a database if --url is set."""
    run_date = options.run_date
    if instant := options.instant:
        run_date = (
            instant.replace(tzinfo=instant.tzinfo or datetime.UTC)
            .astimezone(ZoneInfo(options.zone))
            .date()
        )
    archives_df = _fetch_archives(options, run_date, run_date)
    database = _open_database(options) if options.url else None
    _exit_on_failures(
        run_daily(_open_warehouse(options), archives_df, run_date, database), options
    )


def _backfill(options: argparse.Namespace) -> None:
    """Backfill a date range in a single resumable job."""
    archives_df = _fetch_archives(options, options.first, options.last)
    _exit_on_failures(
        run_backfill(
            _open_warehouse(options), archives_df, options.first, options.last
        ),
        options,
    )


def _archives_to_database(options: argparse.Namespace) -> None:
    """Convert the archives for a date range to bar files and load them into a relational database."""
    date_range = options.first, options.last
    failures_df = load_archives_into_database(
        _open_warehouse(options),
        _open_database(options),
        _fetch_archives(options, *date_range),
        *date_range,
    )
    _exit_on_failures(failures_df, options)


def _runs(options: argparse.Namespace) -> None:
    """Execute the runs listed in a table of run requests."""
    warehouse = _open_warehouse(options)
    runs_df = warehouse.spark.read.parquet(options.runs)
    archives_df = warehouse.spark.read.parquet(options.archives)
    if options.overlap:
        report_df = run_concurrently(warehouse, runs_df, archives_df, options.overlap)
    else:
        report_df = run_scheduled(warehouse, runs_df, archives_df)
    _exit_on_failures(report_df.filter("status != 'loaded'"), options)


def _load_csv(options: argparse.Namespace) -> None:
    """Load a directory of extracted tick files into the staging and history tables."""
    warehouse = _open_warehouse(options)
    lines_df = read_tick_files(warehouse.spark, options.folder).withColumnRenamed(
        "line_no", "seq"
    )
    _exit_on_failures(load_tick_files(warehouse, lines_df), options)


def _load_bars(options: argparse.Namespace) -> None:
    """Load a directory of bar files into the staging and history tables."""
    _exit_on_failures(
        load_bar_folder(_open_warehouse(options), options.folder, options.dates),
        options,
    )


def _to_database(options: argparse.Namespace) -> None:
    """Write the bars from the latest load to the staging and history tables of a relational database."""
    warehouse = _open_warehouse(options)
    with warehouse.stage.reserved():
        _open_database(options).load(warehouse.stage.read(), LOAD_ORDER)


def _restate(options: argparse.Namespace) -> None:
    """Replace bars in the history table with corrected bars."""
    warehouse = _open_warehouse(options)
    restate_history(warehouse.history, warehouse.spark.read.parquet(options.bars))


def _compact(options: argparse.Namespace) -> None:
    """Compact the history table into a few sorted files per date."""
    _open_warehouse(options).history.compact(options.dates)


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job on files arriving in a directory: ZIP archives for `landing`, otherwise Parquet."""
    if options.close_through and options.job != "closed-bars":
        raise SystemExit("only closed-bars has days to close")
    job = STREAMING_JOBS[options.job](
        _open_warehouse(options), f"{options.warehouse}/streams/{options.job}"
    )
    job.start(options.inbox, options.every).awaitTermination()
    if options.close_through:
        job.close_through(options.close_through)


def _query(options: argparse.Namespace) -> None:
    """Run a predefined query on a data directory."""
    result_df = QUERIES[options.name](build_session(), options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _list(_: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in QUERIES.items():
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    parse_date = datetime.date.fromisoformat

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    warehouse_parent = argparse.ArgumentParser(add_help=False)
    warehouse_parent.add_argument(
        "--warehouse",
        required=True,
        help="folder of the stage, the history and the reports",
    )
    source_parent = argparse.ArgumentParser(add_help=False)
    source_parent.add_argument(
        "--source",
        required=True,
        help="Parquet table of archives, or a URL with {file_name}",
    )
    source_parent.add_argument(
        "--feeds",
        type=int,
        nargs="+",
        default=[1],
        help="the values of {feed_id} in that URL",
    )
    dates_parent = argparse.ArgumentParser(add_help=False)
    dates_parent.add_argument("--first", type=parse_date)
    dates_parent.add_argument("--last", type=parse_date)
    tables_parent = argparse.ArgumentParser(add_help=False)
    tables_parent.add_argument("--stage-table", default="txn_stage")
    tables_parent.add_argument("--history-table", default="txn_history")

    daily_parser = add_command(
        "daily", _daily, warehouse_parent, source_parent, tables_parent
    )
    daily_parser.add_argument("--url", help="JDBC address")
    run_date_group = daily_parser.add_mutually_exclusive_group(required=True)
    run_date_group.add_argument("--run-date", type=parse_date)
    run_date_group.add_argument(
        "--instant",
        type=datetime.datetime.fromisoformat,
        help="a scheduler's logical time, in UTC",
    )
    daily_parser.add_argument(
        "--zone", default="UTC", help="the time zone in which --instant names a day"
    )

    add_command("backfill", _backfill, warehouse_parent, source_parent, dates_parent)
    archives_parser = add_command(
        "archives-to-database",
        _archives_to_database,
        warehouse_parent,
        source_parent,
        dates_parent,
        tables_parent,
    )
    archives_parser.add_argument("--url", required=True, help="JDBC address")

    runs_parser = add_command("runs", _runs, warehouse_parent)
    runs_parser.add_argument(
        "--runs", required=True, help="Parquet table of requested runs"
    )
    runs_parser.add_argument(
        "--archives", required=True, help="Parquet table of archives"
    )
    runs_parser.add_argument(
        "--overlap",
        type=int,
        help="run this many days at a time instead of all in one job",
    )

    add_command("load-csv", _load_csv, warehouse_parent).add_argument(
        "--folder", required=True
    )
    load_bars_parser = add_command("load-bars", _load_bars, warehouse_parent)
    load_bars_parser.add_argument("--folder", required=True)
    load_bars_parser.add_argument(
        "--dates", type=parse_date, nargs="+", help="by default all"
    )

    add_command(
        "to-database", _to_database, warehouse_parent, tables_parent
    ).add_argument("--url", required=True, help="JDBC address")

    add_command("restate", _restate, warehouse_parent).add_argument(
        "--bars", required=True, help="Parquet table of bars"
    )
    add_command("compact", _compact, warehouse_parent).add_argument(
        "--dates", type=parse_date, nargs="+", help="by default all"
    )

    stream_parser = add_command("stream", _stream, warehouse_parent)
    stream_parser.add_argument("job", choices=STREAMING_JOBS)
    stream_parser.add_argument("--inbox", required=True)
    run_mode_group = stream_parser.add_mutually_exclusive_group()
    run_mode_group.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    run_mode_group.add_argument(
        "--close-through",
        type=parse_date,
        help="then publish the last bars of the days up to this one",
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    query_parser.add_argument(
        "--output",
        help="new Parquet folder for the result; without it the first rows are shown",
    )

    add_command("list", _list)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    options = _build_parser().parse_args(argv)
    options.run(options)
