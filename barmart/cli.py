"""The command line. A command prints its report as JSON, and exits with 1 if a gate or a check fails."""

import argparse
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from barmart.jobs.catch_up import CompleteBars
from barmart.jobs.incremental import IncrementalSummary
from barmart.jobs.ingest import ingest
from barmart.jobs.load import load
from barmart.jobs.marts import ChecksFailed, build_marts, check_marts, standard_checks
from barmart.jobs.merge import MergedFacts, backfill
from barmart.jobs.process import process
from barmart.jobs.quarantine import (
    quarantine_bars,
    quarantine_files,
    quarantine_rejected_lines,
)
from barmart.jobs.refresh import Refresh
from barmart.jobs.upkeep import ROWS_PER_FILE, compact, retire_snapshots
from barmart.jobs.weekday import RUN_TIME, WeekdayJob, WeekdayRefresh
from barmart.operators.bars import get_current_bars, normalize
from barmart.operators.checks import Check, sql_check
from barmart.operators.fetching import (
    DEFAULT_START_DATE,
    DEFAULT_TICKERS,
    only_missing_sessions,
    plan_requests,
    single_watchlist,
)
from barmart.operators.gate import GateFailed
from barmart.operators.snapshot_text import parse_raw_lines
from barmart.plans import inputs
from barmart.plans.catalog import all_queries
from barmart.session import build_session
from barmart.sources.bar_store import read_store
from barmart.sources.landing import read_whole_files
from barmart.sources.providers import Provider, live_provider, recorded_provider
from barmart.sources.tables import read_table_at, stream_table_at
from barmart.sources.versioned import VersionedTable, ticker_layout
from barmart.sources.warehouse import Warehouse
from barmart.streaming import marts, monitors, quotes

Options = argparse.Namespace

# Each streaming job, with the tables whose files arrive in its inboxes.
_STREAMS = {
    "process": (marts.start_processing, ["raw_bars"]),
    "facts": (marts.start_fact_upsert, ["daily_bars"]),
    "summary": (marts.start_summary, ["daily_bars"]),
    "weekly-bars": (quotes.start_weekly_bars, ["daily_bars"]),
    "quotes": (quotes.start_quote_board, ["daily_bars"]),
    "quality": (monitors.start_quality_monitor, ["daily_bars"]),
    "alerts": (monitors.start_return_alerts, ["daily_bars"]),
    "timeouts": (monitors.start_timeout_watch, ["fetch_requests", "provider_replies"]),
    "outages": (monitors.start_outage_watch, ["provider_replies"]),
}

_POSITIONAL_ARG_HELP = {
    "landing": "folder of CSV snapshots",
    "log": "folder of the CSV run log",
    "store": "folder of the processed Parquet store",
    "namespace": "catalog namespace of the warehouse tables",
    "home": "folder for the job's output and progress",
    "run_id": "name of the run; give it again to resume the run",
    "load_id": "name of the load; a load is applied only once",
    "lines": "Parquet table of landed snapshot lines",
    "deliveries": "Parquet table of delivered bars",
    "trading_days": "Parquet table of the market's sessions",
    "table": "folder of a table that this library has written, or is to write",
    "output": "folder for the result",
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    failure = None
    try:
        report = options.run(spark or build_session(), options)
    except (GateFailed, ChecksFailed) as error:
        report, failure = error.report, error
    print(json.dumps(report, indent=2, default=str))
    if failure:
        print(failure, file=sys.stderr)
    return 1 if failure else 0


def _ingest(spark: SparkSession, options: Options) -> dict:
    """Fetch histories, land dated snapshots and log the runs."""
    return ingest(
        _build_requests(spark, options),
        _build_provider(spark, options),
        options.landing,
        options.log,
    )


def _process(spark: SparkSession, options: Options) -> dict:
    """Type, enrich and gate the landed CSV files, and replace the processed store."""
    return process(
        spark, options.landing, options.store, mixed_headers=options.mixed_headers
    )


def _load(spark: SparkSession, options: Options) -> dict:
    """Load the processed store into the raw table, and build fact and summary from it."""
    return load(options.store, _build_warehouse(spark, options))


def _build_marts(spark: SparkSession, options: Options) -> dict:
    """Publish the staging view, the fact table and the summary."""
    return build_marts(_build_warehouse(spark, options))


def _check(spark: SparkSession, options: Options) -> list[dict]:
    """Run the data checks on the published marts."""
    return check_marts(_build_warehouse(spark, options), _build_checks(spark, options))


def _refresh(spark: SparkSession, options: Options) -> dict:
    """Run or resume the whole chain from provider to checked marts."""
    return _build_refresh_pipeline(spark, options).run(
        options.run_id, _build_requests(spark, options)
    )


def _weekday(spark: SparkSession, options: Options) -> dict | None:
    """Run or resume the whole chain for a date, unless that is on a weekend. Meant for a scheduler."""
    return WeekdayJob(_build_refresh_pipeline(spark, options)).run(
        options.run_date, _build_requests(spark, options)
    )


def _catch_up(spark: SparkSession, options: Options) -> dict:
    """Fetch only the sessions that a table of bars lacks, and add them to it."""
    store = CompleteBars(spark, options.table)
    if options.start_from and not store.table.exists():
        store.start_from(
            get_current_bars(read_table_at(spark, options.start_from, "daily_bars"))
        )
    sessions = read_table_at(spark, options.trading_days, "trading_days")
    return store.catch_up(
        options.run_date,
        _build_requests(spark, options),
        _build_provider(spark, options),
        sessions,
    )


def _weekday_refresh(spark: SparkSession, options: Options) -> dict | None:
    """Rebuild a fact table from the lines landed up to a date, unless that is on a weekend."""
    lines, counts = _read_valid_lines(spark, options, options.home)
    record = WeekdayRefresh(spark, options.home).run(lines, options.run_date)
    return record and record | counts


def _merge(spark: SparkSession, options: Options) -> dict:
    """Merge landed lines into a fact table with one row per ticker and date."""
    facts = MergedFacts(spark, options.table)
    if options.start_from and not facts.table.exists():
        facts.start_from(
            get_current_bars(read_table_at(spark, options.start_from, "daily_bars"))
        )
    lines, counts = _read_valid_lines(spark, options, options.table)
    return facts.merge(normalize(lines)) | counts


def _backfill(spark: SparkSession, options: Options) -> dict:
    """Replace stored bars over the dates that each ticker's newest snapshot covers."""
    target = VersionedTable(spark, options.table, ticker_layout())
    if options.start_from and not target.exists():
        target.overwrite(read_table_at(spark, options.start_from, "daily_bars"))
    # A file that has lost a line would delete the stored bar of that line's date.
    lines, counts = _read_valid_lines(spark, options, options.table, whole_files=True)
    patched = backfill(target, normalize(lines))
    totals = [
        f"coalesce(sum({name}), 0) AS {name}"
        for name in ("rows_deleted", "rows_inserted")
    ]
    return patched.selectExpr("count(*) AS tickers", *totals).first().asDict() | counts


def _apply_load(spark: SparkSession, options: Options) -> dict:
    """Apply one load of deliveries to the incremental summary."""
    deliveries = read_table_at(spark, options.deliveries, "daily_bars")
    return {
        "applied": IncrementalSummary(spark, options.home).apply(
            options.load_id, deliveries
        )
    }


def _quarantine_files(spark: SparkSession, options: Options) -> dict:
    """Gate each landed file on its own."""
    return _count_verdicts(
        quarantine_files(
            read_whole_files(spark, options.landing), options.output, quoted=True
        )
    )


def _quarantine_bars(spark: SparkSession, options: Options) -> dict:
    """Split deliveries into a clean table and a quarantine."""
    deliveries = read_table_at(spark, options.deliveries, "daily_bars")
    sessions = read_table_at(spark, options.trading_days, "trading_days")
    clean, quarantine = quarantine_bars(deliveries, sessions, options.output)
    return {"clean": clean.count(), "quarantine": quarantine.count()}


def _retire_snapshots(spark: SparkSession, options: Options) -> dict:
    """Copy the snapshots that still matter to a new landing area, and list the others."""
    lines, counts = _read_valid_lines(spark, options, options.output)
    return _count_verdicts(retire_snapshots(lines, options.output)) | counts


def _compact(spark: SparkSession, options: Options) -> dict:
    """Rewrite the processed store into sorted monthly files."""
    return {
        "rows": compact(
            read_store(spark, options.store), options.output, options.rows_per_file
        )
    }


def _superseded(spark: SparkSession, options: Options) -> list[str]:
    """List the folders of a table's earlier versions, for a retention policy to expire."""
    return VersionedTable(spark, options.table).superseded_folders()


def _stream(spark: SparkSession, options: Options) -> dict:
    """Run a streaming job over the Parquet files that arrive in its inboxes."""
    start, tables = _STREAMS[options.job]
    if len(options.inbox) != len(tables) or (options.job == "alerts") != bool(
        options.listings
    ):
        raise SystemExit(
            f"Give one --inbox for each of {tables}, and --listings for the alerts only."
        )
    sources = [
        stream_table_at(spark, inbox, name)
        for inbox, name in zip(options.inbox, tables, strict=True)
    ]
    if options.listings:
        sources.insert(0, read_table_at(spark, options.listings, "listings"))
    query = start(*sources, options.home, options.interval)
    query.awaitTermination()
    return {"last_batch": query.lastProgress and query.lastProgress["batchId"]}


def _query(spark: SparkSession, options: Options) -> dict | list[dict]:
    """Run a ready-made query, and write its result or print a preview."""
    query = all_queries()[options.name]
    chosen = {"index": options.index} if options.index else {}
    if not chosen.keys() <= inspect.signature(query).parameters.keys():
        raise SystemExit(f"{options.name} does not use a market index.")
    result = query(spark, options.data_dir, **chosen)
    if options.output is None:
        return [row.asDict() for row in result.take(options.preview)]
    result.write.parquet(options.output)
    return {"rows": spark.read.parquet(options.output).count()}


def _queries(spark: SparkSession, options: Options) -> dict:
    """List the ready-made queries."""
    return {name: query.__doc__ for name, query in all_queries().items()}


def _read_valid_lines(
    spark: SparkSession, options: Options, output: str, whole_files: bool = False
) -> tuple[DataFrame, dict]:
    """The usable lines. Those of CSV files are counted, and the others are kept as ``rejected`` below ``output``."""
    if options.csv:
        return quarantine_rejected_lines(
            parse_raw_lines(read_whole_files(spark, options.lines)),
            f"{output}/rejected",
            whole_files,
        )
    return read_table_at(spark, options.lines, "raw_bars"), {}


def _build_requests(spark: SparkSession, options: Options) -> DataFrame:
    if options.requests:
        requests = read_table_at(spark, options.requests, "fetch_requests")
    else:
        run_ts = (
            datetime.combine(options.run_date, RUN_TIME)
            if "run_date" in options
            else datetime.now(UTC)
        )
        requests = plan_requests(
            _load_watchlists(spark, options), run_ts, options.end_date
        )
    if options.only_missing:
        stored, trading_days = options.only_missing
        sessions = read_table_at(spark, trading_days, "trading_days")
        return only_missing_sessions(
            requests, inputs.facts(spark, stored), sessions
        ).drop("missing")
    return requests


def _load_watchlists(spark: SparkSession, options: Options) -> DataFrame:
    if options.watchlists:
        return read_table_at(spark, options.watchlists, "watchlists")
    return single_watchlist(spark, options.tickers, options.start_date)


def _build_refresh_pipeline(spark: SparkSession, options: Options) -> Refresh:
    parts = (
        _build_warehouse(spark, options),
        _build_provider(spark, options),
        _build_checks(spark, options),
    )
    return Refresh(options.home, *parts, retry_delay=options.retry_delay)


def _build_provider(spark: SparkSession, options: Options) -> Provider:
    if options.replies:
        return recorded_provider(
            read_table_at(spark, options.replies, "provider_replies")
        )
    return live_provider(
        pkgutil.resolve_name(options.download), options.concurrent_calls, options.pause
    )


def _build_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(spark, options.namespace, options.location)


def _build_checks(spark: SparkSession, options: Options) -> list[Check]:
    accepted = (
        read_table_at(spark, options.listings, "listings")
        if options.listings
        else options.accept
    )
    return [
        *standard_checks(accepted),
        *[sql_check(*declaration) for declaration in options.sql_check],
    ]


def _count_verdicts(verdicts: DataFrame) -> dict:
    return dict(verdicts.groupBy("verdict").count().collect())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *positionals: str) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for positional in positionals:
            added.add_argument(positional, help=_POSITIONAL_ARG_HELP[positional])
        if "lines" in positionals:
            added.add_argument(
                "--csv",
                action="store_true",
                help="read the lines from a landing folder of CSV files",
            )
        if "namespace" in positionals:
            added.add_argument(
                "--location",
                help="folder of the namespace, if it is not the catalog's default",
            )
        return added

    _add_fetch_options(command(_ingest, "landing", "log"))
    command(_process, "landing", "store").add_argument(
        "--mixed-headers", action="store_true", help="read each file by its own header"
    )
    command(_load, "store", "namespace")
    command(_build_marts, "namespace")
    _add_check_options(command(_check, "namespace"))

    weekday = command(_weekday, "home", "namespace")
    catch_up = command(_catch_up, "table", "trading_days")
    for chain in (command(_refresh, "home", "namespace", "run_id"), weekday):
        chain.add_argument(
            "--retry-delay",
            type=float,
            default=300,
            help="seconds before a failed stage's one retry",
        )
        _add_fetch_options(chain)
        _add_check_options(chain)
    _add_fetch_options(catch_up)
    for daily in (weekday, catch_up):
        daily.add_argument(
            "--run-date",
            type=date.fromisoformat,
            default=datetime.now(UTC).date(),
            help="or today",
        )

    command(_weekday_refresh, "lines", "home").add_argument(
        "run_date", type=date.fromisoformat
    )
    for patch in (
        command(_merge, "lines", "table"),
        command(_backfill, "lines", "table"),
        catch_up,
    ):
        patch.add_argument(
            "--start-from",
            help="Parquet table of delivered bars to fill the table with, if it does not exist yet",
        )
    command(_apply_load, "deliveries", "home", "load_id")
    command(_quarantine_files, "landing", "output")
    command(_quarantine_bars, "deliveries", "trading_days", "output")
    command(_retire_snapshots, "lines", "output")
    command(_compact, "store", "output").add_argument(
        "--rows-per-file", type=int, default=ROWS_PER_FILE
    )
    command(_superseded, "table")

    stream = command(_stream)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument("home")
    stream.add_argument("--inbox", action="append", required=True)
    stream.add_argument("--listings", help="Parquet table of companies, for the alerts")
    stream.add_argument(
        "--interval",
        help="such as '1 minute'; without it, handle what has arrived and stop",
    )

    query = command(_query)
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument(
        "data_dir", help="folder of input tables, or the location of a warehouse"
    )
    query.add_argument("--index", help="the ticker that stands for the whole market")
    query.add_argument("--output", help="new folder for the result as Parquet")
    query.add_argument(
        "--preview",
        type=int,
        default=20,
        help="rows to print when there is no output folder",
    )
    command(_queries)
    return parser


def _add_fetch_options(parser: argparse.ArgumentParser) -> None:
    universe = parser.add_mutually_exclusive_group()
    universe.add_argument("--requests", help="Parquet table of requests")
    universe.add_argument(
        "--watchlists", help="Parquet table of watchlists, to request now"
    )
    universe.add_argument(
        "--tickers", nargs="+", default=DEFAULT_TICKERS, help="tickers to request now"
    )
    parser.add_argument(
        "--start-date",
        type=date.fromisoformat,
        default=DEFAULT_START_DATE,
        help="for --tickers",
    )
    parser.add_argument(
        "--end-date",
        type=date.fromisoformat,
        help="first day not to request; by default today",
    )
    parser.add_argument(
        "--only-missing",
        nargs=2,
        metavar=("WAREHOUSE", "TRADING_DAYS"),
        help="cut the requests to the sessions that the fact table at this location lacks",
    )
    provider = parser.add_mutually_exclusive_group(required=True)
    provider.add_argument("--replies", help="Parquet table of recorded replies")
    provider.add_argument(
        "--download",
        metavar="MODULE:FUNCTION",
        help="called with ticker, start and end date",
    )
    parser.add_argument("--concurrent-calls", type=int, default=8)
    parser.add_argument(
        "--pause", type=float, default=1.0, help="seconds to wait after each call"
    )


def _add_check_options(parser: argparse.ArgumentParser) -> None:
    accepted = parser.add_mutually_exclusive_group()
    accepted.add_argument("--listings", help="Parquet table of the accepted tickers")
    accepted.add_argument(
        "--accept", nargs="+", default=DEFAULT_TICKERS, help="the accepted tickers"
    )
    parser.add_argument(
        "--sql-check",
        nargs=3,
        action="append",
        default=[],
        metavar=("NAME", "TABLE", "QUERY"),
        help="a further check, which fails once per row of QUERY; write {table} for TABLE",
    )
