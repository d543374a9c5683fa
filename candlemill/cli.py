"""Command-line interface. Each command runs one job, so it can be scheduled with cron or any other scheduler."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from candlemill import analyses, schemas
from candlemill.jobs import (
    alerting,
    backup,
    compaction,
    daily,
    landing,
    ledger,
    loading,
    publishing,
    sessions,
    setup,
)
from candlemill.jobs.ingest import ingest, load_vendor_files, report_runs
from candlemill.jobs.latest import create_latest_tables, latest_rows
from candlemill.jobs.monitoring import load_and_alert
from candlemill.jobs.retention import RETENTION_DAYS, apply_retention, trim_side_tables
from candlemill.jobs.upkeep import run_maintenance
from candlemill.jobs.views import register_store_views, publish_store
from candlemill.operators import charts, reads
from candlemill.operators.exchanges import ExchangeZones
from candlemill.operators.filters import DEFAULT_HOURS, DEFAULT_LIMIT, MAX_LIMIT
from candlemill.operators.history import distinct_symbol_dates
from candlemill.operators.indicators import IndicatorSet
from candlemill.operators.normalize import normalize_bars
from candlemill.plans.catalogue import discover_queries
from candlemill.schemas import (
    ALERT_RULES,
    FETCHES,
    INDICATOR_UPDATES,
    INDICATORS,
    PRICES,
    RAW_BARS,
    TICKS,
    WATCHLIST,
)
from candlemill.session import build_session, cached
from candlemill.sources.database import Database
from candlemill.sources.dataset import read_files, read_table, stream_files
from candlemill.sources.store import Store
from candlemill.sources.table import FORMAT_OPTIONS
from candlemill.streaming import alerts, candles, joins, latest, live
from candlemill.streaming.ingest import start_ingest

STORED_TABLES_BY_NAME = {spec.name: spec for spec in schemas.STORED_TABLES}
# Single-input streams: target table name -> (function that starts the query, source table spec).
SIMPLE_STREAMS = {
    schemas.TRADE_BARS.name: (candles.start_trade_bars, TICKS),
    schemas.CANDLES.name: (candles.start_candles, RAW_BARS),
    schemas.LIVE_SUMMARY.name: (latest.start_market_summary, PRICES),
    schemas.LIVE_INDICATORS.name: (latest.start_latest_indicators, INDICATOR_UPDATES),
    schemas.ALERT_WINDOWS.name: (alerts.start_alert_windows, PRICES),
    schemas.FEED_OUTAGES.name: (alerts.start_feed_outages, PRICES),
}

# Command parameters become CLI options. These options take a Parquet file or directory, passed in as a DataFrame.
TABLE_OPTIONS = {
    "vendor_rows": RAW_BARS,
    "fetches": FETCHES,
    "feed": schemas.BAR_FEED,
    "watchlist": WATCHLIST,
    "updates": INDICATOR_UPDATES,
    "rules": ALERT_RULES,
    "changes": schemas.RULE_CHANGES,
    "landings": schemas.LANDED_FILES,
    "requests": schemas.READ_REQUESTS,
}
OPTIONS = {
    **{
        name: {"help": f"Parquet path with the columns of {spec.name}"}
        for name, spec in TABLE_OPTIONS.items()
    },
    "store": {"help": "the store's folder, which all executors can reach"},
    "clock": {
        "type": datetime.fromisoformat,
        "required": False,
        "help": "ISO time of the run (default: now)",
    },
    "start": {
        "type": datetime.fromisoformat,
        "help": "ISO time of the first bar to use (default: the oldest)",
    },
    "end": {
        "type": datetime.fromisoformat,
        "help": "ISO time of the last bar to use (default: the newest)",
    },
    **{
        name: {"type": date.fromisoformat, "help": "UTC date (default: open)"}
        for name in ("first_day", "last_day")
    },
    "split": {
        "type": datetime.fromisoformat,
        "help": "ISO time at which a forecast's training period ends",
    },
    "shards": {
        "type": int,
        "help": "split each day of a new store by symbol, into shards of a few gigabytes",
    },
    "endpoint": {"choices": list(publishing.ENDPOINTS)},
    "series": {"choices": charts.PANELS},
    "analysis": {
        "choices": list(analyses.ANALYSES),
        "metavar": "NAME",
        "help": "see list-analyses",
    },
    "data_dir": {"help": "folder with one <table>.parquet per table"},
    "folder": {"help": "folder in which the files land"},
    "table": {"choices": list(SIMPLE_STREAMS)},
    "lateness_s": {
        "type": int,
        "help": "seconds to wait for late bars (default: %(default)s)",
    },
    "backup_folder": {"help": "folder of the backup, outside the store"},
    "last": {"help": 'the recent period to read, such as "1d", "5d" or "2wk"'},
    "zones": {
        "nargs": "+",
        "metavar": "[SUFFIX=]ZONE",
        "help": "the symbols' time zone, and those of some endings",
    },
    "files_per_batch": {
        "type": int,
        "help": "files that the feed lands for each batch (default: %(default)s)",
    },
    "database": {"help": "the catalog's database for the names (default: %(default)s)"},
    "tables": {
        "nargs": "+",
        "choices": list(STORED_TABLES_BY_NAME),
        "metavar": "TABLE",
        "help": "default: all",
    },
    "file_mb": {
        "type": int,
        "help": "megabytes that a file should have (default: %(default)s)",
    },
    "since": {
        "type": datetime.fromisoformat,
        "help": "ISO time before which no fetch is waiting (default: open)",
    },
    "first_check": {
        "type": datetime.fromisoformat,
        "help": "ISO time from which the first run checks (default: now)",
    },
    "quarantine_days": {
        "type": int,
        "help": "days to keep in quarantine (default: as --days)",
    },
    "url": {"help": "JDBC URL of the database"},
    "jdbc_options": {
        "type": Path,
        "help": "JSON file with further JDBC options, such as user and password",
    },
    "days": {"type": int, "help": "days to keep or to show (default: %(default)s)"},
    "every": {
        "help": 'interval such as "5 minutes" (default: load what is waiting, then stop)'
    },
    **{
        kind: {"type": int, "nargs": "+", "metavar": "PERIOD"}
        for kind in ("ema", "rsi", "sma")
    },
    **{name: {"type": int} for name in ("period", "limit", "hours")},
    "symbols": {"help": "comma list (default: all)"},
    "spare_hours": {
        "type": int,
        "help": "spare what was replaced within this many hours, for readers still at work",
    },
    "name": {
        "choices": list(discover_queries()),
        "metavar": "NAME",
        "help": "see list-queries",
    },
}
COMMANDS: list[Callable] = []


def command(job: Callable) -> Callable:
    """Register a function as a subcommand, using its name as the command name and its docstring as the help text."""
    COMMANDS.append(job)
    return job


@command
def init(
    store: Store,
    clock: datetime,
    vendor_rows: DataFrame | None = None,
    shards: int | None = None,
) -> None:
    """Create missing tables and insert seed bars without overwriting existing ones."""
    if shards is not None:
        store.set_shards(shards)
    setup.bootstrap(store, clock, vendor_rows)


@command
def import_files(store: Store, data_dir: str) -> None:
    """Import prices and indicators from a data directory into the store."""
    sources = {
        spec: read_table(store.spark, data_dir, spec) for spec in (PRICES, INDICATORS)
    }
    setup.configure_shards(store, sources[PRICES])
    setup.import_tables(store, sources)
    create_latest_tables(store)


@command
def import_database(
    store: Store, url: str, jdbc_options: Path | None = None
) -> DataFrame:
    """Import prices and indicators from a SQL database into the store, and show control totals."""
    create_latest_tables(store)
    return setup.import_database(
        store,
        Database(url, json.loads(jdbc_options.read_text()) if jdbc_options else {}),
    )


@command
def back_up(store: Store, backup_folder: str) -> None:
    """Back up prices and indicators, with control totals, to a new directory."""
    backup.back_up(store, backup_folder)


@command
def restore(store: Store, backup_folder: str) -> None:
    """Restore a backup into a new store, and verify it against the backup's control totals."""
    backup.restore(store, backup_folder)


@command
def load(
    store: Store, vendor_rows: DataFrame, watchlist: DataFrame, clock: datetime
) -> DataFrame:
    """Load vendor rows for watchlist symbols into prices and indicators, and show counts per symbol."""
    return ingest(store, vendor_rows, watchlist, clock)


@command
def load_sessions(
    store: Store, vendor_rows: DataFrame, zones: Sequence[str], clock: datetime
) -> str:
    """Upsert vendor rows into prices, and recompute indicators for the affected exchange-local trading days."""
    return f"{sessions.load_sessions(store, vendor_rows, clock, _parse_exchange_zones(zones)).deliveries} valid rows"


@command
def restate(store: Store, zones: Sequence[str], clock: datetime) -> None:
    """Recompute the standard indicators for all stored bars, per exchange-local trading day."""
    sessions.restate_sessions(
        store, store.read(PRICES), clock, _parse_exchange_zones(zones)
    )


@command
def load_feed(store: Store, feed: DataFrame, clock: datetime) -> None:
    """Load the numbered feed batches that are not yet in the ledger, and record the result of each load."""
    ledger.load_feed(store, feed, clock)


@command
def load_stream(
    store: Store,
    folder: str,
    watchlist: DataFrame,
    every: str | None = None,
    zones: Sequence[str] = (),
) -> None:
    """Stream vendor rows from incoming Parquet files into prices and indicators."""
    vendor_rows = stream_files(store.spark, folder, RAW_BARS)
    start_ingest(
        store, vendor_rows, watchlist, every=every, zones=_parse_exchange_zones(zones)
    ).awaitTermination()


@command
def stream(store: Store, table: str, folder: str, every: str | None = None) -> None:
    """Incrementally update a derived table from incoming Parquet files."""
    start, spec = SIMPLE_STREAMS[table]
    start(
        store, stream_files(store.spark, folder, spec), every=every
    ).awaitTermination()


@command
def stream_alerts(
    store: Store, folder: str, rules: DataFrame, every: str | None = None
) -> None:
    """Fire and resolve price alerts from incoming Parquet files of bars. A late bar can retract an alert."""
    alerts.start_alert_transitions(
        store, stream_files(store.spark, folder, PRICES), rules, every
    ).awaitTermination()


@command
def live_alerts(
    store: Store,
    folder: str,
    rules: DataFrame,
    files_per_batch: int = 1,
    lateness_s: int = live.DEFAULT_LATENESS_S,
    every: str | None = None,
) -> None:
    """Write final price rule notifications from a feed's numbered Parquet batches, storing late bars separately."""
    feed = stream_files(store.spark, folder, schemas.BAR_FEED, files_per_batch)
    live.start_live_notifications(
        store, feed, rules, lateness_s, every=every
    ).awaitTermination()


@command
def live_timeline(
    store: Store,
    folder: str,
    rules: DataFrame,
    files_per_batch: int = 1,
    lateness_s: int = live.DEFAULT_LATENESS_S,
    every: str | None = None,
) -> None:
    """Record each price rule's final state for every minute of a live feed, even when its symbol has no new bars."""
    feed = stream_files(store.spark, folder, schemas.BAR_FEED, files_per_batch)
    live.start_live_timeline(store, feed, rules, lateness_s, every).awaitTermination()


@command
def live_windows(
    store: Store,
    folder: str,
    files_per_batch: int = 1,
    lateness_s: int = live.DEFAULT_LATENESS_S,
    every: str | None = None,
) -> None:
    """Evaluate the standard rule for every symbol in a live feed as each sliding window closes."""
    feed = stream_files(store.spark, folder, schemas.BAR_FEED, files_per_batch)
    live.start_live_windows(
        store, feed, lateness_s=lateness_s, every=every
    ).awaitTermination()


@command
def live_sessions(
    store: Store,
    folder: str,
    zones: Sequence[str] = (),
    files_per_batch: int = 1,
    lateness_s: int = live.DEFAULT_LATENESS_S,
    every: str | None = None,
) -> None:
    """Write final indicator values once for each bar in a live feed, computed per exchange-local trading day."""
    feed = stream_files(store.spark, folder, schemas.BAR_FEED, files_per_batch)
    exchanges = _parse_exchange_zones(zones)
    live.start_live_indicators(
        store, feed, exchanges, lateness_s=lateness_s, every=every
    ).awaitTermination()


@command
def stream_join(
    store: Store, folder: str, indicator_folder: str, every: str | None = None
) -> None:
    """Run a stream-stream join of bars and their indicator values from incoming Parquet files."""
    bars = stream_files(store.spark, folder, PRICES)
    values = stream_files(store.spark, indicator_folder, INDICATORS)
    joins.start_bars_with_indicators(store, bars, values, every).awaitTermination()


@command
def load_prices(store: Store, vendor_rows: DataFrame, clock: datetime) -> str:
    """Upsert vendor rows for all symbols into prices, and record the outcome for each bar."""
    return f"{loading.load_prices(store, vendor_rows, clock)} valid rows"


@command
def load_files(
    store: Store,
    folder: str,
    clock: datetime,
    landings: DataFrame | None = None,
    symbol: str | None = None,
    last: str | None = None,
) -> DataFrame:
    """Load vendor files from the csv and json subdirectories into prices and indicators, and show counts."""
    return load_vendor_files(store, folder, clock, landings, symbol, last)


@command
def fetch(
    store: Store,
    folder: str,
    watchlist: DataFrame,
    last: str,
    clock: datetime,
    landings: DataFrame | None = None,
) -> DataFrame:
    """Show recent history for watchlist symbols, reading only the vendor files that contain it."""
    return landing.fetch_history(store, folder, watchlist, last, clock, landings)


@command
def load_indicators(store: Store, updates: DataFrame, clock: datetime) -> str:
    """Upsert externally computed indicator values."""
    return f"{loading.load_indicator_updates(store, updates, clock)} valid updates"


@command
def backfill(
    store: Store,
    clock: datetime,
    ema: Sequence[int] = (),
    rsi: Sequence[int] = (),
    sma: Sequence[int] = (),
    first_day: date = date.min,
    last_day: date = date.max,
) -> None:
    """Compute indicators for the given periods from the stored bars, and upsert them."""
    bars = store.scan(PRICES).filter(
        f"date BETWEEN DATE '{first_day}' AND DATE '{last_day}'"
    )
    loading.backfill_indicators(
        store, bars, IndicatorSet(tuple(ema), tuple(rsi), tuple(sma)), clock
    )


@command
def run_report(store: Store, fetches: DataFrame, vendor_rows: DataFrame) -> DataFrame:
    """Record the outcome of each fetch, and show totals per run."""
    return report_runs(store, fetches, vendor_rows)


@command
def upkeep(
    store: Store,
    vendor_rows: DataFrame,
    clock: datetime,
    days: int = RETENTION_DAYS,
    since: datetime | None = None,
) -> DataFrame:
    """Load all pending fetches, then apply retention."""
    return run_maintenance(store, vendor_rows, clock, days, since)


@command
def retention(store: Store, clock: datetime, days: int = RETENTION_DAYS) -> DataFrame:
    """Delete expired bars and indicator values, and show the deleted row counts."""
    return apply_retention(store, clock, days)


@command
def trim(
    store: Store,
    clock: datetime,
    days: int = RETENTION_DAYS,
    quarantine_days: int | None = None,
) -> None:
    """Delete expired days from the quarantine, audit, outbox and streaming output tables."""
    trim_side_tables(store, clock, days, quarantine_days)


@command
def superseded(store: Store, clock: datetime, spare_hours: int = 6) -> DataFrame:
    """List directories that are no longer referenced by any table. Nothing is deleted."""
    return compaction.superseded(store, clock - timedelta(hours=spare_hours))


@command
def compact(
    store: Store,
    tables: Sequence[str] = (),
    file_mb: int = compaction.TARGET_FILE_BYTES // 2**20,
) -> str:
    """Compact each partition's small files and the partition log. Pause other writers while this runs."""
    rewritten = compaction.compact_store(
        store,
        [STORED_TABLES_BY_NAME[name] for name in tables] or store.tables(),
        file_mb * 2**20,
    )
    return "\n".join(
        f"{name}: {count} partitions rewritten" for name, count in rewritten.items()
    )


@command
def publish(store: Store, database: str = "default") -> None:
    """Define lasting views and get_market_summary() for every session that shares the catalog."""
    publish_store(store, database)


@command
def list_tables(store: Store) -> str:
    """List the Spark catalog names of the store's tables."""
    return "\n".join(store.table(spec).name for spec in store.tables())


@command
def refresh_daily(store: Store) -> None:
    """Rebuild the daily OHLCV and daily aggregate tables from the stored bars."""
    daily.rebuild_daily_ohlcv(store, store.read(PRICES))
    daily.rebuild_daily_aggregates(store, store.read(PRICES))


@command
def refresh_days(store: Store, vendor_rows: DataFrame) -> None:
    """Refresh the daily summary for only the days affected by the vendor rows. Run after loading those rows."""
    with cached(distinct_symbol_dates(normalize_bars(vendor_rows))) as symbol_dates:
        daily.refresh_days(store, symbol_dates)


@command
def check_rules(
    store: Store,
    rules: DataFrame,
    clock: datetime,
    receiver: str = alerting.DEFAULT_RECEIVER,
) -> None:
    """Evaluate all rules now, and write a notification for each newly fired or resolved alert."""
    alerting.check_rules(
        store, rules, store.scan(PRICES), store.scan(INDICATORS), clock, receiver
    )


@command
def catch_up_rules(
    store: Store,
    rules: DataFrame,
    changes: DataFrame,
    clock: datetime,
    receiver: str = alerting.DEFAULT_RECEIVER,
) -> None:
    """Evaluate rules for every minute since the last catch-up, using point-in-time versions from the change log."""
    alerting.catch_up_rules(
        store,
        rules,
        changes,
        store.scan(PRICES),
        store.scan(INDICATORS),
        clock,
        receiver,
    )


@command
def monitor(
    store: Store,
    vendor_rows: DataFrame,
    rules: DataFrame,
    clock: datetime,
    first_check: datetime | None = None,
    receiver: str = alerting.DEFAULT_RECEIVER,
) -> None:
    """Load pending fetches, and evaluate rules for every minute since the last run on the data fetched by then."""
    load_and_alert(store, vendor_rows, rules, clock, first_check, receiver)


@command
def notify(
    store: Store, rules: DataFrame, receiver: str = alerting.DEFAULT_RECEIVER
) -> None:
    """Write a notification for each time a price rule fired or resolved in the stored history."""
    alerting.notify(store, rules, store.read(PRICES), receiver)


@command
def export(store: Store, watchlist: DataFrame, clock: datetime) -> str:
    """Export the past week's quotes for watchlist symbols as JSON Lines, and print the output directory."""
    return publishing.export_quotes(store, store.scan(PRICES), watchlist, clock)


@command
def quotes(
    store: Store,
    clock: datetime,
    symbol: str | None = None,
    limit: int = DEFAULT_LIMIT,
    hours: int = DEFAULT_HOURS,
) -> DataFrame:
    """Show the most recent quotes within a lookback window."""
    return reads.recent_quotes(
        store.scan(PRICES, [symbol.upper()] if symbol else []),
        clock,
        symbol,
        limit,
        hours,
    )


@command
def latest_quotes(store: Store, symbols: str | None = None) -> DataFrame:
    """Show the latest quote for each symbol."""
    return reads.latest_quotes(latest_rows(store, PRICES), symbols)


@command
def indicators(
    store: Store,
    clock: datetime,
    symbol: str | None = None,
    indicator_type: str | None = None,
    period: int | None = None,
    limit: int = DEFAULT_LIMIT,
    hours: int = DEFAULT_HOURS,
) -> DataFrame:
    """Show the most recent indicator values within a lookback window."""
    values = store.scan(INDICATORS, [symbol.upper()] if symbol else [])
    return reads.recent_indicators(
        values, clock, symbol, indicator_type, period, limit, hours
    )


@command
def latest_indicators(
    store: Store, symbol: str | None = None, indicator_type: str | None = None
) -> DataFrame:
    """Show the latest value for each indicator series."""
    return reads.latest_indicator_values(
        latest_rows(store, INDICATORS), symbol, indicator_type
    )


@command
def available_indicators(store: Store) -> DataFrame:
    """Show the stored indicator types with their periods."""
    return reads.indicator_catalogue(latest_rows(store, INDICATORS))


@command
def answer_requests(store: Store, requests: DataFrame, endpoint: str) -> DataFrame:
    """Process a batch of read requests for one endpoint, and record the rejected requests."""
    return publishing.answer_requests(store, requests, endpoint)


@command
def panel(store: Store, series: str, clock: datetime, days: int = 7) -> DataFrame:
    """Show a dashboard series for all symbols in chronological order."""
    return charts.panel_series(
        store.scan(PRICES),
        store.scan(INDICATORS),
        series,
        clock - timedelta(days=days),
        clock,
    )


@command
def analyze(
    store: Store,
    analysis: str,
    clock: datetime,
    start: datetime | None = None,
    end: datetime | None = None,
    split: datetime | None = None,
    watchlist: DataFrame | None = None,
    rules: DataFrame | None = None,
) -> DataFrame:
    """Run an analysis, data quality check or model on the stored data."""
    return analyses.analyze(
        store,
        analysis,
        start,
        end,
        clock=clock,
        split=split,
        watchlist=watchlist,
        rules=rules,
    )


@command
def list_analyses() -> str:
    """List the analyses available to `analyze`, with their required inputs."""
    return "\n".join(
        f"{name} ({', '.join(analyses.get_required_params(name))}): {function.__doc__.splitlines()[0]}"
        for name, function in analyses.ANALYSES.items()
    )


@command
def sql(store: Store, statement: str) -> DataFrame:
    """Run a SQL statement against the store's tables and views."""
    register_store_views(store)
    return store.spark.sql(statement)


@command
def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query against a data directory."""
    return discover_queries()[name](spark, data_dir)


@command
def list_queries() -> str:
    """List the named queries."""
    return "\n".join(
        f"{name}: {function.__doc__}" for name, function in discover_queries().items()
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry in `COMMANDS` and an option for each of its parameters."""
    parser = argparse.ArgumentParser(
        prog="candlemill", description="Price-bar analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in COMMANDS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        signature = inspect.signature(job, eval_str=True)
        for name, parameter in signature.parameters.items():
            if name != "spark":
                kwargs = (
                    {"required": True}
                    if parameter.default is parameter.empty
                    else {"default": parameter.default}
                )
                subparser.add_argument(
                    f"--{name.replace('_', '-')}", **(kwargs | OPTIONS.get(name, {}))
                )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--output",
                help=f"new folder for the result (default: show {MAX_LIMIT} rows)",
            )
            subparser.add_argument(
                "--output-format", choices=list(FORMAT_OPTIONS), default="parquet"
            )
    return parser


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session(
        settings={"spark.ui.showConsoleProgress": "false"}
    )


def _parse_exchange_zones(entries: Sequence[str]) -> ExchangeZones:
    by_suffix = {
        suffix: zone for suffix, _, zone in (entry.rpartition("=") for entry in entries)
    }
    return ExchangeZones(by_suffix.pop("", "UTC"), by_suffix)


def _resolve_argument(name: str, value: Any) -> Any:
    """Convert a parsed option value to a command argument. Spark starts only if an argument requires it."""
    if name == "clock":
        return value or datetime.now(UTC)
    if name == "spark":
        return _get_or_create_session()
    if name == "store":
        return Store(_get_or_create_session(), value)
    if name in TABLE_OPTIONS and value:
        return read_files(_get_or_create_session(), value, TABLE_OPTIONS[name])
    return value


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show or write its result."""
    parsed_args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("candlemill").setLevel(logging.INFO)

    job = parsed_args["job"]
    job_args = {
        name: _resolve_argument(name, parsed_args.get(name))
        for name in inspect.signature(job).parameters
    }
    creates_store = job in (init, import_files, import_database, restore)
    if "store" in job_args and not creates_store and not job_args["store"].exists():
        raise SystemExit(
            f"there is no store at {parsed_args['store']}; create it with init"
        )

    try:
        result = job(**job_args)
    except ValueError as exc:
        raise SystemExit(f"error: {exc}") from exc
    if parsed_args.get("output"):
        result.write.save(
            parsed_args["output"],
            parsed_args["output_format"],
            **FORMAT_OPTIONS[parsed_args["output_format"]],
        )
    elif isinstance(result, DataFrame):
        result.show(MAX_LIMIT, truncate=False)
    elif result:
        print(result)
