"""Fetch bar history from a landing directory, using a file catalogue to prune vendor files.

`file_catalogue` indexes the symbols and time ranges in each file. It is populated by a file stream, so each
file is indexed once across runs. Landed files must be immutable; corrections must arrive as new files.
"""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame

from candlemill.functions.sql import exprs, literal, over
from candlemill.functions.times import timestamp_literal
from candlemill.jobs.loading import quarantine_lines
from candlemill.jobs.writes import insert_absent
from candlemill.operators.filters import filter_time_range, watched_symbols
from candlemill.operators.history import with_date
from candlemill.operators.normalize import deduplicate_bars, normalize_bars
from candlemill.schemas import BAR_KEY, BAR_VALUES, FILE_CATALOGUE, SESSION_KEY
from candlemill.session import cached, checkpoint, run_concurrently
from candlemill.sources.store import Store
from candlemill.sources.vendor_files import (
    LINE_ORDER,
    Period,
    coalesce_small_files,
    parse_landed_files,
    read_listed_files,
    stream_landing,
)
from candlemill.streaming.runner import start_numbered_stream


def register_new_files(store: Store, landing_dir: str) -> DataFrame:
    """Add new files to the catalogue, quarantine their invalid lines, and return all entries for `landing_dir`.

    Each entry holds the time range and count of valid bars for one `file_path`, `symbol` and UTC `date`.
    """
    landing_path = landing_dir.rstrip("/")
    landing_filter = f"landing = {literal(landing_path)}"

    def register_batch(batch_df: DataFrame, scan_id: int) -> None:
        # Filters are not pushed down to a streaming scan, so without caching each format's parser would read all files.
        with cached(coalesce_small_files(batch_df)) as raw_text, cached(
            parse_landed_files(raw_text)
        ) as lines:
            bars = with_date(normalize_bars(lines, keep=["file_path"]))
            entries = bars.groupBy("file_path", *SESSION_KEY).agg(
                *exprs("min(ts) AS first_ts", "max(ts) AS last_ts", "count(*) AS bars")
            )
            entries = entries.selectExpr(
                "*", f"{literal(landing_path)} AS landing", f"{scan_id} AS scan"
            )
            run_concurrently(
                store.spark,
                lambda: insert_absent(
                    store.table(FILE_CATALOGUE),
                    entries,
                    among=f"scan = {scan_id} AND {landing_filter}",
                ),
                lambda: quarantine_lines(store, lines),
            )

    stream_name = f"{FILE_CATALOGUE.name}-{hashlib.sha256(landing_path.encode()).hexdigest()[:16]}"
    start_numbered_stream(
        store, stream_name, stream_landing(store.spark, landing_path), register_batch
    ).awaitTermination()
    return store.read(FILE_CATALOGUE).filter(landing_filter)


def fetch_history(
    store: Store,
    landing_dir: str,
    symbols: DataFrame,
    period: str,
    clock: datetime,
    landings: DataFrame | None = None,
) -> DataFrame:
    """Return the bars up to `clock` for `symbols` (case-insensitive), each with its source `file_name`.

    A `period` of "5d" selects the symbol's latest five UTC dates with data, regardless of age. Longer
    units, such as "2wk", "6mo" or "1y", count calendar days back from its latest date. Symbols without
    bars return no rows. The result is equivalent to a full scan; see `read_landing` for `landings`.
    """
    lookback = Period.of(period)
    window = over(["symbol"], "date DESC")
    age_expr = (
        f"dense_rank() {window} - 1"
        if lookback.unit == "d"
        else f"datediff(max(date) {window}, date)"
    )
    entries = register_new_files(store, landing_dir).filter(
        f"first_ts <= {timestamp_literal(clock)}"
    )
    symbol_entries = entries.join(
        watched_symbols(symbols), "symbol", "left_semi"
    ).selectExpr("*", f"{age_expr} AS age")
    matching_entries = checkpoint(
        symbol_entries.filter(f"age < {lookback.days}").select(
            "file_path", *SESSION_KEY
        )
    )

    lines = filter_time_range(
        parse_landed_files(read_listed_files(matching_entries), landings), end=clock
    )
    bars = deduplicate_lines(
        with_date(lines).join(matching_entries, list(SESSION_KEY), "left_semi")
    )
    return bars.select(*BAR_KEY, *BAR_VALUES, "file_name")


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Return one bar per key with its `file_name`, keeping the last valid line by `LINE_ORDER`."""
    lines_with_order = lines.selectExpr(
        "*", f"struct({', '.join(LINE_ORDER)}) AS line_order"
    )
    return deduplicate_bars(
        lines_with_order, "line_order", keep=["line_order", "file_name"]
    ).drop("line_order")
