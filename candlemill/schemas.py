"""Schemas, keys and partitioning for every table that is read or written."""

from __future__ import annotations

from dataclasses import dataclass, replace

PRICE = "DECIMAL(10,2)"
INDICATOR_VALUE = "DECIMAL(10,4)"

BAR_KEY = ("symbol", "ts")
BAR_VALUES = ("o", "h", "l", "c", "v")
SERIES_KEY = ("symbol", "indicator_type", "period")
INDICATOR_KEY = ("symbol", "ts", "indicator_type", "period")
SESSION_KEY = ("symbol", "date")
STATUS_CHANGE_KEY = ("rule_id", "evaluated_at")

BAR_DDL = (
    f"symbol STRING, ts TIMESTAMP, o {PRICE}, h {PRICE}, l {PRICE}, c {PRICE}, v BIGINT"
)
_AUDIT_COLUMNS_DDL = "created_at TIMESTAMP, updated_at TIMESTAMP"
_RAW_OHLCV_DDL = "open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT"
_RAW_INDICATOR_DDL = (
    "symbol STRING, ts TIMESTAMP, indicator_type STRING, value DOUBLE, period INT"
)
_DAILY_SUMMARY_DDL = (
    f"symbol STRING, date DATE, day_low {PRICE}, day_high {PRICE}, day_open {PRICE}, "
    f"day_close {PRICE}, day_volume BIGINT, data_points BIGINT"
)


@dataclass(frozen=True)
class TableSpec:
    """A table's name, DDL schema (`name TYPE, name TYPE`) and primary key.

    If `dated_by` is set, the stored table is partitioned by that column's UTC date. `split_by` subpartitions
    each day: by symbol 'shard' when jobs write full days for a subset of symbols, or by 'hour' when they write
    a few minutes for all symbols. 'whole' gives an undated table a single partition. Sessions cache a table's
    location but resolve its partitions on each read, so this makes an overwrite visible to all sessions.
    """

    name: str
    ddl: str
    key: tuple[str, ...]
    dated_by: str | None = None
    split_by: str | None = None
    file_format: str = "parquet"

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split(" ") for field in self.ddl.split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def partition_types(self) -> dict[str, str]:
        return ({"date": "DATE"} if self.dated_by else {}) | (
            {self.split_by: "INT"} if self.split_by else {}
        )

    @property
    def stored_types(self) -> dict[str, str]:
        """All column types in catalog order, with the partition columns last."""
        partition_types = self.partition_types
        return {
            name: dtype
            for name, dtype in self.types.items()
            if name not in partition_types
        } | partition_types

    @property
    def stored_ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.stored_types.items())

    @property
    def scanned_columns(self) -> list[str]:
        return list(
            dict.fromkeys([*self.columns, *(["date"] if self.dated_by else [])])
        )


# The two main tables.
PRICES = TableSpec("prices", f"{BAR_DDL}, {_AUDIT_COLUMNS_DDL}", BAR_KEY, "ts", "shard")
INDICATORS = TableSpec(
    "indicators",
    f"symbol STRING, ts TIMESTAMP, indicator_type STRING, value {INDICATOR_VALUE}, period INT, {_AUDIT_COLUMNS_DDL}",
    INDICATOR_KEY,
    "ts",
    "shard",
)
# Maps each main table to the table holding its latest row per series.
LATEST_TABLES = {
    PRICES: TableSpec("latest_prices", PRICES.ddl, ("symbol",), split_by="whole"),
    INDICATORS: TableSpec(
        "latest_indicators", INDICATORS.ddl, SERIES_KEY, split_by="whole"
    ),
}
# The few bars per symbol that the market summary needs.
SUMMARY_PRICES = TableSpec("summary_prices", BAR_DDL, BAR_KEY, split_by="whole")
DEPENDENT_TABLES = {
    PRICES: (LATEST_TABLES[PRICES], SUMMARY_PRICES),
    INDICATORS: (LATEST_TABLES[INDICATORS],),
}

# Input from vendors and users.
RAW_BARS = TableSpec(
    "raw_bars",
    "row_id BIGINT, fetch_id BIGINT, fetched_at TIMESTAMP, symbol STRING, bar_time STRING, "
    f"{_RAW_OHLCV_DDL}, dividends DOUBLE, stock_splits DOUBLE",
    ("row_id",),
)
FETCHES = TableSpec(
    "fetches",
    "fetch_id BIGINT, run_at TIMESTAMP, fetched_at TIMESTAMP, symbol STRING, error STRING",
    ("fetch_id",),
)
INDICATOR_UPDATES = TableSpec(
    "indicator_updates", f"update_id BIGINT, {_RAW_INDICATOR_DDL}", ("update_id",)
)
TICKS = TableSpec(
    "ticks",
    f"tick_id BIGINT, symbol STRING, ts TIMESTAMP, price {PRICE}, quantity BIGINT",
    ("tick_id",),
)
LANDED_LINES = TableSpec(
    "landed_lines",
    "line_id BIGINT, file_name STRING, file_format STRING, line STRING",
    ("line_id",),
)
REVISED_LINES = TableSpec("revised_lines", LANDED_LINES.ddl, ("line_id",))
LANDED_FILES = TableSpec(
    "landed_files",
    "landing_id BIGINT, file_name STRING, landed_at TIMESTAMP",
    ("landing_id",),
)
BAR_FEED = TableSpec(
    "bar_feed", f"delivery_id BIGINT, batch_no INT, {BAR_DDL}", ("delivery_id",)
)
WATCHLIST = TableSpec(
    "watchlist", "list_id BIGINT, symbol STRING", ("list_id", "symbol")
)
ALERT_RULES = TableSpec(
    "alert_rules",
    "rule_id STRING, title STRING, symbol STRING, indicator_type STRING, period INT, "
    "lookback_s INT, op STRING, threshold DOUBLE, is_paused BOOLEAN, summary STRING",
    ("rule_id",),
)
RULE_CHANGES = TableSpec(
    "rule_changes",
    f"change_id BIGINT, changed_at TIMESTAMP, {ALERT_RULES.ddl}",
    ("change_id",),
)
READ_REQUESTS = TableSpec(
    "read_requests",
    "request_id BIGINT, requested_at TIMESTAMP, endpoint STRING, symbol STRING, symbols STRING, "
    "indicator_type STRING, period INT, row_limit INT, hours INT",
    ("request_id",),
)

# Quarantine tables: rejected and late records, with rejection reasons.
REJECTED_BARS = TableSpec(
    "rejected_bars", f"{RAW_BARS.ddl}, reason STRING", ("row_id",), "fetched_at"
)
REJECTED_UPDATES = TableSpec(
    "rejected_updates", f"{INDICATOR_UPDATES.ddl}, reason STRING", ("update_id",)
)
REJECTED_VALUES = TableSpec(
    "rejected_values",
    f"{_RAW_INDICATOR_DDL}, reason STRING, rejected_at TIMESTAMP",
    INDICATOR_KEY,
    "rejected_at",
)
REJECTED_LINES = TableSpec(
    "rejected_lines",
    "file_path STRING, line STRING, reason STRING, copies BIGINT",
    ("file_path", "line"),
)
LATE_BARS = TableSpec("late_bars", BAR_FEED.ddl, BAR_FEED.key, "ts")
LATE_TIMELINE_BARS = replace(LATE_BARS, name="late_timeline_bars")
LATE_WINDOW_BARS = replace(LATE_BARS, name="late_window_bars")
LATE_SESSION_BARS = replace(LATE_BARS, name="late_session_bars")
REJECTED_REQUESTS = TableSpec(
    "rejected_requests",
    "request_id BIGINT, requested_at TIMESTAMP, endpoint STRING, argument STRING, given INT, allowed STRING",
    ("request_id", "argument"),
    "requested_at",
)

# Ingestion metadata and audit tables.
PRICE_CHANGES = TableSpec(
    "price_changes",
    "symbol STRING, ts TIMESTAMP, merged_at TIMESTAMP, action STRING",
    (*BAR_KEY, "merged_at"),
    "ts",
    "shard",
)
INGEST_COUNTS = TableSpec(
    "ingest_counts",
    "run_at TIMESTAMP, symbol STRING, prices BIGINT, indicators BIGINT",
    ("run_at", "symbol"),
    "run_at",
)
FETCH_OUTCOMES = TableSpec(
    "fetch_outcomes",
    "fetch_id BIGINT, run_at TIMESTAMP, symbol STRING, error STRING, prices BIGINT, indicators BIGINT",
    ("fetch_id",),
    "run_at",
)
LOADED_FETCHES = TableSpec(
    "loaded_fetches",
    "fetch_id BIGINT, vendor_rows BIGINT, loaded_at TIMESTAMP",
    ("fetch_id", "vendor_rows"),
)
LOAD_LEDGER = TableSpec(
    "load_ledger",
    "batch_no INT, symbol STRING, deliveries BIGINT, prices_inserted BIGINT, prices_revised BIGINT, "
    "prices_rewritten BIGINT, indicators_inserted BIGINT, indicators_updated BIGINT, loaded_at TIMESTAMP",
    ("batch_no", "symbol"),
)
PENDING_LEDGER = replace(LOAD_LEDGER, name="pending_ledger")
FILE_CATALOGUE = TableSpec(
    "file_catalogue",
    "landing STRING, scan BIGINT, file_path STRING, symbol STRING, date DATE, "
    "first_ts TIMESTAMP, last_ts TIMESTAMP, bars BIGINT",
    (*SESSION_KEY, "file_path"),
)
BAR_VERSIONS = TableSpec(
    "bar_versions", "symbol STRING, ts TIMESTAMP, row_id BIGINT", BAR_KEY, "ts", "shard"
)
# For each bar, the latest fetch that delivered it and the latest fetch that produced each of its indicator values.
FETCH_VERSIONS = TableSpec(
    "fetch_versions",
    "symbol STRING, ts TIMESTAMP, bar_fetch BIGINT, "
    "ema_9_fetch BIGINT, ema_21_fetch BIGINT, ema_50_fetch BIGINT, rsi_14_fetch BIGINT",
    BAR_KEY,
    "ts",
    "shard",
)
# For each close and indicator value loaded by the monitor, the fetch that last wrote it.
POINT_FETCHES = TableSpec(
    "point_fetches",
    f"symbol STRING, series STRING, ts TIMESTAMP, fetch_id BIGINT, {_AUDIT_COLUMNS_DDL}",
    ("symbol", "series", "ts"),
    "ts",
    "shard",
)

# Partition locations recorded by each write, and control totals for verifying backups.
PARTITION_LOG = TableSpec(
    "partition_log",
    "table_name STRING, day INT, part INT, moved_at TIMESTAMP, folder STRING, shards INT",
    ("table_name", "day", "part", "moved_at"),
)
BACKUP_TOTALS = TableSpec(
    "control_totals",
    "table_name STRING, date DATE, rows BIGINT, checksum DECIMAL(38,0)",
    ("table_name", "date"),
)

# Derived tables.
DAILY_AGGREGATES = TableSpec(
    "daily_aggregates", _DAILY_SUMMARY_DDL, SESSION_KEY, "date"
)
DAILY_OHLCV = TableSpec("daily_ohlcv", _DAILY_SUMMARY_DDL, SESSION_KEY, "date")
QUOTE_EXPORT = TableSpec(
    "quote_export",
    f"symbol STRING, timestamp TIMESTAMP, {_RAW_OHLCV_DDL}",
    ("symbol", "timestamp"),
    file_format="json",
)

# Alerts: outboxes for the full price history, rule checks and the live feed, plus the latest check state.
_STATUS_CHANGE_DDL = (
    "rule_id STRING, evaluated_at TIMESTAMP, symbol STRING, status STRING"
)
_MESSAGE_DDL = "subject STRING, message STRING, receiver STRING"
ALERT_OUTBOX = TableSpec(
    "alert_outbox",
    f"{_STATUS_CHANGE_DDL}, value {PRICE}, {_MESSAGE_DDL}",
    STATUS_CHANGE_KEY,
    "evaluated_at",
)
CHECK_OUTBOX = TableSpec(
    "check_outbox",
    f"{_STATUS_CHANGE_DDL}, value DOUBLE, {_MESSAGE_DDL}, change_id BIGINT",
    STATUS_CHANGE_KEY,
    "evaluated_at",
)
LIVE_OUTBOX = TableSpec(
    "live_outbox",
    f"{ALERT_OUTBOX.ddl}, batch_no INT",
    STATUS_CHANGE_KEY,
    "evaluated_at",
)
CHECK_PROGRESS = TableSpec("check_progress", "last_minute BIGINT", ("last_minute",))
RULE_STATUSES = TableSpec(
    "rule_statuses",
    "rule_id STRING, status STRING, evaluated_at TIMESTAMP",
    ("rule_id",),
)
MONITOR_OUTBOX = TableSpec(
    "monitor_outbox",
    f"{_STATUS_CHANGE_DDL}, value DOUBLE, value_ts TIMESTAMP, fetch_id BIGINT, {_MESSAGE_DDL}",
    STATUS_CHANGE_KEY,
    "evaluated_at",
)
MONITOR_PROGRESS = replace(CHECK_PROGRESS, name="monitor_progress")
MONITOR_STATUSES = replace(RULE_STATUSES, name="monitor_statuses")
TRIMMED_STATUSES = TableSpec(
    "trimmed_statuses", f"outbox STRING, {RULE_STATUSES.ddl}", ("outbox", "rule_id")
)

# Output tables maintained by the streaming jobs.
_CLOSE_DDL = f"symbol STRING, ts TIMESTAMP, c {PRICE}"
_SERIES_VALUE_DDL = f"indicator_type STRING, period INT, value {INDICATOR_VALUE}"
TRADE_BARS = TableSpec("trade_bars", BAR_DDL, BAR_KEY, "ts", "hour")
CANDLES = TableSpec("candles", f"{BAR_DDL}, bars BIGINT", BAR_KEY, "ts", "hour")
BARS_WITH_INDICATORS = TableSpec(
    "bars_with_indicators",
    f"{_CLOSE_DDL}, v BIGINT, {_SERIES_VALUE_DDL}",
    INDICATOR_KEY,
    "ts",
    "hour",
)
LIVE_SUMMARY = TableSpec(
    "live_summary",
    f"symbol STRING, latest_price {PRICE}, latest_volume BIGINT, price_change DECIMAL(11,2), "
    "price_change_percent DOUBLE, last_updated TIMESTAMP",
    ("symbol",),
)
LIVE_INDICATORS = TableSpec(
    "live_indicators",
    f"symbol STRING, indicator_type STRING, period INT, ts TIMESTAMP, value {INDICATOR_VALUE}, update_id BIGINT",
    SERIES_KEY,
)
ALERT_WINDOWS = TableSpec(
    "alert_windows",
    f"symbol STRING, evaluated_at TIMESTAMP, bars BIGINT, last_close {PRICE}, state STRING",
    ("symbol", "evaluated_at"),
    "evaluated_at",
    "hour",
)
LIVE_WINDOWS = TableSpec(
    "live_windows",
    f"symbol STRING, evaluated_at TIMESTAMP, deliveries BIGINT, last_close {PRICE}, state STRING",
    ALERT_WINDOWS.key,
    "evaluated_at",
)
LIVE_TIMELINE = TableSpec(
    "live_timeline",
    f"rule_id STRING, first_at TIMESTAMP, last_at TIMESTAMP, state STRING, value {PRICE}, batch_no INT",
    ("rule_id", "first_at"),
    "last_at",
)
FINAL_INDICATORS = TableSpec(
    "final_indicators",
    f"symbol STRING, ts TIMESTAMP, {_SERIES_VALUE_DDL}, final_at TIMESTAMP",
    INDICATOR_KEY,
    "ts",
)
TRANSITION_OUTBOX = TableSpec(
    "transition_outbox",
    f"{_STATUS_CHANGE_DDL}, value {PRICE}, reach INT",
    ("symbol", *STATUS_CHANGE_KEY),
    "evaluated_at",
    "hour",
)
FEED_OUTAGES = TableSpec(
    "feed_outages",
    "symbol STRING, last_bar_ts TIMESTAMP, resumed_ts TIMESTAMP, silent_seconds BIGINT",
    ("symbol", "last_bar_ts"),
    "resumed_ts",
    "hour",
)

# State tables that let the streaming jobs handle late and revised rows.
TRADES = TableSpec("trades", TICKS.ddl, (*BAR_KEY, "tick_id"), "ts", "hour")
CANDLE_BARS = TableSpec(
    "candle_bars", f"{BAR_DDL}, row_id BIGINT", BAR_KEY, "ts", "hour"
)
JOIN_BARS = TableSpec(
    "join_bars", f"{_CLOSE_DDL}, v BIGINT, updated_at TIMESTAMP", BAR_KEY, "ts", "hour"
)
JOIN_VALUES = TableSpec(
    "join_values",
    f"symbol STRING, ts TIMESTAMP, {_SERIES_VALUE_DDL}, updated_at TIMESTAMP",
    INDICATOR_KEY,
    "ts",
    "hour",
)
SUMMARY_BARS = TableSpec(
    "summary_bars", f"{_CLOSE_DDL}, v BIGINT, updated_at TIMESTAMP", BAR_KEY
)
WINDOW_BARS = TableSpec(
    "window_bars", f"{_CLOSE_DDL}, updated_at TIMESTAMP", BAR_KEY, "ts", "hour"
)
FEED_BARS = TableSpec("feed_bars", "symbol STRING, ts TIMESTAMP", BAR_KEY, "ts", "hour")
RULE_POINTS = TableSpec(
    "rule_points",
    f"symbol STRING, reach INT, evaluated_at TIMESTAMP, ts TIMESTAMP, value {PRICE}, updated_at TIMESTAMP",
    ("symbol", "reach", "evaluated_at"),
    "evaluated_at",
    "hour",
)
# Maps a table keyed by (series columns, timestamp) to the table holding each series' last point per day.
DAY_ENDS = {
    spec: TableSpec(
        f"{spec.name}_day_ends",
        f"{spec.ddl}, date DATE",
        (*spec.key[:-1], "date"),
        "date",
    )
    for spec in (FEED_BARS, RULE_POINTS)
}

# All tables in a store, grouped by role.
MAIN_TABLES = (PRICES, INDICATORS)
DERIVED_TABLES = (
    DAILY_AGGREGATES,
    DAILY_OHLCV,
    QUOTE_EXPORT,
    *LATEST_TABLES.values(),
    SUMMARY_PRICES,
)
QUARANTINE_TABLES = (
    *(
        REJECTED_BARS,
        REJECTED_UPDATES,
        REJECTED_VALUES,
        REJECTED_LINES,
        REJECTED_REQUESTS,
    ),
    *(LATE_BARS, LATE_TIMELINE_BARS, LATE_WINDOW_BARS, LATE_SESSION_BARS),
)
INGEST_METADATA_TABLES = (
    *(
        PRICE_CHANGES,
        INGEST_COUNTS,
        FETCH_OUTCOMES,
        LOADED_FETCHES,
        BAR_VERSIONS,
        FETCH_VERSIONS,
    ),
    *(LOAD_LEDGER, PENDING_LEDGER, FILE_CATALOGUE, POINT_FETCHES),
)
OUTBOXES = (ALERT_OUTBOX, CHECK_OUTBOX, LIVE_OUTBOX, MONITOR_OUTBOX, TRANSITION_OUTBOX)
ALERT_TABLES = (
    *OUTBOXES,
    RULE_STATUSES,
    CHECK_PROGRESS,
    MONITOR_STATUSES,
    MONITOR_PROGRESS,
    TRIMMED_STATUSES,
)
STREAM_RESULTS = (
    *(
        TRADE_BARS,
        CANDLES,
        BARS_WITH_INDICATORS,
        LIVE_SUMMARY,
        LIVE_INDICATORS,
        ALERT_WINDOWS,
        FEED_OUTAGES,
    ),
    *(LIVE_TIMELINE, LIVE_WINDOWS, FINAL_INDICATORS),
)
STREAM_STATE = (
    *(
        TRADES,
        CANDLE_BARS,
        JOIN_BARS,
        JOIN_VALUES,
        SUMMARY_BARS,
        WINDOW_BARS,
        FEED_BARS,
        RULE_POINTS,
    ),
    *DAY_ENDS.values(),
)
AUXILIARY_TABLES = (
    QUARANTINE_TABLES
    + INGEST_METADATA_TABLES
    + ALERT_TABLES
    + STREAM_RESULTS
    + STREAM_STATE
)
STORED_TABLES = MAIN_TABLES + DERIVED_TABLES + AUXILIARY_TABLES
