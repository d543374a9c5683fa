"""Life cycle queries that run a sequence of jobs on a store and report its state between stages."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from candlemill.functions.sql import exprs
from candlemill.functions.times import MINUTE, bucket_number
from candlemill.jobs import alerting, compaction, retention
from candlemill.jobs.backup import back_up, restore
from candlemill.jobs.daily import rebuild_daily_aggregates
from candlemill.jobs.ingest import ingest
from candlemill.jobs.latest import create_latest_tables, latest_rows
from candlemill.jobs.loading import (
    load_indicator_updates,
    load_prices,
    quarantine_vendor_rows,
)
from candlemill.jobs.setup import bootstrap
from candlemill.jobs.views import publish_store
from candlemill.jobs.writes import upsert_rows
from candlemill.operators.merge import count_differences_by_day, latest_per_key
from candlemill.plans.clocks import LOAD_CLOCK, REVISION_CLOCK, UPKEEP_CLOCK
from candlemill.plans.stores import new_store, create_sized_store, store_with_copies
from candlemill.schemas import (
    ALERT_OUTBOX,
    ALERT_RULES,
    BAR_FEED,
    BAR_KEY,
    INDICATOR_UPDATES,
    INDICATORS,
    MAIN_TABLES,
    PRICES,
    RAW_BARS,
    REJECTED_BARS,
    SERIES_KEY,
    TRANSITION_OUTBOX,
    WATCHLIST,
    TableSpec,
)
from candlemill.session import checkpoint, run_concurrently, new_scratch_path
from candlemill.sources.dataset import read_table, stream_table
from candlemill.sources.store import Store
from candlemill.streaming.alerts import start_alert_transitions

STORE_OVERVIEW = """
    SELECT symbol, price_rows, coalesce(indicator_rows, 0) AS indicator_rows, coalesce(series, 0) AS series,
           coalesce(daily_rows, 0) AS daily_rows, ts, c, indicator_ts, price_change, price_change_percent
    FROM (SELECT symbol, count(*) AS price_rows FROM prices GROUP BY symbol)
    LEFT JOIN (SELECT symbol, count(*) AS indicator_rows FROM indicators GROUP BY symbol) USING (symbol)
    LEFT JOIN (SELECT symbol, count(*) AS series, max(ts) AS indicator_ts FROM latest_indicators GROUP BY symbol)
        USING (symbol)
    LEFT JOIN (SELECT symbol, count(*) AS daily_rows FROM daily_aggregates GROUP BY symbol) USING (symbol)
    LEFT JOIN latest_prices USING (symbol)
    LEFT JOIN market_summary USING (symbol)
"""
SUMMARY_WITH_SERIES = """
    SELECT summary.*, coalesce(series, 0) AS series
    FROM get_market_summary() summary
    LEFT JOIN (SELECT symbol, count(*) AS series FROM latest_indicators GROUP BY symbol) USING (symbol)
"""

_APPENDS = 6
_OUTBOXES = {"notifications": ALERT_OUTBOX, "transitions": TRANSITION_OUTBOX}


def _with_labels(df: DataFrame, **labels: str) -> DataFrame:
    return df.select(*(lit(label).alias(name) for name, label in labels.items()), "*")


def _run_ingest(store: Store, data_dir: str) -> None:
    ingest(
        store,
        *(read_table(store.spark, data_dir, spec) for spec in (RAW_BARS, WATCHLIST)),
        LOAD_CLOCK,
    )


def _load_prices_and_indicators(store: Store, data_dir: str) -> None:
    run_concurrently(
        store.spark,
        lambda: load_prices(
            store, read_table(store.spark, data_dir, RAW_BARS), LOAD_CLOCK
        ),
        lambda: load_indicator_updates(
            store, read_table(store.spark, data_dir, INDICATOR_UPDATES), LOAD_CLOCK
        ),
    )


def maintain_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots of the latest price and indicator tables after a load, a revision and retention cleanup."""
    store = store_with_copies(spark, data_dir, *MAIN_TABLES)
    create_latest_tables(store)

    def snapshot_latest(stage: str) -> DataFrame:
        closes = latest_rows(store, PRICES).selectExpr(
            "*", "'close' AS indicator_type", "0 AS period", "c AS value"
        )
        columns = (
            *SERIES_KEY,
            "ts",
            "CAST(value AS DECIMAL(12,4)) AS value",
            "created_at",
            "updated_at",
        )
        tables = {PRICES: closes, INDICATORS: latest_rows(store, INDICATORS)}
        labeled_dfs = (
            _with_labels(df.selectExpr(*columns), stage=stage, table_name=spec.name)
            for spec, df in tables.items()
        )
        return checkpoint(reduce(DataFrame.union, labeled_dfs))

    _run_ingest(store, data_dir)
    loaded = snapshot_latest("loaded")
    load_indicator_updates(
        store, read_table(spark, data_dir, INDICATOR_UPDATES), REVISION_CLOCK
    )
    revised = snapshot_latest("revised")
    retention.apply_retention(store, UPKEEP_CLOCK)
    return loaded.union(revised).union(snapshot_latest("cleaned"))


def live_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the store's SQL views once, then query them initially, after a load and after retention cleanup."""
    store = store_with_copies(spark, data_dir, *MAIN_TABLES)
    bootstrap(store, LOAD_CLOCK)

    def snapshot_overview(stage: str) -> DataFrame:
        return checkpoint(_with_labels(spark.sql(STORE_OVERVIEW), stage=stage))

    initial = snapshot_overview("initial")
    _run_ingest(store, data_dir)
    loaded = snapshot_overview("loaded")
    retention.apply_retention(store, UPKEEP_CLOCK)
    rebuild_daily_aggregates(store, store.read(PRICES))
    return initial.union(loaded).union(snapshot_overview("cleaned"))


def shared_sql_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the store to the catalog once, then query the summary from a new session after each load and cleanup."""
    store = store_with_copies(spark, data_dir, *MAIN_TABLES)
    database = f"{store.database}_sql"
    publish_store(store, database)

    def snapshot_summary(stage: str) -> DataFrame:
        reader_session = spark.newSession()
        output_dir = new_scratch_path(spark, "summary")
        reader_session.catalog.setCurrentDatabase(database)
        _with_labels(
            reader_session.sql(SUMMARY_WITH_SERIES), stage=stage
        ).write.parquet(output_dir)
        return spark.read.parquet(output_dir)

    initial = snapshot_summary("initial")
    feed = latest_per_key(
        read_table(spark, data_dir, BAR_FEED), BAR_KEY, "struct(batch_no, delivery_id)"
    )
    upsert_rows(store.table(PRICES), feed, LOAD_CLOCK)
    revised = snapshot_summary("revised")
    _load_prices_and_indicators(store, data_dir)
    loaded = snapshot_summary("loaded")
    retention.apply_retention(store, UPKEEP_CLOCK)
    return initial.union(revised).union(loaded).union(snapshot_summary("cleaned"))


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create small files, run a load, retention and compaction, and return totals and file counts per table and day."""
    sources = {spec: read_table(spark, data_dir, spec) for spec in MAIN_TABLES}
    store = create_sized_store(sources[PRICES])

    def append_small_batches(spec: TableSpec) -> None:
        for batch_index in range(_APPENDS):
            store.table(spec).append(
                sources[spec].filter(
                    f"pmod({bucket_number('ts', MINUTE)}, {_APPENDS}) = {batch_index}"
                )
            )

    def compute_daily_stats(file_count_col: str) -> DataFrame:
        def summarize_table(spec: TableSpec, value_col: str) -> DataFrame:
            agg_exprs = exprs(
                "count(*) AS row_count",
                "count(DISTINCT symbol) AS symbols",
                f"CAST(sum({value_col}) AS DECIMAL(28,4)) AS value_sum",
                "max(updated_at) AS last_updated",
            )
            file_counts = (
                store.table(spec)
                .files()
                .groupBy("date")
                .agg(expr(f"count(*) AS {file_count_col}"))
            )
            return _with_labels(
                store.scan(spec)
                .groupBy("date")
                .agg(*agg_exprs)
                .join(file_counts, "date"),
                table_name=spec.name,
            )

        return summarize_table(PRICES, "c").union(summarize_table(INDICATORS, "value"))

    run_concurrently(
        spark, *(partial(append_small_batches, spec) for spec in MAIN_TABLES)
    )
    load_prices(store, read_table(spark, data_dir, RAW_BARS), LOAD_CLOCK)
    retention.apply_retention(store, UPKEEP_CLOCK)
    before = checkpoint(
        compute_daily_stats("files_before").select("table_name", "date", "files_before")
    )
    compaction.compact_store(store)
    after = compute_daily_stats("files_after")
    return after.join(before, ["table_name", "date"]).select(
        *after.columns[:-1], "files_before", "files_after"
    )


def backup_and_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the store, run a load and retention, and count daily differences between the restored and live stores."""
    live = store_with_copies(spark, data_dir, *MAIN_TABLES)
    restored = new_store(spark)
    backup_dir = new_scratch_path(spark, "backup")
    back_up(live, backup_dir)
    _load_prices_and_indicators(live, data_dir)
    retention.apply_retention(live, UPKEEP_CLOCK)
    restore(restored, backup_dir)
    diff_counts = (
        _with_labels(
            count_differences_by_day(restored.read(spec), live.read(spec), spec.key),
            table_name=spec.name,
        )
        for spec in MAIN_TABLES
    )
    return reduce(DataFrame.union, diff_counts).withColumnsRenamed(
        {"only_one": "only_backup", "only_other": "only_live"}
    )


def trim_side_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention to quarantine (1 day) and outboxes (30 days); return row counts and each rule's latest status."""
    store = new_store(spark)
    rules = read_table(spark, data_dir, ALERT_RULES)
    run_concurrently(
        spark,
        lambda: quarantine_vendor_rows(store, read_table(spark, data_dir, RAW_BARS)),
        lambda: alerting.notify(store, rules, read_table(spark, data_dir, PRICES)),
        lambda: start_alert_transitions(
            store, stream_table(spark, data_dir, PRICES), rules
        ).awaitTermination(),
    )
    key_cols = ["table_name", "item"]

    def summarize_side_tables() -> DataFrame:
        rejected = store.read(REJECTED_BARS).selectExpr(
            "'quarantine'", "reason", "fetched_at"
        )
        messages = (
            store.read(spec).select(lit(name), "rule_id", "evaluated_at")
            for name, spec in _OUTBOXES.items()
        )
        records = reduce(DataFrame.union, messages, rejected).toDF(*key_cols, "dated")
        return records.groupBy(*key_cols).agg(
            *exprs("count(*) AS rows_kept", "min(dated) AS oldest_kept")
        )

    before = checkpoint(
        summarize_side_tables().selectExpr(*key_cols, "rows_kept AS rows_before")
    )
    retention.trim_side_tables(store, UPKEEP_CLOCK, quarantine_days=1)
    status_dfs = (
        _with_labels(alerting.get_latest_statuses(store, spec), table_name=name)
        for name, spec in _OUTBOXES.items()
    )
    latest_statuses = reduce(DataFrame.union, status_dfs).withColumnRenamed(
        "rule_id", "item"
    )
    after = (
        before.join(summarize_side_tables(), key_cols, "left")
        .fillna({"rows_kept": 0})
        .join(latest_statuses, key_cols, "left")
    )
    return after.selectExpr(
        *key_cols,
        "rows_before - rows_kept AS rows_deleted",
        "rows_kept",
        "oldest_kept",
        "status",
    )
