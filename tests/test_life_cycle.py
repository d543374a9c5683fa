"""Tests for latest-value tables, SQL views and functions, and backups across loads and retention runs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from candlemill.jobs.backup import back_up, restore
from candlemill.jobs.latest import latest_rows
from candlemill.jobs.loading import load_prices
from candlemill.jobs.retention import apply_retention
from candlemill.jobs.sessions import restate_sessions
from candlemill.jobs.setup import bootstrap, import_tables
from candlemill.jobs.views import publish_store
from candlemill.jobs.writes import upsert_rows
from candlemill.operators.reads import latest_quotes
from candlemill.schemas import INDICATORS, LATEST_TABLES, MAIN_TABLES, PRICES
from candlemill.sources.store import Store
from tests.frames import (
    NOON,
    at,
    bar,
    corrupt_files,
    make_fetch_rows,
    get_input_files,
    indicators,
    prices,
    reopen_store,
    rows,
    series,
    vendor_rows,
)


@pytest.fixture
def market(spark, store):
    """A bootstrapped store with one active symbol and one that last traded ten days ago."""
    bars = prices(spark, series([1, 2]) + series([3], "OLD", at(days=-10)))
    indicators_df = indicators(
        spark, ("AAA", at(days=-10), "rsi", 40, 14), ("AAA", NOON, "rsi", 50, 14)
    )
    import_tables(store, {PRICES: bars, INDICATORS: indicators_df})
    bootstrap(store, NOON)
    return store


def test_sql_objects_and_latest_tables_stay_in_sync_across_jobs_and_retries(
    spark, market, stopped_at
):
    def get_latest_closes():
        close_cols = {"latest_prices": "c", "get_market_summary()": "latest_price"}
        view_rows, function_rows = (
            sorted(rows(spark.sql(f"SELECT symbol, {c} FROM {name}")))
            for name, c in close_cols.items()
        )
        assert view_rows == function_rows
        return view_rows

    raw_bars = vendor_rows(
        spark,
        make_fetch_rows(
            1,
            series([8.0, 9.0])
            + series([4.0], "NEW")
            + series([5.0], "OLD", at(days=-11)),
        ),
    )
    for job in (
        lambda: load_prices(market, raw_bars, at(5)),
        lambda: apply_retention(market, NOON, days=5),
    ):
        with stopped_at(LATEST_TABLES[PRICES].name):
            job()
        job()
    assert get_latest_closes() == [("AAA", 9), ("NEW", 4)]
    for minute in (7, 8):
        import_tables(
            market, {PRICES: prices(spark, series([minute], start=at(minute)))}
        )
        assert get_latest_closes() == [("AAA", minute), ("NEW", 4)]


def test_latest_rows_does_not_scan_history(market):
    table = market.table(PRICES)
    corrupt_files(get_input_files(table.read(table.partitions())))
    assert rows(latest_quotes(latest_rows(market, PRICES), "old,aaa"), "close") == [
        (3,),
        (2,),
    ]


def test_new_spark_session_sees_loads_and_retention_without_bootstrap_or_history_scan(
    spark, market
):
    publish_store(market)
    reader_session = spark.newSession()

    def get_price_changes():
        sources = ("market_summary ORDER BY symbol", "get_market_summary()")
        view_rows, function_rows = (
            rows(reader_session.sql(f"SELECT symbol, price_change FROM {source}"))
            for source in sources
        )
        assert view_rows == function_rows and reader_session.table(
            "latest_prices"
        ).count() == len(view_rows)
        return dict(view_rows)

    def upsert_and_get_changes(*bars):
        upsert_rows(market.table(PRICES), prices(spark, bars), at(9))
        return get_price_changes()

    assert get_price_changes() == {"AAA": 0, "OLD": 0}
    assert upsert_and_get_changes(bar("NEW", at(2), 7)) == {
        "AAA": 1,
        "NEW": 0,
        "OLD": 0,
    }
    assert upsert_and_get_changes(bar("AAA", NOON, 5), bar("NEW", at(days=-9), 3)) == {
        "AAA": -3,
        "NEW": 4,
        "OLD": 0,
    }
    apply_retention(market, NOON, days=5)
    assert reader_session.table("prices").count() == 3
    corrupt_files(
        file
        for spec in MAIN_TABLES
        for file in Path(market.location, spec.name).rglob("*.parquet")
    )
    assert get_price_changes() == {"AAA": -3, "NEW": 0}
    assert rows(reader_session.table("latest_indicators"), "value") == [(50,)]


def test_empty_bootstrapped_store_keeps_latest_tables_in_new_catalog(store):
    bootstrap(store, NOON)
    assert reopen_store(store).tables() == store.tables()


def test_latest_indicator_falls_back_to_previous_value_when_deleted(market):
    restate_sessions(market, market.read(PRICES).filter("c < 3"), at(5))
    assert rows(latest_rows(market, INDICATORS), "ts", "value") == [(at(days=-10), 40)]


def test_restore_recovers_expired_data_and_rejects_corrupt_backups(
    spark, market, tmp_path
):
    backup_dir = str(tmp_path / "backup")
    expected = [sorted(rows(market.read(spec))) for spec in MAIN_TABLES]
    back_up(market, backup_dir)
    apply_retention(market, at(days=99))
    restored_store = Store(spark, str(tmp_path / "restored"))
    for _ in range(2):
        restore(restored_store, backup_dir)
        assert [
            sorted(rows(restored_store.read(spec))) for spec in MAIN_TABLES
        ] == expected

    for file in Path(backup_dir, "indicators.parquet").glob("*.parquet"):
        pq.write_table(pq.read_table(file), file.with_name(f"second-{file.name}"))
    with pytest.raises(ValueError, match="indicators of .* do not match"):
        restore(Store(spark, str(tmp_path / "second")), backup_dir)
    with pytest.raises(ValueError, match="incomplete"):
        restore(Store(spark, str(tmp_path / "third")), f"{backup_dir}/prices.parquet")
