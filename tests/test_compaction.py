"""Tests that compaction preserves all rows and that active files are never listed for cleanup."""

from datetime import UTC, datetime
from pathlib import Path

import pytest

from candlemill.jobs.compaction import compact_store, superseded
from candlemill.jobs.retention import apply_retention
from candlemill.plans import life_cycle, life_cycle_sql
from candlemill.schemas import LOADED_FETCHES, PRICES
from candlemill.sources.store import Store
from candlemill.sources.table import Table
from tests.comparison import assert_same_rows, run_sql
from tests.frames import (
    NOON,
    at,
    corrupt_files,
    get_input_files,
    make_df,
    prices,
    reopen_store,
    rows,
    series,
    get_shard_partition,
)


def listed(store: Store) -> set[Path]:
    return {
        Path(path) for (path,) in rows(superseded(store, datetime.now(UTC)), "path")
    }


def get_input_dirs(store: Store) -> set[Path]:
    return {
        file.parent
        for spec in store.tables()
        for file in get_input_files(store.read(spec))
    }


@pytest.fixture
def scattered(spark, tmp_path):
    """A fragmented store: two date partitions and an undated table have three files each; a third date has one."""
    store = Store(spark, str(tmp_path / "a store"))
    for minute in range(3):
        store.table(PRICES).append(
            prices(
                spark, series([1, 2, 3][: 3 - bool(minute)], "AAA", at(minute), 86_400)
            )
        )
        store.table(LOADED_FETCHES).append(
            make_df(spark, LOADED_FETCHES, [(minute, 1, NOON)])
        )
    return store


def test_failure_between_log_and_catalog_writes_does_not_supersede_active_dirs(
    scattered, stopped_at
):
    before = get_input_dirs(scattered)
    with stopped_at(PRICES.name, [Table.register]):
        apply_retention(scattered, at(1, days=31))
    assert get_input_dirs(scattered) == before and listed(scattered) == set()

    apply_retention(scattered, at(1, days=31))
    assert len(before - get_input_dirs(scattered)) == 2
    assert before - get_input_dirs(scattered) <= listed(scattered) and not listed(
        scattered
    ) & get_input_dirs(scattered)


def test_compaction_resumes_after_failure_and_skips_compacted_partitions(
    scattered, stopped_at
):
    tables = [PRICES, LOADED_FETCHES]

    def snapshot(store: Store) -> list:
        return [sorted(rows(store.read(spec))) for spec in tables]

    before, (compacted_file,) = snapshot(scattered), get_input_files(
        scattered.table(PRICES).read([get_shard_partition("AAA", at(days=2))])
    )
    with stopped_at(PRICES.name, [Table.register]):
        compact_store(scattered, tables)
    assert snapshot(scattered) == snapshot(reopen_store(scattered)) == before
    assert not listed(scattered) & get_input_dirs(scattered)

    assert compact_store(scattered, tables) == {"prices": 2, "loaded_fetches": 0}
    assert [scattered.table(spec).files().count() for spec in tables] == [3, 1]
    assert compacted_file in get_input_files(scattered.read(PRICES))
    all_files = set(Path(scattered.location).rglob("*.parquet"))
    assert compact_store(scattered, tables) == {"prices": 0, "loaded_fetches": 0}
    assert set(Path(scattered.location).rglob("*.parquet")) == all_files

    corrupt_files(
        file for folder in listed(scattered) for file in folder.glob("*.parquet")
    )
    assert snapshot(scattered) == snapshot(reopen_store(scattered)) == before


def test_store_opens_from_latest_log_checkpoint_and_subsequent_entries(
    spark, scattered
):
    for day in (5, 6):
        entries = list(Path(scattered.location).glob("partition_log*/*"))
        scattered.fold_log()
        scattered.table(PRICES).append(prices(spark, series([day], start=at(days=day))))
    assert listed(scattered) == set(entries)
    corrupt_files(file for entry in entries for file in entry.glob("*.parquet"))
    assert_same_rows(reopen_store(scattered).read(PRICES), scattered.read(PRICES))


def test_large_partition_is_compacted_to_target_file_size(spark, store):
    table = store.table(PRICES)
    for batch_index in range(6):
        table.append(
            prices(
                spark,
                series(
                    range(batch_index, 3000, 6), start=at(seconds=batch_index), step_s=6
                ),
            )
        )
    target_bytes = table.files().selectExpr("sum(bytes) div 3").first()[0]
    assert [
        compact_store(store, [PRICES], target_bytes)["prices"] for _ in range(2)
    ] == [1, 0]
    assert 2 <= table.files().count() <= 4 and table.read().distinct().count() == 3000


def test_compacted_daily_totals_match_reference_sql(spark, awkward_dir):
    daily_totals = life_cycle.compact_store(spark, awkward_dir).toArrow()
    file_count_cols = ["files_before", "files_after"]
    assert_same_rows(
        daily_totals.drop_columns(file_count_cols),
        run_sql(life_cycle_sql.COMPACTED_DAY_TOTALS, awkward_dir),
    )
    before, after = (daily_totals[name].to_numpy() for name in file_count_cols)
    assert (after <= before).all() and set(after) <= {1, 2} and before.max() > 6
