"""Tests for stored tables: partition-level writes, sharding and state after a failure."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from candlemill.jobs import setup
from candlemill.jobs.writes import upsert_rows
from candlemill.schemas import FEED_OUTAGES, LOADED_FETCHES, PRICES
from candlemill.sources.store import DEFAULT_NUM_SHARDS, Store
from tests.comparison import assert_same_rows
from tests.frames import (
    NOON,
    at,
    bar,
    column,
    get_input_files,
    make_df,
    prices,
    rows,
    count_rows_on_disk,
    series,
    get_shard_partition,
)

TODAY = get_shard_partition("AAA", NOON)
TOMORROW = get_shard_partition("AAA", at(days=1))


@pytest.fixture
def table(spark, store):
    prices_table = store.table(PRICES)
    prices_table.append(prices(spark, series([1, 2], step_s=86_400)))
    return prices_table


def test_missing_table_reads_as_empty_with_expected_schema(spark, store):
    assert not store.table(PRICES).exists()
    assert_same_rows(store.read(PRICES), prices(spark, []))
    store.table(PRICES).create()
    assert store.table(PRICES).exists()
    assert store.read(PRICES).count() == 0


def test_rows_round_trip_unchanged(spark, store, awkward_dir):
    bars_df = spark.read.parquet(f"{awkward_dir}/prices.parquet")
    store.table(PRICES).replace(bars_df)
    store.table(PRICES).create()
    assert_same_rows(store.read(PRICES), bars_df)


def test_replacing_partition_does_not_rewrite_other_partitions(spark, store, table):
    files_before = get_input_files(table.read([TODAY]))
    table.replace(prices(spark, [bar("AAA", at(days=1), 7)]), [TOMORROW])
    assert column(store.read(PRICES), "c") == [1, 7]
    assert get_input_files(store.table(PRICES).read([TODAY])) == files_before


def test_replacing_partition_with_no_rows_drops_it(spark, store, table):
    table.replace(prices(spark, []), [TODAY])
    assert store.table(PRICES).partitions() == {TOMORROW}


def test_replace_rejects_rows_outside_target_partitions(spark, store, table):
    with pytest.raises(ValueError, match="outside"):
        table.replace(prices(spark, series([9])), [TOMORROW])
    assert column(store.read(PRICES), "c") == [1, 2]


def test_late_bar_upsert_rewrites_small_fraction_of_day(spark, store):
    symbols = [f"S{i}" for i in range(398)] + ["", "ÄÖ"]
    store.table(PRICES).append(
        prices(spark, [bar(symbol, NOON, 1) for symbol in symbols])
    )
    upsert_rows(store.table(PRICES), prices(spark, [bar("ÄÖ", NOON, 2)]), at(1))

    assert count_rows_on_disk(store, PRICES) - len(symbols) < len(symbols) / 6
    assert column(store.read(PRICES), "c", "symbol") == [1] * 399 + [2]
    for symbol in ("S7", "", "ÄÖ"):
        shard_df = store.scan(PRICES, [symbol])
        assert len({file.parent for file in get_input_files(shard_df)}) == 1
        assert symbol in column(shard_df, "symbol")


def test_shard_count_scales_with_import_size(spark, store):
    setup.configure_shards(store, spark.range(16_000_000))
    assert store.shards() == 20


def test_scratch_store_replaces_many_partitions_and_persists_shard_count(
    spark, tmp_path
):
    store = Store.scratch(spark, shards=3)
    for close in (1, 2):
        store.table(PRICES).replace(prices(spark, series([close] * 12, step_s=86_400)))
        assert column(store.read(PRICES), "c") == [close] * 12
    (tmp_path / "link").symlink_to(store.location)
    reopened_store = Store(spark, str(tmp_path / "link"))
    assert (reopened_store.shards(), column(reopened_store.read(PRICES), "c")) == (
        3,
        [2] * 12,
    )


def test_shard_count_cannot_change_once_store_has_table(store, table):
    store.set_shards(DEFAULT_NUM_SHARDS)
    with pytest.raises(ValueError, match=f"has {DEFAULT_NUM_SHARDS} shards"):
        store.set_shards(2)


def test_spark_sql_reads_current_table_contents(spark, table):
    query = f"SELECT c FROM {table.name} ORDER BY c"
    table.replace(prices(spark, series([9])), [TODAY])
    assert rows(spark.sql(query)) == [(2,), (9,)]
    for close in (10, 11):
        table.append(
            prices(
                spark,
                [bar("AAA", at(close), close), bar("AAA", at(close, days=1), close)],
            )
        )
        table.drop([TOMORROW])
        assert rows(spark.sql(query)) == [(price,) for price in range(9, close + 1)]


def test_failed_write_leaves_table_unchanged(store, table):
    with pytest.raises(PySparkException, match="broken row"):
        table.replace(
            table.read().selectExpr(
                "* EXCEPT (v)", "IF(c = 2, raise_error('broken row'), v) AS v"
            )
        )
    assert column(store.read(PRICES), "c") == [1, 2]


def test_store_missing_from_catalog_is_recovered_from_disk(spark, tmp_path):
    store = Store(spark, str(tmp_path / "a store's folder"))
    store.set_shards(3)
    for i in range(2):
        store.table(PRICES).append(
            prices(spark, series([1, 2, 3], start=at(i), step_s=86_400))
        )
        store.table(LOADED_FETCHES).append(
            make_df(spark, LOADED_FETCHES, [(i, 1, NOON)])
        )
        store.table(FEED_OUTAGES).replace(
            make_df(spark, FEED_OUTAGES, [("AAA", NOON, None, i)])
        )
    upsert_rows(store.table(PRICES), prices(spark, series([9])), NOON)
    store.table(PRICES).drop([max(store.table(PRICES).partitions())])

    # A symlink gives the store a location that is not registered in this session's catalog.
    (tmp_path / "link").symlink_to(store.location)
    reopened_store = Store(spark, str(tmp_path / "link"))
    assert (reopened_store.shards(), reopened_store.tables()) == (
        3,
        [PRICES, LOADED_FETCHES, FEED_OUTAGES],
    )
    assert column(reopened_store.read(PRICES), "c") == [9, 1, 2, 2]
    assert column(reopened_store.read(LOADED_FETCHES), "fetch_id", "fetch_id") == [0, 1]
    assert rows(reopened_store.read(FEED_OUTAGES)) == [("AAA", NOON, None, 1)]


def test_replaced_folders_are_listed_but_not_removed(spark, store, table):
    (old_file,) = get_input_files(table.read([TODAY]))
    table.replace(prices(spark, series([9])), [TODAY])
    ((replaced_path,),) = rows(
        store.folders().filter("replaced_at IS NOT NULL"), "path"
    )
    assert old_file.parent == Path(replaced_path)
    assert old_file.exists()


def test_corrupt_file_is_detected_without_checksum_sidecar_files(spark, store):
    bars_df = spark.range(2000).selectExpr(
        "'A' AS symbol",
        *(
            f"timestamp_seconds(id) AS {name}"
            for name in ("ts", "created_at", "updated_at")
        ),
        *(f"1 AS {name}" for name in "ohlc"),
        "xxhash64(id) AS v",
    )
    store.table(PRICES).replace(bars_df)
    (file,) = (
        path for path in Path(store.location, PRICES.name).rglob("*") if path.is_file()
    )
    volume_chunk = pq.read_metadata(file).row_group(0).column(PRICES.columns.index("v"))
    # Simulate corruption by flipping one bit in the volume column chunk.
    content = bytearray(file.read_bytes())
    content[
        volume_chunk.data_page_offset + volume_chunk.total_compressed_size // 2
    ] ^= 1
    file.write_bytes(content)
    with pytest.raises(Exception, match="CRC checksum"):
        store.read(PRICES).collect()
