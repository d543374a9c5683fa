"""Tests that fetches prune vendor files by symbol and period. All input lines are synthetic."""

from pathlib import Path

import pytest

from candlemill.jobs.ingest import load_vendor_files
from candlemill.jobs.landing import register_new_files, fetch_history
from candlemill.schemas import FILE_CATALOGUE, PRICES, REJECTED_LINES
from candlemill.session import setting, get_effective_parallelism
from candlemill.sources.vendor_files import read_landing
from tests.frames import at, get_input_files, rows, watchlist

CLOCK = at(days=18)


def line(symbol: str, day: int, close: object, hour: int = 10) -> str:
    return f"{symbol},2024-01-{day:02} {hour}:00:00,1,1,1,{close},5\n"


@pytest.fixture
def folder(tmp_path) -> Path:
    files = {
        "old.csv": line("AAA", 2, 1) + "garbled\n",
        "mixed [1] {a,b} 5%+*.csv": line("aaa", 9, 2)
        + line("AAA", 15, 3)
        + line("BBB", 3, 4),
        "other.csv": line("BBB", 15, 5) + line("AAA", 16, ""),
        "revised.csv": line("AAA", 15, 6),
        "future.csv": line("AAA", 20, 7, hour=13),
    }
    (tmp_path / "landed" / "csv").mkdir(parents=True)
    for name, text in files.items():
        (tmp_path / "landed" / "csv" / name).write_text(text)
    return tmp_path / "landed"


def test_fetch_reads_only_matching_files_and_quarantines_invalid_lines_once(
    spark, store, folder
):
    def fetch(period, *symbols):
        bars = fetch_history(
            store, str(folder), watchlist(spark, *symbols), period, CLOCK
        )
        return sorted(close for (close,) in rows(bars, "c")), [
            file.name[:3] for file in get_input_files(bars)
        ]

    assert fetch("1d", "aaa", "AAA", None) == ([6], ["mix", "rev"])
    assert fetch("1d", "BBB") == ([5], ["oth"])
    assert fetch("1wk", "AAA") == fetch("2d", "AAA") == ([2, 6], ["mix", "rev"])
    assert fetch("5d", "AAA", "BBB") == ([1, 2, 4, 5, 6], ["mix", "old", "oth", "rev"])
    assert fetch("5d", "NOPE") == ([], [])
    assert sorted(rows(store.read(REJECTED_LINES), "reason", "copies")) == [
        ("malformed", 1),
        ("missing_price", 1),
    ]


def test_new_files_are_registered_without_rescanning_existing_files(
    store, folder, stopped_at
):
    initial_count = register_new_files(store, str(folder)).count()
    (folder / "csv" / "old.csv").write_text(line("UNSEEN", 2, 1) + line("CCC", 18, 9))
    (folder / "csv" / "new.csv").write_text(line("CCC", 19, 8) + "cut sho")
    for failing_table in (FILE_CATALOGUE, REJECTED_LINES):
        with stopped_at(failing_table.name):
            register_new_files(store, str(folder))
    assert register_new_files(store, str(folder)).count() == initial_count + 1
    assert store.read(REJECTED_LINES).count() == 3

    load_vendor_files(store, str(folder), CLOCK, symbol="ccc", period="5d")
    assert rows(store.read(PRICES), "symbol", "c") == [("CCC", 8)]
    assert store.read(REJECTED_LINES).count() == 3


def test_read_task_count_does_not_scale_with_file_count(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    for index in range(60):
        (tmp_path / "csv" / f"{index}.csv").write_text(line("AAA", 2, index))
    with setting(spark, "spark.sql.files.openCostInBytes", "128m"):
        lines = read_landing(spark, str(tmp_path), CLOCK)
        assert lines.rdd.getNumPartitions() <= 2 * get_effective_parallelism(lines)
        assert sorted(rows(lines, "close", "file_name")) == [
            (index, f"{index}.csv") for index in range(60)
        ]


def test_fetch_does_not_launch_one_listing_task_per_file(
    spark, store, tmp_path, request
):
    (tmp_path / "landed" / "csv").mkdir(parents=True)
    for index in range(100, 300):
        (tmp_path / "landed" / "csv" / f"{index}.csv").write_text(line("AAA", 2, index))
    tracker = spark.sparkContext.statusTracker()
    existing_job_ids = set(tracker.getJobIdsForGroup())
    threshold_key = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    original_threshold = spark.conf.get(threshold_key)
    request.addfinalizer(lambda: spark.conf.set(threshold_key, original_threshold))
    spark.conf.set(threshold_key, 32)
    bars = fetch_history(
        store, str(tmp_path / "landed"), watchlist(spark, "AAA"), "1d", CLOCK
    )
    assert rows(bars, "c", "file_name") == [(299, "299.csv")]
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - existing_job_ids)
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < 100
