"""End-to-end CLI tests for loading, querying and maintaining a store."""

import pytest

from candlemill import schemas
from candlemill.analyses import ANALYSES, get_required_params
from candlemill.cli import main
from candlemill.plans.catalogue import discover_queries
from candlemill.schemas import ALERT_OUTBOX, CHECK_OUTBOX, INDICATORS, PRICES
from tests.comparison import assert_same_rows
from tests.frames import at, batch, make_df, rows, series


@pytest.fixture
def run(spark, store, awkward_dir, capsys):
    """Provide a function that runs a CLI command and returns its stdout. `@table` expands to a test data path."""

    def run_command(command: str, *extra_args: str) -> str:
        args = [
            f"{awkward_dir}/{arg[1:]}.parquet" if arg.startswith("@") else arg
            for arg in command.split()
        ]
        main([*args, *extra_args, "--store", store.location])
        return capsys.readouterr().out

    return run_command


def test_load_and_read_commands(store, run, tmp_path):
    run("init --shards 3")
    assert "AAA" in run(
        "load --vendor-rows @raw_bars --watchlist @watchlist --clock 2024-03-16"
    )
    run("load-stream --watchlist @watchlist --folder @raw_b*s")
    assert "valid updates" in run("load-indicators --updates @indicator_updates")
    assert "total_prices" in run(
        "run-report --fetches @fetches --vendor-rows @raw_bars"
    )
    run("backfill --sma 5 --last-day 2024-02-29")
    assert "|sma" not in run(
        "indicators --indicator-type sma --period 5 --hours 168 --clock 2024-03-16"
    )
    run("backfill --sma 5 10")
    assert "sma -> [5, 10" in run("available-indicators")

    (tmp_path / "text" / "csv").mkdir(parents=True)
    (tmp_path / "text" / "csv" / "day.csv").write_text(
        "new,2024-03-15 10:00:00,1,2,0.5,1.25,10\n"
    )
    assert "|NEW" in run(
        "load-files --symbol new --last 1d --clock 2024-03-16 --folder",
        str(tmp_path / "text"),
    )
    assert "1.25" in run("quotes --symbol new --clock 2024-03-15T12:00")
    assert "1.25" not in run("quotes --symbol new --clock 2024-03-15T12:00 --hours 1")
    assert "1.25" in run("latest-quotes --symbols new,aaa")
    assert (
        run(
            "indicators --indicator-type SMA --limit 3 --hours 168 --clock 2024-03-16"
        ).count("|sma")
        == 3
    )
    assert "|sma" not in run("latest-indicators --indicator-type ema")
    assert store.read(INDICATORS).filter("created_at IS NULL").isEmpty()
    assert "bad_time" in run(
        "sql --statement", "SELECT DISTINCT reason FROM rejected_bars"
    )


def test_maintenance_and_publishing_commands(spark, store, run, awkward_dir, tmp_path):
    run("import-files --data-dir", awkward_dir)
    assert "rows_deleted" in run(
        "upkeep --vendor-rows @raw_bars --clock 2024-03-16T02:00"
    )
    assert "rows_deleted" in run("retention --days 7 --clock 2024-03-16T02:00+00:00")
    assert "date=2024-02-12" in run("superseded --spare-hours 0")
    assert f"{store.database}.latest_prices" in run("list-tables")
    run("back-up --backup-folder", str(tmp_path / "backup"))
    run("restore --backup-folder", str(tmp_path / "backup"))
    run("trim --days 1 --clock 2024-04-01")
    assert store.read(schemas.REJECTED_BARS).isEmpty()
    run("refresh-daily")
    run("check-rules --rules @alert_rules --clock 2024-03-13T14:30")
    assert set(rows(store.read(CHECK_OUTBOX), "status")) == {("firing",)}
    run("notify --rules @alert_rules --receiver desk")
    assert set(rows(store.read(ALERT_OUTBOX), "receiver")) == {("desk",)}
    assert (
        spark.read.json(
            run("export --watchlist @watchlist --clock 2024-03-16").strip()
        ).count()
        > 0
    )

    assert "valid rows" in run("load-prices --vendor-rows @raw_bars")
    run("refresh-days --vendor-rows @raw_bars")
    run("latest-quotes --output-format csv --output", str(tmp_path / "quotes"))
    assert (
        spark.read.csv(str(tmp_path / "quotes"), header=True)
        .first()
        .timestamp.endswith("+00:00")
    )
    output_path = str(tmp_path / "answer")
    run(
        "sql --statement",
        "SELECT sum(data_points) AS bars FROM daily_ohlcv",
        "--output",
        output_path,
    )
    assert rows(spark.read.parquet(output_path)) == [(store.read(PRICES).count(),)]


@pytest.mark.parametrize(
    ("line", "kept"),
    [
        (
            "stream --table live_indicators --folder @indicator_upd*s",
            schemas.LIVE_INDICATORS,
        ),
        (
            "stream-alerts --folder @pri*s --rules @alert_rules",
            schemas.TRANSITION_OUTBOX,
        ),
        (
            "stream-join --folder @pri*s --indicator-folder @indic*ors",
            schemas.BARS_WITH_INDICATORS,
        ),
    ],
)
def test_streaming_command_populates_target_table(store, run, line, kept):
    run("init")
    run(line)
    assert store.read(kept).count() > 0


def test_feed_time_zone_and_compaction_commands(spark, store, run, tmp_path):
    run("init --shards 1")
    feed_path = str(tmp_path / "feed")
    make_df(
        spark, schemas.BAR_FEED, batch(1, series(range(250, 280), start=at(705)))
    ).coalesce(1).write.parquet(feed_path)
    run("load-feed --feed", feed_path)
    assert rows(
        store.read(schemas.LOAD_LEDGER), "prices_inserted", "indicators_inserted"
    ) == [(30, 0)]
    run("restate --zones Europe/London AA=Asia/Tokyo")
    assert store.read(INDICATORS).count() == 3 * 30 - 13
    run("live-windows --folder", feed_path)
    assert store.read(schemas.LIVE_WINDOWS).count() == 19
    assert "prices: 0 partitions" in run("compact --tables prices")
    run("publish --database desk")
    assert spark.newSession().table("desk.market_summary").count() == 1
    with pytest.raises(SystemExit, match="no time zone"):
        run("load-sessions --vendor-rows @raw_bars --zones Nowhere/Town")


def test_store_results_match_queries_on_source_files(spark, run, awkward_dir, tmp_path):
    commands = {
        "serve_quotes": "answer-requests --requests @read_requests --endpoint quotes",
        "serve_latest_indicators": "answer-requests --requests @read_requests --endpoint indicators/latest",
        "rsi_series": "panel --series rsi_14 --clock 2024-03-13T14:30",
        "macd": "analyze --analysis macd",
        "threshold_alerts": "analyze --analysis rule-states --rules @alert_rules --clock 2024-03-13T14:30",
        "tune_ema_span": "analyze --analysis ema-span --split 2024-03-06",
    }
    run("import-files --data-dir", awkward_dir)
    for name, command in commands.items():
        run(command, "--output", str(tmp_path / name))
        assert_same_rows(
            spark.read.parquet(str(tmp_path / name)),
            discover_queries()[name](spark, awkward_dir),
        )
    assert "2024-02" not in run("analyze --analysis quality --start 2024-03-01")
    with pytest.raises(SystemExit, match="needs watchlist"):
        run("analyze --analysis baskets")


def test_every_analysis_is_listed_and_requires_only_supported_inputs(capsys):
    main(["list-analyses"])
    assert len(capsys.readouterr().out.splitlines()) == len(ANALYSES)
    for name in ANALYSES:
        assert set(get_required_params(name)) <= {
            "bars",
            "indicators",
            "watchlist",
            "rules",
            "clock",
            "split",
        }


def test_named_queries_are_listed_and_run(spark, awkward_dir, capsys):
    main(["list-queries"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
    main(["query", "--name", "market_summary", "--data-dir", awkward_dir])
    assert "price_change_percent" in capsys.readouterr().out


def test_nonexistent_store_exits_with_error(run):
    with pytest.raises(SystemExit, match="no store"):
        run("latest-quotes")


def test_missing_required_option_is_reported(capsys):
    with pytest.raises(SystemExit):
        main(["retention"])
    assert "--store" in capsys.readouterr().err
