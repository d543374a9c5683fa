"""Tests for parsing and loading vendor CSV and JSON files. The malformed lines are synthetic."""

from datetime import UTC, datetime

import pytest

from candlemill.jobs.ingest import load_vendor_files
from candlemill.schemas import INDICATORS, LANDED_FILES, PRICES, REJECTED_LINES
from candlemill.sources.vendor_files import (
    FIELDS,
    READERS,
    read_csv_bars,
    read_json_bars,
    read_landing,
)
from tests.frames import NOON, at, column, make_df, rows

HEADER = "Symbol,Datetime,Open,High,Low,Close,Volume"
TIME = "2024-01-02 12:00:00"

GOOD_CSV = {
    f"aaa,{TIME},1,2.5,-.5,1e2,7": ("AAA", NOON, 1, 2.5, -0.5, 100, 7),
    f'" a,""b""","{TIME}-01:00","1","2","3","4","-5"': (
        ' A,"B"',
        at(60),
        1,
        2,
        3,
        4,
        -5,
    ),
    f"#x\\ ,{TIME},1,2,3,4,{2**63 - 1}": ("#X\\ ", NOON, 1, 2, 3, 4, 2**63 - 1),
    '"",,"",,,,': (None,) * 7,
}
BAD_CSV = [
    f"AAA,{TIME},1,2,3,4",
    f"AAA,{TIME},1,2,3,4,5,",
    f'"AAA,{TIME},1,2,3,4,5',
    f'"AAA"x,{TIME},1,2,3,4,5',
    f'AAA,{TIME},1,2,3,4,"5',
    "AAA,2024-02-30 12:00:00,1,2,3,4,5",
    "AAA,2024-01-02,1,2,3,4,5",
    *(
        f"AAA,{TIME},{price},2,3,4,5"
        for price in ("n/a", "NaN", "Infinity", "1d", "0x1p3", " 1", "1e999")
    ),
    *(f"AAA,{TIME},1,2,3,4,{volume}" for volume in ("1.0", 2**63)),
    "\t",
    HEADER.lower(),
    '"' + "service busy; " * 20_000,
]

GOOD_JSON = {
    f'{{"Volume":7,"Close":1e2,"Low":-0.5,"High":2.5,"Open":1,"Datetime":"{TIME}-01:00","Symbol":" é"}}': (
        " É",
        at(60),
        1,
        2.5,
        -0.5,
        100,
        7,
    ),
    '{"Symbol":"","Date":"2024-01-02","Open":null,"close":"n/a","Meta":{"Close":0}}': (
        "",
        datetime(2024, 1, 2, tzinfo=UTC),
        *[None] * 5,
    ),
    f' {{"Date":"2023-05-05","Datetime":"{TIME}","Close":0.30000000000000004}} ': (
        None,
        NOON,
        None,
        None,
        None,
        0.1 + 0.2,
        None,
    ),
    "{}": (None,) * 7,
    '{"Symbol":"b","Close":1,"meta":{"k":1,"k":2},"x":1,"x":2,"checksum":0}': (
        "B",
        *[None] * 4,
        1,
        None,
    ),
}
BAD_JSON = [
    '{"Symbol":"AAA"',
    '{"Symbol":"AAA"} and more',
    '{"Symbol":"AAA"}]',
    '{"Symbol":"AAA"},{"Symbol":"BBB"}',
    '[{"Symbol":"AAA"}]',
    "{'Symbol':'AAA'}",
    "null",
    "7",
    '{"Symbol":7}',
    '{"Symbol":["AAA"]}',
    '{"Datetime":1704196800}',
    '{"Datetime":""}',
    f'{{"Datetime":"{TIME}","Date":"n/a"}}',
    f'{{"Date":"{TIME}"}}',
    *(f'{{"Open":{price}}}' for price in ('"1.5"', '"NaN"', "NaN", "true", '""')),
    *(f'{{"Volume":{volume}}}' for volume in ("1.5", '"7"', 2**63)),
    "<p>" + "service busy; " * 20_000,
]


@pytest.mark.parametrize(
    ("read", "skipped", "good", "bad"),
    [
        (read_csv_bars, [HEADER, "", "  ", HEADER], GOOD_CSV, BAD_CSV),
        (read_json_bars, ["", "  "], GOOD_JSON, BAD_JSON),
    ],
    ids=["csv", "json"],
)
def test_each_line_is_independently_parsed_or_flagged_as_malformed(
    spark, tmp_path, read, skipped, good, bad
):
    (tmp_path / "nested").mkdir()
    (tmp_path / "unix").write_text("\n".join([*skipped, *bad, *good]))
    (tmp_path / "nested" / "windows").write_text("\r\n".join([*good, *skipped, ""]))
    result = rows(read(spark, str(tmp_path)), "line", *FIELDS, "bad_line")
    expected = [(line, *values, None) for line, values in good.items()] * 2
    expected += [(line, *[None] * 7, line) for line in bad]
    assert sorted(result) == sorted(expected)


@pytest.mark.parametrize("file_format", READERS)
def test_empty_directory_returns_no_rows(spark, tmp_path, file_format):
    assert rows(READERS[file_format](spark, str(tmp_path))) == []


@pytest.fixture
def landing(tmp_path):
    csv_lines = "".join(
        f"aaa,2024-01-02 11:{minute}:00,9,9,9,9,9\n" for minute in range(41, 60)
    )
    json_record = '{"Symbol":"bbb","Date":"2023-12-20","Open":1,"High":1,"Low":1,"Close":1,"Volume":1}'
    files = {
        "csv/1 +%.csv": f"{HEADER}\n{csv_lines}aaa,{TIME},9,9,9,9,9\ncut off\ncut off\n",
        "csv/2.csv": f"{HEADER}\nAAA,{TIME},5,5,5,5,5\nAAA,{TIME},1,1,1,1.015,1\nAAA,{TIME},1,1,1,,1\n",
        "json/daily.json": json_record,
    }
    for name, text in files.items():
        (tmp_path / "landed" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "landed" / name).write_text(text)
    return str(tmp_path / "landed")


def test_load_writes_prices_and_indicators_and_quarantines_invalid_lines(
    store, landing, stopped_at
):
    with stopped_at(INDICATORS.name):
        load_vendor_files(store, landing, NOON)
    for _ in range(2):
        counts_df = load_vendor_files(store, landing, NOON)
        assert sorted(rows(counts_df, "symbol", "prices", "indicators")) == [
            ("AAA", 22, 21),
            ("BBB", 1, 0),
        ]
        assert list(map(str, column(store.read(PRICES), "c"))) == [
            "1.00",
            *["9.00"] * 19,
            "1.01",
        ]
        assert store.read(INDICATORS).count() == 21
        assert sorted(rows(store.read(REJECTED_LINES), "reason", "copies")) == [
            ("malformed", 2),
            ("missing_price", 1),
        ]


def test_most_recently_landed_file_takes_precedence(spark, store, landing):
    landing_log_df = make_df(
        spark,
        LANDED_FILES,
        [(1, "1 +%.csv", at(5)), (2, "2.csv", at(1)), (3, "1 +%.csv", None)],
    )
    load_vendor_files(store, landing, NOON, landing_log_df)
    assert column(store.read(PRICES), "c")[-1] == 9


def test_read_landing_filters_by_symbol_or_period(spark, landing):
    def read_symbols(**filters):
        return {
            symbol
            for (symbol,) in rows(
                read_landing(spark, landing, NOON, **filters), "symbol"
            )
        }

    assert read_symbols(symbol="Bbb") == {"BBB", None}
    assert read_symbols(period="5d") == {"AAA", None}
    assert read_symbols(period="2wk") == {"AAA", "BBB", None}
    with pytest.raises(ValueError, match="period"):
        read_symbols(period="5 days")
