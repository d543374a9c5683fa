"""Generate a small synthetic market dataset that is dense in edge cases.

It includes bars not aligned to the minute, multiple bars per minute, bars on every time boundary used
by a query, negative and very large prices, unusual symbols, rules with degenerate settings, and
deliberately corrupted vendor rows whose ID order differs from their timestamp order.
"""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta, timezone
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq

from candlemill import schemas
from candlemill.plans.clocks import (
    CLEANUP_CLOCK,
    READ_CLOCK,
    TRAINING_END,
    UPKEEP_CLOCK,
)
from tests.frames import make_arrow_table

FIRST_DAY = datetime(2024, 2, 12, tzinfo=UTC)
DAYS = [
    FIRST_DAY + timedelta(days=offset)
    for offset in (0, 1, 2, 3, 4, 7, 8, 15, 16, 22, 23, 25, 27, 28, 29, 30)
]
PRICE_LEVELS = {"AAA": 260, "BBB": 40, "CCC": 7, "aaa": 15, "": 3, "ÉÜ": 90, "*": 55}
PRICE_LEVELS |= {"BIG": 999_990, "NEG": 0.02, "NIGHT": 120}
SYMBOLS = [*PRICE_LEVELS, "FLAT", "THIN", "ONE"]
INPUT_SYMBOLS = [*SYMBOLS, "bbb", "éü", " AAA", "NOPE", None]
SERIES = [
    ("ema", 9),
    ("ema", 21),
    ("ema", 50),
    ("rsi", 14),
    ("rsi", 7),
    ("EMA", 21),
    ("sma", 20),
    ("", 0),
]
BOUNDARIES = [
    READ_CLOCK,
    READ_CLOCK - timedelta(minutes=10),
    READ_CLOCK - timedelta(hours=24),
    READ_CLOCK - timedelta(days=7),
    CLEANUP_CLOCK - timedelta(days=30),
    UPKEEP_CLOCK - timedelta(days=30),
    TRAINING_END,
    datetime(2024, 3, 8, 21, 0, tzinfo=UTC),
    datetime(2024, 3, 11, 13, 30, tzinfo=UTC),
]
BAD_NUMBERS = [None, math.nan, math.inf, -math.inf, 1e8, -99_999_999.996, 1e300]
BAD_TIMES = [
    None,
    "",
    "NaT",
    "2024-02-30 10:00:00",
    "2024-03-13T10:00:00",
    "2024-03-13 24:00:00",
    "2024-03-13 10:00:00Z",
    "2024-03-13 10:00:60",
    " 2024-03-13 10:00:00",
    "2024-03-13 10:00:00\n",
    "2024-3-13 10:00:00",
    "2024-03-13",
]
BAD_VALUES_BY_COLUMN = {
    "bar_time": BAD_TIMES,
    "open": BAD_NUMBERS,
    "low": BAD_NUMBERS,
    "volume": [None],
}
ROUNDING_EDGES = [0.00005, -2.00015, 1.00105, 999_999.99994, 999_999.99995]
ENDPOINTS = [
    "quotes",
    "quotes/latest",
    *["indicators"] * 2,
    "indicators/latest",
    "indicators/available",
    "Quotes",
]
RULE_SERIES = [(None, None)] * 6 + [
    (None, 9),
    ("rsi", 14),
    ("rsi", 14),
    ("EMA", 21),
    ("ema", None),
]


def _generate_bar_times(
    rng: random.Random, symbol: str, day: datetime
) -> list[datetime]:
    ts = day + (
        timedelta(hours=23, minutes=35)
        if symbol == "NIGHT"
        else timedelta(hours=13, minutes=50)
    )
    timestamps = []
    for _ in range(
        rng.choice([1, 2])
        if symbol == "THIN"
        else rng.choice([0, 3, 19, 20, 21, 26, 49, 50, 60])
    ):
        ts += timedelta(minutes=rng.choice([1] * 12 + [0, 2, 3, 10, 11]))
        timestamps.append(
            ts
            + timedelta(seconds=rng.choice([0] * 10 + [1, 30, 59, 0.000001, 59.999999]))
        )
    return timestamps


def _generate_prices(rng: random.Random) -> list[dict]:
    market_returns = {day: rng.gauss(0, 0.02) for day in DAYS}
    bars = []
    for symbol in SYMBOLS:
        day_by_ts = {
            bar_time: day
            for day in DAYS
            for bar_time in _generate_bar_times(rng, symbol, day)
        }
        if symbol in ("AAA", "THIN"):
            day_by_ts |= {
                boundary + timedelta(microseconds=offset): DAYS[0]
                for boundary in BOUNDARIES
                for offset in (-1, 0, 1)
            }
        drift = {day: 1 + market_returns[day] + rng.gauss(0, 0.012) for day in DAYS}
        for ts, day in sorted(day_by_ts.items())[: 1 if symbol == "ONE" else None]:
            base_price = PRICE_LEVELS.get(symbol, 20) * (
                1 if symbol == "BIG" else drift[day]
            )
            price_step = {"FLAT": 0, "BIG": 40, "NEG": 0.03}.get(
                symbol, base_price / 400
            )
            o, c = (base_price + price_step * rng.randint(-2, 2) for _ in range(2))
            if symbol == "CCC" and rng.random() < 0.02:
                c *= rng.choice([0, 2, 10])
            audit_ts = rng.choice([None, ts + timedelta(seconds=rng.uniform(-5, 400))])
            volume = rng.choice([rng.randrange(1, 900)] * 12 + [0, -1, 20_000, 2**40])
            high = max(o, c) + price_step * rng.choice([0, 1, 1, -3])
            low = min(o, c) - price_step * rng.choice([0, 1])
            bars.append(
                dict(
                    zip(
                        schemas.PRICES.columns,
                        (symbol, ts, o, high, low, c, volume, audit_ts, audit_ts),
                    )
                )
            )
    return bars


def _generate_indicators(rng: random.Random, bars: list[dict]) -> list[tuple]:
    keys = [
        (bar["symbol"], bar["ts"] + timedelta(seconds=rng.choice([0] * 9 + [17])))
        for bar in bars
    ]
    keys = [key for key in keys if key[0] not in ("CCC", "*")] + [("LOOSE", READ_CLOCK)]
    return [
        (
            symbol,
            ts,
            indicator_type,
            rng.choice([12, 29.9999, 30, 40, 40, 70, 70.0001, 88]),
            period,
            rng.choice([None, ts]),
            ts,
        )
        for (symbol, ts), (indicator_type, period) in product(keys, SERIES)
        if rng.random()
        < (0.8 if period in (9, 14, 21) and indicator_type.islower() else 0.1)
    ]


def _generate_raw_bars(rng: random.Random, bars: list[dict]) -> list[dict]:
    rows = []
    for fetch_id in range(1, 61):
        symbol, day = rng.choice(INPUT_SYMBOLS), rng.choice(
            [DAYS[1], DAYS[3], DAYS[-1], DAYS[-1] + timedelta(days=1)]
        )
        existing_bars = [
            bar
            for bar in bars
            if bar["symbol"] == (symbol or "").upper()
            and bar["ts"].date() == day.date()
        ]
        base_price = PRICE_LEVELS.get(symbol, 20)
        new_bars = [
            {"ts": ts, "v": rng.choice([5, 5, 0, -3])}
            | {
                column: base_price + rng.choice([0, 0, 0.125, 1.015, 22.675])
                for column in "ohlc"
            }
            for ts in _generate_bar_times(rng, symbol, day)
        ]
        fetched_at = READ_CLOCK + timedelta(minutes=rng.randrange(300))
        for source_bar in existing_bars[:8] + new_bars + new_bars[:2]:
            zone = rng.choice(
                [
                    None,
                    UTC,
                    timezone(timedelta(hours=-4)),
                    timezone(timedelta(hours=5, minutes=45)),
                ]
            )
            local_ts = (
                source_bar["ts"].astimezone(zone)
                if zone
                else source_bar["ts"].replace(tzinfo=None)
            )
            row = {
                "fetch_id": fetch_id - fetch_id % 11 // 10,
                "fetched_at": fetched_at,
                "symbol": symbol,
            }
            row |= {"bar_time": local_ts.isoformat(" ", "seconds")}
            row |= {
                column: source_bar[column[0]]
                for column in ("open", "high", "low", "close", "volume")
            }
            for column, bad_values in BAD_VALUES_BY_COLUMN.items():
                if rng.random() < 0.02:
                    row[column] = rng.choice(bad_values)
            rows.append(row)
    return [
        {"row_id": row_id, **row}
        for row_id, row in zip(rng.sample(range(-500, 10**6), len(rows)), rows)
    ]


def _generate_fetches(rng: random.Random) -> list[tuple]:
    return [
        (
            fetch_id,
            READ_CLOCK + timedelta(hours=rng.choice([0, 1, 30])),
            READ_CLOCK + timedelta(minutes=rng.choice([0, 5, 10, 70, 200, 3000])),
            rng.choice(["AAA", "aaa", "BBB", "*", ""]),
            rng.choice([None, None, None, "", "timed out\nafter 30 s"]),
        )
        for fetch_id in range(4, 90)
    ]


def _generate_indicator_updates(
    rng: random.Random, indicators: list[tuple]
) -> list[list]:
    target_rows = (
        rng.sample(indicators, 40) + sorted(indicators, key=lambda row: row[1])[-20:]
    )
    updates = []
    for update_id in rng.sample(range(-20, 5000), 400):
        symbol, ts, indicator_type, _, period = rng.choice(target_rows)[:5]
        value = rng.choice([rng.uniform(-9, 90), *ROUNDING_EDGES] * 3 + BAD_NUMBERS)
        update = [
            update_id,
            symbol,
            ts + timedelta(days=rng.choice([0, 0, 0, 3])),
            indicator_type,
            value,
            period,
        ]
        if rng.random() < 0.1:
            update[rng.randrange(1, 6)] = None
        updates.append(update)
    return updates


def _generate_ticks(rng: random.Random, bars: list[dict]) -> list[tuple]:
    sampled_bars = rng.sample(bars, 60)
    ticks = []
    for tick_id in rng.sample(range(10**5), 700):
        bar = rng.choice(sampled_bars)
        ts = bar["ts"] + timedelta(
            seconds=rng.choice([-9e5, 0, 0, 30, 59.999999, 60, 60, 61, 90, 119.5, 2e5])
        )
        symbol = rng.choice([bar["symbol"]] * 8 + [bar["symbol"].lower(), None])
        price = rng.choice([None, 0, -1] + [rng.uniform(1, 9)] * 9)
        quantity = rng.choice([None, 0, -5] + [7] * 9)
        ticks.append((tick_id, symbol, ts, price, quantity))
    return ticks + rng.choices(ticks, k=200)


def _generate_watchlist(rng: random.Random) -> list[tuple]:
    return [
        (rng.randrange(9), symbol)
        for symbol in rng.choices(INPUT_SYMBOLS, k=60)
        if symbol != "CCC"
    ]


def _generate_alert_rules(rng: random.Random, bars: list[dict]) -> list[tuple]:
    rules = []
    for index, lookback_s in enumerate(
        [-5, 0, 1, 30, 59, 60, 61, 90, 600, 600, 3600, 20_000] * 8
    ):
        bar = rng.choice(bars)
        indicator_type, period = rng.choice(RULE_SERIES)
        base_threshold = (
            round(bar["c"], 2) if indicator_type is None else rng.choice([30, 70])
        )
        threshold = rng.choice(
            [base_threshold] * 8
            + [base_threshold + 0.004] * 3
            + [math.nan, math.inf, -math.inf, -0.0]
        )
        op = rng.choice(["gt", "lt"] * 6 + ["GT"])
        summary = rng.choice([None, "", " ", "zu hoch — prüfen"])
        symbol = rng.choice([bar["symbol"]] * 15 + ["NOPE"])
        is_paused = index % 13 == 0
        rules.append(
            (
                f"r{index}",
                " rule ",
                symbol,
                indicator_type,
                period,
                lookback_s,
                op,
                threshold,
                is_paused,
                summary,
            )
        )
    return rules + [
        (f"copy{index}", *rule[1:]) for index, rule in enumerate(rules[8:11] * 12)
    ]


def _generate_rule_changes(rng: random.Random, bars: list[dict]) -> list[tuple]:
    versions = rng.choices(_generate_alert_rules(rng, bars), k=300)
    change_times = [
        bar["ts"] + timedelta(seconds=rng.choice([0, 0, 20, 90, 4000]))
        for bar in rng.sample(bars, 120)
    ]
    return [
        (
            change_id,
            rng.choice(change_times),
            f"r{rng.choice([1, rng.randrange(120)])}",
            *version[1:],
        )
        for change_id, version in zip(
            rng.sample(range(-9, 999), len(versions)), versions
        )
    ]


def _generate_bar_feed(rng: random.Random, bars: list[dict]) -> list[dict]:
    """Generate four feed batches, one of which contains only late redeliveries.

    Some bars arrive early or late, or are redelivered with a different close.
    """
    sorted_bars = sorted(bars, key=lambda bar: bar["ts"])
    deliveries = []
    for index, bar in enumerate(sorted_bars):
        batch_no = (1, 2, 7, 7)[
            max(0, 3 * (index + rng.randint(-40, 40))) // len(sorted_bars)
        ]
        deliveries.append(bar | {"batch_no": batch_no})
        if rng.random() < 0.3:
            deliveries.append(
                bar | {"batch_no": max(batch_no, rng.choice([1, 2, 4])), "c": bar["o"]}
            )
    return [
        row | {"delivery_id": delivery_id}
        for delivery_id, row in enumerate(rng.sample(deliveries, len(deliveries)))
    ]


def _generate_read_requests(rng: random.Random) -> list[tuple]:
    symbol_lists = [None, "", ",", " ", "AAA", "\taaa ,NOPE,, éü ,AAA", "bbb,A AA,*"]
    return [
        (
            request_id,
            READ_CLOCK + timedelta(minutes=rng.choice([0, 0, -45, 50, 9000])),
            rng.choice(ENDPOINTS),
            rng.choice(INPUT_SYMBOLS + [None] * 5 + ["AAA"] * 8),
            rng.choice(symbol_lists),
            rng.choice([None, None, "", "EMA", "rsi", "macd"]),
            rng.choice([None, None, 0, 21, 14, -1]),
            rng.choice([None, None, 1, 49, 50, 51, 1000, 0, 1001, -(2**31)]),
            rng.choice([None, None, None, 1, 168, 168, 0, 169, 2**31 - 1]),
        )
        for request_id in range(400)
    ]


def write_tables(data_dir: Path, seed: int = 1) -> None:
    """Generate all tables and write them to `data_dir` as Parquet, with rows in random order."""
    rng = random.Random(seed)
    bars = _generate_prices(rng)
    indicators = _generate_indicators(rng, bars)
    tables = {
        schemas.PRICES: bars,
        schemas.INDICATORS: indicators,
        schemas.RAW_BARS: _generate_raw_bars(rng, bars),
        schemas.FETCHES: _generate_fetches(rng),
        schemas.INDICATOR_UPDATES: _generate_indicator_updates(rng, indicators),
        schemas.TICKS: _generate_ticks(rng, bars),
        schemas.WATCHLIST: _generate_watchlist(rng),
        schemas.ALERT_RULES: _generate_alert_rules(rng, bars),
        schemas.READ_REQUESTS: _generate_read_requests(rng),
        schemas.RULE_CHANGES: _generate_rule_changes(rng, bars),
        schemas.BAR_FEED: _generate_bar_feed(rng, bars),
    }
    for spec, records in tables.items():
        pq.write_table(
            make_arrow_table(spec.ddl, rng.sample(records, len(records))),
            data_dir / f"{spec.name}.parquet",
        )
