"""Read vendor CSV and JSON files with one bar per line.

Both readers return one row per non-blank line. A valid line populates `FIELDS`, with nulls for empty
values; a malformed line leaves them null and puts its raw text in `bad_line`. `line`, `file_path` and
`place` record each row's lineage. Spark's parsers are permissive, accepting text after a closing quote or
a number where a string is expected, so the format of every line and field is also validated.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from candlemill.functions.sql import evaluate_once
from candlemill.functions.times import timestamp_literal, parse_bar_date, parse_bar_time
from candlemill.session import get_effective_parallelism

FIELDS = ("symbol", "ts", "open", "high", "low", "close", "volume")
# Deduplication keeps the last line per bar in this order. Files without a landing time sort first.
LINE_ORDER = ("landed_at", "file_name", "subpath", "place")
# Days per unit for period strings such as "5d".
PERIOD_DAYS = {"d": 1, "wk": 7, "mo": 30, "y": 365}

# The vendor's field names. Daily JSON files have `Date` in place of `Datetime`.
_HEADER = ("Symbol", "Datetime", "Open", "High", "Low", "Close", "Volume")
_PRICES = ("Open", "High", "Low", "Close")

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_TEXT_COLUMNS = ("value", "_metadata.file_path", "_metadata.file_block_start")
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_LINE = rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD}){{{len(_HEADER) - 1}}}\z"
_DECIMAL_TEXT = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER_TEXT = r"\A[+-]?\d++\z"


class Period(NamedTuple):
    """A lookback period, expressed as a count and a unit from `PERIOD_DAYS`."""

    count: int
    unit: str

    @classmethod
    def of(cls, text: str) -> Period:
        match = re.fullmatch(rf"([1-9]\d*)({'|'.join(PERIOD_DAYS)})", text)
        if not match:
            raise ValueError(
                f"a period is a number and one of {', '.join(PERIOD_DAYS)}, not {text!r}"
            )
        return cls(int(match[1]), match[2])

    @property
    def days(self) -> int:
        return self.count * PERIOD_DAYS[self.unit]

    def before(self, clock: datetime) -> datetime:
        return clock - timedelta(days=self.days)


def _read_text_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return spark.read.options(**_TEXT_OPTIONS).text(paths).select(*_TEXT_COLUMNS)


def stream_landing(
    spark: SparkSession, folder: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Stream each file under `folder` once, regardless of age, as raw text for `parse_landed_files`."""
    reader = spark.readStream.options(
        **_TEXT_OPTIONS, maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.text(folder).select(*_TEXT_COLUMNS)


def read_listed_files(manifest: DataFrame) -> DataFrame:
    """Read the files listed in the `file_path` column as raw text for `parse_landed_files`.

    The paths are collected to the driver, as in any file scan, because that is where Spark assigns files to tasks.
    """
    paths = (
        unquote(row.file_path)
        for row in manifest.select("file_path").distinct().collect()
    )
    return _read_text_files(
        manifest.sparkSession,
        [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths],
    )


def coalesce_small_files(raw_text: DataFrame) -> DataFrame:
    """Coalesce `raw_text` to the shuffle parallelism. Spark would otherwise launch a task per 32 tiny files."""
    return raw_text.coalesce(get_effective_parallelism(raw_text))


def _extract_lines(raw_text: DataFrame) -> DataFrame:
    position = (
        "struct(file_block_start, monotonically_increasing_id() AS counter) AS place"
    )
    return raw_text.selectExpr(
        r"trim(TRAILING '\r' FROM value) AS line", "file_path", position
    ).filter("trim(line) != ''")


def _finite_or_null(expr: str) -> str:
    return f"IF(abs({expr}) < double('inf'), {expr}, NULL)"


def _parse_and_validate(
    lines: DataFrame, record: str, casts: Mapping[str, str], is_present: str, ts: str
) -> DataFrame:
    """Parse each line with `record` and cast its fields. A line is valid if it parses and all present fields cast."""
    fields = ", ".join(f"{expr} AS {name}" for name, expr in casts.items())
    checks = " AND ".join(
        f"(typed.{name} IS NOT NULL OR NOT {is_present.format(f'record.{name}')})"
        for name in casts
    )
    validated = (
        lines.selectExpr("*", f"{evaluate_once(record)} AS record")
        .selectExpr("*", f"{evaluate_once(f'struct({fields})')} AS typed")
        .selectExpr(
            "*",
            f"{evaluate_once(f'IF(record IS NOT NULL AND {checks}, typed, NULL)')} AS good",
        )
    )
    values = [
        "upper(good.Symbol)",
        ts,
        *(f"good.{name}" for name in (*_PRICES, "Volume")),
    ]
    return validated.selectExpr(
        *(f"{value} AS {name}" for name, value in zip(FIELDS, values)),
        "IF(good IS NULL, line, NULL) AS bad_line",
        "line",
        "file_path",
        "place",
    )


def read_csv_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Read bars from a directory of CSV files, skipping header lines wherever they appear."""
    return _parse_csv_bars(_extract_lines(_read_text_files(spark, folder)))


def read_json_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Read intraday or daily bars from a directory of JSON files. Unknown keys are ignored regardless of value."""
    return _parse_json_bars(_extract_lines(_read_text_files(spark, folder)))


def read_landing(
    spark: SparkSession,
    folder: str,
    clock: datetime,
    landings: DataFrame | None = None,
    symbol: str | None = None,
    period: str | None = None,
) -> DataFrame:
    """Read bars from the `csv` and `json` subdirectories, including the `LINE_ORDER` columns.

    Each entry in those directories is a vendor file or a directory of its part files. `landings` logs
    the `landed_at` time of each `file_name`; its optional `entry` column identifies a file stored
    under a different name. Bars can be filtered by `symbol` (case-insensitive) and by `period`, a lookback
    from `clock` such as "1d" or "5d". Null symbols and timestamps pass these filters so they can be quarantined.
    """
    return filter_by_symbol_and_period(
        parse_landed_files(_read_text_files(spark, folder), landings),
        clock,
        symbol,
        period,
    )


def filter_by_symbol_and_period(
    lines: DataFrame, clock: datetime, symbol: str | None, period: str | None
) -> DataFrame:
    """Filter by an optional `symbol` and an optional lookback `period` from `clock`. Null values pass each filter."""
    if symbol:
        lines = lines.filter(coalesce(col("symbol") == symbol.upper(), lit(True)))
    if period:
        lines = lines.filter(
            f"coalesce(ts >= {timestamp_literal(Period.of(period).before(clock))}, true)"
        )
    return lines


def parse_landed_files(
    raw_text: DataFrame, landings: DataFrame | None = None
) -> DataFrame:
    """Parse raw text from any subset of a landing directory's files, as described in `read_landing`."""
    path_part = r"regexp_extract(file_path, r'.*/(csv|json)/(([^/]+).*)', {})".format
    parsers = {"csv": _parse_csv_bars, "json": _parse_json_bars}
    parsed = (
        parse(
            _extract_lines(
                coalesce_small_files(raw_text.filter(f"{path_part(1)} = '{name}'"))
            )
        )
        for name, parse in parsers.items()
    )
    lines = reduce(DataFrame.unionByName, parsed).selectExpr(
        "*",
        f"{path_part(2)} AS subpath",
        f"url_decode(replace({path_part(3)}, '+', '%2B')) AS entry",
    )
    if landings is None:
        return lines.selectExpr(
            "*", "entry AS file_name", "CAST(NULL AS TIMESTAMP) AS landed_at"
        )
    entry = col("entry" if "entry" in landings.columns else "file_name").alias("entry")
    latest = landings.groupBy(entry).agg(
        F.max("file_name").alias("file_name"), F.max("landed_at").alias("landed_at")
    )
    return lines.join(latest, "entry", "left").withColumn(
        "file_name", coalesce("file_name", "entry")
    )


def _parse_csv_bars(lines: DataFrame) -> DataFrame:
    def cast_number(name: str, pattern: str, data_type: str) -> str:
        return f"IF(record.{name} RLIKE r'{pattern}', try_cast(record.{name} AS {data_type}), NULL)"

    lines = lines.filter(f"line != '{','.join(_HEADER)}'")
    schema = ", ".join(f"{name} STRING" for name in _HEADER)
    record = f"""IF(line RLIKE r'{_CSV_LINE}', from_csv(line, '{schema}', map('escape', '"')), NULL)"""
    casts = {
        "Symbol": "nullif(record.Symbol, '')",
        "Datetime": parse_bar_time("record.Datetime"),
        **{
            name: _finite_or_null(cast_number(name, _DECIMAL_TEXT, "DOUBLE"))
            for name in _PRICES
        },
        "Volume": cast_number("Volume", _INTEGER_TEXT, "BIGINT"),
    }
    return _parse_and_validate(
        lines, record, casts, "coalesce({0}, '') != ''", "good.Datetime"
    )


def _parse_json_bars(lines: DataFrame) -> DataFrame:
    def cast_field(name: str, json_types: Sequence[str], data_type: str) -> str:
        type_matches = " OR ".join(
            f"startswith(schema_of_variant(record.{name}), '{prefix}')"
            for prefix in json_types
        )
        return f"IF({type_matches}, try_cast(record.{name} AS {data_type}), NULL)"

    # The parser stops after the first JSON value. Wrapping the line in an array that must end with
    # the line's own checksum ensures that any trailing content fails validation.
    wrapped = """concat('{"items":[', line, ',{"checksum":', xxhash64(line), '}]}')"""
    fields = ", ".join(f"{name}: VARIANT" for name in (*_HEADER, "Date", "checksum"))
    options = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'bad')"
    parsed = (
        f"from_json({wrapped}, 'items ARRAY<STRUCT<{fields}>>, bad STRING', {options})"
    )
    lines = lines.selectExpr("*", f"{evaluate_once(parsed)} AS parsed")
    is_single_object = "parsed.bad IS NULL AND try_cast(get(parsed.items, 1).checksum AS BIGINT) = xxhash64(line)"
    record = f"IF({is_single_object}, parsed.items[0], NULL)"
    casts = {
        "Symbol": cast_field("Symbol", ["STRING"], "STRING"),
        "Datetime": parse_bar_time("try_cast(record.Datetime AS STRING)"),
        "Date": parse_bar_date("try_cast(record.Date AS STRING)"),
        **{
            name: _finite_or_null(
                cast_field(name, ["DECIMAL", "BIGINT", "DOUBLE"], "DOUBLE")
            )
            for name in _PRICES
        },
        "Volume": cast_field("Volume", ["BIGINT"], "BIGINT"),
    }
    is_present = "({0} IS NOT NULL AND NOT is_variant_null({0}))"
    return _parse_and_validate(
        lines, record, casts, is_present, "coalesce(good.Datetime, good.Date)"
    )


READERS = {"csv": read_csv_bars, "json": read_json_bars}
