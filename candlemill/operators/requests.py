"""Serve a table of read requests in one batch.

A request's filters form its *scope*, a struct join key in which null is a wildcard. Each stored row is
exploded into the few scopes that it matches. Every lookup then becomes an equi-join, and a scope's
rows are ranked once regardless of how many requests share it.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from candlemill.functions.sql import over
from candlemill.functions.text import normalize_symbol
from candlemill.functions.times import HOUR, shift
from candlemill.operators.filters import (
    DEFAULT_HOURS,
    DEFAULT_LIMIT,
    MAX_HOURS,
    MAX_LIMIT,
    filter_since_earliest,
)
from candlemill.operators.joins import fan_out_join, salted_join
from candlemill.operators.reads import (
    INDICATOR_RECORD_COLUMNS,
    QUOTE_RECORD_COLUMNS,
    available_indicators,
    latest_indicators,
    latest_prices,
)
from candlemill.schemas import SERIES_KEY
from candlemill.session import get_shuffle_partitions

# Normalize each filter argument to the stored case, treating "" or 0 as unset.
_FILTERS = {
    "symbol": "nullif(upper(symbol), '')",
    "indicator_type": "nullif(lower(indicator_type), '')",
    "period": "nullif(period, 0)",
}
_PAGE_ROWS = 50


def _scope_struct(fields: dict[str, str]) -> str:
    return (
        "struct("
        + ", ".join(f"{value} AS {name}" for name, value in fields.items())
        + ")"
    )


def _request_scope(filter_columns: Sequence[str]) -> str:
    return (
        _scope_struct({name: _FILTERS[name] for name in filter_columns}) + " AS scope"
    )


def _explode_scopes(df: DataFrame, choices: dict[str, Sequence[str]]) -> DataFrame:
    """Explode each row into one row per combination of the filter values in `choices`."""
    scopes = ", ".join(
        _scope_struct(dict(zip(choices, values)))
        for values in product(*choices.values())
    )
    columns = [name for name in df.columns if name != "scope"]
    return df.selectExpr(
        *columns, f"explode(array({scopes})) AS listed"
    ).withColumnRenamed("listed", "scope")


def _exact_or_wildcard_choices(
    filter_columns: Sequence[str],
) -> dict[str, Sequence[str]]:
    return {name: (name, "NULL") for name in filter_columns}


def _rank_latest_per_scope(df: DataFrame, filter_columns: Sequence[str]) -> DataFrame:
    """Rank each scope's rows, latest first, and keep the top `MAX_LIMIT`.

    Spark applies the limit in every task before the shuffle, so large scopes are pruned early.
    """
    window = over(
        [f"scope.{name}" for name in filter_columns],
        ", ".join(["ts DESC", *filter_columns]),
    )
    return df.withColumn("position", expr(f"row_number() {window}")).filter(
        f"position <= {MAX_LIMIT}"
    )


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Return one row per out-of-range argument in requests for recent quotes or indicators."""
    stack_args = f"'row_limit', row_limit, {MAX_LIMIT}, 'hours', hours, {MAX_HOURS}"
    arguments = requests.filter("endpoint IN ('quotes', 'indicators')").selectExpr(
        "request_id",
        "requested_at",
        "endpoint",
        f"stack(2, {stack_args}) AS (argument, given, most)",
    )
    out_of_range = arguments.filter("given NOT BETWEEN 1 AND most")
    return out_of_range.selectExpr(
        "* EXCEPT (most)", "concat('1 to ', most) AS allowed"
    )


def _serve_recent(
    requests: DataFrame, records: DataFrame, filter_columns: Sequence[str]
) -> DataFrame:
    """Serve lookback requests. Lookbacks have no upper bound, so each result is a prefix of its scope's ranking."""
    limit = f"coalesce(row_limit, {DEFAULT_LIMIT})"
    hours = f"coalesce(hours, {DEFAULT_HOURS})"
    valid_requests = requests.filter(
        f"{limit} BETWEEN 1 AND {MAX_LIMIT} AND {hours} BETWEEN 1 AND {MAX_HOURS}"
    ).selectExpr(
        "request_id",
        _request_scope(filter_columns),
        f"{limit} AS row_limit",
        f"{shift('requested_at', f'-{HOUR} * {hours}')} AS since",
    )

    # Rank per symbol and across symbols first, so only the top rows are exploded into the broader scopes.
    non_symbol_columns = [name for name in filter_columns if name != "symbol"]
    recent = filter_since_earliest(records, valid_requests, "since")
    ranked = _rank_latest_per_scope(
        _explode_scopes(
            recent,
            {
                **_exact_or_wildcard_choices(["symbol"]),
                **{name: [name] for name in non_symbol_columns},
            },
        ),
        filter_columns,
    )
    if non_symbol_columns:
        scope_limits = valid_requests.groupBy("scope").agg(
            expr("max(row_limit) AS depth")
        )
        exploded = _explode_scopes(
            ranked,
            {
                "symbol": ["scope.symbol"],
                **_exact_or_wildcard_choices(non_symbol_columns),
            },
        )
        ranked = _rank_latest_per_scope(
            exploded.join(scope_limits, "scope").filter("position <= depth"),
            filter_columns,
        )

    # Include the page in the join key so a request with a small limit does not join all rows in its scope.
    requested_pages = valid_requests.selectExpr(
        "*", f"explode(sequence(0, (row_limit - 1) div {_PAGE_ROWS})) AS page"
    )
    paged_records = ranked.selectExpr("*", f"(position - 1) div {_PAGE_ROWS} AS page")
    results = salted_join(
        requested_pages, paged_records, ["scope", "page"], "request_id"
    )
    return results.filter("position <= row_limit AND ts >= since")


def serve_quotes(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the latest bars for each valid 'quotes' request, with a 1-based `position`."""
    results = _serve_recent(requests.filter("endpoint = 'quotes'"), bars, ["symbol"])
    return results.selectExpr("request_id", "position", *QUOTE_RECORD_COLUMNS)


def serve_indicators(requests: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return the latest values for each valid 'indicators' request, with a 1-based `position`."""
    results = _serve_recent(
        requests.filter("endpoint = 'indicators'"), indicators, SERIES_KEY
    )
    return results.selectExpr("request_id", "position", *INDICATOR_RECORD_COLUMNS)


def _serve_latest(
    scoped_requests: DataFrame, latest_records: DataFrame, filter_columns: Sequence[str]
) -> DataFrame:
    """Join requests to the latest records. Scopes without a symbol span the market, so they are sharded by symbol."""
    num_shards = get_shuffle_partitions(scoped_requests)
    sharded_records = _explode_scopes(
        latest_records, _exact_or_wildcard_choices(filter_columns)
    ).selectExpr(
        "*", f"IF(scope.symbol IS NULL, pmod(hash(symbol), {num_shards}), 0) AS shard"
    )
    replicated_requests = scoped_requests.selectExpr(
        "*",
        f"explode(sequence(0, IF(scope.symbol IS NULL, {num_shards - 1}, 0))) AS shard",
    )
    return salted_join(
        replicated_requests, sharded_records, ["scope", "shard"], "request_id"
    )


def serve_latest_quotes(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """For each 'quotes/latest' request, the newest quote of every entry of its list that has bars.

    `position` is the entry's place in the list. A request without a list gets all symbols at 0.
    """
    entries = requests.filter("endpoint = 'quotes/latest'").selectExpr(
        "request_id",
        "posexplode_outer(split(nullif(symbols, ''), ',')) AS (place, entry)",
    )
    scoped_requests = entries.selectExpr(
        "request_id",
        "coalesce(place + 1, 0) AS position",
        f"{_scope_struct({'symbol': normalize_symbol('entry')})} AS scope",
    )
    return _serve_latest(scoped_requests, latest_prices(bars), ["symbol"]).selectExpr(
        "request_id", "position", *QUOTE_RECORD_COLUMNS
    )


def serve_latest_indicators(requests: DataFrame, indicators: DataFrame) -> DataFrame:
    """For each 'indicators/latest' request, the newest value of every matching series."""
    filter_columns = ["symbol", "indicator_type"]
    scoped_requests = requests.filter("endpoint = 'indicators/latest'").selectExpr(
        "request_id", _request_scope(filter_columns)
    )
    return _serve_latest(
        scoped_requests, latest_indicators(indicators), filter_columns
    ).selectExpr("request_id", *INDICATOR_RECORD_COLUMNS)


def serve_catalogue(requests: DataFrame, indicators: DataFrame) -> DataFrame:
    """For each 'indicators/available' request, every stored type with its periods.

    All requests get the same answer. It is worked out once and copied to each task's share of them.
    """
    num_shards = get_shuffle_partitions(requests)
    sharded_requests = requests.filter("endpoint = 'indicators/available'").selectExpr(
        "request_id", f"pmod(hash(request_id), {num_shards}) AS shard"
    )
    replicated_catalogue = available_indicators(indicators).selectExpr(
        "*", f"explode(sequence(0, {num_shards - 1})) AS shard"
    )
    return fan_out_join(sharded_requests, replicated_catalogue, ["shard"]).drop("shard")
