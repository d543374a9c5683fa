"""Jobs that serve downstream systems: exports and responses to read requests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from candlemill.jobs.latest import latest_rows
from candlemill.jobs.writes import insert_absent
from candlemill.operators.filters import MAX_HOURS, filter_lookback, filter_watched
from candlemill.operators.reads import to_quote_records
from candlemill.operators.requests import (
    rejected_requests,
    serve_catalogue,
    serve_indicators,
    serve_latest_indicators,
    serve_latest_quotes,
    serve_quotes,
)
from candlemill.schemas import INDICATORS, PRICES, QUOTE_EXPORT, REJECTED_REQUESTS
from candlemill.sources.store import Store

# Maps each read service endpoint to its (request handler, source table, row reader).
ENDPOINTS = {
    "quotes": (serve_quotes, PRICES, Store.scan),
    "quotes/latest": (serve_latest_quotes, PRICES, latest_rows),
    "indicators": (serve_indicators, INDICATORS, Store.scan),
    "indicators/latest": (serve_latest_indicators, INDICATORS, latest_rows),
    "indicators/available": (serve_catalogue, INDICATORS, latest_rows),
}


def export_quotes(
    store: Store,
    bars: DataFrame,
    watchlist: DataFrame,
    clock: datetime,
    hours: int = MAX_HOURS,
) -> str:
    """Overwrite `quote_export` with the watched symbols' recent quotes and return its JSON Lines directory.

    The table name is stable, but each export goes to a new directory so readers never see a partial export.
    """
    export = store.table(QUOTE_EXPORT)
    export.replace(
        to_quote_records(filter_watched(filter_lookback(bars, clock, hours), watchlist))
    )
    return export.location()


def record_rejected_requests(store: Store, requests: DataFrame) -> None:
    """Write each invalid request to `rejected_requests`, along with its out-of-range argument."""
    insert_absent(store.table(REJECTED_REQUESTS), rejected_requests(requests))


def answer_requests(store: Store, requests: DataFrame, endpoint: str) -> DataFrame:
    """Serve all requests for one of the `ENDPOINTS` from the store, and record any rejected requests."""
    handler, spec, read_rows = ENDPOINTS[endpoint]
    record_rejected_requests(store, requests)
    return handler(requests, read_rows(store, spec))
