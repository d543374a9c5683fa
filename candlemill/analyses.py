"""Registry of read-only studies, data quality checks and models that can be run on a store by name."""

from __future__ import annotations

import inspect
from datetime import datetime

from pyspark.sql import DataFrame

from candlemill.models import forecasts, market, neighbours, outliers, sessions
from candlemill.operators import (
    alert_history,
    alerts,
    candles,
    charts,
    quality,
    reports,
    returns,
    signals,
    sketches,
    studies,
    summary,
    watchlists,
)
from candlemill.operators.filters import filter_time_range
from candlemill.operators.indicators import history_indicators
from candlemill.schemas import INDICATORS, PRICES
from candlemill.sources.store import Store

ANALYSES = {
    "candles": candles.resample_all,
    "exchange-hours": candles.exchange_bars,
    "candlestick-chart": charts.candlestick_chart,
    "downsample": charts.downsample,
    "history-indicators": history_indicators,
    "changes": studies.bar_changes,
    "macd": studies.macd,
    "bollinger-bands": studies.bollinger_bands,
    "wilder-rsi": studies.wilder_rsi,
    "vwap": studies.session_vwap,
    "volume-spikes": studies.volume_spikes,
    "ema-crossovers": signals.ema_crossovers,
    "rsi-episodes": signals.rsi_zone_episodes,
    "signal-returns": signals.signal_forward_returns,
    "summary-history": summary.market_summary_history,
    "breadth": summary.market_breadth,
    "top-movers": returns.top_movers,
    "risk": returns.risk_summary,
    "return-quantiles": sketches.return_quantiles,
    "ingest-delay": sketches.ingest_delay,
    "quality": quality.quality_report,
    "gaps": quality.bar_gaps,
    "minute-grid": quality.fill_minute_grid,
    "reconciliation": quality.reconcile_indicators,
    "freshness": reports.watchlist_freshness,
    "baskets": watchlists.basket_returns,
    "correlations": watchlists.watched_correlations,
    "comovement": watchlists.comovement_groups,
    "rule-states": alerts.threshold_alerts,
    "indicator-alerts": alerts.indicator_transitions,
    "sustained-breaches": alert_history.sustained_breaches,
    "rule-statistics": alert_history.rule_statistics,
    "beta": market.market_beta,
    "market-factor": market.market_factor,
    "similar-symbols": neighbours.similar_symbols,
    "session-types": sessions.cluster_sessions,
    "normal-moves": outliers.clip_return_outliers,
    "unusual-bars": outliers.score_unusual_bars,
    "ema-span": forecasts.tune_ema_span,
    "next-move": forecasts.predict_next_move,
    "volume-forecast": forecasts.forecast_volume,
}


def get_required_params(name: str) -> list[str]:
    """Return the names of an analysis's parameters that have no default."""
    parameters = inspect.signature(ANALYSES[name]).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def analyze(
    store: Store,
    name: str,
    start: datetime | None = None,
    end: datetime | None = None,
    **inputs: object,
) -> DataFrame:
    """Run one of the `ANALYSES` on the stored rows from `start` to `end`.

    `bars` and `indicators` are read from the store. Any other required parameter (see
    `get_required_params`), such as `watchlist`, must be passed in `inputs`.
    """
    table_specs = {"bars": PRICES, "indicators": INDICATORS}
    arguments = {}
    for param in get_required_params(name):
        if param in table_specs:
            arguments[param] = filter_time_range(
                store.scan(table_specs[param]), start, end
            ).drop("date")
        elif inputs.get(param) is None:
            raise ValueError(f"the analysis {name} needs {param}")
        else:
            arguments[param] = inputs[param]
    return ANALYSES[name](**arguments)
