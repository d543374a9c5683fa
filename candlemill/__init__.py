"""Price-bar analytics on Spark: ingestion, indicators, read queries, alerts and streaming."""

from candlemill.session import build_session
from candlemill.sources.store import Store

__all__ = ["Store", "build_session"]
__version__ = "0.1.0"
