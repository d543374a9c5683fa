"""Assign bars to trading days. A *session* is one symbol's bars for one exchange-local date."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from candlemill.functions.sql import literal
from candlemill.functions.times import DAY, utc_date
from candlemill.schemas import SESSION_KEY


@dataclass(frozen=True)
class ExchangeZones:
    """Maps symbols to time zones by the longest matching suffix in `by_suffix`, falling back to `default`."""

    default: str = "UTC"
    by_suffix: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for zone in {self.default, *self.by_suffix.values()} - {"UTC"}:
            try:
                ZoneInfo(zone)
            except ZoneInfoNotFoundError:
                raise ValueError(f"{zone!r} is no time zone") from None

    @property
    def zone(self) -> str:
        """SQL expression for the time zone name of a row's `symbol`."""
        zone_expr = literal(self.default)
        for suffix in sorted(self.by_suffix, key=len):
            zone_expr = f"IF(endswith(symbol, {literal(suffix)}), {literal(self.by_suffix[suffix])}, {zone_expr})"
        return zone_expr

    @property
    def local_date(self) -> str:
        """SQL expression for the exchange-local date of `ts`, independent of the Spark session time zone."""
        return utc_date(
            "ts" if self == UTC_DAYS else f"from_utc_timestamp(ts, {self.zone})"
        )

    def midnight(self, offset_days: int = 0) -> str:
        """Build a SQL expression for the UTC timestamp of exchange-local midnight on `date` plus `offset_days`."""
        return f"to_utc_timestamp(timestamp_seconds((unix_date(date) + {offset_days}L) * {DAY}), {self.zone})"

    def dated(self, df: DataFrame) -> DataFrame:
        """Set `date` to each row's session date."""
        return df.withColumn("date", expr(self.local_date))

    def sessions_of(self, df: DataFrame) -> DataFrame:
        """Return the distinct `symbol` and local `date` pairs."""
        return self.dated(df).select(*SESSION_KEY).distinct()

    def utc_days(self, sessions: DataFrame) -> DataFrame:
        """Explode each session into one row per UTC `date` it overlaps, keeping its `symbol`."""
        start_expr = self.midnight()
        end_expr = f"timestamp_micros(unix_micros({self.midnight(1)}) - 1)"
        return sessions.selectExpr(
            "symbol",
            f"explode(sequence({utc_date(start_expr)}, {utc_date(end_expr)})) AS date",
        )


UTC_DAYS = ExchangeZones()
