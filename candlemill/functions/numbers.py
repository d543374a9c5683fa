"""Rounding to the storage types, and price arithmetic in integer cents."""

from __future__ import annotations

from candlemill.schemas import INDICATOR_VALUE, PRICE


def double(number: float) -> str:
    """Format `number` as a double literal. SQL would parse a bare `0.8` as a decimal."""
    return f"{float(number)!r}D"


def cents(price: str) -> str:
    """Convert a stored price to integer cents, so that sums and differences are exact and cheap."""
    return f"CAST(({price}) * 100 AS BIGINT)"


def round_price(number: str) -> str:
    """Round a double to the stored price type, or return null if it is NaN, infinite or too large.

    The double is scaled to cents first and then rounded half to even, matching DataFrame libraries.
    `round` and `bround` use the decimal representation instead and differ on values like 1.015.
    """
    whole_cents = f"try_cast(try_cast(rint({number} * 100) AS BIGINT) AS DECIMAL(10,0))"
    return f"CAST({whole_cents} * 0.01 AS {PRICE})"


def fits_price(number: str) -> str:
    """Check whether a double fits the stored price type after rounding."""
    return f"abs(rint({number} * 100)) < 1e10"


def round_indicator(number: str) -> str:
    """Round a double half away from zero to the stored indicator type, or return null if it does not fit.

    The result matches Spark's cast. That cast is slow because it goes through a string, so it is only used near ties.
    """
    scaled = f"{number} * 10000"
    rounded = f"CAST(try_cast(try_cast(rint({scaled}) AS BIGINT) AS DECIMAL(10,0)) * 0.0001 AS {INDICATOR_VALUE})"
    return f"IF(abs({scaled} - rint({scaled})) < 0.499, {rounded}, try_cast({number} AS {INDICATOR_VALUE}))"


def fits_indicator_type(number: str) -> str:
    """Check whether a double fits the stored indicator type after rounding."""
    return f"abs({number}) < 999999.99995D"


def percent_change(price: str, base: str) -> str:
    """Return the percent change from `base` to `price`, or 0 if `base` is not positive."""
    return f"IF({base} > 0, 100 * {cents(f'{price} - {base}')} / {cents(base)}, 0D)"


def has_multiple_values(number: str) -> str:
    """Check whether a group has at least two distinct values. A nonzero variance could be just rounding error."""
    return f"min({number}) < max({number})"


def correlation(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate that is null if either input is constant, where `corr` would fail."""
    ratio = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"IF({has_multiple_values(x)} AND {has_multiple_values(y)}, {clamp(ratio, 1)}, NULL)"


def clamp(number: str, limit: float) -> str:
    """Clamp `number` to the range `[-limit, limit]`."""
    return f"greatest(least({number}, {double(limit)}), {double(-limit)})"
