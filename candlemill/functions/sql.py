"""SQL helpers for aggregate lists, window clauses, expensive expressions and string literals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for `agg` and `groupBy`, which do not accept expression strings."""
    return [expr(expression) for expression in expressions]


def evaluate_once(expression: str) -> str:
    """Prevent Spark from inlining an expensive expression into downstream filters and re-evaluating it.

    The result is a single-row generator, so it must be a top-level expression in a select list.
    """
    return f"explode(array({expression}))"


def over(keys: Sequence[str], order_by: str = "ts", frame: str = "") -> str:
    """Build a window clause partitioned by `keys`."""
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by} {frame})"


def trailing_frame(num_rows: int) -> str:
    """Build a window frame over the last `num_rows` rows, including the current row."""
    return f"ROWS BETWEEN {num_rows - 1} PRECEDING AND CURRENT ROW"


def literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
