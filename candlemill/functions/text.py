"""Normalization of user-entered ticker symbols."""

from __future__ import annotations

# Unicode whitespace and the four ASCII separators. Spark's `trim` removes only the space character.
_WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def normalize_symbol(text: str) -> str:
    """Strip leading and trailing whitespace from a symbol and convert it to uppercase."""
    trim_pattern = rf"\A{_WHITE_SPACE}++|(?<!{_WHITE_SPACE}){_WHITE_SPACE}++\z"
    return f"upper(regexp_replace({text}, r'{trim_pattern}', ''))"
