"""Writing Python values as Spark SQL literals."""

from __future__ import annotations


def text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def number(value: float) -> str:
    """A SQL double literal."""
    return f"{float(value)!r}D"


def raw_pattern(pattern: str) -> str:
    """A raw SQL string literal for a regular expression (no escapes are processed)."""
    if "'" in pattern:
        raise ValueError("a raw pattern literal cannot hold a single quote")
    return f"r'{pattern}'"
