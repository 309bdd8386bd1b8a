"""Row-based window expressions for series prepared by ``operators.segments``.

Offsets are measured in rows rather than time, so windows span gaps left by missing candles.
"""

from wickcast.functions.numbers import pct_change

SEGMENT_WINDOW_SPEC = "PARTITION BY symbol, interval_name, segment ORDER BY ts"


def lag(x: str, offset: int = 1) -> str:
    return f"lag({x}, {offset}) OVER ({SEGMENT_WINDOW_SPEC})"


def lead(x: str, offset: int = 1) -> str:
    return f"lead({x}, {offset}) OVER ({SEGMENT_WINDOW_SPEC})"


def difference(x: str) -> str:
    """Return ``x`` minus its value in the previous row."""
    return f"({x} - {lag(x)})"


def relative_change(x: str) -> str:
    """Return the relative change from the previous row's ``x``, or NULL if that value is zero."""
    return pct_change(x, lag(x))
