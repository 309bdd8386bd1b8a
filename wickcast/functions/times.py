"""Conversions between epoch seconds, UTC timestamps and candle interval boundaries."""

from wickcast.functions.numbers import floor_divide
from wickcast.settings import DAY

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MAX_EPOCH_SECONDS = (2**63 - 1) // 1_000_000
_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d([+-]([01]\d|2[0-3]):[0-5]\d)?\z"
)


def epoch_to_timestamp(seconds: str) -> str:
    """Convert epoch seconds to a timestamp, returning NULL if out of range."""
    limit = _MAX_EPOCH_SECONDS
    in_range = f"{seconds} >= -{limit} AND {seconds} <= {limit}"
    return f"timestamp_seconds(if({in_range}, {seconds}, NULL))"


def utc_date(seconds: str) -> str:
    return f"date_from_unix_date(int({floor_divide(seconds, DAY)}))"


def utc_month(seconds: str) -> str:
    """Return the first day of the UTC month."""
    return f"trunc({utc_date(seconds)}, 'month')"


def floor_to_grid(seconds: str, step: int | str) -> str:
    return f"({seconds} - pmod({seconds}, {step}))"


def last_closed_candle_open_time(as_of: int, step: str = "step") -> str:
    """Return the open time of the latest candle closed by ``as_of`` (epoch seconds)."""
    return f"({floor_to_grid(f'{as_of}L', step)} - {step})"


def _seconds_since_epoch(timestamp_ntz: str) -> str:
    return f"cast({timestamp_ntz} - {_EPOCH} AS decimal(18, 6))"


def as_utc(column: str, sql_type: str) -> str:
    """Convert a column to a timestamp, treating values without a time zone as UTC."""
    if sql_type == "timestamp":
        return column
    if sql_type == "string":
        return f"timestamp_seconds({parse_epoch_seconds(f'trim({column})')})"
    return (
        f"timestamp_seconds({_seconds_since_epoch(f'cast({column} AS timestamp_ntz)')})"
    )


def to_utc_ntz(timestamp: str) -> str:
    """Convert a timestamp to ``TIMESTAMP_NTZ`` in UTC."""
    return f"({_EPOCH} + INTERVAL '0.000001' SECOND * unix_micros({timestamp}))"


def parse_epoch_seconds(text: str) -> str:
    """Parse ``YYYY-MM-DD HH:MM:SS[+HH:MM]`` to epoch seconds, returning NULL if invalid."""
    local_seconds = _seconds_since_epoch(f"try_cast(left({text}, 19) AS timestamp_ntz)")
    sign = f"if(substr({text}, 20, 1) = '-', -1, 1)"
    hours, minutes = (f"try_cast(substr({text}, {pos}, 2) AS int)" for pos in (21, 24))
    offset = f"coalesce({sign} * ({hours} * 3600 + {minutes} * 60), 0)"
    return f"if({text} RLIKE r'{_TIMESTAMP_PATTERN}', bigint({local_seconds}) - {offset}, NULL)"
