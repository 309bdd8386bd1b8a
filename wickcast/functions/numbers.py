"""Arithmetic and parsing expressions that return NULL for invalid values."""

from collections.abc import Iterable, Mapping

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def named(expressions: Mapping[str, str]) -> list[str]:
    """Convert ``{name: expression}`` to a list of aliased select expressions."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def is_finite(x: str) -> str:
    """Check that ``x`` is not NULL, NaN or infinite. Spark orders NaN above infinity."""
    return f"({x} IS NOT NULL AND abs(double({x})) < double('inf'))"


def all_finite(columns: Iterable[str]) -> str:
    return "(" + " AND ".join(is_finite(column) for column in columns) + ")"


def all_not_null(columns: Iterable[str]) -> str:
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def finite_or_null(x: str) -> str:
    """Replace NaN and infinite values with NULL."""
    return f"if(abs(double({x})) < double('inf'), {x}, NULL)"


def pct_change(new: str, old: str) -> str:
    """Return the relative change from ``old`` to ``new``, or NULL if ``old`` is zero."""
    return f"(try_divide({new}, {old}) - 1)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return the ratio, or 0 if the denominator is zero or either operand is NULL."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def positive_part(x: str) -> str:
    """Clip negative values to zero. Unlike ``greatest``, this preserves NULL."""
    return f"if({x} < 0, 0D, {x})"


def floor_divide(x: str, divisor: int | str) -> str:
    """Divide integers, rounding toward negative infinity."""
    return f"(({x}) div {divisor} - int(({x}) % {divisor} < 0))"


def exact_int_or_null(x: str) -> str:
    """Cast the double ``x`` to int, returning NULL if it is fractional or out of range."""
    return f"if({x} = rint({x}), try_cast({x} AS int), NULL)"


def parse_integer(text: str, sql_type: str) -> str:
    """Parse optionally signed digits as ``sql_type``, returning NULL for anything else."""
    return (
        f"if({text} RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS {sql_type}), NULL)"
    )


def parse_decimal(text: str) -> str:
    """Parse a finite decimal as a double. A plain cast would also accept '1d', '0x1p3' or 'NaN'."""
    return f"if({text} RLIKE r'{_DECIMAL_PATTERN}', {finite_or_null(f'try_cast({text} AS double)')}, NULL)"
