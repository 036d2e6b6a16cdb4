"""Exact ratios and rounding."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr, when


def ratio(numerator: str, denominator: str, scale: int | None) -> Column:
    """Divide two integer or decimal expressions, returning null if the denominator is 0.

    The exact quotient is rounded once, half away from zero, to ``scale`` decimal places; ``scale=None`` returns an
    unrounded double. Decimal division and ``avg`` round implicitly, so rounding their result would cause double
    rounding. Integer division only truncates, which never crosses a rounding midpoint.
    """
    if scale is None:
        return expr(f"try_divide(double({numerator}), {denominator})")
    working_scale = scale + 1
    truncated = f"(({numerator}) * {10**working_scale}L) div nullif({denominator}, 0)"
    return expr(f"round(({truncated}) * {Decimal(10) ** -working_scale:f}, {scale})")


def percent(numerator: str, denominator: str, scale: int | None) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, rounded as in :func:`ratio`."""
    return ratio(f"({numerator}) * 100L", denominator, scale)


def comparable_ratio(numerator: str, denominator: str) -> Column:
    """Return a quotient with 20 decimal places for ranking. Equal fractions tie, which doubles do not guarantee."""
    return expr(
        f"try_divide(cast({numerator} as decimal(20,2)), cast({denominator} as decimal(20,0)))"
    )


def decimal_product(*counts: str) -> str:
    """Return SQL that multiplies row counts as decimals, since ``bigint`` overflows at a few billion rows."""
    return " * ".join(f"cast({count} as decimal(18,0))" for count in counts)


def clamp(value: Column, low: float | Decimal, high: float | Decimal) -> Column:
    """Clamp ``value`` to the range [``low``, ``high``], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
