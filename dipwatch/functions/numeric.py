"""Numeric helpers that return null where plain arithmetic would raise or produce NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(number: Column | str) -> Column:
    """Return whether ``number`` is not null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return F.coalesce(F.abs(number) < math.inf, F.lit(False))


def is_finite_non_negative(number: Column) -> Column:
    """Return whether ``number`` is finite and non-negative; false for null."""
    return number.isNotNull() & (number >= 0) & (number < math.inf)


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(number, F.lit(None).cast("double"))


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), nan_to_null(number))


def parse_number(text: Column) -> Column:
    """Parse an optionally padded decimal as a finite double, else null. A plain cast would also accept 5d or 0x1p3."""
    is_decimal = text.rlike(r"\A\s*[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z")
    return F.when(is_decimal, finite_or_null(text.try_cast("double")))


def parse_whole_number(text: Column) -> Column:
    """Parse a bigint, also accepting values like 12.0, which DataFrame exports write when the column has nulls."""
    number = parse_number(text)
    return F.coalesce(
        text.try_cast("bigint"), F.when(number % 1 == 0, number.try_cast("bigint"))
    )


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent_change(new: Column | str, old: Column | str) -> Column:
    """Return the percentage change from ``old`` to ``new``; null if ``old`` is null or 0."""
    return (F.try_divide(new, old) - 1) * 100


def to_basis_points(probability: Column) -> Column:
    """Convert a probability to integer basis points (0 to 10,000), rounding half up."""
    return F.floor(probability * 10_000 + 0.5).cast("int")


def double_sql(number: float | None) -> str:
    """Format ``number`` as an exact SQL double literal, supporting null, NaN and infinity."""
    if number is None:
        return "double(NULL)"
    return f"{float(number)!r}D" if math.isfinite(number) else f"double('{number}')"
