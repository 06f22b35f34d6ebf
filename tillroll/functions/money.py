"""Money arithmetic. Sums use decimals, so they do not depend on row order or partitioning.

A mistyped price can overflow the decimal type. To avoid failing on such values, jobs aggregate into
a "wide total": a struct of the decimal sum (``exact``) and the sum of the overflowing amounts as a
double (``excess``).
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    raise_error,
    rint,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType, StructType

MONEY = DecimalType(28, 4)
TICKS_PER_UNIT = 10**MONEY.scale
# Below this many ticks (units of 0.0001), a double is accurate to a few hundredths of a tick.
_MAX_EXACT_TICKS = 1e14
_OVERFLOW_THRESHOLD = 10.0 ** (MONEY.precision - MONEY.scale - 1)
_WIDE_TOTAL_FIELDS = ("exact", "excess")


def _round_to_ticks(value: Column) -> tuple[Column, Column]:
    """Return the value rounded to whole ticks, and whether that is safe in double precision.

    Spark rounds a double via its string representation, which costs more than the rest of a typical
    aggregation. That slow path is only needed for values that are very large or near a rounding tie.
    """
    ticks = value * TICKS_PER_UNIT
    rounded = rint(ticks)
    return rounded, (F.abs(ticks - rounded) < 0.25) & (F.abs(ticks) < _MAX_EXACT_TICKS)


def to_money(value: Column) -> Column:
    """Convert a double below 1e23 to a decimal with four places, rounding ties away from zero."""
    ticks, use_fast_path = _round_to_ticks(value)
    tick_size = lit(Decimal(1) / TICKS_PER_UNIT)
    return (
        when(use_fast_path, ticks.cast("bigint") * tick_size)
        .when(
            F.abs(value) >= _OVERFLOW_THRESHOLD,
            raise_error("an amount is too large to add exactly"),
        )
        .otherwise(value.cast(MONEY))
    )


def round_money(value: Column) -> Column:
    """Round like ``to_money``, but return a double.

    The result is cheaper to compare and group by, but should not be summed.
    """
    ticks, use_fast_path = _round_to_ticks(value)
    return when(use_fast_path, ticks / TICKS_PER_UNIT).otherwise(
        F.round(value, MONEY.scale)
    )


def sum_money(value: Column) -> Column:
    """Sum doubles into a wide total, rounding each in-range value with ``to_money``."""
    is_overflow = F.abs(value) >= _OVERFLOW_THRESHOLD
    parts = when(~is_overflow, to_money(value)), when(is_overflow, value)
    return struct(
        *[F.sum(part).alias(name) for name, part in zip(_WIDE_TOTAL_FIELDS, parts)]
    )


def sum_line_amounts(condition: Column | None = None) -> Column:
    """Sum quantity * unit price into a wide total, optionally filtered by ``condition``."""
    amount = col("quantity") * col("unit_price")
    return sum_money(amount if condition is None else when(condition, amount))


def split_total(total: Column | str) -> dict[str, Column]:
    """Return a wide total's ``exact`` and ``excess`` fields; each is null if its sum is empty."""
    return {
        name: (col(total) if isinstance(total, str) else total)[name]
        for name in _WIDE_TOTAL_FIELDS
    }


def sum_totals(totals: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum wide totals within a group or over a window."""
    sums = [
        F.sum(part).over(window) if window else F.sum(part)
        for part in split_total(totals).values()
    ]
    return struct(
        *[part_sum.alias(name) for name, part_sum in zip(_WIDE_TOTAL_FIELDS, sums)]
    )


def negate_total(total: Column | str) -> Column:
    return struct(*[(-part).alias(name) for name, part in split_total(total).items()])


def subtract_totals(total: Column | str, other: Column | str) -> Column:
    """Subtract the wide total ``other`` from ``total``, treating nulls as 0."""
    left = split_total(total)
    right = split_total(other)
    return struct(
        *[
            (zeroifnull(left[name]) - zeroifnull(right[name])).alias(name)
            for name in _WIDE_TOTAL_FIELDS
        ]
    )


def total_as_double(total: Column | str) -> Column:
    """Convert a wide total to a double, or null if no values were summed."""
    exact, excess = split_total(total).values()
    return coalesce(exact.cast("double") + zeroifnull(excess), excess)


def total_or_zero(total: Column | str) -> Column:
    """Convert a wide total to a double, or 0 if no values were summed."""
    return zeroifnull(total_as_double(total))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def number(df: DataFrame, name: str) -> Column:
    """Convert a numeric or wide total column to a double, keeping its name."""
    is_wide_total = isinstance(df.schema[name].dataType, StructType)
    return (total_as_double(name) if is_wide_total else col(name).cast("double")).alias(
        name
    )


def cast_money_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal and wide total columns to double. Apply after the final aggregation."""
    columns = [
        name
        for name, dtype in df.dtypes
        if dtype.startswith(("decimal", "struct<exact:"))
    ]
    return df.withColumns({name: number(df, name) for name in columns})
