"""Strict parsers for raw strings. Each returns null for invalid input, regardless of ANSI mode.

Spark's built-in casts are too permissive (they accept 'NaN', '1d' and a bare '2024'), so a regex
validates the format and the cast only converts the type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, substring_index, when

_INTEGER_PATTERN = r"^\s*+[+-]?(?=[0-9.])[0-9]*+(?:\.[0-9]*+)?\s*+\z"
_DECIMAL_PATTERN = (
    r"^\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)
_TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _parse_integral(text: Column, dtype: str) -> Column:
    integer_part = substring_index(text, ".", 1)
    value = coalesce(
        integer_part.try_cast(dtype), when(~integer_part.rlike("[0-9]"), 0)
    )
    return when(text.rlike(_INTEGER_PATTERN), value)


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer, truncating any fractional part."""
    return _parse_integral(text, "int")


def parse_long(text: Column) -> Column:
    """Parse a 64-bit integer, truncating any fractional part."""
    return _parse_integral(text, "bigint")


def parse_double(text: Column) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in the exact format 'yyyy-MM-dd HH:mm:ss'."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


PARSERS = {
    "quantity": parse_int,
    "invoice_date": parse_timestamp,
    "unit_price": parse_double,
    "customer_id": parse_long,
}
