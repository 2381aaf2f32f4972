"""Text and number conversions with exact, documented rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer text: optional minus sign, then decimal digits only.
INTEGER_TEXT = r"^-?[0-9]+\z"
# A finite decimal number text: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.  'NaN', 'Infinity' and
# empty text are not numbers here.
NUMBER_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def decode_utf8(binary: Column) -> Column:
    """Bytes decoded as UTF-8, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def integer_text(text: Column) -> Column:
    """The text as BIGINT if it is an integer text, else null (also on overflow)."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def finite_number(text: Column) -> Column:
    """The text as DOUBLE if it is a finite decimal number, else null."""
    value = F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))
    return F.when(F.abs(value) != F.lit(float("inf")), value)


def floor_div(value: Column, divisor: int) -> Column:
    """Exact BIGINT division rounding towards minus infinity."""
    return F.call_function("div", value, F.lit(divisor)) - F.when(value % divisor < 0, 1).otherwise(0)


def epoch_millis_of_timestamp(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp: microseconds divided by 1000, rounded down."""
    return floor_div(F.unix_micros(ts), 1000)


def utc_day_of_millis(millis: Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant, independent of the
    session time zone; null outside the years 1 to 9999."""
    days = floor_div(millis, 86_400_000)
    return F.when(days.between(-719_162, 2_932_896), F.date_from_unix_date(days.cast("int")))
