"""Sensor samples held in text: the inline strings of streamed tasks and the
lines of archived CSV files.  Everything is expressed with Spark's array
functions: no Python runs per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from motionlake.functions.text import finite_number, integer_text

# A sample of four short plain numbers with the space before it.
_SHORT = r"-?[0-9]{1,15}(?:[.][0-9]{1,15})?"
PLAIN_SAMPLE = rf" {_SHORT},{_SHORT},{_SHORT},-?[0-9]{{1,18}}(?![^ ])"


def inline_sample_texts(sensor_string: Column) -> Column:
    """The samples of an inline sensor string: split on single spaces, the
    first element (the header) skipped, empty elements dropped."""
    parts = F.split(sensor_string, " ", -1)
    return F.filter(parts, lambda e, i: (i > 0) & (e != ""))


def sample_count(sensor_string: Column) -> Column:
    """How many samples an inline sensor string has."""
    return F.regexp_count(sensor_string, F.lit(" [^ ]"))


def plain_sample_count(sensor_string: Column) -> Column:
    """How many of the samples are four short plain numbers, and so complete."""
    return F.regexp_count(sensor_string, F.lit(PLAIN_SAMPLE))


def is_complete_sample(sample: Column) -> Column:
    """True if x, y and z are finite numbers and the timestamp is an integer."""
    f = F.split(sample, ",", -1)
    x, y, z = (finite_number(F.get(f, F.lit(i))).isNotNull() for i in range(3))
    return x & y & z & integer_text(F.get(f, F.lit(3))).isNotNull()


def text_lines(text: Column) -> Column:
    """Lines of a text; LF and CRLF both end a line."""
    return F.split(text, "\r?\n", -1)


def csv_header_names(header_line: Column) -> Column:
    return F.split(header_line, ",", -1)


def header_binds_samples(names: Column) -> Column:
    """True when each of x, y, z and timestamp occurs exactly once."""
    wanted = F.array(*[F.lit(n) for n in ("timestamp", "x", "y", "z")])
    return F.array_sort(F.filter(names, lambda h: h.isin("x", "y", "z", "timestamp"))) == wanted
