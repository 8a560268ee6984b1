"""Strict string parsing and formatting. Invalid input becomes null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    floor,
    lit,
    nullif,
    regexp_extract,
    translate,
    trim,
    when,
)

# Spark's own casts are more lenient: they accept '15d', 'Inf', '2020-1-5' and '2020-01-05 noon'.
DECIMAL_NUMBER = r"\A[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_number(text: Column, decimal_comma: bool = False) -> Column:
    """Parse a finite decimal number, ignoring leading and trailing spaces."""
    trimmed = trim(translate(text, ",", ".") if decimal_comma else text)
    value = regexp_extract(trimmed, DECIMAL_NUMBER, 0).try_cast("double")
    return when(F.abs(value) < float("inf"), value)


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return when(text.rlike(ISO_DATE), text.try_cast("date"))


def percent_label(count: Column, total: Column) -> Column:
    """Format a ratio of counts as a percentage such as '15.5%', rounding half up without floating-point error."""
    tenths = call_function("div", 2000 * count + total, nullif(2 * total, lit(0)))
    return concat(floor(tenths / 10), lit("."), tenths % 10, lit("%"))
