"""Numeric expressions that return null instead of raising an error when the result is undefined."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    exp,
    expr,
    floor,
    least,
    lit,
    try_divide,
    when,
)

from statloom.functions.literals import quote_identifier


def _is_finite(name: str) -> str:
    # Spark sorts NaN above infinity, so one comparison excludes both.
    return f"abs(double({quote_identifier(name)})) < double('inf')"


def finite_or_null(name: str) -> Column:
    """Cast a column to double, keeping its name and replacing NaN and infinities with null."""
    return expr(
        f"if({_is_finite(name)}, double({quote_identifier(name)}), NULL) AS {quote_identifier(name)}"
    )


def all_finite(columns: Sequence[str]) -> Column:
    """Build a predicate matching rows where none of the columns is null, NaN or infinite."""
    return expr(" AND ".join(map(_is_finite, columns)) or "true")


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine the columns into an array of doubles."""
    return expr(
        f"array({', '.join(f'double({quote_identifier(name)})' for name in columns)})"
    )


def count_not_finite(columns: Sequence[str]) -> Column:
    """Count the columns that are null, NaN or infinite in each row."""
    return expr(" + ".join(f"if({_is_finite(name)}, 0, 1)" for name in columns) or "0")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null on division by zero."""
    return try_divide(numerator, denominator)


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def rescale(
    value: Column,
    low: Column,
    high: Column,
    target_range: tuple[float, float] = (0.0, 1.0),
) -> Column:
    """Min-max scale from [``low``, ``high``] to ``target_range``. A zero-width range maps to the midpoint."""
    fraction = when(high > low, (value - low) / (high - low)).when(
        value.isNotNull(), 0.5
    )
    return target_range[0] + (target_range[1] - target_range[0]) * fraction


def equal_width_bin(
    value: Column, low: Column, high: Column, bins: int, tolerance: float = 0.0
) -> Column:
    """Return the 1-based histogram bin of a value between ``low`` and ``high``.

    Values on an inner edge, or less than ``tolerance`` bin widths below it, fall in the upper bin.
    """
    bin_position = coalesce(safe_divide(value - low, (high - low) / bins), lit(0.0))
    return least(floor(bin_position + tolerance) + 1, lit(bins)).cast("int")


def ntile_bucket(row_number_col: str, n_rows: int, n_buckets: int) -> Column:
    """Assign a 1-based row number to one of ``n_buckets`` contiguous buckets, or null if it exceeds ``n_rows``.

    Bucket sizes differ by at most one and larger buckets come first, as with SQL's ``ntile``.
    """
    size, remainder = divmod(n_rows, n_buckets)
    row_index = f"({quote_identifier(row_number_col)} - 1)"
    return expr(
        f"int(CASE WHEN {row_index} < {remainder * (size + 1)} THEN {row_index} div {size + 1}"
        f" WHEN {row_index} < {n_rows} THEN ({row_index} - {remainder}) div {max(size, 1)} END + 1)"
    )
