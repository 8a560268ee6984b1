"""Column expressions for deriving categorical values by binning, flagging and recoding."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, create_map, lit, try_element_at, when


def recode(
    value: Column, mapping: Mapping[Any, Any], otherwise: Column | None = None
) -> Column:
    """Recode values using ``mapping``. Unmapped values become ``otherwise``, or null by default."""
    pairs = [lit(item) for pair in mapping.items() for item in pair]
    recoded = try_element_at(create_map(*pairs), value) if pairs else lit(None)
    return recoded if otherwise is None else coalesce(recoded, otherwise)


def keep_levels(value: Column, levels: Sequence[Any]) -> Column:
    """Replace values that are not in ``levels`` with null."""
    return when(value.isin(*levels), value)


def flag(condition: Column, true_label: Any = "Yes", false_label: Any = "No") -> Column:
    """Map a boolean condition to one of two labels, preserving nulls."""
    return when(condition, true_label).when(~condition, false_label)


def any_flag(
    columns: Sequence[str], true_label: Any = "Yes", false_label: Any = "No"
) -> Column:
    """Return ``true_label`` if any column equals it, else null if any is null, else ``false_label``."""
    return flag(
        reduce(operator.or_, (col(name) == true_label for name in columns)),
        true_label,
        false_label,
    )


def bin_by_edges(
    value: Column, edges: Sequence[float], labels: Sequence[Any]
) -> Column:
    """Return the label of the bin containing the value, or null if it is out of range.

    Bins are right-inclusive, and the first bin also includes its lower edge.
    """
    binned = when(value < edges[0], None)
    for upper, label in zip(edges[1:], labels, strict=True):
        binned = binned.when(value <= upper, label)
    return binned


def equal_width_edges(
    low: float, high: float, bins: int, tolerance: float = 1e-9
) -> list[float]:
    """Return equal-width bin edges. Inner edges are shifted up by ``tolerance`` to absorb rounding error."""
    return [
        low,
        *(low + (high - low) * step / bins + tolerance for step in range(1, bins)),
        high,
    ]
