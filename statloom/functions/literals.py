"""SQL fragments for expressions over many columns or fitted parameters.

Parsing a SQL expression takes a single JVM call, whereas building the same tree from ``Column``
operators takes several calls per node.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float | None) -> str:
    """Format a double as a SQL literal that round-trips exactly. None and NaN become null."""
    if value is None or math.isnan(value):
        return "double(NULL)"
    return f"double('{value}')" if math.isinf(value) else f"({float(value)!r}D)"


def double_array_literal(values: Iterable[float | None]) -> Column:
    """Build an ``array<double>`` literal."""
    return expr(f"cast(array({', '.join(map(number, values))}) AS array<double>)")


def complex_literal(value: list | dict, sql_type: str) -> Column:
    """Build an array, map or struct literal that may contain any string. Spark parses it once during planning."""
    return from_json(lit(json.dumps(value)), sql_type, {"mode": "FAILFAST"})


def weighted_sum(
    columns: Sequence[str], weights: Iterable[float], centers: Iterable[float]
) -> str:
    """Build SQL for the sum of weight * (column - center), skipping columns with zero weight."""
    terms = [
        f"{number(weight)} * ({quote_identifier(name)} - {number(center)})"
        for name, weight, center in zip(columns, weights, centers, strict=True)
        if weight
    ]
    return f"({' + '.join(terms) or '0D'})"
