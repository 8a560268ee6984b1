"""Select columns by type, and unpivot them to long format so that a single aggregation covers them all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from statloom.functions.literals import quote_identifier
from statloom.functions.numeric import finite_or_null

_TYPE_KINDS = (
    (NumericType, "numeric"),
    (BooleanType, "boolean"),
    ((TimestampType, TimestampNTZType), "timestamp"),
    (DateType, "date"),
)


def column_kinds(df: DataFrame) -> dict[str, str]:
    """Classify each column as 'numeric', 'boolean', 'timestamp', 'date' or 'text'."""
    return {
        field.name: next(
            (kind for types, kind in _TYPE_KINDS if isinstance(field.dataType, types)),
            "text",
        )
        for field in df.schema
    }


def columns_of_kind(df: DataFrame, kind: str, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the columns of the given kind, in schema order."""
    return [
        name
        for name, column_kind in column_kinds(df).items()
        if column_kind == kind and name not in exclude
    ]


def unpivot_numeric(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = (),
    name: str = "column_name",
) -> DataFrame:
    """Unpivot ``columns`` into a double ``value`` column, replacing non-finite values with null."""
    doubles_df = df.selectExpr(
        *map(quote_identifier, id_cols),
        *(f"double({quote_identifier(c)}) AS {quote_identifier(c)}" for c in columns),
    )
    return doubles_df.unpivot(list(id_cols), None, name, "value").withColumn(
        "value", finite_or_null("value")
    )


def unpivot_categorical(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = (),
    name: str = "column_name",
) -> DataFrame:
    """Unpivot ``columns`` into a string ``level`` column."""
    strings_df = df.selectExpr(
        *map(quote_identifier, id_cols),
        *(f"string({quote_identifier(c)}) AS {quote_identifier(c)}" for c in columns),
    )
    return strings_df.unpivot(list(id_cols), None, name, "level")
