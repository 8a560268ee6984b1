"""A table stored together with the ordered levels of its categorical columns."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from statloom.plans.frames import collect_bounded
from statloom.sources.output import OutputWriter


class CategoricalTable(NamedTuple):
    """Typed ``rows`` and a ``levels`` table with at least the columns (column_name, level, position).

    Level order determines the dummy coding reference level and the positive class, so it must be preserved
    for downstream jobs. Levels are stored in a separate table because their cardinality is unbounded.
    """

    rows: DataFrame
    levels: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoricalTable:
        """Load a table written by :meth:`save`."""
        return cls(*(spark.read.parquet(f"{path}/{field}") for field in cls._fields))

    def save(self, path: str) -> None:
        """Write ``rows`` and ``levels`` as Parquet under ``path``."""
        OutputWriter(self.rows.sparkSession, "categorical table", path).write_all(
            **self._asdict()
        )

    def levels_of(self, column: str) -> list[str]:
        """Return the levels of ``column``, ordered by position."""
        column_levels = self.levels.where(col("column_name") == column).select(
            "position", "level"
        )
        return [
            level
            for _, level in sorted(
                collect_bounded(column_levels, f"levels of {column}")
            )
        ]
