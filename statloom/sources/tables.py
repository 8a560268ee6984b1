"""Parquet tables whose schemas are validated before a job starts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from statloom.functions.literals import quote_identifier

# For each target type, the source types that can be cast to it losslessly.
_WIDENS_TO = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
    "timestamp_ntz": {"timestamp"},
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def require_columns(
    df: DataFrame, required_columns: Iterable[str], table_name: str
) -> None:
    """Raise :class:`SchemaError` if ``df`` is missing any of the required columns."""
    actual_columns = set(df.columns)
    missing = [name for name in required_columns if name not in actual_columns]
    if missing:
        raise SchemaError(f"{table_name} lacks the columns: {', '.join(missing)}")


@dataclass(frozen=True)
class Table:
    """A file or directory named ``<name>.parquet``, with the SQL type of each required column."""

    name: str
    columns: Mapping[str, str]

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the declared columns by name, in their declared order and cast to their declared types."""
        return self._conform(self.stored(spark, data_dir))

    def read_stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but return a stream that also picks up new files in the table's directory."""
        reader = spark.readStream.schema(self.stored(spark, data_dir).schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source accepts a single file only when its path is a glob pattern.
        return self._conform(reader.parquet(f"{data_dir}/{{{self.name}.parquet}}"))

    def stored(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the raw table without schema validation."""
        return spark.read.parquet(f"{data_dir}/{self.name}.parquet")

    def _conform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.columns, self.name)
        source_types = dict(df.dtypes)
        type_errors = [
            f"{name} is {source_types[name]}, not {target_type}"
            for name, target_type in self.columns.items()
            if source_types[name]
            not in {target_type, "void", *_WIDENS_TO.get(target_type, ())}
        ]
        if type_errors:
            raise SchemaError(f"{self.name}: {'; '.join(type_errors)}")
        casts = (
            f"cast({quote_identifier(name)} AS {target_type}) AS {quote_identifier(name)}"
            for name, target_type in self.columns.items()
        )
        return df.selectExpr(*casts)
