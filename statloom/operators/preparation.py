"""Impute, log-transform and standardise columns using statistics fitted on the training set only."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from statloom.functions.literals import number, quote_identifier
from statloom.functions.numeric import finite_or_null
from statloom.operators.describe import column_statistics
from statloom.operators.quantiles import column_quantiles
from statloom.plans.frames import collect_bounded, create_small_df
from statloom.sources.tables import require_columns

# Added after subtracting the training minimum, so the log is still defined for values slightly below that minimum.
LOG_OFFSET = 2


@dataclass(frozen=True)
class FittedColumnStats:
    """Fitted statistics for one column. ``sd`` is None if the column was constant or empty in the training set."""

    name: str
    median: float | None
    minimum: float | None
    logged: bool
    mean: float | None = 0.0
    sd: float | None = 1.0

    def sql(self) -> str:
        """Return the SQL expression that preprocesses the column, aliased to its original name."""
        expr = f"coalesce({quote_identifier(self.name)}, {number(self.median)})"
        if self.logged:
            expr = f"ln({expr} - {number(self.minimum)} + {LOG_OFFSET})"
        return f"({expr} - {number(self.mean)}) / {number(self.sd)} AS {quote_identifier(self.name)}"


@dataclass(frozen=True)
class Preprocessor:
    """Applies median imputation, a shifted log transform for skewed columns, then standardisation in one projection."""

    steps: tuple[FittedColumnStats, ...]

    @classmethod
    def fit(
        cls, train_df: DataFrame, columns: Sequence[str], skewed: Collection[str] = ()
    ) -> Preprocessor:
        """Fit exact medians and minima, then the means and sample standard deviations of the transformed values."""
        quantiles = column_quantiles(train_df, columns, (0.5, 0.0))
        unscaled = cls(
            tuple(
                FittedColumnStats(
                    name, *quantiles.get(name, (None, None)), name in skewed
                )
                for name in columns
            )
        )
        stats_rows = column_statistics(unscaled.transform(train_df), columns).collect()
        scales = {
            row.column_name: (row.mean, row.sd if row.minimum != row.maximum else None)
            for row in stats_rows
        }
        return cls(
            tuple(
                replace(step, mean=scales[step.name][0], sd=scales[step.name][1])
                for step in unscaled.steps
            )
        )

    @classmethod
    def from_table(cls, stats_df: DataFrame) -> Preprocessor:
        """Rebuild a preprocessor from the output of :meth:`table`."""
        return cls(
            tuple(
                FittedColumnStats(*row)
                for row in collect_bounded(stats_df, "prepared columns")
            )
        )

    @property
    def usable(self) -> list[str]:
        """The columns with non-zero variance in the training set. All other fitted columns transform to null."""
        return [step.name for step in self.steps if step.sd]

    def transform(self, df: DataFrame, undefined: float | None = None) -> DataFrame:
        """Preprocess the fitted columns of ``df``, matched by name, filling null results with ``undefined`` if set."""
        fitted_cols = [step.name for step in self.steps]
        require_columns(df, fitted_cols, "the data to prepare")
        other_cols = [
            quote_identifier(name) for name in df.columns if name not in fitted_cols
        ]
        transformed_df = df.select(
            *other_cols, *map(finite_or_null, fitted_cols)
        ).selectExpr(*other_cols, *(step.sql() for step in self.steps))
        return (
            transformed_df
            if undefined is None
            else transformed_df.fillna(
                undefined, list(map(quote_identifier, fitted_cols))
            )
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted statistics as a DataFrame with one row per column."""
        schema = "column_name string, median double, minimum double, logged boolean, mean double, sd double"
        return create_small_df(spark, map(astuple, self.steps), schema)
