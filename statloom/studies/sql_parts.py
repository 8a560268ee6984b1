"""Shared fragments for the ``sql`` modules, whose DuckDB queries independently verify job results."""

from __future__ import annotations

from collections.abc import Sequence


def finite_or_null(column: str) -> str:
    """Build an expression that casts the column to double and replaces non-finite values with null."""
    return f"CASE WHEN isfinite({column}::DOUBLE) THEN {column}::DOUBLE END"


def unpivot_numeric(table: str, columns: Sequence[str], *id_columns: str) -> str:
    """Build a subquery that unpivots numeric ``columns`` into (id columns, name, value) rows."""
    return _unpivot(
        table, columns, id_columns, [finite_or_null(column) for column in columns]
    )


def levels(table: str, columns: Sequence[str], *id_columns: str) -> str:
    """Like :func:`unpivot_numeric`, but cast the values to strings."""
    return _unpivot(
        table, columns, id_columns, [f"{column}::VARCHAR" for column in columns]
    )


def _unpivot(
    table: str, columns: Sequence[str], id_columns: Sequence[str], values: Sequence[str]
) -> str:
    select_exprs = [
        *id_columns,
        f"unnest({list(columns)}) AS name",
        f"unnest([{', '.join(values)}]) AS value",
    ]
    return f"(SELECT {', '.join(select_exprs)} FROM {table})"


def pairwise_correlations(table: str, columns: Sequence[str]) -> str:
    """Build a subquery that returns (a, b, n_rows, correlation) for every ordered pair of columns."""
    values = f"[{', '.join(map(finite_or_null, columns))}]"
    return f"""(
        SELECT a, b, count(x + y) AS n_rows,
            CASE WHEN min(x + 0 * y) < max(x + 0 * y) AND min(y + 0 * x) < max(y + 0 * x)
                THEN corr(x, y) END AS correlation
        FROM (
            SELECT a, x, unnest({list(columns)}) AS b, unnest(row_values) AS y
            FROM (SELECT unnest({list(columns)}) AS a, unnest({values}) AS x, {values} AS row_values FROM {table})
        )
        GROUP BY a, b
    )"""


def rank_auc(is_positive: str) -> str:
    """Build an aggregate expression for ROC AUC using the rank-sum formula."""
    n_positive = f"count(*) FILTER ({is_positive})"
    n_negative = f"count(*) FILTER (NOT ({is_positive}))"
    return f"(sum(midrank) FILTER ({is_positive}) - {n_positive} * ({n_positive} + 1) / 2) / nullif({n_positive} * {n_negative}, 0)"


def midrank(score: str, group: str) -> str:
    """Build a window expression that ranks rows by ascending score within each group, averaging tied ranks."""
    tie_count = f"count(*) OVER (PARTITION BY {group}, {score})"
    return f"rank() OVER (PARTITION BY {group} ORDER BY {score}) + ({tie_count} - 1) / 2 AS midrank"


def parse_decimal(text: str) -> str:
    """Build an expression that trims spaces and parses a finite decimal number, or returns null if invalid."""
    trimmed = f"trim({text}, ' ')"
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN {finite_or_null(f'TRY_CAST({trimmed} AS DOUBLE)')} END"
