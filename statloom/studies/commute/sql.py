"""DuckDB queries for the commute results that can be expressed in SQL."""

from statloom.studies.commute.data import TIME_COLUMNS
from statloom.studies.sql_parts import parse_decimal

_PARSED_TIMES = ", ".join(
    parse_decimal(f"replace({name}, ',', '.')") + f" AS {name}" for name in TIME_COLUMNS
)

COMMUTE_CLEAN = f"""
SELECT * REPLACE (
    CASE WHEN travel_mode IN (0, 1) THEN travel_mode END AS travel_mode, {_PARSED_TIMES}, coalesce(walk_500, 0) AS walk_500
)
FROM commute_trips
"""
