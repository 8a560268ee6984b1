"""Build a copy of the tables with the edge cases they are allowed to contain.

All values here, including the malformed strings, are synthetic test data.
"""

import math

import numpy as np
import pyarrow as pa

from tests.support.tables import Tables, replace_column

EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, -0.0]
EDGE_CASE_LEVELS = [None, "", " ", "a|b", "it's", "ＹＥＳ", "é", "é", "\U0001f600"]
EDGE_CASE_TIMES = [
    "",
    "NA",
    "Inf",
    "15d",
    "1.204,5",
    "１２",
    " 2.41 ",
    "2,41E+00",
    "\t3",
    "3\n",
    "1e999",
    "+,5",
    "7,",
    "0x1A",
    "-",
]
EDGE_CASE_DATES = [
    None,
    "",
    "2021-02-30",
    "2020-1-05",
    " 2020-01-05",
    "2020-01-05\n",
    "20200105",
    "0000-01-01",
]


def copy_with_edge_cases(source, target):
    rng = np.random.default_rng(7)

    def inject_values(table, columns, values):
        for name in columns:
            column = table[name].to_pylist()
            for index, value in zip(
                rng.choice(len(column), len(values), replace=False), values
            ):
                column[index] = value
            table = replace_column(table, name, column)
        return table

    def duplicate_rows(table, indices, key=None):
        duplicates = table.take(indices)
        if key:
            duplicates = replace_column(
                duplicates, key, [10**9 + i for i in range(len(indices))]
            )
        return pa.concat_tables([table, duplicates])

    def mutate_sessions(table):
        table = inject_values(
            table,
            ["page_values", "exit_rates", "product_related_duration"],
            EDGE_CASE_NUMBERS,
        )
        table = inject_values(table, ["visit_month", "visitor_type"], EDGE_CASE_LEVELS)
        table = inject_values(
            table,
            ["started_at", "product_related", "traffic_type", "weekend"],
            [None] * 3,
        )
        non_finite_indices = np.flatnonzero(
            ~np.isfinite(table["page_values"].to_numpy())
        )
        return duplicate_rows(table, [*[5] * 120, *non_finite_indices], "session_id")

    def mutate_customers(table):
        table = table.take(
            np.unique(table["customer_id"].to_numpy(), return_index=True)[1]
        )
        table = inject_values(
            table, ["monthly_charges", "total_charges"], EDGE_CASE_NUMBERS
        )
        table = inject_values(
            table,
            ["partner", "contract_type", "streaming_tv", "churn"],
            EDGE_CASE_LEVELS,
        )
        return duplicate_rows(
            inject_values(table, ["tenure", "senior_citizen"], [None, -1, 73, 9]),
            [*[3] * 200, *range(40)],
        )

    def mutate_trips(table):
        table = inject_values(table, ["time_pt", "time_ratio"], EDGE_CASE_TIMES)
        return inject_values(table, ["travel_mode"], [None, None, 9, -1, 2])

    def mutate_weather(table):
        table = inject_values(
            inject_values(table, ["tmax", "rain_sum"], EDGE_CASE_NUMBERS),
            ["obs_date"],
            EDGE_CASE_DATES,
        )
        return inject_values(
            duplicate_rows(table, [*[9] * 50, *range(30)], "row_id"),
            ["tmax"],
            [1.5] * 20,
        )

    def make_country_mutator(*columns):
        return lambda table: duplicate_rows(
            inject_values(table, columns, EDGE_CASE_NUMBERS),
            [0, 0, 1, 2, 3, 4, 5],
            "row_id",
        )

    def mutate_csv_lines(table):
        record = max(
            (text for text in table["line_text"].to_pylist() if text[:1].isdigit()),
            key=lambda t: t.count(","),
        )
        malformed = [
            "",
            record + ",",
            'x"' + record,
            '"' + record,
            '"1"x' + record[1:],
            '"' + 'a""' * 9_000 + '"',
        ]
        malformed_rows = replace_column(
            table.slice(0, len(malformed)), "line_text", malformed
        )
        malformed_rows = replace_column(
            malformed_rows, "line_no", [10_000 + i for i in range(len(malformed))]
        )
        headerless = replace_column(
            table.filter(np.array(table["line_no"]) == 2).slice(0, 1), "file_id", 10**9
        )
        return duplicate_rows(
            pa.concat_tables([table, malformed_rows, headerless]), [0, 1, 1]
        )

    Tables(None, source).changed(
        target,
        shop_sessions=mutate_sessions,
        telecom_customers=mutate_customers,
        commute_trips=mutate_trips,
        weather_days=mutate_weather,
        growth_indicators=make_country_mutator("gdp_growth", "net_trade"),
        health_indicators=make_country_mutator("gni_pc", "immun_dpt"),
        health_unseen=lambda table: inject_values(
            table, ["net_migration"], [*EDGE_CASE_NUMBERS, -1e12]
        ),
        life_expectancy=make_country_mutator("life_exp"),
        health_csv_lines=mutate_csv_lines,
    )
    return target
