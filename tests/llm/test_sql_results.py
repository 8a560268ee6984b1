from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from statloom.llm import queries, sql
from tests.llm.corpus import row_multiset
from tests.llm.test_decontamination import EDGE_CASE_ITEMS
from tests.llm.test_line_dedup import MULTILINE_ROWS


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION),
        (queries.repeated_lines, sql.REPEATED_LINES),
    ],
    ids=["contamination", "lines"],
)
def test_query_matches_reference_sql(
    spark, small_dir, corpus, tmp_path, query, statement
):
    benchmark_items = [
        *zip(*pq.read_table(f"{small_dir}/benchmark.parquet").to_pydict().values()),
        *EDGE_CASE_ITEMS,
    ]
    with duckdb.connect() as connection:
        for table_name, id_col, rows in (
            ("documents", "doc_id", corpus + MULTILINE_ROWS),
            ("benchmark", "item_id", benchmark_items),
        ):
            pq.write_table(
                pa.table(list(zip(*rows)), [id_col, "text"]),
                tmp_path / f"{table_name}.parquet",
            )
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{tmp_path}/{table_name}.parquet'"
            )
        expected = connection.sql(statement)
        result_df = query(spark, str(tmp_path))
        assert result_df.columns == expected.columns
        assert row_multiset(result_df, "*") == Counter(expected.fetchall())
