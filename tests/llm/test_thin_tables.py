"""Tests that every job completes with the expected row count on empty and ID-only tables."""

from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from statloom.cli import discover_jobs
from statloom.llm import queries
from statloom.llm.tables import REQUIRED_COLUMNS
from statloom.plans.frames import run_concurrently


@pytest.mark.parametrize("ids", [[], [None, 1, 1, 20]], ids=["no rows", "only ids"])
def test_jobs_handle_empty_and_id_only_tables(spark, small_dir, tmp_path, ids):
    for table_name, (id_col, *_) in REQUIRED_COLUMNS.items():
        schema = pq.read_schema(f"{small_dir}/{table_name}.parquet")
        pq.write_table(
            pa.Table.from_pylist([{id_col: value} for value in ids], schema),
            tmp_path / f"{table_name}.parquet",
        )

    def count_output_rows(job):
        return len(job(spark, str(tmp_path)).collect())

    jobs = discover_jobs([queries]) | {"pipeline": corpus_pipeline.run}
    row_counts = dict(
        zip(
            jobs,
            run_concurrently(
                spark, *(partial(count_output_rows, job) for job in jobs.values())
            ),
        )
    )
    assert row_counts == dict.fromkeys(jobs, len(ids)) | {
        "nearest_vectors": 0,
        "pipeline": bool(ids),
    }
