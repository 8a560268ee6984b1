"""Streams that are stopped, replayed and resumed must produce the same result as a single run over all files."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from statloom.streaming.sinks import UpsertTable
from statloom.studies import churn, purchase, weather
from statloom.studies.churn.sql import CHURN_BAYES_STREAM_UPDATE
from statloom.studies.purchase.sql import SESSION_STREAM_PROFILE
from tests.support.tables import Tables, assert_same_rows, finite_or_nan


class FileStreamSource:
    """Simulate a file stream by writing a table's rows in random order as three Parquet files."""

    def __init__(self, tables, name, folder, first_rows=()):
        self.table = tables.arrow(name)
        self.tables = Tables(tables.spark, folder)
        self.path = folder / f"{name}.parquet"
        self.path.mkdir()
        remaining_rows = np.random.default_rng(0).permutation(
            np.setdiff1d(np.arange(len(self.table)), first_rows)
        )
        self.pending = np.array_split([*first_rows, *remaining_rows], 3)

    def arrive(self, n_files):
        for _ in range(n_files):
            pq.write_table(
                self.table.take(self.pending.pop(0)),
                self.path / f"part-{len(self.pending)}.parquet",
            )


def run_with_crash_recovery(source, job, monkeypatch, **options):
    """Process one file, crash after upserting the second but before its checkpoint commit, then resume."""
    original_upsert = UpsertTable.upsert

    def upsert_and_crash(table, changes, batch_no):
        original_upsert(table, changes, batch_no)
        if batch_no == 1:
            raise OSError("lost the machine")

    source.arrive(1)
    initial_df = source.tables.run(job, **options)
    source.arrive(2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", upsert_and_crash)
        source.tables.run(job, files_per_batch=1, **options)
    return initial_df, source.tables.run(job, files_per_batch=1, **options)


def test_shop_profile(tables, tmp_path, monkeypatch):
    source = FileStreamSource(tables, "shop_sessions", tmp_path)
    _, final_df = run_with_crash_recovery(
        source, purchase.session_stream_profile, monkeypatch, out_dir=tmp_path / "out"
    )
    assert_same_rows(final_df, tables.sql(SESSION_STREAM_PROFILE), ["shop_id", "day"])


def test_bayes_model_counts_each_customer_once(tables, tmp_path, monkeypatch):
    charges = finite_or_nan(tables.read("telecom_customers").monthly_charges)
    source = FileStreamSource(
        tables,
        "telecom_customers",
        tmp_path,
        first_rows=[charges.idxmin(), charges.idxmax()],
    )
    _, final_df = run_with_crash_recovery(
        source, churn.churn_bayes_stream_update, monkeypatch, out_dir=tmp_path / "out"
    )
    assert_same_rows(
        final_df, tables.sql(CHURN_BAYES_STREAM_UPDATE), ["feature", "level", "churn"]
    )


def test_keeps_latest_report_regardless_of_arrival_order(tables, tmp_path, monkeypatch):
    source = FileStreamSource(tables, "weather_days", tmp_path)
    initial_df, final_df = run_with_crash_recovery(
        source, weather.weather_stream_forecast, monkeypatch, out_dir=tmp_path / "out"
    )
    reports = tables.read("weather_days")
    quarantined_ids = [
        row.row_id
        for row in tables.spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    ]
    valid_df = reports[~reports.row_id.isin(quarantined_ids)]
    assert len(valid_df) + len(quarantined_ids) == len(reports)
    assert sorted(final_df.row_id) == sorted(
        valid_df.groupby(["station_id", "obs_date"]).row_id.max()
    )
    assert_same_rows(
        final_df[final_df.row_id.isin(initial_df.row_id)],
        initial_df[initial_df.row_id.isin(final_df.row_id)],
        "row_id",
        0,
    )


@pytest.mark.parametrize(
    ("job", "part", "key", "options"),
    [
        (weather.weather_stream_forecast, "model", "row_id", {}),
        (
            churn.churn_bayes_stream_update,
            "charge_edges",
            ["feature", "level", "churn"],
            {},
        ),
    ],
)
def test_recovers_from_partial_initial_write(
    tables, tmp_path, monkeypatch, job, part, key, options
):
    original_write = DataFrameWriter.parquet

    def fail_during_write(writer, path):
        if path != str(tmp_path / part):
            return original_write(writer, path)
        (tmp_path / part / "_temporary").mkdir(parents=True)
        raise OSError("lost the machine")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the machine"
    ):
        patch.setattr(DataFrameWriter, "parquet", fail_during_write)
        tables.run(job, out_dir=tmp_path, **options)
    assert_same_rows(
        tables.run(job, out_dir=tmp_path, **options), tables.run(job, **options), key
    )
