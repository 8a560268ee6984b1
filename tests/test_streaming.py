from statloom.sources.output import OutputWriter
from statloom.streaming import sinks
from tests.support.tables import to_spark


def test_upserts_are_idempotent_across_replays_and_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "BATCHES_PER_SNAPSHOT", 2)
    changes = [
        {"key": [1, 2], "revision": [5, 5]},
        {"key": [2, 3], "revision": [9, 1]},
        {"key": [1], "revision": [4]},
    ]
    batches = [to_spark(spark, columns, 1) for columns in changes]
    writer = OutputWriter(spark, "test", tmp_path)
    schema = batches[0].schema
    by_arrival = sinks.UpsertTable(writer, "by_arrival", schema, ["key"])
    by_revision = sinks.UpsertTable(
        writer, "by_revision", schema, ["key"], version="revision"
    )
    assert by_arrival.read().isEmpty()
    for batch_id in (0, 1, 1, 2, 2):
        by_arrival.upsert(batches[batch_id], batch_id)
        by_revision.upsert(batches[batch_id], batch_id)
    assert writer.has("by_arrival/snapshot-1")
    assert sorted(by_arrival.read().collect()) == [(1, 4), (2, 9), (3, 1)]
    assert sorted(by_revision.read().collect()) == [(1, 5), (2, 9), (3, 1)]


def test_reads_latest_snapshot_when_earlier_snapshots_are_missing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "BATCHES_PER_SNAPSHOT", 2)
    writer = OutputWriter(spark, "test", tmp_path)
    df = to_spark(spark, {"key": [1, 2], sinks.BATCH_COLUMN: [0, 5]}, 1)
    writer.write("table/snapshot-3", df)
    table = sinks.UpsertTable(writer, "table", df.select("key").schema, ["key"])
    table.upsert(to_spark(spark, {"key": [3]}, 1), 6)
    assert sorted(table.read().collect()) == [(1,), (2,), (3,)]
