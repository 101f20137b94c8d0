"""Tables that streams write batch by batch."""

from __future__ import annotations

from revsense.streaming.sinks import read_batches, table_parts, write_batch_once

SCHEMA = "id bigint, batch bigint"


def _batch(spark, n):
    return spark.range(n % 3).selectExpr("id", f"{n}L as batch").coalesce(1)


def test_many_batches_stay_few_folders(spark, tmp_path):
    table = str(tmp_path / "table")
    assert read_batches(spark, table, SCHEMA).count() == 0
    for n in range(30):
        write_batch_once(_batch(spark, n), table, n, merged=3)
        assert len(table_parts(spark, table)) <= 2 * 3 + n // 27
    want = sorted((i, n) for n in range(30) for i in range(n % 3))
    assert sorted(map(tuple, read_batches(spark, table, SCHEMA).collect())) == want


def test_replayed_and_unfinished_batches_add_nothing(spark, tmp_path):
    table = str(tmp_path / "table")
    first = write_batch_once(_batch(spark, 2), table, 99)
    # A writer that was lost after its rows and before its log entry: rows and an empty log folder.
    _batch(spark, 5).write.parquet(f"{table}/batches/000000000100-lost")
    (tmp_path / "table" / "_log" / "00000000" / "01").mkdir()
    assert write_batch_once(_batch(spark, 5), table, 99) == first
    assert sorted(map(tuple, read_batches(spark, table, SCHEMA).collect())) == [(0, 2), (1, 2)]
    write_batch_once(_batch(spark, 1), table, 100)
    assert read_batches(spark, table, SCHEMA).count() == 3
