"""The snapshot table: in-place merge, untouched partitions, idempotent reruns."""

import datetime as dt
import os

import pytest
from line_helpers import as_bag
from trendrank.plans import snapshots as S

SNAP = "video_id string, trending_day date, channel_title string, views bigint, likes bigint, dislikes bigint, comment_count bigint, loaded_at timestamp"
REC = "video_id string, trending_day date, channel_title string, views bigint, likes bigint, dislikes bigint, comment_count bigint, export_file string, line_no bigint"

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
T1, T2 = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)


def _snapshots(spark):
    # Made-up snapshot loads and export records for a handful of keys.
    return spark.createDataFrame([
        ("v1", D1, "A", 10, 1, 0, 1, T1),
        ("v1", D1, "A", 11, 1, 0, 1, T2),   # the later load of the same key wins
        ("v2", D1, "B", 20, None, None, None, T1),
        ("v3", D3, "C", 30, 3, 0, 3, T1),   # a partition no export touches
    ], SNAP)


def _records(spark):
    return spark.createDataFrame([
        ("v1", D1, "A", 15, 2, 0, 2, "m/trending_2024-01-01.csv", 5),
        ("v1", D1, "A", 14, 2, 0, 2, "m/trending_2024-01-01.csv", 9),   # greater line wins
        ("v1", D1, "A", 99, 2, 0, 2, "m/trending_2023-12-25.csv", 50),  # older file loses
        ("v4", D2, "D", 40, 4, 0, 4, "m/trending_2024-01-01.csv", 7),   # new key
    ], REC)


EXPECTED = [
    ("v1", D1, "A", 14, 2, 0, 2, "export"),
    ("v2", D1, "B", 20, None, None, None, "snapshot"),
    ("v3", D3, "C", 30, 3, 0, 3, "snapshot"),
    ("v4", D2, "D", 40, 4, 0, 4, "export"),
]


def test_upsert_rows(spark):
    got = S.upsert_video_snapshots(_records(spark), _snapshots(spark)).collect()
    assert as_bag(got) == as_bag(EXPECTED)


def test_regressions(spark):
    records = spark.createDataFrame([("v1", D1, "A", 5, 0, 0, 0, "f", 1), ("v3", D3, "C", 31, 0, 0, 0, "f", 2)], REC)
    got = [tuple(r) for r in S.snapshot_count_regressions(records, _snapshots(spark)).collect()]
    assert got == [("v1", D1, 11, 5, 6)]


def _files(table):
    found = [os.path.join(folder, f) for folder, _, files in os.walk(table) for f in files if f.endswith(".parquet")]
    return {f: os.stat(f).st_mtime_ns for f in found}


def test_merge_leaves_other_days_alone(spark, tmp_path):
    table = str(tmp_path / "snapshots")
    S.create_snapshot_table(_snapshots(spark), table)
    before = _files(table)
    S.merge_into_snapshot_table(spark, _records(spark), table)
    read = S.read_snapshot_table(spark, table).select(*S.RESULT_COLUMNS)
    assert as_bag(read.collect()) == as_bag(EXPECTED)
    after = _files(table)
    assert before.items() <= after.items()
    assert not [f for f in after.keys() - before.keys() if f"trending_day={D3.isoformat()}" in f]
    S.merge_into_snapshot_table(spark, _records(spark), table)
    assert as_bag(S.read_snapshot_table(spark, table).select(*S.RESULT_COLUMNS).collect()) == as_bag(EXPECTED)


def test_merge_that_stops_early_loses_nothing(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "snapshots")
    S.create_snapshot_table(_snapshots(spark), table)
    before = as_bag(S.read_snapshot_table(spark, table).collect())

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(S, "_list_days", stop)
        with pytest.raises(InterruptedError):
            S.merge_into_snapshot_table(spark, _records(spark), table)
    assert as_bag(S.read_snapshot_table(spark, table).collect()) == before
    S.merge_into_snapshot_table(spark, _records(spark), table)
    assert as_bag(S.read_snapshot_table(spark, table).select(*S.RESULT_COLUMNS).collect()) == as_bag(EXPECTED)


def test_table_is_created_once(spark, tmp_path):
    table = str(tmp_path / "snapshots")
    S.create_snapshot_table(_snapshots(spark), table)
    with pytest.raises(FileExistsError):
        S.create_snapshot_table(_snapshots(spark), table)


def test_merge_order_does_not_matter(spark, tmp_path):
    table = str(tmp_path / "snapshots")
    S.create_snapshot_table(_snapshots(spark), table)
    records = _records(spark)
    for row in reversed(records.collect()):
        S.merge_into_snapshot_table(spark, spark.createDataFrame([row], REC), table)
    assert as_bag(S.read_snapshot_table(spark, table).select(*S.RESULT_COLUMNS).collect()) == as_bag(EXPECTED)


def test_first_merge_creates_the_table(spark, tmp_path):
    table = str(tmp_path / "new")
    S.merge_into_snapshot_table(spark, _records(spark), table)
    got = S.read_snapshot_table(spark, table).select(*S.RESULT_COLUMNS).collect()
    assert as_bag(got) == as_bag([e for e in EXPECTED if e[-1] == "export"])
