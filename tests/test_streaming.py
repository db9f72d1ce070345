"""Streams: final results equal the batch jobs, across stops, restarts and replayed batches."""

import os

import pytest
from pyspark.sql import functions as F

from line_helpers import as_bag
from trendrank.functions.records import EXPORT_HEADER, RECORD_COLUMNS
from trendrank.plans import lines as L
from trendrank.plans import records as R
from trendrank.plans import snapshots as S
from trendrank.sources.tables import as_line_table, read_table
from trendrank.streaming import streams
from trendrank.streaming.windowed import start_windowed_trending_views, windowed_output, windowed_views_stream


@pytest.fixture(scope="module")
def source(spark, data_dir):
    table = read_table(spark, f"{data_dir}/odd", "export_lines").select("export_file", "line_no", "value", "ingested_at")
    files = sorted(r[0] for r in table.select("export_file").distinct().collect())
    return table, files


def _land(table, files, folder, name):
    table.where(F.col("export_file").isin(files)).write.parquet(os.path.join(folder, name))


def _drop_last_commit(checkpoint):
    """Forget the last committed batch, as if the query died after writing its output."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def _run_in_two_parts(spark, source, tmp_path, start):
    table, files = source
    landing = str(tmp_path / "landing")
    half = len(files) // 2
    _land(table, files[:half], landing, "part-a")
    start(streams.line_stream(spark, landing, max_files_per_trigger=6)).awaitTermination()
    _land(table, files[half:], landing, "part-b")
    start(streams.line_stream(spark, landing, max_files_per_trigger=6)).awaitTermination()
    _drop_last_commit(str(tmp_path / "checkpoint"))
    start(streams.line_stream(spark, landing, max_files_per_trigger=6)).awaitTermination()
    return as_line_table(table)


def test_normalize_stream(spark, source, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    lines = _run_in_two_parts(spark, source, tmp_path, lambda s: streams.start_normalize_publish_time(s, out, ckpt))
    got = streams.normalized_stream_rows(spark, out).collect()
    assert as_bag(got) == as_bag(L.normalize_publish_time(lines).collect())
    texts = spark.read.option("lineSep", "\n").text(os.path.join(out, "text")).collect()
    assert sorted(r.value for r in texts) == sorted(r.value for r in got)


def test_parse_stream(spark, source, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    lines = _run_in_two_parts(
        spark, source, tmp_path,
        lambda s: streams.start_parse_trending_export(s, f"{out}/records", f"{out}/quarantine", ckpt))
    records = streams.read_batches(spark, f"{out}/records").select(*RECORD_COLUMNS)
    assert as_bag(records.collect()) == as_bag(R.parse_trending_export(lines).collect())
    rejected = streams.read_batches(spark, f"{out}/quarantine")
    assert as_bag(rejected.collect()) == as_bag(R.export_rejected_lines(lines).collect())


def test_streams_keep_no_batch_in_memory(spark, source, tmp_path, monkeypatch):
    """The parsed rows of a large file are many times as large as the file."""
    _land(*source, str(tmp_path / "landing"), "all")
    kept = []
    for name in ("persist", "cache"):
        monkeypatch.setattr(type(source[0]), name, lambda self, *_: kept.append(self) or self)
    lines = streams.line_stream(spark, str(tmp_path / "landing"))
    streams.start_parse_trending_export(lines, str(tmp_path / "records"), str(tmp_path / "quarantine"), str(tmp_path / "parse-checkpoint")).awaitTermination()
    streams.start_normalize_publish_time(lines, str(tmp_path / "normalized"), str(tmp_path / "checkpoint")).awaitTermination()
    assert not kept


def test_running_totals_streams(spark, source, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    lines = _run_in_two_parts(spark, source, tmp_path, lambda s: streams.start_channel_view_totals(s, out, ckpt))
    got = streams.latest_per_key(spark, out, "channel_title").select("channel_title", "total_views", "line_count")
    expected = L.channel_view_totals(lines, header=EXPORT_HEADER)
    assert as_bag(got.collect()) == as_bag(expected.collect())


def test_reading_totals_takes_the_last_table_and_later_changes(spark, source, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    lines = _run_in_two_parts(spark, source, tmp_path, lambda s: streams.start_channel_view_totals(s, out, ckpt, fold_every=1))
    got = streams.latest_per_key(spark, out, "channel_title")
    assert as_bag(got.select("channel_title", "total_views", "line_count").collect()) == as_bag(L.channel_view_totals(lines, header=EXPORT_HEADER).collect())
    assert len(os.listdir(os.path.join(out, "changes"))) >= 2
    assert len({os.path.dirname(path) for path in got.inputFiles()}) == 1
    # A table that isn't complete is passed over.
    last = max(os.listdir(os.path.join(out, "totals")))
    os.remove(os.path.join(out, "totals", last, "_SUCCESS"))
    again = streams.latest_per_key(spark, out, "channel_title")
    assert as_bag(again.collect()) == as_bag(got.collect())
    assert {os.path.basename(os.path.dirname(os.path.dirname(path))) for path in again.inputFiles()} == {"totals", "changes"}


def test_date_count_stream(spark, source, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    lines = _run_in_two_parts(spark, source, tmp_path, lambda s: streams.start_publish_date_counts(s, out, ckpt))
    got = streams.latest_per_key(spark, out, "publish_date").select("publish_date", "video_count")
    assert as_bag(got.collect()) == as_bag(L.publish_date_counts(lines, header=EXPORT_HEADER).collect())


def test_top_channel_stream(spark, source, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    lines = _run_in_two_parts(spark, source, tmp_path, lambda s: streams.start_top_channels(s, out, ckpt))
    got = spark.read.parquet(f"{out}/report").orderBy("rank").collect()
    expected = L.top_channels(lines, header=EXPORT_HEADER).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in expected]
    parts = [p for p in os.listdir(f"{out}/lines") if p.startswith("part-")]
    with open(os.path.join(out, "lines", parts[0]), encoding="utf-8") as fh:
        written = fh.read().split("\n")[:-1]
    assert written == [f'("{r.channel_title}",{r.total_views})' for r in expected]


def test_snapshot_stream(spark, source, tmp_path, data_dir):
    table_path, ckpt = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    snapshots = read_table(spark, f"{data_dir}/odd", "video_snapshots")
    S.create_snapshot_table(snapshots, table_path)
    lines = _run_in_two_parts(spark, source, tmp_path, lambda s: streams.start_upsert_video_snapshots(s, table_path, ckpt))
    got = S.read_snapshot_table(spark, table_path).select(*S.RESULT_COLUMNS)
    expected = S.upsert_video_snapshots(R.parse_trending_export(lines), snapshots)
    assert as_bag(got.collect()) == as_bag(expected.collect())


def test_windowed_stream_finalizes_and_drops_late_rows(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    header = EXPORT_HEADER

    def record(vid, day, channel, views):
        # Made-up trending records; day is yy.dd.mm.
        return f"{vid},{day},t,{channel},1,2024-01-01T00:00:00.000Z,[none],{views},1,1,1,u,False,False,False,d"

    deliveries = [
        [header, record("AAAAAAAAAAA", "24.01.01", "Ch", 10), record("BBBBBBBBBBB", "24.02.01", "Ch", 5)],
        [header, record("AAAAAAAAAAA", "24.10.01", "Ch", 7)],
        # Arrives after the watermark passed 2024-01-02: dropped.
        [header, record("CCCCCCCCCCC", "24.02.01", "Ch", 100)],
        [header, record("AAAAAAAAAAA", "24.20.01", "Ch", 1)],
    ]
    query = None
    for i, texts in enumerate(deliveries):
        rows = [(f"m/trending_{i}.csv", n + 1, t) for n, t in enumerate(texts)]
        spark.createDataFrame(rows, "export_file string, line_no bigint, value string").coalesce(1).write.parquet(
            os.path.join(landing, f"delivery={i}"))
        query = start_windowed_trending_views(streams.line_stream(spark, landing, max_files_per_trigger=1), out, ckpt)
        query.awaitTermination()
    got = sorted((r.window_start.date().isoformat(), r.total_views) for r in windowed_output(spark, out).collect())
    assert got == [("2024-01-01", 10), ("2024-01-02", 5), ("2024-01-10", 7)]


def test_window_state_has_one_partition_a_core(spark, source, tmp_path):
    """Each batch opens all of them, so many would take most of its time."""
    _land(*source, str(tmp_path / "landing"), "all")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        query = start_windowed_trending_views(streams.line_stream(spark, str(tmp_path / "landing")), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == spark.sparkContext.defaultParallelism


def test_windows_are_the_same_in_every_time_zone(spark):
    # A made-up trending record.
    line = "AAAAAAAAAAA,24.05.01,t,Ch,1,2024-01-01T00:00:00.000Z,[none],10,1,1,1,u,False,False,False,d"
    lines = spark.createDataFrame([("m/trending.csv", 1, line)], "export_file string, line_no bigint, value string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            start = windowed_views_stream(lines).select(F.unix_seconds("window_start")).first()[0]
            assert start == 1704412800  # 2024-01-05 00:00 UTC
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
