"""Typed records and the quarantine on hand-made lines."""

import datetime as dt

from line_helpers import line_table
from trendrank.functions.records import EXPORT_HEADER
from trendrank.plans import records as R
from trendrank.plans import videos as V


def rec(vid="AbCdEfGhIj_", day="24.03.01", title="T", channel=" Ch ", cat="10",
        pub="2024-01-01T06:10:43.000Z", tags='"a"|"b c"', views="100", likes="5", dislikes="1",
        comments="2", thumb="u", f1="False", f2="TRUE", f3="x", desc="d"):
    """One made-up export record line."""
    return ",".join([vid, day, title, channel, cat, pub, tags, views, likes, dislikes, comments, thumb, f1, f2, f3, desc])


LINES = [
    EXPORT_HEADER,                                   # header
    "\ufeff" + EXPORT_HEADER + "\r",                 # header after the byte-order mark
    "",                                              # blank
    " \t\r",                                         # blank after stripping
    rec(),                                           # valid
    rec(vid='"AbCdEfGhIj-"', views=" +007 ", tags="[none]", cat="", pub='"2024-01-01T06:10:43.000Z"'),
    rec(vid="short"),                                # video_id
    rec(day="24.30.02"),                             # trending_date: no 30 February
    rec(day="2024-01-03"),                           # trending_date shape
    rec() + ",extra",                                # field_count
    rec(title='"an, open quote'),                    # field_count: the quote swallows the rest
    rec(views="12.5", likes="9223372036854775808", pub="2024-13-45T00:00:00.000Z", tags=""),
    "continuation of a description\"",              # field_count
]


def test_reasons_and_records(spark):
    judged = R.classify_lines(line_table(spark, LINES)).orderBy("line_no").collect()
    assert [r.reason for r in judged] == [
        "header", "header", "blank", "blank", None, None, "video_id", "trending_date",
        "trending_date", "field_count", "field_count", None, "field_count",
    ]
    valid = {r.line_no: r for r in judged if r.reason is None}
    first = valid[5]
    assert first.video_id == "AbCdEfGhIj_"
    assert first.trending_day == dt.date(2024, 1, 3)
    assert first.channel_title == "Ch"
    assert first.channel_variant == " Ch "
    assert first.category_id == 10
    assert first.publish_time == dt.datetime(2024, 1, 1, 6, 10, 43)
    assert first.tags == ["a", "b c"]
    assert (first.views, first.likes, first.dislikes, first.comment_count) == (100, 5, 1, 2)
    assert (first.comments_disabled, first.ratings_disabled, first.video_error_or_removed) == (False, True, None)
    second = valid[6]
    assert second.video_id == "AbCdEfGhIj-"
    assert (second.views, second.tags, second.category_id) == (7, [], None)
    assert second.publish_time == dt.datetime(2024, 1, 1, 6, 10, 43)
    third = valid[12]
    assert (third.views, third.likes, third.publish_time, third.tags, third.views_parsed) == (0, 0, None, [], False)


def test_records_and_quarantine_cover_every_line(spark):
    lines = line_table(spark, LINES + LINES)
    assert R.parse_trending_export(lines).count() + R.export_rejected_lines(lines).count() == 2 * len(LINES)


def test_quality_summary(spark):
    rows = [("mkt1/trending_2024-01-01.csv", i + 1, t, None) for i, t in enumerate(LINES)]
    rows += [rows[4], rows[4], ("mkt2/other.csv", 1, rec(), dt.datetime(2024, 1, 9))]
    lines = spark.createDataFrame(rows, "export_file string, line_no bigint, value string, ingested_at timestamp")
    got = {r.export_file: r for r in R.export_quality_summary(lines).collect()}
    first = got["mkt1/trending_2024-01-01.csv"]
    assert (first.market, first.week_start, first.ingested_at) == ("mkt1", dt.date(2024, 1, 1), None)
    assert (first.total_lines, first.valid_rows, first.blank_lines, first.header_lines) == (15, 5, 2, 2)
    assert (first.bad_field_count, first.bad_video_id, first.bad_trending_date) == (3, 1, 2)
    assert (first.unparsed_views, first.duplicate_rows) == (1, 2)
    other = got["mkt2/other.csv"]
    assert (other.market, other.week_start, other.total_lines, other.valid_rows) == ("mkt2", None, 1, 1)


def test_video_statistics_on_repeats(spark):
    texts = [
        EXPORT_HEADER,
        rec(vid="AAAAAAAAAAA", day="24.01.01", views="10", channel="X"),
        rec(vid="AAAAAAAAAAA", day="24.01.01", views="12", channel="X"),
        rec(vid="AAAAAAAAAAA", day="24.03.01", views="30", channel="Y", pub="2023-12-31T23:59:59.000Z"),
        rec(vid="BBBBBBBBBBB", day="24.02.01", views="5", channel="X", pub="bad"),
    ]
    records = R.valid_records(line_table(spark, texts), extra=("value",))
    latest = {r.video_id: r for r in V.latest_video_stats(records).collect()}
    assert (latest["AAAAAAAAAAA"].days_trending, latest["AAAAAAAAAAA"].views, latest["AAAAAAAAAAA"].channel_title) == (2, 30, "Y")
    growth = [tuple(r) for r in V.video_view_growth(records).collect()]
    assert growth == [("AAAAAAAAAAA", dt.date(2024, 1, 1), dt.date(2024, 1, 3), 12, 30, 18)]
    lag = sorted(tuple(r) for r in V.publish_to_trend_lag(records).collect())
    assert lag == [(0, 1)]
    new = sorted(tuple(r) for r in V.new_trending_videos_per_day(records).collect())
    assert new == [(dt.date(2024, 1, 1), 1, 0), (dt.date(2024, 1, 2), 1, 0), (dt.date(2024, 1, 3), 0, 1)]
    repeated = [tuple(r) for r in V.repeated_video_days(records).collect()]
    assert repeated == [("AAAAAAAAAAA", dt.date(2024, 1, 1), 2, 2, 1)]


def test_streaks_pick_the_longest_then_earliest_run(spark):
    days = ["24.01.01", "24.02.01", "24.03.01", "24.05.01", "24.06.01", "24.07.01", "24.09.01", "24.03.01"]
    texts = [EXPORT_HEADER] + [rec(vid="AAAAAAAAAAA", day=d) for d in days] + [rec(vid="BBBBBBBBBBB", day="24.04.01")]
    records = R.valid_records(line_table(spark, texts))
    got = sorted(tuple(r) for r in V.video_trending_streaks(records).collect())
    assert got == [
        ("AAAAAAAAAAA", 3, dt.date(2024, 1, 1), dt.date(2024, 1, 3), 7),
        ("BBBBBBBBBBB", 1, dt.date(2024, 1, 4), dt.date(2024, 1, 4), 1),
    ]


def test_market_summary_counts_each_video_once_per_day(spark):
    rows = [
        ("us/trending_2024-01-01.csv", 2, rec(vid="AAAAAAAAAAA", views="10")),
        ("us/trending_2024-01-01.csv", 3, rec(vid="AAAAAAAAAAA", views="12")),
        ("us/trending_2024-01-08.csv", 2, rec(vid="BBBBBBBBBBB", views="5")),
        ("de/trending_2024-01-01.csv", 2, rec(vid="AAAAAAAAAAA", views="7")),
    ]
    lines = spark.createDataFrame(rows, "export_file string, line_no bigint, value string")
    got = sorted(tuple(r) for r in V.market_daily_summary(R.parse_trending_export(lines)).collect())
    day = dt.date(2024, 1, 3)
    assert got == [("de", day, 1, 1, 7), ("us", day, 3, 2, 17)]


def test_title_changes_use_each_days_winner(spark):
    texts = [
        EXPORT_HEADER,
        rec(vid="AAAAAAAAAAA", day="24.01.01", title="Old"),
        rec(vid="AAAAAAAAAAA", day="24.02.01", title="Stale"),
        rec(vid="AAAAAAAAAAA", day="24.02.01", title="New"),
        rec(vid="BBBBBBBBBBB", day="24.01.01", title="Same"),
        rec(vid="BBBBBBBBBBB", day="24.02.01", title="Same"),
    ]
    got = [tuple(r) for r in V.video_title_changes(R.parse_trending_export(line_table(spark, texts))).collect()]
    assert got == [("AAAAAAAAAAA", 2, dt.date(2024, 1, 1), dt.date(2024, 1, 2), "Old", "New")]


def test_late_export_files(spark):
    rows = [
        ("m/trending_2024-01-01.csv", 1, "x", dt.datetime(2024, 1, 20)),   # after the next week's file
        ("m/trending_2024-01-08.csv", 1, "x", dt.datetime(2024, 1, 15)),
        ("m/trending_2024-01-15.csv", 1, "x", None),
        ("n/trending_2024-01-01.csv", 1, "x", dt.datetime(2024, 1, 8)),
        ("n/notes.csv", 1, "x", dt.datetime(2024, 1, 1)),
    ]
    lines = spark.createDataFrame(rows, "export_file string, line_no bigint, value string, ingested_at timestamp")
    got = {r.export_file: (r.next_delivery, r.late) for r in R.late_export_files(lines).collect()}
    assert got == {
        "m/trending_2024-01-01.csv": (dt.datetime(2024, 1, 15), True),
        "m/trending_2024-01-08.csv": (None, None),
        "m/trending_2024-01-15.csv": (None, None),
        "n/trending_2024-01-01.csv": (None, None),
        "n/notes.csv": (None, None),
    }


def test_written_records_feed_the_statistics(spark, tmp_path, data_dir):
    from line_helpers import as_bag
    from trendrank.functions.records import RECORD_SCHEMA

    source = f"{data_dir}/odd/export_lines.parquet"
    records_path, quarantine_path = str(tmp_path / "records"), str(tmp_path / "quarantine")
    R.run_parse_trending_export(spark, source, records_path, quarantine_path)
    stored = spark.read.parquet(records_path)
    assert [(f.name, f.dataType) for f in stored.schema.fields] == [(f.name, f.dataType) for f in RECORD_SCHEMA.fields]
    lines = spark.read.parquet(source).select("export_file", "line_no", "value")
    assert as_bag(V.latest_video_stats(stored).collect()) == as_bag(V.latest_video_stats(R.parse_trending_export(lines)).collect())
    assert spark.read.parquet(quarantine_path).count() == R.export_rejected_lines(lines).count()


def test_date_rules_match_python_calendar(spark):
    import random

    from pyspark.sql import functions as F

    from trendrank.functions.records import publish_instant, trending_day

    rng = random.Random(9)
    days = [f"{rng.randint(0, 99):02d}.{rng.randint(0, 35):02d}.{rng.randint(0, 14):02d}" for _ in range(400)]
    days += ["24.29.02", "23.29.02", "00.29.02", "24.1.01", "24.01.1", " 24.01.01", "24-01-01"]

    def day_model(text):
        try:
            yy, dd, mm = text.split(".")
            if not (len(yy) == len(dd) == len(mm) == 2 and (yy + dd + mm).isdigit()):
                return None
            return dt.date(2000 + int(yy), int(mm), int(dd))
        except ValueError:
            return None

    df = spark.createDataFrame([(d,) for d in days], "t string")
    assert [r[0] for r in df.select(trending_day(F.col("t"))).collect()] == [day_model(d) for d in days]

    stamps = [f"2024-{rng.randint(0, 13):02d}-{rng.randint(0, 32):02d}T{rng.randint(0, 25):02d}:{rng.randint(0, 61):02d}:"
              f"{rng.randint(0, 61):02d}.{rng.randint(0, 999):03d}Z" for _ in range(400)]
    stamps += ["2024-02-29T23:59:59.999Z", "2023-02-29T00:00:00.000Z", "2024-01-01T00:00:00Z", "2024-01-01 00:00:00.000Z"]

    def stamp_model(text):
        try:
            parsed = dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%fZ")
        except ValueError:
            return None
        return parsed if len(text) == 24 else None

    df = spark.createDataFrame([(s,) for s in stamps], "t string")
    got = [r[0] for r in df.select(F.unix_micros(publish_instant(F.col("t")))).collect()]
    epoch = dt.datetime(1970, 1, 1)
    expected = [None if m is None else (m - epoch) // dt.timedelta(microseconds=1) for m in map(stamp_model, stamps)]
    assert got == expected
