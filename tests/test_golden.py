"""A small dirty export with hand-worked outputs for normalization and both reports."""

import os

from line_helpers import line_table
from trendrank.plans import lines as L

# Made-up export lines; line 13 is blank and lines 11-12 are one quoted field
# broken over two physical lines.
GOLDEN_INPUT = [
    "video_id,c1,c2,channel_title,c4,publish_time,c6,views,c8",
    "v1,x,plain,Alpha,x,2017-11-13T17:13:01.000Z,x,100,x",
    "v1,x,same id again,Alpha,x,2017-11-13T17:13:01.000Z,x,150,x",
    'v2,x,"comma, inside","Beta, Inc",x,2017-11-13T07:30:00.000Z,"a"|"b,c",3000000000,x',
    'v3,x,x,"The ""Q"" Show",x,2017-11-12T19:05:24.000Z,x,+70,x',
    "v4,x,x,  Alpha ,x,2017-11-12,x, 5 ,x",
    "v5,x,x,alpha,x,2017-13-45T00:00:00.000Z,x,12.5,x",
    "v6,x,x,,x,unknown,x,40,x",
    'v7,x,x,Gamma,x,"2017-11-13T10:00:00.000Z",x,900,x',
    "v8,x,x,Delta,x, 2017-11-13T10:00:00.000Z,x,-3,x",
    'v9,x,x,Eps,x,2017-11-11T00:00:00.000Z,x,20,"text that',
    'continues here"',
    "",
    "video_id,c1,c2,channel_title,c4,publish_time,c6,views,c8",
    "video_id,x,x,Zeta,x,2017-11-10T00:00:00.000Z,x,30,x",
    "v10,x,x,Eta,x,2017-11-12T01:00:00.000Z",
    "v11,x,x,UNKNOWN,x,2017-11-13T02:00:00.000Z,x,7,x",
    "v12,x,x,Theta,x,2017-11-11T03:00:00.000Z,x,9223372036854775808,x",
]

GOLDEN_NORMALIZED = [
    "video_id,c1,c2,channel_title,c4,publish_time,c6,views,c8",
    "v1,x,plain,Alpha,x,2017-11-13,x,100,x",
    "v1,x,same id again,Alpha,x,2017-11-13,x,150,x",
    'v2,x,"comma, inside","Beta, Inc",x,2017-11-13,"a"|"b,c",3000000000,x',
    'v3,x,x,"The ""Q"" Show",x,2017-11-12,x,+70,x',
    "v4,x,x,  Alpha ,x,2017-11-12,x, 5 ,x",
    "v5,x,x,alpha,x,2017-13-45,x,12.5,x",
    "v6,x,x,,x,unknown,x,40,x",
    'v7,x,x,Gamma,x,"2017-11-1,x,900,x',
    "v8,x,x,Delta,x, 2017-11-1,x,-3,x",
    'v9,x,x,Eps,x,2017-11-11,x,20,"text that',
    'continues here"',
    "",
    "video_id,c1,c2,channel_title,c4,publish_time,c6,views,c8",
    "video_id,x,x,Zeta,x,2017-11-10T00:00:00.000Z,x,30,x",
    "v10,x,x,Eta,x,2017-11-12",
    "v11,x,x,UNKNOWN,x,2017-11-13,x,7,x",
    "v12,x,x,Theta,x,2017-11-11,x,9223372036854775808,x",
]

GOLDEN_CHANNEL_REPORT = [
    '("Beta, Inc",3000000000)',
    '("Alpha",255)',
    '("The Q Show",70)',
    '("",40)',
    '("Zeta",30)',
    '("Eps",20)',
    '("UNKNOWN",7)',
    '("Eta",0)',
    '("Gamma",0)',
    '("Theta",0)',
]

GOLDEN_DATE_REPORT = ["(2017-11-13, 4)", "(2017-11-12, 3)", "(2017-11-11, 2)", "(2017-13-45, 1)"]


def test_normalized_lines(spark):
    out = L.normalize_publish_time(line_table(spark, GOLDEN_INPUT)).orderBy("line_no")
    assert [r.value for r in out.collect()] == GOLDEN_NORMALIZED


def test_channel_report(spark):
    report = L.channel_report_lines(L.top_channels(line_table(spark, GOLDEN_INPUT))).orderBy("rank")
    assert [r.value for r in report.collect()] == GOLDEN_CHANNEL_REPORT
    assert [r.rank for r in report.collect()] == list(range(1, 11))


def test_date_report(spark):
    report = L.date_report_lines(L.top_publish_dates(line_table(spark, GOLDEN_INPUT))).orderBy("rank")
    assert [r.value for r in report.collect()] == GOLDEN_DATE_REPORT


def test_rankings_without_normalization(spark):
    lines = line_table(spark, GOLDEN_INPUT)
    raw = {r.channel_title: r.total_views for r in L.top_channels_raw_export(lines, k=20).collect()}
    assert raw["Gamma"] == 900
    dates = L.publish_date_counts(lines, normalized=True).collect()
    assert [(r.publish_date, r.video_count) for r in dates] == [("2017-11-12", 1)]


def test_header_only_and_empty_inputs(spark):
    header_only = line_table(spark, [GOLDEN_INPUT[0]])
    assert L.top_channels(header_only).count() == 0
    empty = spark.createDataFrame([], "export_file string, line_no bigint, value string")
    assert L.top_channels(empty).count() == 0
    assert L.top_publish_dates(empty).count() == 0


def test_headerless_input_loses_first_line_and_its_copies(spark):
    lines = line_table(spark, ["a,b,c,Ch,x,2020-01-01,x,5", "a,b,c,Ch,x,2020-01-01,x,5", "a,b,c,Ch,x,2020-01-01,x,7"])
    got = L.channel_view_totals(lines).collect()
    assert [(r.channel_title, r.total_views, r.line_count) for r in got] == [("Ch", 7, 1)]


def test_header_from_first_file_by_name(spark):
    a = line_table(spark, ["h2", "a,b,c,X,x,d,x,1"], export_file="b.csv")
    b = line_table(spark, ["h1", "h2"], export_file="a.csv")
    got = L.channel_view_totals(a.unionByName(b)).collect()
    assert sorted((r.channel_title, r.line_count) for r in got) == [("UNKNOWN", 2), ("X", 1)]


def test_overflowing_total_fails(spark):
    import pytest

    lines = line_table(spark, ["h", "a,b,c,X,x,d,x,9223372036854775807", "a,b,c,X,x,d,x,1"])
    with pytest.raises(Exception):
        L.top_channels(lines).collect()
