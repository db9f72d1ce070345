"""The path jobs on CSV text files; all lines are made up for the tests."""

from trendrank.plans import lines

from line_helpers import line_table

MOST = 2**63 - 1


def _line(channel, views, published, video="v"):
    return f"{video},24.01.01,t,{channel},1,{published},tags,{views},0,0,0"


def test_undated_lines_take_no_part_in_reports_by_date(spark):
    table = line_table(spark, ["video_id,h", _line("A", MOST, "unknown"), _line("A", MOST, "unknown"), _line("A", 3, "2024-01-02")])
    assert [tuple(r) for r in lines.top_channels_per_publish_date(table).collect()] == [("2024-01-02", 1, "A", 3)]
    assert [tuple(r) for r in lines.distinct_videos_per_publish_date(table).collect()] == [("2024-01-02", 1, 1)]
