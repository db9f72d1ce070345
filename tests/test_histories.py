"""Gapless histories, merged channels, the weekly chart, keywords and clean exports.  All rows are made up for the tests."""

import csv
import datetime as dt
import io
from random import Random

from trendrank.operators.components import smallest_reachable
from trendrank.plans import history
from trendrank.plans.clean_exports import FIELD_NAMES, run_clean_export_files
from trendrank.plans.keywords import channel_keywords

MONDAY = dt.date(2024, 1, 1)
DAYS = "video_id string, trending_day date, channel_title string, views bigint, source string"


def day(n):
    return MONDAY + dt.timedelta(n)


def test_smallest_reachable_equals_a_search(spark):
    make = Random(5)
    links = [(make.randint(0, 400), make.randint(0, 400)) for _ in range(230)] + [(1000 + i, 1001 + i) for i in range(60)]
    roots = {n: n for link in links for n in link}
    for _ in roots:
        for a, b in links:
            roots[a] = roots[b] = min(roots[a], roots[b])
    expected = {n: r for n, r in roots.items() if any(n in link and link[0] != link[1] for link in links)}
    found = smallest_reachable(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.root for r in found} | {r: r for r in expected.values()} == expected
    assert smallest_reachable(spark.createDataFrame([], "a string, b string")).count() == 0


def test_lost_days_lie_on_a_line_rounded_down(spark):
    large = 2**62
    rows = [("v", day(0), "c", 10, "export"), ("v", day(1), "c", None, None), ("v", day(3), "c", 3, "snapshot"), ("w", day(0), "c", 1, "export"),
            ("w", day(30), "c", large, "export"), ("none", day(0), "c", None, None), ("end", day(0), "c", 5, "export"), ("end", day(9), "c", None, None)]
    found = history.complete_view_history(spark.createDataFrame(rows, DAYS)).collect()
    by_video = {v: sorted(tuple(r)[1:] for r in found if r.video_id == v) for v in {r.video_id for r in found}}
    assert by_video["v"] == [(day(0), 10, "export"), (day(1), 7, "estimate"), (day(2), 5, "estimate"), (day(3), 3, "snapshot")]
    assert [r[1] for r in by_video["w"]] == [1 + (large - 1) * i // 30 for i in range(31)]
    assert by_video["end"] == [(day(0), 5, "export")] and "none" not in by_video


def test_unreadable_counts_of_an_export_give_way_to_the_snapshot(spark):
    counts = "channel_title string, views bigint, likes bigint, dislikes bigint, comment_count bigint"
    records = spark.createDataFrame([("v", day(0), "f", 2, "new", 0, 0, 0, 0), ("v", day(0), "f", 1, "old", 9, 0, 0, 0)],
                                    f"video_id string, trending_day date, export_file string, line_no bigint, {counts}")
    snapshots = spark.createDataFrame([("v", day(0), "s", 4, 0, 0, 0, None), ("w", day(0), None, 0, 0, 0, 0, None)],
                                      f"video_id string, trending_day date, {counts}, loaded_at timestamp")
    assert sorted(map(tuple, history.video_days(records, snapshots).collect())) == [("v", day(0), "new", 4, "snapshot"), ("w", day(0), "", None, None)]


def test_channels_join_over_chains_of_titles_and_keep_their_place_in_the_chart(spark):
    titles = {"v1": "AB", "v2": "BC", "v3": "CC", "v4": ["D", ""], "v5": ["", ""], "v6": "aa"}
    rows = [(v, day(7 * i), t, 10 * (i + 1) * int(v[1]), "export") for v, own in titles.items() for i, t in enumerate(own)]
    days = spark.createDataFrame(rows, DAYS)
    named = history.channel_titles(days)
    assert {r.channel_title: r.channel for r in named.collect()} == {"A": "C", "B": "C", "C": "C", "D": "D", "": "", "a": "a"}
    totals = {r.channel: (r.titles, r.videos, r.total_views) for r in history.merged_channel_totals(days, named).collect()}
    assert totals == {"C": (["A", "B", "C"], 3, 120), "D": (["D"], 1, 80), "": ([""], 1, 100), "a": (["a"], 1, 120)}
    chart = [tuple(r) for r in history.weekly_channel_chart(days, named, k=2).orderBy("week_start", "rank").collect()]
    # Six of each seven days' growth lie before the Monday that ends it.
    assert chart == [(day(0), 1, "a", 51, None, 1), (day(0), 2, "C", 50, None, 1), (day(7), 1, "C", 10, 2, 2), (day(7), 2, "a", 9, 1, 2)]


def test_keywords_prefer_words_of_the_channel_alone(spark):
    rows = [("v1", day(0), "f", 1, "A", "Old title", []), ("v1", day(1), "f", 1, "A", "ZEBRA news, zebra!", ["étÉ", "news"]),
            ("v2", day(0), "f", 2, "A", "zebra 2", None), ("v3", day(0), "f", 3, "B", "News", []), ("v4", day(0), "f", 4, "", "...", [])]
    table = spark.createDataFrame(rows, "video_id string, trending_day date, export_file string, line_no bigint, channel_title string, title string, tags array<string>")
    found = [tuple(r) for r in channel_keywords(table).orderBy("channel_title", "rank").collect()]
    assert found == [("A", 1, "zebra", 2, 1.0), ("A", 2, "2", 1, 0.5), ("A", 3, "été", 1, 0.5), ("A", 4, "news", 1, 0.25), ("B", 1, "news", 1, 0.5)]


def test_clean_exports_read_back_as_csv(spark, tmp_path):
    def record(video, title, note):
        return [video * 11, "24.01.01", title, "c", "1", "n/a", "x|y", "5", "0", "0", "0", "l", "false", "false", "false", note]

    kept = [record("b", 'say "hi", you', "one\ntwo"), record("a", "late", "plain")]
    written = io.StringIO()
    csv.writer(written, lineterminator="\n").writerows([FIELD_NAMES, record("a", "early", ""), *kept])
    lines = [(name, i, line) for name in ("GB/one.csv", "two") for i, line in enumerate(written.getvalue().split("\n")[:-1], 1)]
    records = run_clean_export_files(spark.createDataFrame(lines + lines[2:4], "export_file string, line_no bigint, value string"), str(tmp_path / "out"))
    assert sorted((r.export_file, r.record_no) for r in records.collect()) == [(f, i) for f in ("GB/one.csv", "two") for i in (1, 2)]
    for folder in (tmp_path / "out").glob("export_file=*"):
        text = "".join(p.read_text() for p in sorted(folder.glob("part-*")))
        assert list(csv.reader(io.StringIO(text))) == [list(FIELD_NAMES), *kept]
