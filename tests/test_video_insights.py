"""Related tags, channel gains, forecasts and reports of single files.  All rows are made up for the tests."""

import datetime as dt
import math
from collections import Counter, defaultdict
from itertools import permutations
from random import Random
from trendrank.plans.forecast import forecast_trending_views
from trendrank.plans.snapshots import channel_daily_gains
from trendrank.plans.videos import related_tags

DAY = dt.date(2024, 1, 1)


def test_related_tags_equal_brute_force(spark):
    make = Random(3)
    # One tag is on every video, so it meets all others.
    records = [(f"v{make.randint(0, 300)}", ["all", *(f"t{make.randint(0, 40)}" for _ in range(make.randint(0, 5))), ""]) for _ in range(900)]
    tags, counts = defaultdict(set), defaultdict(Counter)
    for video, own in records:
        tags[video] |= set(own) - {""}
    for own in tags.values():
        for a, b in permutations(own, 2):
            counts[a][b] += 1
    expected = sorted((a, rank, b, n) for a, found in counts.items() for rank, (b, n) in enumerate(sorted(found.items(), key=lambda x: (-x[1], x[0]))[:10], 1))
    table = spark.createDataFrame(records, "video_id string, tags array<string>")
    assert sorted(map(tuple, related_tags(table).collect())) == expected
    plan = related_tags(table)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan  # each task passes on its own best for a common tag


def test_gains_sum_to_last_minus_first_views(spark):
    make = Random(4)
    history = {(f"v{make.randint(0, 20)}", DAY + dt.timedelta(make.randint(0, 30))): (make.choice(["", "a", "b"]), make.randint(0, 1000)) for _ in range(300)}
    table = spark.createDataFrame([(*key, *row) for key, row in history.items()], "video_id string, trending_day date, channel_title string, views bigint")
    gains = channel_daily_gains(table).collect()
    ends = defaultdict(list)
    for (video, _), (_, views) in sorted(history.items()):
        ends[video].append(views)
    assert sum(g.gained_views for g in gains) == sum(views[-1] - views[0] for views in ends.values())
    assert sum(g.videos for g in gains) == len(history) - len(ends)


def growing(videos, days):
    make = Random(6)
    for v in range(videos):
        views, rate, first = make.randint(100, 10_000), 1 + make.random(), make.randint(0, 40)
        for day in range(first, min(first + 8, days)):
            yield (f"v{v}", DAY + dt.timedelta(day), "f", 1, int(views * rate ** (day - first)))


RECORDS = "video_id string, trending_day date, export_file string, line_no bigint, views bigint"


def test_forecasts_beat_no_change_and_ignore_later_days(spark):
    rows = [*growing(400, 42), ("zero", DAY + dt.timedelta(41), "f", 1, 0)]
    found = forecast_trending_views(spark.createDataFrame(rows, RECORDS)).collect()
    tested, tomorrow = [r for r in found if r.views is not None], [r for r in found if r.views is None]
    last = DAY + dt.timedelta(41)
    assert {r.trending_day for r in tomorrow} == {last + dt.timedelta(1)} and len(tomorrow) == sum(r[1] == last and r[4] > 0 for r in rows)
    assert min(r.trending_day for r in tested) == last - dt.timedelta(13)
    error, unchanged = (sum(abs(math.log(getattr(r, name) / r.views)) for r in tested) for name in ("predicted_views", "previous_views"))
    assert error <= 0.5 * unchanged
    # Other counts on the last day change no forecast for it.
    again = forecast_trending_views(spark.createDataFrame([(*r[:4], r[4] * 7 if r[1] == last else r[4]) for r in rows], RECORDS)).collect()

    def forecasts(results):
        return {r.video_id: round(r.predicted_views, 3) for r in results if r.trending_day == last}

    assert forecasts(found) == forecasts(again)


def test_forecasts_without_anything_to_learn(spark):
    table = spark.createDataFrame([("v", DAY, "f", 1, 5)], RECORDS)
    assert [tuple(r) for r in forecast_trending_views(table).collect()] == [("v", DAY + dt.timedelta(1), 5, None, 5.0)]
    assert forecast_trending_views(table.where("false")).count() == 0
