"""Physical plans: no Python on the line paths, no exchange where none is needed."""

import contextlib
import io

import pytest

from line_helpers import line_table
from trendrank import jobs
from trendrank.plans import clean_exports
from trendrank.plans import lines as L
from trendrank.plans import records as R
from trendrank.plans import videos as V


def _plan(df):
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def lines(spark):
    return line_table(spark, ["video_id,a", "v,x,x,C,x,2024-01-01T00:00:00.000Z,x,5,x"])


def test_normalization_is_map_only(lines):
    plan = _plan(L.normalize_publish_time(lines))
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_reports_are_top_k_without_python(lines):
    for df in (L.top_channels(lines), L.top_publish_dates(lines)):
        plan = _plan(df)
        assert "TakeOrderedAndProject" in plan
        assert "Python" not in plan
        assert "BatchEvalPython" not in plan


def test_records_split_each_line_once(lines):
    plan = _plan(R.parse_trending_export(lines))
    assert plan.count("regexp_extract_all") == 1
    assert "Generate" in plan


def test_totals_aggregate_partially_before_the_exchange(lines):
    plan = _plan(L.channel_view_totals(lines))
    assert "partial_sum" in plan and "Exchange hashpartitioning" in plan


def test_daily_winners_use_one_exchange_per_key_level(lines):
    plan = _plan(V.latest_video_stats(R.parse_trending_export(lines)))
    assert plan.count("Exchange hashpartitioning") == 2


def test_registered_normalization_has_no_exchange(spark, data_dir):
    assert "Exchange" not in _plan(jobs.normalize_publish_time(spark, f"{data_dir}/sf0.001"))


def test_records_of_clean_exports_stay_in_place_once_numbered(lines):
    plan = _plan(clean_exports.clean_export_files(lines))
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
