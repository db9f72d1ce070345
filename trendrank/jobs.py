"""Ready-to-run jobs: each reads the stored tables from one folder and returns a result.

Every function here takes ``(spark, base_dir)``, where ``base_dir`` holds
``export_lines.parquet``, ``video_snapshots.parquet`` and
``category_names.parquet``, and returns a DataFrame.  They are thin: each
reads its tables with ``trendrank.sources`` and calls the plan functions,
which take DataFrames and can be composed freely.

Jobs that must write (the refresh, the snapshot merge, the streams) put
their outputs under a fresh folder inside the session's checkpoint folder
and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendrank.functions.records import RECORD_COLUMNS
from trendrank.operators.staging import stored
from trendrank.plans import clean_exports as clean_export_plans
from trendrank.plans import fields as field_plans
from trendrank.plans import forecast as forecast_plans
from trendrank.plans import full_records as full_record_plans
from trendrank.plans import history as history_plans
from trendrank.plans import keywords as keyword_plans
from trendrank.plans import lines as line_plans
from trendrank.plans import links as link_plans
from trendrank.plans import records as record_plans
from trendrank.plans import refresh as refresh_plans
from trendrank.plans import sketches as sketch_plans
from trendrank.plans import snapshots as snapshot_plans
from trendrank.plans import videos as video_plans
from trendrank.session import scratch_path
from trendrank.sources.tables import category_names, export_lines, table_path, video_snapshots
from trendrank.streaming import streams


def _records(spark: SparkSession, base_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return record_plans.valid_records(export_lines(spark, base_dir), extra)


# Line-level jobs ------------------------------------------------------------

def normalize_publish_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every export line with its publish-time field cut to ten characters."""
    return refresh_plans.run_normalize_publish_time(spark, table_path(base_dir, "export_lines"), scratch_path(spark, "normalize-publish-time"))


def merged_normalized_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """The normalized lines numbered from 1 in file and line order."""
    lines = export_lines(spark, base_dir)
    refresh_plans.write_merged_normalized_file(lines, scratch_path(spark, "merged-normalized-file"))
    return refresh_plans.merged_normalized_file(lines)


def top_channels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten channels with the most summed views over the normalized lines."""
    return refresh_plans.run_top_channels(spark, table_path(base_dir, "export_lines"), scratch_path(spark, "top-channels"))


def top_publish_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten date-shaped publish dates with the most normalized lines."""
    return refresh_plans.run_top_publish_dates(spark, table_path(base_dir, "export_lines"), scratch_path(spark, "top-publish-dates"))


def top_channels_raw_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The channel report over the lines as stored, without normalization."""
    return refresh_plans.run_top_channels_raw_export(spark, table_path(base_dir, "export_lines"), scratch_path(spark, "top-channels-raw-export"))


def top_publish_dates_raw_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The publish-date report over the lines as stored, for lines that were normalized earlier."""
    return refresh_plans.run_top_publish_dates(spark, table_path(base_dir, "export_lines"), scratch_path(spark, "top-publish-dates-raw-export"), normalized=True)


def channel_view_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summed views and line counts for every channel."""
    return line_plans.channel_view_totals(export_lines(spark, base_dir))


def publish_date_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line counts for every date-shaped publish date."""
    return line_plans.publish_date_counts(export_lines(spark, base_dir))


def top_channels_with_ties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channels ranked in the top ten, keeping every tie at the cut."""
    return line_plans.top_channels_with_ties(export_lines(spark, base_dir))


def top_channels_per_publish_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per publish date, the ten channels with the most summed views."""
    return line_plans.top_channels_per_publish_date(export_lines(spark, base_dir))


def distinct_videos_per_publish_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per publish date, counting lines and distinct video ids."""
    return line_plans.distinct_videos_per_publish_date(export_lines(spark, base_dir))


def refresh_video_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalize, write every output under a fresh folder, and return both reports' lines."""
    output_dir = scratch_path(spark, "video-reports")
    return refresh_plans.refresh_video_reports(spark, export_lines(spark, base_dir), output_dir)


# Field-level views ------------------------------------------------------------

def split_fields_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field of every line, quotes kept."""
    return field_plans.field_table(export_lines(spark, base_dir))


def split_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field of every line, quotes deleted."""
    return field_plans.field_table(export_lines(spark, base_dir), unquoted=True)


def join_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line split and joined again."""
    return field_plans.rejoined_lines(export_lines(spark, base_dir))


def drop_header(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines not equal to the first line."""
    return field_plans.lines_without_header(export_lines(spark, base_dir))


def require_field(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines that have a publish-time field."""
    return field_plans.lines_with_field(export_lines(spark, base_dir))


def filter_date_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines whose publish-time field is date-shaped."""
    return field_plans.lines_with_date_shape(export_lines(spark, base_dir))


# Record parsing -------------------------------------------------------------

def parse_trending_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed trending records."""
    records, quarantine = scratch_path(spark, "records"), scratch_path(spark, "quarantine")
    record_plans.run_parse_trending_export(spark, table_path(base_dir, "export_lines"), records, quarantine)
    return spark.read.parquet(records)


def full_trending_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed records whose quoted fields may run over several lines, so descriptions are complete."""
    return full_record_plans.full_trending_records(export_lines(spark, base_dir))


def clean_export_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each export rewritten as a clean CSV file, and the records written."""
    return clean_export_plans.run_clean_export_files(export_lines(spark, base_dir), scratch_path(spark, "clean-exports"))


def description_link_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sites that descriptions link to, with the videos and channels that link there."""
    return link_plans.description_link_sites(full_trending_records(spark, base_dir))


def export_rejected_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines that are not records, with the first reason each failed."""
    return record_plans.export_rejected_lines(export_lines(spark, base_dir))


def export_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per export file: line counts by outcome, repeats and delivery time."""
    return record_plans.export_quality_summary(export_lines(spark, base_dir, keep=("ingested_at",)))


# Videos, days and channels --------------------------------------------------

def latest_video_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per video: first and last trending day and the counts of its latest record."""
    return video_plans.latest_video_stats(_records(spark, base_dir))


def top_channels_by_latest_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top channels when each video counts once, at its latest views."""
    return video_plans.top_channels_by_latest_views(_records(spark, base_dir))


def longest_trending_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten videos that trended on the most days."""
    return video_plans.longest_trending_videos(_records(spark, base_dir))


def category_view_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Videos and latest views per category, with the category name."""
    return video_plans.category_view_totals(_records(spark, base_dir), category_names(spark, base_dir))


def channel_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel: summed latest counts and likes per view."""
    return video_plans.channel_engagement(_records(spark, base_dir))


def video_view_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views on the first and last trending day of videos that trended twice or more."""
    return video_plans.video_view_growth(_records(spark, base_dir))


def publish_to_trend_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Videos per number of days from publishing to first trending."""
    return video_plans.publish_to_trend_lag(_records(spark, base_dir))


def new_trending_videos_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per trending day, new and returning videos."""
    return video_plans.new_trending_videos_per_day(_records(spark, base_dir))


def trending_day_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per trending day, records and distinct videos."""
    return video_plans.trending_day_counts(_records(spark, base_dir))


def daily_channel_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per trending day and channel, records and summed views."""
    return video_plans.daily_channel_views(_records(spark, base_dir))


def daily_top_channels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per trending day, the ten channels with the most summed views."""
    return video_plans.daily_top_channels(_records(spark, base_dir))


def top_videos_by_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten videos with the highest views on any record."""
    return video_plans.top_videos_by_views(_records(spark, base_dir))


def top_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten tags carried by the most distinct videos."""
    return video_plans.top_tags(_records(spark, base_dir))


def related_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tag, the ten tags that most often accompany it on a video."""
    return video_plans.related_tags(_records(spark, base_dir))


def channel_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel, the ten words that most set its videos apart from all others."""
    return keyword_plans.channel_keywords(_records(spark, base_dir))


def forecast_trending_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each trending video's views one day ahead, for the last two weeks and for tomorrow."""
    return forecast_plans.forecast_trending_views(_records(spark, base_dir))


def repeated_video_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """(video, day) pairs on several records, with distinct line texts and files."""
    return video_plans.repeated_video_days(_records(spark, base_dir, extra=("value",)))


def channel_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel titles that differ only in case or surrounding blanks."""
    return video_plans.channel_name_variants(_records(spark, base_dir, extra=("channel_variant",)))


def video_trending_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per video, its longest run of consecutive trending days."""
    return video_plans.video_trending_streaks(_records(spark, base_dir))


def market_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per market and trending day, records, videos and summed views."""
    return video_plans.market_daily_summary(_records(spark, base_dir))


def video_title_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Videos with more than one title among their daily records."""
    return video_plans.video_title_changes(_records(spark, base_dir))


def late_export_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export files delivered after a later week's file of their market."""
    return record_plans.late_export_files(export_lines(spark, base_dir, keep=("ingested_at",)))


# Snapshots ------------------------------------------------------------------

def upsert_video_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the snapshots into a new table, merge the exports in place, read it back."""
    table = scratch_path(spark, "video-snapshots")
    snapshot_plans.create_snapshot_table(video_snapshots(spark, base_dir), table)
    snapshot_plans.merge_into_snapshot_table(spark, _records(spark, base_dir), table)
    return snapshot_plans.read_snapshot_table(spark, table).select(*snapshot_plans.RESULT_COLUMNS)


def snapshot_count_regressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys where the winning export reports fewer views than the snapshot."""
    return snapshot_plans.snapshot_count_regressions(_records(spark, base_dir), video_snapshots(spark, base_dir))


def channel_daily_gains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views that each channel's videos gained per trending day, over exports and snapshots together."""
    return snapshot_plans.channel_daily_gains(snapshot_plans.upsert_video_snapshots(_records(spark, base_dir), video_snapshots(spark, base_dir)))


def _video_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return history_plans.video_days(_records(spark, base_dir), video_snapshots(spark, base_dir))


def complete_view_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """A view count for every day of each video, with estimates for lost days."""
    return history_plans.complete_view_history(_video_days(spark, base_dir))


def merged_channel_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channels recognized across their titles, with their videos and views."""
    days = stored(_video_days(spark, base_dir), "video-days")
    return history_plans.merged_channel_totals(days, stored(history_plans.channel_titles(days), "channel-titles"))


def weekly_channel_chart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each week's ten channels by newly gained views."""
    days = stored(_video_days(spark, base_dir), "video-days")
    return history_plans.weekly_channel_chart(days, stored(history_plans.channel_titles(days), "channel-titles"))


# Sketches -------------------------------------------------------------------

def approx_distinct_videos_per_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct videos per channel (HLL sketches)."""
    return sketch_plans.approx_distinct_videos_per_channel(_records(spark, base_dir))


def approx_distinct_videos_per_publish_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact line counts and estimated distinct videos per publish date."""
    return sketch_plans.approx_distinct_videos_per_publish_date(export_lines(spark, base_dir))


def approx_median_views_per_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact record counts and approximate median views per channel."""
    return sketch_plans.approx_median_views_per_channel(_records(spark, base_dir))


def approx_top_channels(spark: SparkSession, base_dir: str) -> DataFrame:
    """A top-ten channel report from per-task heavy-hitter summaries."""
    return sketch_plans.approx_top_channels(export_lines(spark, base_dir))


# Streams ----------------------------------------------------------------------
# Each stream reads export_lines as a file stream, processes everything
# available, stops, and returns what its sink holds.  The same start_*
# functions run continuously with a processing-time trigger.

def _run(query) -> None:
    query.awaitTermination()


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_path(spark, name)
    return f"{root}/output", f"{root}/checkpoint"


def stream_normalize_publish_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """The normalized lines, written by a stream run to completion."""
    out, ckpt = _stream_dirs(spark, "stream-normalize")
    _run(streams.start_normalize_publish_time(streams.line_stream(spark, table_path(base_dir, "export_lines")), out, ckpt))
    return streams.normalized_stream_rows(spark, out)


def stream_parse_trending_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed records, written by a stream run to completion."""
    out, ckpt = _stream_dirs(spark, "stream-parse")
    lines = streams.line_stream(spark, table_path(base_dir, "export_lines"))
    _run(streams.start_parse_trending_export(lines, f"{out}/records", f"{out}/quarantine", ckpt))
    return streams.read_batches(spark, f"{out}/records").select(*RECORD_COLUMNS)


def stream_channel_view_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running channel totals of a stream, after all lines arrived."""
    out, ckpt = _stream_dirs(spark, "stream-channel-totals")
    _run(streams.start_channel_view_totals(streams.line_stream(spark, table_path(base_dir, "export_lines")), out, ckpt))
    totals = streams.latest_per_key(spark, out, "channel_title", "channel_title string, total_views bigint, line_count bigint")
    return totals.select("channel_title", "total_views", "line_count")


def stream_publish_date_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running publish-date counts of a stream, after all lines arrived."""
    out, ckpt = _stream_dirs(spark, "stream-date-counts")
    _run(streams.start_publish_date_counts(streams.line_stream(spark, table_path(base_dir, "export_lines")), out, ckpt))
    counts = streams.latest_per_key(spark, out, "publish_date", "publish_date string, video_count bigint")
    return counts.select("publish_date", "video_count")


def stream_top_channels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The top-ten channel report a stream rewrote after its last batch."""
    out, ckpt = _stream_dirs(spark, "stream-top-channels")
    _run(streams.start_top_channels(streams.line_stream(spark, table_path(base_dir, "export_lines")), out, ckpt))
    return spark.read.parquet(f"{out}/report").select("rank", "channel_title", "total_views")


def stream_upsert_video_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """The snapshot table after a stream merged every batch into it."""
    out, ckpt = _stream_dirs(spark, "stream-snapshots")
    snapshot_plans.create_snapshot_table(video_snapshots(spark, base_dir), out)
    _run(streams.start_upsert_video_snapshots(streams.line_stream(spark, table_path(base_dir, "export_lines")), out, ckpt))
    return snapshot_plans.read_snapshot_table(spark, out).select(*snapshot_plans.RESULT_COLUMNS)
