"""Views per channel in daily event-time windows over arriving exports.

The event time of a record is its trending day.  Exports arrive file by file
and some arrive weeks late; the watermark (the latest trending day seen,
minus ``delay``) decides when a day's window is final.  A window is emitted
once, when the watermark passes its end (append mode), and records whose day
is already behind the watermark when they arrive are dropped instead of
reopening a published window.  State holds only the windows that are still
open, so it stays bounded however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendrank.plans.records import classify_lines
from trendrank.streaming.streams import _batch_folder, _start, read_batches

WINDOW = "1 day"
DEFAULT_DELAY = "3 days"
WINDOW_SCHEMA = ("window_start timestamp, window_end timestamp, channel_title string, "
                 "total_views bigint, record_count bigint")


def windowed_views_stream(lines: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Finalized daily windows: ``window_start, window_end, channel_title, total_views, record_count``."""
    records = classify_lines(lines.select("export_file", "line_no", "value")).where(F.col("reason").isNull())
    # Windows start at midnight UTC, so the days must too, whatever the session's time zone.
    midnight = F.timestamp_seconds(F.unix_date("trending_day").cast("bigint") * 86_400)
    events = records.select(midnight.alias("event_time"), "channel_title", "views").withWatermark("event_time", delay)
    windows = events.groupBy(F.window("event_time", WINDOW), "channel_title").agg(
        F.sum("views").alias("total_views"), F.count(F.lit(1)).alias("record_count")
    )
    return windows.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "channel_title", "total_views", "record_count",
    )


def start_windowed_trending_views(lines: DataFrame, output_dir: str, checkpoint_dir: str, delay: str = DEFAULT_DELAY,
                                  trigger: dict | None = None) -> StreamingQuery:
    """Append each batch's newly finalized windows under ``output_dir``.

    Every batch loads and commits all partitions of the state.  It only holds
    the open windows, so a new stream keeps it in one partition a core at most.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(output_dir, batch_id))

    # A stream takes over the session's settings when it starts.
    spark = lines.sparkSession
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(min(int(configured), spark.sparkContext.defaultParallelism)))
    try:
        return _start(windowed_views_stream(lines, delay), write_batch, checkpoint_dir, output_mode="append", trigger=trigger)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", configured)


def windowed_output(spark, output_dir: str) -> DataFrame:
    """Every window finalized so far."""
    return read_batches(spark, output_dir, WINDOW_SCHEMA)
