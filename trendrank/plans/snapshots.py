"""Merge export records into the snapshot table, newest export winning.

The snapshot table holds one row per (video_id, trending_day) with the counts
of that day.  Rows come from earlier loads (``source = 'snapshot'``) or from
exports (``source = 'export'``, remembering the ``export_file, line_no`` they
came from).  A key takes the export record with the greatest
``(export_file, line_no)``; keys no export touches keep their snapshot row
(the one with the latest ``loaded_at`` if a load repeated the key).

The merge is a union plus one keyed ``max_by`` reduction (see
``operators.merge``), which is idempotent: merging the same records again
selects the same rows.

On disk each merge adds a load: a folder of Parquet files by ``trending_day``
with the whole rows of the days that it touches.  A small list names the load
that holds each day; it gets its new entries as one file once the load is
complete, so readers see all of a merge or nothing, and a merge that stops
earlier can simply run again.  Days that no record touches are neither read nor
written.  Loads that the list no longer names stay until someone removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendrank.operators.merge import newest_per_key
from trendrank.operators.sinks import path_exists
from trendrank.session import checkpoint_root

SNAPSHOT_KEY = ("video_id", "trending_day")
RESULT_COLUMNS = ("video_id", "trending_day", "channel_title", "views", "likes", "dislikes", "comment_count", "source")

TABLE_SCHEMA = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("channel_title", T.StringType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("dislikes", T.LongType()),
        T.StructField("comment_count", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("export_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("trending_day", T.DateType()),
    ]
)
TABLE_COLUMNS = tuple(f.name for f in TABLE_SCHEMA.fields)


def priority() -> tuple:
    """Export rows beat snapshot rows; then the greatest export position; then the latest load."""
    return (
        (F.col("source") == F.lit("export")).cast("int"),
        F.col("export_file"),
        F.col("line_no"),
        F.col("loaded_at"),
    )


def snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Rows of a snapshot load, in table layout."""
    return snapshots.select(
        "video_id", "channel_title", "views", "likes", "dislikes", "comment_count",
        F.lit("snapshot").alias("source"),
        F.lit(None).cast("string").alias("export_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("loaded_at").cast("timestamp").alias("loaded_at"),
        "trending_day",
    )


def export_rows(records: DataFrame) -> DataFrame:
    """Typed trending records, in table layout."""
    return records.select(
        "video_id", "channel_title", "views", "likes", "dislikes", "comment_count",
        F.lit("export").alias("source"),
        "export_file", "line_no",
        F.lit(None).cast("timestamp").alias("loaded_at"),
        "trending_day",
    )


def merge_snapshot_rows(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """One row per key from stored and incoming rows (both in table layout)."""
    merged = newest_per_key(current.unionByName(incoming), SNAPSHOT_KEY, priority())
    return merged.select(*TABLE_COLUMNS)


def upsert_video_snapshots(records: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The snapshot table after merging ``records`` into ``snapshots``."""
    return merge_snapshot_rows(snapshot_rows(snapshots), export_rows(records)).select(*RESULT_COLUMNS)


def snapshot_count_regressions(records: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Keys whose winning export reports fewer views than the stored snapshot."""
    rows = snapshot_rows(snapshots).unionByName(export_rows(records))
    is_export = F.col("source") == F.lit("export")
    per_key = rows.groupBy(*SNAPSHOT_KEY).agg(
        F.max_by(F.when(is_export, F.col("views")), F.when(is_export, F.struct("export_file", "line_no"))).alias("export_views"),
        F.max_by(F.when(~is_export, F.col("views")), F.when(~is_export, F.col("loaded_at"))).alias("snapshot_views"),
        F.max(is_export.cast("int")).alias("_has_export"),
        F.max((~is_export).cast("int")).alias("_has_snapshot"),
    )
    both = per_key.where((F.col("_has_export") == 1) & (F.col("_has_snapshot") == 1))
    return both.where(F.col("export_views") < F.col("snapshot_views")).select(
        *SNAPSHOT_KEY, "snapshot_views", "export_views",
        (F.col("snapshot_views") - F.col("export_views")).alias("shortfall"),
    )


def channel_daily_gains(history: DataFrame) -> DataFrame:
    """Views that each channel's videos gained per trending day: ``trending_day, channel_title, videos, gained_views``.

    ``history`` is a snapshot table.  A gain is the difference to the video's
    nearest earlier day and counts for the later day's channel title; first days
    have none.  A window holds one narrow row per trending day of a video.
    """
    order = Window.partitionBy("video_id").orderBy("trending_day")
    gain = F.col("views") - F.lag("views").over(order)
    later = F.lag("trending_day").over(order).isNotNull()
    gains = history.select("trending_day", "channel_title", gain.alias("gain"), later.alias("later")).where("later")
    return gains.groupBy("trending_day", "channel_title").agg(F.count(F.lit(1)).alias("videos"), F.sum("gain").alias("gained_views"))


# ---------------------------------------------------------------------------
# The table on disk.

def _days_path(path: str) -> str:
    return f"{path}/days"


def _rows_path(path: str) -> str:
    return f"{path}/rows"


def _loads_by_day(spark: SparkSession, path: str) -> dict[dt.date | None, str]:
    """The load that holds each day.  A two-digit year leaves fewer than 36,600 days."""
    if not path_exists(spark, _days_path(path)):
        return {}
    listed = spark.read.schema("trending_day date, load string").parquet(_days_path(path))
    return {r[0]: r[1] for r in listed.groupBy("trending_day").agg(F.max("load")).collect()}


def _read_days(spark: SparkSession, path: str, loads: dict[dt.date | None, str]) -> DataFrame:
    """The rows of the given days, read from their folders only."""
    if not loads:
        return spark.createDataFrame([], TABLE_SCHEMA)
    folders = [f"{_rows_path(path)}/load={load}/trending_day={day or '__HIVE_DEFAULT_PARTITION__'}" for day, load in loads.items()]
    return spark.read.schema(TABLE_SCHEMA).option("basePath", _rows_path(path)).parquet(*folders).select(*TABLE_COLUMNS)


def _add_load(rows: DataFrame, path: str, loads: dict[dt.date | None, str]) -> None:
    """Write rows as a new load, then list its days.

    Rows are range-partitioned by (trending_day, video_id), so each task writes
    files for one or two days, and a large day is still split over several tasks.
    """
    number = max((int(load.split("-")[0]) for load in loads.values()), default=0) + 1
    load = f"{number:010d}-{uuid.uuid4().hex}"
    folder = f"{_rows_path(path)}/load={load}"
    rows.repartitionByRange("trending_day", "video_id").write.partitionBy("trending_day").parquet(folder)
    _list_days(rows.sparkSession.read.schema(TABLE_SCHEMA).parquet(folder), load, path)


def _list_days(rows: DataFrame, load: str, path: str) -> None:
    """Name ``load`` as the holder of its days: one new file, which appears whole or not at all."""
    days = rows.select("trending_day").distinct().withColumn("load", F.lit(load))
    days.coalesce(1).write.mode("append").parquet(_days_path(path))


def read_snapshot_table(spark: SparkSession, path: str) -> DataFrame:
    return _read_days(spark, path, _loads_by_day(spark, path))


def create_snapshot_table(snapshots: DataFrame, path: str) -> None:
    """Write a snapshot load as a new table (one row per key, latest load kept); fails if the table exists."""
    if path_exists(snapshots.sparkSession, _days_path(path)):
        raise FileExistsError(path)
    _add_load(newest_per_key(snapshot_rows(snapshots), SNAPSHOT_KEY, priority()).select(*TABLE_COLUMNS), path, {})


def merge_into_snapshot_table(spark: SparkSession, records: DataFrame, path: str) -> None:
    """Update and insert ``records`` into the table at ``path`` (creating it if absent).

    Only days with an incoming record are read and written.  Running it again
    with the same records gives the same rows.
    """
    checkpoint_root(spark)
    # One winner per key, written once: both the list of touched days and the
    # merge read it, so the records are parsed a single time.
    incoming = newest_per_key(export_rows(records), SNAPSHOT_KEY, priority()).select(*TABLE_COLUMNS).checkpoint()
    touched = {r[0] for r in incoming.select("trending_day").distinct().collect()}
    loads = _loads_by_day(spark, path)
    current = _read_days(spark, path, {day: load for day, load in loads.items() if day in touched})
    _add_load(merge_snapshot_rows(current, incoming), path, loads)


# ---------------------------------------------------------------------------
# DuckDB statements, over views ``export_lines`` and ``video_snapshots``.

def _with_records(body: str) -> str:
    from trendrank.plans.records import TRENDING_RECORDS_SQL

    return f"""
WITH inc AS (
  SELECT * FROM ({TRENDING_RECORDS_SQL}) r
  QUALIFY row_number() OVER (PARTITION BY video_id, trending_day ORDER BY export_file DESC, line_no DESC) = 1
),
snap AS (
  SELECT * FROM video_snapshots
  QUALIFY row_number() OVER (PARTITION BY video_id, trending_day ORDER BY loaded_at DESC) = 1
)
{body}
"""


UPSERT_VIDEO_SNAPSHOTS_SQL = _with_records("""
SELECT coalesce(i.video_id, s.video_id) AS video_id,
       coalesce(i.trending_day, s.trending_day) AS trending_day,
       CASE WHEN i.video_id IS NOT NULL THEN i.channel_title ELSE s.channel_title END AS channel_title,
       CASE WHEN i.video_id IS NOT NULL THEN i.views ELSE s.views END AS views,
       CASE WHEN i.video_id IS NOT NULL THEN i.likes ELSE s.likes END AS likes,
       CASE WHEN i.video_id IS NOT NULL THEN i.dislikes ELSE s.dislikes END AS dislikes,
       CASE WHEN i.video_id IS NOT NULL THEN i.comment_count ELSE s.comment_count END AS comment_count,
       CASE WHEN i.video_id IS NOT NULL THEN 'export' ELSE 'snapshot' END AS source
FROM snap s FULL OUTER JOIN inc i ON s.video_id = i.video_id AND s.trending_day = i.trending_day
""")

CHANNEL_DAILY_GAINS_SQL = f"""
SELECT trending_day, channel_title, count(*) AS videos, CAST(sum(gain) AS BIGINT) AS gained_views
FROM (SELECT trending_day, channel_title, views - lag(views) OVER v AS gain FROM ({UPSERT_VIDEO_SNAPSHOTS_SQL}) h
      WINDOW v AS (PARTITION BY video_id ORDER BY trending_day) QUALIFY row_number() OVER v > 1) g
GROUP BY trending_day, channel_title
"""

SNAPSHOT_COUNT_REGRESSIONS_SQL = _with_records("""
SELECT s.video_id, s.trending_day, s.views AS snapshot_views, i.views AS export_views,
       s.views - i.views AS shortfall
FROM snap s JOIN inc i ON s.video_id = i.video_id AND s.trending_day = i.trending_day
WHERE i.views < s.views
""")
