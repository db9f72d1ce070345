"""Gapless view histories, channels recognized across their titles, and the weekly chart built on both.

All three start from ``video_days``: one narrow row per video and day from
exports and snapshots together.  Everything after it works on such rows, so a
video or channel that dominates the exports has no more rows than days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendrank.operators.components import smallest_reachable
from trendrank.operators.ranking import top_k_per_group
from trendrank.plans.snapshots import SNAPSHOT_KEY, UPSERT_VIDEO_SNAPSHOTS_SQL, _with_records, export_rows, snapshot_rows

CHART_SIZE = 10


def video_days(records: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per video and trending day: ``channel_title``, and ``views`` with their ``source``.

    The title is that of the winning export record, or of the latest snapshot
    where no export has the day.  Views below 1 are unreadable counts: then the
    snapshot's views stand in for the export's, and both are null if neither can be read.
    Null titles count as empty, rows without a day are left out.
    """
    rows = snapshot_rows(snapshots).unionByName(export_rows(records)).where("trending_day is not null")
    row = F.struct(F.coalesce("channel_title", F.lit("")).alias("channel_title"), "views")
    exported = F.col("source") == "export"
    found = rows.groupBy(*SNAPSHOT_KEY).agg(
        F.max_by(row, F.when(exported, F.struct("export_file", "line_no"))).alias("export"),
        F.max_by(row, F.when(~exported, F.struct("loaded_at"))).alias("snapshot"),
    )
    source = F.when(F.col("export.views") >= 1, "export").when(F.col("snapshot.views") >= 1, "snapshot")
    return found.select(
        *SNAPSHOT_KEY,
        F.coalesce("export", "snapshot")["channel_title"].alias("channel_title"),
        F.when(source == "export", F.col("export.views")).when(source == "snapshot", F.col("snapshot.views")).alias("views"),
        source.alias("source"),
    )


def complete_view_history(days: DataFrame) -> DataFrame:
    """A view count for each calendar day of a video, from its first to its last known one.

    Days without a count get an estimate on the straight line between the
    nearest known days, rounded down (``source`` is then ``estimate``).  Each
    known day fills the gap after it, so only known days are sorted.
    """
    order = Window.partitionBy("video_id").orderBy("trending_day")
    known = days.where("views is not null").select(
        "video_id", "trending_day", "views", "source",
        F.lead("trending_day").over(order).alias("_next_day"), F.lead("views").over(order).alias("_next_views"))
    gap, rise = F.datediff("_next_day", "trending_day"), F.col("_next_views") - F.col("views")
    spread = known.select(
        "video_id", "trending_day", "views", "source", gap.alias("_gap"), F.pmod(rise, gap).alias("_rest"), rise.alias("_rise"),
        F.explode(F.sequence(F.lit(0), F.coalesce(gap - 1, F.lit(0)))).alias("_after"))
    # Whole views a day and the rest apart: the product of a large rise and many days would not fit.
    estimate = F.expr("views + (_rise - _rest) div _gap * _after + (_rest * _after) div _gap")
    is_known = F.col("_after") == 0
    return spread.select(
        "video_id", F.date_add("trending_day", F.col("_after")).alias("trending_day"),
        F.when(is_known, F.col("views")).otherwise(estimate).alias("views"),
        F.when(is_known, F.col("source")).otherwise("estimate").alias("source"))


def channel_titles(days: DataFrame) -> DataFrame:
    """The channel that each title belongs to: ``channel_title, channel``.

    Titles belong together if a video had both, or if a chain of such pairs
    connects them.  The channel is named by its title on the most rows, the
    first of several.  The empty title stands for itself.
    """
    rows = days.groupBy("video_id", "channel_title").agg(F.count(F.lit(1)).alias("n"))
    first = F.min("channel_title").over(Window.partitionBy("video_id"))
    links = rows.where("channel_title != ''").select(F.col("channel_title").alias("a"), first.alias("b")).where("a != b")
    roots = smallest_reachable(links).withColumnRenamed("node", "channel_title")
    titles = rows.groupBy("channel_title").agg(F.sum("n").alias("n")).join(roots, "channel_title", "left")
    titles = titles.select("channel_title", "n", F.coalesce("root", "channel_title").alias("root"))
    best = titles.groupBy("root").agg(F.max("n").alias("n"))
    named = titles.join(best, ["root", "n"]).groupBy("root").agg(F.min("channel_title").alias("channel"))
    return titles.join(named, "root").select("channel_title", "channel")


def video_channels(days: DataFrame, titles: DataFrame) -> DataFrame:
    """The channel of each video: ``video_id, channel``; a video that only has the empty title is in the channel named so."""
    title = F.coalesce(F.min(F.when(F.col("channel_title") != "", F.col("channel_title"))), F.lit(""))
    return days.groupBy("video_id").agg(title.alias("channel_title")).join(titles, "channel_title").select("video_id", "channel")


def merged_channel_totals(days: DataFrame, titles: DataFrame) -> DataFrame:
    """Per channel all its titles, its videos, and their views on their last known day: ``channel, titles, videos, total_views``."""
    last = days.groupBy("video_id").agg(F.max_by("views", F.when(F.col("views").isNotNull(), F.col("trending_day"))).alias("views"))
    totals = video_channels(days, titles).join(last, "video_id").groupBy("channel").agg(
        F.count(F.lit(1)).alias("videos"), F.coalesce(F.sum("views"), F.lit(0)).alias("total_views"))
    names = titles.groupBy("channel").agg(F.array_sort(F.collect_set("channel_title")).alias("titles"))
    return totals.join(names, "channel").select("channel", "titles", "videos", "total_views")


def weekly_channel_chart(days: DataFrame, titles: DataFrame, k: int = CHART_SIZE) -> DataFrame:
    """Per week (Monday to Sunday) the ``k`` channels that gained the most views.

    Returns ``week_start, rank, channel, gained_views, last_rank, weeks_listed``:
    the rank in the week directly before, if any, and the weeks listed so far.
    A gain is a video's difference to the day before in its complete history.
    """
    order = Window.partitionBy("video_id").orderBy("trending_day")
    gain = F.col("views") - F.lag("views").over(order)
    gains = complete_view_history(days).select("video_id", F.trunc("trending_day", "week").alias("week_start"), gain.alias("gain")).where("gain is not null")
    by_video = gains.groupBy("video_id", "week_start").agg(F.sum("gain").alias("gain"))
    weekly = by_video.join(video_channels(days, titles), "video_id").groupBy("week_start", "channel").agg(F.sum("gain").alias("gained_views"))
    chart = top_k_per_group(weekly, "week_start", "gained_views", "channel", k)
    listed = Window.partitionBy("channel").orderBy("week_start")
    week_before = F.lag("week_start").over(listed) == F.date_sub("week_start", 7)
    return chart.select(
        "week_start", "rank", "channel", "gained_views",
        F.when(week_before, F.lag("rank").over(listed)).alias("last_rank"),
        F.row_number().over(listed).cast("bigint").alias("weeks_listed"))


# ---------------------------------------------------------------------------
# DuckDB statements, over views ``export_lines`` and ``video_snapshots``.

COMPLETE_VIEW_HISTORY_SQL = _with_records("""
, known AS (
  SELECT video_id, trending_day, CASE WHEN i.views >= 1 THEN i.views ELSE s.views END AS views,
         CASE WHEN i.views >= 1 THEN 'export' ELSE 'snapshot' END AS source
  FROM inc i FULL OUTER JOIN snap s USING (video_id, trending_day)
  WHERE i.views >= 1 OR s.views >= 1
), calendar AS (
  SELECT video_id, CAST(unnest(generate_series(min(trending_day), max(trending_day), INTERVAL 1 DAY)) AS DATE) AS trending_day
  FROM known GROUP BY video_id
)
SELECT c.video_id, c.trending_day,
       CAST(b.views + floor((a.views - b.views) * (c.trending_day - b.trending_day)::HUGEINT / greatest(a.trending_day - b.trending_day, 1)) AS BIGINT) AS views,
       CASE WHEN b.trending_day = c.trending_day THEN b.source ELSE 'estimate' END AS source
FROM calendar c
ASOF JOIN known b ON c.video_id = b.video_id AND c.trending_day >= b.trending_day
ASOF JOIN known a ON c.video_id = a.video_id AND c.trending_day <= a.trending_day
""")

_CHANNELS_SQL = f"""
WITH RECURSIVE days AS MATERIALIZED (SELECT video_id, trending_day, coalesce(channel_title, '') AS title FROM ({UPSERT_VIDEO_SNAPSHOTS_SQL}) u),
history AS MATERIALIZED ({COMPLETE_VIEW_HISTORY_SQL}),
links AS MATERIALIZED (SELECT DISTINCT a.title AS a, b.title AS b FROM days a JOIN days b USING (video_id) WHERE a.title <> '' AND b.title <> ''),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
roots AS (SELECT a AS title, min(b) AS root FROM reached GROUP BY a UNION ALL SELECT '', ''),
named AS (
  SELECT root, arg_min(title, (-n, title)) AS channel, list(title ORDER BY title) AS titles
  FROM (SELECT root, title, count(*) AS n FROM days JOIN roots USING (title) GROUP BY ALL) t GROUP BY root
),
members AS (
  SELECT video_id, channel, titles FROM (SELECT video_id, max(title) AS title FROM days GROUP BY video_id) v JOIN roots USING (title) JOIN named USING (root)
)
"""

MERGED_CHANNEL_TOTALS_SQL = f"""{_CHANNELS_SQL}
SELECT channel, titles, count(*) AS videos, CAST(coalesce(sum(views), 0) AS BIGINT) AS total_views
FROM members LEFT JOIN (SELECT video_id, arg_max(views, trending_day) AS views FROM history GROUP BY video_id) h USING (video_id)
GROUP BY channel, titles
"""

WEEKLY_CHANNEL_CHART_SQL = f"""{_CHANNELS_SQL},
gains AS (
  SELECT video_id, CAST(date_trunc('week', trending_day) AS DATE) AS week_start, views - lag(views) OVER (PARTITION BY video_id ORDER BY trending_day) AS gain
  FROM history
),
chart AS (
  SELECT week_start, CAST(row_number() OVER (PARTITION BY week_start ORDER BY sum(gain) DESC, channel) AS INTEGER) AS rank,
         channel, CAST(sum(gain) AS BIGINT) AS gained_views
  FROM gains JOIN members USING (video_id) WHERE gain IS NOT NULL GROUP BY week_start, channel QUALIFY rank <= 10
)
SELECT c.week_start, c.rank, c.channel, c.gained_views, b.rank AS last_rank,
       row_number() OVER (PARTITION BY c.channel ORDER BY c.week_start) AS weeks_listed
FROM chart c LEFT JOIN chart b ON b.channel = c.channel AND b.week_start = c.week_start - 7
"""
