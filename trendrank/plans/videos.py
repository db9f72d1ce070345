"""Per-video, per-day and per-channel statistics over typed trending records.

Input is the typed record table of ``plans.records`` (one row per valid
export line, repeats kept).  A video trends on many days and each day can be
exported more than once, so most queries first reduce the records to one
*daily winner* per (video, trending day): the record with the greatest
``(export_file, line_no)``.  That reduction is a two-phase aggregate on the
composite key, so a video that dominates the data is spread over many tasks
by its days and its repeats collapse before the exchange; the per-video step
that follows sees at most one row per trending day of each video.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendrank.functions.fields import trim_field
from trendrank.functions.records import utc_date
from trendrank.operators.ranking import top_k, top_k_per_group

REPORT_SIZE = 10

# The record fields carried by a daily winner.
DAILY_FIELDS = ("export_file", "line_no", "channel_title", "title", "category_id", "publish_time",
                "views", "likes", "dislikes", "comment_count")

COUNT_FIELDS = ("views", "likes", "dislikes", "comment_count")



def daily_records(records: DataFrame) -> DataFrame:
    """One row per (video_id, trending_day): the record from the greatest (export_file, line_no)."""
    winner = F.max_by(F.struct(*DAILY_FIELDS), F.struct("export_file", "line_no"))
    daily = records.groupBy("video_id", "trending_day").agg(winner.alias("_rec"))
    return daily.select("video_id", "trending_day", *[F.col(f"_rec.{c}").alias(c) for c in DAILY_FIELDS])


def latest_video_state(records: DataFrame) -> DataFrame:
    """Per video: first/last trending day, days trending and the latest record's fields."""
    daily = daily_records(records)
    per_video = daily.groupBy("video_id").agg(
        F.min("trending_day").alias("first_day"),
        F.max("trending_day").alias("last_day"),
        F.count(F.lit(1)).alias("days_trending"),
        F.max_by(F.struct(*DAILY_FIELDS), F.col("trending_day")).alias("_latest"),
    )
    return per_video.select("video_id", "first_day", "last_day", "days_trending",
                            *[F.col(f"_latest.{c}").alias(c) for c in DAILY_FIELDS if c not in ("export_file", "line_no")])


def latest_video_stats(records: DataFrame) -> DataFrame:
    """One row per video with the counts of its latest trending record."""
    return latest_video_state(records).select(
        "video_id", "first_day", "last_day", "days_trending", "channel_title", "title", *COUNT_FIELDS
    )


def top_channels_by_latest_views(records: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """Top channels when each video counts once, at its latest views."""
    totals = latest_video_state(records).groupBy("channel_title").agg(
        F.sum("views").alias("total_views"), F.count(F.lit(1)).alias("videos")
    )
    return top_k(totals, "total_views", "channel_title", k)


def longest_trending_videos(records: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """The videos that trended on the most distinct days."""
    state = latest_video_state(records).select("video_id", "days_trending", "first_day", "last_day")
    return top_k(state, "days_trending", "video_id", k)


def category_view_totals(records: DataFrame, categories: DataFrame) -> DataFrame:
    """Videos and latest views per category id (null is a group), with the category title.

    Both sides have one row per category id, so Spark picks the join.
    """
    totals = latest_video_state(records).groupBy("category_id").agg(
        F.count(F.lit(1)).alias("videos"), F.sum("views").alias("total_views")
    )
    names = categories.select("category_id", "title")
    joined = totals.join(names, "category_id", "left")
    return joined.select("category_id", "title", "videos", "total_views")


def channel_engagement(records: DataFrame) -> DataFrame:
    """Per channel: videos, summed latest counts and likes per view."""
    totals = latest_video_state(records).groupBy("channel_title").agg(
        F.count(F.lit(1)).alias("videos"), *[F.sum(c).alias(c) for c in COUNT_FIELDS]
    )
    rate = F.when(F.col("views") != 0, F.col("likes").cast("double") / F.col("views").cast("double"))
    return totals.select("channel_title", "videos", *COUNT_FIELDS, rate.alias("like_rate"))


def video_view_growth(records: DataFrame) -> DataFrame:
    """Views on the first and last trending day of every video that trended on two or more days."""
    per_video = daily_records(records).groupBy("video_id").agg(
        F.min("trending_day").alias("first_day"),
        F.max("trending_day").alias("last_day"),
        F.count(F.lit(1)).alias("_days"),
        F.min_by("views", "trending_day").alias("first_views"),
        F.max_by("views", "trending_day").alias("last_views"),
    )
    return per_video.where(F.col("_days") >= 2).select(
        "video_id", "first_day", "last_day", "first_views", "last_views",
        (F.col("last_views") - F.col("first_views")).alias("gain"),
    )


def publish_to_trend_lag(records: DataFrame) -> DataFrame:
    """How many whole days after publication videos first trend: videos per lag."""
    first = daily_records(records).groupBy("video_id").agg(
        F.min("trending_day").alias("first_day"),
        F.min_by("publish_time", "trending_day").alias("publish_time"),
    )
    lag = F.datediff("first_day", utc_date(F.col("publish_time"))).cast("int")
    return first.where(F.col("publish_time").isNotNull()).groupBy(lag.alias("lag_days")).agg(
        F.count(F.lit(1)).alias("videos")
    )


def new_trending_videos_per_day(records: DataFrame) -> DataFrame:
    """Per trending day: videos trending for the first time, and videos returning."""
    pairs = records.select("video_id", "trending_day").distinct()
    first = F.min("trending_day").over(Window.partitionBy("video_id"))
    flagged = pairs.select("trending_day", (F.col("trending_day") == first).alias("_new"))
    return flagged.groupBy("trending_day").agg(
        F.sum(F.when(F.col("_new"), 1).otherwise(0)).cast("bigint").alias("new_videos"),
        F.sum(F.when(F.col("_new"), 0).otherwise(1)).cast("bigint").alias("returning_videos"),
    )


def trending_day_counts(records: DataFrame) -> DataFrame:
    """Records (repeats included) and distinct videos per trending day."""
    per_video_day = records.groupBy("trending_day", "video_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_video_day.groupBy("trending_day").agg(
        F.sum("_n").alias("record_count"), F.count(F.lit(1)).alias("videos")
    )


def daily_channel_views(records: DataFrame) -> DataFrame:
    """Records and summed views per trending day and channel."""
    return records.groupBy("trending_day", "channel_title").agg(
        F.count(F.lit(1)).alias("record_count"), F.sum("views").alias("total_views")
    )


def daily_top_channels(records: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """Per trending day, the channels whose records carry the most summed views."""
    totals = daily_channel_views(records).select("trending_day", "channel_title", "total_views")
    return top_k_per_group(totals, "trending_day", "total_views", "channel_title", k)


def top_videos_by_views(records: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """The videos with the highest views on any record, with that record's title and channel."""
    best = F.max_by(F.struct("title", "channel_title"), F.struct("views", "trending_day", "export_file", "line_no"))
    per_video = records.groupBy("video_id").agg(F.max("views").alias("max_views"), best.alias("_rec"))
    flat = per_video.select("video_id", "_rec.title", "_rec.channel_title", "max_views")
    return top_k(flat, "max_views", "video_id", k)


def top_tags(records: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """The tags carried by the most distinct videos (empty tags ignored)."""
    tagged = records.select("video_id", F.explode("tags").alias("tag")).where(F.col("tag") != "")
    per_pair = tagged.groupBy("tag", "video_id").agg(F.count(F.lit(1)).alias("_n"))
    counts = per_pair.groupBy("tag").agg(F.count(F.lit(1)).alias("videos"))
    return top_k(counts, "videos", "tag", k)


def related_tags(records: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """Per tag, the ``k`` tags that most often share a video with it: ``tag, rank, related_tag, videos``.

    Each video lists its different tags once, so its pairs are made where it
    lies and are counted before they are shuffled.  Both orders of a pair share
    one count.  A very common tag is spread over tasks by the other tag of its
    pairs, and each task passes on its own best ``k`` for it.
    """
    tagged = records.select("video_id", F.explode("tags").alias("tag")).where("tag != ''")
    videos = tagged.groupBy("video_id").agg(F.sort_array(F.collect_set("tag")).alias("tags"))
    first = videos.select("tags", F.posexplode("tags").alias("_at", "tag"))
    pairs = first.select("tag", F.explode(F.slice("tags", F.col("_at") + 2, F.size("tags"))).alias("related_tag"))
    counts = pairs.groupBy("tag", "related_tag").agg(F.count(F.lit(1)).alias("videos"))
    both = F.array(F.struct("tag", "related_tag"), F.struct(F.col("related_tag").alias("tag"), F.col("tag").alias("related_tag")))
    return top_k_per_group(counts.select(F.inline(both), "videos"), "tag", "videos", "related_tag", k)


def repeated_video_days(records: DataFrame) -> DataFrame:
    """(video, trending day) pairs on two or more records; ``records`` must carry ``value``.

    ``distinct_lines`` compares whole line texts exactly, so each distinct
    text is shuffled once per task (copies collapse before the exchange);
    a hash of the text would shuffle less but could merge two texts.
    """
    return (
        records.groupBy("video_id", "trending_day")
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.count_distinct("value").alias("distinct_lines"),
            F.count_distinct("export_file").alias("files"),
        )
        .where(F.col("record_count") >= 2)
    )


def channel_name_variants(records: DataFrame) -> DataFrame:
    """Channel titles that differ only in case or surrounding blanks.

    ``records`` must carry ``channel_variant`` (the field with quotes deleted
    but not stripped).  Variants are counted first, so the per-canonical
    window sees one row per distinct variant.
    """
    variants = records.groupBy(F.col("channel_variant").alias("variant")).agg(F.count(F.lit(1)).alias("record_count"))
    canon = variants.select(F.lower(trim_field("variant")).alias("canonical"), "variant", "record_count")
    spread = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    return (
        canon.where(F.col("canonical") != "")
        .withColumn("_variants", spread)
        .where(F.col("_variants") >= 2)
        .select("canonical", "variant", "record_count")
    )


def video_trending_streaks(records: DataFrame) -> DataFrame:
    """Per video, its longest run of consecutive trending days (earliest run on ties).

    Gaps and islands: over a video's distinct days in order, ``day - row
    number`` is constant within a run of consecutive days.  The window sees
    one row per trending day of one video.
    """
    days = records.select("video_id", "trending_day").distinct()
    order = Window.partitionBy("video_id").orderBy("trending_day")
    islands = days.select(
        "video_id", "trending_day",
        F.date_sub("trending_day", F.row_number().over(order)).alias("_run"),
    )
    runs = islands.groupBy("video_id", "_run").agg(
        F.count(F.lit(1)).alias("streak_days"),
        F.min("trending_day").alias("streak_start"),
        F.max("trending_day").alias("streak_end"),
    )
    best = runs.groupBy("video_id").agg(
        F.max_by(F.struct("streak_days", "streak_start", "streak_end"),
                 F.struct(F.col("streak_days"), F.negative(F.unix_date("streak_start")))).alias("_best"),
        F.sum("streak_days").alias("days_trending"),
    )
    return best.select("video_id", "_best.streak_days", "_best.streak_start", "_best.streak_end", "days_trending")


def market_daily_summary(records: DataFrame) -> DataFrame:
    """Per market and trending day: records, distinct videos and their summed views.

    The market is the export file's folder.  Each video counts once per
    market and day, with the views of its winning record there.
    """
    market = F.substring_index("export_file", "/", 1)
    winner = F.max_by(F.col("views"), F.struct("export_file", "line_no"))
    per_video = records.groupBy(market.alias("market"), "trending_day", "video_id").agg(
        F.count(F.lit(1)).alias("_records"), winner.alias("_views")
    )
    return per_video.groupBy("market", "trending_day").agg(
        F.sum("_records").alias("record_count"),
        F.count(F.lit(1)).alias("videos"),
        F.sum("_views").alias("total_views"),
    )


def video_title_changes(records: DataFrame) -> DataFrame:
    """Videos retitled while trending: more than one title among their daily records.

    Uses each day's winning record, so a stale repeat of a day does not
    count as a change.  Columns: the number of distinct titles, and the
    titles on the first and last trending day.
    """
    per_video = daily_records(records).groupBy("video_id").agg(
        F.count_distinct("title").alias("titles"),
        F.min("trending_day").alias("first_day"),
        F.max("trending_day").alias("last_day"),
        F.min_by("title", "trending_day").alias("first_title"),
        F.max_by("title", "trending_day").alias("last_title"),
    )
    return per_video.where(F.col("titles") >= 2)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.  ``{records}`` is replaced by a
# subquery yielding the typed records (with ``value`` and ``channel_variant``).

_DAILY_SQL = """
daily AS (
  SELECT * FROM {records} r
  QUALIFY row_number() OVER (PARTITION BY video_id, trending_day ORDER BY export_file DESC, line_no DESC) = 1
),
latest AS (
  SELECT d.*, f.first_day, f.days_trending FROM daily d
  JOIN (SELECT video_id, min(trending_day) AS first_day, count(*) AS days_trending FROM daily GROUP BY video_id) f
    USING (video_id)
  QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY trending_day DESC) = 1
)
"""

LATEST_VIDEO_STATS_SQL = "WITH" + _DAILY_SQL + """
SELECT video_id, first_day, trending_day AS last_day, days_trending, channel_title, title,
       views, likes, dislikes, comment_count FROM latest
"""

TOP_CHANNELS_BY_LATEST_VIEWS_SQL = "WITH" + _DAILY_SQL + """
SELECT CAST(row_number() OVER (ORDER BY total_views DESC, channel_title) AS INTEGER) AS rank, *
FROM (SELECT channel_title, CAST(sum(views) AS BIGINT) AS total_views, count(*) AS videos
      FROM latest GROUP BY channel_title) t
ORDER BY total_views DESC, channel_title LIMIT 10
"""

LONGEST_TRENDING_VIDEOS_SQL = "WITH" + _DAILY_SQL + """
SELECT CAST(row_number() OVER (ORDER BY days_trending DESC, video_id) AS INTEGER) AS rank,
       video_id, days_trending, first_day, trending_day AS last_day
FROM latest ORDER BY days_trending DESC, video_id LIMIT 10
"""

CATEGORY_VIEW_TOTALS_SQL = "WITH" + _DAILY_SQL + """
SELECT t.category_id, c.title, t.videos, t.total_views
FROM (SELECT category_id, count(*) AS videos, CAST(sum(views) AS BIGINT) AS total_views
      FROM latest GROUP BY category_id) t
LEFT JOIN category_names c ON t.category_id = c.category_id
"""

CHANNEL_ENGAGEMENT_SQL = "WITH" + _DAILY_SQL + """
SELECT channel_title, count(*) AS videos,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(dislikes) AS BIGINT) AS dislikes, CAST(sum(comment_count) AS BIGINT) AS comment_count,
       CASE WHEN sum(views) <> 0 THEN CAST(sum(likes) AS DOUBLE) / CAST(sum(views) AS DOUBLE) END AS like_rate
FROM latest GROUP BY channel_title
"""

VIDEO_VIEW_GROWTH_SQL = "WITH" + _DAILY_SQL + """
SELECT video_id, min(trending_day) AS first_day, max(trending_day) AS last_day,
       arg_min(views, trending_day) AS first_views, arg_max(views, trending_day) AS last_views,
       arg_max(views, trending_day) - arg_min(views, trending_day) AS gain
FROM daily GROUP BY video_id HAVING count(*) >= 2
"""

PUBLISH_TO_TREND_LAG_SQL = "WITH" + _DAILY_SQL + """
SELECT CAST(lag_days AS INTEGER) AS lag_days, count(*) AS videos FROM (
  SELECT date_diff('day', CAST(arg_min_null(publish_time, trending_day) AS DATE), min(trending_day)) AS lag_days,
         arg_min_null(publish_time, trending_day) AS pt
  FROM daily GROUP BY video_id) v
WHERE pt IS NOT NULL GROUP BY lag_days
"""

NEW_TRENDING_VIDEOS_PER_DAY_SQL = """
WITH pairs AS (SELECT DISTINCT video_id, trending_day FROM {records} r),
f AS (SELECT video_id, min(trending_day) AS first_day FROM pairs GROUP BY video_id)
SELECT trending_day,
       count(*) FILTER (WHERE trending_day = first_day) AS new_videos,
       count(*) FILTER (WHERE trending_day <> first_day) AS returning_videos
FROM pairs JOIN f USING (video_id) GROUP BY trending_day
"""

TRENDING_DAY_COUNTS_SQL = """
SELECT trending_day, count(*) AS record_count, count(DISTINCT video_id) AS videos
FROM {records} r GROUP BY trending_day
"""

DAILY_CHANNEL_VIEWS_SQL = """
SELECT trending_day, channel_title, count(*) AS record_count, CAST(sum(views) AS BIGINT) AS total_views
FROM {records} r GROUP BY trending_day, channel_title
"""

DAILY_TOP_CHANNELS_SQL = """
SELECT trending_day, rank, channel_title, total_views FROM (
  SELECT trending_day, channel_title, total_views,
         CAST(row_number() OVER (PARTITION BY trending_day ORDER BY total_views DESC, channel_title) AS INTEGER) AS rank
  FROM (SELECT trending_day, channel_title, CAST(sum(views) AS BIGINT) AS total_views
        FROM {records} r GROUP BY trending_day, channel_title) t) x
WHERE rank <= 10
"""

TOP_VIDEOS_BY_VIEWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY max_views DESC, video_id) AS INTEGER) AS rank,
       video_id, title, channel_title, max_views FROM (
  SELECT video_id, title, channel_title, views AS max_views FROM {records} r
  QUALIFY row_number() OVER (PARTITION BY video_id
                             ORDER BY views DESC, trending_day DESC, export_file DESC, line_no DESC) = 1) t
ORDER BY max_views DESC, video_id LIMIT 10
"""

TOP_TAGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY videos DESC, tag) AS INTEGER) AS rank, tag, videos FROM (
  SELECT tag, count(DISTINCT video_id) AS videos FROM (
    SELECT video_id, unnest(tags) AS tag FROM {records} r) u
  WHERE tag <> '' GROUP BY tag) t
ORDER BY videos DESC, tag LIMIT 10
"""

RELATED_TAGS_SQL = """
WITH tagged AS (
  SELECT DISTINCT video_id, tag FROM (SELECT video_id, unnest(tags) AS tag FROM {records} r) u WHERE tag <> ''
)
SELECT a.tag, CAST(row_number() OVER (PARTITION BY a.tag ORDER BY count(*) DESC, b.tag) AS INTEGER) AS rank, b.tag AS related_tag, count(*) AS videos
FROM tagged a JOIN tagged b ON a.video_id = b.video_id AND a.tag <> b.tag
GROUP BY a.tag, b.tag QUALIFY rank <= 10
"""

REPEATED_VIDEO_DAYS_SQL = """
SELECT video_id, trending_day, count(*) AS record_count, count(DISTINCT value) AS distinct_lines,
       count(DISTINCT export_file) AS files
FROM {records} r GROUP BY video_id, trending_day HAVING count(*) >= 2
"""

CHANNEL_NAME_VARIANTS_SQL = """
SELECT canonical, variant, record_count FROM (
  SELECT lower(regexp_replace(channel_variant, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS canonical,
         channel_variant AS variant, count(*) AS record_count
  FROM {records} r GROUP BY channel_variant) v
WHERE canonical <> ''
QUALIFY count(*) OVER (PARTITION BY canonical) >= 2
"""

VIDEO_TRENDING_STREAKS_SQL = """
WITH days AS (SELECT DISTINCT video_id, trending_day FROM {records} r),
islands AS (
  SELECT video_id, trending_day,
         trending_day - CAST(row_number() OVER (PARTITION BY video_id ORDER BY trending_day) AS INTEGER) AS run
  FROM days
),
runs AS (
  SELECT video_id, count(*) AS streak_days, min(trending_day) AS streak_start, max(trending_day) AS streak_end
  FROM islands GROUP BY video_id, run
)
SELECT video_id, streak_days, streak_start, streak_end,
       CAST(sum(streak_days) OVER (PARTITION BY video_id) AS BIGINT) AS days_trending
FROM runs
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY streak_days DESC, streak_start) = 1
"""

MARKET_DAILY_SUMMARY_SQL = """
SELECT market, trending_day, CAST(sum(n) AS BIGINT) AS record_count, count(*) AS videos,
       CAST(sum(v) AS BIGINT) AS total_views
FROM (
  SELECT split_part(export_file, '/', 1) AS market, trending_day, video_id, count(*) AS n,
         arg_max(views, (export_file, line_no)) AS v
  FROM {records} r GROUP BY 1, 2, 3) t
GROUP BY market, trending_day
"""

VIDEO_TITLE_CHANGES_SQL = "WITH" + _DAILY_SQL + """
SELECT video_id, count(DISTINCT title) AS titles, min(trending_day) AS first_day, max(trending_day) AS last_day,
       arg_min_null(title, trending_day) AS first_title, arg_max_null(title, trending_day) AS last_title
FROM daily GROUP BY video_id HAVING count(DISTINCT title) >= 2
"""


def _over_records(template: str) -> str:
    from trendrank.plans.records import TRENDING_RECORDS_SQL

    return template.replace("{records}", f"({TRENDING_RECORDS_SQL})")


LATEST_VIDEO_STATS_SQL = _over_records(LATEST_VIDEO_STATS_SQL)
TOP_CHANNELS_BY_LATEST_VIEWS_SQL = _over_records(TOP_CHANNELS_BY_LATEST_VIEWS_SQL)
LONGEST_TRENDING_VIDEOS_SQL = _over_records(LONGEST_TRENDING_VIDEOS_SQL)
CATEGORY_VIEW_TOTALS_SQL = _over_records(CATEGORY_VIEW_TOTALS_SQL)
CHANNEL_ENGAGEMENT_SQL = _over_records(CHANNEL_ENGAGEMENT_SQL)
VIDEO_VIEW_GROWTH_SQL = _over_records(VIDEO_VIEW_GROWTH_SQL)
PUBLISH_TO_TREND_LAG_SQL = _over_records(PUBLISH_TO_TREND_LAG_SQL)
NEW_TRENDING_VIDEOS_PER_DAY_SQL = _over_records(NEW_TRENDING_VIDEOS_PER_DAY_SQL)
TRENDING_DAY_COUNTS_SQL = _over_records(TRENDING_DAY_COUNTS_SQL)
DAILY_CHANNEL_VIEWS_SQL = _over_records(DAILY_CHANNEL_VIEWS_SQL)
DAILY_TOP_CHANNELS_SQL = _over_records(DAILY_TOP_CHANNELS_SQL)
TOP_VIDEOS_BY_VIEWS_SQL = _over_records(TOP_VIDEOS_BY_VIEWS_SQL)
TOP_TAGS_SQL = _over_records(TOP_TAGS_SQL)
RELATED_TAGS_SQL = _over_records(RELATED_TAGS_SQL)
REPEATED_VIDEO_DAYS_SQL = _over_records(REPEATED_VIDEO_DAYS_SQL)
CHANNEL_NAME_VARIANTS_SQL = _over_records(CHANNEL_NAME_VARIANTS_SQL)
VIDEO_TRENDING_STREAKS_SQL = _over_records(VIDEO_TRENDING_STREAKS_SQL)
MARKET_DAILY_SUMMARY_SQL = _over_records(MARKET_DAILY_SUMMARY_SQL)
VIDEO_TITLE_CHANGES_SQL = _over_records(VIDEO_TITLE_CHANGES_SQL)
