"""The line-level jobs: publish-time normalization and the two rankings.

Input is a line table ``export_file, line_no, value`` (one row per physical
line of an export).  The rankings re-split the normalized *lines*, so a cut
that leaves an open quote in a publish time (``"2024-01-0``) swallows the
later fields of that line: its views read as 0 and its date does not count.
Nothing is deduplicated; a video on several lines counts once per line.

Plans:

* normalization is a single projection (no exchange);
* per-key totals are partial + final hash aggregates around one exchange;
* the reports add a ``TakeOrderedAndProject`` of ten rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendrank.functions.fields import (
    HEADER_PREFIX,
    clean_field,
    format_channel_report,
    format_date_report,
    is_date_shaped,
    leading_fields_raw,
    parse_long,
)
from trendrank.operators.headers import first_line
from trendrank.operators.normalize import normalize_value
from trendrank.operators.ranking import top_k, top_k_per_group, top_k_with_ties

# Positions (0-based) of the fields the rankings read, and their defaults.
CHANNEL_INDEX = 3
PUBLISH_TIME_INDEX = 5
VIEWS_INDEX = 7
UNKNOWN_CHANNEL = "UNKNOWN"
DATE_WIDTH = 10
REPORT_SIZE = 10


def normalize_publish_time(lines: DataFrame, index: int = PUBLISH_TIME_INDEX, width: int = DATE_WIDTH,
                           header_prefix: str = HEADER_PREFIX) -> DataFrame:
    """Cut the publish-time field of every line to its first ``width`` characters.

    Header lines (starting with ``header_prefix``) pass unchanged; so do lines
    with too few fields and fields already short enough.  One row out per row
    in, with every other column kept: a map-only plan.
    """
    return normalize_value(lines, "value", index, width, header_prefix)


def line_facts(lines: DataFrame, header: Column | str | None = None, normalized: bool = False, find_header: bool = True,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """What the rankings read from each line, from one split of its leading fields.

    Columns: ``counted`` (false for header lines), ``channel_title``,
    ``views``, ``publish_date`` (null unless the line is counted and its
    publish-time field is date-shaped), ``video_id`` (field 1, cleaned) and
    the ``keep`` columns.

    Lines are normalized first unless ``normalized``.  The header is the
    given text or column, else (with ``find_header``) the first line.  Header lines
    are flagged rather than filtered out: a filter here would be pushed below
    the normalization and split and make Spark evaluate them twice, so the
    aggregates below skip uncounted lines instead.
    """
    prepared = lines if normalized else normalize_publish_time(lines)
    if header is None and find_header:
        header = first_line(prepared)
    counted = F.lit(True) if header is None else ~F.col("value").eqNullSafe(F.lit(header))
    width = max(CHANNEL_INDEX, PUBLISH_TIME_INDEX, VIEWS_INDEX) + 1
    split = prepared.select(*keep, leading_fields_raw("value", width).alias("_fields"), counted.alias("counted"))
    n = F.size("_fields")
    date = F.when(n > PUBLISH_TIME_INDEX, clean_field(F.get("_fields", PUBLISH_TIME_INDEX)))
    return split.select(
        *keep,
        "counted",
        F.when(n > CHANNEL_INDEX, clean_field(F.get("_fields", CHANNEL_INDEX))).otherwise(F.lit(UNKNOWN_CHANNEL)).alias("channel_title"),
        F.when(n > VIEWS_INDEX, parse_long(clean_field(F.get("_fields", VIEWS_INDEX)))).otherwise(F.lit(0).cast("bigint")).alias("views"),
        F.when(F.col("counted") & is_date_shaped(date), date).alias("publish_date"),
        clean_field(F.get("_fields", 0)).alias("video_id"),
    )


def totals_per_channel(facts: DataFrame) -> DataFrame:
    """``channel_title, total_views, line_count`` over the counted lines of ``line_facts``."""
    counted = F.col("counted")
    totals = facts.groupBy("channel_title").agg(
        F.sum(F.when(counted, F.col("views"))).alias("total_views"),
        F.count_if(counted).alias("line_count"),
    )
    return totals.where(F.col("line_count") > 0)


def counts_per_publish_date(facts: DataFrame) -> DataFrame:
    """``publish_date, video_count`` over the counting lines of ``line_facts``."""
    counts = facts.groupBy("publish_date").agg(F.count("publish_date").alias("video_count"))
    return counts.where(F.col("video_count") > 0)


def channel_view_totals(lines: DataFrame, header: str | None = None, normalized: bool = False) -> DataFrame:
    """Summed views and line counts for every channel over normalized lines."""
    return totals_per_channel(line_facts(lines, header, normalized))


def top_channels(lines: DataFrame, header: str | None = None, k: int = REPORT_SIZE, normalized: bool = False) -> DataFrame:
    """The ``k`` channels with the most summed views: ``rank, channel_title, total_views``."""
    totals = channel_view_totals(lines, header, normalized).select("channel_title", "total_views")
    return top_k(totals, "total_views", "channel_title", k)


def top_channels_raw_export(lines: DataFrame, header: str | None = None, k: int = REPORT_SIZE) -> DataFrame:
    """The channel ranking run on lines as given, with no normalization first."""
    return top_channels(lines, header, k, normalized=True)


def top_channels_with_ties(lines: DataFrame, header: str | None = None, k: int = REPORT_SIZE) -> DataFrame:
    """Channels ranked at most ``k`` by summed views, every tie at the cut kept."""
    totals = channel_view_totals(lines, header).select("channel_title", "total_views")
    return top_k_with_ties(totals, "total_views", k)


def publish_date_counts(lines: DataFrame, header: str | None = None, normalized: bool = False) -> DataFrame:
    """Row counts for every date-shaped publish date over normalized lines."""
    return counts_per_publish_date(line_facts(lines, header, normalized))


def top_publish_dates(lines: DataFrame, header: str | None = None, k: int = REPORT_SIZE, normalized: bool = False) -> DataFrame:
    """The ``k`` publish dates with the most rows: ``rank, publish_date, video_count``."""
    return top_k(publish_date_counts(lines, header, normalized), "video_count", "publish_date", k)


def top_channels_per_publish_date(lines: DataFrame, header: str | None = None, k: int = REPORT_SIZE) -> DataFrame:
    """Per date-shaped publish date, the ``k`` channels with the most summed views."""
    facts = line_facts(lines, header)
    totals = facts.groupBy("publish_date", "channel_title").agg(
        F.sum(F.when(F.col("publish_date").isNotNull(), F.col("views"))).alias("total_views"), F.count("publish_date").alias("_lines")
    )
    dated = totals.where(F.col("_lines") > 0).select("publish_date", "channel_title", "total_views")
    return top_k_per_group(dated, "publish_date", "total_views", "channel_title", k)


def distinct_videos_per_publish_date(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Per publish date: counting lines, and distinct video ids (field 1) among them."""
    facts = line_facts(lines, header).withColumn("video_id", F.when(F.col("publish_date").isNotNull(), F.col("video_id")))
    per_video = facts.groupBy("publish_date", "video_id").agg(F.count("publish_date").alias("_rows"))
    per_date = per_video.groupBy("publish_date").agg(
        F.sum("_rows").alias("video_count"), F.count_if(F.col("_rows") > 0).alias("distinct_videos")
    )
    return per_date.where(F.col("video_count") > 0)


def channel_report_lines(report: DataFrame) -> DataFrame:
    """``rank, value`` lines ``("<channel>",<total>)`` of a channel report."""
    return report.select("rank", format_channel_report("channel_title", "total_views").alias("value"))


def date_report_lines(report: DataFrame) -> DataFrame:
    """``rank, value`` lines ``(<date>, <count>)`` of a publish-date report."""
    return report.select("rank", format_date_report("publish_date", "video_count").alias("value"))


# ---------------------------------------------------------------------------
# The same queries in DuckDB SQL over a view ``export_lines``, used by the
# tests as an independent statement of each result.  DuckDB's regex engine
# has no possessive quantifiers, so its split uses the greedy form, which
# matches the same fields.

SPLIT_SQL = r"""regexp_extract_all(',' || {0}, ',((?:[^,"]+|"[^"]*"?)*)', 1)"""
STRIP_SQL = r"""regexp_replace({0}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"""


def _clean_sql(expr: str) -> str:
    return STRIP_SQL.format(f"replace({expr}, '\"', '')")


def _long_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN coalesce(TRY_CAST({expr} AS BIGINT), 0) ELSE 0 END"


NORMALIZED_LINES_SQL = f"""
SELECT export_file, line_no,
  CASE WHEN starts_with(v, 'video_id,') THEN v
       WHEN len(f) >= 6 AND length(f[6]) >= 10
         THEN array_to_string(f[1:5] || [substr(f[6], 1, 10)] || f[7:], ',')
       ELSE v END AS value
FROM (SELECT export_file, line_no, coalesce(value, '') AS v,
             {SPLIT_SQL.format("coalesce(value, '')")} AS f
      FROM export_lines) s
"""

HEADER_SUBQUERY_SQL = "(SELECT value FROM norm ORDER BY export_file, line_no LIMIT 1)"

_RANKING_LINES_SQL = f"""
WITH norm AS ({NORMALIZED_LINES_SQL}),
body AS (
  SELECT {SPLIT_SQL.format("value")} AS f, value FROM norm
  WHERE value <> {HEADER_SUBQUERY_SQL}
),
per_line AS (
  SELECT CASE WHEN len(f) >= 4 THEN {_clean_sql("f[4]")} ELSE 'UNKNOWN' END AS channel_title,
         CASE WHEN len(f) >= 8 THEN {_long_sql(_clean_sql("f[8]"))} ELSE 0 END AS views,
         CASE WHEN len(f) >= 6 THEN {_clean_sql("f[6]")} END AS d,
         {_clean_sql("f[1]")} AS video_id
  FROM body
),
totals AS (
  SELECT channel_title, CAST(sum(views) AS BIGINT) AS total_views, count(*) AS line_count
  FROM per_line GROUP BY channel_title
),
dated AS (
  SELECT d AS publish_date, channel_title, views, video_id FROM per_line
  WHERE regexp_full_match(d, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
)
"""

NORMALIZE_PUBLISH_TIME_SQL = NORMALIZED_LINES_SQL

CHANNEL_VIEW_TOTALS_SQL = _RANKING_LINES_SQL + "SELECT channel_title, total_views, line_count FROM totals"

TOP_CHANNELS_SQL = _RANKING_LINES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY total_views DESC, channel_title) AS INTEGER) AS rank,
       channel_title, total_views
FROM totals ORDER BY total_views DESC, channel_title LIMIT 10
"""

TOP_CHANNELS_WITH_TIES_SQL = _RANKING_LINES_SQL + """
SELECT * FROM (
  SELECT CAST(rank() OVER (ORDER BY total_views DESC) AS INTEGER) AS rank, channel_title, total_views
  FROM totals) r
WHERE rank <= 10
"""

PUBLISH_DATE_COUNTS_SQL = _RANKING_LINES_SQL + """
SELECT publish_date, count(*) AS video_count FROM dated GROUP BY publish_date
"""

TOP_PUBLISH_DATES_SQL = _RANKING_LINES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, publish_date) AS INTEGER) AS rank,
       publish_date, count(*) AS video_count
FROM dated GROUP BY publish_date ORDER BY video_count DESC, publish_date LIMIT 10
"""

TOP_CHANNELS_PER_PUBLISH_DATE_SQL = _RANKING_LINES_SQL + """
SELECT publish_date, rank, channel_title, total_views FROM (
  SELECT publish_date, channel_title, total_views,
         CAST(row_number() OVER (PARTITION BY publish_date ORDER BY total_views DESC, channel_title) AS INTEGER) AS rank
  FROM (SELECT publish_date, channel_title, CAST(sum(views) AS BIGINT) AS total_views
        FROM dated GROUP BY publish_date, channel_title) t) r
WHERE rank <= 10
"""

DISTINCT_VIDEOS_PER_PUBLISH_DATE_SQL = _RANKING_LINES_SQL + """
SELECT publish_date, count(*) AS video_count, count(DISTINCT video_id) AS distinct_videos
FROM dated GROUP BY publish_date
"""

_NORMALIZING_SQL = f"WITH norm AS ({NORMALIZED_LINES_SQL})"
_AS_GIVEN_SQL = "WITH norm AS (SELECT export_file, line_no, coalesce(value, '') AS value FROM export_lines)"

TOP_CHANNELS_RAW_EXPORT_SQL = TOP_CHANNELS_SQL.replace(_NORMALIZING_SQL, _AS_GIVEN_SQL)

TOP_PUBLISH_DATES_RAW_EXPORT_SQL = TOP_PUBLISH_DATES_SQL.replace(_NORMALIZING_SQL, _AS_GIVEN_SQL)

MERGED_NORMALIZED_FILE_SQL = f"""
SELECT row_number() OVER (ORDER BY export_file, line_no) AS position, value
FROM ({NORMALIZED_LINES_SQL}) n
"""

REFRESH_VIDEO_REPORTS_SQL = f"""
SELECT 'top_channels' AS report, rank, '("' || channel_title || '",' || CAST(total_views AS VARCHAR) || ')' AS value
FROM ({TOP_CHANNELS_SQL}) c
UNION ALL
SELECT 'top_publish_dates' AS report, rank, '(' || publish_date || ', ' || CAST(video_count AS VARCHAR) || ')' AS value
FROM ({TOP_PUBLISH_DATES_SQL}) d
"""
