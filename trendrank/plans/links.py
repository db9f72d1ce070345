"""The sites that video descriptions link to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A scheme and what its site may be made of.  The site is only looked ahead at,
# so a link within it is found as well.
LINK = r"[hH][tT][tT][pP][sS]?://(?=([A-Za-z0-9.-]*+))"


def description_link_sites(records: DataFrame) -> DataFrame:
    """Per linked site, the distinct videos and channel titles that link to it: ``site, videos, channels``.

    A link starts at every ``http://`` or ``https://``, also within another
    link.  Give whole records (``plans.full_records``), so that links on later
    lines of a description count.
    """
    links = records.select("video_id", "channel_title", F.explode(F.array_distinct(F.regexp_extract_all("description", F.lit(LINK), 1))).alias("site"))
    sites = links.withColumn("site", F.lower(F.rtrim("site", F.lit(".")))).where("site != ''")
    return sites.distinct().groupBy("site").agg(F.countDistinct("video_id").alias("videos"), F.countDistinct("channel_title").alias("channels"))


# DuckDB statement of the same, over a view ``export_lines``.  A text cut at its
# schemes gives a piece for each link; what begins the next scheme may belong to the site.
def _over_full_records(body: str) -> str:
    from trendrank.plans.full_records import FULL_TRENDING_RECORDS_SQL

    return body.replace("{records}", f"({FULL_TRENDING_RECORDS_SQL})")


DESCRIPTION_LINK_SITES_SQL = _over_full_records("""
WITH cut AS (
  SELECT video_id, channel_title, regexp_split_to_array(description, '[hH][tT][tT][pP][sS]?://') AS pieces,
         list_concat(regexp_extract_all(description, '[hH][tT][tT][pP][sS]?://'), ['']) AS schemes
  FROM {records} r
), links AS (
  SELECT video_id, channel_title, unnest(list_transform(range(2, len(pieces) + 1), lambda i:
         lower(rtrim(regexp_extract(pieces[i] || schemes[i], '^[A-Za-z0-9.-]*'), '.')))) AS site
  FROM cut
)
SELECT site, count(DISTINCT video_id) AS videos, count(DISTINCT channel_title) AS channels FROM links WHERE site <> '' GROUP BY site
""")
