"""The words that set a channel's videos apart from all others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendrank.operators.merge import newest_per_key
from trendrank.operators.ranking import top_k_per_group

WORD = r"[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*+"


def words_of(texts: Column) -> Column:
    """The distinct words of an array of texts, in lower case: letters, marks and digits from a letter or digit on."""
    found = F.regexp_extract_all(F.array_join(texts, " "), F.lit(WORD), 0)
    return F.array_distinct(F.transform(found, F.lower))


def channel_keywords(records: DataFrame, k: int = 10) -> DataFrame:
    """Per channel, its ``k`` words with the highest score: ``channel_title, rank, word, videos, score``.

    Each video counts once, with the title and tags of its latest record.  The
    score multiplies the share of the channel's videos that have the word with
    the share of the word's videos that are the channel's.
    """
    videos = newest_per_key(
        records.select("video_id", "trending_day", "export_file", "line_no", "channel_title", "title", "tags"),
        ["video_id"], ["trending_day", "export_file", "line_no"])
    words = words_of(F.concat(F.array(F.coalesce("title", F.lit(""))), F.coalesce("tags", F.array().cast("array<string>"))))
    # The null word counts a channel's videos in the same pass.
    listed = videos.select("channel_title", F.explode(F.concat(F.array(F.lit(None).cast("string")), words)).alias("word"))
    counted = listed.groupBy("channel_title", "word").agg(F.count(F.lit(1)).alias("videos"))
    sizes = counted.where("word is null").select("channel_title", F.col("videos").alias("of_channel"))
    everywhere = counted.where("word is not null").groupBy("word").agg(F.sum("videos").alias("of_word"))
    both = counted.join(everywhere, "word").join(sizes, "channel_title")
    # Within a channel its own size doesn't change the order; without it more equal fractions stay exactly equal.
    squared = F.col("videos").cast("double") * F.col("videos")
    score = squared / (F.col("of_channel").cast("double") * F.col("of_word"))
    scored = both.select("channel_title", "word", "videos", (squared / F.col("of_word")).alias("apart"), score.alias("score"))
    return top_k_per_group(scored, "channel_title", "apart", "word", k).select("channel_title", "rank", "word", "videos", "score")


# ---------------------------------------------------------------------------
# DuckDB statement, over a view ``export_lines``.

def _over_records(template: str) -> str:
    from trendrank.plans.records import TRENDING_RECORDS_SQL

    return template.replace("{records}", f"({TRENDING_RECORDS_SQL})")


CHANNEL_KEYWORDS_SQL = _over_records(r"""
WITH videos AS (
  SELECT video_id, channel_title, title, tags FROM {records} r
  QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY trending_day DESC, export_file DESC, line_no DESC) = 1
),
words AS (
  SELECT DISTINCT video_id, channel_title, lower(unnest(regexp_extract_all(title || ' ' || array_to_string(tags, ' '), '[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*'))) AS word
  FROM videos
),
counts AS (
  SELECT channel_title, word, count(*) AS videos, sum(count(*)) OVER (PARTITION BY word) AS w FROM words GROUP BY channel_title, word
)
SELECT channel_title, CAST(row_number() OVER (PARTITION BY channel_title ORDER BY CAST(videos * videos AS DOUBLE) / w DESC, word) AS INTEGER) AS rank,
       word, videos, CAST(videos * videos AS DOUBLE) / CAST(c * w AS DOUBLE) AS score
FROM counts JOIN (SELECT channel_title, count(*) AS c FROM videos GROUP BY channel_title) s USING (channel_title)
QUALIFY rank <= 10
""")
