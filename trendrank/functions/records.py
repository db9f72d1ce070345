"""Column expressions that type the fields of a trending record.

Each function takes one cleaned field (quotes deleted, blanks stripped) and
returns a typed column, ``null`` or ``0`` where the text is not acceptable.
All of them are plain Spark expressions, so Spark evaluates them in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendrank.functions.fields import parse_long

# The export header, in field order.
EXPORT_COLUMNS = (
    "video_id",
    "trending_date",
    "title",
    "channel_title",
    "category_id",
    "publish_time",
    "tags",
    "views",
    "likes",
    "dislikes",
    "comment_count",
    "thumbnail_link",
    "comments_disabled",
    "ratings_disabled",
    "video_error_or_removed",
    "description",
)

# The exact header line of an export.
EXPORT_HEADER = ",".join(EXPORT_COLUMNS)

# Declared schema of a typed trending record, in output order.  Nothing is
# inferred: every line is split by position and typed by these rules.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("export_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("video_id", T.StringType()),
        T.StructField("trending_day", T.DateType()),
        T.StructField("title", T.StringType()),
        T.StructField("channel_title", T.StringType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("dislikes", T.LongType()),
        T.StructField("comment_count", T.LongType()),
        T.StructField("thumbnail_link", T.StringType()),
        T.StructField("comments_disabled", T.BooleanType()),
        T.StructField("ratings_disabled", T.BooleanType()),
        T.StructField("video_error_or_removed", T.BooleanType()),
        T.StructField("description", T.StringType()),
    ]
)

RECORD_COLUMNS = tuple(f.name for f in RECORD_SCHEMA.fields)

# Video ids are 11 characters of the URL-safe base64 alphabet.
VIDEO_ID_SHAPE = r"\A[A-Za-z0-9_-]{11}\z"

# Trending dates are written yy.dd.mm (year, day, month).
TRENDING_DATE_SHAPE = r"\A[0-9]{2}\.[0-9]{2}\.[0-9]{2}\z"

# Publish times are UTC instants written yyyy-mm-ddThh:mm:ss.fffZ.
PUBLISH_TIME_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"

# Tag lists with no tags.
NO_TAGS = ("[none]", "")


def is_video_id(text: Column) -> Column:
    return F.coalesce(text.rlike(VIDEO_ID_SHAPE), F.lit(False))


def trending_day(text: Column) -> Column:
    """``yy.dd.mm`` to a DATE in 20yy; null unless it is a real calendar date."""
    iso = F.concat(F.lit("20"), F.substr(text, F.lit(1), F.lit(2)), F.lit("-"),
                   F.substr(text, F.lit(7), F.lit(2)), F.lit("-"), F.substr(text, F.lit(4), F.lit(2)))
    return F.when(text.rlike(TRENDING_DATE_SHAPE), F.try_to_date(iso, "yyyy-MM-dd"))


def publish_instant(text: Column) -> Column:
    """``yyyy-mm-ddThh:mm:ss.fffZ`` to a TIMESTAMP (an absolute UTC instant)."""
    return F.when(text.rlike(PUBLISH_TIME_SHAPE), F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")))


def category_id(text: Column) -> Column:
    """All ASCII digits to BIGINT, otherwise null."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def tag_list(text: Column) -> Column:
    """``a|b|c`` to an array of the parts; ``[none]`` or empty gives no tags."""
    return F.when(text.isin(*NO_TAGS), F.array().cast("array<string>")).otherwise(F.split(text, r"\|", -1))


def flag(text: Column) -> Column:
    """``true``/``false`` in any case to BOOLEAN, anything else to null."""
    lowered = F.lower(text)
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def count_value(text: Column) -> Column:
    """Signed 64-bit count; anything else gives 0."""
    return parse_long(text)


def typed_fields(field: list[Column]) -> list[Column]:
    """The typed columns of a record, from ``video_id`` on, from its sixteen cleaned fields."""
    return [
        field[0].alias("video_id"),
        trending_day(field[1]).alias("trending_day"),
        field[2].alias("title"),
        field[3].alias("channel_title"),
        category_id(field[4]).alias("category_id"),
        publish_instant(field[5]).alias("publish_time"),
        tag_list(field[6]).alias("tags"),
        *[count_value(field[i]).alias(name) for i, name in enumerate(("views", "likes", "dislikes", "comment_count"), 7)],
        field[11].alias("thumbnail_link"),
        *[flag(field[i]).alias(name) for i, name in enumerate(("comments_disabled", "ratings_disabled", "video_error_or_removed"), 12)],
        field[15].alias("description"),
    ]


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
