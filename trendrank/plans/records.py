"""Parse export lines into typed trending records, with a quarantine.

A record is one physical line; continuation lines of a multi-line field are
never rejoined, so they land in the quarantine.  Each line is judged alone:

1. one leading U+FEFF is removed;
2. ``blank``: nothing is left after stripping U+0000..U+0020;
3. ``header``: the line starts with ``video_id,``;
4. ``field_count``: the dialect split does not give exactly 16 fields;
5. ``video_id``: field 1 (quotes deleted, blanks stripped) is not 11
   characters of ``A-Z a-z 0-9 - _``;
6. ``trending_date``: field 2 is not a real ``yy.dd.mm`` date in 20yy.

The first rule that applies is the line's rejection reason; a line that
passes them all is a record.  Judging is a projection with no exchange, so
the records and the quarantine are two filters over the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendrank.functions.fields import HEADER_PREFIX, SIGNED_DIGITS, clean_field, split_fields_raw, trim_field, unquote
from trendrank.functions.records import RECORD_COLUMNS, is_video_id, trending_day, typed_fields
from trendrank.operators.staging import computed_once, stored
from trendrank.sources.tables import as_line_table

BYTE_ORDER_MARK = "\ufeff"
EXPORT_FIELD_COUNT = 16
REASONS = ("blank", "header", "field_count", "video_id", "trending_date")


def _without_bom(value):
    return F.when(value.startswith(BYTE_ORDER_MARK), F.substr(value, F.lit(2))).otherwise(value)


def classify_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every line with its typed record columns and ``reason`` (null for records).

    Also carries ``value`` (the line unchanged), ``channel_variant`` (the
    channel field with quotes deleted but not stripped), ``views_parsed``
    (whether the views field was a valid 64-bit integer), and the ``keep``
    columns.
    """
    staged = lines.select("export_file", "line_no", "value", *keep, _without_bom(F.col("value")).alias("_body"))
    split = staged.select("*", split_fields_raw("_body").alias("_fields"))
    field = [clean_field(F.get("_fields", i)) for i in range(EXPORT_FIELD_COUNT)]
    cleaned = split.select(
        "export_file", "line_no", "value", *keep, "_body",
        F.size("_fields").alias("_n"),
        *[f.alias(f"_f{i}") for i, f in enumerate(field)],
        unquote(F.get("_fields", 3)).alias("channel_variant"),
    )
    f = [F.col(f"_f{i}") for i in range(EXPORT_FIELD_COUNT)]
    day = trending_day(f[1])
    reason = (
        F.when(trim_field("_body") == F.lit(""), F.lit("blank"))
        .when(F.col("_body").startswith(HEADER_PREFIX), F.lit("header"))
        .when(F.col("_n") != EXPORT_FIELD_COUNT, F.lit("field_count"))
        .when(~is_video_id(f[0]), F.lit("video_id"))
        .when(day.isNull(), F.lit("trending_date"))
    )
    judged = cleaned.select(
        "export_file",
        "line_no",
        *typed_fields(f),
        "value",
        *keep,
        "channel_variant",
        reason.alias("reason"),
        F.coalesce(f[7].rlike(SIGNED_DIGITS) & f[7].try_cast("bigint").isNotNull(), F.lit(False)).alias("views_parsed"),
    )
    return computed_once(judged)


def valid_records(lines: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The typed trending records plus the ``extra`` judging columns."""
    return classify_lines(lines).where(F.col("reason").isNull()).select(*RECORD_COLUMNS, *extra)


def parse_trending_export(lines: DataFrame) -> DataFrame:
    """The typed trending records, one per valid line, repeats kept."""
    return classify_lines(lines).where(F.col("reason").isNull()).select(*RECORD_COLUMNS)


def export_rejected_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: ``export_file, line_no, value, reason`` for every non-record line."""
    return classify_lines(lines).where(F.col("reason").isNotNull()).select("export_file", "line_no", "value", "reason")


def export_quality_summary(lines: DataFrame) -> DataFrame:
    """Per export file: line counts by outcome, delivery time and repeated rows.

    ``lines`` must carry ``ingested_at``.  Outcome counts come from one
    aggregate per file over the judged lines, partial in every task, so only
    a few counters per file are shuffled.  Copies of a line share its
    ``(export_file, line_no)``, so repeated rows are counted from those two
    key columns alone, without parsing; the two per-file tables are joined.
    """
    judged = classify_lines(lines)
    reason = F.col("reason")
    count_if = F.count_if
    outcomes = judged.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("total_lines"),
        count_if(reason.isNull()).alias("valid_rows"),
        count_if(reason == "blank").alias("blank_lines"),
        count_if(reason == "header").alias("header_lines"),
        count_if(reason == "field_count").alias("bad_field_count"),
        count_if(reason == "video_id").alias("bad_video_id"),
        count_if(reason == "trending_date").alias("bad_trending_date"),
        count_if(reason.isNull() & ~F.col("views_parsed")).alias("unparsed_views"),
    )
    copies = lines.groupBy("export_file", "line_no").agg(
        F.count(F.lit(1)).alias("_copies"), F.min("ingested_at").alias("_ingested_at")
    )
    deliveries = copies.groupBy("export_file").agg(
        F.min("_ingested_at").alias("ingested_at"), F.sum(F.col("_copies") - 1).alias("duplicate_rows")
    )
    week = F.regexp_extract("export_file", r"trending_([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return outcomes.join(deliveries, "export_file").select(
        "export_file",
        F.substring_index("export_file", "/", 1).alias("market"),
        F.when(week != "", F.try_to_date(week, "yyyy-MM-dd")).alias("week_start"),
        "ingested_at", "total_lines", "valid_rows", "blank_lines", "header_lines", "bad_field_count",
        "bad_video_id", "bad_trending_date", "unparsed_views", "duplicate_rows",
    )


def late_export_files(lines: DataFrame) -> DataFrame:
    """Export files delivered after a later week's file of the same market.

    ``lines`` must carry ``ingested_at``.  Per file: market, week_start and
    the earliest ingested_at; ``next_delivery`` is the earliest delivery of
    any file of the same market for a later week, and ``late`` says whether
    this file arrived after it.  Files without a known week or delivery time
    are listed with ``late`` null.  The window runs over one row per file.
    """
    week = F.regexp_extract("export_file", r"trending_([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    files = lines.groupBy("export_file").agg(F.min("ingested_at").alias("ingested_at")).select(
        "export_file",
        F.substring_index("export_file", "/", 1).alias("market"),
        F.when(week != "", F.try_to_date(week, "yyyy-MM-dd")).alias("week_start"),
        "ingested_at",
    )
    per_week = files.groupBy("market", "week_start").agg(F.min("ingested_at").alias("_week_first"))
    following = Window.partitionBy("market").orderBy("week_start").rowsBetween(1, Window.unboundedFollowing)
    next_delivery = per_week.where(F.col("week_start").isNotNull()).select(
        "market", "week_start", F.min("_week_first").over(following).alias("next_delivery")
    )
    joined = files.join(next_delivery, ["market", "week_start"], "left")
    late = F.when(F.col("ingested_at").isNotNull() & F.col("next_delivery").isNotNull(),
                  F.col("ingested_at") > F.col("next_delivery"))
    return joined.select("export_file", "market", "week_start", "ingested_at", "next_delivery", late.alias("late"))


def run_parse_trending_export(spark: SparkSession, input_path: str, records_path: str, quarantine_path: str,
                              mode: str = "errorifexists") -> None:
    """Write the typed records and the quarantine of an export-line table as Parquet tables.

    Each line is parsed once: the judged lines are stored, and both tables are taken from there.
    """
    rejected = F.col("reason").isNotNull()
    judged = classify_lines(as_line_table(spark.read.parquet(input_path))).select(*RECORD_COLUMNS, F.when(rejected, F.col("value")).alias("value"), "reason")
    judged = stored(judged, "judged-lines")
    judged.where(~rejected).select(*RECORD_COLUMNS).write.mode(mode).parquet(records_path)
    judged.where(rejected).select("export_file", "line_no", "value", "reason").write.mode(mode).parquet(quarantine_path)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over a view ``export_lines``.

_F = r"""regexp_replace(replace(f[{i}], '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"""


def _fld(i: int) -> str:
    return _F.format(i=i)


def _count_sql(i: int) -> str:
    e = _fld(i)
    return f"CASE WHEN regexp_full_match({e}, '[+-]?[0-9]+') THEN coalesce(TRY_CAST({e} AS BIGINT), 0) ELSE 0 END"


def _flag_sql(i: int) -> str:
    e = _fld(i)
    return f"CASE lower({e}) WHEN 'true' THEN true WHEN 'false' THEN false END"


CLASSIFIED_LINES_SQL = f"""
SELECT *,
  CASE WHEN regexp_replace(body, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') = '' THEN 'blank'
       WHEN starts_with(body, 'video_id,') THEN 'header'
       WHEN len(f) <> 16 THEN 'field_count'
       WHEN NOT regexp_full_match({_fld(1)}, '[A-Za-z0-9_-]{{11}}') THEN 'video_id'
       WHEN tday IS NULL THEN 'trending_date'
  END AS reason
FROM (
  SELECT *,
    CASE WHEN regexp_full_match({_fld(2)}, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{2}}')
         THEN TRY_CAST(try_strptime('20' || substr({_fld(2)}, 1, 2) || '-' || substr({_fld(2)}, 7, 2) || '-' || substr({_fld(2)}, 4, 2), '%Y-%m-%d') AS DATE)
    END AS tday
  FROM (
    SELECT export_file, line_no, v AS value, ingested_at, body,
           regexp_extract_all(',' || body, ',((?:[^,"]+|"[^"]*"?)*)', 1) AS f
    FROM (SELECT export_file, line_no, coalesce(value, '') AS v, ingested_at,
                 CASE WHEN starts_with(coalesce(value, ''), chr(65279)) THEN substr(coalesce(value, ''), 2)
                      ELSE coalesce(value, '') END AS body
          FROM export_lines) a
  ) b
) c
"""

TRENDING_RECORDS_SQL = f"""
SELECT export_file, line_no,
  {_fld(1)} AS video_id,
  tday AS trending_day,
  {_fld(3)} AS title,
  {_fld(4)} AS channel_title,
  CASE WHEN regexp_full_match({_fld(5)}, '[0-9]+') THEN TRY_CAST({_fld(5)} AS BIGINT) END AS category_id,
  CASE WHEN regexp_full_match({_fld(6)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{3}}Z')
       THEN CAST(try_strptime({_fld(6)}, '%Y-%m-%dT%H:%M:%S.%gZ') AS TIMESTAMP) END AS publish_time,
  CASE WHEN {_fld(7)} IN ('[none]', '') THEN []::VARCHAR[] ELSE string_split({_fld(7)}, '|') END AS tags,
  {_count_sql(8)} AS views,
  {_count_sql(9)} AS likes,
  {_count_sql(10)} AS dislikes,
  {_count_sql(11)} AS comment_count,
  {_fld(12)} AS thumbnail_link,
  {_flag_sql(13)} AS comments_disabled,
  {_flag_sql(14)} AS ratings_disabled,
  {_flag_sql(15)} AS video_error_or_removed,
  {_fld(16)} AS description,
  regexp_full_match({_fld(8)}, '[+-]?[0-9]+') AND TRY_CAST({_fld(8)} AS BIGINT) IS NOT NULL AS views_parsed,
  value,
  replace(f[4], '"', '') AS channel_variant
FROM ({CLASSIFIED_LINES_SQL}) classified
WHERE reason IS NULL
"""

PARSE_TRENDING_EXPORT_SQL = f"""
SELECT {", ".join(RECORD_COLUMNS)} FROM ({TRENDING_RECORDS_SQL}) r
"""

EXPORT_REJECTED_LINES_SQL = f"""
SELECT export_file, line_no, value, reason FROM ({CLASSIFIED_LINES_SQL}) c WHERE reason IS NOT NULL
"""

EXPORT_QUALITY_SUMMARY_SQL = f"""
WITH c AS ({CLASSIFIED_LINES_SQL}),
v AS (SELECT export_file, line_no, views_parsed FROM ({TRENDING_RECORDS_SQL}) r),
dup AS (SELECT export_file, CAST(sum(n - 1) AS BIGINT) AS duplicate_rows
        FROM (SELECT export_file, line_no, value, ingested_at, count(*) AS n FROM export_lines
              GROUP BY export_file, line_no, value, ingested_at) g GROUP BY export_file)
SELECT c.export_file,
  split_part(c.export_file, '/', 1) AS market,
  TRY_CAST(nullif(regexp_extract(c.export_file, 'trending_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), '') AS DATE) AS week_start,
  CAST(min(ingested_at) AS TIMESTAMP) AS ingested_at,
  count(*) AS total_lines,
  count(*) FILTER (WHERE reason IS NULL) AS valid_rows,
  count(*) FILTER (WHERE reason = 'blank') AS blank_lines,
  count(*) FILTER (WHERE reason = 'header') AS header_lines,
  count(*) FILTER (WHERE reason = 'field_count') AS bad_field_count,
  count(*) FILTER (WHERE reason = 'video_id') AS bad_video_id,
  count(*) FILTER (WHERE reason = 'trending_date') AS bad_trending_date,
  (SELECT count(*) FROM v WHERE v.export_file = c.export_file AND NOT v.views_parsed) AS unparsed_views,
  any_value(dup.duplicate_rows) AS duplicate_rows
FROM c JOIN dup ON c.export_file = dup.export_file
GROUP BY c.export_file
"""

LATE_EXPORT_FILES_SQL = """
WITH files AS (
  SELECT export_file, split_part(export_file, '/', 1) AS market,
         TRY_CAST(nullif(regexp_extract(export_file, 'trending_([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE) AS week_start,
         min(ingested_at) AS ingested_at
  FROM export_lines GROUP BY export_file
)
SELECT f.export_file, f.market, f.week_start, CAST(f.ingested_at AS TIMESTAMP) AS ingested_at,
       CAST((SELECT min(g.ingested_at) FROM files g
             WHERE g.market = f.market AND g.week_start > f.week_start) AS TIMESTAMP) AS next_delivery,
       CASE WHEN f.ingested_at IS NOT NULL AND f.week_start IS NOT NULL
                 AND (SELECT min(g.ingested_at) FROM files g WHERE g.market = f.market AND g.week_start > f.week_start) IS NOT NULL
            THEN f.ingested_at > (SELECT min(g.ingested_at) FROM files g WHERE g.market = f.market AND g.week_start > f.week_start)
       END AS late
FROM files f
"""
