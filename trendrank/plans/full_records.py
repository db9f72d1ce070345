"""Whole trending records from exports whose quoted fields run over several lines.

Whether a line starts a record depends on all quotes before it in its file, yet
no task has to read a file from its start:

1. each line says whether it ends within a quoted field, once for a line that
   starts a record and once for a line within quotes;
2. the lines of a file are dealt into chunks, and each chunk sums this up for
   all of its lines;
3. a running total over the chunks of a file (one narrow row each) gives the
   state at the start of each chunk, and a running total within each chunk the
   state at the start of each line.

The text is shuffled once, by chunk, so a large file is spread over many tasks.
Only lines of records with several lines are brought together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trendrank.functions.fields import trim_field, unquote
from trendrank.functions.quoting import field_text, leaves_open, quoted_fields
from trendrank.functions.records import RECORD_COLUMNS, is_video_id, trending_day, typed_fields
from trendrank.operators.staging import computed_once
from trendrank.plans.records import BYTE_ORDER_MARK, EXPORT_FIELD_COUNT

CHUNK_LINES = 10_000

FULL_RECORD_COLUMNS = ("export_file", "line_no", "line_count", *RECORD_COLUMNS[2:])

CHUNK = ("export_file", "chunk")

# Copies of a line follow each other in this order.
CHUNK_ORDER = ("line_no", "digest", "opens", "stays_open")


def _judged_lines(lines: DataFrame, chunk_lines: int) -> DataFrame:
    """The lines as CSV text with their chunk and how they leave the quoting.

    ``opens`` is for a line that starts a record, ``stays_open`` for one within quotes.
    """
    value = F.col("value")
    without_return = F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(value)
    opening = (F.col("line_no") == 1) & value.startswith(BYTE_ORDER_MARK)
    text = lines.select("export_file", "line_no", F.when(opening, F.substr(without_return, F.lit(2))).otherwise(without_return).alias("text"))
    return text.select(
        "export_file", "line_no", F.floor(F.col("line_no") / chunk_lines).alias("chunk"), "text", F.xxhash64("text").alias("digest"),
        leaves_open(F.col("text")).alias("opens"), leaves_open(F.col("text"), within_quotes=True).alias("stays_open"),
    )


def _state_before(rows: DataFrame, order: WindowSpec, first: Column) -> DataFrame:
    """Add ``within``: whether a row starts within quotes, where ``first`` holds at the start of the window.

    A row either settles the state whatever it was, or keeps it, or turns it
    over.  So the state is the last settled one, turned over as often as rows
    since then do so.
    """
    up_to, before = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(Window.unboundedPreceding, -1)
    opens, stays_open = F.col("opens"), F.col("stays_open")
    turns = (opens & ~stays_open).cast("int")
    counted = rows.select("*", (F.sum(turns).over(up_to) % 2 == 1).alias("_turned"))
    settled = F.last(F.when(opens == stays_open, opens != F.col("_turned")), ignorenulls=True).over(before)
    turned_before = F.coalesce(F.lag("_turned").over(order), F.lit(False))
    return counted.select(*rows.columns, (F.coalesce(settled, first) != turned_before).alias("within"))


def _chunk_starts(judged: DataFrame) -> DataFrame:
    """Per chunk, whether it starts within quotes (``chunk_within``) and the first line of the record that is open there."""

    def goes_on(so_far: Column, line: Column) -> Column:
        def after(within: Column) -> Column:
            return F.when(within, line["stays_open"]).otherwise(line["opens"])

        def start(within: Column, known: Column) -> Column:
            return F.when(within, known).otherwise(line["line_no"])

        one, two = so_far["opens"], so_far["stays_open"]
        following = F.struct(line["line_no"].alias("line_no"), after(one).alias("opens"), after(two).alias("stays_open"),
                             start(one, so_far["start"]).alias("start"), start(two, so_far["start_within"]).alias("start_within"))
        return F.when(so_far["line_no"].eqNullSafe(line["line_no"]), so_far).otherwise(following)

    none = F.lit(None).cast("bigint")
    begin = F.struct(none.alias("line_no"), F.lit(False).alias("opens"), F.lit(True).alias("stays_open"), none.alias("start"), none.alias("start_within"))
    chunks = judged.groupBy(*CHUNK).agg(F.array_sort(F.collect_set(F.struct(*CHUNK_ORDER))).alias("_lines"))
    summed = chunks.select(*CHUNK, F.aggregate("_lines", begin, goes_on).alias("_sum")).select(*CHUNK, "_sum.*")
    order = Window.partitionBy("export_file").orderBy("chunk")
    known = _state_before(summed, order, F.lit(False))
    start = F.when(F.col("within"), F.col("start_within")).otherwise(F.col("start"))
    return known.select(*CHUNK, F.col("within").alias("chunk_within"),
                        F.last(start, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("chunk_start"))


def record_texts(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """The records of a line table as text: ``export_file, line_no, line_count, text``.

    ``line_no`` is a record's first line.  Lines equal in file and number count
    once; lines need both.  Only records with as many fields as an export has
    are put together, so that a quote left open in another field doesn't gather
    the rest of its file.
    """
    judged = _judged_lines(lines, chunk_lines)
    order = Window.partitionBy(*CHUNK).orderBy(*CHUNK_ORDER)
    once = judged.select("*", F.lag("line_no").over(order).alias("_last")).where("not line_no <=> _last").drop("_last")
    placed = _state_before(once.join(_chunk_starts(judged), [*CHUNK]), order, F.col("chunk_within"))
    first = F.last(F.when(~F.col("within"), F.col("line_no")), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    goes_on = F.when(F.col("within"), F.col("stays_open")).otherwise(F.col("opens"))
    placed = placed.select("export_file", "line_no", "text", "within", goes_on.alias("goes_on"), F.coalesce(first, "chunk_start").alias("start"))

    alone = placed.where("not within and not goes_on").select("export_file", "line_no", F.lit(1).cast("bigint").alias("line_count"), "text")
    record = ("export_file", "start")
    as_fields = F.when(F.col("within"), F.concat(F.lit('"'), "text")).otherwise(F.col("text"))
    commas = F.sum(F.size(quoted_fields(as_fields)) - 1).over(Window.partitionBy(*record))
    several = placed.where("within or goes_on").select(*record, "line_no", "text", commas.alias("_commas")).where(F.col("_commas") == EXPORT_FIELD_COUNT - 1)
    joined = several.groupBy(*record).agg(F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("_lines"))
    return alone.union(joined.select("export_file", "start", F.size("_lines").cast("bigint"), F.array_join("_lines.text", "\n")))


def record_fields(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """The fields of trending records as text, ``_f0`` to ``_f15``, beside ``export_file, line_no, line_count``.

    A trending record has 16 fields, a video id and a trending date.  Texts
    keep their quotes and line feeds; tags lose their quotes.
    """
    split = record_texts(lines, chunk_lines).select("export_file", "line_no", "line_count", quoted_fields(F.col("text")).alias("_fields"))
    split = computed_once(split).where(F.size("_fields") == EXPORT_FIELD_COUNT)
    said = [field_text(F.get("_fields", i)) for i in range(EXPORT_FIELD_COUNT)]
    said[6] = unquote(said[6])
    cleaned = split.select("export_file", "line_no", "line_count", *[trim_field(text).alias(f"_f{i}") for i, text in enumerate(said)])
    return cleaned.where(is_video_id(F.col("_f0")) & trending_day(F.col("_f1")).isNotNull())


def full_trending_records(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Typed trending records from whole records."""
    fields = record_fields(lines, chunk_lines)
    return fields.select("export_file", "line_no", "line_count", *typed_fields([F.col(f"_f{i}") for i in range(EXPORT_FIELD_COUNT)]))


# ---------------------------------------------------------------------------
# DuckDB statement of the same records, over a view ``export_lines``: each file
# as one text, cut into records from its start.

_FIELD_SQL = r'(?:"(?:[^"]|"")*(?:"[^,\n]*|$)|[^",\n][^,\n]*|)'
_PART_SQL = r'(?:"(?:[^"]|"")*(?:"[^,]*|$)|[^",][^,]*|)'


def _number_sql(i: int) -> str:
    return f"CASE WHEN regexp_full_match(c[{i}], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(c[{i}] AS BIGINT), 0) ELSE 0 END"


def _flag_sql(i: int) -> str:
    return f"CASE lower(c[{i}]) WHEN 'true' THEN true WHEN 'false' THEN false END"


FULL_TRENDING_RECORDS_SQL = f"""
WITH once AS (
  SELECT export_file, line_no, regexp_replace(min(value), '\\r$', '') AS v FROM export_lines GROUP BY export_file, line_no
), files AS (
  SELECT export_file, array_agg(line_no ORDER BY line_no) AS numbers,
         string_agg(CASE WHEN line_no = 1 THEN ltrim(v, chr(65279)) ELSE v END || chr(10), '' ORDER BY line_no) AS body
  FROM once GROUP BY export_file
), cut AS (
  SELECT export_file, numbers, unnest(records) AS record, generate_subscripts(records, 1) AS nth
  FROM (SELECT *, regexp_extract_all(body, '{_FIELD_SQL}(?:,{_FIELD_SQL})*(?:\\n|$)') AS records FROM files) f
), placed AS (
  SELECT *, length(record) - length(replace(record, chr(10), '')) AS line_count FROM cut
), split AS (
  SELECT export_file, line_count,
         numbers[1 + coalesce(sum(line_count) OVER (PARTITION BY export_file ORDER BY nth ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT] AS line_no,
         regexp_extract_all(',' || regexp_replace(record, '\\n$', ''), ',({_PART_SQL})', 1) AS f
  FROM placed
), said AS (
  SELECT export_file, line_no, line_count, list_transform(list_transform(f, lambda x: CASE WHEN starts_with(x, '"')
           THEN replace(regexp_extract(x, '^"((?:[^"]|"")*)', 1), '""', '"') || substr(x, length(regexp_extract(x, '^"((?:[^"]|"")*)', 1)) + 3)
           ELSE x END), lambda x: regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS c
  FROM split WHERE len(f) = 16
), tagged AS (
  SELECT *, regexp_replace(replace(c[7], '"', ''), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS tag_text,
         CASE WHEN regexp_full_match(c[2], '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{2}}')
              THEN TRY_CAST(try_strptime('20' || substr(c[2], 1, 2) || '-' || substr(c[2], 7, 2) || '-' || substr(c[2], 4, 2), '%Y-%m-%d') AS DATE) END AS day
  FROM said
)
SELECT export_file, line_no, CAST(line_count AS BIGINT) AS line_count, c[1] AS video_id, day AS trending_day, c[3] AS title, c[4] AS channel_title,
  CASE WHEN regexp_full_match(c[5], '[0-9]+') THEN TRY_CAST(c[5] AS BIGINT) END AS category_id,
  CASE WHEN regexp_full_match(c[6], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{3}}Z')
       THEN CAST(try_strptime(c[6], '%Y-%m-%dT%H:%M:%S.%gZ') AS TIMESTAMP) END AS publish_time,
  CASE WHEN tag_text IN ('[none]', '') THEN []::VARCHAR[] ELSE string_split(tag_text, '|') END AS tags,
  {_number_sql(8)} AS views, {_number_sql(9)} AS likes, {_number_sql(10)} AS dislikes, {_number_sql(11)} AS comment_count,
  c[12] AS thumbnail_link, {_flag_sql(13)} AS comments_disabled, {_flag_sql(14)} AS ratings_disabled,
  {_flag_sql(15)} AS video_error_or_removed, c[16] AS description
FROM tagged
WHERE regexp_full_match(c[1], '[A-Za-z0-9_-]{{11}}') AND day IS NOT NULL
"""
