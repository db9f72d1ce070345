"""Exports rewritten as clean CSV files: whole records, each once, in the order of the file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendrank.functions.records import trending_day
from trendrank.operators.ordering import with_position
from trendrank.plans.full_records import CHUNK_LINES, record_fields
from trendrank.plans.records import EXPORT_FIELD_COUNT

# The header of an export.
FIELD_NAMES = (
    "video_id", "trending_date", "title", "channel_title", "category_id", "publish_time", "tags", "views", "likes", "dislikes",
    "comment_count", "thumbnail_link", "comments_disabled", "ratings_disabled", "video_error_or_removed", "description",
)


def csv_field(text: Column) -> Column:
    """A field as CSV: in quotes, with its own quotes doubled, if it has a comma, quote or line end."""
    return F.when(text.rlike('[,"\\n\\r]'), F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)


def clean_export_files(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """The records of each export as CSV: ``export_file, record_no, value``.

    Of several records of a video and trending day in one export, the last
    stays.  ``record_no`` counts an export's records from 1 in line order; it
    comes from positions over all exports, so no task has to hold a whole export.
    """
    value = F.concat_ws(",", *[csv_field(F.col(f"_f{i}")) for i in range(EXPORT_FIELD_COUNT)])
    records = record_fields(lines, chunk_lines).select("export_file", "line_no", F.col("_f0").alias("video_id"), trending_day(F.col("_f1")).alias("day"), value.alias("value"))
    last = records.groupBy("export_file", "video_id", "day").agg(F.max_by(F.struct("line_no", "value"), "line_no").alias("_last"))
    placed = with_position(last.select("export_file", "_last.*"), ("export_file", "line_no"))
    first = placed.groupBy("export_file").agg(F.min("position").alias("_first"))
    # One row an export; the texts stay where they are.
    return placed.join(F.broadcast(first), "export_file").select("export_file", (F.col("position") - F.col("_first") + 1).alias("record_no"), "value")


def run_clean_export_files(lines: DataFrame, output_path: str, mode: str = "errorifexists") -> DataFrame:
    """Write each export's clean records under ``output_path`` and return them.

    ``export_file=...`` folders hold UTF-8 text files that follow each other by
    name and together are one CSV file with a header.  A large export is written by many tasks.
    """
    records = clean_export_files(lines)
    header = records.where("record_no = 1").select("export_file", F.lit(0).cast("bigint").alias("record_no"), F.lit(",".join(FIELD_NAMES)).alias("value"))
    ordered = records.union(header).repartitionByRange("export_file", "record_no").sortWithinPartitions("export_file", "record_no")
    ordered.select("export_file", "value").write.mode(mode).partitionBy("export_file").text(output_path)
    return records


# ---------------------------------------------------------------------------
# DuckDB statement, over a view ``export_lines``.

def _clean_sql() -> str:
    from trendrank.plans.full_records import FULL_TRENDING_RECORDS_SQL

    # The same records, with their fields as text.
    fields = FULL_TRENDING_RECORDS_SQL[:FULL_TRENDING_RECORDS_SQL.rindex("SELECT export_file, line_no, CAST(line_count")]
    return f"""{fields}
SELECT export_file, row_number() OVER (PARTITION BY export_file ORDER BY line_no) AS record_no,
       array_to_string(list_transform(c[:6] || [regexp_replace(replace(c[7], '"', ''), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')] || c[8:],
         lambda x: CASE WHEN regexp_matches(x, '[,"\\n\\r]') THEN '"' || replace(x, '"', '""') || '"' ELSE x END), ',') AS value
FROM (SELECT * FROM tagged WHERE regexp_full_match(c[1], '[A-Za-z0-9_-]{{11}}') AND day IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY export_file, c[1], day ORDER BY line_no DESC) = 1) kept
"""


CLEAN_EXPORT_FILES_SQL = _clean_sql()
