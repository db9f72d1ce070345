"""Field-level views of a line table: the dialect's operators applied to every line.

These expose the building blocks on whole tables, for inspecting how lines
split and which lines a job keeps: the field tables are one row per field,
the filters keep whole lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendrank.functions.fields import join_fields, split_fields, split_fields_raw
from trendrank.operators.filters import filter_date_shape, require_field
from trendrank.operators.headers import drop_header

PUBLISH_TIME_INDEX = 5


def field_table(lines: DataFrame, unquoted: bool = False) -> DataFrame:
    """``export_file, line_no, pos, field``: every field of every line, ``pos`` from 0."""
    fields = split_fields(F.col("value")) if unquoted else split_fields_raw("value")
    return lines.select("export_file", "line_no", F.posexplode(fields).alias("pos", "field"))


def rejoined_lines(lines: DataFrame) -> DataFrame:
    """Every line split and joined again; equal to the input line by line."""
    return lines.select("export_file", "line_no", join_fields(split_fields_raw("value")).alias("value"))


def lines_without_header(lines: DataFrame) -> DataFrame:
    """The lines not equal to the first line."""
    return drop_header(lines).select("export_file", "line_no", "value")


def lines_with_field(lines: DataFrame, index: int = PUBLISH_TIME_INDEX) -> DataFrame:
    """The lines long enough to have field ``index`` (0-based)."""
    split = lines.select("export_file", "line_no", "value", split_fields_raw("value").alias("fields"))
    return require_field(split, index).select("export_file", "line_no", "value")


def lines_with_date_shape(lines: DataFrame, index: int = PUBLISH_TIME_INDEX) -> DataFrame:
    """The lines whose field ``index`` is wholly ``dddd-dd-dd`` after quote deletion and stripping."""
    split = lines.select("export_file", "line_no", "value", split_fields_raw("value").alias("fields"))
    return filter_date_shape(split, index).select("export_file", "line_no", "value")


# ---------------------------------------------------------------------------
# DuckDB statements, over a view ``export_lines``.

_SPLIT = """regexp_extract_all(',' || coalesce(value, ''), ',((?:[^,"]+|"[^"]*"?)*)', 1)"""

FIELD_TABLE_SQL = f"""
SELECT export_file, line_no, CAST(i - 1 AS INTEGER) AS pos, f[i] AS field
FROM (SELECT export_file, line_no, {_SPLIT} AS f FROM export_lines) s,
     LATERAL (SELECT unnest(range(1, len(s.f) + 1)) AS i) t
"""

UNQUOTED_FIELD_TABLE_SQL = f"""
SELECT export_file, line_no, CAST(i - 1 AS INTEGER) AS pos, replace(f[i], '"', '') AS field
FROM (SELECT export_file, line_no, {_SPLIT} AS f FROM export_lines) s,
     LATERAL (SELECT unnest(range(1, len(s.f) + 1)) AS i) t
"""

REJOINED_LINES_SQL = f"""
SELECT export_file, line_no, array_to_string({_SPLIT}, ',') AS value FROM export_lines
"""

LINES_WITHOUT_HEADER_SQL = """
SELECT export_file, line_no, coalesce(value, '') AS value FROM export_lines
WHERE coalesce(value, '') <> (SELECT coalesce(value, '') FROM export_lines ORDER BY export_file, line_no LIMIT 1)
"""

LINES_WITH_FIELD_SQL = f"""
SELECT export_file, line_no, coalesce(value, '') AS value FROM export_lines WHERE len({_SPLIT}) >= 6
"""

LINES_WITH_DATE_SHAPE_SQL = f"""
SELECT export_file, line_no, coalesce(value, '') AS value FROM export_lines
WHERE len({_SPLIT}) >= 6
  AND regexp_full_match(regexp_replace(replace(({_SPLIT})[6], '"', ''), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),
                        '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
"""
