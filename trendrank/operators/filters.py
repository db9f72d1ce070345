"""Row filters on split lines.

These take a DataFrame with a field-array column and keep the rows a job
counts.  They are plain ``where`` clauses over Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendrank.functions.fields import clean_field, is_date_shaped


def require_field(df: DataFrame, index: int, fields: str = "fields") -> DataFrame:
    """Keep rows whose field array has a field at ``index`` (0-based)."""
    return df.where(F.size(fields) > index)


def filter_date_shape(df: DataFrame, index: int, fields: str = "fields") -> DataFrame:
    """Keep rows whose field ``index``, quotes deleted and blanks stripped, is wholly ``dddd-dd-dd``.

    Rows too short to have the field are dropped as well.
    """
    return df.where(is_date_shaped(clean_field(F.get(fields, index))))
