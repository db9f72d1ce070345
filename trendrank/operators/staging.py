"""Evaluate expensive columns once per row, ahead of the filters that test them.

Catalyst pushes a filter below the projection that computed the columns it
tests, substituting the column expressions into the filter.  When a column
is expensive (a full split of a long line) and is used by both the filter
and the output, every row then pays for it twice.  Passing the rows through
a one-element ``inline`` generator keeps later filters above it: a filter on
generated columns is never pushed below the generator, so each expression is
evaluated once, in the projection under it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendrank.session import scratch_path


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows and columns, with later filters kept above this point."""
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the session's scratch folder and read again, so that several later steps compute them once."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
