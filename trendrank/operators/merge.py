"""Keyed "newest wins" reduction, the core of every upsert.

Instead of joining old rows to new rows, both are unioned and reduced per
key with ``max_by`` over a priority struct.  That is one aggregate with a
partial step in every task, so a key repeated many times (or a heavily
repeated batch) collapses before the exchange, and deduplication of either
side happens in the same pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest_per_key(df: DataFrame, keys: Sequence[str], priority: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row whose ``priority`` struct is greatest.

    Struct comparison is field by field with nulls lowest, so a later field
    only decides between rows that tie on every earlier one.
    """
    rest = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(p) if isinstance(p, str) else p for p in priority])
    best = F.max_by(F.struct(*rest), order)
    return df.groupBy(*keys).agg(best.alias("_row")).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])
