"""Grouped totals and top-k selection.

All grouping goes through ``groupBy().agg()``, which Spark runs as a partial
aggregate in every map task followed by one hash exchange on the key.  The
partial step collapses a hot key (one channel holding a large share of the
rows) to a single row per task before anything is shuffled.

Top-k never sorts the whole table: ``orderBy().limit(k)`` plans as
``TakeOrderedAndProject``, which keeps ``k`` rows per task and merges them.
Per-group top-k uses a ranking window filtered to ``rank <= k``, which Spark
turns into a per-task group limit before the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sum_by_key(df: DataFrame, key: str | Sequence[str], measure: str, total: str = "total", count: str | None = None) -> DataFrame:
    """Sum ``measure`` per key (and count rows per key when ``count`` is named)."""
    keys = [key] if isinstance(key, str) else list(key)
    aggs = [F.sum(measure).alias(total)]
    if count is not None:
        aggs.append(F.count(F.lit(1)).alias(count))
    return df.groupBy(*keys).agg(*aggs)


def count_by_key(df: DataFrame, key: str | Sequence[str], count: str = "count") -> DataFrame:
    """Count rows per key, repeats included."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count))


def sort_desc(df: DataFrame, measure: str, key: str | Sequence[str]) -> DataFrame:
    """Order by ``measure`` descending, ties broken by the key ascending."""
    return df.orderBy(*ranking_order(measure, key))


def ranking_order(measure: str, key: str | Sequence[str]) -> list[Column]:
    keys = [key] if isinstance(key, str) else list(key)
    return [F.col(measure).desc()] + [F.col(k).asc() for k in keys]


def top_k(df: DataFrame, measure: str, key: str | Sequence[str], k: int = 10, rank: str = "rank") -> DataFrame:
    """The ``k`` rows with the highest ``measure`` (all if fewer), ranked 1..k.

    Ties are broken by the key ascending, so the result is deterministic.
    The rank is assigned over at most ``k`` rows that are already in one
    partition, so it adds no exchange.
    """
    order = ranking_order(measure, key)
    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank, *[c for c in df.columns])


def top_k_per_group(df: DataFrame, group: str | Sequence[str], measure: str, key: str | Sequence[str], k: int = 10, rank: str = "rank") -> DataFrame:
    """Per group, the ``k`` rows with the highest ``measure``, ranked 1..k."""
    groups = [group] if isinstance(group, str) else list(group)
    window = Window.partitionBy(*groups).orderBy(*ranking_order(measure, key))
    ranked = df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) <= k)
    rest = [c for c in df.columns if c not in groups]
    return ranked.select(*groups, rank, *rest)


def top_k_with_ties(df: DataFrame, measure: str, k: int = 10, rank: str = "rank") -> DataFrame:
    """Every row whose rank is at most ``k``, keeping all rows tied at the cut.

    rank is 1 plus the number of rows with a strictly greater ``measure``.
    Only the ``k`` largest values are gathered, as a scalar subquery of at
    most ``k`` numbers sorted descending.  A row qualifies when its value is
    at least the ``k``-th of them; every qualifying value then occurs in that
    list, and its first position there is its rank.  So each row is ranked
    locally, without a global window.
    """
    value = F.col(measure)
    best = df.orderBy(value.desc()).limit(k).agg(F.sort_array(F.collect_list(measure), asc=False)).scalar()
    cut = F.when(F.size(best) >= k, F.element_at(best, k))
    kept = df.where(value.isNotNull() & (cut.isNull() | (value >= cut)))
    ranked = kept.withColumn(rank, F.array_position(best, value).cast("int"))
    return ranked.select(rank, *[c for c in df.columns])
