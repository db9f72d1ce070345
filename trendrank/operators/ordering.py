"""Consecutive positions over a sorted table, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the table is range-partitioned on the sort key (Spark samples the key
to pick balanced bounds, so one large file is spread over many tasks), sorted
within each partition, and numbered locally.  A table of per-partition row
counts, one row per partition and so bounded by the partition count, turns
the local numbers into global ones through a broadcast join.

Both uses of the numbered rows must see the same partitions, so they are
written once with ``checkpoint()`` to the session's shared checkpoint folder;
that also makes the result independent of task retries.  Rows that tie on
the sort key must be copies, so a per-row scan id breaks the tie:
it keeps the order deterministic and lets the range partitioner split a
heavily repeated line across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendrank.session import checkpoint_root

# monotonically_increasing_id() puts the partition index above bit 33 and the
# row's index within its partition below it.
_ROW_BITS = 33


def with_position(df: DataFrame, order: Sequence[str], position: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``position``: 1 for the first row in ``order``, counting up by one.

    Rows equal in every ``order`` column must be identical (copies); they
    receive adjacent positions.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_scan", F.monotonically_increasing_id())
    sort_key = [*order, "_scan"]
    ordered = keyed.repartitionByRange(n, *sort_key).sortWithinPartitions(*sort_key)
    tagged = ordered.select(
        *df.columns,
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_seq"),
    ).checkpoint()
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_seq") - F.shiftleft(F.col("_part").cast("bigint"), _ROW_BITS)
    joined = tagged.join(F.broadcast(offsets), "_part")
    return joined.select(*df.columns, (F.col("_offset") + local + 1).alias(position))
