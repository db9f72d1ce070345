"""Raw export files as a line table.

``scan_lines`` reads CSV exports straight from storage as text, one row per
physical line, and numbers the lines of each file.  A line ends at a line feed,
a carriage return or both; blank lines are kept; a byte-order mark that opens a
file is dropped.

Line numbers come without a per-file window: each file split is read by one
task in order, so within a split the scan's row ids are consecutive.  A first
pass stores one row per split (its row count and first row id); summed up
over a file, these rows give every split its first line number.  They are sent to
all tasks while they are few, so the text is not shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendrank.operators.staging import stored

# Splits sent to every task, at about 200 bytes each; the rows of more are joined by a shuffle.
SPLITS_TO_BROADCAST = 200_000


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """``export_file, line_no, value`` for every physical line of the text files at ``path``.

    Files go by their path.  Those in folders named ``export_file=...`` go by that
    name instead, and several in one folder follow each other as parts of one
    export.  Byte sequences that are not valid UTF-8 are replaced by U+FFFD.
    """
    raw = spark.read.text(path)
    name = F.col("export_file").cast("string") if "export_file" in raw.columns else F.col("_metadata.file_path")
    tagged = raw.select(
        name.alias("export_file"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
        F.make_valid_utf8("value").alias("value"),
    )
    splits = stored(tagged.groupBy("export_file", "_path", "_split").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_row").alias("_first_row")
    ), "splits")
    earlier = Window.partitionBy("export_file").orderBy("_path", "_split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select(
        "_path", "_split", "_first_row",
        F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"),
    )
    if splits.count() <= SPLITS_TO_BROADCAST:
        starts = F.broadcast(starts)
    numbered = tagged.join(starts, ["_path", "_split"])
    line_no = F.col("_before") + (F.col("_row") - F.col("_first_row")) + 1
    return numbered.select("export_file", line_no.alias("line_no"), "value")
