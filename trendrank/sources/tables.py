"""Readers for the stored tables: export lines, snapshots and the category map.

Every reader takes the folder that holds the tables, reads Parquet with the
declared schema's columns only, and leaves filters and projections to the
caller so that Spark pushes them into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_COLUMNS = ("export_file", "line_no", "value")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def as_line_table(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project a line table to ``export_file, line_no, value`` (plus ``keep``).

    A missing line text is read as an empty line, the way a blank physical
    line arrives.
    """
    return df.select("export_file", "line_no", F.coalesce(F.col("value"), F.lit("")).alias("value"), *keep)


def export_lines(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The physical lines of the weekly exports: ``export_file, line_no, value``."""
    return as_line_table(read_table(spark, base_dir, "export_lines"), keep)


def video_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "video_snapshots")


def category_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "category_names")
