"""Structured Streaming versions of the jobs.

Each ``start_*`` function takes a streaming line table (see ``line_stream``),
an output folder and a checkpoint folder, and returns the running
``StreamingQuery``.  Progress (source offsets, committed batches and, for
aggregations, the keyed state) lives in the checkpoint folder, so a stopped
query resumes where it stopped.

Sinks are exactly-once by construction: every micro-batch is written with
``foreachBatch`` into a folder named after its batch id, in overwrite mode.
A batch that is replayed after a failure (Spark re-runs the same offsets
with the same state) rewrites the same folder with the same rows, so no row
is lost or repeated.  Running aggregates emit only the keys a batch changed
(update mode) as a change log, which is folded into a whole table every
few batches; ``latest_per_key`` reads the current totals back from the last
such table and the changes since then, however many batches there were.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendrank.functions.fields import format_channel_report
from trendrank.functions.records import EXPORT_HEADER, RECORD_COLUMNS
from trendrank.operators.ranking import top_k
from trendrank.operators.sinks import path_exists
from trendrank.plans.lines import counts_per_publish_date, line_facts, normalize_publish_time, totals_per_channel
from trendrank.plans.records import classify_lines
from trendrank.plans.snapshots import merge_into_snapshot_table

LINE_STREAM_SCHEMA = "export_file string, line_no bigint, value string, ingested_at timestamp"
BATCH_COLUMN = "batch_id"

# Batches after which running totals are written as a whole table.
FOLD_EVERY = 20


def _is_file(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read an export-line table (a folder of Parquet files, or one file) as a stream.

    New files dropped into the folder (or folders below it) are picked up by
    later micro-batches, oldest first.
    A missing line text reads as an empty line.
    """
    source = path
    if _is_file(spark, path):
        # The file source watches folders or globs; an exact-name glob watches one file.
        source = path[:-1] + "[" + path[-1] + "]"
    # Files may land in nested folders; their names carry no columns.
    reader = spark.readStream.schema(LINE_STREAM_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.parquet(source)
    return lines.select("export_file", "line_no", F.coalesce(F.col("value"), F.lit("")).alias("value"), "ingested_at")


def _batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"{BATCH_COLUMN}={batch_id}")


def _start(stream: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint_dir: str,
           output_mode: str = "append", trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """All rows written by a per-batch sink, without the batch column.

    When no batch has written anything yet, an empty table with ``schema``.
    """
    if schema is not None and not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(root).drop(BATCH_COLUMN)


def _batches(spark: SparkSession, root: str) -> list[int]:
    """The batches that have a folder under ``root``, latest first."""
    if not path_exists(spark, root):
        return []
    jpath = spark._jvm.org.apache.hadoop.fs.Path(root)
    names = [f.getPath().getName() for f in jpath.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(jpath)]
    return sorted((int(name.split("=")[1]) for name in names if name.startswith(f"{BATCH_COLUMN}=")), reverse=True)


def latest_per_key(spark: SparkSession, root: str, key: str, schema: str | None = None, up_to: int | None = None) -> DataFrame:
    """The newest row per key of a running total, as of the latest batch or batch ``up_to``.

    Reads the last complete table of totals (``totals/``) and the changes after
    it (``changes/``).  When no batch has written anything yet, an empty table with
    ``schema``.
    """
    totals, changes = os.path.join(root, "totals"), os.path.join(root, "changes")
    # A table counts once its last file is written, and one of the latest batch may still be under way.
    folded = next((n for n in _batches(spark, totals) if (up_to is None or n < up_to) and path_exists(spark, f"{_batch_folder(totals, n)}/_SUCCESS")), -1)
    since = [n for n in _batches(spark, changes) if n > folded and (up_to is None or n <= up_to)]
    parts = [spark.read.option("basePath", base).parquet(*[_batch_folder(base, n) for n in own])
             for base, own in ((totals, [folded] if folded >= 0 else []), (changes, since)) if own]
    if not parts:
        return spark.createDataFrame([], schema)
    log = reduce(DataFrame.unionByName, parts)
    rest = [c for c in log.columns if c not in (key, BATCH_COLUMN)]
    newest = log.groupBy(key).agg(F.max_by(F.struct(*rest), F.col(BATCH_COLUMN)).alias("_row"))
    return newest.select(key, *[F.col(f"_row.{c}").alias(c) for c in rest])


# Normalization ---------------------------------------------------------------

def start_normalize_publish_time(lines: DataFrame, output_dir: str, checkpoint_dir: str,
                                 trigger: dict | None = None) -> StreamingQuery:
    """Append normalized lines: text files under ``text/`` and rows under ``rows/``.

    ``text/`` holds the line texts as text files; ``rows/`` keeps
    ``export_file, line_no, value`` so the lines can be traced to their source.
    """
    normalized = normalize_publish_time(lines.select("export_file", "line_no", "value"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = _batch_folder(os.path.join(output_dir, "rows"), batch_id)
        batch.write.mode("overwrite").parquet(rows)
        written = batch.sparkSession.read.schema(batch.schema).parquet(rows)
        written.select("value").write.mode("overwrite").text(_batch_folder(os.path.join(output_dir, "text"), batch_id))

    return _start(normalized, write_batch, checkpoint_dir, trigger=trigger)


def normalized_stream_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_batches(spark, os.path.join(output_dir, "rows")).select("export_file", "line_no", "value")


# Parsing ---------------------------------------------------------------------

def start_parse_trending_export(lines: DataFrame, records_dir: str, quarantine_dir: str, checkpoint_dir: str,
                                trigger: dict | None = None) -> StreamingQuery:
    """Append typed records to ``records_dir`` and rejected lines to ``quarantine_dir``."""
    judged = classify_lines(lines.select("export_file", "line_no", "value"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Judging twice costs less than keeping the batch, whose parsed rows are many times as large as the stored lines.
        batch.where(F.col("reason").isNull()).select(*RECORD_COLUMNS).write.mode("overwrite").parquet(
            _batch_folder(records_dir, batch_id))
        batch.where(F.col("reason").isNotNull()).select("export_file", "line_no", "value", "reason").write.mode(
            "overwrite").parquet(_batch_folder(quarantine_dir, batch_id))

    return _start(judged, write_batch, checkpoint_dir, trigger=trigger)


# Running totals --------------------------------------------------------------

def _facts(lines: DataFrame, header: str) -> DataFrame:
    return line_facts(lines.select("value"), header=header, find_header=False)


def channel_totals_stream(lines: DataFrame, header: str = EXPORT_HEADER) -> DataFrame:
    """Running ``channel_title, total_views, line_count`` over a line stream (lines equal to ``header`` skipped)."""
    return totals_per_channel(_facts(lines, header))


def publish_date_counts_stream(lines: DataFrame, header: str = EXPORT_HEADER) -> DataFrame:
    """Running ``publish_date, video_count`` over a line stream (lines equal to ``header`` skipped)."""
    return counts_per_publish_date(_facts(lines, header))


def _start_change_log(totals: DataFrame, key: str, output_dir: str, checkpoint_dir: str, trigger: dict | None, fold_every: int) -> StreamingQuery:
    """Log the changed totals of each batch; every ``fold_every`` batches, write all totals as a table."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(os.path.join(output_dir, "changes"), batch_id))
        if batch_id % fold_every == fold_every - 1:
            current = latest_per_key(batch.sparkSession, output_dir, key, up_to=batch_id)
            current.write.mode("overwrite").parquet(_batch_folder(os.path.join(output_dir, "totals"), batch_id))

    return _start(totals, write_batch, checkpoint_dir, output_mode="update", trigger=trigger)


def start_channel_view_totals(lines: DataFrame, output_dir: str, checkpoint_dir: str, header: str = EXPORT_HEADER,
                              trigger: dict | None = None, fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Keep per-channel totals in checkpointed state; log the changed totals of each batch."""
    return _start_change_log(channel_totals_stream(lines, header), "channel_title", output_dir, checkpoint_dir, trigger, fold_every)


def start_publish_date_counts(lines: DataFrame, output_dir: str, checkpoint_dir: str, header: str = EXPORT_HEADER,
                              trigger: dict | None = None, fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Keep per-date counts in checkpointed state; log the changed counts of each batch."""
    return _start_change_log(publish_date_counts_stream(lines, header), "publish_date", output_dir, checkpoint_dir, trigger, fold_every)


def start_top_channels(lines: DataFrame, output_dir: str, checkpoint_dir: str, k: int = 10, header: str = EXPORT_HEADER,
                       trigger: dict | None = None) -> StreamingQuery:
    """Rewrite the full top-``k`` channel report after every batch.

    The report is written as a table under ``report/`` and as report lines
    under ``lines/``; both are replaced whole each batch.
    """
    totals = channel_totals_stream(lines, header).select("channel_title", "total_views")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        report = top_k(batch, "total_views", "channel_title", k).persist()
        report.coalesce(1).write.mode("overwrite").parquet(os.path.join(output_dir, "report"))
        (report.orderBy("rank").select(format_channel_report("channel_title", "total_views").alias("value"))
         .coalesce(1).write.mode("overwrite").text(os.path.join(output_dir, "lines")))
        report.unpersist()

    return _start(totals, write_batch, checkpoint_dir, output_mode="complete", trigger=trigger)


# Snapshot merge --------------------------------------------------------------

def start_upsert_video_snapshots(lines: DataFrame, table_path: str, checkpoint_dir: str,
                                 trigger: dict | None = None) -> StreamingQuery:
    """Merge each batch's valid records into the snapshot table in place.

    A record replaces the stored row of its key only if it comes from a
    greater ``(export_file, line_no)`` than the export row already stored, so
    arrival order does not matter and a replayed batch changes nothing.
    """
    judged = classify_lines(lines.select("export_file", "line_no", "value"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        records = batch.where(F.col("reason").isNull()).select(*RECORD_COLUMNS)
        merge_into_snapshot_table(batch.sparkSession, records, table_path)

    return _start(judged, write_batch, checkpoint_dir, trigger=trigger)


# ---------------------------------------------------------------------------
# DuckDB statements of the final results, over a view ``export_lines``.  The
# streams drop the given header rather than the first line.

def _given_header(sql: str) -> str:
    from trendrank.plans.lines import HEADER_SUBQUERY_SQL

    return sql.replace(HEADER_SUBQUERY_SQL, "'" + EXPORT_HEADER + "'")


def _stream_sql():
    from trendrank.plans import lines as line_plans

    return (
        _given_header(line_plans.CHANNEL_VIEW_TOTALS_SQL),
        _given_header(line_plans.PUBLISH_DATE_COUNTS_SQL),
        _given_header(line_plans.TOP_CHANNELS_SQL),
    )


STREAM_CHANNEL_VIEW_TOTALS_SQL, STREAM_PUBLISH_DATE_COUNTS_SQL, STREAM_TOP_CHANNELS_SQL = _stream_sql()
