"""Session helpers: where jobs may put scratch output and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster this is ``spark.checkpoint.dir``, a folder every executor can
    reach, and it must be set.  Only a local session that names none (a local
    run or a test) gets a fresh local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trendrank-checkpoints-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the checkpoint folder, for one run."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


# Target bytes per shuffle partition and per scan split on large inputs.
PARTITION_BYTES = 256 * 1024 * 1024


def scale_settings(input_bytes: int, partition_bytes: int = PARTITION_BYTES, min_partitions: int = 200) -> dict[str, str]:
    """Session settings for running the jobs over ``input_bytes`` of export lines.

    Shuffle partitions are sized so each holds about ``partition_bytes``
    before adaptive execution coalesces small ones; adaptive execution also
    splits skewed join partitions and reads files in splits of the same
    size.  Streams keep their keyed state (running totals, open windows) in
    RocksDB, so state larger than executor memory spills to local disk and is
    checkpointed incrementally.  Spark removes the files of a checkpointed
    DataFrame once nothing refers to it.  Pass them to the session builder
    (the checkpoint cleanup is read only when the session starts; the SQL
    settings can also be changed later with ``spark.conf.set``).
    """
    partitions = max(min_partitions, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
