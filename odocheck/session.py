"""Session helpers: building a session and finding shared scratch space."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "odocheck", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  file_partition_bytes: str = "256m") -> SparkSession:
    """Return a session with adaptive execution on and the UI off.

    On a cluster, pass no master and let the launcher decide.  Set
    ``shuffle_partitions`` high enough that the largest shuffle (the partially
    aggregated log, or the full log for the duplicate checks) gives partitions
    of a few hundred MB; adaptive execution then coalesces small ones towards
    the advisory size, splits skewed join partitions, and broadcasts a join side
    only once its measured size is below the broadcast threshold.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.files.maxPartitionBytes", file_partition_bytes)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256m")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               # Streaming state (per driver and day) outgrows executor memory on
               # a large log; RocksDB keeps it on local disk with checkpointed changes.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder the cluster names in ``spark.checkpoint.dir`` is used as is.
    Only a local session without one gets a fresh temporary folder; a
    cluster session without one is an error, since a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        named = tempfile.mkdtemp(prefix="odocheck-checkpoint-")
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir() or named


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder for one run's outputs."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"
