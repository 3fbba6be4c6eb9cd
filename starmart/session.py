"""Session helpers: building a session and finding shared scratch space."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "starmart", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the warehouse relies on.

    Adaptive execution re-plans joins at run time and splits skewed shuffle
    partitions; ANSI mode stays on, so the jobs use ``try_*`` functions where
    dirty text must become null instead of failing.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        # Target size of shuffle partitions after adaptive coalescing and of
        # file splits at scan time: large enough to keep task counts sane at
        # 100 TB, small enough to sort and aggregate in executor memory.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Streaming state (per group and company) kept in RocksDB off the JVM heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, setting one only when unset.

    On a cluster the folder must be shared storage named by
    ``spark.checkpoint.dir``; a machine-local folder is only acceptable when the
    whole application runs in one process (local master), as in tests.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-checkpoint-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path for one run's intermediate or exported files.

    It lies under the shared checkpoint folder, so executors on every node can
    write to it; nothing is created until a writer uses it.
    """
    return os.path.join(checkpoint_dir(spark), "starmart", f"{purpose}-{uuid.uuid4().hex}")


def warehouse_root(spark: SparkSession) -> str:
    """Default storage root for published warehouse tables."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/starmart"


def materialize(df: DataFrame, purpose: str, by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage of an intermediate result that several later steps read,
    using the columnar writer and reader. The files survive lost executors.
    Columns in ``by`` split the files, so that a filter on them reads only its part.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if by else df.sparkSession.read.parquet(path)
