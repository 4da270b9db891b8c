"""Session helpers: building a session and finding the shared work folder.

Jobs that write tables, checkpoints or staged files put them under the folder named
by ``spark.checkpoint.dir``, which on a cluster must be shared storage that every
executor can reach. Only a local session without that setting gets a private
scratch folder, so tests and laptops work without configuration.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
#: Rows of a table that one task should hold.
ROWS_A_TASK = 1 << 20


def build_session(
    master: str | None = "local[*]", shuffle_partitions: int = 8, app_name: str = "tablewright"
) -> SparkSession:
    """Session with adaptive execution, UTC time and no web UI. With ``master=None`` the
    master comes from the launcher (``spark-submit``) or the Spark defaults."""
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    return (
        builder
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Streaming state (running counts, seen keys) lives in RocksDB, off the JVM heap.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared work folder of this session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). When it is
    unset, a local session gets a fresh private folder; any other master must name one.
    """
    path = spark.conf.get(CHECKPOINT_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError(
            f"{CHECKPOINT_KEY} is not set: name a shared folder that every executor can reach"
        )
    path = tempfile.mkdtemp(prefix="tablewright-")
    spark.conf.set(CHECKPOINT_KEY, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared work folder for one run of a job."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def partitions_for(rows: DataFrame) -> int:
    """How many partitions ``rows`` need to keep a task's memory the same however long they get.

    Dense Parquet files hold tens of millions of short rows in one split, and adaptive
    execution joins shuffled ones by their compressed size. Aggregations with nearly as many
    groups as rows are therefore dealt out by this number first.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_A_TASK))


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written rows.

    Used where a result feeds several later steps (model training and scoring, iterative
    jobs): later steps read the written rows instead of recomputing the lineage, and a
    lost executor does not send the job back to the raw input.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
