"""Idempotent micro-batch output: each micro-batch writes its rows into its own folder.

A streaming aggregation in ``update`` mode emits, per micro-batch, the keys whose value
changed. They are appended to ``<dir>/batch_id=<n>``; a micro-batch replayed after a
crash (between the write and the checkpoint commit) appends the same rows again under
the same batch id, which changes nothing, because the current value of a key is the one
from its highest batch id and copies within a batch are equal.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.sinks import exists


def batch_writer(out_dir: str):
    """A ``foreachBatch`` function writing each micro-batch to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))

    return write


def latest_by_key(spark: SparkSession, out_dir: str, key: Sequence[str], schema: str) -> DataFrame:
    """The newest row per key over all micro-batch folders (empty if none were written)."""
    if not exists(spark, out_dir):
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(out_dir)
    values = [c for c in rows.columns if c not in key and c != "batch_id"]
    return (
        rows.groupBy(*key)
        .agg(F.max(F.struct("batch_id", *values)).alias("_v"))
        .select(*key, *[F.col(f"_v.{c}").alias(c) for c in values])
    )


def run_available(writer, checkpoint_dir: str):
    """Process everything available now from the checkpointed position, then stop."""
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
