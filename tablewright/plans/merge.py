"""Merging batches of rating lines into a keyed ratings table, repeatable after a crash.

The table keeps one row per (user, movie): the rating with the latest timestamp (equal
timestamps: the higher rating). It is stored in parts, each with the ratings of a range of
user ids. A user has at most one row per movie, so no part outgrows its users. Merging a
batch reads and writes only the parts that hold users of the batch.

A manifest names the folder of every part after a batch. It is written last and counts once
it is complete, so readers see all of a batch or nothing of it. A batch with a manifest is
skipped, so re-applying it changes nothing, and a merge that is broken off leaves at most
folders that no manifest names. Replaced parts stay on disk for readers that still use them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.lines import clean_ratings
from tablewright.operators.sinks import exists, list_dirs
from tablewright.session import materialize

TABLE_COLUMNS = "user_id bigint, movie_id bigint, rating double, ts bigint"
KEY = ["user_id", "movie_id"]
#: Consecutive user ids in one part of a new table.
USERS_PER_PART = 20_000


def _manifests(spark: SparkSession, root: str) -> dict[int, str]:
    """The complete manifest of each applied batch (a crash can leave a partial one)."""
    found = {}
    for folder, _ in list_dirs(spark, os.path.join(root, "applied")):
        name = os.path.basename(folder.rstrip("/"))
        complete = [p for p, _ in list_dirs(spark, folder) if exists(spark, os.path.join(p, "_SUCCESS"))]
        if name.startswith("batch=") and complete:
            found[int(name.split("=", 1)[1])] = min(complete)
    return found


def applied_batches(spark: SparkSession, root: str) -> list[int]:
    """Batch ids whose merge completed, ascending."""
    return sorted(_manifests(spark, root))


def part_folders(spark: SparkSession, root: str) -> dict[int, str]:
    """Folder of each part as of the highest applied batch."""
    manifests = _manifests(spark, root)
    if not manifests:
        return {}
    return {r["part"]: r["path"] for r in spark.read.parquet(manifests[max(manifests)]).collect()}


def _read_parts(spark: SparkSession, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], TABLE_COLUMNS)
    return spark.read.schema(TABLE_COLUMNS).parquet(*folders)


def newest_per_key(rows: DataFrame, *others: str) -> DataFrame:
    """One row per (user, movie): latest timestamp, then higher rating. ``others`` are
    columns that follow from the key and are kept."""
    return (
        rows.groupBy(*others, *KEY)
        .agg(F.max(F.struct("ts", "rating")).alias("b"))
        .select(*others, *KEY, F.col("b.rating").alias("rating"), F.col("b.ts").alias("ts"))
    )


def merge_batch(
    spark: SparkSession, root: str, batch_id: int, rating_lines: DataFrame, users_per_part: int = USERS_PER_PART
) -> bool:
    """Merge the clean lines of one batch; returns False when it was already applied.

    Batches must be applied in increasing ``batch_id`` order, and all with the same
    ``users_per_part``.
    """
    done = applied_batches(spark, root)
    if batch_id in done:
        return False
    if done and batch_id < done[-1]:
        raise ValueError(f"batch {batch_id} arrives after batch {done[-1]} was applied")
    part = F.floor(F.col("user_id") / users_per_part).alias("part")
    updates = materialize(newest_per_key(clean_ratings(rating_lines)).select(part, *KEY, "rating", "ts"))
    touched = [r["part"] for r in updates.select("part").distinct().collect()]
    folders = part_folders(spark, root)
    stored = _read_parts(spark, [folders[p] for p in touched if p in folders])
    # Parts are shuffled whole once; reducing their keys and writing them needs no further shuffle.
    rows = stored.select(part, *KEY, "rating", "ts").unionByName(updates).repartition("part")
    version = os.path.join(root, "parts", f"batch-{batch_id}-{uuid.uuid4().hex[:12]}")
    newest_per_key(rows, "part").write.partitionBy("part").parquet(version)
    folders |= {p: os.path.join(version, f"part={p}") for p in touched}
    manifest = spark.createDataFrame(list(folders.items()), "part bigint, path string").coalesce(1)
    manifest.write.parquet(os.path.join(root, "applied", f"batch={batch_id}", uuid.uuid4().hex[:12]))
    return True


def ratings_table(spark: SparkSession, root: str) -> DataFrame:
    """``user_id, movie_id, rating, rated_at`` as of the last applied batch."""
    rows = _read_parts(spark, list(part_folders(spark, root).values()))
    return rows.select("user_id", "movie_id", "rating", F.timestamp_seconds("ts").alias("rated_at"))
