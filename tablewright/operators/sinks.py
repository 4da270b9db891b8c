"""Writing results: keyed updates, insert-if-absent, reject splitting, catalog entries
over written folders and batched writes to an external relational database.

Parquet tables support neither ``UPDATE`` nor ``MERGE``, and overwriting a path that the
same plan reads fails and can empty it. So updates return a new DataFrame that is
written to a new location, and inserts append only rows whose key is new.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType


def update_by_key(
    target: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    order_by: Column | None = None,
) -> DataFrame:
    """Set ``columns`` on target rows whose key matches an update; other rows unchanged.

    Unmatched updates are dropped (this is not an upsert), and a null in an update is
    written as null. Two updates for one key are an error unless ``order_by`` is given,
    in which case the update with the highest ``order_by`` value wins.
    """
    key = list(key)
    if order_by is not None:
        upd = (
            updates.withColumn("_order", order_by)
            .groupBy(*key)
            .agg(F.max(F.struct("_order", *columns)).alias("_b"))
            .select(*key, *[F.col(f"_b.{c}").alias(f"_new_{c}") for c in columns])
        )
    else:
        once = updates.groupBy(*key).agg(
            F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(f"_new_{c}") for c in columns]
        )
        fail = F.raise_error(F.concat(F.lit("update_by_key: repeated update for key "), F.to_json(F.struct(*key))))
        upd = once.select(
            *key, *[F.when(F.col("_n") > 1, fail).otherwise(F.col(f"_new_{c}")).alias(f"_new_{c}") for c in columns]
        )
    matched = upd.withColumn("_matched", F.lit(True))
    joined = target.join(matched, key, "left")
    out = [
        F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
        for c in target.columns
    ]
    return joined.select(*out)


def new_rows(rows: DataFrame, existing: DataFrame | None, key: Sequence[str]) -> DataFrame:
    """Rows whose key is not yet in ``existing``, one per key."""
    fresh = rows.dropDuplicates(list(key))
    if existing is None:
        return fresh
    return fresh.join(existing.select(*key), list(key), "left_anti")


def split_rejects(df: DataFrame, rules: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Split rows into accepted and rejected by named rules (a rule is true when the row
    breaks it). Rejected rows carry ``reasons``, the names of every broken rule."""
    reasons = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()]))
    tagged = df.withColumn("reasons", reasons)
    return tagged.filter(F.size("reasons") == 0).drop("reasons"), tagged.filter(F.size("reasons") > 0)


def list_dirs(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Sub-folders of ``path`` with their modification times (empty if it is missing)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [
        (s.getPath().toString(), s.getModificationTime())
        for s in fs.listStatus(p)
        if s.isDirectory()
    ]


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def insert_new(
    spark: SparkSession,
    rows: DataFrame,
    target_dir: str,
    key: Sequence[str],
    checks: dict[str, Column] | None = None,
    reject_dir: str | None = None,
) -> DataFrame:
    """Insert rows whose key is not yet in the table at ``target_dir`` (an append).

    Rows breaking a check are not inserted: they go to ``reject_dir`` with the names of
    the broken checks and the insert carries on. Returns the table after the insert.
    """
    existing = spark.read.parquet(target_dir) if exists(spark, target_dir) else None
    accepted, rejected = split_rejects(rows, checks or {})
    if reject_dir is not None and checks:
        rejected.write.mode("append").parquet(reject_dir)
    new_rows(accepted, existing, key).write.mode("append").parquet(target_dir)
    return spark.read.parquet(target_dir)


def write_partitions_to_database(
    df: DataFrame,
    connect: Callable[[], object],
    statement: str,
    columns: Sequence[str],
    reject_dir: str,
    batch_size: int = 1000,
    refused_by: type[Exception] | tuple[type[Exception], ...] = Exception,
) -> DataFrame:
    """Run ``statement`` once per row through a DB-API connection, one connection and one
    batch per partition.

    A failing batch is retried row by row so that one bad row does not lose the others.
    Rows that the database refuses are written to the new folder ``reject_dir`` with its
    message in the column ``refusal``, and returned. ``refused_by`` names the errors that mean
    a refused row; any other (a lost connection, a lock) fails the task, which Spark repeats.
    Statements must therefore be idempotent, such as keyed updates or inserts that pass over
    a stored key.
    """
    rows = df.select(*columns)
    schema = StructType([*rows.schema.fields, StructField("refusal", StringType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conn = connect()
        try:
            cur = conn.cursor()
            for part in (b.slice(at, batch_size) for b in batches for at in range(0, b.num_rows, batch_size)):
                values = list(zip(*[c.to_pylist() for c in part.columns], strict=True))
                refused = []
                try:
                    cur.executemany(statement, values)
                    conn.commit()
                except refused_by:
                    conn.rollback()
                    for row in values:
                        try:
                            cur.execute(statement, row)
                            conn.commit()
                        except refused_by as err:
                            conn.rollback()
                            refused.append((*row, str(err)))
                if refused:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(zip(*refused, strict=True), arrow, strict=True)], schema=arrow
                    )
        finally:
            conn.close()

    rows.mapInArrow(run, schema).write.parquet(reject_dir)
    return df.sparkSession.read.schema(schema).parquet(reject_dir)


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Drop a catalog entry that points at files (an external table); its files stay.
    A managed table, whose files the drop would delete, is refused."""
    if not spark.catalog.tableExists(name):
        return
    kind = spark.catalog.getTable(name).tableType
    if kind not in ("EXTERNAL", "VIEW", "TEMPORARY"):
        raise ValueError(f"{name} is a {kind.lower()} table; refusing to drop it and its files")
    if kind == "VIEW":
        spark.sql(f"DROP VIEW IF EXISTS {name}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
