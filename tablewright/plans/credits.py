"""Appending credit files to a stored table whose key stays unique."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import csv_field, csv_parts, drop_trailing_cr
from tablewright.operators.keyed_table import store_segment, stored_keys
from tablewright.plans.loading import CREDIT_COLUMNS
from tablewright.session import fresh_dir, materialize
from tablewright.sources.tables import read_table

CREDIT_KEY = ["title_id", "ordering"]


def credit_rows(files: DataFrame) -> DataFrame:
    """Credit lines ``(chunk, line)`` as typed columns with ``bad``: not six fields, no title or
    no integer ordering. Header lines of the first file are left out."""
    first = files.agg(F.min("chunk")).first()[0]
    body = files.select("chunk", drop_trailing_cr(F.col("line")).alias("line"))
    data = body.filter((F.col("chunk") != F.lit(first)) | (F.col("line") != ",".join(CREDIT_COLUMNS)))
    parts = data.select("chunk", csv_parts(F.col("line")).alias("p"))
    fields = parts.select("chunk", F.size("p").alias("n"), *[csv_field(F.col("p"), i).alias(c) for i, c in enumerate(CREDIT_COLUMNS)])
    typed = fields.withColumn("ordering", F.col("ordering").try_cast("int"))
    bad = (F.col("n") != len(CREDIT_COLUMNS)) | F.col("title_id").isNull() | F.col("ordering").isNull()
    return typed.withColumn("bad", bad).drop("n")


def refused_in_order(held: DataFrame) -> DataFrame:
    """Which files must give way if files are stored by name and none may hold a key of a
    stored one. ``held`` has ``chunk`` and key columns, each pair once; the result ``chunk``.

    A file that comes first for all of its keys is stored, and those that share a key with it
    are refused. The rest is decided in the same way, so the rounds follow the longest chain
    of files that each repeat keys of the one before, not their number.
    """
    key = [c for c in held.columns if c != "chunk"]
    repeated = held.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    open_ = materialize(held.join(repeated, key, "left_semi"))
    refused = [open_.select("chunk").limit(0)]
    while not open_.isEmpty():
        ranked = open_.join(open_.groupBy(*key).agg(F.min("chunk").alias("first")), key)
        free = ranked.groupBy("chunk").agg(F.bool_and(F.col("chunk") == F.col("first")).alias("free")).filter("free")
        free = materialize(free.select("chunk"))
        behind = ranked.filter("chunk <> first").join(free.withColumnRenamed("chunk", "first"), "first", "left_semi")
        refused.append(materialize(behind.select("chunk").distinct()))
        open_ = materialize(open_.join(free.unionByName(refused[-1]), "chunk", "left_anti"))
    return reduce(DataFrame.unionByName, refused)


def append_credit_files(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """Append credit files, given as lines ``(chunk, line)``, to the table at ``root``, whose key
    is title and ordering.

    The result is as if the files were loaded one after another by name: a file is refused
    whole if a line is malformed, repeats a key of the file or has a key that is stored
    already, also by an earlier file of the same call. Returns ``chunk, lines, bad_lines,
    stored``. A file that was stored before is refused when it is offered again.
    """
    rows = materialize(credit_rows(files))
    keys = rows.filter(~F.col("bad")).groupBy("chunk", *CREDIT_KEY).agg(F.count(F.lit(1)).alias("n"))
    before = stored_keys(spark, root, keys, CREDIT_KEY).withColumn("before", F.lit(True))
    keys = materialize(keys.join(before, CREDIT_KEY, "left"))
    faults = rows.filter("bad").select("chunk").unionByName(keys.filter("n > 1 OR before").select("chunk")).distinct()
    sound = keys.join(faults, "chunk", "left_anti").select("chunk", *CREDIT_KEY)
    refused = materialize(faults.unionByName(refused_in_order(sound)))
    stored = rows.join(refused, "chunk", "left_anti")
    owner = keys.join(refused, "chunk", "left_anti").select(F.col("chunk").alias("owner"), *CREDIT_KEY)
    clashes = keys.join(owner, CREDIT_KEY, "left").filter("n > 1 OR before OR owner < chunk")
    bad = clashes.select("chunk", "n").unionByName(rows.filter("bad").select("chunk", F.lit(1).cast("long").alias("n")))
    store_segment(spark, root, stored.select(*CREDIT_COLUMNS), CREDIT_KEY)
    return (
        files.select("chunk").distinct()
        .join(rows.groupBy("chunk").agg(F.count(F.lit(1)).alias("lines")), "chunk", "left")
        .join(bad.groupBy("chunk").agg(F.sum("n").alias("bad_lines")), "chunk", "left")
        .fillna(0, ["lines", "bad_lines"])
        .withColumn("stored", F.col("bad_lines") == 0)
    )


def append_credit_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chunks of the credit lines appended to a new table; what became of each."""
    return append_credit_files(spark, fresh_dir(spark, "credits"), read_table(spark, base_dir, "principal_lines"))
