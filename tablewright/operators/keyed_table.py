"""A stored table whose key stays unique while files are appended to it.

Each append is a segment: a folder with the rows and a filter of their keys. A filter is a
Bloom filter in blocks: the key's hash picks a block of bits and some bits in it, which are
set for every stored key. New keys are looked up in the filters first, and only the rows of
segments that may hold one of them are read and compared.

A segment counts once its filter is written, which comes last. An append that is broken off
leaves a folder that no reader looks at, and can be repeated.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.sinks import exists, list_dirs
from tablewright.session import materialize

#: 64-bit words of a filter block, and keys that it is made for (16 bits each).
BLOCK_WORDS = 32
BLOCK_KEYS = 128
#: Bits set for each key.
KEY_BITS = 5


class AppendRefused(ValueError):
    """Rows to append repeat a key, have none or name a missing parent; nothing was stored."""


def segments(spark: SparkSession, root: str) -> list[str]:
    """Folders of the completed appends."""
    return sorted(p for p, _ in list_dirs(spark, root) if exists(spark, os.path.join(p, "filter", "_SUCCESS")))


def stored_rows(spark: SparkSession, root: str) -> DataFrame | None:
    """All rows of the table, or None before the first append."""
    found = segments(spark, root)
    return spark.read.parquet(*[os.path.join(p, "rows") for p in found]) if found else None


def _bits(hashed: Column) -> Column:
    """Places of a key's bits in its block."""
    return F.array(*[F.pmod(F.xxhash64(hashed, F.lit(k)), F.lit(64 * BLOCK_WORDS)) for k in range(KEY_BITS)])


def key_filter(keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """``(blocks, block, bits)``: the filter of the keys, in as many blocks as they need."""
    blocks = 1 << (keys.count() // BLOCK_KEYS).bit_length()
    hashed = keys.select(F.xxhash64(*key).alias("h"))
    places = hashed.select(F.pmod("h", F.lit(blocks)).alias("block"), F.explode(_bits(F.col("h"))).alias("place"))
    bit = F.expr("shiftleft(1L, CAST(place & 63 AS INT))")
    words = places.groupBy("block", F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    held = words.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("of"))
    bits = F.transform(F.sequence(F.lit(0).cast("long"), F.lit(BLOCK_WORDS - 1).cast("long")), lambda w: F.coalesce(F.col("of")[w], F.lit(0)))
    return held.select(F.lit(blocks).cast("long").alias("blocks"), "block", bits.alias("bits"))


def segments_with(spark: SparkSession, root: str, keys: DataFrame, key: Sequence[str]) -> list[str]:
    """Folders of the segments that may hold one of the keys; all others hold none."""
    found = segments(spark, root)
    if not found:
        return []
    paths = [os.path.join(p, "filter") for p in found]
    filters = spark.read.parquet(*paths).select("blocks", "block", "bits", F.col("_metadata.file_path").alias("file"))
    sizes = [r["blocks"] for r in filters.select("blocks").distinct().collect()]  # powers of two
    hashed = keys.select(F.xxhash64(*key).alias("h")).distinct()
    asked = hashed.withColumn("blocks", F.explode(F.array(*[F.lit(n).cast("long") for n in sizes])))
    asked = asked.withColumn("block", F.pmod("h", "blocks"))
    set_ = F.forall(_bits(F.col("h")), lambda b: F.get("bits", F.shiftright(b, 6).cast("int")).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), b.bitwiseAND(F.lit(63)).cast("int"))) != 0)
    hits = asked.join(filters, ["blocks", "block"]).filter(set_)
    segment = F.regexp_extract("file", r"([^/]+)/filter/[^/]*$", 1)
    names = {r["segment"] for r in hits.select(segment.alias("segment")).distinct().collect()}
    return [p for p in found if os.path.basename(p) in names]


def stored_keys(spark: SparkSession, root: str, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """The given keys that the table holds, read from the segments that may hold them."""
    wanted = keys.select(*key).distinct()
    near = segments_with(spark, root, wanted, key)
    if not near:
        return wanted.limit(0)
    return spark.read.parquet(*[os.path.join(p, "rows") for p in near]).select(*key).join(wanted, list(key), "left_semi").distinct()


def store_segment(spark: SparkSession, root: str, rows: DataFrame, key: Sequence[str]) -> str:
    """Store rows whose keys are known to be new, and return their folder."""
    path = os.path.join(root, f"segment-{uuid.uuid4().hex}")
    rows.write.parquet(os.path.join(path, "rows"))
    key_filter(spark.read.parquet(os.path.join(path, "rows")).select(*key), key).write.parquet(os.path.join(path, "filter"))
    return path


def append_checked(
    spark: SparkSession, root: str, rows: DataFrame, key: Sequence[str], parents: Sequence[tuple[str, DataFrame, str]] = ()
) -> DataFrame:
    """Append ``rows`` to the table at ``root``, all or none, and return the whole table.

    :class:`AppendRefused` is raised if a key is null, repeated among the rows or stored
    already, or if a value of a column has no row in its parent table. ``parents`` lists
    ``(column, parent table, its column)``; null values need no parent.
    """
    rows = materialize(rows)
    no_key = F.lit(False)
    for c in key:
        no_key = no_key | F.col(c).isNull()
    problems = {
        "rows without a key": rows.filter(no_key),
        "keys on several rows": rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1"),
        "keys that are stored already": stored_keys(spark, root, rows, key),
    }
    for column, parent, parent_column in parents:
        given = rows.select(column).filter(F.col(column).isNotNull()).distinct()
        missing = given.join(parent.select(F.col(parent_column).alias(column)), column, "left_anti")
        problems[f"values of {column} without a parent"] = missing
    found = {what: n for what, df in problems.items() if (n := df.count())}
    if found:
        raise AppendRefused("nothing stored: " + ", ".join(f"{n} {what}" for what, n in found.items()))
    store_segment(spark, root, rows, key)
    return stored_rows(spark, root)
