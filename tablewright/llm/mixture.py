"""Mixing sources of documents to target weights.

Each source gives its documents in random order until its share of the mix is filled, and
starts again where it is too small. The order comes from hashed keys that cut every source
into ranges of like size: sums over the ranges say where each begins, running sums inside a
range where each document begins, and a source's budget is cut at the exact word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.session import materialize
from tablewright.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Times that a document may be repeated.
EPOCHS = 3
#: Rows of a range, about.
RANGE_ROWS = 10_000


def share_out(sources: DataFrame, epochs: int = EPOCHS) -> DataFrame:
    """``sources`` (with ``weight`` and ``source_size``) and the ``target`` of each.

    All sizes together are shared out by weight. No target exceeds ``epochs`` times its
    source's size; what is over goes to the other sources by weight, until none exceeds it.
    """
    most = F.col("source_size") * epochs
    full, n_full, level = F.lit(False), 0, 0.0
    while True:
        sums = sources.agg(
            F.sum(F.when(full, F.col("source_size") - most).otherwise(F.col("source_size"))).alias("left"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight"),
        ).first()
        if not sums["weight"]:
            break
        level = max(level, sums["left"] / sums["weight"])
        now_full = F.col("weight") * level > most
        n = sources.filter(now_full).count()
        if n <= n_full:
            break
        full, n_full = now_full, n
    return sources.withColumn("target", F.when(full, most).otherwise(F.col("weight") * level).cast("double"))


def numbered(values: DataFrame, *order: Column) -> DataFrame:
    """``values`` with ``place``, counting from 0 in the given order."""
    placed = materialize(values.orderBy(*order).withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    starts = counts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.withColumn("part", part).join(starts, "part").withColumn("place", F.col("start") + within).drop("part", "start")


def _named(source: Column) -> Column:
    """A source's name as a key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def mix_sources(
    docs: DataFrame, weights: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text", epochs: int = EPOCHS
) -> DataFrame:
    """``docs`` with ``size, source_size, target, taken``: the words of a document, those of
    its source, the source's share of the mix, and the words that the mix takes of it.

    ``weights`` has ``source, weight``; a source without weight gives nothing. A document
    is taken ``taken // size`` times in full, and of the one at the cut also the first
    ``taken % size`` words, so each source's ``taken`` sums up to its rounded target. The
    same rows always give the same mix; among rows with equal id and text it does not matter
    which is cut. Null texts have no words, a null source is a source of its own, and input
    columns named like a new one are replaced.
    """
    new = ["size", "source_size", "target", "taken"]
    kept = [c for c in docs.columns if c.lower() not in new]
    names = [f"c{i}" for i in range(len(kept))]
    ranges = max(1, docs.count() // RANGE_ROWS)
    sized = docs.select(
        *[F.col(f"`{c}`").alias(n) for c, n in zip(kept, names, strict=True)],
        _named(F.col(f"`{source}`")).alias("source"),
        F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col(f"`{doc_id}`"), F.col(f"`{text}`")).alias("key"),
    ).withColumn("range", F.shiftright((F.shiftright("key", 32) + (1 << 31)) * ranges, 32))
    sums = materialize(sized.groupBy("source", "range").agg(F.sum("size").alias("range_size")))
    sources = sums.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    weighed = sources.join(weights.select(_named(F.col("source")).alias("source"), "weight"), "source", "left")
    targets = share_out(materialize(weighed.fillna(0, ["weight"])), epochs)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source", "range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("range_start"))
    before = Window.partitionBy("source", "range").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - whole * F.col("source_size") - F.col("range_start") - F.col("before")
    taken = whole * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return placed.join(starts.join(targets, "source"), ["source", "range"]).select(
        *[F.col(n).alias(c) for c, n in zip(kept, names, strict=True)], "size", "source_size", "target", taken.alias("taken")
    )


def mixed_texts(mixed: DataFrame, text: str = "text") -> DataFrame:
    """The documents of the mix: a row for each time one is taken, with its ``epoch`` from 0;
    of a document at a source's cut the text ends after its last word taken."""
    words = F.col("taken") - F.col("epoch") * F.col("size")
    pieces = F.regexp_extract_all(F.col(text), F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    cut = F.when(words >= F.col("size"), F.col(text)).otherwise(F.array_join(F.slice(pieces, F.lit(1), words.cast("int")), ""))
    times = F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")) - 1)
    return mixed.filter("taken > 0").withColumn("epoch", F.explode(times)).withColumn(text, cut)


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents mixed by source, whose weights are 1, 2, 3 and again 1, 2, 3 in the order
    of their names: ``doc_id, size, source_size, target, taken``."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", "text")
    placed = numbered(docs.select("source").distinct(), F.col("source").asc_nulls_last())
    weights = placed.select("source", (F.col("place") % 3 + 1).alias("weight"))
    return mix_sources(docs, weights).select("doc_id", "size", "source_size", "target", "taken")
