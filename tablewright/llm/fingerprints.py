"""Compact MinHash fingerprints of whole documents, in built-in column functions.

Every shingle is hashed once and falls into one of ``BINS`` bins, which keeps its smallest
hash. A bin that no shingle reached borrows from the first filled bin in an order of its
own, so that two texts borrow alike. A fingerprint packs the lowest ``BITS`` bits of each
bin; comparing two of them corrects for bits that agree by chance.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.sources.tables import read_table

SHINGLE_WORDS = 5
BINS = 256
BITS = 8
#: Bins that an empty bin tries, in its own order, before it weighs all filled ones.
TRIES = 6

_BIN_SHIFT = 64 - (BINS - 1).bit_length()


def _words(text: Column) -> Column:
    return F.split(F.btrim(F.lower(text), F.lit(" \t\n\x0b\f\r")), r"\s+")


def _hashes(words: Column) -> Column:
    """One hash per shingle; a shorter text is one shingle, and so is an empty one."""
    def shingle(i: Column) -> Column:
        return F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)])

    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))), shingle)


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with the fingerprint of the column ``text``: ``BINS`` times two hex digits.

    Words are split at white space and lower-cased. Equal texts have equal fingerprints; a
    null text counts as empty, and empty texts resemble each other only. An existing column
    ``name`` is replaced.
    """
    words, found, bins, held = (f"__{name}_{part}" for part in ("words", "sorted", "bins", "filled"))
    # A marker opens every bin: the lowest value that can fall into it.
    markers = F.lit([(b << _BIN_SHIFT) - (1 << 63) for b in range(BINS)])
    df = df.withColumn(words, _words(F.coalesce(F.col(text), F.lit(""))))
    df = df.withColumn(found, F.sort_array(F.concat(_hashes(F.col(words)), markers))).drop(words)
    # Each marker is followed by its bin's smallest hash, or by the next marker.
    low = (1 << _BIN_SHIFT) - 1
    after = F.filter(F.col(found), lambda h, i: (i > 0) & (F.get(F.col(found), i - 1).bitwiseAND(F.lit(low)) == 0))
    last = F.when(F.element_at(found, -1).bitwiseAND(F.lit(low)) == 0, F.array(F.lit(-(1 << 63)))).otherwise(F.array().cast("array<bigint>"))
    df = df.withColumn(bins, F.concat(after, last)).drop(found)
    filled = F.transform(bins, lambda h: F.when(h.bitwiseAND(F.lit(low)) != 0, h))
    df = df.withColumn(bins, filled).withColumn(held, F.array_compact(bins))
    order = random.Random(BINS)
    tries = [F.lit([order.randrange(BINS) for _ in range(BINS)]) for _ in range(TRIES)]
    digits = F.lit([f"{i:0{BITS // 4}x}" for i in range(1 << BITS)])

    def value(h: Column, i: Column) -> Column:
        # Naming the filled bins twice keeps them a column, computed once per row.
        nearest = F.when(F.size(held) > 0, F.array_min(F.transform(held, lambda x: F.struct(F.xxhash64(i, F.shiftright(x, _BIN_SHIFT)), x.alias("h")))))["h"]
        kept = F.coalesce(h, *[F.get(F.col(bins), F.get(t, i)) for t in tries], nearest)
        # The bin's number goes in, so that bins which borrowed one hash differ from each other.
        return F.get(digits, F.xxhash64(kept, i).bitwiseAND(F.lit((1 << BITS) - 1)).cast("int"))

    return df.withColumn(name, F.array_join(F.transform(bins, value), "")).drop(bins, held)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two fingerprinted texts have in common, 0 to 1."""
    step = BITS // 4
    places = F.sequence(F.lit(1), F.lit(BINS * step), F.lit(step))
    same = F.size(F.filter(places, lambda i: F.substring(a, i, F.lit(step)) == F.substring(b, i, F.lit(step))))
    chance = 1.0 / (1 << BITS)
    return F.greatest(F.lit(0.0), (same / BINS - chance) / (1 - chance))


def with_next(df: DataFrame, key: str, columns: list[str], slices: int) -> DataFrame:
    """``df`` with ``next_<column>``: the value in the row that follows by descending key;
    the first row follows the last.

    Rows are dealt into ranges of the key, each ordered on its own. The ranges end at keys
    that occur, and the rows with such a key are also placed at the end of the range
    above, where they serve as the row that follows. Equal keys are ordered by ``columns``;
    null keys come last.
    """
    place = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    shares = [(i + 1) / slices for i in range(slices)]
    found = df.agg(F.percentile_approx(place, shares, max(10_000, 20 * slices)), F.max(place)).first()
    tops = sorted({*(found[0] or []), found[1]} - {None})
    if not tops:
        return df.withColumns({f"next_{c}": F.col(c) for c in columns})
    # The range of a key is found in two steps: among the tops of groups, then in its group.
    width = math.isqrt(len(tops) - 1) + 1
    groups = [tops[i : i + width] for i in range(0, len(tops), width)]
    group = F.size(F.filter(F.lit([g[-1] for g in groups]), lambda top: top < F.col("__place")))
    in_group = F.get(F.array(*[F.lit(g) for g in groups]), F.col("__group"))
    number = F.col("__group") * width + F.size(F.filter(F.col("__tops"), lambda top: top < F.col("__place")))
    own = F.struct(F.col("__number").alias("slice"), F.lit(False).alias("follows"))
    above = F.struct(((F.col("__number") + 1) % len(tops)).alias("slice"), F.lit(True).alias("follows"))
    dealt = (
        df.withColumn("__place", place)
        .withColumn("__group", group)
        .withColumn("__tops", in_group)
        .withColumn("__number", number)
        .withColumn("__at", F.explode(F.when(F.array_contains("__tops", F.col("__place")), F.array(own, above)).otherwise(F.array(own))))
    )
    order = Window.partitionBy("__at.slice").orderBy("__at.follows", F.desc("__place"), *columns)
    return (
        dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
        .filter(~F.col("__at.follows"))
        .drop("__place", "__group", "__tops", "__number", "__at")
    )


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with how alike they look.

    The edited copy ends in the beginning of the document with the next lower id in place
    of its own second half. ``near_edited`` and ``near_next`` estimate the shared shingles
    of the document with that copy and with the next document.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = with_fingerprint(docs.withColumn("n_chars", F.length("text").cast("long")), "text", "fingerprint")
    slices = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    paired = with_next(marked, "doc_id", ["text", "fingerprint"], slices)
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half))
    paired = paired.withColumn("edited", edited).drop("text", "next_text")
    return with_fingerprint(paired, "edited", "edited_fingerprint").select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
