"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in few bits are found with a covering family of bit masks: every
pair within the radius agrees on all the bits of at least one mask, so joining on masked
fingerprints misses no pair. Only distinct fingerprints are compared, large buckets are
split into blocks compared by separate tasks, and each task keeps no more links than it
has fingerprints. All tables that are joined grow with the documents, so they are merged and
never broadcast, which would hold them in the driver's memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from tablewright.llm.text import add_columns
from tablewright.operators.graph import connected_components
from tablewright.session import materialize
from tablewright.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Distinct fingerprints of one bucket that a task compares with as many others.
BLOCK = 2048
_SHINGLES_AT_ONCE = 1 << 16


def simhash(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a UTF-8 text as a signed 64-bit integer: a bit is set if it is set
    in more than half of the shingle hashes. Texts without words give zero."""
    tokens = text.lower().split()
    n = max(len(tokens) - words + 1, min(len(tokens), 1))
    if not n:
        return 0
    ones = np.zeros(64, np.int64)
    for a in range(0, n, _SHINGLES_AT_ONCE):
        hashes = [xxhash.xxh64_intdigest(b" ".join(tokens[i : i + words]), 42) for i in range(a, min(a + _SHINGLES_AT_ONCE, n))]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def add_fingerprints(
    docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS, name: str = "simhash", keep: list[str] | None = None
) -> DataFrame:
    """``docs`` with the fingerprint of its text; null texts count as empty."""

    def start():
        def work(column: pa.Array) -> list[pa.Array]:
            texts = column.fill_null("").cast(pa.binary())
            return [pa.array([simhash(t.as_py(), words) for t in texts], pa.int64())]

        return work

    return add_columns(docs, text, [StructField(name, LongType())], start, keep)


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any ``radius`` bits are all outside of at least one mask.

    Each bit position has a non-zero vector of ``radius + 1`` bits. There is a mask for
    every non-zero vector, holding the positions whose vectors have an odd inner product
    with it. Any ``radius`` vectors leave some vector at right angles to them all.
    """
    vectors = range(1, 1 << (radius + 1))
    return [
        sum(1 << bit for bit in range(64) if (v & vectors[bit % len(vectors)]).bit_count() % 2) for v in vectors
    ]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _links(group: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Links that join, inside each run of equal ``group``, what is within ``max_bits``
    directly or through others: each member of such a set with its first one."""
    parent = np.arange(len(prints))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    left = np.arange(len(prints) - 1)
    step = 1
    while len(left):
        left = left[left + step < len(prints)]
        left = left[group[left] == group[left + step]]
        near = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= max_bits]
        for i in near[parent[near] != parent[near + step]].tolist():
            x, y = root(i), root(i + step)
            if x != y:
                parent[max(x, y)] = min(x, y)
        while (parent != parent[parent]).any():
            parent = parent[parent]
        step += 1
    members = np.flatnonzero(parent != np.arange(len(parent)))
    return np.stack([members, parent[members]], 1)


def near_links(prints: DataFrame, name: str = "simhash", max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_bits`` of each
    other: each links a fingerprint with one that it reaches in steps that small.
    """
    masks = [_signed(m) for m in covering_masks(max_bits)]
    keys = F.explode(F.array(*[F.struct(F.lit(i).cast("byte").alias("mask"), F.col(name).bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)]))
    keyed = prints.select(name).distinct().select(F.col(name).alias("print"), keys.alias("key")).select("print", "key.*")
    sizes = keyed.groupBy("mask", "bits").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("print"), blocks).cast("int")
    meets = F.transform(F.sequence(F.lit(0), blocks - 1), lambda j: F.struct(F.least(own, j).alias("low"), F.greatest(own, j).alias("high")))
    dealt = keyed.join(sizes.hint("merge"), ["mask", "bits"]).select("print", "mask", "bits", F.explode(meets).alias("pair"))
    task = F.xxhash64("mask", "bits", "pair")
    spread = dealt.select("print", task.alias("task")).repartition("task").sortWithinPartitions("task", "print")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.empty(0, np.int64), np.empty(0, np.uint64))
        for batch in batches:
            group = np.concatenate([held[0], batch.column(1).to_numpy()])
            value = np.concatenate([held[1], batch.column(0).to_numpy().view(np.uint64)])
            cut = int(np.searchsorted(group, group[-1])) if len(group) else 0  # the last run may go on
            held = (group[cut:], value[cut:])
            yield joined(group[:cut], value[:cut])
        yield joined(*held)

    def joined(group: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
        found = _links(group, value, max_bits)
        value = value.view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(value[found[:, 0]]), pa.array(value[found[:, 1]])], names=["a", "b"])

    return spread.mapInArrow(run, "a long, b long").distinct()


def _grouped(marked: DataFrame, max_bits: int) -> DataFrame:
    """``(simhash, component, first)`` for the distinct fingerprints of ``marked``: a label
    for each group of linked fingerprints, and the smallest document id of the fingerprint."""
    smallest = marked.groupBy("simhash").agg(F.min("doc_id").alias("first"))
    parts = connected_components(near_links(smallest, max_bits=max_bits), "a", "b").withColumnRenamed("node", "simhash")
    return smallest.join(parts.hint("merge"), "simhash", "left").select(
        "simhash", F.coalesce("component", "simhash").alias("component"), "first"
    )


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``(doc_id, simhash, component_id)`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id that links lead to, the document's own included.
    Equal texts share a fingerprint, and so do all texts without words (null ones too).
    Rows without id get the smallest id of their group, or null if it has none.
    """
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    marked = materialize(add_fingerprints(source, words=words, keep=["doc_id"]))
    grouped = _grouped(marked, max_bits)
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = grouped.join(least.hint("merge"), "component").select("simhash", "component_id")
    return marked.join(labels.hint("merge"), "simhash").select("doc_id", "simhash", "component_id")


def keep_one_each(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id.

    Among rows that share this id and fingerprint, the first by text and then by the other
    columns stays. A group in which no row has an id keeps one row as well.
    """
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    key, body = plain.columns[docs.columns.index(doc_id)], plain.columns[docs.columns.index(text)]
    marked = add_fingerprints(plain, body, words)
    held = materialize(add_fingerprints(plain.select(F.col(key).alias("doc_id"), body), body, words, keep=["doc_id"]))
    chosen = (
        _grouped(held, max_bits)
        .groupBy("component")
        .agg(F.min(F.struct(F.col("first").isNull().alias("no_id"), "first", "simhash")).alias("kept"))
        .select(F.col("kept.first").alias(key), F.col("kept.simhash").alias("simhash"), F.lit(True).alias("chosen"))
    )
    # Each choice is sorted in front of its rows, so the texts are shuffled once.
    rows = marked.withColumn("chosen", F.lit(False)).unionByName(chosen, allowMissingColumns=True)
    others = F.to_json(F.struct(*[c for c in plain.columns if c != body]))
    ordered = Window.partitionBy(key, "simhash").orderBy(F.desc("chosen"), body, others)
    return rows.withColumn("kept", F.lag("chosen").over(ordered)).filter("kept").select(*plain.columns).toDF(*docs.columns)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document: ``doc_id, fingerprint, component_id``."""
    groups = near_duplicate_groups(read_table(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
