"""Compressing vectors to short codes by product quantization.

A vector is cut into equal parts, and each part is replaced by the nearest entry of a
codebook that all vectors share. The codebooks are fitted by Lloyd's rounds. To spare
comparisons, a task first arranges the parts of a few thousand vectors in cover trees: a
node holds the points within some radius of its centre, and its children split them into
smaller balls whose centres lie apart. If the triangle inequality shows that one entry is
nearest to a whole ball, its points are counted at once from running sums; only undecided
balls are opened, and only points of undecided leaves are compared one by one.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from tablewright.llm.text import runs
from tablewright.session import materialize
from tablewright.sources.tables import read_table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Steps of a component's scale for each 1.0.
SCALE = 4096
#: Scaled components stay below this, so squared distances are exact in 64 bits.
LIMIT = 1 << 28
#: Numbers that the vectors of one set of trees hold.
CHUNK_VALUES = 1 << 19
#: Points of a node that is not split.
LEAF = 8
#: Radius of a child against its parent's.
SHRINK = 0.8
#: Share by which computed distances may be off.
_SLACK = 1e-9


class Tree(NamedTuple):
    """A cover tree. Each node holds the points from ``start`` to ``stop``, the first of them
    its centre, and its children are the nodes from ``child`` to ``child_stop``."""

    points: np.ndarray  # in tree order
    row: np.ndarray  # where each point was before
    start: np.ndarray
    stop: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    child_stop: np.ndarray


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.square(a - b).sum(-1)


def _split(points: np.ndarray, ball: np.ndarray, within: np.ndarray) -> np.ndarray:
    """The child of each point. ``ball`` numbers the balls to split, in order; a child's
    centre is the first point of its ball that no earlier child took, and it takes the points
    within the ball's squared distance ``within``."""
    child, open_, made = np.empty(len(points), np.int64), np.arange(len(points)), 0
    while len(open_):
        first = np.diff(ball[open_], prepend=-1) > 0
        center = np.cumsum(first) - 1
        near = _squared(points[open_], points[open_[first]][center]) <= within[ball[open_]]
        child[open_[near]] = made + center[near]
        made += int(first.sum())
        open_ = open_[~near]
    return child


def grow_tree(points: np.ndarray) -> Tree:
    """The cover tree of the rows of an integer matrix, built level by level."""
    row = np.arange(len(points))
    start, stop = np.zeros(1, np.int64), np.full(1, len(points))
    levels, nodes = [], 1
    while len(start):
        sizes = stop - start
        at, ball = runs(start, sizes), np.repeat(np.arange(len(start)), sizes)
        away = np.maximum.reduceat(_squared(points[row[at]], points[row[start]][ball]), np.cumsum(sizes) - sizes)
        child, child_stop = np.zeros((2, len(start)), np.int64)
        split = (sizes > LEAF) & (away > 0)
        inner = split[ball]
        at, ball = at[inner], ball[inner]
        part = _split(points[row[at]], ball, away * SHRINK**2)
        order = np.lexsort((part, ball))
        row[at] = row[at[order]]
        edge = np.flatnonzero(np.diff(part[order], prepend=-1) != 0)
        levels.append((start, stop, np.sqrt(away), child, child_stop))
        count = np.bincount(ball[edge], minlength=len(start))
        child_stop[:] = nodes + np.cumsum(count)
        child[:] = child_stop - count
        nodes += len(edge)
        # The balls may have gaps between them, never inside a child.
        start, stop = at[edge], at[edge] + np.diff(edge, append=len(at))
    return Tree(points[row], row, *map(np.concatenate, zip(*levels, strict=True)))


def assign(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, stop, entry)``: runs of points in tree order with their nearest entry, the
    first one if several are as near."""
    found, node, single = [], np.zeros(min(len(tree.points), 1), np.int64), [np.empty(0, np.int64)]
    while len(node):
        away = _squared(tree.points[tree.start[node], None], entries)
        best = away.argmin(1)
        away = np.sqrt(away)
        nearest = np.take_along_axis(away, best[:, None], 1)
        others = np.where(np.arange(len(entries)) == best[:, None], np.inf, away)
        radius = tree.radius[node]
        sure = (radius == 0) | (others.min(1) * (1 - _SLACK) - nearest[:, 0] > 2 * radius * (1 + _SLACK))
        found.append((tree.start[node[sure]], tree.stop[node[sure]], best[sure]))
        node = node[~sure]
        inner = tree.child_stop[node] > tree.child[node]
        leaf = node[~inner]
        single.append(runs(tree.start[leaf], tree.stop[leaf] - tree.start[leaf]))
        node = node[inner]
        node = runs(tree.child[node], tree.child_stop[node] - tree.child[node])
    alone = np.concatenate(single)
    found.append((alone, alone + 1, _squared(tree.points[alone, None], entries).argmin(1)))
    start, stop, entry = map(np.concatenate, zip(*found, strict=True))
    return start, stop, entry


def _totals(tree: Tree, entries: np.ndarray) -> np.ndarray:
    """For each entry the number of its points and the sums of their components."""
    sums = np.zeros((len(tree.points) + 1, tree.points.shape[1] + 1), np.int64)
    sums[1:, 0] = 1
    sums[1:, 1:] = tree.points
    np.cumsum(sums, axis=0, out=sums)
    start, stop, entry = assign(tree, entries)
    out = np.zeros((len(entries), sums.shape[1]), np.int64)
    np.add.at(out, entry, sums[stop] - sums[start])
    return out


def _labels(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entry of each row and its squared distance."""
    start, stop, entry = assign(tree, entries)
    label = np.empty(len(tree.points), np.int64)
    label[tree.row[runs(start, stop - start)]] = np.repeat(entry, stop - start)
    away = np.empty(len(tree.points), np.int64)
    away[tree.row] = _squared(tree.points, entries[label[tree.row]])
    return label, away


def scaled(values: np.ndarray) -> np.ndarray:
    """Components as whole steps, rounded down."""
    steps = np.floor(values.astype(np.float64) * SCALE)
    if steps.size and np.abs(steps).max() >= LIMIT:
        raise ValueError(f"vector components must stay below {LIMIT // SCALE}")
    return steps.astype(np.int64)


def _usable(vectors: DataFrame, vector: str) -> DataFrame:
    whole = F.forall(F.col(vector).cast("array<double>"), lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.filter(F.col(vector).isNotNull() & (F.size(vector) > 0) & F.coalesce(whole, F.lit(False)))


def _as_trees(vectors: DataFrame, vector: str, size: int, parts: int) -> DataFrame:
    """``(rows, trees)``: the other columns of a few thousand vectors, and their trees by part."""
    kept = [c for c in vectors.columns if c != vector]
    schema = StructType([
        StructField("rows", ArrayType(StructType([vectors.schema[c] for c in kept]))), StructField("trees", BinaryType())
    ])
    step = max(1, CHUNK_VALUES // size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                points = scaled(part.column(vector).flatten().to_numpy(zero_copy_only=False)).reshape(len(part), parts, -1)
                trees = []
                for k in range(parts):
                    tree = grow_tree(points[:, k])
                    trees.append(tuple(tree._replace(points=tree.points.astype(np.int32), row=tree.row.astype(np.int32))))
                rows = pa.StructArray.from_arrays([part.column(c) for c in kept], names=kept)
                rows = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), rows)
                yield pa.RecordBatch.from_arrays([rows, pa.array([pickle.dumps(trees)], pa.binary())], names=["rows", "trees"])

    return vectors.select(*kept, F.col(vector).cast("array<double>").alias(vector)).mapInArrow(run, schema)


def _trees(blob: pa.Scalar) -> list[Tree]:
    return [Tree(points.astype(np.int64), *rest) for points, *rest in pickle.loads(blob.as_py())]


def _next_codebooks(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The means of the points nearest to each entry; an entry without points stays."""
    shape = (*codebooks.shape[:2], codebooks.shape[2] + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for batch in batches:
            for blob in batch.column(0):
                totals += [_totals(t, entries) for t, entries in zip(_trees(blob), codebooks, strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], names=["place", "total"])

    sums = trees.select("trees").mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    totals = np.zeros(shape, np.int64)
    for r in sums.collect():  # one row for each number of the codebooks
        totals.flat[r["place"]] = r["total"]
    n = totals[:, :, :1]
    return np.where(n > 0, totals[:, :, 1:] // np.maximum(n, 1), codebooks)


def compress_vectors(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with a ``code`` and its ``error`` in place of the vector, and the codebooks
    as an integer array by part, entry and component.

    A code has two hex digits for each part, the number of its entry; the error is the squared
    distance to these entries, in steps of 1 / ``SCALE``. The first codebooks are the parts of
    the vectors with the smallest ids. Vectors that are null, empty or of another length than
    the first one, or that hold null or infinite components, are left out. Repeated rows count
    each time, and other columns named ``code`` or ``error`` are replaced. Components must stay
    below ``LIMIT / SCALE``, and the length must be a multiple of ``parts``.
    """
    chosen = [c for c in vectors.columns if c.lower() not in ("code", "error")]
    usable = _usable(vectors.select(*[F.col(f"`{c}`") for c in chosen]), vector)
    first = usable.orderBy(vec_id, vector).select(F.col(vector).cast("array<double>")).limit(entries).collect()
    size = len(first[0][0]) if first else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    start = [r[0] for r in first if len(r[0]) == size]
    codebooks = scaled(np.array(start, np.float64).reshape(len(start), parts, -1) if start else np.zeros((1, parts, 1))).swapaxes(0, 1)
    trees = materialize(_as_trees(usable.filter(F.size(vector) == size), vector, size, parts))
    for _ in range(rounds if start else 0):
        codebooks = _next_codebooks(trees, codebooks)
    fields = list(trees.schema["rows"].dataType.elementType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows = batch.column(0).slice(i, 1).flatten()
                found = [_labels(t, e) for t, e in zip(_trees(batch.column(1)[i]), codebooks, strict=True)]
                codes = np.stack([label for label, _ in found], 1).astype(np.uint8)
                error = sum(away for _, away in found)
                code = pa.array([c.tobytes().hex() for c in codes], pa.string())
                yield pa.RecordBatch.from_arrays([*rows.flatten(), code, pa.array(error)], names=[f.name for f in fields] + ["code", "error"])

    return trees.mapInArrow(run, StructType([*fields, StructField("code", StringType()), StructField("error", LongType())])), codebooks


def restore_vectors(coded: DataFrame, codebooks: np.ndarray, vector: str = "embedding") -> DataFrame:
    """``coded`` with the vectors that its codes stand for."""
    parts = []
    for k, entries in enumerate(codebooks):
        number = F.conv(F.substring("code", 2 * k + 1, 2), 16, 10).cast("int")
        parts.append(F.get(F.array(*[F.lit((e / SCALE).tolist()) for e in entries]), number))
    return coded.withColumn(vector, F.flatten(F.array(*parts)))


def codebooks_digest(codebooks: Sequence[np.ndarray]) -> str:
    """SHA-256 of all components by part, entry and place, as decimals between commas."""
    return hashlib.sha256(",".join(str(x) for x in np.asarray(codebooks).ravel().tolist()).encode()).hexdigest()


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of all embeddings: ``vec_id, code, error, label_error, codebooks_sha256``, where
    ``label_error`` sums up the errors of all vectors with the same label."""
    coded, codebooks = compress_vectors(read_table(spark, base_dir, "embeddings").select("vec_id", "embedding", "label"))
    coded = materialize(coded)
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")
    )
