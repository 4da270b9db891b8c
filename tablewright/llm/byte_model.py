"""How probable a text is under a byte model learned from the corpus.

Context-tree weighting: each byte is eight yes-or-no decisions, and each decision has a
tree of the bytes that came before. A node of the tree estimates its decision from its own
counts (Krichevsky-Trofimov) and mixes that, by how well it has done, with what longer
contexts say. The counts cover the whole training corpus, and every context in which a
decision was seen more than once has its node, so the tree grows with the corpus. Decisions
seen once in their context are counted together under the next shorter one, where they say
what follows a context that is new.

No task holds the whole tree. It is cut into ranges of contexts that share their nearest
bytes; a range scores the distinct byte sequences of the texts, and the scores go back to
the texts they came from. They travel alone: the texts give the same sequences again, in the
same order.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tablewright.llm.text import LOWER, lists, runs, slices, text_bytes
from tablewright.session import fresh_dir
from tablewright.sources.tables import read_table

#: Bytes of context at most.
DEPTH = 5
#: Nearest bytes that the contexts of a range share. Shorter contexts are in no range; there
#: are at most 257 of them.
SHARED = 2
#: Ranges of the tree at least, and bytes of training text for each one beyond.
RANGES = 251
RANGE_BYTES = 8 << 20
#: Times that a decision must be seen in a context to have a node there.
SEEN = 2
#: Bytes of text whose distinct sequences are looked up together.
PART_BYTES = 16 << 20
#: Most frequent words that every task holds, at most; the counts of the others are joined.
COMMON_WORDS = 200_000
#: Distinct byte sequences that a task holds before it hands their counts on.
COUNTED_AT_ONCE = 1 << 22
#: A byte that no text holds: it ends a text and fills the contexts before its start.
END = 0xFF


def _keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of every text and its end: the ``DEPTH`` bytes before it, the nearest
    highest, and the byte itself."""
    sizes = np.diff(offsets)
    starts = offsets[:-1] + DEPTH * np.arange(1, len(offsets))
    line = np.full(len(data) + DEPTH * len(offsets) + 8, END, np.uint8)
    line[runs(starts, sizes)] = LOWER[data]
    places = runs(starts, sizes + 1)
    # Eight bytes from every place on as one number, of which the lowest are the context.
    words = np.ndarray(len(line) - 8, "<i8", line, strides=(1,))
    return words[places - DEPTH] & ((1 << 8 * DEPTH) - 1), line[places]


def _merged(found: list[np.ndarray], n: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of several counted lists with the sums of their counts."""
    codes, values = pd.factorize(np.concatenate(found))
    return values, np.bincount(codes, np.concatenate(n), len(values)).astype(np.int64)


def _packed(values: np.ndarray) -> bytes:
    """64-bit integers, first the lowest bytes of all, then the next ones: sorted sequences,
    whose high bytes hardly change, compress to a third that way."""
    return np.ascontiguousarray(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpacked(column: pa.Array) -> list[np.ndarray]:
    """The integers of each row."""
    planes = (np.frombuffer(x.as_buffer(), np.uint8).reshape(8, -1) for x in column)
    return [np.ascontiguousarray(x.T).view(np.int64).ravel() for x in planes]


def _range_of(sequences: np.ndarray, ranges: int) -> np.ndarray:
    return (sequences >> (8 * (DEPTH + 1 - SHARED))) % ranges


def _in_ranges(found: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(order, place, first)``: distinct sequences sorted by range and value, the ranges that
    they touch and where each of these begins."""
    place = _range_of(found, ranges)
    order = np.lexsort((found, place))
    first = np.flatnonzero(np.diff(place[order], prepend=-1))
    return order, place[order][first], first


_COUNTS = "range long, keys binary, times binary, word binary, n long"


def _batch(schema: str, **columns: Iterable) -> pa.RecordBatch:
    """Rows of the given columns; the others of ``schema`` are null."""
    size = len(next(iter(columns.values())))
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    fields = dict(f.split(" ") for f in schema.split(", "))
    return pa.RecordBatch.from_arrays([pa.array(columns.get(c, [None] * size), kinds[t]) for c, t in fields.items()], names=list(fields))


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts, lower-cased, and how many each text has."""
    low, found, n = LOWER[data].tobytes(), [], []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        words = low[a:b].split()
        found += words
        n.append(len(words))
    return pa.array(found, pa.binary()).dictionary_encode(), np.array(n, np.int64)


def _merged_words(words: list[tuple[pa.Array, np.ndarray]]) -> tuple[pa.Array, np.ndarray]:
    """Distinct words of several counted lists with the sums of their counts."""
    all_ = pa.concat_arrays([w for w, _ in words]).dictionary_encode()
    counts = np.bincount(all_.indices.to_numpy(), np.concatenate([n for _, n in words]), len(all_.dictionary))
    return all_.dictionary, counts.astype(np.int64)


def _counted(columns: Iterator[pa.Array], ranges: int, limit: int = COUNTED_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Byte sequences (in lists by range) and words of slices of texts with their counts. A
    value is listed again only after more than ``limit // 2`` distinct sequences or
    ``limit // 8`` words."""
    sequences, n, held, words = [], [], 0, []

    def listed(found: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        order, place, first = _in_ranges(found, ranges)
        keys, times = (map(_packed, np.split(x[order], first[1:])) for x in (found, counts))
        return _batch(_COUNTS, range=place, keys=list(keys), times=list(times))

    for column in columns:
        data, offsets = text_bytes(column)
        keys, byte = _keys(data, offsets)
        found, counts = np.unique((keys << 8) | byte, return_counts=True)
        sequences.append(found)
        n.append(counts)
        held += len(found)
        if held > limit:
            found, counts = _merged(sequences, n)
            sequences, n, held = [found], [counts], len(found)
            if held > limit // 2:
                yield listed(found, counts)
                sequences, n, held = [], [], 0
        found, _ = _words(data, offsets)
        words.append((found.dictionary, np.bincount(found.indices.to_numpy(), minlength=len(found.dictionary))))
        if sum(len(w) for w, _ in words) > limit // 4:
            words = [_merged_words(words)]
            if len(words[0][0]) > limit // 8:
                yield _batch(_COUNTS, word=words[0][0], n=words[0][1])
                words = []
    if sequences:
        yield listed(*_merged(sequences, n))
    if words:
        found, counts = _merged_words(words)
        yield _batch(_COUNTS, word=found, n=counts)


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared folder and read again: compressed, unlike a checkpoint."""
    folder = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def corpus_counts(docs: DataFrame, ranges: int = RANGES, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """How often each sequence of ``DEPTH + 1`` bytes and each word occurs in all texts, after
    lower-casing A to Z: ``(range, keys, times)`` with lists of sequences as integers, which
    may come in several lists, and ``(word, n)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _counted((part.column(0) for batch in batches for part in slices(batch, "text")), ranges)

    found = _stored(docs.select(F.col(f"`{text}`").cast("string").alias("text")).mapInArrow(run, _COUNTS), "text-counts")
    words = found.filter("word IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n"))
    return found.filter("keys IS NOT NULL").select("range", "keys", "times"), _stored(words, "word-counts")


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive arguments (Stirling's series)."""
    shift = np.where(x < 8, 8.0, 0.0)
    rising = np.zeros_like(x)
    for k in range(8):
        rising += np.where(shift > 0, np.log(x + k), 0.0)
    y = x + shift
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) - rising


def _evidence(counts: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives to all decisions counted at each node."""
    zeros, ones = counts.astype(np.float64).T
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - math.log(math.pi) - _log_gamma(zeros + ones + 1)


def _next_one(counts: np.ndarray) -> np.ndarray:
    return (counts[:, 1] + 0.5) / (counts.sum(1) + 1)


class Level(NamedTuple):
    """Nodes of one decision (the bit after ``bit`` known bits) in contexts of one length.

    A node's key is its context, nearest byte highest, followed by the known bits.
    """

    keys: np.ndarray
    share: np.ndarray  # weight of the node's own estimate against longer contexts
    own: np.ndarray  # probability of a one by the node's own counts
    rest: np.ndarray  # and by what was seen in longer contexts without a node
    evidence: np.ndarray
    counts: np.ndarray


def _level(keys: np.ndarray, counts: np.ndarray, rest: np.ndarray, longer: np.ndarray) -> Level:
    """Weighted nodes from their counts, the part of them seen in no longer node, and the
    evidence of the longer nodes."""
    kept = counts.sum(1) >= SEEN
    keys, counts, rest = keys[kept], counts[kept], rest[kept]
    own = _evidence(counts)
    both = np.logaddexp(own, longer[kept] + _evidence(rest)) - math.log(2)
    return Level(keys, np.exp(own - math.log(2) - both), _next_one(counts), _next_one(rest), both, counts)


def _shorter(keys: np.ndarray, bit: int) -> np.ndarray:
    """Keys of the same decisions without the farthest byte of the context."""
    return (keys >> (bit + 8) << bit) | (keys & ((1 << bit) - 1))


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sums of their rows of values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(values[order], first) if len(first) else values[:0]


def _under(longer: Level, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """By the next shorter context: zeros, ones and evidence of its longer nodes."""
    return _summed(_shorter(longer.keys, bit), np.column_stack([longer.counts, longer.evidence]))


def _nodes(sequences: np.ndarray, n: np.ndarray, bit: int, under: tuple[np.ndarray, np.ndarray] | None) -> Level:
    """The level of the contexts in ``sequences`` (sorted contexts, each with the byte after
    it), given what their longer nodes hold."""
    one = (sequences >> (7 - bit)) & 1
    keys, counts = _summed(sequences >> (8 - bit), np.column_stack([n * (1 - one), n * one]).astype(np.float64))
    rest, longer = counts.copy(), np.zeros(len(keys))
    if under is not None and len(under[0]):
        at = np.searchsorted(keys, under[0])
        rest[at] -= under[1][:, :2]
        longer[at] = under[1][:, 2]
    return _level(keys, counts, rest, longer)


def _by_length(sequences: np.ndarray, n: np.ndarray, shortest: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct sequences and their counts for contexts of ``DEPTH`` down to ``shortest`` bytes."""
    found = [_summed(sequences, n)]
    for _ in range(DEPTH - shortest):
        found.append(_summed(_shorter(found[-1][0], 8), found[-1][1]))
    return found


def grow(sequences: np.ndarray, n: np.ndarray, shortest: int = SHARED) -> list[list[Level]]:
    """For each of the eight decisions, the levels of contexts of ``shortest`` to ``DEPTH``
    bytes. ``sequences`` holds all that was counted in the shortest contexts it touches."""
    lengths, tree = _by_length(sequences, n, shortest), []
    for bit in range(8):
        levels: list[Level] = []
        for found, counts in lengths:
            levels.insert(0, _nodes(found, counts, bit, _under(levels[0], bit) if levels else None))
        tree.append(levels)
    return tree


def log_scores(tree: list[list[Level]], sequences: np.ndarray) -> np.ndarray:
    """Log10 probability of the last byte of each sequence after the bytes before it.

    ``tree`` has the levels of all context lengths for each decision.
    """
    total = np.zeros(len(sequences))
    for bit, levels in enumerate(tree):
        wanted, place = np.unique(sequences >> (8 - bit), return_inverse=True)
        one, open_ = np.full(len(wanted), 0.5), np.arange(len(wanted))
        mixed, left = np.zeros(len(wanted)), np.ones(len(wanted))
        for depth, level in enumerate(levels):
            if not len(level.keys) or not len(open_):
                break
            key = (wanted[open_] >> (bit + 8 * (DEPTH - depth)) << bit) | (wanted[open_] & ((1 << bit) - 1))
            at = np.minimum(np.searchsorted(level.keys, key), len(level.keys) - 1)
            hit = level.keys[at] == key
            open_, at = open_[hit], at[hit]
            mixed[open_] += left[open_] * level.share[at] * level.own[at]
            left[open_] *= 1 - level.share[at]
            one[open_] = mixed[open_] + left[open_] * level.rest[at]
        p = one[place]
        total += np.log10(np.where((sequences >> (7 - bit)) & 1, p, 1 - p))
    return total


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Runs of rows with the same range."""
    for batch in batches:
        place = batch.column("range").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(place)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if b > a:
                yield int(place[a]), batch.slice(a, b - a)


def _with(sequences: list[np.ndarray], n: list[np.ndarray], rows: pa.RecordBatch) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Counted sequences and those of more rows. Equal ones are put together now and then, so
    what is held follows the distinct sequences."""
    sequences, n = sequences + _unpacked(rows.column("keys")), n + _unpacked(rows.column("times"))
    if len(sequences) < 64:
        return sequences, n
    return tuple([x] for x in _merged(sequences, n))


def fit_short_contexts(counts: DataFrame) -> list[list[Level]]:
    """The levels of the contexts shorter than ``SHARED``, from ``(range, keys, times)`` rows:
    each range reports what its nodes hold by the next shorter context."""

    def report(sequences: list[np.ndarray], n: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        all_, many = np.concatenate(sequences), np.concatenate(n)
        for bit, levels in enumerate(grow(all_, many)):
            keys, held = _under(levels[0], bit)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), bit)), pa.array(keys), *map(pa.array, held.T.copy())], names=names)
        shared, times = _by_length(all_, many, SHARED)[-1]
        keys, held = _summed(_shorter(shared, 8), times)
        nothing = np.zeros(len(keys))
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), 8)), pa.array(keys), pa.array(held.astype(float)), pa.array(nothing), pa.array(nothing)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sequences, n = None, [], []
        for place, rows in _ranges(batches):
            if place != now and sequences:
                yield from report(sequences, n)
                sequences, n = [], []
            now = place
            sequences, n = _with(sequences, n, rows)
        if sequences:
            yield from report(sequences, n)

    names = ["bit", "key", "zeros", "ones", "evidence"]
    ordered = counts.repartition("range").sortWithinPartitions("range")
    held = ordered.mapInArrow(run, "bit long, key long, zeros double, ones double, evidence double")
    found = held.groupBy("bit", "key").agg(*[F.sum(c).alias(c) for c in names[2:]]).orderBy("bit", "key").toArrow()
    bits, keys = found["bit"].to_numpy(), found["key"].to_numpy()
    values = np.column_stack([found[c].to_numpy() for c in names[2:]])
    lengths = [(keys[bits == 8], values[bits == 8, 0])]
    for _ in range(SHARED - 1):
        lengths.append(_summed(_shorter(lengths[-1][0], 8), lengths[-1][1]))
    tree = []
    for bit in range(8):
        levels: list[Level] = []
        for sequences, n in lengths:
            under = _under(levels[0], bit) if levels else (keys[bits == bit], values[bits == bit])
            levels.insert(0, _nodes(sequences, n, bit, under))
        tree.append(levels)
    return tree


def _sequence_scores(counts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(part, range, scores)``: the scores of each list of sequences in ``wanted``.

    ``counts`` has ``(range, keys, times)`` and ``wanted`` ``(part, range, keys)``.
    """
    short = counts.sparkSession.sparkContext.broadcast(fit_short_contexts(counts))
    both = counts.unionByName(wanted, allowMissingColumns=True).select("range", "part", "keys", "times")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, tree, sequences, n = None, None, [], []
        known, scores = np.empty(0, np.int64), np.empty(0)
        for place, rows in _ranges(batches):
            if place != now:
                now, tree, sequences, n = place, None, [np.empty(0, np.int64)], [np.empty(0, np.int64)]
                known, scores = np.empty(0, np.int64), np.empty(0)
            counted = rows.column("part").null_count  # counts come before what is wanted
            if counted:
                sequences, n = _with(sequences, n, rows.slice(0, counted))
            rows = rows.slice(counted)
            if not rows.num_rows:
                continue
            if tree is None:
                grown = grow(np.concatenate(sequences), np.concatenate(n))
                tree = [a + b for a, b in zip(short.value, grown, strict=True)]
            asked = _unpacked(rows.column("keys"))
            new = np.setdiff1d(np.concatenate(asked), known)
            if len(new):
                known, scores = np.concatenate([known, new]), np.concatenate([scores, log_scores(tree, new)])
                order = np.argsort(known, kind="stable")
                known, scores = known[order], scores[order]
            found = [scores[np.searchsorted(known, x)].astype(np.float32).tobytes() for x in asked]
            yield pa.RecordBatch.from_arrays([rows.column("part"), rows.column("range"), pa.array(found, pa.binary())], names=["part", "range", "scores"])

    ordered = both.repartition("range").sortWithinPartitions("range", F.col("part").asc_nulls_first())
    return ordered.mapInArrow(run, "part long, range long, scores binary")


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of a task in parts of about ``PART_BYTES`` of text, with the number of each."""
    size = 0
    for batch in batches:
        _, offsets = text_bytes(batch.column("text"))
        part = (batch.column("task").to_numpy().astype(np.int64) << 24) + (size + offsets[:-1]) // PART_BYTES
        size += int(offsets[-1])
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if b > a:
                yield int(part[a]), batch.slice(a, b - a)


def _distinct(rows: pa.RecordBatch) -> list[np.ndarray]:
    """The distinct byte sequences of each slice of the texts."""
    found = (_keys(*text_bytes(part.column("text"))) for part in slices(rows, "text"))
    return [np.unique((keys << 8) | byte) for keys, byte in found]


def _wanted(source: DataFrame, ranges: int) -> DataFrame:
    """``(part, range, keys)``: the distinct byte sequences of each part of the texts."""
    schema = "part long, range long, keys binary"

    def listed(part: int, held: list[np.ndarray]) -> pa.RecordBatch:
        found = np.unique(np.concatenate(held))
        order, place, first = _in_ranges(found, ranges)
        return _batch(schema, part=[part] * len(first), range=place, keys=list(map(_packed, np.split(found[order], first[1:]))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []
        for part, rows in _parts(batches):
            if part != now and held:
                yield listed(now, held)
                held = []
            now = part
            held += _distinct(rows)
        if held:
            yield listed(now, held)

    return source.mapInArrow(run, schema)


def _numbered(source: DataFrame) -> DataFrame:
    """``source`` with the ``part`` of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _parts(batches):
            columns = [rows.column("doc_id"), rows.column("text"), pa.array(np.full(len(rows), part))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "part"])

    return source.mapInArrow(run, StructType([source.schema["doc_id"], source.schema["text"], StructField("part", LongType())]))


def _held_out(doc_id: str) -> Column:
    """Every tenth document by the checksum of its id is kept from training; rows without id are too."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 10 == 0, F.lit(True))


def _common(words: DataFrame) -> dict[bytes, int]:
    """Counts of all words at least as frequent as some power of two, the lowest that leaves no
    more than ``COMMON_WORDS``."""
    least, held = 1 << 62, 0
    for r in words.groupBy(F.length(F.bin("n")).alias("digits")).agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("digits")).collect():
        held += r["words"]
        if held > COMMON_WORDS:
            break
        least = 1 << (r["digits"] - 1)
    found = words.filter(F.col("n") >= least).toArrow()
    return dict(zip(found["word"].to_pylist(), found["n"].to_pylist(), strict=True))


def score_texts(docs: DataFrame, training: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text of ``docs`` by models learned from the texts of ``training``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``: words and the
    text's end are tokens, ``n_known`` of them occur in training; ``base_score`` is the
    log10 probability under smoothed word frequencies, and ``score`` under the byte model.
    Null texts count as empty: their only token is the end. Without training texts every
    byte has the same probability. Repeated rows are scored, and learned from, each time.
    ``docs`` is read twice and must give the same rows in the same order, as stored tables do.
    """
    spark = docs.sparkSession
    learned = training.agg(F.count(F.lit(1)).alias("texts"), F.sum(F.octet_length(F.col(f"`{text}`").cast("string"))).alias("size")).first()
    texts = learned["texts"]
    ranges = min(max(RANGES, (learned["size"] or 0) // RANGE_BYTES), 1 << 16) | 1
    sequences, words = corpus_counts(training, ranges, text)
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("kinds")).first()
    tokens, kinds = total["n"] + texts, total["kinds"] + (texts > 0)
    scale = tokens + 0.1 * (kinds + 1)
    model = spark.sparkContext.broadcast({
        "words": {w: math.log10((n + 0.1) / scale) for w, n in _common(words).items()},
        "end": math.log10((texts + 0.1) / scale),
    })
    source = docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"), F.spark_partition_id().alias("task")
    )
    found = _sequence_scores(sequences, _wanted(source, ranges))
    held = found.unionByName(_numbered(source), allowMissingColumns=True)
    kind = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = model.value["words"], model.value["end"]
        now, scores, texts = None, [], []

        def counted(rows: pa.RecordBatch) -> tuple[list[pa.Array], np.ndarray, np.ndarray, np.ndarray]:
            """What is known of texts before their part is complete: columns without the score,
            and their distinct sequences with the places where they stand."""
            data, offsets = text_bytes(rows.column("text"))
            found, n = _words(data, offsets)
            logs = np.array([known.get(w, np.nan) for w in found.dictionary.to_pylist()], np.float64)[found.indices.to_numpy()]
            other, text = np.isnan(logs), np.repeat(np.arange(len(n)), n)
            base = np.bincount(text, np.where(other, 0.0, logs), len(n)) + end
            rare = found.filter(pa.array(other)).dictionary_decode()
            many = np.bincount(text[other], minlength=len(n))
            keys, byte = _keys(data, offsets)
            codes, found = pd.factorize((keys << 8) | byte)
            columns = [rows.column("doc_id"), pa.array(n + 1), pa.array(base), lists(rare, many)]
            return columns, found, codes.astype(np.int32), offsets[:-1] + np.arange(len(rows))

        def scored() -> Iterator[pa.RecordBatch]:
            """The texts of a complete part. Their sequences in order of range and value are those
            that the scores belong to."""
            place, found = pd.factorize(np.concatenate([x for _, x, _, _ in texts]))
            by_range = np.concatenate(scores)
            if len(by_range) != len(found):
                raise ValueError("the texts changed between two reads; store them before scoring")
            values = np.empty(len(found))
            values[_in_ranges(found, ranges)[0]] = by_range
            values, at = values[place], 0
            for columns, distinct, codes, starts in texts:
                score = np.add.reduceat(values[at : at + len(distinct)][codes], starts)
                at += len(distinct)
                yield pa.RecordBatch.from_arrays([*columns, pa.array(score)], names=names)

        for batch in batches:
            part = batch.column("part").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if a == b:
                    continue
                if part[a] != now:
                    if texts:
                        yield from scored()
                    now, scores, texts = part[a], [], []
                rows = batch.slice(a, b - a)
                ready = len(rows) - rows.column("range").null_count  # scores come before the texts
                scores += [np.frombuffer(x.as_buffer(), np.float32) for x in rows.column("scores").slice(0, ready)]
                if ready < len(rows):
                    texts += [counted(x) for x in slices(rows.slice(ready), "text")]
        if texts:
            yield from scored()

    names = ["doc_id", "n_tokens", "common_score", "rare", "score"]
    together = held.repartition("part").sortWithinPartitions("part", F.col("range").asc_nulls_last())
    done = together.mapInArrow(run, f"doc_id {kind}, n_tokens long, common_score double, rare array<binary>, score double")
    scored = _stored(done.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    lookup = words.select(F.col("word").alias("token"), "n")
    value = F.log10((F.coalesce("n", F.lit(0)) + 0.1) / F.lit(scale))
    others = (
        scored.select("row", F.explode("rare").alias("token"))
        .join(lookup, "token", "left")
        .groupBy("row")
        .agg(F.sum(value).alias("rare_score"), F.count_if(F.col("n").isNull()).alias("unknown"))
    )
    return scored.join(others, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.coalesce("unknown", F.lit(0)) - F.lit(0 if texts else 1)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"),
        "score",
    )


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of every document under models learned from nine tenths of them:
    ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    scored = score_texts(docs, docs.filter(~_held_out("doc_id")))
    return scored.select("doc_id", _held_out("doc_id").alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
