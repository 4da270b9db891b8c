"""Frequent phrases, and how much more often their words meet than chance would have it.

Phrases are counted by fingerprint: prefix sums of a polynomial over the words' bytes give
the fingerprint of any run of words at once. Tasks hand on fingerprints with their counts and
a text that holds the phrase, never phrases; only what turns out frequent is read from the
texts. Bits of a second fingerprint tell where different phrases share the first one, and
these few are counted again by their text.

Words and pairs are counted at once, longer phrases by length, because a phrase is frequent
only if its parts without the first and without the last word are. (Pairs gain little from
that: in a large corpus nearly all words are frequent.) A bit table of fixed size remembers
these parts. If it fills up, more rare phrases are counted than needed, and the result is the
same.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.text import LOWER, runs, slices, spans_of, text_bytes, word_hashes
from tablewright.session import fresh_dir, materialize
from tablewright.sources.tables import read_table

LONGEST = 5
LEAST = 100
TOP = 2000
NO_LANG = "und"

#: Bytes that end a piece of text, and those that part its words.
PIECE_ENDS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
BLANKS = np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8))
#: Bits of a hash that are used for a fingerprint.
PRINT_BITS = 61
#: Lowest bits of a fingerprint, with the number of its words.
LENGTH_BITS = 3
#: Bits of the table of frequent fingerprints (32 MB), and those spent on each fingerprint.
TABLE_BITS = 28
BITS_EACH = 16
#: Bytes of text whose phrases a task counts at once.
AT_ONCE = 1 << 20

#: Row numbers that may be sent to every task (16 MB).
ROWS_SENT = 1 << 20
#: Bits of a row number; the bits above it hold the second fingerprint.
ROW_BITS = 48
_ROW = (1 << ROW_BITS) - 1
_FIRST, _SECOND = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


class _Words(NamedTuple):
    """The words of several texts, lower-cased, each followed by a space in ``line``."""

    line: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    piece: np.ndarray  # words of the same piece have the same number
    text: np.ndarray  # which text a word is in


def _words(column: pa.Array) -> _Words:
    data, offsets = text_bytes(column)
    ends = PIECE_ENDS[data]
    inside = ~(ends | BLANKS[data])
    first, last = spans_of(inside, offsets)
    sizes = last - first
    stop = np.cumsum(sizes + 1) - 1
    line = np.full(int(sizes.sum()) + len(sizes), 0x20, np.uint8)
    line[runs(stop - sizes, sizes)] = LOWER[data[inside]]
    text = np.searchsorted(offsets, first, "right") - 1
    piece = np.cumsum(ends)[first] + text
    return _Words(line, stop - sizes, stop, piece, text)


def _phrases(words: _Words, n: int) -> np.ndarray:
    """First words of all phrases of ``n`` words that lie in one piece. The empty phrase
    stands before every word."""
    first = np.arange(max(len(words.start) - max(n, 1) + 1, 0))
    return first[words.piece[first] == words.piece[first + max(n, 1) - 1]]


def _hashes(words: _Words, first: np.ndarray, n: int, langs: np.ndarray, base: int) -> np.ndarray:
    """A hash of each phrase of ``n`` words from ``first``, different in each language."""
    h = word_hashes(words.line, words.start[first], words.stop[first + n - 1], base) if n else np.zeros(len(first), np.uint64)
    h = (h ^ langs[words.text[first]]) * np.uint64(base)
    return h ^ (h >> np.uint64(32))


def _prints(words: _Words, first: np.ndarray, n: int, langs: np.ndarray) -> np.ndarray:
    h = _hashes(words, first, n, langs, _FIRST) >> np.uint64(64 - PRINT_BITS)
    return (h << np.uint64(LENGTH_BITS)) | np.uint64(n)


def _listed(table: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Whether the bit of each fingerprint is set."""
    place = (prints >> np.uint64(LENGTH_BITS)) % np.uint64(64 * len(table))
    return (table[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) > 0


def _candidates(words: _Words, n: int, langs: np.ndarray, table: np.ndarray | None) -> np.ndarray:
    """First words of the phrases of ``n`` words whose parts of ``n - 1`` words are listed."""
    first = _phrases(words, n)
    if table is None:
        return first
    part = _phrases(words, n - 1)
    known = np.zeros(len(words.start) + 1, bool)
    known[part] = _listed(table, _prints(words, part, n - 1, langs))
    return first[known[first] & known[first + 1]]


def _lang_hashes(column: pa.Array) -> np.ndarray:
    kinds = column.dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(x) for x in kinds.dictionary.to_pylist()], np.uint64)
    return hashes[kinds.indices.to_numpy()] if len(hashes) else hashes


def _bit_table(spark: SparkSession, prints: DataFrame) -> Broadcast:
    """Bits of all values of ``print``, joined here from the tasks' results: at most
    ``2 ** TABLE_BITS`` of them, however many values there are."""
    size = 1 << min(TABLE_BITS, max(20, (BITS_EACH * prints.count()).bit_length()))
    place = F.shiftrightunsigned("print", LENGTH_BITS).bitwiseAND(F.lit(size - 1)).alias("place")
    bits = F.bit_or(F.expr("shiftleft(1L, CAST(place & 63 AS INT))")).alias("bits")
    found = prints.select(place).groupBy(F.shiftright("place", 6).alias("word")).agg(bits).toArrow()
    table = np.zeros(size // 64, np.uint64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return spark.sparkContext.broadcast(table)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, _Words, np.ndarray]]:
    for batch in batches:
        for part in slices(batch, "text", AT_ONCE):
            yield part, _words(part.column("text")), _lang_hashes(part.column("lang"))


def _count(texts: DataFrame, lengths: Sequence[int], least: int, listed: Broadcast | None) -> DataFrame:
    """``(print, n, low, high)``: fingerprints of the phrases of ``lengths`` words found at least
    ``least`` times. ``low`` and ``high`` name rows with such a phrase below the bits of a
    second fingerprint, which differ if different phrases share the first one."""

    def counted(part: pa.RecordBatch, words: _Words, langs: np.ndarray, n: int) -> pa.RecordBatch:
        first = _candidates(words, n, langs, listed.value if listed else None)
        other = _hashes(words, first, n, langs, _SECOND) >> np.uint64(ROW_BITS)
        code, prints = pd.factorize(_prints(words, first, n, langs))
        sample = np.empty(len(prints), np.int64)
        sample[code[::-1]] = np.arange(len(code))[::-1]
        same = other == other[sample][code]
        alone = np.flatnonzero(~same)  # phrases that share a fingerprint with the sample
        times = np.concatenate([np.bincount(code[same], minlength=len(prints)), np.ones(len(alone), np.int64)])
        pick = np.concatenate([sample, alone])
        row = part.column("row").to_numpy()[words.text[first[pick]]]
        mark = (other[pick] << np.uint64(ROW_BITS)).view(np.int64) | row
        columns = [prints[code[pick]].view(np.int64), times, mark]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["print", "n", "mark"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, langs in _slices(batches):
            for n in lengths:
                yield counted(part, words, langs, n)

    found = texts.mapInArrow(run, "print long, n long, mark long").groupBy("print")
    return found.agg(F.sum("n").alias("n"), F.min("mark").alias("low"), F.max("mark").alias("high")).filter(F.col("n") >= least)


def _cut(words: _Words, first: np.ndarray, n: int) -> pa.Array:
    """The phrases of ``n`` words from ``first`` as text."""
    found = (words.line[words.start[i] : words.stop[i + n - 1]].tobytes().decode() if n else "" for i in first.tolist())
    return pa.array(list(found), pa.string())


def _read_phrases(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """``(lang, words, phrase, n)`` of counted fingerprints ``(row, print, n)``, read from
    the texts that they name. Each names the first text that holds it, so a small part of the
    texts names them all and is picked out before the join."""
    wanted = materialize(counts.groupBy("row").agg(F.collect_list(F.struct("print", "n")).alias("wanted")))
    if wanted.count() <= ROWS_SENT:
        texts = texts.join(F.broadcast(wanted.select("row")), "row", "left_semi")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, langs in _slices(batches):
            asked = part.column("wanted")
            text = np.repeat(np.arange(len(part)), asked.value_lengths().to_numpy())
            prints, times = (c.to_numpy() for c in asked.flatten().flatten())
            sizes = prints & ((1 << LENGTH_BITS) - 1)
            for n in np.unique(sizes).tolist():
                of = np.flatnonzero(sizes == n)
                pairs = pd.MultiIndex.from_arrays([text[of], prints[of]])
                first = _phrases(words, n)
                found = _prints(words, first, n, langs).view(np.int64)
                near = np.isin(found, prints[of])
                first, found = first[near], found[near]
                place = pairs.get_indexer(pd.MultiIndex.from_arrays([words.text[first], found]))
                at = np.empty(len(of), np.int64)
                at[place[place >= 0]] = first[place >= 0]
                lang = part.column("lang").take(pa.array(text[of]))
                columns = [lang, pa.array(np.full(len(of), n, np.int32)), _cut(words, at, n), pa.array(times[of])]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "words", "phrase", "n"])

    return texts.join(wanted, "row").mapInArrow(run, "lang string, words int, phrase string, n long")


def _recount(texts: DataFrame, shared: DataFrame, lengths: Sequence[int], least: int) -> DataFrame:
    """``(lang, words, phrase, n)``: the phrases of ``lengths`` words with one of the
    fingerprints ``shared``, counted by their text."""
    listed = _bit_table(texts.sparkSession, shared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, langs in _slices(batches):
            for n in lengths:
                first = _phrases(words, n)
                prints = _prints(words, first, n, langs)
                wanted = _listed(listed.value, prints)
                first, prints = first[wanted], prints[wanted]
                lang = part.column("lang").take(pa.array(words.text[first]))
                columns = [lang, pa.array(np.full(len(first), n, np.int32)), pa.array(prints.view(np.int64)), _cut(words, first, n)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "words", "print", "phrase"])

    found = texts.mapInArrow(run, "lang string, words int, print long, phrase string").join(shared, "print", "left_semi")
    return found.groupBy("lang", "words", "phrase").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, lang: str = "lang", text: str = "text") -> DataFrame:
    """``(lang, words, phrase, n)``: every phrase of up to ``longest`` (at most 7) words that a language's
    texts hold at least ``least`` times, overlaps included.

    Words end at blanks and tabs; no phrase reaches across a line end or one of ``.,;:!?``.
    Only A to Z are lower-cased. The empty phrase counts all words of its language. Null texts
    count as empty, a null language as ``und``, and repeated rows count each time.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "phrase-texts")
    # Rows are numbered within their partition; 27 bits are enough for those of one.
    number = F.monotonically_increasing_id()
    docs.select(
        F.shiftleft(F.shiftright(number, 33), 27).bitwiseOR(number.bitwiseAND(F.lit((1 << 33) - 1))).alias("row"),
        F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit(NO_LANG)).alias("lang"),
        F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"),
    ).write.parquet(folder)
    texts = spark.read.parquet(folder)
    listed, counts, others = None, [], []
    for lengths in [range(min(longest, 2) + 1), *[(n,) for n in range(3, longest + 1)]]:
        found = materialize(_count(texts, lengths, least, listed))
        listed = _bit_table(spark, found)
        clash = F.shiftright("low", ROW_BITS) != F.shiftright("high", ROW_BITS)
        shared = found.filter(clash).select("print")
        if not shared.isEmpty():
            others.append(materialize(_recount(texts, shared, lengths, least)))
        row = F.col("low").bitwiseAND(F.lit(_ROW)).alias("row")
        counts.append(found.filter(~clash).select(row, "print", "n"))
    phrases = _read_phrases(texts, reduce(DataFrame.unionByName, counts))
    return materialize(reduce(DataFrame.unionByName, others, phrases))


def score_phrases(phrases: DataFrame) -> DataFrame:
    """``(lang, phrase, a, l, r, n, score)`` for each phrase of two or more words in ``phrases``
    that says more than the longer ones around it.

    A phrase is cut in two where its parts explain it best: ``a`` is how often it occurs,
    ``l`` and ``r`` how often its parts do and ``n`` the number of words, and the score is
    1000 * a * n / (l * r), rounded down. Phrases that only occur inside one longer phrase of
    ``phrases`` are left out.
    """
    known = phrases.select("lang", "phrase", "n")
    longer = phrases.filter("words > 1").withColumn("w", F.split("phrase", " "))
    inner = F.explode(F.array(*[F.array_join(F.slice("w", F.lit(i), F.col("words") - 1), " ") for i in (1, 2)]))
    # Phrases around a shorter one are no more frequent, so those one word longer decide.
    around = longer.filter("words > 2").select("lang", inner.alias("phrase"), F.col("n").alias("a")).distinct()
    kept = longer.withColumnRenamed("n", "a").join(around, ["lang", "phrase", "a"], "left_anti")
    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("head"),
        F.array_join(F.slice("w", F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("tail"),
    )
    heads = known.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = known.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    totals = phrases.filter("words = 0").select("lang", "n")
    score = F.expr("1000BD * CAST(a AS DECIMAL(16)) * CAST(n AS DECIMAL(16)) div (CAST(l AS DECIMAL(16)) * CAST(r AS DECIMAL(16)))")
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(totals, "lang").withColumn("score", score)
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest ``TOP`` phrases of the documents in each language, best first."""
    scored = score_phrases(frequent_phrases(read_table(spark, base_dir, "documents").select("lang", "text")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= TOP)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
