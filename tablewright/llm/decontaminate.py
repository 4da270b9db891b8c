"""Finding passages of test sets in documents, and removing them.

The test items are cut into windows of consecutive normalised words. Their hashes go to
every task as a small set; each document's own windows are scanned against it, hits are
verified word by word, and the spans they cover are reported with the items they come
from. Documents are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tablewright.llm.text import LOWER, add_columns, lists, spans_of, text_bytes, word_hashes
from tablewright.sources.tables import read_table

WINDOW_WORDS = 10
#: Bytes of item text whose windows are sent to the tasks at once.
BLOCK_BYTES = 2 << 20

#: Word bytes after lower-casing: digits, letters and everything outside ASCII.
WORD = np.zeros(256, bool)
WORD[48:58] = WORD[97:123] = WORD[128:] = True

SPAN = StructType([StructField(n, LongType()) for n in ("from_word", "to_word", "from_char", "to_char")])


def _windows(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive word hashes."""
    out = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    for j in range(length):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[j : j + len(out)]
        out ^= out >> np.uint64(31)
    return out


class ItemWindows:
    """The windows of a bounded block of test items, by their length in words."""

    def __init__(self, items: list[tuple[str, str]], window: int) -> None:
        texts: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        for name, text in items:
            low = LOWER[np.frombuffer(text.encode(), np.uint8)]
            starts, ends = spans_of(WORD[low], np.array([0, len(low)]))
            words = [low[s:e].tobytes() for s, e in zip(starts, ends, strict=True)]
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if size else 0):
                texts[size][b" ".join(words[i : i + size])].add(name)
        self.texts = {size: dict(x) for size, x in texts.items()}
        self.hashes = {}
        for size, known in self.texts.items():
            low = np.frombuffer(b"\n".join(known), np.uint8)
            starts, ends = spans_of(WORD[low], np.array([0, len(low)]))
            self.hashes[size] = np.unique(_windows(word_hashes(low, starts, ends), size)[::size])

    def find(self, low: np.ndarray, starts: np.ndarray, ends: np.ndarray, last: np.ndarray):
        """Yield ``(first word, number of words, item names)`` of each verified window.
        ``last`` holds, for each word, the number of the word after its text's last."""
        words = word_hashes(low, starts, ends)
        for size, hashes in self.hashes.items():
            seen = np.zeros(1 << 20, bool)
            seen[hashes >> np.uint64(44)] = True
            found = _windows(words, size)
            at = np.flatnonzero(seen[found >> np.uint64(44)])
            at = at[at + size <= last[at]]
            near = np.minimum(np.searchsorted(hashes, found[at]), len(hashes) - 1)
            for i in at[hashes[near] == found[at]]:
                text = b" ".join(low[s:e].tobytes() for s, e in zip(starts[i : i + size], ends[i : i + size], strict=True))
                if names := self.texts[size].get(text):
                    yield int(i), size, names


def _scan(windows: ItemWindows, column: pa.Array) -> list[pa.Array]:
    data, offsets = text_bytes(column)
    low = LOWER[data]
    starts, ends = spans_of(WORD[low], offsets)
    first = np.searchsorted(starts, offsets)
    counts = np.diff(first)
    last = np.repeat(first[1:], counts)
    edge, items = np.zeros(len(starts) + 1, np.int32), defaultdict(set)
    for i, size, names in windows.find(low, starts, ends, last):
        edge[i] += 1
        edge[i + size] -= 1
        items[int(np.searchsorted(first, i, "right")) - 1] |= names
    hit = np.cumsum(edge[:-1]) > 0
    a, b = spans_of(hit, first)
    text = np.searchsorted(first, a, "right") - 1
    base = offsets[text]
    chars = [
        (int(np.count_nonzero(data[o:s] & 0xC0 != 0x80)), int(np.count_nonzero(data[o:e] & 0xC0 != 0x80)))
        for o, s, e in zip(base, starts[a], ends[b - 1], strict=True)
    ]
    columns = [a - first[text], b - first[text], np.array([x for x, _ in chars], np.int64), np.array([x for _, x in chars], np.int64)]
    spans = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=SPAN.names)
    names = [sorted(items.get(i, ())) for i in range(len(column))]
    return [
        pa.array(counts, pa.int64()),
        lists(spans, np.bincount(text, minlength=len(column))),
        pa.array(names, pa.list_(pa.string())),
    ]


def find_passages(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``docs`` (or its columns ``keep``) with ``n_words``, ``leak_spans`` and ``leak_items``.

    A window is ``window`` consecutive words of an item, or a whole shorter item. Every
    document word inside an occurrence of a window belongs to a span; spans hold word and
    character positions, and ``leak_items`` the sorted ids of the items. Items are sent to
    the tasks in blocks of at most ``BLOCK_BYTES`` (or one item), one scan for each, so a
    large test collection needs more scans and no more memory.

    Null texts and texts without words have no spans; items without words match nothing;
    rows that repeat an item id count as one item and an item without id is named by an
    empty string. Existing columns with the new names are replaced.
    """
    spark = docs.sparkSession
    chosen = items.select(
        F.coalesce(F.col(f"`{item_id}`").cast("string"), F.lit("")).alias("name"), F.coalesce(F.col(f"`{item_text}`"), F.lit("")).alias("text")
    )
    total = chosen.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + 2 * total // BLOCK_BYTES
    fields = [
        StructField("n_words", LongType()),
        StructField("leak_spans", ArrayType(SPAN)),
        StructField("leak_items", ArrayType(StringType())),
    ]
    out = docs
    for block in range(blocks):
        part = chosen.filter(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block) if blocks > 1 else chosen
        texts = spark.sparkContext.broadcast([(r["name"], r["text"]) for r in part.collect()])

        def start(texts=texts):
            windows = ItemWindows(texts.value, window)
            return lambda column: _scan(windows, column)

        before = ["__spans", "__items"] if block else []
        out = out.withColumnsRenamed(dict(zip(["leak_spans", "leak_items"], before, strict=False)))
        last = block == blocks - 1
        out = add_columns(out, text, fields, start, [*keep, *before] if last and keep is not None else None)
        if block:
            out = out.withColumns({
                "leak_spans": _merged(F.concat("__spans", "leak_spans")),
                "leak_items": F.array_sort(F.array_union("__items", "leak_items")),
            }).drop("__spans", "__items")
    return out


def _merged(spans: Column) -> Column:
    """Overlapping or touching word spans joined into one."""
    def add(done, span):
        top = F.element_at(done, -1)
        joined = F.struct(
            top["from_word"].alias("from_word"), F.greatest(top["to_word"], span["to_word"]).alias("to_word"),
            top["from_char"].alias("from_char"), F.greatest(top["to_char"], span["to_char"]).alias("to_char"),
        )
        return (
            F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["to_word"] >= span["from_word"]), F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))
            .otherwise(F.concat(done, F.array(span)))
        )

    empty = F.array().cast(ArrayType(SPAN))
    return F.aggregate(F.array_sort(spans), empty, add)


def hit_words() -> Column:
    """Words inside the spans of ``leak_spans``."""
    return F.aggregate("leak_spans", F.lit(0).cast("long"), lambda n, s: n + s["to_word"] - s["from_word"])


def drop_leaks(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents that hold no window of any item, with their columns as they were."""
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    found = find_passages(plain, items, plain.columns[docs.columns.index(text)], **options)
    return found.filter(F.size("leak_spans") == 0).select(*plain.columns).toDF(*docs.columns)


def cut_leaks(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """All documents, with every span that repeats an item's words cut out of the text.
    The characters around a cut stay; a text that is one whole leak becomes empty."""
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    name = plain.columns[docs.columns.index(text)]
    ends = F.concat(F.array(F.lit(0).cast("long")), F.transform("leak_spans", lambda s: s["to_char"]))
    starts = F.concat(F.transform("leak_spans", lambda s: s["from_char"]), F.array(F.length(name).cast("long")))
    pieces = F.zip_with(ends, starts, lambda a, b: F.substring(name, (a + 1).cast("int"), (b - a).cast("int")))
    cut = F.when(F.col(name).isNotNull(), F.array_join(pieces, ""))
    return find_passages(plain, items, name, **options).withColumn(name, cut).select(*plain.columns).toDF(*docs.columns)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, how many of its words repeat a test item of ``benchmark``, and
    which items: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, base_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        hit_words().alias("n_hit"),
        F.size("leak_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leak_items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("leak_spans") > 0).alias("contaminated"),
    )
