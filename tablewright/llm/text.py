"""Working on whole text columns inside tasks with numpy.

Texts reach Python as Arrow batches. The helpers here cut a batch into slices of bounded
size, so a task's memory follows the slice (or its longest single text) and not the
batch, and expose the UTF-8 bytes of a slice as one numpy array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Bytes of text handled at once in a task.
SLICE_BYTES = 2 << 20

#: Lower case for the letters A to Z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(data, offsets)``: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``. Null texts
    count as empty."""
    column = column.fill_null("") if column.null_count else column
    large = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if large else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch, each with at most ``limit`` bytes of text or one row."""
    _, offsets = text_bytes(batch.column(text))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def add_columns(
    df: DataFrame,
    text: str,
    fields: Sequence[StructField],
    start: Callable[[], Callable[[pa.Array], list[pa.Array]]],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``df`` with columns computed from its text column, without a shuffle.

    ``start`` runs once per task and returns the function that turns a slice of texts into
    one array per field. Input columns named like a new field are replaced; ``keep`` names
    the input columns to return (all of them by default).
    """
    new = [f.name for f in fields]
    taken = {n.lower() for n in new}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    source = "__text"
    chosen = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast(StringType()).alias(source))
    schema = StructType([chosen.schema[i] for i in range(len(kept))] + list(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in slices(batch, source):
                made = work(part.column(source))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *made], names=kept + new)

    return chosen.mapInArrow(run, schema)


def lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """A list column whose row ``i`` holds the next ``counts[i]`` values."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``starts[i] .. starts[i] + lengths[i] - 1`` of all runs, in order."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def spans_of(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes, none reaching across two texts."""
    before = np.empty_like(mask)
    before[:1] = False
    before[1:] = mask[:-1]
    after = np.empty_like(mask)
    after[-1:] = False
    after[:-1] = mask[1:]
    inner = offsets[(offsets > 0) & (offsets < len(mask))]
    before[inner] = False
    after[inner - 1] = False
    return np.flatnonzero(mask & ~before), np.flatnonzero(mask & ~after) + 1


_ODD = 0x9E3779B97F4A7C15
_WORDS_AT_ONCE = 1 << 16
_BYTES_AT_ONCE = 1 << 20
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, np.uint64)
        have[0] = 1
        _POWERS[base] = have = np.cumprod(have)
        if n > 1 << 22:
            del _POWERS[base]
    return have[:n]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _ODD) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial in its bytes, taken from running sums. Words
    may overlap if both their starts and their ends rise; ``base`` is any odd number."""
    out = np.empty(len(starts), np.uint64)
    inverse, a = pow(base, -1, 1 << 64), 0
    while a < len(starts):
        b = min(a + _WORDS_AT_ONCE, max(a + 1, int(np.searchsorted(starts, starts[a] + _BYTES_AT_ONCE))))
        s, e = starts[a:b], ends[a:b]
        part = data[s[0] : e[-1]].astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _powers(base, len(part)), out=sums[1:])
        h = (sums[e - s[0]] - sums[s - s[0]]) * _powers(inverse, len(part))[s - s[0]]
        out[a:b] = h ^ (h >> np.uint64(29))
        a = b
    return out
