"""Byte-level BPE token ids for whole documents, and back.

A text is cut into pieces by the tokenizer's split pattern. The pieces that a task has not
met yet are encoded together: pieces of similar length are the rows of one padded id
matrix, and each round merges in every row its leftmost pair of lowest rank, found through
a hashed table of all pairs. Finished rows leave the matrix.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField

from tablewright.llm.text import add_columns, lists, runs
from tablewright.sources.tables import read_table

#: How the vocabulary cuts text into pieces; merges never cross a piece.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"

#: Pieces above this many bytes are encoded one by one instead of as matrix rows.
LONG_PIECE = 128
#: Encoded pieces that a task remembers before it starts afresh.
REMEMBERED = 100_000

NONE = np.int32(2**31 - 1)


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, in the order of their ids."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * (1 + max(int(rank) for _, rank in pairs))
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) | right


def _slots(keys: np.ndarray, probe: int, size: int) -> np.ndarray:
    mixed = (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    return (mixed.astype(np.int64) + probe) & (size - 1)


def pair_table(tokens: list[bytes]) -> dict:
    """What encoding needs to know of a vocabulary, as plain arrays to send to tasks once:
    an open-addressing hash table from pairs of ids to the id of the merged token, and the
    tokens that begin or end a token of lower rank (merging one can open a better merge).
    """
    ids = {token: i for i, token in enumerate(tokens) if token}
    pairs, opens = [], np.zeros(len(tokens), bool)
    for token, i in ids.items():
        for k in range(1, len(token)):
            left, right = ids.get(token[:k], -1), ids.get(token[k:], -1)
            if left >= 0 and right >= 0:
                pairs.append((left, right, i))
            opens[[x for x in (left, right) if x > i]] = True
    left, right, merged = (np.array(x, np.int32) for x in zip(*pairs, strict=True))
    keys = _pair_keys(left, right)
    size = 1 << int(2 * len(keys)).bit_length()
    table = {"keys": np.full(size, -1, np.int64), "ids": np.full(size, NONE, np.int32), "probes": 0, "opens": opens, "tokens": tokens}
    while len(keys):
        slot = _slots(keys, table["probes"], size)
        free = table["keys"][slot] == -1
        table["keys"][slot[free]] = keys[free]
        placed = table["keys"][slot] == keys
        table["ids"][slot[placed]] = merged[placed]
        keys, merged = keys[~placed], merged[~placed]
        table["probes"] += 1
    return table


class ByteBpe:
    """Encodes texts with one vocabulary, given as its ``pair_table``."""

    def __init__(self, table: dict, pattern: str = PATTERN) -> None:
        self.split = regex.compile(pattern).findall
        self.table = table
        self.bytes = np.empty(256, np.int32)
        for i, token in enumerate(table["tokens"]):
            if len(token) == 1:
                self.bytes[token[0]] = i
        self.token_bytes = np.frombuffer(b"".join(table["tokens"]), np.uint8)
        self.token_lengths = np.array([len(t) for t in table["tokens"]], np.int64)
        self._forget()

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged id of each pair, or ``NONE``; pairs with a negative id have none."""
        keys = _pair_keys(left, right)
        out = np.full(len(keys), NONE, np.int32)
        rest = np.flatnonzero((left >= 0) & (right >= 0))
        for probe in range(self.table["probes"]):
            wanted = keys[rest]
            slot = _slots(wanted, probe, len(self.table["keys"]))
            held = self.table["keys"][slot]
            found = held == wanted
            out[rest[found]] = self.table["ids"][slot[found]]
            rest = rest[~found & (held != -1)]
            if not len(rest):
                break
        return out

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.lengths = np.empty(0, np.int64)
        self.starts = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int32)

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the number of ids of each text."""
        if len(self.known) > REMEMBERED:
            self._forget()
        known, before = self.known, len(self.known)
        codes, counts = [], np.empty(len(texts), np.int64)
        for i, text in enumerate(texts):
            pieces = self.split(text)
            counts[i] = len(pieces)
            codes.append(np.fromiter((known.setdefault(p, len(known)) for p in pieces), np.int64, len(pieces)))
        codes = np.concatenate(codes) if codes else np.empty(0, np.int64)
        if len(known) > before:
            new = [p.encode() for p in list(known)[before:]]
            ids, lengths = self._encode_pieces(new)
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, ids])
        lengths = self.lengths[codes]
        sums = np.concatenate([[0], np.cumsum(lengths)])
        ends = np.cumsum(counts)
        return self.ids[runs(self.starts[codes], lengths)], sums[ends] - sums[ends - counts]

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts one after another, and the number of bytes of each text."""
        lengths = self.token_lengths[ids]
        sums = np.concatenate([[0], np.cumsum(lengths)])
        ends = np.cumsum(counts)
        starts = np.cumsum(self.token_lengths) - self.token_lengths
        return self.token_bytes[runs(starts[ids], lengths)], sums[ends] - sums[ends - counts]

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([len(p) for p in pieces], np.int64)
        data = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        starts = np.cumsum(sizes) - sizes
        lengths = np.empty(len(pieces), np.int64)
        out = np.empty(len(data), np.int32)  # each piece's ids from its first byte's place on
        width = 1
        while width < LONG_PIECE:
            rows = np.flatnonzero((sizes > width // 2) & (sizes <= width))
            for part in np.array_split(rows, 1 + len(rows) * width // (1 << 18)):
                if len(part):
                    self._merge_rows(data, starts[part], sizes[part], width, part, out, lengths)
            width *= 2
        for i in np.flatnonzero(sizes > width // 2):
            ids = self._merge_long(data[starts[i] : starts[i] + sizes[i]])
            lengths[i] = len(ids)
            out[starts[i] : starts[i] + len(ids)] = ids
        return out[runs(starts, lengths)], lengths

    def _merge_rows(self, data, starts, sizes, width, names, out, lengths) -> None:
        """Encode pieces as the rows of a padded matrix; ``-1`` pads."""
        places = starts
        at = np.arange(width)
        inside = at < sizes[:, None]
        ids = np.where(inside, data[np.minimum(starts[:, None] + at, len(data) - 1)], -1)
        ranks = self._merged(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while len(ids):
            best = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(ids), np.int64)
            rows = np.arange(len(ids))
            merged = ranks[rows, best] if ranks.shape[1] else np.full(len(ids), NONE)
            done = merged == NONE
            if done.any():
                left = ids[done]
                held = left >= 0
                n = held.sum(1)
                out[runs(places[done], n)] = left[held]
                lengths[names[done]] = n
                keep = ~done
                ids, ranks, best, merged, places, names = ids[keep], ranks[keep], best[keep], merged[keep], places[keep], names[keep]
                rows = np.arange(len(ids))
                if not len(ids):
                    break
            ids[rows, best] = merged
            after = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, after + (after > best[:, None]), 1)
            after = after[:-1]
            ranks = np.take_along_axis(ranks, after + (after >= best[:, None]), 1)
            for side in (best - 1, best):  # only the pairs beside the merged token are new
                ok = np.flatnonzero((side >= 0) & (side < ranks.shape[1]))
                ranks[ok, side[ok]] = self._merged(ids[ok, side[ok]], ids[ok, side[ok] + 1])

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """Encode one long piece. All places of the lowest pair merge in one round, unless
        the merged token can open a pair of lower rank; then only the leftmost does."""
        while len(ids) > 1:
            ranks = self._merged(ids[:-1], ids[1:])
            merged = ranks.min()
            if merged == NONE:
                break
            places = np.flatnonzero(ranks == merged)
            if self.table["opens"][merged]:
                places = places[:1]
            elif len(places) > 1:  # in a run of overlapping places every other one merges
                first = np.concatenate([[True], np.diff(places) > 1])
                start = np.maximum.accumulate(np.where(first, np.arange(len(places)), 0))
                places = places[(np.arange(len(places)) - start) % 2 == 0]
            ids = ids.copy()
            ids[places] = merged
            ids = np.delete(ids, places + 1)
        return ids


def _vocabulary(tokenizer_dir: str | None) -> list[bytes]:
    return read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))


def _binary(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A binary column whose row ``i`` holds the next ``sizes[i]`` bytes of ``data``."""
    offsets = np.zeros(len(sizes) + 1, np.int32)
    np.cumsum(sizes, out=offsets[1:])
    return pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


#: What encoding can return, with the column types.
OUTPUTS = {"token_ids": ArrayType(IntegerType()), "packed_ids": BinaryType(), "decoded": BinaryType()}


def encode_texts(
    docs: DataFrame,
    text: str = "text",
    tokenizer_dir: str | None = None,
    keep: Sequence[str] | None = None,
    outputs: Sequence[str] = ("token_ids",),
) -> DataFrame:
    """``docs`` (or its columns ``keep``) with the token ids of its texts.

    ``outputs`` names the new columns: ``token_ids``, an array of integers; ``packed_ids``,
    the same as little-endian unsigned 32-bit integers, the form that training readers map;
    and ``decoded``, the bytes that the ids stand for.

    The vocabulary file is read from ``tokenizer_dir`` (by default the folder named by the
    environment variable ``TOKENIZER_DIR``). Strings that name special tokens are ordinary
    text. Null and empty texts have no ids; existing columns with the new names are replaced.
    """
    table = docs.sparkSession.sparkContext.broadcast(pair_table(_vocabulary(tokenizer_dir)))

    def start():
        bpe = ByteBpe(table.value)

        def work(column: pa.Array) -> list[pa.Array]:
            ids, counts = bpe.encode(column.fill_null("").to_pylist())
            made = []
            for name in outputs:
                if name == "token_ids":
                    made.append(lists(ids, counts))
                elif name == "packed_ids":
                    made.append(_binary(ids.astype("<u4").view(np.uint8), 4 * counts))
                else:
                    made.append(_binary(*bpe.decode(ids, counts)))
            return made

        return work

    return add_columns(docs, text, [StructField(name, OUTPUTS[name]) for name in outputs], start, keep)


def decode_ids(tokens: DataFrame, ids: str = "token_ids", tokenizer_dir: str | None = None) -> DataFrame:
    """``tokens`` with ``decoded``: the bytes that the ids stand for (null for null ids)."""
    held = tokens.sparkSession.sparkContext.broadcast(_vocabulary(tokenizer_dir))

    @F.pandas_udf(BinaryType())
    def decoded(column: pd.Series) -> pd.Series:
        words = held.value
        return column.map(lambda row: b"".join([words[i] for i in row]), na_action="ignore")

    return tokens.withColumn("decoded", decoded(F.col(f"`{ids}`")))


def token_round_trip(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests:
    ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    tokens = encode_texts(docs, tokenizer_dir=tokenizer_dir, keep=["doc_id"], outputs=["packed_ids", "decoded"])
    return tokens.select(
        "doc_id",
        (F.octet_length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
