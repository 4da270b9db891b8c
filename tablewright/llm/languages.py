"""The language of every word of a text, and of the text as a whole.

A linear-chain conditional random field: a word speaks for a language by its affixes, its
letter sequences and by being a known word, and learned transitions say how readily a text
goes on in one language or changes to another. Forward and backward passes over the whole
text give each word's probabilities, so that code-switched texts are labelled word by word.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from tablewright.llm.text import add_columns, lists, runs, spans_of, text_bytes, word_hashes
from tablewright.sources.tables import read_table

UNKNOWN = "und"
#: The model learns from at most this many texts of each language ...
TEXTS_PER_LANGUAGE = 200
#: ... and from at most this many characters of each.
TEXT_CHARS = 6000

TABLE_BITS = 17
SEGMENT = 64

#: Bytes of lower-case words: letters and everything outside ASCII.
LETTER = np.zeros(256, bool)
LETTER[97:123] = LETTER[128:] = True


def _features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the weight table for the features of each word, and their number by word.

    Features are the sequences of two to four bytes of the word between two marks, which
    are its affixes where they hold a mark, and the word itself.
    """
    sizes = ends - starts
    first = np.cumsum(sizes + 3) - (sizes + 3)
    line = np.zeros(int((sizes + 3).sum()), np.uint32)
    line[first], line[first + sizes + 1] = 1, 2  # marks before and after; a zero keeps words apart
    line[runs(first + 1, sizes)] = data[runs(starts, sizes)]
    line = np.concatenate([line, np.zeros(3, np.uint32)])
    n = len(line) - 3
    pair = line[:n] | (line[1 : n + 1] << 8)
    found = [pair, pair | (line[2 : n + 2] << 16), pair | (line[2 : n + 2] << 16) | (line[3:] << 24)]
    rows = np.empty((n, 3), np.int64)
    for k, value in enumerate(found):
        rows[:, k] = (value.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k << 61)) >> np.uint64(64 - TABLE_BITS)
    rows[first + sizes + 2, 0] = hashes >> np.uint64(64 - TABLE_BITS)
    return rows.ravel(), 3 * (sizes + 3)


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(codes, counts, rows, sizes, first)``: distinct word of each word, words by text,
    and the feature rows of the distinct words with their numbers."""
    data, offsets = text_bytes(pc.utf8_lower(column.fill_null("")))
    starts, ends = spans_of(LETTER[data], offsets)
    counts = np.diff(np.searchsorted(starts, offsets))
    hashes = word_hashes(data, starts, ends)
    codes, found = pd.factorize(hashes)
    first = np.empty(len(found), np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    rows, sizes = _features(data, starts[first], ends[first], found) if len(found) else (np.empty(0, np.int64), np.empty(0, np.int64))
    return codes, counts, rows, sizes


def _emissions(weights: np.ndarray, rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Score of each distinct word for each language."""
    if not len(sizes):
        return np.empty((0, weights.shape[1]), np.float32)
    return np.add.reduceat(weights[rows], np.cumsum(sizes) - sizes, axis=0)


def _scaled(x: np.ndarray) -> np.ndarray:
    return x / x.sum(-1, keepdims=True)


def _passes(scores: np.ndarray, counts: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word, the weight of each language from the text up to and with the word, and
    from the text after it. A text begins as if after a word of any language.

    ``scores`` has a row for each word, ``counts`` the words of each text and ``steps`` the
    log weight of each transition. Texts are cut into segments that are worked on side by
    side: first each segment's effect as a matrix, then the state at its borders, then the
    words inside.
    """
    n, kinds = scores.shape
    if not n:
        return np.empty((0, kinds)), np.empty((0, kinds))
    parts = -(-counts // SEGMENT)
    text = np.repeat(np.arange(len(counts)), parts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = (np.cumsum(counts) - counts)[text] + SEGMENT * number
    size = np.minimum(SEGMENT, counts[text] - SEGMENT * number)
    at = np.arange(SEGMENT)
    inside = at[:, None] < size
    word = np.where(inside, begin + at[:, None], n)
    local = np.ones((n + 1, kinds))
    local[:n] = np.exp(scores - scores.max(1, keepdims=True))
    local = np.maximum(local[word], 1e-30)
    move = np.exp(steps - steps.max())
    still = np.eye(kinds)
    whole = np.broadcast_to(still, (len(text), kinds, kinds)).copy()
    for t in range(SEGMENT):
        on = np.flatnonzero(inside[t])
        stepped = (whole[on] @ move) * local[t][on][:, None, :]
        whole[on] = stepped / stepped.max((1, 2), keepdims=True)
    into = np.full((len(text), kinds), 1.0 / kinds)
    out = np.full((len(text), kinds), 1.0 / kinds)
    order = np.argsort(number, kind="stable")
    edges = np.searchsorted(number[order], np.arange(number.max() + 2))
    for k in range(1, number.max() + 1):
        here = order[edges[k] : edges[k + 1]]
        into[here] = _scaled(np.einsum("si,sij->sj", into[here - 1], whole[here - 1]))
    for k in range(number.max(), 0, -1):
        here = order[edges[k] : edges[k + 1]]
        out[here - 1] = _scaled(np.einsum("sij,sj->si", whole[here], out[here]))
    forward = np.empty((SEGMENT, len(text), kinds))
    state = into
    for t in range(SEGMENT):
        state = np.where(inside[t][:, None], _scaled((state @ move) * local[t]), state)
        forward[t] = state
    ahead, behind = np.empty((n + 1, kinds)), np.empty((n + 1, kinds))
    state = out
    for t in range(SEGMENT - 1, -1, -1):
        ahead[word[t]], behind[word[t]] = forward[t], state
        state = np.where(inside[t][:, None], _scaled((state * local[t]) @ move.T), state)
    return ahead[:n], behind[:n]


def marginals(scores: np.ndarray, counts: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Probability of each language for each word, given the whole text."""
    ahead, behind = _passes(scores, counts, steps)
    return _scaled(ahead * behind) if len(ahead) else ahead


def pair_marginals(scores: np.ndarray, ahead: np.ndarray, behind: np.ndarray, steps: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Probability of each pair of languages for the words at ``second`` and those before
    them, from the two passes over the whole texts."""
    own = np.exp(scores[second] - scores[second].max(1, keepdims=True))
    found = ahead[second - 1][:, :, None] * np.exp(steps - steps.max()) * (own * behind[second])[:, None, :]
    return found / found.sum((1, 2), keepdims=True)


def train(texts: list[str], languages: list[str], rounds: int = 60) -> dict:
    """Fit weights and transitions to labelled texts by gradient steps on the likelihood.

    The texts are cut into short passages which are strung together in a fixed mixed order,
    so that the transitions between languages have something to learn from.
    """
    kinds = sorted(set(languages))
    codes, counts, rows, sizes = _words(pa.array(texts, pa.string()))
    gold = np.repeat([kinds.index(x) for x in languages], counts)
    piece = np.repeat(np.arange(len(counts)), counts) * (1 << 20) + (np.arange(len(codes)) - np.repeat(np.cumsum(counts) - counts, counts)) // 24
    order = np.argsort((piece.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93), kind="stable")
    codes, gold = codes[order], gold[order]
    counts = np.diff(np.append(np.arange(0, len(codes), 480), len(codes)))
    linked = np.ones(len(codes), bool)
    linked[np.cumsum(counts) - counts] = False
    linked = np.flatnonzero(linked)
    weights, steps = np.zeros((1 << TABLE_BITS, len(kinds))), np.zeros((len(kinds), len(kinds)))
    pull, sway = np.full(weights.shape, 1e-6), np.full(steps.shape, 1e-6)
    feature_word = np.repeat(np.arange(len(sizes)), sizes)
    truth = np.eye(len(kinds))[gold]
    for _ in range(rounds):
        scores = _emissions(weights, rows, sizes)[codes]
        ahead, behind = _passes(scores, counts, steps)
        wrong = truth - _scaled(ahead * behind)
        by_word = np.stack([np.bincount(codes, wrong[:, k], len(sizes)) for k in range(len(kinds))], 1)
        slope = np.stack([np.bincount(rows, by_word[feature_word, k], len(weights)) for k in range(len(kinds))], 1) - 0.05 * weights
        pull += slope**2
        weights += 0.1 * slope / np.sqrt(pull)
        expected = pair_marginals(scores, ahead, behind, steps, linked).sum(0)
        turn = truth[linked - 1].T @ truth[linked] - expected - 0.05 * steps
        sway += turn**2
        steps += 0.1 * turn / np.sqrt(sway)
    return {"languages": kinds, "weights": weights.astype(np.float32), "steps": steps}


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id") -> dict:
    """Train on a bounded sample of labelled texts: for each language up to
    ``TEXTS_PER_LANGUAGE`` texts, the first by a hash of their ids and texts. Of a text with
    more than ``TEXT_CHARS`` characters so many are read, from its first letter on. Rows
    without label or letters teach nothing."""
    whole = F.col(f"`{text}`")
    piece = F.when(F.length(whole) <= TEXT_CHARS, whole).otherwise(F.regexp_extract(whole, rf"(?s)\p{{L}}.{{0,{TEXT_CHARS - 1}}}", 0))
    labelled = docs.filter(F.col(f"`{lang}`").isNotNull() & whole.rlike(r"\p{L}")).select(
        piece.alias("text"), F.col(f"`{lang}`").alias("lang"), F.xxhash64(F.col(f"`{doc_id}`"), whole).alias("hash")
    )
    first = Window.partitionBy("lang").orderBy("hash", "text")
    rows = labelled.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= TEXTS_PER_LANGUAGE).orderBy("lang", "place").collect()
    if not rows:
        return {"languages": [], "weights": np.zeros((1 << TABLE_BITS, 0), np.float32), "steps": np.zeros((0, 0))}
    return train([r["text"] for r in rows], [r["lang"] for r in rows])


def label_languages(docs: DataFrame, model: dict, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` and ``lang_runs``.

    ``lang_pred`` is the language with the largest share of the words' probabilities and
    ``lang_score`` that share; ``lang_runs`` lists stretches of words in one language in
    text order. Texts without a letter (null ones too), and all texts if the model knows no
    language, get ``und``, 0 and no runs. Between equal shares the first language by name
    wins. Existing columns with the new names are replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    run = StructType([StructField("lang", StringType()), StructField("words", LongType())])
    fields = [StructField("lang_pred", StringType()), StructField("lang_score", DoubleType()), StructField("lang_runs", ArrayType(run))]

    def start():
        model = held.value
        names = np.array([*model["languages"], UNKNOWN], object)

        def work(column: pa.Array) -> list[pa.Array]:
            codes, counts, rows, sizes = _words(column)
            readable = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            known = readable & (counts > 0) & (len(names) > 1)
            best, share = np.full(len(column), len(names) - 1), np.zeros(len(column))
            runs_of, lengths, many = np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(column), np.int64)
            if known.any():
                found = marginals(_emissions(model["weights"], rows, sizes)[codes], counts, model["steps"])
                text = np.repeat(np.arange(len(counts)), counts)
                means = np.stack([np.bincount(text, found[:, k], len(counts)) for k in range(found.shape[1])], 1) / np.maximum(counts, 1)[:, None]
                best[known], share[known] = means.argmax(1)[known], np.clip(means.max(1), 0, 1)[known]
                label = found.argmax(1)
                begins = np.flatnonzero(np.concatenate([[True], (label[1:] != label[:-1]) | (text[1:] != text[:-1])]))
                lengths, runs_of = np.diff(np.append(begins, len(label))), label[begins]
                kept = known[text[begins]]
                many = np.bincount(text[begins][kept], minlength=len(counts))
                lengths, runs_of = lengths[kept], runs_of[kept]
            stretches = pa.StructArray.from_arrays([pa.array(names[runs_of], pa.string()), pa.array(lengths, pa.int64())], names=["lang", "words"])
            return [pa.array(names[best], pa.string()), pa.array(share, pa.float64()), lists(stretches, many)]

        return work

    return add_columns(docs, text, fields, start, keep)


def _held_out(doc_id: str) -> Column:
    """A fixed quarter of the documents, by the checksum of the id, stays out of training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document: ``doc_id, held_out, lang_pred, score``."""
    docs = read_table(spark, base_dir, "documents")
    model = learn_languages(docs.filter(~_held_out("doc_id")))
    return label_languages(docs.select("doc_id", "text"), model, keep=["doc_id"]).select(
        "doc_id", _held_out("doc_id").alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )
