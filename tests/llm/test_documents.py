"""Document jobs on small texts made up for the tests, against brute force where there is one."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tablewright.llm import byte_bpe, byte_model, decontaminate, fingerprints, languages, licenses, simhash
from tablewright.operators import graph

WORDS = "river stone cloud paper window garden silver morning engine valley bridge candle forest island market orange pencil rocket".split()
SCHEMA = "doc_id long, text string, lang string, n_words string, score int, simhash string, place int, token_ids string"


def _text(seed: int, n: int = 60) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    base = _text(1, 400)
    return [
        (1, base), (2, base), (3, base.replace("river", "River", 1) + " end"), (4, _text(2)), (5, None), (6, ""), (7, " \n "), (8, "one"),
        (8, "one"), (None, _text(3)), (9, "é" * 5000 + " " + _text(4, 3000)), (10, "x" * 20_000), (11, "12 !! 🙂"), (12, _text(2)[:200]),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "a", 1, "b", 2, "c") for i, t in texts], SCHEMA)


def test_near_duplicates(spark, docs, texts):
    rows = simhash.near_duplicate_groups(docs).collect()
    assert len(rows) == len(texts)
    prints = [(i, simhash.simhash((t or "").encode())) for i, t in texts]
    groups = [{k} for k in range(len(prints))]
    for a in range(len(prints)):
        for b in range(a):
            if ((prints[a][1] ^ prints[b][1]) & (2**64 - 1)).bit_count() <= 4 and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for k in groups[a]:
                    groups[k] = groups[a]
    want = sorted((str(prints[k][0]), str(min((prints[j][0] for j in g if prints[j][0] is not None), default=None))) for k, g in enumerate(groups))
    assert sorted((str(r["doc_id"]), str(r["component_id"])) for r in rows) == want
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({id(g) for g in groups})
    assert simhash.keep_one_each(docs.limit(0)).count() == 0


def test_masks_cover_every_choice_of_bits():
    masks = simhash.covering_masks(4)
    r = random.Random(5)
    assert all(any(not any(m >> b & 1 for b in bits) for m in masks) for bits in (r.sample(range(64), 4) for _ in range(5000)))


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 3)
    prints = spark.createDataFrame([(1 << i,) for i in range(20)], "simhash long")
    assert simhash.connected_components(simhash.near_links(prints), "a", "b").select("component").distinct().count() == 1


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_grouping_broadcasts_no_table(spark, docs):
    edges = spark.createDataFrame([(2, 1), (3, 2)], "src long, dst long")
    prints = spark.createDataFrame([(1,), (3,)], "simhash long")
    plans = [_plan(graph._towards_smallest(edges, "src", "dst", True)), _plan(simhash.near_links(prints)), _plan(simhash.near_duplicate_groups(docs)), _plan(simhash.keep_one_each(docs))]
    assert not any("Broadcast" in p for p in plans)


def test_token_ids_match_the_library(spark, docs, texts):
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY))
    known = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    rows = byte_bpe.encode_texts(docs, outputs=["token_ids", "decoded"]).collect()
    assert sorted(map(str, (r["token_ids"] for r in rows))) == sorted(str(known.encode_ordinary(t or "")) for _, t in texts)
    assert all(bytes(r["decoded"]).decode() == (r["text"] or "") for r in rows)
    stored = byte_bpe.decode_ids(byte_bpe.encode_texts(docs)).select("text", "decoded").collect()
    assert all(bytes(r["decoded"]).decode() == (r["text"] or "") for r in stored)


def test_passages_of_test_items(spark, docs, monkeypatch):
    passage = _text(50, 14)
    leaked = spark.createDataFrame([(20, f"Ünder, {passage.upper()}! {_text(51)}"), (21, "x tiny item y"), (22, _text(52)), (23, None)], "doc_id long, text string")
    rows = leaked.unionByName(docs.select("doc_id", "text")).withColumn("n_words", F.lit("old"))
    items = spark.createDataFrame([(3, passage), (3, passage), (4, "tiny item"), (5, None), (6, "?!"), (None, "tiny item")], "item_id long, text string")
    for block in (decontaminate.BLOCK_BYTES, 40):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
        found = {r["doc_id"]: r for r in decontaminate.find_passages(rows, items).collect()}
        assert (found[20]["leak_items"], found[21]["leak_items"]) == (["3"], ["", "4"])
        assert [tuple(s) for s in found[20]["leak_spans"]] == [(1, 15, 7, 7 + len(passage))]
        assert [i for i, r in found.items() if r["leak_spans"]] == [20, 21]
        assert decontaminate.drop_leaks(rows, items).count() == rows.count() - 2
        cut = {r["doc_id"]: r["text"] for r in decontaminate.cut_leaks(rows, items).collect()}
        assert cut[20] == f"Ünder, ! {_text(51)}"
        assert (cut[21], cut[23]) == ("x  y", None)
    assert decontaminate.find_passages(rows, items.limit(0)).filter("size(leak_spans) > 0").count() == 0


def test_fingerprints(spark, docs, texts):
    found = fingerprints.with_fingerprint(docs, "text", "simhash").select("text", "simhash").collect()
    by_text = {}
    for r in found:
        assert len(r["simhash"]) == 2 * fingerprints.BINS
        assert by_text.setdefault(r["text"] or "", r["simhash"]) == r["simhash"]
    pairs = [(_text(60 + k, 300), _text(60 + k, 200) + " " + _text(90 + k, 100)) for k in range(8)]
    marked = fingerprints.with_fingerprint(fingerprints.with_fingerprint(spark.createDataFrame(pairs, "a string, b string"), "a", "x"), "b", "y")

    def shingles(t):
        w = t.split()
        return {tuple(w[i : i + 5]) for i in range(len(w) - 4)}

    for r in marked.withColumn("near", fingerprints.likeness(F.col("x"), F.col("y"))).collect():
        a, b = shingles(r["a"]), shingles(r["b"])
        assert abs(r["near"] - len(a & b) / len(a | b)) < 0.15


@pytest.mark.parametrize("slices", [1, 4, 50])
def test_next_row_across_ranges(spark, slices):
    ids = [*random.Random(1).sample(range(1000), 40), 500, 500]
    rows = fingerprints.with_next(spark.createDataFrame([(i, f"{i}") for i in ids], "id long, t string"), "id", ["t"], slices).collect()
    order = sorted(ids, reverse=True)
    assert sorted((r["id"], int(r["next_t"])) for r in rows) == sorted(zip(order, order[1:] + order[:1], strict=True))
    assert fingerprints.with_next(spark.createDataFrame([], "id long, t string"), "id", ["t"], slices).count() == 0


def test_language_of_words_and_texts(spark):
    speech = {"aa": ["banana", "mango", "papaya", "kaka"], "bb": ["stretch", "glimpf", "schwung", "krumm"], "cc": ["école", "été", "où", "déjà"]}
    r = random.Random(2)
    rows = [(i, " ".join(r.choice(speech[k]) + r.choice(speech[k]) for _ in range(40)), k) for i, k in enumerate([*speech] * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.learn_languages(docs.filter("doc_id < 24"))
    found = languages.label_languages(docs.filter("doc_id >= 24"), model).collect()
    assert all(x["lang"] == x["lang_pred"] and 0 <= x["lang_score"] <= 1 for x in found)
    mixed = spark.createDataFrame([(1, rows[0][1] + " " + rows[1][1]), (2, None), (3, "12 🙂"), (4, "")], "doc_id long, text string")
    labels = {x["doc_id"]: x for x in languages.label_languages(mixed, model).collect()}
    assert [s["lang"] for s in labels[1]["lang_runs"]] == ["aa", "bb"]
    assert {labels[i]["lang_pred"] for i in (2, 3, 4)} == {"und"}
    nothing = languages.learn_languages(docs.limit(0))
    assert {x["lang_pred"] for x in languages.label_languages(docs, nothing).collect()} == {"und"}


def test_languages_are_learned_from_long_texts(spark):
    rows = [(i, "12 " * 3000 + word * 1500, lang) for i, (word, lang) in enumerate([("banana ", "aa"), ("schwung ", "bb")] * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = languages.label_languages(docs, languages.learn_languages(docs)).collect()
    assert [x["lang_pred"] for x in found] == [x["lang"] for x in found]


def test_word_probabilities_equal_the_plain_recursion():
    r = np.random.default_rng(0)
    counts, kinds = np.array([1, 0, 70, 129]), 3
    scores, steps = r.normal(size=(200, kinds)), r.normal(size=(kinds, kinds))
    found, at = languages.marginals(scores, counts, steps), 0
    for n in counts[counts > 0]:
        part, move = np.exp(scores[at : at + n]), np.exp(steps)
        ahead, back = [move.sum(0) * part[0]], [np.ones(kinds)]
        for x in part[1:]:
            ahead.append(ahead[-1] / ahead[-1].sum() @ move * x)
        for x in part[:0:-1]:
            back.append(move @ (x * back[-1] / back[-1].sum()))
        want = np.array(ahead) * np.array(back[::-1])
        assert np.allclose(found[at : at + n], want / want.sum(1, keepdims=True))
        at += n


def test_text_scores(spark, docs, texts):
    training = docs.filter("doc_id is null or doc_id <= 4")
    rows = byte_model.score_texts(docs, training).collect()
    counts = {}
    for i, t in texts:
        if i is None or i <= 4:
            for w in [*(t or "").lower().split(), None]:
                counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    scale = total + 0.1 * (len(counts) + 1)
    want = sorted(round(sum(math.log10((counts.get(w, 0) + 0.1) / scale) for w in [*(t or "").lower().split(), None]), 6) for _, t in texts)
    assert sorted(round(r["base_score"], 6) for r in rows) == want
    assert all(r["train_tokens"] == total and r["score"] < 0 for r in rows)
    found = {r["doc_id"]: r["score"] for r in rows}
    assert found[12] > -200 * math.log10(256)
    assert byte_model.score_texts(docs, docs.limit(0)).count() == len(texts)


def test_counts_do_not_depend_on_how_many_are_held():
    columns = [pa.array([_text(i), None, ""]) for i in range(6)]

    def totals(limit):
        found, batches = Counter(), list(byte_model._counted(iter(columns), 7, limit))
        for batch in batches:
            for row in batch.filter(batch.column("word").is_valid()).to_pylist():
                found[row["word"]] += row["n"]
            lists = batch.filter(batch.column("keys").is_valid())
            for keys, times in zip(*(byte_model._unpacked(lists.column(c)) for c in ("keys", "times")), strict=True):
                for key, n in zip(keys.tolist(), times.tolist(), strict=True):
                    found[key] += n
        return found, len(batches)

    (few, parts), (all_at_once, two) = totals(64), totals(1 << 20)
    assert few == all_at_once
    assert parts > two == 2


def _sequences(text: str) -> tuple[np.ndarray, np.ndarray]:
    keys, byte = byte_model._keys(*byte_model.text_bytes(pa.array([text])))
    return np.unique((keys << 8) | byte, return_counts=True)


def test_tree_probabilities_sum_to_one():
    found, n = _sequences("abracadabra" * 3)
    tree = byte_model.grow(found, n, 0)
    for context in [*np.unique(found >> 8), 0, int.from_bytes(b"axxxx")]:
        assert math.isclose((10.0 ** byte_model.log_scores(tree, (context << 8) | np.arange(256))).sum(), 1, abs_tol=1e-9)


def test_every_repeated_context_is_kept(spark):
    r = random.Random(7)
    text = "".join(chr(r.randrange(97, 123)) for _ in range(60_000))
    found, n = _sequences(text + text)
    tree = byte_model.grow(found, n, 0)
    assert sum(len(level.keys) for level in tree[0]) > 60_000
    docs = spark.createDataFrame([(1, text + text), (2, text[:500])], "doc_id long, text string")
    scores = {x["doc_id"]: x["score"] for x in byte_model.score_texts(docs, docs.filter("doc_id = 1")).collect()}
    assert math.isclose(scores[1], (byte_model.log_scores(tree, found) * n).sum(), rel_tol=1e-5)
    assert scores[2] > -500 * math.log10(26) / 2


def test_license_notices(spark):
    rows = [(i, _text(i, 30)) for i in range(40)] + [(50, f"{_text(70)}\nReleased under the MIT License.\nbye"), (51, "This work is licensed under the GNU General Public License, version 3."), (52, None), (53, "All rights reserved.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("words", F.lit(1))
    assert sorted((r["doc_id"], r["number"], r["family"]) for r in licenses.find_licenses(docs).collect()) == [(50, 1, "MIT"), (51, 0, "GPL")]
    assert licenses.find_licenses(docs.limit(0)).count() == 0


MIT = """MIT License

Copyright (c) 2024 The Authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
GPL = """# This program is free software: you can redistribute it and/or
# modify it under the terms of the GNU General Public License as
# published by the Free Software Foundation, either version 3 of
# the License, or (at your option) any later version."""


def test_wrapped_license_notices(spark):
    rows = [(i, "\n".join(_text(9 * i + k, 4) for k in range(9))) for i in range(40)]
    rows += [(50, MIT), (50, MIT), (51, f"{_text(70)}\n{GPL}\n{_text(71)}"), (52, f"{_text(72, 5)}\nThis project is licensed under\nthe terms of the MIT license.\n{_text(73, 5)}")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["family"]) for r in found) == [(50, "MIT"), (50, "MIT"), (51, "GPL"), (52, "MIT")]


def test_digest_of_an_edited_copy(spark, tmp_dir):
    spark.createDataFrame([(1, "abcd"), (2, "xyzuv"), (3, None)], "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    found = {r["doc_id"]: r["edited_sha256"] for r in fingerprints.document_fingerprints(spark, tmp_dir).collect()}
    assert found == {i: hashlib.sha256(t).hexdigest() for i, t in ((1, b"ab"), (2, b"xyzab"), (3, b""))}


def test_license_after_a_long_line_and_close_families(spark):
    """Documents made up for the test."""
    notices = {
        50: (f"{_text(80, 60)} Licensed under the Apache\nLicense, Version 2.0.", "Apache"),
        51: ("Licensed under CC BY-SA 4.0.", "CC BY-SA"),
        52: ("Licensed under CC BY 4.0.", "CC BY"),
        53: ("You should have received a copy of the GNU Lesser General Public License along with this library.", "LGPL"),
        54: ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted.", "ISC"),
    }
    rows = [(i, _text(i, 30)) for i in range(40)] + [(i, t) for i, (t, _) in notices.items()]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["family"]) for r in found) == [(i, f) for i, (_, f) in notices.items()]


def test_license_model_learns_from_all_lines(spark):
    """Lines made up for the test: one that sounds like a notice stands among many others."""
    line = "This license and copyright notice appear in the software."
    docs = spark.range(20_000).select(F.concat(F.lit("cloud window "), "id").alias("text"))
    often = spark.range(4000).select(F.lit(line).alias("text"))
    asked = licenses._with_words(spark.createDataFrame([(line,)], "paragraph string"))
    unsure, sure = (licenses.train_license_model(x)[0].transform(asked).first()["probability"][0] for x in (docs, docs.unionByName(often)))
    assert unsure < 0.8 and sure > 0.95


def test_pairs_of_languages_against_all_labellings():
    r = np.random.default_rng(3)
    counts, kinds = np.array([5, 1, 4]), 3
    scores, steps = r.normal(size=(counts.sum(), kinds)), r.normal(size=(kinds, kinds))
    second = np.array([1, 2, 3, 4, 7, 8, 9])
    expected, at = [], 0
    for n in counts:
        pairs = np.zeros((n, kinds, kinds))
        for path in itertools.product(range(kinds), repeat=int(n)):
            begin = np.logaddexp.reduce(steps[:, path[0]])  # as if after a word of any language
            score = begin + sum(scores[at + i, k] for i, k in enumerate(path)) + sum(steps[a, b] for a, b in itertools.pairwise(path))
            for i in range(1, n):
                pairs[i, path[i - 1], path[i]] += math.exp(score)
        expected += [p / p.sum() for p in pairs[1:]]
        at += n
    found = languages.pair_marginals(scores, *languages._passes(scores, counts, steps), steps, second)
    assert np.allclose(found, expected)
