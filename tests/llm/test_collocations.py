"""Phrase counts and scores against plain counting, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tablewright.llm import collocations as c

SCHEMA = "text string, lang string, n string, phrase string, words string"


@pytest.fixture(scope="module")
def rows():
    r = random.Random(8)
    vocabulary = ["the", "Öl", "of", "New", "york", "City", "é", "a-b", "x", "'tis", "🙂"]
    found = []
    for _ in range(400):
        words = [r.choice(vocabulary) for _ in range(r.randint(0, 40))]
        text = "".join(w + r.choice([" "] * 8 + ["  ", "\t", ", ", ".", "\n", "\x0b", "?! ", "  "]) for w in words)
        found.append((text, r.choice(["en", "en", "de", None])))
    found += [("new york city hall", "en")] * 9 + [(None, "en"), ("", "de"), (" \n", None), ("x " * 2000, "en"), ("only", "fr")]
    return found


def _counts(rows, longest):
    counts = Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            counts[lang or "und", ""] += len(words)
            for n in range(1, longest + 1):
                counts.update((lang or "und", " ".join(words[i : i + n])) for i in range(len(words) - n + 1))
    return counts


def _inside(short: str, long: str) -> bool:
    return short != long and f" {short} " in f" {long} "


@pytest.mark.parametrize(("bits", "at_once"), [(c.PRINT_BITS, c.AT_ONCE), (9, 3000)])
def test_phrases_and_scores_equal_plain_counting(spark, rows, monkeypatch, bits, at_once):
    """With 9 bits most fingerprints are shared by several phrases."""
    monkeypatch.setattr(c, "PRINT_BITS", bits)
    monkeypatch.setattr(c, "AT_ONCE", at_once)
    docs = spark.createDataFrame([(*x, "", "", "") for x in rows], SCHEMA).repartition(3)
    phrases = c.frequent_phrases(docs, longest=4, least=7)
    counts = _counts(rows, 4)
    want = {k: n for k, n in counts.items() if n >= 7}
    got = phrases.collect()
    assert {(r["lang"], r["phrase"]): r["n"] for r in got} == want
    assert len(got) == len(want)
    assert all(r["words"] == len(r["phrase"].split(" ")) for r in got if r["phrase"])
    scored = {(r["lang"], r["phrase"]): tuple(r)[2:] for r in c.score_phrases(phrases).collect()}
    expected = {}
    for (lang, phrase), a in want.items():
        words = phrase.split(" ")
        if len(words) < 2 or any(_inside(phrase, p) and n >= a for (x, p), n in want.items() if x == lang):
            continue
        parts = [(counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])]) for k in range(1, len(words))]
        n = counts[lang, ""]
        score, k = min((1000 * a * n // (left * right), k) for k, (left, right) in enumerate(parts))
        expected[lang, phrase] = (a, *parts[k], n, score)
    assert scored == expected


def test_scores_of_large_counts_are_exact(spark):
    big = 10**13 + 7
    rows = [("en", 0, "", 9 * big), ("en", 1, "a", big), ("en", 1, "b", big + 1), ("en", 2, "a b", big - 3)]
    found = c.score_phrases(spark.createDataFrame(rows, "lang string, words int, phrase string, n long")).collect()
    assert [r["score"] for r in found] == [1000 * (big - 3) * 9 * big // (big * (big + 1))]


def test_no_texts(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert c.score_phrases(c.frequent_phrases(docs)).count() == 0


def test_document_collocations_of_the_tables(spark, data_root):
    rows = c.document_collocations(spark, f"{data_root}/sf0.01").collect()
    assert all(r["a"] >= c.LEAST and r["l"] >= r["a"] <= r["r"] for r in rows)
    ranks = Counter(r["lang"] for r in rows)
    assert sorted(r["rank"] for r in rows) == sorted(k for n in ranks.values() for k in range(1, n + 1))
