"""Source mixing on small documents made up for the tests, against exact arithmetic."""

from __future__ import annotations

import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tablewright.llm import mixture

SCHEMA = "doc_id long, text string, source string, size string, target string"


@pytest.fixture(scope="module")
def rows():
    r = random.Random(3)
    found = [(i, " ".join("w" * r.randint(1, 4) for _ in range(r.choice([1, 5, 80]))), r.choice("aab")) for i in range(300)]
    found += [(400 + i, " lone word\n and\tmore ", None) for i in range(3)]
    found += [(500, None, "c"), (501, "", "c"), (502, "x " * 3000, "d"), (None, "one two", "a"), (7, "one two", "a"), (7, "one two", "a")]
    return [(*x, "old", "old") for x in found]


def _targets(sizes: dict, weights: dict) -> dict:
    """Shares by exact fractions: whoever exceeds three times its size is set to that."""
    total, full = sum(sizes.values()), set()
    while True:
        free = sum(weights[s] for s in sizes if s not in full)
        left = total - sum(3 * sizes[s] for s in full)
        over = {s for s in sizes if s not in full and Fraction(left * weights[s], free) > 3 * sizes[s]}
        if not over:
            return {s: Fraction(3 * sizes[s]) if s in full else Fraction(left * weights[s], free) for s in sizes}
        full |= over


@pytest.mark.parametrize("range_rows", [mixture.RANGE_ROWS, 20])
def test_mix_meets_targets(spark, rows, monkeypatch, range_rows):
    monkeypatch.setattr(mixture, "RANGE_ROWS", range_rows)
    docs = spark.createDataFrame(rows, SCHEMA)
    names = sorted({s for *_, s, _, _ in rows if s}) + [None]
    weights = {s: i % 3 + 1 for i, s in enumerate(names)}
    mixed = mixture.mix_sources(docs, spark.createDataFrame(list(weights.items()), "source string, weight long"))
    assert mixed.columns == ["doc_id", "text", "source", "size", "source_size", "target", "taken"]
    got = mixed.collect()
    assert sorted(map(str, got)) == sorted(map(str, mixed.repartition(7).collect()))
    assert len(got) == len(rows)
    sizes = dict.fromkeys(names, 0)
    for r in got:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
        assert 0 <= r["taken"] <= 3 * r["size"]
        sizes[r["source"]] += r["size"]
    for s, target in _targets(sizes, weights).items():
        of = [r for r in got if r["source"] == s]
        assert {r["source_size"] for r in of} == {sizes[s]}
        assert all(abs(r["target"] - target) < 1e-6 for r in of)
        assert abs(sum(r["taken"] for r in of) - target) <= 0.5
    texts = mixture.mixed_texts(mixed).collect()
    assert sum(len(re.findall(r"[^\x20\x09-\x0D]+", r["text"])) for r in texts) == sum(r["taken"] for r in got)
    whole = {(r["doc_id"], r["text"]) for r in got}
    assert all(any(i == r["doc_id"] and t and t.startswith(r["text"]) for i, t in whole) for r in texts)


def test_mix_of_nothing_and_sources_without_weight(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = spark.createDataFrame([("b", 2)], "source string, weight long")
    assert mixture.mix_sources(docs.limit(0), weights).count() == 0
    taken = {r["source"]: r["t"] / r["n"] for r in mixture.mix_sources(docs, weights).groupBy("source").agg(F.sum("taken").alias("t"), F.sum("size").alias("n")).collect() if r["n"]}
    assert taken.pop("b") == 3
    assert set(taken.values()) == {0}


def test_places_follow_the_order(spark):
    values = spark.range(1000).select((F.col("id") * 7 % 1000).alias("v")).repartition(5)
    assert all(r["v"] == r["place"] for r in mixture.numbered(values, F.col("v")).collect())


def test_document_mix_of_the_tables(spark, data_root):
    found = mixture.document_mix(spark, f"{data_root}/sf0.001")
    assert found.columns == ["doc_id", "size", "source_size", "target", "taken"]
    sums = found.agg(F.sum("size").alias("size"), F.sum("taken").alias("taken")).first()
    assert abs(sums["size"] - sums["taken"]) <= 10
