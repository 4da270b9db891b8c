"""Movies liked together, on made-up likes with very active users and very different fan counts."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from math import sqrt

import pytest
from pyspark.sql import functions as F

from tablewright.operators import liking


@pytest.mark.parametrize("block", [liking.BLOCK, 7])
def test_partners_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(liking, "BLOCK", block)
    r = random.Random(6)
    likes = {(u, m) for u in range(400) for m in range(60) if r.random() < (0.9 if m < 3 else 0.3 if m < 10 else 0.02)}
    likes |= {(u, m) for u in (1000, 1001) for m in range(60)}  # users who like everything
    likes |= {(u, m) for u in range(2000, 2006) for m in (100, 101, 102)}
    fans, both = Counter(m for _, m in likes), Counter()
    by_user = {}
    for u, m in likes:
        by_user.setdefault(u, []).append(m)
    for movies in by_user.values():
        both.update((a, b) for a in movies for b in movies if a != b)
    want = []
    for a in fans:
        near = sorted((-Fraction(n * n, fans[b]), b, n) for (x, b), n in both.items() if x == a and n >= 5)[:5]
        want += [(a, k, b, n, n / sqrt(fans[a] * fans[b])) for k, (_, b, n) in enumerate(near, 1)]
    found = liking.liked_together(spark.createDataFrame(sorted(likes), "user_id long, movie_id long")).collect()
    assert sorted(tuple(x)[:4] for x in found) == sorted(w[:4] for w in want)
    scores = {w[:2]: w[4] for w in want}
    assert all(abs(x["score"] - scores[x["movie_id"], x["rank"]]) < 1e-12 for x in found)


def test_close_fractions_sort_exactly(spark):
    near = [(10**16 + 1, 10**9), (10**16, 10**9), (10**16, 10**9 - 1), (2 * 10**8, 2 * 10**9), (10**8, 10**9)]
    rows = spark.createDataFrame(near, "p long, q long").withColumn("e", liking._exact(F.col("p"), F.col("q")))
    got = [(r["p"], r["q"]) for r in rows.orderBy("e", "q").collect()]
    assert got == sorted(near, key=lambda x: (Fraction(*x), x[1]))


def test_no_likes(spark):
    assert liking.liked_together(spark.createDataFrame([], "user_id long, movie_id long")).count() == 0
