"""Basket mining and sketches against brute force on small baskets."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from tablewright.operators import baskets as bk
from tablewright.operators import sketches as sk


def _baskets(seed=3, n=300):
    rnd = random.Random(seed)
    out = {}
    for o in range(n):
        size = rnd.randint(1, 6)
        items = {1} if rnd.random() < 0.6 else set()
        items |= {rnd.choice([2, 3, 4, 5, 6, 7, 8]) for _ in range(size)}
        out[o] = items
    return out


def _lines(spark, baskets):
    rows = [(o, p, i + 1, None) for o, items in baskets.items() for i, p in enumerate(sorted(items))]
    rows += rows[:5]  # exact repeats count once
    return spark.createDataFrame(rows, "order_id long, product_id long, add_to_cart_order int, reordered_by_user boolean")


def test_pair_counts_match_brute_force(spark):
    b = _baskets()
    pairs = Counter(p for items in b.values() for p in itertools.combinations(sorted(items), 2))
    expected = {k: v for k, v in pairs.items() if v >= 40}
    got = {(r["product_a"], r["product_b"]): r["orders"] for r in bk.product_pair_counts(_lines(spark, b), 40).collect()}
    assert got == expected


def test_frequent_itemsets_match_brute_force(spark):
    b = _baskets()
    bound = bk.min_order_count(len(b), 0.07)
    counts = Counter()
    for items in b.values():
        for k in range(1, len(items) + 1):
            for s in itertools.combinations(sorted(items), k):
                counts[s] += 1
    expected = {s: c for s, c in counts.items() if c >= bound}
    got = {tuple(r["items"]): r["freq"] for r in bk.frequent_itemsets(_lines(spark, b), 0.07).collect()}
    assert got == expected


def test_min_order_count_is_exact():
    assert bk.min_order_count(700, 0.01) == 7
    assert bk.min_order_count(701, 0.01) == 8


def test_heavy_hitters_exact(spark):
    b = _baskets()
    lines = _lines(spark, b)
    total = lines.count()
    counts = Counter(r["product_id"] for r in lines.collect())
    got = {r["product_id"]: r["est_count"] for r in sk.heavy_hitters(lines, 0.2).collect()}
    assert got == {p: c for p, c in counts.items() if c >= 0.2 * total}
