"""Approximate jobs against exact answers on the sf0.01 tables, within their stated error."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tablewright.functions import lines as L
from tablewright.operators.orders import distinct_orders
from tablewright.plans import baskets, movies
from tablewright.sources.tables import read_lines_table, read_table


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def _within(est, exact, share95=0.05, share_all=0.15, small=100):
    errs = [abs(est[k] - v) / v for k, v in exact.items()]
    assert set(est) == set(exact)
    assert sum(e <= share95 for e in errs) >= 0.95 * len(errs)
    assert max(errs) <= share_all
    assert all(abs(est[k] - v) / v <= 0.05 for k, v in exact.items() if v <= small)


def test_distinct_raters(spark, sf):
    clean = L.clean_ratings(read_lines_table(spark, sf, "rating_lines"))
    exact = {r[0]: r[1] for r in clean.groupBy("movie_id").agg(F.count_distinct("user_id")).collect()}
    est = {r["movie_id"]: r["raters"] for r in movies.approx_distinct_raters_per_movie(spark, sf).collect()}
    _within(est, exact)


def test_distinct_buyers(spark, sf):
    lines = read_table(spark, sf, "order_products")
    buyers = distinct_orders(read_table(spark, sf, "shop_orders").select("order_id", "user_id"))
    exact = {
        r[0]: r[1]
        for r in lines.join(buyers, "order_id").groupBy("product_id").agg(F.count_distinct("user_id")).collect()
    }
    est = {r["product_id"]: r["buyers"] for r in baskets.approx_distinct_buyers_per_product(spark, sf).collect()}
    _within(est, exact)


def _rank_ok(values, got, q, slack):
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(q * n))
    lo = [i + 1 for i, v in enumerate(values) if v == got]
    assert lo, f"{got} is not a value of the group"
    assert min(abs(r - target) for r in lo) <= max(1, slack * n)


def test_gap_quantiles(spark, sf):
    orders = distinct_orders(read_table(spark, sf, "shop_orders")).filter("days_since_prior_order is not null")
    groups = {}
    for r in orders.select("order_dow", "days_since_prior_order").collect():
        groups.setdefault(r[0], []).append(float(r[1]))
    for row in baskets.approx_gap_quantiles(spark, sf).collect():
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            _rank_ok(groups[row["order_dow"]], row[col], q, 0.01)


def test_median_ratings(spark, sf):
    clean = L.clean_ratings(read_lines_table(spark, sf, "rating_lines"))
    groups = {}
    for r in clean.select("movie_id", "rating").collect():
        groups.setdefault(r[0], []).append(r[1])
    got = {r["movie_id"]: r for r in movies.approx_median_rating_per_movie(spark, sf).collect()}
    assert set(got) == {m for m, v in groups.items() if len(v) >= 20}
    for m, row in got.items():
        _rank_ok(groups[m], row["median"], 0.5, 0.01)
        _rank_ok(groups[m], row["p90"], 0.9, 0.01)


def test_heavy_hitters(spark, sf):
    lines = read_table(spark, sf, "order_products")
    total = lines.count()
    exact = {r[0]: r[1] for r in lines.groupBy("product_id").count().collect()}
    got = {r["product_id"]: r["est_count"] for r in baskets.approx_top_products(spark, sf).collect()}
    assert {p for p, c in exact.items() if c >= 0.005 * total} <= set(got)
    assert all(exact[p] >= 0.004 * total and abs(c - exact[p]) <= 0.001 * total for p, c in got.items())
    assert 24 in got


def test_similar_products(spark, sf):
    lines = read_table(spark, sf, "order_products")
    buyers = distinct_orders(read_table(spark, sf, "shop_orders").select("order_id", "user_id"))
    sets = {}
    for r in lines.join(buyers, "order_id").select("product_id", "user_id").distinct().collect():
        sets.setdefault(r[0], set()).add(r[1])
    sets = {p: s for p, s in sets.items() if len(s) >= 20}
    got = {(r["product_a"], r["product_b"]): r["est_similarity"] for r in baskets.similar_products_by_buyers(spark, sf).collect()}
    exact = {}
    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            exact[(a, b)] = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    strong = [k for k, v in exact.items() if v >= 0.6]
    assert sum(k in got for k in strong) >= 0.9 * len(strong)
    for k, est in got.items():
        assert exact[k] >= 0.4 and abs(est - exact[k]) <= 0.1


def test_sample_per_movie(spark, sf):
    clean = L.clean_ratings(read_lines_table(spark, sf, "rating_lines"))
    counts = {r[0]: r[1] for r in clean.groupBy("movie_id").count().collect()}
    sample = movies.ratings_sample_by_movie(spark, sf)
    got = {r[0]: r[1] for r in sample.groupBy("movie_id").count().collect()}
    assert got == {m: min(100, n) for m, n in counts.items()}
    keyed = clean.select("user_id", "movie_id", "rating", "rated_at")
    assert sample.exceptAll(keyed).count() == 0
