"""Large inputs are dealt out in parts of bounded size, however few partitions shuffles have."""

from __future__ import annotations

import re

from tablewright import session
from tablewright.operators import history, ratings, sketches

ORDERS = "order_id long, user_id long, order_number int"
LINES = "order_id long, product_id long, add_to_cart_order int"


def _dealt(df) -> set[tuple[str, int]]:
    """Columns and numbers of the parts that rows are dealt out in."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {(re.sub(r"#\d+L?", "", c), int(n)) for c, n in re.findall(r"hashpartitioning\((.*?), (\d+)\)", plan)}


def _tables(spark):
    orders = spark.createDataFrame([(o, o % 25, o // 25) for o in range(50)], ORDERS)
    return orders, spark.createDataFrame([(o, p, p) for o in range(50) for p in (1, 2)], LINES)


def test_merged_lines_stay_with_their_user(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_A_TASK", 10)
    orders, lines = _tables(spark)
    merged = history.merged_lines(orders, lines, spark.createDataFrame([(1, 1), (2, 1)], "product_id long, kept_id long"))
    assert ("user_id", 10) in _dealt(merged)
    assert not any("kept_id" in columns for columns, _ in _dealt(merged))
    assert {(r["order_id"] >= 25, r["reordered_by_user"]) for r in merged.collect()} == {(False, False), (True, True)}


def test_buyers_are_dealt_out_by_user(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_A_TASK", 10)
    found = sketches.similar_buyer_sets(*reversed(_tables(spark)))
    assert ("user_id", 10) in _dealt(found)
    assert [tuple(r) for r in found.collect()] == [(1, 2, 1.0)]


def test_each_movie_has_one_sketch(spark):
    clean = spark.createDataFrame([(u, m) for u in range(20) for m in range(u % 3 + 1)], "user_id long, movie_id long")
    found = ratings.approx_distinct_raters(clean, 7)
    assert _dealt(found) == {("movie_id", 7)}
    assert {r["movie_id"]: r["raters"] for r in found.collect()} == {0: 20, 1: 13, 2: 6}
