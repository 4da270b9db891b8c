"""Order analytics on small handwritten tables."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest

from tablewright import session
from tablewright.operators import orders as ops

PRODUCTS = [(1, "Milk", 1, 1), (2, "Milk", 1, 1), (3, "Tea", 2, 1), (4, "Salt", 2, None)]
ORDERS = [
    (10, 1, "prior", 1, 0, 8, None),
    (11, 1, "prior", 2, 6, 9, Decimal("7.00")),
    (12, 1, "train", 3, 3, 9, Decimal("7.01")),
    (13, 2, "train", 1, None, None, None),
]
LINES = [(10, 1, 5, False), (11, 1, 5, True), (11, 2, 6, False), (11, 3, 4, None), (12, 3, 5, True)]

P_SCHEMA = "product_id long, product_name string, aisle_id long, department_id long"
O_SCHEMA = (
    "order_id long, user_id long, eval_set string, order_number int, order_dow int, "
    "order_hour_of_day int, days_since_prior_order decimal(6,2)"
)
L_SCHEMA = "order_id long, product_id long, add_to_cart_order int, reordered_by_user boolean"


@pytest.fixture
def tables(spark):
    return (
        spark.createDataFrame(PRODUCTS, P_SCHEMA),
        spark.createDataFrame(ORDERS, O_SCHEMA),
        spark.createDataFrame(LINES, L_SCHEMA),
    )


def test_weekend_orders_skips_null_weekday(tables):
    _, orders, _ = tables
    assert ops.weekend_orders(orders).first()["order_count"] == 2


def test_weekend_orders_counts_exact_copies(spark, tables):
    _, orders, _ = tables
    doubled = orders.unionByName(orders.filter("order_id = 11"))
    assert ops.weekend_orders(doubled).first()["order_count"] == 3


def test_largest_basket_is_a_position(tables):
    assert ops.largest_basket(tables[2]).first()["max_items"] == 6


def test_mean_gap_ignores_nulls(tables):
    assert ops.mean_order_gap(tables[1]).first()["avg_days"] == pytest.approx(7.005)


def test_empty_inputs(spark):
    orders = spark.createDataFrame([], O_SCHEMA)
    lines = spark.createDataFrame([], L_SCHEMA)
    assert ops.weekend_orders(orders).first()["order_count"] == 0
    assert ops.largest_basket(lines).first()["max_items"] is None
    assert ops.mean_order_gap(orders).first()["avg_days"] is None


def test_most_popular_merges_names(tables):
    products, _, lines = tables
    rows = [tuple(r) for r in ops.most_popular_products(lines, products).collect()]
    assert rows == [("Milk", 3), ("Tea", 2)]


def test_least_popular_includes_unsold_and_breaks_ties_by_id(tables):
    products, _, lines = tables
    rows = [tuple(r) for r in ops.least_popular_products(lines, products).collect()]
    assert rows == [("Salt", 4, 0), ("Milk", 2, 1), ("Milk", 1, 2), ("Tea", 3, 2)]


def test_core_customers_inclusive_bounds_and_single_count(tables):
    _, orders, lines = tables
    rows = [tuple(r) for r in ops.core_customers(orders, lines, min_orders=1).collect()]
    assert rows == [(1, 1)]


def test_core_customers_default_threshold(spark):
    orders, lines = [], []
    for user, n in ((1, 10), (2, 9)):
        for i in range(n):
            oid = user * 100 + i
            orders.append((oid, user, "prior", i + 1, 1, 1, Decimal("3.00")))
            lines.append((oid, 7, 5, True))
            lines.append((oid, 8, 6, True))
    orders.append(orders[0])  # an exact copy counts once
    o = spark.createDataFrame(orders, O_SCHEMA)
    lnz = spark.createDataFrame(lines, L_SCHEMA)
    assert [tuple(r) for r in ops.core_customers(o, lnz).collect()] == [(1, 10)]


def test_product_order_counts_share(tables):
    products, _, lines = tables
    rows = {r["product_id"]: r for r in ops.product_order_counts(lines, products).collect()}
    assert rows[4]["line_count"] == 0 and rows[4]["order_count"] == 0
    assert rows[1]["line_count"] == 2 and rows[1]["share"] == pytest.approx(2 / 5)


def test_basket_size_distribution_counts_distinct_products(spark, tables):
    _, _, lines = tables
    dup = lines.unionByName(lines.filter("order_id = 11 and product_id = 1"))
    rows = {r["basket_size"]: r["order_count"] for r in ops.basket_size_distribution(dup).collect()}
    assert rows == {1: 2, 3: 1}


def test_rollup_levels(spark, tables):
    products, _, lines = tables
    deps = spark.createDataFrame([(1, "dairy")], "department_id long, department_name string")
    rows = {(r["level"], r["department_id"], r["aisle_id"]): r["line_count"] for r in ops.department_aisle_rollup(lines, products, deps).collect()}
    assert rows[("total", None, None)] == 5
    assert rows[("department", 1, None)] == 5
    assert rows[("aisle", 1, 1)] == 3


def test_clean_order_lines_renumbers(spark):
    lines = spark.createDataFrame(
        [(1, 5, 3, None), (1, 5, 2, False), (1, 5, 2, True), (1, 6, None, False), (1, 7, 9, True), (1, 99, 1, True)],
        L_SCHEMA,
    )
    orders = spark.createDataFrame([(1, 1, "prior", 1, 1, 1, None)], O_SCHEMA)
    products = spark.createDataFrame([(5, "a", 1, 1), (6, "b", 1, 1), (7, "c", 1, 1)], P_SCHEMA)
    rows = {r["product_id"]: tuple(r) for r in ops.clean_order_lines(lines, orders, products).collect()}
    assert rows[5] == (1, 5, 1, 2, True)
    assert rows[7] == (1, 7, 2, 9, True)
    assert rows[6] == (1, 6, 3, None, False)
    assert 99 not in rows


def test_user_profile(tables):
    _, orders, lines = tables
    rows = {r["user_id"]: r for r in ops.user_order_profile(orders, lines).collect()}
    assert rows[1]["orders"] == 3
    assert rows[1]["mean_basket"] == pytest.approx((1 + 3 + 1) / 3)
    assert rows[1]["reorder_share"] == pytest.approx(2 / 4)
    assert rows[2]["mean_basket"] is None and rows[2]["top_dow"] is None


def test_order_gap_histogram_floors(tables):
    rows = {r["gap_days"]: r["order_count"] for r in ops.order_gap_histogram(tables[1]).collect()}
    assert rows == {7: 2}


def test_no_python_udf_or_cartesian_product(tables):
    products, orders, lines = tables
    for df in (ops.core_customers(orders, lines), ops.least_popular_products(lines, products)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan
    

def test_lines_of_orders_are_dealt_out_in_bounded_parts(spark, monkeypatch, capsys):
    monkeypatch.setattr(session, "ROWS_A_TASK", 50)
    lines = spark.range(1000).selectExpr(
        "id div 4 AS order_id", "id % 4 AS product_id", "CAST(id % 4 AS INT) AS add_to_cart_order", "true AS reordered_by_user"
    )
    placed = spark.range(250).selectExpr("id AS order_id", "id % 9 AS user_id", "1 AS order_dow", "7 AS days_since_prior_order")
    products = spark.range(4).selectExpr("id AS product_id", "id % 2 AS aisle_id")
    jobs = [
        ops.clean_order_lines(lines, placed, products),
        ops.user_order_profile(placed, lines),
        ops.aisle_popularity(lines, products, spark.range(2).selectExpr("id AS aisle_id", "'a' AS aisle_name"), placed),
        ops.basket_sizes(lines),
    ]
    for job in jobs:
        job.explain()
        assert re.search(r"hashpartitioning\(order_id#\d+L?, 20\)", capsys.readouterr().out)
