"""Basket mining and approximate order analytics over the order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import baskets as bk
from tablewright.operators import sketches as sk
from tablewright.sources.tables import read_table


def product_pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products bought together in at least 100 orders."""
    return bk.product_pair_counts(read_table(spark, base_dir, "order_products"))


def association_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-to-one product rules with support, confidence and lift."""
    return bk.association_rules(read_table(spark, base_dir, "order_products"))


def frequent_itemsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """All product sets in at least 1% of orders."""
    return bk.frequent_itemsets(read_table(spark, base_dir, "order_products"))


def approx_distinct_buyers_per_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct buyers per product."""
    return sk.approx_distinct_buyers(read_table(spark, base_dir, "order_products"), read_table(spark, base_dir, "shop_orders"))


def approx_gap_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate gap quantiles per weekday."""
    return sk.approx_gap_quantiles(read_table(spark, base_dir, "shop_orders"))


def approx_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products holding at least 0.5% of order lines."""
    return sk.heavy_hitters(read_table(spark, base_dir, "order_products"))


def similar_products_by_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product pairs with similar buyer sets (Jaccard >= 0.5), by MinHash."""
    return sk.similar_buyer_sets(read_table(spark, base_dir, "order_products"), read_table(spark, base_dir, "shop_orders"))


# Reference SQL of the pair jobs over the tables registered under their own names, used
# by the tests to check the DataFrame plans with another engine.

PRODUCT_PAIR_COUNTS_SQL = """
WITH items AS (SELECT DISTINCT order_id, product_id FROM order_products)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 100
"""

ASSOCIATION_RULES_SQL = """
WITH items AS (SELECT DISTINCT order_id, product_id FROM order_products),
n AS (SELECT count(DISTINCT order_id) AS n FROM items),
support AS (SELECT product_id, count(*) AS c FROM items GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS antecedent, b.product_id AS consequent, count(*) AS together
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id <> b.product_id
  GROUP BY 1, 2 HAVING count(*) >= 100
)
SELECT p.antecedent, p.consequent, p.together,
       CAST(p.together AS DOUBLE) / (SELECT n FROM n) AS support,
       CAST(p.together AS DOUBLE) / sa.c AS confidence,
       (CAST(p.together AS DOUBLE) / sa.c) / (CAST(sc.c AS DOUBLE) / (SELECT n FROM n)) AS lift
FROM pairs p JOIN support sa ON p.antecedent = sa.product_id JOIN support sc ON p.consequent = sc.product_id
WHERE CAST(p.together AS DOUBLE) / sa.c >= 0.1
"""
