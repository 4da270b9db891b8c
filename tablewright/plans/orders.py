"""Order analytics jobs over the five order tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import orders as ops
from tablewright.sources.tables import read_table


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def weekend_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count orders placed on Saturday or Sunday."""
    return ops.weekend_orders(_t(spark, base_dir, "shop_orders"))


def largest_basket(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest cart position reached in any order."""
    return ops.largest_basket(_t(spark, base_dir, "order_products"))


def mean_order_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average days between a user's consecutive orders."""
    return ops.mean_order_gap(_t(spark, base_dir, "shop_orders"))


def most_popular_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten product names on the most order lines."""
    return ops.most_popular_products(_t(spark, base_dir, "order_products"), _t(spark, base_dir, "products"))


def least_popular_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten products on the fewest order lines, unsold ones included."""
    return ops.least_popular_products(_t(spark, base_dir, "order_products"), _t(spark, base_dir, "products"))


def core_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 20 users by number of quick (<= 7 days), large (position >= 5) orders."""
    return ops.core_customers(_t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "order_products"))


def product_order_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, distinct orders and line share for every catalog product."""
    return ops.product_order_counts(_t(spark, base_dir, "order_products"), _t(spark, base_dir, "products"))


def aisle_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines and distinct buyers per aisle."""
    return ops.aisle_popularity(
        _t(spark, base_dir, "order_products"),
        _t(spark, base_dir, "products"),
        _t(spark, base_dir, "aisles"),
        _t(spark, base_dir, "shop_orders"),
    )


def orders_by_dow_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct orders per weekday and hour."""
    return ops.orders_by_dow_hour(_t(spark, base_dir, "shop_orders"))


def basket_size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per basket size (distinct products per order)."""
    return ops.basket_size_distribution(_t(spark, base_dir, "order_products"))


def department_aisle_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per department and aisle with subtotals and a grand total."""
    return ops.department_aisle_rollup(
        _t(spark, base_dir, "order_products"), _t(spark, base_dir, "products"), _t(spark, base_dir, "departments")
    )


def top_products_per_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five most ordered products of each department."""
    return ops.top_products_per_department(_t(spark, base_dir, "order_products"), _t(spark, base_dir, "products"))


def user_order_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user purchase profile."""
    return ops.user_order_profile(_t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "order_products"))


def order_number_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users reaching each order number and their share of first-order users."""
    return ops.order_number_retention(_t(spark, base_dir, "shop_orders"))


def order_gap_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per whole-day gap."""
    return ops.order_gap_histogram(_t(spark, base_dir, "shop_orders"))


def basket_size_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean basket size and orders per hour of day."""
    return ops.basket_size_by_hour(_t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "order_products"))


def product_cart_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """How early in the cart each product with at least 100 lines is added."""
    return ops.product_cart_position(_t(spark, base_dir, "order_products"), _t(spark, base_dir, "products"))


def reorder_rate_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each product's lines that were reorders."""
    return ops.reorder_rate_by_product(_t(spark, base_dir, "order_products"), _t(spark, base_dir, "products"))


def clean_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines without orphans or repeats, positions renumbered."""
    return ops.clean_order_lines(
        _t(spark, base_dir, "order_products"), _t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "products")
    )


# Reference SQL of most jobs above over tables registered under their own names, used by
# the tests to check the DataFrame plans with an independent engine.

WEEKEND_ORDERS_SQL = """
SELECT count(*) AS order_count FROM shop_orders WHERE order_dow IN (6, 0)
"""

LARGEST_BASKET_SQL = """
SELECT max(add_to_cart_order) AS max_items FROM order_products
"""

MEAN_ORDER_GAP_SQL = """
SELECT CAST(sum(days_since_prior_order) AS DOUBLE) / NULLIF(count(days_since_prior_order), 0) AS avg_days
FROM shop_orders
"""

PRODUCT_ORDER_COUNTS_SQL = """
WITH c AS (
  SELECT product_id, count(*) AS line_count, count(DISTINCT order_id) AS order_count
  FROM order_products GROUP BY product_id
), t AS (
  SELECT sum(c.line_count) AS total FROM c WHERE c.product_id IN (SELECT product_id FROM products)
)
SELECT p.product_id, p.product_name, coalesce(c.line_count, 0) AS line_count,
       coalesce(c.order_count, 0) AS order_count,
       CAST(coalesce(c.line_count, 0) AS DOUBLE) / (SELECT total FROM t) AS share
FROM products p LEFT JOIN c ON p.product_id = c.product_id
"""

ORDERS_BY_DOW_HOUR_SQL = """
SELECT order_dow, order_hour_of_day, count(DISTINCT order_id) AS order_count
FROM shop_orders GROUP BY order_dow, order_hour_of_day
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
SELECT basket_size, count(*) AS order_count
FROM (SELECT order_id, count(DISTINCT product_id) AS basket_size FROM order_products GROUP BY order_id)
GROUP BY basket_size
"""

ORDER_GAP_HISTOGRAM_SQL = """
SELECT CAST(floor(days_since_prior_order) AS INTEGER) AS gap_days, count(*) AS order_count
FROM (SELECT DISTINCT * FROM shop_orders)
WHERE days_since_prior_order IS NOT NULL
GROUP BY 1
"""

BASKET_SIZE_BY_HOUR_SQL = """
SELECT o.order_hour_of_day, count(*) AS orders, avg(CAST(b.basket_size AS DOUBLE)) AS mean_basket
FROM (SELECT DISTINCT * FROM shop_orders) o
JOIN (SELECT order_id, count(DISTINCT product_id) AS basket_size FROM order_products GROUP BY order_id) b
  ON o.order_id = b.order_id
GROUP BY o.order_hour_of_day
"""

PRODUCT_CART_POSITION_SQL = """
SELECT p.product_id, p.product_name, s.lines, s.mean_position, s.first_share
FROM (
  SELECT product_id, count(*) AS lines, avg(CAST(add_to_cart_order AS DOUBLE)) AS mean_position,
         avg(CASE WHEN add_to_cart_order = 1 THEN 1.0 ELSE 0.0 END) AS first_share
  FROM order_products WHERE add_to_cart_order IS NOT NULL
  GROUP BY product_id HAVING count(*) >= 100
) s JOIN products p ON s.product_id = p.product_id
"""

REORDER_RATE_BY_PRODUCT_SQL = """
SELECT p.product_id, p.product_name, s.lines, s.reorders,
       CAST(s.reorders AS DOUBLE) / NULLIF(s.lines, 0) AS reorder_rate
FROM (
  SELECT product_id, count(reordered_by_user) AS lines, count(*) FILTER (WHERE reordered_by_user) AS reorders
  FROM (SELECT DISTINCT * FROM order_products) GROUP BY product_id
) s JOIN products p ON s.product_id = p.product_id
"""

AISLE_POPULARITY_SQL = """
SELECT p.aisle_id, (SELECT min(a.aisle_name) FROM aisles a WHERE a.aisle_id = p.aisle_id) AS aisle_name,
       count(*) AS line_count, count(DISTINCT o.user_id) AS user_count
FROM order_products op
JOIN products p ON op.product_id = p.product_id
JOIN (SELECT DISTINCT order_id, user_id FROM shop_orders) o ON op.order_id = o.order_id
GROUP BY p.aisle_id
"""

TOP_PRODUCTS_PER_DEPARTMENT_SQL = """
SELECT department_id, CAST(rank AS INTEGER) AS rank, product_id, product_name, line_count
FROM (
  SELECT p.department_id, p.product_id, p.product_name, c.line_count,
         row_number() OVER (PARTITION BY p.department_id ORDER BY c.line_count DESC, p.product_id) AS rank
  FROM (SELECT product_id, count(*) AS line_count FROM order_products GROUP BY product_id) c
  JOIN products p ON c.product_id = p.product_id
  WHERE p.department_id IS NOT NULL
) WHERE rank <= 5
"""

ORDER_NUMBER_RETENTION_SQL = """
SELECT order_number, count(DISTINCT user_id) AS users,
       CAST(count(DISTINCT user_id) AS DOUBLE)
         / NULLIF((SELECT count(DISTINCT user_id) FROM shop_orders WHERE order_number = 1), 0) AS retention
FROM shop_orders GROUP BY order_number
"""

CLEAN_ORDER_LINES_SQL = """
WITH kept AS (
  SELECT order_id, product_id, min(add_to_cart_order) AS old_position, bool_or(reordered_by_user) AS reordered_by_user
  FROM order_products
  WHERE order_id IN (SELECT order_id FROM shop_orders) AND product_id IN (SELECT product_id FROM products)
  GROUP BY 1, 2
)
SELECT order_id, product_id,
       CAST(row_number() OVER (PARTITION BY order_id ORDER BY old_position NULLS LAST, product_id) AS INTEGER)
         AS add_to_cart_order,
       old_position, reordered_by_user
FROM kept
"""

DEPARTMENT_AISLE_ROLLUP_SQL = """
WITH lp AS (
  SELECT p.department_id, p.aisle_id FROM order_products op JOIN products p ON op.product_id = p.product_id
), total AS (SELECT count(*) AS n FROM lp),
levels AS (
  SELECT 'aisle' AS level, department_id, aisle_id, count(*) AS line_count FROM lp GROUP BY department_id, aisle_id
  UNION ALL
  SELECT 'department', department_id, NULL, count(*) FROM lp GROUP BY department_id
  UNION ALL
  SELECT 'total', NULL, NULL, count(*) FROM lp
)
SELECT l.level, l.department_id,
       (SELECT min(d.department_name) FROM departments d WHERE d.department_id = l.department_id) AS department_name,
       l.aisle_id, l.line_count, CAST(l.line_count AS DOUBLE) / (SELECT n FROM total) AS share
FROM levels l
"""

USER_ORDER_PROFILE_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_products),
per_order AS (
  SELECT l.order_id, count(DISTINCT l.product_id) AS basket,
         count(*) FILTER (WHERE l.reordered_by_user) AS reorders, count(l.reordered_by_user) AS flagged
  FROM l GROUP BY l.order_id
),
from_lines AS (
  SELECT o.user_id, avg(CAST(p.basket AS DOUBLE)) AS mean_basket, sum(p.reorders) AS reorders, sum(p.flagged) AS flagged
  FROM per_order p JOIN o ON p.order_id = o.order_id GROUP BY o.user_id
),
dow AS (
  SELECT user_id, CAST(arg_max(order_dow, n * 10 - order_dow) AS INTEGER) AS top_dow
  FROM (SELECT user_id, order_dow, count(*) AS n FROM o WHERE order_dow IS NOT NULL GROUP BY 1, 2)
  GROUP BY user_id
)
SELECT u.user_id, u.orders, u.mean_gap, f.mean_basket,
       CAST(f.reorders AS DOUBLE) / NULLIF(f.flagged, 0) AS reorder_share, d.top_dow
FROM (SELECT user_id, count(*) AS orders, avg(CAST(days_since_prior_order AS DOUBLE)) AS mean_gap FROM o GROUP BY user_id) u
LEFT JOIN from_lines f ON u.user_id = f.user_id
LEFT JOIN dow d ON u.user_id = d.user_id
"""
