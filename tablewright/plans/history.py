"""Purchase history jobs over the order tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import history as ops
from tablewright.session import fresh_dir
from tablewright.sources.tables import read_table


def reorder_flag_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every purchase's stored reorder flag beside the one rebuilt from the user's orders."""
    return ops.reorder_flags(read_table(spark, base_dir, "shop_orders"), read_table(spark, base_dir, "order_products"))


def product_repurchase_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days until users buy each product again."""
    return ops.repurchase_intervals(read_table(spark, base_dir, "shop_orders"), read_table(spark, base_dir, "order_products"))


def merge_duplicate_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines with one id for each product, next to the written merged catalog and the
    mapping from old to kept ids."""
    work = fresh_dir(spark, "merged_products")
    products = read_table(spark, base_dir, "products")
    ops.same_products(products).write.parquet(os.path.join(work, "mapping"))
    mapping = spark.read.parquet(os.path.join(work, "mapping"))
    kept = mapping.filter("product_id = kept_id").select("product_id")
    products.join(kept, "product_id", "left_semi").write.parquet(os.path.join(work, "products"))
    return ops.merged_lines(read_table(spark, base_dir, "shop_orders"), read_table(spark, base_dir, "order_products"), mapping)


# Reference SQL of these jobs over the order tables registered under their own names.

REORDER_FLAG_REPAIR_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, order_number FROM shop_orders),
bought AS (SELECT DISTINCT user_id, order_number, order_id, product_id FROM order_products JOIN o USING (order_id)),
stored AS (SELECT order_id, product_id, bool_or(reordered_by_user) AS stored_flag FROM order_products GROUP BY ALL)
SELECT b.order_id, b.product_id, b.user_id, s.stored_flag,
       EXISTS (SELECT 1 FROM bought e WHERE e.user_id = b.user_id AND e.product_id = b.product_id
               AND e.order_number < b.order_number) AS rebuilt_flag
FROM bought b JOIN stored s ON s.order_id = b.order_id AND s.product_id = b.product_id
"""

PRODUCT_REPURCHASE_INTERVALS_SQL = """
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS place
  FROM (SELECT DISTINCT order_id, user_id, order_number, days_since_prior_order AS gap FROM shop_orders)
),
bought AS (SELECT DISTINCT user_id, place, product_id FROM order_products JOIN o USING (order_id)),
steps AS (
  SELECT *, lag(place) OVER (PARTITION BY user_id, product_id ORDER BY place) AS earlier FROM bought
),
intervals AS (
  SELECT s.product_id, s.user_id, s.place, CASE WHEN count(*) = count(o.gap) THEN sum(o.gap) END AS days
  FROM steps s JOIN o ON o.user_id = s.user_id AND o.place > s.earlier AND o.place <= s.place
  GROUP BY ALL
)
SELECT product_id, count(days) AS intervals, count(DISTINCT user_id) AS users,
       CAST(sum(days) AS DOUBLE) / count(days) AS mean_days, median(CAST(days AS DOUBLE)) AS median_days
FROM intervals WHERE days IS NOT NULL GROUP BY product_id
"""

MERGE_DUPLICATE_PRODUCTS_SQL = r"""
WITH o AS (SELECT DISTINCT order_id, user_id, order_number FROM shop_orders),
named AS (SELECT product_id, lower(regexp_replace(product_name, '^\s+|\s+$', '', 'g')) AS name FROM products),
kept AS (
  SELECT product_id, CASE WHEN name <> '' THEN min(product_id) OVER (PARTITION BY name) ELSE product_id END AS kept_id FROM named
),
merged AS (
  SELECT order_id, user_id, order_number, kept_id, list_sort(list(DISTINCT product_id)) AS old_ids, min(add_to_cart_order) AS place
  FROM order_products JOIN kept USING (product_id) JOIN o USING (order_id) GROUP BY ALL
)
SELECT order_id, kept_id AS product_id, old_ids, place AS add_to_cart_order,
       order_number > min(order_number) OVER (PARTITION BY user_id, kept_id) AS reordered_by_user
FROM merged
"""
