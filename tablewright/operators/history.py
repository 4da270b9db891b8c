"""What users bought before: repeat purchases, the time between them, and products entered
under several ids.

All of it looks at one user's purchases of one product in order. They are brought together
once and read with window functions, instead of joining the order lines with themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.text import strip_ws
from tablewright.operators.orders import distinct_orders
from tablewright.session import partitions_for


def _bought_before(product: str) -> Column:
    """Whether the row's user has an order with a lower number that holds the product."""
    same = Window.partitionBy("user_id", product)
    return F.coalesce(F.col("order_number") > F.min("order_number").over(same), F.lit(False))


def reorder_flags(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """``(order_id, product_id, user_id, stored_flag, rebuilt_flag)``: the stored reorder flag of
    each purchase beside the one that the user's own orders give.

    Of several lines for one purchase a true flag wins over a false one, and that over none.
    Lines without an order drop out.
    """
    purchases = lines.groupBy("order_id", "product_id").agg(F.max("reordered_by_user").alias("stored_flag"))
    placed = distinct_orders(orders.select("order_id", "user_id", "order_number"))
    return purchases.join(placed, "order_id").select(
        "order_id", "product_id", "user_id", "stored_flag", _bought_before("product_id").alias("rebuilt_flag")
    )


def repurchase_intervals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """``(product_id, intervals, users, mean_days, median_days)``: the days until a user buys a
    product again.

    Running sums along each user's orders turn every interval into a difference of two sums.
    A running count of missing gaps tells which intervals are unknown; those are left out.
    """
    in_order = Window.partitionBy("user_id").orderBy("order_number", "order_id").rowsBetween(Window.unboundedPreceding, 0)
    gap = F.col("days_since_prior_order")
    placed = distinct_orders(orders.select("order_id", "user_id", "order_number", "days_since_prior_order")).select(
        "order_id", "user_id", "order_number",
        F.coalesce(F.sum(gap).over(in_order), F.lit(0)).alias("day"),
        F.count_if(gap.isNull()).over(in_order).alias("unknown"),
    )
    purchases = lines.select("order_id", "product_id").distinct().join(placed, "order_id")
    again = Window.partitionBy("user_id", "product_id").orderBy("order_number", "order_id")
    days = F.when(F.col("unknown") == F.lag("unknown").over(again), F.col("day") - F.lag("day").over(again))
    found = purchases.select("user_id", "product_id", "order_number", "order_id", days.alias("days"))
    earlier = F.count("days").over(again.rowsBetween(Window.unboundedPreceding, -1))
    known = found.withColumn("new_user", earlier == 0).filter(F.col("days").isNotNull())
    # Equal intervals are counted first, so even the hottest product brings few rows.
    counts = known.groupBy("product_id", "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("new_user").alias("users"))
    return counts.groupBy("product_id").agg(
        F.sum("n").alias("intervals"),
        F.sum("users").alias("users"),
        (F.sum(F.col("days") * F.col("n")).cast("double") / F.sum("n")).alias("mean_days"),
        F.percentile(F.col("days").cast("double"), F.lit(0.5), F.col("n")).alias("median_days"),
    )


def same_products(products: DataFrame) -> DataFrame:
    """``(product_id, kept_id)``: products whose names are equal without outer white space and
    case share the smallest id. Products without a name are kept as they are."""
    name = F.lower(strip_ws(F.col("product_name")))
    named = products.select("product_id", F.when(name != "", name).alias("name"))
    kept = named.filter("name IS NOT NULL").groupBy("name").agg(F.min("product_id").alias("kept_id"))
    return named.join(kept, "name", "left").select("product_id", F.coalesce("kept_id", "product_id").alias("kept_id"))


def merged_lines(orders: DataFrame, lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """``(order_id, product_id, old_ids, add_to_cart_order, reordered_by_user)``: one line per order
    and kept product, from all lines with an id that ``mapping`` gives to it. The reorder flag
    is built anew from the user's orders."""
    parts = partitions_for(lines)
    placed = distinct_orders(orders.select("order_id", "user_id", "order_number"), parts)
    dealt = lines.select("order_id", "product_id", "add_to_cart_order").repartition(parts, "order_id")
    # All of a user's lines are brought together while they are short; the rest needs no other shuffle.
    known = dealt.join(placed, "order_id").join(mapping, "product_id").repartition(parts, "user_id")
    merged = known.groupBy("user_id", "order_id", "order_number", "kept_id").agg(
        F.array_sort(F.collect_set("product_id")).alias("old_ids"), F.min("add_to_cart_order").alias("add_to_cart_order")
    )
    return merged.select(
        "order_id", F.col("kept_id").alias("product_id"), "old_ids", "add_to_cart_order",
        _bought_before("kept_id").alias("reordered_by_user"),
    )
