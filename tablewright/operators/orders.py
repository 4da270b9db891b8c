"""Order and basket analytics over ``shop_orders``, ``order_products``, ``products``,
``aisles`` and ``departments``.

Design rules used throughout:

- Order lines are the big, growing table. Every aggregate over them is written so that
  Spark's partial (map-side) aggregation shrinks them before the shuffle; the hot product
  then costs one partial row per map task, not a skewed reduce task. Aggregates per order
  shrink little that way; their lines are dealt out by order first, in bounded parts.
- Lines are counted per ``product_id`` *before* joining the product catalog, so the join
  sees one row per product instead of one per line.
- Joins are left to the planner: adaptive execution broadcasts a side only when its
  measured size is under the broadcast threshold and falls back to a shuffle otherwise.
- ``shop_orders`` may hold exact copies of a row. Equal ``order_id`` means equal rows, so
  ``dropDuplicates(["order_id"])`` collapses them while leaving the data hash-partitioned
  by ``order_id`` for the joins that follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import partitions_for

WEEKEND_DAYS = (6, 0)  # Saturday and Sunday, with Sunday as day 0


def distinct_orders(orders: DataFrame, parts: int | None = None) -> DataFrame:
    """One row per ``order_id``; repeated order rows are exact copies. With ``parts``, orders are
    dealt out by id in so many parts."""
    dealt = orders.repartition(parts, "order_id") if parts else orders
    return dealt.dropDuplicates(["order_id"])


def line_counts(lines: DataFrame) -> DataFrame:
    """``(product_id, line_count)``: order lines per product, repeated rows included."""
    return lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("line_count"))


def weekend_orders(orders: DataFrame, days: tuple[int, ...] = WEEKEND_DAYS) -> DataFrame:
    """Number of order rows placed on the given weekdays; a null weekday does not pass."""
    return orders.filter(F.col("order_dow").isin(*days)).agg(F.count(F.lit(1)).alias("order_count"))


def largest_basket(lines: DataFrame) -> DataFrame:
    """Highest cart position reached in any order (a position, not a line count)."""
    return lines.agg(F.max("add_to_cart_order").cast("int").alias("max_items"))


def mean_order_gap(orders: DataFrame) -> DataFrame:
    """Exact sum of the non-null gaps divided by their number, as a double."""
    gap = F.col("days_since_prior_order")
    return orders.agg(
        F.try_divide(F.sum(gap).cast("double"), F.count(gap).cast("double")).alias("avg_days")
    )


def most_popular_products(lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product names on the most order lines.

    Products sharing a name merge into one group; lines of unknown products drop out.
    Ties go to the smaller name, with the null name last.
    """
    per_product = line_counts(lines).join(products.select("product_id", "product_name"), "product_id")
    return (
        per_product.groupBy("product_name")
        .agg(F.sum("line_count").cast("long").alias("order_count"))
        .orderBy(F.desc("order_count"), F.asc_nulls_last("product_name"))
        .limit(k)
    )


def least_popular_products(lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products (by name and id) on the fewest lines, unsold products at 0."""
    counts = line_counts(lines)
    return (
        products.select("product_name", "product_id")
        .join(counts, "product_id", "left")
        .select("product_name", "product_id", F.coalesce("line_count", F.lit(0)).alias("order_count"))
        .orderBy(F.asc("order_count"), F.asc("product_id"))
        .limit(k)
    )


def qualifying_orders(orders: DataFrame, lines: DataFrame, max_gap: float, min_position: int) -> DataFrame:
    """``(order_id, user_id)`` of orders within ``max_gap`` days of the previous one that
    reached cart position ``min_position``; each order once."""
    late_lines = (
        lines.filter(F.col("add_to_cart_order") >= min_position).select("order_id").distinct()
    )
    quick_orders = distinct_orders(
        orders.filter(F.col("days_since_prior_order") <= F.lit(max_gap)).select("order_id", "user_id")
    )
    return quick_orders.join(late_lines, "order_id", "left_semi")


def core_customers(
    orders: DataFrame,
    lines: DataFrame,
    max_gap: float = 7,
    min_position: int = 5,
    min_orders: int = 10,
    k: int | None = 20,
) -> DataFrame:
    """Users with at least ``min_orders`` quick, large orders, most first.

    ``orders_placed`` counts distinct qualifying orders per user. With ``k=None`` every
    qualifying user is returned (the form published as a view or a snapshot).
    """
    per_user = (
        qualifying_orders(orders, lines, max_gap, min_position)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("orders_placed"))
        .filter(F.col("orders_placed") >= min_orders)
        .orderBy(F.desc("orders_placed"), F.asc("user_id"))
    )
    return per_user.limit(k) if k is not None else per_user


def product_order_counts(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, distinct orders and share of all known-product lines, for every product."""
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.count_distinct("order_id").alias("order_count")
    )
    catalog = products.select("product_id", "product_name")
    joined = catalog.join(per_product, "product_id", "left").select(
        "product_id",
        "product_name",
        F.coalesce("line_count", F.lit(0)).alias("line_count"),
        F.coalesce("order_count", F.lit(0)).alias("order_count"),
    )
    # The total is a plain count of the lines of known products: a second scan of the
    # product column with a partial count, cheaper than repeating the distinct counts.
    total = lines.select("product_id").join(catalog.select("product_id"), "product_id", "left_semi").agg(
        F.count(F.lit(1)).cast("double")
    )
    return joined.withColumn("share", F.try_divide(F.col("line_count").cast("double"), total.scalar()))


def aisle_popularity(lines: DataFrame, products: DataFrame, aisles: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines and distinct buying users per aisle of the products bought."""
    per_order_aisle = (
        lines.select("order_id", "product_id")
        .join(products.select("product_id", "aisle_id"), "product_id")
        .repartition(partitions_for(lines), "order_id")
        .groupBy("order_id", "aisle_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    buyers = distinct_orders(orders.select("order_id", "user_id"))
    per_aisle = (
        per_order_aisle.join(buyers, "order_id")
        .groupBy("aisle_id")
        .agg(F.sum("lines").cast("long").alias("line_count"), F.count_distinct("user_id").alias("user_count"))
    )
    names = aisles.groupBy("aisle_id").agg(F.min("aisle_name").alias("aisle_name"))
    return per_aisle.join(names, "aisle_id", "left").select("aisle_id", "aisle_name", "line_count", "user_count")


def orders_by_dow_hour(orders: DataFrame) -> DataFrame:
    """Distinct orders per (weekday, hour); a null value is its own group."""
    return (
        distinct_orders(orders.select("order_id", "order_dow", "order_hour_of_day"))
        .groupBy("order_dow", "order_hour_of_day")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )


def basket_sizes(lines: DataFrame) -> DataFrame:
    """``(order_id, basket_size)``: distinct products per order with lines."""
    dealt = lines.select("order_id", "product_id").repartition(partitions_for(lines), "order_id")
    return dealt.groupBy("order_id").agg(F.count_distinct("product_id").alias("basket_size"))


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """Number of orders for each basket size."""
    return basket_sizes(lines).groupBy("basket_size").agg(F.count(F.lit(1)).alias("order_count"))


def department_aisle_rollup(
    lines: DataFrame, products: DataFrame, departments: DataFrame
) -> DataFrame:
    """Line counts per (department, aisle), per department and in total, with shares.

    A null id from ``products`` is a real group; ``level`` tells it from a subtotal.
    """
    per_product = line_counts(lines).join(
        products.select("product_id", "department_id", "aisle_id"), "product_id"
    )
    rolled = per_product.rollup("department_id", "aisle_id").agg(
        F.sum("line_count").cast("long").alias("line_count"), F.grouping_id().alias("gid")
    )
    level = (
        F.when(F.col("gid") == 0, F.lit("aisle"))
        .when(F.col("gid") == 1, F.lit("department"))
        .otherwise(F.lit("total"))
    )
    total = per_product.agg(F.sum("line_count").cast("double"))
    names = departments.groupBy("department_id").agg(F.min("department_name").alias("department_name"))
    return (
        rolled.select(
            level.alias("level"), "department_id", "aisle_id", "line_count"
        )
        .join(names, "department_id", "left")
        .select(
            "level",
            "department_id",
            "department_name",
            "aisle_id",
            "line_count",
            F.try_divide(F.col("line_count").cast("double"), total.scalar()).alias("share"),
        )
    )


def top_products_per_department(lines: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with most lines in each department; ties to the smaller id."""
    per_product = line_counts(lines).join(
        products.filter(F.col("department_id").isNotNull()).select("product_id", "product_name", "department_id"),
        "product_id",
    )
    order = Window.partitionBy("department_id").orderBy(F.desc("line_count"), F.asc("product_id"))
    return (
        per_product.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("department_id", F.col("rank").cast("int"), "product_id", "product_name", "line_count")
    )


def user_order_profile(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per user: orders, mean gap, mean basket, reorder share and the busiest weekday."""
    uniq_orders = distinct_orders(orders)
    # Exact copies are collapsed after partitioning by order, so the per-order
    # aggregate below needs no second shuffle.
    per_order = (
        lines.repartition(partitions_for(lines), "order_id")
        .dropDuplicates()
        .groupBy("order_id")
        .agg(
            F.count_distinct("product_id").alias("basket"),
            F.count_if(F.col("reordered_by_user")).alias("reorders"),
            F.count("reordered_by_user").alias("flagged"),
        )
    )
    from_lines = (
        per_order.join(uniq_orders.select("order_id", "user_id"), "order_id")
        .groupBy("user_id")
        .agg(
            F.avg(F.col("basket").cast("double")).alias("mean_basket"),
            F.sum("reorders").alias("reorders"),
            F.sum("flagged").alias("flagged"),
        )
    )
    # Busiest weekday: most orders, ties to the smaller day. The max of
    # (count, -day) picks exactly that.
    top_dow = (
        uniq_orders.filter(F.col("order_dow").isNotNull())
        .groupBy("user_id", "order_dow")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("user_id")
        .agg(F.max(F.struct("n", (-F.col("order_dow")).alias("neg_dow"))).alias("best"))
        .select("user_id", (-F.col("best.neg_dow")).cast("int").alias("top_dow"))
    )
    from_orders = uniq_orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("days_since_prior_order").cast("double")).alias("mean_gap"),
    )
    return (
        from_orders.join(from_lines, "user_id", "left")
        .join(top_dow, "user_id", "left")
        .select(
            "user_id",
            "orders",
            "mean_gap",
            "mean_basket",
            F.try_divide(F.col("reorders").cast("double"), F.col("flagged").cast("double")).alias("reorder_share"),
            "top_dow",
        )
    )


def order_number_retention(orders: DataFrame) -> DataFrame:
    """Users reaching each order number, and their share of first-order users."""
    per_number = (
        orders.select("order_number", "user_id")
        .groupBy("order_number")
        .agg(F.count_distinct("user_id").alias("users"))
    )
    first = orders.filter(F.col("order_number") == 1).agg(F.count_distinct("user_id").cast("double"))
    return per_number.select(
        "order_number",
        "users",
        F.try_divide(F.col("users").cast("double"), F.nullif(first.scalar(), F.lit(0.0))).alias("retention"),
    )


def order_gap_histogram(orders: DataFrame) -> DataFrame:
    """Orders per whole-day gap bucket, ``floor(days_since_prior_order)``."""
    return (
        distinct_orders(orders.select("order_id", "days_since_prior_order"))
        .filter(F.col("days_since_prior_order").isNotNull())
        .groupBy(F.floor("days_since_prior_order").cast("int").alias("gap_days"))
        .agg(F.count(F.lit(1)).alias("order_count"))
    )


def basket_size_by_hour(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders with lines and their mean basket size per hour of day."""
    hours = distinct_orders(orders.select("order_id", "order_hour_of_day"))
    return (
        basket_sizes(lines)
        .join(hours, "order_id")
        .groupBy("order_hour_of_day")
        .agg(F.count(F.lit(1)).alias("orders"), F.avg(F.col("basket_size").cast("double")).alias("mean_basket"))
    )


def product_cart_position(lines: DataFrame, products: DataFrame, min_lines: int = 100) -> DataFrame:
    """Mean cart position and share of first-in-cart lines, for products with enough lines."""
    pos = F.col("add_to_cart_order")
    stats = (
        lines.filter(pos.isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg(pos.cast("double")).alias("mean_position"),
            F.avg(F.when(pos == 1, 1.0).otherwise(0.0)).alias("first_share"),
        )
        .filter(F.col("lines") >= min_lines)
    )
    return stats.join(products.select("product_id", "product_name"), "product_id").select(
        "product_id", "product_name", "lines", "mean_position", "first_share"
    )


def reorder_rate_by_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Share of a product's (deduplicated) lines on which it was a reorder."""
    flag = F.col("reordered_by_user")
    stats = (
        lines.dropDuplicates()
        .groupBy("product_id")
        .agg(F.count(flag).alias("lines"), F.count_if(flag).alias("reorders"))
    )
    return stats.join(products.select("product_id", "product_name"), "product_id").select(
        "product_id",
        "product_name",
        "lines",
        "reorders",
        F.try_divide(F.col("reorders").cast("double"), F.nullif(F.col("lines"), F.lit(0)).cast("double")).alias(
            "reorder_rate"
        ),
    )


_NO_POSITION = 2**31  # sorts after every real cart position (positions are ints)


def _first_position_and_flag(pos: Column, flag: Column) -> Column:
    """Aggregate picking the smallest position (null last) and, among the rows at that
    position, the strongest reorder flag (true over false over null).

    Both are packed into one long, ``(2^31 - position) * 4 + strength``, so the choice
    is a plain ``max`` that Spark runs as a hash aggregation with partial merging."""
    rank = F.lit(_NO_POSITION).cast("long") - F.coalesce(pos.cast("long"), F.lit(_NO_POSITION).cast("long"))
    strength = F.when(flag, 2).when(~flag, 1).otherwise(0)
    return F.max(rank * 4 + strength)


def _unpack_first(best: Column) -> tuple[Column, Column]:
    rank = F.shiftright(best, 2)
    strength = best.bitwiseAND(F.lit(3))
    position = F.when(rank != 0, (F.lit(_NO_POSITION).cast("long") - rank).cast("int"))
    flag = F.when(strength == 2, F.lit(True)).when(strength == 1, F.lit(False))
    return position, flag


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per (order_id, product_id): the smallest non-null cart position (null if
    none) and the reorder flag of a row at that position, true winning a tie."""
    best = lines.groupBy("order_id", "product_id").agg(
        _first_position_and_flag(F.col("add_to_cart_order"), F.col("reordered_by_user")).alias("best")
    )
    position, flag = _unpack_first(F.col("best"))
    return best.select(
        "order_id", "product_id", position.alias("add_to_cart_order"), flag.alias("reordered_by_user")
    )


def clean_order_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines without orphans or repeats, one per (order, product), with cart
    positions renumbered 1..n per order (nulls last, ties by product id). A line counts as
    reordered if any of its repeats says so."""
    sold = lines.join(products.select("product_id"), "product_id", "left_semi")
    known = sold.repartition(partitions_for(lines), "order_id").join(orders.select("order_id"), "order_id", "left_semi")
    kept = (
        known.groupBy("order_id", "product_id")
        .agg(F.min("add_to_cart_order").alias("old_position"), F.bool_or("reordered_by_user").alias("reordered_by_user"))
    )
    order = Window.partitionBy("order_id").orderBy(F.asc_nulls_last("old_position"), F.asc("product_id"))
    return kept.select(
        "order_id",
        "product_id",
        F.row_number().over(order).cast("int").alias("add_to_cart_order"),
        "old_position",
        "reordered_by_user",
    )
