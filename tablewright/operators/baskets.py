"""Market-basket mining: frequent product pairs, one-to-one rules and frequent itemsets.

An order is the set of distinct products on its lines. Pairs are counted only among
products that are themselves in enough orders (a pair can never be more frequent than
either product), which removes the long tail before any pair is formed. Lines are dealt out
by order in bounded parts, and pairs are counted in bounded parts too (see ``pairs``).
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.pairs import common_groups
from tablewright.session import materialize, partitions_for

#: Products of one order that a task pairs with the others at once.
BLOCK = 500


def order_items(lines: DataFrame) -> DataFrame:
    """Distinct ``(order_id, product_id)``."""
    return lines.select("order_id", "product_id").repartition(partitions_for(lines), "order_id").distinct()


def item_support(items: DataFrame) -> DataFrame:
    """``(product_id, orders)``: orders containing each product."""
    return items.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))


def pair_counts(items: DataFrame, min_orders: int) -> DataFrame:
    """``(product_a, product_b, orders)`` with ``a < b`` for pairs in ``min_orders`` orders."""
    return common_groups(items, "order_id", "product_id", min_orders, BLOCK).toDF("product_a", "product_b", "orders")


def product_pair_counts(lines: DataFrame, min_orders: int = 100) -> DataFrame:
    """Pairs of products bought together in at least ``min_orders`` orders."""
    return pair_counts(order_items(lines), min_orders)


def association_rules(lines: DataFrame, min_orders: int = 100, min_confidence: float = 0.1) -> DataFrame:
    """Rules ``antecedent -> consequent`` over frequent pairs, both directions, with
    support, confidence and lift; rules below ``min_confidence`` are dropped."""
    items = order_items(lines)
    n = items.select("order_id").distinct().agg(F.count("order_id").cast("double"))
    support = materialize(item_support(items))
    pairs = pair_counts(items, min_orders)
    both = pairs.select(
        F.col("product_a").alias("antecedent"), F.col("product_b").alias("consequent"), F.col("orders").alias("together")
    ).unionByName(
        pairs.select(
            F.col("product_b").alias("antecedent"), F.col("product_a").alias("consequent"), F.col("orders").alias("together")
        )
    )
    ante = support.select(F.col("product_id").alias("antecedent"), F.col("orders").alias("n_ante"))
    cons = support.select(F.col("product_id").alias("consequent"), F.col("orders").alias("n_cons"))
    total = n.scalar()
    return (
        both.join(ante, "antecedent")
        .join(cons, "consequent")
        .select(
            "antecedent",
            "consequent",
            "together",
            (F.col("together") / total).alias("support"),
            (F.col("together") / F.col("n_ante")).cast("double").alias("confidence"),
            ((F.col("together") / F.col("n_ante")) / (F.col("n_cons") / total)).cast("double").alias("lift"),
        )
        .filter(F.col("confidence") >= min_confidence)
    )


def frequent_itemsets(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Every product set contained in at least ``ceil(min_share * N)`` orders (N orders
    with lines), exactly, by parallel FP-growth."""
    baskets = lines.groupBy("order_id").agg(F.collect_set("product_id").alias("items")).cache()
    n = baskets.count()
    if n == 0:
        return baskets.sparkSession.createDataFrame([], "items array<bigint>, freq bigint")
    # FP-growth keeps sets with freq >= ceil(minSupport * N) computed in floating point;
    # aiming half an order below the exact integer bound keeps rounding from moving it.
    bound = min_order_count(n, min_share)
    model = FPGrowth(itemsCol="items", minSupport=(bound - 0.5) / n, minConfidence=1.0).fit(baskets)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long"))


def min_order_count(n_orders: int, min_share: float) -> int:
    """``ceil(min_share * n_orders)`` computed on the decimal value of ``min_share``."""
    from fractions import Fraction

    return math.ceil(Fraction(str(min_share)) * n_orders)
