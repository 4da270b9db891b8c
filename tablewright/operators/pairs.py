"""Counting how many groups two items have in common: orders with both products, or users who
like both movies.

A group's items are put in order, rarest first, and each one is sent with the list of those
after it to the task that counts its pairs. Lists take far less room than pairs, and the items
found everywhere have short ones, so no task gets all pairs of a hot item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import materialize

#: Pairs that one task counts, at most about 500 MB if all differ.
PAIRS_A_TASK = 1 << 22


def common_groups(members: DataFrame, group: str, item: str, least: int, block: int) -> DataFrame:
    """``(a, b, n)``: each two items, with ``a < b``, that are together in ``least`` groups or more.

    ``members`` holds each pair of group and item once; rows without one of them don't count.
    Groups of more than ``block`` items are dealt out to many tasks.
    """
    members = members.select(F.col(group).alias("group"), F.col(item).alias("item")).dropna()
    sizes = members.groupBy("item").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)
    lists = members.join(sizes, "item").groupBy("group").agg(F.sort_array(F.collect_list(F.struct("n", "item"))).alias("items"))
    lists = materialize(lists.select(F.col("items.item").alias("items")).filter(F.size("items") > 1))
    size = F.size("items")
    pairs = lists.agg(F.sum(size.cast("long") * (size - 1) / 2)).first()[0] or 0
    tasks = max(lists.sparkSession.sparkContext.defaultParallelism, int(pairs) // PAIRS_A_TASK + 1)

    large = lists.filter(size > block).select("items", F.explode(F.sequence(F.lit(1), size - 1, F.lit(block))).alias("from"))
    large = large.repartition(tasks).select("items", "from", F.least(F.col("from") + block, size).alias("to"))
    parts = lists.filter(size <= block).select("items", F.lit(1).alias("from"), size.alias("to")).unionByName(large)
    places = parts.select("items", F.explode(F.sequence("from", F.col("to") - 1)).alias("at"))
    after = places.select(F.element_at("items", F.col("at")).alias("one"), F.slice("items", F.col("at") + 1, size).alias("others"))
    counts = (
        after.repartition(tasks, "one")
        .select("one", F.explode("others").alias("other"))
        .groupBy("one", "other")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= least)
    )
    return counts.select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b"), "n")
