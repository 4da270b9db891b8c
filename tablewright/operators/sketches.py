"""Approximate answers with stated error bounds: distinct counts, quantiles, heavy
hitters and similar buyer sets.

Each one aggregates a bounded sketch per group (HyperLogLog++, Greenwald-Khanna, MinHash
minima) with partial aggregation on the map side, so a hot group costs one sketch per
map task and the shuffle carries sketches, not rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.orders import distinct_orders
from tablewright.session import partitions_for


def approx_distinct_buyers(lines: DataFrame, orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per product among lines of known orders (HyperLogLog++
    with relative standard deviation ``rsd``; repeats cannot inflate a distinct count)."""
    buyers = distinct_orders(orders.select("order_id", "user_id"))
    return (
        lines.select("order_id", "product_id")
        .join(buyers, "order_id")
        .groupBy("product_id")
        .agg(F.approx_count_distinct("user_id", rsd).alias("buyers"))
    )


def approx_gap_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles, median and 90th percentile of the gap per weekday; the rank
    error is at most ``1 / accuracy`` of the group size."""
    gaps = distinct_orders(orders.select("order_id", "order_dow", "days_since_prior_order")).filter(
        F.col("days_since_prior_order").isNotNull()
    )
    q = F.percentile_approx(F.col("days_since_prior_order").cast("double"), [0.25, 0.5, 0.75, 0.9], accuracy)
    return gaps.groupBy("order_dow").agg(q.alias("q")).select(
        "order_dow",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
        F.col("q")[3].alias("p90"),
    )


def heavy_hitters(lines: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Products holding at least ``min_share`` of all lines, with their line counts.

    Counting per product is already a sketch-sized aggregation (one counter per product
    per map task), so the counts here are exact, which is within any stated error.
    """
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_count"))
    total = lines.agg(F.count(F.lit(1)).cast("double"))
    return counts.filter(F.col("est_count") >= F.lit(min_share) * total.scalar())


def minhash_signatures(sets: DataFrame, key: str, member: str, num_hashes: int) -> DataFrame:
    """``(key, sig)``: for each of ``num_hashes`` seeded hash functions, the minimum hash
    of the key's members, as an array. Computed as plain ``min`` aggregates."""
    mins = [F.min(F.xxhash64(F.lit(i), F.col(member))).alias(f"h{i}") for i in range(num_hashes)]
    return sets.groupBy(key).agg(*mins).select(key, F.array(*[f"h{i}" for i in range(num_hashes)]).alias("sig"))


def similar_buyer_sets(
    lines: DataFrame,
    orders: DataFrame,
    min_buyers: int = 20,
    min_similarity: float = 0.5,
    bands: int = 50,
    rows_per_band: int = 5,
) -> DataFrame:
    """Product pairs whose buyer sets have estimated Jaccard similarity at least
    ``min_similarity``, by MinHash with locality-sensitive banding.

    Two products become candidates when all ``rows_per_band`` minima of some band agree;
    with 50 bands of 5 a pair of similarity 0.6 is found with probability 0.98, while a
    pair of similarity 0.2 becomes a candidate with probability 0.016, which keeps band
    buckets small. The estimate is the share of equal minima over all 250 hashes
    (standard error at most 0.032).
    """
    parts = partitions_for(lines)
    buyers = distinct_orders(orders.select("order_id", "user_id"), parts)
    bought = lines.select("order_id", "product_id").repartition(parts, "order_id").join(buyers, "order_id")
    pairs = bought.select("product_id", "user_id").repartition(parts, "user_id").distinct()
    big = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_buyers)
    sigs = minhash_signatures(
        pairs.join(big, "product_id", "left_semi"), "product_id", "user_id", bands * rows_per_band
    ).cache()
    band_keys = sigs.select(
        "product_id",
        F.posexplode(
            F.array(
                *[
                    F.xxhash64(*[F.col("sig")[b * rows_per_band + r] for r in range(rows_per_band)])
                    for b in range(bands)
                ]
            )
        ).alias("band", "bucket"),
    )
    a = band_keys.select("band", "bucket", F.col("product_id").alias("product_a"))
    b = band_keys.select("band", "bucket", F.col("product_id").alias("product_b"))
    candidates = (
        a.join(b, ["band", "bucket"]).filter(F.col("product_a") < F.col("product_b")).select("product_a", "product_b").distinct()
    )
    sa = sigs.select(F.col("product_id").alias("product_a"), F.col("sig").alias("sa"))
    sb = sigs.select(F.col("product_id").alias("product_b"), F.col("sig").alias("sb"))
    n = bands * rows_per_band
    equal = F.aggregate(F.zip_with("sa", "sb", lambda x, y: F.when(x == y, 1).otherwise(0)), F.lit(0), lambda acc, v: acc + v)
    return (
        candidates.join(sa, "product_a")
        .join(sb, "product_b")
        .select("product_a", "product_b", (equal / F.lit(float(n))).alias("est_similarity"))
        .filter(F.col("est_similarity") >= min_similarity)
    )


