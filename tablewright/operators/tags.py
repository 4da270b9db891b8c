"""Movie tags: title tag enrichment, tag statistics and tag-based movie similarity."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions import lines as L
from tablewright.session import materialize

SALT_BUCKETS = 16  # blocks of movies that are compared with each other, at least
BLOCK_MOVIES = 16384  # movies of one block at most, on average
MOVIES_AT_ONCE = 2048  # side of the squares of movies that a task compares at a time
TAGS_AT_ONCE = 512


def title_tag_pairs(tag_lines: DataFrame, link_lines: DataFrame) -> DataFrame:
    """Distinct ``(title_id, tag)`` of linked movies' tags; a movie linked to two title
    numbers tags both titles. Tags compare exactly."""
    tags = L.movie_tags(tag_lines).distinct()
    links = L.links(link_lines).select("movie_id", "title_id").distinct()
    return tags.join(links, "movie_id").select("title_id", "tag").distinct()


def tag_counts(tag_lines: DataFrame) -> DataFrame:
    """Movies, users and uses per tag key (trimmed, lower-cased)."""
    return tag_lines.transform(L.tag_uses).groupBy("tag_key").agg(
        F.count_distinct("movie_id").alias("movies"),
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("uses"),
    )


def movie_tag_users(tag_lines: DataFrame) -> DataFrame:
    """``(movie_id, tag_key, users)``: distinct users giving a movie a tag key."""
    return (
        L.tag_uses(tag_lines)
        .groupBy("movie_id", "tag_key")
        .agg(F.count_distinct("user_id").alias("users"))
    )


def movie_top_tags(tag_lines: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` tag keys of each movie with most distinct users, ties by key."""
    order = Window.partitionBy("movie_id").orderBy(F.desc("users"), F.asc("tag_key"))
    return (
        movie_tag_users(tag_lines)
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("movie_id", F.col("rank").cast("int"), "tag_key", "users")
    )


def tag_weights(tag_lines: DataFrame) -> DataFrame:
    """``(movie_id, tag_key, w)`` with ``w = users * ln(M / df)``; zero weights dropped.

    ``M`` is the number of tagged movies and ``df`` the number of movies with the key.
    A key used by every movie weighs nothing and is left out.
    """
    n = movie_tag_users(tag_lines)
    movies = n.agg(F.count_distinct("movie_id").cast("double"))
    df = n.groupBy("tag_key").agg(F.count(F.lit(1)).alias("df"))
    return (
        n.join(df, "tag_key")
        .select("movie_id", "tag_key", (F.col("users") * F.log(movies.scalar() / F.col("df"))).alias("w"))
        .filter(F.col("w") > 0)
    )


def _dense(rows: np.ndarray, tags: np.ndarray, weights: np.ndarray, chosen: np.ndarray, first: int, count: int) -> np.ndarray:
    """The weights of ``count`` movies from ``first`` on, with a column for each of the ``chosen`` tags."""
    a, b = np.searchsorted(rows, [first, first + count])
    at = np.minimum(np.searchsorted(chosen, tags[a:b]), len(chosen) - 1)
    hit = chosen[at] == tags[a:b]
    out = np.zeros((count, len(chosen)))
    out[rows[a:b][hit] - first, at[hit]] = weights[a:b][hit]
    return out


def _closest(left: pd.DataFrame, right: pd.DataFrame, k: int) -> pd.DataFrame:
    """For each movie of ``left`` its ``k`` closest of ``right``. Both hold whole unit vectors
    as ``(movie_id, tag, w)``; a square of ``MOVIES_AT_ONCE`` movies is compared at a time."""
    sides = []
    for side in (left, right):
        ids, rows = np.unique(side["movie_id"].to_numpy(), return_inverse=True)
        order = np.argsort(rows, kind="stable")
        sides.append((ids, rows[order], side["tag"].to_numpy()[order], side["w"].to_numpy()[order]))
    (ids, *vectors), (others, *other_vectors) = sides
    found = []
    for a in range(0, len(ids), MOVIES_AT_ONCE):
        own = ids[a : a + MOVIES_AT_ONCE]
        best, names = np.zeros((len(own), 0)), np.zeros((len(own), 0), np.int64)
        for b in range(0, len(others), MOVIES_AT_ONCE):
            theirs = others[b : b + MOVIES_AT_ONCE]
            shared = [np.unique(t[slice(*np.searchsorted(r, [x, x + MOVIES_AT_ONCE]))]) for (r, t, _), x in ((vectors, a), (other_vectors, b))]
            shared = np.intersect1d(*shared, assume_unique=True)
            score = np.zeros((len(own), len(theirs)))
            for c in range(0, len(shared), TAGS_AT_ONCE):
                tags = shared[c : c + TAGS_AT_ONCE]
                score += _dense(*vectors, tags, a, len(own)) @ _dense(*other_vectors, tags, b, len(theirs)).T
            score[own[:, None] == theirs] = 0
            best = np.hstack([best, score])
            names = np.hstack([names, np.broadcast_to(theirs, score.shape)])
            # Equal similarities may differ in their last bits, by the order of summing.
            rank = np.where(best > 0, np.round(best, 12), -1)
            line, picks = np.arange(len(own)), []
            for _ in range(min(k, rank.shape[1])):
                picks.append(rank.argmax(1))  # the first, and so the smallest id, of equal ones
                rank[line, picks[-1]] = -2
            best, names = (np.take_along_axis(x, np.stack(picks, 1), 1) for x in (best, names))
        found.append(pd.DataFrame({"a": np.repeat(own, best.shape[1]), "b": names.ravel(), "similarity": best.ravel()}))
    out = pd.concat(found)
    return out[out["similarity"] > 0]


def similar_movies_by_tags(tag_lines: DataFrame, k: int = 5, salt: int = SALT_BUCKETS) -> DataFrame:
    """For each tagged movie, the ``k`` most similar other movies by cosine similarity of
    weighted tag vectors (similarity above 0), ties by movie id.

    Movies are dealt into ``salt`` blocks, or more if a block would exceed ``BLOCK_MOVIES``,
    and every two blocks meet in one group. A group compares all its movies in memory and
    returns ``k`` others of each, so pairs of movies are neither shuffled nor written.
    """
    w = materialize(tag_weights(tag_lines))
    blocks = max(salt, -(-w.select("movie_id").distinct().count() // BLOCK_MOVIES))
    length = F.sqrt(F.sum(F.col("w") * F.col("w")))
    tags = materialize(w.select("tag_key").distinct().withColumn("tag", F.monotonically_increasing_id()))
    unit = w.join(w.groupBy("movie_id").agg(length.alias("length")), "movie_id").join(tags, "tag_key")
    block = F.pmod(F.xxhash64("movie_id"), F.lit(blocks)).cast("int")
    unit = unit.select("movie_id", "tag", (F.col("w") / F.col("length")).alias("w"), block.alias("block"))
    met = unit.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    met = met.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        low = group["block"] == group["block"].min()
        if group["low"].iloc[0] == group["high"].iloc[0]:
            return _closest(group, group, k)
        if low.all():
            return pd.DataFrame({"a": [], "b": [], "similarity": []})
        return pd.concat([_closest(group[low], group[~low], k), _closest(group[~low], group[low], k)])

    sims = met.groupBy("low", "high").applyInPandas(compare, "a long, b long, similarity double")
    order = Window.partitionBy("a").orderBy(F.desc(F.round("similarity", 12)), F.asc("b"))
    return (
        sims.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select(
            F.col("a").alias("movie_id"),
            F.col("rank").cast("int"),
            F.col("b").alias("other_movie_id"),
            "similarity",
        )
    )
