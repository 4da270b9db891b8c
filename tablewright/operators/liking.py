"""Movies that the same users like, and recommendations from them.

The similarity of two movies is the number of common fans against the geometric mean of
their fans. Common fans are counted for all pairs at once (see ``pairs``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.pairs import common_groups
from tablewright.operators.ratings import latest_ratings
from tablewright.session import materialize

LIKED = 4.0
PARTNERS = 5
LEAST_COMMON = 5
RECOMMENDED = 10
#: Movies of one user that a task pairs with the others at once.
BLOCK = 500


def liked_movies(clean: DataFrame, liked: float = LIKED) -> DataFrame:
    """``(user_id, movie_id)`` of the movies whose current rating by the user is ``liked`` or more."""
    return latest_ratings(clean).filter(F.col("rating") >= liked).select("user_id", "movie_id")


def _exact(part: Column, whole: Column) -> Column:
    """The fraction of two whole numbers in a form that sorts exactly: the quotient and 18
    decimals, enough to tell fractions with denominators of up to a billion apart."""
    digits = []
    for _ in range(3):
        digits.append(F.floor((part - part % whole) / whole))
        part = part % whole * 10**9
    return F.struct(*digits)


def liked_together(likes: DataFrame, partners: int = PARTNERS) -> DataFrame:
    """``(movie_id, rank, other_movie_id, both_like, score)``: for each movie up to ``partners``
    others with the most similar fans, of those with ``LEAST_COMMON`` common fans. Equal
    scores are ranked by id. ``likes`` holds each pair ``(user_id, movie_id)`` once.
    """
    fans = materialize(likes.groupBy("movie_id").agg(F.count(F.lit(1)).alias("likes")).filter(F.col("likes") >= LEAST_COMMON))
    pairs = common_groups(likes, "user_id", "movie_id", LEAST_COMMON, BLOCK)
    pairs = pairs.join(fans.toDF("a", "a_likes"), "a").join(fans.toDF("b", "b_likes"), "b")

    def side(one: str, other: str) -> Column:
        names = {one: "movie_id", other: "other_movie_id", f"{one}_likes": "likes", f"{other}_likes": "other_likes", "n": "both_like"}
        return F.struct(*[F.col(k).alias(v) for k, v in names.items()])

    found = pairs.select(F.inline(F.array(side("a", "b"), side("b", "a")))).select(
        "movie_id", "other_movie_id", "both_like",
        (F.col("both_like") / F.sqrt(F.col("likes") * F.col("other_likes"))).alias("score"),
        _exact(F.col("both_like") * F.col("both_like"), F.col("other_likes")).alias("exact"),
    )
    order = Window.partitionBy("movie_id").orderBy(F.desc("exact"), "other_movie_id")
    best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= partners)
    return best.select("movie_id", "rank", "other_movie_id", "both_like", "score")


def recommend_movies(clean: DataFrame, count: int = RECOMMENDED) -> DataFrame:
    """``(user_id, rank, movie_id, votes, because_of)``: movies that the user never rated, by how
    many movies they like that have it among their partners. ``because_of`` is the liked movie
    that ranks it highest."""
    likes = materialize(liked_movies(clean))
    lists = liked_together(likes).select(F.col("movie_id").alias("because_of"), "rank", F.col("other_movie_id").alias("movie_id"))
    votes = likes.withColumnRenamed("movie_id", "because_of").join(lists, "because_of")
    tried = votes.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("votes"), F.min(F.struct("rank", "because_of")).alias("best")
    )
    new = tried.join(clean.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti")
    order = Window.partitionBy("user_id").orderBy(F.desc("votes"), "best.rank", "movie_id")
    ranked = new.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
    return ranked.select("user_id", "rank", "movie_id", "votes", "best.because_of")
