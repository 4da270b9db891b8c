"""Movie ratings: enrichment of title rows with mean ratings, and rating analytics.

The enrichment averages each movie's accepted rating lines exactly (decimal sum and
count, merged partially on the map side), maps movies to title ids through the link
lines and sets the mean on existing title rating rows by a keyed update.

The analytics read clean rating lines (see ``functions.lines.clean_ratings``). Movies
1 to 3 are rated from everywhere, so every per-movie aggregate relies on partial
aggregation and distinct counts are planned by Spark as two-level aggregations keyed on
(movie, user), which spreads a hot movie over many reduce tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions import lines as L
from tablewright.functions.rounding import half_up_mean
from tablewright.functions.titles import title_id
from tablewright.operators.sinks import update_by_key
from tablewright.session import materialize, partitions_for

#: A movie or user with more than this part of all ratings is busy, so that there are never more busy ones.
BUSY = 1000


def rating_totals(accepted: DataFrame) -> DataFrame:
    """``(movie_id, total, ratings)``: exact decimal sum and count of accepted ratings."""
    return accepted.groupBy("movie_id").agg(
        F.sum("rating").alias("total"), F.count(F.lit(1)).alias("ratings")
    )


def average_ratings(accepted: DataFrame) -> DataFrame:
    """``(movie_id, ratings, mean)`` with the mean rounded half up to two places."""
    return rating_totals(accepted).select(
        "movie_id", "ratings", half_up_mean(F.col("total"), F.col("ratings")).alias("mean")
    )


def title_means(means: DataFrame, link_rows: DataFrame) -> DataFrame:
    """``(title_id, movie_id, ratings, mean)`` for every title a rated movie links to.

    A movie linked to two numbers reaches both titles; when several movies reach one
    title, the highest ``movie_id`` wins.
    """
    reached = means.join(link_rows.select("movie_id", "title_id").distinct(), "movie_id")
    best = reached.groupBy("title_id").agg(F.max(F.struct("movie_id", "ratings", "mean")).alias("b"))
    return best.select("title_id", "b.movie_id", "b.ratings", "b.mean")


def enrich_title_ratings(
    rating_lines: DataFrame, link_lines: DataFrame, title_ratings: DataFrame, parsed: DataFrame | None = None
) -> dict:
    """The ratings enrichment as DataFrames. ``parsed`` stands for the rating lines if they
    were read already.

    Returns ``updated`` (every ``title_ratings`` row, ``movielens_rating`` replaced where a
    mean reaches the title), ``means`` (per reached title), ``rating_rejects`` and
    ``link_rejects`` (lines that did not parse, with reasons).
    """
    parsed = parsed or L.enrichment_ratings(rating_lines)
    accepted = L.accepted(parsed).select("movie_id", "rating")
    link_parsed = L.link_checks(link_lines)
    link_rows = L.accepted(link_parsed)
    means = title_means(average_ratings(accepted), link_rows)
    updates = means.select("title_id", F.col("mean").alias("movielens_rating"))
    updated = update_by_key(title_ratings, updates, ["title_id"], ["movielens_rating"])
    return {
        "updated": updated.select(title_ratings.columns),
        "means": means,
        "rating_rejects": L.rejected(parsed).select("line", "reason"),
        "link_rejects": L.rejected(link_parsed).select("line", "reason"),
    }


def rating_update_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Titles whose ``movielens_rating`` changed; null versus a value is a change."""
    old = before.select("title_id", F.col("movielens_rating").alias("old_rating"))
    new = after.select("title_id", F.col("movielens_rating").alias("new_rating"))
    return old.join(new, "title_id").filter(~F.col("old_rating").eqNullSafe(F.col("new_rating")))


def unlinked_rated_movies(rating_lines: DataFrame, link_lines: DataFrame, title_ratings: DataFrame) -> DataFrame:
    """Rated movies whose ratings are lost: no link (``no_link``) or no linked title has a
    title rating row (``no_title_row``)."""
    rated = (
        L.accepted(L.enrichment_ratings(rating_lines))
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("ratings"))
    )
    link_rows = L.links(link_lines).select("movie_id", "title_id").distinct()
    has_row = title_ratings.select("title_id").distinct().withColumn("has_row", F.lit(True))
    per_movie = (
        link_rows.join(has_row, "title_id", "left")
        .groupBy("movie_id")
        .agg(F.max(F.coalesce("has_row", F.lit(False))).alias("any_row"))
    )
    return (
        rated.join(per_movie, "movie_id", "left")
        .select(
            "movie_id",
            "ratings",
            F.when(F.col("any_row").isNull(), F.lit("no_link"))
            .when(~F.col("any_row"), F.lit("no_title_row"))
            .alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )


def link_conflicts(link_lines: DataFrame) -> DataFrame:
    """Movies linked to two or more distinct title numbers, with their title ids."""
    return (
        L.links(link_lines)
        .select("movie_id", "title_number", "title_id")
        .distinct()
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("title_count"),
            F.sort_array(F.collect_list(F.struct("title_number", "title_id"))).alias("titles"),
        )
        .filter(F.col("title_count") >= 2)
        .select("movie_id", "title_count", F.transform("titles", lambda t: t["title_id"]).alias("title_ids"))
    )


def latest_ratings(clean: DataFrame) -> DataFrame:
    """Current rating per (user, movie): latest timestamp wins, a tie to the higher rating."""
    return (
        clean.groupBy("user_id", "movie_id")
        .agg(F.max(F.struct("ts", "rating")).alias("b"), F.count(F.lit(1)).alias("ratings_seen"))
        .select(
            "user_id",
            "movie_id",
            F.col("b.rating").alias("rating"),
            F.timestamp_seconds(F.col("b.ts")).alias("rated_at"),
            "ratings_seen",
        )
    )


def movie_rating_stats(clean: DataFrame) -> DataFrame:
    """Per movie: lines, distinct raters, mean, sample standard deviation, min and max."""
    r = F.col("rating")
    return clean.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("user_id").alias("raters"),
        F.avg(r).alias("mean_rating"),
        F.stddev_samp(r).alias("stddev_rating"),
        F.min(r).alias("min_rating"),
        F.max(r).alias("max_rating"),
    )


def top_rated_movies(
    clean: DataFrame, link_lines: DataFrame, min_ratings: int = 50, damping: int = 10, k: int = 20
) -> DataFrame:
    """The ``k`` movies with the highest damped mean of latest ratings.

    ``score = (sum + damping * m) / (count + damping)`` where ``m`` is the mean of all
    latest ratings; movies need ``min_ratings`` latest ratings to qualify.
    """
    latest = latest_ratings(clean)
    # Stored, so that the overall mean does not parse and reduce all lines a second time.
    per_movie = materialize(
        latest.groupBy("movie_id").agg(F.sum("rating").alias("total"), F.count(F.lit(1)).alias("ratings"))
    )
    overall = per_movie.agg(F.sum("total") / F.sum("ratings"))
    score = (F.col("total") + F.lit(damping) * overall.scalar()) / (F.col("ratings") + F.lit(damping))
    first_title = L.links(link_lines).groupBy("movie_id").agg(F.min("title_number").alias("title_number"))
    ranked = (
        per_movie.filter(F.col("ratings") >= min_ratings)
        .select("movie_id", "ratings", score.cast("double").alias("score"))
        .orderBy(F.desc("score"), F.asc("movie_id"))
        .limit(k)
    )
    order = Window.orderBy(F.desc("score"), F.asc("movie_id"))
    return (
        ranked.join(first_title, "movie_id", "left")
        .select(
            F.row_number().over(order).cast("int").alias("rank"),
            "movie_id",
            "ratings",
            "score",
            title_id(F.col("title_number")).alias("title_id"),
        )
    )


def rating_histogram(clean: DataFrame) -> DataFrame:
    """Lines per (UTC year, rating), plus one row per rating over all years (year null)."""
    rows = clean.select(F.year("rated_on").alias("year"), "rating")
    return (
        rows.rollup("rating", "year")
        .agg(F.count(F.lit(1)).alias("lines"), F.grouping_id().alias("gid"))
        .filter(F.col("gid") < 3)
        .select(F.col("year").cast("int"), "rating", "lines")
    )


def monthly_rating_activity(clean: DataFrame) -> DataFrame:
    """Lines, active users, rated movies and mean rating per UTC calendar month."""
    return clean.groupBy(F.trunc("rated_on", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("movie_id").alias("movies"),
        F.avg("rating").alias("mean_rating"),
    )


def user_rating_sessions(rating_lines: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 86400) -> DataFrame:
    """Sessions of each user's ratings separated by more than ``gap_seconds`` of inactivity.

    Exact repeated lines count once; each user's lines are ordered by event time. So that
    a user with a huge share of the lines is not sorted in one task, lines are first
    split into (user, time bucket) groups: session starts inside a bucket come from a
    window over that bucket, the first line of a bucket is compared with the last line
    of the user's previous busy bucket (from a small per-bucket summary), and session
    numbers are offset by the starts counted in earlier buckets. Ratings of one movie at
    the same second are in the same session, in whatever order they arrive.
    """
    parts = partitions_for(rating_lines)
    clean = L.clean_ratings(rating_lines.select("line").repartition(parts, "line").distinct()).select(
        "user_id", "movie_id", "ts", F.floor(F.col("ts") / bucket_seconds).alias("bucket")
    ).repartition(parts, "user_id", "bucket")
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("ts", "movie_id")
    prev_ts = F.lag("ts").over(in_bucket)
    marked = clean.withColumn("prev_ts", prev_ts).withColumn("pos", F.row_number().over(in_bucket))
    summary = marked.groupBy("user_id", "bucket").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(F.col("prev_ts").isNotNull() & ((F.col("ts") - F.col("prev_ts")) > gap_seconds)).alias("inner_starts"),
    )
    by_bucket = Window.partitionBy("user_id").orderBy("bucket")
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    summary = (
        summary.withColumn("prev_last", F.lag("last_ts").over(by_bucket))
        .withColumn(
            "opens",
            F.when(F.col("prev_last").isNull() | ((F.col("first_ts") - F.col("prev_last")) > gap_seconds), 1).otherwise(0),
        )
        .withColumn(
            "offset",
            F.coalesce(F.sum(F.col("opens") + F.col("inner_starts")).over(before), F.lit(0)),
        )
        .select("user_id", "bucket", "opens", "offset")
    )
    starts = F.when(F.col("pos") == 1, F.col("opens")).otherwise(
        F.when((F.col("ts") - F.col("prev_ts")) > gap_seconds, 1).otherwise(0)
    )
    numbered = marked.join(summary, ["user_id", "bucket"]).withColumn(
        "session",
        F.col("offset") + F.sum(starts).over(in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    return (
        numbered.repartition(parts, "user_id", "session")
        .groupBy("user_id", "session")
        .agg(
            F.timestamp_seconds(F.min("ts")).alias("session_start"),
            F.timestamp_seconds(F.max("ts")).alias("session_end"),
            F.count(F.lit(1)).alias("ratings"),
            F.count_distinct("movie_id").alias("movies"),
        )
        .drop("session")
    )


def power_raters(clean: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with most clean lines, with their share of all clean lines."""
    per_user = clean.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.count_distinct("movie_id").alias("movies")
    )
    total = clean.agg(F.count(F.lit(1)).cast("double"))
    top = per_user.orderBy(F.desc("ratings"), F.asc("user_id")).limit(k)
    order = Window.orderBy(F.desc("ratings"), F.asc("user_id"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "user_id",
        "ratings",
        "movies",
        (F.col("ratings").cast("double") / total.scalar()).alias("share"),
    )


def rater_cohort_retention(clean: DataFrame) -> DataFrame:
    """Active users per (first-rating month, months since), with the cohort size."""
    active = clean.select("user_id", F.trunc("rated_on", "month").alias("month")).distinct()
    cohorts = active.groupBy("user_id").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_after = (
        (F.year("month") - F.year("cohort")) * 12 + (F.month("month") - F.month("cohort"))
    ).cast("int")
    return (
        active.join(cohorts, "user_id")
        .groupBy("cohort", months_after.alias("months_after"))
        .agg(F.count(F.lit(1)).alias("active_users"))
        .join(sizes, "cohort")
        .select("cohort", "months_after", "active_users", "cohort_size")
    )


def ratings_sample_by_movie(clean: DataFrame, per_movie: int = 100, seed: int = 17) -> DataFrame:
    """At most ``per_movie`` clean lines per movie, uniform within each movie.

    Each line gets an independent random key and the smallest keys of a movie are kept.
    The rank filter lets Spark keep only the best ``per_movie`` rows of each movie in
    every map task before the shuffle, so a hot movie sends few rows to its reducer.
    """
    keyed = clean.withColumn("_key", F.rand(seed))
    order = Window.partitionBy("movie_id").orderBy("_key")
    return (
        keyed.withColumn("_n", F.row_number().over(order))
        .filter(F.col("_n") <= per_movie)
        .select("user_id", "movie_id", "rating", "rated_at")
    )


def genre_rating_popularity(clean: DataFrame, link_lines: DataFrame, titles: DataFrame) -> DataFrame:
    """Lines, movies and mean rating per genre of the titles movies link to.

    Movies are reduced to (lines, rating sum) first, so a hot movie is one row when it
    meets the genre lists; a line counts once per genre even through two titles.
    """
    per_movie = clean.groupBy("movie_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("rating").alias("total"))
    genres = (
        titles.select("title_id", F.explode(F.split("genres", ",")).alias("genre"))
        .filter(F.col("genre").isNotNull() & (F.col("genre") != ""))
    )
    movie_genres = (
        L.links(link_lines).select("movie_id", "title_id").distinct().join(genres, "title_id").select("movie_id", "genre").distinct()
    )
    return (
        movie_genres.join(per_movie, "movie_id")
        .groupBy("genre")
        .agg(
            F.sum("lines").cast("long").alias("ratings"),
            F.count(F.lit(1)).alias("movies"),
            (F.sum("total") / F.sum("lines")).cast("double").alias("mean_rating"),
        )
    )


def approx_distinct_raters(clean: DataFrame, parts: int, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct raters per movie (HyperLogLog++; ``rsd`` relative error).

    A sketch takes 13 KB, so movies are dealt out in ``parts`` first and each has one sketch,
    instead of one in every task that reads ratings."""
    return clean.select("movie_id", "user_id").repartition(parts, "movie_id").groupBy("movie_id").agg(F.approx_count_distinct("user_id", rsd).alias("raters"))


def approx_median_rating(clean: DataFrame, min_lines: int = 20, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile rating for movies with enough lines."""
    return (
        clean.groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("rating", [0.5, 0.9], accuracy).alias("q"),
        )
        .filter(F.col("n") >= min_lines)
        .select("movie_id", F.col("q")[0].alias("median"), F.col("q")[1].alias("p90"))
    )


def _earlier_ratings(rows: DataFrame, ratings: DataFrame, key: str, name: str, total: int, parts: int) -> DataFrame:
    """``rows`` with the number and the points of the key's strictly earlier ``ratings``.

    All ratings of a movie or user meet in one task, except for busy ones: only those of one day
    meet, and the ratings of whole earlier days come from daily sums.
    """
    counts = ratings.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    busy = [r[key] for r in counts.filter(F.col("n") * BUSY > total).collect()]
    is_busy, keys = F.col(key).isin(busy), [key, "part"] if busy else [key]
    if busy:
        rows = rows.withColumn("part", F.when(is_busy, F.col("day")))
    earlier = Window.partitionBy(*keys).orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    n, points = f"{name}_ratings", f"{name}_points"
    counted = rows.repartition(parts, *keys).withColumns(
        {n: F.count(F.lit(1)).over(earlier), points: F.coalesce(F.sum("rating").over(earlier), F.lit(0.0))}
    )
    if not busy:
        return counted

    daily = ratings.filter(is_busy).groupBy(key, F.col("day").alias("part")).agg(F.sum("rating").alias("points"), F.count(F.lit(1)).alias("n"))
    whole_days = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = daily.select(key, "part", F.sum("points").over(whole_days).alias("days_points"), F.sum("n").over(whole_days).alias("days_n"))
    return counted.join(carried, keys, "left").withColumns(
        {n: F.col(n) + F.coalesce("days_n", F.lit(0)), points: F.col(points) + F.coalesce("days_points", F.lit(0.0))}
    ).drop("part", "days_points", "days_n")


def distinct_ratings(clean: DataFrame) -> DataFrame:
    """Ratings without exact repeats, with the ``day`` (since 1970) they were given on."""
    return clean.select("user_id", "movie_id", "ts", "rating").distinct().withColumn("day", F.floor(F.col("ts") / 86400))


def with_prior_means(rows: DataFrame) -> DataFrame:
    """Each rating of :func:`distinct_ratings` beside the means of the movie's and of the
    user's ratings before it. Ratings of the same second don't count for each other."""
    rows = rows.dropna(subset=["user_id", "movie_id", "day"])
    total, parts = rows.count(), partitions_for(rows)
    found = _earlier_ratings(rows, rows, "movie_id", "movie", total, parts)
    found = _earlier_ratings(found, rows, "user_id", "user", total, parts)

    def mean(name: str) -> Column:
        number = F.col(f"{name}_ratings")
        return F.when(number > 0, F.col(f"{name}_points") / number).alias(f"{name}_mean")

    return found.select(
        "user_id", "movie_id", F.timestamp_seconds("ts").alias("rated_at"), "rating",
        "movie_ratings", mean("movie"), "user_ratings", mean("user"),
    )
