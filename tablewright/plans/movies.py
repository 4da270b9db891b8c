"""Rating jobs: the ratings enrichment of title rows and the rating analytics."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import lines as L
from tablewright.operators import liking
from tablewright.operators import ratings as ops
from tablewright.session import fresh_dir, materialize, partitions_for
from tablewright.sources.tables import read_lines_table, read_table


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.clean_ratings(read_lines_table(spark, base_dir, "rating_lines"))


class UnparseableLineError(ValueError):
    """A line that the strict ratings job cannot parse."""


def run_ratings_enrichment(
    spark: SparkSession,
    rating_lines: DataFrame,
    link_lines: DataFrame,
    title_ratings: DataFrame,
    out_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Average ratings per movie, map them to title ids and set them on the title rating
    rows, writing the updated table to ``out_dir/title_ratings`` (never over its input).

    Lines that do not parse go to ``out_dir/rejects``; with ``strict=True`` the first such
    line stops the job before anything is written. Otherwise the rating lines are parsed
    once, into ``out_dir/parsed``, which the means and the rejects are read from.
    """
    parsed = None
    if not strict:
        staged = os.path.join(out_dir, "parsed")
        line = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
        L.enrichment_ratings(rating_lines).select(line, "movie_id", "rating", "reason").write.parquet(staged)
        parsed = spark.read.parquet(staged)
    result = ops.enrich_title_ratings(rating_lines, link_lines, title_ratings, parsed)
    rejects = result["rating_rejects"].withColumn("source", F.lit("rating_lines")).unionByName(
        result["link_rejects"].withColumn("source", F.lit("link_lines"))
    )
    if strict:
        bad = rejects.limit(1).collect()
        if bad:
            raise UnparseableLineError(
                f"{bad[0]['source']}: cannot parse line {bad[0]['line']!r} ({bad[0]['reason']})"
            )
    else:
        rejects.write.parquet(os.path.join(out_dir, "rejects"))
    target = os.path.join(out_dir, "title_ratings")
    result["updated"].write.parquet(target)
    return spark.read.parquet(target)


def ratings_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store each linked movie's mean rating on its existing title rating row."""
    return run_ratings_enrichment(
        spark,
        read_lines_table(spark, base_dir, "rating_lines"),
        read_lines_table(spark, base_dir, "link_lines"),
        read_table(spark, base_dir, "title_ratings"),
        fresh_dir(spark, "ratings_enrichment"),
    )


def ratings_enrichment_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ratings enrichment, failing on the first line that does not parse."""
    return run_ratings_enrichment(
        spark,
        read_lines_table(spark, base_dir, "rating_lines"),
        read_lines_table(spark, base_dir, "link_lines"),
        read_table(spark, base_dir, "title_ratings"),
        fresh_dir(spark, "ratings_enrichment_strict"),
        strict=True,
    )


def rating_update_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles whose movielens rating the enrichment changed, old and new values."""
    before = read_table(spark, base_dir, "title_ratings")
    after = ratings_enrichment(spark, base_dir)
    return ops.rating_update_diff(before, after)


def unlinked_rated_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rated movies whose ratings the enrichment cannot store, with the reason."""
    return ops.unlinked_rated_movies(
        read_lines_table(spark, base_dir, "rating_lines"),
        read_lines_table(spark, base_dir, "link_lines"),
        read_table(spark, base_dir, "title_ratings"),
    )


def link_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movies linked to more than one title number."""
    return ops.link_conflicts(read_lines_table(spark, base_dir, "link_lines"))


def rating_line_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rating line that is not a clean rating, with its reason, as a quarantine table."""
    target = os.path.join(fresh_dir(spark, "rating_line_rejects"), "quarantine")
    L.rating_line_rejects(read_lines_table(spark, base_dir, "rating_lines")).write.parquet(target)
    return spark.read.parquet(target)


def latest_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rating of each user for each movie."""
    return ops.latest_ratings(_clean(spark, base_dir))


def movie_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-movie count, distinct raters, mean, standard deviation, min and max."""
    return ops.movie_rating_stats(_clean(spark, base_dir))


def top_rated_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty best movies by damped mean of latest ratings, with title ids."""
    return ops.top_rated_movies(_clean(spark, base_dir), read_lines_table(spark, base_dir, "link_lines"))


def rating_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per rating value, per year and overall."""
    return ops.rating_histogram(_clean(spark, base_dir))


def monthly_rating_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings, users, movies and mean rating per month."""
    return ops.monthly_rating_activity(_clean(spark, base_dir))


def user_rating_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating sessions split by 30 minutes of inactivity."""
    return ops.user_rating_sessions(read_lines_table(spark, base_dir, "rating_lines"))


def power_raters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 users with most ratings."""
    return ops.power_raters(_clean(spark, base_dir))


def rater_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active users per first-rating month cohort and month offset."""
    return ops.rater_cohort_retention(_clean(spark, base_dir))


def ratings_sample_by_movie(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uniform sample of at most 100 clean lines per movie."""
    return ops.ratings_sample_by_movie(_clean(spark, base_dir))


def genre_rating_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings, movies and mean rating per genre."""
    return ops.genre_rating_popularity(
        _clean(spark, base_dir), read_lines_table(spark, base_dir, "link_lines"), read_table(spark, base_dir, "titles")
    )


def approx_distinct_raters_per_movie(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct raters per movie."""
    lines = read_lines_table(spark, base_dir, "rating_lines")
    return ops.approx_distinct_raters(L.clean_ratings(lines), partitions_for(lines))


def approx_median_rating_per_movie(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile rating per movie with 20+ lines."""
    return ops.approx_median_rating(_clean(spark, base_dir))


def movies_liked_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each movie the five whose fans overlap most with its own."""
    return liking.liked_together(materialize(liking.liked_movies(_clean(spark, base_dir))))


def movie_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten unseen movies for each user, found through the movies they like."""
    return liking.recommend_movies(materialize(_clean(spark, base_dir)))


def ratings_with_prior_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rating beside the movie's and the user's mean before it."""
    return ops.with_prior_means(materialize(ops.distinct_ratings(_clean(spark, base_dir))))


# Reference SQL of the rating jobs over the line tables registered under their own
# names, used by the tests to check the DataFrame plans with an independent engine.
# Every query starts from the same strict reading of rating lines.

CLEAN_RATINGS_CTE = r"""
rating_fields AS (
  SELECT line, body, len(parts) AS n,
         list_transform(parts, lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS fs
  FROM (SELECT line, body, string_split(body, ',') AS parts
        FROM (SELECT line, regexp_replace(line, '\r$', '') AS body FROM rating_lines))
),
rating_checks AS (
  SELECT line, body, n,
         CASE WHEN regexp_full_match(fs[1], '[+-]?[0-9]+') THEN TRY_CAST(fs[1] AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(fs[2], '[+-]?[0-9]+') THEN TRY_CAST(fs[2] AS BIGINT) END AS movie_id,
         CASE WHEN regexp_full_match(fs[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(fs[3] AS DECIMAL(38,6)) END AS rating,
         CASE WHEN regexp_full_match(fs[4], '[+-]?[0-9]+') THEN TRY_CAST(fs[4] AS BIGINT) END AS ts
  FROM rating_fields
),
rating_reasons AS (
  SELECT *, CASE
      WHEN regexp_replace(body, '^\s+|\s+$', '', 'g') = '' THEN 'empty'
      WHEN n <> 4 THEN 'field_count'
      WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR ts IS NULL THEN 'bad_number'
      WHEN NOT (rating >= 0.5 AND rating <= 5.0 AND rating % 0.5 = 0) THEN 'out_of_range'
    END AS reason
  FROM rating_checks
),
clean AS (
  SELECT user_id, movie_id, CAST(rating AS DOUBLE) AS rating, ts FROM rating_reasons WHERE reason IS NULL
)
"""

RATING_LINE_REJECTS_SQL = "WITH " + CLEAN_RATINGS_CTE + """
SELECT line, reason FROM rating_reasons WHERE reason IS NOT NULL
"""

LATEST_RATINGS_SQL = "WITH " + CLEAN_RATINGS_CTE + """
SELECT user_id, movie_id, arg_max(rating, ts * 100 + CAST(rating * 10 AS BIGINT)) AS rating,
       make_timestamp(max(ts) * 1000000) AS rated_at, count(*) AS ratings_seen
FROM clean GROUP BY user_id, movie_id
"""

MOVIE_RATING_STATS_SQL = "WITH " + CLEAN_RATINGS_CTE + """
SELECT movie_id, count(*) AS ratings, count(DISTINCT user_id) AS raters, avg(rating) AS mean_rating,
       stddev_samp(rating) AS stddev_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM clean GROUP BY movie_id
"""

RATING_HISTOGRAM_SQL = "WITH " + CLEAN_RATINGS_CTE + """
SELECT CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year, rating, count(*) AS lines
FROM clean GROUP BY 1, 2
UNION ALL
SELECT NULL, rating, count(*) FROM clean GROUP BY rating
"""

MONTHLY_RATING_ACTIVITY_SQL = "WITH " + CLEAN_RATINGS_CTE + """
SELECT CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE) AS month, count(*) AS ratings,
       count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies, avg(rating) AS mean_rating
FROM clean GROUP BY 1
"""

POWER_RATERS_SQL = "WITH " + CLEAN_RATINGS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY ratings DESC, user_id) AS INTEGER) AS rank, user_id, ratings, movies,
       CAST(ratings AS DOUBLE) / (SELECT count(*) FROM clean) AS share
FROM (SELECT user_id, count(*) AS ratings, count(DISTINCT movie_id) AS movies FROM clean GROUP BY user_id)
ORDER BY rank LIMIT 100
"""

# The enrichment: lenient rating lines, exact half-up means, links to title ids, and a
# keyed update of the title rating rows (highest movie id wins a shared title).
RATINGS_ENRICHMENT_SQL = r"""
WITH rl AS (
  SELECT list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS fs
  FROM rating_lines
),
acc AS (
  SELECT TRY_CAST(fs[2] AS BIGINT) AS movie_id, TRY_CAST(fs[3] AS DECIMAL(38,6)) AS rating
  FROM rl
  WHERE len(fs) >= 3 AND regexp_full_match(fs[2], '[+-]?[0-9]+')
    AND regexp_full_match(fs[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
),
means AS (
  SELECT movie_id,
         sign(u) * ((2 * abs(u) + n * 10000) // (2 * n * 10000)) / 100.0 AS mean
  FROM (SELECT movie_id, CAST(sum(rating) * 1000000 AS HUGEINT) AS u, CAST(count(*) AS HUGEINT) AS n
        FROM acc GROUP BY movie_id)
),
ll AS (
  SELECT list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS fs
  FROM link_lines
),
links AS (
  SELECT DISTINCT TRY_CAST(fs[1] AS BIGINT) AS movie_id,
         'tt' || lpad(CAST(TRY_CAST(fs[2] AS BIGINT) AS VARCHAR),
                      CAST(greatest(7, length(CAST(TRY_CAST(fs[2] AS BIGINT) AS VARCHAR))) AS INTEGER), '0') AS title_id
  FROM ll
  WHERE len(fs) >= 2 AND regexp_full_match(fs[1], '[+-]?[0-9]+') AND regexp_full_match(fs[2], '[+-]?[0-9]+')
),
per_title AS (
  SELECT title_id, arg_max(mean, movie_id) AS mean FROM means JOIN links USING (movie_id) GROUP BY title_id
)
SELECT t.title_id, t.average_rating, t.num_votes,
       CASE WHEN p.title_id IS NOT NULL THEN CAST(p.mean AS DOUBLE) ELSE t.movielens_rating END AS movielens_rating
FROM title_ratings t LEFT JOIN per_title p ON t.title_id = p.title_id
"""

LINKS_CTE = r"""
link_fields AS (
  SELECT list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS fs
  FROM link_lines
),
links AS (
  SELECT DISTINCT TRY_CAST(fs[1] AS BIGINT) AS movie_id, TRY_CAST(fs[2] AS BIGINT) AS title_number,
         'tt' || lpad(CAST(TRY_CAST(fs[2] AS BIGINT) AS VARCHAR),
                      CAST(greatest(7, length(CAST(TRY_CAST(fs[2] AS BIGINT) AS VARCHAR))) AS INTEGER), '0') AS title_id
  FROM link_fields
  WHERE len(fs) >= 2 AND regexp_full_match(fs[1], '[+-]?[0-9]+') AND regexp_full_match(fs[2], '[+-]?[0-9]+')
)
"""

TOP_RATED_MOVIES_SQL = "WITH " + CLEAN_RATINGS_CTE + "," + LINKS_CTE + """,
latest AS (
  SELECT user_id, movie_id, arg_max(rating, ts * 100 + CAST(rating * 10 AS BIGINT)) AS rating
  FROM clean GROUP BY user_id, movie_id
),
m AS (SELECT avg(rating) AS m FROM latest),
per_movie AS (
  SELECT movie_id, count(*) AS ratings, (sum(rating) + 10 * (SELECT m FROM m)) / (count(*) + 10) AS score
  FROM latest GROUP BY movie_id HAVING count(*) >= 50
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY score DESC, movie_id) AS rank FROM per_movie
)
SELECT CAST(r.rank AS INTEGER) AS rank, r.movie_id, r.ratings, r.score,
       (SELECT 'tt' || lpad(CAST(min(l.title_number) AS VARCHAR), CAST(greatest(7, length(CAST(min(l.title_number) AS VARCHAR))) AS INTEGER), '0')
        FROM links l WHERE l.movie_id = r.movie_id) AS title_id
FROM ranked r WHERE r.rank <= 20
"""

RATER_COHORT_RETENTION_SQL = "WITH " + CLEAN_RATINGS_CTE + """,
active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE) AS month FROM clean
),
cohorts AS (SELECT user_id, min(month) AS cohort FROM active GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT c.cohort,
       CAST((year(a.month) - year(c.cohort)) * 12 + month(a.month) - month(c.cohort) AS INTEGER) AS months_after,
       count(*) AS active_users, s.cohort_size
FROM active a JOIN cohorts c ON a.user_id = c.user_id JOIN sizes s ON c.cohort = s.cohort
GROUP BY c.cohort, 2, s.cohort_size
"""

GENRE_RATING_POPULARITY_SQL = "WITH " + CLEAN_RATINGS_CTE + "," + LINKS_CTE + """,
genres AS (
  SELECT DISTINCT l.movie_id, g.genre
  FROM links l
  JOIN (SELECT title_id, unnest(string_split(genres, ',')) AS genre FROM titles) g ON l.title_id = g.title_id
  WHERE g.genre IS NOT NULL AND g.genre <> ''
)
SELECT g.genre, count(*) AS ratings, count(DISTINCT c.movie_id) AS movies, avg(c.rating) AS mean_rating
FROM clean c JOIN genres g ON c.movie_id = g.movie_id
GROUP BY g.genre
"""

LINK_CONFLICTS_SQL = "WITH " + LINKS_CTE + """
SELECT movie_id, count(*) AS title_count, list(title_id ORDER BY title_number) AS title_ids
FROM links GROUP BY movie_id HAVING count(*) >= 2
"""

UNLINKED_RATED_MOVIES_SQL = r"""
WITH rl AS (
  SELECT list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS fs
  FROM rating_lines
),
rated AS (
  SELECT TRY_CAST(fs[2] AS BIGINT) AS movie_id, count(*) AS ratings
  FROM rl
  WHERE len(fs) >= 3 AND regexp_full_match(fs[2], '[+-]?[0-9]+')
    AND regexp_full_match(fs[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
  GROUP BY 1
),""" + LINKS_CTE + """
SELECT r.movie_id, r.ratings,
       CASE WHEN NOT EXISTS (SELECT 1 FROM links l WHERE l.movie_id = r.movie_id) THEN 'no_link'
            ELSE 'no_title_row' END AS reason
FROM rated r
WHERE NOT EXISTS (
  SELECT 1 FROM links l JOIN title_ratings t ON l.title_id = t.title_id WHERE l.movie_id = r.movie_id
)
"""

USER_RATING_SESSIONS_SQL = "WITH " + CLEAN_RATINGS_CTE.replace(
    "FROM rating_lines", "FROM (SELECT DISTINCT line FROM rating_lines)"
) + """,
marked AS (
  SELECT user_id, movie_id, ts,
         CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800 THEN 1 ELSE 0 END AS starts
  FROM clean WINDOW w AS (PARTITION BY user_id ORDER BY ts, movie_id)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts, movie_id RANGE UNBOUNDED PRECEDING) AS session
  FROM marked
)
SELECT user_id, make_timestamp(min(ts) * 1000000) AS session_start, make_timestamp(max(ts) * 1000000) AS session_end,
       count(*) AS ratings, count(DISTINCT movie_id) AS movies
FROM numbered GROUP BY user_id, session
"""

_LIKED_TOGETHER_CTE = "WITH " + CLEAN_RATINGS_CTE + """,
liked AS (
  SELECT user_id, movie_id
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) AS k FROM clean)
  WHERE k = 1 AND rating >= 4
),
fans AS (SELECT movie_id, count(*) AS n FROM liked GROUP BY 1),
pairs AS (
  SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS both_like
  FROM liked a JOIN liked b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL HAVING count(*) >= 5
),
partners AS (
  SELECT p.movie_id, p.other_movie_id, both_like, both_like / sqrt(f.n * g.n) AS score,
         CAST(row_number() OVER (PARTITION BY p.movie_id ORDER BY both_like * both_like / g.n DESC, p.other_movie_id) AS INTEGER) AS rank
  FROM pairs p JOIN fans f ON f.movie_id = p.movie_id JOIN fans g ON g.movie_id = p.other_movie_id
)"""

MOVIES_LIKED_TOGETHER_SQL = _LIKED_TOGETHER_CTE + """
SELECT movie_id, rank, other_movie_id, both_like, score FROM partners WHERE rank <= 5
"""

MOVIE_RECOMMENDATIONS_SQL = _LIKED_TOGETHER_CTE + """,
votes AS (
  SELECT l.user_id, p.other_movie_id AS movie_id, count(*) AS votes, min(p.rank) AS best, arg_min(l.movie_id, (p.rank, l.movie_id)) AS because_of
  FROM liked l JOIN partners p ON p.movie_id = l.movie_id AND p.rank <= 5
  WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.user_id = l.user_id AND c.movie_id = p.other_movie_id)
  GROUP BY ALL
),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY votes DESC, best, movie_id) AS INTEGER) AS rank FROM votes)
SELECT user_id, rank, movie_id, votes, because_of FROM ranked WHERE rank <= 10
"""

RATINGS_WITH_PRIOR_MEANS_SQL = "WITH " + CLEAN_RATINGS_CTE + """,
once AS (SELECT DISTINCT user_id, movie_id, ts, rating FROM clean)
SELECT user_id, movie_id, make_timestamp(ts * 1000000) AS rated_at, rating,
       count(*) OVER m AS movie_ratings, avg(rating) OVER m AS movie_mean,
       count(*) OVER u AS user_ratings, avg(rating) OVER u AS user_mean
FROM once
WINDOW m AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       u AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
