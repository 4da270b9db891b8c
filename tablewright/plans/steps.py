"""The single steps of the enrichment jobs, each runnable on its own over the line tables.

They are the building blocks the enrichments compose (parsing, totals, means, links,
re-keying to title ids, distinct tags, title lookup) and are handy when checking one
step of a run, for example with ``preview_rows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import lines as L
from tablewright.operators import financials as fin
from tablewright.operators import ratings as rt
from tablewright.plans.catalog import FINANCIAL_LINES_CTE, TAG_CTE
from tablewright.plans.movies import LINKS_CTE
from tablewright.sources.tables import read_lines_table, read_table

PREVIEW_ROWS = 31  # rows shown of a stage: the count is tested after each printed row


def _accepted_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.accepted(L.enrichment_ratings(read_lines_table(spark, base_dir, "rating_lines"))).select(
        "movie_id", "rating"
    )


def extract_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(movie_id, rating)`` of every rating line that parses (repeats kept)."""
    return _accepted_ratings(spark, base_dir)


def extract_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(movie_id, imdb_id)`` of every link line that parses (repeats kept)."""
    return L.links(read_lines_table(spark, base_dir, "link_lines")).select(
        "movie_id", F.col("title_number").alias("imdb_id")
    )


def extract_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(movie_id, tag)`` of every tag line with a movie id and a non-empty tag."""
    return L.movie_tags(read_lines_table(spark, base_dir, "tag_lines"))


def clean_financials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned box-office records of every financial line that parses."""
    return L.financials(read_lines_table(spark, base_dir, "financial_lines"))


def rating_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact rating sum and count per movie."""
    return rt.rating_totals(_accepted_ratings(spark, base_dir))


def average_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rating per movie, rounded half up to two places."""
    return rt.average_ratings(_accepted_ratings(spark, base_dir))


def link_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rated movie's mean next to every title number it links to."""
    means = rt.average_ratings(_accepted_ratings(spark, base_dir))
    links = L.links(read_lines_table(spark, base_dir, "link_lines")).select("movie_id", "title_number").distinct()
    return means.join(links, "movie_id").select(
        "movie_id", F.col("title_number").alias("imdb_id"), "ratings", "mean"
    )


def rekey_title_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Means re-keyed from movie ids to title ids (highest movie id wins a shared title)."""
    means = rt.average_ratings(_accepted_ratings(spark, base_dir))
    links = L.links(read_lines_table(spark, base_dir, "link_lines"))
    return rt.title_means(means, links).select("title_id", "mean")


def distinct_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct ``(movie_id, tag)`` pairs."""
    return L.movie_tags(read_lines_table(spark, base_dir, "tag_lines")).distinct()


def link_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each movie's distinct tags next to every title number it links to."""
    tags = L.movie_tags(read_lines_table(spark, base_dir, "tag_lines")).distinct()
    links = L.links(read_lines_table(spark, base_dir, "link_lines")).select("movie_id", "title_number").distinct()
    return tags.join(links, "movie_id").select("movie_id", "tag", F.col("title_number").alias("imdb_id"))


def title_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cleaned box-office record with the title id its name and year match (null if none)."""
    records = L.financials(read_lines_table(spark, base_dir, "financial_lines"))
    return fin.lookup_titles(records, read_table(spark, base_dir, "titles"))


def preview(df: DataFrame, order_by: list[str], n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows of a stage in a repeatable order."""
    return df.orderBy(*order_by).limit(n)


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 31 per-movie means, by movie id, for a look at the averaging stage."""
    return preview(rt.average_ratings(_accepted_ratings(spark, base_dir)), ["movie_id"])


# Reference SQL of the steps over the tables registered under their own names, used by
# the tests to check the DataFrame plans with another engine.

_ACCEPTED_RATINGS_CTE = r"""
rl AS (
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
  SELECT movie_id, CAST(n AS BIGINT) AS ratings,
         CAST(sign(u) * ((2 * abs(u) + n * 10000) // (2 * n * 10000)) / 100.0 AS DOUBLE) AS mean
  FROM (SELECT movie_id, CAST(sum(rating) * 1000000 AS HUGEINT) AS u, CAST(count(*) AS HUGEINT) AS n
        FROM acc GROUP BY movie_id)
)
"""

EXTRACT_RATINGS_SQL = "WITH " + _ACCEPTED_RATINGS_CTE + "SELECT movie_id, rating FROM acc"

RATING_TOTALS_SQL = "WITH " + _ACCEPTED_RATINGS_CTE + """
SELECT movie_id, sum(rating) AS total, count(*) AS ratings FROM acc GROUP BY movie_id
"""

AVERAGE_RATINGS_SQL = "WITH " + _ACCEPTED_RATINGS_CTE + "SELECT movie_id, ratings, mean FROM means"

PREVIEW_ROWS_SQL = "WITH " + _ACCEPTED_RATINGS_CTE + """
SELECT movie_id, ratings, mean FROM means ORDER BY movie_id LIMIT 31
"""



EXTRACT_LINKS_SQL = r"""
WITH lf AS (
  SELECT list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS fs
  FROM link_lines
)
SELECT TRY_CAST(fs[1] AS BIGINT) AS movie_id, TRY_CAST(fs[2] AS BIGINT) AS imdb_id
FROM lf
WHERE len(fs) >= 2 AND regexp_full_match(fs[1], '[+-]?[0-9]+') AND regexp_full_match(fs[2], '[+-]?[0-9]+')
"""

LINK_RATINGS_SQL = "WITH " + _ACCEPTED_RATINGS_CTE + "," + LINKS_CTE + """
SELECT m.movie_id, l.title_number AS imdb_id, m.ratings, m.mean FROM means m JOIN links l ON m.movie_id = l.movie_id
"""

REKEY_TITLE_IDS_SQL = "WITH " + _ACCEPTED_RATINGS_CTE + "," + LINKS_CTE + """
SELECT l.title_id, arg_max(m.mean, m.movie_id) AS mean FROM means m JOIN links l ON m.movie_id = l.movie_id
GROUP BY l.title_id
"""



EXTRACT_TAGS_SQL = (
    "WITH "
    + TAG_CTE
    + r"""
SELECT TRY_CAST(m AS BIGINT) AS movie_id, t AS tag
FROM tag_trim WHERE n >= 3 AND regexp_full_match(m, '[+-]?[0-9]+') AND length(t) > 0
"""
)

DISTINCT_TAGS_SQL = "WITH " + TAG_CTE + "SELECT movie_id, tag FROM movie_tags"

LINK_TAGS_SQL = "WITH " + TAG_CTE + "," + LINKS_CTE + """
SELECT t.movie_id, t.tag, l.title_number AS imdb_id FROM movie_tags t JOIN links l ON t.movie_id = l.movie_id
"""



CLEAN_FINANCIALS_SQL = "WITH " + FINANCIAL_LINES_CTE + """
SELECT release_year, movie_title, genre, budget, box_office FROM fin_ok
"""

TITLE_LOOKUP_SQL = "WITH " + FINANCIAL_LINES_CTE + r""",
title_keys AS (
  SELECT lower(regexp_replace(primary_title, '^\s+|\s+$', '', 'g')) AS title_key, start_year,
         arg_min(title_id, CAST(substr(title_id, 3) AS BIGINT)) AS title_id
  FROM titles WHERE start_year IS NOT NULL GROUP BY 1, 2
)
SELECT f.release_year, f.movie_title, f.genre, f.budget, f.box_office, k.title_id
FROM fin_ok f LEFT JOIN title_keys k ON lower(f.movie_title) = k.title_key AND f.release_year = k.start_year
"""

# Whole-job checks composed from the steps above.

RATING_UPDATE_DIFF_SQL = """
SELECT b.title_id, b.movielens_rating AS old_rating, a.movielens_rating AS new_rating
FROM title_ratings b JOIN ({after}) a ON b.title_id = a.title_id
WHERE b.movielens_rating IS DISTINCT FROM a.movielens_rating
"""

TITLE_COVERAGE_REPORT_SQL = """
SELECT t.title_type, count(*) AS titles,
       count(*) FILTER (WHERE r.title_id IS NOT NULL) AS rated,
       count(*) FILTER (WHERE g.title_id IS NOT NULL) AS tagged,
       count(*) FILTER (WHERE f.title_id IS NOT NULL) AS financed
FROM titles t
LEFT JOIN ({rated}) r ON t.title_id = r.title_id
LEFT JOIN (SELECT DISTINCT title_id FROM ({tagged})) g ON t.title_id = g.title_id
LEFT JOIN ({financed}) f ON t.title_id = f.title_id
GROUP BY t.title_type
"""

RATING_VS_BOX_OFFICE_SQL = """
SELECT genre, count(*) AS films,
       CASE WHEN stddev_pop(mean) > 0 AND stddev_pop(ln(box_office)) > 0 THEN corr(mean, ln(box_office)) END AS pearson
FROM ({financed}) f JOIN ({rated}) r ON f.title_id = r.title_id
WHERE f.box_office > 0
GROUP BY genre HAVING count(*) >= 3
"""


def _compose() -> dict[str, str]:
    from tablewright.plans.catalog import FINANCIALS_ENRICHMENT_SQL, TAGS_ENRICHMENT_SQL
    from tablewright.plans.movies import RATINGS_ENRICHMENT_SQL

    return {
        "rating_update_diff": RATING_UPDATE_DIFF_SQL.format(after=RATINGS_ENRICHMENT_SQL),
        "title_coverage_report": TITLE_COVERAGE_REPORT_SQL.format(
            rated=REKEY_TITLE_IDS_SQL, tagged=TAGS_ENRICHMENT_SQL, financed=FINANCIALS_ENRICHMENT_SQL
        ),
        "rating_vs_box_office": RATING_VS_BOX_OFFICE_SQL.format(financed=FINANCIALS_ENRICHMENT_SQL, rated=REKEY_TITLE_IDS_SQL),
    }


COMPOSED_SQL = _compose()
