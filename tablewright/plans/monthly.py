"""Movies' mean ratings kept current month by month.

Ratings are stored by calendar month. A run reads the months after the last applied one,
adds them to the totals that the run before stored for each movie, and lists the means that
changed. Its record is written last, so a run that is broken off counts for nothing and can
be repeated, and no month is applied twice.
"""

from __future__ import annotations

import datetime
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.lines import clean_ratings
from tablewright.operators.sinks import exists, list_dirs
from tablewright.plans.movies import CLEAN_RATINGS_CTE
from tablewright.session import fresh_dir, materialize
from tablewright.sources.tables import read_lines_table

# Ratings are whole numbers of half stars, so that sums are exact.
RATINGS = "movie_id bigint, halves bigint, month date"
TOTALS = "movie_id bigint, halves bigint, ratings bigint"
CHANGES = "month date, movie_id bigint, old_mean double, new_mean double, ratings bigint"


def store_by_month(rating_lines: DataFrame, path: str) -> None:
    """Append the clean rating lines to the folder of their UTC calendar month."""
    month = F.trunc("rated_on", "month").alias("month")
    rows = clean_ratings(rating_lines).select("movie_id", (F.col("rating") * 2).cast("bigint").alias("halves"), month)
    rows.write.mode("append").partitionBy("month").parquet(path)


def stored_months(spark: SparkSession, path: str) -> list[datetime.date]:
    """Months with stored ratings, ascending."""
    names = [os.path.basename(p.rstrip("/")) for p, _ in list_dirs(spark, path)]
    return sorted(datetime.date.fromisoformat(n.split("=", 1)[1]) for n in names if n.startswith("month="))


def _runs(spark: SparkSession, root: str) -> list[tuple[datetime.date, str]]:
    """``(last month, folder)`` of the completed runs in order."""
    found = []
    for folder, _ in list_dirs(spark, root):
        record = os.path.join(folder, "record")
        if exists(spark, os.path.join(record, "_SUCCESS")):
            found.append((spark.read.parquet(record).first()["last_month"], folder))
    return sorted(found)


def _mean(halves: Column, ratings: Column) -> Column:
    """Mean in stars, rounded half up to two places; null without ratings."""
    return F.when(ratings > 0, F.call_function("div", halves * 100 + ratings, ratings * 2) / 100)


def _changes(sums: DataFrame, before: DataFrame) -> DataFrame:
    """Changed means per month from the months' sums and the totals before them."""
    so_far = Window.partitionBy("movie_id").orderBy("month")
    start = before.select("movie_id", F.col("halves").alias("start_halves"), F.col("ratings").alias("start_ratings"))
    running = sums.join(start, "movie_id", "left").withColumns(
        {
            "halves_after": F.coalesce("start_halves", F.lit(0)) + F.sum("halves").over(so_far),
            "after": F.coalesce("start_ratings", F.lit(0)) + F.sum("ratings").over(so_far),
        }
    )
    old = _mean(F.col("halves_after") - F.col("halves"), F.col("after") - F.col("ratings"))
    new = _mean(F.col("halves_after"), F.col("after"))
    means = running.select("month", "movie_id", old.alias("old_mean"), new.alias("new_mean"), F.col("after").alias("ratings"))
    return means.filter(~F.col("old_mean").eqNullSafe(F.col("new_mean")))


def apply_months(spark: SparkSession, root: str, path: str, until: datetime.date | None = None) -> bool:
    """Apply the months stored at ``path`` after the last applied one, up to ``until``;
    returns False if there is none.

    A month must be complete when it is applied: ratings stored for it later aren't counted.
    """
    runs = _runs(spark, root)
    months = [m for m in stored_months(spark, path) if (not runs or m > runs[-1][0]) and (until is None or m <= until)]
    if not months:
        return False
    new = spark.read.schema(RATINGS).parquet(path).filter(F.col("month").between(months[0], months[-1]))
    sums = materialize(
        new.groupBy("movie_id", "month").agg(F.sum("halves").alias("halves"), F.count(F.lit(1)).alias("ratings"))
    )
    before = spark.read.schema(TOTALS).parquet(os.path.join(runs[-1][1], "totals")) if runs else spark.createDataFrame([], TOTALS)
    folder = os.path.join(root, f"run-{uuid.uuid4().hex[:12]}")
    _changes(sums, before).write.parquet(os.path.join(folder, "changes"))
    totals = before.unionByName(sums.drop("month")).groupBy("movie_id")
    totals.agg(F.sum("halves").alias("halves"), F.sum("ratings").alias("ratings")).write.parquet(os.path.join(folder, "totals"))
    spark.createDataFrame([(months[-1],)], "last_month date").coalesce(1).write.parquet(os.path.join(folder, "record"))
    return True


def mean_changes(spark: SparkSession, root: str) -> DataFrame:
    """``month, movie_id, old_mean, new_mean, ratings``: every changed mean of all runs."""
    folders = [os.path.join(folder, "changes") for _, folder in _runs(spark, root)]
    if not folders:
        return spark.createDataFrame([], CHANGES)
    return spark.read.schema(CHANGES).parquet(*folders)


def monthly_rating_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean ratings that changed in each month; the latest month is a run of its own."""
    folder = fresh_dir(spark, "monthly_ratings")
    by_month, runs = os.path.join(folder, "ratings"), os.path.join(folder, "runs")
    store_by_month(read_lines_table(spark, base_dir, "rating_lines"), by_month)
    for until in stored_months(spark, by_month)[-2:]:
        apply_months(spark, runs, by_month, until)
    return mean_changes(spark, runs)


MONTHLY_RATING_CHANGES_SQL = "WITH " + CLEAN_RATINGS_CTE + """,
monthly AS (
  SELECT movie_id, CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE) AS month,
         sum(CAST(rating * 2 AS BIGINT)) AS halves, count(*) AS n
  FROM clean GROUP BY ALL
),
running AS (
  SELECT movie_id, month, halves, n, sum(halves) OVER w AS halves_after, sum(n) OVER w AS n_after
  FROM monthly WINDOW w AS (PARTITION BY movie_id ORDER BY month)
),
means AS (
  SELECT month, movie_id,
         CASE WHEN n_after > n
              THEN ((halves_after - halves) * 100 + n_after - n) // (2 * (n_after - n)) / 100.0 END AS old_mean,
         (halves_after * 100 + n_after) // (2 * n_after) / 100.0 AS new_mean,
         CAST(n_after AS BIGINT) AS ratings
  FROM running
)
SELECT * FROM means WHERE old_mean IS DISTINCT FROM new_mean
"""
