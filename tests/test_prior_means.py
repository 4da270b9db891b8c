"""Ratings beside the means before them, with busy and other movies and users, on made-up ratings."""

from __future__ import annotations

import random
import re

import pytest

from tablewright.operators import ratings


@pytest.mark.parametrize("busy", [1, 5, ratings.BUSY])  # none, the two busiest, all
def test_prior_means_equal_plain_counting(spark, monkeypatch, busy):
    monkeypatch.setattr(ratings, "BUSY", busy)
    r = random.Random(3)
    # Movie 1 and user 1 have most ratings; many are given in the same second or on the same day.
    rows = [(r.choice([1, 1, r.randrange(30)]), r.choice([1, 1, r.randrange(30)]), r.randrange(-40, 40) * 21600, r.randrange(1, 11) / 2) for _ in range(300)]
    odd = [(None, 1, 0, 3.0), (1, None, 0, 3.0), (1, 1, None, 3.0)]
    clean = spark.createDataFrame(rows + rows[:50] + odd, "user_id long, movie_id long, ts long, rating double")
    found = ratings.with_prior_means(ratings.distinct_ratings(clean))

    once, want = set(rows), []
    for u, m, t, rating in once:
        of_movie = [x[3] for x in once if x[1] == m and x[2] < t]
        of_user = [x[3] for x in once if x[0] == u and x[2] < t]
        want.append((u, m, t, rating, *(f(v) for v in (of_movie, of_user) for f in (len, lambda v: sum(v) / len(v) if v else None))))
    got = found.selectExpr("user_id", "movie_id", "unix_seconds(rated_at)", "rating", "movie_ratings", "movie_mean", "user_ratings", "user_mean")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_ratings_are_dealt_out_once_by_movie_and_once_by_user(spark, monkeypatch):
    monkeypatch.setattr(ratings, "BUSY", 5)
    rows = spark.createDataFrame([(u, m, u * m, 4.0, 0) for u in range(9) for m in range(9)], "user_id long, movie_id long, ts long, rating double, day long")
    plan = ratings.with_prior_means(rows)._jdf.queryExecution().executedPlan().toString()
    assert sorted(re.findall(r"Exchange hashpartitioning\((\w+)#\d+L, \d+\)", plan)) == ["movie_id", "user_id"]
    assert plan.count("Exchange") == 2
