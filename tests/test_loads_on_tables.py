"""Loads and the strict enrichment on the sf0.001 tables."""

from __future__ import annotations

import os

import pytest
from tablewright.plans import movies
from tablewright.sources.tables import read_lines_table, read_table


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def test_strict_enrichment_equals_lenient_on_clean_lines(spark, sf, tmp_dir):
    ratings = read_lines_table(spark, sf, "rating_lines")
    links = read_lines_table(spark, sf, "link_lines")
    titles = read_table(spark, sf, "title_ratings")
    from tablewright.functions import lines as L

    clean_ratings = L.accepted(L.enrichment_ratings(ratings)).select("line")
    clean_links = L.accepted(L.link_checks(links)).select("line")
    strict = movies.run_ratings_enrichment(spark, clean_ratings, clean_links, titles, os.path.join(tmp_dir, "s"), strict=True)
    lenient = movies.run_ratings_enrichment(spark, ratings, links, titles, os.path.join(tmp_dir, "l"))
    assert sorted(map(tuple, strict.collect())) == sorted(map(tuple, lenient.collect()))
    with pytest.raises(movies.UnparseableLineError):
        movies.run_ratings_enrichment(spark, ratings, links, titles, os.path.join(tmp_dir, "f"), strict=True)
    assert not os.path.exists(os.path.join(tmp_dir, "f", "title_ratings"))


def test_command_line_writes_a_job_result(spark, sf, tmp_dir):
    from tablewright.__main__ import main

    out = os.path.join(tmp_dir, "weekend")
    assert main(["weekend_orders", sf, "--out", out, "--master", "local[2]"]) == 0
    assert spark.read.parquet(out).count() == 1
