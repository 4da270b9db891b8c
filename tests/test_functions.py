"""Column expressions: title ids, exact rounding and line parsing."""

from __future__ import annotations

import re
from decimal import Decimal

from pyspark.sql import functions as F

from tablewright.functions import lines as L
from tablewright.functions.text import csv_fields
from tablewright.functions.titles import title_id


def test_title_ids_pad_to_seven_and_keep_long_numbers(spark):
    df = spark.createDataFrame([(1,), (114709,), (1234567,), (12345678,), (None,)], "n long")
    got = [r[0] for r in df.select(title_id(F.col("n"))).collect()]
    assert got == ["tt0000001", "tt0114709", "tt1234567", "tt12345678", None]


def test_csv_fields_quotes_and_empties(spark):
    df = spark.createDataFrame(
        [('3,"a ""b"", c"',), ("1,",), ('2,""',), ("",), (",x",), ("a,,b",), ('"a,b",c',)], "line string"
    )
    got = [r[0] for r in df.select(csv_fields(F.col("line"))).collect()]
    assert got == [["3", 'a "b", c'], ["1", None], ["2", ""], [None], [None, "x"], ["a", None, "b"], ["a,b", "c"]]


def test_rating_line_reasons(spark):
    # made-up rating lines for the test
    lines = [
        ("userId,movieId,rating,timestamp",),
        ("1,2",),
        ("",),
        ("  ",),
        ("1,2,NA,100",),
        ("1,2,7.0,100",),
        ("1,2,3.25,100",),
        ("1,2,3.5,100,extra",),
        (" 1, 2 ,3.5,100\r",),
        ("1,2,0.5,100",),
    ]
    df = spark.createDataFrame(lines, "line string")
    got = [r["reason"] for r in L.rating_checks(df).collect()]
    assert got == ["bad_number", "field_count", "empty", "empty", "bad_number", "out_of_range", "out_of_range", "field_count", None, None]


def test_enrichment_parsing_is_lenient_on_extra_fields(spark):
    df = spark.createDataFrame([("x,5,3.5,1,extra",), ("1,5",), ("1,five,3",), ("1, 5 ,2.25",)], "line string")
    rows = L.enrichment_ratings(df).collect()
    assert [r["reason"] for r in rows] == [None, "field_count", "bad_number", None]
    assert rows[0]["movie_id"] == 5
    assert rows[3]["rating"] == Decimal("2.250000")


def test_links_drop_leading_zeros(spark):
    df = spark.createDataFrame([("7,0001402,9",), ("8,12345678,",), ("movieId,imdbId,tmdbId",), ("9,,",)], "line string")
    rows = L.link_checks(df).collect()
    assert [(r["movie_id"], r["title_id"], r["reason"]) for r in rows] == [
        (7, "tt0001402", None),
        (8, "tt12345678", None),
        (None, None, "bad_number"),
        (9, None, "bad_number"),
    ]


def test_tags_trimmed_and_exact(spark):
    # made-up tag lines for the test
    df = spark.createDataFrame(
        [("1,9,funny,1",), ("2,9,funny ,2",), ("3,9,Funny,3",), ('4,9,"dark, slow",4',), ("5,9,,5",), ("userId,movieId,tag,timestamp",)],
        "line string",
    )
    tags = sorted(r["tag"] for r in L.movie_tags(df).distinct().collect())
    assert tags == ["Funny", "dark, slow", "funny"]


def test_financial_line_cleaning(spark):
    df = spark.createDataFrame([('1999,"Dust, Again",Drama,"$1,500,000",',), ("year,title,genre,budget,box_office",), ("2001,X,Y,N/A,$0",)], "line string")
    rows = L.financial_checks(df).collect()
    assert tuple(rows[0])[1:] == (1999, "Dust, Again", "Drama", 1500000, None, None)
    assert rows[1]["reason"] == "bad_number"
    assert (rows[2]["budget"], rows[2]["box_office"]) == (None, 0)


def test_sessions_match_brute_force(spark):
    import random

    from tablewright.operators.ratings import user_rating_sessions

    rnd = random.Random(5)
    rows, lines = [], []
    for user in (1, 2, 3):
        t = 1_500_000_000
        for _ in range(300):
            t += rnd.choice([5, 60, 900, 1799, 1800, 1801, 4000, 90000, 86400 * 3])
            movie = rnd.randint(1, 20)
            rows.append((user, movie, t))
            lines.append(f"{user},{movie},3.5,{t}")
    lines += lines[:10]  # exact repeats count once
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    expected = []
    for user in (1, 2, 3):
        mine = sorted((t, m) for u, m, t in rows if u == user)
        sessions = []
        for t, m in mine:
            if sessions and t - sessions[-1][-1][0] <= 1800:
                sessions[-1].append((t, m))
            else:
                sessions.append([(t, m)])
        for s in sessions:
            expected.append((user, s[0][0], s[-1][0], len(s), len({m for _, m in s})))
    got = [
        (r["user_id"], int(r["session_start"].timestamp()), int(r["session_end"].timestamp()), r["ratings"], r["movies"])
        for r in user_rating_sessions(df, bucket_seconds=3600).collect()
    ]
    assert sorted(got) == sorted(expected)


def test_sessions_are_found_in_bounded_parts_and_keep_tied_ratings_together(spark, monkeypatch, capsys):
    from tablewright import session
    from tablewright.operators.ratings import user_rating_sessions

    monkeypatch.setattr(session, "ROWS_A_TASK", 50)
    # Made-up lines: every user rates one movie twice in the same second, then again a day later.
    lines = spark.range(1000).selectExpr(
        "concat_ws(',', id div 4, 7, 1 + id % 2, 1000000 + 86400 * (id div 2 % 2)) AS line"
    )
    found = user_rating_sessions(lines)
    found.explain()
    assert re.search(r"hashpartitioning\(user_id#\d+L?, session#\d+L?, 20\)", capsys.readouterr().out)
    assert [r.ratings for r in found.collect()] == [2] * 500
