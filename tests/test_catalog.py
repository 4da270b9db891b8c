"""Tags, box-office records and the credits graph, checked against brute force."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from tablewright.operators import financials as fin
from tablewright.operators import tags as tg

# made-up credit lines for the test: a chain a-b-c, a pair d-e, a loner f
CREDITS = [
    "title_id,ordering,person_id,category,job,characters",
    "t1,1,a,actor,,",
    "t1,2,b,actress,,",
    "t2,1,b,actor,,",
    "t2,2,c,director,,",
    "t3,1,d,actor,,",
    "t3,2,e,actor,,",
    "t4,1,d,actor,,",
    "t4,2,e,writer,,",
    "t5,1,f,actor,,",
    "t5,1,f,actor,,",
]


@pytest.fixture
def credit_lines(spark):
    return spark.createDataFrame([(x,) for x in CREDITS], "line string")


def _graph():
    people, titles = defaultdict(set), defaultdict(set)
    for line in CREDITS[1:]:
        t, _, p = line.split(",")[:3]
        people[t].add(p)
        titles[p].add(t)
    nbrs = {p: set() for p in titles}
    for ps in people.values():
        for x in ps:
            nbrs[x] |= ps - {x}
    return nbrs


# made-up tag lines for the test
TAGS = [
    "1,10,dark,1", "2,10,dark,1", "1,10,funny,1", "1,11,dark,1", "3,11,slow,1",
    "1,12,funny,1", "2,12,slow,1", "1,13,dark,1", "2,13,Dark ,1", "4,14,odd,1",
]


def test_similar_movies_matches_brute_force(spark):
    lines = spark.createDataFrame([(x,) for x in TAGS], "line string")
    users = defaultdict(set)
    for line in TAGS:
        u, m, t, _ = line.split(",")
        users[(int(m), t.strip().lower())].add(u)
    movies = {m for m, _ in users}
    df = defaultdict(int)
    for _, t in users:
        df[t] += 1
    w = defaultdict(dict)
    for (m, t), us in users.items():
        w[m][t] = len(us) * math.log(len(movies) / df[t])
    def cos(a, b):
        dot = sum(w[a][t] * w[b].get(t, 0.0) for t in w[a])
        na = math.sqrt(sum(v * v for v in w[a].values()))
        nb = math.sqrt(sum(v * v for v in w[b].values()))
        return dot / (na * nb) if na and nb else 0.0
    expected = {}
    for a in movies:
        sims = sorted(((-cos(a, b), b) for b in movies if b != a and cos(a, b) > 0))[:5]
        for i, (s, b) in enumerate(sims, 1):
            expected[(a, i)] = (b, -s)
    got = {(r["movie_id"], r["rank"]): (r["other_movie_id"], r["similarity"]) for r in tg.similar_movies_by_tags(lines, salt=3).collect()}
    assert set(got) == set(expected)
    for k, (b, s) in expected.items():
        assert got[k][0] == b and got[k][1] == pytest.approx(s)


def test_tag_similarity_shuffles_no_movie_pairs(spark, monkeypatch):
    monkeypatch.setattr(tg, "MOVIES_AT_ONCE", 3)
    monkeypatch.setattr(tg, "TAGS_AT_ONCE", 1)
    # made-up tag lines for the test: twenty movies with the same two tags, one with neither
    lines = spark.createDataFrame([(f"1,{m},{t},5",) for m in range(20) for t in "xy"] + [("1,99,z,5",)], "line string")
    found = tg.similar_movies_by_tags(lines, salt=2)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString().split("FlatMapGroupsInPandas")[0]
    got = {(r["movie_id"], r["rank"]): r["other_movie_id"] for r in found.collect()}
    assert got == {(m, i + 1): b for m in range(20) for i, b in enumerate([b for b in range(6) if b != m][:5])}


def test_financial_lookup_smallest_title_and_one_record(spark):
    titles = spark.createDataFrame(
        [("tt0000009", "Dust Again", 1999), ("tt0000002", " dust again", 1999), ("tt0000003", "Other", 2000)],
        "title_id string, primary_title string, start_year int",
    )
    # made-up box-office lines for the test
    lines = spark.createDataFrame(
        [('1999,DUST AGAIN,Drama,"$1,000","$5,000"',), ('1999,Dust Again,Comedy,"$2,000","$5,000"',), ("2000,Nothing,Drama,1,1",), ("x,y",)],
        "line string",
    )
    out = fin.enrich_financials(lines, titles)
    kept = [tuple(r) for r in out["kept"].collect()]
    assert kept == [("tt0000002", 1999, "Dust Again", "Comedy", 2000, 5000)]
    assert sorted(r["reason"] for r in out["rejects"].collect()) == ["field_count", "no_title"]


def test_fuzzy_title_match(spark):
    # made-up titles and box-office records for the test
    titles = spark.createDataFrame(
        [("tt0000001", "Dust Again", 2000), ("tt0000002", "The Crown", 1990), ("tt0000003", "The Night", 1990)],
        "title_id string, primary_title string, start_year int",
    )
    records = spark.createDataFrame(
        [("a", 1999, "Dust Agian"), ("b", 1990, "THE CRWN"), ("c", 1970, "The Crown"), ("d", 1990, "Zzz")],
        "line string, release_year int, movie_title string",
    )
    got = {r["line"]: (r["title_id"], r["distance"]) for r in fin.fuzzy_title_matches(records, titles).collect()}
    assert got == {"a": ("tt0000001", 2), "b": ("tt0000002", 1)}


def test_fuzzy_match_finds_every_close_title(spark):
    # made-up names with up to four typing errors for the test
    r = random.Random(5)
    names = ["Inception", "Up", "It", "Ten", "The Long Way Home", "The Long Day Home", "A Quiet Harbour", "Ada", "Éclair Noir"]
    titles = [(f"tt{i:07d}", name, 1999 + i % 3) for i, name in enumerate(names, 1)]

    def mistyped(name):
        for _ in range(r.randint(1, 4)):
            at = r.randrange(len(name) + 1)
            name = name[:at] + r.choice(["", "x", "e"]) + name[at + r.randint(0, 1) :]
        return name

    records = [(str(i), 2000, mistyped(r.choice(names))) for i in range(150)] + [("typo", 2000, "Incepton")] * 2

    def norm(name):
        return " ".join("".join(c if c.isalnum() else " " for c in name.lower()).split())

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    want = {}
    for line, year, name in records:
        near = [(distance(norm(name), norm(t)), abs(year - y), i) for i, t, y in titles if abs(year - y) <= 1]
        near = [x for x in near if x[0] <= 3 and x[0] * 2 < len(norm(name))]
        if near:
            want[line] = min(near)[2]
    rows = fin.fuzzy_title_matches(
        spark.createDataFrame(records, "line string, release_year int, movie_title string"),
        spark.createDataFrame(titles, "title_id string, primary_title string, start_year int"),
    ).collect()
    assert "typo" in want and len(rows) == len(want)
    assert {x["line"]: x["title_id"] for x in rows} == want
