"""Box-office records: cleaning, title lookup, one record per title, genre figures and
the link between audience rating and box office."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions import lines as L
from tablewright.functions.text import strip_ws
from tablewright.functions.titles import title_number

REJECT_NO_TITLE = "no_title"


def title_keys(titles: DataFrame) -> DataFrame:
    """``(title_key, start_year, title_id)``: one title per lower-cased trimmed name and
    year, the smallest title number winning."""
    return (
        titles.select(
            F.lower(strip_ws(F.col("primary_title"))).alias("title_key"),
            "start_year",
            title_number(F.col("title_id")).alias("n"),
            "title_id",
        )
        .filter(F.col("start_year").isNotNull())
        .groupBy("title_key", "start_year")
        .agg(F.min(F.struct("n", "title_id")).alias("t"))
        .select("title_key", "start_year", F.col("t.title_id").alias("title_id"))
    )


def lookup_titles(records: DataFrame, titles: DataFrame) -> DataFrame:
    """Records with the ``title_id`` whose name (case-insensitive, trimmed) and year
    match; ``title_id`` is null when no title matches."""
    keys = title_keys(titles)
    return records.join(
        keys,
        (F.lower(records["movie_title"]) == keys["title_key"]) & (records["release_year"] == keys["start_year"]),
        "left",
    ).drop("title_key", "start_year")


def one_record_per_title(matched: DataFrame) -> DataFrame:
    """Per title: highest box office, then highest budget, then smallest genre, then
    smallest title text, a missing value losing to any present one at each step."""
    best = F.min(
        F.struct(
            F.col("box_office").isNull().alias("bo_null"),
            (-F.col("box_office")).alias("bo"),
            F.col("budget").isNull().alias("bu_null"),
            (-F.col("budget")).alias("bu"),
            F.col("genre").isNull().alias("g_null"),
            "genre",
            F.col("movie_title").isNull().alias("t_null"),
            "movie_title",
            "release_year",
            "budget",
            "box_office",
        )
    )
    return (
        matched.groupBy("title_id")
        .agg(best.alias("r"))
        .select("title_id", "r.release_year", "r.movie_title", "r.genre", "r.budget", "r.box_office")
    )


def enrich_financials(financial_lines: DataFrame, titles: DataFrame) -> dict:
    """``kept`` (one record per title), ``rejects`` (unparseable or unmatched lines)."""
    checked = L.financial_checks(financial_lines)
    parsed = L.accepted(checked)
    matched = lookup_titles(parsed, titles)
    kept = one_record_per_title(matched.filter(F.col("title_id").isNotNull()))
    rejects = L.rejected(checked).select("line", "reason").unionByName(
        matched.filter(F.col("title_id").isNull()).select("line", F.lit(REJECT_NO_TITLE).alias("reason"))
    )
    return {"kept": kept, "rejects": rejects}


def genre_financials(financial_lines: DataFrame) -> DataFrame:
    """Films, budget and box office totals and return on budget per genre and year."""
    rec = L.financials(financial_lines.select("line").distinct())
    both = F.col("budget").isNotNull() & F.col("box_office").isNotNull() & (F.col("budget") > 0)
    return rec.groupBy("genre", "release_year").agg(
        F.count(F.lit(1)).alias("films"),
        F.sum("budget").cast("long").alias("total_budget"),
        F.sum("box_office").cast("long").alias("total_box_office"),
        F.try_divide(
            F.sum(F.when(both, F.col("box_office"))).cast("double"),
            F.sum(F.when(both, F.col("budget"))).cast("double"),
        ).alias("roi"),
    )


def rating_vs_box_office(kept: DataFrame, title_means: DataFrame, min_films: int = 3) -> DataFrame:
    """Pearson correlation of mean rating and ln(box office) per genre."""
    x = F.col("mean")
    y = F.log(F.col("box_office").cast("double"))
    joined = kept.filter(F.col("box_office") > 0).join(title_means.select("title_id", "mean"), "title_id")
    stats = joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("films"),
        F.corr(x, y).alias("r"),
        F.stddev_pop(x).alias("sx"),
        F.stddev_pop(y).alias("sy"),
    )
    return stats.filter(F.col("films") >= min_films).select(
        "genre", "films", F.when((F.col("sx") > 0) & (F.col("sy") > 0), F.col("r")).alias("pearson")
    )


def fuzzy_title_matches(
    unmatched: DataFrame, titles: DataFrame, max_distance: int = 3, year_slack: int = 1
) -> DataFrame:
    """Closest title by name and nearby year for records that failed the exact lookup.

    Names are normalised (lower case, letters and digits only, single spaces). The closest
    name by Levenshtein distance (at most ``max_distance`` and under half the name length)
    within ``year_slack`` years wins, then the nearest year, then the smallest title
    number. Repeated lines give one row.

    No title within the distance is missed: of ``max_distance + 1`` pieces of its name at
    least one stands unchanged in the record, moved by at most ``max_distance`` places, so
    records and titles are joined on such pieces before their distance is taken.
    """

    def norm(c):
        return F.trim(F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}]+", " "))

    k = max_distance

    def begin(size, i):
        return f"cast({size} * ({i}) div {k + 1} as int)"

    def piece(name, size, i, at):
        return f"struct({size} as size, i as number, substring({name}, {at} + 1, {begin(size, 'i + 1')} - {begin(size, i)}) as piece)"

    title_pieces = f"transform(sequence(0, {k}), i -> {piece('tname', 'length(tname)', 'i', begin('length(tname)', 'i'))})"
    moved = f"sequence(greatest(0, {begin('n', 'i')} - {k}), {begin('n', 'i')} + {k})"
    record_pieces = f"""array_distinct(flatten(transform(
        sequence(greatest(1, length(rname) - {k}), length(rname) + {k}),
        n -> flatten(transform(sequence(0, {k}), i -> transform({moved}, at -> {piece('rname', 'n', 'i', 'at')})))
    )))"""
    rec = (
        unmatched.select("line", "release_year", norm(F.col("movie_title")).alias("rname"))
        .filter(F.length("rname") > 0)
        .distinct()
        .withColumn("part", F.explode(F.expr(record_pieces)))
    )
    years = F.sequence(F.col("start_year") - year_slack, F.col("start_year") + year_slack)
    tit = (
        titles.select(
            "title_id", "start_year", norm(F.col("primary_title")).alias("tname"),
            title_number(F.col("title_id")).alias("tnum"),
        )
        .filter(F.col("start_year").isNotNull() & (F.length("tname") > 0))
        .withColumn("part", F.explode(F.expr(title_pieces)))
        .withColumn("release_year", F.explode(years))
    )
    distance = F.levenshtein("rname", "tname", k)
    found = (
        rec.join(tit, ["part", "release_year"])
        .withColumn("distance", distance)
        .filter((F.col("distance") >= 0) & (F.col("distance") * 2 < F.length("rname")))
    )
    closest = F.min(
        F.struct("distance", F.abs(F.col("release_year") - F.col("start_year")).alias("years"), "tnum", "title_id", "start_year")
    )
    return (
        found.groupBy("line", "release_year", "rname")
        .agg(closest.alias("t"))
        .select("line", "release_year", "rname", "t.title_id", "t.start_year", "t.distance")
    )
