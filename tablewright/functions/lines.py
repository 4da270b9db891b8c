"""Parsers for the film catalog's raw text lines.

Each parser maps a DataFrame with a ``line`` column to typed columns plus, where a job
quarantines lines, a ``reason`` that is null for an accepted line. Everything is a
column expression over the line, so parsing is a narrow, code-generated projection.

Formats (zero-based fields):

- rating lines  ``user_id,movie_id,rating,timestamp``
- link lines    ``movie_id,title_number,tmdb_id``
- tag lines     ``user_id,movie_id,tag,timestamp`` (quote-aware)
- financials    ``release_year,movie_title,genre,budget,box_office`` (quote-aware)
- credit lines  ``title_id,ordering,person_id,category,job,characters`` (quote-aware)
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import (
    csv_field,
    csv_parts,
    drop_trailing_cr,
    is_blank,
    strip_ws,
    to_decimal,
    to_int,
    to_long,
    trimmed,
)
from tablewright.functions.titles import title_id

RATING_MIN = 0.5
RATING_MAX = 5.0
RATING_STEP = 0.5

# Reasons for a rating line that is not a clean rating, in the order they are tested.
REJECT_EMPTY = "empty"
REJECT_FIELD_COUNT = "field_count"
REJECT_BAD_NUMBER = "bad_number"
REJECT_OUT_OF_RANGE = "out_of_range"


def _seconds_to_timestamp(seconds: Column) -> Column:
    return F.timestamp_seconds(seconds)


def _utc_date(seconds: Column) -> Column:
    """UTC calendar date of Unix seconds, independent of the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86400).cast("int"))


def keep(df: DataFrame, predicate: Callable[[Column], Column]) -> DataFrame:
    """Rows of a parsed table for which ``predicate`` (given the row as a struct) holds.

    The rows pass through a generator instead of a filter, so the optimizer cannot push
    the test below the parsing layers and evaluate the parse expressions again inside it.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.filter(F.array(row), predicate)))


def accepted(checked: DataFrame) -> DataFrame:
    """Parsed rows without a rejection ``reason``."""
    return keep(checked, lambda r: r["reason"].isNull())


def rejected(checked: DataFrame) -> DataFrame:
    """Parsed rows with a rejection ``reason``."""
    return keep(checked, lambda r: r["reason"].isNotNull())


def _layer(df: DataFrame, **cols: Column) -> DataFrame:
    """Add columns in their own projection. Parsing is written as a stack of such layers
    (fields, then typed values, then the reason), so each expensive expression is
    computed once per line and later layers and filters refer to its result."""
    return df.select("*", *[c.alias(name) for name, c in cols.items()])


def rating_checks(lines: DataFrame) -> DataFrame:
    """Strict reading of rating lines.

    A clean line, after one trailing carriage return is removed, has exactly four
    comma-separated fields, each trimmed; integer user id, movie id and timestamp; and
    a rating that is a multiple of 0.5 from 0.5 to 5.0. Adds ``user_id``, ``movie_id``,
    ``rating`` (double), ``ts`` (Unix seconds), ``rated_at`` and ``reason`` (null when clean).
    """
    body = _layer(lines, _body=drop_trailing_cr(F.col("line")))
    split = _layer(body, _parts=F.split("_body", ","))
    fields = _layer(split, **{f"_f{i}": trimmed(F.col("_parts"), i) for i in range(4)})
    typed = _layer(
        fields,
        user_id=to_long(F.col("_f0")),
        movie_id=to_long(F.col("_f1")),
        _rating=to_decimal(F.col("_f2"), 38, 6),
        ts=to_long(F.col("_f3")),
    )
    r = F.col("_rating")
    # The range and step are tested on the unrounded value: twice a multiple of 0.5 is a
    # whole number.
    twice = F.col("_r") / F.lit(RATING_STEP)
    in_range = (F.col("_r") >= F.lit(RATING_MIN)) & (F.col("_r") <= F.lit(RATING_MAX)) & (twice == F.floor(twice))
    typed = _layer(typed, _r=F.when(r.isNotNull(), F.col("_f2").try_cast("double")))
    # A line with four fields has three commas, so it cannot be blank.
    blank = F.when(F.size("_parts") == 4, F.lit(False)).otherwise(is_blank(F.col("_body")))
    reason = (
        F.when(blank, F.lit(REJECT_EMPTY))
        .when(F.size("_parts") != 4, F.lit(REJECT_FIELD_COUNT))
        .when(
            F.col("user_id").isNull() | F.col("movie_id").isNull() | r.isNull() | F.col("ts").isNull(),
            F.lit(REJECT_BAD_NUMBER),
        )
        .when(~in_range, F.lit(REJECT_OUT_OF_RANGE))
    )
    return _layer(typed, reason=reason).select(
        *lines.columns,
        "user_id",
        "movie_id",
        F.col("_r").alias("rating"),
        "ts",
        "reason",
        _seconds_to_timestamp(F.col("ts")).alias("rated_at"),
    )


def clean_ratings(lines: DataFrame) -> DataFrame:
    """Clean rating lines only: ``user_id, movie_id, rating, ts, rated_at, rated_on``
    (``rated_on`` is the UTC calendar date). Repeated lines are kept."""
    return (
        accepted(rating_checks(lines))
        .select("user_id", "movie_id", "rating", "ts", "rated_at", _utc_date(F.col("ts")).alias("rated_on"))
    )


def rating_line_rejects(lines: DataFrame) -> DataFrame:
    """Every line that is not a clean rating, with the first failing reason."""
    return rejected(rating_checks(lines)).select("line", "reason")


def enrichment_ratings(lines: DataFrame) -> DataFrame:
    """Lenient reading used by the ratings enrichment: split on every comma, fields
    trimmed, field 1 an integer movie id and field 2 a number; extra fields ignored.

    Returns ``line, movie_id, rating`` (exact decimal) and ``reason`` (null if accepted).
    """
    parts = _layer(lines.select("line"), _parts=F.split("line", ","))
    fields = _layer(parts, _f1=trimmed(F.col("_parts"), 1), _f2=trimmed(F.col("_parts"), 2))
    typed = _layer(
        fields,
        movie_id=to_long(F.col("_f1")),
        rating=to_decimal(F.col("_f2"), 38, 6),
    )
    reason = F.when(F.size("_parts") < 3, F.lit(REJECT_FIELD_COUNT)).when(
        F.col("movie_id").isNull() | F.col("rating").isNull(), F.lit(REJECT_BAD_NUMBER)
    )
    return _layer(typed, reason=reason).select("line", "movie_id", "rating", "reason")


def link_checks(lines: DataFrame) -> DataFrame:
    """Link lines: split on every comma, trimmed, field 0 the movie id and field 1 the
    title number (leading zeros dropped). Returns ``line, movie_id, title_number,
    title_id, reason``."""
    parts = _layer(lines.select("line"), _parts=F.split("line", ","))
    fields = _layer(parts, _f0=trimmed(F.col("_parts"), 0), _f1=trimmed(F.col("_parts"), 1))
    typed = _layer(
        fields,
        movie_id=to_long(F.col("_f0")),
        title_number=to_long(F.col("_f1")),
    )
    reason = F.when(F.size("_parts") < 2, F.lit(REJECT_FIELD_COUNT)).when(
        F.col("movie_id").isNull() | F.col("title_number").isNull(), F.lit(REJECT_BAD_NUMBER)
    )
    return _layer(typed, title_id=title_id(F.col("title_number")), reason=reason).select(
        "line", "movie_id", "title_number", "title_id", "reason"
    )


def links(lines: DataFrame) -> DataFrame:
    """Accepted links ``(movie_id, title_number, title_id)``, repeats kept."""
    return accepted(link_checks(lines)).select("movie_id", "title_number", "title_id")


def tag_fields(lines: DataFrame) -> DataFrame:
    """Quote-aware tag lines: ``n_fields, user_id, movie_id, tag`` (trimmed) and ``ts_text``."""
    parts = _layer(lines.select("line"), _p=csv_parts(F.col("line")))
    fields = _layer(parts, **{f"_f{i}": csv_field(F.col("_p"), i) for i in range(4)})
    return fields.select(
        F.size("_p").alias("n_fields"),
        to_long(strip_ws(F.col("_f0"))).alias("user_id"),
        to_long(strip_ws(F.col("_f1"))).alias("movie_id"),
        strip_ws(F.col("_f2")).alias("tag"),
        F.col("_f3").alias("ts_text"),
    )


def movie_tags(lines: DataFrame) -> DataFrame:
    """``(movie_id, tag)`` from lines with at least three fields, an integer movie id and
    a non-empty trimmed tag. Tags compare exactly; repeats are kept."""
    return keep(
        tag_fields(lines), lambda r: (r["n_fields"] >= 3) & r["movie_id"].isNotNull() & (F.length(r["tag"]) > 0)
    ).select("movie_id", "tag")


def tag_uses(lines: DataFrame) -> DataFrame:
    """``(user_id, movie_id, tag_key)`` for lines with at least four fields and integer
    ids; the key is the tag trimmed and lower-cased, and empty keys are dropped."""
    return keep(
        tag_fields(lines),
        lambda r: (r["n_fields"] >= 4)
        & r["user_id"].isNotNull()
        & r["movie_id"].isNotNull()
        & (F.length(r["tag"]) > 0),
    ).select("user_id", "movie_id", F.lower(F.col("tag")).alias("tag_key"))


def _money(c: Column) -> Column:
    """Money text such as ``$1,500,000`` as a whole number; empty or unparseable is null."""
    return to_long(F.regexp_replace(c, r"[$,\s]", ""))


def financial_checks(lines: DataFrame) -> DataFrame:
    """Quote-aware financial lines: ``line, release_year, movie_title, genre, budget,
    box_office, reason``. At least five fields and an integer year are required."""
    parts = _layer(lines.select("line"), _p=csv_parts(F.col("line")))
    fields = _layer(parts, **{f"_f{i}": csv_field(F.col("_p"), i) for i in range(5)})
    typed = _layer(fields, release_year=to_int(strip_ws(F.col("_f0"))))
    reason = F.when(F.size("_p") < 5, F.lit(REJECT_FIELD_COUNT)).when(
        F.col("release_year").isNull(), F.lit(REJECT_BAD_NUMBER)
    )
    return typed.select(
        "line",
        "release_year",
        strip_ws(F.col("_f1")).alias("movie_title"),
        strip_ws(F.col("_f2")).alias("genre"),
        _money(F.col("_f3")).alias("budget"),
        _money(F.col("_f4")).alias("box_office"),
        reason.alias("reason"),
    )


def financials(lines: DataFrame) -> DataFrame:
    """Accepted, cleaned financial records (repeats kept)."""
    return (
        accepted(financial_checks(lines))
        .select("release_year", "movie_title", "genre", "budget", "box_office")
    )


def credit_checks(lines: DataFrame) -> DataFrame:
    """Quote-aware credit lines: ``line, title_id, ordering, person_id, category, job,
    characters, reason``. At least six fields and an integer ordering are required, so
    the header line is rejected."""
    parts = _layer(lines.select("line"), _p=csv_parts(drop_trailing_cr(F.col("line"))))
    fields = _layer(parts, **{f"_f{i}": csv_field(F.col("_p"), i) for i in range(6)})
    typed = _layer(fields, ordering=to_int(strip_ws(F.col("_f1"))))
    reason = F.when(F.size("_p") < 6, F.lit(REJECT_FIELD_COUNT)).when(
        F.col("ordering").isNull(), F.lit(REJECT_BAD_NUMBER)
    )
    return typed.select(
        "line",
        strip_ws(F.col("_f0")).alias("title_id"),
        "ordering",
        strip_ws(F.col("_f2")).alias("person_id"),
        F.col("_f3").alias("category"),
        F.col("_f4").alias("job"),
        F.col("_f5").alias("characters"),
        reason.alias("reason"),
    )


def credits(lines: DataFrame) -> DataFrame:
    """Accepted credit records; repeated lines count once."""
    return (
        accepted(credit_checks(lines.select("line").distinct()))
        .select("title_id", "ordering", "person_id", "category", "job", "characters")
    )
