"""Keyed updates, inserts and the order-table key checks."""

from __future__ import annotations

import functools
import sqlite3

import pytest
from pyspark.sql import functions as F
from tablewright.operators.sinks import new_rows, split_rejects, update_by_key, write_partitions_to_database


def test_update_by_key_is_not_an_upsert_and_writes_nulls(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v int")
    updates = spark.createDataFrame([("a", 9), ("b", None), ("z", 5)], "k string, v int")
    got = sorted(tuple(r) for r in update_by_key(target, updates, ["k"], ["v"]).collect())
    assert got == [("a", 9), ("b", None), ("c", 3)]


def test_update_by_key_rejects_repeated_keys(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    updates = spark.createDataFrame([("a", 9), ("a", 8)], "k string, v int")
    with pytest.raises(Exception, match="repeated update"):
        update_by_key(target, updates, ["k"], ["v"]).collect()


def test_update_by_key_with_order_keeps_highest(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    updates = spark.createDataFrame([("a", 9, 1), ("a", 8, 2)], "k string, v int, o int")
    got = [tuple(r) for r in update_by_key(target, updates, ["k"], ["v"], order_by=F.col("o")).collect()]
    assert got == [("a", 8)]


def test_new_rows_skips_present_keys(spark):
    rows = spark.createDataFrame([("t1", "x"), ("t1", "x"), ("t2", "y")], "title_id string, tag string")
    existing = spark.createDataFrame([("t1", "x")], "title_id string, tag string")
    assert [tuple(r) for r in new_rows(rows, existing, ["title_id", "tag"]).collect()] == [("t2", "y")]


def test_split_rejects_lists_every_reason(spark):
    df = spark.createDataFrame([(1, "a"), (None, "bbbb"), (2, None)], "k int, s string")
    ok, bad = split_rejects(df, {"null_key": F.col("k").isNull(), "too_long": F.length("s") > 3})
    assert [tuple(r) for r in ok.collect()] == [(1, "a"), (2, None)]
    assert bad.first()["reasons"] == ["null_key", "too_long"]


def test_database_write_reports_refused_rows(spark, tmp_path):
    # a made-up table whose check refuses ratings above 5
    path = str(tmp_path / "films.sqlite")
    with sqlite3.connect(path) as conn:
        conn.execute("CREATE TABLE films (id INTEGER PRIMARY KEY, rating REAL CHECK (rating <= 5))")
        conn.executemany("INSERT INTO films VALUES (?, NULL)", [(i,) for i in range(20)])
    rows = spark.createDataFrame([(float(i % 7), i) for i in range(20)], "rating double, id long").repartition(2)
    refused = write_partitions_to_database(
        rows, functools.partial(sqlite3.connect, path, timeout=60), "UPDATE films SET rating = ? WHERE id = ?",
        ["rating", "id"], str(tmp_path / "refused"), batch_size=4,
    ).collect()
    assert sorted((r["id"], r["rating"]) for r in refused) == [(6, 6.0), (13, 6.0)]
    assert all("CHECK" in r["refusal"] for r in refused)
    with sqlite3.connect(path) as conn:
        stored = dict(conn.execute("SELECT id, rating FROM films").fetchall())
    assert stored == {i: None if i % 7 == 6 else float(i % 7) for i in range(20)}
