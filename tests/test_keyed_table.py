"""Appends that keep a stored key unique, against loading one row or file after another."""

from __future__ import annotations

import os
import random

import pytest

from tablewright.operators import keyed_table as kt

KEY = ["a", "b"]


def test_appends_store_all_or_nothing(spark, tmp_dir):
    root = os.path.join(tmp_dir, "table")
    part = lambda a, b: spark.range(a, b).selectExpr("id AS a", "concat('k', id % 7) AS b", "id % 3 AS p")
    parents = [("p", spark.range(3), "id")]
    for k in range(4):
        stored = kt.append_checked(spark, root, part(1000 * k, 1000 * k + 1000), KEY, parents)
        assert stored.count() == 1000 * (k + 1)
    bad = {
        "stored already": part(2500, 2501).union(part(9000, 9100)),
        "several rows": part(9000, 9002).union(part(9000, 9001)),
        "without a key": part(9000, 9001).selectExpr("a", "CAST(NULL AS STRING) AS b", "p"),
        "without a parent": part(9000, 9001).selectExpr("a", "b", "9L AS p"),
    }
    for message, rows in bad.items():
        with pytest.raises(kt.AppendRefused, match=message):
            kt.append_checked(spark, root, rows, KEY, parents)
    assert kt.stored_rows(spark, root).count() == 4000
    # A broken-off append leaves rows without a filter, which nobody reads.
    part(9000, 9100).write.parquet(os.path.join(root, "segment-x", "rows"))
    assert kt.append_checked(spark, root, part(9000, 9100), KEY, parents).count() == 4100


def test_only_segments_that_may_hold_a_key_are_read(spark, tmp_dir):
    root = os.path.join(tmp_dir, "table")
    paths = [kt.store_segment(spark, root, spark.range(5000 * k, 5000 * k + 5000).selectExpr("id AS a"), ["a"]) for k in range(5)]
    for k, path in enumerate(paths):
        inside = spark.range(5000 * k + 17, 5000 * k + 18).selectExpr("id AS a")
        assert os.path.basename(path) in {os.path.basename(p) for p in kt.segments_with(spark, root, inside, ["a"])}
    new = spark.range(10**6, 10**6 + 20).selectExpr("id AS a")
    assert len(kt.segments_with(spark, root, new, ["a"])) <= 1
    assert kt.stored_keys(spark, root, spark.range(4990, 5010).selectExpr("id AS a").union(new), ["a"]).count() == 20
