"""Long chains, long fields and bad rows that only a complete reading notices."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablewright.functions.lines import rating_checks
from tablewright.functions.text import csv_fields
from tablewright.operators import orders as ops
from tablewright.operators.graph import connected_components


def _chain(spark, n):
    lines = ["title_id,ordering,person_id,category,job,characters"]
    lines += [f"t{i},{k},p{i + k:04d},actor,," for i in range(n - 1) for k in (0, 1)]
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_components_of_no_edges(spark):
    assert connected_components(spark.createDataFrame([(1, 1), (None, 2)], "src long, dst long")).count() == 0


@pytest.mark.parametrize("field", ["x" * 200_000, '""' * 50_000])
def test_long_quoted_fields(spark, field):
    found = spark.createDataFrame([(f'1,"{field}",2',)], "line string").select(csv_fields(F.col("line")).alias("f")).first()[0]
    assert len(found) == 3
    assert found[1] == field.replace('""', '"')


def test_a_rating_beside_a_half_step_is_rejected(spark):
    lines = spark.createDataFrame([("1,2,3.4999999,5",), ("1,2,3.5,5",)], "line string")
    assert [r["reason"] for r in rating_checks(lines).collect()] == ["out_of_range", None]


def test_a_reorder_flag_counts_from_any_repeat(spark):
    lines = spark.createDataFrame([(1, 7, 1, False), (1, 7, 3, True)], "order_id long, product_id long, add_to_cart_order int, reordered_by_user boolean")
    kept = ops.clean_order_lines(lines, spark.createDataFrame([(1,)], "order_id long"), spark.createDataFrame([(7,)], "product_id long"))
    assert [tuple(r) for r in kept.collect()] == [(1, 7, 1, 1, True)]
