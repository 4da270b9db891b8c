"""Views see later appends, snapshots do not until refreshed; streams and merges are
restartable and repeatable."""

from __future__ import annotations

import os
import uuid
from decimal import Decimal

import pytest

from tablewright.plans import merge, monthly, publish
from tablewright.streaming import jobs

O_SCHEMA = (
    "order_id long, user_id long, eval_set string, order_number int, order_dow int, "
    "order_hour_of_day int, days_since_prior_order decimal(6,2)"
)
L_SCHEMA = "order_id long, product_id long, add_to_cart_order int, reordered_by_user boolean"


def _orders(user, first_id, n):
    return [(first_id + i, user, "prior", i + 1, 1, 1, Decimal("2.00")) for i in range(n)]


def _lines(first_id, n):
    return [(first_id + i, 9, 5, True) for i in range(n)]


def test_view_reflects_appends_and_snapshot_waits_for_refresh(spark, tmp_dir):
    db = f"pub_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db}")
    o_path, l_path = os.path.join(tmp_dir, "o"), os.path.join(tmp_dir, "l")
    spark.createDataFrame(_orders(1, 100, 10) + _orders(2, 200, 9), O_SCHEMA).write.parquet(o_path)
    spark.createDataFrame(_lines(100, 10) + _lines(200, 9), L_SCHEMA).write.parquet(l_path)
    spark.sql(f"CREATE TABLE {db}.shop_orders USING parquet LOCATION '{o_path}'")
    spark.sql(f"CREATE TABLE {db}.order_products USING parquet LOCATION '{l_path}'")
    publish.create_core_customers_view(spark, db)
    publish.refresh_core_customers_snapshot(spark, db, os.path.join(tmp_dir, "snap"))
    view, snap = f"{db}.{publish.VIEW_NAME}", f"{db}.{publish.SNAPSHOT_NAME}"
    assert [tuple(r) for r in publish.read_core_customers(spark, view).collect()] == [(1, 10)]
    assert [tuple(r) for r in publish.read_core_customers(spark, snap).collect()] == [(1, 10)]
    spark.createDataFrame(_orders(2, 209, 1), O_SCHEMA).write.mode("append").saveAsTable(f"{db}.shop_orders")
    spark.createDataFrame(_lines(209, 1), L_SCHEMA).write.mode("append").saveAsTable(f"{db}.order_products")
    assert [tuple(r) for r in publish.read_core_customers(spark, view).collect()] == [(1, 10), (2, 10)]
    assert [tuple(r) for r in publish.read_core_customers(spark, snap).collect()] == [(1, 10)]
    publish.refresh_core_customers_snapshot(spark, db, os.path.join(tmp_dir, "snap"))
    assert [tuple(r) for r in publish.read_core_customers(spark, snap).collect()] == [(1, 10), (2, 10)]


def _write_lines(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_rating_stream_restart_equals_batch(spark, tmp_dir):
    # made-up rating and link lines for the test
    src, out = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "out")
    links = spark.createDataFrame([("1,0000042,",), ("2,42,",), ("3,7,",)], "line string")
    _write_lines(os.path.join(src, "a.txt"), ["userId,movieId,rating,timestamp", "1,1,4.0,10", "2,1,3.5,11"])
    jobs.run_rating_totals(spark, src, out)
    _write_lines(os.path.join(src, "b.txt"), ["3,1,2.0,12", "1,2,5.0,13", "x", "4,3,2.5,14"])
    jobs.run_rating_totals(spark, src, out)
    jobs.run_rating_totals(spark, src, out)
    got = sorted(tuple(r) for r in jobs.current_title_ratings(spark, out, links).collect())
    # movies 1 and 2 both reach tt0000042; the higher movie id wins
    assert got == [("tt0000007", 1, 2.5), ("tt0000042", 1, 5.0)]


def test_order_line_ingest_keeps_no_running_state(spark, tmp_dir):
    src, out = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "out")
    files = [[(1, 1, 4, True), (1, 2, None, None)], [(1, 1, 3, False), (1, 1, 3, True)], [(1, 2, None, False), (1, 1, 4, True)]]
    for rows in files:
        spark.createDataFrame(rows, L_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        jobs.run_order_line_ingest(spark, src, out)
    assert sorted(map(tuple, jobs.write_line_table(spark, out).collect())) == [(1, 1, 3, True), (1, 2, None, False)]
    assert not os.path.exists(os.path.join(out, "_checkpoint", "state"))


def test_tag_stream_inserts_once(spark, tmp_dir):
    # made-up tag and link lines for the test
    src, out = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "out")
    links = spark.createDataFrame([("1,5,",), ("2,6,",)], "line string")
    _write_lines(os.path.join(src, "a.txt"), ["u,m,t,ts", "1,1,funny,1", "1,1,funny ,2"])
    jobs.run_title_tag_inserts(spark, src, links, out)
    _write_lines(os.path.join(src, "b.txt"), ["2,1,funny,3", "2,2,Dark,4", '3,2,"a, b",5'])
    jobs.run_title_tag_inserts(spark, src, links, out)
    got = sorted(tuple(r) for r in jobs.title_tags(spark, out).collect())
    assert got == [("tt0000005", "funny"), ("tt0000006", "Dark"), ("tt0000006", "a, b")]


def test_merge_is_repeatable(spark, tmp_dir):
    # made-up rating lines for the test
    root = os.path.join(tmp_dir, "merge")
    b0 = spark.createDataFrame([("1,1,3.0,100",), ("1,2,4.0,100",)], "line string")
    b1 = spark.createDataFrame([("1,1,2.0,50",), ("1,2,4.5,100",), ("2,1,1.0,70",)], "line string")
    assert merge.merge_batch(spark, root, 0, b0)
    assert merge.merge_batch(spark, root, 1, b1)
    assert not merge.merge_batch(spark, root, 1, b1)
    got = sorted((r["user_id"], r["movie_id"], r["rating"]) for r in merge.ratings_table(spark, root).collect())
    assert got == [(1, 1, 3.0), (1, 2, 4.5), (2, 1, 1.0)]


def test_merge_rewrites_only_parts_with_users_of_the_batch(spark, tmp_dir, monkeypatch):
    # made-up rating lines for the test
    root = os.path.join(tmp_dir, "merge")
    first = spark.createDataFrame([(f"{u},1,3.0,100",) for u in range(40)], "line string")
    merge.merge_batch(spark, root, 0, first, users_per_part=10)
    before = merge.part_folders(spark, root)
    assert sorted(before) == [0, 1, 2, 3]
    batch = spark.createDataFrame([("12,1,4.0,200",), ("13,1,1.0,50",), ("55,1,2.0,60",), ("bad",)], "line string")

    # The merge stops after its parts are written and before they count.
    with monkeypatch.context() as broken:
        broken.setattr(merge, "part_folders", lambda *_: {1: before[1], "x": None})
        with pytest.raises(Exception):
            merge.merge_batch(spark, root, 1, batch, users_per_part=10)
    assert merge.applied_batches(spark, root) == [0]
    assert merge.part_folders(spark, root) == before

    assert merge.merge_batch(spark, root, 1, batch, users_per_part=10)
    after = merge.part_folders(spark, root)
    assert {p for p in after if after[p] != before.get(p)} == {1, 5}
    got = {r["user_id"]: r["rating"] for r in merge.ratings_table(spark, root).collect()}
    assert got == {u: 3.0 for u in range(40)} | {12: 4.0, 55: 2.0}

    assert merge.merge_batch(spark, root, 2, batch.limit(0), users_per_part=10)
    assert merge.part_folders(spark, root) == after


def test_months_are_applied_once_from_their_own_ratings(spark, tmp_dir):
    # made-up rating lines for the test
    stored, runs = os.path.join(tmp_dir, "ratings"), os.path.join(tmp_dir, "runs")
    january, february, march = 1735689600, 1738368000, 1740787200
    assert not monthly.apply_months(spark, runs, stored)
    assert monthly.mean_changes(spark, runs).count() == 0
    lines = [f"1,7,4.0,{january}", f"2,7,4.0,{february}", f"3,7,1.0,{february}", f"3,8,2.5,{february}"]
    monthly.store_by_month(spark.createDataFrame([(x,) for x in lines], "line string"), stored)
    assert monthly.apply_months(spark, runs, stored)
    assert not monthly.apply_months(spark, runs, stored)
    # A late rating of an applied month would change the means if that month was read again.
    more = [f"9,7,0.5,{january}", f"4,7,3.0,{march}", f"4,8,5.0,{march}"]
    monthly.store_by_month(spark.createDataFrame([(x,) for x in more], "line string"), stored)
    assert monthly.apply_months(spark, runs, stored)
    got = sorted((str(r["month"]), *r[1:]) for r in monthly.mean_changes(spark, runs).collect())
    assert got == [
        ("2025-01-01", 7, None, 4.0, 1), ("2025-02-01", 7, 4.0, 3.0, 3), ("2025-02-01", 8, None, 2.5, 1), ("2025-03-01", 8, 2.5, 3.75, 2)
    ]
