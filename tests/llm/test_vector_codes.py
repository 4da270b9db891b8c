"""Vector codes against plain nearest-entry rounds, on numbers made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tablewright.llm import vector_codes as v

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def _plain(rows: list[tuple[int, list[float]]], parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks by comparing every part with every entry."""
    points = np.floor(np.array([x for _, x in sorted(rows)], np.float32).astype(np.float64) * v.SCALE).astype(np.int64)
    points = points.reshape(len(rows), parts, -1)
    books = points[:entries].swapaxes(0, 1).copy()
    for last in [False] * rounds + [True]:
        away = np.stack([((points[:, k, None] - books[k]) ** 2).sum(-1) for k in range(parts)], 1)
        label = away.argmin(-1)
        if last:
            return ["".join(f"{x:02x}" for x in row) for row in label], away.min(-1).sum(1), books
        for k in range(parts):
            for e in range(books.shape[1]):
                of = points[label[:, k] == e, k]
                if len(of):
                    books[k, e] = of.sum(0) // len(of)


@pytest.fixture(scope="module")
def rows():
    r = np.random.default_rng(4)
    centers = r.normal(0, 0.4, (6, 16))
    found = [(i, (centers[i % 6] + r.normal(0, 0.05 + 0.1 * (i % 3), 16)).tolist()) for i in range(900)]
    same = found[17][1]
    return found + [(1000 + i, same) for i in range(400)] + [(1500 + i, [0.0] * 16) for i in range(30)]


@pytest.mark.parametrize("chunk", [v.CHUNK_VALUES, 16 * 50])
def test_codes_equal_plain_rounds(spark, rows, monkeypatch, chunk):
    monkeypatch.setattr(v, "CHUNK_VALUES", chunk)
    odd = [(2000, None), (2001, [None] + [0.1] * 15), (2002, [float("nan")] * 16), (2003, [float("inf")] * 16), (2004, []), (2005, [0.5] * 8)]
    table = spark.createDataFrame([(i, x, 1, "old", "old") for i, x in rows + odd], SCHEMA)
    coded, books = v.compress_vectors(table.repartition(3), parts=4, entries=7, rounds=5)
    assert coded.columns == ["vec_id", "label", "code", "error"]
    codes, errors, want = _plain(rows, 4, 7, 5)
    assert (books == want).all()
    got = sorted((r["vec_id"], r["code"], r["error"]) for r in coded.collect())
    assert got == [(i, c, e) for (i, _), c, e in zip(sorted(rows), codes, errors.tolist(), strict=True)]
    near = v.restore_vectors(coded, books).orderBy("vec_id").first()["embedding"]
    assert sum((a - b) ** 2 for a, b in zip(near, rows[0][1], strict=True)) < 4 * (errors[0] + 16) / v.SCALE**2


def test_few_and_no_vectors(spark, rows):
    table = spark.createDataFrame([(i, x, None, "", "") for i, x in [*rows[:3], rows[0]]], SCHEMA)
    coded, books = v.compress_vectors(table)
    assert books.shape == (8, 4, 2)
    assert coded.count() == 4
    assert v.compress_vectors(table.limit(0))[0].count() == 0
    with pytest.raises(ValueError):
        v.compress_vectors(table, parts=5)


def test_trees_cover_their_points():
    r = np.random.default_rng(1)
    tree = v.grow_tree(r.integers(-99, 99, (3000, 3)))
    assert sorted(tree.row) == list(range(3000))
    for i in random.Random(2).sample(range(len(tree.start)), 200):
        inside = tree.points[tree.start[i] : tree.stop[i]]
        assert np.sqrt(((inside - inside[0]) ** 2).sum(1)).max() <= tree.radius[i]
        a, b = tree.child[i], tree.child_stop[i]
        assert a == b or (tree.start[a], tree.stop[b - 1]) == (tree.start[i], tree.stop[i])
        centers = tree.points[tree.start[a:b]]
        apart = np.sqrt(((centers[:, None] - centers) ** 2).sum(-1))[~np.eye(b - a, dtype=bool)]
        assert (apart > v.SHRINK * tree.radius[i] * 0.999).all()


def test_embedding_codes_of_the_tables(spark, data_root):
    found = v.embedding_codes(spark, f"{data_root}/sf0.001")
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    rows = found.collect()
    assert len({r["vec_id"] for r in rows}) == len(rows) > 0
    assert {len(r["code"]) for r in rows} == {16}
