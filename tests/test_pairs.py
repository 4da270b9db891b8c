"""Common groups of two items against plain counting, and how pairs are sent to their tasks."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from tablewright.operators.pairs import common_groups


@pytest.mark.parametrize("block", [500, 3])
def test_common_groups_equal_plain_counting(spark, block):
    r = random.Random(4)
    groups = {g: {i for i in range(30) if r.random() < (0.8 if i < 3 else 0.2)} for g in range(60)}
    want = Counter(p for items in groups.values() for p in combinations(sorted(items), 2))
    rows = [(g, i) for g, items in groups.items() for i in items] + [(None, 1), (None, 2), (1, None)]
    found = common_groups(spark.createDataFrame(rows, "g long, i long"), "g", "i", 5, block)
    assert sorted(map(tuple, found.collect())) == sorted((*p, n) for p, n in want.items() if n >= 5)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(one" in plan
    assert "hashpartitioning(one, other" not in plan
