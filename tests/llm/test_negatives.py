"""Hard negatives against a search over all pairs, with vectors made up for the test."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wearlytics.llm import negatives

DDL = "vec_id long, embedding array<float>, label int, id string, score int"


def by_hand(rows: list[tuple]) -> list[tuple]:
    rows = [
        (i, label, [math.floor(256 * x) for x in vec])
        for i, vec, label in rows
        if label is not None and vec is not None and all(x is not None and math.isfinite(x) for x in vec)
    ]
    dot = lambda a, b: sum(x * y for x, y in zip(a[2], b[2]))
    out = []
    for a in rows:
        if a[0] % 10:
            continue
        best = sorted(((-dot(a, r), r[0], r[1]) for r in rows if r[0] != a[0]))
        for p, positive, _ in [b for b in best if b[2] == a[1]][:5]:
            fit = [b for b in best if b[2] != a[1] and -50 * p <= -100 * b[0] <= -95 * p][:3]
            out += [(a[0], positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("block_rows", [23, 1000])
def test_equals_a_search_over_all_pairs(spark, block_rows):
    rng = random.Random(block_rows)
    rows = []
    for i in range(160):
        vec = [float(np.float32(rng.gauss(0.1, 0.3))) for _ in range(rng.choice([20, 20, 7]))]
        rows.append((i, vec, 0 if i % 3 else rng.randint(1, 4)))
    rows += [(200 + i, rows[i % 7][1], i % 3) for i in range(40)]  # copies, with ties
    rows += [(300, [0.0] * 20, 1), (310, [], 0), (320, None, 0), (330, [1.0, None], 0), (340, [math.nan], 0),
             (350, [math.inf], 0), (360, [1.0], None), (370, [0.5] * 20, 9)]
    table = spark.createDataFrame([(*r, "own", 1) for r in rows], DDL)
    found = negatives.mine(table, F.col("id") % 10 == 0, block_rows=block_rows)
    assert sorted(map(tuple, found.collect())) == by_hand(rows)


def test_empty_table(spark):
    assert negatives.mine(spark.createDataFrame([], DDL), F.lit(True)).collect() == []


def test_index_leaves_out_what_cannot_reach_the_floor():
    rng = np.random.default_rng(4)
    rows = np.floor(rng.normal(0, 100, (500, 70)) * np.linspace(1, 0, 70) ** 3)
    queries = rows[:20] + 1
    exact = queries @ rows.T
    for floor in (-1e9, 0, np.quantile(exact, 0.999), 1e12):
        i, j, score = negatives.reaching(queries, rows, np.full(20, floor))
        assert set(zip(i, j, score)) == {(a, b, exact[a, b]) for a, b in zip(*np.nonzero(exact >= floor))}
