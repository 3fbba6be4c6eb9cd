"""Vector operators and connected components against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.top_scores import top_scores
from starmart.llm.vector_groups import group_vectors

SCHEMA = "vec_id long, embedding array<float>, rank string"


def odd_vectors(count: int) -> list[tuple]:
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 32))
    rows = [centres[i % 12] + rng.normal(size=32) * 0.05 if i % 3 else rng.normal(size=32) for i in range(count)]
    rows[20:25] = [rows[20]] * 5  # copies
    values = [(i, [float(x) for x in np.float32(row)], "x") for i, row in enumerate(rows)]
    nan, inf = float("nan"), float("inf")
    return values + [(9000, None, None), (9001, [0.0] * 32, "x"), (9002, [nan] * 32, "x"), (9003, [inf] + [1.0] * 31, "x"), (9004, [None] * 32, "x")]


def test_vector_groups_equal_comparing_all_pairs(spark):
    rows = odd_vectors(400)
    got = {r["vec_id"]: r for r in group_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    unit = np.array([v for _, v, _ in rows[:400]], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    group = np.arange(400)
    for _ in range(20):
        group = np.array([group[n].min() for n in near])
    assert [got[i]["n_links"] for i in range(400)] == (near.sum(axis=1) - 1).tolist()
    assert [got[i]["component_id"] for i in range(400)] == group.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(9000, 9005))
    assert group_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_top_scores_equal_comparing_all_vectors(spark):
    rows = odd_vectors(700)
    found = top_scores(spark.createDataFrame([*rows, rows[0]], SCHEMA), F.col("vec_id") % 10 == 0).collect()
    usable = rows[:700] + [rows[701]]
    ids, whole = np.array([r[0] for r in usable]), np.floor(np.array([r[1] for r in usable], float) * 256).astype(int)
    want = []
    for i in np.flatnonzero(ids % 10 == 0):
        scores = whole @ whole[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:5]
        want += [(ids[i], n + 1, ids[j], scores[j]) for n, j in enumerate(order)]
    assert sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found) == sorted(want)
    assert top_scores(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
    assert top_scores(spark.createDataFrame(rows[:3], SCHEMA), F.col("vec_id") == 0).count() == 2


def test_components_follow_long_paths(spark):
    rng = random.Random(9)
    chain = list(range(60))
    rng.shuffle(chain)
    edges = [*zip(chain, chain[1:], strict=False), (100, 101), (101, 100), (102, 102), (None, 1), *((200, i) for i in range(201, 260))]
    found = {r["vertex"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(60)} | {100: 100, 101: 100} | {i: 200 for i in range(200, 260)}
