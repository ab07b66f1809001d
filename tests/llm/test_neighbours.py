"""Nearest neighbours against a comparison of all vectors, and rows that take no part."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm import neighbours

SCHEMA = "vec_id long, embedding array<double>, part string"


def _best(vectors: dict[int, np.ndarray], query: int, k: int) -> list[int]:
    others = [i for i in vectors if i != query]
    return sorted(others, key=lambda i: (-float((vectors[i] * vectors[query]).sum()), i))[:k]


@pytest.mark.parametrize("lengths", [False, True])
def test_most_of_the_nearest_are_found(spark, monkeypatch, lengths):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 700)
    monkeypatch.setattr(neighbours, "CELL_QUERIES", 30)
    random = np.random.default_rng(5)
    centres = random.normal(size=(20, 24))
    vectors = centres[random.integers(0, 20, 2000)] + random.normal(size=(2000, 24))
    if lengths:
        vectors *= random.uniform(0.2, 3, (2000, 1))
    vectors = dict(enumerate(vectors))
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in vectors.items()], SCHEMA)
    rows = neighbours.nearest_neighbours(table, F.col("vec_id") % 40 == 0, 10).collect()
    found = {}
    for row in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        assert row["score"] == pytest.approx(float((vectors[row["vec_id"]] * vectors[row["query_id"]]).sum()))
        found.setdefault(row["query_id"], []).append(row["vec_id"])
    assert len(found) == 50 and all(len(ids) == 10 and q not in ids for q, ids in found.items())
    shared = sum(len(set(ids) & set(_best(vectors, q, 10))) for q, ids in found.items())
    assert shared >= 0.9 * 500


def test_ties_odd_vectors_and_small_tables(spark):
    rows = [
        (0, [1.0, 0.0]), (4, [1.0, 0.0]), (2, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [2.0, 0.0]), (5, [-1.0]),
        (6, None), (7, []), (8, [0.0, 0.0]), (9, [None, 1.0]), (10, [float("nan"), 1.0]), (11, [float("inf"), 1.0]),
        (None, [1.0, 1.0]),
    ]
    table = spark.createDataFrame([(i, v, None) for i, v in rows], SCHEMA)
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 2 == 0, 3)
    got = {}
    for row in found.orderBy("query_id", "rank").collect():
        got.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
    assert got == {
        0: [(3, 2.0), (2, 1.0), (4, 1.0)], 2: [(3, 2.0), (0, 1.0), (4, 1.0)], 4: [(3, 2.0), (0, 1.0), (2, 1.0)],
    }
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).isEmpty()
    assert neighbours.nearest_neighbours(table.filter("vec_id = 0"), F.lit(True)).isEmpty()
