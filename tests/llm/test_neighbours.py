import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.llm import neighbours
from shelfrank.llm.neighbours import hilbert_keys, nearest

VECTORS = "vec_id long, embedding array<float>"


def by_hand(rows, queries, count):
    rows = [(i, np.array(v, np.float32).astype(float)) for i, v in rows if v is not None and None not in v]
    rows = [(i, v) for i, v in rows if np.isfinite(v).all() and v.any()]
    out = {}
    for q, v in rows:
        if q in queries:
            scores = sorted(((-float(v @ w), i) for i, w in rows if i != q and len(w) == len(v)))[:count]
            out[q] = [(i, -s) for s, i in scores]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        got = out.setdefault(r.query_id, [])
        got.append((r.vec_id, r.score))
        assert r["rank"] == len(got)
    return out


def same(a, b):
    assert {q: [i for i, _ in x] for q, x in a.items()} == {q: [i for i, _ in x] for q, x in b.items()}
    assert all(np.allclose([s for _, s in a[q]], [s for _, s in b[q]], rtol=1e-12) for q in a)


@pytest.mark.parametrize("spread", [0.05, 3.0])
def test_lists_are_those_of_all_pairs(spark, spread):
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(20, 16))
    rows = [(i, (centres[i % 20] + spread * rng.normal(size=16)).tolist()) for i in range(3_000)]
    df = nearest(spark.createDataFrame(rows, VECTORS).repartition(6), F.col("vec_id") % 20 == 0)
    same(found(df), by_hand(rows, set(range(0, 3_000, 20)), 20))


def test_copies_are_compared_once_and_in_small_blocks(spark, monkeypatch):
    """Of 3,000 vectors, 1,000 are equal and 1,000 differ in length only, so each group has one place on the curve."""
    rng = np.random.default_rng(12)
    one, other = rng.integers(1, 9, (2, 8))
    rows = [(i, rng.normal(size=8).tolist()) for i in range(0, 3_000, 3)]
    rows += [(i, one.astype(float).tolist()) for i in range(1, 3_000, 3)]
    rows += [(i, (other * (1.0 + i // 30)).tolist()) for i in range(2, 3_000, 3)]
    best, calls = neighbours._best, spark.sparkContext.accumulator(0)

    def watched(searches, ids, score, least, count):
        out = best(searches, ids, score, least, count)
        assert len(ids) <= 700 and len(out) <= count * len(searches)
        calls.add(1)
        return out

    monkeypatch.setattr(neighbours, "BLOCK", 200)
    monkeypatch.setattr(neighbours, "_best", watched)
    df = nearest(spark.createDataFrame(rows, VECTORS).repartition(6), F.col("vec_id") % 20 == 0)
    same(found(df), by_hand(rows, set(range(0, 3_000, 20)), 20))
    assert calls.value > 0


def test_an_id_counts_once(spark):
    rows = [(1, [1.0, 0.0])] + [(2, [float(i), 1.0]) for i in range(2, 60)] + [(i, [1.0, float(i)]) for i in range(3, 9)]
    df = nearest(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 1, 5)
    assert found(df) == {1: [(2, 59.0), (3, 1.0), (4, 1.0), (5, 1.0), (6, 1.0)]}


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, [2.0, -1.0]), (3, [0.0, 0.0]), (4, None), (5, [nan, 1.0]), (6, [inf, 1.0]),
            (7, [None, 1.0]), (8, []), (9, [1.0, 2.0, 3.0]), (10, [-1.0, 0.0])] + [(i, [2.0, 3.0]) for i in range(40, 20, -1)]
    df = spark.createDataFrame([*rows, (None, [9.0, 9.0])], VECTORS)
    same(found(nearest(df, F.col("vec_id") % 10 == 0, 5)), by_hand(rows, {0, 10, 20, 30, 40}, 5))
    assert nearest(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0
    assert nearest(df, F.lit(False)).count() == 0


def test_neighbours_on_the_curve_touch():
    grid = np.array(np.meshgrid(*[range(8)] * 3)).reshape(3, -1).T
    keys = hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    steps = np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1)
    assert set(steps) == {1}
