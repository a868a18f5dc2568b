import numpy as np
import pytest

from zonelens.llm import nearest_vectors as nv


def test_transform_is_its_own_inverse_and_keeps_lengths():
    rows = np.random.default_rng(0).normal(size=(5, 16))
    turned = nv.hadamard(rows)
    assert np.allclose(nv.hadamard(turned), rows) and np.allclose((turned ** 2).sum(axis=1), (rows ** 2).sum(axis=1))


def nearest_by_brute_force(vectors, ids, query, k):
    scores = [(-sum(float(a) * float(b) for a, b in zip(vectors[query], vectors[i])), i) for i in ids if i != query]
    return [i for _, i in sorted(scores)[:k]]


@pytest.mark.parametrize("block", [50, 10_000])
def test_most_true_neighbours_are_found(spark, monkeypatch, block):
    monkeypatch.setattr(nv, "BLOCK_ROWS", block)
    monkeypatch.setattr(nv, "BLOCK_QUERIES", block // 10)
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(1500, 24))
    rows[300:500] = rows[300]  # copies
    rows /= np.sqrt((rows ** 2).sum(axis=1, keepdims=True))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    got = nv.nearest_vectors(df, df.where("vec_id % 20 = 0"), k=10).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r.score == pytest.approx(float(rows[r.query_id] @ rows[r.vec_id]), abs=1e-12)
    want = {q: nearest_by_brute_force(rows, range(1500), q, 10) for q in range(0, 1500, 20)}
    assert found[320] == want[320] == list(range(300, 310))
    assert np.mean([len(set(found[q]) & set(want[q])) / 10 for q in want]) >= 0.9


def test_odd_vectors_take_no_part(spark):
    good = [[1.0, 0.0, 0.0], [0.9, 0.1, 0.0], [0.8, 0.2, 0.0]]
    odd = [None, [0.0, 0.0, 0.0], [1.0, None, 0.0], [float("nan"), 1.0, 0.0], [float("inf"), 1.0, 0.0], [1.0], [], [0.0] * 9]
    df = spark.createDataFrame([(i, v, 1) for i, v in enumerate(good + odd)] + [(0, good[0], 1), (None, good[0], 1)], "vec_id long, embedding array<double>, score int")
    got = nv.nearest_vectors(df, df, k=20, probes=6)
    assert sorted((r.query_id, r.rank, r.vec_id) for r in got.collect()) == [(0, 1, 1), (0, 2, 2), (1, 1, 0), (1, 2, 2), (2, 1, 0), (2, 2, 1)]
    assert nv.nearest_vectors(df.limit(0), df.limit(0), k=5).count() == 0


@pytest.mark.parametrize("size", [2, 15, 40])
def test_small_tables_give_all_rows_due(spark, size):
    rows = np.random.default_rng(size).normal(size=(size, 64))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    got = sorted((r.query_id, r.rank, r.vec_id) for r in nv.nearest_vectors(df, df.where("vec_id % 20 = 0"), k=20).collect())
    want = {q: nearest_by_brute_force(rows, range(size), q, 20) for q in range(0, size, 20)}
    assert got == [(q, i + 1, v) for q, found in want.items() for i, v in enumerate(found)]
