import numpy as np
from pyspark.sql import functions as F

from dbvitals.llm import nearest


def brute(rows, k):
    good = [(i, np.array(v, float)) for i, v, *_ in rows
            if i is not None and v and None not in v and np.isfinite(np.array(v, float)).all() and np.any(v)]
    out = {}
    for q, a in good:
        if q % 5 == 0:
            scored = sorted((-float(a @ b / np.sqrt((a @ a) * (b @ b))), i) for i, b in good if i != q and len(a) == len(b))
            out[q] = scored[:k]
    return out


def test_exact_search_and_ties(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD", 150)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 40)
    monkeypatch.setattr(nearest, "LEAF", 8)
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in np.float32(rng.normal(size=6) + 3 * np.eye(6)[i % 6])], i) for i in range(500)]
    rows += [(i, rows[7][1], 0) for i in range(500, 560)]
    rows += [(600, None, 1), (605, [0.0] * 6, 1), (610, [1.0, None] + [0.0] * 4, 1), (615, [float("nan")] * 6, 1),
             (620, [float("inf")] * 6, 1), (None, [1.0] * 6, 1), (625, [1.0, 2.0], 1), (626, [2.0, 1.0], 1), (630, [], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    asks = F.col("vec_id") % 5 == 0
    got = {}
    for r in nearest.nearest(df, asks).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
    expected = brute(rows, 5)
    assert got.keys() == expected.keys()
    for q in got:
        assert np.allclose([s for s, _ in got[q]], [s for s, _ in expected[q]], atol=1e-12)
    assert [v for _, v in got[500]] == [7, 501, 502, 503, 504]
    relaxed = {(r[0], r[2]) for r in nearest.nearest(df, asks, factor=1.5).collect()}
    exact = {(q, v) for q, found in got.items() for _, v in found}
    assert len(relaxed & exact) >= 0.9 * len(exact)
    assert nearest.nearest(df.limit(0), asks).count() == 0


def test_queries_repeated_for_every_shard_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD", 20)
    rows = [(i, [float(i % 7), 1.0, float(i % 11)]) for i in range(200)]
    df = nearest.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 5 == 0)
    assert len(df.collect()) == 200
    assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()
