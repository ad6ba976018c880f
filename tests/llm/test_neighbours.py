import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tallyback.llm.neighbours import codebook, distances, enough, halves, nearest, ranked, unit, visited

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, asked, count=5):
    vectors = {i: np.array(v, np.float64) for i, v in rows}
    out = {}
    for q in asked:
        scores = [(-float(v @ vectors[q] / np.linalg.norm(v) / np.linalg.norm(vectors[q])), i) for i, v in vectors.items() if i != q]
        out[q] = [i for _, i in sorted((round(s, 12), i) for s, i in scores)[:count]]
    return out


def search(spark, rows, every, **options):
    vectors = spark.createDataFrame([(i, v, None) for i, v in rows], SCHEMA)
    out = {}
    for r in sorted(nearest(vectors, vectors.where(F.col("vec_id") % every == 0), **options).collect()):
        out.setdefault(r.query_id, []).append(r.vec_id)
    return out


def test_cells_come_by_summed_distance():
    draw = np.random.default_rng(0)
    near, near2 = draw.random(6), draw.random(5)
    filled = draw.integers(0, 3, (6, 5))
    order = [near[a] + near2[b] for a, b in visited(near, near2, filled, 10**9)]
    assert order == sorted(order)
    assert len(order) == (filled > 0).sum()
    few = visited(near, near2, filled, 5)
    assert 5 <= sum(filled[c] for c in few) <= 6


def test_recall_among_random_directions(spark):
    draw = np.random.default_rng(1)
    rows = [(k, v.tolist()) for k, v in enumerate(draw.normal(size=(6000, 32)).astype(np.float32))]
    found = search(spark, rows, 50)
    expected = brute_force(rows, found)
    assert len(found) == 120
    assert np.mean([len(set(found[q]) & set(expected[q])) / 5 for q in found]) >= 0.9


def test_clustered_vectors_need_fewer_visits():
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(300, 16))
    for vectors, most in ((np.repeat(centres, 10, axis=0) + draw.normal(size=(3000, 16)) / 20, 0.05), (draw.normal(size=(3000, 16)), 0.9)):
        books = tuple(codebook(p, 32) for p in halves(unit(vectors)))
        filled = np.zeros((32, 32), int)
        np.add.at(filled, tuple(distances(p, b).argmin(axis=1) for p, b in zip(halves(unit(vectors)), books, strict=True)), 1)
        few, many = (enough(vectors, books, filled, 5, recall) for recall in (0.5, 0.95))
        assert few <= many < most * len(vectors)


def test_ties_copies_and_unusable_vectors(spark):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(40, 8)).astype(np.float32).tolist()
    rows = [(k, base[k % 40] if k % 3 else base[0]) for k in range(300)]
    assert search(spark, rows, 10, recall=1.0) == brute_force(rows, range(0, 300, 10))
    odd = [(None, base[1]), (1000, None), (1010, [0.0] * 8), (1020, [float("nan")] * 8), (1030, [None] * 8), (1040, [1.0]), (1050, [float("inf")] * 8), (10, rows[10][1])]
    assert search(spark, rows + odd, 10, recall=1.0) == brute_force(rows, range(0, 300, 10))


def test_blocks_are_ranked_as_one_query_at_a_time():
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(90, 7))
    vectors[40:60] = vectors[20:40] * 3  # as near as others, but for rounding
    entries = [{"entry": 100 + k, "second": int(draw.integers(0, 5)), "vector": v.tolist()} for k, v in enumerate(vectors)]
    queries = [{"entry": k, "seconds": s, "vector": draw.normal(size=7).tolist()} for k, s in enumerate(([0, 1, 2, 3, 4], [2], [4, 0], [63]))]
    few = entries[:3]
    block = pa.RecordBatch.from_pylist([{"entries": e, "queries": q} for e, q in ((few, queries[:1]), (entries, queries), (few, queries))])
    found = [b.to_pydict() for b in ranked([block.slice(1), block.slice(0, 0)], count=4)]
    for rows, got in zip((entries, few), found, strict=True):
        scores = dict(zip(zip(got["query"], got["entry"], strict=True), got["score"], strict=True))
        for q in queries:
            asked = np.array(q["vector"])
            near = {r["entry"]: np.dot(r["vector"], asked) / np.linalg.norm(r["vector"]) / np.linalg.norm(asked) for r in rows if r["second"] in q["seconds"]}
            least = sorted(near.values())[-4:][0] if near else 0
            mine = {e: s for (k, e), s in scores.items() if k == q["entry"]}
            assert set(mine) == {e for e, s in near.items() if s >= least - 1e-12}
            assert all(abs(mine[e] - near[e]) < 1e-12 for e in mine)


def test_few_or_no_vectors(spark):
    assert search(spark, [(0, [1.0, 0.0]), (1, [0.0, 1.0])], 50) == {0: [1]}
    assert search(spark, [(0, [1.0, 0.0])], 50) == {}
    assert search(spark, [], 50) == {}


def test_what_grows_with_the_vectors_is_not_broadcast(spark):
    draw = np.random.default_rng(5)
    vectors = spark.createDataFrame([(k, v.tolist(), None) for k, v in enumerate(draw.normal(size=(300, 8)))], SCHEMA)
    found = nearest(vectors, vectors.where("vec_id % 10 = 0"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
