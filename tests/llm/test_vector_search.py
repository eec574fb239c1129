import numpy as np
import pytest

from spotline.llm import vector_search
from spotline.llm.vector_search import nearest_vectors


def exact(rows, queries, k):
    good = [(i, np.array(v, float)) for i, v in rows
            if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    out = {}
    for i, v in good:
        if i in queries:
            scored = sorted((-float(v @ w), j) for j, w in good if j != i)
            out[i] = [j for _, j in scored[:k]]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append(r["vec_id"])
    return out


def test_exact_search_over_shards(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 400)
    draw = np.random.default_rng(1)
    rows = [(i, (draw.normal(size=4) * draw.uniform(0.1, 3)).tolist()) for i in range(1500)]
    rows += [(2000, None), (2001, [0.0] * 4), (2002, [1.0, None, 0.0, 0.0]), (2003, [float("nan")] * 4),
             (2004, [float("inf"), 0.0, 0.0, 0.0]), *((3000 + i, [1.0, 2.0, 3.0, 4.0]) for i in range(50))]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, rank int")
    got = found(nearest_vectors(table, table.where("vec_id % 100 = 0"), k=7, relax=1))
    assert got == exact(rows, {i for i, _ in rows if i % 100 == 0}, 7)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 0.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest_vectors(table, table.where("vec_id = 1")).collect()] == [(1, 1, 2, 0.5)]
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_recall(spark, folder, request):
    table = spark.read.parquet(f"{request.getfixturevalue(folder)}/embeddings.parquet")
    rows = [(r["vec_id"], r["embedding"]) for r in table.collect()]
    got = found(nearest_vectors(table, table.where("vec_id % 20 = 0")))
    best = exact(rows, {i for i, _ in rows if i % 20 == 0}, 20)
    assert got.keys() == best.keys()
    assert np.mean([len(set(got[i]) & set(best[i])) / len(best[i]) for i in best]) >= 0.9


def test_ties_go_to_the_smaller_id(spark):
    """Equal vectors, and different ones with equal products, more than are asked for."""
    rows = [(i, [3.0, 1.0, 0.0]) for i in range(200)] + [(i, [2.0, 0.0, float(i % 97)]) for i in range(200, 500)]
    rows += [(1000, [1.0, 0.0, 0.0]), (1001, [-1.0, 3.5, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = found(nearest_vectors(table, table.where("vec_id in (150, 1000, 1001)")))
    assert got == exact(rows, {150, 1000, 1001}, 20)
    few = table.where("vec_id >= 200")
    assert found(nearest_vectors(few, few.where("vec_id = 1000"), relax=1)) == exact(rows[200:], {1000}, 20)
