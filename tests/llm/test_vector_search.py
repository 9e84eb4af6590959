"""Vector searches against brute force."""

import numpy as np
import pytest

from pawlytics.llm import exact_search, prefix_forest
from pawlytics.llm.vectors import scan

SCHEMA = "vec_id long, embedding array<float>, score string"


def table(spark, clustered):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 12))
    rows = (centres[rng.integers(0, 6, 900)] + (0.2 if clustered else 3) * rng.normal(size=(900, 12))).round(2)
    rows[100:160] = rows[100]  # equal vectors, so that ties decide
    made = [(i, [float(x) for x in row], "clash") for i, row in enumerate(rows.astype(np.float32))]
    odd = [(1000, None, ""), (1020, [None] * 12, ""), (1040, [float("nan")] * 12, ""), (1060, [float("inf")] * 12, ""), (1080, [1.0], ""), (1100, [], "")]
    return spark.createDataFrame(made + odd, SCHEMA), rows.astype(np.float32).astype(np.float64)


def brute_force(rows, k=20):
    scores = rows[::20] @ rows.T
    out = {}
    for q, row in zip(range(0, len(rows), 20), scores, strict=True):
        order = sorted((i for i in range(len(rows)) if i != q), key=lambda i, row=row: (-row[i], i))
        out[q] = [(i, row[i]) for i in order[:k]]
    return out


def collected(found):
    out = {}
    for r in found.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


@pytest.mark.parametrize("clustered", [True, False])
def test_exact_search_equals_brute_force(spark, clustered):
    rows, values = table(spark, clustered)
    assert collected(exact_search.search_embeddings(rows)) == brute_force(np.floor(64 * values))


@pytest.mark.parametrize("clustered", [True, False])
def test_forest_recall(spark, clustered):
    rows, values = table(spark, clustered)
    found, expected = collected(prefix_forest.search_embeddings(rows)), brute_force(values)
    assert found.keys() == expected.keys()
    least = {q: e[-1][1] - 1e-9 for q, e in expected.items()}
    hits = sum(score >= least[q] for q, f in found.items() for _, score in f)
    assert hits >= 0.9 * sum(map(len, expected.values()))
    assert all(abs(score - values[q] @ values[v]) < 1e-9 for q, f in found.items() for v, score in f)


@pytest.mark.parametrize("search", [exact_search.search_embeddings, prefix_forest.search_embeddings])
def test_few_and_no_vectors(spark, search):
    rows = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [0.5, 0.5], ""), (2, [0.5, 0.5], ""), (20, None, "")], SCHEMA)
    assert {q: [v for v, _ in f] for q, f in collected(search(rows)).items()} == {0: [1, 2]}
    assert search(rows.limit(0)).count() == 0


@pytest.mark.parametrize("search", [exact_search.search_embeddings, prefix_forest.search_embeddings])
def test_each_length_is_searched_among_its_own(spark, search):
    rows = [(i, [1.0 + i, 1.0], "") for i in range(30)] + [(i, [1.0, float(i), 2.0], "") for i in range(40, 50)] + [(60, [1.0] * 9, "")]
    found = {q: [v for v, _ in f] for q, f in collected(search(spark.createDataFrame(rows, SCHEMA), k=3)).items()}
    assert found == {0: [29, 28, 27], 20: [29, 28, 27], 40: [49, 48, 47]}


def test_blocks_leave_nothing_out(spark):
    rng = np.random.default_rng(1)
    values = rng.integers(-9, 9, (300, 4)).astype(float)
    rows = [(0, float(i % 7), i, list(map(float, v))) for i, v in enumerate(values)]
    vectors, queries = (spark.createDataFrame(rows, "bucket int, key double, vec_id long, vector array<double>") for _ in range(2))
    queries = queries.selectExpr("bucket", "key", "0D low", "7D high", "double('-inf') bound", "vec_id query_id", "vector")
    found = scan(vectors, queries, k=300, most=50)
    assert found.count() == found.distinct().count() == 300 * 299


def test_forest_of_many_arrays_with_thousands_of_equal_vectors(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 16))
    rows = centres[rng.integers(0, 40, 10000)] + 0.4 * rng.normal(size=(10000, 16))
    equal = np.flatnonzero(rng.random(10000) < 0.5)
    rows[equal] = 3 * rows[0]  # long, so that they are each other's nearest
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<double>")
    found = collected(prefix_forest.search_embeddings(table))
    assert len(found) == 500
    for q in equal[equal % 20 == 0]:
        assert [v for v, _ in found[q]] == [i for i in equal[:21] if i != q][:20]
    hits = total = 0
    for q, f in found.items():
        scores = np.delete(rows @ rows[q], q)
        hits += sum(score >= np.partition(scores, -20)[-20] - 1e-9 for _, score in f)
        total += 20
    assert hits >= 0.9 * total
