"""The Jaccard join against a brute-force comparison of all pairs."""

import random

import pytest

from pawlytics.operators.components import components
from pawlytics.llm.jaccard_join import keep_one_of_each, near_duplicates


def brute_force(texts):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    near = lambda a, b: a and b and len(a & b) / len(a | b) >= 0.8
    links = [[j for j, b in enumerate(sets) if j != i and near(a, b)] for i, a in enumerate(sets)]
    roots = list(range(len(texts)))
    for _ in texts:
        roots = [min([roots[i], *(roots[j] for j in links[i])]) for i in range(len(texts))]
    return [(i, roots[i], len(links[i])) for i in range(len(texts))]


@pytest.mark.parametrize("block_rows", [1000, 20])
def test_links_and_classes_equal_brute_force(spark, block_rows):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    shared = " ".join(rng.choices(words, k=40))  # a passage that many texts have in common
    texts = [None, "", " \n", "one two", "One  two", "a", "🙂 " * 9, "long " * 60_000]
    for size in [1] * 60 + [2, 3, 5] * 4 + [90]:
        first = rng.choices(words, k=rng.randint(20, 150))
        for _ in range(size):
            copy = list(first)
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy) + (f" {shared}" if size == 1 and rng.random() < 0.5 else ""))
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    found = sorted(tuple(r) for r in near_duplicates(rows, block_rows=block_rows).collect())
    assert found == brute_force(texts)


def test_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(3, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f"), (None, None)], "doc_id long, text string")
    found = sorted((tuple(r) for r in near_duplicates(rows).collect()), key=str)
    assert found == [(3, 3, 2), (3, 3, 2), (None, 3, 2), (None, None, 0)]
    assert near_duplicates(rows.limit(0)).count() == 0


def test_one_row_of_each_class_is_kept_where_ids_repeat(spark):
    a, b = (" ".join(f"{x}{i}" for i in range(40)) for x in "ab")
    rows = [(3, a), (7, a), (7, b), (None, a), (9, None), (9, None)]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, a), (7, b), (None, a), (9, None)], key=str)
    near = spark.createDataFrame([(3, a), (3, a), (3, a + " more"), (3, b)], "doc_id long, text string")
    texts = [r.text for r in keep_one_of_each(near).collect()]
    assert len(texts) == 2 and b in texts


def test_components_of_paths_and_loops(spark):
    edges = [(i, i + 1) for i in range(0, 60) if i % 20 != 19] + [(7, 7), (3, 0), (80, 70), (80, 75)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: i // 20 * 20 for i in range(60)} | {70: 70, 75: 70, 80: 70}
