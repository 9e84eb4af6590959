"""Mixing sources: targets, flows against brute force, and the documents taken."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from pawlytics.llm.mixing import mix, route, share_targets, word_count


def test_targets_follow_weights_up_to_three_copies():
    assert share_targets({"a": 500, "b": 200, "c": 100}) == {"a": 500, "b": 200, "c": 100}
    targets = share_targets({None: 1000, "a": 10, "b": 90})
    assert list(targets.values()) and targets["a"] == 30
    assert targets["b"] == 270 and targets[None] == pytest.approx(800)
    assert share_targets({"a": 0}) == {"a": 0} and share_targets({}) == {}


def test_flow_is_as_cheap_as_brute_force():
    rng = random.Random(3)
    for _ in range(30):
        sizes = {("a",): rng.randint(0, 3), ("b",): rng.randint(0, 3), ("a", "b"): rng.randint(0, 3)}
        quotas = {"a": rng.randint(0, 8), "b": rng.randint(0, 8)}
        flows = route(sizes, quotas)
        price = lambda size, used: sum(i // size for i in range(used))
        best = (0, 0)
        options = [
            [(x, y) for x in range(3 * n + 1) for y in range(3 * n + 1) if x + y <= 3 * n and (x == 0 or "a" in p) and (y == 0 or "b" in p)]
            for p, n in sizes.items()
        ]
        for choice in itertools.product(*options):
            a, b = map(sum, zip(*choice, strict=True))
            if a <= quotas["a"] and b <= quotas["b"]:
                cost = sum(price(n, sum(c)) for n, c in zip(sizes.values(), choice, strict=True) if n)
                best = max(best, (a + b, -cost))
        found = sum(sum(f.values()) for f in flows.values())
        assert (found, -sum(price(n, sum(flows[p].values())) for p, n in sizes.items() if n)) == best


def test_documents_taken_come_near_the_targets(spark):
    rows = [(i, "w " * (i % 37), None if i % 10 == 9 else f"s{i % 3 * (i % 2)}", "x") for i in range(3000)] + [(5, None, "s0", "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    first = mix(docs, word_count(F.col("text")), F.array("source"))
    taken = first.collect()
    assert len(taken) == len(rows)
    assert all(r.taken in (0, r["size"], 2 * r["size"], 3 * r["size"]) for r in taken)
    for source in {r.sources[0] for r in taken}:
        own = [r for r in taken if r.sources[0] == source]
        assert own[0].source_size == sum(r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 5
    again = mix(docs.repartition(7), word_count(F.col("text")), F.array("source"))
    assert first.exceptAll(again).count() == again.exceptAll(first).count() == 0


def test_overlapping_sources_and_empty_tables(spark):
    docs = spark.createDataFrame([(i, ["a", "b"][: i % 3] or ["c", None]) for i in range(300)], "doc_id long, of array<string>")
    mixed = mix(docs, F.lit(10), F.col("of"))
    assert mixed.count() == 300 and mixed.where("taken > 30").count() == 0
    assert mix(docs.limit(0), F.lit(10), F.col("of")).count() == 0


def test_documents_without_ids_are_drawn_one_by_one(spark):
    rows = [(None, "w " * (i % 5 + 1), f"s{i % 2}") for i in range(400)] + [((1 << 62) + i, "w", "s0") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, again = (mix(d, word_count(F.col("text")), F.array("source")).collect() for d in (docs, docs.repartition(7)))
    assert sorted(map(str, first)) == sorted(map(str, again))
    assert {r.doc_id for r in first} == {r[0] for r in rows}


def test_word_count(spark):
    texts = [(" a\tb\x0bc\r\n", 3), ("", 0), (None, 0), ("a\xa0b é", 2)]
    assert all(r.n == r.found for r in spark.createDataFrame(texts, "t string, n int").select("n", word_count(F.col("t")).alias("found")).collect())
