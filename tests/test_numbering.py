"""Distributed numbering, ranking and running sums against brute-force Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pawlytics.operators.lineage import kept_on_disk
from pawlytics.operators.numbering import first_row_per_key, number_rows, rank_desc
from pawlytics.operators.prefix import running_sum


def test_number_rows_is_dense_and_ordered(spark):
    rnd = random.Random(7)
    data = [(rnd.choice([None, 1, 2, 3, 5, 8]), f"k{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(data, "v int, k string").repartition(13)
    out = number_rows(df, [F.col("v").asc_nulls_last(), F.col("k").asc()], "n").collect()
    expected = sorted(data, key=lambda r: (r[0] is None, r[0] if r[0] is not None else 0, r[1]))
    got = [((r["v"], r["k"]), r["n"]) for r in out]
    assert sorted(r["n"] for r in out) == list(range(1, len(data) + 1))
    position = {row: i + 1 for i, row in enumerate(expected)}
    assert all(position[row] == n for row, n in got)


def test_rank_desc_matches_sql_rank(spark):
    rnd = random.Random(11)
    # One value holds a third of the rows, to check that a hot value still ranks right.
    data = [(i, 50 if i % 3 == 0 else rnd.choice([None, 1, 2, 2, 7, 9, 100])) for i in range(2000)]
    df = spark.createDataFrame(data, "id int, m int").repartition(9)
    got = {r["id"]: r["rk"] for r in rank_desc(df, "m", "rk", ["id"]).collect()}
    for i, m in data:
        greater = sum(1 for _, x in data if x is not None and (m is None or x > m))
        assert got[i] == greater + 1
    for top in (1, 20, 700, 5000):
        first = {r["id"]: r["rk"] for r in rank_desc(df, "m", "rk", ["id"], top).collect()}
        assert first == dict(sorted(got.items(), key=lambda r: (r[1], r[0]))[:top])


def test_first_row_per_key_keeps_whole_first_row(spark):
    data = [(1, 3, "c"), (1, 1, None), (1, 2, "b"), (2, 5, "x"), (3, 9, None)]
    df = spark.createDataFrame(data, "k int, o int, v string")
    got = sorted(tuple(r) for r in first_row_per_key(df, ["k"], ["o"]).collect())
    assert got == [(1, 1, None), (2, 5, "x"), (3, 9, None)]


def test_running_sum_across_blocks(spark):
    rnd = random.Random(5)
    data = [(f, n, rnd.randint(0, 3)) for f in ("a", "b", "c") for n in range(1, (900 if f == "a" else 50) + 1)]
    df = spark.createDataFrame(data, "f string, n int, v int")
    out = {(r["f"], r["n"]): r["s"] for r in running_sum(df, ["f"], "n", "v", "s", block=64).collect()}
    acc = {}
    for f, n, v in data:
        acc[f] = acc.get(f, 0) + v
        assert out[(f, n)] == acc[f]


def test_copies_of_one_row_spread_and_number_densely(spark):
    # A third of the rows are copies of one record, as a block loaded many times.
    data = [(5, "same")] * 1000 + [(i % 50, f"r{i}") for i in range(2000)]
    df = spark.createDataFrame(data, "k int, v string").repartition(6)
    numbered = number_rows(df, [F.col("k").asc(), F.col("v").asc()], "n")
    got = sorted((r["n"], r["k"], r["v"]) for r in numbered.collect())
    expected = sorted(data)
    assert [n for n, _, _ in got] == list(range(1, len(data) + 1))
    assert [(k, v) for _, k, v in got] == expected
    spread = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(8, "k", "v", "_tie")
        .where(F.col("v") == "same")
        .groupBy(F.spark_partition_id().alias("p"))
        .count()
    )
    assert spread.count() > 1


def test_rows_kept_on_disk_come_numbered_in_their_order(spark):
    df = spark.range(5000).select((F.col("id") * 37 % 5000).alias("k")).repartition(9)
    with kept_on_disk() as keep:
        numbered = number_rows(df, [F.col("k").asc()], "n", keep)
        assert [(r["k"], r["n"]) for r in numbered.collect()] == [(i, i + 1) for i in range(5000)]
        assert numbered.rdd.getNumPartitions() > 1
