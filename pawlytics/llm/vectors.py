"""Shared parts of the vector searches: valid vectors, and scans of sorted arrays spread over tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id long, vec_id long, score double"
SLICE = 128  # queries scored at once


def valid_vectors(table: DataFrame, zero: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """The rows (vec_id, vector and the columns in ``keep``) that can be searched, with components as doubles.

    A row takes no part if its id or vector is null, the vector is empty, a
    component is null or not finite, or all are zero (unless ``zero``).
    """
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), *keep)
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite)
    if not zero:
        rows = rows.where(F.exists("vector", lambda x: x != 0))
    return rows


def _split(rows: DataFrame, others: DataFrame, own: str, other: str, most: int) -> tuple[DataFrame, DataFrame]:
    """Deals the rows of each bucket into parts of about ``most``, and gives every part all of the bucket's ``others``."""
    parts = rows.groupBy("bucket").agg(F.ceil(F.count("*") / most).cast("int").alias("parts"))
    dealt = rows.join(parts, "bucket").withColumn(own, F.pmod(F.xxhash64(other), "parts").cast("int")).drop("parts")
    others = others.join(parts, "bucket").withColumn(own, F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    return dealt, others


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of rows in pairs, summed in component order, so that equal vectors always score the same."""
    total = np.zeros(len(left))
    for i in range(left.shape[1]):
        total += left[:, i] * right[:, i]
    return total


def scan(vectors: DataFrame, queries: DataFrame, k: int, near: int = 200, most: int = 8192) -> DataFrame:
    """Each query's best ``k`` inner products (query_id, vec_id, score) in each bucket that it visits.

    ``vectors`` has bucket, key, vec_id and vector; within a bucket they form an
    array sorted by key. ``queries`` has bucket, key, low, high, bound, query_id
    and vector: a query reads the keys from ``low`` to ``high``, or the ``near``
    keys on either side of its own where these are null, and keeps scores from
    ``bound`` on. Buckets with more than ``most`` vectors or queries are dealt to
    several tasks, in blocks, and nothing is left out.

    Matrix products round differently from block to block. They only choose
    candidates, with a margin for that rounding; candidates are then scored again.
    """

    def search(have: pd.DataFrame, ask: pd.DataFrame) -> pd.DataFrame:
        if not len(have) or not len(ask):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        have = have.assign(raw=[v.tobytes() for v in have["vector"]]).drop_duplicates(["vec_id", "raw"]).sort_values(["key", "vec_id"])
        have = have[have.groupby("raw").cumcount() <= k]  # of equal vectors, larger ids than these are never among the best
        keys, ids, held = have["key"].to_numpy(), have["vec_id"].to_numpy(), np.stack(have["vector"])
        own = np.searchsorted(keys, ask["key"].to_numpy())
        open_ = ask["low"].isna().to_numpy()
        first = np.where(open_, own - near, np.searchsorted(keys, ask["low"].to_numpy(), "left"))
        last = np.where(open_, own + near, np.searchsorted(keys, ask["high"].to_numpy(), "right"))
        asked, bounds, place = ask["query_id"].to_numpy(), ask["bound"].to_numpy(), np.arange(len(ids))
        rounding = 4 * held.shape[1] * np.finfo(float).eps * np.linalg.norm(held, axis=1).max()
        found = []
        for at in range(0, len(ask), SLICE):
            some = slice(at, at + SLICE)
            own_vectors = np.stack(ask["vector"].iloc[some])
            scores = own_vectors @ held.T
            out = (place < first[some, None]) | (place >= last[some, None]) | (ids == asked[some, None])
            scores[out] = -np.inf
            least = bounds[some]
            if len(ids) > k and np.isneginf(least).any():
                least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
            least = least - rounding * np.linalg.norm(own_vectors, axis=1)
            q, v = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
            exact = _products(own_vectors[q], held[v])
            order = np.lexsort((ids[v], -exact, q))
            q, v, exact = q[order], v[order], exact[order]
            top = (np.arange(len(q)) - np.searchsorted(q, q) < k) & (exact >= bounds[some][q])
            found.append(pd.DataFrame({"query_id": asked[some][q[top]], "vec_id": ids[v[top]], "score": exact[top]}))
        return pd.concat(found)

    vectors, queries = _split(vectors, queries, "part", "vec_id", most)
    queries, vectors = _split(queries, vectors, "turn", "query_id", most)
    by = ["bucket", "part", "turn"]
    return vectors.groupBy(by).cogroup(queries.groupBy(by)).applyInPandas(search, FOUND)


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query with their rank from 1; ties go to the smaller vec_id."""
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def least_scores(found: DataFrame, k: int) -> DataFrame:
    """Each query's k-th best score so far (query_id, bound); queries with fewer are left out."""
    return best(found, k).where(F.col("rank") == k).select("query_id", F.col("score").alias("bound"))


def search_lengths(
    vectors: DataFrame, search: Callable[[DataFrame, DataFrame, int], DataFrame], k: int, every: int, few: int = 4096
) -> DataFrame:
    """The best ``k`` of the vectors whose id is divisible by ``every``, each among the vectors of its own length.

    ``search`` (vectors, queries, k) finds them for the commonest length and every
    other one with more than ``few`` vectors. What is left is compared whole, all
    lengths at once, so that stray vectors do not cost an index each.
    """
    length, asked = F.size("vector"), F.col("vec_id") % every == 0
    counts = vectors.groupBy(length.alias("length")).count().orderBy(F.desc("count"), "length").collect()
    if len(counts) < 2:
        return search(vectors, vectors.where(asked), k)
    common = [r["length"] for i, r in enumerate(counts) if i == 0 or r["count"] > few]
    alike = [vectors.where(length == n) for n in common]
    found = [search(own, own.where(asked), k).select("query_id", "vec_id", "score") for own in alike]
    if len(common) < len(counts):
        rest = vectors.where(~length.isin(common)).withColumn("bucket", length)
        held = rest.select("bucket", F.lit(0.0).alias("key"), "vec_id", "vector")
        whole = [F.lit(x).alias(name) for name, x in (("key", 0.0), ("low", 0.0), ("high", 0.0), ("bound", float("-inf")))]
        own = [F.col(c).alias(name) for c, name in (("bucket", "bucket"), ("vec_id", "query_id"), ("vector", "vector"))]
        found.append(scan(held, rest.where(asked).dropDuplicates(["bucket", "vec_id"]).select(*own, *whole), k))
    return best(reduce(DataFrame.unionByName, found), k)
