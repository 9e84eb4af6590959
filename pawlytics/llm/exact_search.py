"""Exact search for the largest inner products, with an index of pivots and distances.

One more component makes all vectors equally long, so that the largest inner
products belong to the smallest distances. Every vector is kept under its
nearest pivot, sorted by its distance to it. A query first reads the ring
around its own distance; the k-th score found there gives a radius, and by
the triangle inequality only keys within that radius of the query's own
distance to a pivot can hold anything better. Those rings are then read whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawlytics.llm.vectors import best, least_scores, scan, search_lengths, valid_vectors
from pawlytics.operators.lineage import materialize


def _distances(vectors: np.ndarray, extra: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances from vectors, each with its extra component, to the pivots."""
    whole = np.column_stack([vectors, extra])
    squares = (whole**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * whole @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20, pivots: int = 32) -> DataFrame:
    """The ``k`` largest inner products of every query with other rows of ``vectors``, exactly.

    Both tables have vec_id and vector (array of double); a row is never its own
    neighbour. Returns query_id, rank, vec_id and score; ties go to the smaller
    vec_id, and a query with fewer candidates gets them all. Rows that repeat an
    id count once.
    """
    vectors = materialize(vectors.select("vec_id", "vector"))
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    longest = vectors.agg(F.max(square)).first()[0]
    if longest is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    chosen = np.array([r["vector"] for r in vectors.orderBy(F.xxhash64("vec_id")).limit(pivots).collect()])
    centres = np.column_stack([chosen, np.sqrt(np.maximum(longest - (chosen**2).sum(axis=1), 0))])

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                held = np.stack(batch["vector"])
                away = _distances(held, np.sqrt(np.maximum(longest - (held**2).sum(axis=1), 0)), centres)
                yield batch.assign(bucket=away.argmin(axis=1), key=away.min(axis=1))

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Where a query reads: near its own key under the nearest pivot first, later in a ring of every pivot."""
        for batch in batches:
            if len(batch):
                held = np.stack(batch["vector"])
                away = _distances(held, np.zeros(len(held)), centres)
                bound = batch["bound"].to_numpy()
                first = np.isneginf(bound)
                radius = np.sqrt(np.maximum((held**2).sum(axis=1) + longest - 2 * np.where(first, 0, bound), 0)) * (1 + 1e-9) + 1e-6
                for pivot in range(len(centres)):
                    own = batch.assign(bucket=pivot, key=away[:, pivot], low=away[:, pivot] - radius, high=away[:, pivot] + radius)
                    yield own[~first | (away.argmin(axis=1) == pivot)]

    index = materialize(vectors.mapInPandas(keyed, "vec_id long, vector array<double>, bucket int, key double"))
    asked = queries.select(F.col("vec_id").alias("query_id"), "vector").dropDuplicates(["query_id"])
    fields = "query_id long, vector array<double>, bound double, bucket int, key double, low double, high double"
    start = asked.withColumn("bound", F.lit(float("-inf"))).mapInPandas(visits, fields)
    start = start.withColumns({"low": F.lit(None).cast("double"), "high": F.lit(None).cast("double")})
    bounds = materialize(least_scores(scan(index, start, k), k))
    # A query that has not found k yet reads everything.
    lowest = -2.0 * longest - 1.0 - F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    told = asked.join(bounds, "query_id", "left").withColumn("bound", F.coalesce("bound", lowest))
    rings = index.groupBy("bucket").agg(F.min("key").alias("inner"), F.max("key").alias("outer"))
    rest = told.mapInPandas(visits, fields).join(F.broadcast(rings), "bucket")
    rest = rest.where((F.col("high") >= F.col("inner")) & (F.col("low") <= F.col("outer"))).drop("inner", "outer")
    return best(scan(index, rest, k), k)


def search_embeddings(table: DataFrame, k: int = 20, scale: int = 64, every: int = 20) -> DataFrame:
    """Exact top ``k`` of the vectors whose id is divisible by ``every``, on components floor(scale * x).

    Vectors are compared with others as long. Scores are whole numbers. See ``valid_vectors`` for rows that take no part.
    """
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    vectors = valid_vectors(table).select("vec_id", whole.alias("vector"))
    found = search_lengths(vectors, top_products, k, every)
    return found.withColumn("score", F.col("score").cast("long"))
