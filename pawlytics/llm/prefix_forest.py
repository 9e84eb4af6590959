"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree gives every vector a long string of bits, one for each random
hyperplane, and keeps the strings in sorted arrays. A query descends to the
strings that share the longest prefix with its own. From the k-th score found
there follows how short a shared prefix may be for the forest to find such a
neighbour with the wanted probability; all trees then ascend together to that
length, and every vector below is scored. So dense data stop early and sparse
data are searched more widely, at any size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawlytics.llm.vectors import best, least_scores, scan, search_lengths, valid_vectors
from pawlytics.operators.lineage import materialize

BITS = 32


def shared_length(cosine: np.ndarray, trees: int, recall: float) -> np.ndarray:
    """The longest prefix at which one of the trees finds a neighbour of this cosine with probability ``recall``."""
    agree = 1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi  # for one bit
    needed = 1 - (1 - recall) ** (1 / trees)  # for one tree
    with np.errstate(divide="ignore"):
        return np.floor(np.minimum(math.log(needed) / np.log(np.clip(agree, 1e-9, 1 - 1e-12)), BITS)).astype(np.int64)


def neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 10, recall: float = 0.9, seed: int = 5
) -> DataFrame:
    """The ``k`` largest inner products found for every query among other rows of ``vectors``.

    Both tables have vec_id and vector (array of double). Returns query_id, rank,
    vec_id and score, the inner product itself; ties go to the smaller vec_id.
    ``recall`` is the least probability with which a query's k-th neighbour is
    found. One more component makes all vectors equally long, so that the
    angles that the hyperplanes measure follow the inner products.
    """
    vectors = materialize(vectors.select("vec_id", "vector"))
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    rows, longest, size = vectors.agg(F.count("*"), F.max(square), F.max(F.size("vector"))).first()
    if not rows:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    planes = np.random.default_rng(seed).normal(size=(size + 1, trees * BITS))
    top = max(0, math.ceil(math.log2(rows / 4096)))  # bits that name an array of about 4096 strings

    def strings(held: np.ndarray, extra: np.ndarray) -> np.ndarray:
        bits = (np.column_stack([held, extra]) @ planes > 0).reshape(len(held), trees, BITS)
        return bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                held = np.stack(batch["vector"])
                own = strings(held, np.sqrt(np.maximum(longest - (held**2).sum(axis=1), 0)))
                for tree in range(trees):
                    yield batch.assign(bucket=(tree << BITS) + (own[:, tree] >> (BITS - top)), key=own[:, tree])

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The array of a query's own string first, later all arrays below the shared prefix."""
        for batch in batches:
            if len(batch):
                held = np.stack(batch["vector"])
                own, bound = strings(held, np.zeros(len(held))), batch["bound"].to_numpy()
                norms = np.sqrt((held**2).sum(axis=1) * longest)
                length = np.where(np.isneginf(bound), 0, shared_length(bound / norms, trees, recall))
                length = np.where(batch["first"], BITS, length)
                for tree in range(trees):
                    low = own[:, tree] >> (BITS - length) << (BITS - length)
                    high = low + (1 << (BITS - length)) - 1
                    arrays = [range(a, b + 1) for a, b in zip(low >> (BITS - top), high >> (BITS - top), strict=True)]
                    told = batch.assign(bucket=arrays, key=own[:, tree], low=low, high=high).explode("bucket")
                    yield told.assign(bucket=told["bucket"].astype("int64") + (tree << BITS))

    index = vectors.mapInPandas(keyed, "vec_id long, vector array<double>, bucket long, key double")
    asked = queries.select(F.col("vec_id").alias("query_id"), "vector").dropDuplicates(["query_id"])
    fields = "query_id long, vector array<double>, bound double, first boolean, bucket long, key double, low double, high double"
    nothing = F.lit(float("-inf"))
    start = asked.withColumns({"bound": nothing, "first": F.lit(True)}).mapInPandas(visits, fields)
    start = start.withColumns({"low": F.lit(None).cast("double"), "high": F.lit(None).cast("double")})
    near = materialize(scan(index, start.drop("first"), k))
    told = asked.join(least_scores(near, k), "query_id", "left").withColumns({"bound": F.coalesce("bound", nothing), "first": F.lit(False)})
    return best(near.unionByName(scan(index, told.mapInPandas(visits, fields).drop("first"), k)), k)


def search_embeddings(table: DataFrame, k: int = 20, every: int = 20) -> DataFrame:
    """Neighbours of the vectors whose id is divisible by ``every``, among vectors as long; zero vectors take no part."""
    return search_lengths(valid_vectors(table, zero=False), neighbours, k, every)
