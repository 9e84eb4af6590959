"""Hard negatives for contrastive training, found with a multiway hyperplane tree of distance ranges.

An anchor's positives are the rows of its label with the highest scores; hard
negatives are rows of other labels that score nearly as high as a positive. The
score is the inner product. One more component makes all rows equally long, so
that an interval of scores becomes an annulus of distances around the anchor.

Every inner node of the tree has several split points, and a row belongs to the
nearest one. For each split point the node stores the range of its distances to
the rows under every sibling. By the triangle inequality a sibling can hold a
wanted row only if that range meets the annulus seen from the split point, for
all split points. The leaves that are left are compared whole, so the results
are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawlytics.llm.vectors import valid_vectors
from pawlytics.operators.lineage import materialize

FAN = 8  # split points of a node
SLICE = 128  # anchors scored at once


@dataclass
class Node:
    """Split points, their children (nodes, or leaf numbers), and the distance ranges from each point to each child."""

    number: int
    points: np.ndarray
    children: list[Node | int]
    least: np.ndarray = field(default_factory=lambda: np.full((FAN, FAN), np.inf))
    most: np.ndarray = field(default_factory=lambda: np.full((FAN, FAN), -np.inf))


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


def far_apart(sample: np.ndarray, count: int) -> np.ndarray:
    """``count`` different rows, each the farthest from those before it."""
    chosen = [0]
    nearest = distances(sample, sample[:1])[:, 0]
    while len(chosen) < count and nearest.max() > 1e-3:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


class Tree:
    """The split points of all vectors of one length, chosen from a sample of them.

    Nodes are split until their part of the sample stands for fewer than
    ``leaf_rows`` rows or is too small, so the tree is smaller than the sample.
    """

    def __init__(self, sample: np.ndarray, rows: int, longest: float, leaf_rows: int):
        self.longest, self.nodes, self.leaves = longest, [], 0
        self.row_leaf = leaf_rows * len(sample) / max(rows, 1)
        self.root = self._grow(self.lifted(sample))

    def lifted(self, rows: np.ndarray) -> np.ndarray:
        """Rows with the component that makes them as long as the longest row."""
        return np.column_stack([rows, np.sqrt(np.maximum(self.longest - (rows**2).sum(axis=1), 0))])

    def _grow(self, sample: np.ndarray) -> Node | int:
        points = far_apart(sample[: 50 * FAN], FAN) if len(sample) > max(self.row_leaf, 4 * FAN) else sample[:0]
        if len(points) < FAN:
            self.leaves += 1
            return self.leaves - 1
        node = Node(len(self.nodes), points, [])
        self.nodes.append(node)
        own = distances(sample, points).argmin(axis=1)
        node.children = [self._grow(sample[own == i]) for i in range(FAN)]
        return node

    def place(self, rows: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int, float, float]]]:
        """Each row's leaf, and the ranges (node, point, child, least, most) of the rows' distances."""
        rows, leaves, ranges = self.lifted(rows), np.zeros(len(rows), np.int32), []
        pending = [(self.root, np.arange(len(rows)))]
        while pending:
            node, members = pending.pop()
            if not isinstance(node, Node):
                leaves[members] = node
                continue
            away = distances(rows[members], node.points)
            own = away.argmin(axis=1)
            for child in np.unique(own).tolist():
                held = away[own == child]
                ranges += [(node.number, i, child, held[:, i].min(), held[:, i].max()) for i in range(FAN)]
                pending.append((node.children[child], members[own == child]))
        return leaves, ranges

    def visits(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves that can hold scores from ``low`` to ``high``, each with the numbers of the anchors that must read it."""
        square = (anchors**2).sum(axis=1) + self.longest
        slack = 1e-9 * square + 1e-6  # rounding must not cut a row off
        inner, outer = (np.sqrt(np.maximum(square - 2 * bound + sign * slack, 0)) for bound, sign in ((high, -1), (low, 1)))
        asked = np.column_stack([anchors, np.zeros(len(anchors))])
        pending = [(self.root, np.flatnonzero(low <= high))]
        while pending:
            node, members = pending.pop()
            if not len(members):
                continue
            if not isinstance(node, Node):
                yield node, members
                continue
            away = distances(asked[members], node.points)[:, :, None]
            near, far = inner[members, None, None], outer[members, None, None]
            meets = (node.least <= away + far + 1e-6) & (node.most >= np.maximum(away - far, near - away) - 1e-6)
            kept = meets.all(axis=1)
            pending += [(child, members[kept[:, i]]) for i, child in enumerate(node.children)]


def plant(vectors: DataFrame, leaf_rows: int, sample_rows: int) -> tuple[dict[int, Tree], DataFrame]:
    """A tree for each vector length, and all rows with their bucket (length and leaf), written out.

    Split points come from at most ``sample_rows`` rows of a length; every row is placed.
    """
    length = F.size("vector")
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    totals = vectors.groupBy(length.alias("length")).agg(F.count("*").alias("rows"), F.max(square).alias("longest")).collect()
    trees = {}
    for total in totals:
        sample = vectors.where(length == total["length"]).orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows)
        rows = [r["vector"] for r in sample.select("vector").collect()] if total["rows"] > leaf_rows else [[0.0] * total["length"]]
        trees[total["length"]] = Tree(np.array(rows), total["rows"], total["longest"], leaf_rows)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, own in batch.groupby(batch["vector"].map(len)):
                yield own.assign(length=size, leaf=trees[size].place(np.stack(own["vector"]))[0])

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["node", "point", "child", "least", "most"]
        for batch in batches:
            for size, own in batch.groupby("length"):
                yield pd.DataFrame(trees[size].place(np.stack(own["vector"]))[1], columns=names).assign(length=size)

    placed = materialize(vectors.mapInPandas(place, "vec_id long, label int, vector array<double>, length int, leaf int"))
    if any(tree.nodes for tree in trees.values()):
        ranges = placed.select("length", "vector").mapInPandas(measure, "node int, point int, child int, least double, most double, length int")
        for r in ranges.groupBy("length", "node", "point", "child").agg(F.min("least").alias("least"), F.max("most").alias("most")).collect():
            node = trees[r["length"]].nodes[r["node"]]
            node.least[r["point"], r["child"]], node.most[r["point"], r["child"]] = r["least"], r["most"]
    return trees, placed


def search(
    trees: dict[int, Tree], placed: DataFrame, asked: DataFrame, k: int, same_label: bool, own_leaf: bool, most: int = 16384
) -> DataFrame:
    """The best ``k`` rows in every score window of an anchor: anchor_id, part (the window's place), vec_id and score.

    ``asked`` has anchor_id, label, vector, length, leaf, and arrays low and high, the ends of its windows.
    With ``own_leaf`` only the anchor's leaf is read. Leaves and anchors are
    dealt to tasks in blocks of about ``most`` rows; every block of a leaf meets every block of its anchors.
    """

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, own in batch.groupby("length"):
                low, high = own["low"].map(min).to_numpy(), own["high"].map(max).to_numpy()
                for leaf, members in trees[size].visits(np.stack(own["vector"]), low, high):
                    yield own.iloc[members].assign(leaf=leaf)

    def compare(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(held) and len(asked):
            held = held.drop_duplicates("vec_id")
            vectors, ids, labels = np.stack(held["vector"]).T, held["vec_id"].to_numpy(), held["label"].to_numpy()
            for at in range(0, len(asked), SLICE):
                some = asked.iloc[at : at + SLICE]
                anchors = some["anchor_id"].to_numpy()
                scores = np.stack(some["vector"]) @ vectors
                fits = (labels == some["label"].to_numpy()[:, None]) == same_label
                fits &= ids != anchors[:, None]
                for part in range(some["low"].map(len).max()):
                    low, high = (
                        np.array([ends[part] if part < len(ends) else other for ends in some[name]])[:, None]
                        for name, other in (("low", np.inf), ("high", -np.inf))
                    )
                    inside = np.where(fits & (scores >= low) & (scores <= high), scores, -np.inf)
                    if len(ids) > k:
                        kth = np.partition(inside, -k, axis=1)[:, -k][:, None]
                        inside[inside < kth] = -np.inf
                    a, v = np.nonzero(inside > -np.inf)
                    order = np.lexsort((ids[v], -inside[a, v], a))
                    a, v = a[order], v[order]
                    top = np.arange(len(a)) - np.searchsorted(a, a) < k
                    a, v = a[top], v[top]
                    found.append(pd.DataFrame({"anchor_id": anchors[a], "part": part, "vec_id": ids[v], "score": inside[a, v]}))
        return pd.concat(found) if found else pd.DataFrame({"anchor_id": [], "part": [], "vec_id": [], "score": []})

    fields = "anchor_id long, label int, vector array<double>, length int, leaf int, low array<double>, high array<double>"
    asked = asked.select("anchor_id", "label", "vector", "length", "leaf", "low", "high")
    if not own_leaf:
        asked = asked.mapInPandas(visits, fields)
    bucket = ["length", "leaf"]
    blocks = lambda rows, name: rows.groupBy(bucket).agg(F.ceil(F.count("*") / most).cast("int").alias(name))
    sizes = materialize(blocks(placed, "held_blocks").join(blocks(asked, "asked_blocks"), bucket))
    dealt = lambda own, of: F.pmod(F.xxhash64(own), of).cast("int")
    every = lambda of: F.explode(F.sequence(F.lit(0), F.col(of) - 1))
    sizes = F.broadcast(sizes)  # one row per leaf, and a tree has fewer leaves than its sample has rows
    held = placed.join(sizes, bucket).withColumn("block", dealt("vec_id", "held_blocks")).withColumn("turn", every("asked_blocks"))
    asked = asked.join(sizes, bucket).withColumn("turn", dealt("anchor_id", "asked_blocks")).withColumn("block", every("held_blocks"))
    held, asked = (rows.drop("held_blocks", "asked_blocks") for rows in (held, asked))
    by = [*bucket, "block", "turn"]
    found = held.groupBy(by).cogroup(asked.groupBy(by)).applyInPandas(compare, "anchor_id long, part int, vec_id long, score double")
    once = found.groupBy("anchor_id", "part", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("anchor_id", "part").orderBy(F.desc("score"), "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def best_in_windows(trees: dict[int, Tree], placed: DataFrame, asked: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``search`` over all leaves, after the anchor's own leaf has narrowed the windows."""
    first = search(trees, placed, asked, k, same_label, own_leaf=True).where(F.col("rank") == k)
    bounds = materialize(first.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("part", "score"))).alias("bounds")))
    narrowed = F.transform("low", lambda low, part: F.greatest(low, F.coalesce(F.col("bounds")[part], low)))
    told = asked.join(bounds, "anchor_id", "left").withColumn("low", narrowed)
    return materialize(search(trees, placed, told, k, same_label, own_leaf=False))


def mine(
    table: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5, least_percent: int = 80,
    scale: int = 256, leaf_rows: int = 8192, sample_rows: int = 20_000,
) -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels that score nearly as high.

    ``table`` has vec_id, label and embedding, whose components x count as floor(scale * x), so that
    scores are whole numbers. ``is_anchor`` is an SQL condition on anchor_id. The positives are the ``positives``
    best other rows of the anchor's label; a negative scores from
    ``least_percent`` to 100 percent of the positive. Higher scores come first, ties by smaller vec_id.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score. Rows with a null id, label, vector or component, or one that
    is not finite, take no part. Rows that repeat an id count once, and vectors are compared with others as long.
    """
    labelled = table.select("vec_id", "embedding", F.col("label").cast("int").alias("label")).where("label is not null")
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    vectors = materialize(valid_vectors(labelled, keep=["label"]).withColumn("vector", whole))
    trees, placed = plant(vectors, leaf_rows, sample_rows)
    anchors = materialize(placed.withColumnRenamed("vec_id", "anchor_id").where(is_anchor).dropDuplicates(["anchor_id"]))
    open_ended = anchors.withColumn("low", F.array(F.lit(float("-inf")))).withColumn("high", F.array(F.lit(float("inf"))))
    found = best_in_windows(trees, placed, open_ended, positives, same_label=True)
    own = found.where("score >= 0").select("anchor_id", F.col("vec_id").alias("positive_id"), (F.col("rank") - 1).alias("part"), "score")
    ends = own.groupBy("anchor_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("part", "score"))), lambda p: p["score"]).alias("high"))
    near = F.transform("high", lambda score: F.ceil(score.cast("decimal(38,0)") * least_percent / 100).cast("double"))
    windows = anchors.join(ends, "anchor_id").withColumn("low", near)
    hard = best_in_windows(trees, placed, windows, negatives, same_label=False)
    return hard.withColumnRenamed("score", "negative_score").join(own, ["anchor_id", "part"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
        F.col("score").cast("long").alias("positive_score"), F.col("negative_score").cast("long").alias("negative_score"),
    )
