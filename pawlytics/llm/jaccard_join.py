"""Joins texts that share most of their five-word shingles, by chosen paths.

Texts with the same shingles are one node. Every node gets a sketch: for each
of 64 hash functions, the smallest hash of its shingles, so that two texts
agree in about as many places as their Jaccard similarity says. A run splits
all nodes by what they hold in two sampled places, and splits large buckets
again in the same way; nodes that share what was sampled stay together. Small
buckets are compared sketch by sketch. Runs are repeated until a pair at the
threshold is missed no more often than the target recall allows.

What hangs together by sketches forms a family. Within families, all pairs are
checked with their whole shingle sets, in blocks, so that the links and
classes that come out are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawlytics.operators.components import components
from pawlytics.operators.lineage import materialize

PLACES = 64
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
MIX = np.uint64(0xBF58476D1CE4E5B9)
FUNCTIONS = np.random.default_rng(11).integers(1, 1 << 63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _Powers:
    """Powers of BASE and of its inverse modulo 2**64, extended as longer texts come."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            room = 1 << n.bit_length()
            cls.up, cls.down = (np.cumprod(np.append(np.ones(1, np.uint64), np.full(room, p))) for p in (BASE, INVERSE))
        return cls.up, cls.down


def shingles(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of every run of ``words`` words of the lower-cased text.

    Words stand between white space. A shorter text is one shingle, and a text
    without words has none.
    """
    plain = " ".join((text or "").lower().split()).encode()
    if not plain:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(plain, np.uint8)
    gaps = np.flatnonzero(data == 32)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(data))
    run = min(words, len(starts))
    starts, ends = starts[: len(starts) - run + 1], ends[run - 1 :]
    up, down = _Powers.upto(len(data) + 1)
    sums = np.append(np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)]))
    hashes = (sums[ends] - sums[starts]) * down[starts]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MIX
    return np.unique(hashes ^ (hashes >> np.uint64(29)))


def sketch(hashes: np.ndarray) -> np.ndarray:
    """For each hash function, the upper half of the smallest value that it gives the shingles."""
    least = np.full(PLACES, np.iinfo(np.uint64).max)
    for at in range(0, len(hashes), 2048):
        np.minimum(least, (hashes[at : at + 2048, None] * FUNCTIONS).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def _describe(words: int):
    def describe(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            own = shingles(text, words)
            rows.append((blake2b(own.tobytes(), digest_size=16).digest(), len(own), sketch(own).tobytes()) if len(own) else (None, 0, None))
        return pd.DataFrame(rows, columns=["node", "n", "sketch"])

    return F.pandas_udf(describe, "node binary, n int, sketch binary")


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it hangs together with."""
    linked = linked | np.eye(len(linked), dtype=bool)
    roots = np.arange(len(linked))
    while True:
        least = np.where(linked, roots, len(roots)).min(axis=1)
        if (least == roots).all():
            return roots
        roots = least


def _children(members: DataFrame) -> DataFrame:
    """Splits every bucket (path) by what its members' sketches hold in two places, which the path samples."""
    first = F.pmod(F.xxhash64("path", F.lit(1)), F.lit(PLACES))
    second = F.pmod(first + 1 + F.pmod(F.xxhash64("path", F.lit(2)), F.lit(PLACES - 1)), F.lit(PLACES))
    held = lambda place: F.substring("sketch", (4 * place + 1).cast("int"), F.lit(4))
    child: list[Column] = [F.xxhash64("path", place, held(place)) for place in (first, second)]
    return members.select("node", F.col("size").alias("parent"), F.explode(F.array(*child)).alias("path"))


def _close(floor: float):
    def close(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b = [], []
            for members in batch["members"]:
                nodes = [m["node"] for m in members]
                held = np.frombuffer(b"".join(m["sketch"] for m in members), np.uint32).reshape(-1, PLACES)
                alike = np.stack([(held == row).mean(axis=1) for row in held]) >= floor
                for node, root in zip(nodes, _roots(alike), strict=True):
                    if nodes[root] != node:
                        a.append(node)
                        b.append(nodes[root])
            yield pd.DataFrame({"a": a, "b": b})

    return close


def candidate_links(nodes: DataFrame, threshold: float, recall: float, small: int = 64, depth: int = 6) -> DataFrame:
    """Links (a, b) that tie together the ``nodes`` (node, sketch) with similar sketches.

    A bucket of more than ``small`` nodes is split again, unless it kept half of
    the bucket that it came from: then its nodes agree too often to be parted,
    and it is tied together as it is. That also holds for what is still large
    after ``depth`` splits. It can only add work for the exact check.
    """
    missed = 0.0
    for _ in range(depth):
        missed = (1 - threshold * (1 - missed)) ** 2
    runs = max(1, math.ceil(math.log(1 - recall) / math.log(missed)))
    floor = threshold - 4 * math.sqrt(threshold * (1 - threshold) / PLACES)
    members = nodes.select("node", "sketch", F.explode(F.array(*[F.lit(r).cast("long") for r in range(runs)])).alias("path"))
    members, links = members.withColumn("size", F.lit(1 << 62)), []
    for level in range(depth):
        members = _children(members)
        sizes = members.groupBy("path").agg(
            F.count("*").alias("size"), F.min("node").alias("least"), F.max("parent").alias("whole")
        )
        members = materialize(members.drop("parent").join(sizes.where("size > 1"), "path"))
        few = members.where(F.col("size") <= small).join(nodes, "node")
        few = few.groupBy("path").agg(F.collect_list(F.struct("node", "sketch")).alias("members"))
        links.append(few.select("members").mapInPandas(_close(floor), "a binary, b binary"))
        members = members.where(F.col("size") > small)
        kept = F.lit(level == depth - 1) | (F.col("size") * 2 > F.col("whole"))
        links.append(members.where(kept).select(F.col("node").alias("a"), F.col("least").alias("b")))
        members = members.where(~kept)
        if members.isEmpty():
            break
        members = members.select("node", "path", "size").join(nodes, "node")
    return reduce(DataFrame.unionByName, links)


def _compare(threshold: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node")
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = times > 1
        place = np.cumsum(shared) - 1
        owner, column = owner[shared[column]], place[column[shared[column]]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for at in range(0, int(shared.sum()), 4096):
            some = slice(*np.searchsorted(column, [at, at + 4096]))
            held = np.zeros((len(sets), 4096), np.float32)
            held[owner[some], column[some] - at] = 1
            common += held @ held.T
        linked = common * (1 + threshold) >= threshold * (sizes[:, None] + sizes) - 1e-3
        np.fill_diagonal(linked, False)
        if rows["left"].iloc[0] != rows["right"].iloc[0]:  # pairs within a block are another group's
            linked &= rows["block"].to_numpy()[:, None] != rows["block"].to_numpy()
        node = rows["node"].to_numpy()
        return pd.DataFrame({"a": node, "b": node[_roots(linked)], "links": linked @ rows["copies"].to_numpy()})

    return compare


def near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    words: int = 5,
    recall: float = 0.999,
    block_rows: int = 1000,
    block_shingles: int = 1_000_000,
    detailed: bool = False,
) -> DataFrame:
    """Every row's class of near duplicates and its number of links.

    Returns doc_id, class_id (the smallest doc_id of all rows that links tie
    together) and n_links (other rows whose shingles have a Jaccard similarity
    of ``threshold`` or more, copies counted). A text that is null or has no words
    stands alone in a class named by its own doc_id. Repeated rows are copies.
    ``detailed`` adds row, a hash of doc_id and text, and root, which is the same
    for all rows of a class and null for a text without words.

    Families of near duplicates are compared in blocks of about ``block_rows``
    texts or ``block_shingles`` shingles, and the pairs of blocks are spread over
    tasks, so that no task holds a whole family, however large.
    """
    row = F.xxhash64("doc_id", "text")
    found = documents.select("doc_id", row.alias("row"), _describe(words)("text").alias("d"))
    rows = materialize(found.select("doc_id", "row", "d.*"))
    nodes = rows.where("n > 0").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"), F.min("row").alias("row"), F.first("n").alias("n"), F.first("sketch").alias("sketch")
    )
    nodes = materialize(nodes)
    family = components(candidate_links(nodes.select("node", "sketch"), threshold, recall))
    family = family.join(nodes.drop("sketch", "doc_id"), "node")
    sizes = family.groupBy("root").agg(
        F.greatest(F.ceil(F.count("*") / block_rows), F.ceil(F.sum("n") / block_shingles)).cast("int").alias("blocks")
    )
    family = materialize(family.join(sizes, "root").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")))

    # At most a million buckets of row hashes keep most other texts out of the join below.
    bucket = lambda hashed: F.pmod(hashed, F.lit(1 << 20)).cast("int")
    wanted = F.broadcast(family.select(bucket(F.col("row")).alias("bucket")).distinct())
    texts = documents.select(row.alias("row"), "text").join(wanted, bucket(F.col("row")) == F.col("bucket"), "left_semi")
    of_text = F.pandas_udf(lambda texts: texts.map(lambda t: shingles(t, words).tobytes()), "binary")
    sets = texts.join(family, "row").withColumn("shingles", of_text("text"))
    sets = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    sets = sets.select(
        "root", "node", "copies", "block", "shingles", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right")
    )
    links = sets.groupBy("root", "left", "right").applyInPandas(_compare(threshold), "a binary, b binary, links long")
    links = materialize(links)
    classes = components(links.where("a != b"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    nodes = nodes.select("node", "copies", "doc_id").join(classes, "node", "left").join(counts, "node", "left")
    nodes = nodes.withColumn("root", F.coalesce("root", "node"))
    named = nodes.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    nodes = nodes.join(named, "root").select(
        "node", "root", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    found = rows.select("doc_id", "row", "node").join(nodes, "node", "left")
    columns = ["doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")]
    return found.select(*columns, *["row", "root"] * detailed)


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` with only the row of the smallest doc_id from each class of near duplicates.

    Rows without an id are kept. An id may stand on texts of several classes, and
    each class keeps one; where its smallest id stands on several rows, one is kept.
    """
    found = near_duplicates(documents, detailed=True).where("doc_id is not null")
    alike = F.xxhash64("root", F.when(F.col("root").isNull(), F.col("row")))
    found = materialize(found.select("doc_id", "class_id", F.col("row").alias("_row"), alike.alias("alike")))
    repeated = found.where("doc_id = class_id").groupBy("doc_id", "alike").agg(F.min("_row").alias("first"), F.count("*").alias("n"))
    repeated = materialize(repeated.where("n > 1"))
    others, any_repeated = found.where("doc_id != class_id").select("doc_id", "_row"), not repeated.isEmpty()
    if any_repeated:
        further = found.join(repeated, ["doc_id", "alike"]).where(F.col("_row") != F.col("first"))
        others = others.unionByName(further.select("doc_id", "_row"))
    others, by = materialize(others.distinct()), ["doc_id", "_row"]
    kept = documents.withColumn("_row", F.xxhash64("doc_id", "text")).join(others, by, "left_anti")
    if not any_repeated:
        return kept.select(documents.columns)
    copies = repeated.select("doc_id", F.col("first").alias("_row"))
    once = kept.join(copies, by, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(copies, by, "left_anti").unionByName(once).select(documents.columns)
