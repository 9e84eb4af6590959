"""Mixes sources to target weights, for documents that may belong to several sources.

Documents with the same set of sources are interchangeable, so Spark first sums
their sizes per membership pattern. A small flow network then routes tokens
from patterns to the sources' quotas: the first copy of a pattern's tokens is
free, and each further copy costs more than the last, so a minimum-cost flow
repeats text as little and as evenly as it can. Finally documents are drawn in
a seeded order until each pattern has given the tokens routed from it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawlytics.operators.lineage import materialize

BROADCAST_PATTERNS = 100_000  # a few megabytes
WHITE_SPACE = "\\x20\\x09-\\x0D"


def word_count(text: Column) -> Column:
    """The number of maximal runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{WHITE_SPACE}]+")), F.lit(0)).cast("long")


def share_targets(
    sizes: Mapping[str | None, int], weights: Sequence[float] = (5, 2, 1), most_copies: float = 3
) -> dict[str | None, float]:
    """Divides the sum of ``sizes`` among the sources by weight.

    Sources in code-point order, null last, take the weights in turn. No target
    exceeds ``most_copies`` times its source's size; what is above that is
    shared again by weight among the others until no target is above.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets: dict[str | None, float] = {}
    left, open_names = float(sum(sizes.values())), names
    while open_names:
        unit = left / sum(weight[s] for s in open_names)
        full = [s for s in open_names if unit * weight[s] > most_copies * sizes[s]]
        if not full:
            return targets | {s: unit * weight[s] for s in open_names}
        targets |= {s: float(most_copies * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_names = [s for s in open_names if s not in full]
    return targets


def route(
    sizes: Mapping[tuple, int], quotas: Mapping[str | None, float], most_copies: int = 3
) -> dict[tuple, dict[str | None, int]]:
    """The tokens that each membership pattern gives to each of its sources.

    ``sizes`` holds the tokens of each pattern (a tuple of sources). This is
    a minimum-cost flow by successive shortest paths: copy ``c`` of a pattern's
    tokens costs ``c`` for each token, and quotas are met as far as the
    patterns allow. The network has one node for each pattern and source.
    """
    start, end = ("start",), ("end",)
    arcs: list[list] = []  # to, tokens left, cost; an arc's reverse stands next to it
    out: dict[tuple, list[int]] = {}

    def arc(a: tuple, b: tuple, tokens: int, cost: int) -> None:
        for tail, head, room, price in ((a, b, tokens, cost), (b, a, 0, -cost)):
            out.setdefault(tail, []).append(len(arcs))
            out.setdefault(head, [])
            arcs.append([head, room, price])

    used = {}
    for pattern, size in sizes.items():
        for copy in range(most_copies):
            arc(start, ("pattern", pattern), size, copy)
        for source in pattern:
            used[pattern, source] = len(arcs)
            arc(("pattern", pattern), ("source", source), most_copies * size, 0)
    for source, quota in quotas.items():
        arc(("source", source), end, round(quota), 0)
    while start in out and end in out:
        cost, came, queue = {start: 0}, {}, [start]
        for node in queue:  # grows while shorter paths turn up
            for i in out[node]:
                head, room, price = arcs[i]
                if room and cost[node] + price < cost.get(head, 1 << 60):
                    cost[head], came[head] = cost[node] + price, i
                    queue.append(head)
        if end not in came:
            break
        path, node = [], end
        while node != start:
            path.append(came[node])
            node = arcs[came[node] ^ 1][0]
        tokens = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= tokens
            arcs[i ^ 1][1] += tokens
    flows: dict[tuple, dict[str | None, int]] = {p: {} for p in sizes}
    for (pattern, source), i in used.items():
        flows[pattern][source] = arcs[i ^ 1][1]
    return flows


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Gives a further copy to documents in seeded order as long as they fit in what is left."""
    rows = rows.sort_values(["draw", "doc_id", "size", "row"], ignore_index=True)
    left, extra = int(rows["left"].iloc[0]) if len(rows) else 0, []
    for size in rows["size"]:
        extra.append(size if size <= left else 0)
        left -= extra[-1]
    rows["taken"] += extra
    return rows


def _tell_apart(rows: DataFrame) -> DataFrame:
    """Gives equal rows different draws, which are the same ones however the rows are spread."""
    counts = rows.groupBy("row", "part").agg(F.count("*").alias("held"))
    before = F.sum("held").over(Window.partitionBy("row").orderBy("part")) - F.col("held")
    counts = counts.select("row", "part", before.alias("before"))
    place = F.row_number().over(Window.partitionBy("row", "part").orderBy("draw"))
    numbered = rows.withColumn("place", place).join(counts, ["row", "part"])
    return numbered.withColumn("draw", F.xxhash64("draw", F.col("before") + F.col("place"))).select(rows.columns)


def mix(
    documents: DataFrame,
    size: Column,
    sources: Column,
    weights: Sequence[float] = (5, 2, 1),
    most_copies: int = 3,
    seed: int = 17,
    keep: Sequence[str] = (),
) -> DataFrame:
    """How many tokens the mix takes from every row of ``documents``, copies counted.

    ``size`` gives a row's tokens and ``sources`` the array of its sources; a
    null source is a source of its own. Returns doc_id, sources (distinct and
    sorted), size, source_size and target (of its sources together) and taken,
    which is a whole number of copies of the row, at most ``most_copies``.
    Columns named in ``keep`` follow, so that a row can be found again by them.
    Reruns with one seed agree: documents are drawn by their doc_id, or by their
    other columns but ``keep`` where it is null. A row without tokens gives none, repeated rows
    count separately, and an empty table gives an empty result.

    The driver sees one row per membership pattern. Up to ``BROADCAST_PATTERNS`` of them
    are sent to the rows, so a source with very many rows is not gathered in one task; more are joined. Within a pattern, rows fall
    into buckets by a seeded hash; whole buckets are taken up to the quota, and
    only the bucket in which it ends is filled row by row. There are about
    sqrt(rows) / 8 buckets, so neither their list nor one bucket grows large.
    """
    spark = documents.sparkSession
    named, row = F.col("doc_id").isNotNull(), F.xxhash64(*[c for c in documents.columns if c not in keep])
    rows = materialize(
        documents.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.array_sort(F.array_distinct(sources)).alias("sources"),
            size.cast("long").alias("size"),
            F.when(named, F.xxhash64(F.lit(seed), "doc_id")).otherwise(F.xxhash64(F.lit(seed), row)).alias("draw"),
            row.alias("row"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("at"),
            *keep,
        )
    )
    unnamed = rows.where(~named)
    if not unnamed.isEmpty():
        rows = rows.where(named).unionByName(materialize(_tell_apart(unnamed)))
    patterns = {
        tuple(p["sources"]): p
        for p in rows.groupBy("sources").agg(F.sum("size").alias("total"), F.count("*").alias("n")).collect()
    }
    alone: dict[str | None, int] = {}
    for pattern, found in patterns.items():
        for source in pattern:
            alone[source] = alone.get(source, 0) + found["total"]
    targets = share_targets(alone, weights, most_copies)
    plan = []
    for pattern, flow in route({p: found["total"] for p, found in patterns.items()}, targets, most_copies).items():
        total, quota = patterns[pattern]["total"], sum(flow.values())
        copies, rest = divmod(quota, total) if total else (0, 0)  # all rows so many times, and some once more
        buckets = max(1, int(patterns[pattern]["n"] ** 0.5 / 8))
        together = sum(alone[s] for s in pattern), float(sum(targets[s] for s in pattern))
        plan.append((list(pattern), *together, copies, rest, buckets))
    fields = "of array<string>, source_size long, target double, copies long, rest long, buckets long"
    sent = F.broadcast if len(plan) <= BROADCAST_PATTERNS else lambda patterns: patterns
    dealt = rows.join(sent(spark.createDataFrame(plan, fields)), F.col("sources") == F.col("of"))
    dealt = dealt.withColumn("bucket", F.pmod("draw", "buckets"))
    held = dealt.groupBy("of", "rest", "bucket").agg(F.sum("size").alias("held"))
    before = F.sum("held").over(Window.partitionBy("of").orderBy("bucket")) - F.col("held")
    reached = held.select("of", "bucket", (F.col("rest") - before).alias("left")).where("left >= 0")
    ends = reached.groupBy("of").agg(F.max(F.struct("bucket", "left")).alias("end")).select("of", "end.*").collect()
    ends = spark.createDataFrame(ends, "cut_of array<string>, cut long, left long")
    further = F.when(F.col("bucket") < F.col("cut"), 1).otherwise(0)
    dealt = dealt.join(sent(ends), F.col("of") == F.col("cut_of")).withColumn("taken", F.col("size") * (F.col("copies") + further))
    last = F.col("bucket") == F.col("cut")
    ending = dealt.where(last).select("of", "at", F.col("doc_id").cast("string"), "draw", "row", "size", "left", "taken")  # pandas rounds large numbers beside nulls
    filled = ending.groupBy("of").applyInPandas(_fill, ending.schema).select("at", "taken")
    columns = ["doc_id", "sources", "size", "source_size", "target", "taken", *keep]
    return dealt.where(~last).select(columns).unionByName(dealt.where(last).drop("taken").join(filled, "at").select(columns))
