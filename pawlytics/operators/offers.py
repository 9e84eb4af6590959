"""What to offer the owners of items, judged by the items that are most alike.

Two items are as alike as the share of their owners who own both. Nearly every
pair of popular items has a common owner, so the pairs are never written out.
Items are dealt into shares instead, and a task gets the lists of all owners of
one share: with them it counts, item by item, what else the owners have, and
keeps the few best offers for each owner before it turns to the next item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawlytics.operators.lineage import materialize

SHARES = 16  # how often a long list is copied at most, up to SHARES * REASONS (owner, item) rows
REASONS = 4_000_000  # (owner, item) rows for which one task looks for offers
OFFERS = 4_000_000  # offers that a task collects before it keeps the best for each owner
CELLS = 8_000_000  # list entries looked at in one step


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists in a row, and each list's length."""
    return pc.list_flatten(column).to_numpy(), pc.list_value_length(column).to_numpy().astype(np.int64)


def _best(score: np.ndarray, n: int) -> np.ndarray:
    """The places of the ``n`` highest scores, best first, the earlier one of equal scores first."""
    places = np.arange(len(score))
    if n < len(score):
        least = np.partition(score, len(score) - n)[len(score) - n]
        above = np.flatnonzero(score > least)
        places = np.sort(np.concatenate([above, np.flatnonzero(score == least)[: n - len(above)]]))
    return places[np.argsort(-score[places], kind="stable")]


def _first_per_owner(offers: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best different items for each owner, each with its best reason."""
    offers = offers[np.lexsort((offers["because"], -offers["score"], offers["item"], offers["owner"]))]
    new = np.ones(len(offers), bool)
    new[1:] = (np.diff(offers["owner"]) != 0) | (np.diff(offers["item"]) != 0)
    offers = offers[new]
    offers = offers[np.lexsort((offers["item"], -offers["score"], offers["owner"]))]
    starts = np.flatnonzero(np.diff(offers["owner"], prepend=-1))
    place = np.arange(len(offers)) - np.repeat(starts, np.diff(starts, append=len(offers)))
    return offers[place < k]


def _offers(lists: pa.Table, sold: pa.Table, k: int) -> pa.Table:
    """The best offers that the items in ``reasons`` give their owners, out of the items in ``sold``."""
    items, owners = sold["item"].to_numpy(), sold["owners"].to_numpy()
    by_id = np.argsort(items)
    items, owners = items[by_id], owners[by_id]
    held, size = _lists(lists["items"])
    held, ends = np.searchsorted(items, held).astype(np.int32), np.cumsum(size)
    reason, reasons = _lists(lists["reasons"])
    owner = np.repeat(np.arange(len(reasons)), reasons)
    by_reason = np.argsort(reason, kind="stable")
    reason, owner = reason[by_reason], owner[by_reason]
    place_of = np.full(len(items), -1, np.int32)

    def steps(rows: np.ndarray, width: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The lists of ``rows`` one after another, a bounded number at a time."""
        step = np.cumsum(size[rows] + width) // CELLS
        for part in np.split(rows, np.flatnonzero(np.diff(step)) + 1):
            yield part, np.concatenate([held[a:b] for a, b in zip((ends[part] - size[part]).tolist(), ends[part].tolist(), strict=True)])

    kind = np.dtype([("owner", np.int64), ("item", np.int32), ("score", np.float64), ("because", np.int32)])
    found = [np.empty(0, kind)]
    collected = 0
    for rows in np.split(owner, np.flatnonzero(np.diff(reason)) + 1):
        because, reason = reason[0] if len(reason) else 0, reason[len(rows):]
        if len(rows) < 2:  # what a single owner has beside it needs no offer
            continue
        if size[rows].sum() < len(items) // 8:
            others, both = np.unique(np.concatenate([c for _, c in steps(rows)]), return_counts=True)
        else:
            both = sum(np.bincount(c, minlength=len(items)) for _, c in steps(rows))
            others = np.flatnonzero(both)
            both = both[others]
        others, both = others[both < len(rows)], both[both < len(rows)]
        score = both / (len(rows) + owners[others] - both)
        width = 2 * k + 12
        while len(rows) and len(others):
            best = _best(score, width)
            place_of[others[best]] = np.arange(len(best))
            short = []
            for part, listed in steps(rows, len(best)):
                at = place_of[listed]
                hits = np.flatnonzero(at >= 0)
                free = np.ones((len(part), len(best)), bool)
                free[np.searchsorted(np.cumsum(size[part]), hits, side="right"), at[hits]] = False
                order = free.cumsum(axis=1, dtype=np.int32)
                done = (order[:, -1] >= k) | (len(best) == len(others))
                row, place = np.nonzero(free & (order <= k) & done[:, None])
                offers = np.empty(len(row), kind)
                offers["owner"], offers["item"] = part[row], items[others[best[place]]]
                offers["score"], offers["because"] = score[best[place]], because
                found.append(offers)
                collected += len(offers)
                short.append(part[~done])
            place_of[others[best]] = -1
            rows, width = np.concatenate(short), width * 4
        if collected > OFFERS:
            found, collected = [_first_per_owner(np.concatenate(found), k)], 0
    offers = _first_per_owner(np.concatenate(found), k)
    columns = {c: offers[c] for c in ("item", "score", "because")}
    return pa.table({"owner": lists["owner"].combine_chunks().take(pa.array(offers["owner"])), **columns})


def share_count(different: int, entries: int, block: int) -> int:
    """How many shares ``different`` items are dealt into: each takes a copy of the lists that hold one of its items."""
    return max(1, min(-(-different // block), max(SHARES, entries // REASONS)))


def best_offers(lists: DataFrame, k: int = 10, block: int = 512, held: int = 20_000_000) -> DataFrame:
    """For every owner, up to ``k`` items that they do not own and that are most like one they do.

    ``lists`` has one row per owner: ``owner`` (int) and ``items``, an array of
    different ints. Returns owner, position (from 1), item, score (the share of
    both items' owners who own both) and because, the owned item that gives the
    score; the smaller item goes first on a tie. Offers have a score above 0.

    A task works on at least ``block`` items, unless there are fewer, and holds about ``held``
    list entries at most: longer tables are cut by the offered item as well.
    """
    sold = materialize(lists.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("owners")))
    different, entries = sold.agg(F.count("*"), F.coalesce(F.sum("owners"), F.lit(0))).first()
    shares = share_count(different, entries, block)
    parts = 1 + entries // held
    share = lambda item: F.pmod(F.xxhash64(item), F.lit(shares)).cast("int")
    part = lambda item: F.pmod(F.xxhash64(item, F.lit(1)), F.lit(parts)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    dealt = lists.select("owner", "items", F.explode(F.array_distinct(F.transform("items", share))).alias("share"))
    dealt = dealt.withColumn("reasons", F.filter("items", lambda i: share(i) == F.col("share")))
    dealt = dealt.withColumn("part", every(parts))
    if parts > 1:
        dealt = dealt.withColumn("items", F.filter("items", lambda i: part(i) == F.col("part")))
    dealt = dealt.withColumn("items", F.array_sort("items"))
    offered = sold.withColumn("part", part(F.col("item"))).withColumn("share", every(shares))
    found = dealt.groupBy("share", "part").cogroup(offered.groupBy("share", "part")).applyInArrow(
        lambda lists, sold: _offers(lists, sold, k), "owner int, item int, score double, because int"
    )
    found = found.repartition("owner").groupBy("owner", "item").agg(F.max(F.struct("score", -F.col("because"))).alias("reason"))
    found = found.select("owner", "item", F.col("reason.score").alias("score"), (-F.col("reason.col2")).alias("because"))
    position = F.row_number().over(Window.partitionBy("owner").orderBy(F.desc("score"), "item"))
    return found.withColumn("position", position).where(F.col("position") <= k).select("owner", "position", "item", "score", "because")
