"""Gap-free numbering, ranking and first-row selection that scale out.

A window with an ORDER BY but no PARTITION BY runs in a single task, and
``monotonically_increasing_id`` leaves gaps. ``number_rows`` instead:

1. range-partitions the rows on the requested order and sorts each partition,
2. records every row's position inside its partition with
   ``monotonically_increasing_id`` (partition index in the upper bits),
3. materialises that reliably, because range bounds are sampled and two reads
   of an unmaterialised plan could split the rows differently,
4. counts the rows of each partition and broadcasts the running totals (one
   row per partition, so the broadcast is bounded by the partition count),
5. adds each row's partition offset to its position.

``rank_desc`` builds SQL ``RANK()`` (ties share a rank, the next rank skips) on
top of it: the rank of a value is the number of the first row that carries it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawlytics.operators.lineage import materialize

_PART_BITS = 33


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_rows(
    df: DataFrame, order: Sequence[Column], out: str, keep: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Adds column ``out`` numbering the rows 1..n in the given sort order.

    The order should be total; rows it cannot tell apart are numbered in an
    arbitrary order, which only matters if they differ in other columns.
    ``keep`` holds the sorted rows while they are counted. With one of
    ``kept_on_disk``, the numbered rows come in their order.
    """
    # Rows the order cannot tell apart (such as many copies of one record) are
    # spread over range partitions by a per-row id taken before the shuffle;
    # their relative order is arbitrary either way.
    order = list(order) + [F.col("_num_tie").asc()]
    staged = (
        df.withColumn("_num_tie", F.monotonically_increasing_id())
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_num_pos", F.monotonically_increasing_id())
    )
    staged = keep(staged).withColumn("_num_part", F.shiftright("_num_pos", _PART_BITS))
    before = Window.orderBy("_num_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        staged.groupBy("_num_part")
        .agg(F.count(F.lit(1)).alias("_num_size"))
        .select("_num_part", F.coalesce(F.sum("_num_size").over(before), F.lit(0)).alias("_num_base"))
    )
    local = F.col("_num_pos") - F.shiftleft(F.col("_num_part"), _PART_BITS)
    return (
        staged.join(F.broadcast(offsets), "_num_part")
        .withColumn(out, (F.col("_num_base") + local + F.lit(1)).cast("long"))
        .drop("_num_pos", "_num_part", "_num_base", "_num_tie")
    )


def rank_desc(
    df: DataFrame, measure: str, out: str, tiebreak: Sequence[str] = (), top: int | None = None
) -> DataFrame:
    """Adds ``out`` = SQL RANK() over ``measure`` descending, NULL last, as bigint.

    Rows are first numbered in (measure desc, tiebreak) order; the rank of a
    measure value is the smallest number among its rows. The tie-break keys
    spread a heavily repeated value over several range partitions.

    With ``top``, only the first ``top`` rows in that order are returned. Every
    row that precedes one of them is among them too, so their ranks follow from
    these rows alone, without ordering the others.
    """
    order = [F.col(measure).desc_nulls_last()] + [F.col(t).asc_nulls_last() for t in tiebreak]
    if top is not None:
        return df.orderBy(*order).limit(top).withColumn(out, F.rank().over(Window.orderBy(order[0])).cast("long"))
    numbered = number_rows(df, order, "_rank_rn")
    firsts = numbered.groupBy(F.col(measure).alias("_rank_value")).agg(
        F.min("_rank_rn").alias(out)
    )
    return (
        numbered.join(firsts, numbered[measure].eqNullSafe(firsts["_rank_value"]))
        .drop("_rank_value", "_rank_rn")
    )


def number_small(df: DataFrame, order: Sequence[Column | str], out: str) -> DataFrame:
    """Numbers the rows of a table of bounded size 1..n with one ordered window.

    Only for tables whose size does not grow with the data (calendar days,
    pet types, product categories): the window runs in a single task.
    """
    w = Window.orderBy(*[_as_col(c) for c in order])
    return df.withColumn(out, F.row_number().over(w).cast("int"))


def first_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keeps, for every key, the whole row that comes first in ``order``.

    The ``row_number() = 1`` filter plans as a window group limit, which keeps
    one row per key on the map side before the shuffle, so a key that holds a
    large share of the rows does not overload one task.
    """
    w = Window.partitionBy(*keys).orderBy(*[_as_col(c) for c in order])
    return df.withColumn("_first_rn", F.row_number().over(w)).where("_first_rn = 1").drop("_first_rn")
