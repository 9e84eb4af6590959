"""Running sums within groups that stay parallel when one group is huge.

A plain ``sum(...) over (partition by g order by o)`` puts a whole group in one
task. ``running_sum`` splits each group into fixed-size blocks of its integral
order column instead: the running sum inside a block is a window over at most
``block`` rows, the per-block totals (``block`` times fewer rows) get their
own running sum per group, and a join adds each block's offset back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 4096


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    out: str,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Adds ``out``: the sum of ``value_col`` over the group's rows up to and including this one.

    ``order_col`` must be an integer column that is unique within a group.
    """
    keys = list(keys)
    d = df.withColumn("_rs_blk", F.floor(F.col(order_col) / F.lit(block)))
    inner = (
        Window.partitionBy(*keys, "_rs_blk")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    d = d.withColumn("_rs_in", F.sum(value_col).over(inner))
    earlier = Window.partitionBy(*keys).orderBy("_rs_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        d.groupBy(*keys, "_rs_blk")
        .agg(F.sum(value_col).alias("_rs_total"))
        .select(*keys, "_rs_blk", F.coalesce(F.sum("_rs_total").over(earlier), F.lit(0)).alias("_rs_off"))
    )
    return (
        d.join(blocks, [*keys, "_rs_blk"])
        .withColumn(out, F.col("_rs_in") + F.col("_rs_off"))
        .drop("_rs_blk", "_rs_in", "_rs_off")
    )
