"""Scores by position: which share of the rows has a lower value, without ranking the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawlytics.operators.lineage import materialize


def score_by_share(df: DataFrame, value: str, scores: int = 5) -> Column:
    """A score from 1 to ``scores``: 1 plus the whole part of scores * w / n, where w of the n rows have a lower ``value``.

    NULL is lower than any value, and equal values share a score. Rows are
    counted per distinct value. Only the lowest value of each score is then
    needed, which the running totals of these counts give: they are taken per
    range partition, with one total per partition added. So no row is moved or
    numbered, and ``scores`` - 1 values reach the driver.
    """
    if scores == 1:
        return F.lit(1)
    counts = df.groupBy(value).agg(F.count("*").alias("n")).repartitionByRange(F.col(value).asc_nulls_first())
    counts = materialize(counts.withColumn("part", F.spark_partition_id()))
    earlier = lambda *by: Window.partitionBy(*by[:-1]).orderBy(F.col(by[-1]).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.groupBy("part").agg(F.sum("n").alias("size")).withColumn("before", F.coalesce(F.sum("size").over(earlier("part")), F.lit(0)))
    lower = F.coalesce(F.sum("n").over(earlier("part", value)), F.lit(0)) + F.col("before")
    totals = counts.join(F.broadcast(parts), "part").withColumn("lower", lower)
    total = counts.agg(F.sum("n")).first()[0] or 0
    least = [F.min(F.when(F.col("lower") * scores >= F.lit(total) * k, F.col(value))) for k in range(1, scores)]
    found = totals.agg(*[c.alias(f"from_{k}") for k, c in enumerate(least)]).first()
    kind = df.schema[value].dataType
    reached = [F.coalesce(F.col(value) >= F.lit(cut).cast(kind), F.lit(False)).cast("int") for cut in found if cut is not None]
    return sum(reached, F.lit(1))
