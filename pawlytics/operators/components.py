"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawlytics.operators.lineage import materialize


def components(edges: DataFrame) -> DataFrame:
    """The component of every node that stands in ``edges`` (a, b): columns node and root, its smallest node.

    Each round hangs the larger neighbours of a node, then the smaller ones,
    under the smallest of them, which flattens any component to a star in about
    log(nodes) rounds. Loops and repeated edges do no harm. Every round is
    written to the shared checkpoint folder, and only its totals reach the driver.
    """
    edges, before = materialize(edges.select("a", "b").distinct()), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b >= a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = materialize(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        before = after
