"""Reliable materialisation points.

Some operators read the same intermediate result twice and need both reads to
see identical rows in identical partitions (for example a sampled range
partitioning). They cut the lineage with a reliable ``checkpoint()`` into the
shared folder that the session names in ``spark.checkpoint.dir``, so a lost
executor re-reads the materialised data instead of recomputing it differently.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Uses ``spark.checkpoint.dir`` when the session names one. A local-mode
    session (one machine, so a local folder is shared by every executor) that
    names none gets a fresh temporary folder; a cluster session without one is
    an error, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="pawlytics-ckpt-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` as Parquet under the reliable checkpoint folder and returns a frame reading it.

    Parquet is columnar and compressed, so the copy is smaller and faster to
    read back than serialized checkpoint rows; every value computed before the
    write (such as row positions) is stored, so later reads agree exactly.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_dir(spark).rstrip('/')}/materialized/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def kept_on_disk() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function that keeps a frame on the executors' disks until the block ends.

    Unlike a materialised copy, the frame keeps its partitions in order, so what
    is written from it needs no second sort. A lost part is computed again: use
    it where that gives the same rows, as with stored input or a total order.
    """
    held = []

    def keep(df: DataFrame) -> DataFrame:
        held.append(df.persist(StorageLevel.DISK_ONLY))
        return held[-1]

    try:
        yield keep
    finally:
        for df in held:
            df.unpersist()
