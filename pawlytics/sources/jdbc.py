"""Raw sources read from, and marts delivered to, external databases over JDBC.

Reads are split into parallel slices on the integer ``id`` column when the
caller gives bounds, so a large table is read by many tasks. Text columns are
read as strings and ``id`` as an int, so NULL and ``''`` stay apart exactly as
stored. Writes replace the target table and fix the column types through
``createTableColumnTypes``, since not every database has a Spark dialect.
Connection URLs and credentials always come from the caller.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawlytics.schema import RAW_COLUMNS, SOURCE_A, SOURCE_B
from pawlytics.sources.tables import conform_raw


@dataclass
class JdbcTable:
    """Where a table lives: JDBC URL, table name and connection properties."""

    url: str
    table: str
    properties: Mapping[str, str] = field(default_factory=dict)
    partition_column: str | None = "id"
    lower_bound: int | None = None
    upper_bound: int | None = None
    num_partitions: int | None = None


def read_jdbc(spark: SparkSession, src: JdbcTable) -> DataFrame:
    """Reads a table, in ``num_partitions`` slices on ``partition_column`` when bounds are given."""
    reader = spark.read.format("jdbc").option("url", src.url).option("dbtable", src.table)
    for k, v in src.properties.items():
        reader = reader.option(k, v)
    if src.partition_column and src.num_partitions and src.lower_bound is not None and src.upper_bound is not None:
        reader = (
            reader.option("partitionColumn", src.partition_column)
            .option("lowerBound", str(src.lower_bound))
            .option("upperBound", str(src.upper_bound))
            .option("numPartitions", str(src.num_partitions))
        )
    return reader.load()


def scan_sources(spark: SparkSession, a: JdbcTable, b: JdbcTable) -> DataFrame:
    """Both raw source tables, unioned with a ``source`` label 'A' or 'B', repeats kept."""
    ra = conform_raw(read_jdbc(spark, a))
    rb = conform_raw(read_jdbc(spark, b))
    return ra.select(F.lit(SOURCE_A).alias("source"), *RAW_COLUMNS).unionByName(
        rb.select(F.lit(SOURCE_B).alias("source"), *RAW_COLUMNS)
    )


def write_jdbc(df: DataFrame, dst: JdbcTable, sort_by: list[str], table_options: str | None = None) -> None:
    """Replaces ``dst.table`` with ``df``, inserted in sort-key order; the database's dialect chooses the column types."""
    writer = (
        df.orderBy(*sort_by)
        .write.format("jdbc")
        .mode("overwrite")
        .option("url", dst.url)
        .option("dbtable", dst.table)
    )
    if table_options:
        writer = writer.option("createTableOptions", table_options)
    for k, v in dst.properties.items():
        writer = writer.option(k, v)
    writer.save()


def deliver_marts(marts: Mapping[str, DataFrame], sort_keys: Mapping[str, list[str]], target: JdbcTable,
                  spark: SparkSession, table_options: str | None = None) -> DataFrame:
    """Writes each mart to a same-named table of the target database and counts it back."""
    counts = []
    for name, df in marts.items():
        dst = JdbcTable(target.url, name, target.properties, partition_column=None)
        write_jdbc(df, dst, sort_keys[name], table_options)
        n = read_jdbc(spark, dst).count()
        counts.append((name, n))
    return spark.createDataFrame(counts, "table_name string, total_rows bigint")
