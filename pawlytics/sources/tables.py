"""Readers for stored raw sale tables.

Raw tables hold the 50-column sale record. Source A (the row-store database)
stores a missing value as NULL; source B (the column store) stores it as
``''`` and a missing id as 0. Readers select the declared columns by name, so
the parquet scan reads only what the plan uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawlytics.schema import RAW_COLUMNS, RAW_SCHEMA, SOURCE_A, SOURCE_B


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads the parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def conform_raw(df: DataFrame) -> DataFrame:
    """Selects the 50 raw columns by name with their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


def read_raw_sources(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Reads the raw source tables ``pet_sales_a`` and ``pet_sales_b`` of a folder.

    The declared record layout is given to the reader, which then reads the 50
    columns by name without inferring the schema from the files first.
    """
    a = spark.read.schema(RAW_SCHEMA).parquet(os.path.join(folder, "pet_sales_a.parquet"))
    b = spark.read.schema(RAW_SCHEMA).parquet(os.path.join(folder, "pet_sales_b.parquet"))
    return a, b


def union_sources(a: DataFrame, b: DataFrame, label: str = "source") -> DataFrame:
    """Unions both raw sources, repeats kept, with a ``source`` label 'A' or 'B'."""
    return conform_raw(a).select(F.lit(SOURCE_A).alias(label), *RAW_COLUMNS).unionByName(
        conform_raw(b).select(F.lit(SOURCE_B).alias(label), *RAW_COLUMNS)
    )
