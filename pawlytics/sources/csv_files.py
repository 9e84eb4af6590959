"""Loaders for CSV export files on a file system, with Spark's CSV reader.

Source A binds the 50 fields by position and tells an unquoted empty field
(NULL) from a quoted one (``''``) by giving the reader a ``nullValue`` that
never occurs in data. A listed file that does not exist is skipped with a
warning. Source B binds fields by the header's names, turns every empty field
into ``''`` and an empty id into 0; a missing file fails the load.

Quoted fields may contain line feeds, so files are read with ``multiLine``,
which parses each file in one task; export files are bounded in size (one
export of records), and many files load in parallel.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawlytics.functions.parsing import INT_PATTERN
from pawlytics.schema import RAW_COLUMNS

log = logging.getLogger(__name__)

_UNQUOTED_EMPTY = "\u0000\u0001unquoted-empty\u0001\u0000"
TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])


def reader_options(multi_line: bool = True) -> dict[str, str]:
    """CSV reader options shared by both sources and by the streaming landing loader."""
    return {
        "header": "true",
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "nullValue": _UNQUOTED_EMPTY,
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "multiLine": "true" if multi_line else "false",
        "mode": "FAILFAST",
    }


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (Hadoop) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def id_or_fail(c: F.Column) -> F.Column:
    """Integer id of the text, failing the load when the text is not an integer."""
    return F.when(c.rlike(INT_PATTERN), F.trim(c).try_cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("id is not an integer: "), c))
    )


def shape_source_a(text_rows: DataFrame) -> DataFrame:
    """Source-A typing of positionally bound text fields: id becomes int, the rest stays text."""
    return text_rows.select(
        F.when(F.col("id").isNull(), F.lit(None).cast("int")).otherwise(id_or_fail(F.col("id"))).alias("id"),
        *RAW_COLUMNS[1:],
    )


def load_source_a(spark: SparkSession, paths: Sequence[str], multi_line: bool = True) -> DataFrame:
    """Reads source-A CSV files; missing files are skipped with a warning."""
    existing = []
    for p in paths:
        if path_exists(spark, p):
            existing.append(p)
        else:
            log.warning("CSV file %s does not exist; skipped", p)
    if not existing:
        return spark.createDataFrame([], shape_source_a(spark.createDataFrame([], TEXT_SCHEMA)).schema)
    rows = spark.read.schema(TEXT_SCHEMA).options(**reader_options(multi_line)).csv(existing)
    return shape_source_a(rows)


def load_source_b(spark: SparkSession, paths: Sequence[str], multi_line: bool = True) -> DataFrame:
    """Reads source-B CSV files, binding fields by header name; a missing file fails.

    The reader checks every file's header against the column names
    (``enforceSchema=false``), so a file whose header does not fit fails the
    load instead of having its fields bound to the wrong columns.
    """
    missing = [p for p in paths if not path_exists(spark, p)]
    if missing:
        raise FileNotFoundError(f"CSV files not found: {missing}")
    rows = (
        spark.read.schema(TEXT_SCHEMA)
        .options(**reader_options(multi_line))
        .option("enforceSchema", "false")
        .csv(list(paths))
    )
    text = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in RAW_COLUMNS]
    typed = rows.select(*text)
    return typed.select(
        F.when(F.col("id") == "", F.lit(0)).otherwise(id_or_fail(F.col("id"))).alias("id"),
        *RAW_COLUMNS[1:],
    )
