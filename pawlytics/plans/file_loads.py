"""Loading CSV export files into stored source tables, and the whole run from files to reports.

Source A grows: every file is appended exactly once, whatever stops or overlaps
in between. A load writes the records of its new files to a folder of its own
and then enters the files in a ledger, which is the moment they count. Records
whose load is not in the ledger, or whose file an earlier load has entered, are
never read. Source B is written anew on every run, as part of the build.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawlytics.plans.refresh import MART_ENTRIES, MODEL_ENTRIES, build_all
from pawlytics.schema import RAW_COLUMNS, RAW_SCHEMA
from pawlytics.sinks.warehouse import Releases
from pawlytics.sources.csv_lines import parse_source_a, parse_source_b, select_files

log = logging.getLogger(__name__)

SOURCE = "source"
SOURCE_ENTRIES = [(SOURCE, "pet_sales_a"), (SOURCE, "pet_sales_b")]
_LEDGER = "file_name string, load string, entered long"


class FileLedgerTable:
    """The stored source-A table under ``root``, and the ledger of the files in it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def loaded(self) -> DataFrame:
        """The files in the table, each with the load that entered it first."""
        entries = self._read("ledger", _LEDGER)
        return entries.groupBy("file_name").agg(F.min_by("load", F.struct("entered", "load")).alias("load"))

    def rows(self) -> DataFrame:
        """The raw records of all loaded files."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields)
        held = self._read("records", f"load string, file_name string, {columns}")
        return held.join(self.loaded(), ["file_name", "load"], "left_semi").select(*RAW_COLUMNS)

    def write_load(self, lines: DataFrame) -> DataFrame:
        """Writes the records of the files in ``lines`` that are not in the table yet; returns their ledger entries."""
        load = uuid.uuid4().hex
        new = lines.join(self.loaded(), "file_name", "left_anti")
        names = new.select("file_name").distinct().withColumn("load", F.lit(load)).withColumn("entered", F.lit(time.time_ns()))
        parse_source_a(new, with_file=True).withColumn("load", F.lit(load)).write.mode("append").parquet(f"{self.root}/records")
        return names

    def append(self, lines: DataFrame) -> None:
        """Adds the files in ``lines`` that the table does not hold yet. A run that stops midway adds none of them."""
        self.write_load(lines).write.mode("append").parquet(f"{self.root}/ledger")


def refresh_from_files(lines: DataFrame, files_a: Sequence[str], files_b: Sequence[str], releases: Releases) -> DataFrame:
    """Loads CSV export files into both stored sources, then builds and publishes staging, model and marts.

    ``lines`` holds the files' text lines (file_name, line_no, line). A missing
    file of ``files_a`` is skipped with a warning; one of ``files_b`` stops the
    run before anything is stored. Returns the row counts of both sources and the 18 tables.
    """
    lines_b = select_files(lines, files_b, missing_ok=False)
    table = FileLedgerTable(lines.sparkSession, f"{releases.root}/source_a")
    table.append(select_files(lines, files_a, missing_ok=True))
    build = releases.start()
    build.write(SOURCE, "pet_sales_a", table.rows(), ["id"])
    build.write(SOURCE, "pet_sales_b", parse_source_b(lines_b), ["id"])
    for row in build.row_counts(SOURCE_ENTRIES).collect():
        log.info("%s holds %d rows", row["table_name"], row["total_rows"])
    build_all(build.read(*SOURCE_ENTRIES[0]), build.read(*SOURCE_ENTRIES[1]), build)
    entries = SOURCE_ENTRIES + MODEL_ENTRIES + MART_ENTRIES
    releases.publish(build, entries)
    return build.row_counts(entries)
