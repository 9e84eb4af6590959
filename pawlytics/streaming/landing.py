"""Continuous loading of CSV export files that arrive in a landing folder.

The file stream source lists the landing folder, hands every new file to
exactly one micro-batch and records it in the checkpoint, so each file is
loaded once, also after a restart. Files are parsed with the source-A rules of
``pawlytics.sources.csv_files`` and appended to a Parquet table through the
file sink, whose commit log makes every batch's rows visible exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pawlytics.sources.csv_files import TEXT_SCHEMA, reader_options, shape_source_a


def csv_landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming source-A rows parsed from the CSV files of ``landing_dir`` (searched recursively)."""
    reader = (
        spark.readStream.schema(TEXT_SCHEMA)
        .options(**reader_options(multi_line=True))
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return shape_source_a(reader.csv(landing_dir))


def start_csv_landing(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts appending the landing folder's files to the source-A table at ``table_path``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps polling the folder.
    """
    writer = (
        csv_landing_stream(spark, landing_dir)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(table_path)
