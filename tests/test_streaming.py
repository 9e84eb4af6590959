"""Streaming jobs over made-up arrival waves reproduce the batch results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pawlytics import jobs
from pawlytics.schema import RAW_COLUMNS, RAW_SCHEMA
from pawlytics.sources.tables import read_table
from pawlytics.streaming import aggregates, landing


def _streams(spark, base):
    def one(side):
        return spark.readStream.schema(RAW_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{base}/{side}")
    return one("a"), one("b")


def _waves(spark, folder, base):
    a = read_table(spark, folder, "pet_sales_a").select(*RAW_COLUMNS)
    b = read_table(spark, folder, "pet_sales_b").select(*RAW_COLUMNS)
    for k in range(2):
        part = F.pmod(F.xxhash64("id", "sale_date"), F.lit(2)) == k
        a.where(part).write.parquet(f"{base}/a/w{k}")
        b.where(part).write.parquet(f"{base}/b/w{k}")
        yield


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_sales_by_time_stream(spark, small_dir, tmp_path):
    base = str(tmp_path)
    for _ in _waves(spark, small_dir, f"{base}/in"):
        a, b = _streams(spark, f"{base}/in")
        aggregates.start_sales_by_time(a, b, f"{base}/out", f"{base}/ck").awaitTermination()
    assert rows(aggregates.sales_by_time_result(spark, f"{base}/out")) == rows(jobs.mart_sales_by_time(spark, small_dir))


def test_customer_revenue_stream(spark, small_dir, tmp_path):
    base = str(tmp_path)
    for _ in _waves(spark, small_dir, f"{base}/in"):
        a, b = _streams(spark, f"{base}/in")
        aggregates.start_customer_revenue(a, b, f"{base}/changes", f"{base}/ck").awaitTermination()
    got = {r["customer_id"]: (r["total_orders"], r["total_revenue"])
           for r in aggregates.customer_revenue_result(spark, f"{base}/changes").collect()}
    mart = {r["customer_id"]: (r["total_orders"], r["total_revenue"])
            for r in jobs.mart_sales_by_customer(spark, small_dir).collect()}
    assert got == mart


def test_csv_landing(spark, small_dir, tmp_path):
    lines = read_table(spark, small_dir, "sale_files").toPandas().sort_values(["file_name", "line_no"])
    land = tmp_path / "landing"
    for i, (name, g) in enumerate(lines.groupby("file_name")):
        os.makedirs(land / f"w{i}", exist_ok=True)
        (land / f"w{i}" / name).write_bytes(("\n".join(g["line"]) + "\n").encode())
        landing.start_csv_landing(spark, str(land), str(tmp_path / "table"), str(tmp_path / "ck")).awaitTermination()
    landing.start_csv_landing(spark, str(land), str(tmp_path / "table"), str(tmp_path / "ck")).awaitTermination()
    assert rows(spark.read.parquet(str(tmp_path / "table"))) == rows(jobs.load_csv_source_a(spark, small_dir))
