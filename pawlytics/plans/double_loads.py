"""Takes sales that were loaded twice out of both sources and rebuilds all tables without them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawlytics.functions.money import cents, to_money, total
from pawlytics.functions.parsing import parse_date, parse_double
from pawlytics.operators.lineage import materialize
from pawlytics.operators.packing import pack, unpack
from pawlytics.plans import refresh
from pawlytics.schema import RAW_COLUMNS, RAW_TEXT_COLUMNS, SOURCE_A
from pawlytics.sinks.warehouse import Releases
from pawlytics.sources.tables import union_sources

QUARANTINE = "quarantine"
DOUBLE_LOADS = "double_loads"


def single_loads(raw_a: DataFrame, raw_b: DataFrame) -> DataFrame:
    """Every different row of each source once, with its surplus copies counted and valued.

    Rows are equal if all 50 columns are, NULL equal to NULL; equal rows of
    different sources are different sales. Copies are combined before the
    shuffle, so a block loaded very often does not fill one task.
    """
    paid = to_money(parse_double("sale_total_price"))
    packed = union_sources(raw_a, raw_b).select("source", "id", pack(RAW_TEXT_COLUMNS).alias("texts"), paid.alias("paid"))
    rows = packed.groupBy("source", "id", "texts").agg(
        (F.count("*") - 1).alias("surplus_rows"), total("paid").alias("paid"), F.max("paid").alias("paid_once")
    )
    rows = unpack(rows, "texts", RAW_TEXT_COLUMNS)
    surplus = F.when(F.col("surplus_rows") > 0, F.col("paid") - F.col("paid_once"))
    return rows.select("source", *RAW_COLUMNS, "surplus_rows", surplus.alias("surplus_revenue"))


def remove_double_loads(raw_a: DataFrame, raw_b: DataFrame, releases: Releases) -> DataFrame:
    """Publishes all 18 tables without surplus copies; returns each month's sales and what was removed from it.

    The removed copies stay in the release's table ``quarantine.double_loads``:
    one row for each record and source, with the number of copies taken out.
    """
    rows = materialize(single_loads(raw_a, raw_b))
    build = releases.start()
    build.write(QUARANTINE, DOUBLE_LOADS, rows.where("surplus_rows > 0"), ["source", "id"])
    own = F.col("source") == SOURCE_A
    refresh.build_all(rows.where(own).select(RAW_COLUMNS), rows.where(~own).select(RAW_COLUMNS), build)
    releases.publish(build, [(QUARANTINE, DOUBLE_LOADS), *refresh.MODEL_ENTRIES, *refresh.MART_ENTRIES])

    removed = build.read(QUARANTINE, DOUBLE_LOADS).withColumn("day", parse_date("sale_date")).where("day is not null")
    removed = removed.groupBy(F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.sum("surplus_rows").alias("surplus_orders"), cents(total("surplus_revenue")).alias("surplus_revenue")
    )
    months = build.read(refresh.REPORTS, "mart_sales_by_time").where("period_type = 'monthly'")
    return months.join(removed, ["year", "month"], "left").select(
        "year", "month", "total_orders", "total_revenue", F.coalesce("surplus_orders", F.lit(0)).alias("surplus_orders"), "surplus_revenue"
    )
