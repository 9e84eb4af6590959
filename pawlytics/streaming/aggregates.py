"""Sales totals kept current while raw sale rows stream in.

Raw rows of both sources arrive as append-only streams and are parsed with the
staging rules. Two stateful aggregations keep results current:

* monthly totals: the (year, month) groups are bounded by the calendar, so the
  query runs in complete mode and each micro-batch replaces the small result
  table; yearly rows are rolled up from it when read. Late records with old
  sale dates update their month whenever they arrive; nothing is dropped for
  lateness, because the state is bounded without a watermark.
* per-customer totals: the groups grow with the data, so the query runs in
  update mode and each micro-batch writes only the customers it changed, into
  a folder named by the batch id. Reading takes every customer's row from the
  latest batch. Rewriting a batch's folder on a replay gives the same rows, so
  a restart from the checkpoint counts no row twice and loses none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pawlytics.functions.money import cents, exact_mean, to_money, total
from pawlytics.functions.parsing import parse_date, parse_double, parse_int
from pawlytics.operators.numbering import first_row_per_key
from pawlytics.plans.marts import combine_totals
from pawlytics.sources.tables import union_sources


def parsed_sales(raw_a: DataFrame, raw_b: DataFrame) -> DataFrame:
    """Dated sales of both (streaming) sources with the staging parse rules applied."""
    raw = union_sources(raw_a, raw_b)
    parsed = raw.select(
        F.coalesce(parse_int("sale_customer_id"), F.lit(0)).alias("customer_id"),
        parse_date("sale_date").alias("sale_date"),
        parse_double("sale_total_price").alias("total_price"),
    )
    return parsed.where(F.col("sale_date").isNotNull())


def _start(df: DataFrame, mode: str, checkpoint_path: str, sink, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint_path).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_sales_by_time(
    raw_a: DataFrame, raw_b: DataFrame, result_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Keeps monthly order counts and exact revenue sums current at ``result_path``."""
    sales = parsed_sales(raw_a, raw_b)
    money = to_money("total_price")
    monthly = sales.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        total(money).alias("revenue"),
        F.count(money).alias("priced"),
    )

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    return _start(monthly, "complete", checkpoint_path, replace, available_now)


def sales_by_time_result(spark: SparkSession, result_path: str) -> DataFrame:
    """The current monthly and yearly totals, shaped like the time mart."""
    monthly = spark.read.parquet(result_path)
    yearly = combine_totals(monthly.withColumn("units", F.lit(None).cast("long")), ["year"]).withColumn(
        "month", F.lit(0)
    )

    def shape(df: DataFrame, period: str) -> DataFrame:
        return df.select(
            F.col("year").cast("int"),
            F.col("month").cast("int"),
            F.lit(period).alias("period_type"),
            F.col("orders").cast("long").alias("total_orders"),
            cents("revenue").alias("total_revenue"),
            cents(exact_mean("revenue", "priced")).alias("avg_order_value"),
        )

    return shape(monthly, "monthly").unionByName(shape(yearly, "yearly"))


def start_customer_revenue(
    raw_a: DataFrame, raw_b: DataFrame, changes_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Keeps per-customer orders, exact revenue and latest sale date current under ``changes_path``."""
    sales = parsed_sales(raw_a, raw_b).where(F.col("customer_id") != 0)
    per_customer = sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        total(to_money("total_price")).alias("revenue"),
        F.max("sale_date").alias("last_sale_date"),
    )

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes_path.rstrip('/')}/batch_id={batch_id}")

    return _start(per_customer, "update", checkpoint_path, write_changes, available_now)


def customer_revenue_result(spark: SparkSession, changes_path: str) -> DataFrame:
    """Every customer's latest totals: its row from the most recent batch that changed it."""
    changes = spark.read.parquet(changes_path)
    latest = first_row_per_key(changes, ["customer_id"], [F.col("batch_id").desc()])
    return latest.select(
        F.col("customer_id").cast("int"),
        F.col("total_orders").cast("long"),
        cents("revenue").alias("total_revenue"),
        F.col("last_sale_date"),
    )
