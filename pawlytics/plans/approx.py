"""Approximate distinct counts and medians with bounded error.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``, lgK=14): each
task builds a small sketch per group on the map side and only sketches are
shuffled and merged, instead of every distinct (group, value) pair. At lgK=14
the relative standard error is about 0.8%, so a 5% bound is over six standard
errors; small sets stay in the sketch's exact list mode, so counts below a few
hundred are exact.

Medians use ``percentile_approx`` (a mergeable quantile summary) whose rank
error is at most n / accuracy; accuracy 1000 keeps it within 0.1% of n, and it
always returns one of the input values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawlytics.plans.star import StarModel

HLL_LG_K = 14
MEDIAN_ACCURACY = 1000


def approx_distinct(c: str) -> F.Column:
    """Estimated number of distinct non-NULL values of ``c`` in the group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), HLL_LG_K))


def approx_customers_by_country(model: StarModel) -> DataFrame:
    """Per exact customer country (NULL kept): exact sale rows and estimated distinct buyers."""
    per_customer = model.fact_base.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    joined = per_customer.join(model.dim_customer.select("customer_id", "country"), "customer_id")
    return joined.groupBy("country").agg(
        F.sum("orders").cast("long").alias("total_orders"),
        approx_distinct("customer_id").cast("long").alias("approx_customer_count"),
    )


def approx_products_by_supplier_country(model: StarModel) -> DataFrame:
    """Per exact supplier country (NULL kept): exact suppliers and estimated distinct products sold."""
    products = model.dim_product.where(F.col("supplier_id").isNotNull()).select("product_id", "supplier_id")
    suppliers = model.dim_supplier.select("supplier_id", F.col("country").alias("supplier_country"))
    sold = model.fact_base.select("product_id").distinct()
    joined = sold.join(products, "product_id").join(suppliers, "supplier_id")
    return joined.groupBy("supplier_country").agg(
        F.count_distinct("supplier_id").cast("long").alias("supplier_count"),
        approx_distinct("product_id").cast("long").alias("approx_product_count"),
    )


def approx_median_basket_by_store(model: StarModel) -> DataFrame:
    """Per store with a known total: number of known totals and an approximate median of them."""

    def median(sales: DataFrame, store: list[str]) -> DataFrame:
        return sales.where(F.col("total_price").isNotNull()).groupBy(*store).agg(
            F.count(F.lit(1)).cast("long").alias("n_sales"),
            F.percentile_approx("total_price", 0.5, MEDIAN_ACCURACY).alias("approx_median_basket"),
        )

    return model.by_store(median).select("store_id", "n_sales", "approx_median_basket")


def approx_buyers_by_month(model: StarModel) -> DataFrame:
    """Per (year, month) with sales: exact sale rows and estimated distinct known buyers."""
    buyer = F.when(F.col("customer_id") != 0, F.col("customer_id")).alias("buyer")
    return model.dated_sales.select("year", "month", buyer).groupBy("year", "month").agg(
        F.count(F.lit(1)).cast("long").alias("total_orders"),
        approx_distinct("buyer").cast("long").alias("approx_buyers"),
    )
