"""Report marts over the dimensional model.

Revenue is the sum of ``total_price`` (NULLs skipped, NULL when none is
known); orders are fact rows; a basket is the mean of the known totals. Money
is summed and averaged exactly (see ``pawlytics.functions.money``) and rounded
half up to cents at the end; ranks use the unrounded value, highest first,
NULL last, ties sharing a rank.

Every mart aggregates the fact on its entity key *before* joining the
dimension: a key that holds a large share of the sales is then combined on the
map side, and the join sees one row per entity instead of one per sale.
Country-level marts group on the raw country value and only afterwards show
NULL as ``'Unknown'``, so NULL, ``''`` and a literal ``'Unknown'`` stay three
groups.

Where a mart takes ``top``, it returns only that many rows from the top of its
ranking, and does not order the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawlytics.functions.money import cents, exact_mean, to_money, total
from pawlytics.functions.parsing import full_name, unknown_if_null
from pawlytics.operators.numbering import rank_desc
from pawlytics.plans.star import StarModel


def sales_totals(fact: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: fact rows, quantity sum, exact revenue and number of known totals."""
    money = to_money("total_price")
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").alias("units"),
        total(money).alias("revenue"),
        F.count(money).alias("priced"),
    )


def combine_totals(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rolls per-entity totals up to coarser keys (sums of the partial totals)."""
    return df.groupBy(*keys).agg(
        F.sum("orders").alias("orders"),
        F.sum("units").alias("units"),
        total("revenue").alias("revenue"),
        F.sum("priced").alias("priced"),
    )


def _category_lookup(model: StarModel) -> DataFrame:
    return F.broadcast(model.dim_product_category)


def product_sales(model: StarModel) -> DataFrame:
    """Per sold product: name, category, exact revenue (``_measure``), units, rating and reviews."""
    totals = sales_totals(model.fact_base, ["product_id"])
    p = model.product_base
    cat = _category_lookup(model)
    joined = totals.join(p, "product_id").join(cat, "category_id", "left")
    return joined.select(
        "product_id",
        F.col("name").alias("product_name"),
        F.coalesce(F.col("category_name"), F.lit("N/A")).alias("category_name"),
        F.col("revenue").alias("_measure"),
        F.col("units").alias("total_quantity"),
        F.round(F.coalesce(F.col("rating"), F.lit(0.0)), 2).alias("avg_rating"),
        F.coalesce(F.col("reviews"), F.lit(0)).alias("total_reviews"),
    )


def mart_sales_by_product(model: StarModel, top: int | None = None) -> DataFrame:
    """Per sold product: revenue, units, rating, reviews and category, ranked by revenue."""
    ranked = rank_desc(product_sales(model), "_measure", "revenue_rank", ["product_id"], top)
    return ranked.select(
        "product_id", "product_name", "category_name",
        cents("_measure").alias("total_revenue"),
        F.col("total_quantity").cast("long"), "avg_rating",
        F.col("total_reviews").cast("int"), F.col("revenue_rank").cast("long"),
    )


def mart_sales_by_customer(model: StarModel, top: int | None = None) -> DataFrame:
    """Per buying customer: name, country, orders, revenue and basket, ranked by revenue."""
    totals = sales_totals(model.fact_base.where(F.col("customer_id") != 0), ["customer_id"])
    c = model.dim_customer
    joined = totals.join(c, "customer_id")
    shaped = joined.select(
        "customer_id",
        full_name("first_name", "last_name").alias("customer_name"),
        unknown_if_null("country").alias("country"),
        F.col("orders").alias("total_orders"),
        F.col("revenue").alias("_measure"),
        exact_mean("revenue", "priced").alias("_mean"),
    )
    ranked = rank_desc(shaped, "_measure", "revenue_rank", ["customer_id"], top)
    return ranked.select(
        "customer_id", "customer_name", "country",
        F.col("total_orders").cast("long"),
        cents("_measure").alias("total_revenue"),
        cents("_mean").alias("avg_basket"),
        F.col("revenue_rank").cast("long"),
    )


def mart_customers_by_country(model: StarModel) -> DataFrame:
    """Per customer country: buyers, orders, revenue and basket, ranked by buyers."""
    totals = sales_totals(model.fact_base.where(F.col("customer_id") != 0), ["customer_id"])
    per_customer = totals.join(model.dim_customer.select("customer_id", "country"), "customer_id")
    grouped = per_customer.groupBy("country").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("orders").alias("total_orders"),
        total("revenue").alias("revenue"),
        F.sum("priced").alias("priced"),
    )
    ranked = rank_desc(grouped, "customer_count", "country_rank", ["country"])
    return ranked.select(
        unknown_if_null("country").alias("country"),
        F.col("customer_count").cast("long"),
        F.col("total_orders").cast("long"),
        cents("revenue").alias("total_revenue"),
        cents(exact_mean("revenue", "priced")).alias("avg_basket"),
        F.col("country_rank").cast("long"),
    )


def mart_sales_by_time(model: StarModel) -> DataFrame:
    """Orders, revenue and mean order value per (year, month) and per year (month 0).

    The sales are read and aggregated once, per month. Each month's totals then
    count for the month and for month 0, so the yearly rows come from them too.
    """
    monthly = sales_totals(model.dated_sales, ["year", "month"])
    periods = monthly.withColumn("month", F.explode(F.array(F.col("month"), F.lit(0))))
    return combine_totals(periods, ["year", "month"]).select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        F.when(F.col("month") == 0, "yearly").otherwise("monthly").alias("period_type"),
        F.col("orders").cast("long").alias("total_orders"),
        cents("revenue").alias("total_revenue"),
        cents(exact_mean("revenue", "priced")).alias("avg_order_value"),
    )


def mart_sales_by_store(model: StarModel, top: int | None = None) -> DataFrame:
    """Per store with sales: name, city, country, orders, revenue and basket, ranked by revenue."""
    totals = model.by_store(sales_totals)
    joined = totals.join(model.dim_store, "store_id")
    shaped = joined.select(
        "store_id",
        F.col("name").alias("store_name"),
        unknown_if_null("city").alias("city"),
        unknown_if_null("country").alias("country"),
        F.col("orders").alias("total_orders"),
        F.col("revenue").alias("_measure"),
        exact_mean("revenue", "priced").alias("_mean"),
    )
    ranked = rank_desc(shaped, "_measure", "revenue_rank", ["store_id"], top)
    return ranked.select(
        "store_id", "store_name", "city", "country",
        F.col("total_orders").cast("long"),
        cents("_measure").alias("total_revenue"),
        cents("_mean").alias("avg_basket"),
        F.col("revenue_rank").cast("long"),
    )


def product_supplier_totals(model: StarModel) -> DataFrame:
    """Per sold product with a supplier: its supplier, sales totals and list price.

    Sales are credited to the supplier on the product's dimension row, not the
    supplier written on the sale.
    """
    totals = sales_totals(model.fact_base.where(F.col("product_id") != 0), ["product_id"])
    products = model.dim_product.where(F.col("supplier_id").isNotNull()).select(
        "product_id", "supplier_id", "price"
    )
    suppliers = model.dim_supplier.select(
        "supplier_id", F.col("name").alias("supplier_name"), F.col("country").alias("supplier_country")
    )
    return totals.join(products, "product_id").join(suppliers, "supplier_id")


def mart_sales_by_supplier(model: StarModel, top: int | None = None) -> DataFrame:
    """Per supplier: revenue, mean list price over its sales, products sold; ranked by revenue."""
    per_product = product_supplier_totals(model)
    price = to_money("price")
    grouped = per_product.groupBy("supplier_id", "supplier_name", "supplier_country").agg(
        total("revenue").alias("_measure"),
        F.sum(price * F.col("orders")).alias("_price_sum"),
        F.sum(F.when(price.isNotNull(), F.col("orders"))).alias("_price_n"),
        F.count(F.lit(1)).alias("product_count"),
    )
    ranked = rank_desc(grouped, "_measure", "revenue_rank", ["supplier_id"], top)
    return ranked.select(
        "supplier_id", "supplier_name",
        unknown_if_null("supplier_country").alias("country"),
        cents("_measure").alias("total_revenue"),
        cents(exact_mean("_price_sum", "_price_n")).alias("avg_item_price"),
        F.col("product_count").cast("long"),
        F.col("revenue_rank").cast("long"),
    )


def mart_suppliers_by_country(model: StarModel) -> DataFrame:
    """Per supplier country: distinct suppliers and products sold, revenue; ranked by revenue."""
    per_product = product_supplier_totals(model)
    grouped = per_product.groupBy("supplier_country").agg(
        F.count_distinct("supplier_id").alias("supplier_count"),
        F.count(F.lit(1)).alias("product_count"),
        total("revenue").alias("_measure"),
    )
    ranked = rank_desc(grouped, "_measure", "country_rank", ["supplier_country"])
    return ranked.select(
        unknown_if_null("supplier_country").alias("supplier_country"),
        F.col("supplier_count").cast("long"),
        F.col("product_count").cast("long"),
        cents("_measure").alias("total_revenue"),
        F.col("country_rank").cast("long"),
    )


def mart_product_quality(model: StarModel, top: int | None = None) -> DataFrame:
    """Per sold product: rating, reviews, sale count and revenue, ranked by rating."""
    totals = sales_totals(model.fact_base.where(F.col("product_id") != 0), ["product_id"])
    joined = totals.join(model.product_base, "product_id").join(_category_lookup(model), "category_id", "left")
    shaped = joined.select(
        "product_id",
        F.col("name").alias("product_name"),
        F.coalesce(F.col("category_name"), F.lit("N/A")).alias("category_name"),
        F.coalesce(F.col("rating"), F.lit(0.0)).alias("rating"),
        F.coalesce(F.col("reviews"), F.lit(0)).alias("reviews"),
        F.col("orders").alias("sales_count"),
        F.col("revenue").alias("_revenue"),
    )
    ranked = rank_desc(shaped, "rating", "rating_rank", ["product_id"], top)
    return ranked.select(
        "product_id", "product_name", "category_name", "rating",
        F.col("reviews").cast("int"),
        F.col("sales_count").cast("long"),
        cents("_revenue").alias("total_revenue"),
        F.col("rating_rank").cast("long"),
    )


MART_BUILDERS = {
    "mart_sales_by_product": mart_sales_by_product,
    "mart_sales_by_customer": mart_sales_by_customer,
    "mart_customers_by_country": mart_customers_by_country,
    "mart_sales_by_time": mart_sales_by_time,
    "mart_sales_by_store": mart_sales_by_store,
    "mart_sales_by_supplier": mart_sales_by_supplier,
    "mart_suppliers_by_country": mart_suppliers_by_country,
    "mart_product_quality": mart_product_quality,
}
