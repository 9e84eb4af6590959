"""Reports read from the marts and the model: top-k lists, rankings and extra views.

Top-k lists order by rank and then by entity key, so ties at the cut go to the
smaller key; ``orderBy(...).limit(k)`` plans as a distributed top-k
(``TakeOrderedAndProject``), never a full sort on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawlytics.functions.money import cents, exact_mean, total
from pawlytics.functions.parsing import full_name, unknown_if_null
from pawlytics.operators.numbering import rank_desc
from pawlytics.plans.marts import (
    combine_totals,
    mart_product_quality,
    mart_sales_by_customer,
    mart_sales_by_product,
    mart_sales_by_store,
    mart_sales_by_supplier,
    product_sales,
    sales_totals,
)
from pawlytics.plans.star import StarModel


def top_k(df: DataFrame, order: list, k: int) -> DataFrame:
    """First ``k`` rows of ``df`` in ``order`` (a top-k report, so the limit is the feature)."""
    return df.orderBy(*order).limit(k)


def top_products(model: StarModel, k: int = 10) -> DataFrame:
    return top_k(mart_sales_by_product(model, k), [F.col("revenue_rank").asc(), F.col("product_id").asc()], k)


def top_customers(model: StarModel, k: int = 10) -> DataFrame:
    return top_k(mart_sales_by_customer(model, k), [F.col("revenue_rank").asc(), F.col("customer_id").asc()], k)


def top_stores(model: StarModel, k: int = 5) -> DataFrame:
    return top_k(mart_sales_by_store(model, k), [F.col("revenue_rank").asc(), F.col("store_id").asc()], k)


def top_suppliers(model: StarModel, k: int = 5) -> DataFrame:
    return top_k(mart_sales_by_supplier(model, k), [F.col("revenue_rank").asc(), F.col("supplier_id").asc()], k)


def top_rated_products(model: StarModel, k: int = 10) -> DataFrame:
    return top_k(mart_product_quality(model, k), [F.col("rating_rank").asc(), F.col("product_id").asc()], k)


def most_reviewed_products(mart_product_quality: DataFrame, k: int = 10) -> DataFrame:
    return top_k(mart_product_quality, [F.col("reviews").desc(), F.col("product_id").asc()], k)


def top_products_by_quantity(model: StarModel, k: int = 10) -> DataFrame:
    """Best sellers by units: the k products with the largest total quantity."""
    ranked = rank_desc(product_sales(model), "total_quantity", "quantity_rank", ["product_id"], k)
    shaped = ranked.select(
        "product_id", "product_name", "category_name",
        F.col("total_quantity").cast("long"), cents("_measure").alias("total_revenue"),
        F.col("quantity_rank").cast("long"),
    )
    return top_k(shaped, [F.col("quantity_rank").asc(), F.col("product_id").asc()], k)


def lowest_rated_products(model: StarModel, k: int = 10) -> DataFrame:
    """The k lowest-rated products, sold or not, leaving out unrated (NULL or non-finite) ones."""
    p = model.product_base.where(
        F.col("rating").isNotNull() & ~F.isnan("rating") & (F.abs("rating") != F.lit(float("inf")))
    )
    joined = p.join(F.broadcast(model.dim_product_category), "category_id", "left")
    shaped = joined.select(
        "product_id",
        F.col("name").alias("product_name"),
        F.coalesce(F.col("category_name"), F.lit("N/A")).alias("category_name"),
        "rating",
        "reviews",
    )
    return top_k(shaped, [F.col("rating").asc(), F.col("product_id").asc()], k)


def sales_trend(mart_sales_by_time: DataFrame) -> DataFrame:
    """The time mart in calendar order, each year's total (month 0) before its months."""
    return mart_sales_by_time.orderBy("year", "month")


def customer_country_ranking(mart_customers_by_country: DataFrame) -> DataFrame:
    return mart_customers_by_country.orderBy(F.col("country_rank").asc(), F.col("country").asc_nulls_last())


def supplier_country_ranking(mart_suppliers_by_country: DataFrame) -> DataFrame:
    return mart_suppliers_by_country.orderBy(
        F.col("country_rank").asc(), F.col("supplier_country").asc_nulls_last()
    )


def period_comparison(mart_sales_by_time: DataFrame) -> DataFrame:
    """Each period against the previous observed period of the same type.

    The window is partitioned by period type (two groups) and holds only the
    periods of a bounded calendar span. The change is taken on the rounded
    revenues as exact decimals, so it is exact to the cent.
    """
    w = Window.partitionBy("period_type").orderBy("year", "month")
    prev = mart_sales_by_time.select(
        "year", "month", "period_type", "total_revenue",
        F.lag("year").over(w).alias("prev_year"),
        F.lag("month").over(w).alias("prev_month"),
        F.lag("total_revenue").over(w).alias("prev_revenue"),
    )
    cur = F.col("total_revenue").cast("decimal(38,2)")
    before = F.col("prev_revenue").cast("decimal(38,2)")
    change = cur - before
    return prev.select(
        "year", "month", "period_type", "total_revenue",
        F.col("prev_year").cast("int"), F.col("prev_month").cast("int"), "prev_revenue",
        change.cast("double").alias("revenue_change"),
        F.when(before != 0, change.cast("double") / before.cast("double")).alias("change_ratio"),
    )


def sales_by_quarter(model: StarModel) -> DataFrame:
    """Orders, revenue and mean order value per (year, quarter)."""
    per_date = sales_totals(model.fact_base, ["date_id"])
    dates = model.dim_date.select("date_id", "year", "quarter")
    q = combine_totals(per_date.join(dates, "date_id"), ["year", "quarter"])
    return q.select(
        F.col("year").cast("int"), F.col("quarter").cast("int"),
        F.col("orders").cast("long").alias("total_orders"),
        cents("revenue").alias("total_revenue"),
        cents(exact_mean("revenue", "priced")).alias("avg_order_value"),
    )


def _product_categories(model: StarModel) -> DataFrame:
    return model.product_base.select("product_id", "category_id").join(
        F.broadcast(model.dim_product_category), "category_id", "left"
    )


def category_revenue(model: StarModel) -> DataFrame:
    """Revenue, units, products sold and orders per product category, ranked by revenue."""
    per_product = sales_totals(model.fact_base.where(F.col("product_id") != 0), ["product_id"])
    joined = per_product.join(_product_categories(model), "product_id")
    grouped = joined.groupBy("category_id", "category_name").agg(
        F.sum("orders").alias("total_orders"),
        F.sum("units").alias("total_quantity"),
        F.count(F.lit(1)).alias("product_count"),
        total("revenue").alias("_measure"),
    )
    ranked = rank_desc(grouped, "_measure", "revenue_rank", ["category_id"])
    return ranked.select(
        F.col("category_id").cast("int"),
        F.coalesce(F.col("category_name"), F.lit("N/A")).alias("category_name"),
        F.col("total_orders").cast("long"),
        F.col("total_quantity").cast("long"),
        F.col("product_count").cast("long"),
        cents("_measure").alias("total_revenue"),
        F.col("revenue_rank").cast("long"),
    )


def category_revenue_by_month(model: StarModel) -> DataFrame:
    """Orders, units and revenue per (year, month, category) for seasonality by category."""
    per_key = sales_totals(model.fact_base.where(F.col("product_id") != 0), ["date_id", "product_id"])
    dates = model.dim_date.select("date_id", "year", "month")
    joined = per_key.join(_product_categories(model), "product_id").join(dates, "date_id")
    grouped = combine_totals(joined, ["year", "month", "category_id", "category_name"])
    return grouped.select(
        F.col("year").cast("int"), F.col("month").cast("int"), F.col("category_id").cast("int"),
        F.coalesce(F.col("category_name"), F.lit("N/A")).alias("category_name"),
        F.col("orders").cast("long").alias("total_orders"),
        F.col("units").cast("long").alias("total_quantity"),
        cents("revenue").alias("total_revenue"),
    )


def revenue_by_pet_type(model: StarModel) -> DataFrame:
    """Revenue and buyers per customer pet type, ranked by revenue."""
    per_customer = sales_totals(model.fact_base.where(F.col("customer_id") != 0), ["customer_id"])
    joined = per_customer.join(model.dim_customer.select("customer_id", "pet_type_id"), "customer_id").join(
        F.broadcast(model.dim_pet_type), "pet_type_id", "left"
    )
    grouped = joined.groupBy("pet_type_id", "pet_type", "pet_category").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("orders").alias("total_orders"),
        total("revenue").alias("_measure"),
        F.sum("priced").alias("priced"),
    )
    ranked = rank_desc(grouped, "_measure", "revenue_rank", ["pet_type_id"])
    return ranked.select(
        F.col("pet_type_id").cast("int"), "pet_type", "pet_category",
        F.col("customer_count").cast("long"), F.col("total_orders").cast("long"),
        cents("_measure").alias("total_revenue"),
        cents(exact_mean("_measure", "priced")).alias("avg_basket"),
        F.col("revenue_rank").cast("long"),
    )


def revenue_by_seller(model: StarModel) -> DataFrame:
    """Per sales clerk with sales: name, country, orders, revenue and basket, ranked by revenue."""
    totals = sales_totals(model.fact_base.where(F.col("seller_id") != 0), ["seller_id"])
    joined = totals.join(model.dim_seller, "seller_id")
    shaped = joined.select(
        "seller_id",
        full_name("first_name", "last_name").alias("seller_name"),
        unknown_if_null("country").alias("country"),
        F.col("orders").alias("total_orders"),
        F.col("revenue").alias("_measure"),
        exact_mean("revenue", "priced").alias("_mean"),
    )
    ranked = rank_desc(shaped, "_measure", "revenue_rank", ["seller_id"])
    return ranked.select(
        "seller_id", "seller_name", "country",
        F.col("total_orders").cast("long"),
        cents("_measure").alias("total_revenue"),
        cents("_mean").alias("avg_basket"),
        F.col("revenue_rank").cast("long"),
    )


def store_sales_by_location(model: StarModel) -> DataFrame:
    """Store sales per (country, city) and per country in one result.

    Per-store totals are computed once; the city and country levels are rolled
    up from them, which avoids expanding every sale into two grouping rows.
    """
    per_store = model.by_store(sales_totals)
    located = per_store.join(model.dim_store.select("store_id", "country", "city"), "store_id")

    def level(keys: list[str], name: str) -> DataFrame:
        g = located.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("store_count"),
            F.sum("orders").alias("orders"),
            total("revenue").alias("revenue"),
            F.sum("priced").alias("priced"),
        )
        city = F.col("city") if "city" in keys else F.lit(None).cast("string")
        return g.select(
            F.lit(name).alias("level"), "country", city.alias("city"),
            F.col("store_count").cast("long"), F.col("orders").cast("long").alias("total_orders"),
            cents("revenue").alias("total_revenue"), cents(exact_mean("revenue", "priced")).alias("avg_basket"),
        )

    return level(["country", "city"], "city").unionByName(level(["country"], "country"))


def rating_sales_correlation(model: StarModel) -> DataFrame:
    """Pearson correlation of product rating and number of sales over rated products that sold.

    NULL when fewer than two products qualify or either variable is constant
    (a plain ``corr`` would divide by zero).
    """
    counts = model.fact_base.where(F.col("product_id") != 0).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("y")
    )
    rated = model.product_base.where(
        F.col("rating").isNotNull() & ~F.isnan("rating") & (F.abs("rating") != F.lit(float("inf")))
    ).select("product_id", F.col("rating").alias("x"))
    sample = rated.join(counts, "product_id").select("x", F.col("y").cast("double").alias("y"))
    stats = sample.agg(
        F.count(F.lit(1)).alias("product_count"),
        F.covar_samp("x", "y").alias("cov"),
        F.stddev_samp("x").alias("sx"),
        F.stddev_samp("y").alias("sy"),
    )
    ok = (F.col("product_count") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0)
    return stats.select(
        F.col("product_count").cast("long"),
        F.when(ok, F.col("cov") / (F.col("sx") * F.col("sy"))).alias("correlation"),
    )


def repeat_customer_rate(model: StarModel) -> DataFrame:
    """Per month: known buyers, first-time buyers, returning buyers and the returning share.

    A buyer returns in a month when they bought in an earlier month. Sales are
    reduced to distinct (customer, month) pairs first, so a customer with many
    sales (such as guest checkout) adds at most one row per month.
    """
    dates = model.dim_date.select("date_id", "year", "month")
    pairs = (
        model.fact_base.where(F.col("customer_id") != 0)
        .select("customer_id", "date_id")
        .join(dates, "date_id")
        .select("customer_id", "year", "month", (F.col("year") * 12 + F.col("month") - 1).alias("_m"))
        .distinct()
    )
    first = pairs.groupBy("customer_id").agg(F.min("_m").alias("_first"))
    flagged = pairs.join(first, "customer_id")
    monthly = flagged.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("_m") == F.col("_first"), 1)).alias("new_buyers"),
        F.count(F.when(F.col("_m") > F.col("_first"), 1)).alias("returning_buyers"),
    )
    return monthly.select(
        F.col("year").cast("int"), F.col("month").cast("int"),
        F.col("buyers").cast("long"), F.col("new_buyers").cast("long"), F.col("returning_buyers").cast("long"),
        (F.col("returning_buyers") / F.col("buyers")).alias("returning_share"),
    )


def store_monthly_trend(model: StarModel) -> DataFrame:
    """Orders, revenue and mean basket per store and calendar month, for seasonality by store."""
    per_key = model.by_store(lambda sales, store: sales_totals(sales, [*store, "date_id"]))
    dates = model.dim_date.select("date_id", "year", "month")
    monthly = combine_totals(per_key.join(dates, "date_id"), ["store_id", "year", "month"])
    named = monthly.join(model.dim_store.select("store_id", F.col("name").alias("store_name")), "store_id")
    return named.select(
        F.col("store_id").cast("int"), "store_name", F.col("year").cast("int"), F.col("month").cast("int"),
        F.col("orders").cast("long").alias("total_orders"),
        cents("revenue").alias("total_revenue"),
        cents(exact_mean("revenue", "priced")).alias("avg_basket"),
    )


def seller_country_ranking(model: StarModel) -> DataFrame:
    """Sales clerks' countries ranked by revenue, in rank order.

    Groups are the sellers' exact country values; NULL is its own group and is
    shown as 'Unknown' afterwards. Sales are aggregated per seller first.
    """
    totals = sales_totals(model.fact_base.where(F.col("seller_id") != 0), ["seller_id"])
    per_seller = totals.join(model.dim_seller.select("seller_id", "country"), "seller_id")
    grouped = per_seller.groupBy("country").agg(
        F.count(F.lit(1)).alias("seller_count"),
        F.sum("orders").alias("total_orders"),
        total("revenue").alias("_measure"),
    )
    ranked = rank_desc(grouped, "_measure", "country_rank", ["country"])
    shaped = ranked.select(
        unknown_if_null("country").alias("seller_country"),
        F.col("seller_count").cast("long"),
        F.col("total_orders").cast("long"),
        cents("_measure").alias("total_revenue"),
        F.col("country_rank").cast("long"),
    )
    return shaped.orderBy(F.col("country_rank").asc(), F.col("seller_country").asc())
