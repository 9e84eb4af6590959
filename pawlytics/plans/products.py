"""Product reports: what is bought together, what to offer next, product history, price drift, and sales far from the usual price."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawlytics.functions.money import cents, to_money, total
from pawlytics.operators.lineage import materialize
from pawlytics.operators.offers import best_offers
from pawlytics.plans.customers import GUEST
from pawlytics.plans.star import StarModel


def basket_pairs(baskets: DataFrame, block: int = 512) -> DataFrame:
    """How many ``baskets`` hold each pair of products: product_a < product_b and baskets_together.

    ``baskets`` has one array ``products`` of different ids per row. A basket of
    more than ``block`` products is cut into blocks, and each pair of blocks
    becomes a row of its own, so that many tasks share the pairs of a huge basket.
    """
    baskets = baskets.select(F.array_sort("products").alias("products"))
    size = F.size("products")
    small = baskets.where(size.between(2, block)).select(F.col("products").alias("left"), F.lit(None).cast("array<int>").alias("right"))
    last = F.floor((size - 1) / block).cast("int")
    pairs = F.flatten(F.transform(F.sequence(F.lit(0), last), lambda i: F.transform(F.sequence(i, last), lambda j: F.struct(i.alias("i"), j.alias("j")))))
    cut = lambda i: F.slice("products", i * block + 1, F.lit(block))
    large = baskets.where(size > block).select("products", F.explode(pairs).alias("at"))
    large = large.select(cut(F.col("at.i")).alias("left"), F.when(F.col("at.i") != F.col("at.j"), cut(F.col("at.j"))).alias("right"))
    blocks = small.unionByName(large.repartition(F.xxhash64("left", "right")))
    blocks = blocks.select(F.posexplode("left").alias("place", "product_a"), "left", "right")
    later = F.coalesce("right", F.slice("left", F.col("place") + 2, F.size("left")))
    return blocks.select("product_a", F.explode(later).alias("product_b")).groupBy("product_a", "product_b").agg(F.count("*").alias("baskets_together"))


def products_bought_together(model: StarModel, block: int = 512) -> DataFrame:
    """Pairs of products that a customer bought on the same day, and how much more often than by chance (lift).

    Unknown customers and guests form no baskets. A basket's different product
    ids are held in one row, at four bytes each.
    """
    sales = model.rows.where("sale_date is not null and product_id != 0").where(~F.col("customer_id").isin(0, GUEST))
    items = sales.select("customer_id", "sale_date", "product_id").distinct()
    baskets = materialize(items.groupBy("customer_id", "sale_date").agg(F.collect_list("product_id").alias("products")).select("products"))
    count = baskets.count()
    sold = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("baskets"))
    each = lambda side: sold.select(F.col("product").alias(f"product_{side}"), F.col("baskets").alias(f"baskets_{side}"))
    found = basket_pairs(baskets, block).join(each("a"), "product_a").join(each("b"), "product_b")
    lift = F.col("baskets_together") * F.lit(float(count)) / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return found.select("product_a", "product_b", "baskets_together", "baskets_a", "baskets_b", lift.alias("lift"))


def _finite(price: str) -> Column:
    return F.when(~F.isnan(price) & (F.abs(price) < float("inf")), F.col(price))


def product_price_drift(model: StarModel) -> DataFrame:
    """Per product sold: the list prices on its sales, and the share of sales away from the price in the product dimension.

    Sales are first counted per product and price, so a product with very many
    sales is reduced before the shuffle. NaN and infinite prices count as missing.
    """
    sales = model.rows.where("sale_date is not null and product_id != 0").select("product_id", _finite("product_price").alias("price"))
    counts = sales.groupBy("product_id", "price").agg(F.count("*").alias("n"))
    listed = F.array_sort(F.collect_list(F.when(F.col("price").isNotNull(), F.struct("price", "n"))))
    found = counts.groupBy("product_id").agg(listed.alias("listed"))
    kept = model.product_base.select("product_id", _finite("price").alias("kept_price"))
    add = lambda prices: F.aggregate(prices, F.lit(0).cast("long"), lambda s, p: s + p["n"])
    found = found.join(kept, "product_id").withColumn("priced_sales", add("listed"))
    drifted = add(F.filter("listed", lambda p: p["price"] != F.col("kept_price")))
    found = found.withColumn("drifted_sales", F.when(F.col("kept_price").isNotNull(), drifted))
    share = F.when(F.col("priced_sales") > 0, F.col("drifted_sales") / F.col("priced_sales"))
    return found.select(
        "product_id", "kept_price", F.transform("listed", lambda p: p["price"]).alias("list_prices"), "priced_sales", "drifted_sales",
        share.alias("drifted_share"),
    )


def suspicious_sales(model: StarModel, factor: int = 3) -> DataFrame:
    """Sales whose unit price is below the product's usual one divided by ``factor``, or above it times ``factor``.

    The usual price is the median over the product's sales, the lower one of two.
    Sales are counted per product and unit price before the median is looked
    up, so a product with very many sales brings one row per different price.
    Prices are compared as exact fractions of amount and quantity.
    """
    sales = model.fact_sales.where("product_id != 0 and quantity > 0").where(_finite("total_price").isNotNull())
    sales = materialize(sales.select("sale_id", "product_id", "quantity", "total_price"))
    counts = sales.withColumn("unit_price", F.col("total_price") / F.col("quantity"))
    counts = counts.groupBy("product_id", "unit_price").agg(F.count("*").alias("n"), F.min(F.struct("total_price", "quantity")).alias("sale"))
    product = Window.partitionBy("product_id")
    counts = counts.withColumn("all", F.sum("n").over(product)).withColumn("up_to", F.sum("n").over(product.orderBy("unit_price")))
    middle = counts.where("2 * up_to >= all and 2 * (up_to - n) < all")
    middle = middle.select("product_id", F.col("unit_price").alias("usual_price"), F.col("sale.total_price").alias("usual_total"), F.col("sale.quantity").alias("usual_quantity"))
    exact = lambda amount, quantity: F.col(amount).try_cast("decimal(25,10)") * F.col(quantity).cast("decimal(10,0)")
    plain = lambda amount, quantity: F.col(amount) * F.col(quantity)

    def judged(size: Callable[[str, str], Column]) -> Column:
        own, usual = size("total_price", "usual_quantity"), size("usual_total", "quantity")
        return (own * factor < usual) | (own > usual * factor)

    # Amounts too large for exact decimals are compared as doubles.
    found = sales.join(middle, "product_id").where(F.coalesce(judged(exact), judged(plain)))
    return found.select("sale_id", "product_id", "quantity", "total_price", (F.col("total_price") / F.col("quantity")).alias("unit_price"), "usual_price")


def recommend_products(model: StarModel, k: int = 10, block: int = 512) -> DataFrame:
    """For every customer, the ``k`` products most similar to one they have bought, without those they have.

    The similarity of two products is the share of their buyers who bought both.
    Unknown customers and guests neither count nor get offers. A task works on
    at least ``block`` products.
    """
    sales = model.rows.where("sale_date is not null and product_id != 0").where(~F.col("customer_id").isin(0, GUEST))
    bought = sales.select("customer_id", "product_id").distinct()
    baskets = materialize(bought.groupBy(F.col("customer_id").alias("owner")).agg(F.collect_list("product_id").alias("items")))
    return best_offers(baskets, k, block).select(
        F.col("owner").alias("customer_id"), "position", F.col("item").alias("product_id"), "score", F.col("because").alias("because_product_id")
    )


def product_history(model: StarModel) -> DataFrame:
    """Every version of a product's name, category and price, with its period and the sales made under it.

    Each day with sales takes the first value present in staging order; a value
    missing all day stays as it was. A version ends the day before the next one
    starts; the last is open. Sales are reduced to one row per product and day
    before versions are told apart.
    """
    given = {c: F.when(F.col(c) != "", F.col(c)) for c in ("product_name", "product_category")} | {"product_price": _finite("product_price")}
    sales = model.src.where("sale_date is not null and product_id != 0")
    first = [F.min_by(value, F.when(value.isNotNull(), F.col("row_id"))).alias(c) for c, value in given.items()]
    days = sales.groupBy("product_id", "sale_date").agg(*first, F.count("*").alias("orders"), total(to_money("sale_total_price")).alias("revenue"))
    product = Window.partitionBy("product_id")
    by_day = product.orderBy("sale_date")
    days = days.withColumns({c: F.last(c, ignorenulls=True).over(by_day) for c in given})
    starts = F.lag("sale_date").over(by_day).isNull()
    for c in given:
        starts = starts | ~F.col(c).eqNullSafe(F.lag(c).over(by_day))
    days = days.withColumn("starts", starts.cast("int")).withColumn("version", F.sum("starts").over(by_day).cast("int"))
    versions = days.groupBy("product_id", "version").agg(
        F.min("sale_date").alias("valid_from"), *[F.min_by(c, "sale_date").alias(c) for c in given],
        F.sum("orders").alias("total_orders"), cents(total("revenue")).alias("total_revenue"),
    )
    valid_to = F.date_sub(F.lead("valid_from").over(product.orderBy("version")), 1)
    return versions.select("product_id", "version", "valid_from", valid_to.alias("valid_to"), *given, "total_orders", "total_revenue")
