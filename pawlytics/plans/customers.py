"""Customer reports: best records, lost buyers, linked accounts, segments and activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawlytics.functions.money import cents, to_money, total
from pawlytics.functions.parsing import non_blank
from pawlytics.operators.components import components
from pawlytics.operators.lineage import materialize
from pawlytics.operators.shares import score_by_share
from pawlytics.plans.star import StarModel

GUEST = 1  # the customer id that all guest checkouts share

#: Attributes of a customer and the staging columns that hold them.
ATTRIBUTES = {name: f"customer_{name}" for name in ("first_name", "last_name", "age", "email", "country", "postal_code", "pet_type")} | {
    "pet_category": "pet_category",
    "pet_name": "customer_pet_name",
    "pet_breed": "customer_pet_breed",
}
#: Attributes that the customer dimension holds as well.
IN_DIMENSION = [a for a in ATTRIBUTES if a not in ("pet_type", "pet_category")]


def best_customer_records(model: StarModel) -> DataFrame:
    """Per customer, each attribute's most frequent value over all staged sales, where the dimension keeps the first sale's.

    NULL and ``''`` do not count; of equally frequent values the one seen first
    wins. Values are counted before they are shuffled by customer, so one with
    very many sales costs as many rows as it has different values.
    ``changed_attributes`` tells how many attributes differ from the dimension.
    """
    # The empty attribute stands for the sale itself.
    entries = {"": F.lit("")} | {name: F.col(column).cast("string") for name, column in ATTRIBUTES.items()}
    values = F.array(*[F.struct(F.lit(name).alias("attribute"), value.alias("value")) for name, value in entries.items()])
    seen = model.src.where("customer_id != 0").select("customer_id", "row_id", F.explode(values).alias("seen"))
    seen = seen.select("customer_id", "row_id", "seen.*").where((F.col("attribute") == "") | non_blank("value"))
    counts = seen.groupBy("customer_id", "attribute", "value").agg(F.count("*").alias("times"), F.min("row_id").alias("first"))
    order = F.struct("times", -F.col("first"))
    best = [F.max_by(F.when(F.col("attribute") == a, F.col("value")), F.when(F.col("attribute") == a, order)).alias(a) for a in ATTRIBUTES]
    found = counts.groupBy("customer_id").agg(*best, F.max(F.when(F.col("attribute") == "", F.col("times"))).alias("source_rows"))
    found = found.withColumn("age", F.col("age").cast("int"))
    kept = model.dim_customer.select("customer_id", *[F.coalesce(F.col(a).cast("string"), F.lit("")).alias(f"kept_{a}") for a in IN_DIMENSION])
    changed = [(F.coalesce(F.col(a).cast("string"), F.lit("")) != F.col(f"kept_{a}")).cast("int") for a in IN_DIMENSION]
    return found.join(kept, "customer_id").select("customer_id", *ATTRIBUTES, "source_rows", sum(changed, F.lit(0)).alias("changed_attributes"))


def _email_key(email: str) -> Column:
    key = F.lower(F.trim(email))
    return F.when(key != "", key)


def recover_unknown_buyers(model: StarModel) -> DataFrame:
    """Dated sales of unknown customers with the customers who use the same email address on other sales.

    An address leads to a buyer only if exactly one customer uses it. Addresses
    are reduced to one row each before the join, however many sales share them.
    """
    known = model.src.where("customer_id > 0").select(_email_key("customer_email").alias("key"), "customer_id").where("key is not null")
    users = known.distinct().groupBy("key").agg(F.count("*").alias("users"), F.min("customer_id").alias("customer_id"))
    lost = model.src.where("customer_id = 0 and sale_date is not null")
    lost = lost.select("row_id", "customer_email", "sale_total_price", _email_key("customer_email").alias("key"))
    return lost.join(users, "key", "left").select(
        "row_id", "customer_email", "sale_total_price", F.coalesce("users", F.lit(0)).alias("candidate_count"),
        F.when(F.col("users") == 1, F.col("customer_id")).alias("recovered_customer_id"),
    )


def link_customer_accounts(model: StarModel) -> DataFrame:
    """Customers with the person they belong to: accounts that share an email address, directly or through others.

    Unknown customers and guests link nothing. An address connects its users
    through the smallest of them, so one with very many users adds one link for
    each and no pairs. ``person_id`` is the person's smallest positive customer
    id, or the smallest one if none is positive.
    """
    sales = model.rows.where(~F.col("customer_id").isin(0, GUEST))
    uses = materialize(sales.select("customer_id", _email_key("customer_email").alias("key")).distinct())
    addresses = uses.where("key is not null").groupBy("key").agg(F.min("customer_id").alias("a"))
    links = uses.join(addresses, "key").where("customer_id != a").select("a", F.col("customer_id").alias("b"))
    roots = materialize(components(links))
    root = F.coalesce("root", "customer_id").alias("root")
    accounts = materialize(uses.select("customer_id").distinct().join(roots, F.col("customer_id") == F.col("node"), "left").select("customer_id", root))
    smallest = F.coalesce(F.min(F.when(F.col("customer_id") > 0, F.col("customer_id"))), F.min("customer_id"))
    people = accounts.groupBy("root").agg(smallest.alias("person_id"), F.count("*").alias("account_count"))
    emails = addresses.join(accounts, F.col("a") == F.col("customer_id")).groupBy("root").agg(F.count("*").alias("emails"))
    found = accounts.join(people.join(emails, "root", "left"), "root")
    return found.select("customer_id", "person_id", "account_count", F.coalesce("emails", F.lit(0)).alias("email_count"))


def _dated(model: StarModel) -> DataFrame:
    """Dated sales of known customers: customer_id, sale_date and the exact amount."""
    sales = model.rows.where("sale_date is not null and customer_id != 0")
    return sales.select("customer_id", "sale_date", to_money("sale_total_price").alias("amount"))


def customer_segments(model: StarModel) -> DataFrame:
    """Buying customers with scores from 1 to 5 for how recently, how often and for how much they bought."""
    last_day = model.rows.agg(F.max("sale_date")).first()[0]
    found = _dated(model).groupBy("customer_id").agg(
        F.max("sale_date").alias("last_sale"), F.count("*").alias("total_orders"), total("amount").alias("revenue")
    )
    found = found.select("*", F.date_diff(F.lit(last_day), "last_sale").alias("recency_days"))
    measures = {"recency_score": "last_sale", "frequency_score": "total_orders", "monetary_score": "revenue"}
    scored = found.select("*", *[score_by_share(found, column).alias(name) for name, column in measures.items()])
    return scored.select(
        "customer_id", "recency_days", "total_orders", cents("revenue").alias("total_revenue"), *measures,
        F.concat(*[F.col(m).cast("string") for m in measures]).alias("segment"),
    )


def customer_activity_span(model: StarModel) -> DataFrame:
    """Per buying customer: first and last month with a sale, number of such months, and revenue."""
    month = F.trunc("sale_date", "month").alias("month")
    months = _dated(model).groupBy("customer_id", month).agg(total("amount").alias("revenue"))
    return months.groupBy("customer_id").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count("*").alias("active_months"),
        cents(total("revenue")).alias("total_revenue"),
    )
