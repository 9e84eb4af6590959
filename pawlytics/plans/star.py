"""Dimensional model over ``src``: eight dimensions and the sales fact.

Two kinds of dimension exist:

* natural-key dimensions (seller, customer, product) keep the whole first row
  (smallest ``row_id``) of every key other than 0; NULLs of that row are kept
  and never filled from later rows;
* surrogate-key dimensions (pet type, category, supplier, store, date) number
  their members 1..n in sort order, so keys shift when a new member sorts
  earlier, and the model is always rebuilt as a whole.

Rows without a sale date still feed the dimensions; only ``dim_date`` and the
fact skip them. Text is compared exactly: no trimming, case folding or Unicode
normalisation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawlytics.functions.parsing import non_blank
from pawlytics.operators.lineage import materialize
from pawlytics.operators.numbering import first_row_per_key, number_rows, number_small
from pawlytics.plans.staging import STAGED_ORDER_COLUMNS, staged_order, typed_rows
from pawlytics.schema import SRC_COLUMNS

Order = Sequence[Column | str]
# Order of numbered staging rows.
ROW_ID: tuple[str, ...] = ("row_id",)


def _first_rows(src: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """The whole first row of every key.

    Unnumbered staged rows hold each text twice: in its column and in the packed
    texts that order them. Only the key and the order are sorted; the columns
    of the rows found are read from their packed texts.
    """
    if "_o_texts" not in src.columns:
        return first_row_per_key(src, keys, order)
    found = first_row_per_key(src.select(*keys, *STAGED_ORDER_COLUMNS), keys, order)
    return typed_rows(found.withColumn("row_id", F.lit(None))).drop("row_id")


def dim_pet_type(src: DataFrame) -> DataFrame:
    """Distinct (pet type, pet category) pairs with a non-blank type, numbered in that order.

    The set of pet types and categories does not grow with the sales, so a
    single ordered window numbers them.
    """
    pairs = (
        src.where(non_blank("customer_pet_type"))
        .select(F.col("customer_pet_type").alias("pet_type"), "pet_category")
        .distinct()
    )
    return number_small(pairs, ["pet_type", "pet_category"], "pet_type_id").select(
        "pet_type_id", "pet_type", "pet_category"
    )


def dim_seller(src: DataFrame, order: Order = ROW_ID) -> DataFrame:
    """First row of every seller id other than 0."""
    first = _first_rows(src.where(F.col("seller_id") != 0), ["seller_id"], order)
    return first.select(
        "seller_id",
        F.col("seller_first_name").alias("first_name"),
        F.col("seller_last_name").alias("last_name"),
        F.col("seller_email").alias("email"),
        F.col("seller_country").alias("country"),
        F.col("seller_postal_code").alias("postal_code"),
    )


def dim_customer(src: DataFrame, pet_types: DataFrame, order: Order = ROW_ID) -> DataFrame:
    """First row of every customer id other than 0, linked to its pet type pair."""
    first = _first_rows(src.where(F.col("customer_id") != 0), ["customer_id"], order)
    pt = F.broadcast(pet_types)
    joined = first.join(
        pt,
        (first["customer_pet_type"] == pt["pet_type"]) & (first["pet_category"] == pt["pet_category"]),
        "left",
    )
    return joined.select(
        first["customer_id"],
        first["customer_first_name"].alias("first_name"),
        first["customer_last_name"].alias("last_name"),
        first["customer_age"].alias("age"),
        first["customer_email"].alias("email"),
        first["customer_country"].alias("country"),
        first["customer_postal_code"].alias("postal_code"),
        pt["pet_type_id"],
        first["customer_pet_name"].alias("pet_name"),
        first["customer_pet_breed"].alias("pet_breed"),
    )


def dim_product_category(src: DataFrame) -> DataFrame:
    """Distinct non-blank category names numbered in code-point order (a fixed, small set)."""
    names = src.where(non_blank("product_category")).select(
        F.col("product_category").alias("category_name")
    ).distinct()
    return number_small(names, ["category_name"], "category_id").select("category_id", "category_name")


def _first_row_member_dimension(
    src: DataFrame, name: str, city: str, out_id: str, attrs: dict[str, str], order: Order
) -> DataFrame:
    first = _first_rows(src.where(non_blank(name)), [name, city], order)
    first = first.select(F.col(name).alias("name"), F.col(city).alias("city"), *[F.col(v).alias(k) for k, v in attrs.items()])
    numbered = number_rows(first, [F.col("name").asc(), F.col("city").asc()], out_id)
    return numbered.withColumn(out_id, F.col(out_id).cast("int"))


def dim_supplier(src: DataFrame, order: Order = ROW_ID) -> DataFrame:
    """One row per (name, city) supplier with a non-blank name, numbered in that order."""
    d = _first_row_member_dimension(
        src,
        "supplier_name",
        "supplier_city",
        "supplier_id",
        {
            "contact": "supplier_contact",
            "email": "supplier_email",
            "phone": "supplier_phone",
            "address": "supplier_address",
            "country": "supplier_country",
        },
        order,
    )
    return d.select("supplier_id", "name", "contact", "email", "phone", "address", "city", "country")


def dim_store(src: DataFrame, order: Order = ROW_ID) -> DataFrame:
    """One row per (name, city) store with a non-blank name, numbered in that order."""
    d = _first_row_member_dimension(
        src,
        "store_name",
        "store_city",
        "store_id",
        {
            "location": "store_location",
            "state": "store_state",
            "country": "store_country",
            "phone": "store_phone",
            "email": "store_email",
        },
        order,
    )
    return d.select("store_id", "name", "location", "city", "state", "country", "phone", "email")


def dim_date(src: DataFrame) -> DataFrame:
    """Distinct observed sale dates numbered chronologically, with their calendar parts.

    Valid dates are bounded by the calendar, so one ordered window numbers them.
    """
    dates = src.where(F.col("sale_date").isNotNull()).select(F.col("sale_date").alias("full_date")).distinct()
    numbered = number_small(dates, ["full_date"], "date_id")
    return numbered.select(
        "date_id",
        "full_date",
        F.dayofmonth("full_date").alias("day"),
        F.month("full_date").alias("month"),
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
    )


def product_base(src: DataFrame, categories: DataFrame, order: Order = ROW_ID) -> DataFrame:
    """First row of every product id other than 0 with its category, before the supplier lookup.

    Queries that do not need ``supplier_id`` read this view, so they do not
    pay for numbering the supplier dimension.
    """
    first = _first_rows(src.where(F.col("product_id") != 0), ["product_id"], order)
    cat = F.broadcast(categories)
    joined = first.join(cat, first["product_category"] == cat["category_name"], "left")
    return joined.select(
        first["product_id"],
        first["product_name"].alias("name"),
        cat["category_id"],
        first["product_price"].alias("price"),
        first["product_weight"].alias("weight"),
        first["product_color"].alias("color"),
        first["product_size"].alias("size"),
        first["product_brand"].alias("brand"),
        first["product_material"].alias("material"),
        first["product_description"].alias("description"),
        first["product_rating"].alias("rating"),
        first["product_reviews"].alias("reviews"),
        first["product_release_date"].alias("release_date"),
        first["product_expiry_date"].alias("expiry_date"),
        first["supplier_name"].alias("_sup_name"),
        first["supplier_city"].alias("_sup_city"),
    )


def dim_product(
    src: DataFrame, categories: DataFrame, suppliers: DataFrame, order: Order = ROW_ID
) -> DataFrame:
    """First row of every product id other than 0, linked to its category and supplier."""
    return attach_supplier(product_base(src, categories, order), suppliers)


def attach_supplier(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Looks up the supplier id of each product's (supplier name, supplier city)."""
    sup = suppliers.select(
        F.col("supplier_id"), F.col("name").alias("_s_name"), F.col("city").alias("_s_city")
    )
    joined = products.join(
        sup, (products["_sup_name"] == sup["_s_name"]) & (products["_sup_city"] == sup["_s_city"]), "left"
    )
    return joined.select(
        "product_id", "name", "category_id", "supplier_id", "price", "weight", "color", "size", "brand",
        "material", "description", "rating", "reviews", "release_date", "expiry_date",
    )


def fact_base(src: DataFrame, dates: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Dated staging rows with their date id: the fact without store id and ``sale_id``.

    Marts that need neither read this view, so they pay for no numbering; it
    holds exactly the fact's rows. ``keep`` names extra columns to carry.
    """
    dated = src.where(F.col("sale_date").isNotNull())
    d = dates.select("date_id", "full_date")
    joined = dated.join(d, dated["sale_date"] == d["full_date"], "left")
    return joined.select(
        *keep, "date_id", "customer_id", "seller_id", "product_id", "store_name", "store_city",
        F.col("sale_quantity").alias("quantity"), F.col("sale_total_price").alias("total_price"),
    )


def attach_store(base: DataFrame, stores: DataFrame) -> DataFrame:
    """Looks up the store id of each sale's (store name, store city); NULL for a blank name."""
    s = stores.select("store_id", F.col("name").alias("_store_name"), F.col("city").alias("_store_city"))
    joined = base.join(
        s, (base["store_name"] == s["_store_name"]) & (base["store_city"] == s["_store_city"]), "left"
    )
    return joined.drop("store_name", "store_city", "_store_name", "_store_city")


def fact_sales(
    src: DataFrame, dates: DataFrame, stores: DataFrame, order: Order = ROW_ID, keep: tuple[str, ...] = ("row_id",),
    hold: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """One row per dated staging row, numbered in staging order, with date and store ids looked up.

    Unknown customer, seller and product ids stay 0; a sale whose store name is
    blank gets a NULL store id. ``keep`` names the columns ``order`` reads, and
    ``hold`` holds the sorted rows for ``number_rows``.
    """
    if tuple(keep) == ROW_ID:
        numbered = number_rows(attach_store(fact_base(src, dates, keep), stores), order, "sale_id", hold)
    else:
        # Wide order columns: number the dated rows first, then drop the order
        # columns and look up date and store ids on narrow rows, so no join
        # shuffles the raw values.
        dated = src.where(F.col("sale_date").isNotNull()).select(
            *keep, "sale_date", "customer_id", "seller_id", "product_id", "store_name", "store_city",
            "sale_quantity", "sale_total_price",
        )
        narrow = number_rows(dated, order, "sale_id").drop(*keep)
        numbered = attach_store(fact_base(narrow, dates, ("sale_id",)), stores)
    return numbered.select(
        "sale_id", "date_id", "customer_id", "seller_id", "product_id", "store_id", "quantity", "total_price"
    )


@dataclass
class StarModel:
    """The dimensional model over typed staging rows; tables build lazily.

    ``rows`` are the typed staging rows and ``order`` the order that decides a
    key's first row. Over a numbered ``src`` the order is ``row_id``. Over
    unnumbered staged rows (``staged_rows``) it is the staging order itself,
    read from the raw columns the rows carry, so dimensions and marts never
    need the global numbering; only ``src`` and ``fact_sales`` number rows.
    """

    rows: DataFrame
    order: list[Column] = field(default_factory=lambda: list(ROW_ID))
    order_columns: tuple[str, ...] = ("row_id",)
    numbered: bool = True

    @classmethod
    def from_src(cls, src: DataFrame) -> "StarModel":
        """Model over a numbered ``src`` table (for example the stored one)."""
        return cls(src)

    @classmethod
    def from_staged(cls, rows: DataFrame) -> "StarModel":
        """Model over unnumbered staged rows carrying the raw order columns."""
        return cls(rows, staged_order(), tuple(STAGED_ORDER_COLUMNS), numbered=False)

    @cached_property
    def src(self) -> DataFrame:
        if self.numbered:
            return self.rows
        return number_rows(self.rows, self.order, "row_id").select(*SRC_COLUMNS)

    @cached_property
    def dim_pet_type(self) -> DataFrame:
        return dim_pet_type(self.rows)

    @cached_property
    def dim_seller(self) -> DataFrame:
        return dim_seller(self.rows, self.order)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dim_customer(self.rows, self.dim_pet_type, self.order)

    @cached_property
    def dim_product_category(self) -> DataFrame:
        return dim_product_category(self.rows)

    @cached_property
    def dim_supplier(self) -> DataFrame:
        return dim_supplier(self.rows, self.order)

    @cached_property
    def dim_store(self) -> DataFrame:
        return dim_store(self.rows, self.order)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dim_date(self.rows)

    @cached_property
    def dim_product(self) -> DataFrame:
        return attach_supplier(self.product_base, self.dim_supplier)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return fact_sales(self.rows, self.dim_date, self.dim_store, self.order, self.order_columns)

    @cached_property
    def fact_base(self) -> DataFrame:
        """The fact's rows without store id and sale id (see ``fact_base``)."""
        return fact_base(self.rows, self.dim_date)

    @cached_property
    def dated_sales(self) -> DataFrame:
        """The fact's rows with the year and month of their date, read off the date itself."""
        return self.rows.where(F.col("sale_date").isNotNull()).select(
            F.year("sale_date").alias("year"), F.month("sale_date").alias("month"), "customer_id",
            F.col("sale_quantity").alias("quantity"), F.col("sale_total_price").alias("total_price"),
        )

    def by_store(self, aggregate: Callable[[DataFrame, list[str]], DataFrame]) -> DataFrame:
        """``aggregate(sales, keys)`` per store_id, over the sales whose store is known.

        Without stored ids, sales are aggregated by the store's name and city,
        and the id is looked up afterwards: once per store, not once per sale.
        """
        if "store_id" in self.fact_base.columns:
            return aggregate(self.fact_base.where(F.col("store_id").isNotNull()), ["store_id"])
        named = aggregate(self.fact_base, ["store_name", "store_city"])
        return attach_store(named, self.dim_store).where(F.col("store_id").isNotNull())

    @cached_property
    def product_base(self) -> DataFrame:
        """Product dimension rows without the supplier lookup."""
        return product_base(self.rows, self.dim_product_category, self.order)

    def table(self, name: str) -> DataFrame:
        """The model table called ``name`` (``src`` or a dimension or the fact)."""
        if name == "src":
            return self.src
        return getattr(self, name)
