"""Audits of the raw sources, the staging table and the model.

Each audit is one or two aggregations over whole tables with partial
(map-side) aggregation, producing a handful of rows; none collects rows to the
driver. Several audits share ``fact_flags``, which pre-aggregates the fact by
product and by the unknown-key conditions before looking up the product's
supplier, so the join sees at most a few rows per product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawlytics.functions.money import cents, to_money, total
from pawlytics.functions.parsing import is_blank, non_blank, parse_date, parse_double, parse_int
from pawlytics.plans.star import StarModel
from pawlytics.schema import DATE_COLUMNS, DOUBLE_COLUMNS, INT_COLUMNS, RAW_COLUMNS
from pawlytics.sources.tables import union_sources


def source_row_counts(raw_a: DataFrame, raw_b: DataFrame) -> DataFrame:
    """Row count of each raw source, labelled by the database that holds it."""
    return raw_a.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("postgresql").alias("catalog"), F.col("rows").cast("long")
    ).unionByName(
        raw_b.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("clickhouse").alias("catalog"), F.col("rows").cast("long")
        )
    )


def raw_parse_audit(raw_a: DataFrame, raw_b: DataFrame) -> DataFrame:
    """Per source and parsed column: blank, parsed and failed value counts (one scan)."""
    raw = union_sources(raw_a, raw_b)
    rules = (
        [(c, parse_int(c)) for c in INT_COLUMNS]
        + [(c, parse_double(c)) for c in DOUBLE_COLUMNS]
        + [(c, parse_date(c)) for c in DATE_COLUMNS]
    )
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for name, parsed in rules:
        aggs.append(F.count(F.when(is_blank(name), 1)).alias(f"{name}__blank"))
        aggs.append(F.count(parsed).alias(f"{name}__parsed"))
    wide = raw.groupBy("source").agg(*aggs)
    long = wide.select(
        "source",
        "total_rows",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("column_name"),
                        F.col(f"{name}__blank").alias("blank_rows"),
                        F.col(f"{name}__parsed").alias("parsed_rows"),
                    )
                    for name, _ in rules
                ]
            )
        ).alias("c"),
    )
    return long.select(
        "source",
        F.col("c.column_name").alias("column_name"),
        F.col("total_rows").cast("long"),
        F.col("c.blank_rows").cast("long").alias("blank_rows"),
        F.col("c.parsed_rows").cast("long").alias("parsed_rows"),
        (F.col("total_rows") - F.col("c.blank_rows") - F.col("c.parsed_rows")).cast("long").alias("failed_rows"),
    )


def raw_duplicate_rows(raw_a: DataFrame, raw_b: DataFrame) -> DataFrame:
    """Per source: rows, distinct rows, rows occurring more than once, surplus copies.

    Rows are compared on all 50 columns, NULL equal to NULL; identical copies
    are combined on the map side, so a heavily copied row does not skew a task.
    """
    raw = union_sources(raw_a, raw_b)
    groups = raw.groupBy("source", *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_source = groups.groupBy("source").agg(
        F.sum("copies").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(F.col("copies") > 1, 1)).alias("repeated_groups"),
    )
    return per_source.select(
        "source",
        F.col("total_rows").cast("long"),
        F.col("distinct_rows").cast("long"),
        F.col("repeated_groups").cast("long"),
        (F.col("total_rows") - F.col("distinct_rows")).cast("long").alias("surplus_rows"),
    )


def undated_sales_quarantine(raw_a: DataFrame, raw_b: DataFrame) -> DataFrame:
    """Raw rows whose sale date is missing or does not parse, so the fact leaves them out."""
    raw = union_sources(raw_a, raw_b)
    return raw.where(parse_date("sale_date").isNull()).select(
        "source", "id", "sale_date", "sale_customer_id", "sale_product_id", "sale_total_price"
    )


# Attributes that each dimension takes from an entity's first staging row.
ENTITY_ATTRIBUTES = {
    "customer": (
        ["customer_id"],
        [
            "customer_first_name", "customer_last_name", "customer_age", "customer_email",
            "customer_country", "customer_postal_code", "customer_pet_type", "pet_category",
            "customer_pet_name", "customer_pet_breed",
        ],
    ),
    "seller": (
        ["seller_id"],
        ["seller_first_name", "seller_last_name", "seller_email", "seller_country", "seller_postal_code"],
    ),
    "product": (
        ["product_id"],
        [
            "product_name", "product_category", "supplier_name", "supplier_city", "product_price",
            "product_weight", "product_color", "product_size", "product_brand", "product_material",
            "product_description", "product_rating", "product_reviews", "product_release_date",
            "product_expiry_date",
        ],
    ),
    "store": (
        ["store_name", "store_city"],
        ["store_location", "store_state", "store_country", "store_phone", "store_email"],
    ),
    "supplier": (
        ["supplier_name", "supplier_city"],
        ["supplier_contact", "supplier_email", "supplier_phone", "supplier_address", "supplier_country"],
    ),
}


def _keyed_attributes(entity: str) -> F.Column:
    """The entity's key on a staged row with one hash of all its attributes, or null if the row names none."""
    keys, attributes = ENTITY_ATTRIBUTES[entity]
    named = non_blank(keys[0]) if len(keys) > 1 else F.col(keys[0]) != 0
    # NULLs do not change a hash, so whether a value is missing is hashed as well.
    values = F.xxhash64(*[c for a in attributes for c in (F.col(a), F.col(a).isNull())])
    key = [F.col(k).cast("string") for k in keys] + [F.lit("")] * (2 - len(keys))
    return F.when(named, F.struct(F.lit(entity).alias("entity"), key[0].alias("key"), key[1].alias("city"), values.alias("values")))


def entity_attribute_conflicts(src: DataFrame) -> DataFrame:
    """Per entity kind: keys, keys whose rows disagree on some attribute, and their rows.

    The sales are read once: every row gives one short record per entity, with
    a 64-bit hash for all attributes, and a key's rows disagree if their
    hashes do. Partial aggregates summarise a key with many rows before the shuffle.
    """
    records = src.select(F.explode(F.array(*map(_keyed_attributes, ENTITY_ATTRIBUTES))).alias("r")).where("r is not null").select("r.*")
    per_key = records.groupBy("entity", "key", "city").agg(
        F.count("*").alias("rows"), (F.min("values") != F.max("values")).alias("conflict")
    )
    found = per_key.groupBy("entity").agg(
        F.count("*").alias("key_count"), F.count_if("conflict").alias("conflicting_keys"),
        F.sum(F.when(F.col("conflict"), F.col("rows"))).alias("conflicting_rows"),
    )
    entities = src.sparkSession.createDataFrame([(e,) for e in ENTITY_ATTRIBUTES], "entity string")
    numbers = ["key_count", "conflicting_keys", "conflicting_rows"]
    return entities.join(found, "entity", "left").select("entity", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers])


def fact_flags(model: StarModel) -> DataFrame:
    """Fact totals per product and unknown-key pattern, with the product's supplier looked up."""
    f = model.fact_base
    # The store dimension holds every named store, so only a sale that names none lacks one.
    no_store = F.col("store_id").isNull() if "store_id" in f.columns else ~non_blank("store_name")
    money = to_money("total_price")
    grouped = f.groupBy(
        "product_id",
        (F.col("customer_id") == 0).alias("no_customer"),
        (F.col("seller_id") == 0).alias("no_seller"),
        no_store.alias("no_store"),
    ).agg(F.count(F.lit(1)).alias("rows"), total(money).alias("revenue"))
    products = model.dim_product.select("product_id", F.lit(True).alias("in_product"), "supplier_id")
    return grouped.join(products, "product_id", "left").select(
        "rows", "revenue", "no_customer", "no_seller", "no_store",
        F.coalesce(F.col("in_product"), F.lit(False)).alias("has_product"),
        (F.col("supplier_id").isNotNull()).alias("has_supplier"),
    )


def _conditional_totals(flags: DataFrame, conditions: dict[str, F.Column]) -> DataFrame:
    aggs = [F.sum("rows").alias("_all_rows"), total("revenue").alias("_all_revenue")]
    for i, cond in enumerate(conditions.values()):
        aggs.append(F.sum(F.when(cond, F.col("rows")).otherwise(0)).alias(f"_r{i}"))
        aggs.append(total(F.when(cond, F.col("revenue"))).alias(f"_m{i}"))
    wide = flags.agg(*aggs)
    rows = [
        F.struct(F.lit(name).alias("name"), F.col(f"_r{i}").alias("n"), F.col(f"_m{i}").alias("m"))
        for i, name in enumerate(conditions)
    ]
    return wide.select("_all_rows", "_all_revenue", F.explode(F.array(*rows)).alias("c"))


def unknown_key_sales(model: StarModel) -> DataFrame:
    """Per dimension reference of the fact: sales no dimension row matches, and their revenue."""
    conditions = {
        "customer": F.col("no_customer"),
        "seller": F.col("no_seller"),
        "product": ~F.col("has_product"),
        "store": F.col("no_store"),
        "supplier": ~F.col("has_product") | ~F.col("has_supplier"),
    }
    t = _conditional_totals(fact_flags(model), conditions)
    return t.select(
        F.col("c.name").alias("reference"),
        F.coalesce(F.col("_all_rows"), F.lit(0)).cast("long").alias("fact_rows"),
        F.coalesce(F.col("c.n"), F.lit(0)).cast("long").alias("unmatched_rows"),
        cents("c.m").alias("unmatched_revenue"),
    )


def mart_revenue_reconciliation(model: StarModel) -> DataFrame:
    """Per mart: fact rows and revenue that pass its joins, against the whole fact."""
    product = F.col("has_product")
    customer = ~F.col("no_customer")
    supplier = F.col("has_product") & F.col("has_supplier")
    conditions = {
        "mart_sales_by_product": product,
        "mart_sales_by_customer": customer,
        "mart_customers_by_country": customer,
        "mart_sales_by_time": F.lit(True),
        "mart_sales_by_store": ~F.col("no_store"),
        "mart_sales_by_supplier": supplier,
        "mart_suppliers_by_country": supplier,
        "mart_product_quality": product,
    }
    t = _conditional_totals(fact_flags(model), conditions)
    return t.select(
        F.col("c.name").alias("mart"),
        F.coalesce(F.col("c.n"), F.lit(0)).cast("long").alias("covered_rows"),
        cents("c.m").alias("covered_revenue"),
        F.coalesce(F.col("_all_rows"), F.lit(0)).cast("long").alias("fact_rows"),
        cents("_all_revenue").alias("fact_revenue"),
    )
