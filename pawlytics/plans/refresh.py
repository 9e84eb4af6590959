"""Stored builds: staging, model and marts written to a warehouse, plus their checks.

``build_star_model`` writes ``src`` first and reads it back, so the parse and
the global numbering run once and the nine model tables scan the stored copy.
Each dimension is read back from storage before a later table looks it up, so
keys in the fact and in the product dimension are exactly the stored keys.
Every run writes to a warehouse of its own.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawlytics.operators.lineage import kept_on_disk
from pawlytics.plans.audits import source_row_counts
from pawlytics.plans.marts import MART_BUILDERS
from pawlytics.plans.staging import typed_source
from pawlytics.plans.star import StarModel, fact_sales
from pawlytics.schema import DIMENSIONS, MARTS, MODEL_TABLES, SORT_KEYS
from pawlytics.sinks.warehouse import Releases, Warehouse

log = logging.getLogger(__name__)

STAGING = "staging"
STAR = "star"
REPORTS = "reports"

# Build order of the dimensions: each comes after those it looks up.
_DIMENSION_ORDER = [
    "dim_pet_type", "dim_seller", "dim_customer", "dim_product_category",
    "dim_supplier", "dim_store", "dim_date", "dim_product",
]

# Dimensions of bounded size that one ordered window numbers: they come out as a single sorted partition.
_PRESORTED = {"dim_pet_type", "dim_product_category", "dim_date"}

MODEL_ENTRIES = [(STAGING, "src")] + [(STAR, t) for t in MODEL_TABLES]
MART_ENTRIES = [(REPORTS, m) for m in MARTS]


def stored_model(wh: Warehouse) -> StarModel:
    """The model as stored in the warehouse (no table is recomputed)."""
    model = StarModel(wh.read(STAGING, "src"))
    for name in MODEL_TABLES:
        model.__dict__[name] = wh.read(STAR, name)
    model.__dict__["fact_base"] = model.fact_sales
    model.__dict__["dated_sales"] = model.fact_sales.join(model.dim_date.select("date_id", "year", "month"), "date_id")
    model.__dict__["product_base"] = model.dim_product
    return model


def build_star_model(raw_a: DataFrame, raw_b: DataFrame, wh: Warehouse) -> DataFrame:
    """Builds and stores ``src``, the eight dimensions and the fact; returns their row counts."""
    with kept_on_disk() as keep:
        wh.write(STAGING, "src", typed_source(raw_a, raw_b, keep), SORT_KEYS["src"], presorted=True)
    model = StarModel(wh.read(STAGING, "src"))
    for name in _DIMENSION_ORDER:
        wh.write(STAR, name, model.table(name), SORT_KEYS[name], presorted=name in _PRESORTED)
        model.__dict__[name] = wh.read(STAR, name)
    with kept_on_disk() as keep:
        wh.write(STAR, "fact_sales", fact_sales(model.src, model.dim_date, model.dim_store, hold=keep), SORT_KEYS["fact_sales"], presorted=True)
    return wh.row_counts(MODEL_ENTRIES)


def build_report_marts(wh: Warehouse) -> DataFrame:
    """Builds and stores the eight marts from the stored model; returns their row counts."""
    model = stored_model(wh)
    for name in MARTS:
        wh.write(REPORTS, name, MART_BUILDERS[name](model), SORT_KEYS[name])
    return wh.row_counts(MART_ENTRIES)


def full_refresh(raw_a: DataFrame, raw_b: DataFrame, wh: Warehouse) -> DataFrame:
    """Counts both sources, then rebuilds staging, model and marts; returns all 18 row counts."""
    for row in source_row_counts(raw_a, raw_b).collect():
        log.info("source %s holds %d rows", row["catalog"], row["rows"])
    build_star_model(raw_a, raw_b, wh)
    build_report_marts(wh)
    return wh.row_counts(MODEL_ENTRIES + MART_ENTRIES)


def table_row_counts(wh: Warehouse) -> DataFrame:
    """The stored model and report tables with their row counts, by database and name."""
    entries = sorted([(STAR, t) for t in MODEL_TABLES] + MART_ENTRIES)
    return wh.row_counts(entries).orderBy("database", "table_name")


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"), "violations")


_DIMENSION_KEYS = {
    "dim_pet_type": "pet_type_id",
    "dim_seller": "seller_id",
    "dim_customer": "customer_id",
    "dim_product_category": "category_id",
    "dim_supplier": "supplier_id",
    "dim_store": "store_id",
    "dim_date": "date_id",
    "dim_product": "product_id",
}
_SURROGATE = ["dim_pet_type", "dim_product_category", "dim_supplier", "dim_store", "dim_date"]


def model_invariant_checks(wh: Warehouse) -> DataFrame:
    """Structural laws of the stored model and time mart, one row per check with its violations."""
    model = stored_model(wh)
    dup_frames = []
    for dim in DIMENSIONS:
        key = _DIMENSION_KEYS[dim]
        counts = model.table(dim).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        dup_frames.append(counts.where(F.col(key).isNull() | (F.col("n") > 1)).select("n"))
    dups = dup_frames[0]
    for f in dup_frames[1:]:
        dups = dups.unionByName(f)
    key_unique = dups.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations")).select(
        F.lit("dimension_key_unique").alias("check_name"), "violations"
    )

    dense_frames = []
    for dim in _SURROGATE:
        key = _DIMENSION_KEYS[dim]
        t = model.table(dim)
        n = t.count()
        dense_frames.append(
            t.where(F.col(key).isNull() | (F.col(key) < 1) | (F.col(key) > F.lit(n))).select(F.lit(1).alias("x"))
        )
    dense = dense_frames[0]
    for f in dense_frames[1:]:
        dense = dense.unionByName(f)
    surrogate_dense = _count(dense, "surrogate_keys_dense")

    fact = model.fact_sales
    fact_n = fact.count()
    dated_n = model.src.where(F.col("sale_date").isNotNull()).count()
    rows_match = fact.sparkSession.createDataFrame(
        [("fact_rows_match", abs(dated_n - fact_n))], "check_name string, violations bigint"
    )
    sale_ids = _count(
        fact.where(F.col("sale_id").isNull() | (F.col("sale_id") < 1) | (F.col("sale_id") > F.lit(fact_n))),
        "sale_ids_dense",
    )
    dates_found = _count(
        fact.join(model.dim_date.select("date_id"), "date_id", "left_anti"), "fact_dates_found"
    )
    stores_found = _count(
        fact.where(F.col("store_id").isNotNull()).join(model.dim_store.select("store_id"), "store_id", "left_anti"),
        "fact_stores_found",
    )
    time_mart = wh.read(REPORTS, "mart_sales_by_time")
    monthly = time_mart.where(F.col("period_type") == "monthly").groupBy("year").agg(
        F.sum("total_orders").alias("m")
    )
    yearly = time_mart.where(F.col("period_type") == "yearly").select("year", F.col("total_orders").alias("y"))
    months_sum = _count(
        monthly.join(yearly, "year", "full").where(
            F.col("m").isNull() | F.col("y").isNull() | (F.col("m") != F.col("y"))
        ),
        "months_sum_to_year",
    )
    out = key_unique
    for f in [surrogate_dense, rows_match, sale_ids, dates_found, stores_found, months_sum]:
        out = out.unionByName(f)
    return out.select(
        "check_name", F.col("violations").cast("long"), (F.col("violations") == 0).alias("passed")
    )


def build_all(raw_a: DataFrame, raw_b: DataFrame, wh: Warehouse) -> Warehouse:
    """Builds model and marts in ``wh`` and returns it."""
    build_star_model(raw_a, raw_b, wh)
    build_report_marts(wh)
    return wh


def publish_release(raw_a: DataFrame, raw_b: DataFrame, releases: Releases) -> DataFrame:
    """Builds all 18 tables apart from what is being read, then switches readers to them at once.

    Returns each table's row count in the previous and in the new release.
    """
    releases.publish(build_all(raw_a, raw_b, releases.start()), MODEL_ENTRIES + MART_ENTRIES)
    return releases.changes_in_size(MODEL_ENTRIES + MART_ENTRIES)
