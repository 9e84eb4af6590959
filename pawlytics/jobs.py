"""Runnable jobs: each takes a SparkSession and the folder of the raw tables.

A folder holds ``pet_sales_a.parquet`` (source A), ``pet_sales_b.parquet``
(source B) and ``sale_files.parquet`` (CSV export files, one row per line).
Every job reads the whole tables and returns a DataFrame; jobs that store
tables take a warehouse root as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawlytics.plans import approx, audits, customers, double_loads, file_loads, forecast, marts, products, refresh, reports, spelling
from pawlytics.plans.staging import staged_rows
from pawlytics.plans.staging import typed_source as build_typed_source
from pawlytics.plans.star import StarModel
from pawlytics.sinks.warehouse import Releases, default_root
from pawlytics.sources import csv_lines
from pawlytics.sources.tables import read_raw_sources, read_table


def model_from_folder(spark: SparkSession, folder: str) -> StarModel:
    """The dimensional model over the raw sources stored in ``folder``."""
    a, b = read_raw_sources(spark, folder)
    return StarModel.from_staged(staged_rows(a, b))


def typed_source(spark: SparkSession, folder: str) -> DataFrame:
    return build_typed_source(*read_raw_sources(spark, folder))


def dim_pet_type(spark: SparkSession, folder: str) -> DataFrame:
    return model_from_folder(spark, folder).dim_pet_type


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    return model_from_folder(spark, folder).dim_seller


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return model_from_folder(spark, folder).dim_customer


def dim_product_category(spark: SparkSession, folder: str) -> DataFrame:
    return model_from_folder(spark, folder).dim_product_category


def dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    return model_from_folder(spark, folder).dim_supplier


def dim_store(spark: SparkSession, folder: str) -> DataFrame:
    return model_from_folder(spark, folder).dim_store


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return model_from_folder(spark, folder).dim_date


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return model_from_folder(spark, folder).dim_product


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return model_from_folder(spark, folder).fact_sales


def mart_sales_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return marts.mart_sales_by_product(model_from_folder(spark, folder))


def mart_sales_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    return marts.mart_sales_by_customer(model_from_folder(spark, folder))


def mart_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return marts.mart_customers_by_country(model_from_folder(spark, folder))


def mart_sales_by_time(spark: SparkSession, folder: str) -> DataFrame:
    return marts.mart_sales_by_time(model_from_folder(spark, folder))


def mart_sales_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return marts.mart_sales_by_store(model_from_folder(spark, folder))


def mart_sales_by_supplier(spark: SparkSession, folder: str) -> DataFrame:
    return marts.mart_sales_by_supplier(model_from_folder(spark, folder))


def mart_suppliers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return marts.mart_suppliers_by_country(model_from_folder(spark, folder))


def mart_product_quality(spark: SparkSession, folder: str) -> DataFrame:
    return marts.mart_product_quality(model_from_folder(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products(model_from_folder(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers(model_from_folder(spark, folder))


def top_stores(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_stores(model_from_folder(spark, folder))


def top_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_suppliers(model_from_folder(spark, folder))


def top_rated_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_rated_products(model_from_folder(spark, folder))


def most_reviewed_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.most_reviewed_products(mart_product_quality(spark, folder))


def top_products_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products_by_quantity(model_from_folder(spark, folder))


def lowest_rated_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.lowest_rated_products(model_from_folder(spark, folder))


def sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_trend(mart_sales_by_time(spark, folder))


def customer_country_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_country_ranking(mart_customers_by_country(spark, folder))


def supplier_country_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.supplier_country_ranking(mart_suppliers_by_country(spark, folder))


def period_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return reports.period_comparison(mart_sales_by_time(spark, folder))


def sales_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_quarter(model_from_folder(spark, folder))


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_revenue(model_from_folder(spark, folder))


def category_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_revenue_by_month(model_from_folder(spark, folder))


def revenue_by_pet_type(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_pet_type(model_from_folder(spark, folder))


def revenue_by_seller(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_seller(model_from_folder(spark, folder))


def store_sales_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_sales_by_location(model_from_folder(spark, folder))


def rating_sales_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rating_sales_correlation(model_from_folder(spark, folder))


def source_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.source_row_counts(*read_raw_sources(spark, folder))


def raw_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.raw_parse_audit(*read_raw_sources(spark, folder))


def raw_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audits.raw_duplicate_rows(*read_raw_sources(spark, folder))


def undated_sales_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return audits.undated_sales_quarantine(*read_raw_sources(spark, folder))


def entity_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.entity_attribute_conflicts(model_from_folder(spark, folder).rows)


def unknown_key_sales(spark: SparkSession, folder: str) -> DataFrame:
    return audits.unknown_key_sales(model_from_folder(spark, folder))


def mart_revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return audits.mart_revenue_reconciliation(model_from_folder(spark, folder))


def _releases(spark: SparkSession, folder: str, root: str | None) -> Releases:
    return Releases(spark, root or default_root(spark, folder))


def build_star_model(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stores src, the dimensions and the fact in a new build under ``root``; returns row counts."""
    return refresh.build_star_model(*read_raw_sources(spark, folder), _releases(spark, folder, root).start())


def build_report_marts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stores and publishes the model of ``folder`` with its marts; returns mart row counts."""
    releases = _releases(spark, folder, root)
    build = releases.start()
    refresh.build_star_model(*read_raw_sources(spark, folder), build)
    counts = refresh.build_report_marts(build)
    releases.publish(build)
    return counts


def full_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Counts the sources, builds and publishes staging, model and marts; returns all stored row counts."""
    releases = _releases(spark, folder, root)
    build = releases.start()
    counts = refresh.full_refresh(*read_raw_sources(spark, folder), build)
    releases.publish(build)
    return counts


def table_row_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Builds and publishes model and marts from ``folder``, then lists the stored tables with row counts."""
    releases = _releases(spark, folder, root)
    return refresh.table_row_counts(releases.publish(refresh.build_all(*read_raw_sources(spark, folder), releases.start())))


def model_invariant_checks(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Builds model and marts from ``folder``, then checks their structural laws."""
    build = _releases(spark, folder, root).start()
    return refresh.model_invariant_checks(refresh.build_all(*read_raw_sources(spark, folder), build))


def load_csv_source_a(spark: SparkSession, folder: str) -> DataFrame:
    """Parses the CSV export files held in ``sale_files`` as source-A rows."""
    return csv_lines.parse_source_a(read_table(spark, folder, "sale_files"))


def load_csv_source_b(spark: SparkSession, folder: str) -> DataFrame:
    """Parses the CSV export files held in ``sale_files`` as source-B rows."""
    return csv_lines.parse_source_b(read_table(spark, folder, "sale_files"))


def refresh_from_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Loads the CSV export files into both stored sources and builds all tables from them; returns all row counts.

    Files whose number ends in 5 to 9, as in ``sales (17).csv``, belong to source A, all others to source B.
    """
    lines = read_table(spark, folder, "sale_files")
    to_a = F.col("file_name").rlike(r"\([0-9]*[5-9]\)\.csv\z")
    names = lines.select("file_name", to_a.alias("to_a")).distinct().collect()
    files_a, files_b = ([r["file_name"] for r in names if r["to_a"] == own] for own in (True, False))
    releases = Releases(spark, root or f"{default_root(spark, folder)}/from_files")
    return file_loads.refresh_from_files(lines, files_a, files_b, releases)


def approx_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_customers_by_country(model_from_folder(spark, folder))


def approx_products_by_supplier_country(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_products_by_supplier_country(model_from_folder(spark, folder))


def approx_median_basket_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_median_basket_by_store(model_from_folder(spark, folder))


def approx_buyers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_buyers_by_month(model_from_folder(spark, folder))


def repeat_customer_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.repeat_customer_rate(model_from_folder(spark, folder))


def store_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_monthly_trend(model_from_folder(spark, folder))


def seller_country_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.seller_country_ranking(model_from_folder(spark, folder))


def best_customer_records(spark: SparkSession, folder: str) -> DataFrame:
    return customers.best_customer_records(StarModel.from_src(typed_source(spark, folder)))


def recover_unknown_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.recover_unknown_buyers(StarModel.from_src(typed_source(spark, folder)))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_segments(model_from_folder(spark, folder))


def customer_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_activity_span(model_from_folder(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return products.products_bought_together(model_from_folder(spark, folder))


def product_price_drift(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_price_drift(model_from_folder(spark, folder))


def merge_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return spelling.merge_spelling_variants(model_from_folder(spark, folder))


def link_customer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return customers.link_customer_accounts(model_from_folder(spark, folder))


def suspicious_sales(spark: SparkSession, folder: str) -> DataFrame:
    return products.suspicious_sales(model_from_folder(spark, folder))


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    return products.recommend_products(model_from_folder(spark, folder))


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_history(StarModel.from_src(typed_source(spark, folder)))


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.revenue_forecast(model_from_folder(spark, folder))


def remove_double_loads(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publishes model and marts without sales that were loaded twice; returns each month's sales and removed copies."""
    releases = Releases(spark, root or f"{default_root(spark, folder)}/single_loads")
    return double_loads.remove_double_loads(*read_raw_sources(spark, folder), releases)
