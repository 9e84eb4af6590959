"""Marts and reports against totals that plain Python works out from the staged sales."""

from __future__ import annotations

import pytest

from pawlytics import jobs
from sales import Sales, shown


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark, small_dir, odd_dir):
    folder = small_dir if request.param == "small" else odd_dir
    return folder, Sales(jobs.typed_source(spark, folder).collect())


def expectations(s):
    """By job: what identifies a row of a sale, and the columns that hold this, sales, revenue and mean."""
    customer, product = (lambda r: s.of("customer", r)), (lambda r: s.of("product", r))
    store, supplier = (lambda r: s.of("store", r)), (lambda r: s.of("supplier", r))
    day = lambda r: r["sale_date"]
    return {
        "mart_sales_by_customer": (lambda r: customer(r) and (r["customer_id"], shown(customer(r)["customer_country"])), "customer_id country total_orders total_revenue avg_basket"),
        "mart_sales_by_store": (lambda r: store(r) and (r["store_name"], shown(r["store_city"]), shown(store(r)["store_country"])), "store_name city country total_orders total_revenue avg_basket"),
        "mart_product_quality": (lambda r: product(r) and (r["product_id"], product(r)["product_name"]), "product_id product_name sales_count total_revenue -"),
        "mart_sales_by_product": (lambda r: product(r) and (r["product_id"], product(r)["product_name"]), "product_id product_name - total_revenue -"),
        "mart_sales_by_supplier": (lambda r: supplier(r) and (supplier(r)["supplier_name"], shown(supplier(r)["supplier_country"])), "supplier_name country - total_revenue -"),
        "mart_sales_by_time": (lambda r: (day(r).year, day(r).month), "year month total_orders total_revenue avg_order_value"),
        "sales_by_quarter": (lambda r: (day(r).year, (day(r).month + 2) // 3), "year quarter total_orders total_revenue avg_order_value"),
    }


@pytest.mark.parametrize("job", sorted(expectations(None)))
def test_totals(spark, case, job):
    folder, sales = case
    key, columns = expectations(sales)[job]
    columns = columns.split()
    if job == "mart_sales_by_supplier":  # suppliers of one name and country in several cities
        key = lambda r, key=key: key(r) and (*key(r), sales.of("supplier", r)["supplier_city"])
    expected = [row[: len(columns) - 3] + row[-3:] for row in sales.totals(key)]
    found = getattr(jobs, job)(spark, folder)
    if "period_type" in found.columns:
        found = found.where("period_type = 'monthly'")
    keep = [i for i, c in enumerate(columns) if c != "-"]
    rows = found.select(*[columns[i] for i in keep]).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted((tuple(row[i] for i in keep) for row in expected), key=repr)
