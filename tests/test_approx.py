"""Approximate counts and medians stay within their stated bounds of what plain Python counts."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from test_marts_in_plain_python import Sales

from pawlytics import jobs


@pytest.fixture(scope="module")
def sales(spark, odd_dir):
    return Sales(jobs.typed_source(spark, odd_dir).collect())


def within(estimate, exact):
    if exact < 100:
        return estimate == exact
    return math.floor(0.95 * exact) <= estimate <= math.ceil(1.05 * exact)


def members(sales, key, member):
    """For each key: the ``member`` of every sale that has the key."""
    groups = defaultdict(list)
    for r in sales.rows:
        if (k := key(r)) is not None:
            groups[k].append(member(r))
    return groups


def test_customers_by_country(spark, odd_dir, sales):
    country = lambda r: (c := sales.of("customer", r)) and (c["customer_country"],)
    exact = members(sales, country, lambda r: r["customer_id"])
    got = {(r["country"],): r for r in jobs.approx_customers_by_country(spark, odd_dir).collect()}
    assert got.keys() == exact.keys()
    for k, buyers in exact.items():
        assert got[k]["total_orders"] == len(buyers) and within(got[k]["approx_customer_count"], len(set(buyers)))


def test_products_by_supplier_country(spark, odd_dir, sales):
    country = lambda r: (s := sales.of("supplier", r)) and (s["supplier_country"],)
    exact = members(sales, country, lambda r: (r["product_id"], sales.keys(sales.of("product", r))["supplier"]))
    got = {(r["supplier_country"],): r for r in jobs.approx_products_by_supplier_country(spark, odd_dir).collect()}
    assert got.keys() == exact.keys()
    for k, sold in exact.items():
        assert got[k]["supplier_count"] == len({supplier for _, supplier in sold})
        assert within(got[k]["approx_product_count"], len({product for product, _ in sold}))


def test_buyers_by_month(spark, odd_dir, sales):
    exact = members(sales, lambda r: (r["sale_date"].year, r["sale_date"].month), lambda r: r["customer_id"])
    got = {(r["year"], r["month"]): r for r in jobs.approx_buyers_by_month(spark, odd_dir).collect()}
    assert got.keys() == exact.keys()
    for k, buyers in exact.items():
        assert got[k]["total_orders"] == len(buyers) and within(got[k]["approx_buyers"], len(set(buyers) - {0}))


def test_median_rank_error(spark, odd_dir, sales):
    ids = {(r["name"], r["city"]): r["store_id"] for r in jobs.dim_store(spark, odd_dir).collect()}
    baskets = members(sales, lambda r: ids.get(sales.keys(r)["store"]), lambda r: r["sale_total_price"])
    exact = {k: sorted(p for p in prices if p is not None) for k, prices in baskets.items()}
    got = {r["store_id"]: r for r in jobs.approx_median_basket_by_store(spark, odd_dir).collect()}
    assert got.keys() == {k for k, prices in exact.items() if prices}
    for store, row in got.items():
        prices = exact[store]
        off = [abs(i + 1 - math.ceil(len(prices) / 2)) for i, p in enumerate(prices) if p == row["approx_median_basket"]]
        assert row["n_sales"] == len(prices) and min(off) <= max(1, 0.01 * len(prices))
