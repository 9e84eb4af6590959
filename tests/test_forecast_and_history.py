"""Recommendations, product history, revenue forecast and double loads against plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pawlytics import jobs
from pawlytics.plans.forecast import revenue_forecast
from pawlytics.plans.products import recommend_products
from pawlytics.plans.star import StarModel
from sales import cents


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark, small_dir, odd_dir):
    """The folder and its dated sales in staging order."""
    folder = small_dir if request.param == "small" else odd_dir
    rows = sorted(jobs.typed_source(spark, folder).collect(), key=lambda r: r.row_id)
    return folder, [r for r in rows if r.sale_date]


def same(df, expected):
    found = [tuple(r) for r in df.collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr) and found


def revenue(prices):
    known = [Decimal(repr(p)) for p in prices if p is not None and math.isfinite(p)]
    return cents(sum(known)) if known else None


def recommended(sales, k=10):
    """(customer, position, product, score, because) from sets of (customer, product)."""
    buyers, owned = defaultdict(set), defaultdict(set)
    for customer, product in sales:
        buyers[product].add(customer)
        owned[customer].add(product)
    likeness = {p: {q: len(buyers[p] & buyers[q]) / len(buyers[p] | buyers[q]) for q in buyers if q != p} for p in buyers}
    for customer, products in owned.items():
        offers = []
        for p in buyers.keys() - products:
            score, because = max((likeness[own][p], -own) for own in products)
            if score > 0:
                offers.append((-score, p, -because))
        for position, (score, p, because) in enumerate(sorted(offers)[:k], 1):
            yield customer, position, p, -score, because


def test_recommend_products(spark, case):
    folder, rows = case
    sales = {(r.customer_id, r.product_id) for r in rows if r.customer_id not in (0, 1) and r.product_id}
    same(jobs.recommend_products(spark, folder), list(recommended(sales)))


def test_recommendations_with_many_ties_and_a_customer_with_most_products(spark):
    sales = {(c, p) for c in range(2, 40) for p in range(1, 60) if (c * p) % 7 == c % 3 or c == 5 and p < 50}
    rows = spark.createDataFrame([(c, p, date(2024, 1, 1)) for c, p in sales], "customer_id int, product_id int, sale_date date")
    same(recommend_products(StarModel(rows), k=3, block=8), list(recommended(sales, 3)))


def test_product_history(spark, case):
    folder, rows = case
    days = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if r.product_id:
            days[r.product_id][r.sale_date].append(r)
    expected = []
    for product, by_day in days.items():
        versions, kept = [], [None] * 3
        for day in sorted(by_day):
            now = list(kept)
            for i, c in enumerate(("product_name", "product_category", "product_price")):
                given = [r[c] for r in by_day[day] if r[c] not in (None, "") and not (i == 2 and not math.isfinite(r[c]))]
                now[i] = given[0] if given else kept[i]
            if not versions or now != kept:
                versions.append((day, now, []))
            versions[-1][2].extend(r.sale_total_price for r in by_day[day])
            kept = now
        ends = [start - timedelta(days=1) for start, _, _ in versions[1:]] + [None]
        for n, ((start, values, prices), end) in enumerate(zip(versions, ends, strict=True), 1):
            expected.append((product, n, start, end, *values, len(prices), revenue(prices)))
    same(jobs.product_history(spark, folder), expected)


def test_revenue_forecast(spark, small_dir):
    """Forecasts cover every category and month, beat last year's revenue, and ignore what is tested."""
    found = jobs.revenue_forecast(spark, small_dir).collect()
    revenue_of = {(r.category_id, r.year, r.month): r.total_revenue or 0.0 for r in jobs.category_revenue_by_month(spark, small_dir).collect()}
    last = max((r.year, r.month) for r in found if r.kind == "test")
    assert last == max((y, m) for _, y, m in revenue_of)
    assert Counter((r.category_id, r.kind) for r in found) == {(c, kind): 12 for c in {k[0] for k in revenue_of} for kind in ("test", "future")}
    tested = [r for r in found if r.kind == "test"]
    assert all(r.actual_revenue == revenue_of.get((r.category_id, r.year, r.month), 0.0) for r in tested)
    assert all(r.actual_revenue is None and (r.year, r.month) > last for r in found if r.kind == "future")
    error = sum(abs(r.forecast_revenue - r.actual_revenue) for r in tested)
    assert error <= sum(abs(revenue_of.get((r.category_id, r.year - 1, r.month), 0.0) - r.actual_revenue) for r in tested)

    model = jobs.model_from_folder(spark, small_dir)
    start = min(date(r.year, r.month, 1) for r in tested)
    rows = model.rows.withColumn("sale_total_price", F.when(F.col("sale_date") < F.lit(start), F.col("sale_total_price")).otherwise(7e5))
    key = lambda r: (r.category_id, r.year, r.month)
    again = [r for r in revenue_forecast(StarModel.from_staged(rows)).collect() if r.kind == "test"]
    assert {key(r): r.forecast_revenue for r in again} == {key(r): r.forecast_revenue for r in tested}
    assert revenue_forecast(StarModel.from_staged(rows.limit(0))).count() == 0
