"""Reports and audits against results that plain Python works out from the staged sales."""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import Decimal
from functools import cache

import pytest

from pawlytics import jobs
from sales import Sales, cents, shown


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark, small_dir, odd_dir):
    folder = small_dir if request.param == "small" else odd_dir
    return folder, Sales(jobs.typed_source(spark, folder).collect())


class Totals:
    """Number, units, exact revenue and mean of some sales."""

    def __init__(self, rows):
        known = [Decimal(repr(r.sale_total_price)) for r in rows if r.sale_total_price is not None and math.isfinite(r.sale_total_price)]
        units = [r.sale_quantity for r in rows if r.sale_quantity is not None]
        self.orders, self.units = len(rows), sum(units) if units else None
        self.exact = sum(known) if known else None
        self.revenue, self.mean = cents(self.exact), cents(self.exact / len(known)) if known else None


def group(rows, key):
    groups = defaultdict(list)
    for r in rows:
        if (k := key(r)) is not None:
            groups[k].append(r)
    return groups


def high(value):
    """Sorts NULL below all values and NaN above them."""
    return (value is not None, value is not None and value != value, 0 if value is None or value != value else value)


def rank(value, values):
    return 1 + sum(high(v) > high(value) for v in values)


@cache
def key_of(sales, kind):
    """The id under which a sale counts for a dimension, or None: numbers in sort order for stores and suppliers."""
    numbers = {k: i for i, k in enumerate(sorted(sales.first[kind]), 1)}

    def key(r):
        first = sales.of(kind, r)
        own = first and Sales.keys(first)[kind]
        return own and (numbers[own] if kind in ("store", "supplier") else own)

    return key


def rows_of(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


def same(df, expected, *columns):
    assert expected and sorted(rows_of(df, *columns), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("job, kind, k", [("top_products", "product", 10), ("top_customers", "customer", 10), ("top_stores", "store", 5), ("top_suppliers", "supplier", 5)])
def test_top_by_revenue(spark, case, job, kind, k):
    folder, sales = case
    totals = {key: Totals(rows) for key, rows in group(sales.rows, key_of(sales, kind)).items()}
    order = sorted(totals, key=lambda key: (rank(totals[key].exact, [t.exact for t in totals.values()]), key))[:k]
    expected = [(key, totals[key].revenue, rank(totals[key].exact, [t.exact for t in totals.values()])) for key in order]
    assert rows_of(getattr(jobs, job)(spark, folder), f"{kind}_id", "total_revenue", "revenue_rank") == expected


def test_top_by_other_measures(spark, case):
    folder, sales = case
    sold = group(sales.rows, key_of(sales, "product"))
    first = sales.first["product"]
    measures = {
        "top_rated_products": ("rating", {p: first[p].product_rating if first[p].product_rating is not None else 0.0 for p in sold}),
        "most_reviewed_products": ("reviews", {p: first[p].product_reviews or 0 for p in sold}),
        "top_products_by_quantity": ("total_quantity", {p: Totals(rows).units for p, rows in sold.items()}),
    }
    for job, (column, values) in measures.items():
        order = sorted(values, key=lambda p: (rank(values[p], values.values()), p))[:10]
        assert repr(rows_of(getattr(jobs, job)(spark, folder), "product_id", column)) == repr([(p, values[p]) for p in order]), job
    rated = {p: r.product_rating for p, r in first.items() if r.product_rating is not None and math.isfinite(r.product_rating)}
    order = sorted(rated, key=lambda p: (rated[p], p))[:10]
    assert rows_of(jobs.lowest_rated_products(spark, folder), "product_id", "product_name", "rating") == [(p, first[p].product_name, rated[p]) for p in order]


def test_country_rankings(spark, case):
    folder, sales = case
    for job, kind, measure in (("customer_country_ranking", "customer", "members"), ("seller_country_ranking", "seller", "exact"), ("supplier_country_ranking", "supplier", "exact")):
        found = []
        for country, rows in group(sales.rows, lambda r, kind=kind: (f := sales.of(kind, r)) and (f[f"{kind}_country"],)).items():
            totals = Totals(rows)
            totals.members, totals.products = (len({key_of(sales, k)(r) for r in rows}) for k in (kind, "product"))
            found.append((shown(country[0]), totals))
        values = [getattr(t, measure) for _, t in found]
        ranks = [rank(v, values) for v in values]
        if kind == "customer":
            expected = [(c, t.members, t.orders, t.revenue, t.mean, n) for (c, t), n in zip(found, ranks)]
        else:
            expected = [(c, t.members, t.orders if kind == "seller" else t.products, t.revenue, n) for (c, t), n in zip(found, ranks)]
        rows = rows_of(getattr(jobs, job)(spark, folder))
        assert [(r[-1], r[0]) for r in rows] == sorted((r[-1], r[0]) for r in expected), job
        assert sorted(rows, key=repr) == sorted(expected, key=repr), job


def periods(sales):
    found = {}
    for (year, month), rows in group(sales.rows, lambda r: (r.sale_date.year, r.sale_date.month)).items():
        found[year, month] = rows
        found.setdefault((year, 0), []).extend(rows)
    return {p: Totals(rows) for p, rows in sorted(found.items())}


def test_periods(spark, case):
    folder, sales = case
    kind = lambda month: "monthly" if month else "yearly"
    found = periods(sales)
    assert rows_of(jobs.sales_trend(spark, folder)) == [(y, m, kind(m), t.orders, t.revenue, t.mean) for (y, m), t in found.items()]
    expected, before = [], {}
    for (y, m), t in found.items():
        last = before.get(kind(m), (None, None, None))
        change = None if None in (t.revenue, last[2]) else float(Decimal(repr(t.revenue)) - Decimal(repr(last[2])))
        expected.append((y, m, kind(m), t.revenue, *last, change, change / last[2] if change is not None and last[2] else None))
        before[kind(m)] = (y, m, t.revenue)
    same(jobs.period_comparison(spark, folder), expected)


def test_months_by_store_and_of_returning_buyers(spark, case):
    folder, sales = case
    store = key_of(sales, "store")
    months = group(sales.rows, lambda r: store(r) and (store(r), r.store_name, r.sale_date.year, r.sale_date.month))
    same(jobs.store_monthly_trend(spark, folder), [(*key, t.orders, t.revenue, t.mean) for key, rows in months.items() for t in [Totals(rows)]])
    buyers = {m: {r.customer_id for r in rows} - {0} for m, rows in group(sales.rows, lambda r: (r.sale_date.year, r.sale_date.month)).items()}
    expected, known = [], set()
    for month in sorted(buyers):
        if own := buyers[month]:
            expected.append((*month, len(own), len(own - known), len(own & known), len(own & known) / len(own)))
            known |= own
    same(jobs.repeat_customer_rate(spark, folder), expected)


def numbered(values):
    return {v: i for i, v in enumerate(sorted(values), 1)}


def test_categories(spark, case):
    folder, sales = case
    ids = numbered({r.product_category for r in sales.all if r.product_category})
    category = lambda r: (p := sales.of("product", r)) and (ids.get(p.product_category), p.product_category if p.product_category in ids else "N/A")
    found = {key: (Totals(rows), len({r.product_id for r in rows})) for key, rows in group(sales.rows, category).items()}
    values = [t.exact for t, _ in found.values()]
    same(jobs.category_revenue(spark, folder), [(*key, t.orders, t.units, n, t.revenue, rank(t.exact, values)) for key, (t, n) in found.items()])
    months = group(sales.rows, lambda r: category(r) and (r.sale_date.year, r.sale_date.month, *category(r)))
    same(jobs.category_revenue_by_month(spark, folder), [(*key, t.orders, t.units, t.revenue) for key, rows in months.items() for t in [Totals(rows)]])


def test_pet_types_and_sellers(spark, case):
    folder, sales = case
    ids = numbered({(r.customer_pet_type, r.pet_category) for r in sales.all if r.customer_pet_type})
    pair = lambda r: (r.customer_pet_type, r.pet_category)
    pets = group(sales.rows, lambda r: (c := sales.of("customer", r)) and ((ids[pair(c)], *pair(c)) if pair(c) in ids else (None, None, None)))
    found = {key: (Totals(rows), len({r.customer_id for r in rows})) for key, rows in pets.items()}
    values = [t.exact for t, _ in found.values()]
    same(jobs.revenue_by_pet_type(spark, folder), [(*key, n, t.orders, t.revenue, t.mean, rank(t.exact, values)) for key, (t, n) in found.items()])
    name = lambda s: f"{s.seller_first_name or ''} {s.seller_last_name or ''}"
    found = {(r.seller_id, name(s), shown(s.seller_country)): Totals(rows) for key, rows in group(sales.rows, key_of(sales, "seller")).items() for r in rows[:1] for s in [sales.of("seller", r)]}
    values = [t.exact for t in found.values()]
    same(jobs.revenue_by_seller(spark, folder), [(*key, t.orders, t.revenue, t.mean, rank(t.exact, values)) for key, t in found.items()])


def test_store_locations(spark, case):
    folder, sales = case
    expected = []
    for level in ("city", "country"):
        place = lambda r: (s := sales.of("store", r)) and (s.store_country, s.store_city if level == "city" else None)
        for key, rows in group(sales.rows, place).items():
            t = Totals(rows)
            expected.append((level, *key, len({key_of(sales, "store")(r) for r in rows}), t.orders, t.revenue, t.mean))
    same(jobs.store_sales_by_location(spark, folder), expected)


def test_correlation(spark, case):
    folder, sales = case
    sold = group(sales.rows, key_of(sales, "product"))
    points = [(r.product_rating, len(sold[p])) for p, r in sales.first["product"].items() if p in sold and r.product_rating is not None and math.isfinite(r.product_rating)]
    xs, ys = zip(*points)
    mx, my = sum(xs) / len(xs), sum(ys) / len(ys)
    expected = sum((x - mx) * (y - my) for x, y in points) / math.sqrt(sum((x - mx) ** 2 for x in xs) * sum((y - my) ** 2 for y in ys))
    (row,) = rows_of(jobs.rating_sales_correlation(spark, folder))
    assert row[0] == len(points) and row[1] == pytest.approx(expected, abs=1e-12)


def test_unmatched_sales(spark, case):
    folder, sales = case
    kinds = ("customer", "seller", "product", "store", "supplier")
    lost = {kind: Totals([r for r in sales.rows if key_of(sales, kind)(r) is None]) for kind in kinds}
    same(jobs.unknown_key_sales(spark, folder), [(kind, len(sales.rows), t.orders, t.revenue) for kind, t in lost.items()])
    base = {
        "mart_sales_by_product": "product", "mart_sales_by_customer": "customer", "mart_customers_by_country": "customer", "mart_sales_by_time": None,
        "mart_sales_by_store": "store", "mart_sales_by_supplier": "supplier", "mart_suppliers_by_country": "supplier", "mart_product_quality": "product",
    }
    whole = Totals(sales.rows)
    covered = {mart: Totals([r for r in sales.rows if kind is None or key_of(sales, kind)(r) is not None]) for mart, kind in base.items()}
    same(jobs.mart_revenue_reconciliation(spark, folder), [(m, t.orders, t.revenue, whole.orders, whole.revenue) for m, t in covered.items()])


def test_stored_row_counts(spark, case, tmp_path):
    folder, sales = case
    counts = {f"dim_{kind}": len(sales.first[kind]) for kind in ("customer", "seller", "product", "store", "supplier")}
    counts |= {"fact_sales": len(sales.rows), "dim_date": len({r.sale_date for r in sales.rows}), "mart_sales_by_time": len(periods(sales))}
    for kind, mart in (("product", "mart_product_quality"), ("customer", "mart_sales_by_customer"), ("store", "mart_sales_by_store")):
        counts[mart] = len(group(sales.rows, key_of(sales, kind)))
    rows = rows_of(jobs.table_row_counts(spark, folder, str(tmp_path)))
    assert len(rows) == 17 and rows == sorted(rows)
    found = {name: n for _, name, n in rows}
    assert counts == {name: found[name] for name in counts}
    marts = {name: n for _, name, n in rows_of(jobs.build_report_marts(spark, folder, str(tmp_path)))}
    assert marts == {name: n for name, n in found.items() if name.startswith("mart_")} and len(marts) == 8
