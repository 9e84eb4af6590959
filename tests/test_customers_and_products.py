"""Customer, product and spelling reports against plain Python over the staged sales."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import combinations
from types import SimpleNamespace

import pytest

from pawlytics import jobs
from pawlytics.operators.shares import score_by_share
from pawlytics.plans.customers import ATTRIBUTES, IN_DIMENSION
from pawlytics.plans.products import basket_pairs, suspicious_sales


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark, small_dir, odd_dir):
    """The folder, its staged sales in order, and the dated ones among them."""
    folder = small_dir if request.param == "small" else odd_dir
    rows = sorted(jobs.typed_source(spark, folder).collect(), key=lambda r: r.row_id)
    return folder, rows, [r for r in rows if r.sale_date]


def by(rows, key):
    groups = defaultdict(list)
    for r in rows:
        if k := key(r):
            groups[k].append(r)
    return groups


def same(df, expected):
    found = [tuple(r) for r in df.collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr) and found


def finite(x):
    return x if x is not None and math.isfinite(x) else None


def revenue(rows):
    known = [Decimal(repr(r.sale_total_price)) for r in rows if finite(r.sale_total_price) is not None]
    return sum(known) if known else None


def cents(amount):
    return None if amount is None else float(amount.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_best_customer_records(spark, case):
    folder, rows, _ = case
    expected = []
    for customer, own in by(rows, lambda r: r.customer_id).items():
        best = {}
        for name, column in ATTRIBUTES.items():
            counts = Counter(r[column] for r in own if r[column] not in (None, ""))  # keeps the order of first sight
            best[name] = max(counts, key=counts.get, default=None)
        changed = sum((best[a] or "") != (own[0][ATTRIBUTES[a]] or "") for a in IN_DIMENSION if a != "age")
        changed += best["age"] != own[0].customer_age
        expected.append((customer, *best.values(), len(own), changed))
    same(jobs.best_customer_records(spark, folder), expected)


def test_recover_unknown_buyers(spark, case):
    folder, rows, dated = case
    key = lambda r: (r.customer_email or "").strip(" ").lower()
    users = defaultdict(set)
    for r in rows:
        if r.customer_id > 0 and key(r):
            users[key(r)].add(r.customer_id)
    expected = []
    for r in dated:
        if r.customer_id == 0:
            own = users.get(key(r), set())
            expected.append((r.row_id, r.customer_email, r.sale_total_price, len(own), min(own) if len(own) == 1 else None))
    same(jobs.recover_unknown_buyers(spark, folder), expected)


def test_customer_segments(spark, case):
    folder, _, dated = case
    last = max(r.sale_date for r in dated)
    found = {c: ((last - max(r.sale_date for r in own)).days, len(own), revenue(own)) for c, own in by(dated, lambda r: r.customer_id).items()}
    worth = {c: (-days, orders, (total is not None, total or 0)) for c, (days, orders, total) in found.items()}
    expected = []
    for c, (days, orders, total) in found.items():
        scores = [1 + 5 * sum(other[i] < worth[c][i] for other in worth.values()) // len(worth) for i in range(3)]
        expected.append((c, days, orders, cents(total), *scores, "".join(map(str, scores))))
    same(jobs.customer_segments(spark, folder), expected)


def test_customer_activity_span(spark, case):
    folder, _, dated = case
    expected = []
    for customer, own in by(dated, lambda r: r.customer_id).items():
        months = {r.sale_date.replace(day=1) for r in own}
        expected.append((customer, min(months), max(months), len(months), cents(revenue(own))))
    same(jobs.customer_activity_span(spark, folder), expected)


def test_products_bought_together(spark, case):
    folder, _, dated = case
    baskets = defaultdict(set)
    for r in dated:
        if r.customer_id not in (0, 1) and r.product_id:
            baskets[r.customer_id, r.sale_date].add(r.product_id)
    sold = Counter(p for basket in baskets.values() for p in basket)
    together = Counter(pair for basket in baskets.values() for pair in combinations(sorted(basket), 2))
    same(jobs.products_bought_together(spark, folder), [(a, b, n, sold[a], sold[b], n * len(baskets) / (sold[a] * sold[b])) for (a, b), n in together.items()])


def test_huge_baskets_are_shared_by_blocks(spark):
    baskets = [list(range(2000, 0, -1)), [5, 3], [7], list(range(1, 12))]
    found = basket_pairs(spark.createDataFrame([(b,) for b in baskets], "products array<int>"), block=100)
    assert found.count() == 2000 * 1999 // 2 and found.where("product_a >= product_b").count() == 0
    assert {(r.product_a, r.product_b, r.baskets_together) for r in found.where("baskets_together > 1").collect()} == {
        (a, b, 3 if (a, b) == (3, 5) else 2) for a, b in combinations(range(1, 12), 2)
    }


def test_product_price_drift(spark, case):
    folder, rows, dated = case
    kept = {product: finite(own[0].product_price) for product, own in by(rows, lambda r: r.product_id).items()}
    expected = []
    for product, own in by(dated, lambda r: r.product_id).items():
        prices = [p for r in own if (p := finite(r.product_price)) is not None]
        drifted = None if kept[product] is None else sum(p != kept[product] for p in prices)
        share = drifted / len(prices) if prices and drifted is not None else None
        expected.append((product, kept[product], sorted(set(prices)), len(prices), drifted, share))
    same(jobs.product_price_drift(spark, folder), expected)


def test_merge_spelling_variants(spark, case):
    folder, rows, _ = case
    normal = lambda text: re.sub(r"[ \t\r\n]+", " ", text).strip(" ").lower()
    expected = []
    for entity in ("store", "supplier"):
        used = Counter((r[f"{entity}_name"], r[f"{entity}_city"]) for r in rows if r[f"{entity}_name"])
        numbered = dict(zip(sorted(used), range(1, len(used) + 1)))
        groups = by(used, lambda member: tuple(map(normal, member)))
        for members in groups.values():
            master = min(members, key=lambda m: (-used[m], numbered[m]))
            expected += [(entity, numbered[m], *m, used[m], numbered[master], len(members)) for m in members]
    same(jobs.merge_spelling_variants(spark, folder), expected)


def test_link_customer_accounts(spark, case):
    folder, rows, _ = case
    emails = defaultdict(set)
    for r in rows:
        if r.customer_id not in (0, 1):
            emails[r.customer_id] |= {(r.customer_email or "").strip(" ").lower()} - {""}
    people = []  # (customers, emails), joined one by one
    for customer, own in emails.items():
        linked = [p for p in people if p[1] & own]
        people = [p for p in people if not p[1] & own] + [({customer}.union(*(p[0] for p in linked)), own.union(*(p[1] for p in linked)))]
    expected = [(c, min([i for i in ids if i > 0] or ids), len(ids), len(own)) for ids, own in people for c in ids]
    same(jobs.link_customer_accounts(spark, folder), expected)


def test_suspicious_sales(spark, case):
    folder, _, dated = case
    judged = defaultdict(list)
    for sale_id, r in enumerate(dated, 1):
        if r.product_id and (r.sale_quantity or 0) > 0 and finite(r.sale_total_price) is not None:
            judged[r.product_id].append((Fraction(repr(r.sale_total_price)) / r.sale_quantity, sale_id, r))
    expected = []
    for product, own in judged.items():
        usual, _, middle = sorted(own, key=lambda x: x[:2])[(len(own) + 1) // 2 - 1]
        for price, sale_id, r in own:
            if 3 * price < usual or price > 3 * usual:
                unit, shown = (x.sale_total_price / x.sale_quantity for x in (r, middle))
                expected.append((sale_id, product, r.sale_quantity, r.sale_total_price, unit, shown))
    found = {r.sale_id: tuple(r) for r in jobs.suspicious_sales(spark, folder).collect()}
    assert found.keys() == {e[0] for e in expected}
    assert all(found[e[0]] == pytest.approx(e) for e in expected)


def test_exactly_three_times_the_usual_price_is_not_suspicious(spark):
    totals = [(0.1, 1), (0.3, 3), (0.3, 1), (0.9, 3), (0.1, 3), (0.31, 1), (-5.0, 1), (1e20, 1), (0.1, 1), (0.1, 1)]
    sales = [(i, 7, quantity, total) for i, (total, quantity) in enumerate(totals)]
    model = SimpleNamespace(fact_sales=spark.createDataFrame(sales, "sale_id long, product_id int, quantity int, total_price double"))
    assert {r.sale_id for r in suspicious_sales(model).collect()} == {5, 6, 7}


def test_scores_with_ties_and_missing_values(spark):
    values = [None] * 7 + [1] * 20 + [2] * 3 + [3] + [9] * 19
    df = spark.createDataFrame([(v,) for v in values], "v int")
    rank = lambda v: -1 if v is None else v
    for scores in (1, 5, 100):
        found = {(r.v, r.score) for r in df.select("v", score_by_share(df, "v", scores).alias("score")).collect()}
        assert found == {(v, 1 + scores * sum(rank(o) < rank(v) for o in values) // len(values)) for v in values}
    empty = df.limit(0)
    assert empty.select(score_by_share(empty, "v").alias("score")).collect() == []


def test_a_customer_with_most_sales_is_combined_before_the_shuffle(spark, small_dir):
    plan = jobs.best_customer_records(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(customer_id#\d+, attribute#\d+, value#\d+.*\n.*Aggregate.*partial_count", plan)
