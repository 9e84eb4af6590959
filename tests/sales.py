"""Staged sales in plain Python, with the first row of each customer, seller, product, store and supplier."""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal


def cents(amount):
    return None if amount is None else float(amount.quantize(Decimal("0.01"), ROUND_HALF_UP))


class Sales:
    """Dated sales, each with the first row of its customer, seller, product, store and supplier."""

    def __init__(self, rows):
        rows = sorted(rows, key=lambda r: r["row_id"])
        self.all, self.first = rows, defaultdict(dict)
        for r in rows:
            for kind, key in self.keys(r).items():
                if key is not None:
                    self.first[kind].setdefault(key, r)
        self.rows = [r for r in rows if r["sale_date"] is not None]

    @staticmethod
    def keys(r):
        named = lambda kind: (r[f"{kind}_name"], r[f"{kind}_city"]) if r[f"{kind}_name"] else None
        own = {k: r[f"{k}_id"] or None for k in ("customer", "seller", "product")}
        return own | {"store": named("store"), "supplier": named("supplier")}

    def of(self, kind, r):
        """The first row of the sale's customer, product and so on; the supplier is that of the product."""
        if kind == "supplier":
            r = self.of("product", r)
        return r and self.first[kind].get(self.keys(r)[kind])

    def totals(self, key):
        """Sorted (key, sales, revenue, mean) of the sales for which ``key`` gives one."""
        groups = defaultdict(list)
        for r in self.rows:
            if (k := key(r)) is not None:
                groups[k].append(r["sale_total_price"])
        out = []
        for k, prices in groups.items():
            known = [Decimal(repr(p)) for p in prices if p is not None and math.isfinite(p)]
            total = sum(known) if known else None
            out.append((*k, len(prices), cents(total), cents(total / len(known)) if known else None))
        return sorted(out, key=repr)


def shown(value):
    return "Unknown" if value is None else value
