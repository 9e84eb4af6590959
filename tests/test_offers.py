"""Offers over large tables: how far lists are copied, and offers merged while a task goes on."""

from __future__ import annotations

import random

import pyarrow as pa

from pawlytics.operators import offers


def test_a_long_list_goes_to_few_tasks_of_a_large_table():
    assert offers.share_count(different=220_000, entries=8_000_000, block=512) <= 16
    assert offers.share_count(different=3, entries=9, block=512) == 1


def test_offers_merged_on_the_way_are_the_best_of_all(monkeypatch):
    rnd = random.Random(4)
    lists = [sorted(rnd.sample(range(1, 60), rnd.randint(1, 25))) for _ in range(80)]
    items = pa.array(lists, pa.list_(pa.int32()))
    table = pa.table({"owner": pa.array(range(80), pa.int32()), "items": items, "reasons": items})
    sold = pa.table({"item": pa.array(range(1, 60), pa.int32()), "owners": pa.array([sum(i in own for own in lists) for i in range(1, 60)], pa.int64())})
    at_once = offers._offers(table, sold, 4)
    monkeypatch.setattr(offers, "OFFERS", 100)
    assert offers._offers(table, sold, 4).equals(at_once) and at_once.num_rows == 320
