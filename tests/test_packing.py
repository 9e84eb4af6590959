"""Packed texts sort as their columns do, and come back as they were."""

from __future__ import annotations

import random

from pawlytics.operators.packing import pack, unpack


def test_packed_texts_sort_as_their_columns_and_come_back(spark):
    rnd = random.Random(3)
    # Made-up texts of the characters that packing itself uses, beside plain ones.
    signs = ["", "a", "b", "\x00", "\x01", "\x02", "\x03", "é", "￿", "\U0010ffff"]
    text = lambda: None if rnd.random() < 0.2 else "".join(rnd.choices(signs, k=rnd.randint(0, 4)))
    data = [(i, text(), text(), text()) for i in range(3000)]
    columns = ["x", "y", "z"]
    packed = spark.createDataFrame(data, "n int, x string, y string, z string").select("n", pack(columns).alias("p"))
    assert sorted(map(tuple, unpack(packed, "p", columns).select("n", *columns).collect())) == data
    rows = {n: texts for n, *texts in data}
    place = lambda row: [(t is None, (t or "").encode()) for t in row]
    assert [rows[r.n] for r in packed.orderBy("p").collect()] == sorted(rows.values(), key=place)
