"""Property test: the Spark parse rules agree with a plain-Python statement of the same rules."""

from __future__ import annotations

import datetime
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from pawlytics.functions.parsing import parse_date, parse_double, parse_int

INT_RE = re.compile(r" *[+-]?[0-9]+ *")
DOUBLE_RE = re.compile(r" *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan)|[+-]?(?i:inf|infinity)) *")
DATE_RE = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})")


def py_int(s):
    if s is None or not INT_RE.fullmatch(s):
        return None
    v = int(s.strip())
    return v if -(2**31) <= v < 2**31 else None


def py_double(s):
    if s is None or not DOUBLE_RE.fullmatch(s):
        return None
    return float(s.strip())


def py_date(s):
    m = DATE_RE.fullmatch(s) if s is not None else None
    if not m:
        return None
    month, day, year = (int(g) for g in m.groups())
    try:
        return datetime.date(year, month, day)
    except ValueError:
        return None


pieces = st.sampled_from(
    ["0", "1", "7", "12", "99999999999", "2147483647", "2147483648", "-", "+", ".", "e", "E", " ",
     "/", "2/", "29/", "2020", "0021", "nan", "Inf", "Infinity", "x", "１", "1e2", "$", ","]
)
texts = st.lists(pieces, max_size=5).map("".join)


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@settings(max_examples=4, deadline=None)
@given(st.lists(st.one_of(st.none(), texts), min_size=150, max_size=250))
def test_rules_match_plain_python(spark, values):
    # Dates with year 0000 have no Python date; leave them out of the comparison.
    values = [v for v in values if v is None or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/0000", v)]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", parse_int("v").alias("i"), parse_double("v").alias("d"), parse_date("v").alias("t")).collect()
    for r in rows:
        assert r["i"] == py_int(r["v"]), r
        assert same(r["d"], py_double(r["v"])), r
        assert r["t"] == py_date(r["v"]), r
