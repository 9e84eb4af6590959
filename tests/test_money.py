"""Exact money: one rounding, and errors instead of lost amounts."""

import pytest
from pyspark.sql import functions as F

from pawlytics.functions.money import cents, exact_mean, to_money, total
from pawlytics.functions.parsing import parse_double, parse_int


def test_means_are_rounded_once(spark):
    prices = spark.range(20_001).select(F.when(F.col("id") < 10_000, 10.01).otherwise(10.0).alias("p"))
    for sign, expected in ((1, 10.0), (-1, -10.0)):
        money = to_money(F.col("p") * sign)
        row = prices.agg(total(money).alias("s"), F.count(money).alias("n")).select(cents(exact_mean("s", "n")).alias("m"))
        assert row.first().m == expected
    assert spark.sql("select 0.01BD s, 2L n").select(cents(exact_mean("s", "n")).alias("m")).first().m == 0.01


def test_amounts_out_of_range_are_errors(spark):
    with pytest.raises(Exception, match="out of range"):
        spark.sql("select 1e28D p").agg(total(to_money("p"))).collect()
    with pytest.raises(Exception, match="out of range"):
        spark.range(20).select(F.lit(9e27).alias("p")).agg(total(to_money("p"))).collect()
    assert spark.sql("select double('NaN') p").agg(total(to_money("p"))).first()[0] is None


def test_numbers_before_a_line_feed_are_no_numbers(spark):
    row = spark.createDataFrame([("12\n", " 12 ")], "a string, b string").select(parse_int("a"), parse_double("a"), parse_int("b")).first()
    assert tuple(row) == (None, None, 12)
