"""The tolerant parse rules on made-up text values, including odd ones."""

from __future__ import annotations

import datetime
import math


from pyspark.sql import functions as F

from pawlytics.functions.money import cents, exact_mean, to_money, total
from pawlytics.functions.parsing import full_name, parse_date, parse_double, parse_int


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_parse_int(spark):
    cases = {
        " 7 ": 7, "42": 42, "-3": -3, "+5": 5, "007": 7, "0": 0, "2147483647": 2147483647,
        "99999999999": None, "1.5": None, "7.0": None, "1e2": None, "1_000": None, "n/a": None,
        "#REF!": None, "": None, " ": None, "５６": None, "1.2k": None, None: None,
    }
    got = dict(one_column(spark, list(cases)).select("v", parse_int("v").alias("p")).collect())
    assert got == cases


def test_parse_double(spark):
    cases = {
        "12.50": 12.5, " 9.99 ": 9.99, "1e2": 100.0, "-20.00": -20.0, "2.": 2.0, ".5": 0.5, "12.345": 12.345,
        "Infinity": math.inf, "-inf": -math.inf, "$12.50": None, "12,50": None, "1,204.10": None,
        "free": None, "oops": None, "1.5d": None, "4,5": None, "": None, None: None,
    }
    got = dict(one_column(spark, list(cases)).select("v", parse_double("v").alias("p")).collect())
    assert got == cases
    nan = one_column(spark, ["NaN"]).select(parse_double("v")).first()[0]
    assert math.isnan(nan)


def test_parse_date(spark):
    cases = {
        "3/7/2021": datetime.date(2021, 3, 7), "03/07/2021": datetime.date(2021, 3, 7),
        "12/31/2022": datetime.date(2022, 12, 31), "2/29/2020": datetime.date(2020, 2, 29),
        "2/30/2021": None, "13/1/2022": None, "2021-03-07": None, "3/7/21": None, " 3/7/2021": None,
        "3/7/2021 10:00": None, "tomorrow": None, "": None, None: None,
    }
    got = dict(one_column(spark, list(cases)).select("v", parse_date("v").alias("p")).collect())
    assert got == cases


def test_money_is_exact_and_rounds_half_up(spark):
    df = spark.createDataFrame([("g", 0.1), ("g", 0.2), ("g", 0.005), ("h", None), ("h", float("nan")),
                                ("k", 1.005), ("m", 12.345), ("m", 12.345)], "g string, x double")
    out = dict(
        df.groupBy("g").agg(cents(total(to_money("x"))).alias("s")).select("g", "s").collect()
    )
    assert out == {"g": 0.31, "h": None, "k": 1.01, "m": 24.69}
    means = dict(df.groupBy("g").agg(cents(exact_mean(total(to_money("x")), F.count(to_money("x")))).alias("a")).collect())
    assert means["m"] == 12.35 and means["h"] is None


def test_full_name_keeps_the_space(spark):
    df = spark.createDataFrame([("Ann", "Lee"), (None, "Kim"), ("Bo", None), (None, None)], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == ["Ann Lee", " Kim", "Bo ", " "]


def test_scale_settings_grow_with_input():
    from pawlytics.session import scale_settings

    small = scale_settings(100 * 1024 * 1024, cores=8)
    huge = scale_settings(100 * 1024**4, cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(huge["spark.sql.shuffle.partitions"]) == 100 * 2048
