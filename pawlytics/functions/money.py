"""Exact money arithmetic over double columns.

Parsed prices and totals are doubles, so summing them directly would make the
rounded results depend on summation order. Money aggregates therefore convert
each finite value to a wide decimal first, sum and average exactly, and round
half up to cents only at the end. Ranking uses the unrounded exact value, so
equal totals always tie. An amount or a sum beyond 28 integer digits stops the
job with an error, as leaving it out would falsify the totals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact working type for money: 28 integer digits and 10 decimal places.
MONEY_TYPE = "decimal(38,10)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c: Column | str) -> Column:
    """Exact decimal of a double; NaN and infinities become NULL, and an amount of 1e28 or more is an error."""
    c = _col(c)
    finite = ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    too_large = F.raise_error(F.concat(F.lit("amount out of range: "), c.cast("string"))).cast(MONEY_TYPE)
    return F.when(finite, F.coalesce(c.try_cast(MONEY_TYPE), too_large))


def total(money: Column | str) -> Column:
    """Exact sum of a group's money values, NULL when none is known; a sum out of range is an error."""
    money = _col(money)
    out_of_range = F.raise_error(F.lit("sum of amounts out of range")).cast(MONEY_TYPE)
    return F.when(F.count(money) > 0, F.coalesce(F.try_sum(money), out_of_range))


def exact_mean(sum_: Column | str, n: Column | str) -> Column:
    """Mean of ``n`` values with this exact sum, rounded half up to cents once; NULL when ``n`` is 0.

    The quotient has few decimals, so rounding it can round a second time. Then
    the sum itself lies below the half cent, and a cent is taken off again.
    """
    sum_, n = _col(sum_), _col(n).cast("decimal(18,0)")
    rounded = F.round(sum_ / n, 2).cast("decimal(18,2)")
    cent = F.lit("0.01").cast("decimal(3,2)") * F.signum(rounded).cast("decimal(1,0)")
    twice = F.abs(sum_) < (F.abs(rounded) - F.lit("0.005").cast("decimal(4,3)")) * n
    return F.when(n > 0, F.when(twice, rounded - cent).otherwise(rounded))


def cents(c: Column | str) -> Column:
    """Rounds an exact decimal half up to two places and returns it as a double."""
    return F.round(_col(c), 2).cast("double")
