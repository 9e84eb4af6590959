"""Revenue forecast per product category, with a test on the latest year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawlytics.plans.reports import category_revenue_by_month
from pawlytics.plans.star import StarModel

YEAR = 12
HISTORY = 5 * YEAR  # months: the tested year, the one that chooses its method, and three years before that


def _median(values: Column, size: int) -> Column:
    ordered = F.array_sort(values)
    return (ordered[(size - 1) // 2] + ordered[size // 2]) / 2


def _year_ahead(series: Column, start: int) -> Column:
    """Forecasts of the twelve months from place ``start`` of ``series``, from the months before it.

    Three methods compete: the same month a year earlier, its median over three
    years, and the median month of the last year. The one that would have
    forecast the year before ``start`` best is used.
    """

    def methods(start: int) -> list[Column]:
        earlier = lambda years: F.slice(series, start - years * YEAR + 1, YEAR)
        months = F.sequence(F.lit(0), F.lit(YEAR - 1))
        season = F.transform(months, lambda m: _median(F.array(*[F.get(earlier(years), m) for years in (1, 2, 3)]), 3))
        return [season, F.array_repeat(_median(earlier(1), YEAR), YEAR), earlier(1)]

    known = F.slice(series, start - YEAR + 1, YEAR)
    tried = []
    for place, (before, now) in enumerate(zip(methods(start - YEAR), methods(start), strict=True)):
        error = F.aggregate(F.zip_with(before, known, lambda f, a: F.abs(f - a)), F.lit(0.0), lambda s, e: s + e)
        tried.append(F.struct(error.alias("error"), F.lit(place).alias("place"), now.alias("forecast")))
    return F.array_min(F.array(*tried))["forecast"]


def revenue_forecast(model: StarModel) -> DataFrame:
    """Revenue of each product category in the last 12 months, beside a forecast made without them, and in the next 12.

    Sales are first added up per category and month, so the forecast itself
    works on one short series for each category. Months without sales count as 0.
    """
    last_day = model.rows.agg(F.max("sale_date")).first()[0]
    last = last_day.year * YEAR + last_day.month - 1 if last_day else 0
    month = F.col("year") * YEAR + F.col("month") - 1
    recent = F.when(month > last - HISTORY, F.struct(month, F.coalesce("total_revenue", F.lit(0.0))))
    found = category_revenue_by_month(model).groupBy("category_id", "category_name").agg(F.map_from_entries(F.collect_list(recent)).alias("months"))
    series = F.transform(F.sequence(F.lit(last - HISTORY + 1), F.lit(last)), lambda m: F.coalesce(F.try_element_at("months", m), F.lit(0.0)))
    found = found.select("category_id", "category_name", series.alias("series"))
    tested, future = (_year_ahead(F.col("series"), start) for start in (HISTORY - YEAR, HISTORY))
    found = found.select("category_id", "category_name", F.slice("series", -YEAR, YEAR).alias("actual"), F.concat(tested, future).alias("forecasts"))
    found = found.select("category_id", "category_name", "actual", F.posexplode("forecasts").alias("place", "forecast_revenue"))
    month = F.col("place") + (last - YEAR + 1)
    return found.select(
        "category_id", "category_name", F.floor(month / YEAR).cast("int").alias("year"), (month % YEAR + 1).alias("month"),
        F.when(F.col("place") < YEAR, "test").otherwise("future").alias("kind"), F.get("actual", F.col("place")).alias("actual_revenue"),
        F.round("forecast_revenue", 2).alias("forecast_revenue"),
    )
