"""Stores and suppliers that the dimensions hold several times under different spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawlytics.functions.parsing import non_blank
from pawlytics.plans.star import StarModel


def normal_form(text: str) -> Column:
    """Lower case, with every run of white space as one space and none at the ends. All else is kept, accents included."""
    return F.lower(F.trim(F.regexp_replace(text, r"[ \t\r\n]+", " ")))


def merge_spelling_variants(model: StarModel) -> DataFrame:
    """Every store and supplier with the master of its group: the variant on most staged sales, the smallest id on a tie."""
    found = None
    for entity in ("store", "supplier"):
        name, city = f"{entity}_name", f"{entity}_city"
        used = model.rows.where(non_blank(name)).groupBy(F.col(name).alias("name"), F.col(city).alias("city")).agg(F.count("*").alias("source_rows"))
        members = model.table(f"dim_{entity}").select(F.col(f"{entity}_id").alias("member_id"), "name", "city")
        own = members.join(used, ["name", "city"]).withColumn("entity", F.lit(entity))
        found = own if found is None else found.unionByName(own)
    group = Window.partitionBy("entity", normal_form("name"), normal_form("city"))
    master = F.max(F.struct("source_rows", (-F.col("member_id")).alias("id"))).over(group)
    return found.select(
        "entity", "member_id", "name", "city", "source_rows", (-master["id"]).alias("master_id"), F.count("*").over(group).alias("group_size")
    )
