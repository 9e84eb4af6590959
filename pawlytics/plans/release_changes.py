"""What a new release changes in the dimensions: members added, removed and changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawlytics.sinks.warehouse import Releases

#: By dimension: the columns that identify a member in every release.
MEMBERS = {
    "dim_pet_type": ["pet_type", "pet_category"],
    "dim_seller": ["seller_id"],
    "dim_customer": ["customer_id"],
    "dim_product_category": ["category_name"],
    "dim_supplier": ["name", "city"],
    "dim_store": ["name", "city"],
    "dim_date": ["full_date"],
    "dim_product": ["product_id"],
}
#: Keys that every build numbers anew, with the dimension that explains them.
NUMBERED = {
    "pet_type_id": "dim_pet_type",
    "category_id": "dim_product_category",
    "supplier_id": "dim_supplier",
    "store_id": "dim_store",
    "date_id": "dim_date",
}


def members(releases: Releases, dimension: str, age: int = 0) -> DataFrame:
    """The members of a dimension in a release: ``member`` (what identifies it) and ``details`` (all else).

    Numbered keys are left out of a dimension's own columns, and references to
    other dimensions are replaced by what identifies the member that they mean.
    """
    table = releases.read("star", dimension, age)
    for key, other in NUMBERED.items():
        if key not in table.columns:
            continue
        if other != dimension:
            meant = releases.read("star", other, age).select(key, F.struct(*MEMBERS[other]).alias(f"{key}_means"))
            table = table.join(meant, key, "left")
        table = table.drop(key)
    details = [c for c in table.columns if c not in MEMBERS[dimension]]
    return table.select(F.struct(*MEMBERS[dimension]).alias("member"), F.struct(F.lit(1).alias("held"), *details).alias("details"))


def release_changes(releases: Releases) -> DataFrame:
    """Per dimension, how many members the current release adds, removes, changes and leaves as they were.

    Values are compared exactly; NULL equals NULL but not ``''``, and NaN equals NaN.
    """

    def compared(dimension: str) -> DataFrame:
        now = members(releases, dimension).select("member", F.col("details").alias("now"), F.lit(None).alias("before"))
        before = members(releases, dimension, age=1).select("member", F.lit(None).alias("now"), F.col("details").alias("before"))
        both = now.unionByName(before).groupBy("member").agg(F.max("now").alias("now"), F.max("before").alias("before"))
        kinds = {
            "added_rows": F.col("before").isNull(),
            "removed_rows": F.col("now").isNull(),
            "changed_rows": F.col("now") != F.col("before"),
            "unchanged_rows": F.col("now") == F.col("before"),
        }
        return both.agg(*[F.count_if(kind).alias(name) for name, kind in kinds.items()]).select(F.lit(dimension).alias("table_name"), *kinds)

    return reduce(DataFrame.unionByName, map(compared, MEMBERS))
