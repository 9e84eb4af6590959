"""Typed staging table ``src``: both raw sources, numbered and parsed once.

Every later table reads ``src``. Rows are numbered 1..n (``row_id``) by raw
``id`` (NULL last), then source A before B, then the remaining raw columns in
declared order (code-point order, NULL last). The order is total up to rows
that are exact copies, so the numbering is repeatable and does not depend on
how the input was split or shuffled.

Text passes through unchanged: source A's NULL stays NULL and source B's
``''`` stays ``''``. Numbers and the sale date are parsed by the tolerant
parsers; the three natural keys default to 0 (unknown) and the three text
join columns default to ``''``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawlytics.functions.parsing import parse_date, parse_double, parse_int
from pawlytics.operators.lineage import materialize
from pawlytics.operators.numbering import number_rows
from pawlytics.operators.packing import pack, unpack
from pawlytics.schema import RAW_TEXT_COLUMNS, SOURCE_A, SRC_COLUMNS
from pawlytics.sources.tables import union_sources


def typed_columns() -> dict[str, Column]:
    """Expressions of the typed staging columns (all but ``row_id``) over raw columns."""
    passthrough = {c: F.col(c) for c in RAW_TEXT_COLUMNS}
    typed = dict(passthrough)
    typed.update(
        customer_id=F.coalesce(parse_int("sale_customer_id"), F.lit(0)),
        seller_id=F.coalesce(parse_int("sale_seller_id"), F.lit(0)),
        product_id=F.coalesce(parse_int("sale_product_id"), F.lit(0)),
        customer_age=parse_int("customer_age"),
        sale_quantity=parse_int("sale_quantity"),
        product_reviews=parse_int("product_reviews"),
        product_price=parse_double("product_price"),
        sale_total_price=parse_double("sale_total_price"),
        product_rating=parse_double("product_rating"),
        sale_date=parse_date("sale_date"),
        pet_category=F.coalesce(F.col("pet_category"), F.lit("")),
        store_city=F.coalesce(F.col("store_city"), F.lit("")),
        supplier_city=F.coalesce(F.col("supplier_city"), F.lit("")),
    )
    return typed


def typed_projection(extra: tuple[str, ...] = ()) -> list[Column]:
    """Select list producing the ``src`` columns (``row_id`` must already exist)."""
    typed = typed_columns()
    cols = [F.col("row_id").cast("long").alias("row_id")]
    cols += [typed[c].alias(c) for c in SRC_COLUMNS[1:]]
    return cols + [F.col(c) for c in extra]


# Raw values that define the staging order, carried by unnumbered staged rows: id, source, and all texts in one.
STAGED_ORDER_COLUMNS = ["_o_id", "_source_rank", "_o_texts"]


def staged_order() -> list[Column]:
    """The staging order over the raw values carried by ``staged_rows``."""
    return [F.col("_o_id").asc_nulls_last(), F.col("_source_rank").asc(), F.col("_o_texts").asc()]


def _source_rank() -> Column:
    return F.when(F.col("source") == SOURCE_A, 0).otherwise(1).alias("_source_rank")


def staged_rows(raw_a: DataFrame, raw_b: DataFrame) -> DataFrame:
    """Typed staging rows without ``row_id``, carrying the raw values of the staging order.

    Choosing a key's first row needs only the staging order, not the numbers
    themselves, so dimensions and marts built over these rows skip the global
    numbering; Catalyst prunes the carried raw values wherever no order is used.
    """
    typed = typed_columns()
    return union_sources(raw_a, raw_b).select(
        *[typed[c].alias(c) for c in SRC_COLUMNS[1:]], F.col("id").alias("_o_id"), _source_rank(), pack(RAW_TEXT_COLUMNS).alias("_o_texts")
    )


def packed_rows(raw: DataFrame, *more: Column | str) -> DataFrame:
    """Raw rows with their source label as the values of the staging order, and ``more`` columns."""
    return raw.select(*more, F.col("id").alias("_o_id"), _source_rank(), pack(RAW_TEXT_COLUMNS).alias("_o_texts"))


def typed_rows(packed: DataFrame) -> DataFrame:
    """The ``src`` columns of ``packed_rows`` that have a ``row_id``."""
    return unpack(packed.select("row_id", "_o_texts"), "_o_texts", RAW_TEXT_COLUMNS).select(*typed_projection())


def number_packed(packed: DataFrame, keep: Callable[[DataFrame], DataFrame] = materialize) -> DataFrame:
    """Builds ``src`` from ``packed_rows``; ``keep`` is that of ``number_rows``."""
    return typed_rows(number_rows(packed.select(*STAGED_ORDER_COLUMNS), staged_order(), "row_id", keep))


def typed_source(raw_a: DataFrame, raw_b: DataFrame, keep: Callable[[DataFrame], DataFrame] = materialize) -> DataFrame:
    """Builds ``src`` from the raw source-A and source-B tables."""
    return number_packed(packed_rows(union_sources(raw_a, raw_b)), keep)
