"""Independent DuckDB statements for the staging table and the audits of the raw sales.

Each constant is one self-contained statement over the raw tables
``pet_sales_a`` and ``pet_sales_b``, registered as views. DuckDB's casts are more
lenient than the parsing rules, so every cast is guarded by the rule's regular
expression.
"""

from __future__ import annotations

from pawlytics.schema import RAW_COLUMNS, RAW_TEXT_COLUMNS

_INT_RE = "' *[+-]?[0-9]+ *'"
_DOUBLE_RE = "' *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:nan)|[+-]?(?i:inf|infinity)) *'"
_DATE_RE = "'[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'"


def _int(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_INT_RE}) THEN TRY_CAST(trim({c}) AS INTEGER) END"


def _double(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_DOUBLE_RE}) THEN TRY_CAST(trim({c}) AS DOUBLE) END"


def _date(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_DATE_RE}) THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END"


_RAW_LIST = ", ".join(RAW_COLUMNS)
_ORDER = ", ".join(["id NULLS LAST", "source_rank"] + [f"{c} NULLS LAST" for c in RAW_TEXT_COLUMNS])

_TYPED = {c: c for c in RAW_TEXT_COLUMNS}
_TYPED.update(
    customer_id=f"coalesce({_int('sale_customer_id')}, 0)",
    seller_id=f"coalesce({_int('sale_seller_id')}, 0)",
    product_id=f"coalesce({_int('sale_product_id')}, 0)",
    customer_age=_int("customer_age"),
    sale_quantity=_int("sale_quantity"),
    product_reviews=_int("product_reviews"),
    product_price=_double("product_price"),
    sale_total_price=_double("sale_total_price"),
    product_rating=_double("product_rating"),
    sale_date=_date("sale_date"),
    pet_category="coalesce(pet_category, '')",
    store_city="coalesce(store_city, '')",
    supplier_city="coalesce(supplier_city, '')",
)
_SRC_ORDER = [
    "customer_id", "customer_first_name", "customer_last_name", "customer_age", "customer_email",
    "customer_country", "customer_postal_code", "customer_pet_type", "pet_category",
    "customer_pet_name", "customer_pet_breed", "seller_id", "seller_first_name", "seller_last_name",
    "seller_email", "seller_country", "seller_postal_code", "product_id", "product_name",
    "product_category", "product_price", "sale_date", "sale_quantity", "sale_total_price",
    "store_name", "store_location", "store_city", "store_state", "store_country", "store_phone",
    "store_email", "product_weight", "product_color", "product_size", "product_brand",
    "product_material", "product_description", "product_rating", "product_reviews",
    "product_release_date", "product_expiry_date", "supplier_name", "supplier_contact",
    "supplier_email", "supplier_phone", "supplier_address", "supplier_city", "supplier_country",
]
_SRC_SELECT = ",\n    ".join(["CAST(row_id AS BIGINT) AS row_id"] + [f"{_TYPED[c]} AS {c}" for c in _SRC_ORDER])

# The typed staging table, shared by the statements below.
MODEL_CTES = f"""
raw_union AS (
  SELECT 0 AS source_rank, {_RAW_LIST} FROM pet_sales_a
  UNION ALL
  SELECT 1 AS source_rank, {_RAW_LIST} FROM pet_sales_b
),
numbered AS (
  SELECT row_number() OVER (ORDER BY {_ORDER}) AS row_id, * FROM raw_union
),
src AS (
  SELECT
    {_SRC_SELECT}
  FROM numbered
)"""


def _with(body: str, extra: str = "") -> str:
    return f"WITH {MODEL_CTES}{extra}\n{body}"


TYPED_SOURCE_SQL = _with("SELECT * FROM src")

_RAW_LABELLED = f"""raw AS (
  SELECT 'A' AS source, {_RAW_LIST} FROM pet_sales_a
  UNION ALL
  SELECT 'B' AS source, {_RAW_LIST} FROM pet_sales_b
)"""

SOURCE_ROW_COUNTS_SQL = """SELECT 'postgresql' AS catalog, count(*) AS rows FROM pet_sales_a
UNION ALL SELECT 'clickhouse' AS catalog, count(*) AS rows FROM pet_sales_b"""

_PARSED = [(c, _int(c)) for c in ["sale_customer_id", "sale_seller_id", "sale_product_id", "customer_age",
                                  "sale_quantity", "product_reviews"]]
_PARSED += [(c, _double(c)) for c in ["product_price", "sale_total_price", "product_rating"]]
_PARSED += [("sale_date", _date("sale_date"))]

RAW_PARSE_AUDIT_SQL = f"WITH {_RAW_LABELLED}\n" + "\nUNION ALL\n".join(
    f"""SELECT source, '{c}' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE {c} IS NULL OR {c} = '') AS blank_rows,
       count({expr}) AS parsed_rows,
       count(*) - count(*) FILTER (WHERE {c} IS NULL OR {c} = '') - count({expr}) AS failed_rows
FROM raw GROUP BY source"""
    for c, expr in _PARSED
)

RAW_DUPLICATE_ROWS_SQL = f"""WITH {_RAW_LABELLED},
groups AS (SELECT source, count(*) AS copies FROM raw GROUP BY source, {_RAW_LIST})
SELECT source, CAST(sum(copies) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE copies > 1) AS repeated_groups, CAST(sum(copies) - count(*) AS BIGINT) AS surplus_rows
FROM groups GROUP BY source"""

UNDATED_SALES_QUARANTINE_SQL = f"""WITH {_RAW_LABELLED}
SELECT source, id, sale_date, sale_customer_id, sale_product_id, sale_total_price
FROM raw WHERE ({_date('sale_date')}) IS NULL"""

_ENTITIES = {
    "customer": ("customer_id <> 0", ["customer_id"], [
        "customer_first_name", "customer_last_name", "customer_age", "customer_email", "customer_country",
        "customer_postal_code", "customer_pet_type", "pet_category", "customer_pet_name", "customer_pet_breed"]),
    "seller": ("seller_id <> 0", ["seller_id"], [
        "seller_first_name", "seller_last_name", "seller_email", "seller_country", "seller_postal_code"]),
    "product": ("product_id <> 0", ["product_id"], [
        "product_name", "product_category", "supplier_name", "supplier_city", "product_price", "product_weight",
        "product_color", "product_size", "product_brand", "product_material", "product_description",
        "product_rating", "product_reviews", "product_release_date", "product_expiry_date"]),
    "store": ("store_name IS NOT NULL AND store_name <> ''", ["store_name", "store_city"], [
        "store_location", "store_state", "store_country", "store_phone", "store_email"]),
    "supplier": ("supplier_name IS NOT NULL AND supplier_name <> ''", ["supplier_name", "supplier_city"], [
        "supplier_contact", "supplier_email", "supplier_phone", "supplier_address", "supplier_country"]),
}


def _conflict_sql(entity: str) -> str:
    cond, keys, attrs = _ENTITIES[entity]
    distincts = " OR ".join(
        f"count(DISTINCT coalesce(CAST({a} AS VARCHAR), chr(0) || 'null')) > 1" for a in attrs
    )
    return f"""SELECT '{entity}' AS entity, count(*) AS key_count,
       count(*) FILTER (WHERE conflict) AS conflicting_keys,
       CAST(coalesce(sum(n) FILTER (WHERE conflict), 0) AS BIGINT) AS conflicting_rows
FROM (SELECT count(*) AS n, ({distincts}) AS conflict FROM src WHERE {cond} GROUP BY {", ".join(keys)})"""


ENTITY_ATTRIBUTE_CONFLICTS_SQL = _with("\nUNION ALL\n".join(_conflict_sql(e) for e in _ENTITIES))
