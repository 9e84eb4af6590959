"""Record layouts of the raw sales sources and of the typed staging table.

A raw sale record has 50 columns: an integer ``id`` and 49 text columns, in
the order below. Both databases and the CSV export files use this layout, so
the union of the sources lines up by name and by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 50 columns of a raw sale record, in their declared order.
RAW_COLUMNS = [
    "id",
    "customer_first_name",
    "customer_last_name",
    "customer_age",
    "customer_email",
    "customer_country",
    "customer_postal_code",
    "customer_pet_type",
    "customer_pet_name",
    "customer_pet_breed",
    "seller_first_name",
    "seller_last_name",
    "seller_email",
    "seller_country",
    "seller_postal_code",
    "product_name",
    "product_category",
    "product_price",
    "product_quantity",
    "sale_date",
    "sale_customer_id",
    "sale_seller_id",
    "sale_product_id",
    "sale_quantity",
    "sale_total_price",
    "store_name",
    "store_location",
    "store_city",
    "store_state",
    "store_country",
    "store_phone",
    "store_email",
    "pet_category",
    "product_weight",
    "product_color",
    "product_size",
    "product_brand",
    "product_material",
    "product_description",
    "product_rating",
    "product_reviews",
    "product_release_date",
    "product_expiry_date",
    "supplier_name",
    "supplier_contact",
    "supplier_email",
    "supplier_phone",
    "supplier_address",
    "supplier_city",
    "supplier_country",
]

RAW_TEXT_COLUMNS = RAW_COLUMNS[1:]

RAW_SCHEMA = T.StructType(
    [T.StructField("id", T.IntegerType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in RAW_TEXT_COLUMNS]
)

# Raw columns parsed by the staging step, grouped by the rule that parses them.
INT_COLUMNS = [
    "sale_customer_id",
    "sale_seller_id",
    "sale_product_id",
    "customer_age",
    "sale_quantity",
    "product_reviews",
]
DOUBLE_COLUMNS = ["product_price", "sale_total_price", "product_rating"]
DATE_COLUMNS = ["sale_date"]

# Source labels: the row-store database holds source A, the column store B.
SOURCE_A = "A"
SOURCE_B = "B"

# Columns of the typed staging table ``src``, in order.
SRC_COLUMNS = [
    "row_id",
    "customer_id",
    "customer_first_name",
    "customer_last_name",
    "customer_age",
    "customer_email",
    "customer_country",
    "customer_postal_code",
    "customer_pet_type",
    "pet_category",
    "customer_pet_name",
    "customer_pet_breed",
    "seller_id",
    "seller_first_name",
    "seller_last_name",
    "seller_email",
    "seller_country",
    "seller_postal_code",
    "product_id",
    "product_name",
    "product_category",
    "product_price",
    "sale_date",
    "sale_quantity",
    "sale_total_price",
    "store_name",
    "store_location",
    "store_city",
    "store_state",
    "store_country",
    "store_phone",
    "store_email",
    "product_weight",
    "product_color",
    "product_size",
    "product_brand",
    "product_material",
    "product_description",
    "product_rating",
    "product_reviews",
    "product_release_date",
    "product_expiry_date",
    "supplier_name",
    "supplier_contact",
    "supplier_email",
    "supplier_phone",
    "supplier_address",
    "supplier_city",
    "supplier_country",
]

# Sort keys under which each stored table is written.
SORT_KEYS = {
    "src": ["row_id"],
    "dim_pet_type": ["pet_type_id"],
    "dim_seller": ["seller_id"],
    "dim_customer": ["customer_id"],
    "dim_product_category": ["category_id"],
    "dim_supplier": ["supplier_id"],
    "dim_store": ["store_id"],
    "dim_date": ["date_id"],
    "dim_product": ["product_id"],
    "fact_sales": ["sale_id"],
    # Ranks repeat on ties, so the entity key follows the rank to keep a heavily
    # tied rank from landing in one range partition.
    "mart_sales_by_product": ["revenue_rank", "product_id"],
    "mart_sales_by_customer": ["revenue_rank", "customer_id"],
    "mart_customers_by_country": ["country_rank", "country"],
    "mart_sales_by_time": ["year", "month"],
    "mart_sales_by_store": ["revenue_rank", "store_id"],
    "mart_sales_by_supplier": ["revenue_rank", "supplier_id"],
    "mart_suppliers_by_country": ["country_rank", "supplier_country"],
    "mart_product_quality": ["rating_rank", "product_id"],
}

DIMENSIONS = [
    "dim_pet_type",
    "dim_seller",
    "dim_customer",
    "dim_product_category",
    "dim_supplier",
    "dim_store",
    "dim_date",
    "dim_product",
]
MODEL_TABLES = DIMENSIONS + ["fact_sales"]
MARTS = [
    "mart_sales_by_product",
    "mart_sales_by_customer",
    "mart_customers_by_country",
    "mart_sales_by_time",
    "mart_sales_by_store",
    "mart_sales_by_supplier",
    "mart_suppliers_by_country",
    "mart_product_quality",
]
