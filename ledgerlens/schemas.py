"""Declared schemas of the raw inputs, the typed claim lists and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw sales tables as they arrive.
PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("category", T.StringType()),
])
CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("email_address", T.StringType()),
    T.StructField("country", T.StringType()),
])
SALES_TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("purchase_date", T.DateType()),
    T.StructField("quantity_purchased", T.IntegerType()),
])
SHIPPING_DETAILS = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("shipping_date", T.DateType()),
    T.StructField("shipping_address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
])

# Raw loan applications: text exactly as received.
LOAN_APPLICATIONS_RAW = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("application_date", T.StringType()),
    T.StructField("contracts", T.StringType()),
])

RAW_TABLES: dict[str, T.StructType] = {
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "sales_transactions": SALES_TRANSACTIONS,
    "shipping_details": SHIPPING_DETAILS,
    "loan_applications": LOAN_APPLICATIONS_RAW,
}

# The six claim fields, in the order they are reported.
CLAIM_FIELDS = ("claim_id", "claim_date", "contract_date", "bank", "summa", "loan_summa")

RAW_CLAIM = T.StructType([T.StructField(name, T.StringType()) for name in CLAIM_FIELDS])
RAW_CLAIMS = T.ArrayType(RAW_CLAIM)

TYPED_CLAIM = T.StructType([
    T.StructField("claim_id", T.StringType()),
    T.StructField("claim_date", T.DateType()),
    T.StructField("contract_date", T.DateType()),
    T.StructField("bank", T.StringType()),
    T.StructField("summa", T.DoubleType()),
    T.StructField("loan_summa", T.DoubleType()),
])
TYPED_CLAIMS = T.ArrayType(TYPED_CLAIM)

APPLICATIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("application_date", T.TimestampNTZType()),
    T.StructField("contracts", TYPED_CLAIMS),
])

# Warehouse declaration: (table, [(column, SQL type, not null)]). Text limits are VARCHAR(n),
# which Spark enforces on insert.
WAREHOUSE_COLUMNS: dict[str, list[tuple[str, str, bool]]] = {
    "customers": [
        ("customer_id", "bigint", True),
        ("customer_name", "varchar(255)", False),
        ("email_address", "varchar(255)", False),
        ("country", "varchar(100)", False),
    ],
    "products": [
        ("product_id", "bigint", True),
        ("product_name", "varchar(255)", False),
        ("price", "decimal(10,2)", False),
        ("category", "varchar(100)", False),
    ],
    "sales_transactions": [
        ("transaction_id", "bigint", True),
        ("customer_id", "bigint", False),
        ("product_id", "bigint", False),
        ("purchase_date", "date", False),
        ("quantity_purchased", "int", False),
    ],
    "shipping_details": [
        ("transaction_id", "bigint", True),
        ("shipping_date", "date", False),
        ("shipping_address", "varchar(255)", False),
        ("city", "varchar(100)", False),
        ("country", "varchar(100)", False),
    ],
}

# Key column of each warehouse table, and the date that routes fact rows to month partitions.
WAREHOUSE_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "sales_transactions": "transaction_id",
    "shipping_details": "transaction_id",
}
MONTH_ROUTING_DATE = {
    "sales_transactions": "purchase_date",
    "shipping_details": "shipping_date",
}
# Layout column added to the fact tables; holds 'yyyy-MM' or 'extra'.
PARTITION_COLUMN = "month_partition"
