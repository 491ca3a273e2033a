"""Data-quality checks for the warehouse: orphan keys, key/not-null/length rules, repeated keys.

Every check aggregates before it reports: keys are counted where they are read, so a key held by a
third of the rows is shuffled a few times only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlens import schemas

# Text limits of the warehouse columns, in characters.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "customers": {"customer_name": 255, "email_address": 255, "country": 100},
    "products": {"product_name": 255, "category": 100},
    "shipping_details": {"shipping_address": 255, "city": 100, "country": 100},
    "sales_transactions": {},
}
# Keys that meet in one task, at most, when references are checked.
KEYS_PER_TASK = 2_000_000
# Tables whose key must be unique (the dimensions).
UNIQUE_KEY_TABLES = ("customers", "products")


def _count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = batch.column(0).value_counts()
        yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["key", "n"])


def orphan_keys(referencing: DataFrame, column: str, referenced: DataFrame,
                referenced_column: str) -> DataFrame:
    """Non-null values of ``referencing.column`` absent from ``referenced.referenced_column``,
    with the number of referencing rows holding each.

    Keys are mostly unique, so a task that gathered all of its keys would need memory in
    proportion to the table. They are counted batch by batch instead, and both sides meet in as
    many tasks as their rows need.
    """
    def counted(df: DataFrame, name: str) -> DataFrame:
        keys = df.where(F.col(name).isNotNull()).select(F.col(name).alias("key"))
        return keys.mapInArrow(_count_values, StructType([keys.schema["key"], StructField("n", LongType())]))

    tasks = max(referencing.sparkSession.sparkContext.defaultParallelism,
                math.ceil((referencing.count() + referenced.count()) / KEYS_PER_TASK))
    return (counted(referencing, column).withColumn("held", F.lit(False))
            .unionByName(counted(referenced, referenced_column).withColumn("held", F.lit(True)))
            .repartition(tasks, "key").groupBy("key").agg(F.sum("n").alias("row_count"), F.max("held").alias("held"))
            .where("not held")
            .select(F.col("key").cast(referencing.schema[column].dataType).alias(column), "row_count"))


def foreign_key_orphans(sales: DataFrame, products: DataFrame, customers: DataFrame,
                        shipping: DataFrame) -> DataFrame:
    checks = [
        ("sales_transactions", "customer_id", sales, customers, "customer_id"),
        ("sales_transactions", "product_id", sales, products, "product_id"),
        ("shipping_details", "transaction_id", shipping, sales, "transaction_id"),
    ]
    parts = [orphan_keys(ref, col, dim, dim_col).select(
        F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
        F.col(col).cast("bigint").alias("key_value"), "row_count")
        for table, col, ref, dim, dim_col in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _row_rule_violations(table: str, df: DataFrame, key: str,
                         limits: Mapping[str, int]) -> DataFrame:
    """null_key and too_long findings of one table, from a single pass over its rows."""
    findings = [F.when(F.col(key).isNull(), F.struct(F.lit("null_key").alias("rule"),
                                                     F.lit(key).alias("column_name")))]
    for column, limit in limits.items():
        findings.append(F.when(F.char_length(column) > limit,
                               F.struct(F.lit("too_long").alias("rule"),
                                        F.lit(column).alias("column_name"))))
    exploded = (df.select(F.col(key).cast("decimal(38,0)").cast("string").alias("key_value"),
                          F.explode(F.filter(F.array(*findings), lambda x: x.isNotNull()))
                          .alias("v"))
                .select("key_value", "v.rule", "v.column_name"))
    return (exploded.groupBy("rule", "column_name", "key_value")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table).alias("table_name"), "rule", "column_name", "key_value",
                    "row_count"))


def _duplicate_keys(table: str, df: DataFrame, key: str) -> DataFrame:
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") >= 2)
            .select(F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("rule"),
                    F.lit(key).alias("column_name"),
                    F.col(key).cast("decimal(38,0)").cast("string").alias("key_value"),
                    "row_count"))


def constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows breaking the warehouse rules before they are written.

    Rules: ``null_key`` (null key column), ``duplicate_key`` (dimension key held by two or more
    rows; fact ids may repeat) and ``too_long`` (text over its declared length). One row per
    (table_name, rule, column_name, key_value) with the number of rows concerned.
    """
    parts = []
    for table, df in tables.items():
        key = schemas.WAREHOUSE_KEYS[table]
        parts.append(_row_rule_violations(table, df, key, TEXT_LIMITS.get(table, {})))
        if table in UNIQUE_KEY_TABLES:
            parts.append(_duplicate_keys(table, df, key))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_rows_by_key(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Keys held by two or more rows: ``row_count`` rows and ``distinct_rows`` distinct tuples of
    ``columns`` (null equal to null), so 1 means exact copies.

    Two-level aggregation: rows are first counted per (key, tuple), which collapses copies
    map-side, then per key.
    """
    per_tuple = df.groupBy(key, *columns).agg(F.count(F.lit(1)).alias("n"))
    return (per_tuple.groupBy(key)
            .agg(F.sum("n").cast("bigint").alias("row_count"),
                 F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
            .where(F.col("row_count") >= 2))


FOREIGN_KEY_ORPHANS_SQL = """
SELECT 'sales_transactions' AS table_name, 'customer_id' AS column_name,
       CAST(customer_id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS row_count
FROM sales_transactions s WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'sales_transactions', 'product_id', CAST(product_id AS BIGINT), CAST(count(*) AS BIGINT)
FROM sales_transactions WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
GROUP BY product_id
UNION ALL
SELECT 'shipping_details', 'transaction_id', CAST(transaction_id AS BIGINT), CAST(count(*) AS BIGINT)
FROM shipping_details WHERE transaction_id IS NOT NULL
  AND transaction_id NOT IN (SELECT transaction_id FROM sales_transactions
                             WHERE transaction_id IS NOT NULL)
GROUP BY transaction_id
"""

REPEATED_SALE_ROWS_SQL = """
SELECT transaction_id, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT (customer_id, product_id, purchase_date, quantity_purchased)) AS BIGINT)
         AS distinct_rows
FROM sales_transactions GROUP BY transaction_id HAVING count(*) >= 2
"""

CONSTRAINT_VIOLATIONS_SQL = """
WITH rules AS (
  SELECT 'customers' AS table_name, 'null_key' AS rule, 'customer_id' AS column_name,
         NULL AS key_value FROM customers WHERE customer_id IS NULL
  UNION ALL SELECT 'products', 'null_key', 'product_id', NULL FROM products WHERE product_id IS NULL
  UNION ALL SELECT 'sales_transactions', 'null_key', 'transaction_id', NULL
            FROM sales_transactions WHERE transaction_id IS NULL
  UNION ALL SELECT 'shipping_details', 'null_key', 'transaction_id', NULL
            FROM shipping_details WHERE transaction_id IS NULL
  UNION ALL SELECT 'customers', 'too_long', 'customer_name', CAST(customer_id AS VARCHAR)
            FROM customers WHERE length(customer_name) > 255
  UNION ALL SELECT 'customers', 'too_long', 'email_address', CAST(customer_id AS VARCHAR)
            FROM customers WHERE length(email_address) > 255
  UNION ALL SELECT 'customers', 'too_long', 'country', CAST(customer_id AS VARCHAR)
            FROM customers WHERE length(country) > 100
  UNION ALL SELECT 'products', 'too_long', 'product_name', CAST(product_id AS VARCHAR)
            FROM products WHERE length(product_name) > 255
  UNION ALL SELECT 'products', 'too_long', 'category', CAST(product_id AS VARCHAR)
            FROM products WHERE length(category) > 100
  UNION ALL SELECT 'shipping_details', 'too_long', 'shipping_address', CAST(transaction_id AS VARCHAR)
            FROM shipping_details WHERE length(shipping_address) > 255
  UNION ALL SELECT 'shipping_details', 'too_long', 'city', CAST(transaction_id AS VARCHAR)
            FROM shipping_details WHERE length(city) > 100
  UNION ALL SELECT 'shipping_details', 'too_long', 'country', CAST(transaction_id AS VARCHAR)
            FROM shipping_details WHERE length(country) > 100)
SELECT table_name, rule, column_name, key_value, CAST(count(*) AS BIGINT) AS row_count
FROM rules GROUP BY ALL
UNION ALL
SELECT 'customers', 'duplicate_key', 'customer_id', CAST(customer_id AS VARCHAR),
       CAST(count(*) AS BIGINT)
FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2
UNION ALL
SELECT 'products', 'duplicate_key', 'product_id', CAST(product_id AS VARCHAR),
       CAST(count(*) AS BIGINT)
FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) >= 2
"""
