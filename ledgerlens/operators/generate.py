"""Random table generators for the sales warehouse.

Each row is generated from its own id on ``spark.range``, so generation is spread over all
tasks and needs no shuffle. Randomness is a keyed hash rather than ``rand()``: a draw ``u`` for
(seed, field, id) is the first 13 hex digits of ``md5('seed:field:id')`` divided by 2^52, a
uniform value in [0, 1). The same seed therefore gives the same rows whatever the
partitioning, and different fields draw independently.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SALES_START = dt.date(2020, 1, 1)
SALES_DAYS = 1460
SHIP_MAX_DAYS = 10

# Labels chosen from the id: country by id % 3 and category by id % 4.
COUNTRIES = ("USA", "Canada", "Mexico")
CATEGORIES = ("Electronics", "Books", "Clothing", "Household")


def keyed_hex(seed: int, field: str, key: Column) -> Column:
    """32 lowercase hex characters determined by (seed, field, key)."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(field), key.cast("string")))


def uniform(seed: int, field: str, key: Column) -> Column:
    """A uniform draw in [0, 1) determined by (seed, field, key)."""
    bits = F.conv(F.substring(keyed_hex(seed, field, key), 1, 13), 16, 10).cast("bigint")
    return bits.cast("double") / float(2 ** 52)


def nearest(x: Column) -> Column:
    """Round to the nearest integer (as an int)."""
    return F.rint(x).cast("int")


def _by_modulo(key: Column, labels: tuple[str, ...]) -> Column:
    out = None
    for i, label in enumerate(labels):
        cond = (key % len(labels)) == i
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def gen_customers(spark: SparkSession, n: int = 5000, seed: int = 42) -> DataFrame:
    """Customers 1..n: 'Customer <id>', a random hex e-mail at example.com, country by id."""
    ids = spark.range(1, n + 1).withColumnRenamed("id", "customer_id")
    key = F.col("customer_id")
    return ids.select(
        key, F.concat(F.lit("Customer "), key.cast("string")).alias("customer_name"),
        F.concat(keyed_hex(seed, "email", key), F.lit("@example.com")).alias("email_address"),
        _by_modulo(key, COUNTRIES).alias("country"))


def gen_products(spark: SparkSession, n: int = 500, seed: int = 42) -> DataFrame:
    """Products 1..n: 'Product <id>', a uniform price 0.00-100.00 in cents, category by id."""
    ids = spark.range(1, n + 1).withColumnRenamed("id", "product_id")
    key = F.col("product_id")
    return ids.select(
        key, F.concat(F.lit("Product "), key.cast("string")).alias("product_name"),
        (uniform(seed, "price", key) * 100).cast("decimal(10,2)").alias("price"),
        _by_modulo(key, CATEGORIES).alias("category"))


def gen_sales_transactions(spark: SparkSession, n: int = 10000, seed: int = 42,
                           customers: int = 5000, products: int = 500) -> DataFrame:
    """Sales 1..n with a random customer (1..customers), product (1..products), purchase
    date in 2020-01-01 .. 2023-12-30 and quantity 1..11 (the end values at half weight)."""
    ids = spark.range(1, n + 1).withColumnRenamed("id", "transaction_id")
    key = F.col("transaction_id")
    return ids.select(
        key,
        nearest(uniform(seed, "customer", key) * (customers - 1) + 1).cast("bigint").alias("customer_id"),
        nearest(uniform(seed, "product", key) * (products - 1) + 1).cast("bigint").alias("product_id"),
        F.date_add(F.lit(SALES_START), F.floor(uniform(seed, "date", key) * SALES_DAYS).cast("int"))
        .alias("purchase_date"),
        nearest(uniform(seed, "quantity", key) * 10 + 1).alias("quantity_purchased"))


def _three_way(seed: int, field: str, key: Column, labels: tuple[str, str, str]) -> Column:
    """labels[0] when round(3u) = 0, else labels[1] when a fresh round(3u) = 1, else labels[2]:
    probabilities 1/6, 5/18 and 5/9."""
    first = nearest(uniform(seed, f"{field}1", key) * 3)
    second = nearest(uniform(seed, f"{field}2", key) * 3)
    return (F.when(first == 0, F.lit(labels[0])).when(second == 1, F.lit(labels[1]))
            .otherwise(F.lit(labels[2])))


def gen_shipping_details(sales: DataFrame, seed: int = 42) -> DataFrame:
    """One shipment per distinct sale id (a repeated id uses its smallest row), shipped
    0..10 days after purchase, with a random address, city and country."""
    first = (sales.groupBy("transaction_id")
             .agg(F.min(F.struct("customer_id", "product_id", "purchase_date",
                                 "quantity_purchased")).alias("s"))
             .select("transaction_id", "s.purchase_date"))
    key = F.col("transaction_id")
    return first.select(
        key,
        F.date_add("purchase_date", nearest(uniform(seed, "delay", key) * SHIP_MAX_DAYS))
        .alias("shipping_date"),
        F.concat(F.lit("Address "), keyed_hex(seed, "address", key)).alias("shipping_address"),
        _three_way(seed, "city", key, ("CityA", "CityB", "CityC")).alias("city"),
        _three_way(seed, "country", key, ("CountryA", "CountryB", "CountryC")).alias("country"))
