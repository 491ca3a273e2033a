"""Generator jobs: synthetic replacements of the raw sales tables under ``data_dir``.

Each job sizes its output from the table it replaces (one generated row per stored row), so
the generated warehouse grows with the data it stands in for. The generator functions take
explicit sizes for other uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import generate
from ledgerlens.plans.warehouse_jobs import new_warehouse
from ledgerlens.sources import warehouse as wh
from ledgerlens.sources.tables import read_table

SEED = 42


def _rows(spark: SparkSession, data_dir: str, table: str) -> int:
    return read_table(spark, data_dir, table).count()


def gen_customers(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    return generate.gen_customers(spark, _rows(spark, data_dir, "customers"), seed)


def gen_products(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    return generate.gen_products(spark, _rows(spark, data_dir, "products"), seed)


def gen_sales_transactions(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    return generate.gen_sales_transactions(
        spark, _rows(spark, data_dir, "sales_transactions"), seed,
        customers=_rows(spark, data_dir, "customers"), products=_rows(spark, data_dir, "products"))


def gen_shipping_details(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """One generated shipment per distinct sale id of the stored sales."""
    return generate.gen_shipping_details(read_table(spark, data_dir, "sales_transactions"), seed)


def populate_sales_warehouse(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Fill a fresh warehouse with generated customers, products, sales and one shipment per
    sale (facts routed to month partitions); report the rows appended per table."""
    database = new_warehouse(spark, "generated")
    wh.create_warehouse_tables(spark, database)
    n_customers = _rows(spark, data_dir, "customers")
    n_products = _rows(spark, data_dir, "products")
    n_sales = _rows(spark, data_dir, "sales_transactions")
    generated = {
        "customers": generate.gen_customers(spark, n_customers, seed),
        "products": generate.gen_products(spark, n_products, seed),
        "sales_transactions": generate.gen_sales_transactions(
            spark, n_sales, seed, customers=n_customers, products=n_products),
    }
    for table, df in generated.items():
        wh.insert_by_name(df, database, table)
    stored_sales = spark.table(wh.qualified(database, "sales_transactions"))
    wh.insert_by_name(generate.gen_shipping_details(stored_sales, seed), database, "shipping_details")
    parts = [spark.table(wh.qualified(database, t)).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count")
             for t in ("customers", "products", "sales_transactions", "shipping_details")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
