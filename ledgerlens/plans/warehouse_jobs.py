"""Warehouse jobs: each builds its tables in a fresh database under the checkpoint directory,
from the raw tables under ``data_dir``, and returns what it reports.

The validated load also runs against a named database:

    python -m ledgerlens.plans.warehouse_jobs DATA_DIR DATABASE [--location PATH] [--buckets N]
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators import customers, keys
from ledgerlens.session import build_session, scratch_path, unique_name
from ledgerlens.sources import warehouse as wh
from ledgerlens.sources.tables import read_sales_tables, read_table

FACTS = tuple(schemas.MONTH_ROUTING_DATE)


def new_warehouse(spark: SparkSession, label: str = "warehouse") -> str:
    """Create an empty database with its own location under the checkpoint directory."""
    database = unique_name(f"ledgerlens_{label}")
    wh.create_database(spark, database, scratch_path(spark, label))
    return database


def warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare the four tables (dropping earlier ones) and list their declared columns, after
    checking that each raw table supplies every declared column."""
    raw = read_sales_tables(spark, data_dir)
    for table, cols in schemas.WAREHOUSE_COLUMNS.items():
        missing = [c for c, _, _ in cols if c not in raw[table].columns]
        if missing:
            raise ValueError(f"raw table {table} lacks {missing}")
    database = new_warehouse(spark)
    wh.create_warehouse_tables(spark, database)
    return wh.declared_columns(spark, database)


def monthly_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    database = new_warehouse(spark)
    wh.load_monthly_partitions(spark, {t: read_table(spark, data_dir, t) for t in FACTS}, database)
    return wh.partition_row_counts(spark, database)


def drop_old_months(spark: SparkSession, data_dir: str,
                    cutoff: dt.date = dt.date(2021, 1, 1)) -> DataFrame:
    database = new_warehouse(spark)
    wh.load_monthly_partitions(spark, {t: read_table(spark, data_dir, t) for t in FACTS}, database)
    wh.drop_months_before(spark, database, cutoff)
    return wh.partition_row_counts(spark, database)


def sales_in_period(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2021, 3, 1),
                    end: dt.date = dt.date(2021, 6, 1)) -> DataFrame:
    database = new_warehouse(spark)
    wh.load_monthly_partitions(
        spark, {"sales_transactions": read_table(spark, data_dir, "sales_transactions")}, database)
    return wh.read_sales_in_period(spark, database, start, end)


def bucketed_load(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """Load sales, shipments and customers bucketed by their keys; report per table the rows
    written, the bucket column and count, and the rows of the sale-to-shipment join, which
    reads both facts bucket by bucket without a shuffle."""
    database = new_warehouse(spark)
    tables = ("customers", "sales_transactions", "shipping_details")
    raw = {t: read_table(spark, data_dir, t) for t in tables}
    buckets = buckets or wh.buckets_for(raw)
    wh.create_warehouse_tables(spark, database, buckets, tables=tables, text_limits=False)
    for t in tables:
        wh.insert_by_name(raw[t], database, t, buckets=buckets)
    parts = [spark.table(wh.qualified(database, t)).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), F.lit(wh.BUCKETED[t]).alias("bucket_column"),
                     F.lit(buckets).alias("buckets"), "row_count") for t in tables]
    joined = bucketed_sales_shipments(spark, database).agg(F.count(F.lit(1)).alias("row_count"))
    parts.append(joined.select(F.lit("sales_transactions*shipping_details").alias("table_name"),
                               F.lit("transaction_id").alias("bucket_column"),
                               F.lit(buckets).alias("buckets"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bucketed_sales_shipments(spark: SparkSession, database: str) -> DataFrame:
    """Sales joined to their shipments on the bucketed tables (no exchange on either side)."""
    s = spark.table(wh.qualified(database, "sales_transactions")).drop(schemas.PARTITION_COLUMN)
    h = (spark.table(wh.qualified(database, "shipping_details"))
         .select("transaction_id", "shipping_date", "city",
                 F.col("country").alias("shipping_country")))
    return s.join(h, "transaction_id", "inner")


def sales_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    database = new_warehouse(spark)
    return wh.load_sales_warehouse(spark, read_sales_tables(spark, data_dir), database)


def customer_ratings(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Rate all customers and store the ratings in place of the earlier ones."""
    raw = read_sales_tables(spark, data_dir)
    database = database or new_warehouse(spark)
    wh.replace_table(customers.customer_ratings(raw["customers"], raw["sales_transactions"], raw["products"]),
                     database, "customer_ratings")
    return spark.table(wh.qualified(database, "customer_ratings"))


def customer_city_history(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Work out where customers had goods sent to over time, and store that in place of the earlier history."""
    database = database or new_warehouse(spark)
    wh.replace_table(customers.customer_city_history(read_table(spark, data_dir, "sales_transactions"),
                                                     read_table(spark, data_dir, "shipping_details")),
                     database, "customer_city_history")
    return spark.table(wh.qualified(database, "customer_city_history"))


def surrogate_keys(spark: SparkSession, data_dir: str, existing_max: int = 0) -> DataFrame:
    sales = read_table(spark, data_dir, "sales_transactions")
    return keys.assign_serial_keys(sales, "new_transaction_id", existing_max)


def main(argv: list[str] | None = None) -> None:
    """Validate the raw tables under DATA_DIR and load them into DATABASE (tables replaced)."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("database")
    parser.add_argument("--location", help="database location, for a new database")
    parser.add_argument("--buckets", type=int, help="by default chosen from the row counts")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = build_session()
    wh.create_database(spark, args.database, args.location)
    report = wh.load_sales_warehouse(spark, read_sales_tables(spark, args.data_dir),
                                     args.database, args.buckets)
    for row in report.collect():
        logging.getLogger(__name__).info("%s", row.asDict())



# DuckDB statements over the raw tables stating what the jobs above report.
_ROUTE = ("CASE WHEN {d} >= DATE '2020-01-01' AND {d} < DATE '2024-01-01' "
          "THEN strftime({d}, '%Y-%m') ELSE 'extra' END")

MONTHLY_PARTITION_LOAD_SQL = f"""
SELECT 'sales_transactions' AS table_name, {_ROUTE.format(d='purchase_date')} AS partition,
       CAST(count(*) AS BIGINT) AS row_count
FROM sales_transactions GROUP BY 2
UNION ALL
SELECT 'shipping_details', {_ROUTE.format(d='shipping_date')}, CAST(count(*) AS BIGINT)
FROM shipping_details GROUP BY 2
"""

DROP_OLD_MONTHS_SQL = f"""
SELECT * FROM ({MONTHLY_PARTITION_LOAD_SQL}) WHERE partition = 'extra' OR partition >= '2021-01'
"""

SALES_IN_PERIOD_SQL = """
SELECT transaction_id, customer_id, product_id, purchase_date, quantity_purchased
FROM sales_transactions
WHERE purchase_date >= DATE '2021-03-01' AND purchase_date < DATE '2021-06-01'
"""

_LOAD_DIMENSION = """
SELECT '{t}' AS table_name,
       (SELECT count(*) FROM {t}) AS rows_read,
       (SELECT count(*) FROM {t}) - count(*) AS rows_collapsed,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected,
       count(*) FILTER (WHERE reason IS NULL) AS rows_loaded
FROM (
  SELECT CASE WHEN g.{key} IS NULL THEN 'null_key' WHEN h.holders > 1 THEN 'duplicate_key'
              WHEN {too_long} THEN 'too_long' END AS reason
  FROM (SELECT DISTINCT * FROM {t}) g
  LEFT JOIN (SELECT {key}, count(*) AS holders FROM (SELECT DISTINCT * FROM {t})
             WHERE {key} IS NOT NULL GROUP BY 1) h ON g.{key} = h.{key})
"""

_LOAD_FACT = """
SELECT '{t}' AS table_name, count(*) AS rows_read, 0 AS rows_collapsed,
       count(*) FILTER (WHERE {key} IS NULL OR {too_long}) AS rows_rejected,
       count(*) FILTER (WHERE NOT ({key} IS NULL OR {too_long})) AS rows_loaded
FROM {t}
"""


def _too_long(limits: dict[str, int]) -> str:
    return " OR ".join(f"coalesce(length({c}) > {n}, false)" for c, n in limits.items()) or "false"


SALES_WAREHOUSE_LOAD_SQL = "SELECT table_name, CAST(rows_read AS BIGINT) AS rows_read, " \
    "CAST(rows_collapsed AS BIGINT) AS rows_collapsed, CAST(rows_rejected AS BIGINT) AS rows_rejected, " \
    "CAST(rows_loaded AS BIGINT) AS rows_loaded FROM (" + " UNION ALL ".join(
        (_LOAD_DIMENSION if t in ("customers", "products") else _LOAD_FACT).format(
            t=t, key=schemas.WAREHOUSE_KEYS[t],
            too_long=_too_long({"customers": {"customer_name": 255, "email_address": 255, "country": 100},
                                "products": {"product_name": 255, "category": 100},
                                "shipping_details": {"shipping_address": 255, "city": 100, "country": 100},
                                "sales_transactions": {}}[t]))
        for t in ("customers", "products", "sales_transactions", "shipping_details")) + ")"


if __name__ == "__main__":
    main()
