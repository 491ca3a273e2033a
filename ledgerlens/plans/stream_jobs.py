"""Stream jobs run to completion over a folder of arriving files (one micro-batch per file).

``source_dir`` holds the raw rows as Parquet files in arrival order; outputs and checkpoints
go to fresh folders under the checkpoint directory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import applications as ops
from ledgerlens.session import scratch_path
from ledgerlens.sources.tables import read_table
from ledgerlens.streaming import applications as app_stream
from ledgerlens.streaming import sales as sales_stream


def monthly_sales_stream(spark: SparkSession, data_dir: str, source_dir: str) -> DataFrame:
    """Run the live monthly report over every file in ``source_dir``; return the report."""
    base = scratch_path(spark, "monthly-sales-stream")
    query = sales_stream.run_monthly_sales_stream(
        spark, source_dir, read_table(spark, data_dir, "products"), f"{base}/report",
        f"{base}/checkpoint")
    query.awaitTermination()
    return sales_stream.current_monthly_report(spark, f"{base}/report")


def sales_partition_stream_load(spark: SparkSession, source_dir: str) -> DataFrame:
    base = scratch_path(spark, "sales-stream-load")
    query = sales_stream.run_partition_stream_load(spark, source_dir, f"{base}/table",
                                                   f"{base}/checkpoint")
    query.awaitTermination()
    return sales_stream.stored_partition_counts(spark, f"{base}/table")


def application_features_stream(spark: SparkSession, source_dir: str,
                                as_of: dt.date = ops.DEFAULT_AS_OF) -> DataFrame:
    base = scratch_path(spark, "application-stream")
    scored, bad = app_stream.run_application_scoring_stream(
        spark, source_dir, f"{base}/scored", f"{base}/quarantine", f"{base}/checkpoint", as_of)
    scored.awaitTermination()
    bad.awaitTermination()
    return spark.read.parquet(f"{base}/scored")


# DuckDB statements over the raw tables stating what the stream jobs leave behind once every
# row has arrived.
MONTHLY_SALES_STREAM_SQL = """
SELECT CAST(date_trunc('month', s.purchase_date) AS DATE) AS month_of_transaction,
       CAST(count(*) AS BIGINT) AS total_transactions,
       CAST(sum(p.price * s.quantity_purchased) AS DECIMAL(31,2)) AS total_sales_amount
FROM sales_transactions s JOIN products p ON s.product_id = p.product_id
GROUP BY 1
"""

SALES_PARTITION_STREAM_LOAD_SQL = """
SELECT CASE WHEN purchase_date >= DATE '2020-01-01' AND purchase_date < DATE '2024-01-01'
            THEN strftime(purchase_date, '%Y-%m') ELSE 'extra' END AS partition,
       CAST(count(*) AS BIGINT) AS row_count
FROM sales_transactions GROUP BY 1
"""
