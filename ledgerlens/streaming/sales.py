"""Streaming sales jobs: a live monthly report and a continuous month-partitioned load.

Sources are folders of Parquet files with the raw sales schema; new files are picked up as
they arrive (``max_files_per_trigger`` bounds each micro-batch). Progress and state live in the
checkpoint folder, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators.sales import month_start
from ledgerlens.sources.warehouse import month_partition


def read_sales_stream(spark: SparkSession, source_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    return (spark.readStream.schema(schemas.SALES_TRANSACTIONS)
            .options(**({"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}))
            .parquet(source_dir))


def monthly_totals_stream(sales_stream: DataFrame) -> DataFrame:
    """Running counts and quantities per purchase month and product of a sales stream.

    No watermark: late rows update months already reported and nothing is dropped for
    lateness. Rows are summed before they are shuffled, so a product with very many sales is one
    row from each task, and prices are only looked up for the totals.
    """
    return sales_stream.where(F.col("product_id").isNotNull()).groupBy(
        month_start("purchase_date").alias("month_of_transaction"), "product_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("quantity_purchased").alias("quantity"))


def run_monthly_sales_stream(spark: SparkSession, source_dir: str, products: DataFrame,
                             report_dir: str, checkpoint_dir: str,
                             max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the live report: after each micro-batch the months and products it changed are
    published to ``report_dir`` with their new totals, priced, and the batch id.

    Publishing appends; a batch replayed after a restart re-publishes identical rows, and
    readers take each row from its latest batch (:func:`current_monthly_report`), so
    replays never double count. Returns the running ``StreamingQuery``.
    """
    totals = monthly_totals_stream(read_sales_stream(spark, source_dir, max_files_per_trigger))
    prices = products.select("product_id", "price")

    def publish(changed: DataFrame, batch_id: int) -> None:
        changed.join(prices, "product_id").select(
            "month_of_transaction", "product_id", "rows",
            (F.col("price") * F.col("quantity")).alias("amount"),
            F.lit(batch_id).cast("bigint").alias("batch_id")) \
            .write.mode("append").parquet(report_dir)

    writer = (totals.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_monthly_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """Latest published totals per month (one row per month, the null month included)."""
    published = spark.read.parquet(report_dir)
    latest = published.groupBy("month_of_transaction", "product_id").agg(
        F.max_by(F.struct("rows", "amount"), "batch_id").alias("t"))
    return latest.groupBy("month_of_transaction").agg(
        F.sum("t.rows").alias("total_transactions"),
        F.sum("t.amount").cast("decimal(31,2)").alias("total_sales_amount"))


def run_partition_stream_load(spark: SparkSession, source_dir: str, table_dir: str,
                              checkpoint_dir: str, max_files_per_trigger: int | None = None,
                              available_now: bool = True):
    """Append arriving sale rows into ``table_dir`` partitioned by month ('yyyy-MM' in the
    declared range, else 'extra'). The file sink commits each batch once through its log in
    ``table_dir/_spark_metadata``, so a restart writes every row exactly once."""
    rows = read_sales_stream(spark, source_dir, max_files_per_trigger).withColumn(
        schemas.PARTITION_COLUMN, month_partition("purchase_date"))
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .partitionBy(schemas.PARTITION_COLUMN)
              .option("path", table_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stored_partition_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows per month partition of a stream-loaded table (committed files only)."""
    return (spark.read.parquet(table_dir).groupBy(schemas.PARTITION_COLUMN)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .withColumnRenamed(schemas.PARTITION_COLUMN, "partition"))
