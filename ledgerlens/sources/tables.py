"""Readers for the raw input tables (one Parquet dataset per table under a data directory)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` with its declared column order.

    Only the declared columns are selected, so the Parquet scan prunes everything else and
    filters placed on the result are pushed into the scan.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    declared = schemas.RAW_TABLES.get(name)
    if declared is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


def read_sales_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name)
            for name in ("products", "customers", "sales_transactions", "shipping_details")}


def ensure_parallelism(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks (default: the cluster's default
    parallelism) before CPU-heavy per-row work such as JSON parsing.

    Large inputs already arrive in many splits and are returned unchanged; a small or
    unsplittable input (one file, one row group) is round-robin repartitioned so that the
    parse does not run in a single task.
    """
    wanted = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= wanted:
        return df
    return df.repartition(wanted)


def read_applications_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw application table, spread for parsing."""
    return ensure_parallelism(read_table(spark, data_dir, "loan_applications"))
