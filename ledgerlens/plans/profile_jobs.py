"""Profiling jobs over the raw ``loan_applications`` table under ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import applications as ops
from ledgerlens.operators import profiling
from ledgerlens.session import scratch_path
from ledgerlens.sources.tables import read_applications_raw


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_applications_raw(spark, data_dir)


def _apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_applications(_raw(spark, data_dir))


def _flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.flatten_claims(_apps(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_profile(_apps(spark, data_dir))


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_profile(_apps(spark, data_dir), approx=True)


def describe_application_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_application_date(_apps(spark, data_dir))


def describe_application_date_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_application_date(_apps(spark, data_dir), approx=True)


def describe_contract_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_contract_counts(_apps(spark, data_dir))


def describe_contract_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_contract_counts(_apps(spark, data_dir), approx=True)


def describe_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_claims(_flat(spark, data_dir))


def describe_claims_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_claims(_flat(spark, data_dir), approx=True)


def hist_application_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.hist_application_time(_apps(spark, data_dir))


def hist_contract_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.hist_contract_counts(_apps(spark, data_dir))


def hist_claim_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.hist_claim_amounts(_flat(spark, data_dir))


def hist_claim_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.hist_claim_years(_flat(spark, data_dir))


def json_key_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.json_key_types(_raw(spark, data_dir))


def json_value_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.json_value_types(_raw(spark, data_dir))


def _as_long(df: DataFrame, section: str, item_col: str | None, metric_cols: list[str]) -> DataFrame:
    """Reshape a profile to (section, item, metric, value) with the value as text."""
    item = F.col(item_col).cast("string") if item_col else F.lit(None).cast("string")
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value"))
                      for m in metric_cols])
    return df.select(F.lit(section).alias("section"), item.alias("item"), F.inline(pairs))


def application_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole exploratory profile as one long table (section, item, metric, value).

    The raw file is parsed once: typed applications and the flat claims are written to a
    staging folder under the checkpoint directory, and every profile reads the staged tables.
    """
    raw = _raw(spark, data_dir)
    stage = scratch_path(spark, "application-profile")
    ops.parse_applications(raw).write.parquet(f"{stage}/applications")
    apps = spark.read.parquet(f"{stage}/applications")
    ops.flatten_claims(apps).write.parquet(f"{stage}/claims")
    flat = spark.read.parquet(f"{stage}/claims")

    hist_cols = ["bin_lo", "bin_hi", "count"]
    parts = [
        _as_long(profiling.column_profile(apps), "column_profile", "column_name",
                 ["total_rows", "non_null", "distinct_values"]),
        _as_long(profiling.describe_application_date(apps).withColumn("c", F.lit("application_date")),
                 "describe_application_date", "c",
                 ["count", "mean", "min", "q25", "q50", "q75", "max"]),
        _as_long(profiling.describe_contract_counts(apps).withColumn("c", F.lit("number_of_contracts")),
                 "describe_contract_counts", "c",
                 ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]),
        _as_long(profiling.describe_claims(flat), "describe_claims", "column_name",
                 ["total_claims", "count", "mean", "std", "min", "q25", "q50", "q75", "max"]),
        _as_long(ops.claim_null_counts(flat), "claim_null_counts", "column_name",
                 ["total_claims", "null_count"]),
        _as_long(ops.latest_claim_date(flat).withColumn("c", F.lit("claim_date")),
                 "latest_claim_date", "c", ["latest_claim_date"]),
        _as_long(profiling.json_key_types(raw).withColumn("t", F.lit(True)), "json_key_types",
                 "key", ["value_type"]),
    ]
    for name, hist in (("hist_application_time", profiling.hist_application_time(apps)),
                       ("hist_contract_counts", profiling.hist_contract_counts(apps)),
                       ("hist_claim_amounts", profiling.hist_claim_amounts(flat)),
                       ("hist_claim_years", profiling.hist_claim_years(flat))):
        keyed = hist.withColumn("k", F.concat_ws(":", "column_name", F.col("bin").cast("string")))
        parts.append(_as_long(keyed, name, "k", hist_cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
