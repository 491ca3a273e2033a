"""Loan-application jobs over the raw ``loan_applications`` table under ``data_dir``.

Each function returns one result DataFrame. The raw table holds the text exactly as received;
parsing, typing and scoring happen here, in Spark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import features as feature_fns
from ledgerlens.operators import applications as ops
from ledgerlens.operators import loan_share, quality
from ledgerlens.session import checkpointed, scratch_path
from ledgerlens.sources.tables import read_applications_raw, read_table

AS_OF = ops.DEFAULT_AS_OF


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_applications_raw(spark, data_dir)


def _apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_applications(_raw(spark, data_dir))


def _flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.flatten_claims(_apps(spark, data_dir))


def parse_application_date(spark: SparkSession, data_dir: str) -> DataFrame:
    # Date parsing is a cheap projection: the table is read as it is, without spreading.
    return ops.parse_application_dates(read_table(spark, data_dir, "loan_applications"))


def parse_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_contracts(_raw(spark, data_dir))


def normalize_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.normalize_claims(_raw(spark, data_dir))


def parse_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_error_report(_raw(spark, data_dir))


def quarantine_bad_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the applications with an unreadable date or claim list, and return the stored rows."""
    path = scratch_path(spark, "bad-applications")
    ops.quarantine_bad_applications(_raw(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def flatten_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flat(spark, data_dir)


def application_id_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_rows_by_key(read_table(spark, data_dir, "loan_applications"), "id",
                                        ["application_date", "contracts"])


def tot_claim_cnt_l180(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    apps = _apps(spark, data_dir)
    return apps.select("id", feature_fns.claim_count_last_days("contracts", F.lit(as_of))
                       .alias("tot_claim_cnt_l180"))


def disb_bank_loan_wo_tbc(spark: SparkSession, data_dir: str) -> DataFrame:
    apps = _apps(spark, data_dir)
    return apps.select("id", feature_fns.disbursed_exposure("contracts")
                       .alias("disb_bank_loan_wo_tbc"))


def day_sinlastloan(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.day_sinlastloan_variant(_apps(spark, data_dir), reference="first")


def day_sinlastloan_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.day_sinlastloan_variant(_apps(spark, data_dir), reference="own",
                                       name="day_sinlastloan_per_row")


def day_sinlastloan_by_contract_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.day_sinlastloan_variant(_apps(spark, data_dir), reference="own",
                                       date_field="contract_date",
                                       name="day_sinlastloan_by_contract_date")


def number_of_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.number_of_contracts(_apps(spark, data_dir))


def scored_applications(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """id, application_date and the three features, computed from the raw table."""
    return ops.application_features(_apps(spark, data_dir), as_of)


def feature_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.feature_distinct_values(scored_applications(spark, data_dir))


def feature_sentinel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.feature_sentinel_summary(scored_applications(spark, data_dir))


def features_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten applications with the largest ids, scored. Only their claims are parsed; the shared
    reference time comes from the dates of all applications."""
    raw = read_table(spark, data_dir, "loan_applications")
    reference = ops.first_application_time(ops.parse_application_dates(raw)).scalar()
    last = ops.parse_applications(checkpointed(raw.orderBy(F.col("id").desc()).limit(10)))
    return ops.with_credit_features(last, AS_OF, reference_time=reference).select(
        "id", "application_date", *ops.FEATURES).orderBy("id")


def claims_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.claims_head(_flat(spark, data_dir))


def claim_bank_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.claim_bank_summary(_flat(spark, data_dir))


def claim_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.claim_null_counts(_flat(spark, data_dir))


def latest_claim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.latest_claim_date(_flat(spark, data_dir))


def add_feature_expr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adds the recent-claim count through a caller-supplied Column function."""
    return ops.add_feature_expr(_apps(spark, data_dir), "tot_claim_cnt_l180", "contracts",
                                feature_fns.claim_count_last_days, F.lit(AS_OF))


def recent_claim_count_py(claims, as_of: dt.date, days: int = 180) -> int:
    """Plain-Python form of the recent-claim count, for per-cell use."""
    if not claims:
        return feature_fns.NO_CLAIMS
    ids = {c["claim_id"] for c in claims
           if c["claim_date"] is not None and (as_of - c["claim_date"]).days < days}
    return len(ids) if ids else feature_fns.NO_CLAIMS


def add_feature_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adds the recent-claim count through a plain per-cell Python function with an extra
    argument, as a caller with logic outside the Column API would."""
    return ops.add_feature_udf(_apps(spark, data_dir), "tot_claim_cnt_l180", "contracts",
                               recent_claim_count_py, "int", AS_OF)


def application_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.application_monthly_summary(_raw(spark, data_dir))


def claim_bank_exposure_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.claim_bank_exposure_by_month(_flat(spark, data_dir))


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.feature_drift_by_month(scored_applications(spark, data_dir))


#: Further fields that some claims carry.
MORE_CLAIM_FIELDS = {"overdue": "boolean", "rate": "double", "comment": "string", "tags": "array<string>",
                     "collateral": "struct<kind:string,value:double>"}


def flatten_claims_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.flatten_claims_with(_raw(spark, data_dir), MORE_CLAIM_FIELDS)


def linked_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.linked_applications(read_table(spark, data_dir, "loan_applications"), _flat(spark, data_dir))


def loan_share_by_claim_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return loan_share.loan_share_by_claim_age(_apps(spark, data_dir))
