"""Loan-application operators: parsing, parse-status reporting, flattening and credit features.

Input is the raw application table (``id``, ``application_date`` text, ``contracts`` JSON
text). Parsing is a per-row projection; the claim JSON is parsed once per row and the typed
list is reused by every feature, so a full scoring run is one scan plus projections. Only the
"first application" reference date needs an aggregate, a scalar subquery evaluated once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schemas
from ledgerlens.functions import claims as claim_fns
from ledgerlens.functions import features as feature_fns
from ledgerlens.functions.dates import parse_local_timestamp
from ledgerlens.functions.text import is_blank
from ledgerlens.operators.components import connected_components
from ledgerlens.session import checkpointed

DEFAULT_AS_OF = dt.date(2024, 2, 14)
FEATURES = ("tot_claim_cnt_l180", "disb_bank_loan_wo_tbc", "day_sinlastloan")


def _stage(raw: DataFrame) -> DataFrame:
    """Raw text plus the once-parsed claim maps, in their own projection."""
    return raw.select(
        "id",
        F.col("application_date").alias("application_date_text"),
        F.col("contracts").alias("contracts_text"),
        claim_fns.claim_maps(F.col("contracts")).alias("_maps"))


def parse_application_dates(raw: DataFrame) -> DataFrame:
    """id, the raw text and the parsed local ``application_date``."""
    return raw.select("id", F.col("application_date").alias("application_date_text"),
                      parse_local_timestamp(F.col("application_date")).alias("application_date"))


def parse_contracts(raw: DataFrame) -> DataFrame:
    """id and the claim list with the six fields as raw text."""
    return _stage(raw).select("id", claim_fns.raw_claims(F.col("_maps")).alias("claims"))


def normalize_claims(raw: DataFrame) -> DataFrame:
    """id and the typed claim list."""
    return _stage(raw).select("id", claim_fns.normalize(F.col("_maps")).alias("claims"))


def parse_with_status(raw: DataFrame) -> DataFrame:
    """Parsed columns next to the raw text, with a parse status per raw column.

    Status is 'blank' (null, empty or whitespace), 'invalid' (present but unparseable) or 'ok'.
    """
    parsed = _stage(raw).select(
        "id", "application_date_text", "contracts_text",
        parse_local_timestamp(F.col("application_date_text")).alias("application_date"),
        claim_fns.normalize(F.col("_maps")).alias("contracts"))
    return parsed.select(
        "*",
        F.when(is_blank(F.col("application_date_text")), F.lit("blank"))
        .when(F.col("application_date").isNull(), F.lit("invalid"))
        .otherwise(F.lit("ok")).alias("date_status"),
        claim_fns.contracts_status(F.col("contracts_text"), F.col("contracts"))
        .alias("contracts_status"))


def parse_applications(raw: DataFrame) -> DataFrame:
    """Typed applications: ``id``, ``application_date`` (timestamp_ntz), ``contracts`` (typed
    claim list; null for blank or unparseable cells)."""
    staged = _stage(raw)
    return staged.select(
        "id",
        parse_local_timestamp(F.col("application_date_text")).alias("application_date"),
        claim_fns.normalize(F.col("_maps")).alias("contracts"))


STATUS_COLUMNS = {"application_date": "date_status", "contracts": "contracts_status"}
STATUSES = ("ok", "blank", "invalid")


def parse_error_report(raw: DataFrame) -> DataFrame:
    """Cells per raw column and status; all six (column, status) rows, zeros included."""
    status = parse_with_status(raw)
    counts = status.agg(*[
        F.count_if(F.col(s) == v).alias(f"{c}:{v}")
        for c, s in STATUS_COLUMNS.items() for v in STATUSES])
    stack = ", ".join(f"'{c}', '{v}', `{c}:{v}`" for c in STATUS_COLUMNS for v in STATUSES)
    return counts.selectExpr(f"stack({len(STATUS_COLUMNS) * len(STATUSES)}, {stack}) "
                             "AS (column_name, status, row_count)")


def quarantine_bad_applications(raw: DataFrame) -> DataFrame:
    """Rows with a present but unparseable date or claim cell, raw text kept, with the reason
    ('application_date', 'contracts' or 'both')."""
    status = parse_with_status(raw)
    bad_date = F.col("date_status") == "invalid"
    bad_claims = F.col("contracts_status") == "invalid"
    reason = (F.when(bad_date & bad_claims, F.lit("both")).when(bad_date, F.lit("application_date"))
              .when(bad_claims, F.lit("contracts")))
    # The reason is generated (outer explode of a one-element list) and the rows are kept by a
    # filter on that generated column: a filter on the status columns themselves would be
    # pushed below the parse by the optimizer, which would then parse every cell twice.
    return (status.select("id", F.col("application_date_text").alias("application_date"),
                          F.col("contracts_text").alias("contracts"),
                          F.explode_outer(F.array(reason)).alias("reason"))
            .where(F.col("reason").isNotNull()))


def flatten_claims(apps: DataFrame, claims: str = "contracts") -> DataFrame:
    """One row per claim: id, position in the list (from 0) and the typed fields.

    Null and empty lists yield no rows. The explode is the outer form followed by a filter on
    the generated position: for a plain explode the optimizer infers a ``size(list) > 0``
    filter and copies the whole parse expression below the projection, parsing twice.
    """
    return (apps.select("id", F.posexplode_outer(claims).alias("position", "c"))
            .where(F.col("position").isNotNull())
            .select("id", F.col("position").cast("int"),
                    *[F.col(f"c.{name}") for name in schemas.CLAIM_FIELDS]))


def flatten_claims_with(raw: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """The flat claims of raw applications with further ``fields``, declared as JSON key to SQL type
    (see :func:`ledgerlens.functions.claims.further_fields`). A field may not have the name of one
    of the eight standard columns. Without further fields this is :func:`flatten_claims`."""
    if taken := set(fields) & {"id", "position", *schemas.CLAIM_FIELDS}:
        raise ValueError(f"standard columns cannot be declared again: {sorted(taken)}")
    if not fields:
        return flatten_claims(parse_applications(raw))
    parsed = _stage(raw).select("id", claim_fns.normalize(F.col("_maps")).alias("c"),
                                claim_fns.further_fields(F.col("contracts_text"), fields).alias("more"))
    return (parsed.select("id", F.posexplode_outer(F.arrays_zip("c", "more")).alias("position", "claim"))
            .where(F.col("position").isNotNull())
            .select("id", F.col("position").cast("int"), *(F.col(f"claim.c.{name}") for name in schemas.CLAIM_FIELDS),
                    *(F.col("claim.more")[name].alias(name) for name in fields)))


def linked_applications(applications: DataFrame, flat_claims: DataFrame) -> DataFrame:
    """``id, group_id, group_size``: applications that share claims, directly or over others.

    Two applications are linked when both have a claim with the same ``claim_id``. A group has the
    smallest id among all that links lead to. Null claim ids link nothing, and an application without
    a shared claim is a group of one. Each application is linked to the smallest one with
    the same claim, so a claim in many applications never lists their pairs.
    """
    held = checkpointed(flat_claims.where("claim_id is not null").select("claim_id", "id").distinct())
    first = held.groupBy("claim_id").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    links = held.join(first, "claim_id").where("id > first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    groups = (applications.select("id").distinct().join(connected_components(links).withColumnRenamed("node", "id"), "id", "left")
              .select("id", F.coalesce("root", "id").alias("group_id")))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("id", "group_id", "group_size")


def number_of_contracts(apps: DataFrame) -> DataFrame:
    return apps.select("id", feature_fns.claim_count("contracts").alias("number_of_contracts"))


def first_application_time(apps: DataFrame) -> DataFrame:
    """One row, column ``reference_time``: the parsed date of the smallest id whose date
    parses (ties broken by the earliest date)."""
    dated = apps.where(F.col("application_date").isNotNull())
    return dated.agg(F.min_by("application_date", F.struct("id", "application_date"))
                     .alias("reference_time"))


def with_first_application_time(apps: DataFrame) -> DataFrame:
    """Attach the single reference time to every row, as a scalar subquery: computed once by
    a global aggregate and then used as a constant in the projection."""
    return apps.withColumn("reference_time", first_application_time(apps).scalar())


def _as_of(as_of: dt.date | str | Column) -> Column:
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def with_credit_features(apps: DataFrame, as_of: dt.date | str | Column = DEFAULT_AS_OF,
                         excluded_banks: Sequence[str] = feature_fns.EXCLUDED_BANKS,
                         days_reference: str = "first",
                         reference_time: Column | None = None) -> DataFrame:
    """Add the three credit features to typed applications.

    ``days_reference`` chooses the time that ``day_sinlastloan`` is measured from: 'first'
    (the first application's date, shared by all rows) or 'own' (each row's own date). When
    ``apps`` is only part of a file, ``reference_time`` gives the first application's time.
    """
    base = apps
    if days_reference == "first" and reference_time is not None:
        base = apps.withColumn("reference_time", reference_time)
        reference = F.col("reference_time")
    elif days_reference == "first":
        base = with_first_application_time(apps)
        reference = F.col("reference_time")
    elif days_reference == "own":
        reference = F.col("application_date")
    else:
        raise ValueError("days_reference must be 'first' or 'own'")
    out = base.withColumns({
        "tot_claim_cnt_l180": feature_fns.claim_count_last_days("contracts", _as_of(as_of)),
        "disb_bank_loan_wo_tbc": feature_fns.disbursed_exposure("contracts", excluded_banks),
        "day_sinlastloan": feature_fns.days_since_last_loan("contracts", reference),
    })
    return out.drop("reference_time") if days_reference == "first" else out


def application_features(apps: DataFrame, as_of: dt.date | str | Column = DEFAULT_AS_OF
                         ) -> DataFrame:
    """id, application_date and the three features (day count from the first application)."""
    return with_credit_features(apps, as_of).select("id", "application_date", *FEATURES)


def day_sinlastloan_variant(apps: DataFrame, reference: str = "own",
                            date_field: str = "claim_date", name: str = "day_sinlastloan"
                            ) -> DataFrame:
    """Days since the last loan measured from the first application ('first') or each row's
    own date ('own'), taking ``date_field`` of the claims."""
    if reference == "first":
        base = with_first_application_time(apps)
        ref = F.col("reference_time")
    else:
        base, ref = apps, F.col("application_date")
    return base.select("id", feature_fns.days_since_last_loan("contracts", ref, date_field)
                       .alias(name))


def add_feature_expr(df: DataFrame, name: str, source: str,
                     func: Callable[..., Column], *args: Any, **kwargs: Any) -> DataFrame:
    """Add or replace column ``name`` with ``func(col(source), *args, **kwargs)``, where
    ``func`` builds a Column expression (stays in the JVM)."""
    return df.withColumn(name, func(F.col(source), *args, **kwargs))


def add_feature_udf(df: DataFrame, name: str, source: str, func: Callable[..., Any],
                    return_type: T.DataType | str, *args: Any, **kwargs: Any) -> DataFrame:
    """Add or replace column ``name`` by calling a plain Python ``func(cell, *args, **kwargs)``
    on each cell of ``source``.

    ``args`` that are Columns are passed per row; other values are constants. The function
    runs as an Arrow-batched Python UDF, so use it for logic Column expressions cannot state.
    """
    column_args = [a for a in args if isinstance(a, Column)]
    positions = [i for i, a in enumerate(args) if isinstance(a, Column)]
    constants = list(args)

    def call(cell, *row_values):
        values = list(constants)
        for i, v in zip(positions, row_values):
            values[i] = v
        return func(cell, *values, **kwargs)

    fn = F.udf(call, return_type, useArrow=True)
    return df.withColumn(name, fn(F.col(source), *column_args))


def features_tail(features: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows with the largest ids, in ascending id order (a top-k, no full sort)."""
    return features.orderBy(F.col("id").desc()).limit(n).orderBy("id")


def claims_head(flat: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` flat claims by (id, position)."""
    return flat.orderBy("id", "position").limit(n)


def feature_distinct_values(features: DataFrame, names: Sequence[str] = FEATURES) -> DataFrame:
    """One row per (feature, distinct value as double), nulls included as one value."""
    stack = ", ".join(f"'{n}', CAST(`{n}` AS DOUBLE)" for n in names)
    long = features.selectExpr(f"stack({len(names)}, {stack}) AS (feature, value)")
    return long.distinct()


def feature_sentinel_summary(features: DataFrame, names: Sequence[str] = FEATURES) -> DataFrame:
    """Per feature, rows whose value is -3, -1, null or anything else (all four present)."""
    aggs = []
    for n in names:
        v = F.col(n)
        aggs += [F.count_if(v == -3).alias(f"{n}:-3"), F.count_if(v == -1).alias(f"{n}:-1"),
                 F.count_if(v.isNull()).alias(f"{n}:null"),
                 F.count_if(v.isNotNull() & (v != -3) & (v != -1)).alias(f"{n}:other")]
    buckets = ("-3", "-1", "other", "null")
    stack = ", ".join(f"'{n}', '{b}', `{n}:{b}`" for n in names for b in buckets)
    return features.agg(*aggs).selectExpr(
        f"stack({len(names) * len(buckets)}, {stack}) AS (feature, bucket, row_count)")


def claim_bank_summary(flat: DataFrame) -> DataFrame:
    """Per bank value (null is one group): claims, distinct applications, disbursed claims and
    the summed requested and loan amounts."""
    return flat.groupBy("bank").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_distinct("id").alias("applications"),
        F.count("contract_date").alias("disbursed"),
        F.sum("summa").alias("total_summa"),
        F.sum("loan_summa").alias("total_loan_summa"))


def claim_null_counts(flat: DataFrame) -> DataFrame:
    """Per claim field: total flat rows and rows where the typed field is null."""
    aggs = [F.count(F.lit(1)).alias("total")] + [
        F.count_if(F.col(n).isNull()).alias(n) for n in schemas.CLAIM_FIELDS]
    stack = ", ".join(f"'{n}', total, `{n}`" for n in schemas.CLAIM_FIELDS)
    return flat.agg(*aggs).selectExpr(
        f"stack({len(schemas.CLAIM_FIELDS)}, {stack}) AS (column_name, total_claims, null_count)")


def latest_claim_date(flat: DataFrame) -> DataFrame:
    return flat.agg(F.max("claim_date").alias("latest_claim_date"))


def application_monthly_summary(raw: DataFrame, as_of: dt.date | str | Column = DEFAULT_AS_OF
                                ) -> DataFrame:
    """Per arrival month (first day of the parsed application month; null when the date does
    not parse): applications, blank and unparseable claim cells, claims held, and applications
    with at least one claim in the recent window. Watches input quality over time."""
    status = parse_with_status(raw)
    recent = feature_fns.claim_count_last_days("contracts", _as_of(as_of))
    return status.groupBy(F.trunc("application_date", "month").alias("application_month")).agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(F.col("contracts_status") == "blank").alias("blank_contracts"),
        F.count_if(F.col("contracts_status") == "invalid").alias("invalid_contracts"),
        F.coalesce(F.sum(feature_fns.claim_count("contracts")), F.lit(0)).cast("bigint")
        .alias("claims"),
        F.count_if(recent > 0).alias("applications_with_recent_claims"))


def claim_bank_exposure_by_month(flat: DataFrame) -> DataFrame:
    """Per bank (as typed; null is one group) and contract month: disbursed claims (those with a
    contract date), distinct applications and the summed loan amount (null when none)."""
    return (flat.select("id", "bank", "loan_summa",
                        F.trunc("contract_date", "month").alias("contract_month"))
            .where(F.col("contract_month").isNotNull())
            .groupBy("bank", "contract_month").agg(
                F.count(F.lit(1)).alias("disbursed_claims"),
                F.count_distinct("id").alias("applications"),
                F.sum("loan_summa").alias("total_loan_summa")))


def feature_drift_by_month(features: DataFrame, names: Sequence[str] = FEATURES) -> DataFrame:
    """Per arrival month (null when the date does not parse) and feature: applications, the
    mean of values other than the -3/-1 sentinels and null, and the shares of -3 and -1.
    Shows whether scores drift as new applications arrive."""
    stack = ", ".join(f"'{n}', CAST(`{n}` AS DOUBLE)" for n in names)
    long = features.select(F.trunc("application_date", "month").alias("application_month"),
                           F.expr(f"stack({len(names)}, {stack}) AS (feature, value)"))
    v = F.col("value")
    real = F.when(v.isNotNull() & (v != -3) & (v != -1), v)
    n = F.count(F.lit(1))
    return long.groupBy("application_month", "feature").agg(
        n.alias("applications"), F.avg(real).alias("mean_value"),
        (F.count_if(v == -3) / n).alias("no_claims_share"),
        (F.count_if(v == -1) / n).alias("no_qualifying_share"))
