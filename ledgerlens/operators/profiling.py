"""Exploratory profile of the application file: column counts, time and claim-count
summaries, flat-claim statistics, histograms and the JSON type census.

All profiles are aggregates over typed applications (``id``, ``application_date``,
``contracts``) or over the flat claims table; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import claims as claim_fns
from ledgerlens.functions.dates import DMY_PATTERN, is_impossible_dmy
from ledgerlens.functions.features import claim_count
from ledgerlens.functions.text import BLANK_PATTERN
from ledgerlens.operators import stats

CLAIM_STAT_COLUMNS = ("summa", "loan_summa", "claim_date", "contract_date")


def _long(pairs: list[tuple[str, Column]]) -> Column:
    """``inline`` generator of (column_name, value) rows, one per (name, double column)."""
    return F.inline(F.array(*[F.struct(F.lit(n).alias("column_name"),
                                       c.cast("double").alias("value")) for n, c in pairs]))


def column_profile(apps: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per application column: total rows, non-null values and distinct non-null values
    (exact, or HyperLogLog++ with relative error ``rsd`` when ``approx``; null for the claim
    list)."""
    distinct = ((lambda c: F.approx_count_distinct(c, rsd)) if approx
                else (lambda c: F.count_distinct(c)))
    agg = apps.agg(
        F.count(F.lit(1)).alias("total"),
        F.count("id").alias("id_nn"), distinct("id").alias("id_d"),
        F.count("application_date").alias("ad_nn"), distinct("application_date").alias("ad_d"),
        F.count("contracts").alias("c_nn"))
    return agg.selectExpr(
        "stack(3, 'id', total, id_nn, CAST(id_d AS BIGINT), "
        "'application_date', total, ad_nn, CAST(ad_d AS BIGINT), "
        "'contracts', total, c_nn, CAST(NULL AS BIGINT)) "
        "AS (column_name, total_rows, non_null, distinct_values)")


def describe_application_date(apps: DataFrame, approx: bool = False) -> DataFrame:
    """count, mean, min, q25, q50, q75, max of the parsed application times.

    Times are handled as microseconds since 1970 in exact integer/decimal arithmetic; the
    mean and interpolated quartiles are truncated to whole microseconds.
    """
    micros = apps.select(F.lit("application_date").alias("column_name"),
                         stats.timestamp_to_micros(F.col("application_date")).alias("value"))
    if approx:
        basic = micros.groupBy("column_name").agg(
            F.count("value").alias("count"),
            F.sum(F.col("value").cast("decimal(38,0)")).alias("total"),
            F.min("value").alias("min"), F.max("value").alias("max"),
            F.percentile_approx("value", list(stats.QUARTILES), 10000).alias("qs"))
        quart = basic.select("column_name", *[F.col("qs")[i].alias(f"q{int(p * 100)}")
                                              for i, p in enumerate(stats.QUARTILES)])
        basic = basic.drop("qs")
    else:
        # Read the times once, as counts per distinct instant; everything else uses them.
        vc = stats.value_counts(micros)
        basic = vc.groupBy("column_name").agg(
            F.sum("cnt").alias("count"),
            F.sum(F.col("value").cast("decimal(38,0)") * F.col("cnt")).alias("total"),
            F.min("value").alias("min"), F.max("value").alias("max"))
        q = stats.quantiles_from_counts(vc, stats.QUARTILES, exact_decimal=True)
        quart = q.groupBy("column_name").agg(*[
            F.max(F.when(F.col("p") == p, F.floor("quantile"))).alias(f"q{int(p * 100)}")
            for p in stats.QUARTILES])
    spark = apps.sparkSession
    one = spark.createDataFrame([("application_date",)], "column_name string")
    out = one.join(basic, "column_name", "left").join(quart, "column_name", "left")

    def ts(c: Column) -> Column:
        return stats.micros_to_timestamp(c.cast("bigint"))

    return out.select(
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        ts(F.floor(F.col("total") / F.col("count"))).alias("mean"),
        ts(F.col("min")).alias("min"), ts(F.col("q25")).alias("q25"),
        ts(F.col("q50")).alias("q50"), ts(F.col("q75")).alias("q75"), ts(F.col("max")).alias("max"))


def describe_contract_counts(apps: DataFrame, approx: bool = False) -> DataFrame:
    """Summary of claims per application over non-null, non-empty lists."""
    values = apps.select(F.lit("number_of_contracts").alias("column_name"),
                         claim_count("contracts").alias("value"))
    return stats.describe_long(values, ["number_of_contracts"], approx=approx).drop("column_name")


def claim_values_long(flat: DataFrame) -> DataFrame:
    """(column_name, value) rows of the numeric and date claim fields; dates as days since
    1970-01-01."""
    return flat.select(_long([
        ("summa", F.col("summa")), ("loan_summa", F.col("loan_summa")),
        ("claim_date", stats.date_to_days(F.col("claim_date"))),
        ("contract_date", stats.date_to_days(F.col("contract_date")))])
    )


def describe_claims(flat: DataFrame, approx: bool = False) -> DataFrame:
    """Claim total and per-field statistics of summa, loan_summa, claim_date, contract_date
    (dates as days since 1970; no standard deviation for dates)."""
    d = stats.describe_long(claim_values_long(flat), CLAIM_STAT_COLUMNS, approx=approx,
                            std_columns=["summa", "loan_summa"], with_rows=True)
    # Every claim gives one row for each column, null or not.
    return d.withColumnRenamed("rows", "total_claims").select(
        "column_name", "total_claims", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


# ----- histograms -----

def hist_application_time(apps: DataFrame) -> DataFrame:
    ts = F.col("application_date")
    values = apps.where(ts.isNotNull()).select(_long([
        ("date", stats.date_to_days(F.to_date(ts))), ("hour", F.hour(ts)),
        ("minute", F.minute(ts)), ("second", F.second(ts))]))
    return stats.equal_width_histogram(values, {"date": 5, "hour": 24, "minute": 60, "second": 60})


def hist_contract_counts(apps: DataFrame, bins: int = 378) -> DataFrame:
    values = apps.select(F.lit("number_of_contracts").alias("column_name"),
                         claim_count("contracts").cast("double").alias("value"))
    return stats.equal_width_histogram(values, {"number_of_contracts": bins})


def hist_claim_amounts(flat: DataFrame, bins: int = 100) -> DataFrame:
    values = flat.select(_long([("summa", F.col("summa")), ("loan_summa", F.col("loan_summa"))]))
    return stats.equal_width_histogram(values, {"summa": bins, "loan_summa": bins})


def hist_claim_years(flat: DataFrame, bins: int = 100) -> DataFrame:
    values = flat.select(_long([("contract_year", F.year("contract_date")),
                                ("claim_year", F.year("claim_date"))]))
    return stats.equal_width_histogram(values, {"contract_year": bins, "claim_year": bins})


# ----- JSON type census -----

def _value_type(v: Column) -> Column:
    """Type name of one JSON value after cleaning (blank strings count as null).

    The value arrives as a variant. Spark's JSON-to-variant parser stores a number written
    without fraction or exponent as an integer type (or, beyond 18 digits, as a decimal of
    scale 0) and a number written with a fraction as a decimal with trailing zeros removed, so
    a scale-0 decimal of at most 18 digits was written with a fraction (``15.0``).
    """
    schema = F.schema_of_variant(v)
    kind = F.upper(F.split(schema, r"[<(]").getItem(0))
    text = F.variant_get(v, "$", "string")
    precision = F.regexp_extract(schema, r"^DECIMAL\((\d+),", 1).cast("int")
    scale = F.regexp_extract(schema, r"^DECIMAL\(\d+,(\d+)\)", 1).cast("int")
    return (F.when(v.isNull() | (kind == "VOID"), F.lit("null"))
            .when(kind == "STRING",
                  F.when(text.rlike(BLANK_PATTERN), F.lit("null"))
                  .when(text.rlike(DMY_PATTERN), F.lit("date")).otherwise(F.lit("string")))
            .when(kind == "BOOLEAN", F.lit("boolean"))
            .when(kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.lit("integer"))
            .when((kind == "DECIMAL") & (scale == 0) & (precision > 18), F.lit("integer"))
            .when(kind.isin("DECIMAL", "DOUBLE", "FLOAT"), F.lit("float"))
            .when(kind == "ARRAY", F.lit("array"))
            .when(kind == "OBJECT", F.lit("object"))
            .otherwise(F.lower(kind)))


def json_key_types(raw: DataFrame) -> DataFrame:
    """Distinct (key, value_type) over every key of every claim object in cells whose typed
    claim list is not null. Each cell is parsed once, into variant values."""
    # Nested objects may repeat a key; only the claims' own keys are looked at.
    raw.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    staged = raw.select(claim_fns.claim_maps(F.col("contracts"), "variant").alias("_vmaps"))
    impossible = F.exists("_vmaps", lambda m: F.exists(
        F.map_values(m), lambda v: is_impossible_dmy(F.variant_get(v, "$", "string"))))
    # Cells whose typed list would be null explode to nothing. Outer explode plus a filter on
    # the generated column: a plain explode makes the optimizer copy the parse into a filter.
    valid = F.when(claim_fns.all_objects(F.col("_vmaps")) & ~impossible, F.col("_vmaps"))
    entries = (staged.select(F.explode_outer(valid).alias("m"))
               .where(F.col("m").isNotNull())
               .select(F.explode("m").alias("key", "v")))
    return entries.select("key", _value_type(F.col("v")).alias("value_type")).distinct()


def json_value_types(raw: DataFrame) -> DataFrame:
    return json_key_types(raw).select("value_type").distinct()
