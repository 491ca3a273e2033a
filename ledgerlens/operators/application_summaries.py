"""Monthly summaries of loan applications that merge into a profile of any period.

A summary holds, for one month and measure, exact totals and two sketches: HyperLogLog for distinct ids,
KLL for quantiles. Both merge without loss of their error bounds, so new applications are summarised
alone and added to what is stored, and a period is answered from a few rows for each month.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.features import claim_count
from ledgerlens.operators import stats
from ledgerlens.sources import warehouse as wh

MEASURES = ("application_date", "number_of_contracts", "summa", "loan_summa")
#: KLL size: a quantile's rank is off by about 0.25 % of the values at most.
QUANTILE_SIZE = 1200
#: HyperLogLog size as a power of two: a distinct count is off by about 0.8 %.
DISTINCT_SIZE = 14
MICROS_PER_DAY = 86_400_000_000


def _merged_totals() -> list[Column]:
    return [F.sum("count").alias("count"), F.sum("total").alias("total"), F.min("min").alias("min"),
            F.max("max").alias("max"), F.hll_union_agg("ids").alias("ids"), F.kll_merge_agg_double("values").alias("values")]


def summarize(apps: DataFrame) -> DataFrame:
    """``month, measure`` and the summary of parsed applications, in one pass.

    Measures are the application time in days since 1970, the number of claims, and both amounts
    over all claims. Repeated applications count each time. Applications without a date are left out.
    """
    def entries(measure, values):
        return F.transform(values, lambda v: F.struct(F.lit(measure).alias("measure"), v.cast("double").alias("value")))

    days = stats.timestamp_to_micros(F.col("application_date")) / MICROS_PER_DAY
    # Each measure has at least one entry, so months without claims have all four as well.
    amounts = [entries(name, F.concat(F.array(F.lit(None).cast("double")),
                                      F.coalesce(F.col("contracts")[name], F.array().cast("array<double>"))))
               for name in ("summa", "loan_summa")]
    measured = apps.select("id", F.trunc("application_date", "month").alias("month"), F.explode_outer(F.concat(
        entries("application_date", F.array(days)), entries("number_of_contracts", F.array(claim_count("contracts"))),
        *amounts)).alias("m")).where("month is not null").select("id", "month", "m.*")
    return measured.groupBy("month", "measure").agg(
        F.count("value").alias("count"), F.sum("value").alias("total"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.hll_sketch_agg("id", DISTINCT_SIZE).alias("ids"), F.kll_sketch_agg_double("value", QUANTILE_SIZE).alias("values"))


def add_applications(apps: DataFrame, database: str, table: str, load_name: str) -> bool:
    """Merge the summaries of newly arrived applications into the stored ones, whatever months they
    belong to. Returns False, and changes nothing, if a load of this name was merged before.

    The stored table has four rows for each month and is replaced as a whole, so a load is merged in full
    or not at all. Loads must run one after another.
    """
    spark = apps.sparkSession
    fresh = summarize(apps).withColumn("loads", F.array(F.lit(load_name)))
    if spark.catalog.tableExists(wh.qualified(database, table)):
        stored = spark.table(wh.qualified(database, table))
        if stored.where(F.array_contains("loads", load_name)).head(1):
            return False
        fresh = stored.unionByName(fresh).groupBy("month", "measure").agg(
            *_merged_totals(), F.array_distinct(F.flatten(F.collect_list("loads"))).alias("loads"))
    wh.replace_table(fresh.coalesce(1), database, table)
    return True


def profile_periods(spark: SparkSession, database: str, table: str,
                    periods: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Profile of each period, given as first and last month, from the stored summaries alone.

    Counts, means and extremes are exact, quartiles and distinct applications approximate. Every period has
    all measures; one without values has count 0 and nulls.
    """
    months = spark.createDataFrame(list(periods), "first_month date, last_month date").select(
        "*", F.explode(F.array(*map(F.lit, MEASURES))).alias("measure"),
        F.explode(F.sequence("first_month", "last_month", F.expr("interval 1 month"))).alias("month"))
    merged = months.join(spark.table(wh.qualified(database, table)), ["month", "measure"], "left").groupBy(
        "first_month", "last_month", "measure").agg(*_merged_totals())
    quartiles = [F.when(F.col("count") > 0, F.kll_sketch_get_quantile_double("values", F.lit(p))).alias(f"q{int(p * 100)}")
                 for p in stats.QUARTILES]
    return merged.select(
        "first_month", "last_month", "measure", F.coalesce(F.hll_sketch_estimate("ids"), F.lit(0)).alias("applications"),
        F.coalesce("count", F.lit(0)).alias("count"), F.when(F.col("count") > 0, F.col("total") / F.col("count")).alias("mean"),
        "min", *quartiles, "max")
