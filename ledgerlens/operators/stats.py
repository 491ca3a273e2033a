"""Distributed summary statistics: exact and approximate quantiles, describe-style summaries
and equal-width histograms, over long-format input ``(column_name, value)``.

Exact quantiles never gather a column's values in one task. Values are first counted per
distinct value (a partial aggregate, so a value held by a third of the rows is one row), the
distinct values are range-partitioned and ranked inside each partition, and each partition's
starting rank is the running total of the partition sizes before it (a table with one row per
partition, broadcast back). The quantile positions are then matched against each value's rank
interval. The range-partitioned table is checkpointed so that the partition numbering used for
the ranks and for the offsets is the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpointed

QUARTILES = (0.25, 0.5, 0.75)
EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
EPOCH_DATE = "DATE'1970-01-01'"


def timestamp_to_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz`` (no time-zone shift)."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), ts)


def micros_to_timestamp(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, F.expr(EPOCH_NTZ))


def date_to_days(d: Column) -> Column:
    return F.datediff(d, F.expr(EPOCH_DATE))


def value_counts(values: DataFrame, group: str = "column_name", value: str = "value"
                 ) -> DataFrame:
    """(group, value, cnt, rows, pid): rows counted per distinct value, range-partitioned by
    (group, value) and checkpointed, so that every later step reads the values once and the
    partition numbering ``pid`` stays fixed.

    Nulls are not filtered out beforehand (the optimizer would copy the expression computing
    the value into the filter); the null value's group simply gets ``cnt`` 0, so it takes no
    rank and adds nothing to any statistic; ``rows`` counts its rows too."""
    counts = values.groupBy(group, value).agg(F.count(value).alias("cnt"), F.count(F.lit(1)).alias("rows"))
    return checkpointed(counts.repartitionByRange(group, value)
                        .withColumn("pid", F.spark_partition_id()))


def rank_intervals(ranged: DataFrame, group: str, value: str) -> DataFrame:
    """(group, value, first_rank, last_rank) over the sorted values of each group, 0-based,
    from :func:`value_counts` output."""
    in_part = Window.partitionBy("pid", group).orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1)
    local = ranged.withColumn("before_in_part", F.coalesce(F.sum("cnt").over(in_part), F.lit(0)))
    part_sizes = ranged.groupBy(group, "pid").agg(F.sum("cnt").alias("part_cnt"))
    before_part = Window.partitionBy(group).orderBy("pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = part_sizes.select(
        group, "pid", F.coalesce(F.sum("part_cnt").over(before_part), F.lit(0)).alias("offset"))
    ranked = local.join(offsets, [group, "pid"])
    first = F.col("offset") + F.col("before_in_part")
    return ranked.select(group, value, first.alias("first_rank"),
                         (first + F.col("cnt") - 1).alias("last_rank"))


def quantiles_from_counts(ranged: DataFrame, probs: Sequence[float] = QUARTILES,
                          group: str = "column_name", value: str = "value",
                          exact_decimal: bool = False) -> DataFrame:
    """Per group and probability p: the linear interpolation between the sorted values at
    0-based positions floor(p (n - 1)) and ceil(p (n - 1)), from :func:`value_counts` output.

    Returns (group, p, quantile). With ``exact_decimal`` the interpolation is carried out in
    decimal arithmetic (for microsecond timestamps).
    """
    intervals = rank_intervals(ranged, group, value)
    sizes = ranged.groupBy(group).agg(F.sum("cnt").alias("n"))
    p_values = F.array(*[F.lit(str(p)).cast("decimal(10,6)") for p in probs])
    targets = (sizes.select(group, "n", F.explode(p_values).alias("p"))
               .withColumn("pos", F.col("p") * (F.col("n") - 1))
               .withColumn("r0", F.floor("pos"))
               .withColumn("r1", F.ceil("pos")))
    rank = F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("r0").alias("r")),
                             F.struct(F.lit(1).alias("side"), F.col("r1").alias("r"))))
    wanted = targets.select(F.col(group).alias("_g"), "p", "pos", "r0", rank.alias("t")).select(
        "_g", "p", "pos", "r0", "t.side", "t.r")
    # Groups can be many, so Spark chooses how to join by their size.
    hits = intervals.join(
        wanted,
        (F.col(group) == F.col("_g")) & (F.col("r") >= F.col("first_rank"))
        & (F.col("r") <= F.col("last_rank"))).select(
        F.col("_g").alias(group), "p", "pos", "r0", "side", F.col(value).alias("v"))
    per_p = hits.groupBy(group, "p", "pos", "r0").agg(
        F.max(F.when(F.col("side") == 0, F.col("v"))).alias("v0"),
        F.max(F.when(F.col("side") == 1, F.col("v"))).alias("v1"))
    frac = F.col("pos") - F.col("r0")
    if exact_decimal:
        v0 = F.col("v0").cast("decimal(38,8)")
        v1 = F.col("v1").cast("decimal(38,8)")
        q = v0 + (v1 - v0) * frac
    else:
        v0 = F.col("v0").cast("double")
        v1 = F.col("v1").cast("double")
        q = v0 + (v1 - v0) * frac.cast("double")
    return per_p.select(group, F.col("p").cast("double").alias("p"), q.alias("quantile"))


def exact_quantiles(values: DataFrame, probs: Sequence[float] = QUARTILES,
                    group: str = "column_name", value: str = "value",
                    exact_decimal: bool = False) -> DataFrame:
    """Exact interpolated quantiles of long-format ``values`` (see
    :func:`quantiles_from_counts`)."""
    return quantiles_from_counts(value_counts(values, group, value), probs, group, value,
                                 exact_decimal)


def _pivot_quartiles(q: DataFrame, group: str, probs: Sequence[float]) -> DataFrame:
    cols = [F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(f"q{int(p * 100)}")
            for p in probs]
    return q.groupBy(group).agg(*cols)


def describe_long(values: DataFrame, columns: Sequence[str], approx: bool = False,
                  group: str = "column_name", value: str = "value",
                  std_columns: Sequence[str] | None = None,
                  accuracy: int = 10000, with_rows: bool = False) -> DataFrame:
    """count, mean, std, min, q25, q50, q75, max per listed column of long-format values;
    ``with_rows`` adds ``rows``, which counts null values too.

    Every listed column gets a row (count 0, other fields null when it has no values).
    ``std_columns`` limits which columns report a standard deviation (sample, n - 1).

    Exact mode reads the values once, into per-value counts (:func:`value_counts`); the
    moments, extremes and quartiles are all computed from those counts. Approximate mode is a
    single aggregate with ``percentile_approx`` (rank error at most 1/``accuracy``).
    """
    spark = values.sparkSession
    v = values
    if approx:
        pa = F.percentile_approx(value, list(QUARTILES), accuracy)
        stats = v.groupBy(group).agg(
            F.count(value).alias("count"), F.count(F.lit(1)).alias("rows"), F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("std"), F.min(value).cast("double").alias("min"),
            F.max(value).cast("double").alias("max"), pa.alias("qs")).select(
            group, "count", "rows", "mean", "std", "min", "max",
            *[F.col("qs")[i].cast("double").alias(f"q{int(p * 100)}")
              for i, p in enumerate(QUARTILES)])
    else:
        vc = value_counts(v, group, value)
        x = F.col(value).cast("double")
        basic = vc.groupBy(group).agg(
            F.sum("cnt").alias("count"), F.sum("rows").alias("rows"),
            F.try_divide(F.sum(x * F.col("cnt")), F.sum("cnt")).alias("mean"),
            F.min(x).alias("min"), F.max(x).alias("max"))
        # One row per column: broadcast the means back for the second moment.
        spread = (vc.join(F.broadcast(basic.select(group, "mean")), group)
                  .groupBy(group).agg(F.sum(F.col("cnt") * F.pow(x - F.col("mean"), 2)).alias("ss")))
        quart = _pivot_quartiles(quantiles_from_counts(vc, QUARTILES, group, value), group,
                                 QUARTILES)
        stats = (basic.join(spread, group, "left").join(quart, group, "left")
                 .withColumn("std", F.when(F.col("count") > 1,
                                           F.sqrt(F.col("ss") / (F.col("count") - 1)))))
    names = spark.createDataFrame([(c,) for c in columns], f"{group} string")
    out = names.join(stats, group, "left")
    std = F.col("std")
    if std_columns is not None:
        std = F.when(F.col(group).isin(list(std_columns)), std)
    return out.select(group, F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
                      F.col("mean").cast("double").alias("mean"), std.cast("double").alias("std"),
                      "min", "q25", "q50", "q75", "max",
                      *([F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")] if with_rows else []))


def equal_width_histogram(values: DataFrame, bins: dict[str, int], group: str = "column_name",
                          value: str = "value") -> DataFrame:
    """Equal-width bins between each column's observed min and max (last bin closed).

    A constant column is widened by 0.5 each way. Every bin 1..n is returned, empty ones with
    count 0; columns without values return no rows. Output: (column_name, bin, bin_lo, bin_hi,
    count).
    """
    spark = values.sparkSession
    # Rows are first counted per distinct value and the counts stored, so the range (min/max) and
    # the bins read them and the values are produced once.
    vc = checkpointed(values.select(group, F.col(value).cast("double").alias("x"))
                      .groupBy(group, "x").agg(F.count("x").alias("cnt")))
    n_bins = spark.createDataFrame(list(bins.items()), f"{group} string, n int")
    stats = (vc.groupBy(group).agg(F.min("x").alias("lo0"), F.max("x").alias("hi0"))
             .where(F.col("lo0").isNotNull())
             .join(F.broadcast(n_bins), group)
             .select(group, "n",
                     F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5)
                     .otherwise(F.col("lo0")).alias("lo"),
                     F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5)
                     .otherwise(F.col("hi0")).alias("hi"))
             .withColumn("w", (F.col("hi") - F.col("lo")) / F.col("n")))
    # One row per column: broadcast to the value counts, then sum per bin.
    bin_of = F.least(F.col("n"), F.floor((F.col("x") - F.col("lo")) / F.col("w")) + 1).cast("int")
    counted = (vc.join(F.broadcast(stats), group)
               .groupBy(group, bin_of.alias("bin")).agg(F.sum("cnt").alias("count")))
    all_bins = stats.select(group, "lo", "w", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("bin"))
    return (all_bins.join(counted, [group, "bin"], "left")
            .select(group, F.col("bin").cast("int"),
                    (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_lo"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_hi"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))
