"""Mixing sources to target token weights by entropy balancing.

Every document gets a rate, the expected number of its copies in the mix. Among all rates that
meet each source's token target, entropy balancing picks those closest to "every document once"
in relative entropy, in which a document weighs its tokens divided by its tilt. They have the form ``min(cap, exp(multiplier * tilt))``: one multiplier for
each source, and a tilt that grows slowly with a document's length. The multipliers solve a convex
dual problem, which Newton's method does in a few steps.

Lengths enter by class, ``CLASSES_PER_OCTAVE`` to each doubling. The token sums of a source's
classes are all the dual needs: at most a few hundred numbers for each source at any corpus
size, summed over all documents in parallel. The dual separates by source, so all sources take
their Newton steps at the same time, as expressions over their rows of class sums.

Rates become whole copies by systematic rounding. Along each source's documents, ordered by
length class, the running sum of rates goes up; a document gets as many copies as whole numbers
are passed at its place. So a source's tokens differ from its target by one document at most, and
the best of ``PHASES`` starting points for the running sum makes that a fraction of one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
CLASSES_PER_OCTAVE = 8
#: The tilt is the mean length of a class, relative to the source's, to this power; 0 would give
#: all documents of a source one rate.
LENGTH_TILT = 0.25
NEWTON_STEPS = 60
#: Parts of a length class that are ordered separately, so that no class is sorted by one task.
CHUNKS = 256
PHASES = 32


def source_targets(sizes: DataFrame, weights: list[float], share: float, cap: float) -> DataFrame:
    """``source, source_size, target`` from ``sizes(source, source_size)``.

    Sources take the ``weights`` in turn, by code point, null last. ``share`` times all tokens is
    divided by weight; no target exceeds ``cap`` times its source, and what a capped source
    leaves goes to the others by weight, until none is above.
    """
    rank = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    weighted = sizes.withColumn("weight", F.element_at(
        F.array(*map(F.lit, map(float, weights))), (F.row_number().over(rank) - 1) % len(weights) + 1))
    # Water filling: with sources in the order in which they reach their cap, the common level
    # is the highest of the levels found by capping exactly the sources before each one.
    limit = F.lit(float(cap)) * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), F.encode("source", "UTF-8"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = weighted.withColumn("level", (
        F.lit(float(share)) * F.sum("source_size").over(everything)
        - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(after))
    return levels.select("source", "source_size", F.least(
        limit, F.max("level").over(everything) * F.col("weight")).alias("target"))


def _newton(target: Column, low: Column, high: Column, cap: float) -> Column:
    """The multiplier at which the class sums in column ``sums`` give ``target`` tokens."""
    rate = lambda at, c: F.exp(at * c["tilt"])

    def step(state: Column, _: Column) -> Column:
        at = state["at"]
        gap = F.aggregate("sums", -target, lambda s, c: s + c["tokens"] * F.least(F.lit(cap), rate(at, c)))
        slope = F.aggregate("sums", F.lit(0.0), lambda s, c: s + F.when(
            rate(at, c) < cap, c["tokens"] * c["tilt"] * rate(at, c)).otherwise(0.0))
        low = F.when(gap < 0, at).otherwise(state["low"])
        high = F.when(gap < 0, state["high"]).otherwise(at)
        there = at - gap / F.greatest(slope, F.lit(1e-300))
        # A step that leaves the bracket is replaced by the bracket's middle.
        return F.struct(low.alias("low"), high.alias("high"), F.when(
            (there >= low) & (there <= high), there).otherwise((low + high) / 2).alias("at"))

    start = F.struct(low.alias("low"), high.alias("high"), F.lit(0.0).alias("at"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), start, step)["at"]


def balanced_rates(classes: DataFrame, targets: DataFrame, cap: float) -> DataFrame:
    """``source, class, rate``: the entropy-balanced rate of each length class, from
    ``classes(source, class, n, tokens)`` and ``targets(source, source_size, target)``."""
    sums = (classes.where("tokens > 0").groupBy("source", "class")
            .agg(F.sum("n").alias("n"), F.sum("tokens").alias("tokens")))
    own = sums.groupBy("source").agg(
        F.array_sort(F.collect_list(F.struct("class", "n", "tokens"))).alias("sums"),
        (F.sum("tokens") / F.sum("n")).alias("mean"))
    own = (own.withColumn("sums", F.transform("sums", lambda c: F.struct(
        c["class"].alias("class"), c["tokens"].cast("double").alias("tokens"),
        F.pow(c["tokens"] / c["n"] / F.col("mean"), F.lit(LENGTH_TILT)).alias("tilt"))))
        .join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))))
    # The solution lies between the multipliers that the least tilted class alone would need.
    least = F.array_min(F.transform("sums", lambda c: c["tilt"]))
    low = F.least(F.lit(0.0), F.log(F.col("target") / F.col("source_size")) / least)
    high = F.lit(math.log(cap)) / least
    own = own.withColumn("low", low).withColumn("high", high)
    solved = own.withColumn("at", _newton(F.col("target"), F.col("low"), F.col("high"), cap))
    return (solved.select("source", "at", F.explode("sums").alias("c"))
            .select("source", "c.class", F.least(F.lit(cap), F.exp(F.col("at") * F.col("c.tilt"))).alias("rate")))


def word_count(text: str) -> Column:
    """The number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_mix(docs: DataFrame, weights: list[float], share: float, cap: float = 2.0) -> DataFrame:
    """The rows of ``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``size`` counts the words of the whole ``text`` (null: 0) and ``copies``, never above ``cap``,
    says how often the mix takes the document; the words taken from a source come near its
    ``target``. A document without words has no copies. Null is a source of its own; repeated
    rows count each. The same rows give the same result in any order. ``docs`` needs ``doc_id``,
    ``text`` and ``source``; its columns named like an added one are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    return mix_sized(docs.withColumn("size", word_count("text")), weights, share, cap)


def mix_sized(docs: DataFrame, weights: list[float], share: float, cap: float = 2.0) -> DataFrame:
    """:func:`source_mix` for ``docs(doc_id, source, size)`` whose sizes are known. The rows are read
    three times, so sizes that take long to count should be stored before."""
    cap = float(cap)
    sized = (docs.withColumn("_class", F.floor(F.log2(F.greatest("size", F.lit(1))) * CLASSES_PER_OCTAVE).cast("int"))
             .withColumn("_chunk", F.pmod(F.xxhash64("doc_id", "size"), F.lit(CHUNKS))))
    chunks = checkpointed(sized.groupBy("source", F.col("_class").alias("class"), F.col("_chunk").alias("chunk"))
                          .agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("tokens")))
    targets = checkpointed(source_targets(
        chunks.groupBy("source").agg(F.sum("tokens").alias("source_size")), weights, share, cap))
    rates = balanced_rates(chunks, targets, cap)

    # Where each chunk starts on the running sum of rates along its source.
    along = Window.partitionBy("_source").orderBy("class", "chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (chunks.withColumnRenamed("source", "_source")
              .join(rates.withColumnRenamed("class", "_class"),
                    F.col("_source").eqNullSafe(F.col("source")) & (F.col("class") == F.col("_class"))
                    & (F.col("tokens") > 0), "left").drop("source", "_class")
              .withColumn("_rate", F.coalesce("rate", F.lit(0.0)))
              .withColumn("_start", F.coalesce(F.sum(F.col("_rate") * F.col("n")).over(along), F.lit(0.0)))
              .join(targets, F.col("_source").eqNullSafe(F.col("source")))
              .select("_source", F.col("class").alias("_c"), F.col("chunk").alias("_k"), "_rate", "_start",
                      "source_size", "target"))
    rank = Window.partitionBy("source", "_class", "_chunk").orderBy("doc_id", "size")
    mixed = (sized.join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_class") == F.col("_c"))
                        & (F.col("_chunk") == F.col("_k")))
             .withColumn("_place", F.col("_start") + F.col("_rate") * (F.row_number().over(rank) - 1)))

    def copies(phase: Column) -> Column:
        place = F.col("_place") + phase
        passed = F.least(F.floor(place + F.col("_rate")) - F.floor(place), F.ceil("_rate"), F.lit(math.floor(cap)))
        return F.when(F.col("size") > 0, passed).otherwise(0).cast("bigint")

    phases = [F.lit((k + 0.5) / PHASES) for k in range(PHASES)]
    taken = F.array(*(F.abs(F.sum(F.col("size") * copies(phase)) - F.first("target")) for phase in phases))
    best = checkpointed(mixed.groupBy("_source").agg(taken.alias("misses")).select(
        F.col("_source").alias("_s"),
        F.element_at(F.array(*phases), F.array_position("misses", F.array_min("misses")).cast("int")).alias("_phase")))
    return (mixed.join(best, F.col("_source").eqNullSafe(F.col("_s"))).withColumn("copies", copies(F.col("_phase")))
            .select(*docs.columns, "source_size", "target", "copies"))


def take_copies(mix: DataFrame) -> DataFrame:
    """The rows of a mix, each as often as its ``copies`` say."""
    return (mix.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .drop("_copy", "size", "source_size", "target", "copies"))
