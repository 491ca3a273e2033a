"""Removing runs of lines that an earlier document, or an earlier place, already has, by winnowing.

A run of lines counts when it has ``RUN_LINES`` lines or ``RUN_WORDS`` words; longer repeats consist of
such runs.

1. Fingerprints are chosen by what a run holds alone: a line or a pair of neighbours with enough
   words, and else the smaller hash of the two pairs in a window of three lines. So every run that
   counts holds a fingerprint, and holds the same one wherever it stands.
2. The places of each fingerprint are joined. Most stand in one place only and go no further.
3. Around the others the match is extended both ways: each run that holds the fingerprint is
   compared with the first place that has the same run, and is deleted everywhere else. Neighbouring
   runs add up to the whole repeat.

Everything is DataFrame code: a document's lines are an array of hashes in its own row, and only
hashes of lines and runs are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpointed

RUN_LINES = 3
RUN_WORDS = 50
WORD = r"[^\x20\x09-\x0D]+"


def _lined(docs: DataFrame) -> DataFrame:
    """For each document its rank in the corpus order, and the number, words and hash of each of its
    lines that holds a word."""
    lines = F.transform(F.split("text", "\n"), lambda line, at: F.struct(
        at.alias("at"), F.regexp_count(line, F.lit(WORD)).alias("words"), F.xxhash64(line).alias("hash")))
    return docs.select(F.struct(F.col("doc_id").isNull(), "doc_id", "_key").alias("order"),
                       F.filter(lines, lambda x: x["words"] > 0).alias("lines"))


def _fingerprints(lined: DataFrame) -> DataFrame:
    """``_key, place, hash``: the fingerprints of each document, by their first line."""
    pair = lambda i: F.xxhash64(F.get("lines", i)["hash"], F.get("lines", i + 1)["hash"])
    exists = lambda i: (i >= 0) & (i + 1 < F.size("lines"))
    lone = F.transform("lines", lambda x, i: F.when(x["words"] >= RUN_WORDS, F.struct(i.alias("place"), x["hash"].alias("hash"))))
    smallest = lambda i: (exists(i - 1) & (pair(i) <= pair(i - 1))) | (exists(i + 1) & (pair(i) <= pair(i + 1)))
    words = lambda x, i: x["words"] + F.get("lines", i + 1)["words"]
    pairs = F.transform("lines", lambda x, i: F.when(
        exists(i) & ((words(x, i) >= RUN_WORDS) | smallest(i)), F.struct(i.alias("place"), pair(i).alias("hash"))))
    return (lined.select(F.col("order._key").alias("_key"), F.explode_outer(F.concat(lone, pairs)).alias("print"))
            .where("print is not null").select("_key", "print.*"))


def _runs(lined: DataFrame) -> DataFrame:
    """``order, hash, at, until`` (first and last line) of every run that holds a shared fingerprint."""
    prints = _fingerprints(lined)
    place = F.struct("_key", "place")
    shared = prints.groupBy("hash").agg(F.min(place).alias("one"), F.max(place).alias("other")).where("one < other")
    near = (prints.join(shared, "hash", "left_semi").groupBy("_key")
            .agg(F.collect_set("place").alias("places")))

    def run(i: Column, length: int) -> Column:
        lines = [F.get("lines", i + k) for k in range(length)]
        counts = lines[-1].isNotNull()
        if length < RUN_LINES:
            counts &= sum((x["words"] for x in lines), F.lit(0)) >= RUN_WORDS
        return F.when(counts, F.struct(F.xxhash64(*(x["hash"] for x in lines)).alias("hash"),
                                       lines[0]["at"].alias("at"), lines[-1]["at"].alias("until")))

    starts = F.array_distinct(F.flatten(F.transform("places", lambda i: F.sequence(F.greatest(i - RUN_LINES + 1, F.lit(0)), i))))
    runs = F.flatten(F.transform(starts, lambda i: F.array(*(run(i, n + 1) for n in range(RUN_LINES)))))
    return (lined.withColumn("_key", F.col("order._key")).join(near, "_key")
            .select("order", F.explode_outer(runs).alias("run")).where("run is not null").select("order", "run.*"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``_key, runs``: first and last line of each run that comes earlier, for documents with any."""
    runs = _runs(checkpointed(_lined(docs)))
    first = runs.groupBy("hash").agg(F.min(F.struct("order", "at")).alias("first"), F.count(F.lit(1)).alias("n"))
    return (runs.join(first.where("n > 1"), "hash").where(F.struct("order", "at") > F.col("first"))
            .groupBy(F.col("order._key").alias("_key")).agg(F.collect_set(F.struct("at", "until")).alias("runs")))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with a shorter ``text`` where runs of lines repeat, and ``n_deleted``, the number of
    lines removed.

    Removes every line in a run of at least ``RUN_LINES`` lines or ``RUN_WORDS`` words that comes
    earlier. Of equal runs the one in the document with the smallest doc_id stays (null last), within
    a document the first. Runs are judged on the input, not on what is left. Lines without a word
    never count and always stay. A null text stays null. Rows with equal doc_id and text are one
    document here, and each gets its result. A column named ``n_deleted`` is replaced.
    """
    keyed = docs.drop("n_deleted").withColumn("_key", F.xxhash64("doc_id", "text"))
    numbers = F.flatten(F.transform("runs", lambda run: F.sequence(run["at"], run["until"])))
    lined = (keyed.join(repeated_runs(keyed), "_key", "left")
             .withColumn("_lines", F.when(F.col("runs").isNotNull(), F.split("text", "\n")))
             .withColumn("_deleted", F.filter(F.array_sort(F.array_distinct(numbers)),
                                              lambda i: F.get("_lines", i).rlike(WORD))))
    # Keeps what lies between the deleted lines.
    borders = F.concat(F.array(F.lit(-1)), F.col("_deleted"), F.array(F.size("_lines")))
    kept = F.flatten(F.zip_with(
        F.slice(borders, 1, F.size(borders) - 1), F.slice(borders, 2, F.size(borders) - 1),
        lambda before, after: F.slice("_lines", before + 2, after - before - 1)))
    return (lined.withColumn("text", F.when(F.col("runs").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
            .withColumn("n_deleted", F.coalesce(F.size("_deleted"), F.lit(0)))
            .select(*[c for c in docs.columns if c != "n_deleted"], "n_deleted"))
