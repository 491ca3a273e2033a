"""Exact top-k search by inner product, with distributed histogram selection.

Every query is scored against every vector, block by block. Instead of sorting the scores, each
pass counts them in ``BINS`` equal bins of the interval that holds the k-th highest score, adds
the counts over all tasks, and narrows the interval to one bin. When it is one value wide, a last
pass keeps the scores from there on and orders them. No pass stores the scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpointed

SCALE = 1024
BINS = 1024


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the vectors of each length in a batch, with their scaled integer components."""
    for batch in batches:
        vectors = batch.column("vector")
        lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
        for length in np.unique(lengths):
            own = batch.filter(pa.array(lengths == length))
            values = np.floor(own.column("vector").flatten().to_numpy(zero_copy_only=False)
                              .astype(np.float64) * SCALE).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(length)], pa.int64()),
                 pa.array([own.column("key").to_numpy().astype(np.int64).tobytes()], pa.binary()),
                 pa.array([own.column("vec_id").to_numpy().astype(np.int64).tobytes()], pa.binary()),
                 pa.array([values.tobytes()], pa.binary()),
                 pa.array([float(np.sqrt((values.astype(np.float64).reshape(len(own), -1) ** 2)
                                         .sum(1).max(initial=0)))], pa.float64())],
                ["length", "keys", "ids", "components", "norm"])


def _scores(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Query keys, query ids, candidate ids and the score of each pair, of two packed blocks."""
    ints = {k: np.frombuffer(row[k], np.int64) for k in
            ("keys", "ids", "components", "other_ids", "other_components")}
    left = ints["components"].reshape(len(ints["ids"]), row["length"])
    right = ints["other_components"].reshape(len(ints["other_ids"]), row["length"])
    if row["norm"] * row["other_norm"] < 2**53:  # doubles are exact up to here, and much faster
        scores = (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    else:
        scores = left @ right.T
    return ints["keys"], ints["ids"], ints["other_ids"], scores


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            keys, ids, others, scores = _scores(row)
            state = {s["key"]: s for s in row["state"]}
            found: list[list[np.ndarray]] = [[], [], []]
            for key, own, line in zip(keys, ids, scores):
                above = line[others != own] - state[key]["low"]
                above = above[(above >= 0) & (above < state[key]["span"])]
                counts = np.bincount(above // state[key]["width"])
                bins = np.flatnonzero(counts)
                for column, values in zip(found, (np.full(len(bins), key), bins, counts[bins])):
                    column.append(values)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x) if x else [], pa.int64()) for x in found], ["key", "bin", "n"])


def _highest(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, ids, others, scores = _scores(row)
                state = {s["key"]: s for s in row["state"]}
                found: list[list[np.ndarray]] = [[], [], [], []]
                for key, own, line in zip(keys, ids, scores):
                    at = np.flatnonzero((line >= state[key]["low"]) & (others != own))
                    at = at[np.lexsort((others[at], -line[at]))[:k]]
                    for column, values in zip(found, (np.full(len(at), key), np.full(len(at), own),
                                                      others[at], line[at])):
                        column.append(values)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x) if x else [], pa.int64()) for x in found],
                    ["key", "query_id", "vec_id", "score"])
    return run


def _pairs(query_blocks: DataFrame, blocks: DataFrame, parts: int) -> DataFrame:
    """Every query block beside every block of its length.

    Vectors mostly have one length, which as the only key would bring all pairs to one task. So the
    blocks are dealt over ``parts`` numbered parts, and the query blocks go to each of them.
    """
    row = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))
    others = blocks.select("length", F.col("ids").alias("other_ids"),
                           F.col("components").alias("other_components"), F.col("norm").alias("other_norm"),
                           ((F.spark_partition_id() + row) % parts).alias("part"))
    everywhere = query_blocks.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))))
    return everywhere.join(others, ["length", "part"])


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of each query.

    Both tables have ``vec_id`` and ``embedding``. Components count as ``floor(1024 * x)``, so
    scores are exact integers (they must fit 64 bits); equal scores rank by the smaller vec_id. A
    query is not compared with rows of its own vec_id, nor with vectors of another length. Rows
    with a null vec_id, a null vector, or a null or non-finite component take no part. A repeated
    query row is answered again. With fewer than ``k`` candidates all are returned.
    """
    def packed(rows: DataFrame) -> DataFrame:
        usable = ("vec_id is not null and embedding is not null and forall(embedding, "
                  "x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
        return checkpointed(
            rows.where(usable).select(F.monotonically_increasing_id().alias("key"), "vec_id",
                                      F.col("embedding").alias("vector"))
            .mapInArrow(_packed, "length bigint, keys binary, ids binary, components binary, norm double"))

    query_blocks, blocks = packed(queries), packed(vectors)
    query_blocks = query_blocks.withColumn("block", F.monotonically_increasing_id())
    most, n_blocks = blocks.agg(F.max("norm"), F.count(F.lit(1))).first()
    largest = query_blocks.agg(F.max("norm")).first()[0], most
    parts = max(1, min(n_blocks, 2 * queries.sparkSession.sparkContext.defaultParallelism))
    reach = int((largest[0] or 0) * (largest[1] or 0)) + 2
    width = -(-2 * reach // BINS)

    def scored(state: DataFrame) -> DataFrame:
        own = state.groupBy("block").agg(F.collect_list(F.struct("key", "low", "span", "width")).alias("state"))
        return _pairs(query_blocks.join(own, "block"), blocks, parts)

    state = checkpointed(query_blocks.mapInArrow(_keys, "block bigint, key bigint")
                         .select("block", "key", F.lit(-reach).cast("bigint").alias("low"),
                                 F.lit(width * BINS).cast("bigint").alias("span"),
                                 F.lit(width).cast("bigint").alias("width"),
                                 F.lit(k).cast("bigint").alias("missing")))
    downward = Window.partitionBy("key").orderBy(F.desc("bin"))
    while True:
        counts = scored(state).mapInArrow(_counts, "key bigint, bin bigint, n bigint")
        reached = (counts.groupBy("key", "bin").agg(F.sum("n").alias("n"))
                   .withColumn("total", F.sum("n").over(downward))
                   .join(state.select("key", "missing"), "key").where("total >= missing")
                   .groupBy("key").agg(F.max_by(F.struct("bin", (F.col("missing") - F.col("total") + F.col("n"))
                                                         .alias("left")), "bin").alias("found")))
        # A query with fewer candidates than k reaches no bin and keeps its lowest value.
        state = checkpointed(state.join(reached, "key", "left").select(
            "block", "key", F.expr("low + coalesce(found.bin, 0) * width").alias("low"),
            F.col("width").alias("span"),
            F.lit(max(1, -(-width // BINS))).cast("bigint").alias("width"),
            F.expr("coalesce(found.left, missing)").alias("missing")))
        if width == 1:
            break
        width = -(-width // BINS)
    order = Window.partitionBy("key").orderBy(F.desc("score"), "vec_id")
    return (scored(state).mapInArrow(_highest(k), "key bigint, query_id bigint, vec_id bigint, score bigint")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            keys = np.frombuffer(row["keys"], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), row["block"])), pa.array(keys)],
                                             ["block", "key"])
