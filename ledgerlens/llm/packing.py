"""Packing documents into fixed-length training sequences with a controlled source mixture.

Documents are tokenised once and dealt evenly over blocks of about ``BLOCK_TOKENS``. Inside a
block every source is a queue. A deficit counter for each source grows by its target share of
every window and shrinks by the tokens it places, and the source that is owed most goes next, so
each stretch of windows holds the sources in proportion. What a source is owed when a block ends
follows from the token counts alone; the next block starts from there, without waiting for it.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from ledgerlens.llm.text_arrays import pieces, span_hashes, word_spans
from ledgerlens.session import checkpointed, scratch_path

BLOCK_TOKENS = 1 << 22
#: A source places at least this many tokens at a time, if its document has them.
LEAST_PIECE = 256
#: Words whose ids a worker remembers, at about 40 bytes each; beyond that it starts over.
WORDS_KEPT = 1_500_000
#: New words encoded together: the tokenizer's own record of a word takes far more memory than its ids.
WORDS_ENCODED = 2048
#: Bytes of text tokenised together.
TEXT_BYTES = 1 << 20


class WordTokenizer:
    """Token ids of whole texts, for a tokenizer that treats words apart and drops white space.

    Such a tokenizer gives a text the ids of its words in a row, so each distinct word needs
    encoding only once. For any other tokenizer whole texts are encoded.
    """

    def __init__(self, path: str):
        # Spark already runs a worker on each core; more threads only cost memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        probe = self._encode(["so it's", "so", "it's", " \n\t"])
        self.by_word = probe[0] == probe[1] + probe[2] and not probe[3]
        self._forget()

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # of known words, sorted
        self.rows = np.zeros(0, np.int32)  # where each of them is in ``starts``
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode new words, given with their sorted hashes."""
        ids, sizes = [self.ids], []
        for at in range(0, len(words), WORDS_ENCODED):
            found = self._encode(words[at:at + WORDS_ENCODED])
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
            sizes += map(len, found)
        rows = np.arange(len(self.rows), len(self.rows) + len(words), dtype=np.int32)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.rows = np.insert(self.hashes, at, hashes), np.insert(self.rows, at, rows)
        self.ids = np.concatenate(ids)
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each text."""
        if not self.by_word:
            found = self._encode([data[a:b].tobytes().decode() for a, b in zip(offsets, offsets[1:])])
            return (np.concatenate([np.zeros(0, np.uint32), *(np.array(x, np.uint32) for x in found)]),
                    np.array([len(x) for x in found], np.int64))
        starts, ends, owner = word_spans(data, offsets)
        hashes, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > WORDS_KEPT:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == hashes[known]
        new = np.flatnonzero(~known)
        if len(new):
            at = first[new]
            self._learn(hashes[new], [data[a:b].tobytes().decode() for a, b in zip(starts[at], ends[at])])
        rows = self.rows[np.searchsorted(self.hashes, hashes)][which]
        counts = self.starts[rows + 1] - self.starts[rows]
        before = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(self.starts[rows] - before[:-1], counts) + np.arange(before[-1])]
        words = np.searchsorted(owner, np.arange(len(offsets)))
        return ids, np.diff(before[words])


@lru_cache(1)
def _worker_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks that a Python worker runs, so they share the words it knows."""
    return WordTokenizer(path)


def _tokenize(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _worker_tokenizer(path)
        kind = np.uint16 if max(tokenizer.tokenizer.get_vocab_size(), end_id) < 2**16 else np.uint32
        for batch in batches:
            for first, end, data, offsets in pieces(batch.column("text"), TEXT_BYTES):
                ids, counts = tokenizer.encode(data, offsets)
                cuts = np.cumsum(counts)
                ids = np.insert(ids, cuts, end_id).astype(kind)  # one end mark after each text
                sizes = counts + 1
                ends = np.cumsum(sizes)
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("source"), pa.array(sizes, pa.int64()),
                     pa.array([ids[b - n:b].tobytes() for b, n in zip(ends, sizes)], pa.binary())],
                    ["doc_id", "source", "doc_tokens", "ids"])
            # The worker stays for later tasks, and would keep what its largest batches took.
            pa.default_memory_pool().release_unused()
    return run


def _fill(window: int):
    """Packs one block: its documents on the left, each source's share and debt on the right."""
    def run(documents: pa.Table, sources: pa.Table) -> pa.Table:
        sources = sources.to_pydict()
        shares = dict(zip(sources["source"], sources["share"]))
        owed = dict(zip(sources["source"], sources["owed"]))
        documents = documents.sort_by("slot")
        sizes = documents.column("doc_tokens").to_numpy()
        queues: dict[str | None, list[int]] = defaultdict(list)
        for row, source in enumerate(documents.column("source").to_pylist()):
            queues[source].append(row)
        for rows in queues.values():
            rows.reverse()
        placed = np.zeros(len(sizes), np.int64)
        out: list[tuple[int, int, int, int, int]] = []  # row, start, length, sequence, offset
        left, sequence = int(sizes.sum()), 0
        while left:
            # The last tokens go into sequences of powers of two, which need no padding.
            room = size = window if left >= window else 1 << (left.bit_length() - 1)
            for source in shares:
                owed[source] += shares[source] * size
            while room:
                source = max(queues, key=owed.__getitem__)
                row = queues[source][-1]
                rest = int(sizes[row] - placed[row])
                length = min(room, rest, max(LEAST_PIECE, math.ceil(owed[source])))
                out.append((row, int(placed[row]), length, sequence, size - room))
                placed[row] += length
                owed[source] -= length
                room -= length
                if length == rest:
                    queues[source].pop()
                    if not queues[source]:
                        del queues[source]
            left -= size
            sequence += 1
        rows, starts, lengths, sequences, offsets = np.array(out, np.int64).reshape(-1, 5).T
        ids = documents.column("ids").to_pylist()
        width = [len(x) // n for x, n in zip(ids, sizes)]
        cut = [np.frombuffer(ids[r], f"<u{width[r]}", n, s * width[r]).astype("<u4").tobytes()
               for r, s, n in zip(rows, starts, lengths)]
        block = documents.column("block")[0].as_py() if len(sizes) else 0
        return pa.table({"doc_id": documents.column("doc_id").take(pa.array(rows)),
                         "start": starts, "length": lengths, "ids": pa.array(cut, pa.binary()),
                         "doc_tokens": sizes[rows], "sequence_id": (block << 32) + sequences, "offset": offsets})
    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Every token of ``docs(doc_id, text, source)`` in one piece of one sequence.

    Returns a row for each piece: ``doc_id``, ``start`` (tokens of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (the document's tokens
    with the end mark), ``sequence_id`` and ``offset`` in the sequence. Sequences are full but for
    the last few of a block, whose lengths are powers of two.

    A null or empty text is its end mark alone, null is a source like any other, repeated rows
    are packed again, an empty table gives no pieces. The target shares are those the sources have
    of all tokens. ``tokenizer_file`` is a ``tokenizers`` JSON file that the workers can read.
    """
    docs = docs.select("doc_id", "text", F.col("source").cast("string").alias("source"))
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "tokens")
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(
        "source string, doc_tokens bigint, ids binary").fields])
    (docs.mapInArrow(_tokenize(tokenizer_file, end_id), schema)
     .withColumn("slot", F.monotonically_increasing_id()).write.parquet(path))
    tokens = spark.read.parquet(path)
    total = tokens.agg(F.sum("doc_tokens")).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_TOKENS))
    tokens = tokens.withColumn("block", F.pmod(F.xxhash64("slot"), F.lit(blocks)))

    sizes = tokens.groupBy("block", "source").agg(F.sum("doc_tokens").alias("n"))
    block_sizes = sizes.groupBy("block").agg(F.sum("n").alias("block_n"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    block_sizes = block_sizes.withColumn("before", F.coalesce(F.sum("block_n").over(earlier), F.lit(0)))
    shares = sizes.groupBy("source").agg((F.sum("n") / F.lit(max(1, total))).alias("share"))
    placed = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    debts = (sizes.withColumn("placed", F.coalesce(F.sum("n").over(placed), F.lit(0)))
             .join(block_sizes, "block").join(shares.withColumnRenamed("source", "_s"),
                                              F.col("source").eqNullSafe(F.col("_s")))
             .select("block", "source", "share", (F.col("share") * F.col("before") - F.col("placed")).alias("owed")))
    return tokens.groupBy("block").cogroup(checkpointed(debts).groupBy("block")).applyInArrow(
        _fill(window), StructType([docs.schema["doc_id"], *StructType.fromDDL(
            "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint").fields]))
