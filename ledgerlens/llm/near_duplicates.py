"""Near-duplicate documents by MinHash.

Two documents are linked when their sets of word shingles have a Jaccard similarity of at least
``SIMILAR_PERCENT``; linked documents form groups, also over several links.

1. Every text becomes the set of its distinct shingles, and the set a signature: the minima of
   ``BANDS * ROWS`` universal hash functions. Equal sets are one *class* from here on, so exact
   copies, however many, cost one row.
2. Classes that agree on all minima of a band share a bucket. In each bucket every class is
   linked to the smallest one; signatures, then full sets, confirm the links, and connected
   components join them. That settles most buckets without listing their pairs.
3. Buckets that still hold several components are split into blocks. Each pair of blocks is
   compared inside a task, by signature and then on full sets, and only links that join two
   components leave it. A link is missed only where no band agrees: about 4 in a million at the
   threshold itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm.text_arrays import mix, pieces, run_hashes, span_hashes, word_spans
from ledgerlens.operators.components import connected_components
from ledgerlens.session import checkpointed

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BANDS, ROWS = 64, 6
#: Classes, and shingles, of a block of a large bucket.
BLOCK, BLOCK_SHINGLES = 2048, 1 << 20
#: Shingles on each side of a grid cell in which pairs are confirmed.
CELL_SHINGLES = 1 << 21
#: Pairs whose signatures agree on a smaller share are not compared further. At the similarity
#: threshold the share has a standard deviation of 0.022.
SIGNATURE_SHARE = 0.65

_RANDOM = np.random.default_rng(1997)
_FACTORS = _RANDOM.integers(0, 2**31, BANDS * ROWS).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, BANDS * ROWS).astype(np.uint32)
_BAND_FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)).reshape(BANDS, ROWS)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text: runs of ``SHINGLE_WORDS`` words with A-Z
    in lower case, the whole text as one run if it has fewer words, nothing without words."""
    for first, end, data, offsets in pieces(column):
        starts, ends, owner = word_spans(data, offsets)
        words = span_hashes(data, starts, ends, lower=True)
        runs, heads = run_hashes(words, owner, SHINGLE_WORDS)
        run_cuts = np.searchsorted(owner[heads], np.arange(end - first + 1))
        word_cuts = np.searchsorted(owner, np.arange(end - first + 1))
        for i in range(end - first):
            count = word_cuts[i + 1] - word_cuts[i]
            if 0 < count < SHINGLE_WORDS:
                own = words[word_cuts[i]:word_cuts[i + 1]]
                yield run_hashes(own, np.zeros(count, np.int64), int(count))[0]
            else:
                yield np.unique(runs[run_cuts[i]:run_cuts[i + 1]])


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash function over a set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 2**32 - 1, np.uint32)
    for start in range(0, len(values), 64):
        hashed = values[start:start + 64, None] * _FACTORS
        hashed += _SHIFTS
        np.minimum(least, hashed.min(0), out=least)
    return least


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, prints, bands, marks = [], [], [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            if not len(shingles):
                prints.append(None), bands.append(None), marks.append(None)
                continue
            least = minima(shingles)
            prints.append(int(mix(np.bitwise_xor.reduce(shingles, keepdims=True)
                                  + mix(shingles).sum(keepdims=True)).view(np.int64)[0]))
            keys = mix((least.reshape(BANDS, ROWS) * _BAND_FACTORS).sum(1))
            # The remainder by BANDS, a power of two, names the band.
            bands.append((keys * np.uint64(BANDS) + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
            marks.append(mix(least.astype(np.uint64)).astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
             pa.array(prints, pa.int64()), pa.array(bands, pa.list_(pa.int64())),
             pa.array(marks, pa.binary())],
            ["doc_id", "text_key", "n_shingles", "class", "bands", "marks"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array((s.view(np.int64) for s in shingle_sets(batch.column("text"))),
                        pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column("class"), batch.column("marks"), sets], ["class", "marks", "shingles"])


def _similar(own: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Which of the other shingle sets are similar enough to a set."""
    sizes = np.array([len(x) for x in others])
    found = np.isin(np.concatenate(others), own)
    common = np.add.reduceat(found, np.cumsum(sizes) - sizes, dtype=np.int64)
    return 100 * common >= SIMILAR_PERCENT * (len(own) + sizes - common)


def _confirm_cell(pairs: pa.Table, members: pa.Table) -> pa.Table:
    """The pairs of one grid cell whose full shingle sets are similar enough."""
    place = {c: i for i, c in enumerate(members.column("class").to_pylist())}
    sets = [x.values.to_numpy() for x in members.column("shingles")]
    pairs = pairs.select(["a", "b"]).sort_by("a")
    firsts, others = (np.array([place[c] for c in pairs.column(side).to_pylist()], np.int64) for side in "ab")
    similar = np.zeros(len(firsts), bool)
    cuts = np.flatnonzero(np.diff(firsts, prepend=-1, append=-1))
    for start, end in zip(cuts, cuts[1:]):
        similar[start:end] = _similar(sets[firsts[start]], [sets[i] for i in others[start:end]])
    return pairs.filter(pa.array(similar))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs of classes that full shingle sets confirm.

    Pairs are dealt over a square grid by the hashes of both classes. A set travels once to each
    cell that needs it, not once for each pair, and the grid grows with the sets.
    """
    side = (sets.agg(F.sum(F.size("shingles"))).first()[0] or 0) // CELL_SHINGLES + 4
    cell = lambda name: F.pmod(F.xxhash64(name), F.lit(side))
    pairs = checkpointed(pairs.distinct().withColumn("cell", cell("a") * side + cell("b")))
    members = (pairs.select(F.col("cell").alias("needed_in"), F.explode(F.array("a", "b")).alias("class"))
               .distinct().join(sets.drop("marks"), "class"))
    return pairs.groupBy("cell").cogroup(members.groupBy("needed_in")).applyInArrow(_confirm_cell, "a bigint, b bigint")


def _shared_buckets(signatures: DataFrame) -> DataFrame:
    """``class, bucket, head`` for buckets of several classes; ``head`` is the smallest of them."""
    own = Window.partitionBy("bucket")
    return (signatures.select("class", F.explode("bands").alias("bucket")).repartition("bucket").distinct()
            .withColumn("head", F.min("class").over(own)).withColumn("last", F.max("class").over(own))
            .where("head < last").drop("last"))


def _full_sets(signatures: DataFrame, docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The signature and the shingle set of each wanted class, from one text that has it."""
    holders = (signatures.select("class", "text_key", "marks").join(wanted.select("class").distinct(), "class")
               .groupBy("class").agg(F.min_by(F.struct("text_key", "marks"), "text_key").alias("holder"))
               .select("class", "holder.*"))
    return (docs.select("text_key", "text").join(holders, "text_key")
            .mapInArrow(_sets, "class bigint, marks binary, shingles array<bigint>").dropDuplicates(["class"]))


def _bucket_pairs(shared: DataFrame, sets: DataFrame) -> DataFrame:
    """Each class with the smallest class of every bucket it is in, if signatures are similar."""
    pairs = shared.where("class > head").select(F.col("head").alias("a"), F.col("class").alias("b")).distinct()
    marks = sets.select("class", "marks")
    share = F.expr(f"size(filter(sequence(1, {BANDS * ROWS}), "
                   "i -> substring(left, i, 1) = substring(right, i, 1)))") / F.lit(BANDS * ROWS)
    return (pairs.join(marks.select(F.col("class").alias("a"), F.col("marks").alias("left")), "a")
            .join(marks.select(F.col("class").alias("b"), F.col("marks").alias("right")), "b")
            .where(share >= SIGNATURE_SHARE).select("a", "b"))


def _joining_links(rows: pa.Table, members: pa.Table) -> pa.Table:
    """Links between classes of one bucket that join two components, for all buckets of a task.

    Pairs are compared by signature, then on full sets. A pair is left to the first two bands in
    which its marks agree, so that it is compared in two buckets at most (marks can agree by chance
    in a band that the two do not share, hardly ever in two). What a link joins is one
    component from then on, so a bucket gives fewer links than it has members.
    """
    classes = members.column("class").to_numpy()
    order = np.argsort(classes)
    marks = np.frombuffer(b"".join(members.column("marks").to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)
    sets = [x.values.to_numpy() for x in members.column("shingles")]
    rows = rows.sort_by([(name, "ascending") for name in ("bucket", "low", "high", "member")])
    column = {name: rows.column(name).to_numpy() for name in ("bucket", "band", "low", "high", "block", "member", "root")}
    place = order[np.searchsorted(classes, column["member"], sorter=order)]
    cell = np.stack([column[name] for name in ("bucket", "low", "high")])
    cuts = np.flatnonzero(np.concatenate([[True], (cell[:, 1:] != cell[:, :-1]).any(0), [True]]))
    links: list[tuple[int, int]] = []
    for start, end in zip(cuts, cuts[1:]):
        own, root, block = place[start:end], column["root"][start:end].copy(), column["block"][start:end]
        low, high, band = (int(column[name][start]) for name in ("low", "high", "band"))
        for i in np.flatnonzero(block == low):
            others = np.flatnonzero((block == high) & (root != root[i]))
            others = others[others > i] if low == high else others
            same = marks[own[others]] == marks[own[i]]
            near = same.mean(1) >= SIGNATURE_SHARE
            others, same = others[near], same[near]
            others = others[same.reshape(-1, BANDS, ROWS)[:, :band].all(2).sum(1) < 2]
            if not len(others):
                continue
            others = others[_similar(sets[own[i]], [sets[j] for j in own[others]])]
            joined, first = np.unique(root[others], return_index=True)
            links += [(classes[own[i]], classes[own[j]]) for j in others[first]]
            root[np.isin(root, joined)] = root[i]
    return pa.table({name: pa.array([link[side] for link in links], pa.int64()) for side, name in enumerate("ab")})


def _open_bucket_links(shared: DataFrame, roots: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between classes of one bucket that no chain of confirmed links joins yet.

    A large bucket is dealt over a square grid of blocks, so each task holds two blocks. Small
    ones share tasks.
    """
    rows = (shared.select("class", "bucket", F.pmod("bucket", F.lit(BANDS)).alias("band"))
            .join(sets.select("class", F.size("shingles").alias("size")), "class")
            .join(roots.withColumnRenamed("node", "class"), "class", "left")
            .withColumn("root", F.coalesce("root", "class")))
    open_buckets = (rows.groupBy("bucket").agg(
        F.min("root").alias("least"), F.max("root").alias("most"), F.count(F.lit(1)).alias("members"), F.sum("size").alias("shingles"))
        .where("least < most").select("bucket", "shingles", F.ceil(F.greatest(
            F.col("members") / BLOCK, F.col("shingles") / BLOCK_SHINGLES)).alias("blocks")))
    open_buckets = checkpointed(open_buckets)
    tasks = (open_buckets.agg(F.sum("shingles")).first()[0] or 0) // BLOCK_SHINGLES + 1
    block = F.pmod(F.xxhash64("class"), "blocks")
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    cells = (rows.join(open_buckets.drop("shingles"), "bucket").withColumn("block", block).withColumn("other", other)
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
             .withColumn("cell", F.when(F.col("blocks") > 1, F.xxhash64("bucket", "low", "high"))
                         .otherwise(F.pmod(F.xxhash64("bucket"), F.lit(tasks))))
             .select("cell", "bucket", "band", "low", "high", "block", F.col("class").alias("member"), "root"))
    cells = checkpointed(cells)
    members = (cells.select(F.col("cell").alias("needed_in"), F.col("member").alias("class")).distinct()
               .join(sets, "class"))
    return cells.groupBy("cell").cogroup(members.groupBy("needed_in")).applyInArrow(_joining_links, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id of the row's group, its own without a link, and
    ``kept`` marks the rows that carry it. Null, empty and blank texts have no shingles and link
    with nothing. Rows with equal texts are linked, whatever their doc_id; a null doc_id never
    names a group that has another. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("text_key"))
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(
        "text_key bigint, n_shingles bigint, class bigint, bands array<bigint>, marks binary")])
    signatures = checkpointed(docs.mapInArrow(_signatures, schema))
    full = signatures.where("class is not null")
    shared = checkpointed(_shared_buckets(full))
    sets = checkpointed(_full_sets(full, docs, shared))
    links = checkpointed(_confirmed(_bucket_pairs(shared, sets), sets))
    roots = connected_components(links)
    more = _open_bucket_links(shared, roots, sets)
    roots = connected_components(links.unionByName(more))
    named = (full.groupBy("class").agg(F.min("doc_id").alias("first_id"))
             .join(roots.withColumnRenamed("node", "class"), "class", "left")
             .withColumn("root", F.coalesce("root", "class")))
    names = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = named.join(names, "root").select("class", "component_id")
    return (signatures.select("doc_id", "n_shingles", "class").join(groups, "class", "left")
            .withColumn("component_id", F.when(F.col("class").isNull(), F.col("doc_id"))
                        .otherwise(F.col("component_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one document of each group of near duplicates, the one with the
    smallest doc_id. Documents without words all stay. A row that repeats another's doc_id and
    text is dropped; rows without a doc_id stay, once for each text."""
    kept = near_duplicate_groups(docs).where("kept").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.unionByName(docs.where("doc_id is null").dropDuplicates(["text"]))
