"""Deleting strings that an earlier document already has, with suffix arrays.

Texts are compared as UTF-8 bytes, and every string of ``least`` bytes counts. A suffix array of
the whole corpus would fit no machine, so equal strings are first brought together:

1. The smallest hash of the ``GRAM`` byte strings inside a window of ``least`` bytes is the window's
   *anchor*. Equal windows have equal anchors. Anchors that only one document has are dropped.
   Documents are read in groups of ``GROUP_BYTES``, and each bucket answers a group in one row.
2. Neighbouring windows with one anchor form a piece of text. All pieces of an anchor meet in one
   bucket. Of equal pieces in a group only one of the earliest document goes there: those of later
   documents are repeats already, which keeps a very common passage from filling a bucket. Further
   copies in the earliest document send only their places, and share what is found for the piece.
3. A bucket builds a suffix array of its pieces with the common prefix of neighbours. A stack scan
   walks the tree of common-prefix intervals and reports each interval whose members differ in the
   byte before: a maximal repeat with all its occurrences. In each group the earliest document
   keeps its string, and all others lose theirs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm.text_arrays import mix, pieces, rolling_hashes

GRAM = 16
#: Text bytes whose anchors, and whose shared pieces, meet in one bucket.
ANCHOR_BUCKET, PIECE_BUCKET = 16 << 20, 6 << 20
#: Text bytes of a group of documents that is read at once.
GROUP_BYTES = 8 << 20
#: Anchors are compared by this many bytes. Two that agree by chance cost work, not correctness.
ANCHOR_BYTES = 6
_LAST = np.iinfo(np.int64).max


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:]) if done < width else values


def anchor_runs(data: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Anchor, text number, first window and last window of each run of windows with one anchor.

    A run is cut after as many windows as a string of ``least`` bytes has anchors to choose from.
    """
    width = least - GRAM + 1
    if len(data) < least:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64))
    anchors = _sliding_minimum(rolling_hashes(data, GRAM), width)
    inside = np.zeros(len(anchors) + 1, np.int64)  # windows that no text's end cuts
    long = np.flatnonzero(np.diff(offsets) >= least)
    np.add.at(inside, offsets[long], 1)
    np.add.at(inside, offsets[long + 1] - least + 1, -1)
    inside = np.cumsum(inside[:-1]) > 0
    starts = inside.copy()
    starts[1:] &= (anchors[1:] != anchors[:-1]) | ~inside[:-1]
    starts[offsets[long]] = True
    at = np.flatnonzero(starts)
    # Each run ends before the next one, or where its text's windows end.
    owner = np.searchsorted(offsets, at, "right") - 1
    last = np.minimum(np.append(at[1:], len(anchors)) - 1, offsets[owner + 1] - least)
    parts = (last - at) // width + 1
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    at, last, owner = np.repeat(at, parts) + number * width, np.repeat(last, parts), np.repeat(owner, parts)
    return anchors[at] >> np.uint64(64 - 8 * ANCHOR_BYTES), owner, at, np.minimum(last, at + width - 1)


def _narrow(anchors: np.ndarray) -> np.ndarray:
    """The bytes of each anchor that can be other than zero."""
    return anchors.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :ANCHOR_BYTES]


def _wide(data: bytes) -> np.ndarray:
    anchors = np.zeros((len(data) // ANCHOR_BYTES, 8), np.uint8)
    anchors[:, :ANCHOR_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, ANCHOR_BYTES)
    return anchors.view("<u8").ravel().astype(np.uint64)


def _packed(groups: np.ndarray, count: int, *columns: np.ndarray) -> Iterator[tuple]:
    """The values of each group that has any, as bytes."""
    order = np.argsort(groups, kind="stable")
    cuts = np.searchsorted(groups[order], np.arange(count + 1))
    columns = [c[order] for c in columns]
    for group in np.flatnonzero(np.diff(cuts)):
        yield (int(group), *(c[cuts[group]:cuts[group + 1]].tobytes() for c in columns))


def _emit_anchors(least: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            found = [[np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]]
            for first, _, data, offsets in pieces(batch.column("text")):
                anchors, owner, _, _ = anchor_runs(data, offsets, least)
                found[0].append(anchors), found[1].append(keys[first + owner])
            anchors, owners = map(np.concatenate, found)
            rows = list(_packed((anchors % np.uint64(buckets)).astype(np.int64), buckets, _narrow(anchors), owners))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(
                (pa.int64(), pa.binary(), pa.binary()))], ["bucket", "anchors", "keys"])
    return run


def _shared_anchors(groups: int):
    def run(table: pa.Table) -> pa.Table:
        """The anchors of a bucket that several documents have, listed for each group of documents."""
        anchors = _wide(b"".join(table.column("anchors").to_pylist()))
        keys = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.int64)
        order = np.argsort(anchors, kind="stable")
        anchors, keys = anchors[order], keys[order]
        heads = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
        several = np.minimum.reduceat(keys, heads) != np.maximum.reduceat(keys, heads)
        shared = np.repeat(several, np.diff(np.append(heads, len(keys))))
        anchors, keys = anchors[shared], keys[shared]
        rows = list(_packed(keys % groups, groups, keys, _narrow(anchors)))
        return pa.table([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(
            (pa.int64(), pa.binary(), pa.binary()))], ["doc_group", "keys", "anchors"])
    return run


PIECE_COLUMNS = {"data": np.uint8, "sizes": np.int32, "docs": np.int64, "keys": np.int64, "starts": np.int32}
#: Further places of a piece: its number in the row, and where the copy lies.
COPY_COLUMNS = {"copy_pieces": np.int32, "copy_keys": np.int64, "copy_starts": np.int32}
DONE_COLUMNS = {"done_keys": np.int64, "done_starts": np.int32, "done_sizes": np.int32}
COLUMNS = {**PIECE_COLUMNS, **COPY_COLUMNS, **DONE_COLUMNS}


def _owned(anchors: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """One name for an anchor and the document that has it."""
    return anchors ^ mix(keys.astype(np.uint64))


def _emit_pieces(least: int, buckets: int):
    def run(docs: pa.Table, shared: pa.Table) -> pa.Table:
        known = np.sort(_owned(_wide(b"".join(shared.column("anchors").to_pylist())),
                               np.frombuffer(b"".join(shared.column("keys").to_pylist()), np.int64)))
        doc = docs.column("doc_id").cast(pa.int64()).fill_null(int(_LAST)).to_numpy()
        keys = docs.column("key").to_numpy()
        parts: list[tuple] = []
        for first, _, data, offsets in pieces(docs.column("text")) if len(known) else ():
            anchors, owner, at, last = anchor_runs(data, offsets, least)
            names = _owned(anchors, keys[first + owner])
            found = known[np.minimum(np.searchsorted(known, names), len(known) - 1)] == names
            anchors, owner, at, size = anchors[found], owner[found], at[found], (last - at)[found] + least
            before = np.cumsum(size) - size
            text = data[np.repeat(at - before, size) + np.arange(size.sum())]
            parts.append((anchors, doc[first + owner], keys[first + owner], at - offsets[owner], size, text))
        return pa.Table.from_batches([_piece_rows(parts, buckets)])
    return run


def _piece_rows(parts: list[tuple], buckets: int) -> pa.RecordBatch:
    nothing = tuple(np.zeros(0, kind) for kind in (np.uint64, *[np.int64] * 4, np.uint8))
    anchors, doc, key, start, size, text = map(np.concatenate, zip(nothing, *parts))
    begins = np.cumsum(size) - size
    names = np.array([hash(text[a:b].tobytes()) for a, b in zip(begins, begins + size)], np.int64)
    # Of equal pieces the earliest document's first stands for all; later documents' are repeats.
    order = np.lexsort((start, key, doc, names))
    first = np.concatenate([[True], names[order][1:] != names[order][:-1]])[:len(order)]
    head = order[first][np.cumsum(first) - 1] if len(order) else order
    later = doc[order] > doc[head]
    done, kept, copies = order[later], order[first], order[~later & ~first]
    bucket = (anchors % np.uint64(buckets)).astype(np.int64)
    start, short = start.astype(np.int32), size.astype(np.int32)
    rows: dict[int, dict] = {}
    for b, *values in _packed(bucket[done], buckets, key[done], start[done], short[done]):
        rows.setdefault(b, {}).update(zip(DONE_COLUMNS, values))
    kept = kept[np.argsort(bucket[kept], kind="stable")]
    cuts = np.searchsorted(bucket[kept], np.arange(buckets + 1))
    number = np.zeros(len(order), np.int32)
    number[kept] = np.arange(len(kept)) - cuts[bucket[kept]]
    stands = number[head[~later & ~first]]
    for b, *values in _packed(bucket[copies], buckets, stands, key[copies], start[copies]):
        rows.setdefault(b, {}).update(zip(COPY_COLUMNS, values))
    for b in np.flatnonzero(np.diff(cuts)):
        own = kept[cuts[b]:cuts[b + 1]]
        rows.setdefault(int(b), {}).update(zip(PIECE_COLUMNS, (
            pa.compress(b"".join(text[begins[i]:begins[i] + size[i]].tobytes() for i in own), "zstd", asbytes=True), short[own].tobytes(),
            doc[own].tobytes(), key[own].tobytes(), start[own].tobytes())))
    return pa.RecordBatch.from_arrays(
        [pa.array(list(rows), pa.int64()), *(pa.array([r.get(c, b"") for r in rows.values()], pa.binary())
                                             for c in COLUMNS)], ["bucket", *COLUMNS])


def prefix_intervals(common: np.ndarray, least: int) -> np.ndarray:
    """Length, first and last suffix of each interval of the common-prefix tree from ``least`` on.

    ``common[i]`` is the length of the prefix that suffixes ``i`` and ``i + 1`` of the array share.
    """
    found: list[tuple[int, int, int]] = []
    stack: list[tuple[int, int]] = []  # length, first suffix
    for i, length in enumerate([*common.tolist(), 0]):
        first = i
        while stack and stack[-1][0] > length:
            deeper, first = stack.pop()
            found.append((deeper, first, i))
        if length >= least and (not stack or stack[-1][0] < length):
            stack.append((length, first))
    return np.array(found, np.int64).reshape(-1, 3)


def maximal_repeats(data: np.ndarray, sizes: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Group, length and position of every occurrence of every maximal repeat among pieces of text.

    ``data`` holds the pieces of ``sizes`` bytes in a row; positions count in it.
    """
    begins = np.cumsum(sizes) - sizes
    windows = sizes - least + 1
    which = np.repeat(np.arange(len(sizes)), windows)
    at = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows - begins, windows)
    # Suffixes whose first bytes occur once, or always after the same byte, start no maximal repeat.
    names = rolling_hashes(data, least)[at]
    order = np.argsort(names, kind="stable")
    names, at, which = names[order], at[order], which[order]
    left = np.where(at == begins[which], -1 - which, data[np.maximum(at - 1, 0)].astype(np.int64))
    heads = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))[:len(names)]
    counts = np.diff(np.append(heads, len(names)))
    diverse = (counts > 1) & (np.minimum.reduceat(left, heads) != np.maximum.reduceat(left, heads)) if len(heads) else counts > 1
    chosen = np.repeat(diverse, counts)
    at, which, left = at[chosen], which[chosen], left[chosen]
    if not len(at):
        return tuple(np.zeros(0, np.int64) for _ in range(3))
    # The suffix array: sorted by 8 bytes at a time, zeros behind each piece's end.
    rest = begins[which] + sizes[which] - at
    steps = -(-int(sizes.max()) // 8) * 8
    padded = np.concatenate([data, np.zeros(steps, np.uint8)])
    text = np.where(np.arange(steps) < rest[:, None], padded[at[:, None] + np.arange(steps)], 0).astype(np.uint8)
    order = np.lexsort(text.view(">u8").T[::-1])
    at, rest, left, text = at[order], rest[order], left[order], text[order]
    differs = text[1:] != text[:-1]
    common = np.where(differs.any(1), differs.argmax(1), steps)
    common = np.minimum(common, np.minimum(rest[1:], rest[:-1]))
    length, first, last = prefix_intervals(common, least).T
    counts = last - first + 1
    members = np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    if not len(members):
        return tuple(np.zeros(0, np.int64) for _ in range(3))
    heads = np.cumsum(counts) - counts
    diverse = np.minimum.reduceat(left[members], heads) != np.maximum.reduceat(left[members], heads)
    chosen = np.repeat(diverse, counts)
    return np.repeat(np.arange(len(counts)), counts)[chosen], np.repeat(length, counts)[chosen], at[members][chosen]


def _joined_spans(piece: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """The spans with those of one piece joined where they overlap or touch; positions count over all pieces."""
    order = np.argsort(starts, kind="stable")
    piece, starts, ends = piece[order], starts[order], np.maximum.accumulate(ends[order])
    new = np.ones(len(order), bool)
    new[1:] = (starts[1:] > ends[:-1]) | (piece[1:] != piece[:-1])
    return piece[new], starts[new], ends[np.append(new[1:], True)[:len(new)]]


def _bucket_repeats(least: int, groups: int):
    def run(table: pa.Table) -> pa.Table:
        rows = {c: table.column(c).to_pylist() for c in COLUMNS}
        pieces_before = np.cumsum([0, *(len(x) // 4 for x in rows["sizes"])])[:-1]
        rows["data"] = [pa.decompress(data, int(np.frombuffer(sizes, np.int32).sum(dtype=np.int64)), "zstd", asbytes=True)
                        for data, sizes in zip(rows["data"], rows["sizes"]) if sizes]
        column = {c: np.frombuffer(b"".join(rows[c]), t) for c, t in COLUMNS.items()}
        sizes = column["sizes"].astype(np.int64)
        begins = np.cumsum(sizes) - sizes
        group, length, at = maximal_repeats(column["data"], sizes, least)
        piece = np.searchsorted(begins, at, "right") - 1
        doc = column["docs"][piece]
        heads = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))[:len(group)]
        earliest = np.repeat(np.minimum.reduceat(doc, heads), np.diff(np.append(heads, len(group)))) if len(group) else doc
        later = doc > earliest
        piece, start, end = _joined_spans(piece[later], at[later], (at + length)[later])
        # Every place of a piece loses what the piece loses.
        copied = column["copy_pieces"] + np.repeat(pieces_before, [len(x) // 4 for x in rows["copy_pieces"]])
        places = np.concatenate([np.arange(len(sizes)), copied])
        order = np.argsort(places, kind="stable")
        first = np.searchsorted(places[order], piece)
        counts = np.searchsorted(places[order], piece, "right") - first
        place = order[np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())]
        shift = np.concatenate([column["starts"], column["copy_starts"]])[place] - np.repeat(begins[piece], counts)
        keys = np.concatenate([column["done_keys"], np.concatenate([column["keys"], column["copy_keys"]])[place]])
        spans = np.stack([
            np.concatenate([column["done_starts"], np.repeat(start, counts) + shift]),
            np.concatenate([column["done_starts"] + column["done_sizes"].astype(np.int64),
                            np.repeat(end, counts) + shift])], 1).astype(np.int32)
        rows = list(_packed(keys % groups, groups, keys, spans))
        return pa.table([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(
            (pa.int64(), pa.binary(), pa.binary()))], ["doc_group", "keys", "spans"])
    return run


def _cut(docs: pa.Table, repeats: pa.Table) -> pa.Table:
    """What is left of each document of a group without its spans."""
    keys = np.frombuffer(b"".join(repeats.column("keys").to_pylist()), np.int64)
    spans = np.frombuffer(b"".join(repeats.column("spans").to_pylist()), np.int32).reshape(-1, 2)
    order = np.argsort(keys, kind="stable")
    keys, spans = keys[order], spans[order]
    own = docs.column("key").to_numpy()
    out: list[tuple] = []
    for text, first, end in zip(docs.column("text"), np.searchsorted(keys, own), np.searchsorted(keys, own, "right")):
        data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
        edges = np.zeros(len(data) + 1, np.int32)
        np.add.at(edges, spans[first:end, 0], 1)
        np.add.at(edges, spans[first:end, 1], -1)
        removed = np.cumsum(edges[:-1]) > 0
        runs = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum())
        out.append((len(data), int(removed.sum()), runs, data[~removed].tobytes()))
    columns = list(zip(*out)) or [[]] * 4
    return pa.table([docs.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.binary()]))],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeated_strings(docs: DataFrame, least: int = 50) -> DataFrame:
    """What is left of each text without the strings that an earlier document has.

    Removes every byte covered by a string of ``least`` bytes that also occurs in a document with
    a smaller doc_id. Strings are judged on the input and may overlap. Returns ``doc_id, n_bytes,
    n_removed, n_spans`` (runs of removed bytes) and ``kept`` (the remaining bytes: a cut may fall
    inside a character) for every row. A null text is empty; rows without a doc_id come last and,
    like rows that share a doc_id, keep what they have in common.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    anchor_buckets, piece_buckets, groups = (
        math.ceil(size / limit) + 1 for limit in (ANCHOR_BUCKET, PIECE_BUCKET, GROUP_BYTES))
    docs = (docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
            .withColumn("group", F.pmod("key", F.lit(groups))))
    shared = (docs.select("key", "text")
              .mapInArrow(_emit_anchors(least, anchor_buckets), "bucket bigint, anchors binary, keys binary")
              .groupBy("bucket").applyInArrow(_shared_anchors(groups), "doc_group bigint, keys binary, anchors binary"))
    schema = ", ".join(["bucket bigint", *(f"{c} binary" for c in COLUMNS)])
    # Both steps read the same columns of the documents, so their texts are shuffled once.
    repeats = (docs.groupBy("group").cogroup(shared.groupBy("doc_group"))
               .applyInArrow(_emit_pieces(least, piece_buckets), schema)
               .groupBy("bucket").applyInArrow(_bucket_repeats(least, groups), "doc_group bigint, keys binary, spans binary"))
    return docs.groupBy("group").cogroup(repeats.groupBy("doc_group")).applyInArrow(_cut, StructType(
        [docs.schema["doc_id"], *StructType.fromDDL("n_bytes bigint, n_removed bigint, n_spans bigint, kept binary").fields]))
