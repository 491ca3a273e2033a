"""Passages in which a text repeats itself over and over, found with string synchronising sets.

A *run* is a longest stretch of words that equals itself shifted by its period, and is at least twice
as long. Every text is a sequence of word hashes.

* Periods below ``SMALL`` are found directly: the text is compared with itself, shifted.
* For longer ones, each scale ``t`` (8, 16, 32, ...) selects the positions whose ``t`` words hash to the
  minimum among their neighbours. What is selected depends on the words around it alone, so a run with
  a period from ``3t`` to ``6t`` has selected positions one period apart, with equal words behind them.
  Such pairs propose periods, and the hashes of dyadic stretches tell how far each one reaches.
* Where words repeat with a period of up to ``t / 3`` nothing is selected. Two such regions side by side
  can still form a run with a longer period, so these propose theirs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgerlens.llm.text_arrays import mix, pieces, span_hashes, word_spans

LEAST_WORDS = 12
#: Periods up to here are compared directly; three times the first scale.
SMALL = 24
_NONE = np.iinfo(np.uint64).max


def _stretches(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of all stretches of 1, 2, 4, ... words, up to ``longest``, by first word."""
    hashes = [words]
    while 2 << (len(hashes) - 1) <= longest:
        half = 1 << (len(hashes) - 1)
        hashes.append(mix(hashes[-1][:-half] * np.uint64(0x9E3779B97F4A7C15) + hashes[-1][half:]))
    return hashes


def _common(hashes: list[np.ndarray], left: np.ndarray, right: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words are equal from both positions on, or before both; ``left`` lies before ``right``."""
    length = np.zeros(len(left), np.int64)
    for level in range(len(hashes) - 1, -1, -1):
        names, step = hashes[level], 1 << level
        a, b = (left - length - step, right - length - step) if back else (left + length, right + length)
        inside = (a >= 0) & (b < len(names))
        length += step * (inside & (names[np.where(inside, a, 0)] == names[np.where(inside, b, 0)]))
    return length


def _numbered(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each index as often as its count says, with a number from 0 within it."""
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) - np.repeat(np.cumsum(counts) - counts, counts)


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """``start, end, period`` once for each stretch. A multiple of a period reaches equally far."""
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(1)])[:len(runs)]]


def _small_runs(words: np.ndarray) -> np.ndarray:
    found = [np.zeros((0, 3), np.int64)]
    for period in range(1, min(SMALL, len(words))):
        equal = np.flatnonzero(words[period:] == words[:-period])
        cuts = np.flatnonzero(np.diff(equal, prepend=-2, append=-2) != 1)
        if len(equal):
            start, end = equal[cuts[:-1]], equal[cuts[1:] - 1] + 1
            long = end - start >= period
            found.append(np.stack([start[long], end[long] + period, np.full(long.sum(), period)], 1))
    return _smallest_periods(np.concatenate(found))


def _selected(names: np.ndarray, runs: np.ndarray, scale: int) -> np.ndarray:
    """The synchronising set of a scale: positions chosen by the words around them alone."""
    periodic = np.zeros(len(names) + 1, np.int64)
    inside = runs[(runs[:, 2] <= scale // 3) & (runs[:, 1] - runs[:, 0] >= scale)]
    np.add.at(periodic, inside[:, 0], 1)
    np.add.at(periodic, inside[:, 1] - scale + 1, -1)
    names = np.where(np.cumsum(periodic[:-1]) > 0, _NONE, names)
    least, width = names, 1
    while 2 * width <= scale:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:-1], least[1:])
    return np.flatnonzero((least != _NONE) & ((least == names[:len(least)]) | (least == names[scale:])))


def _equal_contexts(contexts: np.ndarray, at: np.ndarray, scale: int) -> list[np.ndarray]:
    """Selected positions with equal words behind them, less than six scales apart. Equal contexts
    lie over a third of a scale apart, so each position has few partners."""
    order = np.argsort(contexts, kind="stable")
    contexts, at, found = contexts[order], at[order], []
    for step in range(1, len(at)):
        near = (contexts[step:] == contexts[:-step]) & (at[step:] - at[:-step] < 6 * scale)
        if not near.any():
            break
        left, right = at[:-step][near], at[step:][near]
        found.append(np.stack([left, right - left], 1)[right - left >= 3 * scale])
    return found


def _between_regions(hashes: list[np.ndarray], runs: np.ndarray, scale: int) -> np.ndarray:
    """Periods of the scale that two touching regions with one small period allow."""
    small = runs[(runs[:, 2] <= scale // 3) & (runs[:, 1] - runs[:, 0] >= 3 * scale)]
    small = small[np.lexsort((small[:, 0], small[:, 2]))]
    touching = (small[1:, 2] == small[:-1, 2]) & (small[1:, 0] <= small[:-1, 1])
    left = small[:-1][touching]
    # The words after the border repeat those one long period before: the first fit gives the phase.
    pair, shift = _numbered(left[:, 2])
    border, period = left[pair, 1], 3 * scale + shift
    fits = _common(hashes, border - period, border) >= left[pair, 2]
    border, period, step = border[fits], period[fits], left[pair, 2][fits]
    index, number = _numbered(-(-(6 * scale - period) // step))
    period = period[index] + number * step[index]
    return np.stack([border[index] - period, period], 1)[period <= (left[pair, 1] - left[pair, 0])[fits][index]]


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """``start, end, period`` of every run in a sequence of word hashes, where no run is longer
    than ``longest``."""
    runs = _small_runs(words)
    if longest < 2 * SMALL:
        return runs
    hashes = _stretches(words, longest)
    scale = SMALL // 3
    while 6 * scale <= longest:
        level = scale.bit_length() - 1
        at = _selected(hashes[level], runs, scale)
        proposed = np.concatenate([_between_regions(hashes, runs, scale),
                                   *_equal_contexts(hashes[level + 1][at], at, scale)])
        at, period = np.unique(proposed, axis=0).T if len(proposed) else proposed.T
        start = at - _common(hashes, at, at + period, back=True)
        end = at + period + _common(hashes, at, at + period)
        found = np.stack([start, end, period], 1)[end - start >= 2 * period]
        runs, scale = _smallest_periods(np.concatenate([runs, found])), 2 * scale
    return runs


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, listed, texts = [], [], []
        for first, end, data, offsets in pieces(batch.column("text")):
            starts, ends, owner = word_spans(data, offsets)
            cuts = np.searchsorted(owner, np.arange(end - first + 1))
            # A value of its own behind each text keeps runs inside it.
            words = mix(np.arange(1, len(starts) + end - first + 1, dtype=np.uint64))
            words[np.arange(len(starts)) + owner] = span_hashes(data, starts, ends)
            runs = find_runs(words, int(np.diff(cuts).max()))
            runs = runs[runs[:, 1] - runs[:, 0] >= LEAST_WORDS]
            dropped = np.zeros(len(words) + 1, np.int64)
            np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
            np.add.at(dropped, runs[:, 1], -1)
            kept = np.cumsum(dropped) == 0
            begins = cuts + np.arange(len(cuts))
            borders = np.searchsorted(runs[:, 0], begins)
            for i in range(end - first):
                own = runs[borders[i]:borders[i + 1]]
                counts.append(len(own))
                listed.append(np.stack([own[:, 0] - begins[i], own[:, 1] - own[:, 0], own[:, 2]], 1))
                text = data[offsets[i]:offsets[i + 1]].tobytes().split()
                texts.append(b" ".join(compress(text, kept[begins[i]:begins[i + 1] - 1]) if len(own) else text))
        flat = np.concatenate([np.zeros((0, 3), np.int64), *listed])
        runs = pa.ListArray.from_arrays(np.cumsum([0, *counts]).astype(np.int32), pa.StructArray.from_arrays(
            [pa.array(column) for column in flat.T], ["start", "length", "period"]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), runs, pa.array(texts, pa.binary()).cast(pa.string())],
            ["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs(doc_id, text)``.

    ``runs`` lists ``start, length, period``, in words from 0, of every run of ``LEAST_WORDS`` words or
    more, by start, then length. ``period`` is the smallest one. ``collapsed`` holds the words, joined
    by one space, without those that any run has after its first period. A null, empty or blank text
    has no runs and an empty ``collapsed``. Repeated rows each get their result, and other columns
    are ignored. A text is read whole, with some 300 bytes of memory a word.
    """
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(
        "runs array<struct<start bigint, length bigint, period bigint>>, collapsed string")])
    return docs.select("doc_id", "text").mapInArrow(_collapsed, schema)
