"""Periodic runs against brute force, on sequences made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import periodic_runs
from ledgerlens.llm.text_arrays import mix


def brute_runs(words):
    """Every longest stretch with a period of at most half its length, under its smallest period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - period:
            start = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            if at - start >= period:
                found.setdefault((start, at + period), period)
            at += 1
    return {(start, end, period) for (start, end), period in found.items()}


def sequence(r, n):
    """Random, nested periodic, Fibonacci or Thue-Morse words, or periodic regions side by side."""
    kind, letters = r.randrange(6), r.choice([2, 3, 5, 50])
    if kind == 0:
        return [r.randrange(letters) for _ in range(n)]
    if kind == 1:
        words = []
        while len(words) < n:
            part = [r.randrange(letters) for _ in range(r.randint(1, 6))] * r.randint(1, 20)
            words += part[:max(1, len(part) - r.randint(0, 3))] * r.choice([1, 1, 2, 3])
        return words[:n]
    if kind == 2:
        before, words = [0], [0, 1]
        while len(words) < n:
            before, words = words, words + before
        return words[:n]
    if kind == 3:
        return [bin(i).count("1") % 2 for i in range(n)]
    if kind == 4:
        root = [r.randrange(3) for _ in range(r.randint(1, 5))]
        one, other = (root * 99)[:r.randint(9, 70)], (root[::-1] * 99)[:r.randint(9, 70)]
        return (one + one * r.randint(0, 2) + other + other + one + other + [8] * r.randint(0, 2) + one + one)[:n]
    part = [r.randrange(1000) for _ in range(r.randint(1, n // 3 + 1))]
    return ([r.randrange(1000) for _ in range(r.randint(0, n // 3))] + part * n)[:n]


def test_runs_equal_brute_force():
    r = random.Random(1)
    for _ in range(600):
        words = sequence(r, r.choice([5, 30, 80, 200, 400]))
        hashes = mix(np.array([*words, 10**6], np.uint64) + np.uint64(77))
        assert set(map(tuple, periodic_runs.find_runs(hashes, len(words)).tolist())) == brute_runs(words), words


def test_collapsed_texts(spark):
    r = random.Random(2)
    texts = [" ".join(f"é{w}" for w in sequence(r, r.choice([13, 90, 300]))) for _ in range(60)]
    texts += [None, "", " \n\t ", "one", "again " * 5000, "a b\n" * 6, "x\xa0y " * 12, " ".join(map(str, range(30_000)))]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)] + [(0, texts[0], None, None), (None, "b " * 20, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed string").repartition(3)
    got = periodic_runs.collapse_runs(docs).collect()
    assert len(got) == len(rows)
    by_id = {row.doc_id: row for row in got}
    for doc_id, text, *_ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [] if len(words) > 20_000 else [
            (s, e - s, p) for s, e, p in sorted(brute_runs(words)) if e - s >= 12] if len(words) < 1000 else [(0, 5000, 1)]
        assert [tuple(run) for run in by_id[doc_id].runs] == runs, text
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert by_id[doc_id].collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert periodic_runs.collapse_runs(docs.where(F.lit(False))).count() == 0
