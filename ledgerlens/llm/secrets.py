"""Secrets in text: fixed patterns, and a linear-chain conditional random field.

The patterns find assignments, access keys and long hexadecimal strings. The random field adds
secrets that no pattern covers: it tags every token of a text as beginning, inside or outside, from
the token's shape, its neighbours and the file, and Viterbi's algorithm picks the best sequence of
tags. It learns from the corpus itself, with the patterns' finds as examples.

Learning takes windows of ``AROUND`` characters on both sides of possible secrets. Tagging takes whole
texts: the weights of each distinct word are added up once, and texts are tagged side by side.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm.text_arrays import mix

#: The fixed patterns in order; their letters are ASCII, and each has its least length in a group.
PATTERNS = {
    "assign": (re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}"), 0, 24),
}
LEARNED = "learned"
#: What learning looks around: a long string with a digit and a letter.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{12,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_-]+|[^\x20\x09-\x0DA-Za-z0-9+/_-]")
KINDS = [(name, re.compile(test).search) for name, test in (("d", "[0-9]"), ("u", "[A-Z]"), ("l", "[a-z]"), ("s", "[+/_-]"))]
HEX = re.compile("[0-9a-f]+").fullmatch
AROUND = 60
#: Windows the field learns from, chosen by hash over the whole corpus.
MOST_WINDOWS = 3000
FEATURES = 1 << 17
#: The penalty keeps a single unmarked secret from being learnt as harmless.
STEPS, RATE, PENALTY = 150, 0.3, 1e-2
OUTSIDE, BEGIN, INSIDE = 0, 1, 2
#: Characters that are tagged together, and words whose weights a task remembers.
TAGGED_CHARS, MOST_WORDS = 1 << 20, 1 << 18

WINDOWS = "array<struct<start: int, text: string, file: string>>"
SPANS = "array<struct<start: int, end: int, kind: string>>"


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every pattern's leftmost matches that are long enough."""
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        found += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text)
                  if m.end(group) - m.start(group) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def _file(text: str, places: int) -> str:
    return f"{min(9, len(text).bit_length() // 2)}{'{' in text:d}{min(9, places)}"


def _windows(text: str, spans: list[tuple[int, int, str]]) -> list[dict]:
    """The surroundings of all possible secrets; where they overlap, one window."""
    places = sorted([(m.start(), m.end()) for m in CANDIDATE.finditer(text)] + [(a, b) for a, b, _ in spans])
    file = _file(text, len(places))
    merged: list[list[int]] = []
    for start, end in places:
        start, end = max(0, start - AROUND), min(len(text), end + AROUND)
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return [{"start": a, "text": text[a:b], "file": file} for a, b in merged]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, windows = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            found = pattern_spans(text)
            spans.append([{"start": a, "end": b, "kind": k} for a, b, k in found])
            windows.append(_windows(text, found))
        schema = pa.schema([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(spans, pa.list_(pa.struct(list(schema)))),
             pa.array(windows, pa.list_(pa.struct([("start", pa.int32()), ("text", pa.string()), ("file", pa.string())])))],
            ["doc_id", "spans", "windows"])


def _shape(token: str) -> str:
    kinds = "".join([name for name, has in KINDS if has(token)])
    return f"{kinds or token}{min(len(token), 48) // 6}{'x' if HEX(token) else ''}"


def _features(names: list[str]) -> np.ndarray:
    values = np.array([name.encode()[:64] for name in names], "S64").view(np.uint64).reshape(-1, 8)
    return (mix(mix(values * np.arange(3, 19, 2, dtype=np.uint64)).sum(1)) % np.uint64(FEATURES)).astype(np.int64)


def _short(word: str) -> str:
    return word.lower() if len(word) < 16 else "#"


def token_features(text: str, file: str) -> tuple[list[tuple[int, int]], np.ndarray]:
    """The spans of a window's tokens, and the hashed features of each."""
    spans = [m.span() for m in TOKEN.finditer(text)]
    words = ["<", "<", *(text[a:b] for a, b in spans), ">"]
    shapes = [_shape(w) for w in words]
    likely = [bool(CANDIDATE.fullmatch(w)) for w in words]
    short = [_short(w) for w in words]
    names = [x for i in range(2, len(words) - 1) for x in (
        f"s{shapes[i]}", f"w{short[i]}", f"p{short[i - 1]}", f"q{short[i - 2]}", f"n{short[i + 1]}",
        f"c{short[i - 1]}{likely[i]}", f"f{file}{likely[i]}")]
    return spans, _features(names).reshape(len(spans), 7)


@dataclass
class SecretTagger:
    """``emissions`` of each feature and tag, and ``moves`` from tag to tag."""

    emissions: np.ndarray
    moves: np.ndarray

    def tags(self, scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The most probable tags (Viterbi) of texts in a row, from each token's score for each tag.

        ``starts`` has the first token of each text, which may not be empty.
        """
        moves, tags = self.moves, np.zeros(len(scores), np.int64)
        if not len(scores):
            return tags
        # A token whose other tags lose to OUTSIDE between any two neighbours is outside. Texts are
        # cut there, which changes no tag.
        least = [(moves[:, None, OUTSIDE] + moves[OUTSIDE] - moves[:, None, k] - moves[k]).min() for k in (BEGIN, INSIDE)]
        is_open = (scores[:, 1:] - scores[:, :1] >= least).any(1)
        is_first, is_last = np.zeros(len(scores), bool), np.zeros(len(scores), bool)
        is_first[starts], is_last[np.append(starts[1:], len(scores)) - 1] = True, True
        is_open |= is_first | is_last
        heads = np.flatnonzero(is_open & (is_first | ~np.append(False, is_open[:-1])))
        ends = np.flatnonzero(is_open & (is_last | ~np.append(is_open[1:], False)))
        order = np.argsort(heads - ends, kind="stable")  # the longest first
        heads, ends = heads[order], ends[order]
        active = np.searchsorted(heads - ends, -np.arange(ends[0] - heads[0] + 1), "right")
        best = scores[heads] + np.where(is_first[heads, None], [0, 0, -np.inf], moves[OUTSIDE])
        back = np.zeros(scores.shape, np.int8)
        for step, n in enumerate(active[1:], 1):
            ways = best[:n, :, None] + moves
            back[heads[:n] + step] = ways.argmax(1)
            best[:n] = ways.max(1) + scores[heads[:n] + step]
        tag = (best + np.where(is_last[ends, None], 0, moves[:, OUTSIDE])).argmax(1)
        for step in range(len(active) - 1, -1, -1):
            at = heads[:active[step]] + step
            tags[at] = tag[:len(at)]
            tag[:len(at)] = back[at, tag[:len(at)]]
        return tags


class WordScores:
    """Scores of tokens in whole texts: what :func:`token_features` gives, summed by word."""

    def __init__(self, model: SecretTagger):
        self.model = model
        self.numbers: dict[str, int] = defaultdict(count().__next__)
        #: For each word, its weights as the token, the one before, two before, behind, and before a
        #: token that is no candidate or one.
        self.weights, self.likely = np.zeros((1024, 6, 3)), np.zeros(1024, bool)

    def _number(self, words: list[str]) -> np.ndarray:
        known = len(self.numbers)
        numbers = np.array([*map(self.numbers.__getitem__, words)], np.int64)
        new = [*islice(reversed(self.numbers), len(self.numbers) - known)][::-1]
        if len(self.numbers) > len(self.likely):
            more = 2 * len(self.numbers) - len(self.likely)
            self.weights = np.concatenate([self.weights, np.zeros((more, 6, 3))])
            self.likely = np.concatenate([self.likely, np.zeros(more, bool)])
        if new:
            short = [_short(w) for w in new]
            names = [x for w, v in zip(new, short) for x in (
                f"s{_shape(w)}", f"w{v}", f"p{v}", f"q{v}", f"n{v}", f"c{v}False", f"c{v}True")]
            found = self.model.emissions[_features(names).reshape(-1, 7)]
            found[:, 1] += found[:, 0]
            self.weights[known:len(self.numbers)] = found[:, 1:]
            self.likely[known:len(self.numbers)] = [bool(CANDIDATE.fullmatch(w)) for w in new]
        return numbers

    def tags(self, texts: list[str], finds: list[int]) -> list[np.ndarray]:
        """The tags of each text's tokens; ``finds`` has the number of the patterns' finds."""
        if len(self.numbers) > MOST_WORDS:
            self.__init__(self.model)
        tokens = [TOKEN.findall(text) for text in texts]
        sizes = np.array([len(x) for x in tokens], np.int64)
        words = self._number([w for x in tokens for w in ("<", "<", *x, ">")])
        owner = np.repeat(np.arange(len(texts)), sizes)
        at = np.arange(sizes.sum()) + 3 * owner + 2
        likely = self.likely[words[at]]
        places = np.bincount(owner, likely, len(texts)).astype(np.int64) + finds
        files = _features([f"f{_file(text, n)}{x}" for text, n in zip(texts, places) for x in (False, True)])
        scores = self.model.emissions[files][2 * owner + likely]
        for role, shift in enumerate((0, -1, -2, 1)):
            scores += self.weights[words[at + shift], role]
        scores += self.weights[words[at - 1], 4 + likely]
        starts = np.cumsum(sizes) - sizes
        return np.split(self.model.tags(scores, starts[sizes > 0]), starts[1:])


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis, keepdims=True)
    return (top + np.log(np.exp(values - top).sum(axis, keepdims=True))).squeeze(axis)


def fit(features: list[np.ndarray], tags: list[np.ndarray]) -> SecretTagger:
    """Maximise the likelihood of the tags, with forward-backward sums over all windows at once."""
    model = SecretTagger(np.zeros((FEATURES, 3)), np.zeros((3, 3)))
    if not features:
        return model
    size, longest = len(features), max(map(len, features))
    rows = np.zeros((size, longest, features[0].shape[1]), np.int64)
    given, real = np.zeros((size, longest), np.int64), np.zeros((size, longest), bool)
    for i, (f, t) in enumerate(zip(features, tags)):
        rows[i, :len(f)], given[i, :len(f)], real[i, :len(f)] = f, t, True
    one_hot = np.eye(3)[given] * real[..., None]
    pairs = np.einsum("nta,ntb->ab", one_hot[:, :-1], one_hot[:, 1:])
    flat = rows[real].ravel()
    seen = [np.full(model.emissions.shape, 1e-6), np.full((3, 3), 1e-6)]
    for _ in range(STEPS):
        scores = model.emissions[rows].sum(2) * real[..., None]
        forward, backward = scores.copy(), np.zeros_like(scores)
        for t in range(1, longest):
            step = _log_sum(forward[:, t - 1, :, None] + model.moves, 1) + scores[:, t]
            forward[:, t] = np.where(real[:, t, None], step, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            step = _log_sum(model.moves + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(real[:, t + 1, None], step, 0)
        total = _log_sum(forward[:, -1], 1)[:, None, None]
        chance = np.exp(forward + backward - total) * real[..., None]
        moved = np.exp(forward[:, :-1, :, None] + model.moves + (scores + backward)[:, 1:, None, :]
                       - total[..., None]) * real[:, 1:, None, None]
        error = np.repeat((one_hot - chance)[real], rows.shape[2], 0)
        slopes = [np.stack([np.bincount(flat, error[:, k], FEATURES) for k in range(3)], 1) / size,
                  (pairs - moved.sum((0, 1))) / size]
        for weights, slope, past in zip((model.emissions, model.moves), slopes, seen):
            slope = slope - PENALTY * weights
            past += slope ** 2
            weights += RATE * slope / np.sqrt(past)
    return model


def _tag_windows(windows: list[dict], known: list[tuple[int, int]]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Training rows: tokens inside a pattern's find are tagged, the rest is outside."""
    features, tags = [], []
    for window in windows:
        spans, rows = token_features(window["text"], window["file"])
        own = np.zeros(len(spans), np.int64)
        for start, end in known:
            inside = [i for i, (a, b) in enumerate(spans)
                      if a + window["start"] < end and b + window["start"] > start]
            own[inside] = INSIDE
            own[inside[:1]] = BEGIN
        if len(spans):
            features.append(rows), tags.append(own)
    return features, tags


def _secret_part(span: dict, window: dict) -> tuple[int, int]:
    """The value of an assignment; all of any other find."""
    text = window["text"][max(0, span["start"] - window["start"]):span["end"] - window["start"]]
    match = PATTERNS["assign"][0].match(text) if span["kind"] == "assign" else None
    return (span["start"] + match.start(1), span["end"]) if match else (span["start"], span["end"])


def learn(scanned: DataFrame) -> SecretTagger:
    """Fit the field to at most ``MOST_WINDOWS`` windows of the scanned documents."""
    rows = (scanned.select("spans", F.explode("windows").alias("window"))
            .where("length(window.text) < 2000").orderBy(F.xxhash64("window.text"), "window.start")
            .limit(MOST_WINDOWS).collect())
    features, tags = [], []
    for row in rows:
        window = row.window.asDict()
        inside = [s.asDict() for s in row.spans if window["start"] <= s.start < window["start"] + len(window["text"])]
        f, t = _tag_windows([window], [_secret_part(s, window) for s in inside])
        features += f
        tags += t
    return fit(features, tags)


def _learned_spans(text: str, tags: np.ndarray) -> list[list[int]]:
    new: list[list[int]] = []
    if tags.any():
        before = OUTSIDE
        for tag, token in zip(tags.tolist(), TOKEN.finditer(text)):
            if tag == BEGIN or tag == INSIDE and before == OUTSIDE:
                new.append([*token.span()])
            elif tag == INSIDE:
                new[-1][1] = token.end()
            before = tag
    return new


def _groups(texts: list[str]) -> Iterator[slice]:
    """Runs of texts of about ``TAGGED_CHARS`` characters."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= TAGGED_CHARS or i == len(texts) - 1:
            yield slice(first, i + 1)
            first, size = i + 1, 0


def _tag(model: SecretTagger):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, kinds = WordScores(model), [*PATTERNS, LEARNED]
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            result = []
            for group in _groups(texts):
                finds = [pattern_spans(text) for text in texts[group]]
                for text, spans, tags in zip(texts[group], finds, scores.tags(texts[group], [len(x) for x in finds])):
                    # Strings of the patterns stay as they are; only what lies apart from them is new.
                    ends = np.maximum.accumulate([0, *(end for _, end, _ in spans)])
                    starts = np.array([start for start, _, _ in spans])
                    spans = spans + [(a, b, LEARNED) for a, b in _learned_spans(text, tags)
                                     if ends[np.searchsorted(starts, b, "left")] <= a]
                    result.append([{"start": a, "end": b, "kind": k} for a, b, k in
                                   sorted(spans, key=lambda s: (s[0], kinds.index(s[2])))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(result, pa.list_(pa.struct(
                [("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])))], ["doc_id", "spans"])
    return run


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs(doc_id, text)``: an array of ``start, end, kind``.

    Positions count characters, ``end`` is exclusive, and spans are ordered by start, then kind in
    the order of ``PATTERNS``, the learned ones last. A null or empty text has none; repeated rows
    each get theirs; a corpus without any find teaches nothing, so nothing is added.
    """
    docs = docs.select("doc_id", "text")
    scanned = docs.mapInArrow(_scan, StructType([docs.schema["doc_id"], *StructType.fromDDL(
        f"spans {SPANS}, windows {WINDOWS}").fields]))
    return docs.mapInArrow(_tag(learn(scanned)), StructType(
        [docs.schema["doc_id"], *StructType.fromDDL(f"spans {SPANS}").fields]))
