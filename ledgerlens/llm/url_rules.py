"""Allow and block rules for URLs, matched by a bit-parallel wildcard automaton.

A rule is a glob over a canonical URL: a dot, the host in lower case, a byte that UTF-8 never uses
(so no wildcard confuses host and path), then the path. ``*`` stands for any run of characters. All rules are packed into one row of
64-bit masks with a bit for each position of each rule; one Shift-And step per character moves
every rule on at once, and numpy takes that step for a whole batch of URLs. Adding rules widens
the masks, it does not add passes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Stands between host and path.
BORDER = b"\xff"
#: URLs stepped together; bounds the memory of the automaton's state.
URLS_AT_ONCE = 4096


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host, its subdomains, and the paths that start with ``path``. A ``*`` in
    either part matches any run of characters."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> bytes:
        return f"*.{self.host}".encode() + BORDER + f"{self.path}*".encode()


class GlobAutomaton:
    """Simulates many globs over many byte strings at once."""

    def __init__(self, globs: Sequence[bytes]):
        letters, loops, self.accept = [], [], []
        for glob in globs:
            parts = glob.split(b"*")
            letters.append(None)  # entered before the first byte
            loops.append(False)
            for number, part in enumerate(parts):
                letters.extend(part)
                loops.extend([False] * len(part))
                if number < len(parts) - 1:
                    loops[-1] = True
            self.accept.append(len(letters) - 1)
        words = -(-len(letters) // 64)
        self.match = np.zeros((256, words), np.uint64)
        self.loop = np.zeros(words, np.uint64)
        self.start = np.zeros(words, np.uint64)
        for position, (letter, loop) in enumerate(zip(letters, loops)):
            word, bit = position // 64, np.uint64(1) << np.uint64(position % 64)
            if letter is None:
                self.start[word] |= bit
            else:
                self.match[letter, word] |= bit
            if loop:
                self.loop[word] |= bit

    def matches(self, texts: Sequence[bytes]) -> np.ndarray:
        """A row of booleans for each text: which globs match all of it."""
        lengths = np.array([len(t) for t in texts])
        order = np.argsort(-lengths, kind="stable")
        lengths = lengths[order]
        offsets = np.concatenate([[0], np.cumsum(lengths)])[:-1]
        data = np.frombuffer(b"".join(texts[i] for i in order), np.uint8)
        state = np.repeat(self.start[None], len(texts), 0)
        for step in range(int(lengths.max(initial=0))):
            live = int(np.searchsorted(-lengths, -step, "left"))  # the texts longer than this step
            now = state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.match[data[offsets[:live] + step]]) | (now & self.loop)
        final = np.empty_like(state)
        final[order] = state
        return np.stack([(final[:, a // 64] >> np.uint64(a % 64) & np.uint64(1)).astype(bool)
                         for a in self.accept], 1) if self.accept else np.zeros((len(texts), 0), bool)


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow") -> DataFrame:
    """The rows of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of their ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z in lower
    case, the path from there to ``?`` or ``#``. A null URL and one without ``://`` have an empty
    host and path. The longest matching rule decides, of equally long ones the first listed;
    without any, ``rule`` is null and the verdict is ``default``. Columns of ``pages`` that are
    named like an added one are replaced.
    """
    added = ["host", "path", "rule", "verdict"]
    ranked = sorted(rules, key=lambda r: -len(r.name))
    names = np.array([r.name for r in ranked] + [None], object)
    verdicts = np.array([r.verdict for r in ranked] + [default], object)
    rest = F.expr("if(instr(url, '://') > 0, substring(url, instr(url, '://') + 3), '')")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    split = (pages.withColumn("host", F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                                  "abcdefghijklmnopqrstuvwxyz"))
             .withColumn("path", F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)))
    kept = [c for c in split.columns if c not in added[2:]]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = GlobAutomaton([r.glob for r in ranked])
        for batch in batches:
            for start in range(0, len(batch), URLS_AT_ONCE):
                part = batch.slice(start, URLS_AT_ONCE)
                urls = [f".{h}".encode() + BORDER + p.encode() for h, p in zip(part.column("host").to_pylist(),
                                                            part.column("path").to_pylist())]
                found = automaton.matches(urls)
                first = np.where(found.any(1), found.argmax(1), len(ranked)) if ranked else np.zeros(len(urls), int)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names[first], pa.string()), pa.array(verdicts[first], pa.string())],
                    [*kept, "rule", "verdict"])

    split = split.select(*kept)
    return split.mapInArrow(judged, StructType([*split.schema, StructField("rule", StringType()),
                                                StructField("verdict", StringType())]))
