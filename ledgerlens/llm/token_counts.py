"""Counting a text's tokens without making them, with a finite-state transducer.

A SentencePiece BPE vocabulary is compiled into a deterministic machine that reads characters. Each
transition states by how many tokens the encoding of the text so far grows, which may be negative
where a character completes a longer token. Two facts make that possible. What stands before the last
token of an encoding is encoded as if it stood alone, and tokens follow each other in an encoding
exactly if each pair of neighbours encodes to these two. So a state only holds, for each place where
a token might still begin, the token before it and the tokens counted there. States and transitions
are made when a text first needs them.

A chunk of text maps the state before it to the state behind it and a count. Tokens never span
words, so the machine forgets what it read wherever a word begins, and only the first word of a chunk
depends on the state before it. Such maps compose associatively: a text of any length is counted as
the composition of its chunks, and a word is counted once however often it occurs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHUNK_CHARS = 1 << 16
#: What one worker remembers at most: counts of words, and states. Beyond that it starts afresh.
KNOWN_WORDS, KNOWN_STATES = 1 << 17, 1 << 18
#: Longer words are not remembered.
WORD_CHARS = 64


class _Node(dict):
    """A place in the tree of tokens: the next places by character, and the token that ends here."""

    __slots__ = ("token",)
    __hash__, __eq__ = object.__hash__, object.__eq__


class _State(dict):
    """What follows each character: ``(next state, tokens gained)``. ``open_at`` lists ``(node, token
    before, tokens there less tokens here)`` for each place where a token might still begin."""

    __slots__ = ("machine", "open_at")

    def __missing__(self, char: str) -> tuple[_State, int]:
        self[char] = found = self.machine.step(self.open_at, char)
        return found


class _Counts(dict):
    """The tokens of each word, read from the first state."""

    def __init__(self, machine: TokenCounter) -> None:
        super().__init__()
        self.machine = machine

    def __missing__(self, word: str) -> int:
        count = run(self.machine.first, word)[1]
        if len(word) <= WORD_CHARS:
            self[word] = count
        return count


class ChunkMap(NamedTuple):
    """What a chunk of text does to the machine: ``head`` is read from the state before it, then
    follow ``count`` tokens and ``state``. Without a ``state`` the chunk is all head."""

    head: str
    count: int
    state: _State | None


def run(state: _State, text: str) -> tuple[_State, int]:
    """The state behind a text, and the tokens gained."""
    count = 0
    for char in text:
        state, gained = state[char]
        count += gained
    return state, count


def compose(left: ChunkMap, right: ChunkMap) -> ChunkMap:
    """The map of two chunks in a row."""
    if left.state is None:
        return ChunkMap(left.head + right.head, right.count, right.state)
    state, count = run(left.state, right.head)
    return ChunkMap(left.head, left.count + count + right.count, state if right.state is None else right.state)


class TokenCounter:
    """Counts the tokens that a SentencePiece BPE model with byte fallback gives for a text."""

    def __init__(self, model_file: str) -> None:
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=model_file)
        special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        self.scores = {model.id_to_piece(i).replace("▁", " "): model.get_score(i)
                       for i in range(model.vocab_size()) if not any(test(i) for test in special)}
        if any(" " in piece.lstrip(" ") for piece in self.scores):
            raise ValueError("tokens that span words are not supported")
        self.root = self._node()
        for piece in self.scores:
            node = self.root
            for char in piece:
                node = node[char] if char in node else node.setdefault(char, self._node())
            node.token = piece
        self.known = set("".join(self.scores))
        borders = "".join(re.escape(c) for c in "\t\n\r" if c not in self.known)
        self.words = re.compile(f"[{borders}]| *[^ {borders}]+| +" if borders else " *[^ ]+| +")
        self._forget()

    @staticmethod
    def _node() -> _Node:
        node = _Node()
        node.token = None
        return node

    def _forget(self) -> None:
        self._counts = _Counts(self)
        self._pairs: dict[tuple[str, str], bool] = {}
        self._states: dict[tuple, _State] = {}
        self.first = self._state(((self.root, "", 0),))

    def _state(self, open_at: tuple) -> _State:
        state = self._states.get(open_at)
        if state is None:
            state = self._states[open_at] = _State()
            state.machine, state.open_at = self, open_at
        return state

    def _encoded(self, text: str) -> list[str]:
        """The tokens of a short text: the best-scored neighbours are joined first, the left ones of equals."""
        tokens = list(text)
        while len(tokens) > 1:
            joined = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(tokens, tokens[1:])) if a + b in self.scores]
            if not joined:
                break
            at = min(joined)[1]
            tokens[at:at + 2] = [tokens[at] + tokens[at + 1]]
        return tokens

    def _neighbours(self, before: str, token: str) -> bool:
        pair = before, token
        if pair not in self._pairs:
            self._pairs[pair] = self._encoded(before + token) == [before, token] if before else self._encoded(token) == [token]
        return self._pairs[pair]

    def step(self, open_at: tuple, char: str) -> tuple[_State, int]:
        """The state after one more character, and the tokens gained."""
        if char not in self.known:
            return self.first, len(char.encode())
        reached = [(node[char], before, count) for node, before, count in open_at if char in node]
        if char == " ":  # no token spans words, so the last one of the word before does not matter
            reached = [(node, before if before[-1:] == " " else "", count) for node, before, count in reached]
        last, gained = next((node.token, count + 1) for node, before, count in reached
                            if node.token and self._neighbours(before, node.token))
        still_open = ((node, before, count - gained) for node, before, count in reached if node)
        return self._state((*still_open, (self.root, last, 0))), gained

    def chunk(self, text: str) -> ChunkMap:
        """The map of a piece of text, cut anywhere."""
        head, *words = self.words.findall(text)
        if not words:
            return ChunkMap(head, 0, None)
        return ChunkMap(head, sum(map(self._counts.__getitem__, words)), run(self.first, words[-1])[0])

    def count(self, text: str) -> int:
        """The tokens of a text, without special ones."""
        if not text:
            return 0
        if len(self._counts) > KNOWN_WORDS:
            self._counts.clear()
        if len(self._states) > KNOWN_STATES:
            self._forget()
        text = " " + text.replace("▁", " ")
        chunks = (self.chunk(text[at:at + CHUNK_CHARS]) for at in range(0, len(text), CHUNK_CHARS))
        return reduce(compose, chunks, ChunkMap("", 0, self.first)).count


@cache
def _counter(model_file: str) -> TokenCounter:
    """One machine for each worker process, so tasks share what it knows."""
    return TokenCounter(model_file)


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs(doc_id, text)``.

    ``n_tokens`` is what the SentencePiece BPE model in ``model_file`` gives for the whole text without
    begin and end tokens; strings that look like special tokens are ordinary text. ``n_bytes`` is the
    length in UTF-8. A null text counts as empty: 0 and 0. Repeated rows each get their result, and
    other columns are ignored. The file must lie at the same path on every machine.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(model_file).count
        for batch in batches:
            tokens = [count(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL("n_bytes bigint, n_tokens bigint")])
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    return docs.select("doc_id", "text", size).mapInArrow(counted, schema)
