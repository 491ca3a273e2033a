"""Token counts against the tokenizer library."""

import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerlens.llm import token_counts


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


def text(r, tokens):
    kind = r.randrange(6)
    if kind == 0:
        return "".join(r.choice(tokens) for _ in range(r.randint(0, 40)))
    if kind == 1:
        return "".join(r.choice("ab  et\n\taein▁") for _ in range(r.randint(0, 80)))
    if kind == 2:
        return "".join(r.choice("0123456789abcdef") for _ in range(r.randint(0, 80)))
    if kind == 3:
        return r.choice(["=", "-", " ", "aa", "ha", "lol", "_", "\n", "</s>", "<0x0A>"]) * r.randint(0, 70)
    if kind == 4:
        return "".join(chr(r.choice([r.randint(0, 0x3000), r.randint(0x4E00, 0x9FFF), 0x1F600])) for _ in range(40))
    return "".join(r.choice(tokens[:600]) for _ in range(r.randint(0, 60)))


@pytest.mark.parametrize("chunk", [1 << 16, 7, 1])
def test_counts_equal_the_library(model_file, library, chunk, monkeypatch):
    monkeypatch.setattr(token_counts, "CHUNK_CHARS", chunk)
    counter, r = token_counts.TokenCounter(model_file), random.Random(4)
    tokens = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.vocab_size())]
    for _ in range(4000):
        sample = text(r, tokens)
        assert counter.count(sample) == len(library.encode(sample)), sample


def test_chunk_maps_compose_in_any_order(model_file):
    counter = token_counts.TokenCounter(model_file)
    sample = "  un believable\nwords and  wordswithoutanyspace, again\n\n und öfter"
    chunks = [counter.chunk(sample[i:i + 5]) for i in range(0, len(sample), 5)]
    while len(chunks) > 2:  # as a tree, not from left to right
        chunks = [token_counts.compose(*chunks[i:i + 2]) if len(chunks[i:i + 2]) == 2 else chunks[i] for i in range(0, len(chunks), 2)]
    whole = token_counts.compose(token_counts.ChunkMap("", 0, counter.first), token_counts.compose(*chunks))
    assert whole.count == token_counts.run(counter.first, sample)[1]


def test_forgetting_changes_nothing(model_file, library, monkeypatch):
    monkeypatch.setattr(token_counts, "KNOWN_STATES", 20)
    monkeypatch.setattr(token_counts, "KNOWN_WORDS", 5)
    counter = token_counts.TokenCounter(model_file)
    for sample in ["some words", "and other words", "some words"] * 3:
        assert counter.count(sample) == len(library.encode(sample))


def test_every_row_is_counted(spark, model_file, library):
    texts = [None, "", " ", "word", "word", "x" * 100_000, "many different words " * 9000]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)] + [(3, "word", None, None), (None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, n_bytes string").repartition(3)
    got = sorted(map(tuple, token_counts.count_tokens(docs, model_file).collect()), key=str)
    assert got == sorted(((i, len((t or "").encode()), len(library.encode(t or ""))) for i, t, *_ in rows), key=str)
    assert token_counts.count_tokens(docs.where(F.lit(False)), model_file).count() == 0
