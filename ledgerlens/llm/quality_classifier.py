"""Document quality scores from a factorisation machine.

A document is a sparse vector: its hashed words, a few statistics of its structure, and, if asked
for, hashed metadata. The machine adds a weight for each feature and, for each pair of features,
the product of their ``FACTORS`` latent numbers. The sum over all pairs equals half of (the squared
sum minus the sum of squares), so scoring takes time linear in the number of words.

It is fitted with numpy on at most ``MOST_EXAMPLES`` labelled documents, chosen by a hash of their
id over the whole corpus; scoring runs on the executors over every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm.quality_rules import STATISTICS, measured
from ledgerlens.llm.text_arrays import mix, pieces, span_hashes, word_spans

FACTORS = 8
#: Features: hashed words first, then hashed metadata, then one for each statistic.
WORDS, METADATA = 1 << 16, 1 << 10
SHAPES = 8
MOST_EXAMPLES = 6000
EPOCHS, BATCH, RATE, DECAY = 12, 64, 0.05, 1e-5


@dataclass
class Examples:
    """Sparse rows: ``indices`` and ``values`` between consecutive ``cuts``."""

    indices: np.ndarray
    values: np.ndarray
    cuts: np.ndarray


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, rows: Examples) -> np.ndarray:
        """The log odds of each row."""
        value = rows.values[:, None]
        latent = self.factors[rows.indices] * value
        sums = _row_sums(np.hstack([latent, (latent ** 2).sum(1, keepdims=True),
                                    self.weights[rows.indices, None] * value]), rows.cuts)
        return self.bias + sums[:, -1] + 0.5 * ((sums[:, :-2] ** 2).sum(1) - sums[:, -2])


def _row_sums(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, cuts[:-1], axis=0)  # every row has its statistics, none is empty


def _shapes(statistics: dict[str, np.ndarray]) -> np.ndarray:
    """Statistics of the structure, each scaled to about 0 to 1."""
    words, chars = np.maximum(statistics["n_words"], 1), np.maximum(statistics["word_chars"], 1)
    return np.stack([
        np.ones(len(words)), np.log1p(statistics["n_words"]) / 12,
        np.minimum(1, 5 * statistics["n_symbols"] / words), statistics["n_repeat_words"] / words,
        statistics["n_dup_lines"] / np.maximum(statistics["n_lines"], 1),
        np.minimum(1, 5 * (1 - np.minimum(1, statistics["n_letters"] / chars))),
        np.minimum(2, chars / words / 8), np.minimum(1, words / np.maximum(statistics["n_lines"], 1) / 50)], 1)


def examples(batch: pa.RecordBatch, metadata: Sequence[str]) -> Iterator[tuple[int, Examples]]:
    """The features of the rows of a batch, in parts, each with its number of rows."""
    for first, end, data, offsets in pieces(batch.column("text")):
        starts, ends, owner = word_spans(data, offsets)
        count = end - first
        n_words = np.bincount(owner, minlength=count)
        shapes = _shapes(dict(zip(STATISTICS, measured(data, offsets))))
        extra = np.zeros((count, len(metadata)), np.int64)
        for column, name in enumerate(metadata):
            texts = batch.column(name).slice(first, count).cast(pa.string()).to_pylist()
            extra[:, column] = [WORDS + hash_text(f"{name}={text}") % METADATA for text in texts]
        fixed = np.hstack([extra, np.broadcast_to(WORDS + METADATA + np.arange(SHAPES), (count, SHAPES))])
        indices = np.concatenate([(span_hashes(data, starts, ends, lower=True) % np.uint64(WORDS)).astype(np.int64),
                                  fixed.ravel()])
        values = np.concatenate([1 / np.maximum(n_words, 1)[owner],
                                 np.hstack([np.ones(extra.shape), shapes]).ravel()])
        order = np.argsort(np.concatenate([owner, np.repeat(np.arange(count), fixed.shape[1])]), kind="stable")
        cuts = np.concatenate([[0], np.cumsum(n_words + fixed.shape[1])])
        yield count, Examples(indices[order], values[order], cuts)


def hash_text(text: str) -> int:
    data = np.frombuffer(text.encode(), np.uint8)
    return int(span_hashes(data, np.zeros(1, np.int64), np.array([len(data)]))[0])


def fit(rows: Examples, labels: np.ndarray) -> FactorisationMachine:
    """Stochastic gradient steps (Adagrad) on the logistic loss. Without rows all scores are 0.5."""
    random = np.random.default_rng(7)
    size = WORDS + METADATA + SHAPES
    model = FactorisationMachine(0.0, np.zeros(size), random.normal(0, 0.05, (size, FACTORS)))
    if not len(labels):
        return FactorisationMachine(0.0, np.zeros(size), np.zeros((size, FACTORS)))
    seen_bias, seen_weights, seen_factors = 1e-6, np.full(size, 1e-6), np.full((size, FACTORS), 1e-6)
    for _ in range(EPOCHS):
        for chosen in np.array_split(random.permutation(len(labels)), -(-len(labels) // BATCH)):
            parts = [np.arange(rows.cuts[i], rows.cuts[i + 1]) for i in chosen]
            at = np.concatenate(parts)
            cuts = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
            batch = Examples(rows.indices[at], rows.values[at], cuts)
            error = 1 / (1 + np.exp(-np.clip(model.margins(batch), -30, 30))) - labels[chosen]
            owner = np.repeat(np.arange(len(chosen)), np.diff(cuts))
            value = batch.values[:, None]
            latent = model.factors[batch.indices] * value
            slope = error[owner, None] * value * (_row_sums(latent, cuts)[owner] - latent)
            used, where = np.unique(batch.indices, return_inverse=True)
            order = np.argsort(where, kind="stable")
            heads = np.concatenate([[0], np.flatnonzero(np.diff(where[order])) + 1])
            both = np.add.reduceat(np.hstack([slope, error[owner, None] * value])[order], heads, axis=0)
            both[:, :-1] += DECAY * model.factors[used]
            seen_factors[used] += both[:, :-1] ** 2
            seen_weights[used] += both[:, -1] ** 2
            seen_bias += error.sum() ** 2
            model.factors[used] -= RATE * both[:, :-1] / np.sqrt(seen_factors[used])
            model.weights[used] -= RATE * both[:, -1] / np.sqrt(seen_weights[used])
            model.bias -= RATE * error.sum() / np.sqrt(seen_bias)
    return model


def train(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = ()) -> FactorisationMachine:
    """Fit a machine to ``labels(doc_id, quality)`` (1 good, 0 bad; null labels are ignored)."""
    chosen = (labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(MOST_EXAMPLES))

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for count, rows in examples(batch, metadata):
                indices, values = ([x[a:b].tobytes() for a, b in zip(rows.cuts, rows.cuts[1:])]
                                   for x in (rows.indices.astype(np.int32), rows.values.astype(np.float32)))
                yield pa.RecordBatch.from_arrays([batch.column("quality").slice(first, count).cast(pa.int32()),
                                                  pa.array(indices, pa.binary()), pa.array(values, pa.binary())],
                                                 ["quality", "indices", "values"])
                first += count

    # At most MOST_EXAMPLES labels, so the smaller side of this join has a fixed bound.
    rows = (docs.select("doc_id", "text", *metadata).join(F.broadcast(chosen), "doc_id").drop("doc_id")
            .mapInArrow(featured, "quality int, indices binary, values binary").toArrow()
            .sort_by([("quality", "ascending"), ("indices", "ascending")]))
    indices = [np.frombuffer(x, np.int32) for x in rows.column("indices").to_pylist()]
    values = [np.frombuffer(x, np.float32) for x in rows.column("values").to_pylist()]
    cuts = np.concatenate([[0], np.cumsum([len(x) for x in indices])]).astype(np.int64)
    joined = [np.concatenate(x) if x else np.zeros(0) for x in (indices, values)]
    return fit(Examples(joined[0], joined[1], cuts), rows.column("quality").to_numpy())


def score_quality(docs: DataFrame, model: FactorisationMachine, metadata: Sequence[str] = ()) -> DataFrame:
    """``docs`` with ``quality_score``, the probability from 0 to 1 that a document is good.

    Every row gets a score; a null or empty text has its statistics alone. ``metadata`` names the
    columns the model was trained with. A column named ``quality_score`` is replaced.
    """
    docs = docs.drop("quality_score")
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.bias, model.weights.astype(np.float32), model.factors.astype(np.float32)))  # of fixed size

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = FactorisationMachine(*shared.value)
        for batch in batches:
            margins = [machine.margins(rows) for _, rows in examples(batch, metadata)]
            scores = 1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *margins]), -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "quality_score"])

    return docs.mapInArrow(scored, StructType([*docs.schema, *StructType.fromDDL("quality_score double").fields]))
