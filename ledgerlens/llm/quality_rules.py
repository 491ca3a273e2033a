"""Document quality by weak supervision.

Every rule in ``RULES`` looks at a few statistics of the whole text and votes good, bad, or
abstains. Nobody labels documents: expectation-maximisation over the votes of all documents
estimates how reliable each rule is and how common good documents are, and every document
gets the posterior probability of being good. One failed rule therefore outweighs the others
only as far as it has proved reliable.

The votes of a corpus are summed up by the count of each vote pattern, at most ``3 ** rules``
rows at any corpus size, so the estimation is exact and runs on that small table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm.text_arrays import mix, pieces, run_hashes, span_hashes, word_spans
from ledgerlens.session import checkpointed

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters")
WINDOW_WORDS = 3
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: First bytes of letters: A-Z, a-z, and of characters beyond ASCII.
_LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(0xC0, 256)])

#: A document stays if its posterior probability of being good reaches this value.
KEEP_FROM = 0.5
EM_ROUNDS = 200
#: How often a rule votes bad, abstains and votes good: on bad documents, on good documents.
USUAL_RATES = np.array([[0.30, 0.05, 0.65], [0.01, 0.09, 0.90]])
USUAL_WEIGHT = 0.05


def _rule(good: str, bad: str) -> Column:
    return F.expr(f"cast(case when {bad} then -1 when {good} then 1 else 0 end as int)")


def rules() -> dict[str, Column]:
    """Votes over the statistics: 1 good, -1 bad, 0 abstains."""
    return {
        "length": _rule("n_words >= 50", "n_words < 20"),
        "word_length": _rule("word_chars between 3 * n_words and 9 * n_words",
                             "word_chars < 2 * n_words or word_chars > 15 * n_words"),
        "symbols": _rule("100 * n_symbols <= n_words", "10 * n_symbols > n_words"),
        "letters": _rule("100 * n_letters >= 93 * word_chars", "100 * n_letters < 90 * word_chars"),
        "repetition": _rule("100 * n_repeat_words <= 20 * n_words and 10 * n_dup_lines <= 5 * n_lines",
                            "100 * n_repeat_words > 50 * n_words or "
                            "n_lines >= 10 and 10 * n_dup_lines > 5 * n_lines"),
    }


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))[:len(starts)]  # no line in texts that are all empty
    return starts, ends - (data[ends - 1] == 10)


def measured(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The ``STATISTICS`` of each text between ``offsets``."""
    count = len(offsets) - 1
    starts, ends, owner = word_spans(data, offsets)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1  # a word that ends where the next text's first word starts leaves no gap
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)

    line_starts, line_ends = _lines(data, offsets)
    sums = np.concatenate([[0], np.cumsum(inside)])
    worded = sums[line_ends] > sums[line_starts]
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_owner = np.searchsorted(offsets, line_starts, "right") - 1
    keys = span_hashes(data, line_starts, line_ends) ^ mix(line_owner.astype(np.uint64))
    new = np.unique(keys, return_index=True)[1]
    n_lines = np.bincount(line_owner, minlength=count)

    runs, heads = run_hashes(span_hashes(data, starts, ends), owner, WINDOW_WORDS)
    _, which, times = np.unique(runs ^ mix(owner[heads].astype(np.uint64)),
                                return_inverse=True, return_counts=True)
    heads = heads[times[which] > 1]
    repeated = np.zeros(len(owner), bool)
    for step in range(WINDOW_WORDS):
        repeated[heads + step] = True
    return [np.bincount(owner, minlength=count), _per_text(inside & ((data & 0xC0) != 0x80), offsets),
            _per_text(_SYMBOLS[data], offsets), n_lines - np.bincount(line_owner[new], minlength=count),
            np.bincount(owner[repeated], minlength=count), n_lines, _per_text(_LETTERS[data], offsets)]


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [measured(data, offsets) for _, _, data, offsets in pieces(batch.column("text"))]
        columns = zip(*parts) if parts else [[] for _ in STATISTICS]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(np.concatenate([np.zeros(0, np.int64), *c]).astype(np.int64))
                                       for c in columns)], ["doc_id", *STATISTICS])


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``STATISTICS`` of every whole text; all are 0 for null and blank texts."""
    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(_statistics, StructType([docs.schema["doc_id"], *StructType.fromDDL(
        ", ".join(f"{name} bigint" for name in STATISTICS)).fields]))


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    """Each rule's vote rates, the share of good documents, and each vote pattern's posterior.

    ``votes`` has a row for each pattern and a column for each rule. A rule is described by how
    often it votes bad, abstains and votes good, separately on bad and on good documents; so a
    rule that seldom fails a good document weighs much when it does fail one. The search starts
    from the documents without any bad vote as the good ones, and ``USUAL_RATES`` enter every
    estimate like ``USUAL_WEIGHT`` of the corpus, which keeps the two groups from trading places.
    """
    cast = np.stack([votes == v for v in (-1, 0, 1)])  # vote x pattern x rule
    good = np.where((votes == -1).any(1), 0.1, 0.9)
    rates, share = np.full((2, 3, votes.shape[1]), 1 / 3), 0.5
    for _ in range(EM_ROUNDS if counts.sum() else 0):
        weights = np.stack([counts * (1 - good), counts * good])
        totals = np.einsum("cp,vpr->cvr", weights, cast)
        usual = USUAL_WEIGHT * counts.sum() * USUAL_RATES[:, :, None]
        rates = (totals + usual) / (totals + usual).sum(1, keepdims=True)
        share = (weights[1].sum() + 1) / (counts.sum() + 2)
        evidence = np.einsum("vpr,vr->p", cast, np.log(rates[1] / rates[0]))
        before, good = good, 1 / (1 + np.exp(-np.clip(np.log(share / (1 - share)) + evidence, -500, 500)))
        if np.abs(good - before).max(initial=0) < 1e-9:
            break
    return rates, share, good


def judge_quality(docs: DataFrame) -> DataFrame:
    """The ``STATISTICS`` of every row of ``docs(doc_id, text)``, with ``p_good``, the posterior
    probability that it is a good document, and ``good``, whether that reaches ``KEEP_FROM``.

    Every row gets a result; a null, empty or blank text is judged by its zero counts.
    """
    votes = rules()
    voted = checkpointed(text_statistics(docs).withColumns({f"_{name}": vote for name, vote in votes.items()}))
    names = [f"_{name}" for name in votes]
    patterns = voted.groupBy(*names).agg(F.count(F.lit(1)).alias("n")).collect()  # at most 3 ** rules rows
    table = np.array([tuple(p) for p in patterns], float).reshape(-1, len(names) + 1)
    _, _, good = estimate_accuracies(table[:, :-1], table[:, -1])
    posteriors = docs.sparkSession.createDataFrame(
        [(*map(int, row[:-1]), float(p)) for row, p in zip(table, good)],
        ", ".join(f"{name} int" for name in names) + ", p_good double")
    return (voted.join(F.broadcast(posteriors), names).withColumn("good", F.col("p_good") >= KEEP_FROM)
            .select("doc_id", *STATISTICS, "p_good", "good"))
