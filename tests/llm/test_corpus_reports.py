"""The corpus reports against plain-Python versions of what they state. Texts written here are made up."""

import collections
import re

import pytest

from ledgerlens.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd", "made up"])
def corpus(request, spark, data_root, tmp_path_factory):
    """A folder with documents, and their rows."""
    if request.param != "made up":
        folder = f"{data_root}/{request.param}"
    else:
        folder = str(tmp_path_factory.mktemp("corpus"))
        rows = [(1, None, "b"), (2, "", "b"), (3, "a b c a b c\n\na b c\na b c", "a"), (4, "#1 $2 %3\n \n \n#1 $2 %3 " + "é " * 60, None),
                (5, " ".join(f"w{i}" for i in range(90)), "Z"), (6, "x\x0by\x1cz   | <&>*", "é"), (7, "one\r\none\r\none", "a"), (7, "one", "a")]
        spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    return folder, spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").collect()


def expected_targets(sizes):
    """Share out one and a half times all words, one capped source after the other."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    capped = set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in capped)
        free = [s for s in order if s not in capped]
        target = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if target[s] > 2 * sizes[s]}
        if not over:
            return target | {s: 2 * sizes[s] for s in capped}
        capped |= over


def test_mix_targets(spark, corpus):
    folder, docs = corpus
    sizes = collections.Counter()
    for d in docs:
        sizes[d.source] += len(WORD.findall(d.text or ""))
    targets = expected_targets(sizes)
    got = queries.source_mix(spark, folder).collect()
    assert collections.Counter((r.doc_id, r.size) for r in got) == collections.Counter(
        (d.doc_id, len(WORD.findall(d.text or ""))) for d in docs)
    taken, longest = collections.Counter(), collections.Counter()
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source]) and r.taken <= 2 * r.size
        taken[r.source] += r.taken
        longest[r.source] = max(longest[r.source], r.size)
    assert all(abs(taken[s] - targets[s]) <= longest[s] for s in sizes)


def quality_figures(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = collections.Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_quality_figures(spark, corpus):
    folder, docs = corpus
    got = queries.rule_quality(spark, folder).collect()
    assert collections.Counter(tuple(r)[:7] for r in got) == collections.Counter((d.doc_id, *quality_figures(d.text)) for d in docs)
    assert not any(r.base_failed and r.kept for r in got)


@pytest.mark.parametrize("report", [
    queries.source_mix, queries.repeated_strings_removed, queries.repeated_line_runs, queries.rule_quality, queries.secret_spans,
    queries.near_duplicates_of, queries.quality_scores, queries.packed_sequences, queries.document_token_counts])
def test_a_corpus_of_empty_texts(spark, tmp_path, report):
    spark.createDataFrame([(1, None, "a"), (2, "", "a"), (3, "", None)], "doc_id long, text string, source string").coalesce(1) \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert sorted(row.doc_id for row in report(spark, str(tmp_path)).collect()) == [1, 2, 3]
