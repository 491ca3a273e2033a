"""Corpus operators against brute force, on small texts made up for the tests. Every table has
odd rows: null and empty texts, a long one, repeated rows, null ids, and clashing columns."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import (line_runs, mixing, near_duplicates, packing, quality_classifier,
                            quality_rules, repeated_strings, secrets, url_rules, vector_search)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string, key string, class string"


def prose(random_, words):
    return " ".join("".join(random_.choices("abcdefgh", k=random_.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    r = random.Random(5)
    passage = prose(r, 30)
    texts = [prose(r, r.randint(1, 120)) for _ in range(40)]
    texts += [f"{prose(r, 20)}\n{passage}\n{prose(r, 9)} é ß" for _ in range(8)]
    base = prose(r, 100).split()
    for _ in range(10):  # near copies, with a few words changed
        copy = list(base)
        for _ in range(r.randint(0, 5)):
            copy[r.randrange(100)] = "changed"
        texts.append(" ".join(copy))
    texts += [None, "", "  \n ", "one", "one", "a" * 300, prose(r, 20_000)]
    rows = [(i, t, ["x", "y", None][i % 3], "clash", "clash", "clash") for i, t in enumerate(texts)]
    return rows + [rows[3], (None, "no id " * 20, "x", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def brute_groups(texts):
    """The shingle set of each id, and the smallest id that similar texts lead to."""
    def shingles(text):
        words = WORD.findall((text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    sets = {i: shingles(t) for i, t in texts}
    links = [(a, b) for a, b in itertools.combinations(sorted(sets), 2)
             if (common := len(sets[a] & sets[b])) and 100 * common >= 75 * len(sets[a] | sets[b])]
    group = {i: i for i in sets}
    while any(group[a] != group[b] for a, b in links):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return sets, group


def test_near_duplicates_equal_brute_force(docs, rows, nothing):
    sets, group = brute_groups((i, t) for i, t, *_ in rows if i is not None)
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == sum(group[i] == i for i in group) + 1
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


@pytest.mark.parametrize("block", [2048, 7])
def test_groups_just_around_the_threshold(spark, monkeypatch, block):
    """Copies of one text that are similar to some others only, in one block or in many."""
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    r = random.Random(11)
    base = prose(r, 200).split()
    texts = []
    for i in range(150):
        copy = list(base)
        for place in r.sample(range(200), r.randint(3, 9)):
            copy[place] = f"w{r.randint(0, 3)}"
        texts.append((i, " ".join(copy)))
    _, group = brute_groups(texts)
    assert 1 < len(set(group.values())) < 150
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string").repartition(4))
    assert {row.doc_id: row.component_id for row in got.collect()} == group


def without_earlier_strings(rows, least=50):
    """What brute force leaves of each text: doc_id, bytes, removed bytes and the rest."""
    first = {}
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    for i, data in texts:
        for at in range(len(data) - least + 1):
            key, order = data[at:at + least], float("inf") if i is None else i
            first[key] = min(first.get(key, order), order)
    want = []
    for i, data in texts:
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - least + 1):
            if first[data[at:at + least]] < (float("inf") if i is None else i):
                gone[at:at + least] = True
        want.append((i, len(data), int(gone.sum()), np.frombuffer(data, np.uint8)[~gone].tobytes()))
    return want


def test_repeated_strings_equal_brute_force(docs, rows, nothing):
    want = without_earlier_strings(rows)
    got = repeated_strings.without_repeated_strings(docs).drop("n_spans").collect()
    assert sorted(map(repr, map(tuple, want))) == sorted(repr((a, b, c, bytes(d))) for a, b, c, d in got)
    assert any(removed for _, _, removed, _ in want)
    assert repeated_strings.without_repeated_strings(nothing).count() == 0


@pytest.mark.parametrize("least", [20, 140, 300])
def test_other_string_lengths(docs, rows, least):
    got = repeated_strings.without_repeated_strings(docs, least).drop("n_spans").collect()
    want = without_earlier_strings(rows, least)
    assert sorted(map(repr, map(tuple, want))) == sorted(repr((a, b, c, bytes(d))) for a, b, c, d in got)


def test_strings_repeated_inside_a_later_document(spark):
    r = random.Random(8)
    passage, phrase = prose(r, 80), prose(r, 6) + " "
    rows = [(1, f"{prose(r, 5)} {passage} {phrase * 3}"), (2, " ".join(f"{prose(r, 9)} {passage}" for _ in range(4))),
            (3, phrase * 60), (None, f"{passage} {prose(r, 9)}"), (None, f"{prose(r, 9)} {passage}")]
    # Every document comes in a batch of its own, so none meets an earlier one before the buckets.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    try:
        got = repeated_strings.without_repeated_strings(
            spark.createDataFrame(rows, "doc_id long, text string")).drop("n_spans").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(repr, without_earlier_strings(rows))) == sorted(repr((a, b, c, bytes(d))) for a, b, c, d in got)


def test_prefix_intervals_are_those_of_the_suffix_tree():
    text = b"banana$"
    order = sorted(range(len(text)), key=lambda i: text[i:])
    common = [len(os.path.commonprefix([text[a:], text[b:]])) for a, b in zip(order, order[1:])]
    found = {(text[order[a]:order[a] + n], b - a + 1) for n, a, b in repeated_strings.prefix_intervals(np.array(common), 1)}
    assert found == {(b"a", 3), (b"ana", 2), (b"na", 2)}


def test_repeated_lines(spark):
    rows = [(1, "a\nb\nc\nd\nx"), (2, "y\na\nb\n\nc\nd\nz"), (3, "a\nb\nq"), (4, None), (5, ""), (6, "p\nq\nr\ns\np\nq\nr\ns"),
            (None, "a\nb\nc\nd"), (1, "a\nb\nc\nd\nx")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, n_deleted string")
    got = line_runs.without_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "n_deleted"]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, [
        (1, "a\nb\nc\nd\nx", 0), (1, "a\nb\nc\nd\nx", 0), (2, "y\n\nz", 4), (3, "a\nb\nq", 0), (4, None, 0), (5, "", 0),
        (6, "p\nq\nr\ns", 4), (None, "", 4)]))
    assert line_runs.without_repeated_lines(docs.limit(0)).count() == 0


def test_repeated_passages_of_one_or_two_lines(spark):
    r = random.Random(9)
    long, half, other, short = prose(r, 50), prose(r, 25), prose(r, 25), prose(r, 24)
    texts = [f"a\n{long}\nb\n{half}\n{other}\nc\n{short}\n{other}", f"d\n{long}\ne", long, f"{half}\n \n{other}\nf",
             f"{short}\n{other}\ng"]
    got = line_runs.without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == [
        (0, texts[0], 0), (1, "d\ne", 1), (2, "", 1), (3, " \nf", 2), (4, texts[4], 0)]


def without_earlier_runs(texts):
    """What brute force leaves of texts in order, by comparing every run that counts."""
    seen, left = set(), []
    for text in texts:
        lines = text.split("\n")
        real = [i for i, line in enumerate(lines) if WORD.search(line)]
        gone = set()
        for i in range(len(real)):
            for length in (1, 2, 3):
                run = real[i:i + length]
                if len(run) == length and (length == 3 or sum(len(WORD.findall(lines[j])) for j in run) >= 50):
                    key = tuple(lines[j] for j in run)
                    gone |= set(run) if key in seen else set()
                    seen.add(key)
        left.append(("\n".join(line for i, line in enumerate(lines) if i not in gone), len(gone)))
    return left


def test_repeated_lines_equal_brute_force(spark):
    r = random.Random(12)
    known = [prose(r, n) for n in (1, 1, 1, 2, 3, 20, 26, 30, 50, 70)] + ["", " "]
    texts = ["\n".join(r.choice(known[:r.choice([4, 12])]) if r.random() < .8 else prose(r, 3) for _ in range(r.randint(1, 14)))
             for _ in range(300)]
    texts += ["\n".join(known * 2000)]
    got = line_runs.without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4))
    assert sorted(map(tuple, got.collect())) == [(i, *left) for i, left in enumerate(without_earlier_runs(texts))]


def test_a_run_comes_earlier_in_two_parts(spark):
    for letter in "defghijk":  # document 0 has a part of what document 2 repeats from document 1
        tail = f"b\nc\n{letter}"
        docs = spark.createDataFrame([(0, f"x\n{tail}"), (1, f"a\n{tail}"), (2, f"a\n{tail}")], "doc_id long, text string")
        got = line_runs.without_repeated_lines(docs).collect()
        assert sorted(map(tuple, got)) == [(0, f"x\n{tail}", 0), (1, "a", 3), (2, "", 4)]


def test_source_mix_meets_its_targets(spark, docs, nothing):
    r = random.Random(1)
    many = spark.createDataFrame([(i, "w " * r.randint(0, 60), ["x", "y", None, "z"][i % 4]) for i in range(2000)],
                                 "doc_id long, text string, source string")
    mix = mixing.source_mix(many, [5.0, 2.0, 1.0], 1.5, 2.0)
    totals = mix.groupBy("source", "source_size", "target").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect()
    everything = sum(t.source_size for t in totals)
    assert sum(t.target for t in totals) == pytest.approx(1.5 * everything)
    for t in totals:
        assert abs(t.taken - t.target) <= 60 and t.most <= 2 and t.target <= 2 * t.source_size
    again = mixing.source_mix(many.repartition(5), [5.0, 2.0, 1.0], 1.5, 2.0)
    assert sorted(map(repr, mix.collect())) == sorted(map(repr, again.collect()))
    assert mixing.source_mix(docs, [1.0], 1.0).count() == docs.count()
    assert mixing.take_copies(mixing.source_mix(nothing, [1.0], 1.0)).count() == 0


def test_packing_is_an_exact_round_trip(docs, rows, nothing):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path, window=256).collect()
    texts = {}
    for p in sorted(pieces, key=lambda p: p.start):
        if p.doc_id not in (3, None):  # row 3 comes twice
            texts[p.doc_id] = texts.get(p.doc_id, b"") + bytes(p.ids)
    for i, text, *_ in rows:
        if i not in (3, None):
            ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
            assert texts[i] == np.array(ids, "<u4").tobytes()
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert sequences.get(p.sequence_id, 0) == p.offset
        sequences[p.sequence_id] = p.offset + p.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in sequences.values())
    assert packing.pack_documents(nothing, path).count() == 0


def test_top_k_equals_brute_force(spark):
    r = np.random.default_rng(3)
    rows = [(i, r.normal(size=8).tolist()) for i in range(300)]
    rows += [(300, rows[0][1]), (301, rows[0][1]), (302, None), (303, [1.0, None] * 4), (304, [float("nan")] * 8), (305, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    good = [(i, np.floor(1024 * np.array(v)).astype(int)) for i, v in rows[:302]]
    want = {(q, n + 1, i, s) for q, v in good if q % 50 == 0
            for n, (s, i) in enumerate(sorted(((int(v @ w), i) for i, w in good if i != q), key=lambda x: (-x[0], x[1]))[:5])}
    assert set(map(tuple, vector_search.top_k(vectors.where("vec_id % 50 = 0"), vectors, 5).collect())) == want
    few = vector_search.top_k(vectors.where("vec_id = 0"), vectors.where("vec_id < 3"), 5).collect()
    assert [x.vec_id for x in few] and len(few) == 2
    assert vector_search.top_k(vectors.limit(0), vectors, 5).count() == 0


def test_vectors_of_one_length_are_scored_by_several_tasks(spark):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in conf}
    blocks = spark.range(0, 12, 1, 4).selectExpr("8L length", "cast(id as string) ids", "'' components", "1D norm")
    queries = spark.range(3).selectExpr("8L length", "id block")
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        pairs = vector_search._pairs(queries, blocks, 6).select("block", "other_ids", F.spark_partition_id()).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted((a, int(b)) for a, b, _ in pairs) == [(a, b) for a in range(3) for b in range(12)]
    assert len({task for *_, task in pairs}) > 1


def test_url_rules_equal_regular_expressions(spark):
    rules = [url_rules.UrlRule("com", "/", "allow"), url_rules.UrlRule("a.com", "/x*z/", "block"),
             url_rules.UrlRule("www.a.com", "/", "allow"), url_rules.UrlRule("*.org", "/" + "long" * 40, "block")]
    urls = [None, "", "no scheme", "http://A.com/xyz/q", "http://b.a.com/x/z/?/", "http://a.com", "http://nota.com/xyz/",
            "http://www.a.com/xz/", "http://q.w.org/" + "long" * 41, "http://e.org/a.com/xyz/", "x://é.com/#", "http://a.com/" + "x" * 5000]
    got = url_rules.judge_urls(spark.createDataFrame([(u, "clash") for u in urls], "url string, rule string"), rules)
    for row in got.collect():
        match = re.search(r"://([^/?#]*)([^?#]*)", row.url or "")
        host, path = (match[1].lower(), match[2]) if match else ("", "")
        fits = [r for r in rules if re.fullmatch(
            "(.*\\.)?" + re.escape(r.host).replace(r"\*", ".*"), host) and re.match(re.escape(r.path).replace(r"\*", ".*"), path)]
        best = max(fits, key=lambda r: len(r.name), default=None)
        assert (row.host, row.path, row.rule, row.verdict) == (
            host, path, best and best.name, best.verdict if best else "allow"), row


def test_weighed_rules_find_the_bad_group(spark, docs, nothing):
    r = random.Random(2)
    rows = [(i, prose(r, 80) if i % 5 else " ".join("ab### cd$$$".split() * 40) + prose(r, 60)) for i in range(500)]
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(row.good == bool(row.doc_id % 5) for row in judged)
    assert quality_rules.judge_quality(docs).count() == docs.count()
    assert quality_rules.judge_quality(nothing).count() == 0


def test_classifier_on_held_out_documents(spark, docs, nothing):
    r = random.Random(4)
    good, bad = ([prose(r, 1) for _ in range(60)] for _ in range(2))
    rows = [(i, " ".join(r.choices(good if i % 2 else bad, k=40))) for i in range(600)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(0, None), (None, 1)], "doc_id long, quality int")
    model = quality_classifier.train(corpus, labels)
    scores = quality_classifier.score_quality(corpus.where("doc_id >= 400"), model).collect()
    assert np.mean([(row.quality_score >= 0.5) == bool(row.doc_id % 2) for row in scores]) > 0.95
    # The linear-time sum over pairs equals the sum written out.
    rows = quality_classifier.Examples(np.array([1, 5, 9]), np.array([0.5, 1.0, 2.0]), np.array([0, 3]))
    v, x = model.factors[rows.indices], rows.values
    pairs = sum(v[a] @ v[b] * x[a] * x[b] for a in range(3) for b in range(a))
    assert model.margins(rows)[0] == pytest.approx(model.bias + model.weights[rows.indices] @ x + pairs)
    assert quality_classifier.score_quality(docs, model).where("quality_score between 0 and 1").count() == docs.count()
    assert quality_classifier.score_quality(nothing, quality_classifier.train(nothing, labels.limit(0))).count() == 0


def test_secret_tagger_adds_what_patterns_miss(spark, nothing):
    # All credentials here are random strings made up for the test.
    r = random.Random(6)
    key = lambda n: hashlib.sha1(str(r.random()).encode()).hexdigest()[:n]
    rows = [(i, f"{prose(r, 12)} use credential {key(r.choice([24, 28, 33, 39]))} now {prose(r, 8)} order {r.randint(10**5, 10**6)}-abcdefgh{i % 7}") for i in range(150)]
    rows += [(200, f"{prose(r, 9)} use credential {key(23)} now {prose(r, 4)}"), (201, None), (202, ""),
             (203, 'Token = "abc12345" password:x AKIA' + "Q" * 16)]
    found = {row.doc_id: [tuple(s) for s in row.spans] for row in secrets.find_secrets(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows[:150]:
        assert [text[a:b] for a, b, kind in found[i] if kind == "hex"] == [re.search("[0-9a-f]{24,}", text)[0]]
    assert any(kind == "learned" for _, _, kind in found[200])
    assert found[201] == found[202] == []
    assert found[203][:2] == [(0, 17, "assign"), (30, 50, "access")]
    assert secrets.find_secrets(nothing).count() == 0


def test_secret_tagger_reads_whole_texts(spark):
    # All credentials here are made up for the test.
    r = random.Random(7)
    # No pattern lists the word of document 200, and its value is short and all digits.
    rows = [(i, f"{prose(r, 12)} {r.choice(['secret', 'token', 'password'])} = {r.randint(10**7, 10**8)} {prose(r, 12)}")
            for i in range(150)]
    rows += [(200, f"{prose(r, 40)} pwd = 59372615 {prose(r, 40)}"), (201, prose(r, 90))]
    found = {row.doc_id: row.spans for row in secrets.find_secrets(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [rows[150][1][s.start:s.end] for s in found[200]] == ["59372615"]
    assert found[201] == []


def test_tags_of_texts_side_by_side_are_the_best_of_each():
    r = np.random.default_rng(4)
    model = secrets.SecretTagger(np.zeros((1, 3)), r.normal(size=(3, 3)))
    sizes = [1, 2, 5, 6, 6, 3]
    scores = r.normal(size=(sum(sizes), 3)) * 3
    starts = np.cumsum(sizes) - sizes
    tags = np.split(model.tags(scores, starts), starts[1:])
    for own, got in zip(np.split(scores, starts[1:]), tags):
        ways = [w for w in itertools.product(range(3), repeat=len(own)) if w[0] != secrets.INSIDE]
        assert tuple(got) == max(ways, key=lambda w: sum(own[i, t] for i, t in enumerate(w)) + sum(
            model.moves[a, b] for a, b in zip(w, w[1:])))


def test_new_words_are_encoded_a_few_at_a_time(monkeypatch):
    tokenizer = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encode, sizes = tokenizer._encode, []
    monkeypatch.setattr(tokenizer, "_encode", lambda words: sizes.append(len(words)) or encode(words))
    texts = [" ".join(f"w{i}x" for i in range(a, a + 3000)) for a in (0, 2000, 4000)]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    ids, counts = tokenizer.encode(data, np.cumsum([0, *(len(t) for t in texts)]))
    want = encode(texts)
    assert ids.tolist() == [i for text in want for i in text] and counts.tolist() == [len(text) for text in want]
    assert sum(sizes) == 7000 and max(sizes) <= 2048
