"""Each stage of the pipeline on small made-up documents with odd rows and clashing column names."""

import random

import pytest

import corpus_pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, size string, copies string, "
          "quality_score string, n_deleted string, target string, source_size string")


@pytest.fixture(scope="module")
def docs(spark):
    r = random.Random(7)
    prose = lambda n: " ".join("".join(r.choices("abcdefgh", k=r.randint(2, 7))) for _ in range(n))
    shared = "\n".join(prose(20) for _ in range(4))
    texts = [prose(120) for _ in range(12)] + [f"{prose(9)}\n{shared}\n{prose(9)}" for _ in range(3)]
    texts += [texts[0], texts[0] + " end", shared, None, ""]
    rows = [(i, t, "en", "xy"[i % 2], len(t or ""), *["own"] * 6) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[1:4])
def test_stage_keeps_columns_and_takes_effect(spark, small_dir, docs, name, stage):
    kept = stage(spark, docs, small_dir)
    assert kept.columns == docs.columns
    rows = {row.doc_id: row for row in kept.collect()}
    assert {value for row in rows.values() for value in row[5:]} == {"own"}
    if name == "repeated_lines":
        assert set(rows) == set(range(20)) - {15, 17}  # nothing is left of these
        assert rows[13].text.count("\n") == 1 and rows[13].n_chars == len(rows[13].text) and rows[12].text.count("\n") == 5
    if name == "near_duplicates":
        assert set(rows) == set(range(20)) - {15, 16, 13, 14, 17}  # the last three share most of what 12 says
    assert stage(spark, docs.limit(0), small_dir).count() == 0


def test_good_documents_stay(spark, small_dir):
    from ledgerlens.sources.tables import read_table
    docs = read_table(spark, small_dir, "documents").selectExpr("*", "'own' as quality_score")
    kept = corpus_pipeline.keep_good(spark, docs, small_dir)
    assert kept.columns == docs.columns and {row.quality_score for row in kept.collect()} == {"own"}
    good = read_table(spark, small_dir, "labels").where("quality = 1").join(docs, "doc_id")
    assert good.join(kept, "doc_id", "left_semi").count() >= 0.9 * good.count() > 0
