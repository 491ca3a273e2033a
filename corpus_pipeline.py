"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with the columns of
``documents``; the last returns packed pieces. A null text counts as empty, repeated rows are kept until
near duplicates go, an empty table gives an empty result, and further columns of any name stay as they are. Stages are meant to be written and read again between
each other, as :func:`run` does.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import line_runs, mixing, near_duplicates, packing, quality_classifier
from ledgerlens.llm.queries import MIX_CAP, MIX_SHARE, MIX_WEIGHTS, training_labels
from ledgerlens.session import scratch_path
from ledgerlens.sources.tables import read_table


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with a new text, and its length in ``n_chars`` where that column exists."""
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else docs


def _packed(docs: DataFrame, *needed: str) -> DataFrame:
    """``docs`` with all but the ``needed`` columns in one, so that no name can clash with a stage's own."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in needed]
    return docs.select(*needed, F.struct(F.lit(True), *others).alias("_others"))


def _unpacked(kept: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like`` again, in their order."""
    own = [name for name in like.columns if name not in kept.schema["_others"].dataType.names]
    return kept.select(*(F.col(name) if name in own else F.col("_others")[name].alias(name) for name in like.columns))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    model = quality_classifier.train(docs, training_labels(spark, data_dir))
    scored = quality_classifier.score_quality(_packed(docs, "doc_id", "text"), model)
    return _unpacked(scored.where("quality_score >= 0.5"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deletes runs of lines that come earlier in the corpus, and documents that were nothing else."""
    cut = line_runs.without_repeated_lines(_packed(docs, "doc_id", "text")).where("n_deleted = 0 or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
    return _with_text(_unpacked(cut, docs), F.col("text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or drops documents so that each source has its share of the words."""
    mix = mixing.source_mix(_packed(docs, "doc_id", "text", "source"), MIX_WEIGHTS, MIX_SHARE, MIX_CAP)
    return _unpacked(mixing.take_copies(mix), docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs all tokens into sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents under ``data_dir``, each written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, f"pipeline-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, data_dir)
