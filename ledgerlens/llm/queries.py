"""Corpus jobs: each reads tables under ``data_dir`` and returns one result for every row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (line_runs, mixing, near_duplicates, packing, quality_classifier,
                            quality_rules, repeated_strings, secrets, token_counts, url_rules, vector_search)
from ledgerlens.session import checkpointed
from ledgerlens.sources.tables import read_table

#: Sources take these weights in turn; the mix holds MIX_SHARE times the corpus's words.
MIX_WEIGHTS, MIX_SHARE, MIX_CAP = [5.0, 2.0, 1.0], 1.5, 2.0

URL_RULES = [
    url_rules.UrlRule("com", "/", "allow"),
    url_rules.UrlRule("example.com", "/en/", "block"),
    url_rules.UrlRule("www.example.com", "/en/", "allow"),
    url_rules.UrlRule("net", "/es/", "block"),
    url_rules.UrlRule("net", "/fr/", "block"),
]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    sized = checkpointed(read_table(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count("text").alias("size")))
    mix = mixing.mix_sized(sized, MIX_WEIGHTS, MIX_SHARE, MIX_CAP)
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def repeated_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats strings of 50 bytes of earlier ones, and a digest of the rest."""
    cut = repeated_strings.without_repeated_strings(read_table(spark, data_dir, "documents"), 50)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_search.top_k(vectors.where("vec_id % 100 = 0"), vectors, 10)


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that come earlier in the corpus."""
    return line_runs.without_repeated_lines(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return url_rules.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"),
                                URL_RULES).drop("url")


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics of each document, and whether it stays: short and repetitive texts go,
    and so do those that the weighed rules find bad."""
    judged = quality_rules.judge_quality(read_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("good")).alias("kept"), "p_good")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets, with counts and a digest of the patterns' finds."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    by_pattern = F.filter("spans", lambda s: s["kind"] != secrets.LEARNED)
    return found.select(
        "doc_id", *(F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}")
                    for kind in secrets.PATTERNS),
        F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def near_duplicates_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates each document belongs to."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels that models may learn from."""
    return read_table(spark, data_dir, "labels").where(~_held_out())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for each document. A third of the labels, by a checksum of the id, is held
    out from training, so the scores can be judged on it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_classifier.train(docs, training_labels(spark, data_dir))
    return quality_classifier.score_quality(docs, model).select(
        "doc_id", _held_out().alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


#: Texts above this many tokens do not fit into the model's context.
CONTEXT_TOKENS = 4096


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size of each document in bytes and tokens, and whether it is too long for one context."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = token_counts.count_tokens(read_table(spark, data_dir, "documents"), model)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
