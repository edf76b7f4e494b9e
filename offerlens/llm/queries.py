"""The operators of this package applied to the tables of a data folder.

Every function takes ``(spark, data_dir)``, reads whole tables and returns one
row per document or page.  Tokenizer files are found in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm import bpe_codec, compression_quality, exact_copies, lexical_search, main_text, near_duplicates, quality_rules, secret_scan, source_mix, token_counts

COUNTING_TOKENIZER = "byte_bpe_50k.json"
CODEC_RANKS = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.extract_main_text(table(spark, data_dir, "pages"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the limit of a training sequence."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer_file(COUNTING_TOKENIZER))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the smallest document that links of 80% common shingles lead to."""
    return near_duplicates.near_duplicate_components(table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    return bpe_codec.round_trip_digests(table(spark, data_dir, "documents"), tokenizer_file(CODEC_RANKS))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of secrets in every document, with counts and a digest of those found by fixed patterns."""
    docs = table(spark, data_dir, "documents")
    ratios = secret_scan.transition_ratios(secret_scan.labelled_samples(docs))
    found = secret_scan.find_secrets(docs.select("doc_id", "text"), ratios)
    of_kind = lambda name: F.size(F.filter("secrets", lambda s: s["kind"] == secret_scan.KINDS.index(name))).cast("long").alias(f"n_{name}")
    base = F.filter("secrets", lambda s: s["kind"] != secret_scan.KINDS.index(secret_scan.RANDOM))
    return found.select("doc_id", *map(of_kind, secret_scan.PATTERNS), F.sha2(secret_scan.span_list(base), 256).alias("base_sha256"),
                        secret_scan.span_list(F.col("secrets")).alias("spans"))


def document_quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and failed rules of every document, and whether the standard policy keeps it."""
    rows = quality_rules.ledger(table(spark, data_dir, "documents").select("doc_id", "text"))
    measured = [F.col(f"q_{c}").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return rows.select("doc_id", *measured, (~quality_rules.passes(quality_rules.BASE)).alias("base_failed"),
                       quality_rules.passes(quality_rules.STANDARD).alias("kept"), F.col("q_failed").alias("failed_rules"))


def source_mix_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's block in its source and that block's place in the mix."""
    return source_mix.mix(table(spark, data_dir, "documents").select("doc_id", "source"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, by a model that never saw the labels of the held-out fifth."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = compression_quality.fold(F.col("doc_id")) == 0
    model = compression_quality.fit(docs, labels.where(~held_out))
    return compression_quality.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, the number of copies, and a digest of the text."""
    digest = F.sha2(exact_copies.normalised(F.col("text")), 256)
    docs = table(spark, data_dir, "documents").select("doc_id", "text", digest.alias("text_sha256"))
    return exact_copies.exact_copies(docs, carry=("text_sha256",)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that score highest for the words of each benchmark item."""
    return lexical_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
