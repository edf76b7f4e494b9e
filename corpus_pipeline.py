"""From raw documents to a mixed, deduplicated and tokenized training corpus.

Each stage takes (spark, docs, data_dir) and returns a table, which ``run``
stores and reads back as the next stage's documents.  All but the last return
the columns of the documents they were given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm import bpe_codec, near_duplicates, quality_rules, secret_scan, source_mix
from offerlens.llm.queries import CODEC_RANKS, tokenizer_file
from offerlens.sources.storage import new_run_dir, write_and_reload


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the standard quality policy keeps."""
    return quality_rules.keep_passing(docs, quality_rules.STANDARD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates, and all others."""
    groups = near_duplicates.near_duplicate_components(docs)
    dropped = groups.where(F.col("component_id") != F.col("doc_id")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    ratios = secret_scan.transition_ratios(secret_scan.labelled_samples(docs))
    found = secret_scan.find_secrets(docs, ratios, into="_secrets")
    clean = found.withColumn("text", secret_scan.redact(F.col("text"), F.col("_secrets")))
    changed = F.size("_secrets") > 0
    return clean.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, stored in an order that has the sources' target weights throughout."""
    return source_mix.in_mix_order(source_mix.mix(docs)).select(*docs.columns)


def in_stored_order(docs: DataFrame) -> DataFrame:
    """Documents read from files, with ``place`` and sorted by it: the file's number, its part, and the row in it.

    Spark reads several files in an order of its own, so rows only keep their
    stored order if their places are read with them.
    """
    number = lambda pattern: F.regexp_extract("_metadata.file_name", pattern, 1).try_cast("int")
    place = F.struct(number(r"^part-(\d+)").alias("file"), number(r"-c(\d+)\.").alias("part"), F.col("_metadata.row_index").alias("row"))
    return docs.withColumn("place", place).repartitionByRange("place").sortWithinPartitions("place")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, the code points in which the tokens start, and its ``place`` in the mix, in that order."""
    keyed = in_stored_order(docs).select(F.struct("doc_id", "place").alias("key"), "text")
    return bpe_codec.encode(keyed, tokenizer_file(CODEC_RANKS), key="key").select("key.doc_id", "ids", "offsets", "key.place")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("token_ids", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; the result of the last."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = write_and_reload(spark, stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs
