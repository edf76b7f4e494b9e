"""Text operators on empty tables, NULL and odd texts and columns with clashing names; fingerprints against brute force."""

import os
import struct

import pytest
import xxhash

from offerlens.llm import compression_quality, fingerprints, main_text, secret_scan, token_counts

TEXTS = [None, "", " \n\t ", "one", "One one TWO two three", "é naïve 😀 😀", "word " * 3000, "a longer sentence of ordinary words, said twice. " * 2]
SCHEMA = "doc_id long, text string, key string, score string, label string"  # names that the operators use too
UNLABELLED = "doc_id long, quality int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", None, "clash") for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def voted_bits(text):
    """The fingerprint of a text, by counting the votes for every bit one after the other."""
    words = (text or "").lower().split()
    digits = ""
    for part in range(fingerprints.BITS // 64):
        votes = [0] * 64
        for w in words:
            hashed = xxhash.xxh64_intdigest(struct.pack("<i", part), xxhash.xxh64_intdigest(w.encode(), 42))
            weight = min(len(w), fingerprints.LONGEST) ** 2
            for bit in range(64):
                votes[bit] += weight if hashed >> bit & 1 else -weight
        digits += f"{sum(1 << bit for bit in range(64) if votes[bit] > 0):016x}"
    return digits


def test_fingerprints_equal_votes_counted_one_by_one(docs, empty):
    found = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprints(docs, ["doc_id"]).collect()}
    assert found == {i: voted_bits(t) for i, t in enumerate(TEXTS)}
    assert fingerprints.fingerprints(empty, ["doc_id"]).count() == 0


def test_without_labels_every_text_scores_one_half(spark, docs):
    model = compression_quality.fit(docs, spark.createDataFrame([(1, None), (3, 1), (4, 1)], UNLABELLED))
    rows = compression_quality.score_quality(docs, model).collect()
    assert {r["doc_id"]: r["score"] for r in rows} == dict.fromkeys(range(len(TEXTS)), 0.5)


def test_a_fitted_model_scores_null_and_empty_texts_alike(spark, docs, empty):
    labels = spark.createDataFrame([(i, i % 2) for i in range(len(TEXTS))], UNLABELLED)
    model = compression_quality.fit(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in compression_quality.score_quality(docs, model).collect()}
    assert len(scores) == len(TEXTS) and all(0 <= s <= 1 for s in scores.values())
    assert scores[0] == scores[1]
    assert compression_quality.score_quality(empty, model).count() == 0


def test_pages_without_html_have_no_text(spark):
    schema = "page_id long, url string, html string, text string"
    pages = spark.createDataFrame([(1, None, None, "clash"), (2, "u", "", "clash"), (3, "u", "<p>", "clash")], schema)
    assert {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages).collect()} == {1: "", 2: "", 3: ""}
    assert main_text.extract_main_text(spark.createDataFrame([], schema)).count() == 0


def test_secret_scan_of_an_empty_table_and_of_one_without_words(spark, docs, empty):
    for learned_from in (empty, docs):
        ratios = secret_scan.transition_ratios(secret_scan.labelled_samples(learned_from))
        assert secret_scan.find_secrets(empty, ratios).count() == 0
        assert all(r["secrets"] == [] for r in secret_scan.find_secrets(docs, ratios).collect())


def test_token_counts_of_an_empty_table(empty):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    assert token_counts.count_tokens(empty, os.path.join(folder, "byte_bpe_50k.json")).count() == 0
