"""Exact duplicates against a dictionary of normalised texts, on small made-up rows."""

import re
from collections import defaultdict

import pytest

from offerlens.llm import exact_copies

LONG = "long text of many words " * 3000
#: Equal texts, texts equal but for spacing, texts of one length, and texts that differ behind a common beginning.
TEXTS = [None, "", " ", "\n\t", "one two", "one \t\n two", "two one", "One two", LONG, LONG + "a", LONG + "b", LONG + "a", "é 😀", "é 😀", "é 😀", "hot", *["hot"] * 50]


def brute_force(rows):
    groups = defaultdict(list)
    for key, text in rows:
        groups[re.sub("[\x20\x09-\x0D]+", " ", text or "")].append(key)
    return sorted((key, min(keys), len(keys), key == min(keys)) for keys in groups.values() for key in keys)


@pytest.mark.parametrize("most_bits", [exact_copies.MOST_BITS, 64])  # the second lets nearly every text through
def test_copies_match_brute_force(spark, monkeypatch, most_bits):
    monkeypatch.setattr(exact_copies, "MOST_BITS", most_bits)
    rows = [(100 - i, t) for i, t in enumerate(TEXTS)] + [(100, None), (96, "one two")]  # the last two repeat rows
    docs = spark.createDataFrame([(*r, "clash", i) for i, r in enumerate(rows)], "doc_id long, text string, _whole string, kept long").repartition(3)
    found = exact_copies.exact_copies(docs, carry=("_whole",))
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in found.collect()) == brute_force(rows)
    assert found.columns == ["doc_id", "_whole", "keep_id", "group_size", "kept"]


def test_no_documents_and_no_key(spark):
    docs = spark.createDataFrame([(None, "same"), (3, "same"), (None, "other")], "doc_id long, text string")
    assert exact_copies.exact_copies(docs.limit(0)).count() == 0
    assert {tuple(r) for r in exact_copies.exact_copies(docs).collect()} == {(None, 3, 2, False), (3, 3, 2, True), (None, None, 1, True)}
