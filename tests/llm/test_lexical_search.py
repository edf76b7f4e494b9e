"""Ranked search against scores computed for every document, on small made-up rows."""

import math
import random
import re
from collections import Counter

from offerlens.llm import lexical_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, queries, top):
    counts = [(key, Counter(split(text))) for key, text in docs if key is not None]
    n_docs, n_terms = sum(map(bool, (c for _, c in counts))), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    ranked = []
    for item, text in queries:
        scores = []
        for key, c in counts:
            m = 50 + 50 * sum(c.values()) * n_docs // max(1, n_terms)
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                                for t in set(split(text)) if t in c), key))
        ranked += [(item, rank + 1, key, -s) for rank, (s, key) in enumerate(sorted(x for x in scores if x[0] < 0)[:top])]
    return sorted(ranked)


def test_terms_are_cut_and_lower_cased_in_ascii_only():
    text = "Één NAÏVE_word, 2nd\x7fx 😀-a b\tÄ"
    assert lexical_search.terms(text) == [t.encode() for t in split(text)]
    assert lexical_search.terms(None) == lexical_search.terms(" .,\n") == []


def test_ranking_matches_scores_of_all_documents(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 3)
    monkeypatch.setattr(lexical_search, "CELLS", 2000)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    often = [1 / (i + 1) for i in range(60)]
    docs = [(i * 3 % 1009, " ".join(rng.choices(words, often, k=rng.randint(1, 60)))) for i in range(900)]
    docs += [(2000 + i, "w50 w51 same copy") for i in range(40)] + [(5000, None), (5001, ""), (5002, "--"), (5003, "w1 " * 9000), (None, "w50 w51"), (2000, "w50 w51 same copy")]
    queries = [(i, " ".join(rng.choices(words, k=12))) for i in range(5)] + [(7, "w50 W51"), (8, "unknown"), (9, None), (10, "!"), (11, "w0 w1 w2"), (12, "same")]
    rows = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score long").repartition(12)
    asked = spark.createDataFrame(queries, "item_id int, text string")
    assert sorted(map(tuple, lexical_search.search(rows, asked, top=7).collect())) == brute_force(docs, queries, 7)
    assert lexical_search.search(rows.limit(0), asked).count() == 0
    assert lexical_search.search(rows, asked.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_pairs_bound_a_query_below_its_single_terms():
    import numpy as np

    single, pairs, joint = np.array([10, 20, 30]), np.array([[0, 1], [1, 2]]), np.array([28, 33])
    made = lexical_search.combine(np.array([0, 1, 2]), np.array([0, 1]), pairs, single, joint, 1)
    assert made.groups == [(1, 2), (0,)] and made.rest == [43, 10, 0]
