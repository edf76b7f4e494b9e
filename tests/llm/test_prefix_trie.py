"""Conversation tries against one built in memory, on small made-up turns."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from offerlens.llm.prefix_trie import end_digests, prefix_trie, subtree_sums

SCHEMA = "conv_id long, turn long, role string, text string, top string"  # the last column clashes on purpose


def brute_force(said, turnless=()):
    """Rows (smallest member, depth, parent's smallest member, members, children, leaves below, words saved below)."""
    told = {c: () for c in turnless} | {c: tuple((r or "", t or "") for _, r, t in sorted(v, key=lambda x: (x[0] is not None, x[0] or 0))) for c, v in said.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in sorted(told.items()):
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    below = lambda node: [n for n in members if n[:len(node)] == node]
    children = lambda node: sum(len(n) == len(node) + 1 for n in below(node))
    rows = {(m[0], len(n), members[n[:-1]][0] if n else None, len(m), children(n), sum(not children(b) for b in below(n)),
             sum((len(members[b]) - 1) * len(b[-1][1].split()) for b in below(n) if b)) for n, m in members.items()}
    return rows, {(members[n][0], len(n), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for n, c in ends.items()}


def random_conversations():
    rng = random.Random(3)
    said = {c: [(t, rng.choice("ua"), rng.choice(["one", "two words"])) for t in range(rng.randint(1, 6))] for c in range(60)}
    said |= {c: [(t, "user", "the same opening")for t in range(3)] for c in range(100, 130)}  # copies
    said[200] = [(t, "user", f"turn {t}") for t in range(90)]  # a long one, left by others on its way
    said |= {200 + i: [*said[200][:i * 9], (500, "user", "left")] for i in range(1, 9)}
    said[300] = [(None, None, None), (1, "", ""), (2, "a", None)]
    said[301] = [(5, "", ""), (6, None, None)]
    return said


@pytest.mark.parametrize("cell_turns", [10, 20_000])  # split over many rounds, and inside one task
def test_trie_matches_brute_force(spark, cell_turns):
    said = random_conversations()
    turns = spark.createDataFrame([(c, *t, "clash") for c, v in said.items() for t in v] + [(None, 1, "user", "no conversation", "clash")], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in (-4, 5, 400, 400, None)], "conv_id long")
    trie = prefix_trie(turns, ids, cell_turns=cell_turns)
    nodes, ends = brute_force(said, (-4, 400))
    assert {tuple(r) for r in trie.nodes.select("top", "depth", "parent", "n_convs", "n_children", "n_leaves", "saved_words").collect()} == nodes
    assert trie.nodes.count() == len(nodes)
    assert {tuple(r) for r in end_digests(trie.ends).collect()} == ends


def test_no_conversations(spark):
    trie = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.count() == trie.ends.count() == end_digests(trie.ends).count() == 0


def test_sums_of_a_chain_and_of_a_star():
    n = 3000
    values = np.arange(2 * n).reshape(n, 2)
    assert (subtree_sums([i - 1 for i in range(n)], [n - i for i in range(n)], values) == values[::-1].cumsum(axis=0)[::-1]).all()
    star = subtree_sums([-1] + [0] * (n - 1), [n] + [1] * (n - 1), values)
    assert (star[0] == values.sum(axis=0)).all() and (star[1:] == values[1:]).all()
