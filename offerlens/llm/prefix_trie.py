"""Trie of conversation openings, with totals below every node by centroid decomposition.

Conversations that start with the same turns share a path.  A node is known by
its depth and the smallest conversation through it, so all joins are on whole
numbers, and texts are never shuffled.

Totals over whole subtrees would take as many rounds as the longest
conversation has turns if each node waited for its children.  Instead, every
component of the tree is split at its centroid, the deepest node with more than
half of the component's turns at or below it:

1. The total at and below the centroid is aggregated.
2. It is added to every node on the path from the centroid to the component's top.
3. What hangs below the centroid, and what is left above, become components of
   at most half the size.

Components that fit a task are split further inside it, many in one task.  So
a conversation of any length, or an opening that most conversations share,
takes rounds in the logarithm of the turns.

Defined results: turns are ordered by number, NULL first, then by content; a
NULL role or text equals an empty one; repeated rows are turns of their own;
conversations without turns end at the root; rows without a conversation are
left out; no conversations make an empty trie.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm.words import words
from offerlens.operators.skew import with_group_values
from offerlens.sources.storage import new_run_dir, write_and_reload

#: Turns of a component that is split inside one task.
CELL_TURNS = 20_000
#: Conversation keys that are listed together.
KEYS_LISTED = 10_000


class Trie(NamedTuple):
    """``nodes``: one row per node.  ``ends``: per conversation the node it ends at, as (conversation, ``top``, ``depth``)."""

    nodes: DataFrame
    ends: DataFrame


def turn_paths(turns: DataFrame, conversations: DataFrame, folder: str) -> DataFrame:
    """Per conversation and depth: ``top``, the smallest conversation with the same turns so far, and the same for the ``parent``.

    ``left`` counts the turns from this one on, ``members`` the conversations
    through the node, ``size`` their turns from here on, and ``words`` those of the node's text.
    """
    spark = turns.sparkSession
    said = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    hashes = [F.xxhash64(F.lit(seed), *said).alias(name) for seed, name in enumerate("ab")]
    zero = F.lit(0).cast("long")
    rows = turns.select("conv", F.lit(1).alias("level"), "turn", *hashes, F.size(words(F.col("text"))).cast("long").alias("words")).unionByName(
        conversations.select("conv", F.lit(0).alias("level"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), zero.alias("a"), zero.alias("b"), zero.alias("words")))
    order = Window.partitionBy("conv").orderBy("level", F.asc_nulls_first("turn"), "a", "b")
    numbered = rows.withColumn("depth", (F.row_number().over(order) - 1).cast("long")).withColumn("left", F.count("*").over(Window.partitionBy("conv")) - F.col("depth"))
    # A sequence is known by its turns' hashes, each mixed with its place.
    so_far = [F.bit_xor(F.xxhash64("depth", c)).over(Window.partitionBy("conv").orderBy("depth")).alias(f"seq_{c}") for c in "ab"]
    sequences = write_and_reload(spark, numbered.select("conv", "depth", "left", "words", *so_far), f"{folder}/sequences")
    same = ["depth", "seq_a", "seq_b"]
    nodes = sequences.groupBy(*same).agg(F.min("conv").alias("top"), F.count("*").alias("members"), F.sum("left").alias("size"))
    known = with_group_values(sequences, write_and_reload(spark, nodes, f"{folder}/prefixes"), same, "members")
    parent = F.lag("top").over(Window.partitionBy("conv").orderBy("depth"))
    return write_and_reload(spark, known.drop("seq_a", "seq_b").withColumn("parent", parent), f"{folder}/paths")


def split_components(parts: DataFrame, paths: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """One round for components given with their ``total`` turns: the centroids with their final sums, and the new components' nodes."""
    spark, component = parts.sparkSession, ["part_top", "part_depth"]
    centre = F.max(F.struct("depth", "top", "size", "add_leaves", "add_saved")).alias("c")
    centres = write_and_reload(spark, parts.where(2 * F.col("size") > F.col("total")).groupBy(*component).agg(centre, F.first("total").alias("total")), f"{folder}/centres")
    step = paths.select(F.col("conv").alias("top"), F.col("depth").alias("next"), F.col("top").alias("branch"), F.col("parent").alias("hung_from"))
    placed = with_group_values(parts.drop("total"), centres, component, "total").withColumn("next", F.col("c.depth") + 1).join(step, ["top", "next"], "left")
    side = F.when((F.col("depth") > F.col("c.depth")) & (F.col("hung_from") == F.col("c.top")), "below").when(
        (F.col("depth") == F.col("c.depth")) & (F.col("top") == F.col("c.top")), "centre").otherwise("above")
    placed = write_and_reload(spark, placed.withColumn("side", side).drop("c", "hung_from"), f"{folder}/placed")

    sums = placed.where("side <> 'above'").groupBy(*component).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    summed = write_and_reload(spark, centres.join(sums, component).select(*component, "c.*", "leaves", "saved"), f"{folder}/summed")
    final = summed.select("top", "depth", (F.col("leaves") + F.col("add_leaves")).alias("leaves"), (F.col("saved") + F.col("add_saved")).alias("saved"))
    upward = summed.select(F.col("top").alias("conv"), F.col("depth").alias("until"), "part_depth", *(F.col(c).alias(f"more_{c}") for c in ("size", "leaves", "saved")))
    upward = upward.join(paths.select("conv", "top", "depth"), "conv").where("depth < until and depth >= part_depth").drop("conv", "until", "part_depth")

    below = placed.where("side = 'below'").withColumn("part_top", F.col("branch")).withColumn("part_depth", F.col("next"))
    above = placed.where("side = 'above'").join(upward, ["top", "depth"], "left")
    more = lambda c: F.coalesce(f"more_{c}", F.lit(0))
    above = above.withColumn("size", F.col("size") - more("size")).withColumns({f"add_{c}": F.col(f"add_{c}") + more(c) for c in ("leaves", "saved")})
    columns = [c for c in parts.columns if c != "total"]
    return final, write_and_reload(spark, below.select(*columns).unionByName(above.select(*columns)), f"{folder}/parts")


def subtree_sums(parent: list[int], size: list[int], values: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values`` over every node's subtree, by centroid decomposition.

    ``parent`` has each node's parent, or -1 for a top; ``size`` the weight of its subtree.
    """
    sums, size, settled = np.zeros_like(values), list(size), [False] * len(parent)
    children: list[list[int]] = [[] for _ in parent]
    for node, above in enumerate(parent):
        if above >= 0:
            children[above].append(node)

    def settle(top: int) -> np.ndarray:
        """Settles the component below ``top`` and returns its total; calls nest in the logarithm of its size."""
        total = np.zeros(values.shape[1], dtype=values.dtype)
        while True:
            centre, whole = top, size[top]
            while (heavy := next((k for k in children[centre] if not settled[k] and 2 * size[k] > whole), None)) is not None:
                centre = heavy
            settled[centre] = True
            below = values[centre].copy()
            for k in children[centre]:
                if not settled[k]:
                    below += settle(k) if children[k] else leaf(k)
            sums[centre] += below
            total += below
            at = centre
            while at != top:
                at = parent[at]
                sums[at] += below
                size[at] -= size[centre]
            if centre == top:
                return total

    def leaf(node: int) -> np.ndarray:
        settled[node] = True
        sums[node] += values[node]
        return values[node]

    for node, above in enumerate(parent):
        if above < 0:
            settle(node)
    return sums


def _finish(table: pa.Table) -> pa.Table:
    """Final sums of all nodes of whole components."""
    get = lambda name: table.column(name).to_pylist()
    place = {node: i for i, node in enumerate(zip(get("top"), get("depth"), strict=True))}
    whole = [(top, depth) == part for top, depth, part in zip(get("top"), get("depth"), zip(get("part_top"), get("part_depth"), strict=True), strict=True)]
    parent = [-1 if is_top else place[p, d - 1] for is_top, p, d in zip(whole, get("parent"), get("depth"), strict=True)]
    column = lambda name: table.column(name).to_numpy()
    sums = subtree_sums(parent, get("size"), np.column_stack([column("leaves"), column("saved")]))
    return pa.table([table.column("top"), table.column("depth"), *(pa.array(sums[:, i] + column(f"add_{c}")) for i, c in enumerate(("leaves", "saved")))],
                    ["top", "depth", "leaves", "saved"])


def roll_up(nodes: DataFrame, paths: DataFrame, folder: str, cell_turns: int = CELL_TURNS) -> DataFrame:
    """``leaves`` and ``saved`` of every node summed over its subtree."""
    spark, component = nodes.sparkSession, ["part_top", "part_depth"]
    root = nodes.agg(F.min("top")).first()[0]  # the smallest conversation of all
    start = {"part_top": root, "part_depth": 0, "add_leaves": 0, "add_saved": 0}
    parts = write_and_reload(spark, nodes.withColumns({c: F.lit(v).cast("long") for c, v in start.items()}), f"{folder}/parts")
    final, small, step = [], [], 0
    while True:
        step += 1
        tops = parts.where("top = part_top and depth = part_depth").select(*component, F.col("size").alias("total"))
        tops = write_and_reload(spark, tops, f"{folder}/{step}/tops")
        known = with_group_values(parts, tops, component, "total")
        small.append(known.where(F.col("total") <= cell_turns))
        if not tops.where(F.col("total") > cell_turns).limit(1).count():
            break
        settled, parts = split_components(known.where(F.col("total") > cell_turns), paths, f"{folder}/{step}")
        final.append(settled)
    whole = small[0]
    for more in small[1:]:
        whole = whole.unionByName(more)
    # Whole components are dealt to tasks of about a cell each.
    whole = write_and_reload(spark, whole, f"{folder}/small")
    turns = whole.where("top = part_top and depth = part_depth").agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
    dealt = whole.withColumn("deal", F.pmod(F.xxhash64(*component), F.lit(turns // cell_turns + 1)))
    sums = dealt.groupBy("deal").applyInArrow(_finish, "top long, depth long, leaves long, saved long")
    for settled in final:
        sums = sums.unionByName(settled)
    return sums


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", order: str = "turn", cell_turns: int = CELL_TURNS) -> Trie:
    """The trie of ``turns`` (key, order, ``role``, ``text``); ``conversations`` may name further ones that have no turns.

    A node has ``top`` (its smallest conversation), ``depth``, ``parent`` (the
    parent's ``top``), ``n_convs`` through it, ``n_children``, and over its
    subtree ``n_leaves`` and ``saved_words``: words that need not be processed
    again when every shared turn is processed once.
    """
    spark, folder = turns.sparkSession, new_run_dir(turns.sparkSession, "prefix_trie")
    rows = turns.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("conv"), F.col(order).alias("turn"), "role", "text")
    named = rows.select("conv") if conversations is None else rows.select("conv").unionByName(
        conversations.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("conv")))
    paths = turn_paths(rows, named.distinct(), folder)
    own = paths.where("conv = top")
    children = own.where("depth > 0").groupBy(F.col("parent").alias("top"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = own.join(children, ["top", "depth"], "left").select(
        "top", "depth", "parent", F.col("members").alias("n_convs"), F.coalesce("n_children", F.lit(0)).alias("n_children"), "size",
        ((F.col("members") - 1) * F.col("words")).alias("saved"))
    nodes = write_and_reload(spark, nodes, f"{folder}/nodes")
    leaves = nodes.select("top", "depth", "parent", "size", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("leaves"), "saved")
    sums = roll_up(leaves, paths, folder, cell_turns)
    made = nodes.drop("size", "saved").join(sums.select("top", "depth", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_words")), ["top", "depth"])
    return Trie(made, paths.where(F.col("left") == 1).select(F.col("conv").alias(key), "top", "depth"))


def end_digests(ends: DataFrame, key: str = "conv_id") -> DataFrame:
    """SHA-256 of the conversations that end at a node, as decimal numbers in ascending order joined by commas.

    Keys are first listed in pieces of bounded size, and the pieces then pass
    through the hash one by one, so no node's keys are ever held together.
    """

    def hashed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        schema = pa.schema([("top", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])
        row = lambda: pa.RecordBatch.from_pylist([{"top": node[0], "depth": node[1], "ends_sha256": digest.hexdigest()}], schema)
        for part in parts:
            done = []
            for top, depth, piece in zip(*(part.column(i).to_pylist() for i in range(3)), strict=True):
                if (top, depth) == node:
                    digest.update(b",")
                else:
                    if node is not None:
                        done.append(row())
                    node, digest = (top, depth), hashlib.sha256()
                digest.update(piece.encode())
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if node is not None:
            yield row()

    pieces = ends.groupBy("top", "depth", F.floor(F.col(key) / KEYS_LISTED).alias("piece")).agg(F.array_join(F.array_sort(F.collect_list(key)), ",").alias("keys"))
    return pieces.repartition("top", "depth").sortWithinPartitions("top", "depth", "piece").select("top", "depth", "keys").mapInArrow(
        hashed, "top long, depth long, ends_sha256 string")
