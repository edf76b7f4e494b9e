"""Ranked search for the words of many queries, skipping by joint bounds of term pairs (MaxScore).

A document's score is the sum of its impacts, one for each query term in it.
Tasks never see all documents, so what they may skip is worked out first:

1. The texts become postings: length and query terms of every document.
2. For neighbouring terms of a query, taken from common to rare, the lists of
   their postings are held against each other.  The largest impact of a term,
   and the largest that one document has from both terms of a pair, bound what
   they can add to any score.  The joint bound is the lower one, as few
   documents are best for two terms.  The leading document of every pair is
   scored, so a score that the last ranked document must reach is known too.
3. Each query is bounded by the pairs that save most.  Terms whose bounds
   together stay below the needed score make no candidates; documents with a
   rarer term are scored, and dropped as soon as the rest cannot lift them.

Terms are runs of ASCII letters, digits and all characters beyond ASCII; only
A-Z are lower-cased.  All impacts are whole numbers, so scores do not depend on
how the rows are stored.

Defined results: a NULL text has no terms; whole texts are searched; equal
scores rank by ascending key; a repeated document row ranks once per row; query
rows with one key are one query; a query without terms, or whose terms no
document has, finds nothing; rows with a NULL key are left out; an empty table gives an empty result.
Other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from offerlens.sources.storage import new_run_dir, write_and_reload

#: Ranked documents per query.
TOP = 50
#: Queries answered together; their terms and bounds are sent to the tasks.
QUERIES_AT_ONCE = 1000
#: Scored leaders that a task reports per query.
LEADERS = 8
#: Cells of the table of terms and documents held in memory at once (32 MB).
CELLS = 1 << 22

_OTHERS = bytes({*range(128)} - {*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"})
_TO_TERMS = bytes.maketrans(_OTHERS + bytes(range(65, 91)), b" " * len(_OTHERS) + bytes(range(97, 123)))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, in UTF-8."""
    return (text or "").encode().translate(_TO_TERMS).split()


def postings(docs: DataFrame, vocabulary: dict[bytes, int], key: str, text_col: str) -> DataFrame:
    """Per document: ``id``, its number of terms ``n``, and number and count of each term of the vocabulary in it."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = sent.value
        for part in parts:
            lengths, found, counts = [], [], []
            for text in part.column(1):
                words = terms(text.as_py())
                known = [(number[t], c) for t, c in Counter(words).items() if t in number]
                lengths.append(len(words))
                found.append([t for t, _ in known])
                counts.append([c for _, c in known])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                                              pa.array(counts, pa.list_(pa.int32()))], ["id", "n", "terms", "counts"])

    read = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text_col).alias("text"))
    return read.mapInArrow(rows, "id long, n long, terms array<int>, counts array<int>")


@dataclass
class Weights:
    """What turns counts into impacts: a weight per term, and the documents with terms and all their terms."""

    weight: np.ndarray
    n_docs: int
    n_terms: int

    def impacts(self, part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document's place in the batch, term and impact of every posting."""
        n, listed = part.column(1).to_numpy(), part.column(2)
        owner = np.repeat(np.arange(len(n)), np.diff(listed.offsets.to_numpy()))
        term, count = listed.flatten().to_numpy(), part.column(3).flatten().to_numpy().astype(np.int64)
        length = 50 + 50 * n * self.n_docs // max(1, self.n_terms)
        return owner, term, self.weight[term] * (1_000_000_000 * count // (1000 * count + 20 * length[owner]))


def weigh(rows: DataFrame, n_vocabulary: int) -> Weights:
    """Weights from counts over all documents; one number per term comes back."""
    n_docs, n_terms = rows.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(n_vocabulary, dtype=np.int64)
    for term, df in rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = df
    return Weights(np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], dtype=np.int64), n_docs, n_terms)


def joint_bounds(rows: DataFrame, weights: Weights, queries: list[np.ndarray], pairs: np.ndarray, pairs_of: list[np.ndarray]) -> DataFrame:
    """Largest impacts of every ``term`` and ``pair``, and scores of leading documents per ``query``, as (kind, id, value) of each task."""
    sent = rows.sparkSession.sparkContext.broadcast((weights, queries, pairs, pairs_of))

    def bounds(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, queries, pairs, pairs_of = sent.value
        single, joint = np.zeros(len(weights.weight), dtype=np.int64), np.zeros(len(pairs), dtype=np.int64)
        leading = [np.zeros(0, dtype=np.int64)] * len(queries)
        few = max(1, CELLS // len(single))
        for part in (whole.slice(at, few) for whole in parts for at in range(0, whole.num_rows, few)):
            owner, term, impact = weights.impacts(part)
            table = np.zeros((len(single), part.num_rows), dtype=np.int64)
            table[term, owner] = impact
            single = np.maximum(single, table.max(axis=1))
            leader = np.zeros(len(pairs), dtype=np.int64)
            for at in range(0, len(pairs), 256):
                both = table[pairs[at:at + 256, 0]] + table[pairs[at:at + 256, 1]]
                leader[at:at + 256] = both.argmax(axis=1)
                joint[at:at + 256] = np.maximum(joint[at:at + 256], both.max(axis=1))
            for i, query in enumerate(queries):
                scores = table[np.ix_(query, np.unique(leader[pairs_of[i]]))].sum(axis=0)
                leading[i] = np.sort(np.concatenate((leading[i], scores)))[-LEADERS:]
        for kind, ids, values in (("term", np.arange(len(single)), single), ("pair", np.arange(len(joint)), joint),
                                  ("query", np.repeat(np.arange(len(queries)), [len(v) for v in leading]), np.concatenate(leading))):
            yield pa.RecordBatch.from_arrays([pa.array([kind] * len(ids), pa.string()), pa.array(ids, pa.int32()), pa.array(values, pa.int64())], ["kind", "id", "value"])

    return rows.mapInArrow(bounds, "kind string, id int, value long")


@dataclass
class Bounded:
    """A query's terms in groups of one or two, the largest bound first, and the sum of the bounds from each group on."""

    groups: list[tuple[int, ...]]
    rest: list[int]
    needed: int


def combine(query: np.ndarray, own_pairs: np.ndarray, pairs: np.ndarray, single: np.ndarray, joint: np.ndarray, needed: int) -> Bounded:
    """Bounds a query by the pairs that save most against the bounds of their terms, each term used once."""
    saving = single[pairs[own_pairs]].sum(axis=1) - joint[own_pairs]
    free, groups = set(query.tolist()), []
    for pair in own_pairs[np.argsort(-saving, kind="stable")].tolist():
        both = tuple(pairs[pair].tolist())
        if free.issuperset(both):
            free.difference_update(both)
            groups.append((int(joint[pair]), both))
    groups = sorted([*groups, *((int(single[t]), (t,)) for t in free)], reverse=True)
    rest = np.cumsum([0, *(bound for bound, _ in reversed(groups))])[::-1].tolist()
    return Bounded([g for _, g in groups], rest, needed)


def _best(part: list[tuple[np.ndarray, np.ndarray]], query: Bounded, needed: int, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the documents that reach ``needed``; ``part`` has each term's places, ascending, and impacts."""
    essential = next(i for i, rest in enumerate(query.rest) if rest < needed)
    lists = [part[t] for group in query.groups[:essential] for t in group]
    if not lists:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    # Sums of doubles are exact here: scores stay far below 2^53.
    sums = np.bincount(np.concatenate([p for p, _ in lists]), np.concatenate([i for _, i in lists]), n_docs).astype(np.int64)
    places = np.flatnonzero((sums > 0) & (sums + query.rest[essential] >= needed))
    scores = sums[places]
    for i in range(essential, len(query.groups)):
        for holding, impact in (part[t] for t in query.groups[i]):
            if len(holding) and len(places):
                at = np.minimum(np.searchsorted(holding, places), len(holding) - 1)
                scores = scores + np.where(holding[at] == places, impact[at], 0)
        kept = scores + query.rest[i + 1] >= needed
        places, scores = places[kept], scores[kept]
    return places, scores


def candidates(rows: DataFrame, weights: Weights, queries: list[Bounded], top: int) -> DataFrame:
    """Per task and query the ``top`` documents among those that reach the needed score: ``query``, ``id``, ``score``."""
    sent = rows.sparkSession.sparkContext.broadcast((weights, queries))

    def found(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, queries = sent.value
        none = np.zeros(0, dtype=np.int64)
        best, needed = [(none, none)] * len(queries), [q.needed for q in queries]
        for batch in parts:
            ids = batch.column(0).to_numpy()
            owner, term, impact = weights.impacts(batch)
            order = np.argsort(term, kind="stable")
            owner, impact = owner[order], impact[order]
            part = [(owner[a:b], impact[a:b]) for a, b in pairwise(np.searchsorted(term[order], np.arange(len(weights.weight) + 1)))]
            for i, query in enumerate(queries):
                places, scores = _best(part, query, needed[i], len(ids))
                if len(places):
                    known, scores = np.concatenate((best[i][0], ids[places])), np.concatenate((best[i][1], scores))
                    first = np.lexsort((known, -scores))[:top]
                    best[i] = known[first], scores[first]
                    if len(first) == top:
                        needed[i] = max(needed[i], int(scores[first[-1]]))
        number = np.repeat(np.arange(len(queries)), [len(known) for known, _ in best])
        yield pa.RecordBatch.from_arrays([pa.array(number, pa.int32()), *(pa.array(np.concatenate([b[i] for b in best]), pa.int64()) for i in (0, 1))],
                                         ["query", "id", "score"])

    return rows.mapInArrow(found, "query int, id long, score long")


def _search(docs: DataFrame, keys: list, texts: list[set[bytes]], key_field: StructField, key: str, text_col: str, top: int) -> DataFrame:
    """The ranked documents of one block of queries."""
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "lexical_search")
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*texts)))}
    rows = write_and_reload(spark, postings(docs, vocabulary, key, text_col), f"{folder}/postings")
    weights = weigh(rows, len(vocabulary))
    numbered = [np.array(sorted((vocabulary[t] for t in own), key=lambda t: (weights.weight[t], t)), dtype=np.int64) for own in texts]
    chains = [list(pairwise(q.tolist())) for q in numbered]
    place = {pair: i for i, pair in enumerate(sorted({p for chain in chains for p in chain}))}
    pairs = np.array(list(place), dtype=np.int64).reshape(-1, 2)
    pairs_of = [np.array([place[p] for p in chain], dtype=np.int64) for chain in chains]

    bounds = write_and_reload(spark, joint_bounds(rows, weights, numbered, pairs, pairs_of), f"{folder}/bounds")
    largest = {"term": np.zeros(len(vocabulary), dtype=np.int64), "pair": np.zeros(len(pairs), dtype=np.int64)}
    for kind, i, value in bounds.where("kind <> 'query'").groupBy("kind", "id").agg(F.max("value")).collect():
        largest[kind][i] = value
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("value")))
    needed = {r["id"]: r["value"] for r in bounds.where("kind = 'query'").withColumn("rank", rank).where(F.col("rank") == top).collect()}
    bounded = [combine(q, pairs_of[i], pairs, largest["term"], largest["pair"], max(1, needed.get(i, 1))) for i, q in enumerate(numbered)]

    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    ranked = candidates(rows, weights, bounded, top).withColumn("rank", place).where(F.col("rank") <= top)
    names = spark.createDataFrame(list(enumerate(keys)), StructType([StructField("query", IntegerType()), key_field]))
    return ranked.join(F.broadcast(names), "query").select(key_field.name, "rank", F.col("id").cast(docs.schema[key].dataType).alias(key), "score")


def search(docs: DataFrame, queries: DataFrame, key: str = "doc_id", text_col: str = "text", query_key: str = "item_id", query_text: str = "text",
           top: int = TOP) -> DataFrame:
    """Per query its ``top`` documents with a score above 0: the query's key, ``rank`` from 1, the document's key and ``score``.

    Queries are read in order of their keys, a block at a time.
    """
    field = StructField(query_key, queries.schema[query_key].dataType)
    asked = queries.where(F.col(query_key).isNotNull()).groupBy(query_key).agg(F.concat_ws(" ", F.collect_list(query_text)).alias("text")).orderBy(query_key)
    found = [docs.sparkSession.createDataFrame([], StructType([field, StructField("rank", IntegerType())])).select(
        query_key, "rank", F.lit(None).cast(docs.schema[key].dataType).alias(key), F.lit(None).cast("long").alias("score"))]
    stream = asked.toLocalIterator()
    while block := list(islice(stream, QUERIES_AT_ONCE)):
        with_terms = [(r[0], own) for r in block if (own := set(terms(r[1])))]
        if with_terms:
            found.append(_search(docs, *map(list, zip(*with_terms, strict=True)), field, key, text_col, top))
    return reduce(DataFrame.unionByName, found[1:] or found)
