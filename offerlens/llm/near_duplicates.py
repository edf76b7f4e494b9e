"""Exact Jaccard join of documents on five-word shingles, through groups of similar documents.

Two documents link when at least 80% of their joint shingles are common to
both.  Such documents share a shingle among the first fifth of either set, in
any order of shingles that is the same for all.  The join works in four steps:

1. Documents with equal sets become one.  Shingles that many documents share
   are ordered last, so passages found everywhere seldom make candidates.
2. Documents that share an early shingle are compared with a few pivots only;
   the links found divide them into groups of similar documents.
3. The token-group matrix says which groups hold a shingle; large groups are
   divided into cells.  A document is held against another group only if they
   share enough early shingles, and if the token union, kept as a bitmap, could
   cover enough of it.
4. Only groups that qualify are opened, and their members compared.

Among many edited copies of one text there are some that link with few others,
yet share most shingles with all.  Shingles spread over many groups are left
out of the matrix; the documents that have them are compared by how they differ
from their common centre, the shingles that most of them have.  Two that both
differ too much from it can link only if they share some of these differences.

Bitmaps of two sets bound what they can have in common, at a few hundredths of
the sets' size.  Whole sets are made again from the texts, and sent to where
they are compared, only for pairs that this bound lets through.

No step lists all pairs within a group, and no link is lost: every comparison
left out is either implied by a group or excluded by a bound.

Defined results: a NULL text, or one without words, has no shingles and links
with nothing; texts are read whole; repeated rows with one key count as one
document; an empty table gives an empty result.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm.components import connected_components
from offerlens.llm.shingles import mix, shingle_sets
from offerlens.sources.storage import new_run_dir, write_and_reload

#: Documents link from this share of common shingles on, in percent.
PERCENT = 80
#: A shingle in so many documents counts as frequent.
FREQUENT = 16
#: Bits of the filters sent to executors (1 MB); wrong hits cost time, never results.
FILTER_BITS = 1 << 23
#: Least bits of a set's bitmap for each of its shingles.
BITS_PER_SHINGLE = 4
#: Members of a group whose token union is kept together, about.
CELL = 32
#: From so many cells on, a shingle is spread over many groups.
SPREAD = 32
#: Bytes of text whose shingles are held in memory together, unless one text is longer.
BYTES_AT_ONCE = 1_000_000
#: Up to this size, all shingles of a set are counted to find frequent ones; of larger sets, those that may come early.
COUNTED_WHOLE = 200


def bit_filter(values: DataFrame) -> np.ndarray:
    """A bitmap with one bit set per value (column ``v``); at most FILTER_BITS / 64 rows reach the driver."""
    place = F.col("v").bitwiseAND(F.lit(FILTER_BITS - 1))
    words = values.groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(v & 63 as int))")).alias("bits")).collect()
    bitmap = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
    for row in words:
        bitmap[row["word"]] = row["bits"] & (2**64 - 1)
    return bitmap


def _hits(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    place = values & np.uint64(FILTER_BITS - 1)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _early(size: np.ndarray) -> np.ndarray:
    """How many shingles from the start of a set must hold one that any linked set also has early."""
    return np.where(size > 0, size - (PERCENT * size + 99) // 100 + 1, 0)


def _texts(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Keys, shingle hashes and bounds of a few rows at a time."""
    for part in parts:
        lengths = pc.fill_null(pc.binary_length(part.column(1)), 0).to_numpy(zero_copy_only=False)
        turn = np.cumsum(lengths, dtype=np.int64) // BYTES_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(turn)) + 1), part.num_rows]
        for start, end in pairwise(cuts):
            few = part.slice(start, end - start)
            yield few.column(0), *shingle_sets(few.column(1).to_pylist())


def frequent_shingles(texts: DataFrame) -> np.ndarray:
    """A bitmap of the shingles that many documents have.

    Large sets count with the smallest 30% of their hashes, among which their
    early shingles are found as long as few of those are frequent.
    """

    def smallest(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes, bounds in _texts(parts):
            size = np.diff(bounds)
            rank = np.arange(len(hashes)) - np.repeat(bounds[:-1], size)
            counted = np.where(size <= COUNTED_WHOLE, size, _early(size) * 3 // 2)
            yield pa.RecordBatch.from_arrays([pa.array(hashes[rank < np.repeat(counted, size)].view(np.int64))], ["v"])

    counted = texts.mapInArrow(smallest, "v long").groupBy("v").agg(F.count("*").alias("n"))
    return bit_filter(counted.where(F.col("n") >= FREQUENT))


def _bitmaps(hashes: np.ndarray, owner: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bitmaps of all sets as 64-bit words, and their bounds; each has a power of two of words."""
    words = 1 << np.ceil(np.log2(np.maximum(size * BITS_PER_SHINGLE / 64, 1))).astype(np.int64)
    bounds = np.concatenate(([0], np.cumsum(words)))
    place = hashes & (words[owner] * 64 - 1).astype(np.uint64)
    bits = np.zeros(bounds[-1], dtype=np.uint64)
    np.bitwise_or.at(bits, bounds[owner] + (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
    return bits, bounds


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))


def shingled(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Per text: ``id``, ``n``, two numbers that stand for its set, its ``early`` shingles, frequent ones after the first ``rare``, and its bitmap ``bits``."""
    sent = texts.sparkSession.sparkContext.broadcast(frequent)

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, hashes, bounds in _texts(parts):
            size = np.diff(bounds)
            owner = np.repeat(np.arange(len(size)), size)
            sums = [np.concatenate(([np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(salt))))) for salt in (1, 2)]
            often = _hits(sent.value, hashes)
            order = np.lexsort((hashes, often, owner))
            rare = np.minimum(np.bincount(owner[~often], minlength=len(size)), _early(size))
            early = hashes[order][np.arange(len(hashes)) - np.repeat(bounds[:-1], size) < np.repeat(_early(size), size)]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(size.astype(np.int64)), pa.array(rare.astype(np.int64)), *(pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums),
                 _lists(early, np.concatenate(([0], np.cumsum(_early(size))))), _lists(*_bitmaps(hashes, owner, size))],
                ["id", "n", "rare", "a", "b", "early", "bits"])

    return texts.mapInArrow(rows, "id long, n long, rare long, a long, b long, early array<long>, bits array<long>")


def sets_of(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``id`` and the whole ``tokens`` set of the wanted ids.

    A bitmap drops most other texts before anything is shuffled.
    """
    sent = texts.sparkSession.sparkContext.broadcast(bit_filter(wanted.select(F.col("id").alias("v"))))

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            near = part.filter(pa.array(_hits(sent.value, part.column(0).to_numpy().view(np.uint64))))
            for ids, hashes, bounds in _texts([near]):
                yield pa.RecordBatch.from_arrays([ids, _lists(hashes, bounds)], ["id", "tokens"])

    return texts.mapInArrow(rows, "id long, tokens array<long>").join(wanted, "id", "left_semi").dropDuplicates(["id"])


def _fits(a: Column, b: Column) -> Column:
    """Whether sets of these sizes can be similar enough."""
    return (100 * F.least(a, b)) >= PERCENT * F.greatest(a, b)


def _coverable(n: Column, bits: Column, union: Column) -> Column:
    """The most shingles that a set of ``n`` can have in common with those in ``union``.

    Every bit that only the set has stands for a shingle that the union lacks.
    Of bitmaps of different length, the longer has twice the words of the other.
    """
    def missing(word: Column, i: Column) -> Column:
        folded = F.when(F.size(union) > F.size(bits), F.get(union, i + F.size(bits))).otherwise(F.lit(0))
        return F.bit_count(word.bitwiseAND(F.bitwise_not(F.get(union, i % F.size(union)).bitwiseOR(folded))))

    return n - F.aggregate(F.transform(bits, missing), F.lit(0), lambda total, x: total + x)


def _enough(common: Column, n: Column, m: Column) -> Column:
    """Whether sets of ``n`` and ``m`` with so many common shingles link."""
    return (100 + PERCENT) * common >= PERCENT * (n + m)


def linked(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar enough, stored under ``folder``."""
    spark = texts.sparkSession
    left, right = (sketches.select(F.col("id").alias(k), F.col("n").alias(f"n_{k}"), F.col("bits").alias(f"bits_{k}")) for k in "ab")
    bounded = pairs.join(left, "a").join(right, "b").where(_fits(F.col("n_a"), F.col("n_b"))).where(
        _enough(_coverable(F.col("n_a"), F.col("bits_a"), F.col("bits_b")), F.col("n_a"), F.col("n_b")))
    near = write_and_reload(spark, bounded.select("a", "b", "n_a", "n_b"), f"{folder}/near")
    sets = write_and_reload(spark, sets_of(texts, near.select(F.explode(F.array("a", "b")).alias("id")).distinct()), f"{folder}/sets")
    left, right = (sets.select(F.col("id").alias(k), F.col("tokens").alias(f"tokens_{k}")) for k in "ab")
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    found = near.join(left, "a").join(right, "b").where(_enough(common, F.col("n_a"), F.col("n_b"))).select("a", "b")
    return write_and_reload(spark, found, f"{folder}/links")


def _shared(classes: DataFrame) -> DataFrame:
    """Early shingles found in ``df`` documents, two or more: ``token``, ``id``, ``size_class``, ``df``.

    Documents with a rare shingle are few and counted where they meet; frequent shingles are counted before they are joined.
    """
    size_class = F.floor(F.log("n") / F.log(F.lit(1.25))).cast("int").alias("size_class")
    rows = classes.select("id", size_class, "rare", F.posexplode("early").alias("at", "token"))
    few = rows.where("at < rare").withColumn("df", F.count("*").over(Window.partitionBy("token")))
    many = rows.where("at >= rare")
    many = many.join(many.groupBy("token").agg(F.count("*").alias("df")), "token")
    return few.unionByName(many).where(F.col("df") > 1).select("token", "id", "size_class", "df")


def _to_pivots(shared: DataFrame) -> DataFrame:
    """Pairs of a document ``a`` and a pivot ``b`` of about its size with a common shingle.

    Of the documents with a shingle, the pivot is the one whose shingles are the most widely shared.
    Among edited copies that is the least edited, to which the others are nearer than to each other.
    """
    central = shared.groupBy("id").agg(F.sum("df").alias("weight"))
    pivots = shared.join(central, "id").groupBy("token", "size_class").agg(F.min(F.struct(-F.col("weight"), "id"))["id"].alias("b"))
    return shared.join(pivots, ["token", "size_class"]).where(F.col("id") != F.col("b")).select(F.col("id").alias("a"), "b").distinct()


def _matrix(placed: DataFrame) -> DataFrame:
    """The token-group matrix: which cells of which groups hold a shingle, and the sizes of their sets."""
    return placed.groupBy("token", F.col("grp").alias("other"), F.col("cell").alias("other_cell")).agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.first("members").alias("other_members"))


def _asked(placed: DataFrame, matrix: DataFrame, spread: DataFrame) -> DataFrame:
    """Documents and the other groups with which they share enough early shingles: ``id``, ``other``, ``cell``.

    A group is held in cells of a few members with bitmaps of one length.  The fewer there are, the less their
    union covers by chance, and a document opens only the cells that could hold one it links with.
    """
    # Shingles left out of the matrix may all be common too.
    unseen = placed.join(spread, "token", "left_semi").groupBy("id").agg(F.count("*").alias("unseen"))
    placed, matrix = (t.join(spread, "token", "left_anti") for t in (placed, matrix))
    # Of two groups the smaller one asks, so a large group is never listed against every stray document.
    smaller = F.struct("members", "grp") < F.struct(F.col("other_members").alias("members"), F.col("other").alias("grp"))
    n = F.col("n")
    asked = placed.join(matrix, "token").where(
        (F.col("grp") != F.col("other")) & smaller & (100 * F.col("most") >= PERCENT * n) & (100 * n >= PERCENT * F.col("least"))
    ).groupBy("id", "n", "other", "other_cell").agg(F.count("*").alias("common"), F.min("least").alias("least"), F.max("most").alias("most"))

    def lacking(m: Column) -> Column:
        """Common shingles that a set of ``m`` needs among the early ones: later ones are at most PERCENT of the larger set."""
        return PERCENT / (100 + PERCENT) * (n + m) - PERCENT / 100 * F.greatest(n, m)

    # Between the smallest and the largest size that fit, the need is lowest at one of the two.
    low, high = F.greatest(F.col("least"), n * PERCENT / 100), F.least(F.col("most"), n * 100 / PERCENT)
    common = F.col("common") + F.coalesce("unseen", F.lit(0))
    return asked.join(unseen, "id", "left").where(common + 1e-6 >= F.least(lacking(low), lacking(high))).select("id", "other", F.col("other_cell").alias("cell"))


def _qualifying(asked: DataFrame, groups: DataFrame) -> DataFrame:
    """The asked groups whose token union may cover enough of the document."""
    members = groups.join(asked.select(F.col("other").alias("grp"), "cell").distinct(), ["grp", "cell"], "left_semi")
    unions = (
        members.select("grp", "cell", "n", F.posexplode("bits").alias("at", "word"))
        .groupBy("grp", "cell", "at").agg(F.bit_or("word").alias("word"), F.min("n").alias("least"))
        .groupBy(F.col("grp").alias("other"), "cell").agg(
            F.array_sort(F.collect_list(F.struct("at", "word")))["word"].alias("union_bits"), F.min("least").alias("least")))
    query = asked.join(groups.select("id", "n", "bits"), "id").join(unions, ["other", "cell"])
    close = F.greatest(F.col("least"), F.col("n") * PERCENT / 100)
    return query.where(_enough(_coverable(F.col("n"), F.col("bits"), F.col("union_bits")) + 1e-6, F.col("n"), close)).select("id", "other", "cell")


def _from_centres(placed: DataFrame, spread: DataFrame, texts: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Certain links, and pairs that may link, among documents that share a shingle of ``spread``, which names its largest group.

    The centre of such documents is the set of shingles that more than half of them have.  With d the size of the
    symmetric difference to it, two documents link when d(a, b) <= (n_a + n_b) / 9, at 80%.  With the excess e = d - n / 9:

    - If e_a + e_b <= 0 they link, whatever the differences are.  So all up to a limit link with the one of least excess.
    - Otherwise they share at least (e_a + e_b) / 2 differences.  Of two documents, the one with less excess therefore
      has a shared one early among its own, the rarest first.  The other is beyond the limit, or both are in one group.
    """
    spark = texts.sparkSession
    part = 100 + PERCENT, 100 - PERCENT  # excess is kept in whole numbers: 180 d - 20 n
    members = write_and_reload(spark, placed.join(spread, "token").select("centre", "id").distinct(), f"{folder}/members")
    rows = write_and_reload(spark, members.join(sets_of(texts, members.select("id").distinct()), "id"), f"{folder}/sets")
    held = rows.select("centre", F.explode("tokens").alias("token")).groupBy("centre", "token").agg(F.count("*").alias("held"))
    held = write_and_reload(spark, held.join(rows.groupBy("centre").agg(F.count("*").alias("all")), "centre"), f"{folder}/held")
    centres = held.where(2 * F.col("held") > F.col("all")).groupBy("centre").agg(F.collect_list("token").alias("common"))
    common = F.coalesce("common", F.array().cast("array<long>"))
    apart = rows.join(centres, "centre", "left").select(
        "centre", "id", F.size("tokens").alias("n"), F.concat(F.array_except("tokens", common), F.array_except(common, "tokens")).alias("apart"))
    apart = write_and_reload(spark, apart.withColumn("excess", part[0] * F.size("apart") - part[1] * F.col("n")), f"{folder}/apart")
    nearest = apart.groupBy("centre").agg(F.min(F.struct("excess", "id")).alias("nearest"))
    known = apart.join(nearest, "centre").withColumn("limit", -F.col("nearest.excess"))
    certain = known.where((F.col("excess") <= F.col("limit")) & (F.col("id") != F.col("nearest.id"))).select(F.col("id").alias("a"), F.col("nearest.id").alias("b"))

    differences = known.select("centre", "id", "excess", "limit", F.size("apart").alias("d"), F.explode("apart").alias("token")).join(held, ["centre", "token"])
    rank = F.row_number().over(Window.partitionBy("centre", "id").orderBy(F.least("held", F.col("all") - F.col("held")), "token"))
    differences = write_and_reload(spark, differences.withColumn("rank", rank).drop("held", "all"), f"{folder}/differences")
    shared = F.greatest(F.lit(1), F.ceil(F.greatest(2 * F.col("excess"), F.col("excess") + F.col("limit") + 1) / (2 * part[0])))
    asking = differences.where(F.col("rank") <= F.col("d") - shared + 1).select("centre", "token", F.col("id").alias("a"), F.col("excess").alias("excess_a"))
    beyond = differences.where(F.col("excess") > F.col("limit")).select("centre", "token", F.col("id").alias("b"), F.col("excess").alias("excess_b"))
    pairs = asking.join(beyond, ["centre", "token"]).where(F.struct(F.col("excess_a"), F.col("a")) < F.struct(F.col("excess_b"), F.col("b")))
    return certain, pairs.select("a", "b").distinct()


def near_duplicate_components(docs: DataFrame, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: the key, ``n_shingles`` and ``component_id``, the smallest key that links lead to."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near_duplicates")
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = write_and_reload(spark, shingled(texts, frequent_shingles(texts)), f"{folder}/shingled")
    firsts = rows.where(F.col("n") > 0).groupBy("a", "b", "n").agg(F.min("id").alias("id"))
    classes = rows.join(firsts, ["a", "b", "n", "id"], "left_semi")
    postings = write_and_reload(spark, _shared(classes), f"{folder}/postings")
    sketches = write_and_reload(spark, classes.select("id", "n", "bits").join(
        postings.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]), f"{folder}/sketches")

    links = linked(_to_pivots(postings), sketches, texts, f"{folder}/pivots")
    labels = connected_components(links)
    grouped = sketches.join(labels, F.col("id") == F.col("node"), "left").select(
        "id", "n", "bits", F.coalesce("component", "id").alias("grp"))
    cell = F.struct(F.size("bits").alias("words"), F.pmod(F.xxhash64("id"), F.ceil(F.col("members") / CELL)).alias("part"))
    groups = grouped.join(grouped.groupBy("grp").agg(F.count("*").alias("members")), "grp").withColumn("cell", cell)
    groups = write_and_reload(spark, groups, f"{folder}/groups")

    placed = write_and_reload(spark, postings.select("token", "id").join(groups.select("id", "n", "grp", "cell", "members"), "id"), f"{folder}/placed")
    matrix = write_and_reload(spark, _matrix(placed), f"{folder}/matrix")
    largest = F.max_by("other", F.struct("other_members", "other")).alias("centre")
    spread = write_and_reload(spark, matrix.groupBy("token").agg(F.count("*").alias("cells"), F.count_distinct("other").alias("grps"), largest)
                              .where((F.col("cells") >= SPREAD) & (F.col("grps") > 1)).select("token", "centre"), f"{folder}/spread")
    asked = write_and_reload(spark, _asked(placed, matrix, spread.select("token")), f"{folder}/asked")
    member = groups.select(F.col("id").alias("b"), F.col("grp").alias("other"), "cell")
    opened = _qualifying(asked, groups).join(member, ["other", "cell"]).select(F.col("id").alias("a"), "b")
    certain, possible = _from_centres(placed, spread, texts, f"{folder}/centres")
    more = linked(opened.unionByName(possible).distinct(), sketches, texts, f"{folder}/members").unionByName(certain)
    final = connected_components(links.unionByName(more)).select(F.col("node").alias("id"), "component")

    known = firsts.join(final, "id", "left").select("a", "b", "n", F.coalesce("component", "id").alias("component"))
    result = rows.select("id", "n", "a", "b").join(known, ["a", "b", "n"], "left")
    return result.select(F.col("id").cast(docs.schema[key].dataType).alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
