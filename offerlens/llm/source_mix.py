"""Interleaving sources so that every stretch of the corpus has their target weights (Pfair scheduling).

Each source is cut into blocks of a few rows, whatever its size.  A block has a
release time and a deadline that follow from its number and the source's
weight, and the earliest deadline goes first.  At every point each source is
then less than one block away from its share.  With weights as whole slots of a
period the schedule repeats, so one period is laid out and every row finds its
place from its block's number by itself.  When a source is used up, the others
share its weight in a schedule of their own, so every row is placed once and
none is repeated or dropped.

Defined results: a NULL source is a source of its own; sources without a given
weight get weight 0 and follow after all others, by name; equal rows get
neighbouring places; an empty table gives an empty result.  Other columns pass
through; the new columns replace any of the same name.
"""

from __future__ import annotations

from bisect import bisect_left
from heapq import heappop, heappush

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructField, StructType

#: Rows of a block, however large the corpus is; a source's last block may be smaller.
BLOCK_ROWS = 5
#: Rows that are put in order together.
CELL_ROWS = 20_000
#: Slots after which the schedule repeats; weights are rounded to whole slots of it.
PERIOD = 10_000
#: The schedules of all sources together are sent to every task, PERIOD numbers for each source that ends.
MOST_SOURCES = 200
MIX_COLUMNS = ("mix_order", "mix_block", "mix_slot")


def tempered_weights(counts: DataFrame, power: float = 0.5) -> DataFrame:
    """Weights by source from row counts (``source``, ``n``): large sources weigh less than their size."""
    return counts.select("source", F.pow(F.col("n").cast("double"), F.lit(power)).alias("weight"))


def shares(weights: list[float]) -> list[int]:
    """The weights as whole slots of a period, at least one each, that add up to PERIOD."""
    exact = [w / sum(weights) * PERIOD for w in weights]
    slots = [max(1, int(e)) for e in exact]
    while (missing := PERIOD - sum(slots)):
        step = 1 if missing > 0 else -1
        # Whoever is furthest from its exact share in that direction, and keeps a slot.
        i = max((i for i, n in enumerate(slots) if n + step >= 1), key=lambda i: step * (exact[i] - slots[i]))
        slots[i] += step
    return slots


def one_period(slots: list[int]) -> list[list[int]]:
    """Per source the slots of its blocks in one period.

    Block i of a source with n slots may start at floor(i PERIOD / n) and must
    be done by ceil((i + 1) PERIOD / n).  Of the blocks that may start, the one
    with the earliest deadline is next, which always meets all deadlines.
    """
    placed: list[list[int]] = [[] for _ in slots]
    released = [(0, i) for i in range(len(slots))]
    ready: list[tuple[int, int]] = []
    for slot in range(PERIOD if slots else 0):
        while released and released[0][0] <= slot:
            _, i = heappop(released)
            heappush(ready, (-(-(len(placed[i]) + 1) * PERIOD // slots[i]), i))
        _, i = heappop(ready)
        placed[i].append(slot)
        if len(placed[i]) < slots[i]:
            heappush(released, (len(placed[i]) * PERIOD // slots[i], i))
    return placed


def stretches(sources: list[tuple[int, float]]) -> list[list[tuple[int, int, list[int]]]]:
    """Per source (blocks, weight) its stretches: first block, first slot, and its slots in the period that is repeated.

    A stretch ends where a source is used up; the others then share its weight.
    """
    found: list[list] = [[] for _ in sources]
    used, start = [0] * len(sources), 0
    while active := [i for i, (n, _) in enumerate(sources) if used[i] < n]:
        period = dict(zip(active, one_period(shares([sources[i][1] for i in active])), strict=True))
        for i in active:
            found[i].append((used[i], start, period[i]))

        def last_slot(i: int) -> int:
            rounds, at = divmod(sources[i][0] - used[i] - 1, len(period[i]))
            return rounds * PERIOD + period[i][at]

        length = min(map(last_slot, active)) + 1
        for i in active:
            used[i] += length // PERIOD * len(period[i]) + bisect_left(period[i], length % PERIOD)
        start += length
    return found


#: From a block's number in its source to its slot, by the stretch it lies in.
SLOT = f"""transform(array(element_at(filter(_stretches, s -> s.block <= mix_block), -1)), s ->
    s.slot + (mix_block - s.block) div size(s.places) * {PERIOD} + get(s.places, cast((mix_block - s.block) % size(s.places) as int)))[0]"""


def plan(spark: SparkSession, counts: list[Row], weights: dict, block_rows: int, source_type: DataType) -> DataFrame:
    """One row per source: its number, and what places its blocks.  Its size depends on the number of sources only."""
    if len(counts) > MOST_SOURCES:
        raise ValueError(f"{len(counts)} sources; group them into {MOST_SOURCES} or fewer first")
    known = [(r["source"], -(-r["n"] // block_rows), max(0.0, weights.get(r["source"]) or 0.0)) for r in counts]
    mixed = sorted((k for k in known if k[2] > 0), key=lambda k: (k[0] is not None, k[0]))
    rows = [(source, parts) for (source, _, _), parts in zip(mixed, stretches([(n, w) for _, n, w in mixed]), strict=True)]
    ahead = sum(n for _, n, _ in mixed)
    # Sources without weight are laid out one after the other, behind the mix.
    for source, n, _ in sorted((k for k in known if k[2] == 0), key=lambda k: (k[0] is not None, k[0])):
        rows.append((source, [(0, ahead, list(range(PERIOD)))]))
        ahead += n
    parts = StructType.fromDDL("x array<struct<block:bigint,slot:bigint,places:array<int>>>")[0].dataType
    schema = StructType([StructField("_source", source_type), StructField("_stretches", parts), StructField("_id", LongType())])
    return spark.createDataFrame([(*row, i) for i, row in enumerate(rows)], schema)


def mix(docs: DataFrame, key: str = "doc_id", source_col: str = "source", weights: DataFrame | None = None, blocks: int | None = None,
        block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The documents with ``mix_block``, ``mix_slot`` and ``mix_order``: sorted by slot, then order, they are the mix.

    A row's place inside its source follows its key's hash; rows are put in
    order in cells of bounded size.  ``blocks`` cuts the corpus into about so
    many blocks instead of blocks of ``block_rows``.
    """
    spark = docs.sparkSession
    counted = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("n"))
    counts = counted.collect()
    total = sum(r["n"] for r in counts)
    if blocks is not None:
        block_rows = max(1, -(-total // blocks))
    small = spark.createDataFrame(counts, counted.schema)
    given = {r["source"]: r["weight"] for r in (weights if weights is not None else tempered_weights(small)).select("source", F.col("weight").cast("double")).collect()}
    sources = plan(spark, counts, given, block_rows, docs.schema[source_col].dataType)
    bits = max(4, (total // CELL_ROWS).bit_length())
    ids = F.broadcast(sources.select("_source", "_id"))
    placed = docs.withColumn("mix_order", F.xxhash64(F.col(key))).join(ids, F.col(source_col).eqNullSafe(F.col("_source"))).drop("_source").withColumn(
        "_cell", F.shiftright("mix_order", 64 - bits))
    before = Window.partitionBy("_id").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_id", "_cell").agg(F.count("*").alias("n")).select("_id", "_cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_ahead"))
    rank = F.row_number().over(Window.partitionBy("_id", "_cell").orderBy("mix_order")) - 1
    ranked = placed.withColumn("_rank", rank).join(offsets, ["_id", "_cell"]).join(F.broadcast(sources.drop("_source")), "_id")
    block = F.floor((F.col("_rank") + F.col("_ahead")) / block_rows).cast("long")
    return ranked.withColumn("mix_block", block).withColumn("mix_slot", F.expr(SLOT)).select(
        *(c for c in docs.columns if c not in MIX_COLUMNS), *MIX_COLUMNS)


def in_mix_order(mixed: DataFrame) -> DataFrame:
    """The mixed documents stored in the order of the mix, without its columns."""
    order = ["mix_slot", "mix_order"]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).drop("mix_block", *order)
