"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then a hash of the whole text.

Texts are equal when they are identical after every run of blanks and line
breaks became one blank.  A first pass groups documents by length and by the
hash of their first characters.  Only texts that share both with another are
then hashed whole; what a group of one holds never needs to be.  A bitmap of
the surviving groups goes to the tasks, so texts are never shuffled.  Where it
lets a text of no surviving group through, that text is hashed for nothing and
the result stays the same.

Defined results: a NULL text equals an empty one; texts are compared whole; of
equal texts the smallest key stays; rows repeated with one key count one by one
in ``group_size`` and stay or go together; a NULL key comes after all others;
an empty table gives an empty result.  Only the key and the columns asked for
are returned, so other columns cannot clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.operators.skew import with_group_values
from offerlens.sources.storage import new_run_dir, write_and_reload

#: Characters whose hash refines groups of equal length.
PREFIX = 256
#: Bits of the bitmap for each surviving group, and the most it may have (8 MB); beyond that more texts are hashed whole.
BITS_PER_GROUP = 16
MOST_BITS = 1 << 26


def normalised(text: Column) -> Column:
    """The text with one blank for every run of blanks, tabs and line breaks; empty for NULL."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _place(bits: int) -> Column:
    return F.xxhash64("_length", "_start").bitwiseAND(F.lit(bits - 1))


def surviving_groups(outlines: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """A bitmap of the groups ``_length``, ``_start`` with two rows or more, as rows (``_word``, ``_bits``), and its size in bits."""
    shared = outlines.groupBy("_length", "_start").agg(F.count("*").alias("n")).where(F.col("n") > 1).select("_length", "_start")
    stored = write_and_reload(outlines.sparkSession, shared, f"{folder}/shared")
    bits = min(MOST_BITS, max(64, 1 << (BITS_PER_GROUP * stored.count()).bit_length()))
    place = stored.select(_place(bits).alias("p"))
    return place.groupBy(F.shiftright("p", 6).alias("_word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(p & 63 as int))")).alias("_bits")), bits


def exact_copies(docs: DataFrame, key: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """Per row: the key, the carried columns, ``keep_id`` (the key that stays), ``group_size`` and ``kept``."""
    folder = new_run_dir(docs.sparkSession, "exact_copies")
    text = docs.select(F.col(key).alias("_key"), *(F.col(c).alias(f"_c{i}") for i, c in enumerate(carry)), normalised(F.col(text_col)).alias("_text"))
    outlined = text.withColumn("_length", F.length("_text")).withColumn("_start", F.xxhash64(F.left("_text", F.lit(PREFIX))))
    survivors, bits = surviving_groups(outlined.select("_length", "_start"), folder)
    survives = F.expr(f"shiftright(_bits, cast(xxhash64(_length, _start) & 63 as int)) & 1") == 1
    read = outlined.withColumn("_word", F.shiftright(_place(bits), 6)).join(F.broadcast(survivors), "_word", "left").select(
        "_key", *(f"_c{i}" for i in range(len(carry))), F.when(survives, F.unhex(F.sha2("_text", 256))).alias("_whole"))
    rows = write_and_reload(docs.sparkSession, read, f"{folder}/rows")
    groups = rows.where(F.col("_whole").isNotNull()).groupBy("_whole").agg(F.min("_key").alias("_keep"), F.count("*").alias("_size")).where(F.col("_size") > 1)
    found = with_group_values(rows, write_and_reload(docs.sparkSession, groups, f"{folder}/groups"), ["_whole"], "_size")
    keep = F.coalesce("_keep", "_key")
    return found.select(F.col("_key").alias(key), *(F.col(f"_c{i}").alias(c) for i, c in enumerate(carry)), keep.alias("keep_id"),
                        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"), F.col("_key").eqNullSafe(keep).alias("kept"))
