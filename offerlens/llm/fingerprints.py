"""SimHash fingerprints of documents, and a search for near ones.

Every word votes on each of 128 bits with the sign its hash has there; its
weight is the square of its length, up to 15 characters, since long words tell
texts apart better than short ones.  The majority gives the fingerprint, as 32
hexadecimal digits.  Texts that share most of their words differ in few bits.

Defined results: a NULL or empty text, or one without words, gets a fingerprint
of zeros; texts are read whole; equal texts get equal fingerprints; an empty
table gives an empty result.  Only the columns named are returned.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.words import words

BITS = 128
LONGEST = 15
#: Two 32-bit counters, one for bit k of a hash's lower half and one for the same bit of its upper half.
PAIRED = 0x0000000100000001


def fingerprints(texts: DataFrame, keys: list[str], text_col: str = "text", into: str = "fingerprint") -> DataFrame:
    """The keys, which must name a row, and the fingerprint of its text.

    Votes are summed within each task before anything is shuffled, so what
    moves is a fixed number of bytes per text, however long it is.
    """
    hashes = [f"_h{i}" for i in range(BITS // 64)]
    length = F.when(F.col("_word").isNotNull(), F.least(F.length("_word"), F.lit(LONGEST))).cast("long")
    word = texts.select(*keys, F.explode_outer(words(F.lower(text_col))).alias("_word")).select(
        *keys, *(F.xxhash64("_word", F.lit(i)).alias(h) for i, h in enumerate(hashes)), F.coalesce(length * length, F.lit(0)).alias("_weight"))
    votes = [F.sum(F.shiftrightunsigned(h, k).bitwiseAND(F.lit(PAIRED)) * F.col("_weight")).alias(f"{h}_{k}") for h in hashes for k in range(32)]
    summed = word.groupBy(*keys).agg(*votes, F.sum("_weight").alias("_all"))

    def half(h: str, upper: bool) -> Column:
        """Eight hexadecimal digits from 32 counters."""
        bits = F.lit(0).cast("long")
        for k in range(32):
            count = F.shiftrightunsigned(f"{h}_{k}", 32) if upper else F.col(f"{h}_{k}").bitwiseAND(F.lit(0xFFFFFFFF))
            bits = bits.bitwiseOR(F.when(2 * count > F.col("_all"), F.lit(1 << k)).otherwise(F.lit(0)))
        return F.lpad(F.lower(F.hex(bits)), 8, "0")

    return summed.select(*keys, F.concat(*(half(h, upper) for h in hashes for upper in (True, False))).alias(into))


def _chunks(fingerprint: Column) -> list[Column]:
    """The fingerprint as numbers of 32 bits."""
    return [F.conv(F.substring(fingerprint, at, 8), 16, 10).cast("long") for at in range(1, BITS // 4, 8)]


def distance(a: Column, b: Column) -> Column:
    """In how many bits two fingerprints differ."""
    total = F.lit(0)
    for x, y in zip(_chunks(a), _chunks(b), strict=True):
        total = total + F.bit_count(x.bitwiseXOR(y))
    return total


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits of two fingerprints."""
    return 1 - distance(a, b) / BITS


def block_keys(fingerprint: Column, radius: int, fixed: int = 2) -> Column:
    """One key per permuted table: the places and digits of ``fixed`` blocks.

    The fingerprint is cut into ``radius + fixed`` blocks.  Fingerprints that
    differ in at most ``radius`` bits agree in at least ``fixed`` blocks, so
    they share the key of some table.
    """
    digits = BITS // 4
    n = radius + fixed
    if n > digits:
        raise ValueError(f"a radius of {radius} needs more blocks than the fingerprint has digits")
    edges = [digits * i // n for i in range(n + 1)]
    block = lambda i: F.substring(fingerprint, edges[i] + 1, edges[i + 1] - edges[i])
    return F.array(*(F.concat_ws(":", F.lit(".".join(map(str, chosen))), *(block(i) for i in chosen)) for chosen in combinations(range(n), fixed)))


def within_radius(queries: DataFrame, corpus: DataFrame, radius: int, fingerprint: str = "fingerprint") -> DataFrame:
    """All pairs of distinct fingerprints (``query``, ``found``, ``distance``) at most ``radius`` bits apart.

    Both sides are reduced to distinct fingerprints first, so copies cost
    nothing; join the result to the documents by fingerprint for their keys.
    """
    keyed = lambda df, name: df.select(F.col(fingerprint).alias(name)).distinct().select(name, F.explode(block_keys(F.col(name), radius)).alias("key"))
    apart = distance(F.col("query"), F.col("found"))
    return (
        keyed(queries, "query").join(keyed(corpus, "found"), "key").where(apart <= radius)
        .select("query", "found", apart.alias("distance")).distinct()
    )
