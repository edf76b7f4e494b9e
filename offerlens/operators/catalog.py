"""The cleaned offer catalog.

The catalog is a dimension of a dozen rows that does not grow with the log.
It is validated once per run (offer ids must be unique) and then joined to the
event tables by broadcast, which is only done after its size has been checked
against ``MAX_BROADCAST_OFFERS``; a larger catalog falls back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.flags import CHANNELS, channel_flags
from offerlens.operators.ranking import with_positions

# Columns of the cleaned catalog that describe an offer, in output order.
OFFER_ATTRIBUTES = [
    "offeridx",
    "reward",
    "difficulty",
    "duration_day",
    "offer_type",
    "duration_hour",
    "email",
    "mobile",
    "web",
    "social",
]

# Largest catalog joined by broadcast.
MAX_BROADCAST_OFFERS = 100_000


class DuplicateOfferError(ValueError):
    """The catalog lists an offer id more than once."""


def prepare_offers(catalog: DataFrame, channels=CHANNELS, rows: int | None = None) -> DataFrame:
    """Cleaned catalog: offerid, offeridx, reward, difficulty, duration_day,
    offer_type, duration_hour and one 0/1 flag per channel.

    ``offeridx`` is the 0-based position of the id in ascending byte order, so
    it does not depend on file order.  For a catalog of known small size
    (``rows`` up to ``MAX_BROADCAST_OFFERS``, or unknown) one global window
    numbers it; a larger catalog is numbered by range partitions.
    """
    flags = channel_flags(F.col("channels"), channels)
    if rows is not None and rows > MAX_BROADCAST_OFFERS:
        ordinal = F.col("_position") - 1
        catalog = with_positions(catalog, [F.col("id")], "_position")
    else:
        ordinal = F.row_number().over(Window.orderBy(F.col("id"))) - 1
    return catalog.select(
        F.col("id").alias("offerid"),
        ordinal.cast("int").alias("offeridx"),
        F.col("reward"),
        F.col("difficulty"),
        F.col("duration").alias("duration_day"),
        F.col("offer_type"),
        (F.col("duration") * 24).alias("duration_hour"),
        *[flags[c].alias(c) for c in channels],
    )


def check_catalog(catalog: DataFrame) -> int:
    """Runs one small aggregate over the raw catalog and returns its row count.

    Raises ``DuplicateOfferError`` when an id repeats, so that a bad catalog
    rejects the run instead of double counting every receipt of that offer.
    """
    row = catalog.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("ids"),
                      F.count("id").alias("nonnull")).first()
    if row["nonnull"] != row["ids"]:
        raise DuplicateOfferError(f"offer catalog repeats ids: {row['nonnull']} rows, {row['ids']} distinct ids")
    return int(row["n"])


def offers_for_join(offers: DataFrame, rows: int) -> DataFrame:
    """The cleaned catalog, marked for broadcast when ``rows`` is small enough."""
    return F.broadcast(offers) if rows <= MAX_BROADCAST_OFFERS else offers


def load_offers(catalog: DataFrame) -> DataFrame:
    """Checks the raw catalog, cleans it and prepares it for joining."""
    rows = check_catalog(catalog)
    return offers_for_join(prepare_offers(catalog, rows=rows), rows)
