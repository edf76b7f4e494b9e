"""0/1 flags: channel membership and one-hot offer types.

Flags are integers, not booleans, because they are summed into counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delivery channels an offer can list, and the offer types of the catalog.
CHANNELS = ("email", "mobile", "web", "social")
OFFER_TYPES = ("bogo", "discount", "informational")


def flag(condition: Column) -> Column:
    """1 when ``condition`` is true, else 0 (also for NULL)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def channel_flag(channels: Column, channel: str) -> Column:
    """1 when the channel list holds exactly ``channel``; 0 for NULL or empty lists."""
    return flag(F.array_contains(channels, channel))


def channel_flags(channels: Column, names: Sequence[str] = CHANNELS) -> dict[str, Column]:
    return {name: channel_flag(channels, name) for name in names}


def one_hot(col: Column, values: Sequence[str] = OFFER_TYPES, prefix: str = "") -> dict[str, Column]:
    """One 0/1 column per declared value, whatever values occur in the data."""
    return {f"{prefix}{v}": flag(col == F.lit(v)) for v in values}
