"""Parsing of the event payload, a JSON object stored as text.

The log spells the offer key two ways, ``offer id`` and ``offer_id``, and the
spelling is not tied to the event type.  Key *presence* decides: when the
object has ``offer id`` its value is the offer, even when that value is JSON
null (then the offer is NULL), otherwise ``offer_id`` is read.  ``coalesce``
would get this wrong, so the payload is parsed once into a map, which keeps
which keys exist, and both fields are read from it.

Only a text that is one whole JSON object counts as a payload: anything behind
the object, single quotes or a missing bracket make it unparsable.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The payload keys that carry the offer, in the order they are consulted.
OFFER_KEY = "offer id"
OFFER_KEY_ALT = "offer_id"
AMOUNT_KEY = "amount"
REWARD_KEY = "reward"

# A decimal number, as JSON or a numeric string writes it; excludes NaN, Infinity and type suffixes.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def payload_map(value: Column | str) -> Column:
    """The payload as ``map<string,string>``; NULL when the text is not a JSON object.

    JSON numbers become their text, so an amount sent as ``12.5`` and one sent
    as ``"12.5"`` both cast to the same double.
    """
    text = F.col(value) if isinstance(value, str) else value
    # As the only element of an array, the text must be valid JSON up to its end.
    is_whole = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.when(is_whole, F.from_json(text, "map<string,string>", {"allowSingleQuotes": "false"}))


def _number(text: Column) -> Column:
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def offer_from_payload(m: Column) -> Column:
    """The offer id: value of ``offer id`` if that key exists, else of ``offer_id``."""
    return F.when(F.map_contains_key(m, OFFER_KEY), m[OFFER_KEY]).otherwise(m[OFFER_KEY_ALT])


def amount_from_payload(m: Column) -> Column:
    """The purchase amount as a double; NULL when absent or not numeric."""
    return _number(m[AMOUNT_KEY])


def reward_from_payload(m: Column) -> Column:
    """The reward a completion reports, as an integer (``5.0`` is 5); NULL when absent or not numeric."""
    return _number(m[REWARD_KEY]).try_cast("bigint")


def payload_key_set(m: Column) -> Column:
    """The payload's top-level keys, sorted by byte order and joined with ','."""
    return F.array_join(F.array_sort(F.map_keys(m)), ",")


def payload_has_null_value(m: Column) -> Column:
    """True when at least one top-level value is JSON null."""
    return F.exists(F.map_values(m), lambda v: v.isNull())
