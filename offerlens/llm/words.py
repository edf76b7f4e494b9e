"""Words and word windows as Spark expressions.

A word is a run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return.  Everything here stays in the JVM and works on
one row at a time, so a text of any length costs memory for its own row only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The characters that separate words.
SPACES = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` uses it.

    Inside the functions given to ``transform``, ``filter`` and the like, an
    expression is computed again for every element; a name bound here is not.
    """
    return F.transform(F.array(value), body)[0]


def pieces(text: Column) -> Column:
    """The text cut at every single space character, with empty pieces between neighbouring ones."""
    spaced = F.coalesce(text, F.lit(""))
    for c in SPACES[1:]:
        spaced = F.replace(spaced, F.lit(c), F.lit(" "))
    return F.split(spaced, " ")


def words(text: Column) -> Column:
    """The words of a text in order; none for an empty or NULL text."""
    return F.array_remove(pieces(text), "")


def word_hashes(word_array: Column) -> Column:
    """A 64-bit hash of every word."""
    return F.transform(word_array, lambda w: F.xxhash64(w))


def five_word_windows(hashes: Column) -> Column:
    """A 64-bit hash of every window of five neighbouring words; none below five words.

    ``hashes`` is used several times per window, so pass a column of an
    earlier projection or a value bound by ``let``.
    """
    joined = F.transform(hashes, lambda h, i: F.xxhash64(
        h, F.get(hashes, i + 1), F.get(hashes, i + 2), F.get(hashes, i + 3), F.get(hashes, i + 4)))
    return F.slice(joined, 1, F.greatest(F.size(hashes) - 4, F.lit(0)))
