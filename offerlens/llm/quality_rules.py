"""Quality rules kept as a ledger of failure bits.

``measure`` computes every quantity once per document, ``failure_bits`` turns
them into one bit per rule, and a ``Policy`` is a bitmask of the rules that
reject a document.  Changing a policy, or asking what a rule would cost, reads
the ledger only; the texts are not read again.

Defined results: a NULL or empty text has no words and fails TOO_SHORT.  A
very long text is measured whole.  Repeated rows are measured alike.  Other
columns of the input pass through; the ledger columns carry the prefix given
(``q_`` by default), so they clash with nothing but names of that prefix, which
are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.words import five_word_windows, let, pieces, word_hashes

SYMBOLS = "#*$%&|<>"

#: Rule names; a rule's place is its bit.
RULES = (
    "too_short",            # fewer than 10 words
    "repeated_windows",     # over 20% of the words lie in five-word windows that occur again
    "symbols",              # over one symbol for every ten words
    "exclamations",         # over one exclamation mark for every five words
    "duplicate_lines",      # over 30% of the lines repeat an earlier line
    "word_length",          # words are shorter than 2 or longer than 20 characters on average
)


@dataclass(frozen=True)
class Policy:
    """A version name and the rules that reject a document."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << RULES.index(r) for r in self.rules)


BASE = Policy("base", ("too_short", "repeated_windows"))
STANDARD = Policy("standard-1", ("too_short", "repeated_windows", "symbols", "exclamations", "word_length"))


def _covered(starts: Column) -> Column:
    """Words covered by five-word windows that start at the given ascending places."""
    return F.aggregate(
        F.transform(starts, lambda place, i: F.least(F.coalesce(F.get(starts, i + 1) - place, F.lit(5)), F.lit(5))),
        F.lit(0), lambda total, gap: total + gap)


def repeated_words(windows: Column) -> Column:
    """Words that lie in a five-word window found twice or more in the text, first ones included.

    Most texts repeat no window, which one set of hashes shows.  Only the
    others sort their windows with their places, so that equal ones become
    neighbours.
    """

    def places(ordered: Column) -> Column:
        same = lambda w, other: F.coalesce(other["h"] == w["h"], F.lit(False))
        again = F.filter(ordered, lambda w, i: same(w, F.get(ordered, i + 1)) | same(w, F.get(ordered, i - 1)))
        return F.sort_array(F.transform(again, lambda w: w["at"]))

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
        let(let(ordered, places), _covered))


def measure(docs: DataFrame, text_col: str = "text", prefix: str = "q_") -> DataFrame:
    """The documents with one measurement column per quantity the rules need.

    Words, their hashes and their windows are columns of successive
    projections, each used more than once by the next, so every one is
    computed once per document.
    """
    c = lambda name: F.col(f"{prefix}{name}")
    text = F.coalesce(F.col(text_col), F.lit(""))
    with_word = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t\x0B\f\r]"))
    return (
        docs.withColumns({f"{prefix}pieces": pieces(text), f"{prefix}lines": with_word})
        .withColumn(f"{prefix}words", F.array_remove(c("pieces"), ""))
        .withColumns({
            f"{prefix}n_words": F.size(c("words")).cast("long"),
            f"{prefix}word_chars": (F.length(text) - F.size(c("pieces")) + 1).cast("long"),
            f"{prefix}n_symbols": (F.size(F.split(text, f"[{SYMBOLS}]")) - 1).cast("long"),
            f"{prefix}n_exclamations": (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).cast("long"),
            f"{prefix}n_lines": F.size(c("lines")).cast("long"),
            f"{prefix}n_dup_lines": (F.size(c("lines")) - F.size(F.array_distinct(c("lines")))).cast("long"),
            f"{prefix}hashes": word_hashes(c("words")),
        })
        .drop(f"{prefix}pieces", f"{prefix}words", f"{prefix}lines")
        .withColumn(f"{prefix}windows", five_word_windows(c("hashes")))
        .drop(f"{prefix}hashes")
        .withColumn(f"{prefix}n_repeat_words", repeated_words(c("windows")).cast("long"))
        .drop(f"{prefix}windows")
    )


def failure_bits(prefix: str = "q_") -> Column:
    """One bit per rule of ``RULES`` that the measured document fails."""
    c = lambda name: F.col(f"{prefix}{name}")
    failed = {
        "too_short": c("n_words") < 10,
        "repeated_windows": 100 * c("n_repeat_words") > 20 * c("n_words"),
        "symbols": 10 * c("n_symbols") > c("n_words"),
        "exclamations": 5 * c("n_exclamations") > c("n_words"),
        "duplicate_lines": 100 * c("n_dup_lines") > 30 * c("n_lines"),
        "word_length": (c("word_chars") < 2 * c("n_words")) | (c("word_chars") > 20 * c("n_words")),
    }
    bits = F.lit(0)
    for place, rule in enumerate(RULES):
        bits = bits.bitwiseOR(F.when(failed[rule], F.lit(1 << place)).otherwise(F.lit(0)))
    return bits


def ledger(docs: DataFrame, text_col: str = "text", prefix: str = "q_") -> DataFrame:
    """The documents with measurements and the bitmask ``<prefix>failed``."""
    return measure(docs, text_col, prefix).withColumn(f"{prefix}failed", failure_bits(prefix))


def passes(policy: Policy, prefix: str = "q_") -> Column:
    """Whether a document of the ledger fails none of the policy's rules."""
    return F.col(f"{prefix}failed").bitwiseAND(F.lit(policy.mask)) == 0


def keep_passing(docs: DataFrame, policy: Policy, text_col: str = "text") -> DataFrame:
    """The documents, with their own columns only, that fail none of the policy's rules.

    Rows are dropped by exploding an empty list rather than by a filter: Spark
    moves filters below the columns they read, and would measure each text
    again for every use of a measurement.
    """
    rows = ledger(docs, text_col, "_q_")
    once = F.explode(F.when(passes(policy, "_q_"), F.array(F.lit(1)))).alias("_once")
    return rows.select(*docs.columns, once).select(*docs.columns)


def ablation(ledger_rows: DataFrame, policy: Policy, prefix: str = "q_") -> DataFrame:
    """Per rule of the policy: documents it fails, and those only it rejects.

    Counts are taken per distinct bitmask first, of which there are at most
    2 to the number of rules.
    """
    failed = F.col(f"{prefix}failed").bitwiseAND(F.lit(policy.mask))
    per_mask = ledger_rows.groupBy(failed.alias("mask")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << RULES.index(r)).alias("bit")) for r in policy.rules]))
    total = lambda when: F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0))
    return (
        per_mask.select("mask", "n", rules.alias("r")).groupBy(F.col("r.rule").alias("rule"))
        .agg(total(F.col("mask").bitwiseAND(F.col("r.bit")) != 0).alias("n_failed"),
             total(F.col("mask") == F.col("r.bit")).alias("n_rejected_only_by_it"))
        .select(F.lit(policy.version).alias("policy"), "rule", "n_failed", "n_rejected_only_by_it")
    )
