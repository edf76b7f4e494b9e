"""Secrets in texts: fixed patterns, and random strings told apart by character statistics.

Three patterns find assignments to names like ``token``, access key ids and
long hexadecimal runs.  Further long strings are judged by two first-order
Markov models of characters, one of random strings and one of ordinary
identifiers: a string whose transitions are likelier under the first model is
reported as kind ``random``.  Where ordinary names before or after a key hide
it in the average, its own stretch is judged.  Both models come from labelled
samples.

A span is (kind, start, end) in code points, its end exclusive.

Defined results: a NULL or empty text has no spans; texts are scanned whole;
repeated rows get equal spans; with no samples every transition is as likely
under either model and nothing is added.  Other columns pass through, except
one named like the output column, which is replaced.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.words import let, words

#: Kind -> (pattern, group whose length counts, its least length), in the order in which ties are listed.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: What the Markov models judge: long runs of the characters of encoded keys.
LEAST_STRETCH = 20
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{LEAST_STRETCH},}}"
RANDOM = "random"
#: Random by design, but names rather than secrets; blanked out before strings are judged.
UUID = r"(?i)(?<![0-9a-z])[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}(?![0-9a-z])"
KINDS = (*PATTERNS, RANDOM)

#: Rows of text the labelled samples are taken from.
SAMPLE_ROWS = 200
#: Mean log-likelihood ratio per transition from which a string counts as random.
LEAST_RATIO = 0.4
#: Summed ratio from which a stretch is clearly random, or by its fall clearly over: odds of e^12.
CLEAR_SUM = 12.0
ASCII = 128
#: Characters of encoded keys, and the part of a transition's likelihood that comes from its second character alone.
ALPHABET = 66
ALONE = 0.25
SPAN = "array<struct<start:int,kind:int,end:int>>"


def _found(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of the leftmost non-overlapping matches whose group is long enough.

    The text between matches and the matches themselves alternate, so their
    lengths give the places.
    """

    def place(sizes: Column) -> Column:
        total = lambda values, n: F.aggregate(F.slice(values, 1, n), F.lit(0), lambda a, b: a + b)
        return F.transform(sizes["hit"], lambda size, i: let(total(sizes["gap"], i + 1) + total(sizes["hit"], i), lambda start: F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (start + size).alias("end"),
            F.get(sizes["value"], i).alias("size"))))

    lengths = lambda values: F.transform(values, lambda v: F.length(v))
    every = lambda g: lengths(F.regexp_extract_all(text, F.lit(pattern), F.lit(g)))
    sizes = F.struct(lengths(F.split(text, pattern, -1)).alias("gap"), every(0).alias("hit"), every(group).alias("value"))
    kept = F.transform(F.filter(let(sizes, place), lambda s: s["size"] >= least),
                       lambda s: F.struct(s["start"], s["kind"], s["end"]))
    return F.when(text.rlike(pattern), kept.cast(SPAN)).otherwise(F.array().cast(SPAN))


def pattern_spans(text: Column) -> Column:
    """All spans of the fixed patterns, by start, then kind."""
    found = [_found(text, kind, *rule) for kind, rule in PATTERNS.items()]
    return F.array_sort(F.concat(*found))


def labelled_samples(docs: DataFrame, text_col: str = "text", rows: int = SAMPLE_ROWS) -> DataFrame:
    """Strings labelled random or ordinary, made from the words of at most ``rows`` texts.

    Ordinary strings are words, words joined or with numbers, file names with
    dates, and paths.  Random strings are digests of the same words in
    base64 and in hexadecimal of mixed case; that of one case is left to the fixed pattern.  The texts are those with the smallest hashes, so the sample
    does not depend on how the table is stored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    picked = docs.select(text.alias("text")).orderBy(F.xxhash64("text"), "text").limit(rows)
    plain = F.filter(words(F.col("text")), lambda w: w.rlike("^[A-Za-z]{4,}$"))
    word = picked.select(F.explode(plain).alias("w")).distinct()
    digest = F.sha2("w", 256)
    name, digits, small = F.initcap("w"), F.translate(digest, "abcdef", ""), F.lower("w")
    number = lambda at, n: F.substr(digits, F.lit(at), F.lit(n))
    forms = {
        False: (F.col("w"), F.concat_ws("_", small, small), F.concat("w", name), F.concat("w", F.lit("-"), F.length("w")),
                F.concat(name, name, number(1, 1), name), F.concat_ws("_", F.upper("w"), number(1, 8), number(9, 6), small), F.concat(small, number(1, 2), F.lit("_"), number(3, 2)),
                F.concat(F.lit("/"), small, F.lit("/"), small, number(1, 2), F.lit("_"), number(3, 2), F.lit("-"), small, F.lit("/"), small)),
        True: (F.base64(F.unhex(digest)), F.base64(F.unhex(F.sha2(F.upper("w"), 256))), F.translate(F.base64(F.unhex(F.sha2(digest, 256))), "+/", "-_"),
               F.translate(digest, "ace", "ACE")),
    }
    rows_of = [F.struct(v.alias("value"), F.lit(label).alias("is_random")) for label, vs in forms.items() for v in vs]
    return word.select(F.explode(F.array(*rows_of)).alias("s")).select("s.value", "s.is_random")


def transition_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every transition between two ASCII characters, random over ordinary.

    Counting happens on Spark; at most 2 x 128 x 128 counts come back.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substr(F.col("value"), i, F.lit(2)))
    counted = (
        samples.where((F.length("value") > 1) & F.col("value").rlike(r"^[\x21-\x7E]+$"))
        .select("is_random", F.explode(pairs).alias("pair")).groupBy("is_random", "pair").count().collect())
    seen: dict[bool, Counter] = {True: Counter(), False: Counter()}
    before: dict[bool, Counter] = {True: Counter(), False: Counter()}
    after: dict[bool, Counter] = {True: Counter(), False: Counter()}
    for row in counted:
        first, second = row["pair"]
        for counts, value in ((seen, row["pair"]), (before, first), (after, second)):
            counts[row["is_random"]][value] += row["count"]

    def log_p(label: bool, first: str, second: str) -> float:
        """Transitions not seen in the samples are judged by how common the second character is."""
        alone = (after[label][second] + 1) / (after[label].total() + ALPHABET)
        return math.log((1 - ALONE) * seen[label][first + second] / max(1, before[label][first]) + ALONE * alone)

    return [log_p(True, chr(a), chr(b)) - log_p(False, chr(a), chr(b)) for a in range(ASCII) for b in range(ASCII)]


def _table(ratios: list[float]) -> Column:
    return F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")


def _codes(value: Column) -> Column:
    return F.transform(F.split(value, ""), lambda c: F.ascii(c))


def randomness(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of the transitions of an ASCII string of two characters or more."""
    table = _table(ratios)
    total = lambda cs: F.aggregate(
        F.zip_with(cs, F.slice(cs, 2, F.size(cs)), lambda a, b: F.coalesce(F.get(table, a * ASCII + b), F.lit(0.0))),
        F.lit(0.0), lambda x, y: x + y)
    return let(_codes(value), total) / (F.length(value) - 1)


def random_stretches(value: Column, ratios: list[float]) -> Column:
    """Where the summed ratio of an ASCII string rises clearly: structs (starts, end), from each rise's foot to its peak.

    A stretch ends when the sum falls back to its foot or by ``CLEAR_SUM``, and
    behind an equals sign, which ends a name or pads a key; one still open at
    the end of the string reaches to that end.  A key's first characters can
    look ordinary, so ``starts`` also has the places to which the stretch may
    reach back, furthest first: the end of the last name or stretch, and of the
    last part cut off by a slash or underscore.
    """
    table = _table(ratios)
    none = F.array().cast("array<struct<starts:array<int>,end:int>>")
    zero = F.lit(0.0).cast("double")

    def fresh(at: Column, bound: Column, part: Column, done: Column) -> Column:
        return F.struct(*(c.cast("int").alias(n) for n, c in {"start": at, "bound": bound, "from_part": part, "part": part, "top": at}.items()),
                        zero.alias("sum"), zero.alias("peak"), done.alias("done"))

    def clear(s: Column, end: Column) -> Column:
        return (s["peak"] >= CLEAR_SUM) & (end - s["bound"] >= LEAST_STRETCH)

    def closed(s: Column, end: Column) -> Column:
        starts = F.array(s["bound"], F.greatest(s["bound"], s["from_part"]), s["start"])
        return F.when(clear(s, end), F.concat(s["done"], F.array(F.struct(starts.alias("starts"), end.cast("int").alias("end"))))).otherwise(s["done"])

    def step(s: Column, t: Column) -> Column:
        """``t`` is the transition from the character before place ``at`` to the one there."""
        at, total = t["at"], s["sum"] + t["ratio"]
        part = F.when(t["parts"], at).otherwise(s["part"])
        bound = F.when(clear(s, s["top"]), s["top"]).otherwise(s["bound"])
        return F.when(t["names"], fresh(at, at, at, closed(s, at))).when(
            (total <= 0) | (total < s["peak"] - CLEAR_SUM), fresh(at, bound, part, closed(s, s["top"]))).otherwise(F.struct(
                s["start"].alias("start"), s["bound"].alias("bound"), s["from_part"].alias("from_part"), part.cast("int").alias("part"),
                F.when(total >= s["peak"], at + 1).otherwise(s["top"]).cast("int").alias("top"),
                total.alias("sum"), F.greatest(total, s["peak"]).alias("peak"), s["done"].alias("done")))

    moves = lambda cs: F.transform(F.slice(cs, 2, F.size(cs)), lambda b, i: let(F.get(cs, i), lambda a: F.struct(
        (i + 1).alias("at"), F.coalesce(F.get(table, a * ASCII + b), F.lit(0.0)).alias("ratio"),
        ((a == ord("=")) & (b != ord("="))).alias("names"), a.isin(ord("/"), ord("_")).alias("parts"))))
    first = F.lit(0)
    return let(let(_codes(value), moves), lambda ts: F.aggregate(ts, fresh(first, first, first, none), step, lambda s: closed(s, F.length(value))))


def add_random_strings(text: Column, spans: Column, ratios: list[float], least_ratio: float = LEAST_RATIO) -> Column:
    """The spans with those of further random strings that overlap none of them."""
    scanned = text.rlike(CANDIDATE)
    text = F.regexp_replace(text, UUID, " " * 36)
    candidates = _found(text, RANDOM, CANDIDATE, 0, LEAST_STRETCH)
    cut = lambda c: F.substr(text, c["start"] + 1, c["end"] - c["start"])

    def fits(c: Column, base: Column) -> Column:
        apart = ~F.exists(base, lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))
        return apart & (c["end"] - c["start"] >= LEAST_STRETCH) & let(
            cut(c), lambda v: v.rlike("[0-9]") & v.rlike("[A-Za-z]") & (randomness(v, ratios) >= least_ratio))

    def parts(c: Column, base: Column) -> Column:
        """The widest fitting span of every stretch of a run."""
        spans_of = lambda r: F.transform(r["starts"], lambda at: F.struct(
            (c["start"] + at).alias("start"), c["kind"].alias("kind"), (c["start"] + r["end"]).alias("end")))
        widest = F.transform(random_stretches(cut(c), ratios), lambda r: F.get(F.filter(spans_of(r), lambda s: fits(s, base)), F.lit(0)))
        return F.filter(widest, lambda s: s.isNotNull())

    def judged(c: Column, base: Column) -> Column:
        """The whole run if it fits, or else those of its stretches that do."""
        return F.when(fits(c, base), F.array(c)).when(cut(c).rlike("[0-9]"), parts(c, base)).otherwise(F.array().cast(SPAN))

    extra = let(spans, lambda base: F.flatten(F.transform(candidates, lambda c: judged(c, base))))
    return F.when(scanned, F.array_sort(F.concat(spans, extra))).otherwise(spans)


def find_secrets(docs: DataFrame, ratios: list[float], text_col: str = "text", into: str = "secrets") -> DataFrame:
    """The documents with every span in the array column ``into``: (start, kind, end), by start, then kind.

    ``kind`` is a place in ``KINDS``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumn(into, pattern_spans(text)).withColumn(into, add_random_strings(text, F.col(into), ratios))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""

    def cut(s: Column, i: Column) -> Column:
        done = F.coalesce(F.array_max(F.transform(F.slice(spans, 1, i), lambda p: p["end"])), F.lit(0))
        return let(done, lambda at: F.when((i > 0) & (s["start"] < at), F.lit("")).otherwise(
            F.concat(F.substr(text, at + 1, s["start"] - at), F.lit(mark))))

    last = F.array_max(F.transform(spans, lambda s: s["end"]))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.concat(F.array_join(F.transform(spans, cut), ""), F.substr(text, last + 1, F.length(text))))
