"""A quality score from how well good and bad examples help to compress a text.

Two zstandard dictionaries are built from labelled texts, one per class.  A
text that is written like the good ones gets smaller with their dictionary than
with the other; the difference, divided by the larger size, and the size per
byte of text go through a logistic function fitted on labelled texts that went
into neither dictionary.  Nothing but the text enters a score.

Defined results: a NULL or empty text is scored like any other (its sizes are
those of an empty frame); texts are compressed whole; repeated rows score
alike; an empty table gives an empty result; columns beside key and text are
not read, whatever their names.  Without two examples of each class nothing can
be learned, and every text scores 0.5.

The difference carries most of the score.  The size per byte adds how
repetitive a text is, which the difference hardly shows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

#: Labelled texts per class a model is fitted on, at most.
SAMPLES_PER_CLASS = 1500
#: Longer texts are not fitted on, which bounds what the driver gathers; they are scored like all others.
SAMPLE_CHARS = 50_000
DICTIONARY_BYTES = 65_536
#: A score from here on counts as good.
GOOD_FROM = 0.3
LEVEL = 1


@dataclass(frozen=True)
class QualityModel:
    """The dictionaries' bytes and the weights of the logistic function."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


#: The model to use when nothing is known: every text scores 0.5.
UNINFORMED = QualityModel(b"\n" * 8, b"\n" * 8, (0.0,) * 5)


class Scorer:
    """Scores texts with one model."""

    def __init__(self, good: bytes, bad: bytes):
        import zstandard

        dictionaries = [zstandard.ZstdCompressionDict(d) for d in (good, bad)]
        for d in dictionaries:
            d.precompute_compress(level=LEVEL)
        self.good, self.bad = (zstandard.ZstdCompressor(level=LEVEL, dict_data=d) for d in dictionaries)

    def features(self, text: str | None) -> tuple[float, ...]:
        raw = (text or "").encode()
        good, bad = len(self.good.compress(raw)), len(self.bad.compress(raw))
        difference = 5 * (good - bad) / max(good, bad)
        density = math.log(min(good, bad) / (len(raw) + 1))
        return 1.0, difference, density, density * density, difference * density

    def score(self, text: str | None, weights: tuple[float, ...]) -> float:
        z = sum(w * x for w, x in zip(weights, self.features(text), strict=True))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


@lru_cache(maxsize=2)
def scorer(good: bytes, bad: bytes) -> Scorer:
    """One scorer per worker and model."""
    return Scorer(good, bad)


def logistic_weights(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Weights of a logistic regression, found by Newton steps with a slight pull towards zero.

    Both classes count alike, however many examples each has.
    """
    share = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum())) * len(labels)
    weights = np.zeros(features.shape[1])
    pull = 1e-3 * np.eye(len(weights))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        step = np.linalg.solve((features.T * (share * (p * (1 - p) + 1e-6))) @ features + pull, features.T @ (share * (labels - p)) - pull @ weights)
        weights = weights + step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(float(w) for w in weights)


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text_col: str = "text", label_col: str = "quality",
        per_class: int = SAMPLES_PER_CLASS, longest: int = SAMPLE_CHARS) -> QualityModel:
    """A model from at most ``per_class`` labelled texts of each class, each of at most ``longest`` characters.

    Which texts are taken depends on their keys' hashes alone.  Half of them
    build the dictionaries, the other half fits the logistic function.
    """
    import zstandard

    marked = labels.where(F.col(label_col).isin(0, 1)).select(F.col(key).alias("key"), F.col(label_col).cast("int").alias("label"))
    picked = None
    for label in (0, 1):
        some = marked.where(F.col("label") == label).orderBy(F.xxhash64("key"), "key").limit(per_class)
        picked = some if picked is None else picked.unionByName(some)
    # At most two small rows per text looked for, so this side may be sent to every executor.
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.where(F.length("text") <= longest)
    found = texts.join(F.broadcast(picked), "key").select("key", "text", "label", F.xxhash64("key").alias("place")).collect()
    rows = sorted(found, key=lambda r: (r["place"], r["key"], r["text"]))  # here, as Spark would read the texts twice to sort them
    by_label = {label: [r["text"] for r in rows if r["label"] == label] for label in (1, 0)}
    if min(map(len, by_label.values())) < 2:
        return UNINFORMED
    dictionaries = []
    for texts_of in by_label.values():
        half = [t.encode() for t in texts_of[::2]]
        try:
            dictionaries.append(zstandard.train_dictionary(DICTIONARY_BYTES, half).as_bytes())
        except zstandard.ZstdError:  # too few or too short to find common parts: the texts themselves serve
            dictionaries.append(b"\n".join(half)[-DICTIONARY_BYTES:].rjust(8, b"\n"))
    own = Scorer(*dictionaries)
    rest = [(t, label) for label, texts_of in by_label.items() for t in texts_of[1::2]]
    weights = logistic_weights(np.array([own.features(t) for t, _ in rest]), np.array([label for _, label in rest], float))
    return QualityModel(*dictionaries, weights)


def score_quality(docs: DataFrame, model: QualityModel, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the key, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``GOOD_FROM`` on)."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType([StructField("key", docs.schema[key].dataType), StructField("score", DoubleType())])

    def scores(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        own = scorer(m.good, m.bad)
        for part in parts:
            made = pa.array([own.score(t.as_py(), m.weights) for t in part.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([part.column(0), made], ["key", "score"])

    scored = docs.select(F.col(key).alias("key"), F.col(text_col).alias("text")).mapInArrow(scores, schema)
    return scored.select(F.col("key").alias(key), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def fold(key: Column, folds: int = 5) -> Column:
    """The fold a row belongs to: the CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds
