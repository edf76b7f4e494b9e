"""Byte-level BPE from a file of ranks: texts to token ids and back to bytes.

A rank file lists byte strings in the order in which merges may form them.
The tokenizers library works on characters, so every byte stands for one
printable character; decoding reverses that table and joins bytes, which also
restores characters that were split between tokens.

Defined results: a NULL or empty text has no ids; texts are encoded whole;
repeated rows get equal ids; an empty table gives an empty result.  Only the
columns asked for are returned, so other columns cannot clash.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, LongType, StringType, StructField, StructType

from offerlens.llm.token_pieces import PieceEncoder, batches

#: The split pattern that belongs to the public rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Pieces remembered with the places of their tokens, whose lists of numbers take most of a worker's memory.
PLACED_KEPT = 100_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else the next free one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Byte string -> rank, from lines of base64 and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class Codec:
    """Encodes texts and decodes ids with one rank file."""

    def __init__(self, content: bytes, pattern: str = PATTERN):
        from tokenizers import Regex, Tokenizer, models, pre_tokenizers

        ranks = read_ranks(content)
        char = byte_characters()
        spelled = {token: "".join(char[b] for b in token) for token in ranks}
        # Any two tokens that form a token may merge, at that token's rank.
        merges = [(spelled[token[:i]], spelled[token[i:]]) for token in sorted(ranks, key=ranks.__getitem__)
                  for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        self.tokenizer = Tokenizer(models.BPE(vocab={spelled[t]: r for t, r in ranks.items()}, merges=merges, ignore_merges=True))
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(Regex(pattern), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.token = {rank: token for token, rank in ranks.items()}
        self.decimal = {rank: str(rank) for rank in ranks.values()}
        self.placed = PieceEncoder(lambda pieces: [(ids, self.starts(ids), len(piece)) for piece, ids in zip(pieces, self._ids(pieces), strict=True)], PLACED_KEPT)
        self.listed = PieceEncoder(lambda pieces: [(len(ids), ",".join([self.decimal[i] for i in ids]), self.decode(ids)) for ids in self._ids(pieces)])

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per text its ids, and the code point in which each token starts."""
        flat = lambda lists: np.fromiter(chain.from_iterable(lists), dtype=np.int32)
        made = []
        for pieces in self.placed(texts):
            ids, starts, lengths = zip(*pieces, strict=True)
            before = np.cumsum([0, *lengths[:-1]], dtype=np.int32)
            made.append((flat(ids), flat(starts) + np.repeat(before, [len(i) for i in ids])))
        return made

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join([self.token[i] for i in ids])

    def starts(self, ids: list[int]) -> list[int]:
        """The code point in which each token starts; tokens that share a split character share its place."""
        starts, at = [], 0
        for token in map(self.token.__getitem__, ids):
            opens = [b & 0xC0 != 0x80 for b in token]
            starts.append(at if opens[0] else at - 1)
            at += sum(opens)
        return starts

    def round_trip(self, texts: list[str]) -> list[tuple[int, str, str]]:
        """Per text its number of tokens, and digests of its ids and of the bytes that these decode to.

        A piece's ids are listed and decoded once, however often it occurs.
        """
        made = []
        for pieces in self.listed(texts):
            ids = ",".join([listed for _, listed, _ in pieces if listed])
            decoded = b"".join([part for _, _, part in pieces])
            made.append((sum([n for n, _, _ in pieces]), hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded).hexdigest()))
        return made


@lru_cache(maxsize=2)
def codec(content: bytes) -> Codec:
    """One codec per worker and rank file."""
    return Codec(content)


def _mapped(rows: DataFrame, key: str, value: str, rank_file: str, columns: dict[str, DataType],
            result: Callable[[Codec, list], list[tuple]]) -> DataFrame:
    """The key and, per row, what ``result`` makes of the value column, a few rows at a time."""
    with open(rank_file, "rb") as f:
        content = rows.sparkSession.sparkContext.broadcast(f.read())
    schema = StructType([StructField("key", rows.schema[key].dataType), *(StructField(n, t) for n, t in columns.items())])

    def mapped(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(content.value)
        for part in parts:
            # Ids take more room than the text they came from.
            at = 0
            for values in batches(v or () for v in part.column(1).to_pylist()):
                made = result(own, values)
                yield pa.RecordBatch.from_arrays([part.column(0).slice(at, len(values)), *map(pa.array, zip(*made, strict=True), types)], ["key", *columns])
                at += len(values)

    types = [{LongType(): pa.int64(), StringType(): pa.string(), BinaryType(): pa.binary()}.get(t, pa.list_(pa.int32())) for t in columns.values()]
    return rows.select(F.col(key).alias("key"), F.col(value).alias("value")).mapInArrow(mapped, schema).withColumnRenamed("key", key)


def encode(docs: DataFrame, rank_file: str, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the key, ``ids`` and ``offsets``, the code point in which each token starts."""
    ints = ArrayType(IntegerType())
    return _mapped(docs, key, text_col, rank_file, {"ids": ints, "offsets": ints}, lambda own, texts: own.encode([t or "" for t in texts]))


def decode(encoded: DataFrame, rank_file: str, key: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Per row: the key and ``decoded``, the bytes its ids stand for."""
    return _mapped(encoded, key, ids_col, rank_file, {"decoded": BinaryType()}, lambda own, rows: [(own.decode(ids),) for ids in rows])


def round_trip_digests(docs: DataFrame, rank_file: str, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``n_tokens``, and SHA-256 digests of its ids and of the bytes decoded from them.

    Ids are digested as decimal numbers joined by commas.  Encoding and
    decoding happen in one pass, so neither ids nor bytes leave the worker.
    """
    return _mapped(docs, key, text_col, rank_file,
                   {"n_tokens": LongType(), "ids_sha256": StringType(), "decoded_sha256": StringType()}, lambda own, texts: own.round_trip([t or "" for t in texts]))
