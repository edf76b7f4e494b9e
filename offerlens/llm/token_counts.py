"""Token counts of whole texts under a public tokenizer.

Texts go through Arrow functions that return lengths only.  A ``.json`` file is
read by the tokenizers library and a ``.model`` file by sentencepiece; no
begin, end or other special token is added, and special strings inside a text
count as the library treats them by default.

Defined results: a NULL or empty text has 0 bytes and 0 tokens; texts are
counted whole; repeated rows count alike; an empty table gives an empty result.
Only the key column and the counts are returned, so other columns cannot clash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from offerlens.llm.token_pieces import PieceEncoder, batches

#: Texts with more tokens are flagged.
MOST_TOKENS = 512


def text_counter(file_name: str, content: bytes) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of each of several texts."""
    if file_name.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(model.encode(text, num_threads=1)) for text in texts]
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def lengths(texts: list[str]) -> list[int]:
        return [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    if '"ByteLevel"' not in tokenizer.pre_tokenizer.__getstate__().decode():
        return lengths
    encoder = PieceEncoder(lambda pieces: [(n,) for n in lengths(pieces)])
    return lambda texts: [sum([n for n, in pieces]) for pieces in encoder(texts)]


def count_tokens(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text_col: str = "text",
                 most_tokens: int = MOST_TOKENS) -> DataFrame:
    """Per row: the key, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    The tokenizer file is read here and sent to the executors, a few
    megabytes that do not grow with the data.
    """
    with open(tokenizer_file, "rb") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def counts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = text_counter(tokenizer_file, content.value)
        for part in parts:
            n_tokens = pa.array([n for texts in batches(part.column(1).to_pylist()) for n in count(texts)], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), n_tokens], ["key", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    schema = StructType([StructField("key", docs.schema[key].dataType), StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])
    counted = docs.select(F.col(key).alias("key"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    return counted.mapInArrow(counts, schema).select(
        F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > most_tokens).alias("over_limit"))
