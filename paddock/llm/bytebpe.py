"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How the rank files' vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
#: No match of the pattern reaches over a space that stands before other text.
SAFE_CUT = re.compile(r" (?=\S)")
LONG_TEXT = 200_000


def rank_file(name: str = RANKS, folder: str | None = None) -> bytes:
    """Content of a rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def encoding(ranks: bytes):
    """The worker's encoding, kept from task to task."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("local", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def parts(text: str, size: int = LONG_TEXT) -> Iterator[str]:
    """Cut a long text at safe boundaries into parts of at least ``size`` characters."""
    first = 0
    while len(text) - first > size and (cut := SAFE_CUT.search(text, first + size)):
        yield text[first:cut.start()]
        first = cut.start()
    yield text[first:]


def encode_text(text: str, ranks: bytes) -> list[int]:
    """Ids of a whole text, without special tokens."""
    own = encoding(ranks)
    return own.encode_ordinary(text) if len(text) <= LONG_TEXT else [i for part in parts(text) for i in own.encode_ordinary(part)]


def _columns(found: Iterator[pa.RecordBatch], kind: pa.DataType, change) -> Iterator[pa.RecordBatch]:
    """Replace the first column of each batch, a thousand rows at a time."""
    for batch in found:
        for first in range(0, len(batch), 1000):
            some = batch.slice(first, 1000)
            yield pa.RecordBatch.from_arrays([pa.array((change(x.as_py()) for x in some.column(0)), kind, size=len(some)), *some.columns[1:]], batch.schema.names)


def _added(docs: DataFrame, source: str, column: str, kind: T.DataType, arrow: pa.DataType, change) -> DataFrame:
    rest = [c for c in docs.columns if c != column]
    rows = docs.select(F.col(source).alias(column), *rest)
    return rows.mapInArrow(lambda found: _columns(found, arrow, change), T.StructType([T.StructField(column, kind), *rows.schema.fields[1:]])).select(*rest, column)


def encode(docs: DataFrame, ranks: bytes, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """Add each text's token ids as an array; a null text counts as empty. A column of that name is replaced."""
    return _added(docs, text_column, ids_column, T.ArrayType(T.IntegerType()), pa.list_(pa.int32()), lambda text: encode_text(text or "", ranks))


def decode(docs: DataFrame, ranks: bytes, ids_column: str = "ids", bytes_column: str = "decoded") -> DataFrame:
    """Add the bytes that token ids stand for; they need not be valid UTF-8. Null counts as no ids."""
    return _added(docs, ids_column, bytes_column, T.BinaryType(), pa.binary(), lambda ids: encoding(ranks).decode_bytes(ids or []))


def _digests(ranks: bytes):
    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for batch in found:
            rows = []
            for text in batch.column(1):
                ids = encode_text(text.as_py() or "", ranks)
                rows.append((len(ids), sha(" ".join(map(str, ids)).encode()), sha(encoding(ranks).decode_bytes(ids))))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.string(), pa.string())))],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return run


def token_digests(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Encode and decode every document; return how many ids it has and digests of the ids and decoded bytes.

    The ids stay in the worker: handing all of them to Spark only to digest them would triple the data moved.
    """
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    return docs.mapInArrow(_digests(rank_file(folder=folder)), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
