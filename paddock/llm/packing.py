"""Packing of token sequences under several limits at once (vector bin packing).

A training sequence has room for so many tokens, segments and loss-bearing tokens.
Sequences are filled one at a time. Of the examples that fit, the one whose needs have
the largest dot product with the room that is left comes next: large needs go where
room is ample, scarce room is spared. When none fits whole, one is cut to fill the gap.

Every task packs the rows that it reads, in groups of a few thousand, so nothing is
shuffled and a task holds one group of ids. Only what is left at a task's end is less
than a full sequence; it goes to sequences whose lengths are powers of two, without padding.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tokens import encoded, encoder, tokenizer_file

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
END = 0


@dataclass(frozen=True)
class Limits:
    """What one sequence can hold."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


@dataclass
class Item:
    """The part of an example that isn't packed yet; ids before ``silent`` bear no loss."""

    example: int
    start: int
    end: int
    silent: int

    def loss(self, length: int) -> int:
        return max(0, self.start + length - max(self.start, self.silent))

    def room_for(self, tokens: int, loss_tokens: int) -> int:
        """How many of its next ids fit."""
        return min(tokens, self.end - self.start, max(0, self.silent - self.start) + loss_tokens)


class Pool:
    """Items by their needs, so that choosing one takes a pass over distinct needs, not over items."""

    def __init__(self, limits: Limits):
        self.limits, self.items = limits, defaultdict(list)
        self.rows: dict[tuple[int, int], int] = {}
        self.needs, self.left, self.tokens = np.zeros((64, 2), np.int64), np.zeros(64, np.int64), 0

    def add(self, item: Item) -> None:
        key = (item.end - item.start, item.loss(item.end - item.start))
        if (row := self.rows.setdefault(key, len(self.rows))) >= len(self.left):
            self.needs, self.left = np.concatenate([self.needs, 0 * self.needs]), np.concatenate([self.left, 0 * self.left])
        self.needs[row] = key
        self.left[row] += 1
        self.items[row].append(item)
        self.tokens += key[0]

    def take(self, tokens: int, segments: int, loss_tokens: int) -> Item | None:
        """The fitting item with the largest dot product; else, or as the last segment, the longest, to be cut."""
        needs, there = self.needs[:len(self.rows)], self.left[:len(self.rows)] > 0
        if not there.any():
            return None
        fits = there & (needs[:, 0] <= tokens) & (needs[:, 1] <= loss_tokens)
        if segments > 1 and fits.any():
            full = self.limits
            value = needs[:, 0] * (tokens / full.tokens**2) + needs[:, 1] * (loss_tokens / max(1, full.loss_tokens)**2) + segments / full.segments**2
            row = int(np.argmax(np.where(fits, value, -1)))
        else:
            row = int(np.argmax(np.where(there, needs[:, 0], -1)))
        self.left[row] -= 1
        self.tokens -= int(needs[row, 0])
        return self.items[row].pop()


def fill(pool: Pool, limits: Limits, least: int) -> Iterator[list[tuple[Item, int]]]:
    """Fill sequences while the pool has ``least`` tokens or more; each is a list of items with the length of their piece."""
    while pool.tokens >= max(1, least):
        goal = limits.tokens if pool.tokens >= limits.tokens else 1 << (pool.tokens.bit_length() - 1)
        tokens, segments, loss, out, later = min(goal, limits.tokens), limits.segments, limits.loss_tokens, [], []
        while tokens and segments and (item := pool.take(tokens, segments, loss)):
            if not (length := item.room_for(tokens, loss)):
                later.append(item)  # only loss-bearing ids are left, and no room for them
                break
            out.append((Item(item.example, item.start, item.start + length, item.silent), length))
            tokens, segments, loss = tokens - length, segments - 1, loss - item.loss(length)
            if item.start + length < item.end:
                later.append(Item(item.example, item.start + length, item.end, item.silent))
        for item in later:
            pool.add(item)
        yield out


def _packed(limits: Limits, examples: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]]):
    """``examples`` gives groups of examples: their ids, all token ids, numbers of tokens, and of silent ones."""
    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number, pool, held, count = TaskContext.get().partitionId() << 40, Pool(limits), {}, 0

        def pieces(least: int) -> pa.RecordBatch:
            nonlocal number
            rows = []
            for sequence in fill(pool, limits, least):
                offset = 0
                for item, length in sequence:
                    name, ids = held[item.example]
                    rows.append((name, item.start, length, zlib.crc32(ids[item.start:item.end]), len(ids), number, offset))
                    offset += length
                number += 1
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)] if rows else [pa.array([], pa.int64())] * 7, [x.split()[0] for x in PIECE.split(", ")])

        for names, ids, sizes, silent in examples(found):
            for name, last, size, quiet in zip(names, np.cumsum(sizes).tolist(), sizes.tolist(), silent.tolist(), strict=True):
                held[count] = name, ids[last - size:last]
                if size:
                    pool.add(Item(count, 0, size, quiet))
                count += 1
            yield pieces(limits.tokens)
            rest, pool = [item for items in pool.items.values() for item in items], Pool(limits)
            for item in rest:  # less than a sequence, for the next group
                pool.add(item)
            left = {item.example for item in rest}
            held = {k: (name, ids.copy()) for k, (name, ids) in held.items() if k in left}
        yield pieces(1)

    return run


def _from_arrays(found: Iterator[pa.RecordBatch]):
    for batch in found:
        for first in range(0, len(batch), 2000):
            some = batch.slice(first, 2000)
            ids, silent = some.column(1).fill_null([]), some.column(2).fill_null(0)
            yield some.column(0).to_pylist(), ids.flatten().fill_null(0).to_numpy(zero_copy_only=False).astype("<u4"), ids.value_lengths().to_numpy(zero_copy_only=False), silent.to_numpy(zero_copy_only=False)


def pack(examples: DataFrame, limits: Limits = Limits(), id_column: str = "doc_id", ids_column: str = "ids", silent_column: str | None = None) -> DataFrame:
    """Pack examples of token ids into sequences within all limits.

    ``silent_column`` says how many ids at an example's start bear no loss, such as an
    instruction's; without it, all bear loss. Returns a row per piece: the example's id,
    start, length, ids_crc32, doc_tokens, sequence_id and offset in the sequence. An
    example without ids, or null, has no piece; null ids of examples are returned as they are.
    """
    silent = F.col(silent_column).cast("int") if silent_column else F.lit(0)
    rows = examples.select(F.col(id_column).cast("long").alias("id"), F.col(ids_column).cast("array<long>").alias("ids"), silent.alias("silent"))
    return rows.mapInArrow(_packed(limits, _from_arrays), PIECE).withColumnRenamed("doc_id", id_column)


def pack_texts(docs: DataFrame, tokenizer: str, limits: Limits = Limits(), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """As pack, for texts that a byte-level tokenizer encodes, each with an end id; a null text counts as empty."""
    def examples(found: Iterator[pa.RecordBatch]):
        own = encoder(tokenizer, True)
        for batch in found:
            for first, ids, counts in encoded(batch.column(1), own, END):
                yield batch.column(0).slice(first, len(counts)).to_pylist(), ids, counts, np.zeros(len(counts), np.int64)

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(_packed(limits, examples), PIECE).withColumnRenamed("doc_id", id_column)


def packed_sequences(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Pieces of all documents in training sequences of 1024 tokens."""
    return pack_texts(spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text"), tokenizer_file("byte_bpe_50k.json", folder))
