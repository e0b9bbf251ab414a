"""Near-duplicates by SimHash fingerprints, joined by walking a binary trie against itself.

Fingerprints are leaves of a binary trie. The join starts with the pair (root,
root), splits both nodes of a pair by their next bit, adds up the bits in which they
differ, and drops a pair when these exceed the budget. What remains at the leaves are
the pairs of fingerprints within that distance.

To spread the join, the 64 bits are cut into one block more than the budget has bits:
two fingerprints within the budget are equal in at least one block. Each distinct
fingerprint goes to one trie for each block, with that block's bits in front.
Tasks return links to the first member of each linked set, not all pairs. Fingerprints
themselves are what is linked, so ids may be missing or repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import textbatch as batches
from paddock.llm.components import components
from paddock.session import ensure_checkpoint_dir

WORDS, BITS = 3, 3
PAIRS = 500_000  # node pairs that are split at once


def _fingerprint(hashes: list[int]) -> int:
    """Each bit is 1 if more than half of the hashes have it."""
    if not hashes:
        return 0
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprints(size: int):
    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        xxh64 = xxhash.xxh64_intdigest
        for batch in found:
            out = []
            for _, _, body, at in batches.slices(batch.column(0)):
                body = body.tobytes().lower()
                for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
                    words = body[a:b].split()
                    text = b" ".join(words)
                    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
                    starts = np.r_[0, ends[:-size] + 1].tolist() if words else []
                    ends = ends[size - 1:].tolist() or ends[-1:].tolist()
                    out.append(_fingerprint([xxh64(text[i:j], 42) for i, j in zip(starts, ends, strict=True)]))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(out, pa.int64())], [*batch.schema.names[1:], "fingerprint"])

    return run


def linked_leaves(values: np.ndarray, budget: int, shared_bits: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in ``values`` (ascending, distinct) that differ in at most ``budget`` bits.

    Only pairs that agree in their first ``shared_bits`` bits are looked for. Nodes
    are ranges of ``values``; pairs wait on a stack, so memory stays small.
    """
    head = values >> np.uint64(64 - shared_bits) if shared_bits else np.zeros(len(values), np.uint64)
    low = np.flatnonzero(np.r_[True, head[1:] != head[:-1]]) if len(values) else np.zeros(0, np.int64)
    high = np.r_[low[1:], len(values)] if len(values) else low
    stack = [(shared_bits, low, high, low, high, np.zeros(len(low), np.int64))]
    while stack:
        depth, a, b, c, d, differ = stack.pop()
        if len(a) > PAIRS:
            half = len(a) // 2
            stack += [(depth, *(x[:half] for x in (a, b, c, d, differ))), (depth, *(x[half:] for x in (a, b, c, d, differ)))]
            continue
        alone = (b - a == 1) & (d - c == 1)
        i, j = a[alone], c[alone]
        near = (i != j) & (np.bitwise_count(values[i] ^ values[j]) <= budget)
        if near.any():
            yield i[near], j[near]
        a, b, c, d, differ = (x[~alone] for x in (a, b, c, d, differ))
        if not len(a) or depth == 64:
            continue
        bit = np.uint64(1) << np.uint64(63 - depth)
        above = ~(bit | (bit - np.uint64(1)))
        middle = lambda first, last: np.clip(np.searchsorted(values, values[first] & above | bit), first, last)
        ab, cd = middle(a, b), middle(c, d)
        itself = a == c
        parts = [(a, ab, c, cd, differ), (ab, b, cd, d, differ), (a, ab, cd, d, differ + 1), *[tuple(x[~itself] for x in (ab, b, c, cd, differ + 1))]]
        a, b, c, d, differ = (np.concatenate(x) for x in zip(*parts, strict=True))
        use = (b > a) & (d > c) & (differ <= budget)
        stack.append((depth + 1, *(x[use] for x in (a, b, c, d, differ))))


def _join_labels(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Give linked positions the smallest label of the sets they join."""
    while (unequal := label[i] != label[j]).any():
        i, j = i[unequal], j[unequal]
        a, b = label[i], label[j]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label != label[label]).any():
            label = label[label]
    return label


def _trie_links(budget: int):
    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [[x.to_numpy(zero_copy_only=False) for x in batch.columns] for batch in found]
        if not rows:
            return
        block, turned, leaves = (np.concatenate(x) for x in zip(*rows, strict=True))
        for number in np.unique(block):
            own = np.flatnonzero(block == number)
            values = turned[own].view(np.uint64)
            order = np.argsort(values)
            values, own = values[order], leaves[own[order]]
            label = np.arange(len(own))
            for i, j in linked_leaves(values, budget, _blocks(budget)[number][1]):
                label = _join_labels(label, i, j)
            linked = np.flatnonzero(label != np.arange(len(own)))
            yield pa.record_batch({"a": own[linked], "b": own[label[linked]]})

    return run


def _blocks(budget: int) -> list[tuple[int, int]]:
    """First bit and number of bits of each block."""
    cuts = [64 * i // (budget + 1) for i in range(budget + 2)]
    return [(a, b - a) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _groups(docs: DataFrame, words: int, bits: int, id_column: str, text_column: str) -> DataFrame:
    """Each row's id, text_key (a hash of its text) and fingerprint, and ``least``, the first such row of its group.

    Rows are ordered by id, those without one last, then by text_key.
    """
    spark: SparkSession = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = docs.select(F.col(text_column).alias("text"), F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("text_key"))
    prints = rows.mapInArrow(_fingerprints(words), "id long, text_key long, fingerprint long").checkpoint()

    leaves = prints.groupBy("fingerprint").agg(F.min(_place()).alias("least"))
    turned = [F.struct(F.lit(n).alias("block"), (F.shiftleft("fingerprint", first).bitwiseOR(F.shiftrightunsigned("fingerprint", 64 - first)) if first else F.col("fingerprint")).alias("turned"),
                       F.shiftrightunsigned(F.shiftleft("fingerprint", first), 64 - size).alias("head")) for n, (first, size) in enumerate(_blocks(bits))]
    tries = leaves.select("fingerprint", F.inline(F.array(*turned))).repartition("block", "head")
    links = tries.select("block", "turned", "fingerprint").mapInArrow(_trie_links(bits), "a long, b long")

    rooted = leaves.join(components(links).select(F.col("a").alias("fingerprint"), "b"), "fingerprint", "left").withColumn("root", F.coalesce("b", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("least").alias("least"))
    return prints.join(rooted.select("fingerprint", "root").join(least, "root"), "fingerprint")


def _place() -> F.Column:
    return F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key")


def near_duplicates(docs: DataFrame, words: int = WORDS, bits: int = BITS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text and group those that chains of links connect.

    Words are separated by ASCII white space, with A-Z in lower case. A fingerprint
    bit is 1 if over half of the text's ``words``-word shingles, repeats included, have it
    in their XXH64 hash with seed 42; a shorter text is one shingle, and one without
    words (or null) has fingerprint zero, linked like any other. Fingerprints link at
    ``bits`` or fewer differing bits.

    Returns a row per document: the integer id, fingerprint (16 hex digits) and component_id,
    the smallest id in its group (null if none has one). Rows without an id, or with the id of
    another text, belong to the group of their own text alone; repeated rows are each returned.
    """
    found = _groups(docs, words, bits, id_column, text_column)
    return found.select(F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("least.id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, words: int = WORDS, bits: int = BITS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group, the text with the smallest id stays.

    Rows without an id come last in their group. Of texts that share the smallest id, one stays; rows equal in id
    and text stay or go together. An empty table gives an empty one.
    """
    gone = _groups(docs, words, bits, id_column, text_column).filter(_place() != F.col("least")).select(F.col("id").alias("gone_id"), F.col("text_key").alias("gone_text"))
    return docs.join(gone, docs[id_column].cast("long").eqNullSafe(gone["gone_id"]) & (F.xxhash64(docs[text_column]) == gone["gone_text"]), "left_anti")


def near_copies(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return near_duplicates(spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text"))
