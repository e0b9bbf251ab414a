"""Fill-in-the-middle examples: texts cut in three, with the middle moved to the end.

A text is cut between units, which are runs of ASCII letters and single other
characters. Where the cuts fall is drawn as a number of units. To find such a place
without a list of all units, the text's bytes are cut into blocks, and a Fenwick
tree holds how many units and code points start in them. Descending the tree by
halves finds the block of a cut; only that block is searched.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import textbatch as batches

BLOCK = 1024
RATE, SUFFIX_FIRST = 90, 20
#: Before the prefix, the suffix and the middle.
SENTINELS = ("<P>", "<S>", "<M>")
LETTERS = np.array([b < 128 and chr(b).isalpha() for b in range(256)])


class Blocks:
    """Units and code points that start in each block of a text, as a Fenwick tree."""

    def __init__(self, units: np.ndarray, points: np.ndarray, block: int = BLOCK):
        self.starts, self.points, self.block = units, points, block
        first = np.arange(0, len(units), block)
        counts = np.stack([np.add.reduceat(x, first, dtype=np.int64) if len(first) else np.zeros(0, np.int64) for x in (units, points)], 1)
        below = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(counts, 0)])
        node = np.arange(len(below))
        self.tree = below - below[node - (node & -node)]
        self.n_units, self.n_points = below[-1].tolist()

    def cut(self, units: int) -> tuple[int, int]:
        """Bytes and code points before the place that has so many units before it."""
        at = points = 0
        for step in (1 << i for i in reversed(range(len(self.tree).bit_length()))):
            if at + step < len(self.tree) and self.tree[at + step, 0] <= units:
                at += step
                units -= int(self.tree[at, 0])
                points += int(self.tree[at, 1])
        if at == len(self.tree) - 1:
            return len(self.starts), points
        first = at * self.block
        place = first + int(np.flatnonzero(self.starts[first:first + self.block])[units])
        return place, points + int(self.points[first:place].sum())


def _draws(doc_id: str | None, seed: int) -> tuple[int, ...]:
    digest = hashlib.sha256(f"{seed}:{doc_id or ''}".encode()).digest()
    return tuple(int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4))


def _rearrange(seed: int, rate: int, suffix_first: int, sentinels: tuple[str, ...]):
    before, after, middle = (s.encode() for s in sentinels)
    reserved = re.compile(b"|".join(re.escape(s.encode()) for s in sentinels))

    def one(text: bytes, blocks: Blocks, doc_id: str | None) -> tuple[str, int | None, int | None, bytes]:
        first, second, use, order = _draws(doc_id, seed)
        if not text or use % 100 >= rate or reserved.search(text):
            return "plain", None, None, text
        n = blocks.n_units + 1
        (a, start), (b, end) = (blocks.cut(k) for k in sorted((first % n, second % n)))
        if order % 100 < suffix_first:
            return "spm", start, end - start, b"".join([after, text[b:], before, text[:a], middle, text[a:b]])
        return "psm", start, end - start, b"".join([before, text[:a], after, text[b:], middle, text[a:b]])

    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            names, n_units, rows = batch.column(1).to_pylist(), [], []
            for first, _, body, at in batches.slices(batch.column(0)):
                points = (body & 0xC0) != 0x80
                letters = LETTERS[body]
                units = points.copy()
                units[1:] &= ~(letters[1:] & letters[:-1])
                units[at[:-1][at[:-1] < at[1:]]] = True  # a text's first letter belongs to no unit of the text before
                for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), strict=True)):
                    blocks = Blocks(units[a:b], points[a:b])
                    n_units.append(blocks.n_units)
                    rows.append(one(body[a:b].tobytes(), blocks, names[first + i]))
            form, start, size, text = zip(*rows, strict=True) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[2:], pa.array(n_units, pa.int64()), pa.array(form, pa.string()), pa.array(start, pa.int64()), pa.array(size, pa.int64()), pa.array([t.decode("utf-8", "replace") for t in text], pa.string())],
                [*batch.schema.names[2:], "n_units", "form", "prefix_chars", "middle_chars", "example"])

    return run


def to_infilling(docs: DataFrame, seed: int = 1, rate: int = RATE, suffix_first: int = SUFFIX_FIRST, sentinels: tuple[str, str, str] = SENTINELS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rearrange ``rate`` percent of the texts into examples for filling in a middle.

    Returns a row per document: the id, n_units, form, prefix_chars and middle_chars (code
    points) and example, which is, by form:

    - ``psm``: prefix, suffix and middle, each after its sentinel;
    - ``spm``, of ``suffix_first`` percent: suffix, prefix and middle;
    - ``plain``: the text as it is, with nulls for the two sizes.

    All draws follow from the seed and the id, so that a repeated job gives the same
    examples. Empty texts and those that contain a sentinel stay plain. A null text counts as
    empty and a null id as an empty one; rows with equal ids are cut by the same draws.
    """
    _check(sentinels)
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(text_column).alias("text"), F.col(id_column).cast("string").alias("name"), F.col(id_column).alias("id"))
    found = rows.mapInArrow(_rearrange(seed, rate, suffix_first, sentinels), f"id {kind}, n_units long, form string, prefix_chars long, middle_chars long, example string")
    return found.withColumnRenamed("id", id_column)


def _check(sentinels: tuple[str, str, str]) -> None:
    if len(set(sentinels)) < 3 or not all(re.fullmatch("<[^<>]+>", s) for s in sentinels):
        raise ValueError("sentinels are three different texts in angle brackets")


def restored(example: Column | str, form: Column | str, sentinels: tuple[str, str, str] = SENTINELS) -> Column:
    """The original text of an example; null if the example or its form is null."""
    _check(sentinels)
    before, after, middle = map(F.lit, sentinels)
    example, form = (F.col(c) if isinstance(c, str) else c for c in (example, form))
    between = lambda start, end: F.split_part(F.split_part(example, start, F.lit(2)), end, F.lit(1))
    return (F.when(form == "plain", example)
            .when(form == "psm", F.concat(between(before, after), F.split_part(example, middle, F.lit(2)), between(after, middle)))
            .when(form == "spm", F.concat(between(before, middle), F.split_part(example, middle, F.lit(2)), between(after, before))))


def infilling_examples(spark: SparkSession, source: str) -> DataFrame:
    """Form and cuts of every document, with digests of its example and of the text rebuilt from that."""
    found = to_infilling(spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("example", 256).alias("output_sha256"), F.sha2(restored("example", "form"), 256).alias("restored_sha256"))
