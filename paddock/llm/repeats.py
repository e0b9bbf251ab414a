"""Removal of passages that an earlier document already has (suffix sorting to a fixed depth).

A byte is removed when it lies in a string of ``length`` bytes that also starts
in a document with a smaller id. To find those strings, suffixes are sorted,
but only through their first ``length`` bytes: most-significant-digit passes
split groups of equal prefixes further and drop suffixes that are alone, and the
groups that are left at full depth are exactly the repeated strings.

Sorting every suffix of a corpus would shuffle many times its size, so the work
is cut down first without losing any repeat. In each string of ``length`` bytes
the 20-byte piece with the smallest hash is its anchor; equal strings have equal
anchors. Three scans follow:

1. hashes of anchors go to their bucket, which keeps those of two documents or more;
2. the surroundings of these anchors (all strings that hold the anchor) go to its
   bucket, each distinct one once with its smallest document; there their suffixes are sorted;
3. every document looks up its anchors' surroundings and removes what is covered.

A passage held by a third of all documents leaves each task once. Anchors near its
edges still have other surroundings in almost every document. So that no group
grows with them, a frequent anchor has no surroundings: each string that it is the
anchor of goes to the bucket of the string's own hash, with its smallest document, and is sorted there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm import hashtables as tables
from paddock.llm import textbatch as batches

LENGTH = 50
ANCHOR = 20
SCAN_BYTES = 250_000  # arrays of this length stay in a core's cache
LOOK_UP_BYTES = 8_000_000  # text whose anchors are looked up together, since each look-up goes through all buckets
FREQUENT = 10_000  # places from which on an anchor's strings are dealt out one by one
STRING_BITS = 3  # there are up to 16 times as many strings as anchors, so they get more buckets
NO_ID = np.iinfo(np.int64).max
RESULT = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType())])
_FOUND = np.dtype([("doc", "<i8"), ("strings", "<u4")])
_ANCHOR = np.dtype([("anchor", "<u4"), ("texts", "u1"), ("places", "<u2")])


def _string(length: int) -> np.dtype:
    """A string of a frequent anchor: its hash, smallest document, whether others have it, and the bytes."""
    return np.dtype([("key", "<u8"), ("doc", "<i8"), ("shared", "u1"), ("text", "u1", (length,))])


def _around(length: int) -> np.dtype:
    """An anchor's surroundings: their hash, smallest document, whether others have them, and the bytes."""
    return np.dtype([("key", "<u8"), ("doc", "<i8"), ("anchor", "<u4"), ("left", "u1"), ("size", "u1"), ("shared", "u1"), ("text", "u1", (2 * length - ANCHOR,))])


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum over each run of ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        values, done = pick(values[:-done], values[done:]), 2 * done
    return pick(values[:len(values) - (width - done)], values[width - done:]) if width > done else values


class Anchors:
    """The anchors of a slice of texts: hash, text number, first byte and surroundings."""

    def __init__(self, body: np.ndarray, at: np.ndarray, length: int):
        width = length - ANCHOR + 1
        self.at, self.length = at, length
        self.hash, self.start = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        if len(body) >= length:
            self.sums = batches.prefix_sums(body)
            grams = batches.hash_spans(self.sums, slice(None, -ANCHOR), slice(ANCHOR, None)) | np.uint64(1)
            least = _slide(grams, width, np.minimum)
            for end in at[1:-1]:  # strings that would cross into the next text
                least[max(0, end - length + 1):end] = 0
            self.least = least
            edge = np.zeros(width - 1, np.uint64)
            self.start = np.flatnonzero(_slide(np.concatenate([edge, least, edge]), width, np.maximum) == grams)
            self.hash = batches.mix(grams[self.start])  # anchors have the smallest hashes; mixed again, they fill all buckets alike
        self.text = np.searchsorted(at, self.start, "right") - 1
        self.low = np.maximum(self.start - (length - ANCHOR), at[self.text])
        self.high = np.minimum(self.start + length, at[self.text + 1])

    def keep(self, rows: np.ndarray) -> None:
        for name in ("hash", "start", "text", "low", "high"):
            setattr(self, name, getattr(self, name)[rows])

    def keys(self) -> np.ndarray:
        """Hashes of the surroundings and of the anchor's place in them."""
        spans = batches.hash_spans(self.sums, self.low, self.high) if len(self.start) else self.hash
        return batches.pair(spans, (self.start - self.low).astype(np.uint64))

    def strings(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the strings that have one of these anchors (ascending): hash, text number and first byte."""
        if not len(hashes):
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        own = batches.mix(self.least)
        start = np.flatnonzero(_among(hashes, own))
        return batches.hash_spans(self.sums, start, start + self.length), np.searchsorted(self.at, start, "right") - 1, start


def _short(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The 32 bits after those that number the bucket. Anchors that clash here only cost time."""
    return ((hashes << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)


def _anchor_rows(length: int, bits: int, at_once: int = 2_000_000):
    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in found:
            for _, _, body, at in batches.slices(batch.column(0), SCAN_BYTES):
                a = Anchors(body, at, length)
                order = np.lexsort((a.text, a.hash))
                h, text = a.hash[order], a.text[order]
                new = np.flatnonzero(np.r_[True, (h[1:] != h[:-1]) | (text[1:] != text[:-1])]) if len(h) else np.zeros(0, np.int64)
                held.append((h[new], np.diff(np.r_[new, len(h)])))  # once for each text
                size += len(new)
                if size >= at_once:
                    yield pack(held)
                    held, size = [], 0
        if size:
            yield pack(held)

    def pack(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        h, places = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.argsort(h)
        h, places = h[order], places[order]
        first = np.flatnonzero(np.r_[True, h[1:] != h[:-1]])
        rows = np.zeros(len(first), _ANCHOR)
        rows["anchor"] = _short(h[first], bits)
        rows["texts"] = np.minimum(np.diff(np.r_[first, len(h)]), 2)  # two say that it is shared
        rows["places"] = np.minimum(np.add.reduceat(places, first), 2**16 - 1)
        return tables.pack(0, h[first], rows, bits)

    return run


def _shared_anchors(folder: str, frequent: int):
    """In one bucket: the anchors that two texts or more have, the frequent ones in a table of their own."""
    def run(group: pa.Table) -> pa.Table:
        rows = tables.unpack(group["body"], _ANCHOR)
        rows = rows[np.argsort(rows["anchor"])]
        first = np.flatnonzero(np.r_[True, rows["anchor"][1:] != rows["anchor"][:-1]])
        texts, places = (np.add.reduceat(rows[x].astype(np.int64), first) for x in ("texts", "places"))
        shared, often = texts > 1, places >= frequent
        for name, kept in ("anchors", shared & ~often), ("frequent", shared & often):
            if kept.any():
                tables.write_bucket(folder, name, group["bucket"][0].as_py(), rows["anchor"][first][kept], np.zeros(int(kept.sum()), "u1"))
        return pa.table({"n": [int(shared.sum())]})

    return run


def _frequent(folder: str, bits: int) -> np.ndarray:
    """Bucket and short hash of all frequent anchors, ascending; there is at most one for ``frequent`` places."""
    known = tables.Table(folder, "frequent", bits, np.uint32, np.dtype("u1"))
    return np.concatenate([known.bucket(b)[0].astype(np.uint64) | np.uint64(b << 32) for b in range(2**bits)])


class Places:
    """The shared anchors of a run of texts that aren't frequent, by hash, and the strings of the frequent ones."""

    def __init__(self, body: np.ndarray, at: np.ndarray, length: int, bits: int, known: tables.Table, frequent: np.ndarray):
        anchors, strings = [], []
        for first, _, part, part_at in batches.runs(body, at, SCAN_BYTES):
            a = Anchors(part, part_at, length)
            often = _among(frequent, a.hash >> np.uint64(32 - bits))
            key, text, start = a.strings(np.unique(a.hash[often]))
            strings.append((key, text + first, start + at[first]))
            a.keep(~often)
            anchors.append((a.hash, a.keys(), a.text + first, a.start + at[first], a.low + at[first], a.high + at[first]))
        self.string, self.string_text, self.string_start = (np.concatenate(x) for x in zip(*strings, strict=True))
        hashes = np.concatenate([x[0] for x in anchors])
        order = np.argsort(hashes)
        hashes = hashes[order]
        shared = known.find_sorted(hashes, _short(hashes, bits))[0]
        order, self.hash = order[shared], hashes[shared]
        self.key, self.text, self.start, self.low, self.high = (np.concatenate(x)[order] for x in list(zip(*anchors, strict=True))[1:])


def _among(ascending: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(ascending):
        return np.zeros(len(values), bool)
    return ascending[np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)] == values


def _smallest(rows: np.ndarray) -> np.ndarray:
    """Each distinct text with its key once, with its smallest document and whether others have it."""
    rows = rows[np.lexsort((rows["doc"], rows["key"]))]
    first = np.flatnonzero(np.r_[True, (rows["key"][1:] != rows["key"][:-1]) | (rows["text"][1:] != rows["text"][:-1]).any(1)])
    least = np.repeat(rows["doc"][first], np.diff(np.r_[first, len(rows)]))
    shared = np.maximum.reduceat(np.maximum(rows["shared"], rows["doc"] != least), first)
    rows = rows[first]
    rows["shared"] = shared
    return rows


def _around_rows(folder: str, length: int, bits: int, at_once: int = 250_000):
    kind = _around(length)

    def merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Each distinct surrounding once, with its smallest document, in the order of the anchors' hashes."""
        hashes, rows = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.lexsort((rows["doc"], rows["key"], hashes))
        hashes, rows = hashes[order], rows[order]
        first = np.flatnonzero(np.r_[True, (rows["key"][1:] != rows["key"][:-1]) | (hashes[1:] != hashes[:-1])])
        shared = np.maximum.reduceat(np.maximum(rows["shared"], rows["doc"] != np.repeat(rows["doc"][first], np.diff(np.r_[first, len(rows)]))), first)
        hashes, rows = hashes[first], rows[first]
        rows["shared"] = shared
        return hashes, rows

    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, often = tables.Table(folder, "anchors", bits, np.uint32, np.dtype("u1")), _frequent(folder, bits)
        held, size, strings, n_strings = [], 0, [], 0
        for batch in found:
            ids = batch.column(1).fill_null(NO_ID).to_numpy(zero_copy_only=False)
            for first, _, body, at in batches.slices(batch.column(0), LOOK_UP_BYTES):
                p = Places(body, at, length, bits, known, often)
                for i in range(0, len(p.string), at_once):
                    part = slice(i, i + at_once)
                    rows = np.zeros(len(p.string[part]), _string(length))
                    rows["key"], rows["doc"] = p.string[part], ids[first + p.string_text[part]]
                    rows["text"] = np.lib.stride_tricks.sliding_window_view(body, length)[p.string_start[part]]
                    strings.append(rows)
                    n_strings += len(rows)
                    if n_strings >= 2 * at_once:
                        strings = [_smallest(np.concatenate(strings))]
                        n_strings = len(strings[0])
                        if n_strings >= at_once:
                            yield tables.pack(1, strings[0]["key"], strings[0], bits + STRING_BITS)
                            strings, n_strings = [], 0
                for i in range(0, len(p.hash), at_once // 4):
                    part = slice(i, i + at_once // 4)
                    start, low, high = p.start[part], p.low[part], p.high[part]
                    rows = np.zeros(len(start), kind)
                    rows["key"], rows["doc"], rows["anchor"] = p.key[part], ids[first + p.text[part]], _short(p.hash[part], bits)
                    rows["left"], rows["size"] = start - low, high - low
                    place = low[:, None] + np.arange(kind["text"].shape[0])
                    rows["text"] = np.where(place < high[:, None], body[np.minimum(place, len(body) - 1)], 0)
                    held.append((p.hash[part], rows))
                    size += len(rows)
                    if size >= at_once:
                        held = [merged(held)]
                        size = len(held[0][0])
                        if size >= at_once // 2:
                            yield tables.pack(0, *held[0], bits)
                            held, size = [], 0
        if size:
            yield tables.pack(0, *merged(held), bits)
        if n_strings:
            rows = _smallest(np.concatenate(strings))
            yield tables.pack(1, rows["key"], rows, bits + STRING_BITS)

    return run


def sort_to_depth(texts: np.ndarray, row: np.ndarray, start: np.ndarray, group: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes through ``length`` bytes by passes over digits of four bytes, the first bytes first.

    Suffix i starts at byte ``start[i]`` of ``texts[row[i]]``; only those of equal
    ``group`` are compared. Returns the suffixes that equal another one to full
    depth, as positions in the input in sorted order, and their group numbers.
    """
    flat, width = texts.reshape(-1), texts.shape[1]
    left = np.arange(len(row))
    group = np.unique(group, return_inverse=True)[1].astype(np.uint64)
    for depth in range(0, length, 4):
        first = row[left] * width + start[left] + depth
        digit = np.zeros(len(left), np.uint64)
        for i in range(min(4, length - depth)):
            digit = digit << np.uint64(8) | flat[first + i]
        key = group << np.uint64(32) | digit
        order = np.argsort(key)
        key = key[order]
        new = np.r_[True, key[1:] != key[:-1]] if len(key) else np.zeros(0, bool)
        alone = new & np.r_[new[1:], True] if len(key) else new
        left, group = left[order][~alone], (np.cumsum(new) - 1)[~alone].astype(np.uint64)
    return left, group.astype(np.int64)


def _shared_strings(rows: np.ndarray, length: int) -> np.ndarray:
    """Of single strings, those that two documents or more have, with the smallest of these."""
    left, same = sort_to_depth(rows["text"], np.arange(len(rows)), np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64), length)
    if len(left):
        least, several = np.full(same.max() + 1, NO_ID), np.zeros(same.max() + 1, np.uint8)
        np.minimum.at(least, same, rows["doc"][left])
        np.maximum.at(several, same, np.maximum(rows["shared"][left], rows["doc"][left] != least[same]))
        rows["doc"][left], rows["shared"][left] = least[same], several[same]
    rows = rows[rows["shared"] > 0]
    return rows[np.unique(rows["key"], return_index=True)[1]]


def _repeated_strings(folder: str, length: int):
    """In one bucket: of each surrounding's strings, those that a smaller document has; or the shared ones of frequent anchors."""
    def run(group: pa.Table) -> pa.Table:
        if group["table"][0].as_py():
            rows = _shared_strings(tables.unpack(group["body"], _string(length)), length)
            tables.write_bucket(folder, "strings", group["bucket"][0].as_py(), rows["key"], rows["doc"])
            return pa.table({"n": [len(rows)]})
        rows = _smallest(tables.unpack(group["body"], _around(length)))
        strings = np.zeros(len(rows), np.uint32)
        _, anchor, uses = np.unique(rows["anchor"], return_inverse=True, return_counts=True)
        several = np.flatnonzero(uses[anchor] > 1)  # an anchor with one surrounding has nothing to sort
        for part in _by_anchor(several, anchor):
            n = rows["size"][part].astype(np.int64) - length + 1
            row = np.repeat(part, n)
            start = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            place = anchor[row] * 256 + rows["left"][row] - start
            left, same = sort_to_depth(rows["text"], row, start, place, length)
            if len(left):
                least = np.full(same.max() + 1, NO_ID)
                np.minimum.at(least, same, rows["doc"][row[left]])
                left = left[least[same] < rows["doc"][row[left]]]
                np.bitwise_or.at(strings, row[left], np.uint32(1) << start[left].astype(np.uint32))
        use = (rows["shared"] > 0) | (strings > 0)
        found = np.zeros(int(use.sum()), _FOUND)
        found["doc"], found["strings"] = rows["doc"][use], strings[use]
        tables.write_bucket(folder, "around", group["bucket"][0].as_py(), rows["key"][use], found)
        return pa.table({"n": [len(found)]})

    return run


def _by_anchor(rows: np.ndarray, anchor: np.ndarray, at_once: int = 30_000) -> Iterator[np.ndarray]:
    """Cut rows into parts that keep an anchor's rows together."""
    rows = rows[np.argsort(anchor[rows], kind="stable")]
    ends = np.flatnonzero(np.r_[anchor[rows][1:] != anchor[rows][:-1], True]) + 1
    first = 0
    while first < len(rows):
        last = int(ends[min(np.searchsorted(ends, first + at_once), len(ends) - 1)])
        yield rows[first:last]
        first = last


def _strip(folder: str, text_at: int, id_at: int, length: int, bits: int, as_text: bool, names: tuple[str, str]):
    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, often = tables.Table(folder, "anchors", bits, np.uint32, np.dtype("u1")), _frequent(folder, bits)
        around = tables.Table(folder, "around", bits, np.uint64, _FOUND)
        strings = tables.Table(folder, "strings", bits + STRING_BITS, np.uint64, np.dtype("<i8"))
        for batch in found:
            ids = batch.column(id_at).fill_null(NO_ID).to_numpy(zero_copy_only=False)
            sizes, removed, spans, kept = [], [], [], []
            for first, _, body, at in batches.slices(batch.column(text_at), LOOK_UP_BYTES):
                gone = _covered(Places(body, at, length, bits, known, often), around, strings, ids[first:], len(body), length)
                for a, b in zip(at[:-1], at[1:], strict=True):
                    here = gone[a:b]
                    sizes.append(b - a)
                    removed.append(int(here.sum()))
                    spans.append(int(here[:1].sum() + (here[1:] & ~here[:-1]).sum()) if removed[-1] else 0)
                    rest = (body[a:b][~here] if removed[-1] else body[a:b]).tobytes()
                    kept.append(rest.decode("utf-8", "ignore") if as_text else rest)
            told = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (sizes, removed, spans)], ["n_bytes", "n_removed", "n_spans"])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(kept, pa.string() if as_text else pa.binary()), told], [*batch.schema.names, *names])

    return run


def _covered(p: Places, around: tables.Table, strings: tables.Table, ids: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which bytes of a run of texts lie in a string that a smaller document has."""
    steps = np.zeros(size + 1, np.int32)
    if len(p.string):
        there, least = strings.find(p.string)
        begin = p.string_start[there & (least < ids[p.string_text])]
        np.add.at(steps, begin, 1)
        np.add.at(steps, begin + length, -1)
    if len(p.hash):
        there, found = around.find_sorted(p.hash, p.key)
        own = ids[p.text]
        whole = there & (found["doc"] < own)
        np.add.at(steps, p.low[whole], 1)
        np.add.at(steps, p.high[whole], -1)
        some = np.flatnonzero(there & (found["doc"] == own) & (found["strings"] > 0))
        which, start = np.nonzero(found["strings"][some][:, None] >> np.arange(length - ANCHOR + 1, dtype=np.uint32) & np.uint32(1))
        begin = p.low[some][which] + start
        np.add.at(steps, begin, 1)
        np.add.at(steps, begin + length, -1)
    return np.cumsum(steps[:-1], out=steps[:-1]) > 0


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text", as_text: bool = False, frequent: int = FREQUENT, names: tuple[str, str] = ("kept", "repeats")) -> DataFrame:
    """Remove from each text what a document with a smaller id already has in a string of ``length`` bytes.

    Returns the columns of ``docs`` with ``kept`` (the remaining bytes; with
    ``as_text`` a string, without characters of which only a part remains) and
    ``repeats`` (n_bytes, n_removed and n_spans, the number of removed runs).
    ``names`` are those of the two; columns of ``docs`` that have them are replaced.

    A null text counts as empty, and texts shorter than ``length`` are kept whole.
    A null id counts as the largest. Rows with the same id don't remove anything
    from each other. ``length`` is from 21 to 51 bytes. ``frequent`` only says how the
    work is dealt out: from so many places on, an anchor's strings go to several tasks.
    """
    if not ANCHOR < length <= ANCHOR + 31:
        raise ValueError(f"length must be from {ANCHOR + 1} to {ANCHOR + 31}")
    spark: SparkSession = docs.sparkSession
    docs = docs.drop(*names)
    folder, bits = tables.shared_folder(spark, "repeats"), tables.bucket_bits(docs, text_column)
    texts = docs.select(F.col(text_column).alias("text"), F.col(id_column).cast("long").alias("id"))
    (texts.select("text").mapInArrow(_anchor_rows(length, bits), tables.PACKED)
        .groupBy("bucket").applyInArrow(_shared_anchors(folder, frequent), "n long").agg(F.sum("n")).first())
    (texts.mapInArrow(_around_rows(folder, length, bits), tables.PACKED)
        .groupBy("table", "bucket").applyInArrow(_repeated_strings(folder, length), "n long").agg(F.sum("n")).first())
    out = T.StructType([*docs.schema.fields, T.StructField(names[0], T.StringType() if as_text else T.BinaryType()), T.StructField(names[1], RESULT)])
    at = docs.columns.index
    return docs.mapInArrow(_strip(folder, at(text_column), at(id_column), length, bits, as_text, names), out)


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """What passages of 50 bytes or more, already in an earlier document, take from each document."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    found = remove_repeats(docs)
    return found.select("doc_id", "repeats.*", F.sha2("kept", 256).alias("kept_sha256"))
