"""Finding and removing passages of test sets in training texts.

The words of all test items form one suffix automaton: each of its states stands for
the word sequences that end at the same places of the items. A training text is read once,
word by word, while the automaton keeps the longest match that ends at the current
word. A text's words are compared in this way with all items at once, at a cost that
doesn't depend on how many there are.

Test sets can grow too, so their items are dealt into parts of a fixed size. Every
worker builds the automaton of a part from its words, which lie in the shared folder.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import hashtables as tables
from paddock.llm import textbatch as batches

LENGTH, COVERAGE = 10, 0.5
PART_BYTES = 1_000_000  # of test items; a part's automaton takes about 100 times as much memory
SLICE_BYTES = 1_000_000
#: ASCII letters and digits, and all bytes of other characters.
TERMS = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def terms(body: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word, with A-Z in lower case, and each text's number of words."""
    starts, ends, counts = batches.word_bounds(body, at, TERMS)
    small = np.frombuffer(body.tobytes().lower(), np.uint8)
    return starts, ends, batches.hash_spans(batches.prefix_sums(small), starts, ends), counts


class SuffixAutomaton:
    """All word sequences of the items, which are lists of small numbers.

    A window is ``length`` consecutive words of an item, or the whole of a shorter
    one. Of each state, ``size`` is its longest sequence and ``link`` the state of the
    longest suffix that also ends elsewhere.
    """

    def __init__(self, items: list[list[int]], length: int):
        self.length = length
        self.next: list[dict[int, int]] = [{}]
        self.link, self.size = [-1], [0]
        ends = [self._add(item) for item in items]
        by_size = sorted(range(1, len(self.size)), key=self.size.__getitem__)
        #: The state of a match's last ``length`` words, and the longest whole shorter item that a match ends with.
        self.window, self.whole = [0] * len(self.size), [0] * len(self.size)
        for end in ends:
            if self.size[end] < length:
                self.whole[end] = end
        for state in by_size:
            above = self.link[state]
            self.whole[state] = self.whole[state] or self.whole[above]
            if self.size[state] >= length:
                self.window[state] = self.window[above] or state
        self.items: dict[int, set[int]] = {}
        for number, item in enumerate(items):
            for _, _, state in self.find(item):
                if len(item) >= length and self.size[state] >= length or state == ends[number]:
                    self.items.setdefault(state, set()).add(number)

    def _new(self, following: dict[int, int], link: int, size: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.size.append(size)
        return len(self.size) - 1

    def _add(self, item: list[int]) -> int:
        last = 0
        for word in item:
            last = self._extend(last, word)
        return last

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.size[known] == self.size[last] + 1:
            return known
        new = self._split(last, word, known) if known is not None else self._new({}, 0, self.size[last] + 1)
        if known is None:
            at = last
            while at >= 0 and word not in self.next[at]:
                self.next[at][word] = new
                at = self.link[at]
            if at >= 0:
                known = self.next[at][word]
                self.link[new] = known if self.size[known] == self.size[at] + 1 else self._split(at, word, known)
        return new

    def _split(self, at: int, word: int, known: int) -> int:
        """Give the shorter sequences of ``known``, up to those from ``at``, a state of their own."""
        shorter = self._new(dict(self.next[known]), self.link[known], self.size[at] + 1)
        self.link[known] = shorter
        while at >= 0 and self.next[at].get(word) == known:
            self.next[at][word] = shorter
            at = self.link[at]
        return shorter

    def find(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """Last word, number of words and state of every window in a text; numbers below 0 are words that no item has."""
        following, link, size, window, whole = self.next, self.link, self.size, self.window, self.whole
        state = matched = 0
        for i, word in enumerate(words):
            if word < 0:
                state = matched = 0
                continue
            while (step := following[state].get(word)) is None and state:
                state = link[state]
                matched = size[state]
            if step is None:
                continue
            state = step
            matched += 1
            if matched >= self.length:
                # the match can be shorter than its state's longest sequence, but not than the window
                yield i, self.length, window[state]
            short = whole[state if matched == size[state] else link[state]]
            while short:
                yield i, size[short], short
                short = whole[link[short]]


@lru_cache(maxsize=2)
def _part(path: str, length: int) -> tuple[np.ndarray, SuffixAutomaton, list[str | None]]:
    """The words of a part's items in ascending order of their hashes, their automaton and ids."""
    items = pq.read_table(path)
    words = items["words"].combine_chunks()
    known, numbers = np.unique(words.flatten().to_numpy(), return_inverse=True)
    cuts = np.cumsum(np.r_[0, words.value_lengths().to_numpy()]).tolist()
    return known, SuffixAutomaton([numbers[a:b].tolist() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], length), items["id"].to_pylist()


def _write_part(folder: str):
    def run(group: pa.Table) -> pa.Table:
        _, _, hashes, counts = terms(*batches.text_bytes(group["text"]))
        words = pa.ListArray.from_arrays(np.r_[0, np.cumsum(counts)].astype(np.int32), pa.array(hashes))
        items = pa.table({"id": group["id"], "words": words}).filter(pa.array(counts > 0))
        path = f"{folder}/{group['part'][0].as_py()}"
        own = f"{path}-{uuid.uuid4().hex}"
        pq.write_table(items, own)
        os.replace(own, path)  # a retried or doubled task replaces the file with an equal one
        return pa.table({"n": [items.num_rows]})

    return run


def _store(items: DataFrame, id_column: str, text_column: str) -> tuple[str, int]:
    """Write the words of the test items; returns the folder and the number of parts."""
    folder = tables.shared_folder(items.sparkSession, "test-items")
    rows = items.select(F.col(text_column).alias("text"), F.col(id_column).cast("string").alias("id")).distinct()
    parts = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    rows.withColumn("part", F.pmod(F.xxhash64("id", "text"), F.lit(parts))).groupBy("part").applyInArrow(_write_part(folder), "n long").agg(F.sum("n")).first()
    return folder, parts


def _hits(hashes: np.ndarray, counts: np.ndarray, folder: str, parts: int, length: int) -> tuple[np.ndarray, list[set[str]]]:
    """Which words of some texts lie in a window, and the ids of the items found in each text."""
    steps, ids = np.zeros(len(hashes) + 1, np.int64), [set() for _ in counts]
    cuts = np.cumsum(np.r_[0, counts]).tolist()
    for part in range(parts):
        if not os.path.exists(f"{folder}/{part}"):
            continue
        known, automaton, names = _part(f"{folder}/{part}", length)
        if not len(known):
            continue
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        words = np.where(known[at] == hashes, at, -1).tolist()
        for text, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            states = set()
            for last, size, state in automaton.find(words[a:b]):
                steps[a + last + 1 - size] += 1
                steps[a + last + 1] -= 1
                states.add(state)
            ids[text].update(names[item] for state in states for item in automaton.items[state])
    return np.cumsum(steps[:-1]) > 0, [x - {None} for x in ids]


def _without(body: bytes, starts: np.ndarray, ends: np.ndarray, hit: np.ndarray) -> bytes:
    """Cut each run of hit words, from its first to its last byte."""
    edge = np.diff(np.r_[False, hit, False].astype(np.int8))
    kept, last = [], 0
    for a, b in zip(starts[np.flatnonzero(edge == 1)].tolist(), ends[np.flatnonzero(edge == -1) - 1].tolist(), strict=True):
        kept.append(body[last:a])
        last = b
    return b"".join([*kept, body[last:]])


def _measure(folder: str, parts: int, length: int):
    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            n_words, n_hit, items = [], [], []
            for _, _, body, at in batches.slices(batch.column(0), SLICE_BYTES):
                _, _, hashes, counts = terms(body, at)
                hit, ids = _hits(hashes, counts, folder, parts, length)
                n_words += counts.tolist()
                n_hit += np.diff(np.r_[0, np.cumsum(hit)][np.r_[0, np.cumsum(counts)]]).tolist()
                items += map(sorted, ids)
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(items, pa.list_(pa.string()))], ["id", "n_words", "n_hit", "items"])

    return run


def find_test_items(docs: DataFrame, items: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Count in every text the words that also stand in a test item, ``length`` or more in a row.

    Words are runs of ASCII letters and digits and of any other non-ASCII characters,
    with A-Z in lower case. An item of fewer words is found as a whole. Returns a row per document:
    the id, n_words, n_hit and items (the ids of the items found, each once, as sorted strings).

    Null texts and items have no words. Ids may be null or repeat; an item without an id
    counts for n_hit, but isn't listed.
    """
    folder, parts = _store(items, item_column, item_text_column)
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(text_column).alias("text"), F.col(id_column).alias("id"))
    return rows.mapInArrow(_measure(folder, parts, length), f"id {kind}, n_words long, n_hit long, items array<string>").withColumnRenamed("id", id_column)


def _clean(at_text: int, folder: str, parts: int, length: int, coverage: float):
    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            texts, use = batch.column(at_text).to_pylist(), np.ones(batch.num_rows, bool)
            for first, _, body, at in batches.slices(batch.column(at_text), SLICE_BYTES):
                starts, ends, hashes, counts = terms(body, at)
                hit, _ = _hits(hashes, counts, folder, parts, length)
                cuts = np.r_[0, np.cumsum(counts)]
                for i in np.unique(np.searchsorted(cuts, np.flatnonzero(hit), "right") - 1).tolist():
                    own = slice(cuts[i], cuts[i + 1])
                    use[first + i] = hit[own].sum() <= coverage * counts[i]
                    texts[first + i] = _without(body[at[i]:at[i + 1]].tobytes(), starts[own] - at[i], ends[own] - at[i], hit[own]).decode("utf-8", "replace")
            columns = [*batch.columns[:at_text], pa.array(texts, pa.string()), *batch.columns[at_text + 1:]]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names).filter(pa.array(use))

    return run


def remove_test_items(docs: DataFrame, items: DataFrame, length: int = LENGTH, coverage: float = COVERAGE, text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` with passages of test items cut from their texts.

    A passage is what find_test_items counts, from its first to its last word. Rows with
    more than the share ``coverage`` of their words in such passages are left out. All others
    stay, those with null texts or ids too, with all their columns.
    """
    folder, parts = _store(items, item_column, item_text_column)
    return docs.mapInArrow(_clean(docs.columns.index(text_column), folder, parts, length, coverage), docs.schema)


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Words of every document that the benchmark also has, and the items that they come from."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    found = find_test_items(docs, spark.read.parquet(f"{source}/benchmark.parquet").select("item_id", "text"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
