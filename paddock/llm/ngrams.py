"""Interpolated modified Kneser-Ney language model over words.

Words are counted and numbered first, frequent ones low. Tasks then count n-grams of
word numbers locally and send them to the bucket of the n-gram's hash, so a frequent
n-gram leaves each task once. A bucket writes its counts as a sorted hash array and
passes on what the next shorter order needs: the distinct continuations of each
history, and of each suffix the number of distinct words before it. Workers
memory-map the arrays to score texts.

The longest n-grams go to the bucket of their inner words instead, unless these are
all frequent. Such a bucket has every n-gram of its histories and suffixes, so it
completes two orders at once and passes on only the words at the end.

A text's tokens are its words, with A-Z in lower case, and one end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import hashtables as tables
from paddock.llm import textbatch as batches

END = np.uint64(0x5851F42D4C957F2D)
FREQUENT = np.uint64(2**62)  # set in the numbers of frequent words
BEGIN, UNKNOWN = FREQUENT, np.uint64(2**63)  # in place of word numbers
AT_ONCE = 1_000_000  # tokens that a task counts or scores at once
BUCKET_BYTES = 8_000_000  # of text whose n-grams a task merges at once
OFTEN = 250_000  # uses from which on a word is frequent: a fifth of what a bucket holds
HISTORIES = 50  # tables of n-grams are numbered by order, those of their histories from here on
NEAR, LATER = 100, 150  # n-grams in the bucket of their inner words, and n-grams that wait for others of their order
_USES = np.dtype([("key", "<u8"), ("uses", "<u8")])
_WORD = np.dtype([("rank", "<u4"), ("uses", "<i8")])  # ranks count from 1 within a bucket, the most frequent word first
_HISTORY = np.dtype([("total", "<u8"), ("ones", "<u8"), ("twos", "<u8"), ("more", "<u8")])
_SCORES = "n_tokens long, n_known long, base_score double, score double"


def _gram(order: int) -> np.dtype:
    """An n-gram of word numbers, and its count or number of distinct words before it."""
    return np.dtype([("words", "<u8", (order,)), ("n", "<u8")])


def _past(order: int) -> np.dtype:
    """The words before an n-gram's last, how often they occur, and with how many words after them by count."""
    return np.dtype([("words", "<u8", (order - 1,)), *_HISTORY.descr])


@dataclass(frozen=True)
class Model:
    """Where a model's tables are, and its few corpus-wide numbers."""

    folder: str
    bits: int
    order: int
    often: int
    tokens: int
    words: int
    #: By order: discounts of counts 1, 2 and from 3 on; of order 1 also total and continuations by count.
    discounts: dict[int, tuple[float, float, float]]
    first: tuple[float, float, float, float]


def token_runs(column: pa.Array, at_once: int = AT_ONCE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Token hashes of runs of whole texts, and each text's number of tokens."""
    hashes, counts, size = [], [], 0
    for _, _, body, at in batches.slices(column, 250_000):
        words, n = batches.lower_word_hashes(body, at)
        tokens = np.full(len(words) + len(n), END)
        tokens[np.arange(len(words)) + np.repeat(np.arange(len(n)), n)] = words
        hashes.append(tokens)
        counts.append(n + 1)
        size += len(tokens)
        if size >= at_once:
            yield np.concatenate(hashes), np.concatenate(counts)
            hashes, counts, size = [], [], 0
    if size:
        yield np.concatenate(hashes), np.concatenate(counts)


def _with_history(tokens: np.ndarray, counts: np.ndarray, order: int) -> np.ndarray:
    """One row per token: the words before it, the farthest first, then itself."""
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(counts) - counts, counts)
    out = np.full((len(tokens), order), BEGIN)
    out[:, -1] = tokens
    for back in range(1, order):
        has = place >= back
        out[has, -1 - back] = tokens[np.flatnonzero(has) - back]
    return out


def _fold(words: np.ndarray) -> np.ndarray:
    """Hash of each row."""
    key = batches.mix(words[:, 0])
    for i in range(1, words.shape[1]):
        key = batches.pair(key, words[:, i])
    return key


def _is_near(grams: np.ndarray) -> np.ndarray:
    """Which of the longest n-grams go to the bucket of their inner words: those with one that isn't frequent."""
    return ~(grams[:, 1:-1] & FREQUENT > 0).all(1)


def _near(keys: np.ndarray, inner: np.ndarray, bits: int) -> np.ndarray:
    """The keys, with the bucket of the inner words in front."""
    rest = np.uint64(64 - bits)
    return inner >> rest << rest | keys >> np.uint64(bits)


def _summed(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct keys in ascending order, a row that has each, and the columns' sums by key."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[first], order[first], [np.add.reduceat(c[order].astype(np.int64), first) if len(first) else c[:0].astype(np.int64) for c in columns]


def _packed(table: int, keys: np.ndarray, kind: np.dtype, bits: int, *columns: np.ndarray) -> pa.RecordBatch:
    """Rows for the buckets of their keys, by first word and byte by byte: small numbers then compress to few bytes."""
    rows = np.zeros(len(keys), kind)
    for name, column in zip(kind.names, columns, strict=True):
        rows[name] = column
    rest = np.uint64(64 - bits)
    order = np.argsort(keys >> rest << rest | rows["words"][:, 0] << np.uint64(bits) >> np.uint64(bits))
    rows = rows[order]
    return tables.pack(table, keys[order], rows.view(np.uint8).reshape(-1, kind.itemsize).view(_bytes(kind))[:, 0], bits)


def _bytes(kind: np.dtype) -> np.dtype:
    return np.dtype([(f"b{i}", "u1") for i in range(kind.itemsize)])


def _unpacked(bodies: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    parts = [np.frombuffer(x.as_buffer(), np.uint8).reshape(kind.itemsize, -1).T for chunk in bodies.chunks for x in chunk]
    return np.concatenate(parts, out=np.empty((sum(map(len, parts)), kind.itemsize), np.uint8)).view(kind)[:, 0]


def _count_words(bits: int):
    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for tokens, _ in token_runs(batch.column(0)):
                keys, _, (uses,) = _summed(tokens, np.ones(len(tokens), np.int64))
                rows = np.zeros(len(keys), _USES)
                rows["key"], rows["uses"] = keys, uses
                yield tables.compressed(tables.pack(0, keys, rows, bits))

    return run


def _number_words(folder: str):
    """Write a bucket of words with their counts and ranks."""
    def run(group: pa.Table) -> pa.Table:
        rows = tables.unpack(tables.expanded(group)["body"], _USES)
        keys, _, (uses,) = _summed(rows["key"], rows["uses"])
        words = np.zeros(len(keys), _WORD)
        words["uses"] = uses
        words["rank"][np.argsort(-uses, kind="stable")] = np.arange(1, len(keys) + 1)
        tables.write_bucket(folder, "words", group["bucket"][0].as_py(), keys, words)
        return pa.table({"words": [len(keys)]})

    return run


class Words:
    """Numbers and counts of words, by their hashes."""

    def __init__(self, folder: str, bits: int, often: int = OFTEN):
        self.table, self.bits, self.often = tables.Table(folder, "words", bits, np.uint64, _WORD), bits, often

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        seen, values = self.table.find(hashes)
        number = values["rank"].astype(np.uint64) << np.uint64(self.bits) | tables.bucket_of(hashes, self.bits).astype(np.uint64)
        number[values["uses"] >= self.often] |= FREQUENT
        return np.where(seen, number, UNKNOWN), values["uses"]


def _count(folder: str, order: int, bits: int, often: int):
    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(folder, bits, often)
        for batch in found:
            for tokens, counts in token_runs(batch.column(0)):
                grams = _with_history(words.find(tokens)[0], counts, order)
                near = _is_near(grams)
                for table, some in ((order, grams[~near]), (NEAR + order, grams[near])):
                    if len(some):
                        keys = _fold(some)
                        keys, at, (n,) = _summed(_near(keys, _fold(some[:, 1:-1]), bits) if table > NEAR else keys, np.ones(len(some), np.int64))
                        yield tables.compressed(_packed(table, keys, _gram(order), bits, some[at], n))

    return run


def _merge_near(folder: str, bits: int, order: int, group: pa.Table) -> pa.RecordBatch:
    """Write a bucket of the longest n-grams, of those one word shorter and of both's histories; return the suffixes of the latter."""
    bucket, rows = group["bucket"][0].as_py(), _unpacked(group["body"], _gram(order))
    words, n = rows["words"], rows["n"]
    for k in (order, order - 1):
        inner = _fold(words[:, 1:-1] if k == order else words[:, :-1])
        keys, at, (n,) = _summed(_near(_fold(words), inner, bits), n)
        tables.write_coded(folder, f"near-grams{k}", bucket, keys, n, n, bits)
        words, inner = words[at], inner[at]
        rows = keys = at = None  # a bucket's rows are most of what a task holds
        _write_histories(folder, f"near-histories{k}", bucket, bits, *_summed(_near(_fold(words[:, :-1]), inner, bits), n, n == 1, n == 2, n > 2)[::2])
        words, n = words[:, 1:], np.ones(len(words), np.int64)
    keys, at, (n,) = _summed(_fold(words), n)
    return _packed(LATER + order - 2, keys, _gram(order - 2), bits, words[at], n)


def _write_histories(folder: str, table: str, bucket: int, bits: int, keys: np.ndarray, sums: list[np.ndarray]) -> None:
    past = np.zeros(len(keys), _HISTORY)
    for name, n in zip(_HISTORY.names, sums, strict=True):
        past[name] = n
    tables.write_coded(folder, table, bucket, keys, past, _fold(np.stack(sums, 1).astype(np.uint64)), bits)


def _merge(folder: str, bits: int):
    """Write one bucket of a table; of n-grams, return what the next shorter order needs."""
    def run(group: pa.Table) -> pa.Table:
        table, bucket = group["table"][0].as_py(), group["bucket"][0].as_py()
        if table > HISTORIES:
            rows = _unpacked(group["body"], _past(table - HISTORIES))
            keys, _, sums = _summed(_fold(rows["words"]), *(rows[x] for x in _HISTORY.names))
            _write_histories(folder, f"histories{table - HISTORIES}", bucket, bits, keys, sums)
        else:
            rows = _unpacked(group["body"], _gram(table))
            keys, at, (n,) = _summed(_fold(rows["words"]), rows["n"])
            tables.write_coded(folder, f"grams{table}", bucket, keys, n, n, bits)
            if table > 1:
                words = rows["words"][at]
                del rows, keys, at  # a bucket's rows are most of what a task holds
                past, first, sums = _summed(_fold(words[:, :-1]), n, n == 1, n == 2, n > 2)
                histories = _packed(HISTORIES + table, past, _past(table), bits, words[first, :-1], *sums)
                del past, first, sums, n
                suffix, last, (ends,) = _summed(_fold(words[:, 1:]), np.ones(len(words), np.int64))
                return pa.Table.from_batches([histories, _packed(table - 1, suffix, _gram(table - 1), bits, words[last, 1:], ends)])
        return pa.Table.from_batches([tables.pack(0, np.zeros(0, np.uint64), np.zeros(0, np.uint64), bits)])

    return run


def _merge_any(folder: str, bits: int):
    """Merge a bucket of any table."""
    def run(group: pa.Table) -> pa.Table:
        table, group = group["table"][0].as_py(), tables.expanded(group)
        if table > LATER:
            rows = _unpacked(group["body"], _gram(table - LATER))
            keys, at, (n,) = _summed(_fold(rows["words"]), rows["n"])
            sent = [_packed(table - LATER, keys, _gram(table - LATER), bits, rows["words"][at], n)]
        elif table > NEAR:
            sent = [_merge_near(folder, bits, table - NEAR, group)]
        else:
            sent = _merge(folder, bits)(group).to_batches()
        return pa.Table.from_batches([tables.compressed(x) for x in sent], group.schema)

    return run


def _counts(folder: str, order: int, bits: int, near: str = "") -> tables.Table:
    return tables.CodedTable(folder, f"{near}grams{order}", bits, np.dtype("<i8"))


def _counts_of_counts(folder: str, order: int, bits: int):
    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for bucket in batch.column(0).to_pylist():
                for k, near in [*((k, "") for k in range(order + 1)), *((k, "near-") for k in range(max(2, order - 1), order + 1))]:
                    n = _counts(folder, k, bits, near).bucket(bucket)[1][:] if k else Words(folder, bits).table.bucket(bucket)[1]["uses"]
                    few = np.bincount(np.minimum(n, 5).astype(np.int64), minlength=6)
                    yield pa.record_batch({"k": pa.array([k], pa.int32()), "total": [float(n.sum(dtype=np.float64))], "size": [len(n)]} | {f"n{i}": [int(few[i])] for i in range(1, 5)})

    return run


def _discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """Chen and Goodman's estimates; 0.5, 1 and 1.5 where a corpus is too small for them."""
    if not (n1 and n2 and n3 and n4):
        return 0.5, 1.0, 1.5
    y = n1 / (n1 + 2 * n2)
    found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return tuple(d if 0 < d < k else k / 2 for k, d in enumerate(found, 1))


def fit(docs: DataFrame, order: int = 3, text_column: str = "text", often: int = OFTEN) -> Model:
    """Count the n-grams of all texts, up to ``order`` words; a null text counts as empty.

    N-grams around words with ``often`` uses or more are spread over all tasks.
    """
    spark: SparkSession = docs.sparkSession
    texts = docs.select(F.col(text_column).alias("text"))
    folder, bits = tables.shared_folder(spark, "ngrams"), tables.bucket_bits(texts, "text", BUCKET_BYTES)
    texts.mapInArrow(_count_words(bits), tables.PACKED).groupBy("bucket").applyInArrow(_number_words(folder), "words long").agg(F.sum("words")).first()
    rows = texts.mapInArrow(_count(folder, order, bits, often), tables.PACKED)
    for _ in range(order):
        rows = rows.groupBy("table", "bucket").applyInArrow(_merge_any(folder, bits), tables.PACKED)
    rows.agg(F.count("*")).first()
    stats = spark.range(0, 2**bits, 1, min(2**bits, spark.sparkContext.defaultParallelism * 4)).mapInArrow(
        _counts_of_counts(folder, order, bits), "k int, total double, size long, n1 long, n2 long, n3 long, n4 long")
    by = {r.k: r for r in stats.groupBy("k").agg(*(F.sum(c).alias(c) for c in stats.columns[1:])).collect()}  # a row per order
    one = by[1]
    return Model(folder, bits, order, often, int(by[0].total), by[0].size, {k: _discounts(*by[k][3:]) for k in range(1, order + 1)},
                 (one.total, one.n1, one.n2, one.size - one.n1 - one.n2))


class Scorer:
    """Token probabilities from a model's memory-mapped tables."""

    def __init__(self, model: Model):
        self.model, self.words = model, Words(model.folder, model.bits, model.often)
        self.grams, self.histories = ({(k, near): tables.CodedTable(model.folder, f"{near}{name}{k}", model.bits, kind) for k in range(1, model.order + 1) for near in ("", "near-")}
                                      for name, kind in (("grams", np.dtype("<i8")), ("histories", _HISTORY)))

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Of each row's last word after the others."""
        m = self.model
        total, *by_count = m.first
        less = sum(d * n for d, n in zip(m.discounts[1], by_count, strict=True))
        found = self._discounted(1, "", _fold(grams[:, -1:]))
        p = (found + less / (m.words + 1)) / total if total else np.full(len(grams), 1 / (m.words + 1))
        for k in range(2, m.order - 1):
            p = self._longer(k, "", grams, p)
        near = _is_near(grams)
        for where, rows in (("", np.flatnonzero(~near)), ("near-", np.flatnonzero(near))):
            some, q = grams[rows], p[rows]
            for k in range(max(2, m.order - 1), m.order + 1) if len(rows) else ():
                q = self._longer(k, where, some, q)
            p[rows] = q
        return p

    def _longer(self, k: int, near: str, grams: np.ndarray, p: np.ndarray) -> np.ndarray:
        """Probabilities after k - 1 words, from those after one word less."""
        past = _fold(grams[:, -k:-1])
        keys = past, batches.pair(past, grams[:, -1])
        if near:
            inner = _fold(grams[:, 1:-1])
            keys = tuple(_near(x, inner, self.model.bits) for x in keys)
        seen, h = self.histories[k, near].find(keys[0])
        less = sum(d * h[name] for d, name in zip(self.model.discounts[k], ("ones", "twos", "more"), strict=True))
        return np.where(seen, (self._discounted(k, near, keys[1]) + less * p) / np.maximum(h["total"], 1), p)

    def _discounted(self, k: int, near: str, keys: np.ndarray) -> np.ndarray:
        n = self.grams[k, near].find(keys)[1].astype(np.float64)
        return n - np.array([0, *self.model.discounts[k]])[np.minimum(n, 3).astype(np.int64)]


def _score(model: Model):
    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in found:
            out: list[list[np.ndarray]] = [[], [], [], []]
            for tokens, counts in token_runs(batch.column(0)):
                first = np.cumsum(counts) - counts
                numbers, c = scorer.words.find(tokens)
                base = np.log10((c + 0.5) / (model.tokens + 0.5 * (model.words + 1)))
                p = np.log10(scorer.probabilities(_with_history(numbers, counts, model.order)))
                for column, value in zip(out, (counts, np.add.reduceat((c > 0).astype(np.int64), first), np.add.reduceat(base, first), np.add.reduceat(p, first)), strict=True):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *(pa.array(np.concatenate(x) if x else np.zeros(0)) for x in out)],
                                             [*batch.schema.names[1:], "n_tokens", "n_known", "base_score", "score"])

    return run


def score(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of every text under the model, with its perplexity.

    Returns the id, n_tokens (with the end), n_known (tokens seen in training),
    base_score (smoothed word frequencies alone), score and perplexity. A null
    text counts as empty, that is, as one end; rows with equal or null ids are scored each.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(text_column).alias("text"), F.col(id_column).alias("id")).mapInArrow(_score(model), f"id {kind}, {_SCORES}")
    return rows.withColumnRenamed("id", id_column).withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def held_out(doc_id: str, parts: int) -> F.Column:
    """True for about one row in ``parts``, by a checksum of its id; a null id is never held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == 1, F.lit(False))


def text_likelihoods(spark: SparkSession, source: str) -> DataFrame:
    """Score all documents by a model of four fifths of them."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    model = fit(docs.filter(~held_out("doc_id", 5)))
    return score(docs, model).select("doc_id", held_out("doc_id", 5).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score", "perplexity")
