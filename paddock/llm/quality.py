"""Quality classifier: a linear support vector machine on naive Bayes features.

Features are n-grams that a text has or has not: its words, and runs of one to three
word shapes (letter case, marks, digits, length, and whether the word before is the same),
which carry over to words that training never saw. Each is scaled by its log-count ratio
between the classes; then dual coordinate descent fits a hinge-loss model.

The model is fitted in one task on a bounded sample of labelled rows; texts are scored
where they are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm import textbatch as batches
from paddock.llm.ngrams import held_out

#: Labelled rows of each class that a model is fitted on, at most.
PER_CLASS = 8_000
FEATURES = 1 << 18
ROUNDS, COST, BLEND = 12, 1.0, 0.25

_KIND = np.zeros(256, np.int64)  # counts of capitals, marks and digits in one number
_KIND[65:91] = 1
_KIND[[b for b in range(33, 127) if not chr(b).isalnum()]] = 1 << 20
_KIND[48:58] = 1 << 40


@dataclass(frozen=True)
class Model:
    """Weights by feature; ``scale`` and ``shift`` turn a margin into log odds."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    scale: float
    shift: float


def _shapes(body: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A number for each word that tells its shape."""
    sums = np.r_[0, np.cumsum(_KIND[body])]
    kinds, size = sums[ends] - sums[starts], ends - starts
    capitals, marks, digits = kinds & 0xFFFFF, kinds >> 20 & 0xFFFFF, kinds >> 40
    letters = size - marks - digits
    case = np.where(capitals == 0, 0, np.where(capitals * 2 > letters, np.where(letters > 1, 3, 2), 1))
    same = np.zeros(len(words), np.int64)
    same[1:] = words[1:] == words[:-1]
    same[first] = 0
    last = np.where(_KIND[body[ends - 1]] == 1 << 20, body[ends - 1], 0)
    return (((case * 4 + np.minimum(marks, 3)) * 2 + (digits > 0)) * 4 + np.digitize(letters, (1, 4, 15))) * 512 + same * 256 + last


def text_features(body: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of text number and feature, each once, in ascending order."""
    starts, ends, counts = batches.word_bounds(body, at)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    words = batches.hash_spans(batches.prefix_sums(body), starts, ends)
    text = np.repeat(np.arange(len(counts)), counts)
    shapes = _shapes(body, starts, ends, words, np.flatnonzero(np.r_[True, text[1:] != text[:-1]])).astype(np.uint64)
    grams, texts = [words, batches.mix(shapes + np.uint64(1))], [text, text]
    for n in (1, 2):
        grams.append(batches.pair(grams[-1][:-1], shapes[n:]))
        texts.append(np.where(text[n:] == text[:-n], text[n:], -1))
    keys = np.unique(np.concatenate(texts) * FEATURES + (np.concatenate(grams) >> np.uint64(46)).astype(np.int64))
    keys = keys[keys >= 0]
    return keys // FEATURES, keys % FEATURES


def _sample_features(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in found:
        for first, last, body, at in batches.slices(batch.column(0), 250_000):
            text, feature = text_features(body, at)
            offsets = np.searchsorted(text, np.arange(last - first + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, last - first), pa.ListArray.from_arrays(pa.array(offsets), pa.array(feature.astype(np.int32)))], ["label", "features"])


def _descend(rows: list[np.ndarray], values: list[np.ndarray], label: np.ndarray, cost: np.ndarray) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the hinge loss; labels are 1 and -1, and the bias is one more feature."""
    weights, bias, dual, order = np.zeros(FEATURES), 0.0, np.zeros(len(rows)), np.random.default_rng(7)
    for _ in range(ROUNDS):
        for i in order.permutation(len(rows)):
            x, v, y = rows[i], values[i], label[i]
            gradient = y * (weights[x] @ v + bias) - 1
            new = min(max(dual[i] - gradient / 2, 0.0), cost[i])  # rows have length 1, and the bias adds 1
            if change := (new - dual[i]) * y:
                weights[x] += change * v
                bias += change
                dual[i] = new
    return weights, bias


def _calibrate(margin: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the class on the margin, by Newton's method with a small ridge."""
    x, b = np.stack([margin, np.ones(len(margin))], 1), np.array([1.0, 0.0])
    target = np.where(good, 1 - 1 / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        b -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (weight * (p - target)) + 1e-3 * (b - [1, 0]))
    return float(b[0]), float(b[1])


def fit_rows(features: list[np.ndarray], good: np.ndarray, totals: tuple[int, int]) -> Model:
    """Fit a model; ``totals`` are the numbers of bad and good rows that the sample stands for."""
    if good.all() or not good.any():  # one class, or no rows: the same score for every text
        return Model(np.zeros(FEATURES, np.float32), np.zeros(FEATURES, np.float32), 0.0, 0.0, 0.0 if not len(good) else 4.0 if good.all() else -4.0)
    counts = [np.bincount(np.concatenate([x for x, g in zip(features, good, strict=True) if g == side] or [[]]).astype(np.int64), minlength=FEATURES) + 1.0 for side in (False, True)]
    ratios = np.log(counts[1] / (good.sum() + 2)) - np.log(counts[0] / ((~good).sum() + 2))
    values = [v / max(np.sqrt(v @ v), 1e-9) for v in (ratios[x] for x in features)]
    weights, bias = _descend(features, values, np.where(good, 1.0, -1.0), np.full(len(good), COST))
    weights = BLEND * np.abs(weights).mean() + (1 - BLEND) * weights  # towards plain naive Bayes
    margin = np.array([weights[x] @ v for x, v in zip(features, values, strict=True)]) + bias
    share = np.where(good, totals[1] / good.sum(), totals[0] / (~good).sum())
    return Model(ratios.astype(np.float32), weights.astype(np.float32), bias, *_calibrate(margin, good, share / share.mean()))


def _fit_task(totals: tuple[int, int]):
    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(found), pa.schema([("label", pa.int32()), ("features", pa.list_(pa.int32()))])).sort_by("label")
        features = [x.values.to_numpy() for x in rows["features"]]
        order = sorted(range(len(features)), key=lambda i: (rows["label"][i].as_py(), features[i].tobytes()))  # the same model however rows arrive
        m = fit_rows([features[i] for i in order], np.array([rows["label"][i].as_py() for i in order], np.int64) == 1, totals)
        yield pa.record_batch({"ratios": [m.ratios.tobytes()], "weights": [m.weights.tobytes()], "numbers": [[m.bias, m.scale, m.shift]]})

    return run


def fit(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> Model:
    """Fit a model on at most ``per_class`` labelled rows of each class (1 good, 0 bad), chosen by a hash of their id.

    Rows without a label or id are left out; an id with several labels counts with the smallest.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).filter("id IS NOT NULL AND label IN (0, 1)").groupBy("id").agg(F.min("label").alias("label"))
    sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = [known.filter(F.col("label") == side).orderBy(F.xxhash64("id"), "id").limit(per_class) for side in (0, 1)]
    sample = docs.select(F.col(text_column).alias("text"), F.col(id_column).alias("id")).join(F.broadcast(chosen[0].union(chosen[1])), "id")  # 2 * per_class small rows
    features = sample.select("text", "label").mapInArrow(_sample_features, "label int, features array<int>")
    found = features.repartition(1).mapInArrow(_fit_task((sizes.get(0, 0), sizes.get(1, 0))), "ratios binary, weights binary, numbers array<double>").first()
    return Model(np.frombuffer(bytes(found.ratios), np.float32), np.frombuffer(bytes(found.weights), np.float32), *found.numbers)


def text_scores(model: Model, column: pa.Array) -> np.ndarray:
    """Each text's probability of being good."""
    out = [np.zeros(0)]
    for first, last, body, at in batches.slices(column, 250_000):
        text, feature = text_features(body, at)
        ratio, n = model.ratios[feature].astype(np.float64), last - first
        length = np.sqrt(np.bincount(text, ratio**2, n))
        margin = np.bincount(text, ratio * model.weights[feature], n) / np.maximum(length, 1e-9) + model.bias
        out.append(1 / (1 + np.exp(-np.clip(model.scale * margin + model.shift, -500, 500))))
    return np.concatenate(out)


def score(docs: DataFrame, model: Model, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """Add to each row the probability that its text is good. A null text counts as empty; a column of that name is replaced."""
    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(text_scores(model, batch.column(at)))], [*batch.schema.names, score_column])

    docs = docs.drop(score_column)
    at = docs.columns.index(text_column)
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(score_column, T.DoubleType())]))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score all documents by a model of the labels of two thirds of them."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    model = fit(docs, spark.read.parquet(f"{source}/labels.parquet").filter(~held_out("doc_id", 3)))
    scored = score(docs, model)
    return scored.select("doc_id", held_out("doc_id", 3).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
