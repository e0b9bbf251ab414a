"""Licence detection by ordered signature rules.

One pass finds which rules' keywords a text contains; most texts have none. The
rules of those keywords run, and overlapping findings are settled in order of priority,
then length: one that lies within a finding already taken is dropped, so that a lesser
general public licence isn't also reported as a general one.
"""

from __future__ import annotations

import re
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import textbatch as batches
from paddock.llm.license_rules import RULES

#: Phrases whose places are counted, and the label that each always gives.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
CERTAINTY = {4: 1.0, 3: 0.95, 2: 0.8, 1: 0.5}
FOUND = "n_words long, places array<struct<label string, word long>>, findings array<struct<label string, word long, n_words long, priority int>>"

#: ASCII letters and digits in lower case, other ASCII as spaces; bytes of other characters stay.
_WORDS = bytes(b | 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


@lru_cache(maxsize=4)
def _prepared(rules: str, phrases: tuple[tuple[str, str], ...]) -> tuple[ahocorasick.Automaton, dict[str, list[tuple[str, int, re.Pattern]]]]:
    by_keyword: dict[str, list] = {phrase: [] for phrase, _ in phrases}
    for line in filter(None, map(str.strip, rules.splitlines())):
        label, keyword, priority, pattern = line.split(" | ", 3)
        by_keyword.setdefault(keyword, []).append((label, int(priority), re.compile(f"(?<= )(?:{pattern})(?= )")))
    found = ahocorasick.Automaton()
    for keyword in by_keyword:
        found.add_word(keyword, keyword)
    found.make_automaton()
    return found, by_keyword


def _places(text: str, phrase: str) -> list[int]:
    """Word numbers at which a phrase starts, in a text with a space before and after each word."""
    out, word, last, at = [], 0, 0, text.find(f" {phrase} ")
    while at >= 0:
        word += text.count(" ", last, at)
        out.append(word)
        last, at = at, text.find(f" {phrase} ", at + 1)
    return out


def _settle(findings: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Of findings (priority, start, end, label), those that don't lie within one that comes first."""
    taken: list[tuple[int, int, int, str]] = []
    reach: list[tuple[int, int]] = []  # taken spans without contained ones, by start and so by end
    for finding in sorted(findings, key=lambda f: (-f[0], f[1] - f[2], f[1], f[3])):
        _, start, end, _ = finding
        at = bisect_right(reach, (start, 1 << 62))
        if at and reach[at - 1][1] >= end:
            continue
        taken.append(finding)
        while at < len(reach) and reach[at][1] <= end:
            reach.pop(at)
        insort(reach, (start, end))
    return sorted(taken, key=lambda f: (f[1], f[2], f[3]))


def find_licenses(words: str, rules: str = RULES, phrases: tuple[tuple[str, str], ...] = tuple(PHRASES.items())) -> tuple[list[tuple[str, int]], list[tuple[str, int, int, int]]]:
    """Places of the phrases, and settled findings (label, first word, number of words, priority).

    ``words`` are in lower case, with one space between.
    """
    keywords, by_keyword = _prepared(rules, phrases)
    present = {k for _, k in keywords.iter(words)}
    if not present:
        return [], []
    text = f" {words} "
    places = sorted(((label, at) for phrase, label in phrases if phrase in present for at in _places(text, phrase)), key=lambda p: (p[1], p[0]))
    spans = _settle([(priority, m.start(), m.end(), label) for k in present for label, priority, pattern in by_keyword[k] for m in pattern.finditer(text)])
    out, at, word = [], 0, 0
    for priority, start, end, label in spans:
        word += text.count(" ", at, start - 1)
        at = start - 1
        out.append((label, word, text.count(" ", start, end) + 1, priority))
    return places, out


def _scan(rules: str, phrases: tuple[tuple[str, str], ...]):
    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keywords, _ = _prepared(rules, phrases)
        for batch in found:
            counts, places, findings = [], [], []
            for _, _, body, at in batches.slices(batch.column(0), 1_000_000):
                body = body.tobytes().translate(_WORDS)
                for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
                    words = body[a:b].split()
                    text = b" ".join(words).decode("latin-1")
                    counts.append(len(words))
                    hits = find_licenses(text, rules, phrases) if next(keywords.iter(text), None) else ([], [])
                    places.append([{"label": x, "word": n} for x, n in hits[0]])
                    findings.append([{"label": x, "word": n, "n_words": k, "priority": p} for x, n, k, p in hits[1]])
            place = pa.struct([("label", pa.string()), ("word", pa.int64())])
            finding = pa.struct([*place, ("n_words", pa.int64()), ("priority", pa.int32())])
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(np.array(counts, np.int64)), pa.array(places, pa.list_(place)), pa.array(findings, pa.list_(finding))], ["id", "n_words", "places", "findings"])

    return run


def scan(docs: DataFrame, rules: str = RULES, phrases: dict[str, str] = PHRASES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licences that each text names or quotes.

    Words are runs of ASCII letters and digits and of any other non-ASCII characters, with
    A-Z in lower case. Returns a row per document: the id, n_words, places of ``phrases`` and
    findings of ``rules``. A null text counts as empty; ids may be null or repeat.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(text_column).alias("text"), F.col(id_column).alias("id"))
    return rows.mapInArrow(_scan(rules, tuple(phrases.items())), f"id {kind}, {FOUND}").withColumnRenamed("id", id_column)


def license_labels(spark: SparkSession, source: str) -> DataFrame:
    """Licence labels of all documents, with the places of the most common phrases."""
    found = scan(spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    certainty = F.create_map(*(F.lit(x) for pair in CERTAINTY.items() for x in pair))
    best = F.array_max(F.transform("findings.priority", lambda p: certainty[p]))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places.word").alias("first_word"), F.array_max("places.word").alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"), joined(F.concat("places.label", "findings.label")).alias("labels"),
        F.when(F.size("places") > 0, F.lit(1.0)).otherwise(F.coalesce(best, F.lit(0.0))).alias("score"))
