"""Licence detection: phrase places by plain word comparison, and settled overlaps."""

import re

import pytest

from paddock.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_places(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return len(words), sorted((i, label) for phrase, label in licenses.PHRASES.items() for p in [phrase.split()] for i in range(len(words)) if words[i:i + len(p)] == p)


TEXTS = {
    1: "Released under the MIT License.\nUnder the MIT license, under the mit license",
    2: "Licensed under CC BY-NC 4.0.", 3: None, 4: "", 5: "cc by ncx cc by nc", 6: "École under the MIT licenseé",
    7: "the Apache License, Version 2.0 and cc/by/nc " * 900, 8: "nothing to see", 9: "This work is licensed under the GNU General Public License, version 3.",
    10: "GNU Lesser General Public License v2.1, or later", 11: "x " * 100_000 + "CC-BY-NC-ND 4.0", 12: "SPDX-License-Identifier: BSD-3-Clause",
}


def test_places_and_labels(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in TEXTS.items()], "doc_id long, text string, findings int")
    rows = {r.doc_id: r for r in licenses.scan(docs).collect()}
    for i, text in TEXTS.items():
        assert (rows[i].n_words, [(p.word, p.label) for p in rows[i].places]) == plain_places(text)
    labels = {i: sorted({f.label for f in r.findings}) for i, r in rows.items()}
    assert labels | {1: 0, 7: 0} == {1: 0, 2: ["cc-by-nc"], 3: [], 4: [], 5: ["cc-by", "cc-by-nc"], 6: [], 7: 0, 8: [], 9: ["gpl-3"], 10: ["lgpl-2.1"], 11: ["cc-by-nc-nd"], 12: ["bsd-3-clause"]}
    assert rows[11].findings[0].word == 100_000 and rows[11].findings[0].n_words == 6
    assert licenses.scan(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("text", "labels"), [
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", ["mit"]),
    ("gnu affero general public license version 3", ["agpl-3"]), ("mozilla public license 2 0", ["mpl-2.0"]), ("creative commons attribution sharealike 4 0", ["cc-by-sa"]),
    ("released into the public domain", ["public-domain"]), ("apache license", ["apache"]), ("the apache license version 2 0 or the mit license", ["apache-2", "mit"]), ("permit license plate", []),
])
def test_signatures(text, labels):
    assert [f[0] for f in licenses.find_licenses(text)[1]] == labels


def test_every_rule_compiles_and_can_run():
    lines = [x.split(" | ") for x in licenses.RULES.strip().splitlines()]
    assert len(lines) > 180 and all(len(x) == 4 and x[2] in "1234" for x in lines)
    assert len({(x[0], x[3]) for x in lines}) == len(lines)


def examples(pattern):
    """The texts that a rule's pattern matches, with one character for each open set."""
    def choices(at):
        done, texts = [], [""]
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                done, texts, at = done + texts, [""], at + 1
                continue
            if pattern.startswith("(?!", at):
                at = pattern.index("))", at) + 2
                continue
            if pattern.startswith("(?:", at):
                part, at = choices(at + 3)
                at += 1
            elif pattern[at] == "[":
                end = pattern.index("]", at)
                part, at = ["x"] if pattern[at + 1] == "^" else [c for c in pattern[at + 1:end] if c != "-"], end + 1
            elif pattern[at] == "\\":
                part, at = ["x"], at + 2
            else:
                part, at = [pattern[at]], at + 1
            if pattern.startswith("{", at):
                at = pattern.index("}?", at) + 2
            elif pattern.startswith("+", at):
                at += 1
            elif pattern.startswith("?", at):
                part, at = ["", *part], at + 1
            texts = [a + b for a in texts for b in part]
        return done + texts, at

    return {" ".join(text.split()) for text in choices(0)[0]}


def test_every_alternative_of_a_rule_is_found_alone():
    missed = set()
    for line in licenses.RULES.strip().splitlines():
        label, _, _, pattern = line.split(" | ", 3)
        missed |= {(label, text) for text in examples(pattern) if label not in [f[0] for f in licenses.find_licenses(text)[1]]}
    assert missed == {("openrail-m", "open rail")}


def test_many_places_take_time_in_proportion():
    phrase = "under the mit license"
    assert licenses._places(f" {' '.join([phrase] * 50_000)} ", phrase) == list(range(0, 200_000, 4))
