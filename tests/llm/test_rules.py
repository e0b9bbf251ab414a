"""Rule measurements against plain Python, and policies against single rules."""

import os
import random
import re
from collections import Counter

from paddock.llm import rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len({i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(3)})


def test_measurements(spark):
    r = random.Random(6)
    texts = [None, "", " \n\t", "one", "a b c", "a b c a b c", "a a a a a", "x\n\nx \nx\nx", "é|é  <b>\x0bq\x1fz\x85z", "w " * 60_000]
    texts += ["".join(r.choice(["a", "b", "É", "dd"]) + r.choice([" ", " ", "\n", " * "]) for _ in range(r.randint(1, 60))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    rows = rules.ledger(docs).orderBy("doc_id").collect()
    for t, row in zip(texts, rows, strict=True):
        assert tuple(row[m] for m in rules.MEASURES[:5]) == plain(t), t
    assert rules.ledger(docs.limit(0)).count() == 0


def test_ablation_counts_what_only_one_rule_removes(spark):
    two = rules.Policy("two", ("few_words", "capitals"))
    few, capitals = 1, 1 << list(rules.RULES).index("capitals")
    records = spark.createDataFrame([(f,) for f in [0, few, few, capitals, few | capitals, 1 << 40]], "failures long")
    got = {r.rule: tuple(r)[2:] for r in rules.ablation(records, (two,)).collect()}
    assert got == {"few_words": (6, 4, 3, 2), "capitals": (6, 4, 2, 1)}


def test_letters_bullets_and_ellipses(spark):
    text = "- one\n • 2 | three...\n* x4 5é --\nlast… \n9-\n"
    row = rules.ledger(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_letter_words, row.n_bullets, row.n_ellipses, row.n_lines) == (5, 3, 2, 5)


def test_labelled_documents(spark, tmp_path):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    verdicts = rules.rule_verdicts(spark, source, str(tmp_path))
    assert {os.path.basename(os.path.dirname(f)) for f in verdicts.inputFiles()} == {"ledger"}
    found = verdicts.join(spark.read.parquet(f"{source}/labels.parquet"), "doc_id").filter("NOT base_failed").toPandas()
    assert found[found.quality == 1].kept.mean() > 0.99 and found[found.quality == 0].kept.mean() < 0.02
    rows = {(r.version, r.rule): r for r in spark.read.parquet(f"{tmp_path}/ablation").collect()}
    removed = {r.version: r.n_removed for r in rows.values()}
    assert removed["prose-2"] - removed["prose-1"] == rows["prose-2", "few_letters"].n_only + sum(rows["prose-2", x].n_only for x in ("bullet_lines", "cut_off_lines")) > 0
    assert removed["base-1"] == verdicts.filter("base_failed").count()


def test_runs_without_python(spark):
    plan = rules.ledger(spark.createDataFrame([(1, "a")], "doc_id long, text string"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
