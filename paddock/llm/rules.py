"""Quality rules as a ledger of failure bits, with versioned policies over it.

Every rule is evaluated once for each text. The ledger keeps the measurements and one
number whose bits say which rules failed. Policies are sets of bits, so changing one, comparing
two, or asking what a rule removes on its own reads only the ledger, not the texts.

All of it is made of Spark's own functions and runs without Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import scratch_path

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_letter_words", "n_bullets", "n_ellipses")

#: Rules in the order of their bits; new ones go to the end, so that stored ledgers stay valid. True: the text fails.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "2 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 2 AND 10 * n_dup_lines > 3 * n_lines",
    "capitals": "100 * n_capitals > 40 * word_chars",
    "long_words": "word_chars > 20 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "few_letters": "10 * n_letter_words < 8 * n_words",
    "bullet_lines": "10 * n_bullets > 9 * n_lines",
    "cut_off_lines": "10 * n_ellipses > 3 * n_lines",
}
#: Counted in the whole text: words with a letter, lines that begin with a bullet, and lines that end in an ellipsis.
PATTERNS = {"n_letter_words": r"\p{L}[^\x20\x09-\x0D]*", "n_bullets": r"(?md)^[ \t]*[-*•‣▪●]", "n_ellipses": r"(?md)(?:\.\.\.|…)[ \t\r]*$"}


@dataclass(frozen=True)
class Policy:
    """The rules that remove a text, under a version that reports can name."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base-1", ("few_words", "repeated_phrases"))
PROSE_1 = Policy("prose-1", tuple(RULES)[:7])
PROSE = Policy("prose-2", tuple(RULES))
POLICIES = (BASE, PROSE_1, PROSE)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it in several places."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated(words: Column) -> Column:
    """Words that lie in a run of three that the text has twice or more."""
    runs = F.transform(words, lambda word, i: F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("run"), i.alias("at")))

    def twice(ordered: Column) -> Column:
        same = lambda x, j: x["run"] == F.get(ordered, j)["run"]
        return F.transform(F.filter(ordered, lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["at"])

    def covered(starts: Column) -> Column:
        return F.aggregate(F.transform(starts, lambda at, j: F.least(F.lit(3), F.coalesce(F.get(starts, j + 1) - at, F.lit(3)))), F.lit(0), lambda total, n: total + n)

    found = _let(F.sort_array(F.slice(runs, 1, F.greatest(F.size(words) - 2, F.lit(0)))), twice)
    return _let(F.sort_array(found), covered)


def ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measure every text and evaluate every rule: the id, the measurements and ``failures``.

    Words are separated by ASCII white space. n_dup_lines counts lines with a word that
    equal an earlier one; n_lines counts all lines with a word; for the last three see PATTERNS. Runs of words are compared by a
    64-bit hash within their text. A null text counts as empty; ids may be null or repeat.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    without = lambda letters: F.length(F.translate(text, letters, ""))
    rows = docs.select(F.col(id_column), F.col(text_column).alias("text"))
    bare = F.btrim(text, F.lit(SPACES))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counted = _let(words, lambda w: F.struct(F.size(w).alias("n_words"), _repeated(w).alias("n_repeat_words")))
    lined = _let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    measured = rows.select(id_column, counted.alias("words"), lined.alias("lines"), without(SPACES).alias("word_chars"), (F.length(text) - without(SYMBOLS)).alias("n_symbols"), (F.length(text) - without(CAPITALS)).alias("n_capitals"), *(F.regexp_count(text, F.lit(pattern)).alias(m) for m, pattern in PATTERNS.items()))
    measured = measured.select(id_column, "words.*", "lines.*", "word_chars", "n_symbols", "n_capitals", *PATTERNS).select(id_column, *(F.col(m).cast("long").alias(m) for m in MEASURES))
    failures = " + ".join(f"CASE WHEN {rule} THEN {1 << bit}L ELSE 0L END" for bit, rule in enumerate(RULES.values()))
    return measured.withColumn("failures", F.expr(failures))


def store(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write the ledger of ``docs`` to a new folder and return it as read from there, so that no later step reads a text."""
    ledger(docs, id_column, text_column).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def passes(policy: Policy) -> Column:
    """Whether a ledger's row passes a policy."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(records: DataFrame, policies: tuple[Policy, ...] = POLICIES) -> DataFrame:
    """What each rule does in each policy: texts that fail it, and those that only it removes.

    Returns version, rule, n_texts, n_removed (by the policy), n_failed and n_only. Equal
    failure sets are counted first, so the rest works on at most one row for each. An empty ledger gives no rows.
    """
    sets = records.groupBy("failures").agg(F.count("*").alias("n"))
    rows = [F.struct(F.lit(p.version).alias("version"), F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).cast("long").alias("bit"), F.lit(p.mask).cast("long").alias("mask")) for p in policies for rule in p.rules]
    hit = F.col("failures").bitwiseAND(F.col("mask"))
    total = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    return sets.select("*", F.inline(F.array(*rows))).groupBy("version", "rule").agg(
        F.sum("n").alias("n_texts"), total(hit != 0).alias("n_removed"), total(hit.bitwiseAND(F.col("bit")) != 0).alias("n_failed"), total(hit == F.col("bit")).alias("n_only"))


def rule_verdicts(spark: SparkSession, source: str, path: str | None = None) -> DataFrame:
    """Measurements of all documents, and which of them the base rules and the prose policy keep.

    Writes the ledger to ``path``/ledger and what each rule does in each policy to ``path``/ablation; the verdicts are read from the ledger.
    """
    path = path or scratch_path(spark, "rules")
    records = store(spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text"), f"{path}/ledger")
    ablation(records).coalesce(1).write.parquet(f"{path}/ablation")
    return records.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", (~passes(BASE)).alias("base_failed"), (passes(BASE) & passes(PROSE)).alias("kept"), "failures")
