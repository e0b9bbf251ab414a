"""The language model against a plain dictionary version of the same formulas."""

import math
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from paddock.llm import ngrams


def words(text):
    return [w.decode() for w in (text or "").encode().lower().split()]


def plain(texts, order):
    """A function that gives the probability of a word after a tuple of words."""
    counts = {order: Counter()}
    for t in texts:
        s = ["<s>"] * (order - 1) + words(t) + ["</s>"]
        counts[order].update(tuple(s[i:i + order]) for i in range(len(s) - order + 1))
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])
    vocabulary = {w for t in texts for w in [*words(t), "</s>"]}
    discounts = {k: ngrams._discounts(*(sum(n == i for n in c.values()) for i in range(1, 5))) for k, c in counts.items()}
    after = {k: defaultdict(list) for k in counts}
    for k, c in counts.items():
        for g, n in c.items():
            after[k][g[:-1]].append(n)

    def p(word, past):
        out = 1 / (len(vocabulary) + 1)
        for k in range(1, order + 1):
            before = past[len(past) - k + 1:]
            if seen := after[k].get(before):
                n, cut = counts[k][(*before, word)], lambda n, k=k: discounts[k][min(n, 3) - 1] if n else 0
                out = (n - cut(n) + sum(map(cut, seen)) * out) / sum(seen)
        return out

    return p, vocabulary


def made_texts(n=150):
    r = random.Random(5)
    vocabulary = ["The", "a", "Éa", "of", "x1", "tion", "re", "in", "und", "der", "la"]
    return [" ".join(r.choices(vocabulary, range(1, 12), k=r.randint(0, 25))) for _ in range(n)] + [None, "", " \n", "the\x0bthe\x1fof"]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_the_plain_version(spark, order):
    texts = made_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    model = ngrams.fit(docs.filter("doc_id % 4 > 0"), order)
    p, vocabulary = plain([t for i, t in enumerate(texts) if i % 4], order)
    counts = Counter(w for i, t in enumerate(texts) if i % 4 for w in [*words(t), "</s>"])
    assert (model.tokens, model.words) == (sum(counts.values()), len(vocabulary))
    for r in ngrams.score(docs, model).collect():
        s = [*words(texts[r.doc_id]), "</s>"]
        past = ["<s>"] * (order - 1) + s
        want = sum(math.log10(p(w, tuple(past[i:i + order - 1]))) for i, w in enumerate(s))
        base = sum(math.log10((counts[w] + 0.5) / (model.tokens + 0.5 * (model.words + 1))) for w in s)
        assert (r.n_tokens, r.n_known) == (len(s), sum(counts[w] > 0 for w in s))
        assert r.score == pytest.approx(want, abs=1e-5) and r.base_score == pytest.approx(base)


def test_plain_probabilities_sum_to_one():
    p, vocabulary = plain(made_texts(), 3)
    for past in [("the", "of"), ("<s>", "<s>"), ("never", "seen")]:
        assert sum(p(w, past) for w in [*vocabulary, "unknown"]) == pytest.approx(1)


def test_two_words_of_context_count_by_default(spark):
    model = ngrams.fit(spark.createDataFrame([(1, "a x b"), (2, "c x d")], "doc_id long, text string"))
    seen, mixed = (r.score for r in ngrams.score(spark.createDataFrame([(1, "a x b"), (2, "a x d")], "doc_id long, text string"), model).orderBy("doc_id").collect())
    assert seen > mixed + 0.1


def test_empty_training_and_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string, score string")
    model = ngrams.fit(none)
    assert ngrams.score(none, model).count() == 0
    one = ngrams.score(spark.createDataFrame([(None, "new words")], "doc_id long, text string"), model).first()
    assert one.doc_id is None and one.n_tokens == 3 and one.n_known == 0 and np.isfinite(one.score)


def test_merging_holds_few_copies_of_a_bucket(tmp_path):
    words = np.random.default_rng(1).integers(1, 10**6, (400_000, 3)).astype(np.uint64)
    keys, at, (n,) = ngrams._summed(ngrams._fold(words), np.ones(len(words), np.int64))
    bucket = pa.Table.from_batches([ngrams._packed(3, keys, ngrams._gram(3), 1, words[at], n).slice(0, 1)])
    tracemalloc.start()
    try:
        ngrams._merge(str(tmp_path), 1)(bucket)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 9 * bucket["body"].nbytes


@pytest.mark.parametrize("order", [3, 4])
@pytest.mark.parametrize("often", [1, 200, 10**9])
def test_scores_do_not_depend_on_which_words_are_frequent(spark, order, often):
    texts = made_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    model = ngrams.fit(docs, order, often=often)
    p, _ = plain(texts, order)
    for r in ngrams.score(docs, model).collect():
        s = ["<s>"] * (order - 1) + [*words(texts[r.doc_id]), "</s>"]
        want = sum(math.log10(p(s[i], tuple(s[i - order + 1:i]))) for i in range(order - 1, len(s)))
        assert r.score == pytest.approx(want, abs=1e-5)


def test_few_bytes_follow_the_longest_ngrams(tmp_path):
    r = random.Random(3)
    text = pa.array([" ".join(f"w{int(r.paretovariate(0.5)) % 5000}" for _ in range(300)) for _ in range(300)])
    batch = pa.record_batch({"text": text})
    for words_of in ngrams._count_words(1)(iter([batch])):
        for i in range(words_of.num_rows):
            ngrams._number_words(str(tmp_path))(pa.Table.from_batches([words_of.slice(i, 1)]))
    sent = [pa.Table.from_batches([x.slice(i, 1)]) for x in ngrams._count(str(tmp_path), 3, 1, ngrams.OFTEN)(iter([batch])) for i in range(x.num_rows)]
    then = [ngrams._merge_any(str(tmp_path), 1)(x) for x in sent]
    assert sum(x["body"].nbytes for x in then) < 0.3 * sum(x["body"].nbytes for x in sent)
