"""SimHash groups and the trie join against plain loops over all pairs."""

import random

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from paddock.llm import simhash
from paddock.llm.components import components


def plain_fingerprint(text):
    words = [w.decode() for w in (text or "").encode().lower().split()]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(links, ids):
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(least[a], least[b])
            changed |= least[a] != m or least[b] != m
            least[a] = least[b] = m
    return least


def test_groups_equal_all_pairs(spark):
    r = random.Random(8)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [r.choices(vocabulary, k=r.choice([0, 1, 2, 3, 40, 200])) for _ in range(60)]
    for t in [x for x in texts if len(x) > 100]:
        for _ in range(6):
            copy = list(t)
            copy[r.randrange(len(copy))] = r.choice(vocabulary)
            texts.append(copy)
    rows = [(3 * i % 1009, " ".join(t).title()) for i, t in enumerate(texts)] + [(2000, None), (2001, " \n"), (2002, rows_text := "one two three four"), (2002, rows_text), (None, "alone here")]
    prints = {(i, t): plain_fingerprint(t) for i, t in rows}
    ids = [i for i, _ in rows if i is not None]
    links = [(a, b) for (a, s), x in prints.items() for (b, t), y in prints.items() if None not in (a, b) and bin(x ^ y).count("1") <= 3]
    least = plain_groups(links, ids) | {None: None}
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert len(set(least.values())) < len(ids) - 20
    assert sorted(map(str, got)) == sorted(str(type(got[0])(doc_id=i, fingerprint=f"{prints[i, t]:016x}", component_id=least[i])) for i, t in rows)


def kept(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone_id int").repartition(3)
    left = simhash.keep_one_of_each(docs)
    assert left.columns == docs.columns
    return sorted((r.doc_id or 0, r.text or "") for r in left.collect())


def made_texts():
    """Two texts, each with a copy in capitals."""
    r = random.Random(4)
    long = [" ".join(r.choices([f"w{i}" for i in range(300)], k=400)) for _ in range(2)]
    return [(t, t.upper()) for t in long]


def test_missing_ids_link_nothing(spark):
    (a, near_a), (b, near_b) = made_texts()
    rows = [(5, a, 1), (None, near_a, 1), (9, b, 1), (None, near_b, 1), (None, "alone", 1), (None, None, 1)]
    groups = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, n int")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in groups) == [(0, 0), (0, 0), (0, 5), (0, 9), (5, 5), (9, 9)]
    assert kept(spark, rows) == [(0, ""), (0, "alone"), (5, a), (9, b)]


def test_an_id_on_two_texts_links_nothing(spark):
    (a, near_a), (b, near_b) = made_texts()
    rows = [(5, a, 1), (7, near_a, 1), (9, b, 1), (7, near_b, 1), (7, near_b, 1)]
    assert kept(spark, rows) == sorted([(5, a), (7, near_b), (7, near_b)])


def test_empty_table(spark):
    assert simhash.keep_one_of_each(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string, id int, fingerprint int")).count() == 0


@settings(max_examples=80, deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1), max_size=12), st.lists(st.tuples(st.integers(0, 11), st.integers(0, 63), st.integers(0, 63)), max_size=40), st.sampled_from([0, 8]))
def test_trie_join_finds_all_near_pairs(seeds, changes, shared):
    values = set(seeds) | {seeds[k] ^ (1 << a) ^ (1 << b) for k, a, b in changes if k < len(seeds)}
    values = np.array(sorted(values), np.uint64)
    got = sorted(tuple(sorted(p)) for i, j in simhash.linked_leaves(values, 3, shared) for p in zip(i.tolist(), j.tolist(), strict=True))
    v = values.tolist()
    assert got == [(i, j) for i in range(len(v)) for j in range(i + 1, len(v)) if bin(v[i] ^ v[j]).count("1") <= 3 and (not shared or v[i] >> 56 == v[j] >> 56)]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, 500 + i) for i in range(1, 300)] + [(7, 7)]
    got = {r.a: r.b for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {500 + i: 500 for i in range(1, 300)}
