"""Periodic runs of words, found once for each phrase that texts share.

A run is a stretch of words that repeats with a period, such as a menu scraped
again and again. Re-Pair first compresses a slice of texts into a grammar: the
most frequent pair of neighbouring symbols becomes a new symbol, until no pair
occurs twice; what is left of each text is then joined in pairs to one symbol.

Every run lies in the expansion of some symbol and crosses the boundary between
its two halves. So runs are looked for at one boundary per symbol, however often
the symbol occurs, and then copied to all its places. A run that goes on beyond a
symbol is found whole in a larger one; of the intervals with one period only
those that lie in no other are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm import textbatch as batches

LENGTH, REPEATS = 6, 4
SLICE_BYTES = 250_000
AT_ONCE = 2_000_000  # places that are compared at once
SLOT_BITS, SCATTER = 17, np.uint64(0x9E3779B97F4A7C15)
#: Hashes are taken modulo two primes, as sums modulo a power of two can be equal for regular sequences.
PRIMES = (np.uint64(2**31 - 1), np.uint64(2**31 - 19))
_RUN = T.StructType([T.StructField(x, T.LongType()) for x in ("start", "length", "period")])


def _each(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For counts (2, 3): rows 0 0 1 1 1, and numbers within each row 0 1 0 1 2."""
    row = np.repeat(np.arange(len(counts)), counts)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)


def _disjoint(rank: np.ndarray) -> np.ndarray:
    """Places of the pairs to replace: the highest rank first, then those that don't overlap with one taken."""
    rank = np.r_[0, rank, 0]
    taken = []
    at = np.flatnonzero(rank)
    while len(at):
        best = at[(rank[at] > rank[at - 1]) & (rank[at] > rank[at + 1])]
        taken.append(best)
        rank[best - 1] = rank[best] = rank[best + 1] = 0
        at = at[rank[at] > 0]
    return np.sort(np.concatenate(taken)) - 1 if taken else at


class Grammar:
    """Re-Pair rules over the words of some texts. Symbols below ``n_words`` are words.

    Symbol ``n_words + i`` stands for ``left[i]`` and ``right[i]``. ``sizes`` has every
    symbol's number of words, ``example`` the first word of one place of each rule,
    ``rounds`` the first rule of each round, and ``roots`` one symbol for each text
    that has words.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        self.n_words = self.n_symbols = int(words.max()) + 1 if len(words) else 0
        room = len(words)  # there are fewer rules than words
        self.sizes, self.rounds = np.ones(self.n_words + room, np.int64), [0]
        self.left, self.right, self.example = np.empty((3, room), np.int64)
        self.symbols, self.at = words.astype(np.int64), np.arange(len(words))
        self.text = np.repeat(np.arange(len(counts)), counts)
        while len(self.symbols) > 1:
            keys = self._keys()
            slots = (keys.view(np.uint64) * SCATTER >> np.uint64(64 - SLOT_BITS)).view(np.int64)
            shared = np.bincount(slots, minlength=1 << SLOT_BITS) > 1  # a pair that is alone in its slot occurs once
            often = np.flatnonzero(shared[slots] & (self.text[1:] == self.text[:-1]))
            pairs, which, uses = np.unique(keys[often], return_inverse=True, return_counts=True)
            top = int(uses.max(initial=0))
            if top < 2:
                break
            use = uses[which] >= max(2, (top + 1) // 2)  # a round takes pairs of similar frequency
            rank = np.zeros(len(keys), np.int64)
            rank[often[use]] = (uses * (len(pairs) + 1) + np.arange(len(pairs)) + 1)[which[use]]
            same = often[use]
            same = same[(rank[same] == rank[same - 1]) & (same > 0)]
            if len(same):  # in w w w w, every second pair
                new = np.flatnonzero(np.diff(same, prepend=-2) > 1)
                rank[same[_each(np.diff(np.r_[new, len(same)]))[1] % 2 == 0]] = 0
            self._replace(_disjoint(rank))
        while (inside := self.text[1:] == self.text[:-1]).any():
            n = np.diff(np.flatnonzero(np.r_[True, ~inside, True]))
            row, number = _each(n)
            self._replace(np.flatnonzero((number % 2 == 0) & (number + 1 < n[row])), shared=False)
        self.roots = self.symbols
        self.left, self.right, self.example = (x[:self.rounds[-1]] for x in (self.left, self.right, self.example))
        self.sizes = self.sizes[:self.n_symbols]

    def _keys(self) -> np.ndarray:
        return self.symbols[:-1] * self.n_symbols + self.symbols[1:]

    def _replace(self, places: np.ndarray, shared: bool = True) -> None:
        first = which = np.arange(len(places))
        if shared:
            _, first, which = np.unique(self._keys()[places], return_index=True, return_inverse=True)
        rules = slice(self.rounds[-1], self.rounds[-1] + len(first))
        first = places[first]
        self.left[rules], self.right[rules], self.example[rules] = self.symbols[first], self.symbols[first + 1], self.at[first]
        self.sizes[self.n_symbols:self.n_symbols + len(first)] = self.sizes[self.left[rules]] + self.sizes[self.right[rules]]
        keep = np.ones(len(self.symbols), bool)
        keep[places + 1] = False
        self.symbols[places] = self.n_symbols + which
        self.symbols, self.at, self.text = self.symbols[keep], self.at[keep], self.text[keep]
        self.rounds.append(rules.stop)
        self.n_symbols += len(first)


class Stretches:
    """Compares stretches of a word sequence by hashes of its beginnings."""

    def __init__(self, words: np.ndarray):
        value = (batches.mix(words.astype(np.uint64) + np.uint64(1)) >> np.uint64(34)) + np.uint64(1)
        self.powers, self.sums = [], []
        for prime, base in zip(PRIMES, (1_103_515_245, 1_000_003_337), strict=True):
            power = np.ones(1, np.uint64)
            while len(power) <= len(words):
                power = np.r_[power, power * (power[-1] * np.uint64(base) % prime) % prime]
            self.powers.append(power)
            self.sums.append(np.r_[np.uint64(0), np.cumsum(value * power[:len(words)] % prime) % prime])

    def equal(self, first: np.ndarray, second: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether ``size`` words from ``first`` on equal those from ``second`` on, which lies behind."""
        same = np.ones(len(first), bool)
        for prime, power, sums in zip(PRIMES, self.powers, self.sums, strict=True):
            a, b = (sums[at + size] + prime - sums[at] for at in (first, second))
            same &= a % prime * power[second - first] % prime == b % prime
        return same

    def agreeing(self, first: np.ndarray, second: np.ndarray, limit: np.ndarray, forward: bool) -> np.ndarray:
        """How many words agree from two places on, or before them; at most ``limit``."""
        found = np.zeros(len(first), np.int64)
        step = 1 << int(limit.max(initial=0)).bit_length()
        while step := step // 2:
            size = found + step
            fits = np.flatnonzero(size <= limit)
            back = 0 if forward else size[fits]
            found[fits] += step * self.equal(first[fits] - back, second[fits] - back, size[fits])
        return found


def _boundary_runs(grammar: Grammar, words: np.ndarray, length: int, repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs within each rule's expansion that cross its boundary: the rule, and (start, end, period) within it.

    One side holds half of such a run at least, so that side's words next to the
    boundary have the run's period.
    """
    hashes = Stretches(words)
    rules = np.flatnonzero(grammar.sizes[grammar.n_words:] >= length)
    start = grammar.example[rules]
    middle, end = start + grammar.sizes[grammar.left[rules]], start + grammar.sizes[grammar.n_words + rules]
    found = []
    for side, room in ((1, end - middle), (-1, middle - start)):
        periods = np.minimum(2 * room // repeats, (end - start) // repeats)
        cuts = np.searchsorted(np.cumsum(periods), np.arange(0, int(periods.sum()) + AT_ONCE, AT_ONCE), "right")
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            row, period = _each(periods[a:b])
            row, period = row + a, period + 1
            edge = middle[row] - (side < 0)
            near = words[edge] == words[edge + side * period]
            row, period = row[near], period[near]
            half = np.maximum((repeats * period + 1) // 2, (length + 1) // 2) - period
            fits = half + period <= room[row]
            row, period, half = row[fits], period[fits], half[fits]
            first = middle[row] if side > 0 else middle[row] - period - half
            near = hashes.equal(first, first + period, half)
            row, period = row[near], period[near]
            first = middle[row] - (period if side < 0 else 0)
            left = first - hashes.agreeing(first, first + period, first - start[row], False)
            right = first + period + hashes.agreeing(first, first + period, end[row] - first - period, True)
            whole = right - left >= np.maximum(length, repeats * period)
            found.append(np.stack([rules[row], left - start[row], right - start[row], period])[:, whole])
    runs = np.concatenate(found, 1) if found else np.zeros((4, 0), np.int64)
    runs = runs[:, np.lexsort(runs[::-1])]
    new = np.r_[True, (runs[:3, 1:] != runs[:3, :-1]).any(0)] if runs.shape[1] else np.zeros(0, bool)
    return runs[0, new], runs[1:, new]  # of equal stretches, the one with the smallest period


def _everywhere(grammar: Grammar, rule: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Copy the rules' runs to every place that the rules have in the texts."""
    n, n_rules = grammar.n_words, len(grammar.left)
    own = np.bincount(rule, minlength=n_rules)
    first = np.cumsum(own) - own
    below = np.r_[np.zeros(n, bool), own > 0]  # symbols with runs anywhere in them
    for a, b in zip(grammar.rounds[:-1], grammar.rounds[1:], strict=True):
        below[n + a:n + b] |= below[grammar.left[a:b]] | below[grammar.right[a:b]]
    symbols, at, out = grammar.roots, grammar.at, [np.zeros((3, 0), np.int64)]
    for a in reversed(grammar.rounds[:-1]):
        use = below[symbols]
        symbols, at = symbols[use], at[use]
        now = symbols >= n + a
        rules, begin = symbols[now] - n, at[now]
        row, number = _each(own[rules])
        out.append(runs[:, first[rules[row]] + number] + np.stack([begin[row], begin[row], np.zeros(len(row), np.int64)]))
        left, right = grammar.left[rules], grammar.right[rules]
        symbols, at = np.r_[symbols[~now], left, right], np.r_[at[~now], begin, begin + grammar.sizes[left]]
    return np.concatenate(out, 1)


def find_runs(words: np.ndarray, counts: np.ndarray, length: int = LENGTH, repeats: int = REPEATS) -> np.ndarray:
    """Rows of start, end and smallest period of every maximal run, by start and period.

    ``words`` are numbers of the words of all texts, ``counts`` each text's number of
    words. A run has at least ``length`` words and ``repeats`` periods.
    """
    grammar = Grammar(words, counts)
    start, end, period = _everywhere(grammar, *_boundary_runs(grammar, words, length, repeats))
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = np.maximum.accumulate(end + period * (len(words) + 1)) - period * (len(words) + 1)
    whole = np.r_[True, (end[1:] > reach[:-1]) | (period[1:] != period[:-1])] if len(start) else np.zeros(0, bool)
    found = np.stack([start, end, period], 1)[whole]
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    new = np.r_[True, (found[1:, :2] != found[:-1, :2]).any(1)] if len(found) else np.zeros(0, bool)
    found = found[new]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _scan(length: int, repeats: int):
    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            n_words, runs, n_runs, collapsed = [], [np.zeros((0, 3), np.int64)], [], []
            for _, _, body, at in batches.slices(batch.column(0), SLICE_BYTES):
                starts, ends, counts = batches.word_bounds(body, at)
                words = np.unique(batches.hash_spans(batches.prefix_sums(body), starts, ends), return_inverse=True)[1]
                own = find_runs(words, counts, length, repeats)
                first = np.r_[0, np.cumsum(counts)]
                text = np.searchsorted(first, own[:, 0], "right") - 1
                steps = np.zeros(len(words) + 1, np.int64)
                np.add.at(steps, own[:, 0] + own[:, 2], 1)
                np.add.at(steps, own[:, 1], -1)
                keep = np.cumsum(steps[:-1]) == 0
                n_words.append(counts)
                n_runs.append(np.bincount(text, minlength=len(counts)))
                runs.append(np.stack([own[:, 0] - first[text], own[:, 1] - own[:, 0], own[:, 2]], 1))
                body = body.tobytes()
                for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), strict=True)):
                    left = body[a:b].split()
                    if n_runs[-1][i]:
                        left = [left[w] for w in np.flatnonzero(keep[first[i]:first[i + 1]]).tolist()]
                    collapsed.append(b" ".join(left).decode("utf-8", "replace"))
            values = pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(runs).T], _RUN.names)
            offsets = np.r_[0, np.cumsum(np.concatenate(n_runs or [np.zeros(0, np.int64)]))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(np.concatenate(n_words or [np.zeros(0, np.int64)])), pa.ListArray.from_arrays(offsets.astype(np.int32), values), pa.array(collapsed, pa.string())],
                [*batch.schema.names[1:], "n_words", "runs", "collapsed"])

    return run


def collapse_runs(docs: DataFrame, length: int = LENGTH, repeats: int = REPEATS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find the periodic runs of words in every text, and the text with one period of each.

    Words are separated by ASCII white space. A run has at least ``length`` words
    and ``repeats`` (3 or more) times its smallest period, and no neighbouring word
    continues it. Returns a row per document: the id, n_words, runs (start, length and
    period in words, from 0, by start and period), strongest (the run with most
    periods, the first of equals; null without runs) and collapsed (the words that no
    run contains after its first period, joined by one space).

    A null text counts as empty and has no runs. Ids may be null or repeat; every row is returned.
    """
    if repeats < 3 or length < 2:
        raise ValueError("a run needs three periods and two words at least")
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(text_column).alias("text"), F.col(id_column).alias("id"))
    found = rows.mapInArrow(_scan(length, repeats), f"id {kind}, n_words long, runs array<{_RUN.simpleString()}>, collapsed string")
    strongest = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    return found.select(F.col("id").alias(id_column), "n_words", "runs", F.when(F.size("runs") > 0, strongest).alias("strongest"), "collapsed")
