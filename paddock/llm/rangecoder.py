"""Compression of token ids by an adaptive, context-mixing range coder.

A segment of ids is cut into blocks that are coded independently, each from an empty
model and with its own checksum. For each id three models are mixed:

- order 2: the id that last followed the two ids before, weighted by how often such
  predictions came true at this confidence;
- order 1: the same for the one id before, where order 2 was wrong;
- order 0: the block's own frequencies; ids that are new to them are stored by their value.

Frequencies are renewed whenever a block's coded part has doubled, and weights at least
every 128 ids. Between two renewals they stay, so that an id takes one step of the coder, and
the writer finds the shares of a whole stretch of ids at once. Blocks take their steps
together, as arrays with one element for each block. The coder has 64-bit bounds and
32-bit words of output.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

MAGIC = 0x32534449  # "IDS2"
LONG_BLOCK, SHORT_BLOCK, WIDE = 2048, 512, 256
FIRST_COUNT = 4  # ids of a block before its frequencies are used
STRETCH, COUNTED = 128, 2  # steps between two renewals of the weights; every second one is counted for them
SLOTS = 9  # bits that number a block's guesses of one order
SCALE, FINE = 16, 12  # bits of a guess's probability, and those that shares have on top
SURE = 64512  # the largest probability of a guess
NEW = 2**31 - 1  # in place of an id
U = np.uint64
_WHOLE, _WORD, _FULL = U(1 << SCALE + FINE), U(32), U(2**64 - 1)
_LOW_WORD, _FIRST, _SIZE = U(2**32 - 1), U(16), U(2**16 - 1)
_TO_SLOT, _PART = np.uint32(32 - SLOTS), U(SCALE + FINE)
_HASH_LAST, _HASH_BEFORE = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B)


class Checksum(ValueError):
    """A block's ids differ from those that were written."""


def _slots(last: np.ndarray, before: np.ndarray, base: np.ndarray) -> np.ndarray:
    """Where each block keeps its guesses after these ids: of order 2, then of order 1."""
    hashes = np.empty((*last.shape[:-1], 2, last.shape[-1]), np.uint32)
    one = np.multiply(last, _HASH_LAST, out=hashes[..., 1, :])
    np.add(one, before * _HASH_BEFORE, out=hashes[..., 0, :])
    hashes >>= _TO_SLOT
    hashes += base
    return hashes.astype(np.int64)


def _learned(known: np.ndarray, now: np.ndarray) -> np.ndarray:
    """Guesses after the id that came; both are four times the id, and a guess has its level of trust (1 to 3) on top."""
    change = known ^ now  # the level, if the guess was right
    return np.where(change < 4, np.minimum(change, 2), 0) + (now | 1)


class Weights:
    """Probabilities of a block's guesses by order and level of trust."""

    def __init__(self, blocks: int):
        self.row = np.arange(blocks) * 16
        self.tried, self.right = np.full((2, blocks, 4), 2), np.ones((2, blocks, 4), np.int64)
        self._weigh(np.tile(np.array([0, 2000, 12000, 30000]), (2, blocks, 1)))

    def _weigh(self, rates: np.ndarray) -> None:
        """Keep the shares for each pair of levels: one look-up gets both."""
        two, one = rates[0, :, :, None], rates[1, :, None]
        self.pairs = (two << 32 + FINE | (two + ((65536 - two) * one >> SCALE)) << FINE).astype(U).ravel()

    def renew(self, known: np.ndarray, now: np.ndarray) -> None:
        """Take in the guesses (at most 255 steps x 2 x blocks) for the ids that came."""
        level, hit = (known & 3).astype(np.uint8), (known ^ now[:, None]) < 4
        level[:, 1] *= ~(hit[:, 0] | ((known[:, 0] ^ known[:, 1]) < 4))  # order 1 counts where order 2 is wrong
        for k in (1, 2, 3):
            tried = level == k
            self.tried[..., k] += np.add.reduce(tried.view(np.uint8), 0, np.uint8)
            self.right[..., k] += np.add.reduce((tried & hit).view(np.uint8), 0, np.uint8)
        rates = np.clip((self.right << SCALE) // self.tried, 64, SURE)
        rates[..., 0] = 0
        self._weigh(rates)

    def shares(self, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of order 2, and of both orders together."""
        level = known & 3
        differ = (known[..., 0, :] ^ known[..., 1, :]) > 3
        found = self.pairs.take((level[..., 0, :] << 2) + level[..., 1, :] * differ + self.row, mode="wrap")
        return found >> _WORD, found & _LOW_WORD


class Frequencies:
    """The sorted ids of each block's coded part: an id's share is its stretch in it. One more stretch is for new ids."""

    def __init__(self, coded: np.ndarray):
        self.size, blocks = coded.shape
        ids = np.sort(np.ascontiguousarray(coded.T), axis=1)
        new = np.ones(ids.shape, bool)
        np.not_equal(ids[:, 1:], ids[:, :-1], out=new[:, 1:])
        starts = np.flatnonzero(new)
        counts = np.diff(starts, append=ids.size)
        self.distinct = new.sum(axis=1)
        unseen = np.maximum(self.distinct, 1)  # as likely as ids were new so far
        #: One look-up gets id, first place and length.
        self.known = ids.ravel()[starts].astype(U) << _WORD | (starts % max(self.size, 1) << 16 | counts).astype(U)
        self.new = (NEW << 32 | self.size << 16 | unseen).astype(U)
        self.packed = np.empty((blocks, self.size + 1), U)
        self.packed[:, :-1] = np.repeat(self.known, counts).reshape(ids.shape)
        self.packed[:, -1] = self.new
        self.row = np.arange(blocks) * (self.size + 1)
        self.part = ((1 << SCALE + FINE) // (self.size + unseen)).astype(U)

    def unit(self, both: np.ndarray) -> np.ndarray:
        """The share of one place, of what the guesses leave."""
        return (_WHOLE - both) * self.part >> _PART

    def find(self, ids: np.ndarray) -> np.ndarray:
        """The stretches of ids (steps x blocks)."""
        first = np.cumsum(self.distinct) - self.distinct
        known, names = np.insert(self.known, first, self.new), (self.known >> _WORD).astype(np.int64)
        found, numbers = np.empty(ids.shape[::-1], U), np.arange(1, self.size + 1)
        place = np.zeros(int(max(ids.max(initial=0), names.max(initial=0))) + 1, np.int64)  # behind the block's entry for new ids
        for block, (wanted, a, n) in enumerate(zip(np.ascontiguousarray(ids.T, np.int64), first.tolist(), self.distinct.tolist(), strict=True)):
            own = names[a:a + n]
            place[own] = numbers[:n]
            known[a + block:a + block + n + 1].take(place.take(wanted), out=found[block], mode="wrap")
            place[own] = 0
        return np.ascontiguousarray(found.T)


def _stretches(steps: int) -> Iterator[tuple[int, int, bool]]:
    """First and last step between two renewals, and whether the frequencies are renewed before them."""
    begin, renew = 0, 0
    while begin < steps:
        renews = begin == renew
        if renews:
            renew = max(FIRST_COUNT, 2 * begin)
        end = min(steps, renew, begin + STRETCH)
        yield begin, end, renews
        begin = end


def _write(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code ids (steps x blocks): words (rows x blocks) and how many each block has, and which ids are stored by value."""
    steps, blocks = ids.shape
    ids = ids.astype(np.uint32)
    before = np.zeros((steps + 2, blocks), np.uint32)
    before[2:] = ids
    table, base = np.zeros(2 * blocks << SLOTS, np.uint32), np.arange(2 * blocks, dtype=np.uint32).reshape(2, blocks) << SLOTS
    weights, by_value = Weights(blocks), np.zeros(ids.shape, bool)
    low, width, at = np.zeros(blocks, U), np.full(blocks, _FULL), np.arange(blocks) + blocks
    words = np.zeros((steps + 4) * blocks, U)  # the first row stays empty
    for begin, end, renews in _stretches(steps):
        if renews:
            frequencies, since = Frequencies(ids[:begin]), begin
            stretches = frequencies.find(ids[begin:max(FIRST_COUNT, 2 * begin)])
        now, known = ids[begin:end] << np.uint32(2), np.empty((end - begin, 2, blocks), np.uint32)
        slots = _slots(before[begin + 1:end + 1], before[begin:end], base)
        for t, slot in enumerate(slots):
            known[t] = table.take(slot, mode="wrap")
            table[slot] = _learned(known[t], now[t])
        two, both = weights.shares(known)
        hit2 = ((known[:, 0] ^ now) < 4) & (two > 0)
        hit1 = ((known[:, 1] ^ now) < 4) & (both > two) & ~hit2
        found, unit = stretches[begin - since:end - since], frequencies.unit(both)
        by_value[begin:end] = (found >> _WORD == NEW) & ~(hit1 | hit2)
        first = np.where(hit2, U(0), np.where(hit1, two, both + (found >> _FIRST & _SIZE) * unit))
        share = np.where(hit2, two, np.where(hit1, both - two, (found & _SIZE) * unit))
        for t in range(end - begin):
            part = width >> _PART
            move = first[t] * part
            low += move
            if len(over := np.flatnonzero(low < move)):
                words[at[over] - blocks] += U(1)
            width = share[t] * part
            rows = np.flatnonzero(width <= _LOW_WORD)
            settled = low[rows]
            words[at[rows]] = settled >> _WORD
            at[rows] += blocks
            low[rows], width[rows] = settled << _WORD, width[rows] << _WORD
        weights.renew(known[::COUNTED], now[::COUNTED])
    for _ in range(2):
        words[at] = low >> _WORD
        low <<= _WORD
        at += blocks
    words = words.reshape(-1, blocks)
    for row in range(int(at.max()) // blocks - 1, 0, -1):
        words[row - 1] += words[row] >> _WORD
    return words[1:].astype(np.uint32), at // blocks - 1, by_value


def _read(words: np.ndarray, at: np.ndarray, values: np.ndarray, value_at: np.ndarray, steps: int) -> np.ndarray:
    """Ids (steps x blocks) from all blocks' words and the ids stored by value, and where each block's begin."""
    blocks = len(at)
    ids = np.zeros((steps, blocks), np.uint32)
    table, base = np.zeros(2 * blocks << SLOTS, np.uint32), np.arange(2 * blocks, dtype=np.uint32).reshape(2, blocks) << SLOTS
    weights, last, before = Weights(blocks), np.zeros(blocks, np.uint32), np.zeros(blocks, np.uint32)
    code, width = words[at] << _WORD | words[at + 1], np.full(blocks, _FULL)
    at, value_at = at + 2, value_at.copy()
    for begin, end, renews in _stretches(steps):
        if renews:
            frequencies = Frequencies(ids[:begin])
            packed, size = frequencies.packed.ravel(), U(frequencies.size)
        known = np.empty((end - begin, 2, blocks), np.uint32)
        for t in range(end - begin):
            slot = _slots(last, before, base)
            guess = known[t] = table.take(slot, mode="wrap")
            two, both = weights.shares(guess)
            part = width >> _PART
            end2, end1 = two * part, both * part
            hit2, miss = code < end2, code >= end1
            unit = frequencies.unit(both) * part
            place = np.minimum((code - end1) // unit, size)
            found = packed.take(frequencies.row + place.view(np.int64), mode="wrap")
            now = np.where(miss, found >> _WORD, np.where(hit2, guess[0], guess[1]) >> 2).astype(np.uint32)
            code -= np.where(miss, end1 + (found >> _FIRST & _SIZE) * unit, np.where(hit2, U(0), end2))
            width = np.where(miss, (found & _SIZE) * unit, np.where(hit2, end2, end1 - end2))
            rows = np.flatnonzero(width <= _LOW_WORD)
            code[rows] = code[rows] << _WORD | words[at[rows]]
            width[rows] <<= _WORD
            at[rows] += 1
            rows = np.flatnonzero(miss & (place == size))
            now[rows] = values[value_at[rows]]
            value_at[rows] += 1
            table[slot] = _learned(guess, now << np.uint32(2))
            ids[begin + t] = now
            before, last = last, now
        weights.renew(known[::COUNTED], ids[begin:end:COUNTED] << np.uint32(2))
    return ids


def _shape(n: int) -> tuple[int, int]:
    """Number and length of blocks: long ones where there are enough to take steps together."""
    length = min(LONG_BLOCK, max(SHORT_BLOCK, n // WIDE))
    blocks = max(1, -(-n // length))
    return blocks, -(-n // blocks)


def _value_type(largest: int) -> str:
    return "<u2" if largest < 2**16 else "<u4"


def compress(ids: np.ndarray) -> bytes:
    """Code a segment of ids under 2**24."""
    n, largest = len(ids), int(ids.max(initial=0))
    if largest >= 2**24:
        raise ValueError("ids must be under 2**24")
    blocks, length = _shape(n)
    filled = np.zeros(blocks * length, "<u4")
    filled[:n] = ids
    filled = filled.reshape(blocks, length)
    words, sizes, by_value = _write(np.ascontiguousarray(filled.T))
    head = np.array([MAGIC, n, blocks, length, largest], "<u4")
    sums = [zlib.crc32(row) for row in filled]
    return b"".join([head.tobytes(), np.array([sizes, by_value.sum(0)], "<u2").tobytes(), np.array(sums, "<u4").tobytes(), *(words[:k, i].astype("<u4").tobytes() for i, k in enumerate(sizes.tolist())),
                     filled[by_value.T].astype(_value_type(largest)).tobytes()])


def decompress(data: bytes) -> np.ndarray:
    """The ids of a segment; raises Checksum when a block is damaged."""
    magic, n, blocks, length, largest = np.frombuffer(data, "<u4", 5).tolist()
    if magic != MAGIC:
        raise Checksum("not a segment of ids")
    sizes, stored = np.frombuffer(data, "<u2", 2 * blocks, 20).reshape(2, blocks).astype(np.int64)
    sums, start = np.frombuffer(data, "<u4", blocks, 20 + 4 * blocks), 20 + 8 * blocks
    words = np.frombuffer(data, "<u4", int(sizes.sum()), start).astype(U)
    values = np.frombuffer(data, _value_type(largest), offset=start + 4 * len(words))
    try:
        ids = _read(words, np.cumsum(sizes) - sizes, values, np.cumsum(stored) - stored, length)
    except IndexError as error:
        raise Checksum("a block ends too late") from error
    out = np.ascontiguousarray(ids.T, "<u4")
    if damaged := [i for i, row in enumerate(out) if zlib.crc32(row) != sums[i]]:
        raise Checksum(f"damaged blocks: {damaged[:10]}")
    return out.ravel()[:n]
