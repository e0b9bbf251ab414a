"""Token ids of many texts by a tokenizers file, with each distinct piece encoded once.

The tokenizers used here never merge across a space that stands before other
text. Texts are cut there, and pieces are told apart by a 64-bit hash. A worker
encodes a new piece by the tokenizers library, and takes the ids of known ones from an array.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from paddock.llm import textbatch as batches

KNOWN_PIECES = 3_000_000
TEXT_AT_ONCE = 3_000_000
RECENT_BITS = 18
#: A word of Latin letters and the punctuation after it, which both kinds of tokenizer take apart.
_PLAIN = re.compile(r"( ?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def _byte_letters() -> dict[int, str]:
    """The character that byte-level models use for each byte: its own if that is visible, else one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


_LETTER, _MARK, _MAY_BE_SPACE = 1, 2, 4
_KINDS = np.zeros(256, np.uint8)
_KINDS[[*range(65, 91), *range(97, 123)]] = _LETTER
_KINDS[[b for b in range(33, 127) if not chr(b).isalnum() and b != 39]] = _MARK  # an apostrophe can begin a token like 's
#: Bytes that may begin white space: ASCII, and the first ones of U+0085, U+00A0, U+1680, U+2000 and so on, U+3000.
_KINDS[[*batches.SPACES, 0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3]] = _MAY_BE_SPACE


def piece_starts(body: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Places where no token reaches over.

    These are starts of texts, spaces before anything but white space, marks after a
    letter, and a line break between two characters that aren't white space, on both sides.
    """
    cut = np.zeros(len(body) + 1, bool)
    kinds = np.frombuffer(body.tobytes().translate(_KINDS.tobytes()), np.uint8)
    cut[:-2] = (body[:-1] == 32) & (kinds[1:] != _MAY_BE_SPACE)
    if len(body) > 2:
        cut[1:-1] |= (kinds[:-1] == _LETTER) & (kinds[1:] == _MARK)
        visible = (kinds == _LETTER) | (kinds == _MARK)
        alone = (body[1:-1] == 10) & visible[:-2] & visible[2:]
        cut[1:-2] |= alone
        cut[2:-1] |= alone
    cut[at] = True
    return np.flatnonzero(cut[:-1])


class PieceEncoder:
    """A tokenizer with the ids of the pieces that it has seen.

    ``spaces``: words keep their case and the space before them (else, both are dropped).
    """

    def __init__(self, content: str, spaces: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model = self.tokenizer.model
        self.spaces, self.letters = spaces, _byte_letters()
        self.forget()

    def forget(self) -> None:
        self.tails = {"": []}
        self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        #: One known piece for each start of a hash, to find most pieces without a sort.
        self.recent, self.recent_numbers = np.zeros(2**RECENT_BITS, np.uint64), np.zeros(2**RECENT_BITS, np.int32)
        self.recent[0] = 2**63  # a hash that belongs elsewhere

    def _piece_ids(self, piece: str) -> list[int]:
        """Ids of a piece; a plain word goes straight to the tokenizer's model, as most new pieces are such."""
        if not (plain := _PLAIN.fullmatch(piece)):
            return self.tokenizer.encode(piece, add_special_tokens=False).ids
        space, word, tail = plain.groups()
        if not self.spaces:
            space, word = "", word.lower()
        if tail not in self.tails:
            self.tails[tail] = self.tokenizer.encode(tail, add_special_tokens=False).ids
        if not word.isascii():  # ASCII letters stand for themselves
            word = word.encode().decode("latin-1").translate(self.letters)
        return [x.id for x in self.model.tokenize(self.letters[32] + word if space else word)] + self.tails[tail]

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        ids, ends = [], []
        for piece in pieces:
            ids += self._piece_ids(piece)
            ends.append(len(ids))
        self.ids = np.concatenate([self.ids, np.array(ids, np.uint32)])
        numbers = np.arange(len(self.ends) - 1, len(self.ends) - 1 + len(pieces), dtype=np.int32)
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.array(ends, np.int64)])
        place = np.searchsorted(self.hashes, hashes)
        self.hashes, self.numbers = np.insert(self.hashes, place, hashes), np.insert(self.numbers, place, numbers)

    def encode(self, parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in ``parts`` (bytes and offsets) one after the other, and how many each text has."""
        if len(self.hashes) > KNOWN_PIECES:
            self.forget()
        hashes, counts, spans = [], [], []
        for body, at in parts:
            starts = piece_starts(body, at)
            ends = np.r_[starts[1:], len(body)]
            hashes.append(batches.hash_spans(batches.prefix_sums(body), starts, ends))
            counts.append(np.diff(np.searchsorted(starts, at)))
            spans.append((starts, ends))
        sizes = np.cumsum([0, *map(len, hashes)])
        every = np.concatenate(hashes)
        slots = (every >> np.uint64(64 - RECENT_BITS)).astype(np.int64)
        numbers, others = self.recent_numbers[slots], np.flatnonzero(self.recent[slots] != every)
        distinct, where, inverse = np.unique(every[others], return_index=True, return_inverse=True)
        where = others[where]
        at = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), bool)
        new[at < len(self.hashes)] = self.hashes[at[at < len(self.hashes)]] != distinct[at < len(self.hashes)]
        if new.any():
            texts, part = [body.tobytes() for body, _ in parts], np.searchsorted(sizes, where[new], "right") - 1
            starts, ends = (np.concatenate(x)[where[new]].tolist() for x in zip(*spans, strict=True))
            self._learn(distinct[new], [texts[p][a:b].decode() for p, a, b in zip(part.tolist(), starts, ends, strict=True)])
        found = self.numbers[np.searchsorted(self.hashes, distinct)]
        numbers[others] = found[inverse]
        slots = (distinct >> np.uint64(64 - RECENT_BITS)).astype(np.int64)
        slots, last = np.unique(slots, return_index=True)
        self.recent[slots], self.recent_numbers[slots] = distinct[last], found[last]
        first = self.ends[numbers]
        sizes = self.ends[numbers + 1] - first
        total = np.r_[0, np.cumsum(sizes)]
        ids = self.ids[np.arange(total[-1]) + np.repeat(first - total[:-1], sizes)]
        return ids, np.diff(total[np.r_[0, np.cumsum(np.concatenate(counts))]])


@lru_cache(maxsize=1)
def encoder(content: str, spaces: bool) -> PieceEncoder:
    """The worker's encoder, which keeps its pieces from task to task."""
    return PieceEncoder(content, spaces)


def encoded(column: pa.Array, own: PieceEncoder, end: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of whole texts: the first row, all ids with ``end`` after each text, and the texts' numbers of ids."""
    parts, size, row = [], 0, 0

    def flush():
        ids, counts = own.encode(parts)
        out = np.full(len(ids) + len(counts), end, np.uint32)
        out[np.arange(len(ids)) + np.repeat(np.arange(len(counts)), counts)] = ids
        return row, out, counts + 1

    for first, _, body, at in batches.slices(column, 250_000):
        row = row if parts else first
        parts.append((body, at))
        size += len(body)
        if size >= TEXT_AT_ONCE:
            yield flush()
            parts, size = [], 0
    if parts:
        yield flush()
