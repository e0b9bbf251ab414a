"""Array views of text columns: whole Arrow batches as bytes, words and hashes.

Workers get documents as Arrow batches. The functions here read the batch's
UTF-8 buffer in place and find and hash words for all its documents at once,
so that no Python object is made per word. A null text is an empty one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
#: ASCII white space, the only separator of words.
SPACES = b" \t\n\x0b\x0c\r"

_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SPACES)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def unused_names(taken: Iterable[str], *names: str) -> list[str]:
    """The names, each with as many underscores behind as keep it apart from the taken ones; case doesn't matter."""
    taken = {c.lower() for c in taken}
    return [next(x for k in count() if (x := n + "_" * k).lower() not in taken) for n in names]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_cache: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n - 1) modulo 2**64, kept between calls."""
    if base not in _cache or len(_cache[base]) < n:
        _cache[base] = _powers(base, max(n, SLICE_BYTES + 1))
    return _cache[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit of a result depends on all bits."""
    h = h ^ (h >> np.uint64(32))
    for _ in range(2):
        h *= np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(32)
    return h


def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of an ordered pair of hashes."""
    return mix(left * np.uint64(_BASE) + right)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the n + 1 offsets of its texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    body = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    return body, at - at[0]


def runs(body: np.ndarray, at: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut texts into runs of whole ones of about ``size`` bytes: first and last row, bytes, offsets."""
    first = 0
    while first < len(at) - 1:
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        yield first, last, body[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """As runs, for a column of texts."""
    yield from runs(*text_bytes(column), size)


def word_bounds(body: np.ndarray, at: np.ndarray, in_word: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word (a run of the bytes in ``in_word``), and how many words each text has."""
    inside = np.zeros(len(body) + 2, bool)
    inside[1:-1] = in_word[body]
    starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = at[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(body))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a text that ends in a word before one that starts with a word
    starts[cuts] = ends[cuts] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.diff(np.searchsorted(starts, at))


def prefix_sums(body: np.ndarray) -> np.ndarray:
    """Sums from which hash_spans gets the hash of any span of the bytes."""
    out = np.zeros(len(body) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[body] * powers(_BASE, len(body)), out=out[1:])
    return out


def hash_spans(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """64-bit hashes of byte spans; equal spans have equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


def lower_word_hashes(body: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word with A-Z in lower case, and how many words each text has."""
    starts, ends, counts = word_bounds(body, at)
    return hash_spans(prefix_sums(_LOWER[body]), starts, ends), counts
