"""Sorted hash arrays in a shared folder, written by tasks and memory-mapped by workers.

A table is a folder with one file per bucket of the 64-bit key space: the
bucket's keys in ascending order, then their values. A worker maps the files
it needs, so a table takes page cache, not process memory, and every worker of
a machine shares it. Files appear under their final name only when complete;
a repeated task writes the same bytes again.

The folder must be mounted on every machine (NFS, Lustre, FUSE or a local
disk in local mode), since files in a store that only Spark can read cannot be
memory-mapped.
"""

from __future__ import annotations

import os
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import scratch_path

#: Text bytes per bucket: what one task holds of a table at once follows from it.
BUCKET_BYTES = 16_000_000
PACKED = "table int, bucket long, body binary"


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the session's checkpoint folder, as a path of the file system."""
    path = scratch_path(spark, name)
    scheme, colon, rest = path.partition(":")
    if colon and scheme != "file":
        raise ValueError(f"memory-mapped tables need a mounted checkpoint folder, not {scheme}:")
    folder = "/" + rest.lstrip("/") if colon else path
    os.makedirs(folder, exist_ok=True)
    return folder


def bucket_bits(docs: DataFrame, column: str, bucket_bytes: int = BUCKET_BYTES) -> int:
    """Bits that number the buckets, so that their size stays the same as the input grows."""
    size = docs.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(1, int(size // bucket_bytes).bit_length())


def bucket_of(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64)


def _to_columns(rows: np.ndarray) -> bytes:
    """A structured array field by field, and element by element unless they are bytes of a text: so they compress best."""
    return b"".join(np.ascontiguousarray(rows[x] if rows[x].dtype == np.uint8 else rows[x].T).tobytes() for x in rows.dtype.names) if rows.dtype.names else rows.tobytes()


def _from_columns(body: pa.Buffer, dtype: np.dtype) -> np.ndarray:
    if not dtype.names:
        return np.frombuffer(body, dtype)
    n, at = body.size // dtype.itemsize, 0
    rows = np.empty(n, dtype)
    for name in dtype.names:
        kind, shape = dtype[name].base, dtype[name].shape
        count = n * int(np.prod(shape, dtype=np.int64))
        values = np.frombuffer(body, kind, count, at)
        rows[name] = values.reshape(n, *shape) if kind == np.uint8 else values.reshape(*shape[::-1], n).T
        at += count * kind.itemsize
    return rows


def pack(table: int, keys: np.ndarray, rows: np.ndarray, bits: int) -> pa.RecordBatch:
    """Rows of a structured array as one binary value per bucket; keys must be ascending."""
    buckets = bucket_of(keys, bits)
    first = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]]) if len(keys) else np.zeros(0, np.int64)
    cuts = np.r_[first, len(keys)]
    return pa.record_batch({
        "table": pa.array(np.full(len(first), table, np.int32)),
        "bucket": pa.array(buckets[first]),
        "body": pa.array([_to_columns(rows[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()),
    })


def unpack(bodies: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    parts = [_from_columns(x.as_buffer(), dtype) for chunk in bodies.chunks for x in chunk]
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def compressed(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The packed rows with smaller bodies, for a shuffle."""
    codec = pa.Codec("zstd", compression_level=1)
    bodies = [np.int64(x.as_buffer().size).tobytes() + codec.compress(x.as_buffer(), asbytes=True) for x in batch["body"]]
    return pa.RecordBatch.from_arrays([batch["table"], batch["bucket"], pa.array(bodies, pa.binary())], names=batch.schema.names)


def expanded(group: pa.Table) -> pa.Table:
    """Undo compressed()."""
    codec = pa.Codec("zstd")
    bodies = [[codec.decompress(x.as_buffer()[8:], int.from_bytes(x.as_buffer()[:8], "little"), asbytes=True)] for x in group["body"]]
    return group.set_column(group.schema.get_field_index("body"), "body", pa.chunked_array([pa.array(x, pa.binary()) for x in bodies], pa.binary()))


def write_bucket(folder: str, table: str, bucket: int, keys: np.ndarray, values: np.ndarray) -> None:
    """Write ascending keys and their values; a retried or doubled task replaces the file with an equal one."""
    os.makedirs(f"{folder}/{table}", exist_ok=True)
    own = f"{folder}/{table}/.{bucket}-{uuid.uuid4().hex}"
    with open(own, "wb") as out:
        out.write(np.int64(len(keys)).tobytes())
        keys.tofile(out)
        values.tofile(out)
    os.replace(own, f"{folder}/{table}/{bucket}")


class Table:
    """Look up many keys at once in a table's memory-mapped buckets."""

    def __init__(self, folder: str, table: str, bits: int, keys: type, values: np.dtype):
        self.path, self.bits, self.kinds = f"{folder}/{table}", bits, (np.dtype(keys), np.dtype(values))
        self.open: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def bucket(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        if number in self.open:
            return self.open[number]
        key, path = self.kinds[0], f"{self.path}/{number}"
        if os.path.exists(path):
            data = np.memmap(path, np.uint8, "r").view(np.ndarray)  # plain arrays are cut and read faster
            n = int(data[:8].view(np.int64)[0])
            split = 8 + n * key.itemsize
            found = data[8:split].view(key), self.values(data[split:], n)
        else:
            found = np.zeros(0, key), np.zeros(0, self.kinds[1])
        if len(self.open) < 4096:  # look-ups pass through all buckets in order, so the first ones are as good to keep as the last
            self.open[number] = found
        return found

    def values(self, data: np.ndarray, n: int) -> np.ndarray:
        return data[:n * self.kinds[1].itemsize].view(self.kinds[1])

    def look_up(self, there: np.ndarray, value: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys a bucket has, and where."""
        at = np.minimum(np.searchsorted(there, keys), len(there) - 1)
        return there[at] == keys, at

    def find_sorted(self, hashes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For ascending hashes: which of them the table has (by ``keys``, in the table's key type), and their values."""
        found, values = np.zeros(len(hashes), bool), np.zeros(len(hashes), self.kinds[1])
        buckets = bucket_of(hashes, self.bits)
        cuts = np.r_[np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]]), len(hashes)] if len(hashes) else [0]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            there, value = self.bucket(int(buckets[a]))
            if len(there):
                found[a:b], at = self.look_up(there, value, keys[a:b])
                values[a:b] = value[at]
        values[~found] = np.zeros(1, self.kinds[1])[0]
        return found, values

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As find_sorted, for full 64-bit keys in any order."""
        order = np.argsort(hashes)
        ascending = hashes[order]
        found, values = np.empty(len(hashes), bool), np.empty(len(hashes), self.kinds[1])
        found[order], values[order] = self.find_sorted(ascending, ascending)
        return found, values


def _split(keys: np.ndarray, bits: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A key's slot in a bucket of n keys, with some ten keys a slot, and the 32 bits that follow."""
    slots = max(1, n.bit_length() - 3)
    rest = keys << np.uint64(bits)
    return (rest >> np.uint64(64 - slots)).astype(np.int64), ((rest << np.uint64(slots)) >> np.uint64(32)).astype(np.uint32)


def write_coded(folder: str, table: str, bucket: int, keys: np.ndarray, values: np.ndarray, same: np.ndarray, bits: int) -> None:
    """As write_bucket, for a CodedTable: few distinct values, told apart by the numbers in ``same``."""
    _, first, codes = np.unique(same, return_index=True, return_inverse=True)
    slot, rest = _split(keys, bits, len(keys))
    starts = np.searchsorted(slot, np.arange(2 ** max(1, len(keys).bit_length() - 3) + 1)).astype(np.uint32)
    parts = np.array([len(first), len(starts)]), values[first], starts, codes.astype(np.min_scalar_type(len(first)))
    write_bucket(folder, table, bucket, rest, np.frombuffer(b"".join(x.tobytes() for x in parts), np.uint8))


class _Coded:
    def __init__(self, distinct: np.ndarray, starts: np.ndarray, codes: np.ndarray):
        self.distinct, self.starts, self.codes = distinct, starts, codes

    def __getitem__(self, at) -> np.ndarray:
        return self.distinct[self.codes[at]]


class CodedTable(Table):
    """A smaller table of full 64-bit keys with few distinct values.

    A bucket keeps each distinct value once and a short number of it for every key. Of a key it keeps
    the 32 bits after those that its bucket and slot tell, so some three look-ups in a
    billion take an unknown key for a known one.
    """

    def __init__(self, folder: str, table: str, bits: int, values: np.dtype):
        super().__init__(folder, table, bits, np.uint32, values)

    def values(self, data: np.ndarray, n: int) -> _Coded:
        size, slots = data[:16].view(np.int64).tolist()
        a = 16 + size * self.kinds[1].itemsize
        b, code = a + 4 * slots, np.min_scalar_type(size)
        return _Coded(data[16:a].view(self.kinds[1]), data[a:b].view(np.uint32), data[b:b + n * code.itemsize].view(code))

    def look_up(self, there: np.ndarray, value: _Coded, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slot, rest = _split(keys, self.bits, len(there))
        low, end = value.starts[slot].astype(np.int64), value.starts[slot + 1].astype(np.int64)
        high, last = end, len(there) - 1
        for _ in range(int((end - low).max()).bit_length()):
            middle = (low + high) >> 1
            less = (low < high) & (there[np.minimum(middle, last)] < rest)
            low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
        at = np.minimum(low, last)
        return (low < end) & (there[at] == rest), at
