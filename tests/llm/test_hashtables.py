"""Coded tables against a dictionary."""

import numpy as np
import pytest

from paddock.llm import hashtables as tables


@pytest.mark.parametrize("n", [1, 2, 9, 1_000, 200_000])
def test_coded_tables_return_what_was_written(tmp_path, n):
    bits, random = 2, np.random.default_rng(n)
    keys = np.unique(random.integers(0, 2**64, n, np.uint64))
    values = random.integers(0, 400, len(keys))
    for bucket in range(4):
        own = tables.bucket_of(keys, bits) == bucket
        if own.any():
            tables.write_coded(str(tmp_path), "t", bucket, keys[own], values[own], values[own], bits)
    table = tables.CodedTable(str(tmp_path), "t", bits, np.dtype("<i8"))
    others = random.integers(0, 2**64, 5_000, np.uint64)
    asked = random.permutation(np.concatenate([keys, others, np.array([0, 2**64 - 1], np.uint64)]))
    known = dict(zip(keys.tolist(), values.tolist(), strict=True))
    found, got = table.find(asked)
    assert found.tolist() == [k in known for k in asked.tolist()]
    assert got.tolist() == [known.get(k, 0) for k in asked.tolist()]
