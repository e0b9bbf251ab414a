"""Shared fixtures: one local session and the test table folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os

import pytest

from paddock.session import build_session


def data_dir(scale: str = "sf0.01") -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[8]", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def source() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_source() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def each_source(request) -> str:
    """The regular tables and, when present, the small copy with NULLs, repeated rows and repeated keys."""
    path = data_dir(request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables are not present")
    return path
