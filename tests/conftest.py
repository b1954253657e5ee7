from __future__ import annotations

import os

import pytest

from barlake.session import build_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd copies of the lake."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    return build_session("local[4]", shuffle_partitions=8, app_name="barlake-tests")


@pytest.fixture(scope="session")
def lake_small() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def lake_odd() -> str:
    return f"{data_root()}/odd"
