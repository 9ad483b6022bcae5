from __future__ import annotations

import pytest

from skyledger.llm.shards import SHARD_BYTES_SETTING
from skyledger.llm.tables import distribute_package
from tests.building import settings


@pytest.fixture(scope="session")
def spark(spark):
    distribute_package(spark)
    return spark


@pytest.fixture
def small_shards(spark):
    """Reduce the shard size so that even a small corpus spans many shards and key ranges."""
    with settings(spark, {SHARD_BYTES_SETTING: "20000"}):
        yield
