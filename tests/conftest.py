from __future__ import annotations

import os
from pathlib import Path

import pytest
from skyledger.operators.series import SLICE_ROWS_SETTING
from skyledger.queries.forecasting import (
    TREES_SETTING,
    get_model_folder,
    train_forecast_models,
)
from skyledger.session import CHECKPOINT_SETTING, build_session
from skyledger.sources.landed import build_default_weather_codes
from skyledger.sources.report import ReportFolder
from skyledger.sources.store import Store
from tests.awkward import build_edge_case_tables
from tests.building import settings, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session with small models and an unusual time zone to expose session time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            TREES_SETTING: '{"trees": 20, "max_depth": 3}',
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the smallest sample snapshot."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write a small snapshot with ties, nulls, extreme values and malformed input, and return its path."""
    return write_snapshot(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())


@pytest.fixture
def tiny_slices(spark):
    with settings(spark, {SLICE_ROWS_SETTING: "7"}):
        yield


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")


@pytest.fixture(scope="session")
def codes(spark):
    return build_default_weather_codes(spark)


@pytest.fixture(scope="session")
def trained(spark, awkward) -> ReportFolder:
    """Train small models on the edge-case snapshot and publish them to the model folder its queries read from."""
    train_forecast_models(spark, awkward)
    return get_model_folder(spark, awkward)
