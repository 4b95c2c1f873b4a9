"""Shared Spark session and input data fixtures."""

import os
from pathlib import Path

import pytest

from holdfast.plans.datasets import Datasets
from holdfast.runtime import CHECKPOINT_SETTING, session_builder
from holdfast.sources.tables import Table, Warehouse
from tests.support.awkward import write_edge_case_tables, write_empty_tables
from tests.support.plans import get_physical_plan


def get_sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local Spark session in a DST time zone. Results must not depend on the time zone."""
    session = (
        session_builder("holdfast tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.debug.maxToStringFields", "1000")
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config(CHECKPOINT_SETTING, str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Realistic tables with 250 users."""
    return get_sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Realistic tables with 2,500 users, enough to evaluate a trained model."""
    return get_sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Realistic tables with 25,000 users, on which trained models must perform better."""
    return get_sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    """The input directory, parametrized over the synthetic edge cases and the realistic sample."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir) -> Datasets:
    return Datasets(spark, awkward_dir)


@pytest.fixture(scope="session")
def medium(spark, medium_dir) -> Datasets:
    return Datasets(spark, medium_dir)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stored_plans(spark, monkeypatch) -> list[str]:
    """Physical plans captured before checkpointing or publishing truncates the lineage."""
    plans, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    publish = Table._publish

    def record_plan(df):
        plans.append(get_physical_plan(df))
        return df

    monkeypatch.setattr(df_class, "checkpoint", lambda df: checkpoint(record_plan(df)))
    monkeypatch.setattr(
        Table, "_publish", lambda t, df, *args: publish(t, record_plan(df), *args)
    )
    return plans
