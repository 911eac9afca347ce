from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from nightaudit import Warehouse, build_session
from nightaudit.plans.entities import HOTELS
from nightaudit.session import session_settings
from tests.awkward import generate_edge_case_rows
from tests.rows import NO_AQE_OR_BROADCAST, make_df, hotel, write_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.stream.error.file={folder}/derby.log",
        "spark.sql.warehouse.dir": str(folder / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        # Lets even the small test tables be read by several tasks.
        "spark.sql.files.openCostInBytes": "32k",
        # Use a zone far from UTC with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(folder / "checkpoints"))
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def extracts(
    data_dir: Path, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Two extract folders: the sample tables with edge-case rows added, and empty versions of the same tables."""
    return {
        "awkward": write_extract(
            tmp_path_factory.mktemp("awkward"),
            generate_edge_case_rows(),
            on_top_of=data_dir / "sf0.01",
        ),
        "empty": write_extract(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(params=[{}, NO_AQE_OR_BROADCAST], ids=["adaptive", "salted"])
def join_settings(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[None]:
    """Run a test once with Spark's default join strategies and once with every lookup join salted."""
    with session_settings(spark, request.param):
        yield


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def warehouse_with_hotels(warehouse: Warehouse) -> Warehouse:
    """A warehouse whose clean hotels are H1 in Delhi and H2 in Mumbai."""
    hotels = [hotel(), hotel(hotel_id="H2", city="Mumbai")]
    warehouse.silver(HOTELS).replace(make_df(warehouse.spark, HOTELS.schema, hotels))
    return warehouse
