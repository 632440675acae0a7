from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from ledgerlake.session import get_session
from ledgerlake.sources.warehouse import Warehouse
from tests.messy import write_extracts
from tests.support import data_folder


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with daylight saving, to verify that results are time zone independent."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark settings for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    return folder


@pytest.fixture(scope="session")
def messy_extracts(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("messy"), rows=600)


@pytest.fixture(scope="session")
def empty_extracts(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"), rows=0)


@pytest.fixture(scope="session")
def sample_extracts() -> str:
    return data_folder("sf0.01")
