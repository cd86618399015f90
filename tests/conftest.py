import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from perilbook import set_default_date
from perilbook.session import build_session
from perilbook.specifications import STATEMENT_DATE
from tests.books import generate_messy_tables, write_book
from tests.cases import Check, make_checker


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.ui.showConsoleProgress": "false",
        # DST transitions at midnight expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Asuncion",
    }
    session = build_session("perilbook tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def statement_date() -> None:
    """Set the default as-of date to the one the SQL statements and hand-computed cases assume."""
    set_default_date(STATEMENT_DATE)


@pytest.fixture
def no_chosen_date():
    set_default_date(None)
    yield
    set_default_date(STATEMENT_DATE)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_book(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_book(tmp_path_factory) -> str:
    return write_book(tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1))


@pytest.fixture(scope="session")
def empty_book(tmp_path_factory) -> str:
    return write_book(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def check(spark, tmp_path) -> Check:
    return make_checker(spark, tmp_path)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
