import os
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

import pytest
from pyspark.sql import SparkSession

from jobloom.session import session_settings
from tests.odd_tables import EdgeCaseTableGenerator, write_tables
from tests.support import local_session


@contextmanager
def plans_for_large_inputs(spark: SparkSession) -> Iterator[None]:
    """Disable auto-broadcast joins and partition coalescing, and lower the salting threshold."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings), pytest.MonkeyPatch.context() as patch:
        patch.setattr("jobloom.operators.joins._MIN_ROWS_PER_SALT", 1)
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return local_session(str(tmp_path_factory.mktemp("shared")))


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def captured_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        spark, tmp_path_factory.mktemp("odd"), EdgeCaseTableGenerator(seed=4).all()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module", params=["captured", "odd", "empty"])
def data_dir(request, spark) -> Iterator[str]:
    """Yield each dataset directory, forcing large-input query plans for the edge-case dataset."""
    with plans_for_large_inputs(spark) if request.param == "odd" else nullcontext():
        yield request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with plans_for_large_inputs(spark):
        yield


@pytest.fixture(params=["small", "large"])
def at_either_size(request) -> None:
    if request.param == "large":
        request.getfixturevalue("as_if_large")
