import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from clickrank.config import Limit
from clickrank.session import build_session
from clickrank.sources.folders import Folder
from clickrank.sources.scratch import CHECKPOINT_DIR
from clickrank.sources.tables import TableReader
from tests.datasets import make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "3g"}
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    # Use a time zone with daylight saving time to catch naive timestamps treated as instants.
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic sample tables, with a catalog of about 1,000 items."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_rows():
    return make_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(odd_rows, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), odd_rows)


@pytest.fixture(scope="session")
def odd(spark, odd_dir):
    return TableReader(spark, odd_dir)


@pytest.fixture
def override(spark):
    """Yield a function that overrides a limit or Spark config value for one test."""
    overridden_keys = []

    def set_conf(setting: Limit | str, value) -> None:
        key = setting.key if isinstance(setting, Limit) else setting
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def stopped_before_commit(monkeypatch):
    """Return a context manager that fails a job after it writes files but before it commits."""

    def raise_error(*_):
        raise OSError("stopped for the test")

    @contextmanager
    def fail_before_commit():
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(Folder, "touch", raise_error)
            yield

    return fail_before_commit
