from __future__ import annotations

import os
import time

import pytest

from candlemill.queries.dataset import Dataset
from candlemill.session import build_session, configure_session
from tests import sample_data
from tests.frames import LocalTables

SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "6g",
    # Test inputs are tiny, so the JVM's optimizing JIT compiler and concurrent GC cost more than they save.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC -Xmn1g",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Force UTC because timestamps collected to Python are converted to the local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session("local[*]", SESSION_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cut_finely(spark):
    """Session factory that forces large-input code paths on tiny inputs: many chunks, many blocks, no broadcasts."""

    def make_session(chunk_rows):
        session = configure_session(spark.newSession())
        session.conf.set("spark.candlemill.chunkRows", str(chunk_rows))
        session.conf.set("spark.candlemill.broadcastRows", "0")
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        return session

    return make_session


@pytest.fixture(scope="session")
def sample_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("sample")
    sample_data.write_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def sample(spark, sample_folder):
    """Synthetic sample tables, loaded through the library's ``Dataset``."""
    return Dataset(spark, sample_folder)


@pytest.fixture(scope="session")
def sample_tables(sample_folder):
    """Synthetic sample tables, loaded with pandas and DuckDB."""
    return LocalTables(sample_folder)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
