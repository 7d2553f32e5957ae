from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests import made_up
from touchpath.session import local_session
from touchpath.settings import ROWS_PER_TASK, SMALL_INPUT_BYTES

# Session and data directory fixture names for each end-to-end job test scenario.
CASES = {
    "sample": ("spark", "sample_dir"),
    "hostile": ("splitting_spark", "hostile_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "8g",
        # Reduce file creation and code compilation, which dominate the runtime of small jobs.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+DisableExplicitGC",
    }
    session = local_session(8, spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """Return a session with a hot-key threshold of a few dozen rows and automatic broadcasts disabled.

    This makes small inputs exercise the large-input code paths. Its time zone has a half-hour UTC offset.
    """
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK, "30")
    session.conf.set(SMALL_INPUT_BYTES, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def small_driver_spark(spark):
    """Return a session that plans broadcasts as usual but fails when it executes one."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxBroadcastTableSize", "1")
    return session


@pytest.fixture(params=["spark", "splitting_spark"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("hostile"),
        **made_up.generate_adversarial_tables(seed=1),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=CASES)
def case(request):
    """Return the session and data directory for a test scenario."""
    return tuple(map(request.getfixturevalue, CASES[request.param]))
