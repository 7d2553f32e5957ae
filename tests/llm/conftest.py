from __future__ import annotations

import pytest

from touchpath.llm.steps import BROADCAST_KEY_LIMIT_CONF
from touchpath.settings import ROWS_PER_TASK, SMALL_INPUT_BYTES


@pytest.fixture(scope="session")
def cluster_spark(spark):
    """Return a session that simulates a large corpus by salting keys at 100 rows and disabling broadcasts."""
    session = spark.newSession()
    for key, value in {
        ROWS_PER_TASK: 100,
        SMALL_INPUT_BYTES: -1,
        BROADCAST_KEY_LIMIT_CONF: -1,
    }.items():
        session.conf.set(key, str(value))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")
