"""Library-specific Spark settings. They tune execution and storage layout, and never affect results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Keys with more rows than this are treated as skewed and split across tasks.
ROWS_PER_TASK = "spark.touchpath.rowsPerTask"

# Inputs up to this size skip skew detection and intermediate materialization.
SMALL_INPUT_BYTES = "spark.touchpath.smallInputBytes"

# Partition granularity for new tables that support merges: by key hash or by time period.
KEY_BUCKETS = "spark.touchpath.keyBuckets"
DAYS_PER_PERIOD = "spark.touchpath.daysPerPeriod"

DEFAULTS = {
    ROWS_PER_TASK: 100_000,
    SMALL_INPUT_BYTES: 8 * 2**20,
    KEY_BUCKETS: 8,
    DAYS_PER_PERIOD: 7,
}

_override_lock = Lock()
_override_counts: Counter = Counter()
_original_values: dict[tuple[str, str], str | None] = {}


def get_setting(spark: SparkSession, name: str) -> int:
    """Return the session's value for a library setting, or its default."""
    return int(spark.conf.get(name, str(DEFAULTS[name])))


@contextmanager
def lent_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring each when the last thread overriding it exits the context."""
    session_id = spark._jsparkSession.sessionUUID()
    with _override_lock:
        for name, value in values.items():
            _original_values.setdefault((session_id, name), spark.conf.get(name, None))
            _override_counts[session_id, name] += 1
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _override_lock:
            for name in values:
                _override_counts[session_id, name] -= 1
                if _override_counts[session_id, name]:
                    continue
                if (original_value := _original_values.pop((session_id, name))) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original_value)
