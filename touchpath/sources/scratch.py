"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss, and gives Spark accurate size statistics.
Intermediate tables are written to a per-process directory that is deleted on exit.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from touchpath.sources.files import Folder
from touchpath.sources.sizes import is_plain_scan, is_small

_work_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchpath-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def output_location(spark: SparkSession, target: str | None) -> str:
    """Return ``target``, defaulting to a new persistent output path under the shared root."""
    return target or f"{shared_root(spark)}/touchpath-output-{uuid4().hex}"


def scratch_location(spark: SparkSession) -> str:
    """Return a unique path for intermediate files."""
    return f"{_scope_folder.get() or _work_folder(spark)}/{uuid4().hex}"


def _work_folder(spark: SparkSession) -> str:
    root = shared_root(spark)
    if root not in _work_folders:
        work_dir = Folder(spark, f"{root}/touchpath-work-{uuid4().hex}")
        work_dir.create()
        work_dir.file_system.deleteOnExit(work_dir.path())
        _work_folders[root] = work_dir.location
    return _work_folders[root]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate tables to a temporary directory, and delete it on exit.

    Use this for jobs that publish their results: DataFrames backed by these tables must not outlive the block.
    """
    scratch_dir = Folder(spark, scratch_location(spark))
    token = _scope_folder.set(scratch_dir.location)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        scratch_dir.remove()


def materialize(
    rows: DataFrame, reader_session: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, in ``reader_session`` if given."""
    spark = reader_session or rows.sparkSession
    return _written(rows, spark, scratch_location(spark))


def _written(rows: DataFrame, spark: SparkSession, location: str) -> DataFrame:
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


class IterationCheckpointer:
    """Checkpoints a loop's state on each iteration, keeping only the latest checkpoint on disk."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = Folder(spark, scratch_location(spark))
        self._passes = 0

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, invalidating the DataFrame returned by the previous call."""
        state = _written(
            rows, self._spark, f"{self._folder.location}/{self._passes + 1}"
        )
        self._folder.remove(str(self._passes))
        self._passes += 1
        return state


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` unless the plan is already a plain scan with no shuffle or broadcast."""
    return rows if is_plain_scan(rows) else materialize(rows)


def materialize_if_expensive(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for reuse, unless recomputing them is cheaper."""
    return rows if is_small(rows) else stored(rows)
