"""Replay historical data through a stream to backfill its table or test it."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import format_string, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from touchpath.sources.files import Folder
from touchpath.sources.scratch import materialize, scratch_scope

WAITING, LANDING = "waiting", "landing"


def replay(
    history: DataFrame,
    arrival_order: Column,
    location: str,
    start_query: Callable[[str], StreamingQuery],
    batches: int,
) -> None:
    """Feed rows to a stream's landing directory in batches, by ascending numeric ``arrival_order``.

    The history is copied under ``location``. Later runs add any rows missing from that copy, regardless
    of their arrival order, and an interrupted replay resumes with the pending batches.
    """
    folder = Folder(history.sparkSession, location)
    folder.create(LANDING)
    previous_runs = folder.names(f"{WAITING}/*")
    with scratch_scope(history.sparkSession):
        if previous_runs:
            reader = history.sparkSession.read.schema(history.schema).option(
                "recursiveFileLookup", "true"
            )
            existing = reader.parquet(
                *(f"{folder.location}/{subdir}" for subdir in (WAITING, LANDING))
            )
            history = materialize(history.exceptAll(existing))
        if not previous_runs or not history.isEmpty():
            _prepare_batches(
                history,
                arrival_order,
                folder,
                f"{WAITING}/{len(previous_runs):06d}",
                batches,
            )
    query = start_query(f"{folder.location}/{LANDING}")
    try:
        for run_dir in folder.names(f"{WAITING}/*"):
            for batch_dir in folder.names(f"{WAITING}/{run_dir}/batch=*"):
                folder.rename(
                    f"{WAITING}/{run_dir}/{batch_dir}",
                    f"{LANDING}/{run_dir}-{batch_dir.removeprefix('batch=')}",
                )
                query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()


def _prepare_batches(
    history: DataFrame,
    arrival_order: Column,
    folder: Folder,
    output_dir: str,
    batches: int,
) -> None:
    percentiles = [n / batches for n in range(1, batches + 1)]
    upper_bounds = history.agg(
        percentile_approx(arrival_order, percentiles, 100)
    ).first()[0]
    temp_dir = f"draft-{uuid4().hex}"
    if upper_bounds is None:
        history.write.parquet(f"{folder.location}/{temp_dir}/batch=0")
    else:
        batch_index = sum((arrival_order > bound).cast("int") for bound in upper_bounds)
        batched = history.withColumn("batch", format_string("%06d", batch_index))
        batched.write.parquet(f"{folder.location}/{temp_dir}", partitionBy="batch")
    folder.rename(temp_dir, output_dir)
