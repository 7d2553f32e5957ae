"""Stage events from a stream of JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from touchpath.models.staging import stage_events
from touchpath.sinks.layout import Partitioning
from touchpath.sinks.warehouse import Transaction, Warehouse
from touchpath.sources.json_lines import (
    LINE_KEY,
    loaded_events,
    with_file_metadata,
    with_line_numbers,
    parse_lines,
    rejected_lines,
)
from touchpath.sources.schemas import EXPORT_LINES_SCHEMA
from touchpath.sources.sizes import ensure_parallelism
from touchpath.streaming.sink import build_idempotent_writer

STAGED_EVENTS_TABLE = "live.staged_events"
QUARANTINE_TABLE = "quarantine.streamed_lines"


def arriving_lines(reader: DataStreamReader, landing: str) -> DataFrame:
    """Read export lines from the text and Parquet files under ``landing`` as a single stream."""
    is_parquet = "endswith(_metadata.file_name, '.parquet')"
    parquet_rows = reader.schema(EXPORT_LINES_SCHEMA).parquet(landing).where(is_parquet)
    text_rows = reader.schema("value string").text(landing).where(f"not {is_parquet}")
    return parquet_rows.unionByName(
        with_file_metadata(text_rows), allowMissingColumns=True
    )


def stage_lines(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append marketing events to a date-partitioned table, and quarantine lines that can't be loaded.

    A text line is identified by its source file and line number, regardless of how the file is read.
    """
    return build_idempotent_writer(lines, warehouse, STAGED_EVENTS_TABLE, _append_batch)


def _append_batch(change: Transaction, batch: DataFrame) -> None:
    lines = batch.where("block is null").drop("block")
    text_rows = batch.where("block is not null").drop("line_id")
    if not text_rows.isEmpty():
        lines = lines.unionByName(with_line_numbers(text_rows))
    parsed = parse_lines(ensure_parallelism(lines, "line_id"), change.warehouse.spark)
    change.append(
        STAGED_EVENTS_TABLE,
        stage_events(loaded_events(parsed), keep=LINE_KEY),
        Partitioning("event_date"),
    )
    change.append(QUARANTINE_TABLE, rejected_lines(parsed))
