"""Read and parse the event export from JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id, when

from touchpath.functions.json_text import TYPED_OBJECT_SETTINGS, with_typed_object
from touchpath.functions.times import parse_compact_date
from touchpath.settings import lent_settings
from touchpath.sources.schemas import EVENT_SCHEMA
from touchpath.sources.scratch import materialize

LOADED = "loaded"

LINE_KEY = ["line_id", "file_name"]


def read_line_files(spark: SparkSession, location: str) -> DataFrame:
    """Read text files recursively, returning each ``line`` with its ``file_name`` and line number (``line_id``)."""
    return with_line_numbers(
        with_file_metadata(spark.read.text(location, recursiveFileLookup=True))
    )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Select each ``line`` of a batch or streaming text source with its ``file_name`` and ``block`` offset."""
    return text_df.selectExpr(
        "_metadata.file_path as file_name",
        "_metadata.file_block_start as block",
        "value as line",
    )


def with_line_numbers(lines_with_metadata: DataFrame) -> DataFrame:
    """Add each line's number within its file as ``line_id``.

    A large file is read in blocks by many tasks. A first pass counts the lines per block, so line
    numbers don't depend on how the file is split and no task has to read a whole file.
    """
    lines = lines_with_metadata.withColumn("position", monotonically_increasing_id())
    block_stats = lines.groupBy("file_name", "block").agg(
        F.max("position").alias("last"), count("*").alias("size")
    )
    offset_expr = (
        "sum(size) over (partition by file_name order by block) - last as shift"
    )
    offsets = materialize(block_stats.selectExpr("file_name", "block", offset_expr))
    return lines.join(offsets, ["file_name", "block"]).selectExpr(
        "position + shift as line_id", "file_name", "line"
    )


def parse_lines(
    lines: DataFrame, reader_session: SparkSession | None = None
) -> DataFrame:
    """Parse lines into a materialized table of ``line_id``, ``file_name``, ``status`` and typed, nested event fields.

    The status is ``loaded`` or the first validation failure. The raw text is kept in ``line`` only for
    rejected lines. Malformed input never raises an error.
    """
    with lent_settings(lines.sparkSession, TYPED_OBJECT_SETTINGS):
        return materialize(_parse_and_validate(lines), reader_session)


def _parse_and_validate(lines: DataFrame) -> DataFrame:
    parsed = with_typed_object(lines, "line", "event", EVENT_SCHEMA)
    events = parsed.selectExpr(
        "line_id", "file_name", "line", "event is not null as readable", "event.*"
    )
    status = (
        when(~col("readable"), "unreadable")
        .when(col("event_timestamp").isNull(), "bad_timestamp")
        .when(expr(parse_compact_date("event_date")).isNull(), "bad_date")
        .when(col("event_name").isNull(), "no_name")
        .otherwise(LOADED)
    )
    return events.withColumn("status", status).selectExpr(
        "line_id",
        "file_name",
        "status",
        f"if(status = '{LOADED}', null, line) as line",
        *EVENT_SCHEMA.names,
    )


def loaded_events(parsed: DataFrame) -> DataFrame:
    """Return the events that passed parsing and validation."""
    return parsed.where(col("status") == LOADED).select(
        "line_id", "file_name", *EVENT_SCHEMA.names
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and rejection reason."""
    return parsed.where(col("status") != LOADED).select(
        "line_id", "file_name", "line", "status"
    )
