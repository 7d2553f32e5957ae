"""Jobs that replay a data directory's history through a stream and return the resulting table.

Rerunning a job with the same ``target`` processes only the rows added since the previous run.
To run the same stream on incoming files, use ``Stream.follow`` or the ``follow`` command.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from touchpath.functions.sql_text import is_in
from touchpath.models.inputs import read_raw_events
from touchpath.sinks.warehouse import Warehouse
from touchpath.sources.schemas import EXPORT_LINES_SCHEMA
from touchpath.sources.sizes import input_bytes
from touchpath.sources.tables import read_table
from touchpath.streaming.abandonment import DEFAULT_ABANDONMENT_TIMEOUT
from touchpath.streaming.replay import replay
from touchpath.streaming.sink import get_stream_dir
from touchpath.streaming.streams import STREAMS
from touchpath.streaming.visits import DEFAULT_GAP

DEFAULT_NUM_BATCHES = 3

# Input bytes per state partition in a replay, with at least one partition per core. Session config takes precedence.
BYTES_PER_STATE_PARTITION = 4 * 2**30


def _run_stream_replay(
    stream_name: str,
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    batches: int,
    **options,
) -> DataFrame:
    stream = STREAMS[stream_name]
    warehouse = Warehouse(spark, target)
    if stream.schema == EXPORT_LINES_SCHEMA:
        history = read_table(spark, data_dir, "export_lines")
        arrival_order = col("line_id")
    else:
        history = read_raw_events(spark, data_dir, stream.schema)
        arrival_order = unix_micros("loaded_at")
    if stream.event_names:
        history = history.where(is_in("event_name", stream.event_names))
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        input_bytes(history) // BYTES_PER_STATE_PARTITION,
    )
    start_query = partial(
        stream.follow,
        warehouse=warehouse,
        every=timedelta(0),
        state_partitions=num_partitions,
        **options,
    )
    replay(
        history,
        arrival_order,
        get_stream_dir(warehouse, stream.table),
        start_query,
        batches,
    )
    return stream.read(warehouse)


def stream_export_staging(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stage marketing events from incoming JSON lines, processing each line exactly once.

    The staged table is partitioned by event date. Lines that can't be loaded are quarantined and never
    fail the stream.
    """
    return _run_stream_replay("export_staging", spark, data_dir, target, batches)


def stream_activity_feeders(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Derive sessions and conversions from incoming events, deduplicated across micro-batches.

    The table always matches the batch activities over all events so far, excluding sequence numbers. A
    late-arriving session start with an earlier timestamp replaces the stored one.
    """
    return _run_stream_replay("activity_feeders", spark, data_dir, target, batches)


def stream_visitor_profiles(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain a live profile for each visitor.

    Intended for systems that react to visitors between batch builds. A profile holds the first and last
    seen times, distinct session and conversion counts, and the latest known source.
    """
    return _run_stream_replay("visitor_profiles", spark, data_dir, target, batches)


def stream_channel_hourly(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain live counts of session starts and form submits per channel and hour.

    The counts immediately reveal a campaign launch or a broken tracking tag. Events are deduplicated
    across micro-batches, and a late event updates the count for its UTC hour.
    """
    return _run_stream_replay("channel_hourly", spark, data_dir, target, batches)


def stream_last_touch(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Attribute incoming conversions to their last touch, recomputing when a session arrives late.

    The table always matches the batch model over all events so far. A conversion that arrives before its
    touch is written once the touch arrives.
    """
    return _run_stream_replay("last_touch", spark, data_dir, target, batches)


def stream_gap_sessions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    gap: timedelta = DEFAULT_GAP,
) -> DataFrame:
    """Sessionize incoming events into visits by inactivity gap, ignoring session IDs.

    Events without a session ID are therefore included. Inactivity longer than ``gap`` ends a visit, and a
    late event can merge two visits.
    """
    return _run_stream_replay("gap_sessions", spark, data_dir, target, batches, gap=gap)


def stream_form_abandonment(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    patience: timedelta = DEFAULT_ABANDONMENT_TIMEOUT,
) -> DataFrame:
    """Maintain a live table of forms that were started but not submitted before the timeout.

    Intended for sending reminders. A form start is completed if the visitor submits that form within
    ``patience``, in any session. A late-arriving submit retracts the abandonment flag.
    """
    return _run_stream_replay(
        "form_abandonment", spark, data_dir, target, batches, patience=patience
    )
