"""Registry of named streams that run on files arriving in a landing directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from touchpath.models.activity import CORE_EVENTS
from touchpath.models.staging import MARKETING_EVENTS
from touchpath.sinks.warehouse import Warehouse
from touchpath.sources.schemas import EXPORT_LINES_SCHEMA, STAGING_INPUT_SCHEMA
from touchpath.streaming import (
    abandonment,
    aggregates,
    last_touch,
    staging,
    state,
    visits,
)

# Maximum input bytes per core in a micro-batch, so a backlog is processed incrementally.
BATCH_BYTES_PER_CORE = 256 * 2**20


@dataclass(frozen=True, eq=False)
class Stream:
    """A streaming job that maintains a live ``table`` and exposes its ``columns``, excluding ``left_out``.

    ``source`` reads incoming rows with the given ``schema``, and ``track`` builds their writer. If
    ``event_names`` is non-empty, it lists the only events the job uses.
    """

    table: str
    track: Callable[..., DataStreamWriter]
    schema: StructType
    event_names: Sequence[str] = ()
    columns: Sequence[str] = ("*",)
    left_out: Sequence[str] = ()
    source: Callable[[DataStreamReader, str], DataFrame] = DataStreamReader.parquet

    def follow(
        self,
        landing: str,
        warehouse: Warehouse,
        every: timedelta | None = None,
        state_partitions: int | None = None,
        **options,
    ) -> StreamingQuery:
        """Start a query that reads files recursively from ``landing``, resuming from the last checkpoint.

        ``every`` is the trigger interval. If omitted, the query processes all available files and stops.
        """
        spark = warehouse.spark
        max_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = spark.readStream.schema(self.schema).options(
            recursiveFileLookup=True, maxBytesPerTrigger=max_bytes
        )
        trigger = (
            {"availableNow": True}
            if every is None
            else {"processingTime": f"{every.total_seconds():f} seconds"}
        )
        writer = self.track(self.source(reader, landing), warehouse, **options)
        return state.start(spark, writer.trigger(**trigger), state_partitions)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the live table as of the last committed micro-batch."""
        return warehouse.read(self.table).select(*self.columns).drop(*self.left_out)


STREAMS = {
    "export_staging": Stream(
        staging.STAGED_EVENTS_TABLE,
        staging.stage_lines,
        EXPORT_LINES_SCHEMA,
        left_out=["file_name"],
        source=staging.arriving_lines,
    ),
    "activity_feeders": Stream(
        aggregates.ACTIVITIES_TABLE,
        aggregates.track_activities,
        STAGING_INPUT_SCHEMA,
        CORE_EVENTS,
        aggregates.ACTIVITY_COLUMNS,
    ),
    "visitor_profiles": Stream(
        aggregates.PROFILES_TABLE,
        aggregates.track_profiles,
        STAGING_INPUT_SCHEMA,
        MARKETING_EVENTS,
        aggregates.PROFILE_COLUMNS,
    ),
    "channel_hourly": Stream(
        aggregates.HOURLY_COUNTS_TABLE,
        aggregates.count_hourly,
        STAGING_INPUT_SCHEMA,
        CORE_EVENTS,
    ),
    "last_touch": Stream(
        last_touch.LAST_TOUCH_TABLE,
        last_touch.track_last_touch,
        STAGING_INPUT_SCHEMA,
        CORE_EVENTS,
    ),
    "gap_sessions": Stream(
        visits.VISITS_TABLE,
        visits.track_visits,
        visits.VISIT_INPUT_SCHEMA,
        columns=visits.VISIT_COLUMNS,
    ),
    "form_abandonment": Stream(
        abandonment.ABANDONED_FORMS_TABLE,
        abandonment.track_flags,
        STAGING_INPUT_SCHEMA,
        abandonment.FORM_EVENTS,
        abandonment.ABANDONMENT_KEY,
    ),
}
