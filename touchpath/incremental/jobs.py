"""Jobs that incrementally update warehouse tables from a growing data directory.

When rerun with the same ``target``, each job ingests only new data. A cutoff initializes a new target
from historical data in batches: rows that landed before it form one batch, and the rest form the next.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchpath import example_dates
from touchpath.functions.times import instant
from touchpath.incremental import erasure, history, late_data, merges, shards, update
from touchpath.incremental.loads import IncrementalLoads
from touchpath.models import identity, marts
from touchpath.models.inputs import read_raw_events, read_staging_input
from touchpath.models.journeys import Journeys
from touchpath.models.staging import stage_events
from touchpath.plans import build, catalog
from touchpath.sinks.warehouse import Transaction, Warehouse
from touchpath.sources.arrivals import ArrivalSource
from touchpath.sources.export import ShardDay, export_location, is_intraday
from touchpath.sources.scratch import materialize
from touchpath.sources.sizes import ensure_parallelism
from touchpath.sources.tables import read_table, create_literal_df

TRACKED_USER_COLUMNS = (
    "total_conversions",
    "first_touch_source",
    "first_touch_medium",
    "last_touch_source",
    "last_touch_medium",
)


def _pending_steps(
    cutoffs: Sequence[datetime], last_applied: int
) -> list[tuple[int, datetime | None]]:
    """Return the ID and cutoff of each pending batch, followed by a final batch with no cutoff."""
    return [*enumerate(cutoffs, start=1)][last_applied:] + [
        (max(len(cutoffs), last_applied) + 1, None)
    ]


def load_export_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load JSON lines into typed date shards, quarantine invalid lines, and report each line's status.

    One malformed line must not fail a whole delivery. A valid line is a single JSON object with a timestamp,
    a valid date and an event name; ``status`` gives the first failed check. Reruns skip processed lines.
    """
    warehouse = Warehouse(spark, target)
    shards.load_lines(
        warehouse,
        ensure_parallelism(read_table(spark, data_dir, "export_lines"), "line_id"),
    )
    return shards.load_report(warehouse)


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_day: ShardDay = example_dates.BACKFILL_FROM,
    last_day: ShardDay = example_dates.BACKFILL_TO,
    cutoff: datetime | None = example_dates.CUTOFF,
) -> DataFrame:
    """Backfill a date range to pick up late-arriving rows, and report the staging table's volumes.

    If the table does not exist, it is first created from the rows loaded before ``cutoff``.
    After that, partitions outside the range are never modified.
    """
    warehouse = Warehouse(spark, target)
    raw = read_staging_input(spark, data_dir)
    if shards.DAILY_STAGING not in warehouse:
        shards.write_staging(warehouse, ArrivalSource(raw).before(cutoff).rows)
    shards.backfill(warehouse, raw, first_day, last_day)
    return shards.staging_volumes(warehouse).withColumn(
        "backfilled", col("shard_day").between(first_day, last_day)
    )


def supersede_intraday(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load provisional intraday shards, overwrite them with any daily shards, and return a per-day report.

    Every shard in ``data_dir`` is treated as a new delivery, so the directory only needs the latest shards.
    """
    warehouse = Warehouse(spark, target)
    raw = read_raw_events(spark, data_dir)
    for delivery in (raw.where(is_intraday()), raw.where(~is_intraday())):
        shards.merge_shards(warehouse, delivery)
    return shards.store_report(warehouse)


def identity_anon_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoffs: Sequence[datetime] = example_dates.CUTOFFS,
) -> DataFrame:
    """Upsert pending batches into the visitors table, and report which batch inserted and last updated each row.

    This keeps the visitor spine current without rereading old batches. A late event can move ``first_seen_at``
    earlier, while events within a visitor's known time range have no effect.
    """
    warehouse = Warehouse(spark, target)
    loads = IncrementalLoads(
        warehouse, merges.VISITORS, [ArrivalSource(read_staging_input(spark, data_dir))]
    )
    for batch_id, cutoff in _pending_steps(cutoffs, loads.applied):
        loads.apply_next(
            partial(merges.merge_visitors, batch=batch_id), cutoff, batch_id
        )
    return warehouse.read(merges.VISITORS)


def activity_stream_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime | None = example_dates.CUTOFF,
) -> DataFrame:
    """Merge the latest batch into the activities table, and report the inserts, updates and deletes.

    Late events also affect existing rows: an earlier session start replaces that session's activity, and later
    activities are renumbered. Returns one row per activity present before or after the merge.
    """
    warehouse = Warehouse(spark, target)
    loads = IncrementalLoads(
        warehouse,
        merges.ACTIVITIES,
        [ArrivalSource(read_staging_input(spark, data_dir))],
    )
    if not loads.applied:
        loads.apply_next(merges.merge_activities, before=cutoff)
    previous_activities = materialize(warehouse.read(merges.ACTIVITIES))
    loads.apply_next(merges.merge_activities)
    return merges.diff_activity_streams(
        previous_activities, warehouse.read(merges.ACTIVITIES)
    ).select(
        "activity",
        "activity_id",
        "ts",
        "customer",
        "activity_occurrence",
        "activity_repeated_at",
        "change",
    )


def identity_stitch_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime | None = example_dates.CUTOFF,
) -> DataFrame:
    """Upsert new cookies and links into the stitched identities, and report which identities were merged.

    One new link can merge two identities, which affects downstream systems that store the old ID. Returns one
    row per cookie, marked new, relabelled or unchanged.
    """
    warehouse = Warehouse(spark, target)
    links = ArrivalSource(read_table(spark, data_dir, "cookie_links"), "linked_at")
    loads = IncrementalLoads(
        warehouse,
        merges.STITCHED_COOKIES,
        [ArrivalSource(read_raw_events(spark, data_dir)), links],
    )
    if not loads.applied:
        loads.apply_next(merges.merge_links, before=cutoff)
    previous_identities = materialize(warehouse.read(merges.STITCHED_COOKIES))
    loads.apply_next(merges.merge_links)
    return merges.diff_identities(
        previous_identities, warehouse.read(merges.STITCHED_COOKIES)
    )


def incremental_build(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime | None = example_dates.CUTOFF,
) -> DataFrame:
    """Update all built models with newly landed rows, and compare the channel mart before and after.

    If the warehouse has no build yet, an initial build runs on the rows loaded before ``cutoff``.
    """
    warehouse = Warehouse(spark, target)
    source = export_location(spark, data_dir)
    if build.BUILD_METADATA_KEY not in warehouse.notes:
        build.begin_build(warehouse, source, loaded_before=cutoff, incremental=True)
    build.finish_build(warehouse)
    previous_mart = materialize(warehouse.read(catalog.CHANNEL_MART.table))
    update.apply_new_loads(warehouse, source)
    return update.compare_channel_marts(
        previous_mart, warehouse.read(catalog.CHANNEL_MART.table)
    )


def erase_visitors(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    last_seen_before: datetime = example_dates.RETENTION_START,
    cookies: DataFrame | None = None,
) -> DataFrame:
    """Erase visitors past the retention period from every model, and report row counts and remaining credit per model.

    To handle an erasure request instead, pass ``cookies``, a DataFrame with a ``user_pseudo_id`` column. If the
    warehouse has no build yet, an initial build runs first.
    """
    warehouse = Warehouse(spark, target)
    if build.BUILD_METADATA_KEY not in warehouse.notes:
        build.begin_build(warehouse, export_location(spark, data_dir))
    build.finish_build(warehouse)
    counts_before = build.row_counts(warehouse)
    expired = warehouse.read(catalog.ANON.table).where(
        col("last_seen_at") < instant(last_seen_before)
    )
    erasure.erase(warehouse, expired if cookies is None else cookies)

    counts_after = build.row_counts(warehouse)
    credit_columns = dict.fromkeys(catalog.ATTRIBUTION, "credit_weight") | {
        catalog.CHANNEL_MART: "linear_conversions"
    }
    credit_totals = build.aggregate_models(
        warehouse,
        {model: f"nvl(sum({column}), 0)" for model, column in credit_columns.items()},
    )
    report_rows = [
        (
            model.layer,
            model.name,
            counts_before[model],
            counts_after[model],
            credit_totals.get(model),
        )
        for model in catalog.MODELS
    ]
    schema = "layer string, model string, rows_before long, rows_after long, credit_after double"
    return create_literal_df(spark, report_rows, schema)


def snapshot_user_history(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tracked_columns: Sequence[str] = TRACKED_USER_COLUMNS,
    cutoffs: Sequence[datetime] = example_dates.CUTOFFS,
) -> DataFrame:
    """Snapshot the user mart into an SCD Type 2 history of ``tracked_columns``, with validity ranges by run.

    Each build overwrites the mart, so this is the only record of previously reported values. Returns one
    row per visitor and version, with exactly one open version per visitor.
    """
    warehouse = Warehouse(spark, target)
    export = ArrivalSource(read_staging_input(spark, data_dir))

    def merge_user_snapshot(
        txn: Transaction, run: int, cutoff: datetime | None
    ) -> None:
        events = stage_events(export.before(cutoff).rows)
        mart = marts.user_mart(
            identity.visitor_spine(events), Journeys.from_events(events, "medium")
        )
        history.merge_snapshot(
            txn, history.USER_HISTORY, mart, "anon_id", tracked_columns, run
        )

    for run, cutoff in _pending_steps(
        cutoffs, warehouse.applied_batch(history.USER_HISTORY)
    ):
        warehouse.apply_once(
            history.USER_HISTORY,
            run,
            partial(merge_user_snapshot, run=run, cutoff=cutoff),
        )
    return warehouse.read(history.USER_HISTORY)


def attribution_late_data_impact(
    spark: SparkSession, data_dir: str, grace_period: timedelta = timedelta(hours=48)
) -> DataFrame:
    """List the conversions whose last-touch credit changes when late-arriving events are included.

    This shows how reliable a report generated after ``grace_period`` is. A conversion is 'added' if it had no
    credit at that point, and 'moved' if its session or channel changed.
    """
    return late_data.find_last_touch_changes(
        read_staging_input(spark, data_dir), grace_period
    )
