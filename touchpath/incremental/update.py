"""Incrementally update a completed build with new or changed deliveries.

Those deliveries are restaged and diffed against their previously staged rows. Every model except the
channel mart is computed per visitor, so only the visitors in the delta are recomputed. The channel mart
is additive across visitors: their old totals are subtracted and their new totals are added.
All tables, test results and delivery versions are committed in a single transaction.
"""

from __future__ import annotations

from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from touchpath.incremental.merges import restate_activities
from touchpath.models import identity, marts
from touchpath.models.activity import IS_SESSION
from touchpath.models.journeys import CHANNEL, Journeys
from touchpath.operators.skew import other_rows, salted_join
from touchpath.plans import build, catalog
from touchpath.plans.parallel import run_in_parallel
from touchpath.sinks.warehouse import Transaction, Warehouse
from touchpath.sources.arrivals import ArrivalSource, Versions, changed_days
from touchpath.sources.scratch import materialize, scratch_scope

_STAGING_TABLE = catalog.STAGED_EVENTS.table


def apply_new_loads(warehouse: Warehouse, source: str | None = None) -> bool:
    """Apply new, rewritten and deleted deliveries. Returns False if there are none.

    Deliveries are read from the build's original export; pass ``source`` if it has moved.
    If the build was not created as ``incremental``, its first update is a full rewrite.
    """
    manifest = build.BuildManifest.of(warehouse)
    if any(model.built_by(warehouse) != manifest.id for model in catalog.MODELS):
        raise RuntimeError(
            f"A build of all models must be finished in {warehouse.root} before it can be updated."
        )
    if manifest.links_dir is not None:
        raise RuntimeError(
            "A new link can change any stitched visitor, so such a build is made anew, not updated."
        )
    manifest = replace(manifest, source=source or manifest.source, loaded_before=None)
    export = manifest.export(warehouse.spark)
    applied_versions = warehouse.notes.get(build.DELIVERIES_METADATA_KEY)
    current_versions = export.versions()
    if applied_versions == current_versions:
        return False
    with scratch_scope(warehouse.spark), warehouse.change() as txn:
        event_delta = materialize(
            _restage_deliveries(txn, export, applied_versions, current_versions)
        )
        if not event_delta.isEmpty():
            _recompute_visitors(txn, event_delta)
        if manifest.crm_dir is not None:
            # The CRM changes independently of the export, so any visitor may have gained or lost a match.
            for model in build.CRM_RESOLVERS:
                txn.replace(model.table, build.crm_matches(model, txn, manifest))
        run_in_parallel(
            warehouse.spark, [partial(model.test, txn) for model in catalog.MODELS]
        )
        txn.notes |= {
            build.BUILD_METADATA_KEY: asdict(manifest),
            build.DELIVERIES_METADATA_KEY: current_versions,
        }
    return True


def _restage_deliveries(
    txn: Transaction,
    export: ArrivalSource,
    applied_versions: Versions | None,
    current_versions: Versions,
) -> DataFrame:
    """Overwrite changed deliveries in staging. Returns added and removed events, with the net count in ``balance``."""
    days = (
        None
        if applied_versions is None
        else changed_days(applied_versions, current_versions)
    )
    if days is None:
        txn.replace(
            _STAGING_TABLE,
            build.stage_events_with_delivery(export),
            catalog.BY_DELIVERY,
        )
    else:
        staged = build.stage_events_with_delivery(export.on(days))
        txn.replace_partitions(
            _STAGING_TABLE,
            staged,
            catalog.BY_DELIVERY,
            also=lambda day: int(day) in days,
        )
    old_events, new_events = (
        reader.read(_STAGING_TABLE, partitions=days) for reader in (txn.warehouse, txn)
    )
    signed_events = new_events.withColumn("balance", lit(1)).union(
        old_events.withColumn("balance", lit(-1))
    )
    return (
        signed_events.groupBy(*new_events.columns)
        .agg(F.sum("balance").alias("balance"))
        .where("balance != 0")
    )


def _recompute_visitors(txn: Transaction, event_delta: DataFrame) -> None:
    warehouse = txn.warehouse
    earliest_change = F.min("event_timestamp").alias("since")
    affected_customers = materialize(
        event_delta.groupBy(col("user_pseudo_id").alias("customer")).agg(
            earliest_change
        )
    )
    customer_ids = affected_customers.select("customer")
    visitor_ids = affected_customers.selectExpr("customer as anon_id")
    old_stream = materialize(
        warehouse.read(catalog.STREAM.table, matching=customer_ids)
    )
    spine, stream = _restate_spine_and_stream(
        txn,
        event_delta,
        warehouse.read(catalog.ANON.table, matching=visitor_ids),
        old_stream,
    )

    # An event can only affect the attribution of conversions at or after its timestamp.
    conversions = salted_join(
        stream.union(old_stream).where(f"not {IS_SESSION}"),
        affected_customers,
        ["customer"],
    )
    conversions = conversions.where("ts >= since").selectExpr(
        "activity_id as conversion_id", "ts as conversion_at"
    )
    journeys, old_contribution, affected_conversions = run_in_parallel(
        warehouse.spark,
        [
            lambda: Journeys.from_stream(stream).stored(),
            lambda: materialize(marts.channel_totals(Journeys.from_stream(old_stream))),
            lambda: materialize(conversions.distinct()),
        ],
    )

    def refresh_model(model: catalog.Model) -> None:
        if model in build.ACTIVITY_SPECS:
            stale_keys = customer_ids
            new_rows = stream.where(
                col("activity") == build.ACTIVITY_SPECS[model].activity
            )
        elif model in build.ATTRIBUTION_RULES:
            attribution = build.ATTRIBUTION_RULES[model](journeys)
            stale_keys = affected_conversions
            new_rows = attribution.join(affected_conversions, "conversion_id", "semi")
        else:
            stale_keys = visitor_ids
            new_rows = (
                spine if model == catalog.ANON else marts.user_mart(spine, journeys)
            )
        txn.replace_rows(
            model.table,
            stale_keys,
            new_rows,
            model.partitioning_for_updates(warehouse.spark),
        )

    def refresh_channel_mart() -> None:
        totals = _apply_totals_delta(
            warehouse.read(catalog.CHANNEL_TOTALS_TABLE),
            old_contribution,
            marts.channel_totals(journeys),
        )
        txn.replace(
            catalog.CHANNEL_MART.table, build.store_totals_and_build_mart(txn, totals)
        )

    visitor_models = (
        catalog.USER_MART,
        *build.ATTRIBUTION_RULES,
        *build.ACTIVITY_SPECS,
        catalog.ANON,
    )
    run_in_parallel(
        warehouse.spark,
        [
            refresh_channel_mart,
            *(partial(refresh_model, model) for model in visitor_models),
        ],
    )


def _restate_spine_and_stream(
    txn: Transaction, event_delta: DataFrame, spine: DataFrame, stream: DataFrame
) -> list[DataFrame]:
    """Recompute the visitor spine and activity stream for the affected visitors.

    Stored rows are used in place of historical events. Only visitors with deleted events are rebuilt from staging.
    """
    events = event_delta.where("balance > 0").drop("balance")
    visitors_to_rebuild = event_delta.where("balance < 0").select("user_pseudo_id")
    if not visitors_to_rebuild.isEmpty():
        visitors_to_rebuild = materialize(visitors_to_rebuild.distinct())
        events = materialize(
            events.union(txn.read(_STAGING_TABLE, matching=visitors_to_rebuild))
        )
        spine, stream = other_rows(spine, visitors_to_rebuild), other_rows(
            stream, visitors_to_rebuild.toDF("customer")
        )
    boundary_events = spine.selectExpr(
        "user_pseudo_id",
        "explode(array(first_seen_at, last_seen_at)) as event_timestamp",
    )
    return run_in_parallel(
        txn.warehouse.spark,
        [
            lambda: materialize(
                identity.visitor_spine(
                    boundary_events.union(events.select(*boundary_events.columns))
                )
            ),
            lambda: materialize(restate_activities(stream, events)),
        ],
    )


def _apply_totals_delta(
    totals: DataFrame, old_contribution: DataFrame, new_contribution: DataFrame
) -> DataFrame:
    metrics = [column for column in totals.columns if column not in CHANNEL]
    retractions = old_contribution.selectExpr(
        *CHANNEL, *(f"-{metric} as {metric}" for metric in metrics)
    )
    combined = totals.unionByName(retractions).unionByName(new_contribution)
    updated_totals = combined.groupBy(*CHANNEL).agg(
        *(expr(f"sum({metric}) as {metric}") for metric in metrics)
    )
    # Subtraction can leave a rounding error, so set credit to exactly zero where no converters remain.
    corrected_credit = {
        credit_column: expr(f"if({count_column} = 0, 0, {credit_column})")
        for credit_column, count_column in marts.CREDIT_CONVERTERS.items()
    }
    return updated_totals.withColumns(corrected_credit).where(
        "total_sessions > 0 or total_conversions > 0"
    )


def compare_channel_marts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two channel mart snapshots side by side, using 0 where a snapshot is missing the channel."""
    credit_columns = list(marts.CREDIT_CONVERTERS)
    previous = before.selectExpr(
        *CHANNEL,
        "total_sessions as sessions_before",
        "linear_conversions as linear_conversions_before",
    )
    combined = previous.unionByName(
        after.select(*CHANNEL, "total_sessions", *credit_columns),
        allowMissingColumns=True,
    )
    metrics = [
        "sessions_before",
        "total_sessions",
        "linear_conversions_before",
        *credit_columns,
    ]
    return combined.groupBy(*CHANNEL).agg(
        *(expr(f"nvl(sum({metric}), 0) as {metric}") for metric in metrics)
    )
