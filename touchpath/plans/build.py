"""The batch build: from the raw export to the marts, published and tested model by model.

A build first writes a manifest of its source, options and selected models. Each model is committed
with the build id, so an interrupted build can be resumed from the warehouse state alone.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from touchpath.models import activity, attribution, identity, marts, staging, stitching
from touchpath.models.inputs import read_crm
from touchpath.models.journeys import Journeys
from touchpath.operators.components import connected_components
from touchpath.operators.skew import HotKeys
from touchpath.plans import catalog
from touchpath.plans.catalog import Model
from touchpath.plans.parallel import run_in_parallel
from touchpath.sinks.warehouse import Transaction, TableReader, Warehouse
from touchpath.sources.arrivals import ArrivalSource
from touchpath.sources.export import read_export
from touchpath.sources.schemas import EVENT_SCHEMA, STAGING_INPUT_SCHEMA
from touchpath.sources.scratch import scratch_scope
from touchpath.sources.tables import read_table, create_literal_df

log = logging.getLogger(__name__)

BUILD_METADATA_KEY = "build"
DELIVERIES_METADATA_KEY = "build.deliveries"

ACTIVITY_SPECS = {
    catalog.SESSIONS: activity.SESSION_STARTED,
    catalog.CONVERSIONS: activity.FORM_SUBMITTED,
}

CRM_RESOLVERS = {
    catalog.PERSON: (identity.resolve_people, identity.PERSON_SCHEMA),
    catalog.ACCOUNT: (identity.resolve_accounts, identity.ACCOUNT_SCHEMA),
}

ATTRIBUTION_RULES = {
    catalog.FIRST_TOUCH: attribution.first_touch,
    catalog.LAST_TOUCH: attribution.last_touch,
    catalog.LINEAR: attribution.linear,
    catalog.POSITION_BASED: attribution.position_based,
}


@dataclass(frozen=True)
class BuildManifest:
    """The source, options and selected models of a build.

    The selected ``models`` are built from the export at ``source``, optionally limited by the
    ``loaded_before`` cutoff. Unselected upstream models are read as published. ``crm_dir`` holds the
    CRM tables; without it, the person and account tables have their schema but no rows.
    ``links_dir`` holds cookie links; if set, cookies are stitched using sign-ins and all links except
    ``untrusted_links``. An ``incremental`` build partitions its tables to limit what updates rewrite.
    """

    id: str
    source: str
    loaded_before: str | None = None
    models: Sequence[str] = tuple(model.name for model in catalog.MODELS)
    crm_dir: str | None = None
    links_dir: str | None = None
    untrusted_links: Sequence[str] = ()
    incremental: bool = False
    skip_downstream_of_failures: bool = False

    @classmethod
    def of(cls, warehouse: Warehouse) -> BuildManifest:
        """Load the manifest of the warehouse's latest build."""
        if BUILD_METADATA_KEY not in warehouse.notes:
            raise LookupError(f"No build has been started in {warehouse.root}.")
        return cls(**warehouse.notes[BUILD_METADATA_KEY])

    def export(
        self, spark: SparkSession, fields: StructType = STAGING_INPUT_SCHEMA
    ) -> ArrivalSource:
        """Read the raw events currently in the source, applying the ``loaded_before`` cutoff if set."""
        cutoff = self.loaded_before and datetime.fromisoformat(self.loaded_before)
        return ArrivalSource(read_export(spark, self.source, fields)).before(cutoff)

    def inputs(self, model: Model) -> tuple[Model, ...]:
        """Return a model's direct upstream dependencies in this build."""
        return (
            (catalog.ANON,)
            if model in CRM_RESOLVERS and self.crm_dir is not None
            else model.upstream
        )


@dataclass
class _SharedInputs:
    """Inputs shared by several models, each computed once before the first stage that needs it."""

    hot_cookies: HotKeys | None = None
    journeys: Journeys | None = None

    def prepare(
        self, models: Sequence[Model], warehouse: Warehouse, record: BuildManifest
    ) -> None:
        if record.links_dir is None and any(
            model in ACTIVITY_SPECS for model in models
        ):
            self.hot_cookies = activity.hot_cookies(
                warehouse.read(catalog.STAGED_EVENTS.table)
            )
        if self.journeys is None and any(
            _can_build_from_journeys(model, record) for model in models
        ):
            self.journeys = Journeys.from_stream(
                warehouse.read(catalog.STREAM.table), hot=self.hot_cookies
            ).stored()


def begin_build(
    warehouse: Warehouse, source: str, loaded_before: datetime | None = None, **options
) -> None:
    """Write a new ``BuildManifest`` with the given options. Readers see the old tables until ``finish_build`` runs."""
    record = BuildManifest(
        uuid4().hex, source, loaded_before and loaded_before.isoformat(), **options
    )
    for model in map(catalog.model_named, record.models):
        for upstream in record.inputs(model):
            if upstream.name not in record.models and upstream.table not in warehouse:
                raise LookupError(
                    f"{model.name} needs {upstream.name}, which is neither selected nor published."
                )
    with warehouse.change() as txn:
        txn.notes[BUILD_METADATA_KEY] = asdict(record)


def finish_build(
    warehouse: Warehouse, through_layer: str = catalog.LAYERS[-1]
) -> list[Model]:
    """Build the pending models up to and including ``through_layer``, and return those built by this call."""
    record = BuildManifest.of(warehouse)
    layers = catalog.LAYERS[: catalog.LAYERS.index(through_layer) + 1]
    built: list[Model] = []
    shared = _SharedInputs()
    with scratch_scope(warehouse.spark):
        for stage in catalog.STAGES:
            runnable = [
                model
                for model in stage
                if model.layer in layers and _needs_build(model, warehouse, record)
            ]
            shared.prepare(runnable, warehouse, record)
            run_in_parallel(
                warehouse.spark,
                [
                    partial(_publish, model, warehouse, record, shared)
                    for model in runnable
                ],
            )
            built += runnable
    return built


def rebuild(
    warehouse: Warehouse,
    names: Sequence[str],
    with_inputs: bool = False,
    source: str | None = None,
) -> DataFrame:
    """Rebuild the named models, plus all their ancestors if ``with_inputs``, and return their data test results.

    All other tables are left unchanged. The source and options default to those of the warehouse's
    previous build, if there is one.
    """
    previous = (
        BuildManifest("", source)
        if source and BUILD_METADATA_KEY not in warehouse.notes
        else BuildManifest.of(warehouse)
    )
    selected = set(map(catalog.model_named, names))
    for model in reversed(catalog.MODELS):
        if with_inputs and model in selected:
            selected.update(previous.inputs(model))
    model_names = [model.name for model in catalog.MODELS if model in selected]
    options = asdict(previous) | {
        "source": source or previous.source,
        "loaded_before": None,
        "models": model_names,
    }
    del options["id"]
    begin_build(warehouse, **options)
    finish_build(warehouse)
    return data_test_results(warehouse).where(col("model").isin(model_names))


def resume(warehouse: Warehouse) -> DataFrame:
    """Resume an interrupted build, and report each model's ``row_count`` and whether it was ``reused``."""
    pending_names = [model.name for model in pending_models(warehouse)]
    finish_build(warehouse)
    return (
        report(warehouse)
        .drop("failed_tests")
        .withColumn("reused", ~col("model").isin(pending_names))
    )


def pending_models(warehouse: Warehouse) -> list[Model]:
    """Return the models that the latest build selected but has not yet published."""
    record = BuildManifest.of(warehouse)
    return [
        model
        for model in map(catalog.model_named, record.models)
        if model.built_by(warehouse) != record.id
    ]


def completed_models(warehouse: Warehouse) -> list[Model]:
    """Return the published models that are not pending in the latest build."""
    pending = pending_models(warehouse)
    return [
        model
        for model in catalog.MODELS
        if model.table in warehouse and model not in pending
    ]


def _needs_build(model: Model, warehouse: Warehouse, record: BuildManifest) -> bool:
    pending = pending_models(warehouse)
    if model not in pending:
        return False
    for upstream in record.inputs(model):
        failed = record.skip_downstream_of_failures and any(
            upstream.failures(warehouse).values()
        )
        if failed or upstream in pending:
            log.warning("%s is skipped because of %s", model.table, upstream.table)
            return False
    return True


def _can_build_from_journeys(model: Model, record: BuildManifest) -> bool:
    """Return whether a model can be computed from the shared journeys.

    A mart qualifies if its attribution tables are in the same build, which avoids reading their
    touchpoint-conversion pairs.
    """
    attribution_models = [
        upstream for upstream in model.upstream if upstream in ATTRIBUTION_RULES
    ]
    return catalog.STREAM in model.upstream and all(
        upstream.name in record.models for upstream in attribution_models
    )


def _publish(
    model: Model, warehouse: Warehouse, record: BuildManifest, shared: _SharedInputs
) -> None:
    with warehouse.change() as txn:
        if model == catalog.STREAM:
            txn.unite(model.table, [upstream.table for upstream in model.upstream])
        else:
            df = _compute_model(model, txn, record, shared)
            partitioning = (
                model.partitioning_for_updates(warehouse.spark)
                if record.incremental
                else model.partitioning
            )
            txn.replace(model.table, df, partitioning)
        model.test(txn, record.id)


def _compute_model(
    model: Model, txn: Transaction, record: BuildManifest, shared: _SharedInputs
) -> DataFrame:
    spark = txn.warehouse.spark
    journeys = shared.journeys if _can_build_from_journeys(model, record) else None
    if model == catalog.STAGED_EVENTS:
        export = record.export(spark)
        txn.notes[DELIVERIES_METADATA_KEY] = (
            export.versions() if record.incremental else None
        )
        return (
            stage_events_with_delivery(export)
            if record.incremental
            else staging.stage_events(export.rows)
        )
    if model == catalog.ANON:
        spine = identity.visitor_spine(txn.read(catalog.STAGED_EVENTS.table))
        return spine if record.links_dir is None else _stitch_spine(spine, record)
    if model in CRM_RESOLVERS:
        return crm_matches(model, txn, record)
    if model in ACTIVITY_SPECS:
        events = txn.read(catalog.STAGED_EVENTS.table)
        specs = [ACTIVITY_SPECS[model]]
        if record.links_dir is None:
            return activity.build_cookie_stream(events, specs, shared.hot_cookies)
        return activity.activity_stream(events, specs, txn.read(catalog.ANON.table))
    if model in ATTRIBUTION_RULES:
        return ATTRIBUTION_RULES[model](journeys)
    if model == catalog.USER_MART:
        cookies, *facts = (txn.read(upstream.table) for upstream in model.upstream)
        visitors = (
            cookies
            if record.links_dir is None
            else stitching.aggregate_by_identity(cookies)
        )
        return (
            marts.user_mart(visitors, journeys)
            if journeys
            else marts.user_mart_from_credit(visitors, *facts)
        )
    return store_totals_and_build_mart(
        txn, marts.channel_totals(journeys) if journeys else published_totals(txn)
    )


def _stitch_spine(spine: DataFrame, record: BuildManifest) -> DataFrame:
    spark = spine.sparkSession
    trusted_links = stitching.filter_trusted_links(
        read_table(spark, record.links_dir, "cookie_links"), record.untrusted_links
    )
    components = connected_components(
        stitching.identity_links(record.export(spark, EVENT_SCHEMA).rows, trusted_links)
    )
    return stitching.resolve_spine(spine, components)


def stage_events_with_delivery(export: ArrivalSource) -> DataFrame:
    """Stage the events, tagging each with its delivery day."""
    delivery_col = catalog.BY_DELIVERY.column
    return staging.stage_events(
        export.rows.withColumn(delivery_col, export.day), keep=[delivery_col]
    )


def crm_matches(model: Model, txn: Transaction, record: BuildManifest) -> DataFrame:
    """Resolve the person or account table as of now. The result is empty if the build has no CRM."""
    (resolve, schema), spark = CRM_RESOLVERS[model], txn.warehouse.spark
    if record.crm_dir is None:
        return create_literal_df(spark, [], schema)
    return resolve(
        txn.read(catalog.ANON.table),
        read_crm(spark, record.crm_dir),
        datetime.now(timezone.utc),
    )


def published_totals(tables: TableReader) -> DataFrame:
    """Compute channel totals from the existing stream and four attribution tables, even if they are stale."""
    return marts.channel_totals_from_credit(
        *(tables.read(model.table) for model in catalog.CHANNEL_MART.upstream)
    )


def store_totals_and_build_mart(txn: Transaction, totals: DataFrame) -> DataFrame:
    """Write the totals of all channels for incremental updates to add to, and build the channel mart from them."""
    txn.replace(catalog.CHANNEL_TOTALS_TABLE, totals)
    return marts.channel_mart(txn.read(catalog.CHANNEL_TOTALS_TABLE))


def row_counts(warehouse: Warehouse) -> dict[Model, int]:
    """Count the rows currently in each completed model's table."""
    completed = completed_models(warehouse)
    tagged_dfs = [
        warehouse.read(model.table).select(lit(model.name).alias("model"))
        for model in completed
    ]
    counts = (
        dict(reduce(DataFrame.union, tagged_dfs).groupBy("model").count().collect())
        if completed
        else {}
    )
    return {model: counts.get(model.name, 0) for model in completed}


def aggregate_models(
    warehouse: Warehouse, aggregates: dict[Model, str]
) -> dict[Model, object]:
    """Evaluate one SQL aggregate expression for each of the given models."""
    aggregate_dfs = [
        warehouse.read(model.table).selectExpr(sql) for model, sql in aggregates.items()
    ]
    results = run_in_parallel(warehouse.spark, [df.first for df in aggregate_dfs])
    return {model: value for model, (value,) in zip(aggregates, results)}


def report(warehouse: Warehouse) -> DataFrame:
    """Return each model's current ``row_count`` and ``failed_tests``; both are null if it was skipped."""
    counts = row_counts(warehouse)
    failed_tests = {
        model: sum(count > 0 for count in model.failures(warehouse).values())
        for model in counts
    }
    rows = [
        (model.layer, model.name, counts.get(model), failed_tests.get(model))
        for model in catalog.MODELS
    ]
    return create_literal_df(
        warehouse.spark,
        rows,
        "layer string, model string, row_count long, failed_tests long",
    )


def rerun_data_tests(warehouse: Warehouse) -> None:
    """Rerun the data tests of all completed models."""
    with warehouse.change() as txn:
        run_in_parallel(
            warehouse.spark,
            [partial(model.test, txn) for model in completed_models(warehouse)],
        )


def data_test_results(warehouse: Warehouse) -> DataFrame:
    """Return the latest result of each data test on the completed models."""
    rows = [
        (model.name, test.column, test.kind, failures, failures == 0)
        for model in completed_models(warehouse)
        for test, failures in model.failures(warehouse).items()
    ]
    schema = (
        "model string, column_name string, test string, failures long, passed boolean"
    )
    return create_literal_df(warehouse.spark, rows, schema)
