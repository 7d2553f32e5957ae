"""Erase visitors from all warehouse tables without rereading the export."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from touchpath.plans import build, catalog
from touchpath.plans.parallel import run_in_parallel
from touchpath.sinks.warehouse import Transaction, Warehouse
from touchpath.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

# Cookie ID columns in priority order. The first one present in a table is its delete key.
COOKIE_COLUMNS = ("user_pseudo_id", "anonymous_customer_id", "customer", "anon_id")


def erase(warehouse: Warehouse, cookies: DataFrame) -> None:
    """Delete the visitors in ``cookies.user_pseudo_id``, as if their events had never been ingested.

    Null, duplicate and unknown IDs are ignored. All tables are committed atomically, so an interrupted
    erasure is safe to retry. The export is not modified: unless its owner also deletes the visitors
    there, a rebuild or an incremental update can reintroduce them.
    """
    if build.BuildManifest.of(warehouse).links_dir is not None:
        raise RuntimeError(
            "A cookie's links shape other stitched visitors. Erase it from the sources and build anew."
        )
    spark = warehouse.spark
    with scratch_scope(spark), warehouse.change() as change:
        cookies = materialize(cookies.select("user_pseudo_id").dropna().distinct())
        run_in_parallel(
            spark,
            [
                partial(_erase_from_table, change, table, cookies)
                for table in warehouse.tables
            ],
        )
        if catalog.PERSON.table in change.tables and catalog.ACCOUNT.table in warehouse:
            account_person_ids = warehouse.read(catalog.ACCOUNT.table).select(
                "person_id"
            )
            orphaned_ids = account_person_ids.join(
                change.read(catalog.PERSON.table), "person_id", "anti"
            )
            change.remove_rows(catalog.ACCOUNT.table, materialize(orphaned_ids))
        if change.tables and catalog.CHANNEL_MART.table in warehouse:
            change.replace(
                catalog.CHANNEL_MART.table,
                build.store_totals_and_build_mart(
                    change, build.published_totals(change)
                ),
            )
        run_in_parallel(
            spark,
            [
                partial(model.test, change)
                for model in catalog.MODELS
                if model.table in warehouse
            ],
        )
    if (archive_dir := warehouse.commits.set_aside).has(""):
        log.warning(
            "To complete the erasure, delete %s. It holds the files of earlier runs.",
            archive_dir.uri,
        )


def _erase_from_table(change: Transaction, table: str, cookies: DataFrame) -> None:
    layout = change.layout(table)
    cookie_column = next(
        (column for column in COOKIE_COLUMNS if column in layout.columns), None
    )
    if cookie_column and not layout.union_of:
        change.remove_rows(table, cookies.toDF(cookie_column))
