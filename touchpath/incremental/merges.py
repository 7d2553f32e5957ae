"""Merge a batch into the identity or activity tables without rereading earlier batches.

Each merge looks up only the rows affected by the batch and rewrites only the partitions that change.
Merges are idempotent, but deletes in the source are not propagated.
Run them through ``IncrementalLoads.apply_next``, which commits the rows and the checkpoint atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from touchpath.functions.sql_text import is_in
from touchpath.models import activity, identity, stitching
from touchpath.models.staging import stage_events
from touchpath.operators.components import connected_components
from touchpath.operators.skew import null_safe_join, shuffled_join
from touchpath.sinks.layout import by_key
from touchpath.sinks.warehouse import Transaction, Warehouse
from touchpath.sources.schemas import ACTIVITY_STREAM_SCHEMA
from touchpath.sources.scratch import materialize, materialize_if_expensive

VISITORS = "identity.visitors"
STITCHED_COOKIES = "identity.stitched_cookies"
LINK_GROUPS = "identity.link_groups"
ACTIVITIES = "activity.activities"

ACTIVITY_KEY = ["activity_id", "activity"]


def _merge_visitor_spans(
    seen: DataFrame, warehouse: Warehouse, table: str
) -> DataFrame:
    """Extend each incoming visitor's time range to cover the stored one. The ``old`` struct holds the stored row, if any."""
    existing = warehouse.read(table, matching=seen.select("anon_id")).selectExpr(
        "anon_id", "struct(*) as old"
    )
    merged_bounds = {
        "first_seen_at": least("first_seen_at", "old.first_seen_at"),
        "last_seen_at": greatest("last_seen_at", "old.last_seen_at"),
    }
    return null_safe_join(seen, existing, ["anon_id"], "left").withColumns(
        merged_bounds
    )


def merge_visitors(change: Transaction, raw: DataFrame, batch: int) -> None:
    """Insert new visitors and extend existing visitors' time ranges, recording the batch of each insert and update."""
    incoming = identity.visitor_spine(stage_events(raw)).drop("user_pseudo_id")
    updates = incoming.withColumns(
        {"inserted_in": lit(batch), "changed_in": lit(batch)}
    )
    if VISITORS in change.warehouse:
        merged = _merge_visitor_spans(
            materialize_if_expensive(updates), change.warehouse, VISITORS
        )
        changed = merged.where(
            "old is null or first_seen_at < old.first_seen_at or last_seen_at > old.last_seen_at"
        )
        updates = changed.withColumn(
            "inserted_in", coalesce("old.inserted_in", "inserted_in")
        ).drop("old")
    change.upsert(VISITORS, updates, ["anon_id"], by_key(raw.sparkSession, "anon_id"))


def restate_activities(existing: DataFrame, events: DataFrame) -> DataFrame:
    """Recompute customers' activity streams from all their ``existing`` activities and new staged events.

    Events previously dropped by deduplication would be dropped again, so the full history is not needed.
    """
    existing_events = activity.as_staged_events(existing)
    return activity.activity_stream(
        existing_events.unionByName(events.select(*existing_events.columns))
    )


def diff_activity_streams(old_stream: DataFrame, new_stream: DataFrame) -> DataFrame:
    """Return the latest version of each activity in either stream, with its ``change`` type."""
    before = old_stream.selectExpr(*ACTIVITY_KEY, "struct(*) as old")
    after = new_stream.selectExpr(*ACTIVITY_KEY, "struct(*) as new")
    change_type = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "deleted")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("updated")
    )
    joined = before.join(after, ACTIVITY_KEY, "full")
    return joined.select(
        coalesce("new", "old").alias("row"), change_type.alias("change")
    ).select("row.*", "change")


def merge_activities(change: Transaction, raw: DataFrame) -> None:
    """Insert new activities, delete session starts superseded by an earlier one, and renumber occurrences."""
    events = stage_events(raw).where(is_in("event_name", activity.CORE_EVENTS))
    customer_partitioning = by_key(raw.sparkSession, "customer")
    if ACTIVITIES not in change.warehouse:
        change.replace(
            ACTIVITIES, activity.activity_stream(events), customer_partitioning
        )
        return
    affected_customers = materialize_if_expensive(
        events.selectExpr("user_pseudo_id as customer").distinct()
    )
    existing = materialize(
        change.warehouse.read(ACTIVITIES, matching=affected_customers)
    )
    changed = diff_activity_streams(
        existing, restate_activities(existing, events)
    ).where("change != 'unchanged'")
    updates = changed.selectExpr(
        *ACTIVITY_STREAM_SCHEMA.names, "change = 'deleted' as deleted"
    )
    change.upsert(
        ACTIVITIES,
        updates,
        [*ACTIVITY_KEY, "customer"],
        customer_partitioning,
        deleted="deleted",
    )


def merge_links(change: Transaction, raw: DataFrame, cookie_links: DataFrame) -> None:
    """Merge new cookies and links into the stitched identities.

    The stored connected components keep every vertex, including member IDs and cookies without events, because
    a later link may connect through any of them. Only the contracted graph of components is traversed again.
    """
    warehouse = change.warehouse
    links = stitching.identity_links(raw, cookie_links)
    cookies = stage_events(raw).select("user_pseudo_id")
    node_partitioning = by_key(warehouse.spark, "node")
    cookie_partitioning = by_key(warehouse.spark, "user_pseudo_id")
    if LINK_GROUPS not in warehouse:
        components = connected_components(links)
        change.replace(LINK_GROUPS, components, node_partitioning)
        change.replace(
            STITCHED_COOKIES,
            stitching.label_cookies(cookies.distinct(), components),
            cookie_partitioning,
        )
        return
    root_mapping = connected_components(_map_links_to_roots(links, warehouse))
    members = warehouse.read(
        LINK_GROUPS, matching=root_mapping.selectExpr("node as root")
    )
    remapped_members = shuffled_join(
        members, root_mapping.toDF("root", "new_root"), ["root"]
    ).select("node", "new_root")
    node_updates = materialize(root_mapping.union(remapped_members))
    change.upsert(LINK_GROUPS, node_updates, ["node"], node_partitioning)

    affected_cookies = materialize(
        cookies.union(stitching.as_cookies(node_updates)).distinct()
    )
    existing = warehouse.read(
        STITCHED_COOKIES, matching=affected_cookies
    ).withColumnRenamed("anon_id", "old_id")
    components = change.read(
        LINK_GROUPS, matching=stitching.as_vertices(affected_cookies).select("node")
    )
    labelled = stitching.label_cookies(
        cookies.distinct().join(existing, "user_pseudo_id", "full"), components
    )
    relabelled = labelled.where("not anon_id <=> old_id").drop("old_id")
    change.upsert(STITCHED_COOKIES, relabelled, ["user_pseudo_id"], cookie_partitioning)


def _map_links_to_roots(links: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace each link endpoint with the root of its stored component, if it has one."""
    mapped_links = distinct_links = materialize_if_expensive(links.distinct())
    endpoints = materialize_if_expensive(
        distinct_links.selectExpr(
            f"explode(array({', '.join(links.columns)})) as node"
        ).distinct()
    )
    components = materialize_if_expensive(
        warehouse.read(LINK_GROUPS, matching=endpoints)
    )
    for endpoint in links.columns:
        joined = shuffled_join(
            mapped_links,
            components.toDF(endpoint, "root"),
            [endpoint],
            "left",
            skewed_like=distinct_links,
        )
        mapped_links = joined.withColumn(endpoint, coalesce("root", endpoint)).drop(
            "root"
        )
    return mapped_links


def diff_identities(old_identities: DataFrame, new_identities: DataFrame) -> DataFrame:
    """Return each stitched cookie's current and previous identity, with its ``change`` type."""
    previous = old_identities.withColumnRenamed("anon_id", "previous_anon_id")
    change_type = (
        when(col("previous_anon_id").isNull(), "new")
        .when(col("previous_anon_id") != col("anon_id"), "relabelled")
        .otherwise("unchanged")
    )
    return new_identities.join(
        previous.hint("merge"), "user_pseudo_id", "left"
    ).withColumn("change", change_type)
