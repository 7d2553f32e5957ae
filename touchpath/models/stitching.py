"""Identity stitching: resolve a person's cookies, across devices and renewals, to one identity.

Cookies and member IDs are vertices in a single graph. A prefix distinguishes them and sorts cookies
first, so a connected component's minimum vertex is always a cookie. A member ID shared by many cookies
adds one edge per cookie, not one per pair. The component table grows with the number of cookies, so
the two are combined with a shuffle join and never broadcast through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from touchpath.functions.sql_text import is_in
from touchpath.operators.timeline import Timeline, overall

COOKIE, MEMBER = "c", "m"


def filter_trusted_links(
    cookie_links: DataFrame, untrusted_types: Sequence[str]
) -> DataFrame:
    """Filter out links whose type is in ``untrusted_types``. Links with a null type are kept."""
    return cookie_links.where(f"{is_in('link_type', untrusted_types)} is not true")


def identity_links(raw_events: DataFrame, cookie_links: DataFrame) -> DataFrame:
    """Build the identity graph's edges from logged cookie links and sign-ins, ignoring null and empty IDs."""
    cookie_edges = cookie_links.where(
        "user_pseudo_id != '' and linked_pseudo_id != ''"
    ).selectExpr(
        f"'{COOKIE}' || user_pseudo_id as one",
        f"'{COOKIE}' || linked_pseudo_id as other",
    )
    sign_in_edges = raw_events.where(
        "user_pseudo_id != '' and user_id != ''"
    ).selectExpr(
        f"'{COOKIE}' || user_pseudo_id as one", f"'{MEMBER}' || user_id as other"
    )
    return cookie_edges.unionByName(sign_in_edges)


def as_vertices(cookies: DataFrame) -> DataFrame:
    """Filter to rows with a non-null ``user_pseudo_id`` and add its vertex ID as ``node``."""
    return cookies.where("user_pseudo_id is not null").selectExpr(
        "*", f"'{COOKIE}' || user_pseudo_id as node"
    )


def as_cookies(vertices: DataFrame) -> DataFrame:
    """Extract the ``user_pseudo_id`` from each ``node`` that is a cookie vertex."""
    return vertices.where(f"node like '{COOKIE}%'").selectExpr(
        "substr(node, 2) as user_pseudo_id"
    )


def label_cookies(cookies: DataFrame, groups: DataFrame) -> DataFrame:
    """Label each distinct non-null ``user_pseudo_id`` with its component's minimum cookie ID as ``anon_id``."""
    passthrough_columns = [
        column
        for column in cookies.columns
        if column not in ("user_pseudo_id", "anon_id")
    ]
    joined = as_vertices(cookies).join(groups.hint("merge"), "node", "left")
    return joined.selectExpr(
        "user_pseudo_id", "substr(nvl(root, node), 2) as anon_id", *passthrough_columns
    )


def resolve_spine(spine: DataFrame, groups: DataFrame) -> DataFrame:
    """Set each spine row's ``anon_id`` to its component's minimum cookie ID, preserving the null-cookie row."""
    joined = spine.join(
        groups.hint("merge"), expr(f"'{COOKIE}' || user_pseudo_id = node"), "left"
    )
    return joined.withColumn("anon_id", expr("nvl(substr(root, 2), anon_id)")).select(
        *spine.columns
    )


def aggregate_by_identity(spine: DataFrame) -> DataFrame:
    """Aggregate a stitched spine by ``anon_id``, taking the first-seen and last-seen timestamps across its cookies."""
    aggregates = F.min("first_seen_at").alias("first_seen_at"), F.max(
        "last_seen_at"
    ).alias("last_seen_at")
    return spine.groupBy("anon_id").agg(*aggregates)


def with_group_size(identities: DataFrame) -> DataFrame:
    """Add ``group_size``, the number of cookies that share each row's identity."""
    timeline = Timeline.of(identities, ["anon_id"], ["user_pseudo_id"])
    return timeline.running(group_size=overall("sum", "1")).rows
