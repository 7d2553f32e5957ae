"""Slowly changing dimension (SCD Type 2) history for tables that each build overwrites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchpath.sinks.layout import Partitioning
from touchpath.sinks.warehouse import Transaction

USER_HISTORY = "history.analytics_user"

# Open versions are in partition 0. Closed versions are partitioned by closing run, so later merges never read them.
OPEN_PARTITION = 0
CLOSING_RUN_PARTITIONING = Partitioning(
    "closed_in", "valid_to_run", f"nvl(valid_to_run, {OPEN_PARTITION})"
)


def merge_snapshot(
    txn: Transaction,
    table: str,
    snapshot: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    run: int,
) -> None:
    """Insert a version for each key that is new or whose ``tracked_columns`` changed, and close its previous version.

    Run numbers start at 1. Comparisons are null-safe, rows with a null key are dropped, and keys missing
    from the snapshot keep their open version.
    """
    incoming = snapshot.where(f"{key} is not null").selectExpr(
        key, f"{run} as valid_from_run", "int(null) as valid_to_run", *tracked_columns
    )
    if table not in txn.warehouse:
        txn.replace(table, incoming, CLOSING_RUN_PARTITIONING)
        return
    tracked_struct = f"struct({', '.join(tracked_columns)})"
    open_versions = txn.read(table, partitions=[OPEN_PARTITION]).selectExpr(
        key, "valid_from_run as since", f"{tracked_struct} as old"
    )
    joined = open_versions.join(
        incoming.selectExpr(key, f"{tracked_struct} as new"), key, "full"
    )
    old_struct = f"struct(since as valid_from_run, if(differs, {run}, null) as valid_to_run, old as version)"
    new_struct = f"struct({run} as valid_from_run, int(null) as valid_to_run, if(differs, new, null) as version)"
    compared = joined.selectExpr("*", "new is not null and not old <=> new as differs")
    versions = compared.selectExpr(key, f"inline(array({old_struct}, {new_struct}))")
    rows = versions.where("version is not null").select(
        key, "valid_from_run", "valid_to_run", "version.*"
    )
    txn.replace_partitions(table, rows, CLOSING_RUN_PARTITIONING)
