"""Write streaming micro-batches to a warehouse with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from touchpath.models.activity import DEDUP_KEY
from touchpath.sinks.layout import Partitioning, by_period
from touchpath.sinks.warehouse import Transaction, Warehouse
from touchpath.sources.scratch import materialize


def get_stream_dir(warehouse: Warehouse, table: str) -> str:
    """Return the working directory of the stream that maintains ``table``."""
    return f"{warehouse.root}/streams/{table}"


def build_idempotent_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    table: str,
    merge_batch: Callable[[Transaction, DataFrame], object],
) -> DataStreamWriter:
    """Build an update-mode writer that commits each merged micro-batch together with its batch ID.

    After a restart, Spark may rerun the last batch. If it was already committed, the table writes are
    skipped, but the batch is still evaluated because that is what updates the state store.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not warehouse.apply_once(
            table, batch_id, lambda txn: merge_batch(txn, batch)
        ):
            batch.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option(
        "checkpointLocation", f"{get_stream_dir(warehouse, table)}/checkpoint"
    )


def upsert_aggregates(
    txn: Transaction,
    table: str,
    partial_aggs: DataFrame,
    keys: list[str],
    merge_exprs: dict[str, str],
    partitioning: Partitioning,
) -> None:
    """Merge ``partial_aggs`` into the stored rows by key. ``merge_exprs`` maps each column to its SQL aggregate."""

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(expr(f"{sql} as {name}") for name, sql in merge_exprs.items())
        )

    merged = incoming = materialize(aggregate_by_key(partial_aggs), txn.warehouse.spark)
    if table in txn.warehouse:
        merged = aggregate_by_key(
            incoming.unionByName(txn.read(table, matching=incoming.select(*keys)))
        )
    txn.replace_rows(table, incoming.select(*keys), merged, partitioning)


def upsert_earliest_events(txn: Transaction, table: str, batch: DataFrame) -> DataFrame:
    """Upsert a batch holding the earliest event per activity, and return the upserted rows.

    An incoming event's timestamp is never later than the one it replaces, so earlier partitions can be pruned.
    """
    incoming = materialize(batch, txn.warehouse.spark)
    keys_to_replace = incoming.select(*DEDUP_KEY, "ts")
    if table in txn.warehouse:
        existing = txn.read(table, matching=incoming.select(*DEDUP_KEY), since=incoming)
        keys_to_replace = materialize(existing.select(*keys_to_replace.columns))
    txn.replace_rows(
        table, keys_to_replace, incoming, by_period(txn.warehouse.spark, "ts")
    )
    return incoming
