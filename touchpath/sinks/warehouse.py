"""Publish tables as plain directories, ``<root>/<layer>/<table>``, that contain only their current rows.

Any Parquet reader can read them. Each transaction is written to a staging location and swapped in
once complete, along with job metadata on finished models and applied loads, so data and progress
are committed together. A merge is a join that rewrites only the affected partitions.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from functools import reduce
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from touchpath.operators.skew import matching_rows, other_rows
from touchpath.sinks import sql_names
from touchpath.sinks.commits import CommitLog
from touchpath.sinks.layout import Layout, Partitioning, partition_value
from touchpath.sources.files import Folder
from touchpath.sources.scratch import (
    materialize,
    output_location,
    scratch_scope,
    stored,
)

# Metadata key listing the tables registered in the SQL catalog.
REGISTERED = "registered_tables"


def _path(name: str) -> str:
    return name.replace(".", "/")


class TableReader(ABC):
    """Base class for reading tables by their qualified name, ``layer.table``."""

    @abstractmethod
    def layout(self, name: str) -> Layout:
        """Return the table's storage layout."""

    @abstractmethod
    def scan(self, name: str) -> DataFrame:
        """Scan a stored table, including its partition column."""

    def read(
        self,
        name: str,
        matching: DataFrame | None = None,
        since: DataFrame | None = None,
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        """Read a table. The DataFrame is valid until the table is next modified.

        ``matching`` holds distinct keys to filter by. If the table is partitioned by one of the key
        columns, other partitions are pruned. ``since`` holds timestamps, and prunes the periods
        before the earliest one. ``partitions`` lists the partitions to read.
        """
        layout = self.layout(name)
        if layout.union_of:
            return reduce(
                DataFrame.union,
                (
                    self.read(table, matching, since, partitions)
                    for table in layout.union_of
                ),
            )
        df = self.scan(name)
        partitioning = layout.partitioning
        if (
            layout.is_numbered
            and matching is not None
            and partitioning.source in matching.columns
        ):
            df = df.where(col(partitioning.column).isin(partitioning.numbers(matching)))
        if since is not None:
            df = df.where(
                col(partitioning.column)
                >= min(partitioning.numbers(since), default=None)
            )
        if partitions is not None:
            df = df.where(col(partitioning.column).isin(list(partitions)))
        df = df.selectExpr(*layout.columns)
        return df if matching is None else matching_rows(df, matching)


class Warehouse(TableReader):
    """Reads and writes the published tables under one root. Assumes a single writer process."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = output_location(spark, root).rstrip("/")
        self.tables: dict[str, Layout] = {}
        self.notes: dict[str, Any] = {}
        self.commits = CommitLog(spark, self.root)
        self._lock = Lock()
        self._is_writing = False
        self._catch_up()

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def location(self, name: str) -> str:
        """Return the table's directory."""
        return f"{self.root}/{_path(name)}"

    def layout(self, name: str) -> Layout:
        if name not in self.tables:
            raise LookupError(
                f"{self.root} has no table {name}. It has: {', '.join(sorted(self.tables)) or 'none'}."
            )
        return self.tables[name]

    def scan(self, name: str) -> DataFrame:
        return self.layout(name).scan(self.spark, self.location(name))

    def publish(
        self,
        name: str,
        rows: DataFrame,
        partitioning: Partitioning | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Overwrite a table and return its published contents."""
        with self.change() as txn:
            txn.replace(name, rows, partitioning, file_format)
        return self.read(name)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits its writes and metadata together if the block succeeds."""
        with self._lock:
            if not self._is_writing:
                self._catch_up()
                self.commits.clear_stopped_drafts()
                self._is_writing = True
        txn = Transaction(self)
        try:
            yield txn
            with self._lock:
                if self._catch_up():
                    raise RuntimeError(f"Another writer changed {self.root} meanwhile.")
        except BaseException:
            self.commits.discard(txn.id)
            raise
        with self._lock:
            tables = self.tables | txn.tables
            metadata = self.notes | txn.notes
            state = {
                "tables": {name: asdict(layout) for name, layout in tables.items()},
                "notes": metadata,
            }
            self.commits.commit(state, txn.id, txn.paths)
            old_tables, self.tables, self.notes = self.tables, tables, metadata
            for name in filter(txn.tables.get, metadata.get(REGISTERED, [])):
                sql_names.refresh_catalog_entry(
                    self.spark,
                    name,
                    old_tables[name],
                    tables[name],
                    self.location(name),
                )

    def apply_once(
        self, job: str, batch: int, merge_fn: Callable[[Transaction], object]
    ) -> bool:
        """Commit a batch idempotently. Return False if the job already committed this batch ID or a later one."""
        if batch <= self.applied_batch(job, default=-1):
            return False
        with scratch_scope(self.spark), self.change() as txn:
            merge_fn(txn)
            txn.notes[f"{job}.applied_batch"] = batch
        return True

    def applied_batch(self, job: str, default: int = 0) -> int:
        """Return the ID of the job's last committed batch."""
        return self.notes.get(f"{job}.applied_batch", default)

    def register(self, names: Sequence[str]) -> None:
        """Register tables in the catalog as ``layer.table`` and keep them in sync. List views after their sources."""
        with self.change() as txn:
            for name in names:
                sql_names.register(
                    self.spark, name, self.layout(name), self.location(name)
                )
            txn.notes[REGISTERED] = list(
                dict.fromkeys([*self.notes.get(REGISTERED, []), *names])
            )

    def _catch_up(self) -> bool:
        """Load the latest committed state. Return False if already up to date."""
        state = self.commits.catch_up()
        if state:
            self.tables = {
                name: Layout.from_record(fields)
                for name, fields in state["tables"].items()
            }
            self.notes = state["notes"]
        return state is not None


@contextmanager
def publishing(spark: SparkSession, root: str | None) -> Iterator[Warehouse]:
    """Yield the warehouse at ``root`` and delete the block's intermediate tables on exit."""
    with scratch_scope(spark):
        yield Warehouse(spark, root)


class Transaction(TableReader):
    """Staged writes, one per table, that are visible only within the transaction until it commits."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.id = f"{warehouse.commits.version + 1:010d}-{uuid4().hex[:12]}"
        self.tables: dict[str, Layout] = {}
        self.notes: dict[str, Any] = {}
        self.paths: dict[str, bool] = {}
        self._staying: dict[str, Sequence[str]] = {}

    def layout(self, name: str) -> Layout:
        return self.tables.get(name) or self.warehouse.layout(name)

    def scan(self, name: str) -> DataFrame:
        if name not in self.tables:
            return self.warehouse.scan(name)
        spark = self.warehouse.spark
        layout = self.tables[name]
        staged = layout.scan(spark, self._draft(name))
        retained = self._staying.get(name)
        return (
            staged.unionByName(
                layout.scan(spark, self.warehouse.location(name), retained)
            )
            if retained
            else staged
        )

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partitioning: Partitioning | None = None,
        file_format: str = "parquet",
    ) -> None:
        """Overwrite an entire table."""
        self._write(name, rows, Layout.of(rows, partitioning, file_format))
        self.paths[_path(name)] = True

    def unite(self, name: str, source_tables: Sequence[str]) -> None:
        """Replace a table with a union view over tables that have the same columns. No data is copied."""
        self.tables[name] = Layout(
            self.layout(source_tables[0]).schema, union_of=tuple(source_tables)
        )
        self.paths[_path(name)] = False
        Folder(self.warehouse.spark, self._draft(name)).create()

    def append(
        self, name: str, rows: DataFrame, partitioning: Partitioning | None = None
    ) -> None:
        """Append rows to a table, creating it with ``partitioning`` if it doesn't exist."""
        if name not in self.warehouse:
            self.replace(name, rows, partitioning)
            return
        staging_dir = self._write(name, rows, self._fitting(name, rows))
        self._staying[name] = [""]
        for partition in (
            self._partitions(name, staging_dir)
            if self.tables[name].partitioning
            else [""]
        ):
            for file in staging_dir.names(f"{partition}/part-*"):
                self.paths["/".join(filter(None, [_path(name), partition, file]))] = (
                    True
                )

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        partitioning: Partitioning,
        also: Callable[[str], bool] = lambda value: False,
    ) -> None:
        """Overwrite the partitions in ``rows``, and drop any others whose value satisfies the ``also`` predicate."""
        if name not in self.warehouse:
            self.replace(name, rows, partitioning)
            return
        written = set(
            self._partitions(name, self._write(name, rows, self._fitting(name, rows)))
        )
        existing = set(
            self._partitions(
                name, Folder(self.warehouse.spark, self.warehouse.location(name))
            )
        )
        replaced = written | {
            partition for partition in existing if also(partition_value(partition))
        }
        self._staying[name] = sorted(existing - replaced)
        self.paths.update(
            {
                f"{_path(name)}/{partition}": partition in written
                for partition in sorted(replaced)
            }
        )

    def replace_rows(
        self, name: str, keys_df: DataFrame, rows: DataFrame, partitioning: Partitioning
    ) -> None:
        """Delete the existing rows that match the distinct keys in ``keys_df``, and insert ``rows``.

        The keys must include the column the table is partitioned by. Matching is null-safe.
        ``partitioning`` applies if the table is new or not yet partitioned.
        """
        if name not in self.warehouse:
            self.replace(name, rows, partitioning)
        elif not self.layout(name).is_numbered:
            self.replace(
                name,
                other_rows(self.read(name), keys_df).unionByName(rows),
                partitioning,
            )
        else:
            partitioning = self._fitting(name, rows).partitioning
            rows = stored(rows)
            affected = partitioning.numbers(
                keys_df.select(partitioning.source).union(
                    rows.select(partitioning.source)
                )
            )
            merged = other_rows(
                self.read(name, partitions=affected), keys_df
            ).unionByName(rows)
            self.replace_partitions(
                name, merged, partitioning, also=lambda value: int(value) in affected
            )

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        partitioning: Partitioning,
        deleted: str | None = None,
    ) -> None:
        """Upsert ``rows``, which must be unique on ``keys``.

        ``deleted`` names a boolean tombstone column that marks the keys to delete instead.
        """
        rows = materialize(rows, self.warehouse.spark)
        upserts = rows.where(~col(deleted)).drop(deleted) if deleted else rows
        self.replace_rows(name, rows.select(*keys), upserts, partitioning)

    def remove_rows(self, name: str, keys_df: DataFrame) -> bool:
        """Delete rows matching the distinct ``keys_df`` by rewriting their partitions. Return False if none match."""
        layout, df = self.layout(name), self.scan(name)
        partition_col = (
            col(layout.partitioning.column).cast("string")
            if layout.partitioning
            else lit(None)
        )
        partition_col = coalesce(partition_col, lit(""))
        affected = {
            value
            for (value,) in matching_rows(df, keys_df)
            .select(partition_col)
            .distinct()
            .collect()
        }
        if affected and layout.partitioning:
            remaining = other_rows(df.where(partition_col.isin(affected)), keys_df)
            self.replace_partitions(
                name, remaining, layout.partitioning, also=affected.__contains__
            )
        elif affected:
            self.replace(name, other_rows(df, keys_df), file_format=layout.file_format)
        return bool(affected)

    def _fitting(self, name: str, rows: DataFrame) -> Layout:
        layout = self.warehouse.layout(name)
        if layout.union_of:
            raise ValueError(f"{name} is a view. Write to one of {layout.union_of}.")
        if Layout.of(rows, layout.partitioning).columns != layout.columns:
            raise ValueError(f"The rows don't fit {name}: {layout.columns}.")
        return layout

    def _write(self, name: str, rows: DataFrame, layout: Layout) -> Folder:
        if name in self.tables:
            raise ValueError(f"{name} is written twice in one change.")
        layout.write(rows, self._draft(name))
        self.tables[name] = layout
        return Folder(self.warehouse.spark, self._draft(name))

    def _draft(self, name: str) -> str:
        return f"{self.warehouse.commits.draft_location(self.id)}/{_path(name)}"

    def _partitions(self, name: str, table_dir: Folder) -> list[str]:
        return table_dir.names(f"{self.tables[name].partitioning.column}=*")
