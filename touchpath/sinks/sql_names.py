"""Registration of published tables in the session catalog as ``layer.table``."""

from __future__ import annotations

from pyspark.sql import SparkSession

from touchpath.functions.sql_text import quoted
from touchpath.sinks.layout import READ_OPTIONS, Layout
from touchpath.sources.files import Folder


def register(spark: SparkSession, name: str, layout: Layout, location: str) -> None:
    """Register ``layer.table`` as an external table or a view, exposing only the columns in its schema.

    An existing view or external table with that name is replaced without modifying any files. An existing
    managed table raises an error, because dropping it would delete its data.
    """
    location = Folder(spark, location).uri
    spark.sql(
        f"create database if not exists {name.partition('.')[0]} location {quoted(location.rpartition('/')[0])}"
    )
    if spark.catalog.tableExists(name):
        table_type = spark.catalog.getTable(name).tableType
        if table_type not in ("VIEW", "EXTERNAL"):
            raise FileExistsError(f"The catalog has a managed table {name} already.")
        spark.sql(f"drop {'view' if table_type == 'VIEW' else 'table'} {name}")
    if layout.union_of:
        spark.sql(
            f"create view {name} as "
            + " union all ".join(f"select * from {table}" for table in layout.union_of)
        )
        return

    # Recursive file lookup disables partition discovery, keeping the derived partition column out of the schema.
    options = READ_OPTIONS[layout.file_format] | {
        "path": location,
        "recursiveFileLookup": str(layout.is_numbered),
    }
    columns_sql = ", ".join(
        f"`{column}` {data_type}" for column, data_type in layout.columns.items()
    )
    options_sql = ", ".join(
        f"{option} {quoted(value)}" for option, value in options.items()
    )
    create_sql = f"create table {name} ({columns_sql}) using {layout.file_format} options ({options_sql})"
    if layout.partitioning and not layout.is_numbered:
        spark.sql(f"{create_sql} partitioned by ({layout.partitioning.column})")
        spark.catalog.recoverPartitions(name)
    else:
        spark.sql(create_sql)


def refresh_catalog_entry(
    spark: SparkSession, name: str, old_layout: Layout, layout: Layout, location: str
) -> None:
    """Refresh a changed table's catalog entry, if it is registered in this session."""
    if not spark.catalog.tableExists(name):
        return
    if layout != old_layout:
        register(spark, name, layout, location)
    elif layout.partitioning and not layout.is_numbered:
        spark.sql(f"repair table {name} sync partitions")
    else:
        spark.catalog.refreshTable(name)
