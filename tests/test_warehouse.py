"""Tests for atomic warehouse commits and idempotent reruns."""

from __future__ import annotations

import csv
import re
from pathlib import Path
from random import Random

import pytest
from tests.comparison import list_data_files, read_raw_parquet, rows
from touchpath.sinks.layout import Partitioning, by_key
from touchpath.sinks.warehouse import Transaction, Warehouse
from touchpath.sources.files import Folder
from touchpath.sources.tables import create_literal_df

TABLE, OTHER = "layer.table", "layer.other"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def pairs(spark):
    return lambda *values: create_literal_df(spark, values, "key string, value int")


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.root)


def read_rows_from_disk(warehouse: Warehouse) -> list[tuple]:
    return rows(read_raw_parquet(warehouse.root, ["key", "value"]))


def test_replacing_table_leaves_no_stale_rows_under_root(warehouse, pairs):
    warehouse.publish(TABLE, pairs(("a", 1)))
    warehouse.publish(TABLE, pairs(("b", 2)))
    assert (
        rows(reopen_warehouse(warehouse).read(TABLE))
        == read_rows_from_disk(warehouse)
        == [("b", 2)]
    )
    assert not Path(warehouse.commits.set_aside.location).exists()


def test_files_from_previous_run_are_archived_not_deleted(warehouse, pairs):
    warehouse.publish(TABLE, pairs(("old", 1)))
    Transaction(warehouse).replace(OTHER, pairs(("torn", 2)))
    reopen_warehouse(warehouse).publish(TABLE, pairs(("new", 3)))
    assert read_rows_from_disk(warehouse) == [("new", 3)]
    assert rows(read_raw_parquet(warehouse.commits.set_aside.location, ["key"])) == [
        ("old",),
        ("torn",),
    ]


@pytest.mark.parametrize("renames_done", range(5))
def test_commit_is_atomic_when_process_crashes_between_renames(
    warehouse, pairs, monkeypatch, renames_done
):
    def publish_both(writer: Warehouse, value: int) -> None:
        with writer.change() as txn:
            txn.replace(TABLE, pairs(("a", value)))
            txn.replace(OTHER, pairs(("b", value)))

    def failing_rename(
        *args, original_rename=Folder.rename, call_counter=iter(range(99)), **kwargs
    ):
        if next(call_counter) == renames_done:
            raise InterruptedError
        original_rename(*args, **kwargs)

    publish_both(warehouse, 1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "rename", failing_rename)
        publish_both(reopen_warehouse(warehouse), 2)
    recovered = reopen_warehouse(warehouse)
    expected = 2 if renames_done else 1
    assert rows(recovered.read(TABLE).union(recovered.read(OTHER))) == [
        ("a", expected),
        ("b", expected),
    ]


def test_interrupted_transaction_has_no_effect_and_can_be_retried(warehouse, pairs):
    warehouse.publish(TABLE, pairs(("a", 1)))

    def merge(txn):
        txn.append(TABLE, pairs(("b", 2)))
        txn.replace(OTHER, pairs())

    def merge_and_fail(txn):
        merge(txn)
        assert rows(reopen_warehouse(warehouse).read(TABLE)) == [("a", 1)]
        raise InterruptedError

    with pytest.raises(InterruptedError):
        warehouse.apply_once("job", 1, merge_and_fail)
    assert OTHER not in reopen_warehouse(warehouse)
    assert [
        reopen_warehouse(warehouse).apply_once("job", 1, merge) for _ in range(2)
    ] == [True, False]
    assert rows(reopen_warehouse(warehouse).read(TABLE)) == [("a", 1), ("b", 2)]


def test_second_concurrent_commit_fails(warehouse, pairs):
    with pytest.raises(RuntimeError, match="Another writer"), warehouse.change() as txn:
        txn.replace(TABLE, pairs(("slow", 1)))
        reopen_warehouse(warehouse).publish(TABLE, pairs(("fast", 1)))
    assert rows(reopen_warehouse(warehouse).read(TABLE)) == [("fast", 1)]


def test_replace_partitions_does_not_rewrite_other_partitions(warehouse, pairs):
    partitioning = Partitioning("key")
    files = warehouse.publish(
        TABLE, pairs(("01", 1), ("a/b=%", 2), ("gone", 3), (None, 4)), partitioning
    ).inputFiles()
    with warehouse.change() as txn:
        txn.replace_partitions(
            TABLE,
            pairs(("a/b=%", 5), (None, 6)),
            partitioning,
            also=lambda key: key == "gone",
        )
    df = warehouse.read(TABLE)
    assert rows(df) == [(None, 6), ("01", 1), ("a/b=%", 5)]
    assert set(df.inputFiles()) & set(files) == {
        file for file in files if "key=01" in file
    }


def test_upserts_match_dict_semantics_in_table_and_raw_files(spark, warehouse):
    rng, expected = Random(0), {}
    for batch in range(8):
        changes = [
            (key, batch, rng.random() < 0.3)
            for key in rng.sample([None, "", "a", "b", "c"], 3)
        ]
        changes_df = create_literal_df(
            spark, changes, "key string, value int, gone boolean"
        )
        with warehouse.change() as txn:
            txn.upsert(TABLE, changes_df, ["key"], by_key(spark, "key"), deleted="gone")
        expected |= {
            key: None if is_deleted else value for key, value, is_deleted in changes
        }
        assert sorted(rows(warehouse.read(TABLE)), key=str) == sorted(
            ((key, value) for key, value in expected.items() if value is not None),
            key=str,
        )
        assert read_rows_from_disk(warehouse) == rows(warehouse.read(TABLE))


def test_repeated_small_batches_read_and_rewrite_only_affected_partition(
    spark, warehouse, pairs
):
    warehouse.publish(
        TABLE, pairs(*((f"k{n}", 0) for n in range(100))), by_key(spark, "key")
    )
    files_before = list_data_files(warehouse.root)
    for batch in range(1, 21):
        with warehouse.change() as txn:
            txn.replace_rows(
                TABLE,
                pairs(("k7", 0)).select("key"),
                pairs(("k7", batch)),
                by_key(spark, "key"),
            )
    files_after = list_data_files(warehouse.root)
    assert (
        len(files_before) == len(files_after) == 8
        and len(files_before - files_after) == 1
    )
    assert len(list_data_files(warehouse.root, "*.json")) == 1

    matched = warehouse.read(TABLE, matching=pairs(("k7", 0)).select("key"))
    assert rows(matched) == [("k7", 20)]
    assert re.search(
        r"PartitionFilters: \[[^\]]*key_bucket",
        matched._jdf.queryExecution().executedPlan().toString(),
    )


def test_replaces_and_removes_all_rows_for_given_keys(any_spark, tmp_path):
    warehouse = Warehouse(any_spark, str(tmp_path))
    schema = "key string, value int"
    warehouse.publish(
        TABLE,
        create_literal_df(
            any_spark, [(key, n) for key in (None, "a", "b") for n in range(90)], schema
        ),
    )
    with warehouse.change() as txn:
        keys_df = create_literal_df(any_spark, [(None,), ("a",)], "key string")
        replacement_df = create_literal_df(any_spark, [(None, -2), (None, -1)], schema)
        txn.replace_rows(TABLE, keys_df, replacement_df, by_key(any_spark, "key"))
    assert rows(warehouse.read(TABLE)) == [
        (None, -2),
        (None, -1),
        *(("b", n) for n in range(90)),
    ]
    with warehouse.change() as txn:
        assert txn.remove_rows(
            TABLE, create_literal_df(any_spark, [("b",)], "key string")
        )
    assert read_rows_from_disk(warehouse) == [(None, -2), (None, -1)]


def test_registered_union_reflects_source_table_updates_in_sql(spark, warehouse, pairs):
    with warehouse.change() as txn:
        txn.replace(TABLE, pairs(("a", 1)))
        txn.replace(OTHER, pairs(("b", 2)))
        txn.unite("layer.both", [TABLE, OTHER])
    warehouse.register([TABLE, OTHER, "layer.both"])
    assert rows(spark.sql("select * from layer.both")) == [("a", 1), ("b", 2)]
    reopen_warehouse(warehouse).publish(OTHER, pairs(("c", 3)), by_key(spark, "key"))
    assert rows(spark.sql("select * from layer.both")) == [("a", 1), ("c", 3)]


def test_register_never_drops_managed_table(spark, warehouse, pairs):
    pairs(("theirs", 1)).write.saveAsTable("default.taken")
    warehouse.publish("default.taken", pairs(("ours", 2)))
    with pytest.raises(FileExistsError, match="managed"):
        warehouse.register(["default.taken"])
    assert rows(spark.table("default.taken")) == [("theirs", 1)]


def test_raises_on_schema_mismatch_and_missing_table(warehouse, pairs):
    warehouse.publish(TABLE, pairs())
    with pytest.raises(ValueError, match="don't fit"), warehouse.change() as txn:
        txn.append(TABLE, pairs().drop("value"))
    with pytest.raises(LookupError, match=TABLE):
        warehouse.read(OTHER)
