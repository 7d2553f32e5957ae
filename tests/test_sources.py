"""Tests for reading both export layouts and managing intermediate files."""

from __future__ import annotations

import gzip
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests import made_up
from touchpath.models import jobs
from touchpath.sources.export import read_export
from touchpath.sources.json_lines import read_line_files
from touchpath.sources.scratch import (
    materialize,
    materialize_if_expensive,
    scratch_scope,
    shared_root,
)
from touchpath.sources.tables import table_location

SHARDS = ["20240101", "20240102", "intraday_20240102", "intraday_20240103"]
EVENTS = [made_up.start(shard, 0, shard=shard) for shard in SHARDS]


def write_shard_folders(spark, output_dir: Path, file_format: str = "parquet") -> str:
    for event in EVENTS:
        shard_df = made_up.table(spark, "web_events", [event]).drop(
            "shard", "loaded_at"
        )
        shard_df.write.save(str(output_dir / f"events_{event['shard']}"), file_format)
    return str(output_dir)


@pytest.mark.parametrize(
    ("layout", "file_format"),
    [("table", "parquet"), ("folders", "parquet"), ("folders", "orc")],
)
def test_read_export_filters_shards_by_date_and_type(
    spark, tmp_path, layout, file_format
):
    if layout == "table":
        location = table_location(
            made_up.write_tables(tmp_path, web_events=EVENTS), "web_events"
        )
    else:
        location = write_shard_folders(spark, tmp_path, file_format)

    def read_shard_names(**filters) -> list[str]:
        events = read_export(spark, location, file_format=file_format, **filters)
        return sorted(
            row.shard
            for row in events.collect()
            if row.shard == row.user_pseudo_id and row.loaded_at
        )

    assert read_shard_names() == SHARDS
    assert read_shard_names(intraday=False) == SHARDS[:2]
    assert read_shard_names(days=("20240102", "20240102")) == SHARDS[1:3]
    assert read_shard_names(days=("20250101", "20251231")) == []


def test_job_accepts_sharded_export_as_data_dir(spark, tmp_path):
    assert jobs.identity_anon(
        spark, write_shard_folders(spark, tmp_path)
    ).count() == len(SHARDS)


@pytest.mark.parametrize("block_bytes", [700, 10**6])
def test_line_numbers_are_independent_of_split_size(spark, tmp_path, block_bytes):
    lines = ["é" * (i % 7) for i in range(500)]
    (tmp_path / "day").mkdir()
    (tmp_path / "day" / "plain.jsonl").write_text("\n".join(lines), "utf-8")
    (tmp_path / "packed.jsonl.gz").write_bytes(
        gzip.compress("\r\n".join(lines).encode())
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(block_bytes))
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    actual = sorted(read_line_files(session, str(tmp_path)).collect())
    for name in ("plain.jsonl", "packed.jsonl.gz"):
        assert [
            (row.line_id, row.line) for row in actual if row.file_name.endswith(name)
        ] == list(enumerate(lines, 1))


def list_input_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_intermediates_use_shared_dir_and_scope_deletes_only_its_own_files(spark):
    unscoped_files = list_input_files(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_files = list_input_files(materialize(spark.range(3)))
    assert unscoped_files and all(file.exists() for file in unscoped_files)
    assert scoped_files and not any(file.exists() for file in scoped_files)
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for file in unscoped_files + scoped_files
    )


def test_only_large_shuffled_dataframes_are_materialized(spark, splitting_spark):
    assert list_input_files(
        materialize_if_expensive(splitting_spark.range(3).repartition(2))
    )
    assert not list_input_files(materialize_if_expensive(splitting_spark.range(3)))
    assert not list_input_files(materialize_if_expensive(spark.range(3).repartition(2)))


def test_shared_root_requires_checkpoint_dir_on_cluster():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(session)
