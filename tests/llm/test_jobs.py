"""Test corpus jobs against their reference SQL and on empty tables, and test the pipeline end to end."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import corpus_pipeline
from tests.comparison import assert_tables_equal, rows
from tests.llm.corpus import (
    query_corpus,
    edge_case_rows,
    random_words,
    text,
    with_conflicting_columns,
    words_of,
)
from touchpath import cli, plain_sql
from touchpath.llm.tables import CORPUS_SCHEMAS, read_corpus
from touchpath.registry import discover_jobs
from touchpath.sources.scratch import materialize
from touchpath.sources.tables import create_literal_df, table_location

JOBS = discover_jobs("llm") | {"pipeline": corpus_pipeline.run}
JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in plain_sql.definitions()]


def write_corpus(spark, directory: Path, **tables: list[tuple]) -> str:
    for name, schema in CORPUS_SCHEMAS.items():
        create_literal_df(spark, tables.get(name, []), schema).coalesce(
            2
        ).write.parquet(table_location(str(directory), name))
    return str(directory)


@pytest.fixture(scope="module")
def results(spark, tiny_dir, tmp_path_factory):
    """Yield futures for the job results. Jobs run concurrently because one small job leaves most cores idle."""
    data_dirs = {
        "sample": tiny_dir,
        "empty": write_corpus(spark, tmp_path_factory.mktemp("empty")),
    }
    runs = [
        *((name, "empty") for name in reversed(JOBS)),
        *((name, "sample") for name in JOBS_WITH_REFERENCE_SQL),
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            run: pool.submit(
                lambda name, dataset: JOBS[name](spark, data_dirs[dataset]).toArrow(),
                *run,
            )
            for run in runs
        }


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(results, tiny_dir, name):
    assert_tables_equal(
        results[name, "sample"].result(),
        query_corpus(tiny_dir, plain_sql.definitions()[name]),
    )


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_empty_result(results, name):
    assert len(results[name, "empty"].result()) == 0


def test_every_job_has_cli_command():
    assert set(discover_jobs("llm")) <= set(
        cli.build_parser(discover_jobs("llm").values()).format_help().split()
    )


def test_each_stage_drops_injected_documents_and_keeps_clean_ones(spark, tmp_path):
    clean_texts = {n: text(random_words(n, 80, 40)) for n in range(90)}
    junk_texts = {
        100 + n: "$$$ ".join(random_words(100 + n, 80, 40)) for n in range(30)
    }
    benchmark_words = random_words(500, 20, 40)
    expected_drops = {
        "quality": junk_texts,
        "exact_dedup": {200: clean_texts[0]},
        "near_dedup": {201: clean_texts[1] + " w1"},
        "decontamination": {202: text(random_words(202, 60, 40), benchmark_words)},
    }
    texts = [
        *clean_texts.items(),
        *(
            row
            for stage_drops in expected_drops.values()
            for row in stage_drops.items()
        ),
        (2, clean_texts[2]),
        *edge_case_rows(),
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=[
            (doc_id, value, None, [None, "a", "b"][(doc_id or 0) % 3], None)
            for doc_id, value in texts
        ],
        labels=[
            *((n, 1, 0) for n in range(60)),
            *((n, 0, 0) for n in range(100, 120)),
            (61, None, None),
        ],
        benchmark=[(1, text(benchmark_words))],
    )

    docs = with_conflicting_columns(read_corpus(spark, data_dir, "documents"))
    columns = docs.columns
    remaining_ids = {
        doc_id for doc_id, _ in texts if doc_id is not None and doc_id < 9000
    }
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs, remaining_ids = materialize(
            stage(spark, docs, data_dir)
        ), remaining_ids - set(expected_drops[name])
        assert docs.columns == columns
        assert {
            doc_id
            for (doc_id,) in rows(docs.where("nvl(doc_id, 0) < 9000").select("doc_id"))
        } == remaining_ids
    regular_docs = docs.where("doc_id < 9000")
    assert rows(regular_docs.select("doc_id", "text")) == list(clean_texts.items())

    mixed_pdf = mix_stage(spark, regular_docs, data_dir).toPandas()
    source_shares = mixed_pdf.text.map(words_of).map(len).groupby(
        mixed_pdf.source.fillna("null")
    ).sum() / (80 * 90)
    assert source_shares.to_dict() == pytest.approx(
        {"a": 1 / 6, "b": 2 / 6, "null": 3 / 6}
    )
