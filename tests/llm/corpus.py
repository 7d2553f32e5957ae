"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from touchpath import plain_sql
from touchpath.llm.tables import CORPUS_SCHEMAS
from touchpath.llm.text import WORD_PATTERN
from touchpath.sources.tables import create_literal_df, table_location

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "arc bag capture chars class_id content copies copy count digest grade group key kept n_words path pattern place "
    "row salt size start target verdict words a.b"
).split()


def random_words(seed: int, length: int, vocab_size: int = 5000) -> list[str]:
    return [
        f"w{word_id}" for word_id in Random(seed).choices(range(vocab_size), k=length)
    ]


def text(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


def words_of(value: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, value or "")


def ascii_lower(value: str | None) -> str:
    return (value or "").encode().lower().decode()


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return (ID, text) rows with null, empty, blank, very long and non-ASCII text, a triplicate row and a null ID."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        text(random_words(99, 30_000)),
        "x" * 70_000,
        "É é 😀\x00 \x1c",
        text(random_words(98, 60)),
    ]
    records = list(enumerate(texts, start=first_id))
    return [*records, records[-1], records[-1], (None, texts[-1])]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("theirs") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (ID, text[, source]) rows, adding columns with conflicting names."""
    padded_rows = [(*row, None)[:3] for row in rows]
    return with_conflicting_columns(
        create_literal_df(
            spark, padded_rows, "doc_id long, text string, source string"
        ).repartition(3)
    )


def query_corpus(data_dir: str, sql: str) -> pa.Table:
    """Run SQL against the tables in a corpus directory, expanding ``{name}`` to the named subquery."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for name in CORPUS_SCHEMAS:
            conn.read_parquet(table_location(data_dir, name)).create_view(name)
        return conn.sql(plain_sql.inline_subqueries(sql)).to_arrow_table()
