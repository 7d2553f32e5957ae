"""Test exact deduplication against a pure Python group-by."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql.functions import col, length

from tests.comparison import rows
from tests.llm.corpus import documents, edge_case_rows, words_of
from touchpath.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)

TIES = [
    (3, "a b"),
    (1, "ab"),
    (2, "a\tb"),
    (4, "Ab"),
    (5, "ba"),
    (6, "😀 "),
    (7, " 😀"),
]
ROWS = [
    *TIES,
    *((100 + n, "hot" + " " * (n % 3)) for n in range(400)),
    *edge_case_rows(),
]


def expected_duplicate_groups() -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in (row for row in ROWS if row[0] is not None):
        groups["".join(words_of(text))].append((-len(text or ""), doc_id))
    members = {
        min(group)[1]: [doc_id for _, doc_id in group] for group in groups.values()
    }
    return sorted(
        (member_id, canonical_id, len(ids), member_id == canonical_id)
        for canonical_id, ids in members.items()
        for member_id in ids
    )


@pytest.mark.parametrize(
    "digest", [sha256, length], ids=["strong digest", "colliding digest"]
)
def test_groups_by_full_content_regardless_of_hash_collisions(cluster_spark, digest):
    assert (
        rows(
            find_exact_duplicates(documents(cluster_spark, ROWS), digest=digest).drop(
                "digest"
            )
        )
        == expected_duplicate_groups()
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    docs = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df) == rows(
        docs.where(
            col("doc_id").isin([row[1] for row in expected_duplicate_groups()])
        ).distinct()
    )
