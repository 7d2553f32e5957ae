"""Test source mixing: target sizes, the knapsack solver and document selection."""

from __future__ import annotations

from itertools import product
from random import Random

import numpy as np
import pytest

from tests.comparison import rows
from tests.llm.corpus import documents, edge_case_rows, words_of
from touchpath.llm import mixing
from touchpath.llm.recipes import default_mix_plan
from touchpath.sources.tables import create_literal_df

ROWS = [
    *((n, "w " * 7, "hot") for n in range(3000)),
    *((3000 + n, "w " * (1 + n % 50), "varied") for n in range(400)),
    (3500, "only a few words", "￮"),
    (3501, None, "😀"),
    *edge_case_rows(),
]


def test_nearest_subset_sum_matches_brute_force():
    rng = Random(0)
    for _ in range(200):
        sizes, counts = np.array(rng.sample(range(1, 40), 4)), np.array(
            rng.choices(range(6), k=4)
        )
        budget = rng.randrange(200)
        subset_sums = {
            int(sizes @ choice)
            for choice in product(*(range(count + 1) for count in counts))
        }
        selected_counts = mixing.nearest_subset_sum(sizes, counts, budget)
        assert (selected_counts <= counts).all() and sizes @ selected_counts == min(
            subset_sums, key=lambda total: (abs(total - budget), total)
        )


def test_fit_budget_meets_large_budget_exactly_and_preserves_length_distribution():
    sizes = np.arange(3000)
    counts = 10**9 // (sizes + 10)
    budget = int(sizes @ counts) // 3
    selected_counts = mixing.fit_budget(sizes, counts, budget)
    assert sizes @ selected_counts == budget and np.allclose(
        selected_counts[1:] / counts[1:], 1 / 3, atol=1e-3
    )


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(spark):
    sizes = create_literal_df(
        spark,
        [("a", 10), ("b", 30), ("c", 1000), (None, 1000), ("unlisted", 5)],
        "source string, size long",
    )
    weights = create_literal_df(
        spark,
        [("a", 4.0), ("b", 1.0), ("c", 1.0), (None, 3.0)],
        "source string, weight double",
    )
    targets = mixing.source_targets(sizes, weights, budget=480, max_epochs=2).select(
        "source", "target"
    )
    assert dict(rows(targets)) == pytest.approx(
        {"a": 20, "b": 60, "c": 100, None: 300, "unlisted": 0}
    )


def test_mix_plan_approximates_source_targets_and_is_deterministic(
    spark, cluster_spark
):
    plan = default_mix_plan(documents(cluster_spark, ROWS)).toArrow()
    assert rows(plan) == rows(default_mix_plan(documents(spark, ROWS[::-1])))
    expected_sizes = {
        (doc_id, len(words_of(text))) for doc_id, text, *_ in ROWS if doc_id is not None
    }
    assert rows(plan.select(["doc_id", "size"])) == sorted(expected_sizes)

    plan_pdf = plan.to_pandas().fillna({"source": "null"}).eval("taken = size * copies")
    source_totals = plan_pdf.groupby("source").agg({"taken": "sum", "target": "max"})
    base_target = (plan_pdf["size"].sum() - 3 * 4) / 5
    assert source_totals.target.to_dict() == pytest.approx(
        {
            "hot": base_target,
            "varied": 2 * base_target,
            "￮": 12,
            "😀": 0,
            "null": 2 * base_target,
        }
    )
    assert (source_totals.taken - source_totals.target).drop("null").abs().max() <= 4
    copy_count_range = (
        plan_pdf[plan_pdf["size"] > 0].groupby("source").copies.agg(np.ptp)
    )
    assert (
        plan_pdf.copies.max() == 3
        and copy_count_range.max() == 1
        and not plan_pdf.copies[plan_pdf["size"] == 0].any()
    )


def test_apply_mix_replicates_full_rows(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d")])
    mixed_df = mixing.apply_mix(
        docs,
        create_literal_df(spark, [(1, 2), (2, 0), (3, 1)], "doc_id long, copies long"),
    )
    assert rows(mixed_df.select("doc_id", "copy", "copies")) == [
        (1, 1, "theirs"),
        (1, 2, "theirs"),
        (3, 1, "theirs"),
    ]
