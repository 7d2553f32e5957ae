"""Test BagMinHash and near-duplicate clustering against brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.comparison import rows
from tests.llm.corpus import (
    ascii_lower,
    documents,
    edge_case_rows,
    random_words,
    text,
    words_of,
)
from touchpath.llm.bag_minhash import Bags
from touchpath.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)


def make_bags(*bags: dict[int, int]) -> Bags:
    bag_ids, elements, weights = np.array(
        [(n, *entry) for n, bag in enumerate(bags) for entry in bag.items()]
    ).T
    return Bags(len(bags), bag_ids, elements.astype(np.uint64), weights)


@pytest.mark.parametrize(
    "one, other",
    [
        ({1: 3}, {1: 7}),
        ({1: 1, 2: 100_000}, {1: 50_000, 2: 70_001, 3: 5}),
        (dict.fromkeys(range(900), 1), {n: 1 + n % 3 for n in range(100, 1000)}),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(one, other):
    similarity = (Counter(one) & Counter(other)).total() / (
        Counter(one) | Counter(other)
    ).total()
    signatures = make_bags(one, other).signatures(20_000)
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        similarity, abs=0.012
    )
    assert (make_bags(other).signatures(20_000)[0] == signatures[1]).all()


def brute_force_clusters(docs: list[tuple]) -> list[tuple]:
    bags = {}
    for doc_id, words in (
        (doc_id, words_of(ascii_lower(value)))
        for doc_id, value in docs
        if doc_id is not None
    ):
        bags[doc_id] = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
    sizes, clusters = {doc_id: bag.total() for doc_id, bag in bags.items()}, {
        doc_id: {doc_id} for doc_id in bags
    }
    for left_id, right_id in combinations(sorted(bags, key=sizes.get), 2):
        if right_id not in clusters[left_id] and 9 * (
            bags[left_id] & bags[right_id]
        ).total() >= 4 * (sizes[left_id] + sizes[right_id]):
            clusters |= dict.fromkeys(
                merged := clusters[left_id] | clusters[right_id], merged
            )
    return sorted(
        (doc_id, min(cluster), doc_id == min(cluster))
        for doc_id, cluster in clusters.items()
    )


def apply_random_edits(words: list[str], seed: int, n_edits: int) -> str:
    edit_positions = Random(seed).sample(range(len(words)), n_edits)
    return text(
        [
            f"edit{seed}" if position in edit_positions else word
            for position, word in enumerate(words)
        ]
    )


def test_clusters_match_brute_force_with_skewed_buckets(cluster_spark):
    base = random_words(1, 120)
    boilerplate = random_words(2, 90)
    long_text = random_words(3, 300)
    texts = [
        text(base, random_words(7, 35)),
        *(apply_random_edits(base, seed, 1 + seed % 4) for seed in range(140)),
        *(text(boilerplate, random_words(200 + n, n)) for n in range(8, 60)),
        *(text(long_text[start : start + 104]) for start in range(0, 100, 10)),
        text(random_words(4, 104)),
        text(random_words(4, 84)).upper(),
        text(random_words(5, 104)),
        text(random_words(5, 83)),
        *("la " * count for count in (50, 55, 100)),
        *["Too short"] * 150,
        "too short too",
    ]
    docs = [*enumerate(texts), *edge_case_rows()]
    clusters_df = cluster_near_duplicates(
        documents(cluster_spark, docs), SimilarityConfig(block_places=4)
    )
    assert rows(clusters_df) == brute_force_clusters(docs)


def test_drop_near_duplicates_keeps_first_full_row_per_cluster(spark):
    docs = documents(
        spark,
        [
            (2, text(random_words(1, 99))),
            (1, apply_random_edits(random_words(1, 99), 0, 1)),
            (1, ""),
            *edge_case_rows(),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df) == rows(docs.where("doc_id not in (2, 9001, 9002)"))
