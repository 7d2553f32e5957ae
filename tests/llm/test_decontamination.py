"""Test benchmark contamination detection against a brute-force sliding window search."""

from __future__ import annotations

import re
from collections import defaultdict
from random import Random

import pytest

from tests.comparison import rows
from tests.llm.corpus import (
    ascii_lower,
    documents,
    edge_case_rows,
    random_words,
    text,
    with_conflicting_columns,
)
from touchpath.llm.decontamination import (
    TOKEN_PATTERN,
    ContainmentRule,
    find_benchmark_matches,
    measure_contamination,
    drop_contaminated,
)
from touchpath.sources.tables import create_literal_df

PASSAGE = random_words(1, 30)
BENCHMARK_ITEMS = [
    (1, text(PASSAGE)),
    (1, text(PASSAGE)),
    (10, text(PASSAGE[5:25])),
    (2, "Éa, B!"),
    (3, "solo"),
    (4, "la " * 14),
    (5, "?!"),
    (6, None),
    (None, "w1"),
]
DOCS = [
    (1, text(random_words(2, 247), PASSAGE[:13])),
    (2, text(PASSAGE[17:], random_words(3, 248))),
    (3, text(PASSAGE[:12], ["edit"], PASSAGE[13:25])),
    (4, ", ".join(PASSAGE).upper()),
    (5, "éa b ÉA-b solos SOLO"),
    (6, "la " * 40),
    (7, text(random_words(4, 20_000), PASSAGE)),
    *((100 + n, text(random_words(n, 3), PASSAGE)) for n in range(150)),
    *edge_case_rows(),
]


def benchmark(spark, items):
    return with_conflicting_columns(
        create_literal_df(spark, items, "item_id long, text string")
    )


def tokenize(value: str | None) -> tuple[str, ...]:
    return tuple(re.findall(TOKEN_PATTERN, ascii_lower(value)))


def expected_exact_match_report() -> list[tuple]:
    items_by_ngram, report = defaultdict(set), []
    for item_id, item_tokens in (
        (item_id, tokenize(value))
        for item_id, value in BENCHMARK_ITEMS
        if item_id and tokenize(value)
    ):
        for start in range(max(len(item_tokens) - 12, 1)):
            items_by_ngram[item_tokens[start : start + 13]].add(item_id)
    for doc_id, doc_tokens in (
        (doc_id, tokenize(value)) for doc_id, value in DOCS if doc_id
    ):
        spans = [
            range(start, start + n)
            for n in set(map(len, items_by_ngram))
            for start in range(len(doc_tokens) - n + 1)
        ]
        matches = {
            span: items_by_ngram[ngram]
            for span in spans
            if (ngram := doc_tokens[span.start : span.stop]) in items_by_ngram
        }
        n_matched = len(set().union(*matches))
        report.append(
            (
                doc_id,
                len(doc_tokens),
                n_matched,
                sorted(set().union(*matches.values())),
                0 < 20 * n_matched >= len(doc_tokens),
            )
        )
    return sorted(report)


def test_report_counts_words_in_exact_ngram_matches(cluster_spark):
    report = rows(
        measure_contamination(
            documents(cluster_spark, DOCS), benchmark(cluster_spark, BENCHMARK_ITEMS)
        )
    )
    assert report == expected_exact_match_report()
    assert [row[4] for row in report[:3]] == [True, False, False]


def test_drop_contaminated_keeps_clean_rows_with_all_columns(spark):
    docs = documents(spark, DOCS)
    clean_df = drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS))
    assert clean_df.columns == docs.columns
    assert rows(clean_df.select("doc_id")) == [
        row[:1] for row in expected_exact_match_report() if not row[4]
    ]


def test_shared_passage_matches_every_item_to_every_document(cluster_spark):
    instruction = random_words(7, 13)
    items = benchmark(
        cluster_spark, [(n, text(instruction, random_words(n, 5))) for n in range(120)]
    )
    docs = documents(
        cluster_spark,
        [(n, text(random_words(500 + n, 7), instruction)) for n in range(120)],
    )
    assert rows(measure_contamination(docs, items)) == [
        (n, 20, 13, list(range(120)), True) for n in range(120)
    ]


def test_empty_benchmark_reports_no_contamination(spark):
    assert rows(
        measure_contamination(documents(spark, DOCS[:1]), benchmark(spark, []))
    ) == [(1, 260, 0, [], False)]


@pytest.mark.parametrize(
    "rule",
    [ContainmentRule(None, 2, 0.6, 99), ContainmentRule(8, 3, 0.5, 1)],
    ids=["sets", "near places"],
)
def test_prefix_filter_retains_all_partial_matches(spark, rule):
    rng = Random(5)
    items = [(n, text(random_words(n, rng.randint(1, 12), 4))) for n in range(8)]
    docs = [(n, text(random_words(50 + n, rng.randint(0, 30), 4))) for n in range(25)]
    max_containment = {}
    for item_id, item_tokens in (
        (item_id, tokenize(value)) for item_id, value in items
    ):
        window_size = min(rule.passage_words or len(item_tokens), len(item_tokens))
        shingle_size = min(rule.shingle_words, window_size)
        positions = range(window_size - shingle_size + 1)
        for passage in (
            item_tokens[offset : offset + window_size]
            for offset in range(len(item_tokens) - window_size + 1)
        ):
            for doc_id, doc_tokens in (
                (doc_id, tokenize(value)) for doc_id, value in docs
            ):
                for start in range(max(len(doc_tokens) - window_size, 0) + 1):
                    window = doc_tokens[start : start + window_size]
                    nearby_pairs = [
                        (i, j)
                        for i in positions
                        for j in positions
                        if abs(i - j) <= rule.drift
                    ]
                    containment = len(
                        {
                            i
                            for i, j in nearby_pairs
                            if passage[i : i + shingle_size]
                            == window[j : j + shingle_size]
                        }
                    ) / len(positions)
                    key = doc_id, item_id, start, len(window)
                    max_containment[key] = max(containment, max_containment.get(key, 0))
    expected = sorted(
        (*key, containment)
        for key, containment in max_containment.items()
        if containment >= rule.threshold
    )
    assert len(expected) > 20
    assert (
        rows(
            find_benchmark_matches(
                documents(spark, docs), benchmark(spark, items), rule
            )
        )
        == expected
    )
