"""Test substring deduplication against a brute-force sliding window lookup."""

from __future__ import annotations

from random import Random

import pytest

from tests.comparison import rows
from tests.llm.corpus import documents, edge_case_rows, random_words, text, words_of
from touchpath.llm.de_bruijn import RepeatGraph
from touchpath.llm.substring_dedup import remove_duplicate_spans
from touchpath.llm.text import select_texts
from touchpath.sources.tables import create_literal_df


def make_overlapping_docs(window: int) -> list[tuple]:
    """Build documents from fragments of a few passages so that graph paths merge, branch and cycle at every distance."""
    rng = Random(window)
    passages = [
        random_words(1, 4 * window),
        random_words(2, 3 * window, 3),
        ["la"] * 3 * window,
        ["tick", "tock"] * 2 * window,
    ]
    texts = []
    for i in range(60):
        fragments = [
            passage[rng.randrange(window) :][: rng.randrange(3 * window)]
            for passage in passages
        ]
        texts.append(text(*rng.choices([*fragments, random_words(100 + i, 5)], k=3)))
    texts += [
        text(random_words(n, 2), passages[0][: window + 3]) for n in range(200, 350)
    ]
    texts += [
        text(random_words(7, window)),
        text(random_words(7, window)),
        text(random_words(8, window - 1)),
        text(random_words(8, window - 1)),
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *edge_case_rows(),
        (9999, text(random_words(99, 30_000)[7:])),
    ]


@pytest.mark.parametrize("window, session", [(50, "cluster_spark"), (3, "spark")])
def test_removes_exactly_the_windows_seen_in_earlier_documents(
    request, window, session
):
    docs = sorted(
        (
            (doc_id, words_of(value))
            for doc_id, value in make_overlapping_docs(window)
            if doc_id is not None
        )
    )
    first_doc_by_ngram, expected = {}, []
    for doc_id, words in docs:
        duplicate_starts = [
            n
            for n in range(len(words) - window + 1)
            if first_doc_by_ngram.setdefault((*words[n : n + window],), doc_id) < doc_id
        ]
        removed_positions = {
            position
            for start in duplicate_starts
            for position in range(start, start + window)
        }
        expected.append(
            (
                doc_id,
                [
                    word
                    for position, word in enumerate(words)
                    if position not in removed_positions
                ],
                len(words),
                len(removed_positions),
            )
        )

    cleaned_rows = remove_duplicate_spans(
        documents(request.getfixturevalue(session), make_overlapping_docs(window)),
        window,
    ).collect()
    assert (
        sorted(
            (row.doc_id, words_of(row.text), row.n_words, row.n_removed)
            for row in cleaned_rows
        )
        == expected
    )
    for doc_id, (start, length, source_id, source_start) in (
        (row.doc_id, span) for row in cleaned_rows for span in row.spans
    ):
        assert (
            source_id < doc_id
            and dict(docs)[doc_id][start:][:length]
            == dict(docs)[source_id][source_start:][:length]
        )


@pytest.mark.parametrize("session", ["cluster_spark", "spark"])
def test_edited_copy_of_templated_text_keeps_only_edits(request, session):
    # Synthetic listings, each with an exact and an edited copy. Similar lines let one minimizer span an edit.
    texts, expected = [], []
    for seed in range(40):
        edited_lines = sorted(Random(seed).sample(range(2, 18, 3), 1 + seed % 3))
        listing = text(*([*random_words(seed, 25), str(line)] for line in range(20)))
        edited_copy = text(
            *(
                [
                    *random_words(seed, 25),
                    f"edit{line}" if line in edited_lines else str(line),
                ]
                for line in range(20)
            )
        )
        texts += [listing, listing, edited_copy]
        expected += [words_of(listing), [], [f"edit{line}" for line in edited_lines]]

    cleaned_rows = remove_duplicate_spans(
        documents(request.getfixturevalue(session), list(enumerate(texts)))
    ).collect()
    assert sorted((row.doc_id, words_of(row.text)) for row in cleaned_rows) == list(
        enumerate(expected)
    )


def test_unitigs_end_where_repeated_paths_branch(spark):
    docs = documents(
        spark,
        list(enumerate(["a b c d e f", "a b c d e f", "a b c d x y", "q b c d x y"])),
    )
    assert rows(RepeatGraph.of(select_texts(docs), 3).unitigs) == [
        (0, 0, 2),
        (0, 2, 2),
        (2, 2, 2),
    ]


def test_removes_only_spans_verified_against_source_and_preserves_whitespace(
    spark, monkeypatch
):
    # Stub walks simulate hash collisions: one true match, one with a different word, and one out of bounds.
    walks = [(2, 1, 1, 1, 0, 0), (3, 0, 1, 1, 0, 0), (3, 2, 1, 1, 0, 0)]
    graph = RepeatGraph(
        create_literal_df(spark, [(1, 0, 1)], "source_doc long, unitig int, edges int"),
        create_literal_df(
            spark,
            walks,
            "doc_id long, start int, edges int, source_doc long, unitig int, source_start int",
        ),
    )
    monkeypatch.setattr(RepeatGraph, "of", lambda texts, k: graph)
    cleaned_df = remove_duplicate_spans(
        documents(spark, [(1, "a b c"), (2, " é\n\na  b\tc d\n"), (3, "a b x")]), 3
    )
    assert rows(cleaned_df.select("doc_id", "text")) == [
        (1, "a b c"),
        (2, " é\n\nd\n"),
        (3, "a b x"),
    ]
