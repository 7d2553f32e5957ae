"""Test NumPy tokenization and hashing against a pure Python reference."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa

from touchpath.llm.arrays import SpanHashes, TokenizedTexts, iter_chunks


def test_tokens_and_fingerprints_match_bytes_split():
    rng = Random(0)
    symbols = [
        "a",
        "A",
        "É",
        "é",
        "\x00",
        "abcdefgh",
        " ",
        "\t",
        "\r\n",
        "\x0b",
        "\x1c",
        " ",
    ]
    texts = ["".join(rng.choices(symbols, k=rng.randrange(12))) for _ in range(3000)]
    tokenized = TokenizedTexts.of(pa.array(["sliced off", *texts]).slice(1))
    expected = [word for text in texts for word in text.encode().split()]
    assert [
        tokenized.data[start:end].tobytes()
        for start, end in zip(tokenized.starts, tokenized.ends)
    ] == expected
    assert tokenized.counts.tolist() == [len(text.encode().split()) for text in texts]
    for lowercase, words in (
        (False, expected),
        (True, [word.lower() for word in expected]),
    ):
        fingerprints = tokenized.fingerprints(lowercase).tolist()
        assert (
            len(set(fingerprints))
            == len(set(words))
            == len(set(zip(fingerprints, words)))
        )


def test_span_hash_depends_on_words_and_order_but_not_position():
    span_hashes = SpanHashes(
        TokenizedTexts.of(pa.array(["a b c a b c b a"])).fingerprints()
    )
    first_hash, repeated_hash, reversed_hash = span_hashes.at(np.array([0, 3, 5]), 3)
    assert first_hash == repeated_hash != reversed_hash


def test_iter_chunks_limits_size_without_splitting_rows():
    texts = ["aaa", "", "b" * 50, "cc", "dd", "ee"]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})], piece_bytes=4)
    ]
    assert chunks == [["aaa", ""], ["b" * 50], ["cc", "dd"], ["ee"]]
